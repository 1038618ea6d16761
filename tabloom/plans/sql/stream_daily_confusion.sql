SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy FROM daily_confusion
