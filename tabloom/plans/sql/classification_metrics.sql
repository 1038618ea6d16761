SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       if(tp = 0, 0, 2 * tp / (2 * tp + fn + fp)) AS f1,
       if(tp = 0, 0, 5 * tp / (5 * tp + fn + 4 * fp)) AS f_half,
       if(tp = 0, 0, 5 * tp / (5 * tp + 4 * fn + fp)) AS f2
FROM confusion
