"""Train, save, reload and validate models.

>>> model = train(rows, resolve("RandomForest", "classification", {"max_depth": 5}), ["wind", "rain"])
>>> model.save(spark, path)
>>> TrainedModel.load(spark, path).transform(new_rows)
"""

from tabloom.models.catalogue import ModelSpec, resolve
from tabloom.models.trained import TrainedModel, train, train_all

__all__ = ["ModelSpec", "TrainedModel", "resolve", "train", "train_all"]
