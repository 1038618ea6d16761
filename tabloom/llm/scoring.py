"""Batch inference for text models, exposed as a Spark column expression."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tabloom.llm.text_tasks import limit_arrow_batch_size
from tabloom.llm.words import text_slices


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def probability(
    spark: SparkSession, margin_fn: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Return the sigmoid of ``margin_fn`` applied to ``text``. The model is broadcast, so its size must be bounded."""
    limit_arrow_batch_size(spark)
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(margin_fn))

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = cloudpickle.loads(broadcast_model.value)
        for texts in batches:
            yield pa.array(
                sigmoid(
                    np.concatenate(
                        [[], *(model(texts[chunk]) for chunk in text_slices(texts))]
                    )
                )
            )

    return score("text")
