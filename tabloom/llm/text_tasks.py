"""Pass texts to NumPy in size-limited batches, so task memory usage is independent of partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabloom.llm.words import SLICE_BYTES, text_slices

ARROW_BATCH_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

ArrowBatchFn = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_texts(
    df: DataFrame,
    func: ArrowBatchFn,
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` via ``mapInArrow`` to batches containing about ``slice_bytes`` bytes of ``text``."""
    limit_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[chunk]
            for batch in batches
            for chunk in text_slices(batch["text"], slice_bytes)
        )
        # Python workers are reused across tasks, so the allocator would otherwise retain this task's memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set. The default buffers tens of megabytes in both the JVM and Python."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, ARROW_BATCH_BYTES)
