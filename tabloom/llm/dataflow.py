"""Shared helpers for the corpus operators, built on native DataFrame operations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from tabloom.functions.sql import names, quote_identifier
from tabloom.operators.execution import null_safe_join
from tabloom.session import ensure_checkpoint_dir, task_count

SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": 16 << 20,
}
SIEVE_WORDS = 1 << 20
LONG_ROWS_PER_BATCH = 128

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_READER_BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize"


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Return a composite key of id and text hash. Only duplicates share it, even if ids are null or reused."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64(text()).alias("text_hash")
    )


def pack_row(docs: DataFrame, carry: Sequence[str] | None = None) -> Column:
    """Pack the ``carry`` columns (default: all) into a ``row`` struct to avoid collisions with temporary columns."""
    return struct(*names(docs.columns if carry is None else carry)).alias("row")


def unpack_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct and append result columns, replacing passthrough columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(
            col(f"row.{quote_identifier(name)}").alias(name)
            for name in passthrough_cols
        ),
        *(column.alias(name) for name, column in result_cols.items()),
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared checkpoint directory. It can be deleted when the application ends."""
    return f"{ensure_checkpoint_dir(spark)}/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files after each write instead of waiting for garbage collection."""
    return _temporary_conf(spark, _SHUFFLE_CLEANUP, "true")


def small_reader_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Parquet reader batch size. Spark limits batches by row count, regardless of array sizes."""
    return _temporary_conf(
        spark,
        _READER_BATCH_ROWS,
        str(min(LONG_ROWS_PER_BATCH, int(spark.conf.get(_READER_BATCH_ROWS)))),
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet in shared storage, so it survives executor loss and allows column pruning."""
    spark = df.sparkSession
    path = scratch_path(spark, "scratch")
    with eager_shuffle_cleanup(spark):
        df.write.options(**SCRATCH_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def flag_candidate_rows(
    rows: DataFrame, key: Column, wanted: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose ``key`` may be in the single-column DataFrame ``wanted``, without shuffling ``rows``.

    Keys are hashed into a bitmap of at most ``SIEVE_WORDS`` words, which bounds the broadcast size. There are no
    false negatives, but callers must tolerate false positives, whose rate grows with the number of keys.
    """

    def hash_to_bit(value: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(value)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
        )
        return pmod(shiftright(key_hash, 6), SIEVE_WORDS), bit_mask

    word_index, bit_mask = hash_to_bit(wanted[0])
    bitmap = wanted.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    word_index, bit_mask = hash_to_bit(key)
    return (
        rows.join(broadcast(bitmap), word_index == col("_word"), "left")
        .withColumn(
            flag_col, coalesce(col("_bits").bitwiseAND(bit_mask) != 0, lit(False))
        )
        .drop("_word", "_bits")
    )


def deterministic_uniform(*key: Column) -> Column:
    """Hash the key to a uniform value in the open interval (0, 1), reproducible across retries and reruns."""
    return (shiftrightunsigned(xxhash64(*key), 12) + 0.5) / float(1 << 52)


def running_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``value``, including the current row, within groups of any size.

    Rows are evenly range-partitioned and the window runs within each partition. Only a partition's first group can
    start in an earlier partition, so the broadcast table of offsets has at most one row per partition.
    """
    keyed = rows.withColumns({"_order": sort_key, "_value": value})
    partitioned = keyed.repartitionByRange(
        task_count(rows.sparkSession), *group_cols, "_order"
    )
    with_partition_id = stored(partitioned.withColumn("_range", spark_partition_id()))
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_partition_id.groupBy("_range", *group_cols)
        .agg(F.sum("_value").alias("_value"))
        .select(
            "_range", *group_cols, F.sum("_value").over(offset_window).alias("_carry")
        )
        .where("_carry IS NOT NULL")
    )
    local_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy("_order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = with_partition_id.withColumn(
        name, F.sum("_value").over(local_window)
    )
    return (
        null_safe_join(local_totals, broadcast(offsets), ["_range", *group_cols])
        .withColumn(name, col(name) + coalesce("_carry", lit(0)))
        .drop("_order", "_value", "_range", "_carry")
    )


def find_weighted_cutoffs(rows: DataFrame, group_col: str) -> DataFrame:
    """Return each group's ``cut``: the ``key`` at which cumulative ``weight``, in key order, is closest to ``goal``.

    Rows with equal keys fall on the same side of the cutoff. A group is omitted if selecting no rows is closest.
    """
    key_weights = rows.groupBy(group_col, "key").agg(
        F.sum("weight").alias("weight"), F.max("goal").alias("goal")
    )
    totals = running_total(key_weights, [group_col], col("key"), col("weight"), "total")
    return (
        totals.where("total - weight / 2 <= goal")
        .groupBy(group_col)
        .agg(F.max("key").alias("cut"))
    )
