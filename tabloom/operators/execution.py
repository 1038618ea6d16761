"""Centralised helpers for data movement: size-checked broadcasts and collects, checkpointing and caching."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tabloom.functions.sql import to_columns, literal, quote_identifier
from tabloom.session import ensure_checkpoint_dir

SMALL_TABLE_ROWS = 200_000
SMALL_TABLE_BYTES = 32 << 20
MIN_TASK_ROWS, MAX_TASK_ROWS = 12_000, 750_000
MAX_CONCURRENT_JOBS = 6

Item = TypeVar("Item")
Result = TypeVar("Result")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint directory, so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lost blocks are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _value_bytes(value: str, kind: DataType, depth: int = 0) -> str:
    """Return SQL that estimates a value's in-memory size: 8 bytes plus any variable-length content."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        field_size_exprs = (
            _value_bytes(
                f"{value}.{quote_identifier(field.name)}", field.dataType, depth
            )
            for field in kind
        )
        return " + ".join(["8L", *field_size_exprs])
    if isinstance(kind, MapType):
        keys_size_sql = _value_bytes(
            f"map_keys({value})", ArrayType(kind.keyType), depth
        )
        return f"{keys_size_sql} + {_value_bytes(f'map_values({value})', ArrayType(kind.valueType), depth)}"
    if not isinstance(kind, ArrayType):
        return "8L"
    acc_var = f"total{depth}"
    item_var = f"item{depth}"
    item_size_sql = _value_bytes(item_var, kind.elementType, depth + 1)
    total_size_sql = f"aggregate({value}, 0L, ({acc_var}, {item_var}) -> {acc_var} + {item_size_sql})"
    return f"8L + greatest({f'8L * size({value})' if item_size_sql == '8L' else total_size_sql}, 0)"


def _row_bytes(df: DataFrame) -> str:
    """Return SQL that estimates the in-memory size of a row of ``df``, in bytes."""
    size_exprs = [
        _value_bytes(quote_identifier(field.name), field.dataType)
        for field in df.schema
    ]
    return " + ".join(
        [
            f"{8 * size_exprs.count('8L')}L",
            *(size_sql for size_sql in size_exprs if size_sql != "8L"),
        ]
    )


def is_small(df: DataFrame) -> bool:
    """Return whether a materialised DataFrame is within the row and byte limits, measuring it on the executors."""
    return _within_limits(*df.agg(*_sizes(df)).first())


def _sizes(df: DataFrame) -> list[Column]:
    return to_columns(
        ["count(*) AS n_rows", f"coalesce(sum({_row_bytes(df)}), 0) AS n_bytes"]
    )


def _within_limits(n_rows: int, n_bytes: int) -> bool:
    return n_rows <= SMALL_TABLE_ROWS and n_bytes <= SMALL_TABLE_BYTES


def fetch_if_small(df: DataFrame) -> pa.Table | None:
    """Collect a DataFrame as an Arrow table, or return ``None`` if it exceeds the row or byte limit.

    The leading rows are measured in a single task first, so an oversized DataFrame sends only one row to the driver.
    """
    window_sql = "OVER (PARTITION BY _task)"
    is_small_sql = f"count(*) {window_sql} <= {SMALL_TABLE_ROWS} AND sum(_bytes) {window_sql} <= {SMALL_TABLE_BYTES} AS _small"
    head = (
        df.limit(SMALL_TABLE_ROWS + 1)
        .selectExpr(
            "*", f"{_row_bytes(df)} AS _bytes", "spark_partition_id() % 1 AS _task"
        )
        .selectExpr("* EXCEPT (_bytes, _task)", is_small_sql)
        .where("_small OR monotonically_increasing_id() = 0")
        .toArrow()
    )
    return head.drop_columns("_small") if all(head["_small"][:1].to_pylist()) else None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint and measure one side of a join in a single pass, and broadcast it if it is within the size limits.

    A larger DataFrame falls back to a shuffle join; see :mod:`tabloom.operators.skew` for skewed join keys.
    """
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, *_sizes(df)))
    return (
        broadcast(checkpointed_df)
        if _within_limits(**observation.get)
        else checkpointed_df
    )


def collect_small(df: DataFrame, description: str) -> list[dict[str, Any]]:
    """Collect settings or model parameters to the driver, raising ``ValueError`` if they exceed the size limits."""
    table = fetch_if_small(df)
    if table is None:
        raise ValueError(
            f"more than {SMALL_TABLE_ROWS} {description}, or too large ones; process them in several runs"
        )
    return table.to_pylist()


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples. Spark knows its exact size and needs no Python worker to read it."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality."""
    key_aliases = {column: f"_key_{index}" for index, column in enumerate(on)}
    condition = " AND ".join(
        f"{quote_identifier(column)} <=> {alias}"
        for column, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def attach_group_columns(
    df: DataFrame, per_group_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's row in ``per_group_df``. If ``by`` is empty, add the values as literals."""
    if by:
        return null_safe_join(df, broadcast_if_small(per_group_df), by)
    row = per_group_df.first() or dict.fromkeys(per_group_df.columns)
    return df.withColumns(
        {
            field.name: expr(literal(row[field.name])).cast(field.dataType)
            for field in per_group_df.schema.toNullable()
        }
    )


def spread(
    df: DataFrame, key: str, n_rows: int | None = None, uses_per_row: float = 1
) -> DataFrame:
    """Repartition a scan of a few small files across the available cores. A large table is returned without a shuffle.

    If ``n_rows`` is given, parallelism is capped so that the work (``n_rows * uses_per_row``) justifies the task
    overhead, and a table with an oversized partition is repartitioned into smaller ones.
    """
    n_tasks = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_rows is not None:
        if n_rows > MAX_TASK_ROWS and (
            n_rows > MAX_TASK_ROWS * n_partitions or _max_split_rows(df) > MAX_TASK_ROWS
        ):
            return df.repartition(
                max(n_tasks, 2 * n_rows // MAX_TASK_ROWS), quote_identifier(key)
            )
        n_tasks = min(n_tasks, max(2, int(n_rows * uses_per_row) // MIN_TASK_ROWS))
    # Spark creates one split per core even for a single file, but only splits that start a row group get any rows.
    has_enough_partitions = n_partitions > n_tasks or (
        n_partitions == n_tasks and not 0 < len(df.inputFiles()) < n_tasks
    )
    return (
        df if has_enough_partitions else df.repartition(n_tasks, quote_identifier(key))
    )


def _max_split_rows(df: DataFrame) -> int:
    """Return the row count of the largest split. A large row group spans many splits but is read entirely by one."""
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0] or 0


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently to keep executors busy between stages."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]
