"""Matrix aggregates: each task reduces its partition with NumPy, and only the small partial results are merged.

Intended for statistics whose size is quadratic in the number of columns, where one matrix product per block of rows
replaces hundreds of SQL aggregates.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tabloom.functions.sql import names
from tabloom.operators.execution import SMALL_TABLE_BYTES, collect_small
from tabloom.session import task_count

# Maximum number of partial results per group that a single task merges.
FAN_IN = 256
# Output column of :func:`pack_blocks`, which can be summarised in place of an array of values.
BLOCK_COLUMN = "block"

GroupKey = tuple
SummariseFn = Callable[[GroupKey, np.ndarray], np.ndarray]
MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix, with nulls as NaN."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def with_group_keys(
    source: pa.Table, keys: Sequence[str], columns: Mapping[str, np.ndarray | pa.Array]
) -> pa.Table:
    """Build a group's output table, repeating the group's key columns from its input."""
    first_row_indices = np.zeros(len(next(iter(columns.values()))), dtype=np.int32)
    return pa.table(
        {
            **{key: source[key].slice(0, 1).take(first_row_indices) for key in keys},
            **columns,
        }
    )


def keyed_schema(df: DataFrame, keys: Sequence[str], fields_ddl: str) -> StructType:
    """Return the output schema of :func:`with_group_keys`: the key columns of ``df``, then the DDL fields."""
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(fields_ddl)]
    )


def pack_blocks(df: DataFrame, values_sql: str, by: Sequence[str] = ()) -> DataFrame:
    """Pack the array expression ``values_sql`` into one serialised ``BLOCK_COLUMN`` matrix per group and Arrow batch.

    Converting rows to NumPy value by value costs more than most summaries. Caching blocks avoids repeating it per pass.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys, blocks = zip(*_iter_blocks(batch, by))
            key_arrays = [
                pa.array(column, batch.schema.field(key).type)
                for key, column in zip(by, zip(*keys))
            ]
            yield pa.record_batch(
                [*key_arrays, pa.array(map(_serialise_summary, blocks), pa.binary())],
                [*by, BLOCK_COLUMN],
            )

    return df.selectExpr(*names(by), f"{values_sql} AS _values").mapInArrow(
        pack_partition, keyed_schema(df, by, f"{BLOCK_COLUMN} BINARY")
    )


def summarise_groups(
    df: DataFrame,
    values_sql: str,
    by: Sequence[str],
    summarise: SummariseFn,
    merge: MergeFn,
) -> DataFrame:
    """Reduce the array expression ``values_sql`` to one ``summary`` per group, read with :func:`deserialise_summary`.

    ``summarise`` takes a group key and a block of the group's rows, and ``merge`` combines two partial results.
    """
    return _merge_partials(
        _compute_partials(df, values_sql, by, summarise, merge),
        by,
        merge,
        _max_task_count(df),
    )


def collect_summaries(
    df: DataFrame,
    values_sql: str,
    by: Sequence[str],
    summarise: SummariseFn,
    merge: MergeFn,
    n_elements: int,
) -> dict[GroupKey, np.ndarray]:
    """Like :func:`summarise_groups`, but collect the summaries to the driver by group key, for model fitting.

    ``n_elements`` is the total size of all groups' summaries. It determines up front whether the partial results can
    be collected directly or must first be merged on the executors.
    """
    partials_df = _compute_partials(df, values_sql, by, summarise, merge)
    n_tasks = _max_task_count(df)
    if 8 * n_elements * n_tasks <= SMALL_TABLE_BYTES:
        rows = partials_df.toArrow().to_pylist()
    else:
        rows = collect_small(
            _merge_partials(partials_df, by, merge, n_tasks), "model summaries"
        )
    return _merge_by_key(
        (
            (tuple(row[key] for key in by), deserialise_summary(row["summary"]))
            for row in rows
        ),
        merge,
    )


def deserialise_summary(summary: bytes) -> np.ndarray:
    """Deserialise a binary ``summary`` value into a NumPy array."""
    return np.load(io.BytesIO(summary))


def _max_task_count(df: DataFrame) -> int:
    """Bound the number of partial results. With one task per split, per-task input does not grow with the table."""
    return max(task_count(df.sparkSession), df.rdd.getNumPartitions())


def _iter_blocks(
    batch: pa.RecordBatch, by: Sequence[str]
) -> Iterator[tuple[GroupKey, np.ndarray]]:
    """Yield (group key, matrix) pairs from a batch's ``_values``, which holds either arrays or packed blocks."""
    values = batch["_values"]
    if pa.types.is_nested(values.type):
        matrix = to_matrix(values)
        for key, row_indices in iter_group_indices(batch, by):
            yield key, matrix[row_indices]
    else:
        for row_index, block in enumerate(values):
            yield tuple(
                batch[key][row_index].as_py() for key in by
            ), deserialise_summary(block.as_py())


def _compute_partials(
    df: DataFrame,
    values_sql: str,
    by: Sequence[str],
    summarise: SummariseFn,
    merge: MergeFn,
) -> DataFrame:
    def summarise_batch(batch: pa.RecordBatch) -> Iterator[tuple[GroupKey, np.ndarray]]:
        for key, block in _iter_blocks(batch, by):
            yield key, summarise(key, block)

    return _reduce_per_task(
        df.selectExpr(*names(by), f"{values_sql} AS _values"),
        by,
        summarise_batch,
        merge,
    )


def _merge_partials(
    partials_df: DataFrame, by: Sequence[str], merge: MergeFn, n_partials: int
) -> DataFrame:
    """Tree-reduce up to ``n_partials`` results per group, so that no task reads more than ``FAN_IN`` per group."""

    def read_partials(batch: pa.RecordBatch) -> Iterator[tuple[GroupKey, np.ndarray]]:
        for row in batch.to_pylist():
            yield tuple(row[key] for key in by), deserialise_summary(row["summary"])

    while n_partials > 1:
        n_partials = -(-n_partials // FAN_IN)
        salted_df = partials_df.withColumn(
            "_lane", expr(f"spark_partition_id() % {n_partials}")
        )
        partials_df = _reduce_per_task(
            salted_df.repartition(*names(by), "_lane"), by, read_partials, merge
        )
    return partials_df


def _reduce_per_task(
    df: DataFrame,
    by: Sequence[str],
    read_batch: Callable[[pa.RecordBatch], Iterator[tuple[GroupKey, np.ndarray]]],
    merge: MergeFn,
) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[GroupKey, np.ndarray] = {}
        for batch in filter(len, batches):
            _merge_by_key(read_batch(batch), merge, summaries)
            key_types = [batch.schema.field(key).type for key in by]
        if summaries:
            key_arrays = [
                pa.array(column, key_type)
                for column, key_type in zip(zip(*summaries), key_types)
            ]
            yield pa.record_batch(
                [
                    *key_arrays,
                    pa.array(map(_serialise_summary, summaries.values()), pa.binary()),
                ],
                [*by, "summary"],
            )

    return df.mapInArrow(reduce_partition, keyed_schema(df, by, "summary BINARY"))


def iter_group_indices(
    batch: pa.RecordBatch, by: Sequence[str]
) -> Iterator[tuple[GroupKey, np.ndarray | slice]]:
    """Yield the key and row indices of each group in a batch."""
    if not by:
        yield (), slice(None)
        return
    codes = np.array(
        [batch[key].dictionary_encode(null_encoding="encode").indices for key in by]
    )
    order = np.lexsort(codes)
    for row_indices in np.split(
        order, np.flatnonzero(np.diff(codes[:, order]).any(axis=0)) + 1
    ):
        yield tuple(batch[key][row_indices[0]].as_py() for key in by), row_indices


def _merge_by_key(
    partials: Iterable[tuple[GroupKey, np.ndarray]],
    merge: MergeFn,
    summaries: dict[GroupKey, np.ndarray] | None = None,
) -> dict[GroupKey, np.ndarray]:
    summaries = {} if summaries is None else summaries
    for key, partial in partials:
        summaries[key] = merge(summaries[key], partial) if key in summaries else partial
    return summaries


def _serialise_summary(summary: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, summary)
    return buffer.getvalue()
