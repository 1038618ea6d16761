"""Row numbers, running sums, lag/lead values and order statistics for groups of any size.

A window partitioned by group sorts each group in one task, even if it holds a third of the table. To avoid this skew,
rows are first range-partitioned by sort key into ranges of similar size. Windows run within one range of one group,
and a small table of per-range aggregates supplies the values from preceding and following ranges.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from heapq import nlargest
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, spark_partition_id, xxhash64
from pyspark.sql.types import IntegralType, NumericType

from tabloom.functions.sql import (
    array,
    to_columns,
    literal,
    to_named_columns,
    names,
    partition_by,
    quote_identifier,
)
from tabloom.operators.execution import checkpoint, broadcast_if_small
from tabloom.session import task_count

RANGES_PER_TASK = 4
MAX_RANGES = 1 << 16
# Target rows per sort task when the row count is known.
SORT_TASK_ROWS = 400_000
# Maximum number of key intervals in a pushdown filter. Beyond this, the closest intervals are merged.
MAX_STRETCHES = 16

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows with a sort key ``_order``, unique within their group, and the ``_range`` that it falls in.

    For integer keys, range ``r`` spans ``splits[r]`` to ``splits[r + 1]``. The ranges are sorted in ``n_tasks`` tasks
    if that exceeds the session's task count.
    """

    rows: DataFrame
    by: tuple[str, ...]
    splits: tuple[float, ...] = ()
    n_tasks: int = 0

    def where(self, condition: str) -> RangePartitionedRows:
        """Filter the rows, preserving their range assignments."""
        return replace(self, rows=self.rows.where(condition))

    def table(self) -> DataFrame:
        """Return the rows without the ordering columns."""
        return self.rows.drop("_order", "_range")

    def numbered(self, number: str = "row_no", size: str = "n_rows") -> DataFrame:
        """Add the 1-based row number within each group and the group's row count."""
        return self.scan(running={number: "1L"}, totals={size: "1L"}).table()

    def scan(
        self,
        running: Mapping[str, str] | None = None,
        totals: Mapping[str, str] | None = None,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> RangePartitionedRows:
        """Add window columns with one shuffle. Each argument maps output column names to SQL expressions.

        ``running`` sums up to and including the current row, and ``totals`` over the whole group. ``previous`` and
        ``following`` give the nearest non-null value before or after the row, at any distance.
        """
        keyed_df = self.rows.withColumn("_cell", F.expr(self._cell))
        local_window = "PARTITION BY _cell ORDER BY _order"
        if self.n_tasks > task_count(keyed_df.sparkSession):
            # Windows normalise floating-point keys, so repartitioning on the raw keys would cause a second shuffle.
            keyed_df = keyed_df.withColumn("_cell_hash", xxhash64("_cell")).repartition(
                self.n_tasks, "_cell_hash"
            )
            local_window = "PARTITION BY _cell_hash, _cell ORDER BY _order"
        group_window = f"{self._per_group} ORDER BY _range"
        range_aggs = []
        carry_exprs = []
        local_exprs = {}
        output_exprs = {}
        for name, expr in (running or {}).items():
            carry_col = quote_identifier(f"_carry_{name}")
            range_aggs.append(f"sum({expr}) AS {carry_col}")
            carry_exprs.append(
                f"sum({carry_col}) OVER ({group_window} {_PRECEDING_ROWS_FRAME}) AS {carry_col}"
            )
            local_exprs[name] = (
                f"sum({expr}) OVER ({local_window} ROWS UNBOUNDED PRECEDING)"
            )
            output_exprs[name] = f"{quote_identifier(name)} + coalesce({carry_col}, 0)"
        for name, expr in (totals or {}).items():
            carry_col = quote_identifier(f"_carry_{name}")
            range_aggs.append(f"sum({expr}) AS {carry_col}")
            carry_exprs.append(
                f"sum({carry_col}) OVER ({self._per_group}) AS {carry_col}"
            )
            output_exprs[name] = carry_col
        for exprs, boundary_agg, direction in (
            (previous, "max_by", "ASC"),
            (following, "min_by", "DESC"),
        ):
            for name, expr in (exprs or {}).items():
                carry_col = quote_identifier(f"_carry_{name}")
                range_aggs.append(
                    f"{boundary_agg}({expr}, IF(({expr}) IS NULL, NULL, _order)) AS {carry_col}"
                )
                carry_exprs.append(
                    f"last({carry_col}, true) OVER ({group_window} {direction} {_PRECEDING_ROWS_FRAME}) AS {carry_col}"
                )
                local_exprs[name] = (
                    f"last({expr}, true) OVER ({local_window} {direction} {_PRECEDING_ROWS_FRAME})"
                )
                output_exprs[name] = f"coalesce({quote_identifier(name)}, {carry_col})"

        carry_df = self._ranges(range_aggs).selectExpr(
            f"{self._cell} AS _cell", *carry_exprs
        )
        result_df = (
            keyed_df.withColumns(to_named_columns(local_exprs))
            .join(carry_df, "_cell")
            .withColumns(to_named_columns(output_exprs))
            .drop(*carry_df.columns, "_cell_hash")
        )
        return replace(self, rows=result_df)

    def keys_at(self, ranks: Mapping[str, str], weight: str = "1L") -> DataFrame:
        """Return one row per group with its size ``n`` and, per entry of ``ranks``, the sort key at that rank.

        Each rank is a 1-based SQL expression over ``n`` and the grouping columns; an out-of-bounds rank gives null.
        Each row counts ``weight`` times. Only ranges containing a requested rank are shuffled and sorted, and for
        files stored in key order the second read skips data outside those ranges.
        """
        targets_df = broadcast_if_small(
            self._ranges([f"sum({weight}) AS _size"])
            .selectExpr(
                "*",
                f"sum(_size) OVER ({self._per_group}) AS n",
                f"coalesce(sum(_size) OVER ({self._per_group} ORDER BY _range {_PRECEDING_ROWS_FRAME}), 0) AS _before",
            )
            .withColumn(
                "_ranks", F.expr(array(f"bigint({rank})" for rank in ranks.values()))
            )
            .where(
                "exists(_ranks, rank -> least(greatest(rank, 1), n) - _before BETWEEN 1 AND _size)"
            )
            .selectExpr(f"{self._cell} AS _cell", "n", "_before", "_ranks")
        )
        # Groups tend to share a few target ranges, and pre-filtering on those is far cheaper than the join.
        range_ids = sorted(targets_df.agg(collect_set("_cell._range")).first()[0])
        range_filter = (
            f"({self._stretches(range_ids)}) AND _range IN ({', '.join(map(str, range_ids))})"
            if range_ids
            else "false"
        )
        candidates_df = (
            self.rows.where(range_filter)
            .selectExpr(
                *names(self.by),
                "_order",
                f"{weight} AS _weight",
                f"{self._cell} AS _cell",
            )
            .join(targets_df, "_cell")
            .withColumn(
                "_last",
                F.expr(
                    "_before + sum(_weight) OVER (PARTITION BY _cell ORDER BY _order)"
                ),
            )
        )
        rank_aggs = [
            f"min(IF(_ranks[{index}] BETWEEN _before + 1 AND _last, _order, NULL)) AS {quote_identifier(name)}"
            for index, name in enumerate(ranks)
        ]
        return candidates_df.groupBy(*names(self.by), "n").agg(*to_columns(rank_aggs))

    def _stretches(self, range_ids: Sequence[int]) -> str:
        """Return a pushdown predicate on the sort key that covers all rows in the sorted ``range_ids``."""
        if not self.splits:
            return "true"
        breaks = nlargest(
            MAX_STRETCHES - 1,
            range(1, len(range_ids)),
            key=lambda i: range_ids[i] - range_ids[i - 1],
        )
        return " OR ".join(
            _key_bounds_sql(
                self.splits[range_ids[start]], self.splits[range_ids[end - 1] + 1]
            )
            for start, end in pairwise([0, *sorted(breaks), len(range_ids)])
        )

    def _ranges(self, aggregates: Sequence[str]) -> DataFrame:
        return self.rows.groupBy(*names(self.by), "_range").agg(*to_columns(aggregates))

    @property
    def _cell(self) -> str:
        """The (range, group) key. Structs match on null fields, and one key lets window and join share a shuffle."""
        return f"struct({', '.join(['_range', *names(self.by)])})"

    @property
    def _per_group(self) -> str:
        """The window partition clause for a group's per-range aggregates.

        Ungrouped data uses one small partition by design; a dummy key suppresses Spark's unpartitioned window warning.
        """
        return partition_by(self.by) or "PARTITION BY hash(_range) % 1"


def _key_bounds_sql(low: float, high: float) -> str:
    """Return SQL that bounds an integer key. The bounds are widened because bucketing rounds keys to doubles."""
    min_key = math.ceil(max(math.nextafter(low, -math.inf), -(1 << 63)))
    max_key = math.floor(min(math.nextafter(high, math.inf), (1 << 63) - 1))
    return f"_order >= {min_key}L AND _order <= {max_key}L"


def get_range_count(df: DataFrame) -> int:
    """Return the number of ranges to use: a few per task, so that hash partitioning balances the load."""
    return min(MAX_RANGES, RANGES_PER_TASK * task_count(df.sparkSession))


def range_partition_by_key(
    df: DataFrame, key: str, by: Sequence[str] = ()
) -> RangePartitionedRows:
    """Range-partition each group by the column ``key``, which must be non-null and unique within the group.

    Numeric keys are bucketed at approximate quantiles embedded in the plan, so a recomputed task gets the same
    ranges. Other types, such as strings or composite struct keys, are repartitioned by range and checkpointed.
    """
    keyed_df = df.withColumn("_order", F.expr(quote_identifier(key)))
    if not isinstance(df.schema[key].dataType, NumericType):
        ranged_df = keyed_df.repartitionByRange(*names(by), "_order").withColumn(
            "_range", spark_partition_id()
        )
        return RangePartitionedRows(checkpoint(ranged_df), tuple(by))
    n_ranges = get_range_count(df)
    quantiles = keyed_df.approxQuantile(
        "_order", [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    splits = [
        -math.inf,
        *sorted(
            {quantile for quantile in quantiles if math.isfinite(quantile)} or {0.0}
        ),
        math.inf,
    ]
    ranged_df = Bucketizer(
        splits=splits, inputCol="_order", outputCol="_range"
    ).transform(keyed_df)
    is_integral = isinstance(df.schema[key].dataType, IntegralType)
    return RangePartitionedRows(
        ranged_df.withColumn("_range", F.expr("int(_range)")),
        tuple(by),
        tuple(splits) if is_integral else (),
    )


def random_sort_key(key: str, seed: int, stream: str = "''") -> str:
    """Return SQL for a pseudorandom sort key. Each value of ``stream`` gives an independent order.

    It hashes the row's unique key, so it is deterministic across runs, retries and input orderings.
    """
    return f"xxhash64({literal(seed)}, {stream}, {quote_identifier(key)})"


def range_partition_by_random_key(
    df: DataFrame, sort_expr: str, by: Sequence[str] = (), n_rows: int = 0
) -> RangePartitionedRows:
    """Range-partition each group by a :func:`random_sort_key`. Hashes are uniform, so their top bits give the range.

    When ``n_rows`` is known, a larger table gets more ranges and tasks rather than larger ones.
    """
    n_tasks = math.ceil(n_rows / SORT_TASK_ROWS)
    bits = (
        max(get_range_count(df), min(RANGES_PER_TASK * n_tasks, MAX_RANGES)) - 1
    ).bit_length()
    ranged_df = df.withColumn("_order", F.expr(sort_expr)).withColumn(
        "_range", F.expr(f"int(shiftright(_order, {64 - bits}))")
    )
    return RangePartitionedRows(ranged_df, tuple(by), n_tasks=n_tasks)


def top_n_per_group(
    df: DataFrame, sort_expr: str, count: int, by: Sequence[str], number: str
) -> DataFrame:
    """Keep and number each group's first ``count`` rows. Spark applies the limit per task before the shuffle."""
    ranked_df = df.withColumn(
        number, F.expr(f"row_number() OVER ({partition_by(by)} ORDER BY {sort_expr})")
    )
    return ranked_df.where(f"{quote_identifier(number)} <= {int(count)}")
