"""Holdout splits, cross-validation folds and random samples of exact sizes.

Where possible, an operator computes a few boundary keys per dataset and compares each row with them, which avoids
shuffling the full table. Randomness is a seeded hash of the row key, so it is stable across retries and reordering.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tabloom.functions.sql import array, literal, names, quote_identifier
from tabloom.operators.execution import attach_group_columns, checkpoint
from tabloom.operators.ordering import (
    RangePartitionedRows,
    range_partition_by_key,
    range_partition_by_random_key,
    random_sort_key,
)
from tabloom.operators.statistics import to_exact_fraction

DEFAULT_SEED = 42
HOLDOUT_FRACTION = 0.2


def mark_holdout(
    df: DataFrame,
    order_by: str,
    by: Sequence[str] = (),
    share: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Add ``is_holdout``, true for the last ``share`` of each dataset's rows (at least one row)."""
    keys_df = df.select(*names(by), quote_identifier(order_by))
    cutoffs_df = (
        range_partition_by_key(keys_df, order_by, by)
        .keys_at({"_first_held_out": f"n - {share_size(share)} + 1"})
        .drop("n")
    )
    marked_df = attach_group_columns(df, cutoffs_df, by).withColumn(
        "is_holdout", expr(f"{quote_identifier(order_by)} >= _first_held_out")
    )
    return marked_df.drop("_first_held_out")


def split_holdout(
    df: DataFrame,
    order_by: str,
    by: Sequence[str] = (),
    share: float = HOLDOUT_FRACTION,
) -> tuple[DataFrame, DataFrame]:
    """Return the training and holdout sets, holding out the last rows of each dataset."""
    marked_df = mark_holdout(df, order_by, by, share)
    return marked_df.where("NOT is_holdout").drop("is_holdout"), marked_df.where(
        "is_holdout"
    ).drop("is_holdout")


def share_size(share: float, total: str = "n") -> str:
    """Return SQL for the row count ``max(1, floor(total * share))``, using integer arithmetic."""
    fraction = to_exact_fraction(share)
    return f"greatest(1, {total} * {fraction.numerator} DIV {fraction.denominator})"


def assign_folds(
    df: DataFrame,
    key: str,
    by: Sequence[str] = (),
    folds: int = 5,
    shuffle: bool = True,
    seed: int = DEFAULT_SEED,
    stratify: str | None = None,
    output: str = "fold",
    n_rows: int = 0,
) -> DataFrame:
    """Add a 0-based fold number. The first ``n mod folds`` folds of a dataset get one extra row.

    Without ``shuffle`` the folds are contiguous in ``key`` order. With ``stratify``, each class in that column is also
    distributed as evenly as possible. ``n_rows``, if known, limits the rows sorted per task without affecting folds.
    """
    if folds < 2:
        raise ValueError("at least two folds are needed")
    if stratify and shuffle:
        return _assign_stratified_folds(
            range_partition_by_random_key(df, random_sort_key(key, seed), by, n_rows),
            stratify,
            folds,
            output,
        )
    group_columns = [*by, stratify] if stratify else by
    sort_expr = random_sort_key(key, seed) if shuffle else quote_identifier(key)
    partitioned = (
        range_partition_by_random_key(df, sort_expr, group_columns)
        if shuffle
        else range_partition_by_key(df, key, group_columns)
    )
    fold_starts = {
        f"_start_{fold}": f"n DIV {folds} * {fold} + least(n % {folds}, {fold}) + 1"
        for fold in range(1, folds)
    }
    fold_expr = " + ".join(f"IF({sort_expr} >= {start}, 1, 0)" for start in fold_starts)
    return (
        attach_group_columns(
            df, partitioned.keys_at(fold_starts).drop("n"), group_columns
        )
        .withColumn(output, expr(fold_expr))
        .drop(*fold_starts)
    )


def _assign_stratified_folds(
    shuffled: RangePartitionedRows, label_col: str, folds: int, output: str
) -> DataFrame:
    """Assign folds round-robin in class order, which balances both class counts and fold sizes."""
    by_class = replace(
        shuffled,
        rows=shuffled.rows.withColumn(
            "_range", struct(quote_identifier(label_col), "_range")
        ),
    )
    numbered_df = by_class.scan(running={output: "1L"}).table()
    return numbered_df.withColumn(
        output, expr(f"int(({quote_identifier(output)} - 1) % {folds})")
    )


def sample_rows(
    df: DataFrame, key: str, size: int, by: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample ``size`` rows per dataset, or all rows if it has fewer. ``n_rows`` is its full row count."""
    sort_expr = random_sort_key(key, seed)
    cutoffs_df = range_partition_by_random_key(df, sort_expr, by).keys_at(
        {"_last_drawn": f"least(n, {int(size)})"}
    )
    return (
        attach_group_columns(df, cutoffs_df.withColumnRenamed("n", "n_rows"), by)
        .where(f"{sort_expr} <= _last_drawn")
        .drop("_last_drawn")
    )


@dataclass(frozen=True)
class CellMask:
    """A random sample of cells. ``chosen`` maps each column to the SQL predicate selecting its cells from ``rows``."""

    rows: DataFrame
    key: str
    by: tuple[str, ...]
    chosen: Mapping[str, str]

    def blanked(self) -> DataFrame:
        """Return the table with the sampled cells set to null."""
        masked_columns = {
            column: expr(f"IF({predicate}, NULL, {quote_identifier(column)})")
            for column, predicate in self.chosen.items()
        }
        return self.rows.withColumns(masked_columns).drop("_cuts")

    def cells(self) -> DataFrame:
        """Return one row per sampled cell, numbered by ``pick_no`` in key order per dataset and column."""
        sampled_columns_expr = array(
            f"IF({predicate}, {literal(column)}, NULL)"
            for column, predicate in self.chosen.items()
        )
        cells_df = self.rows.selectExpr(
            *names(self.by),
            quote_identifier(self.key),
            f"explode({sampled_columns_expr}) AS column_name",
        )
        partitioned = range_partition_by_key(
            checkpoint(cells_df.where("column_name IS NOT NULL")),
            self.key,
            [*self.by, "column_name"],
        )
        return partitioned.scan(running={"pick_no": "1L"}).table()


def sample_cell_mask(
    df: DataFrame,
    key: str,
    rates: Mapping[str, float],
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> CellMask:
    """Sample exactly ``max(1, floor(n * rate))`` rows per dataset, independently for each column."""
    cells_df = df.selectExpr(
        *names(by),
        quote_identifier(key),
        f"explode(sequence(0, {len(rates) - 1})) AS _column",
    )
    partitioned = range_partition_by_random_key(
        cells_df, random_sort_key(key, seed, "_column"), [*by, "_column"]
    )
    column_cutoffs_df = partitioned.keys_at(
        {"_cut": f"{array(map(share_size, rates.values()))}[_column]"}
    )
    cutoffs_expr = array(
        f"max(IF(_column = {index}, _cut, NULL))" for index in range(len(rates))
    )
    cutoffs_df = column_cutoffs_df.groupBy(*names(by)).agg(
        expr(f"{cutoffs_expr} AS _cuts")
    )
    predicates = {
        column: f"{random_sort_key(key, seed, str(index))} <= _cuts[{index}]"
        for index, column in enumerate(rates)
    }
    return CellMask(
        attach_group_columns(df, cutoffs_df, by), key, tuple(by), predicates
    )
