"""Skew-aware joins to a per-group table, where one hot key may account for a large fraction of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tabloom.functions.sql import names, quote_identifier
from tabloom.operators.execution import is_small, null_safe_join
from tabloom.session import task_count

SALT_BUCKETS_PER_TASK = 4


def join_salted(
    df: DataFrame,
    groups_df: DataFrame,
    on: Sequence[str],
    size_col: str,
    salt_by: str,
    how: str = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that spreads hot keys over several tasks by salting them with a hash of ``salt_by``.

    ``groups_df`` is a materialised table with one row per join key. ``size_col``, read from it or from ``sizes`` if
    given, holds each key's row count in ``df``. Salt buckets are sized as a fixed fraction of all rows, so there are
    at most a few hot keys per task and their list is safe to broadcast.
    """
    sizes = groups_df if sizes is None else sizes
    total_rows = sizes.agg(F.sum(quote_identifier(size_col))).first()[0] or 0
    rows_per_bucket = (
        total_rows // (SALT_BUCKETS_PER_TASK * task_count(df.sparkSession)) + 1
    )
    bucket_counts_df = sizes.selectExpr(
        *names(on), f"ceil({quote_identifier(size_col)} / {rows_per_bucket}) AS _pieces"
    )
    hot_keys_df = broadcast(bucket_counts_df.where("_pieces > 1"))

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            null_safe_join(side_df, hot_keys_df, on)
            .withColumn("_salt", expr(salt_expr))
            .drop("_pieces")
        )

    salted_df = add_salt(df, f"pmod(xxhash64({salt_by}), coalesce(_pieces, 1L))")
    replicated_df = add_salt(
        groups_df, "explode(sequence(0L, coalesce(_pieces, 1L) - 1))"
    )
    return null_safe_join(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def join_skewed(
    df: DataFrame,
    groups_df: DataFrame,
    on: Sequence[str],
    size_col: str,
    salt_by: str,
    how: str = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Broadcast-join the materialised ``groups_df`` if its measured size allows; otherwise use :func:`join_salted`."""
    if is_small(groups_df):
        return null_safe_join(df, broadcast(groups_df), on, how)
    return join_salted(df, groups_df, on, size_col, salt_by, how, sizes)
