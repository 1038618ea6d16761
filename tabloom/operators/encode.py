"""One-hot encoding: as boolean columns, as one array per row, or as an index into a vocabulary of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabloom.functions.sql import literal, names, quote_identifier
from tabloom.operators.execution import attach_group_columns, collect_small
from tabloom.operators.ordering import range_partition_by_key
from tabloom.operators.skew import join_skewed
from tabloom.operators.statistics import value_counts

# Placeholders for null and the empty string in indicator names.
NULL_VALUE = "nan"
EMPTY_VALUE = "__NA__"


def indicator_name(column: str) -> str:
    """Return SQL for the name of a row's active indicator, ``<column>_<value>``."""
    value_sql = f"string({quote_identifier(column)})"
    suffix_sql = f"CASE WHEN {value_sql} IS NULL THEN '{NULL_VALUE}' WHEN {value_sql} = '' THEN '{EMPTY_VALUE}' ELSE {value_sql} END"
    return f"concat({literal(column + '_')}, {suffix_sql})"


def indicator_names(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return each column's sorted indicator names, so that new data can be encoded consistently."""
    counts_df = value_counts(df, {column: indicator_name(column) for column in columns})
    rows = collect_small(counts_df, "indicator columns")
    return {
        column: sorted(row["value"] for row in rows if row["column_name"] == column)
        for column in columns
    }


def one_hot(
    df: DataFrame,
    columns: Sequence[str],
    vocabulary: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Drop ``columns`` and append one boolean column per value. Out-of-vocabulary values encode as all false."""
    vocabulary = vocabulary or indicator_names(df, columns)
    passthrough_columns = [column for column in df.columns if column not in columns]
    indicators = [(name, column) for column in columns for name in vocabulary[column]]
    lowercase_names = [
        name.lower()
        for name in (*passthrough_columns, *(name for name, _ in indicators))
    ]
    if (
        len(set(lowercase_names)) < len(lowercase_names)
        and df.sparkSession.conf.get("spark.sql.caseSensitive") != "true"
    ):
        raise ValueError(
            "indicator names collide when case is ignored; use one_hot_arrays or spark.sql.caseSensitive"
        )
    indicator_exprs = (
        f"{indicator_name(column)} = {literal(name)} AS {quote_identifier(name)}"
        for name, column in indicators
    )
    return df.selectExpr(*names(passthrough_columns), *indicator_exprs)


def collect_vocabularies(
    df: DataFrame, name_sql: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each dataset's distinct values of ``name_sql`` into a sorted ``indicator_names`` array."""
    return df.groupBy(*names(by)).agg(
        expr(f"sort_array(collect_set({name_sql})) AS indicator_names")
    )


def one_hot_arrays(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Add each dataset's sorted ``indicator_names`` and each row's corresponding boolean ``indicators``."""
    named_df = df.withColumn("_own", expr(indicator_name(column)))
    with_vocabulary_df = attach_group_columns(
        named_df, collect_vocabularies(named_df, "_own", by), by
    )
    return with_vocabulary_df.withColumn(
        "indicators", expr("transform(indicator_names, _name -> _name = _own)")
    ).drop("_own")


def fit_vocabulary(df: DataFrame, value_sql: str, by: Sequence[str] = ()) -> DataFrame:
    """Assign zero-based indices to each dataset's distinct non-null values of ``value_sql``, in code point order.

    The vocabulary is a DataFrame of ``name``, ``position``, ``size`` and ``count``, so it can be as large as the data.
    """
    named_df = df.selectExpr(*names(by), f"{value_sql} AS name").where(
        "name IS NOT NULL"
    )
    indexed_df = range_partition_by_key(
        named_df.groupBy(*names(by), "name").count(), "name", by
    ).numbered("position", "size")
    return indexed_df.withColumn("position", expr("position - 1"))


def apply_vocabulary(
    df: DataFrame, value_sql: str, vocabulary_df: DataFrame, output: str, key_sql: str
) -> DataFrame:
    """Add the vocabulary index of each row's ``value_sql``, or null for out-of-vocabulary values.

    If the vocabulary is too large to broadcast, rows with frequent values are salted by ``key_sql`` to avoid skew.
    """
    by = [
        column
        for column in vocabulary_df.columns
        if column not in ("name", "position", "size", "count")
    ]
    lookup_df = vocabulary_df.selectExpr(
        *names(by),
        "name AS _name",
        "count AS _count",
        f"position AS {quote_identifier(output)}",
    )
    named_df = df.withColumn("_name", expr(value_sql))
    return join_skewed(named_df, lookup_df, [*by, "_name"], "_count", key_sql).drop(
        "_name", "_count"
    )
