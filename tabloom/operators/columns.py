"""Select, cast and align DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from tabloom.functions.sql import (
    array,
    literal,
    literal_array,
    mean,
    to_named_columns,
    names,
    number,
    quote_identifier,
)

NUMBER = "number"
CATEGORY = "category"
INDICATOR_SUFFIX = "_indicator"


def column_kind(data_type: DataType) -> str:
    """Return ``number`` for numeric and boolean types, ``category`` for strings, and the type name otherwise."""
    if isinstance(data_type, (NumericType, BooleanType)):
        return NUMBER
    return CATEGORY if isinstance(data_type, StringType) else data_type.simpleString()


def columns_of_kind(
    df: DataFrame, kind: str, candidates: Iterable[str] | None = None
) -> list[str]:
    """Return the columns of the given kind, optionally restricted to the ``candidates`` that exist in ``df``."""
    kinds = {field.name: column_kind(field.dataType) for field in df.schema}
    return [
        column
        for column in (kinds if candidates is None else candidates)
        if kinds.get(column) == kind
    ]


def resolve_columns(
    df: DataFrame,
    columns: Sequence[str] | None,
    kind: str | None = None,
    exclude: Iterable[str] = (),
) -> list[str]:
    """Return the requested columns that exist or, if none are requested, all columns of ``kind`` not in ``exclude``."""
    if columns:
        return [column for column in dict.fromkeys(columns) if column in df.columns]
    excluded = set(exclude)
    return [
        column
        for column in (columns_of_kind(df, kind) if kind else df.columns)
        if column not in excluded
    ]


def require_columns(df: DataFrame, *columns: str) -> None:
    """Fail fast with a ``ValueError`` that lists any required columns missing from ``df``."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise ValueError(
            f"the table has no column {', '.join(map(repr, missing_columns))}"
        )


def coerce_numeric(
    df: DataFrame, columns: Iterable[str], default: float | None = None
) -> DataFrame:
    """Cast columns to double, using ``default`` for null, NaN, non-numeric strings and missing columns."""
    default_sql = f"double({literal(default)})"
    cast_exprs = {
        column: (
            f"coalesce({number(column)}, {default_sql})"
            if column in df.columns
            else default_sql
        )
        for column in columns
    }
    return df.withColumns(to_named_columns(cast_exprs))


def active_indicators(df: DataFrame, categorical_columns: Iterable[str]) -> str:
    """Return SQL for the array of indicator names that are true in a row, such as ``holiday_weekday``.

    Columns encoded by a recipe use their stored indicator name; for plain strings it is derived from the value.
    """
    indicator_exprs = []
    for column in categorical_columns:
        derived_name_sql = (
            f"concat({literal(column + '_')}, {quote_identifier(column)})"
        )
        encoded_column = column + INDICATOR_SUFFIX
        indicator_exprs.append(
            f"coalesce({quote_identifier(encoded_column)}, {derived_name_sql})"
            if encoded_column in df.columns
            else derived_name_sql
        )
    return f"CAST({array(indicator_exprs)} AS ARRAY<STRING>)"


def feature_values(
    df: DataFrame, features: Sequence[str], fills: Mapping[str, float] | None = None
) -> list[str]:
    """Return a SQL expression for each training feature, regardless of which columns ``df`` has.

    A numeric column evaluates to its value, or its fill value if missing. ``<column>_<value>`` evaluates to 1 or 0 for
    a string column. Any other feature is 0.
    """
    numeric_columns = set(columns_of_kind(df, NUMBER))
    categorical_columns = columns_of_kind(df, CATEGORY)

    def build_feature_sql(feature: str) -> str:
        if feature in numeric_columns:
            return f"coalesce({number(feature)}, {literal((fills or {}).get(feature))})"
        source_columns = [
            column for column in categorical_columns if feature.startswith(column + "_")
        ]
        return f"IF(array_contains({active_indicators(df, source_columns)}, {literal(feature)}), 1D, 0D)"

    return [build_feature_sql(feature) for feature in features]


def feature_means(df: DataFrame, features: Sequence[str]) -> str:
    """Return the SQL aggregate for the array of feature means, using 0 for a feature with no values."""
    return array(
        f"coalesce({mean(value_sql)}, 0D)" for value_sql in feature_values(df, features)
    )


def align_columns(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns followed by exactly the training features, in training order."""
    feature_exprs = zip(features, feature_values(df, features))
    return df.selectExpr(
        *names(keep),
        *(
            f"{value_sql} AS {quote_identifier(feature)}"
            for feature, value_sql in feature_exprs
        ),
    )


def resolve_feature_selection(
    available: Sequence[str],
    numeric_list_column: str = "num_cols",
    categorical_list_column: str = "cat_cols",
) -> Column:
    """Resolve a saved selection to its available features, numeric then categorical. An empty selection means all."""
    selected_sql = f"concat(coalesce({quote_identifier(numeric_list_column)}, array()), coalesce({quote_identifier(categorical_list_column)}, array()))"
    available_sql = literal_array(available)
    return expr(
        f"IF(size({selected_sql}) = 0, {available_sql}, filter({selected_sql}, name -> array_contains({available_sql}, name)))"
    )


def limit_features(
    available: Sequence[str], preferred_column: str, max_features: Column
) -> Column:
    """Return up to ``max_features`` distinct available features, with the preferred ones first."""
    available_sql = literal_array(available)
    preferred_sql = f"filter(coalesce({quote_identifier(preferred_column)}, array()), name -> array_contains({available_sql}, name))"
    return F.slice(
        expr(f"array_distinct(concat({preferred_sql}, {available_sql}))"),
        1,
        max_features,
    )


def feature_indices(features_column: str, available: Sequence[str]) -> Column:
    """Return the zero-based index in ``available`` of each name in ``features_column``, skipping unknown names."""
    indices_sql = f"transform({quote_identifier(features_column)}, name -> int(array_position({literal_array(available)}, name)) - 1)"
    return expr(f"filter({indices_sql}, position -> position >= 0)")


def select_by_position(columns: Sequence[str], positions_sql: str) -> Column:
    """Return an array of the column values at each row's ``positions_sql``, so the projection can vary by dataset."""
    projection_sql = f"row -> transform({positions_sql}, position -> row[position])"
    return expr(f"transform(array({array(names(columns))}), {projection_sql})[0]")
