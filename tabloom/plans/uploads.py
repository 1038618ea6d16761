"""Preprocess uploaded datasets with arbitrary schemas for training.

Schemas differ between datasets, so each line holds an array of cells, one per column of its dataset. Each line is
transformed as a single row, which avoids a shuffle to reassemble it. No column names or values are collected to the
driver, and the query plan does not depend on the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    inline_outer,
    lit,
    map_contains_key,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tabloom.functions.parsing import parse_number, parse_text
from tabloom.functions.sql import to_columns, mean
from tabloom.operators.encode import apply_vocabulary, fit_vocabulary
from tabloom.operators.execution import (
    checkpoint,
    collect_small,
    null_safe_join,
    broadcast_if_small,
)
from tabloom.plans import job
from tabloom.plans.datasets import infer_column_kinds, raw_files
from tabloom.sources.tables import LABEL, PROBLEM, filter_problems
from tabloom.sources.uploads import line_blocks, split_lines
from tabloom.sources.workspace import Workspace

_FILE_KEYS = ["path", PROBLEM]
_LINE_KEYS = ["path", "line_no", PROBLEM]
_COLUMN_KEYS = [PROBLEM, "column_name"]


@job
def prepare_uploaded_datasets(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    fill: Sequence[str] = (),
    scale: Sequence[str] = (),
    encode: Sequence[str] = (),
) -> DataFrame:
    """Impute every uploaded dataset, standardise numeric columns and one-hot encode text; return one row per cell.

    Numeric columns are imputed with the mean and text columns with the mode. An empty column list applies a step to all
    eligible columns; text columns that are not encoded are excluded from the features. Writes two workspace tables:
    ``prepared_uploads``, one row per line with its label and a map of its numeric values and active indicators, and
    ``upload_features``, which lists all features.
    """
    store = Workspace(spark, workspace)
    types_df = broadcast_if_small(
        infer_column_kinds(spark, data_dir).selectExpr(
            *_COLUMN_KEYS, "kind = 'numeric' AS numeric"
        )
    )
    files_df = raw_files(spark, data_dir)
    lines_df = checkpoint(
        _parse_cells(
            files_df, types_df.where(col("numeric") | _column_name_filter(encode))
        )
    )
    cells_df = _explode_cells(lines_df)
    vocabulary_df = checkpoint(fit_vocabulary(cells_df, "text", _COLUMN_KEYS))
    stats_df = _collect_columns_by_dataset(
        _compute_column_statistics(
            cells_df, vocabulary_df, _column_name_filter(fill)
        ).withColumn("scaled", _column_name_filter(scale))
    )
    prepared_df = lines_df.join(stats_df, PROBLEM).withColumn(
        "cells", zip_with("cells", "columns", _impute_and_scale_cell)
    )
    _write_prepared_uploads(
        store, _build_feature_maps(prepared_df, files_df), types_df, vocabulary_df
    )
    prepared_cells_df = _explode_cells(prepared_df)
    return (
        apply_vocabulary(
            prepared_cells_df.where("NOT numeric"),
            "text",
            vocabulary_df,
            "indicator_no",
            "path, line_no",
        )
        .unionByName(prepared_cells_df.where("numeric"), allowMissingColumns=True)
        .select(*_LINE_KEYS, "column_name", "feature_name", "indicator_no", "value")
    )


@job
def prepared_dataset(
    spark: SparkSession, data_dir: str, workspace: str, problem: str
) -> DataFrame:
    """Return a dataset written by ``prepare_uploaded_datasets`` in wide format, with one column per feature."""
    store = Workspace(spark, workspace)
    features_df = (
        filter_problems(store.table("upload_features").read(), [problem])
        .select("feature_name")
        .distinct()
    )
    features = sorted(
        row["feature_name"] for row in collect_small(features_df, "features")
    )
    values = (
        when(map_contains_key("features", name), col("features")[name]).otherwise(0.0)
        for name in features
    )
    lines_df = filter_problems(store.table("prepared_uploads").read(), [problem])
    return lines_df.select(
        "path",
        "line_no",
        LABEL,
        *(value.alias(name) for name, value in zip(features, values)),
    )


def _column_name_filter(columns: Sequence[str]) -> Column:
    return col("column_name").isin(list(columns)) if columns else lit(True)


def _collect_columns_by_dataset(columns_df: DataFrame) -> DataFrame:
    """Aggregate per-column rows into one ``columns`` array per dataset, sorted by name to align with ``cells``."""
    column_struct = struct(
        "column_name",
        *(name for name in columns_df.columns if name not in _COLUMN_KEYS),
    )
    return broadcast_if_small(
        columns_df.groupBy(PROBLEM).agg(
            sort_array(collect_list(column_struct)).alias("columns")
        )
    )


def _explode_cells(lines_df: DataFrame) -> DataFrame:
    # The cells array is never empty. Use inline_outer because inline would recompute the array just to check that.
    return lines_df.select(*_LINE_KEYS, inline_outer("cells"))


def _parse_cells(files_df: DataFrame, types_df: DataFrame) -> DataFrame:
    """Parse well-formed lines into ``cells``: a ``number`` or ``text`` per problem column, even if the file lacks it."""

    def get_field(name: Column) -> Column:
        return get("fields", (array_position("header", name) - 1).cast("int"))

    def parse_cell(column: Column, raw_value: Column) -> Column:
        return struct(
            column["numeric"].alias("numeric"),
            column["column_name"].alias("column_name"),
            when(column["numeric"], parse_number(raw_value)).alias("number"),
            when(~column["numeric"], parse_text(raw_value)).alias("text"),
        )

    lines_df = (
        split_lines(line_blocks(files_df))
        .where("size(fields) <= size(header)")
        .withColumn(LABEL, get_field(lit(LABEL)))
    )
    lines_df = lines_df.withColumn(LABEL, parse_number(LABEL)).join(
        _collect_columns_by_dataset(types_df), PROBLEM
    )
    fields = transform("columns", lambda column: get_field(column["column_name"]))
    return lines_df.select(
        *_LINE_KEYS, LABEL, zip_with("columns", fields, parse_cell).alias("cells")
    )


def _compute_column_statistics(
    cells_df: DataFrame, vocabulary_df: DataFrame, should_impute: Column
) -> DataFrame:
    """Return each column's ``mean``, its standard ``deviation`` after imputation, and the ``mode`` of text to impute."""
    variance_expr = "IF(min(number) = max(number), 0D, var_pop(number)) AS variance"
    moments_df = cells_df.groupBy(*_COLUMN_KEYS).agg(
        *to_columns(
            [
                f"{mean('number')} AS mean",
                variance_expr,
                "count(number) / count(*) AS known",
            ]
        )
    )
    modes_df = (
        vocabulary_df.where(should_impute)
        .groupBy(*_COLUMN_KEYS)
        .agg(expr("min(struct(-count, name)).name AS mode"))
    )
    stats_df = moments_df.withColumn("filled", should_impute).join(
        modes_df, _COLUMN_KEYS, "left"
    )
    return stats_df.selectExpr(
        *_COLUMN_KEYS,
        "filled",
        "mean",
        "sqrt(variance * IF(filled, known, 1)) AS deviation",
        "mode",
    )


def _impute_and_scale_cell(cell: Column, statistics: Column) -> Column:
    """Impute and scale a cell using its column's statistics, and add its ``feature_name`` and ``value``."""
    name = cell["column_name"]
    is_numeric = cell["numeric"]
    stddev = statistics["deviation"]
    number = coalesce(cell["number"], when(statistics["filled"], statistics["mean"]))
    text = coalesce(cell["text"], statistics["mode"])
    standardised = (number - statistics["mean"]) / when(stddev > 0, stddev).otherwise(1)
    scaled = when(statistics["scaled"], standardised).otherwise(number)
    return struct(
        is_numeric.alias("numeric"),
        name.alias("column_name"),
        text.alias("text"),
        when(is_numeric, name)
        .otherwise(concat(name, lit("_"), text))
        .alias("feature_name"),
        when(is_numeric, scaled).when(text.isNotNull(), 1.0).alias("value"),
    )


def _build_feature_maps(prepared_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return each line's label and ``features`` map."""
    entries_expr = "transform(cells, cell -> struct(cell.feature_name AS name, cell.value AS value))"
    lines_df = _merge_duplicate_lines(
        prepared_df.selectExpr(*_LINE_KEYS, LABEL, f"{entries_expr} AS entries"),
        files_df,
    )
    # An indicator name may collide with another column's. Map keys must be unique, so keep the largest value per name.
    sorted_df = lines_df.withColumn("entries", sort_array("entries"))
    dedup_predicate = "(entry, index) -> entry.name IS NOT NULL AND entry.name IS DISTINCT FROM get(entries, index + 1).name"
    return sorted_df.selectExpr(
        *_LINE_KEYS,
        LABEL,
        f"map_from_entries(filter(entries, {dedup_predicate})) AS features",
    )


def _merge_duplicate_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Merge the ``entries`` of lines duplicated by a repeated file path. Only those lines are shuffled."""
    duplicate_files_df = broadcast_if_small(
        files_df.groupBy(*_FILE_KEYS).count().where("count > 1").drop("count")
    )
    if duplicate_files_df.isEmpty():
        return lines_df
    entries_df = (
        null_safe_join(lines_df, duplicate_files_df, _FILE_KEYS, "semi")
        .repartition(*_LINE_KEYS)
        .select("*", inline_outer("entries"))
    )
    max_values_df = entries_df.groupBy(*_LINE_KEYS, LABEL, "name").agg(
        F.max("value").alias("value")
    )
    merged_df = max_values_df.groupBy(*_LINE_KEYS, LABEL).agg(
        expr("collect_list(struct(name, value)) AS entries")
    )
    return null_safe_join(lines_df, duplicate_files_df, _FILE_KEYS, "anti").unionByName(
        merged_df
    )


def _write_prepared_uploads(
    store: Workspace, lines_df: DataFrame, types_df: DataFrame, vocabulary_df: DataFrame
) -> None:
    numeric_df = types_df.where("numeric").selectExpr(
        *_COLUMN_KEYS, "column_name AS feature_name", "bigint(NULL) AS indicator_no"
    )
    store.table("upload_features").replace(
        numeric_df.union(
            vocabulary_df.selectExpr(
                *_COLUMN_KEYS, "concat(column_name, '_', name)", "position"
            )
        )
    )
    store.table("prepared_uploads").replace(lines_df)
