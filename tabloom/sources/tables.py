"""Schemas and readers for the input tables: ``<name>.parquet`` files or directories under one data directory.

A *problem* is one dataset with its own target ``y``. Its rows are in ``observations``, ordered by ``row_id``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabloom.functions.scores import positive_class_score
from tabloom.functions.sql import literal, to_named_columns, number
from tabloom.operators.columns import coerce_numeric, require_columns
from tabloom.operators.execution import collect_small, spread
from tabloom.sources.files import HadoopFileSystem

REGRESSION = "regression"
CLASSIFICATION = "classification"

# Columns of the observations table, in schema order.
KEY = "row_id"
PROBLEM = "problem"
LABEL = "y"
MEASURES = (
    "temperature_c",
    "rainfall_mm",
    "wind_speed_mps",
    "snowfall_cm",
    "event_local_flag",
    "typhoon_alert_flag",
    "mobility_inflow_index",
    "tourist_inflow_count",
    "lodging_occupancy_ratio",
    "rail_ridership",
    "temple_shrine_visits",
    "onsen_visitors_count",
    "beach_crowd_index",
    "snow_quality_index",
    "ski_resort_visitors",
    "ferry_cancel_count",
    "flight_delay_count",
    "special_local_index",
)
FEATURES = ("holiday", *MEASURES)
NUMERIC_COLUMNS = (*MEASURES, LABEL)

_MEASURE_TYPES = ", ".join(
    f"{name} {'BIGINT' if name == 'typhoon_alert_flag' else 'DOUBLE'}"
    for name in MEASURES
)
SCHEMAS = {
    "observations": f"""row_id BIGINT, problem STRING, site STRING, obs_date DATE, holiday STRING, {_MEASURE_TYPES},
        y DOUBLE""",
    "csv_files": "path STRING, region STRING, problem STRING, stage STRING, content STRING",
    "problems": """problem STRING, region STRING, level INT, target STRUCT<name: STRING, type: STRING>, metric STRING,
        greater_is_better BOOLEAN, allowed_features ARRAY<STRING>, allowed_models ARRAY<STRING>, tags ARRAY<STRING>,
        target_groups ARRAY<STRING>, preferred_features ARRAY<STRING>""",
    "climate_zones": """region STRING, temp_bias DOUBLE, temp_amp DOUBLE, temp_phase DOUBLE, rainy_from_month INT,
        rainy_from_day INT, rainy_to_month INT, rainy_to_day INT, storm_weight DOUBLE""",
    "recipes": "problem STRING, steps_json STRING, num_cols ARRAY<STRING>, cat_cols ARRAY<STRING>",
    "recipe_edits": """edit_id BIGINT, sent_at TIMESTAMP_NTZ, problem STRING, request STRING, kind STRING,
        strategy STRING, column_list STRING, fill_value DOUBLE,
        rules ARRAY<STRUCT<col: STRING, strategy: STRING, value: STRING>>""",
    "saved_models": """model_path STRING, problem STRING, model STRING, task STRING, intercept DOUBLE,
        terms ARRAY<STRUCT<feature: STRING, weight: DOUBLE, fill: DOUBLE>>""",
    "model_outputs": """case_id BIGINT, model STRING, problem STRING, task STRING, scored_at TIMESTAMP_NTZ, y DOUBLE,
        probability DOUBLE, margin DOUBLE, prediction DOUBLE""",
    "run_cards": "entry_id BIGINT, problem STRING, card STRING",
    "training_requests": "request_id BIGINT, problem STRING, model STRING, params STRING",
    "tutorial_flows": "flow_id STRING, level INT, task STRING, steps ARRAY<STRUCT<step_id: STRING, expects: STRING>>",
    "tutorial_events": """event_id BIGINT, sent_at TIMESTAMP_NTZ, uid STRING, problem STRING, request STRING,
        event_name STRING""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are read as null."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def require_label(spark: SparkSession, data_dir: str) -> None:
    """Raise a descriptive error if the observations have no label column, rather than produce an empty result."""
    require_columns(spark.read.parquet(f"{data_dir}/observations.parquet"), LABEL)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    path = f"{data_dir}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        path
        if HadoopFileSystem(spark, path).is_folder(path)
        else f"{data_dir}/{{{name}.parquet}}"
    )


def read_observations(
    spark: SparkSession, data_dir: str, problems: Sequence[str] | None = None
) -> DataFrame:
    """Read observations, optionally filtered by problem. Numbers may be NaN, which all operators treat as null."""
    return filter_problems(read_table(spark, data_dir, "observations"), problems)


def spread_observations(
    spark: SparkSession, data_dir: str, problems: Sequence[str] | None = None
) -> DataFrame:
    """Read observations partitioned so that compute-heavy jobs use all cores, even with a single input file."""
    return spread(read_observations(spark, data_dir, problems), KEY)


def filter_problems(df: DataFrame, problems: Sequence[str] | None) -> DataFrame:
    """Filter to the given problems, or return all rows if ``problems`` is ``None``."""
    return df if problems is None else df.where(problem_filter_sql(problems))


def problem_filter_sql(problems: Sequence[str]) -> str:
    """Return a SQL predicate that matches the given problems and can be pushed down to the scan."""
    return (
        f"{PROBLEM} IN ({', '.join(map(literal, problems))})" if problems else "false"
    )


def read_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the problems table, adding a ``task`` column and defaults for region, level, task and metric."""
    task_sql = f"coalesce(target.type, '{CLASSIFICATION}')"
    defaults = {
        "region": "coalesce(region, 'any')",
        "level": "coalesce(level, 1)",
        "task": task_sql,
        "metric": f"coalesce(metric, IF({task_sql} = '{CLASSIFICATION}', 'accuracy', 'r2'))",
    }
    return read_table(spark, data_dir, "problems").withColumns(
        to_named_columns(defaults)
    )


def read_problem_tasks(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Map problem names to task types. Any problem not listed as regression defaults to classification."""
    regression_df = (
        read_problems(spark, data_dir).where(f"task = '{REGRESSION}'").select(PROBLEM)
    )
    return defaultdict(
        lambda: CLASSIFICATION,
        {row[PROBLEM]: REGRESSION for row in collect_small(regression_df, "problems")},
    )


def read_task_rows(
    spark: SparkSession, data_dir: str, task: str, problems: Sequence[str] | None = None
) -> DataFrame:
    """Read the observations of problems with the given task type."""
    is_regression = problem_filter_sql(list(read_problem_tasks(spark, data_dir)))
    return read_observations(spark, data_dir, problems).where(
        is_regression if task == REGRESSION else f"NOT ({is_regression})"
    )


def valid_label_sql(task: str, label_col: str = LABEL) -> str:
    """Return a SQL predicate that checks whether a label is valid for training on this task type."""
    return (
        f"{number(label_col)} IS NOT NULL"
        if task == REGRESSION
        else f"({number(label_col)} IN (0, 1)) IS TRUE"
    )


def select_classifier_outputs(model_outputs: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated classification rows from ``model_outputs``, with a selectable positive-class ``score``.

    Duplicates are exact copies, so the requested ``columns`` are projected before the shuffle.
    """
    scored_df = coerce_numeric(
        model_outputs.where(f"task = '{CLASSIFICATION}'"), [LABEL]
    ).withColumn("score", positive_class_score())
    return scored_df.select("case_id", "model", *columns).distinct()


def select_regressor_outputs(model_outputs: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated regression rows from ``model_outputs``."""
    return (
        model_outputs.where(f"task = '{REGRESSION}'")
        .select("case_id", "model", *columns)
        .distinct()
    )
