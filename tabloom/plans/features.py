"""Derive features, indexes and labels from each row's values and its problem's metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lower, regexp_replace

from tabloom.functions import calendar
from tabloom.operators.columns import coerce_numeric
from tabloom.operators.execution import broadcast_if_small
from tabloom.operators.indexes import (
    DEFAULT_PRESET,
    clip_to_unit_interval,
    find_first_preset,
    label_by_quantile,
    compute_preset_index,
    sum_tagged_terms,
    weighted_sum,
)
from tabloom.plans import job
from tabloom.sources.tables import (
    KEY,
    MEASURES,
    PROBLEM,
    read_observations,
    read_problems,
    read_table,
)

# Index inputs, each normalised to roughly [0, 1].
INDEX_INPUTS = {
    "temp": "(temperature_c - 5) / 25",
    "heat": clip_to_unit_interval("(temperature_c - 5) / 25"),
    "cold": clip_to_unit_interval("1 - (temperature_c - 5) / 25"),
    "warm": clip_to_unit_interval("(temperature_c - 10) / 20"),
    "rain": "rainfall_mm / 45",
    "wind": "wind_speed_mps / 16",
    "snow": "snowfall_cm / 35",
    "holiday": "double(holiday <=> 'holiday')",
    "event": "event_local_flag",
    "typhoon": "typhoon_alert_flag",
    "mobility": "mobility_inflow_index",
    "tourist": "tourist_inflow_count",
    "lodging": "lodging_occupancy_ratio",
    "rail": "rail_ridership",
    "ferry": "ferry_cancel_count",
    "flight": "flight_delay_count",
}

# Weights for each index preset. Order matters: the first preset that matches a problem's groups is used.
INDEX_PRESETS = {
    "urban": {
        "rail": 0.45,
        "mobility": 0.25,
        "holiday": 0.15,
        "event": 0.05,
        "rain": -0.1,
    },
    "snow": {"snow": 0.45, "wind": 0.25, "cold": 0.15, "typhoon": 0.05, "rain": -0.05},
    "beach_risk": {"wind": 0.45, "typhoon": 0.25, "rain": 0.2, "temp": -0.1},
    "beach_demand": {
        "heat": 0.4,
        "wind": -0.2,
        "rain": -0.15,
        "holiday": 0.2,
        "rail": 0.1,
    },
    "tourism": {
        "holiday": 0.35,
        "event": 0.2,
        "tourist": 0.2,
        "lodging": 0.1,
        "heat": 0.05,
        "rain": -0.1,
    },
    DEFAULT_PRESET: {
        "flight": 0.35,
        "ferry": 0.25,
        "wind": 0.2,
        "rain": 0.1,
        "typhoon": 0.1,
    },
}

# The term that each location tag adds to the local index.
TAG_TERMS = {
    "peak": clip_to_unit_interval(
        weighted_sum({"warm": 0.4, "rain": -0.2, "holiday": 0.2}, INDEX_INPUTS)
    ),
    "noodle": weighted_sum({"holiday": 0.5}, INDEX_INPUTS),
    "dune": clip_to_unit_interval(
        weighted_sum({"warm": 0.4, "rain": -0.2}, INDEX_INPUTS)
    ),
    "volcano": clip_to_unit_interval(
        weighted_sum({"typhoon": 0.4, "wind": 0.2}, INDEX_INPUTS)
    ),
}


@job
def task_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join region, level, task and metric to each tutorial request on its trimmed, lowercased problem name."""
    events_df = (
        read_table(spark, data_dir, "tutorial_events")
        .select("event_id", PROBLEM)
        .distinct()
    )
    requests_df = events_df.select(
        "event_id",
        lower(regexp_replace(PROBLEM, r"(?U)\A\s+|(?<!\s)\s++\z", "")).alias(
            "problem_key"
        ),
    )
    problems_df = read_problems(spark, data_dir).select(
        PROBLEM, "region", "level", "task", "metric"
    )
    joined_df = requests_df.join(
        broadcast_if_small(problems_df), expr(f"problem_key = {PROBLEM}"), "left"
    )
    return joined_df.selectExpr(
        "event_id",
        "problem_key",
        f"{PROBLEM} IS NOT NULL AS is_known",
        "region",
        "level",
        "task",
        "metric",
    )


@job
def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive holiday, season and sinusoidal annual temperature features from each row's date and climate zone."""
    zones_df = read_table(spark, data_dir, "climate_zones")
    regions_df = read_table(spark, data_dir, "problems").select(PROBLEM, "region")
    date = col("obs_date")
    rainy_season_bounds = (
        col(f"rainy_{bound}_{part}")
        for bound in ("from", "to")
        for part in ("month", "day")
    )
    return (
        read_observations(spark, data_dir)
        .join(broadcast_if_small(regions_df.join(zones_df, "region")), PROBLEM, "left")
        .select(
            KEY,
            calendar.holiday_ratio(date).alias("holiday_ratio"),
            calendar.day_label(date).alias("day_label"),
            calendar.is_winter(date).alias("is_winter"),
            calendar.storm_level(date, col("storm_weight")).alias("storm_level"),
            calendar.is_in_season(date, *rainy_season_bounds).alias("is_rainy_season"),
            calendar.annual_sine_wave(
                date, *map(col, ("temp_bias", "temp_amp", "temp_phase"))
            ).alias("seasonal_temp"),
        )
    )


@job
def weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a demand or risk index per row, using the first preset that matches its problem's groups."""
    presets_df = read_problems(spark, data_dir).select(
        PROBLEM, find_first_preset("target_groups", list(INDEX_PRESETS)).alias("preset")
    )
    return (
        _read_zero_filled_observations(spark, data_dir)
        .join(broadcast_if_small(presets_df), PROBLEM, "left")
        .fillna({"preset": DEFAULT_PRESET})
        .withColumn(
            "index_value", compute_preset_index("preset", INDEX_PRESETS, INDEX_INPUTS)
        )
        .selectExpr(
            KEY,
            "preset",
            "index_value",
            "rint(index_value * 1000) / 1000 AS rounded_value",
        )
    )


@job
def tag_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a local index per row by summing one term for each of its problem's tags."""
    tags_df = broadcast_if_small(read_problems(spark, data_dir).select(PROBLEM, "tags"))
    tagged_df = _read_zero_filled_observations(spark, data_dir).join(
        tags_df, PROBLEM, "left"
    )
    return tagged_df.select(
        KEY,
        sum_tagged_terms("tags", dict.fromkeys(TAG_TERMS, "1")).alias("n_terms"),
        sum_tagged_terms("tags", TAG_TERMS).alias("local_index"),
    )


@job
def quantile_label(
    spark: SparkSession, data_dir: str, score: str = "wind_speed_mps"
) -> DataFrame:
    """Derive binary labels by thresholding a score at its problem's exact median and 0.6 quantile."""
    labelled_df = label_by_quantile(
        read_observations(spark, data_dir), score, {"50": 0.5, "60": 0.6}, [PROBLEM]
    )
    return labelled_df.select(
        KEY, PROBLEM, "threshold_50", "label_50", "threshold_60", "label_60"
    )


def _read_zero_filled_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_numeric(read_observations(spark, data_dir), MEASURES, default=0.0)
