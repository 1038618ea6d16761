"""Impute, encode and scale the observations using per-problem statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabloom.operators.encode import (
    apply_vocabulary,
    fit_vocabulary,
    indicator_name,
    one_hot_arrays,
)
from tabloom.operators.impute import (
    blank_to_null,
    evaluate_imputation,
    impute,
    impute_approx_median,
    impute_by_rules,
)
from tabloom.operators.scale import scale
from tabloom.operators.splits import DEFAULT_SEED, sample_cell_mask, mark_holdout
from tabloom.operators.transforms import (
    TransformChain,
    Operation,
    apply_fitted,
    fit_chains,
)
from tabloom.plans import job
from tabloom.sources.tables import (
    FEATURES,
    KEY,
    MEASURES,
    PROBLEM,
    read_observations,
    spread_observations,
)
from tabloom.sources.workspace import Workspace

# Default imputation rules. A table may not contain every column referenced here.
FILL_RULES = (
    {"col": "rainfall_mm", "strategy": "ffill"},
    {"col": "rainfall_mm", "strategy": "median"},
    {"col": "event_local_flag", "strategy": "zero"},
    {"col": "holiday", "strategy": "constant", "value": "unknown"},
    {"col": "rail_ridership", "strategy": "mean"},
    {"col": "ferry_cancel_count", "strategy": "mode"},
    {"col": "beach_crowd_index", "strategy": "constant", "value": -1},
    {"col": "fog_index", "strategy": "mean"},
)

# Fraction of each column's values that masking sets to null.
MASK_RATES = {
    "holiday": 0.01,
    "rainfall_mm": 0.04,
    "event_local_flag": 0.03,
    "mobility_inflow_index": 0.04,
    "tourist_inflow_count": 0.05,
    "lodging_occupancy_ratio": 0.05,
    "rail_ridership": 0.05,
    "temple_shrine_visits": 0.04,
    "onsen_visitors_count": 0.04,
    "beach_crowd_index": 0.05,
    "snow_quality_index": 0.05,
    "ski_resort_visitors": 0.05,
    "ferry_cancel_count": 0.05,
    "flight_delay_count": 0.05,
    "special_local_index": 0.05,
}


@job
def impute_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute with the default strategies: the mean for measures and the mode for null or empty strings."""
    return _impute_observations(spark, data_dir, FEATURES, "auto")


@job
def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each measure with its mean."""
    return _impute_observations(spark, data_dir, MEASURES, "mean")


@job
def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each measure with its exact median."""
    return _impute_observations(spark, data_dir, MEASURES, "median")


@job
def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each measure and string column with its mode."""
    return _impute_observations(spark, data_dir, ("site", *FEATURES), "mode")


@job
def impute_constant(
    spark: SparkSession, data_dir: str, value: float = 0.0
) -> DataFrame:
    """Impute missing values in each measure with a constant."""
    return _impute_observations(spark, data_dir, MEASURES, "constant", value)


@job
def impute_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values in row order."""
    return _impute_observations(spark, data_dir, FEATURES, "ffill")


@job
def impute_bfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing values in row order."""
    return _impute_observations(spark, data_dir, FEATURES, "bfill")


@job
def impute_rules(
    spark: SparkSession, data_dir: str, rules: Sequence[Mapping[str, Any]] = FILL_RULES
) -> DataFrame:
    """Apply imputation rules in order, and return ``holiday`` and the measures that the rules reference."""
    columns = dict.fromkeys(
        ["holiday", *(rule["col"] for rule in rules if rule.get("col") in MEASURES)]
    )
    return impute_by_rules(
        read_observations(spark, data_dir).select(KEY, PROBLEM, *columns),
        rules,
        [PROBLEM],
        KEY,
    )


@job
def approx_median_fill(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Impute the measures with approximate medians, write the imputed table and return the fill values."""
    imputed_df, report_df = impute_approx_median(
        read_observations(spark, data_dir), MEASURES, [PROBLEM]
    )
    Workspace(spark, workspace).table("median_filled").replace(imputed_df)
    return report_df


@job
def compare_imputers(spark: SparkSession, data_dir: str, every: int = 20) -> DataFrame:
    """Mask known values and report each imputation strategy's error per problem and measure."""
    return evaluate_imputation(
        read_observations(spark, data_dir), MEASURES, KEY, [PROBLEM], every
    )


@job
def mask_values(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly mask an exact fraction of cells per problem and column, write the table and return the masked cells."""
    mask = sample_cell_mask(
        spread_observations(spark, data_dir), KEY, MASK_RATES, [PROBLEM], seed
    )
    Workspace(spark, workspace).table("masked").replace(mask.blanked())
    return mask.cells().select(PROBLEM, "column_name", "pick_no", KEY)


@job
def one_hot_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode ``holiday`` using a per-problem vocabulary."""
    encoded_df = one_hot_arrays(
        read_observations(spark, data_dir), "holiday", [PROBLEM]
    )
    return encoded_df.select(KEY, PROBLEM, "indicator_names", "indicators")


@job
def one_hot_sites(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Encode ``site`` as a sparse one-hot index, using a vocabulary fitted on the training rows and saved for reuse."""
    df = mark_holdout(read_observations(spark, data_dir), KEY)
    site_expr = indicator_name("site")
    vocabulary_table = Workspace(spark, workspace).table("site_vocabulary")
    vocabulary_table.replace(fit_vocabulary(df.where("NOT is_holdout"), site_expr))
    vocabulary_df = vocabulary_table.read()
    encoded_df = apply_vocabulary(df, site_expr, vocabulary_df, "hot_index", KEY)
    return encoded_df.selectExpr(
        KEY, "is_holdout", f"{vocabulary_df.count()}L AS n_indicators", "hot_index"
    )


@job
def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each measure to mean 0 and standard deviation 1."""
    return scale(
        read_observations(spark, data_dir), MEASURES, "standard", [PROBLEM]
    ).select(KEY, PROBLEM, *MEASURES)


@job
def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale each measure to the range 0 to 1."""
    return scale(
        read_observations(spark, data_dir), MEASURES, "minmax", [PROBLEM]
    ).select(KEY, PROBLEM, *MEASURES)


@job
def prepare_holdout_features(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Fit imputation, scaling and encoding on each problem's training rows only, save them, and transform all rows.

    Holdout rows never affect the features of other rows, so models can be evaluated without data leakage.
    """
    store = Workspace(spark, workspace)
    stats_table = store.table("holdout_statistics")
    vocabulary_table = store.table("holdout_vocabulary")
    df = mark_holdout(
        blank_to_null(spread_observations(spark, data_dir), ["holiday"]), KEY, [PROBLEM]
    )
    numeric_ops = (
        Operation("median"),
        Operation("standard"),
        Operation("constant", 0.0),
    )
    chains = [
        TransformChain("holiday", (Operation("mode"),)),
        *(TransformChain(column, numeric_ops) for column in MEASURES),
    ]
    stats_table.replace(fit_chains(df, chains, [PROBLEM], where="NOT is_holdout"))
    vocabulary_table.replace(
        fit_vocabulary(df.where("NOT is_holdout"), "holiday", [PROBLEM])
    )
    encoded_df = apply_vocabulary(
        apply_fitted(df, stats_table.read()),
        "holiday",
        vocabulary_table.read(),
        "position",
        KEY,
    )
    return encoded_df.select(
        KEY, PROBLEM, "is_holdout", expr("int(position) AS holiday_index"), *MEASURES
    )


def _impute_observations(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    strategy: str,
    value: float | None = None,
) -> DataFrame:
    df = (spread_observations if strategy in ("median", "mode") else read_observations)(
        spark, data_dir
    )
    return impute(df, columns, strategy, value, [PROBLEM], KEY).select(
        KEY, PROBLEM, *columns
    )
