"""Split each problem's rows into training and holdout sets or cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.operators.ordering import range_partition_by_key
from tabloom.operators.splits import (
    DEFAULT_SEED,
    HOLDOUT_FRACTION,
    assign_folds,
    share_size,
)
from tabloom.plans import job
from tabloom.sources.tables import (
    CLASSIFICATION,
    KEY,
    LABEL,
    PROBLEM,
    read_observations,
    read_task_rows,
    valid_label_sql,
)


@job
def tail_holdout(
    spark: SparkSession, data_dir: str, share: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Number each problem's rows and mark the trailing fraction ``share`` (20% by default) as its holdout set."""
    numbered_df = range_partition_by_key(
        read_observations(spark, data_dir).select(KEY, PROBLEM), KEY, [PROBLEM]
    ).numbered()
    return numbered_df.selectExpr(
        KEY,
        PROBLEM,
        "row_no",
        f"row_no > n_rows - {share_size(share, 'n_rows')} AS is_holdout",
    )


@job
def kfold_assign(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each problem's rows to exactly sized folds, both with and without shuffling."""
    df = read_observations(spark, data_dir).select(KEY, PROBLEM)
    ordered_folds_df = assign_folds(
        df, KEY, [PROBLEM], folds, shuffle=False, output="ordered_fold"
    )
    return assign_folds(
        ordered_folds_df, KEY, [PROBLEM], folds, seed=seed, output="shuffled_fold"
    )


@job
def stratified_kfold_assign(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each classification problem's labelled rows to shuffled folds, stratified by label."""
    labelled_df = read_task_rows(spark, data_dir, CLASSIFICATION).where(
        valid_label_sql(CLASSIFICATION)
    )
    return assign_folds(
        labelled_df.select(KEY, PROBLEM, LABEL),
        KEY,
        [PROBLEM],
        folds,
        seed=seed,
        stratify=LABEL,
    )
