import math

import numpy as np
import pandas as pd

from tabloom.operators.splits import assign_folds, mark_holdout
from tabloom.plans import preparation, splitting
from tabloom.sources.tables import MEASURES
from tabloom.sources.workspace import Workspace
from tests.support import read_labelled_rows, observations, collect_rows


def test_holdout_is_last_20_percent_and_at_least_one_row(spark):
    df = spark.range(734).selectExpr("id", "IF(id < 4, 'small', 'large') AS g")
    holdout_rows = collect_rows(
        mark_holdout(df, "id", ["g"]).where("is_holdout").select("id")
    )
    assert sorted(row_id for (row_id,) in holdout_rows) == [3, *range(734 - 146, 734)]


def test_folds_have_exact_sizes(spark, data_dir):
    result = splitting.kfold_assign(spark, data_dir).toPandas().sort_values("row_id")
    assert result.row_id.tolist() == observations(data_dir).row_id.tolist()
    for _, rows in result.groupby("problem"):
        expected_folds = [
            fold
            for fold, part in enumerate(np.array_split(range(len(rows)), 5))
            for _ in part
        ]
        assert (
            rows.ordered_fold.tolist() == sorted(rows.shuffled_fold) == expected_folds
        )
    assert abs(result.ordered_fold.corr(result.shuffled_fold)) < 0.1


def test_shuffled_folds_depend_on_seed_but_not_partitioning(spark):
    df = spark.range(200)
    baseline = sorted(collect_rows(assign_folds(df, "id")))
    assert baseline == sorted(collect_rows(assign_folds(df.repartition(7), "id")))
    assert baseline != sorted(collect_rows(assign_folds(df, "id", seed=1)))


def test_stratified_folds_balance_class_counts_and_fold_sizes(spark, data_dir):
    result = splitting.stratified_kfold_assign(spark, data_dir).toPandas()
    assert (
        sorted(result.row_id)
        == read_labelled_rows(data_dir, "classification").row_id.tolist()
    )
    for group_columns in (["problem"], ["problem", "y"]):
        sizes = result.groupby([*group_columns, "fold"]).size().unstack(fill_value=0)
        assert (
            list(sizes.columns) == [0, 1, 2, 3, 4]
            and (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
        )


def test_masking_nulls_exactly_the_reported_cells(spark, data_dir, workspace):
    report = (
        preparation.mask_values(spark, data_dir, workspace)
        .toPandas()
        .sort_values("row_id")
    )
    expected = observations(data_dir).drop(columns="task").set_index("row_id")
    row_counts = expected.problem.value_counts()
    assert len(report.groupby(["problem", "column_name"])) == len(row_counts) * 15
    for (problem, column), cells in report.groupby(["problem", "column_name"]):
        expected_count = max(
            1, row_counts[problem] * round(preparation.MASK_RATES[column] * 100) // 100
        )
        assert (
            cells.pick_no.tolist() == list(range(1, expected_count + 1))
            and cells.row_id.is_unique
        )
        expected.loc[cells.row_id, column] = None
    assert report.row_id.nunique() > len(report) / 2
    masked = (
        Workspace(spark, workspace)
        .table("masked")
        .read()
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(masked, expected, check_dtype=False)


def test_approx_medians_are_within_tolerance_and_match_imputed_values(
    spark, data_dir, workspace
):
    report = collect_rows(preparation.approx_median_fill(spark, data_dir, workspace))
    before = dict(list(observations(data_dir).groupby("problem")))
    imputed = Workspace(spark, workspace).table("median_filled").read().toPandas()
    after = dict(list(imputed.sort_values("row_id").groupby("problem")))
    assert len(report) == len(MEASURES) * len(before)
    for problem, column, n, median, n_filled in report:
        values = before[problem][column]
        non_null = np.sort(values.dropna())
        assert (n, n_filled, median is None) == (
            len(non_null),
            values.isna().sum() if n else 0,
            n == 0,
        )
        if n:
            assert (
                non_null[max(1, math.floor(0.499 * n)) - 1]
                <= median
                <= non_null[min(n, math.ceil(0.501 * n) + 1) - 1]
            )
            assert after[problem][column].tolist() == values.fillna(median).tolist()
