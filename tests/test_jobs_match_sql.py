"""Tests that each batch job with a reference SQL query matches its results and avoids unscalable plan operators."""

from importlib.resources import files

import pytest

from tabloom.cli import all_jobs
from tabloom.operators.execution import checkpoint
from tabloom.plans.sql import load_sql
from tests.support import (
    assert_same_rows,
    find_unscalable_operators,
    get_physical_plan,
    recorded_plans,
    collect_rows,
    run_sql,
)

JOBS = all_jobs()
JOBS_WITH_SQL = sorted(
    name
    for name in JOBS
    if files("tabloom.plans.sql").joinpath(f"{name}.sql").is_file()
    and not name.startswith("stream_")
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "Exchange SinglePartition",
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(spark, data_dir, name):
    with recorded_plans() as intermediate_plans:
        result_df = JOBS[name](spark, data_dir)
    columns, expected = run_sql(data_dir, load_sql(name))
    assert result_df.columns == columns
    assert_same_rows(collect_rows(result_df), expected)
    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert not find_unscalable_operators(intermediate_plans)


def test_detects_unscalable_operators_in_checkpoints_and_writes(spark, tmp_path):
    df = spark.range(10)
    with recorded_plans() as plans:
        checkpoint(df.selectExpr("row_number() OVER (ORDER BY -id)"))
        df.crossJoin(df.toDF("other")).write.parquet(str(tmp_path / "pairs"))
        df.selectExpr("sum(id)").first()
    assert [len(find_unscalable_operators([plan])) for plan in plans] == [1, 1, 0]
