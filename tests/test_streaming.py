"""Test that streaming results match batch results despite out-of-order rows and a micro-batch replayed on restart."""

import shutil
from pathlib import Path

import pytest

from tabloom.plans.sql import load_sql
from tabloom.streaming import jobs
from tests.support import assert_same_rows, collect_rows, run_sql, sample_dir


@pytest.mark.parametrize(
    ("job", "source", "statement"),
    [
        (jobs.stream_tutorial_progress, "tutorial_events", "stream_tutorial_progress"),
        (jobs.stream_missing_rates, "observations", "stream_missing_rates"),
        (jobs.stream_daily_confusion, "model_outputs", "stream_daily_confusion"),
        (jobs.stream_latest_cards, "run_cards", "stream_latest_cards"),
    ],
)
def test_restart_does_not_drop_or_duplicate_rows(
    spark, data_dir, tmp_path, workspace, job, source, statement
):
    input_dir = tmp_path / "arriving"
    late_file = Path(f"{source}.parquet") / "2.parquet"
    shutil.copytree(
        data_dir,
        input_dir,
        ignore=lambda folder, _: (
            [late_file.name] if folder.endswith(late_file.parent.name) else []
        ),
    )
    job(spark, str(input_dir), workspace)

    # Delete the commit log to simulate a failure after the first micro-batch was written but before it was committed.
    for commit_file in Path(workspace).glob("stream_checkpoints/*/commits/*"):
        commit_file.unlink()
    shutil.copy(data_dir / late_file, input_dir / late_file)
    result = job(spark, str(input_dir), workspace)

    columns, expected = run_sql(data_dir, load_sql(statement))
    assert result.columns == columns
    assert_same_rows(collect_rows(result), expected)


def test_single_file_table_can_be_streamed(spark):
    input_dir = sample_dir("sf0.001")
    assert_same_rows(
        collect_rows(jobs.stream_latest_cards(spark, input_dir)),
        run_sql(input_dir, load_sql("stream_latest_cards"))[1],
    )
