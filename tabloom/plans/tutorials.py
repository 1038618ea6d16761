"""Track user progress through each problem's tutorial from the request event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from tabloom.operators import funnel
from tabloom.operators.execution import broadcast_if_small
from tabloom.plans import job
from tabloom.sources.tables import PROBLEM, read_problems, read_table
from tabloom.sources.workspace import Workspace


@job
def tutorial_progress(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute each user's progress in each tutorial and upsert it into the ``progress`` table.

    Requests for a problem that has no tutorial are counted in the workspace's ``unknown_problems`` table.
    """
    store = Workspace(spark, workspace)
    events_df = read_table(spark, data_dir, "tutorial_events")
    flows_df = read_problem_flows(spark, data_dir)
    unmatched_df = (
        events_df.join(flows_df, PROBLEM, "anti")
        .groupBy(PROBLEM)
        .agg(count_distinct("event_id").alias("n_requests"))
    )
    store.table("unknown_problems").replace(unmatched_df)
    progress_table = store.table("progress")
    progress_table.upsert(
        funnel.progress(funnel.compute_user_progress(events_df, flows_df), flows_df)
    )
    return progress_table.read()


@job
def tutorial_step_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark every tutorial step as done, current or pending for each user."""
    flows_df = read_problem_flows(spark, data_dir)
    return funnel.compute_step_status(
        funnel.compute_user_progress(
            read_table(spark, data_dir, "tutorial_events"), flows_df
        ),
        flows_df,
    )


@job
def tutorial_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many users reached each tutorial step since their last reset, and their activity at that step."""
    flows_df = read_problem_flows(spark, data_dir)
    return funnel.compute_dropoff(
        funnel.compute_user_progress(
            read_table(spark, data_dir, "tutorial_events"), flows_df
        ),
        flows_df,
    )


def read_problem_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each problem's tutorial flow, joined on level and task."""
    flows_df = read_problems(spark, data_dir).join(
        read_table(spark, data_dir, "tutorial_flows"), ["level", "task"]
    )
    return broadcast_if_small(flows_df.select(PROBLEM, "flow_id", "steps"))
