"""Streaming jobs that share their logic with the batch jobs and converge to the same results.

Late and duplicate rows can arrive at any time, so no watermarks are set and late data is never dropped. When restarted
with the same ``workspace``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date, trunc

from tabloom.functions.scores import confusion_matrix_metric
from tabloom.operators import funnel
from tabloom.operators.cards import newest_cards, parse_cards
from tabloom.operators.execution import checkpoint
from tabloom.operators.metrics import compute_confusion_counts
from tabloom.operators.profile import missing_rates
from tabloom.plans import job
from tabloom.plans.scoring import predictions
from tabloom.plans.tutorials import read_problem_flows
from tabloom.sources.tables import (
    FEATURES,
    LABEL,
    PROBLEM,
    select_classifier_outputs,
    read_table,
    stream_table,
)
from tabloom.sources.workspace import Workspace
from tabloom.streaming.sinks import append_stream, upsert_stream


@job
def stream_tutorial_progress(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep each user's tutorial progress up to date, even when requests arrive out of order.

    Streaming state is keyed by user and span of event IDs, which bounds the size of each state row and distributes hot
    keys across tasks. A late event updates one span; progress is then recomputed from the user's stored spans.
    """
    store = Workspace(spark, workspace)
    flows = funnel.compile_flows(read_problem_flows(spark, data_dir))
    spans_table = store.table("live_spans")

    def update_progress(changed_spans: DataFrame) -> DataFrame:
        batch_df = checkpoint(changed_spans)
        spans_table.upsert(funnel.compute_span_transitions(batch_df, flows))
        user_spans = checkpoint(spans_table.read_matching(batch_df))
        min_span, max_span = user_spans.agg(F.min("span"), F.max("span")).first()
        return funnel.progress(
            funnel.reduce_transitions(user_spans, min_span or 0, max_span or 0), flows
        ).drop("done_ids")

    events = stream_table(spark, data_dir, "tutorial_events", files_per_batch)
    return upsert_stream(
        funnel.group_events_by_span(events, flows),
        store,
        "live_progress",
        interval,
        update_progress,
    )


@job
def stream_predict(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming observations with their problem's saved models and append the predictions to a table."""
    scored_df = predictions(
        stream_table(spark, data_dir, "observations", files_per_batch),
        read_table(spark, data_dir, "saved_models"),
    )
    return append_stream(
        scored_df, Workspace(spark, workspace), "live_predictions", interval
    )


@job
def stream_missing_rates(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track missing-value rates per problem, column and month. Late rows count toward their event-time month."""
    observations = stream_table(spark, data_dir, "observations", files_per_batch).where(
        "obs_date IS NOT NULL"
    )
    rates = missing_rates(
        observations.withColumn("month_start", trunc("obs_date", "month")),
        [*FEATURES, LABEL],
        [PROBLEM, "month_start"],
    )
    return upsert_stream(
        rates, Workspace(spark, workspace), "live_missing_rates", interval
    )


@job
def stream_daily_confusion(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track confusion counts and accuracy per deployed classifier and UTC day, dropping duplicates however late."""
    model_outputs = stream_table(
        spark, data_dir, "model_outputs", files_per_batch
    ).withColumn("scored_on", to_date("scored_at"))
    classifier_outputs = select_classifier_outputs(
        model_outputs, PROBLEM, "scored_on", LABEL, "score"
    )
    counts = compute_confusion_counts(
        classifier_outputs, LABEL, "score", [PROBLEM, "model", "scored_on"]
    )
    return upsert_stream(
        counts.withColumn("accuracy", confusion_matrix_metric("accuracy")),
        Workspace(spark, workspace),
        "live_confusion",
        interval,
    )


@job
def stream_latest_cards(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the latest card per problem and model. An older card that arrives late never replaces a newer one."""
    cards = parse_cards(
        stream_table(spark, data_dir, "run_cards", files_per_batch)
    ).where("model IS NOT NULL AND saved_ts IS NOT NULL")
    latest_cards = newest_cards(
        cards.select(
            PROBLEM, "model", "entry_id", "saved_ts", "metric", "score", "passed"
        ),
        [PROBLEM, "model"],
    )
    return upsert_stream(
        latest_cards, Workspace(spark, workspace), "live_cards", interval
    )
