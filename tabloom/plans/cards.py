"""Store, export and compare run cards, the records of past training runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabloom.operators import cards
from tabloom.operators.execution import cached, checkpoint, spread
from tabloom.plans import job
from tabloom.sources.tables import PROBLEM, filter_problems, read_table
from tabloom.sources.workspace import Workspace


@job
def load_run_cards(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Append logged cards of all formats to the run table, and list each problem's cards newest first.

    Malformed entries are quarantined. Cards are deduplicated and the load is idempotent. Cards written to the same
    table by training jobs have no log entry and are not listed; ``compare_run_cards`` shows both kinds.
    """
    store = Workspace(spark, workspace)
    runs_table = store.table("runs")
    with cached(cards.parse_entries(_read_card_entries(spark, data_dir))) as entries_df:
        store.table("quarantined_cards").append_new(
            entries_df.where("NOT readable").select("entry_id", PROBLEM, "card")
        )
        runs_table.append_new(
            cards.distinct_cards(entries_df.where("readable").drop("readable"))
        )
    logged_df = runs_table.read().where("entry_id IS NOT NULL")
    summary_df = logged_df.selectExpr(
        *(
            "entry_id",
            PROBLEM,
            "digest",
            "card_id",
            "saved_ts",
            "region",
            "model",
            "task",
            "metric",
            "score",
            "passed",
        ),
        "coalesce(from_json(features, 'ARRAY<STRING>'), array()) AS features",
        "json_array_length(recipe) AS n_steps",
        "try_cast(try_cast(get_json_object(extras, '$.public_rows') AS DECIMAL(20)) AS BIGINT) AS public_rows",
    )
    return cards.number_newest_first(summary_df).drop("digest")


@job
def show_card(
    spark: SparkSession,
    data_dir: str,
    problem: str,
    card_id: str,
    workspace: str | None = None,
) -> DataFrame:
    """Return one card with its parameters, features, recipe and extras."""
    return cards.find_card(
        read_all_cards(spark, data_dir, Workspace(spark, workspace)), problem, card_id
    )


@job
def compare_run_cards(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    problems: Sequence[str] | None = None,
    keys: Sequence[str] = (
        *cards.COMPARISON_KEYS,
        "params.max_depth",
        "extras.public_rows",
    ),
) -> DataFrame:
    """Compare cards on the given keys, which may be nested paths into their parameters and extras."""
    cards_df = filter_problems(
        read_all_cards(spark, data_dir, Workspace(spark, workspace)), problems
    )
    return cards.compare_cards(cards_df, keys, keep=["entry_id"])


@job
def export_run_cards(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Export every valid log entry as flat CSV, partitioned by problem, with nested values as JSON strings."""
    export_df = checkpoint(
        cards.parse_cards(_read_card_entries(spark, data_dir)).selectExpr(
            *("entry_id", PROBLEM, "model", "task", "metric", "score", "passed"),
            "coalesce(extras, '{}') AS extra",
            "coalesce(params, '{}') AS params",
            "coalesce(features, '[]') AS features",
        )
    )
    Workspace(spark, workspace).table("card_export").replace(
        export_df.selectExpr("* EXCEPT (entry_id)", f"{PROBLEM} AS dataset")
    )
    return export_df


@job
def cards_leaderboard(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Rank each problem's models, per metric, by their best recorded score."""
    return cards.leaderboard(
        read_all_cards(spark, data_dir, Workspace(spark, workspace))
    )


def read_all_cards(spark: SparkSession, data_dir: str, store: Workspace) -> DataFrame:
    """Return the deduplicated union of the workspace's run table and the logged cards not yet loaded into it."""
    logged_df = cards.distinct_cards(
        cards.parse_cards(_read_card_entries(spark, data_dir))
    )
    runs_table = store.table("runs")
    return (
        runs_table.read().unionByName(runs_table.unseen(logged_df))
        if runs_table.exists()
        else logged_df
    )


def _read_card_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "run_cards"), "entry_id")
