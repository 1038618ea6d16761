"""Roll back to an earlier run by restoring the configuration on its run card and retraining its model."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabloom.functions.json_text import parse_json_or_default
from tabloom.models.catalogue import ModelSpec, resolve_recorded
from tabloom.models.problem_models import apply_models
from tabloom.models.registry import ModelRegistry
from tabloom.operators.cards import cards_at, find_card, newest_cards
from tabloom.operators.execution import collect_small
from tabloom.operators.recipes import parse_steps
from tabloom.plans import job
from tabloom.plans.cards import read_all_cards
from tabloom.plans.problem_tables import ProblemTables, labelled_for
from tabloom.plans.recipes import save_recipes
from tabloom.plans.requests import Wish, carry_out
from tabloom.sources.tables import (
    CLASSIFICATION,
    KEY,
    LABEL,
    PROBLEM,
    REGRESSION,
    filter_problems,
    read_table,
)
from tabloom.sources.workspace import Workspace

Card = Mapping[str, Any]

_LINEAGE_COLUMNS = (
    PROBLEM,
    "entry_id",
    "digest",
    "saved_ts",
    "model",
    "task",
    "params",
    "features",
    "recipe",
)


@job
def retrain_from_card(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    problem: str | None = None,
    card_id: str | None = None,
) -> DataFrame:
    """Restore a card's recipe, features and parameters, rebuild the processed table, and refit and replace the model.

    Without a ``card_id``, each problem's latest LinearRegression card that has a recipe is restored. Returns the
    refitted model's prediction for each training row.
    """
    store = Workspace(spark, workspace)
    cards_df = read_all_cards(spark, data_dir, store)
    if card_id is None:
        linear_df = cards_df.where(
            "model = 'LinearRegression' AND recipe IS NOT NULL"
        ).withColumn("task", lit(REGRESSION))
        candidates_df = filter_problems(
            linear_df, None if problem is None else [problem]
        )
    else:
        candidates_df = find_card(cards_df, problem, card_id)
    selected_cards = collect_small(
        newest_cards(candidates_df.select(*_LINEAGE_COLUMNS), [PROBLEM]), "cards"
    )
    if not selected_cards and (problem or card_id):
        raise LookupError(
            f"problem {problem!r} has no card {card_id or 'to retrain from'}"
        )

    specs = [_make_spec_resolver(card)(_task(card)) for card in selected_cards]
    tables = _restore_recipes(spark, data_dir, store, selected_cards)
    requests = []
    for card, spec in zip(selected_cards, specs):
        request = tables.request(card[PROBLEM], spec, _features(card), card["entry_id"])
        skip_reason = tables.obstacle(request)
        # A linear model with no features can still fit an intercept.
        if skip_reason is None or (skip_reason == "no_features" and spec.is_linear):
            requests.append(request)
    scored_df = apply_models(
        labelled_for(tables.rows, requests),
        ModelRegistry(store).train(tables.rows, requests),
    )
    return scored_df.selectExpr(
        KEY, PROBLEM, "request_id AS entry_id", LABEL, "prediction"
    )


@job
def roll_back_runs(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    problems: Sequence[str] | None = None,
    position: int = 1,
) -> DataFrame:
    """Roll each problem back to the card at ``position`` in its history (0 is the latest), regardless of model type.

    The card's recipe becomes the current one, and its retrained model replaces the saved model of the same name. If a
    card lists no features, all are used. Returns one row per problem with a ``status`` and a recomputed ``score``.
    """
    store = Workspace(spark, workspace)
    cards_df = filter_problems(read_all_cards(spark, data_dir, store), problems).select(
        *_LINEAGE_COLUMNS
    )
    selected_cards = collect_small(cards_at(cards_df, position), "cards")
    tables = _restore_recipes(spark, data_dir, store, selected_cards)
    features = [
        _features(card) or tables.features(card[PROBLEM]) for card in selected_cards
    ]
    requests = [
        Wish.of(card["entry_id"], card[PROBLEM], _task(card), _make_spec_resolver(card))
        for card in selected_cards
    ]
    _, results_df = carry_out(store, tables, requests, features)
    problems_df = (
        filter_problems(read_table(spark, data_dir, "run_cards"), problems)
        .select(PROBLEM)
        .distinct()
    )
    status_expr = "coalesce(status, 'no_card') AS status"
    return problems_df.join(results_df, PROBLEM, "full").selectExpr(
        PROBLEM,
        "request_id AS entry_id",
        "task",
        "n_rows",
        status_expr,
        "resolved_model",
        "score",
    )


def _restore_recipes(
    spark: SparkSession, data_dir: str, store: Workspace, cards: Sequence[Card]
) -> ProblemTables:
    recipes = {card[PROBLEM]: parse_steps(card["recipe"]) for card in cards}
    save_recipes(spark, data_dir, store, recipes)
    return ProblemTables.read(spark, data_dir, store, list(recipes))


def _task(card: Card) -> str:
    return REGRESSION if card["task"] == REGRESSION else CLASSIFICATION


def _make_spec_resolver(card: Card) -> Callable[[str], ModelSpec]:
    return partial(
        resolve_recorded,
        card["model"],
        params=parse_json_or_default(card["params"], {}),
    )


def _features(card: Card) -> list[str]:
    return [
        name
        for name in parse_json_or_default(card["features"], [])
        if isinstance(name, str)
    ]
