"""Ordered funnel analysis: track each user's progress through a fixed sequence of steps.

A user's state is the ``trail`` string, with one character per passed step (``d`` for done, ``s`` for skipped), so its
length is the current step index. Any sequence of events reduces to one state transition, which optionally resets the
state and then appends characters that depend only on the step index. Transitions compose associatively, so skewed
keys, such as the shared anonymous user, are tree-reduced across tasks and no array exceeds ``2 ** SPAN_BITS`` entries.

Events have the columns ``event_id``, ``uid``, ``problem``, ``request`` and ``event_name``. Flows have one row per
``problem``, with ``steps``: an array of ``step_id`` and the event that the step ``expects``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tabloom.functions.sql import to_columns

ANONYMOUS = "anonymous"
MODEL_SELECTION_PREFIX = "select_model:"
SPAN_BITS = 16

USER_KEYS = ("uid", "problem")


def compile_flows(flows: DataFrame) -> DataFrame:
    """Add each flow's state-changing ``signals`` and a parallel array of their transitions, ``signal_runs``."""
    model_names = (
        f"split(substr(step.expects, {len(MODEL_SELECTION_PREFIX) + 1}), '[|]')"
    )
    accepted_signals = f"""transform(steps, step -> IF(startswith(step.expects, '{MODEL_SELECTION_PREFIX}'),
        transform({model_names}, name -> 'progress:{MODEL_SELECTION_PREFIX}' || name), array('progress:' || step.expects)))"""
    status_code = "CASE WHEN signal = 'skip' THEN 's' WHEN array_contains(names, signal) THEN 'd' ELSE '' END"
    transition = f"struct(signal = 'reset' AS clears, concat(transform(accepted, names -> {status_code}), array('')) AS appends)"
    return (
        flows.withColumn("accepted", expr(accepted_signals))
        .withColumn(
            "signals", expr("array_union(array('reset', 'skip'), flatten(accepted))")
        )
        .withColumn("signal_runs", expr(f"transform(signals, signal -> {transition})"))
        .drop("accepted")
    )


def group_events_by_span(events: DataFrame, flows: DataFrame) -> DataFrame:
    """Collect and deduplicate each user's relevant events per ``span`` (event id range). Supports streaming input.

    ``flows`` must come from ``compile_flows``. Events whose problem has no flow are dropped.
    """
    signal = "IF(request = 'progress', 'progress:' || event_name, IF(request IN ('skip', 'reset'), request, NULL))"
    return (
        events.join(flows.select("problem", "signals"), "problem")
        .selectExpr(
            f"coalesce(nullif(uid, ''), '{ANONYMOUS}') AS uid",
            "problem",
            "event_id",
            f"shiftright(event_id, {SPAN_BITS}) AS span",
            f"int(array_position(signals, {signal})) AS signal",
        )
        .groupBy(*USER_KEYS, "span")
        .agg(
            expr(
                "collect_set(IF(signal > 0, struct(event_id, signal), NULL)) AS events"
            )
        )
    )


def compute_span_transitions(spans: DataFrame, flows: DataFrame) -> DataFrame:
    """Reduce the events of each span to a single transition, stored in ``run``."""
    transitions = (
        "transform(sort_array(events), event -> element_at(signal_runs, event.signal))"
    )
    return (
        spans.join(flows.select("problem", "signal_runs"), "problem")
        .selectExpr(
            *USER_KEYS,
            "span",
            f"{transitions} AS runs",
            "size(signal_runs[0].appends) AS positions",
        )
        .selectExpr(
            *USER_KEYS,
            "span",
            f"{_compose_transitions_sql('runs', 'positions')} AS run",
        )
    )


def reduce_transitions(
    transitions: DataFrame, first_span: int, last_span: int
) -> DataFrame:
    """Tree-reduce each user's transitions in span order and return the final state as ``trail``."""
    sorted_transitions = expr("sort_array(collect_list(struct(span, run))).run AS runs")
    while (last_span - first_span) >> SPAN_BITS:
        parent_spans = transitions.groupBy(
            *USER_KEYS, expr(f"shiftright(span, {SPAN_BITS}) AS wider")
        ).agg(sorted_transitions)
        transitions = parent_spans.selectExpr(
            *USER_KEYS,
            "wider AS span",
            f"{_compose_transitions_sql('runs', 'size(runs[0].appends)')} AS run",
        )
        first_span = first_span >> SPAN_BITS
        last_span = last_span >> SPAN_BITS
    return (
        transitions.groupBy(*USER_KEYS)
        .agg(sorted_transitions)
        .selectExpr(*USER_KEYS, f"""{_apply_transitions_sql("runs", "''")} AS trail""")
    )


def compute_user_progress(events: DataFrame, flows: DataFrame) -> DataFrame:
    """Return the final ``trail`` per user and problem, applying deduplicated events in ``event_id`` order."""
    min_event_id, max_event_id = events.agg(
        F.min("event_id"), F.max("event_id")
    ).first()
    compiled_flows = compile_flows(flows)
    transitions = compute_span_transitions(
        group_events_by_span(events, compiled_flows), compiled_flows
    )
    return reduce_transitions(
        transitions, (min_event_id or 0) >> SPAN_BITS, (max_event_id or 0) >> SPAN_BITS
    )


def progress(user_states: DataFrame, flows: DataFrame) -> DataFrame:
    """Return each user's current step index, the sorted ids of passed steps and whether the flow is completed."""
    return user_states.join(flows, "problem").selectExpr(
        *USER_KEYS,
        "flow_id",
        "length(trail) AS current_index",
        "sort_array(array_distinct(slice(steps.step_id, 1, length(trail)))) AS done_ids",
        "length(trail) = size(steps) AS completed",
    )


def compute_step_status(user_states: DataFrame, flows: DataFrame) -> DataFrame:
    """Return one row per user and step, marked ``done``, ``current`` or ``pending``."""
    status = "IF(step_index < length(trail), 'done', IF(step_index = length(trail), 'current', 'pending'))"
    return _explode_steps(user_states, flows).selectExpr(
        *USER_KEYS,
        "step_index",
        "step_id",
        f"{status} AS status",
        "length(trail) = size(steps) AS completed",
    )


def compute_dropoff(user_states: DataFrame, flows: DataFrame) -> DataFrame:
    """Count the users who reached, completed, skipped or stopped at each step of each problem."""
    counts = [
        "sum(IF(length(trail) >= step_index, users, 0)) AS n_reached",
        "sum(IF(substr(trail, step_index + 1, 1) = 'd', users, 0)) AS n_done",
        "sum(IF(substr(trail, step_index + 1, 1) = 's', users, 0)) AS n_skipped",
        "sum(IF(length(trail) = step_index, users, 0)) AS n_stopped",
    ]
    state_counts = user_states.groupBy("problem", "trail").agg(
        expr("count(*) AS users")
    )
    return (
        _explode_steps(state_counts, flows)
        .groupBy("problem", "step_index", "step_id")
        .agg(*to_columns(counts))
    )


def _explode_steps(user_states: DataFrame, flows: DataFrame) -> DataFrame:
    return user_states.join(flows, "problem").selectExpr(
        "*", "posexplode(steps.step_id) AS (step_index, step_id)"
    )


def _apply_transitions_sql(transitions: str, initial_state: str) -> str:
    """Return SQL that applies an array of transitions to ``initial_state`` in order."""
    next_state = (
        "IF(next.clears, next.appends[0], so_far || next.appends[length(so_far)])"
    )
    return f"aggregate({transitions}, {initial_state}, (so_far, next) -> {next_state})"


def _compose_transitions_sql(transitions: str, n_positions: str) -> str:
    """Return SQL that composes an array of transitions into one by applying them from every start position."""
    has_reset = f"array_contains({transitions}.clears, true)"
    suffix = f"""substr({_apply_transitions_sql(transitions, "repeat('-', start)")}, start + 1)"""
    suffixes = f"transform(sequence(0, {n_positions} - 1), start -> IF(start > 0 AND {has_reset}, '', {suffix}))"
    return f"struct({has_reset} AS clears, {suffixes} AS appends)"
