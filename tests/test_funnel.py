import random

from tabloom.operators import funnel
from tabloom.operators.execution import local_table
from tabloom.plans.tutorials import tutorial_progress
from tabloom.sources.workspace import Workspace
from tests.support import records, collect_rows

STEPS = ["a", "select_model:X|Y", "a", "b", "c", "b"]
EVENT_NAMES = [
    "a",
    "b",
    "c",
    "select_model:X",
    "select_model:Y",
    "select_model:X|Y",
    "skip",
    "reset",
    None,
]


def test_tree_aggregation_matches_sequential_event_replay(spark):
    rng = random.Random(6)
    event_ids = sorted(
        {
            (rng.randrange(-3, 3) << 50)
            + (rng.randrange(3) << 30)
            + rng.randrange(1 << 18)
            for _ in range(4000)
        }
    )
    users = [None, "", "anonymous", *map(str, range(80))]
    events, expected = [], {}
    for event_id in event_ids:
        uid = rng.choices(users, [15] * 3 + [1] * 80)[0]
        event_name = rng.choice(EVENT_NAMES)
        request = rng.choices(["progress", "skip", "reset", "undo"], [30, 1, 1, 1])[0]
        events.append((event_id, uid, "known", request, event_name))
        progress = expected.get(uid or "anonymous", "")
        accepted_events = STEPS[len(progress) : len(progress) + 1]
        accepted_events = (
            ["select_model:X", "select_model:Y"]
            if len(progress) == 1
            else accepted_events
        )
        if request == "reset":
            progress = ""
        elif accepted_events and (
            request == "skip" or request == "progress" and event_name in accepted_events
        ):
            progress += "s" if request == "skip" else "d"
        expected[uid or "anonymous"] = progress
    events += [*events[::7], (1, "lost", "unknown", "skip", None)]
    rng.shuffle(events)

    events_df = local_table(
        spark,
        events,
        "event_id BIGINT, uid STRING, problem STRING, request STRING, event_name STRING",
    )
    steps = [(str(i), event_pattern) for i, event_pattern in enumerate(STEPS)]
    flows_df = local_table(
        spark,
        [("known", steps)],
        "problem STRING, steps ARRAY<STRUCT<step_id: STRING, expects: STRING>>",
    )
    assert (
        dict(
            collect_rows(
                funnel.compute_user_progress(events_df, flows_df).select("uid", "trail")
            )
        )
        == expected
    )
    assert {len(progress) for progress in expected.values()} == set(range(7))


def test_requests_for_unknown_problems_are_reported(spark, data_dir, workspace):
    tutorial_progress(spark, data_dir, workspace)
    known_problems = {row["problem"] for row in records(data_dir, "problems")}
    unmatched_ids = {
        event["event_id"]
        for event in records(data_dir, "tutorial_events")
        if event["problem"] not in known_problems
    }
    report = dict(
        collect_rows(Workspace(spark, workspace).table("unknown_problems").read())
    )
    assert (
        unmatched_ids
        and sum(report.values()) == len(unmatched_ids)
        and not known_problems & report.keys()
    )
