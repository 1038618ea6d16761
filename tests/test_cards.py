import csv
import json
from pathlib import Path

from tabloom.plans import cards
from tabloom.sources.workspace import Workspace
from tests.awkward import SPECIAL_CHARS_NAME
from tests.support import assert_same_rows, read_valid_cards, records, collect_rows


def test_load_is_idempotent_and_quarantines_malformed_cards(spark, data_dir, workspace):
    first_load = collect_rows(cards.load_run_cards(spark, data_dir, workspace))
    assert_same_rows(
        collect_rows(cards.load_run_cards(spark, data_dir, workspace)), first_load
    )
    valid_ids = {entry_id for entry_id, _, _ in read_valid_cards(data_dir)}
    malformed_rows = [
        tuple(entry.values())
        for entry in records(data_dir, "run_cards")
        if entry["entry_id"] not in valid_ids
    ]
    assert_same_rows(
        collect_rows(Workspace(spark, workspace).table("quarantined_cards").read()),
        malformed_rows,
    )
    (card,) = cards.show_card(
        spark, data_dir, SPECIAL_CHARS_NAME, "odd-1", workspace
    ).collect()
    assert json.loads(card.params) == {"note": 'a,"b"\n', "C": 1.0}


def test_export_preserves_nested_values_and_overwrites_previous_export(
    spark, data_dir, workspace
):
    def to_canonical_json(value):
        return json.dumps(value, sort_keys=True)

    cards.export_run_cards(spark, data_dir, workspace)
    result = collect_rows(cards.export_run_cards(spark, data_dir, workspace))
    expected = [
        (
            entry_id,
            problem,
            *map(card.get, ("model", "task", "metric")),
            None if card.get("score") is None else float(card["score"]),
            card.get("passed"),
            *map(
                to_canonical_json,
                (
                    card.get("extras") or card.get("extra", {}),
                    card.get("params", {}),
                    card.get("features", []),
                ),
            ),
        )
        for entry_id, problem, card in read_valid_cards(data_dir)
    ]
    assert_same_rows(
        [
            (*row[:7], *(to_canonical_json(json.loads(text)) for text in row[7:]))
            for row in result
        ],
        expected,
    )

    export_table = Workspace(spark, workspace).table("card_export")
    assert_same_rows(
        collect_rows(export_table.read().drop("dataset")), [row[1:] for row in result]
    )
    with next(Path(export_table.folders()[0]).glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        header, first_row, *_ = csv.reader(file)
    assert header == [
        "problem",
        "model",
        "task",
        "metric",
        "score",
        "passed",
        "extra",
        "params",
        "features",
    ]
    assert isinstance(json.loads(first_row[-1]), list)


def test_compare_supports_arbitrary_keys_before_and_after_load(
    spark, data_dir, workspace
):
    keys = ["ts", "created_at", "pipeline", "params.C"]

    def collect_comparison():
        rows = collect_rows(
            cards.compare_run_cards(
                spark, data_dir, workspace, keys=[*keys, "pipeline_hash"]
            )
        )
        return {
            row[0]: [*(text and json.loads(text) for text in row[3:-1]), row[-1]]
            for row in rows
        }, len(rows)

    before_load = collect_comparison()
    loaded_ids = {
        row.entry_id
        for row in cards.load_run_cards(spark, data_dir, workspace).collect()
    }
    expected = {
        entry_id: [
            *map(card.get, keys[:3]),
            card.get("params", {}).get("C"),
            card.get("pipeline_hash"),
        ]
        for entry_id, _, card in read_valid_cards(data_dir)
        if entry_id in loaded_ids
    }
    assert before_load == collect_comparison() == (expected, len(expected))
