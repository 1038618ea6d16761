"""Sample input tables extended with skew and edge cases. All added rows, including corrupt ones, are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabloom.sources.tables import MEASURES, SCHEMAS

SPECIAL_CHARS_NAME = "o'dd 名/x=1"
NOON = datetime(2024, 2, 29, 12)


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> None:
    """Add skew and edge cases to each sample table and write it as three Parquet files in random row order."""
    tables = {name: pq.read_table(f"{sample_dir}/{name}.parquet") for name in SCHEMAS}
    rows = {name: table.to_pylist() for name, table in tables.items()}
    hot_key = rows["problems"][0]["problem"]
    for row in rows["observations"][::3]:
        if row["y"] not in (0, 1, -1):
            row.update(problem=hot_key, site="busy")
    for row in rows["tutorial_events"]:
        if row["event_id"] % 3 == 0:
            row.update(problem=hot_key, uid=None)
    edge_case_rows = {
        "observations": _make_observations(),
        "problems": [
            {
                "problem": SPECIAL_CHARS_NAME,
                "level": 12,
                "target": {"type": "regression"},
                "preferred_features": [None, "y"],
            },
            {
                "problem": "",
                "allowed_models": ["LinearRegression", None, "DecisionTree"],
            },
        ],
        "csv_files": _make_uploads(),
        "recipe_edits": _make_edits(),
        "saved_models": _make_models(),
        "model_outputs": _make_model_outputs(),
        "run_cards": _make_cards(),
    }
    for name, table in tables.items():
        shuffled = rows[name] + edge_case_rows.get(name, [])
        random.Random(name).shuffle(shuffled)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(shuffled[part::3], table.schema),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )


def _make_observations() -> list[dict]:
    base_row = {
        **dict.fromkeys(MEASURES, 0.1),
        "typhoon_alert_flag": 1,
        "obs_date": date(2024, 2, 29),
    }
    return [
        {"row_id": -5, "problem": "lonely", "y": 1.0},
        {
            "row_id": -4,
            "problem": "",
            "site": "",
            "holiday": "nan",
            "rainfall_mm": math.nan,
            "y": math.nan,
        },
        *(
            {
                **base_row,
                "row_id": row_id,
                "problem": SPECIAL_CHARS_NAME,
                "holiday": 'a "b",\nc ',
                "y": 0.3,
            }
            for row_id in range(12)
        ),
        {
            "row_id": 12,
            "problem": SPECIAL_CHARS_NAME,
            "holiday": "",
            "site": "😀",
            "y": 0.3,
        },
    ]


def _make_uploads() -> list[dict]:
    contents = [
        "",
        "\n\r\n",
        "date,only_named,y",
        '\ufeff\r\ny,holiday,date,rainfall_mm\r\n1,"a,""b""",2024/02/29 10:00,"1e2"\r\n'
        "\r\n0, NA,2023-02-29,7d\r\n1\r\n1\r\n",
        "date,rainfall_mm,y\n2024-01/02,.5,Infinity\n2024-1-2, +1. ,0x10\n,,\n1,2,3,4\n2024-03-01,１２,1",
    ]
    return [
        {
            "path": f"odd/{index}.csv",
            "region": "far",
            "problem": SPECIAL_CHARS_NAME,
            "stage": "raw",
            "content": content,
        }
        for index, content in enumerate(contents)
    ] + [
        {
            "path": "odd/old.csv",
            "region": "far",
            "problem": "gone",
            "stage": "processed",
            "content": "",
        }
    ]


def _make_edits() -> list[dict]:
    edits = [
        {
            "request": "missing",
            "rules": [{"col": "rainfall_mm", "strategy": "constant", "value": "2.5"}],
        },
        {"request": "scale", "kind": "minmax", "column_list": " snowfall_cm,,y"},
        {"request": "scale", "kind": "Standard", "column_list": "y"},
        {"request": "onehot", "column_list": ","},
    ]
    return [
        {"edit_id": edit_id, "sent_at": NOON, "problem": SPECIAL_CHARS_NAME, **edit}
        for edit_id, edit in enumerate(edits)
    ] * 2


def _make_models() -> list[dict]:
    terms = [
        {"feature": "rainfall_mm", "weight": 0.5, "fill": 2.0},
        {"feature": "rainfall_mm", "weight": 0.25},
    ]
    return [
        {
            "model_path": "odd/1",
            "problem": SPECIAL_CHARS_NAME,
            "model": "twice",
            "task": "regression",
            "intercept": 0.1,
            "terms": terms,
        },
        {
            "model_path": "odd/2",
            "problem": SPECIAL_CHARS_NAME,
            "model": "flat",
            "task": "regression",
            "intercept": 0.3,
            "terms": [],
        },
        {
            "model_path": "odd/3",
            "problem": "lonely",
            "model": "sure",
            "task": "classification",
            "intercept": 900.0,
            "terms": terms,
        },
    ]


def _make_model_outputs() -> list[dict]:
    outputs = [
        {"y": 1.0, "probability": 0.35},
        {"y": 0.0, "probability": 35 * 0.01},
        {"y": 1.0, "probability": math.nan, "margin": 800.0},
        {"y": 0.0, "margin": -800.0, "prediction": 2.0},
        {"y": 1.0, "prediction": -1.0},
        {"y": math.nan, "prediction": math.nan},
    ]
    return [
        {
            "case_id": 2 * index + (task == "regression"),
            "model": "odd",
            "problem": "lonely",
            "task": task,
            "scored_at": NOON,
            **output,
        }
        for task in ("classification", "regression")
        for index, output in enumerate(outputs)
    ] * 2


def _make_cards() -> list[dict]:
    valid_card = json.dumps(
        {
            "id": "odd-1",
            "model": "KNN",
            "metric": "rmse",
            "score": 1,
            "params": {"note": 'a,"b"\n', "C": 1.0},
        }
    )
    undated_card = json.dumps(
        {
            "model": "LinearRegression",
            "pipeline": [],
            "extras": None,
            "extra": {"public_rows": 3},
        }
    )
    payloads = [
        valid_card,
        valid_card,
        undated_card,
        "{}",
        valid_card + " x",
        valid_card[:-1],
        f"[{valid_card}]",
        f"{valid_card},{valid_card}",
        "{'model': 'KNN'}",
        "null",
        "",
    ]
    return [
        {"entry_id": entry_id, "problem": SPECIAL_CHARS_NAME, "card": payload}
        for entry_id, payload in enumerate(payloads)
    ]
