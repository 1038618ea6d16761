import json
import random

import numpy as np
import pandas as pd
import pytest

from tabloom.operators.encode import indicator_names, one_hot
from tabloom.operators.execution import local_table
from tabloom.operators.impute import impute
from tabloom.operators.recipes import apply_recipe, fit_transform_recipes, parse_steps
from tabloom.operators.scale import scale
from tests.step_by_step import apply_reference_recipe
from tests.support import assert_same_rows, pandas_to_rows, records, collect_rows


def random_step(rng: random.Random) -> dict:
    def random_fill_options() -> dict:
        strategy = rng.choice(
            [
                "mean",
                "MEDIAN",
                "mode",
                "constant",
                "ffill",
                "bfill",
                "ffill",
                "nearest",
                None,
            ]
        )
        return {"strategy": strategy, "value": rng.choice([None, -3, 0.5, "other"])}

    columns = rng.sample(
        ["a", "b", "flat", "empty", "holiday", "unknown"], rng.randrange(4)
    )
    return rng.choice(
        [
            {"type": "missing", "columns": columns, **random_fill_options()},
            {
                "type": "missing",
                "rules": [
                    {"col": column, **random_fill_options()} for column in columns * 2
                ],
            },
            {"type": "scale", "kind": "standard", "columns": columns},
            {"type": "scale", "kind": "minmax", "columns": columns},
            {"type": rng.choice(["onehot", "trim"]), "columns": columns},
        ]
    )


def test_random_recipes_match_reference_implementation(spark):
    data_rng = np.random.default_rng(2)
    step_rng = random.Random(2)
    pdf = pd.DataFrame(
        {"row_id": range(2000), "problem": data_rng.integers(0, 120, 2000).astype(str)}
    )
    pdf = pdf.assign(
        a=data_rng.normal(1e3, 5, 2000).round(),
        b=data_rng.integers(0, 3, 2000) / 10,
        flat=0.1,
        empty=np.nan,
    )
    pdf["holiday"] = data_rng.choice(["x", "y", "Y"], 2000)
    columns = ["a", "b", "flat", "empty", "holiday"]
    pdf[columns] = pdf[columns].mask(data_rng.random((2000, 5)) < 0.3)
    steps = {
        str(problem): [random_step(step_rng) for _ in range(step_rng.randrange(5))]
        for problem in range(115)
    }

    result, _ = fit_transform_recipes(
        spark.createDataFrame(pdf), steps, columns, "problem", "row_id"
    )
    expected = pd.concat(
        apply_reference_recipe(rows, steps.get(problem, []), columns[:4])
        for problem, rows in pdf.groupby("problem")
    )
    assert_same_rows(
        collect_rows(result.select(*expected.columns)), pandas_to_rows(expected)
    )


def test_job_count_does_not_scale_with_recipe_length(spark):
    df = local_table(spark, [(1.0,), (3.0,), (None,), (11.0,)], "x DOUBLE")
    steps = [
        {"type": "scale", "kind": "standard"},
        {"type": "missing"},
        {"type": "scale", "kind": "minmax"},
    ]
    job_counts = []
    for repeats in (1, 6):
        spark.sparkContext.setJobGroup(f"recipe-{repeats}", "count the passes")
        assert_same_rows(
            collect_rows(apply_recipe(df, steps * repeats, ["x"])),
            [(0.0,), (0.2,), (0.4,), (1.0,)],
        )
        job_counts.append(
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"recipe-{repeats}"
                )
            )
        )
    assert job_counts[1] <= job_counts[0] + 1


def test_fit_where_computes_statistics_from_matching_rows_only(spark):
    df = local_table(
        spark, [(1, 1.0), (2, 3.0), (3, None), (4, 100.0)], "id INT, `odd.name` DOUBLE"
    )
    steps = [
        {"type": "scale", "kind": "standard"},
        {"type": "missing", "strategy": "mean"},
    ]
    assert sorted(
        collect_rows(apply_recipe(df, steps, ["odd.name"], fit_where="id < 4"))
    ) == [
        (1, -1),
        (2, 1),
        (3, 0),
        (4, 98),
    ]


def test_one_hot_encodes_nulls_and_empty_strings_and_reuses_vocabulary(spark):
    df = local_table(spark, [("a", 1), (None, 2), ("", 3)], "c STRING, id INT")
    encoded = one_hot(df, ["c"])
    assert encoded.columns == ["id", "c___NA__", "c_a", "c_nan"]
    assert sorted(collect_rows(encoded)) == [
        (1, False, True, False),
        (2, False, False, True),
        (3, True, False, False),
    ]
    new_df = local_table(spark, [("A", 4), ("a", 5)], "c STRING, id INT")
    assert min(collect_rows(one_hot(new_df, ["c"], indicator_names(df, ["c"])))) == (
        4,
        False,
        False,
        False,
    )
    with pytest.raises(ValueError, match="collide"):
        one_hot(new_df, ["c"])


def test_invalid_options_are_rejected(spark):
    df = local_table(spark, [(1.0,)], "x DOUBLE")
    for invalid_call in (
        lambda: impute(df, ["x"], "nearest"),
        lambda: impute(df, ["x"], "ffill"),
        lambda: scale(df, ["x"], "robust"),
    ):
        with pytest.raises(ValueError):
            invalid_call()


@pytest.mark.parametrize(
    "text", [None, "", '[{"type": "scale"', '{"type": "scale"}', "[1, null]"]
)
def test_parse_steps_returns_empty_list_for_malformed_recipes(text):
    assert parse_steps(text) == []
