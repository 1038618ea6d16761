"""Tests for preprocessing uploads using their own schemas, checked against pandas."""

import csv
import re

import pandas as pd
import pytest
from tabloom.operators import execution
from tabloom.plans import uploads
from tabloom.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    recorded_plans,
    records,
    collect_rows,
)

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


@pytest.fixture
def odd_uploads(tmp_path):
    # Synthetic edge cases: feature name collisions, ragged rows, and duplicate, empty and missing files.
    name_collision_file = (
        "a.csv",
        "p",
        "c,c_red,none,y\nred,0,,1\nred,4,,\nblue\n1,2,3,4,5\n",
    )
    files = [
        *(
            name_collision_file,
            ("b.csv", "p", "c_red,c_red\n2,9\n"),
            ("c.csv", "p", ""),
            ("d.csv", "p", None),
        ),
        *(
            ("e.csv", None, "x\n1\n"),
            ("f.csv", "labels", "y\n1\n"),
            (None, "q", "x\n3\n"),
        ),
        *[("g.csv", "twice", "x,y\n1,0\n3,1\n")] * 2,
    ]
    files_pdf = pd.DataFrame(files, columns=["path", "problem", "content"]).assign(
        region="r", stage="raw"
    )
    files_pdf.to_parquet(tmp_path / "csv_files.parquet")
    return str(tmp_path)


def test_prepared_dataset_has_feature_columns_for_selected_steps(
    spark, tmp_path, workspace
):
    content = "date,size,age,colour,note,y\n,1,10,red,a,1\n,3,,,b,0\n,,30,blue,c,\n"
    file = {
        "path": "a.csv",
        "region": "r",
        "problem": "p",
        "stage": "raw",
        "content": content,
    }
    pd.DataFrame([file]).to_parquet(tmp_path / "csv_files.parquet")
    uploads.prepare_uploaded_datasets(
        spark, str(tmp_path), workspace, fill=["size"], scale=["age"], encode=["colour"]
    )
    prepared_df = uploads.prepared_dataset(spark, str(tmp_path), workspace, "p").drop(
        "path"
    )
    assert prepared_df.columns == [
        "line_no",
        "y",
        "age",
        "colour_blue",
        "colour_red",
        "size",
    ]
    expected = [
        (1, 1.0, -1.0, 0.0, 1.0, 1.0),
        (2, 0.0, None, 0.0, 0.0, 3.0),
        (3, None, 1.0, 1.0, 0.0, 2.0),
    ]
    assert_same_rows(collect_rows(prepared_df), expected)


def test_preprocessing_does_not_shuffle_by_line_number(spark, data_dir):
    with recorded_plans() as plans:
        result = uploads.prepare_uploaded_datasets(spark, data_dir)
    assert not any(
        re.search(r"Exchange hashpartitioning\([^)]*line_no", plan)
        for plan in [*plans, get_physical_plan(result)]
    )


@pytest.mark.parametrize(
    "small_rows", [execution.SMALL_TABLE_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_edge_case_uploads_preserve_cells_and_stored_rows(
    spark, odd_uploads, workspace, monkeypatch, small_rows
):
    monkeypatch.setattr(execution, "SMALL_TABLE_ROWS", small_rows)
    cells_df = uploads.prepare_uploaded_datasets(spark, odd_uploads, workspace)
    assert_same_rows(
        collect_rows(cells_df.groupBy("problem").count()),
        [("p", 12), ("q", 1), ("twice", 4)],
    )
    expected = [
        ("a.csv", 1, "p", 1.0, [("c_red", 1.0), ("none", None)]),
        ("a.csv", 2, "p", None, [("c_red", pytest.approx(2**0.5)), ("none", None)]),
        ("a.csv", 3, "p", None, [("c_blue", 1.0), ("c_red", 0.0), ("none", None)]),
        ("b.csv", 1, "p", None, [("c_red", 1.0), ("none", None)]),
        (None, 1, "q", None, [("x", 0.0)]),
        ("g.csv", 1, "twice", 0.0, [("x", -1.0)]),
        ("g.csv", 2, "twice", 1.0, [("x", 1.0)]),
    ]
    assert_same_rows(
        collect_rows(Workspace(spark, workspace).table("prepared_uploads").read()),
        expected,
    )
