from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tabloom.operators.execution import local_table
from tabloom.sources import stored
from tabloom.sources.stored import StoredTable
from tabloom.sources.workspace import Workspace
from tests.support import collect_rows

SCHEMA = "part STRING, id INT, value INT"


def test_replace_partitions_overwrites_only_incoming_partitions(spark, workspace):
    table = StoredTable(spark, workspace, partition_by=["part"])
    unchanged_rows = [("", 1, 1), ("007", 2, 1), ("a/b*{c}=%", 3, 1)]
    table.replace_partitions(
        local_table(spark, [*unchanged_rows, ("x", 4, 1), ("x", 5, 1)], SCHEMA)
    )
    snapshot_df = table.read()
    table.replace_partitions(local_table(spark, [("x", 6, 2)], SCHEMA))
    table.replace_partitions(local_table(spark, [], SCHEMA))
    assert sorted(collect_rows(table.read())) == [*unchanged_rows, ("x", 6, 2)]
    assert snapshot_df.count() == 5


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = StoredTable(spark, workspace)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("IF(id = 99, raise_error('stopped'), id) AS id")
        )
    assert sorted(collect_rows(table.read())) == [(0,), (1,), (2,)]


def test_upsert_and_append_new_deduplicate_by_key_and_upserts_are_compacted(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_PENDING_WRITES", 3)
    table = StoredTable(spark, workspace, key=["id"])
    table.upsert(local_table(spark, [("a", 1, 1), ("a", 2, 1)], SCHEMA))
    table.upsert(local_table(spark, [("a", 2, 2)], SCHEMA))
    assert sorted(collect_rows(table.read())) == [("a", 1, 1), ("a", 2, 2)]
    table.append_new(local_table(spark, [("a", 2, 3), ("a", 3, 3)], SCHEMA))
    table.upsert(local_table(spark, [("a", 1, 4)], SCHEMA))
    assert sorted(collect_rows(table.read())) == [("a", 1, 4), ("a", 2, 2), ("a", 3, 3)]
    assert len(table.folders()) == 1


def test_repeated_appends_do_not_rewrite_rows_and_are_read_in_one_scan(
    spark, workspace, capsys
):
    table = StoredTable(spark, workspace, partition_by=["part"], key=["id"])
    rows = [(str(i % 3), i, i) for i in range(40)]
    for row in rows:
        table.append(local_table(spark, [row], SCHEMA))
    assert len(list(Path(workspace).rglob("*.parquet"))) == 40
    assert sorted(collect_rows(table.read())) == sorted(rows)
    table.read().explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_single_key_upsert_and_lookup_touch_only_one_bucket(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_PENDING_WRITES", 2)
    table = StoredTable(spark, workspace, key=["part", "id"], bucket_by=["part"])
    rows = [(f"user{i}", 0, 0) for i in range(200)]
    table.upsert(local_table(spark, rows, SCHEMA))
    original_dirs = set(table.folders())
    for value in (1, 2):
        table.upsert(local_table(spark, [("user0", 0, value)], SCHEMA))
    (rewritten_dir,) = set(table.folders()) - original_dirs
    assert len(original_dirs) == len(table.folders()) > 1
    result = table.read_matching(local_table(spark, [rows[0]], SCHEMA))
    assert collect_rows(result) == [("user0", 0, 2)] and all(
        rewritten_dir in path for path in result.inputFiles()
    )
    assert sorted(collect_rows(table.read())) == sorted([("user0", 0, 2), *rows[1:]])


def test_workspace_prevents_path_traversal(spark, workspace):
    path = Path(Workspace(spark, workspace).path("models", "..", "../../x"))
    assert path.resolve().parent.parent == Path(workspace) / "models"
