import csv
from datetime import date
from pathlib import Path

import pytest

from tabloom.operators import execution
from tabloom.operators.execution import local_table
from tabloom.sources.csv_files import (
    partition_csv_lines,
    read_csv,
    read_csv_collection,
    write_csv,
)
from tabloom.sources.tables import read_table
from tests.support import assert_same_rows, records, collect_rows


def csv_files(directory):
    for path in sorted(Path(directory).glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            yield list(csv.reader(file))


def test_large_dataset_is_split_into_ordered_files_with_headers(spark, tmp_path):
    lines_df = spark.range(1000).selectExpr(
        "IF(id % 10 = 0, 'small', 'large') AS name", "id", "string(id) AS line"
    )
    headers_df = local_table(
        spark, [("small", "s"), ("large", "l")], "name STRING, line STRING"
    )
    partitioned_df = partition_csv_lines(
        lines_df.repartition(3), headers_df, ["name"], "id", rows_per_file=200
    )
    partitioned_df.write.partitionBy("name").text(str(tmp_path / "out"))
    files = list(csv_files(tmp_path / "out" / "name=large"))
    assert len(files) == 5 and all(file[0] == ["l"] for file in files)
    assert [int(line[0]) for file in files for line in file[1:]] == [
        i for i in range(1000) if i % 10
    ]


def test_csv_round_trip_preserves_values_and_infers_types(spark, tmp_path):
    rows = [
        (date(2024, 2, 29), ' a,"b" ', 1.5),
        (None, "7", None),
        (None, "two\nlines", 2.0),
    ]
    write_csv(
        local_table(spark, rows, "date DATE, text STRING, number DOUBLE"),
        str(tmp_path / "out"),
    )
    assert_same_rows(collect_rows(read_csv(spark, str(tmp_path / "out"))), rows)


def test_csv_collection_aligns_columns_by_name(spark, tmp_path):
    (tmp_path / "north 1").mkdir()
    (tmp_path / "north 1" / "a.csv").write_text(
        "\ufeffdate,x,y\n2024/01/02,1,NA\n", "utf-8"
    )
    (tmp_path / "b.csv").write_text("y,memo,x\r\n2,7d,null\r\n")
    (tmp_path / "empty.csv").write_text("")
    df = read_csv_collection(spark, str(tmp_path)).selectExpr(
        "right(path, 5)", "date", "x", "y", "memo"
    )
    assert_same_rows(
        collect_rows(df),
        [
            ("a.csv", date(2024, 1, 2), 1.0, None, None),
            ("b.csv", None, None, 2.0, "7d"),
        ],
    )


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("read", [read_csv, read_csv_collection])
def test_records_with_extra_fields_raise_or_are_quarantined(
    spark, tmp_path, read, multi_line
):
    (tmp_path / "a.csv").write_text('a,b\n1,"2,2"\n3,4,5\n6\n7,8,\n')
    path = str(tmp_path / "a.csv")
    quarantine_path = str(tmp_path / "quarantine")
    with pytest.raises(Exception, match="more fields than its header"):
        read(spark, path, "a INT", multi_line).collect()
    assert collect_rows(
        read(spark, path, None, multi_line, quarantine_path).select("a", "b")
    ) == [(1, "2,2"), (6, None)]
    assert [
        row.record.strip() for row in spark.read.parquet(quarantine_path).collect()
    ] == ["3,4,5", "7,8,"]


def test_csv_collection_supports_more_files_than_collect_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(execution, "SMALL_TABLE_ROWS", 2)
    for i in range(12):
        (tmp_path / f"{i}.csv").write_text(
            f"x,y\n{i},0\n" if i % 2 else f"y,z,x\n0,0,{i}\n"
        )
    df = read_csv_collection(spark, str(tmp_path), "x INT, absent DATE")
    assert sorted(collect_rows(df.drop("path"))) == [(i, None) for i in range(12)]
