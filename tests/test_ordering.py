import numpy as np
import pandas as pd
import pytest

from tabloom.operators import execution, ordering
from tabloom.operators.ordering import range_partition_by_key
from tabloom.operators.statistics import compute_modes, compute_quantiles, value_counts
from tests.support import (
    assert_same_rows,
    pandas_to_rows,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 9, 600).astype(float)
    values[rng.random(600) < 0.3] = np.nan
    values[100:450] = np.nan
    groups = rng.choice(["hot", "cold", None], 600, p=[0.8, 0.15, 0.05])
    return pd.DataFrame({"key": np.arange(600) ** 3 + 2**60, "g": groups, "v": values})


def test_scan_propagates_values_across_all_null_ranges(spark, frame):
    partitioned = range_partition_by_key(
        spark.createDataFrame(frame).repartition(5), "key", ["g"]
    )
    assert (
        partitioned.rows.groupBy("g", "_range").count().agg({"count": "max"}).first()[0]
        < 60
    )
    result = partitioned.scan(
        {"number": "1L"}, {"size": "1L"}, {"before": "v"}, {"after": "v"}
    ).table()
    groups = frame.groupby("g", dropna=False).v
    expected = frame.assign(
        number=groups.cumcount() + 1,
        size=groups.transform("size"),
        before=groups.transform(lambda values: values.ffill().shift()),
        after=groups.transform(lambda values: values.bfill().shift(-1)),
    )
    assert_same_rows(
        collect_rows(result.select(*expected.columns)), pandas_to_rows(expected)
    )


def test_keys_at_finds_exact_ranks_and_returns_null_out_of_range(spark, frame):
    result = range_partition_by_key(spark.createDataFrame(frame), "key").keys_at(
        {"first": "1", "middle": "n DIV 2", "beyond": "n + 1"}
    )
    assert collect_rows(result) == [(600, frame.key[0], frame.key[299], None)]


@pytest.mark.parametrize("max_stretches", [1, 3, 16])
def test_keys_at_pushes_down_range_filters_without_losing_bigint_precision(
    spark, tmp_path, monkeypatch, max_stretches
):
    monkeypatch.setattr(ordering, "MAX_STRETCHES", max_stretches)
    keys = [
        -(2**63),
        *range(-(2**60), -(2**60) + 20_000, 37),
        *range(2**60, 2**60 + 20_000, 37),
        2**63 - 1,
    ]
    execution.local_table(spark, zip(keys), "key BIGINT").write.parquet(
        str(tmp_path / "keys")
    )
    partitioned = range_partition_by_key(
        spark.read.parquet(str(tmp_path / "keys")), "key"
    )
    for ranks in ([1, len(keys)], [*range(100, 140), 300, 301, 700, *range(900, 940)]):
        result = partitioned.keys_at({f"at_{rank}": str(rank) for rank in ranks})
        assert collect_rows(result) == [
            (len(keys), *(keys[rank - 1] for rank in ranks))
        ]
    assert "GreaterThanOrEqual(key," in get_physical_plan(
        partitioned.keys_at({"middle": "n DIV 2"})
    )


def test_string_keys_are_numbered_in_code_point_order_across_ranges(spark):
    words = sorted(f"{letter}{number}" for letter in "aZé～😀" for number in range(40))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        partitioned = range_partition_by_key(
            execution.local_table(spark, zip(reversed(words)), "word STRING"), "word"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert partitioned.rows.select("_range").distinct().count() > 1
    assert_same_rows(
        collect_rows(partitioned.numbered()),
        [(word, i + 1, 200) for i, word in enumerate(words)],
    )


def test_quantiles_interpolate_and_modes_break_ties_by_smallest_value(spark):
    df = execution.local_table(
        spark,
        [(1.0, 2.0), (2.0, 1.0), (4.0, 2.0), (10.0, 1.0), (None, None)],
        "a DOUBLE, b DOUBLE",
    )
    counts = value_counts(df, {"a": "a", "b": "b"})
    assert_same_rows(
        collect_rows(compute_quantiles(counts, {"half": 0.5, "most": 0.9})),
        [("a", 3, 4, 8.2, 10), ("b", 1.5, 2, 2, 2)],
    )
    assert dict(collect_rows(compute_modes(counts))) == {"a": 1.0, "b": 1.0}


def test_large_lookup_table_is_joined_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(execution, "SMALL_TABLE_ROWS", 3)
    df = spark.range(10).selectExpr("nullif(id, 0) AS id", "id * 2 AS twice")
    assert (
        "broadcast"
        not in execution.broadcast_if_small(df)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert_same_rows(
        collect_rows(execution.attach_group_columns(df.select("id"), df, ["id"])),
        collect_rows(df),
    )
    with pytest.raises(ValueError, match="more than 3 things"):
        execution.collect_small(df, "things")
