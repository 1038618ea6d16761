import pytest
from pyspark.sql.functions import spark_partition_id

from tabloom.operators import execution
from tabloom.operators.encode import one_hot_arrays
from tabloom.operators.execution import fetch_if_small, is_small, broadcast_if_small
from tabloom.operators.skew import join_salted
from tests.support import collect_rows


@pytest.mark.parametrize(
    "wide",
    [
        "repeat('x', 99)",
        "array_repeat(id, 20)",
        "array(struct(map(id, repeat('x', 99))))",
    ],
)
def test_byte_size_is_checked_before_collecting(spark, monkeypatch, wide):
    monkeypatch.setattr(execution, "SMALL_TABLE_BYTES", 5000)
    df = spark.range(100).selectExpr("id", f"{wide} AS wide")
    assert not is_small(df) and fetch_if_small(df) is None
    assert is_small(df.limit(5)) and fetch_if_small(df.select("id")).to_pydict() == {
        "id": list(range(100))
    }


def test_lookup_too_large_to_broadcast_is_computed_once(spark, monkeypatch, capsys):
    monkeypatch.setattr(execution, "SMALL_TABLE_ROWS", 10)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    lookup_df = broadcast_if_small(spark.range(100).mapInArrow(count_rows, "id BIGINT"))
    assert (
        spark.range(50).join(lookup_df, "id").count() == 50 and row_counter.value == 100
    )
    for df, expect_hint in (
        (lookup_df, False),
        (broadcast_if_small(spark.range(10)), True),
        (broadcast_if_small(spark.range(0)), True),
    ):
        df.explain("extended")
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_hint


def test_salted_join_spreads_hot_keys_across_partitions_and_preserves_rows(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "array(NULL, 'hot', string(id))[id % 3] AS name"
    )
    counts_df = (
        skewed_df.groupBy("name")
        .count()
        .where("NOT name <=> '2'")
        .hint("shuffle_merge")
    )
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        joined = collect_rows(
            join_salted(skewed_df, counts_df, ["name"], "count", "id").withColumn(
                "task", spark_partition_id()
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert [count for _, _, count, _ in sorted(joined)] == [
        1000,
        1000,
        None,
        *[1000, 1000, 1] * 999,
    ]
    assert all(
        len({partition for _, name, _, partition in joined if name == hot_key}) > 3
        for hot_key in (None, "hot")
    )


def test_one_hot_arrays_support_high_cardinality(spark):
    encoded = one_hot_arrays(spark.range(10_001), "id").where("id = 7").first()
    assert (
        len(encoded.indicators) == 10_001
        and encoded.indicator_names[encoded.indicators.index(True)] == "id_7"
    )
