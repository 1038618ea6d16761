import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from tabloom.llm.queries import balanced_shards
from tabloom.llm.sharding import shard_documents, write_shards
from tests.llm.corpus import (
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
    write_tables,
)


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    return shards


def test_shards_are_balanced_despite_hot_key(spark, tmp_path):
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randint(1, 120)) for _ in range(700)]
    hot_text = generate_text(rng, 60)
    docs = documents(spark, numbered(texts + texts[:100] + [hot_text] * 400))
    assignments = balanced_shards(
        spark, write_tables(tmp_path, documents=docs)
    ).collect()
    sizes = [
        sum(row.size for row in shard) for shard in group_by_shard(assignments).values()
    ]
    assert len(sizes) == 8 and max(sizes) < 1.03 * min(sizes)
    shards_per_text = Counter(
        crc for crc, _ in {(row.text_crc32, row.shard) for row in assignments}
    )
    assert [crc for crc, count in shards_per_text.items() if count > 1] == [
        zlib.crc32(hot_text.encode())
    ]


def test_assigns_every_edge_case_row_to_a_shard(spark, tmp_path):
    assignments = balanced_shards(
        spark, write_tables(tmp_path, documents=documents(spark, make_edge_case_rows()))
    ).collect()
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert Counter(row[:3] for row in assignments) == Counter(
        (doc_id, len(raw) + 1, zlib.crc32(raw)) for doc_id, raw in encoded
    )
    assert set(group_by_shard(assignments)) <= set(range(8))


def test_leaves_have_target_size_and_disjoint_bounding_boxes(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, f"{i:09}", rng.random(), 1000 * rng.random()) for i in range(1000)]
    docs = documents(spark, rows, "doc_id BIGINT, text STRING, x DOUBLE, y DOUBLE")
    shards = shard_documents(
        docs, {"x": col("x"), "y": col("y"), "flat": lit(1)}, target_bytes=2100
    )
    assert [
        {row.dimension for row in level.collect()} for level in shards.levels[:2]
    ] == [{"x"}, {"y"}]
    write_shards(shards.documents, str(tmp_path / "shards"))
    leaves = group_by_shard(
        spark.read.parquet(str(tmp_path / "shards")).collect()
    ).values()
    assert [sum(row.size for row in leaf) for leaf in leaves] == [2000] * 5

    def precedes(lower, upper, axis):
        return max(row[axis] for row in lower) < min(row[axis] for row in upper)

    assert all(
        any(precedes(a, b, axis) or precedes(b, a, axis) for axis in "xy")
        for a, b in combinations(leaves, 2)
    )


def test_requires_exactly_one_sizing_option(spark):
    with pytest.raises(ValueError, match="either"):
        shard_documents(documents(spark, []), {"id": col("doc_id")})
