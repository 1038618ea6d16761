import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabloom.llm.mixing import round_robin_weights, mix_sources, named_weights
from tabloom.operators import execution
from tests.llm.corpus import (
    collect_multiset,
    documents,
    nulls_last,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def expected_targets(sizes):
    weights = {
        source: 1 + i % 3 for i, source in enumerate(sorted(sizes, key=nulls_last))
    }
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        newly_capped = {
            name: 3 * size
            for name, size in sizes.items()
            if name not in capped and scale * weights[name] > 3 * size
        }
        if not newly_capped:
            return {name: capped.get(name, scale * weights[name]) for name in sizes}
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = rng.choices(
        ["web", "Zed", "ápp", "code", "tiny", None], [40, 20, 10, 10, 1, 5], k=900
    )
    regular_rows = [
        (i, generate_text(rng, rng.randint(1, 400)), "en", source)
        for i, source in enumerate(sources)
    ]
    return regular_rows + make_edge_case_rows() + [(9200, None, None, "silent")]


@pytest.mark.parametrize("small_table_rows", [execution.SMALL_TABLE_ROWS, 0])
def test_sources_meet_their_capped_targets(spark, rows, monkeypatch, small_table_rows):
    monkeypatch.setattr(execution, "SMALL_TABLE_ROWS", small_table_rows)
    allocation = mix_sources(
        documents(spark, rows), round_robin_weights([1, 2, 3])
    ).allocation.collect()
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in rows
    )
    assert Counter((row.doc_id, row.size) for row in allocation) == expected_sizes
    sizes = Counter()
    for row in allocation:
        sizes[row.source] += row.size
    targets = expected_targets(sizes)
    assert targets["tiny"] == 3 * sizes["tiny"]
    for source, target in targets.items():
        source_rows = [row for row in allocation if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        full_epochs = int(target // sizes[source]) if sizes[source] else 0
        assert {row.copies for row in source_rows} <= {
            full_epochs,
            min(3, full_epochs + 1),
        }


def test_documents_match_allocation_regardless_of_partitioning(spark, rows):
    docs = documents(spark, rows)
    expected_copies = Counter()
    for row in mix_sources(docs, round_robin_weights([1, 2, 3])).allocation.collect():
        expected_copies[row.doc_id,] += row.copies
    mixed_df = mix_sources(
        docs.repartition(7), round_robin_weights([1, 2, 3])
    ).documents
    assert mixed_df.columns == docs.columns
    assert collect_multiset(mixed_df, "doc_id") == +expected_copies


def test_sample_has_fixed_size_and_matches_inclusion_odds(spark):
    docs = documents(
        spark,
        [(i, "w " * (1 + i % 2), None, "web") for i in range(4000)]
        + [(-1, "w", None, "other")],
    )
    mix = mix_sources(
        docs,
        named_weights({"web": 1}),
        budget=0.4,
        preference=lambda size: F.pow(size, 3),
    )
    rates = {
        size: copies / 2000
        for size, copies in mix.allocation.groupBy("size").sum("copies").collect()
    }
    assert 2000 * (rates[1] + 2 * rates[2]) == pytest.approx(0.4 * 6001, abs=1)
    assert rates[2] / (1 - rates[2]) / (rates[1] / (1 - rates[1])) == pytest.approx(
        8, rel=0.25
    )
