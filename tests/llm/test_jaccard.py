import random
import tracemalloc
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabloom.llm.components import connected_components
from tabloom.llm.jaccard import blocks, drop_near_duplicates, jaccard_join, join
from tabloom.llm.jaccard.census import (
    _MERGED_COUNT_SCHEMA,
    _sum_shared_counts,
    _pack_counts,
    compute_shingle_stats,
)
from tabloom.llm.jaccard.signatures import compute_signatures
from tabloom.llm.queries import near_duplicate_groups
from tabloom.operators import execution
from tabloom.operators.execution import local_table
from tests.llm.corpus import (
    ascii_lower,
    collect_multiset,
    documents,
    nulls_last,
    numbered,
    make_edge_case_rows,
    split_words,
    words,
)
from tests.support import records, sample_dir


def shingles(text, width=5):
    tokens = split_words(ascii_lower(text))
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def meets_jaccard_threshold(left, right, threshold):
    n_common = len(left & right)
    return n_common > 0 and n_common >= threshold * (len(left) + len(right) - n_common)


def brute_force(rows, width=5, threshold=Fraction(3, 4)):
    shingle_sets = [shingles(row[1], width) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if groups[a] is not groups[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    return [
        (
            row[0],
            len(shingle_set),
            min((rows[member][0] for member in group), key=nulls_last),
            len(group),
        )
        for row, shingle_set, group in zip(rows, shingle_sets, groups)
    ]


@pytest.fixture(scope="module")
def rows():
    """Return borderline near-duplicates, a transitive chain, texts sharing a passage, duplicates, short texts and edge cases."""
    rng = random.Random(6)

    def apply_random_edits(tokens, n_edits):
        tokens = list(tokens)
        for _ in range(n_edits):
            start = rng.randrange(len(tokens))
            tokens[start : start + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
        return tokens

    texts = []
    for length, n_copies in ((12, 10), (40, 60), (130, 90), (300, 10)):
        original = words(rng, length)
        texts += [
            apply_random_edits(original, rng.randint(0, 1 + length // 25))
            for _ in range(n_copies)
        ]
    chain_tokens = words(rng, 400)
    shared_passage = words(rng, 64)
    texts += [chain_tokens[start : start + 100] for start in range(0, 300, 10)]
    texts += [
        words(rng, rng.randint(2, 25)) + shared_passage + words(rng, rng.randint(2, 25))
        for _ in range(70)
    ]
    texts += [words(rng, rng.randint(1, 60)) for _ in range(40)] + [
        ["Two", "words"],
        ["two", "WORDS"],
        ["two"],
    ] * 15
    boundary_tokens = words(rng, 12)
    texts += [boundary_tokens[:10], boundary_tokens]
    rng.shuffle(texts)
    return numbered(map(" ".join, texts)) + make_edge_case_rows()


COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size")


def test_groups_and_links_match_brute_force(spark, rows):
    join_result = jaccard_join(documents(spark, rows))
    assert collect_multiset(join_result.groups(), *COLUMNS) == Counter(
        brute_force(rows)
    )
    pairs = combinations({shingles(row[1]) for row in rows}, 2)
    expected = sorted(
        len(a & b) / len(a | b)
        for a, b in pairs
        if meets_jaccard_threshold(a, b, Fraction(3, 4))
    )
    assert sorted(row.jaccard for row in join_result.links().collect()) == expected
    assert expected[0] == 0.75


def test_custom_settings_match_brute_force_without_broadcasts(spark, rows, monkeypatch):
    monkeypatch.setattr(execution, "SMALL_TABLE_ROWS", 0)
    monkeypatch.setattr(blocks, "BLOCK_NODES", 8)
    groups = jaccard_join(documents(spark, rows), width=3, threshold=0.85).groups()
    assert collect_multiset(groups, *COLUMNS) == Counter(
        brute_force(rows, 3, Fraction(85, 100))
    )


def test_sample_corpus_matches_brute_force(spark):
    sample = [
        (row["doc_id"], row["text"])
        for row in records(sample_dir("sf0.01"), "documents")
    ]
    assert collect_multiset(
        near_duplicate_groups(spark, sample_dir("sf0.01"))
    ) == Counter(brute_force(sample))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows() + numbered(
        ["a b c d e f g h i j", "a b c d e f g h i j k", "a b c d e"]
    )
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    duplicate_text = rows[5][1]
    expected_dropped = Counter(
        [(9006, duplicate_text), (None, duplicate_text), (1, "a b c d e f g h i j k")]
    )
    assert deduplicated_df.columns == docs.columns
    assert (
        collect_multiset(deduplicated_df, "doc_id", "text")
        == Counter(row[:2] for row in rows) - expected_dropped
    )


def test_shingle_stats_aggregate_across_partitions(spark, rows):
    regular_rows = rows[: -len(make_edge_case_rows())]
    counts = Counter(shingle for row in regular_rows for shingle in shingles(row[1]))
    stats = compute_shingle_stats(documents(spark, regular_rows), 5, 8)
    singleton_counts = Counter(
        (row[0], sum(counts[shingle] == 1 for shingle in shingles(row[1])))
        for row in regular_rows
    )
    assert (
        collect_multiset(stats.documents, "key.doc_id", "n_private") == singleton_counts
    )
    assert collect_multiset(stats.frequent, "frequency") == Counter(
        (count,) for count in counts.values() if count > 8
    )


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 150),
    st.integers(0, 10**6),
    st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
def test_sets_at_threshold_share_a_signature_within_bounds(n_common, seed, threshold):
    rng = np.random.default_rng(seed)
    n_union = int(n_common / threshold)
    hashes = np.sort(rng.integers(0, 2**64, n_union, np.uint64))
    arities = rng.choice([1, 2, 3], n_union, p=rng.dirichlet([0.3] * 3))
    unshared_order = (
        np.lexsort((hashes, arities)) if seed % 2 else rng.permutation(n_union)
    )
    side = np.zeros(n_union, int)
    side[unshared_order[: n_union - n_common]] = rng.choice(
        [1, 2], n_union - n_common, p=rng.dirichlet([1, 1])
    )
    eligible_signatures = []
    for member_mask in (side != 1, side != 2):
        keys, n_missed = compute_signatures(
            hashes[member_mask], arities[member_mask], threshold
        )
        eligible_signatures.append(
            set(keys[n_missed <= member_mask.sum() - n_common].tolist())
        )
    assert eligible_signatures[0] & eligible_signatures[1]


def test_signature_count_is_linear_for_frequent_shingles():
    hashes = np.sort(np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64))
    keys, _ = compute_signatures(hashes, np.full(len(hashes), 3), Fraction(3, 4))
    assert len(keys) < 4 * len(hashes) and not np.isin(keys, hashes).any()


def test_intersection_sizes_are_exact_with_matrix_products_and_counting(monkeypatch):
    monkeypatch.setattr(blocks, "WORKING_CELLS", 700)
    rng = random.Random(19)
    left, right = (
        [{int(1 / rng.random() ** 2) for _ in range(60)} for _ in range(size)]
        for size in (70, 90)
    )
    actual = blocks.intersection_sizes(
        pa.array(map(list, left)), pa.array(map(list, right))
    )
    assert actual.tolist() == [[len(a & b) for b in right] for a in left]


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(8).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(50)), (200, 200)]
    components = connected_components(local_table(spark, edges, "a BIGINT, b BIGINT"))
    assert collect_multiset(components) == Counter(
        [
            *((node, 100) for node in range(101, 160)),
            *((node, 0) for node in range(1, 51)),
        ]
    )


def test_sum_shared_counts_uses_bounded_memory():
    holder_ids = np.tile(np.arange(1000), 4000)
    merged_counts = _pack_counts(
        _MERGED_COUNT_SCHEMA, np.arange(len(holder_ids)) // 1000, 0, 2, holder_ids
    )
    totals = np.zeros(1000, np.int64)
    tracemalloc.start()
    try:
        for subtotals in _sum_shared_counts(iter([merged_counts])):
            totals[subtotals["holder"].to_numpy()] += subtotals[
                "n_elsewhere"
            ].to_numpy()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (totals == 8000).all() and peak_bytes < merged_counts.nbytes / 3


def test_connects_full_tile_of_near_duplicates_without_materialising_all_pairs():
    nodes = np.arange(2 * blocks.BLOCK_NODES)
    shingle_sets = [[*range(-20, 0), node] for node in nodes]
    block_columns = {
        "block": nodes % 2,
        "first": np.zeros_like(nodes),
        "second": np.ones_like(nodes),
    }
    tile = pa.table({"component": nodes, "shingles": shingle_sets, **block_columns})
    tracemalloc.start()
    edges = blocks._tile_spanning_edges(tile, Fraction(3, 4))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert edges.to_pydict() == {"a": nodes[1:].tolist(), "b": [0] * (len(nodes) - 1)}
    assert peak_bytes < 30 << 20


def test_reads_shingle_sets_in_small_batches_and_restores_session_config(
    spark, monkeypatch
):
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    original_stored = join.stored
    batch_sizes = {}
    original_batch_size = spark.conf.get(config_key)

    def stored_spy(df):
        batch_sizes[df.columns[-1]] = int(spark.conf.get(config_key))
        return original_stored(df)

    monkeypatch.setattr(join, "stored", stored_spy)
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "concat('a b c d e f g h i j k l m n ', id) AS text"
    )
    assert {row.component_id for row in jaccard_join(docs).groups().collect()} == {0}
    assert (
        batch_sizes["oddness"] == batch_sizes["b"] == 128
        and spark.conf.get(config_key) == original_batch_size
    )
