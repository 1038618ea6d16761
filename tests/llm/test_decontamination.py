import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tabloom.llm import hash_index
from tabloom.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tabloom.llm.queries import benchmark_contamination
from tabloom.operators import execution
from tests.llm.corpus import (
    ascii_lower,
    collect_multiset,
    documents,
    numbered,
    make_edge_case_rows,
    words,
    write_tables,
)
from tests.support import records, sample_dir

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def brute_force(rows, items):
    def tokenise(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, tokens in ((item_id, tokenise(text)) for item_id, text in items):
        for start in range(max(len(tokens) - 12, bool(tokens))):
            ngram_index[tokens[start : start + 13]].add(item_id)
    results = []
    for doc_id, tokens in ((row[0], tokenise(row[1])) for row in rows):
        hits, matched_ids = set(), set()
        for width in set(map(len, ngram_index)):
            for start in range(len(tokens) - width + 1):
                if tokens[start : start + width] in ngram_index:
                    hits.update(range(start, start + width))
                    matched_ids |= ngram_index[tokens[start : start + width]] - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        results.append(
            (
                doc_id,
                len(tokens),
                len(hits),
                len(matched_ids),
                digest,
                bool(hits) and 20 * len(hits) >= len(tokens),
            )
        )
    return results


@pytest.fixture(scope="module")
def planted():
    """Return documents and the benchmark items they quote, on both sides of the window size and contamination threshold."""
    rng = random.Random(9)
    template = words(rng, 15)
    items = [words(rng, length) for length in (3, 4, 5, 6, 12, 13, 14, 40, 40)] + [
        ["solitary"],
        ["la"] * 20,
    ]
    items += [template + words(rng, 6) for _ in range(4)]
    texts = [
        items[5] + ["filler"] * 247,
        items[5] + ["filler"] * 248,
        items[5][:-1],
        items[5][1:],
        ["la"] * 30,
    ]
    for _ in range(150):
        excerpts = [
            rng.choice(items)[rng.choice([0, 0, 1]) : rng.randint(10, 40)]
            for _ in range(2)
        ]
        padding = [words(rng, rng.choice([0, 0, 1, 300])) for _ in range(3)]
        texts.append(padding[0] + excerpts[0] + padding[1] + excerpts[1] + padding[2])
    rows = (
        numbered(
            rng.choice([" ", ", ", "_\n"]).join(tokens).replace("k", "K")
            for tokens in texts
        )
        + make_edge_case_rows()
    )
    item_rows = list(enumerate(map(" ".join, items)))
    return rows, [
        *item_rows,
        item_rows[7],
        (100, None),
        (101, "?!"),
        (None, " ".join(items[8][:20])),
    ]


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_report_matches_brute_force(
    spark, tmp_path, monkeypatch, planted, large_benchmark
):
    if large_benchmark:
        monkeypatch.setattr(execution, "SMALL_TABLE_ROWS", 0)
        monkeypatch.setattr(hash_index, "MAX_FILTER_WORDS", 8)
    rows, items = planted
    data_dir = write_tables(
        tmp_path,
        documents=documents(spark, rows),
        benchmark=documents(spark, items, ITEM_SCHEMA),
    )
    expected = brute_force(rows, items)
    assert [row[-1] for row in expected[:4]] == [True, False, False, False]
    assert collect_multiset(benchmark_contamination(spark, data_dir)) == Counter(
        expected
    )


def test_sample_corpus_matches_brute_force(spark):
    data_dir = sample_dir("sf0.01")
    rows, items = (
        [tuple(row.values()) for row in records(data_dir, name)]
        for name in ("documents", "benchmark")
    )
    assert collect_multiset(benchmark_contamination(spark, data_dir)) == Counter(
        brute_force(rows, items)
    )


def test_drops_only_contaminated_rows(spark, planted):
    rows, items = planted
    rows = [
        *rows,
        (0, "a clean text under the id of a contaminated one", None, None),
        (None, *rows[0][1:]),
    ]
    docs = documents(spark, rows)
    clean_df = drop_contaminated(docs, documents(spark, items, ITEM_SCHEMA))
    assert clean_df.columns == docs.columns
    expected = (
        row[:2] for row, result in zip(rows, brute_force(rows, items)) if not result[-1]
    )
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(expected)


def test_partial_containment_tolerates_replaced_words(spark):
    texts = [
        "x a b c ? e f g h y",
        "x a b c Z e f g h y",
        "Z Z c d e f g h",
        "a Z c Z e Z g h",
    ]
    docs = documents(spark, numbered(texts))
    benchmark = documents(
        spark, [("quiz", "a b c d e f g h")], "item_id STRING, text STRING"
    )
    results = (
        find_contamination(
            docs, benchmark, ContaminationRule(window=8, shingle=1, containment=0.75)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans for row in results] == [[], [(1, 9)], [(0, 8)], []]
    assert [row.item_ids for row in results] == [[], ["quiz"], ["quiz"], []]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        documents(spark, make_edge_case_rows()), documents(spark, [], ITEM_SCHEMA)
    )
    assert collect_multiset(result_df, "n_hit", "contaminated") == {
        (0, False): len(make_edge_case_rows())
    }
