import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tabloom.llm import dataflow
from tabloom.llm.exact_dedup import find_exact_duplicates
from tabloom.llm.queries import exact_duplicates
from tests.llm.corpus import (
    collect_multiset,
    documents,
    nulls_last,
    numbered,
    make_edge_case_rows,
    generate_text,
    split_words,
    write_tables,
)


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), nulls_last(doc_id))
        )
    return Counter(
        (
            sort_key[1][1],
            min(sort_keys)[1][1],
            len(sort_keys),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, sort_keys in groups.items()
        for rank, sort_key in enumerate(sorted(sort_keys))
    )


@pytest.mark.parametrize("sieve_words", [dataflow.SIEVE_WORDS, 1])
def test_groups_match_brute_force_regardless_of_prefilter_saturation(
    spark, tmp_path, monkeypatch, sieve_words
):
    monkeypatch.setattr(dataflow, "SIEVE_WORDS", sieve_words)
    rng = random.Random(2)
    long_text = generate_text(rng, 200)
    texts = ["".join(rng.choices("ab \n\t é", k=rng.randint(0, 6))) for _ in range(300)]
    texts += [
        long_text + "x",
        long_text + "y",
        long_text.replace(" ", "\r\n") + "x",
        "z" + long_text,
        *[long_text] * 200,
    ]
    rows = numbered(texts) + make_edge_case_rows()
    assert collect_multiset(
        exact_duplicates(
            spark, write_tables(tmp_path, documents=documents(spark, rows))
        )
    ) == brute_force(rows)


def test_supports_custom_normalisation_and_passthrough_columns(spark):
    docs = documents(spark, numbered(["a b", "ab", "a b"]))
    groups = find_exact_duplicates(
        docs, normalise=lambda text: text, carry=["doc_id", "size", "odd.name"]
    )
    assert collect_multiset(groups, "doc_id", "size", "keep_id") == Counter(
        [(0, "extra", 0), (1, "extra", 1), (2, "extra", 0)]
    )
