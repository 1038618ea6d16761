import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabloom.llm.quality import LabellingFunction, fit_label_model, fit_quality
from tabloom.llm.queries import quality_scores
from tabloom.llm.text_signals import TextSignals
from tests.llm.corpus import (
    collect_multiset,
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import records, sample_dir


def test_predictions_match_held_out_manual_labels(spark):
    predictions = {
        row.doc_id: row.kept
        for row in quality_scores(spark, sample_dir("sf0.01")).collect()
    }
    confusion_matrix = Counter(
        (row["quality"], predictions[row["doc_id"]])
        for row in records(sample_dir("sf0.01"), "labels")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.06 * confusion_matrix[0, False]


def test_drops_only_low_quality_and_blank_documents(spark):
    rng = random.Random(12)
    # Synthetic, deliberately corrupted texts.
    low_quality = [" ".join(word + "<$>" for word in words(rng, 60)) for _ in range(25)]
    low_quality += [" ".join(words(rng, 6) * 20).upper() for _ in range(25)]
    clean = [generate_text(rng, rng.choice([2, 8, 60, 300])) for _ in range(300)]
    docs = documents(spark, numbered(clean + low_quality) + make_edge_case_rows())
    filtered_df = fit_quality(docs, sample_rows=300).keep_good(docs)
    assert filtered_df.columns == docs.columns
    nonblank_edge_case_ids = [
        row[0] for row in make_edge_case_rows() if (row[1] or "").strip()
    ]
    assert collect_multiset(filtered_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [*range(len(clean)), *nonblank_edge_case_ids]
    )


def test_keeps_all_rows_of_clean_corpus(spark):
    rng = random.Random(13)
    docs = documents(
        spark,
        numbered(generate_text(rng, rng.choice([1, 7, 30, 500])) for _ in range(100)),
    )
    assert fit_quality(docs).keep_good(docs).count() == 100


def test_em_recovers_true_accuracies(spark):
    rng = np.random.default_rng(14)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.85])
    accuracy_on_junk = np.array([0.9, 0.6, 0.8, 0.75])
    is_good = rng.random((8000, 1)) < 0.7
    junk_votes = (
        rng.random((8000, 4)) < np.where(is_good, accuracy_on_good, accuracy_on_junk)
    ) != is_good
    # Encode the votes in each text's word count, one bit per labelling function.
    docs = documents(
        spark, numbered("w " * (16 + bits) for bits in junk_votes @ [1, 2, 4, 8])
    )
    labelling_functions = [
        LabellingFunction(f"bit {i}", f"getbit(int(n_words), {i}) = 1", 1)
        for i in range(4)
    ]
    model, n_rows = fit_label_model(docs, labelling_functions)
    assert (n_rows, model.good_share) == (8000, pytest.approx(0.7, abs=0.03))
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_junk == pytest.approx(accuracy_on_junk, abs=0.03)


def test_text_signals_match_expected_values():
    texts = pa.array(["BUY now | BUY now | x", None, "a" * 5000 + "#" * 5000])
    spam_signals, null_signals, long_token_signals = (
        TextSignals(texts).shares().to_pylist()
    )
    expected = {
        "n_words": 7,
        "symbol_share": 2 / 15,
        "capital_share": 6 / 13,
        "letterless_share": 2 / 7,
    }
    expected |= {
        "distinct_share": 4 / 7,
        "top_word_share": 2 / 7,
        "repeated_triple_share": 1 / 7,
        "plain_share": 3 / 7,
    }
    assert {name: spam_signals[name] for name in expected} == pytest.approx(expected)
    assert set(null_signals.values()) == {0}
    assert (
        long_token_signals["symbol_share"],
        long_token_signals["capital_share"],
    ) == (0.5, 0)
