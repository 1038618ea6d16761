import math
import random
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabloom.llm import ftrl
from tabloom.llm.ftrl import SPARSE_ROW_SCHEMA, FtrlOptimiser
from tabloom.llm.queries import toxicity_scores
from tabloom.llm.toxicity import TrainingConfig, fit_toxicity
from tabloom.operators.execution import local_table
from tests.llm.corpus import (
    collect_multiset,
    documents,
    numbered,
    make_edge_case_rows,
    words,
    write_tables,
)

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
# Synthetic insults: single words, plus a pair of benign words that is toxic only with exactly one word between them.
INSULTS = ("grobnak", "Snivvet", "wretchok")


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(10)
    texts, labels = [], []
    for doc_id in range(900):
        toxic = rng.random() < 0.25
        phrase = ["you", *words(rng, 1 if toxic else rng.randint(2, 5)), "turnip"]
        phrase = [rng.choice(INSULTS) + "!"] if toxic and doc_id % 2 else phrase
        texts.append(
            " ".join(
                words(rng, rng.randint(0, 60)) + phrase + words(rng, rng.randint(0, 60))
            )
        )
        labels.append((doc_id, int(toxic)))
    return numbered(texts), labels


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_scores_held_out_rows_accurately_without_label_leakage(
    spark, tmp_path, labelled
):
    rows, labels = labelled
    rows = (
        rows
        + make_edge_case_rows()
        + [(9300, make_edge_case_rows()[3][1] + " grobnak", None, None)]
    )
    edge_case_labels = [
        (None, 1),
        (9002, None),
        (123456, 1),
        (9006, 0),
        (9006, 0),
        (9001, 0),
    ]
    docs = documents(spark, rows)
    flipped = [
        (doc_id, 1 - toxic if held_out(doc_id) else toxic) for doc_id, toxic in labels
    ]
    baseline_df, flipped_df = (
        toxicity_scores(
            spark, write_tables(tmp_path / str(i), documents=docs, labels=labels_df)
        )
        for i, labels_df in enumerate(
            documents(spark, variant + edge_case_labels, LABEL_SCHEMA)
            for variant in (labels, flipped)
        )
    )
    assert collect_multiset(baseline_df) == collect_multiset(flipped_df)
    assert collect_multiset(baseline_df, "doc_id", "held_out") == Counter(
        (row[0], held_out(row[0])) for row in rows
    )
    scores = {row.doc_id: row for row in baseline_df.collect()}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scores.values()
    )
    assert (
        np.mean(
            [
                scores[doc_id].predicted == toxic
                for doc_id, toxic in labels
                if held_out(doc_id)
            ]
        )
        > 0.98
    )
    assert scores[9001].score == scores[9002].score
    assert scores[9300].score > scores[9004].score


def test_parameter_mixing_yields_sparse_model_within_limits(
    spark, monkeypatch, labelled
):
    monkeypatch.setattr(ftrl, "PART_ROWS", 200)
    monkeypatch.setattr(ftrl, "BLOCK_COORDINATES", 500)
    rows, labels = labelled
    config = TrainingConfig(sample_rows=600, max_features=2000)
    model = fit_toxicity(
        documents(spark, rows), local_table(spark, labels, LABEL_SCHEMA), config
    )
    assert 4 <= len(model.weights) < 100
    margins = model.margins(
        pa.array(["you old turnip", "you grew a fine turnip", "what a SNIVVET"])
    )
    assert (margins > 0).tolist() == [True, False, True]


def test_detects_unseen_forms_of_known_insults(spark):
    rng = random.Random(12)
    # Synthetic toxic roots: a short one, and a long one that shares a prefix with benign words. Every suffix is unique.
    roots = ("vrak", "plumbrot", "plumbing", "plumbers", "kettle", "garden")
    forms = [
        root + "".join(rng.choices(string.ascii_lowercase, k=6)) for root in roots * 60
    ]
    docs = documents(
        spark, numbered(" ".join([*words(rng, 30), form]) for form in forms)
    )
    labels = [
        (doc_id, int(form.startswith(roots[:2]))) for doc_id, form in enumerate(forms)
    ]
    model = fit_toxicity(docs, local_table(spark, labels, LABEL_SCHEMA))
    margins = model.margins(pa.array(["the vraké", "the plumbroté", "the plumbingé"]))
    assert (margins > 0).tolist() == [True, True, False]


def test_scores_are_neutral_without_labels(spark):
    docs = documents(spark, make_edge_case_rows())
    scored_df = fit_toxicity(docs, local_table(spark, [], LABEL_SCHEMA)).score(docs)
    assert collect_multiset(scored_df, "toxicity") == {
        (0.5,): len(make_edge_case_rows())
    }


def test_optimiser_matches_published_ftrl_update_rule(spark):
    rng = random.Random(11)
    rows = [
        (order, rng.random(), rng.sample(range(6), 3), [1.0, 0.5, 2.0])
        for order in range(40)
    ]
    z, n = [0.0] * 8, [0.0] * 8

    def compute_weight(i):
        l1, l2 = (0, 0) if i == 7 else (0.4, 0.2)
        return (
            0.0
            if abs(z[i]) <= l1
            else -(z[i] - math.copysign(l1, z[i])) / ((1 + math.sqrt(n[i])) / 0.5 + l2)
        )

    for _, label, features, values in rows:
        inputs = dict(zip([*features, 7], [*values, 1.0]))
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in inputs.items())))
            - label
        )
        for i, x in inputs.items():
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += (error * x) ** 2
    examples = local_table(
        spark, rows, f"order BIGINT, label DOUBLE, {SPARSE_ROW_SCHEMA}"
    )
    weights, intercept = FtrlOptimiser(epochs=1, alpha=0.5, l1=0.4, l2=0.2).fit(
        examples, 7
    )
    assert [*weights, intercept] == pytest.approx(
        [compute_weight(i) for i in range(8)], abs=1e-6
    )
