"""Weakly supervised quality classifier: a label model and a linear scorer trained on its probabilistic labels.

Overlapping labelling functions vote on every document. Expectation-maximisation (EM) estimates their accuracies from
their agreement across the corpus, without manual labels (Dawid and Skene, 1979). The posteriors are used to train a
logistic regression on hashed tokens, which generalises to texts where the labelling functions abstain or disagree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, expr, lit, xxhash64

from tabloom.llm.dataflow import row_key, deterministic_uniform
from tabloom.llm.ftrl import SPARSE_ROW_SCHEMA, FtrlOptimiser, with_sparse_rows
from tabloom.llm.scoring import probability, sigmoid
from tabloom.llm.text_signals import SIGNALS, TextSignals
from tabloom.llm.text_tasks import map_texts
from tabloom.operators.execution import collect_small

HASH_BITS = 17
# Added to the word count when normalising token counts, so a few unusual words cannot dominate a short text's score.
DAMPING_WORDS = 10

# Prior rates for EM, and the strength of the prior as a pseudo-count of documents.
PRIOR_ACCURACY = 0.8
PRIOR_GOOD_SHARE = 0.8
PRIOR_ROWS = 4.0

_SIGNAL_SCHEMA = ", ".join(f"{name} DOUBLE" for name in SIGNALS)


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes junk if the signals match the SQL predicate, and abstains below ``min_words``."""

    name: str
    junk_if: str
    min_words: int

    def vote(self) -> Column:
        """Return 1 for good, -1 for junk and 0 to abstain."""
        return expr(
            f"CASE WHEN n_words < {self.min_words} THEN 0 WHEN {self.junk_if} THEN -1 ELSE 1 END"
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("many symbols", "symbol_share > 0.06", 5),
    LabellingFunction("mostly capitals", "capital_share > 0.4", 5),
    LabellingFunction("shouted words", "shouted_share > 0.3", 5),
    LabellingFunction("words without letters", "letterless_share > 0.25", 10),
    LabellingFunction("few plain words", "plain_share < 0.7", 10),
    LabellingFunction("no short function words", "short_share < 0.08", 20),
    LabellingFunction(
        "small vocabulary", "distinct_share < least(0.6, 1.6 * pow(n_words, -0.18))", 20
    ),
    LabellingFunction("one word dominates", "top_word_share > 0.2", 20),
    LabellingFunction("repeated pairs", "repeated_pair_share > 0.4", 10),
    LabellingFunction("repeated triples", "repeated_triple_share > 0.4", 10),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and the per-class accuracy of each labelling function."""

    labellers: Sequence[LabellingFunction]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good and each labeller's log-likelihood ratios for good and junk votes."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_junk
        prior = math.log(self.good_share / (1 - self.good_share))
        return (
            prior,
            np.log(sensitivity / (1 - specificity)),
            np.log((1 - sensitivity) / specificity),
        )

    def posterior(self) -> Column:
        """Return the probability that a document is good, given the votes on its signals."""
        prior, good_weights, junk_weights = self.log_odds()
        terms = (
            lit([float(junk_weight), 0.0, float(good_weight)])[labeller.vote() + 1]
            for labeller, good_weight, junk_weight in zip(
                self.labellers, good_weights, junk_weights
            )
        )
        return 1 / (1 + exp(-sum(terms, lit(prior))))


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer over a fixed number of hashed features, and the label model that produced its training labels."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds that each text in the batch is good."""
        signals = TextSignals(texts)
        weighted_sum = sum(
            np.bincount(
                row_ids, self.weights[hashes >> 64 - HASH_BITS] * counts, len(texts)
            )
            for row_ids, hashes, counts in signals.tokens()
        )
        n_words = signals.words.counts
        return np.where(
            n_words > 0,
            self.intercept + weighted_sum / (n_words + DAMPING_WORDS),
            -np.inf,
        )

    def score(self, docs: DataFrame, output_col: str = "quality") -> DataFrame:
        """Add a column with the probability that the full text is good. Null, empty and blank texts score 0."""
        return docs.withColumn(output_col, probability(docs.sparkSession, self.margins))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.where(probability(docs.sparkSession, self.margins) >= threshold)


def fit_quality(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_rows: int = 20_000,
    optimiser: FtrlOptimiser = FtrlOptimiser(epochs=3, alpha=4.0, l1=0.01),
    seed: int = 42,
) -> QualityModel:
    """Fit the label model on all documents, and the scorer on a uniform sample of about ``sample_rows`` of them.

    Reads only ``doc_id`` (for sampling) and ``text``. Texts without words are ignored. Duplicate rows all count towards
    the label model but are deduplicated in the sample. With no training data, any text that has words scores 0.5.
    """
    label_model, n_rows = fit_label_model(docs, labellers)
    sample = (
        docs.where(
            deterministic_uniform(lit(seed), row_key()) < sample_rows / max(1, n_rows)
        )
        .select(xxhash64(row_key()).alias("order"), "text")
        .dropDuplicates(["order"])
    )
    features = map_texts(
        sample,
        _extract_features,
        f"{_SIGNAL_SCHEMA}, order BIGINT, {SPARSE_ROW_SCHEMA}",
    )
    examples = (
        features.where("n_words > 0")
        .withColumn("label", label_model.posterior())
        .drop(*SIGNALS)
    )
    return QualityModel(*optimiser.fit(examples, 1 << HASH_BITS), label_model)


def fit_label_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_iter: int = 200,
) -> tuple[LabelModel, int]:
    """Estimate labeller accuracies with EM, and return the label model and the number of documents used.

    Documents with the same votes are interchangeable, so the corpus is scanned once and EM runs on the counts of at
    most ``3 ** len(labellers)`` vote patterns. EM is initialised by treating any document with a junk vote as junk.
    """
    signals = map_texts(docs.select("text"), _compute_signals, _SIGNAL_SCHEMA).where(
        "n_words > 0"
    )
    patterns = signals.groupBy(
        array(*(labeller.vote() for labeller in labellers)).alias("votes")
    ).count()
    patterns = sorted(
        (row["votes"], row["count"])
        for row in collect_small(patterns, "patterns of votes")
    )
    votes = np.array([votes for votes, _ in patterns]).reshape(-1, len(labellers))
    counts = np.array([count for _, count in patterns], float)

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + PRIOR_ROWS * prior) / (trials + PRIOR_ROWS)

    p_good = np.all(votes >= 0, axis=1).astype(float)
    for _ in range(max_iter):
        good_counts = counts * p_good
        junk_counts = counts * (1 - p_good)
        model = LabelModel(
            labellers,
            float(estimate_rate(good_counts.sum(), counts.sum(), PRIOR_GOOD_SHARE)),
            estimate_rate(
                good_counts @ (votes > 0), good_counts @ (votes != 0), PRIOR_ACCURACY
            ),
            estimate_rate(
                junk_counts @ (votes < 0), junk_counts @ (votes != 0), PRIOR_ACCURACY
            ),
        )
        prior, good_weights, junk_weights = model.log_odds()
        prev_p_good = p_good
        p_good = sigmoid(
            prior + (votes > 0) @ good_weights + (votes < 0) @ junk_weights
        )
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
            break
    return model, int(counts.sum())


def _compute_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (TextSignals(batch["text"]).shares() for batch in batches)


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each text's signals and a sparse vector of its damped token frequencies."""
    for batch in batches:
        signals = TextSignals(batch["text"])
        row_ids, hashes, counts = map(
            np.concatenate,
            zip(*(np.broadcast_arrays(*group) for group in signals.tokens())),
        )
        keys, inverse = np.unique(
            row_ids << HASH_BITS | (hashes >> 64 - HASH_BITS).view(np.int64),
            return_inverse=True,
        )
        row_ids, indices = np.divmod(keys, 1 << HASH_BITS)
        values = np.bincount(inverse, counts) / (
            signals.words.counts[row_ids] + DAMPING_WORDS
        )
        yield with_sparse_rows(
            signals.shares().append_column("order", batch["order"]),
            row_ids,
            indices,
            values,
        )
