"""Toxicity classifier: FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

L1 regularisation leaves a few hundred nonzero weights out of hundreds of thousands, so the model is small enough to
broadcast. Features keep their full 64-bit hash to avoid collisions between benign and toxic words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from tabloom.llm.dataflow import stored, deterministic_uniform
from tabloom.llm.ftrl import SPARSE_ROW_SCHEMA, FtrlOptimiser, with_sparse_rows
from tabloom.llm.hash_index import HashIndex
from tabloom.llm.scoring import probability
from tabloom.llm.text_tasks import map_texts
from tabloom.llm.words import ALPHANUMERIC, TokenisedTexts, splitmix64
from tabloom.operators.execution import is_small

# Word offsets for bigrams and 1-skip bigrams. Unigram and stem features are added separately.
GRAMS = ((0, 1), (0, 2))
# Stems of several lengths let out-of-vocabulary words share features with known words that have the same prefix.
STEM_BYTES = (4, 6, 8)
# Pseudo-count for smoothing a feature's toxic rate towards the base rate, and the log-odds ratio that is scaled to 1.
PRIOR_ROWS = 4
UNIT_LOG_ODDS = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the toxicity model.

    Training uses a uniform sample of about ``sample_rows`` labelled documents, or all if there are fewer. It keeps up
    to ``max_features`` of the most frequent features seen in at least ``min_rows`` rows, which bounds broadcast sizes.
    """

    sample_rows: int = 20_000
    min_rows: int = 2
    max_features: int = 1 << 19
    optimiser: FtrlOptimiser = FtrlOptimiser(epochs=6, alpha=3.0, l1=0.5)
    seed: int = 42


class ToxicityModel:
    """A sparse linear model with nonzero ``weights`` for sorted feature ``hashes``. Features count once per text."""

    def __init__(
        self, hashes: np.ndarray, weights: np.ndarray, intercept: float
    ) -> None:
        self.hashes = hashes
        self.weights = weights
        self.intercept = intercept
        self._index = HashIndex(hashes)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds that each text in the batch is toxic."""
        row_ids, feature_ids = _find_text_features(texts, self._index)
        return self.intercept + np.bincount(
            row_ids, self.weights[feature_ids], len(texts)
        )

    def score(self, docs: DataFrame, output_col: str = "toxicity") -> DataFrame:
        """Add a column with the probability that the full text is toxic. Null or empty texts use only the intercept."""
        return docs.withColumn(output_col, probability(docs.sparkSession, self.margins))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Labels with a null ID, a null value or no matching document are ignored, and conflicting labels resolve to toxic.
    Rows are deduplicated and other columns are ignored. With no labelled documents, every text scores 0.5.
    """
    examples = stored(_sample_labelled_documents(docs, labels, config))
    n_rows, n_toxic = examples.agg(count("*"), F.sum("label")).first()
    if not n_rows:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0)
    hashes, values = _build_vocabulary(examples, (n_toxic + 0.5) / (n_rows + 1), config)
    weights, intercept = config.optimiser.fit(
        _encode_features(examples, hashes, values), len(hashes)
    )
    nonzero_idx = np.flatnonzero(weights)
    return ToxicityModel(
        hashes[nonzero_idx], (weights * values)[nonzero_idx], intercept
    )


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all feature occurrences, one feature type at a time."""
    words = TokenisedTexts(texts, ALPHANUMERIC)
    row_ids = np.repeat(np.arange(len(texts)), words.counts)
    yield row_ids, words.hashes
    for stem_bytes in STEM_BYTES:
        yield row_ids, ~words.stem_hashes(stem_bytes)
    for offsets in GRAMS:
        starts = np.flatnonzero(row_ids[: -offsets[-1]] == row_ids[offsets[-1] :])
        hashes = words.hashes[starts]
        for offset in offsets[1:]:
            hashes = splitmix64(hashes + offset) + words.hashes[starts + offset]
        yield row_ids[starts], hashes


def _find_text_features(
    texts: pa.Array, index: HashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature index) pairs for features found in ``index``, sorted by row."""
    pairs = []
    for row_ids, hashes in _features(texts):
        match_idx, feature_ids = index.find(hashes)
        pairs.append(row_ids[match_idx] << 32 | feature_ids)
    return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample the labels before joining to the documents, so only sampled texts are passed downstream."""
    valid_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    valid_labels = stored(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    fraction = config.sample_rows / max(1, valid_labels.count())
    sampled = valid_labels.where(
        deterministic_uniform(lit(config.seed), col("doc_id")) < fraction
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast(sampled) if is_small(sampled) else sampled, "doc_id"
    )
    row_hash = xxhash64("doc_id", "text", lit(config.seed))
    return labelled.select(row_hash.alias("order"), "label", "text").dropDuplicates(
        ["order"]
    )


def _build_vocabulary(
    examples: DataFrame, base_rate: float, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and input values of the features selected for the vocabulary.

    A feature's value is the scaled magnitude of its smoothed log-odds ratio (Wang and Manning, 2012), so the many
    neutral words in a text do not outweigh the few discriminative ones.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids, hashes = map(np.concatenate, zip(*_features(batch["text"])))
            _, first_idx = np.unique(
                hashes + splitmix64(row_ids.view(np.uint64)), return_index=True
            )
            features, inverse, n_rows = np.unique(
                hashes[first_idx], return_inverse=True, return_counts=True
            )
            n_toxic = np.bincount(
                inverse[batch["label"].to_numpy()[row_ids[first_idx]] == 1],
                minlength=len(features),
            )
            yield pa.record_batch(
                [features.view(np.int64), n_rows, n_toxic],
                ["feature", "n_rows", "n_toxic"],
            )

    feature_counts = stored(
        map_texts(
            examples, count_features, "feature BIGINT, n_rows BIGINT, n_toxic BIGINT"
        )
        .groupBy("feature")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_toxic").alias("n_toxic"))
        .where(col("n_rows") >= config.min_rows)
    )
    vocab = feature_counts.where(
        col("n_rows") > _frequency_cutoff(feature_counts, config.max_features)
    )
    hashes, n_rows, n_toxic = (column.to_numpy() for column in vocab.toArrow().columns)
    rates = (n_toxic + PRIOR_ROWS * base_rate) / (n_rows + PRIOR_ROWS)
    values = (
        np.abs(np.log(rates / (1 - rates) * (1 - base_rate) / base_rate))
        / UNIT_LOG_ODDS
    )
    sort_idx = np.argsort(hashes.view(np.uint64))
    return hashes.view(np.uint64)[sort_idx], values[sort_idx]


def _frequency_cutoff(feature_counts: DataFrame, max_features: int) -> int:
    """Return the highest document frequency to exclude to stay within ``max_features``, or 0 if all features fit.

    The histogram collected to the driver is bounded by the sample size.
    """
    remaining = max_features
    for n_rows, n_features in sorted(
        feature_counts.groupBy("n_rows").count().collect(), reverse=True
    ):
        remaining -= n_features
        if remaining < 0:
            return n_rows
    return 0


def _encode_features(
    examples: DataFrame, hashes: np.ndarray, values: np.ndarray
) -> DataFrame:
    """Replace each text with a sparse vector of vocabulary indices and feature values."""
    broadcast_vocab = examples.sparkSession.sparkContext.broadcast((hashes, values))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashIndex(broadcast_vocab.value[0])
        values = broadcast_vocab.value[1]
        for batch in batches:
            row_ids, feature_ids = _find_text_features(batch["text"], index)
            yield with_sparse_rows(
                batch.drop_columns("text"), row_ids, feature_ids, values[feature_ids]
            )

    return map_texts(examples, encode, f"order BIGINT, label INT, {SPARSE_ROW_SCHEMA}")
