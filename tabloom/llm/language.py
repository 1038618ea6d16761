"""Language identification of web pages by Bayesian fusion of text, markup and URL signals.

    P(language | page)  is proportional to  P(text | language) P(declared | language) P(language | host)

The text likelihood comes from byte trigrams. The other two factors are estimated from the crawl itself by aggregating
text-only predictions: the reliability of each declared language, and each host's language distribution, smoothed
towards its domain, its domain suffix and the whole crawl. The text dominates for long pages, while the other two
factors determine the result for short or empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
    zip_with,
)

from tabloom.llm.dataflow import stored
from tabloom.llm.text_tasks import map_texts
from tabloom.llm.words import concat_text_bytes
from tabloom.operators.skew import join_skewed

HASH_BITS = 15
# With the fixed number of trigram buckets, this bounds the broadcast model at 32 MB.
MAX_LANGUAGES = 256
UNDETERMINED = "und"
HOST_LEVELS = ("suffix", "domain", "host")

# Lowercase ASCII letters, map all other ASCII characters to a space, and leave non-ASCII bytes unchanged.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else 32 for byte in range(256)
).lower()
_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*>)|&#?\w{1,8};"
)
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?\bcontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*?)\.?(?:[/?#:]|$)"
# The top-level domain, or the last two labels for country-code second-level domains such as co.uk.
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"


@dataclass(frozen=True)
class TextModel:
    """Per-language log-probabilities of hashed byte trigrams."""

    languages: Sequence[str]
    log_probabilities: np.ndarray


def fit_text_model(docs: DataFrame, smoothing: float = 0.01) -> TextModel:
    """Fit a trigram model on texts labelled by ``lang``. Rows with a null language or no letters add no counts.

    A ``smoothing`` fraction of each language's probability mass is spread uniformly, so an unseen trigram has the same
    probability in every language. If no rows are labelled, the model contains only ``und``.
    """
    labelled_docs = docs.where("lang IS NOT NULL").select("lang", "text")
    languages = sorted(
        language
        for (language,) in labelled_docs.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a text model holds at most {MAX_LANGUAGES} languages")
    languages = languages or [UNDETERMINED]

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) << HASH_BITS, np.int64)
        for batch in batches:
            buckets, offsets = _hash_trigrams(batch["text"])
            np.add.at(
                counts,
                np.repeat(batch["number"].to_numpy() << HASH_BITS, np.diff(offsets))
                + buckets,
                1,
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch([cells, counts[cells]], ["cell", "count"])

    indexed_docs = labelled_docs.select(
        (array_position(lit(languages), col("lang")) - 1).alias("number"), "text"
    )
    totals = (
        map_texts(indexed_docs, count_trigrams, "cell BIGINT, count BIGINT")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << HASH_BITS))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    counts[:, 0] = 0
    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log(
        (1 - smoothing) * probabilities + smoothing / (1 << HASH_BITS)
    ).astype(np.float32)
    log_probabilities[:, 0] = 0
    return TextModel(languages, log_probabilities)


def identify_languages(
    pages: DataFrame, model: TextModel, prior_strength: float = 5.0
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``declared``, ``text_language``, ``language`` and ``confidence``.

    ``prior_strength`` is the pseudocount, in pages, that each level of the host hierarchy inherits from its parent.
    Each page is excluded from its own priors (leave-one-out), so its text is not counted twice.

    Null or unparseable values provide no evidence: a page without letters has a null ``text_language`` and is
    classified by its markup and URL, and a page with no signals gets the crawl's most common language. A declared
    language missing from the model is reported but ignored. Ties are broken alphabetically. Duplicate rows count as
    separate pages, other columns are ignored, and empty input gives an empty result.
    """
    language_indices = range(len(model.languages))
    signals = stored(_extract_language_signals(pages, model))
    vote_sums = array(
        *(coalesce(F.sum(col("vote")[i]), lit(0.0)) for i in language_indices)
    )
    global_counts = np.array(signals.agg(vote_sums).first()[0]) + 1
    global_prior = lit((global_counts / global_counts.sum()).tolist())

    def with_smoothed_prior(
        rows: DataFrame, key: str, parent_prior: Column, name: str
    ) -> DataFrame:
        """Add the language distribution of the other pages with the same key, smoothed towards ``parent_prior``."""
        groups = stored(
            signals.groupBy(key).agg(
                vote_sums.alias("votes"), F.count("*").alias("n_pages")
            )
        )
        leave_one_out_counts = zip_with(
            "votes", "vote", lambda total, vote: greatest(total - vote, lit(0.0))
        )
        smoothed = zip_with(
            leave_one_out_counts,
            parent_prior,
            lambda count, prior: count + prior_strength * prior,
        )
        return (
            join_skewed(rows, groups, [key], "n_pages", "page_id")
            .withColumn(name, when(isnull(key), parent_prior).otherwise(smoothed))
            .transform(_normalise_array, name)
            .drop("votes", "n_pages")
        )

    rows = with_smoothed_prior(
        signals, "claim", global_prior, "given_claim"
    ).withColumn("prior", global_prior)
    for level in HOST_LEVELS:
        rows = with_smoothed_prior(rows, level, col("prior"), "prior")
    # By Bayes' rule, P(declared | language) is proportional to P(language | declared) / P(language).
    scores = (
        col("likelihood")[i] * col("given_claim")[i] / global_prior[i] * col("prior")[i]
        for i in language_indices
    )
    posteriors = _normalise_array(
        rows.withColumn("posterior", array(*scores)), "posterior"
    )

    def argmax_language(name: str) -> Column:
        return lit(list(model.languages))[
            array_position(col(name), array_max(name)) - 1
        ]

    return posteriors.select(
        "page_id",
        "host",
        "declared",
        when(array_max("vote") > 0, argmax_language("vote")).alias("text_language"),
        argmax_language("posterior").alias("language"),
        array_max("posterior").alias("confidence"),
    )


def _normalise_array(rows: DataFrame, name: str) -> DataFrame:
    rows_with_total = rows.withColumn(
        "total", aggregate(name, lit(0.0), lambda acc, x: acc + x)
    )
    return rows_with_total.withColumn(
        name, transform(name, lambda x: x / col("total"))
    ).drop("total")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram's hash bucket (0 if its middle byte is not a letter) and the offset of each text."""
    raw_bytes, offsets = concat_text_bytes(texts)
    letters = raw_bytes.translate(_LETTER_TRANSLATION_TABLE)
    trigrams = np.ndarray(offsets[-1], "<u4", letters, strides=(1,)) & 0xFFFFFF
    buckets = (trigrams * 0x9E3779B1) >> 32 - HASH_BITS
    return buckets * (np.frombuffer(letters, np.uint8, offsets[-1], 1) != 32), offsets


def _extract_language_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's host hierarchy, declared language (``claim``) and normalised text ``likelihood``.

    ``vote`` is the page's contribution to other pages' priors: its likelihood, or zeros if it has no letters.
    """
    broadcast_log_probs = pages.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, offsets = _hash_trigrams(batch["text"])
            log_prob_sums = [
                np.add.reduceat(np.take(row, buckets), offsets[:-1], dtype=float)
                for row in broadcast_log_probs.value
            ]
            # Each byte appears in three trigrams, so divide by 3 to avoid overcounting.
            log_likelihood = np.column_stack(log_prob_sums) / 3
            likelihood = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            likelihood /= likelihood.sum(axis=1, keepdims=True)
            has_letters = np.maximum.reduceat(buckets, offsets[:-1]) > 0
            scored = batch.drop_columns("text").append_column(
                "likelihood", pa.array(list(likelihood))
            )
            yield scored.append_column(
                "vote", pa.array(list(likelihood * has_letters[:, None]))
            )

    def extract_first_match(value: Column, pattern: str, group: int) -> Column:
        return get(regexp_extract_all(value, lit(pattern), group), 0)

    html = col("html")
    host = nullif(extract_first_match(lower("url"), _HOST_PATTERN, 1), lit(""))
    declared = lower(
        coalesce(
            *(
                nullif(regexp_extract(html, pattern, 1), lit(""))
                for pattern in _DECLARED_LANGUAGE_PATTERNS
            )
        )
    )
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        declared.alias("declared"),
        regexp_replace(html, _MARKUP_PATTERN, " ").alias("text"),
    )
    schema = f"{parsed.drop('text').schema.toDDL()}, likelihood ARRAY<DOUBLE>, vote ARRAY<DOUBLE>"
    return map_texts(parsed, score_texts, schema).withColumns(
        {
            "domain": extract_first_match(
                col("host"), rf"(?<![^.])[^.]+\.{_SUFFIX_PATTERN}", 0
            ),
            "suffix": extract_first_match(col("host"), rf"(?<=\.){_SUFFIX_PATTERN}", 0),
            "claim": when(col("declared").isin(*model.languages), col("declared")),
        }
    )
