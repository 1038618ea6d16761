"""Benchmark decontamination by a prefix-filtered set join.

Each benchmark item is split into windows, each represented as a set of (shingle, offset) pairs. A document span that
meets the containment threshold must contain a shingle from the window's prefix (its rarest shingles), so only
prefixes are joined with the corpus. The offset aligns the window with the document, out-of-bounds spans are dropped,
and the remaining candidates are verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from tabloom.llm.dataflow import (
    pack_row,
    row_key,
    flag_candidate_rows,
    stored,
    unpack_row,
)
from tabloom.llm.hash_index import BloomFilter
from tabloom.llm.text_tasks import map_texts
from tabloom.llm.words import (
    ALPHANUMERIC,
    TokenisedTexts,
    enumerate_lists,
    lengths_to_offsets,
)
from tabloom.operators.skew import join_skewed

_PROBE_SCHEMA = "STRUCT<shingle: BIGINT, position: BIGINT, context_start: BIGINT, context: ARRAY<STRING>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Matching parameters and thresholds for contamination detection.

    A window is ``window`` consecutive words of an item, or the entire item if shorter. It matches a span of equal
    length that has at least the fraction ``containment`` of its ``shingle``-word n-grams at the same offsets; 1
    requires an exact match. A document is contaminated if matches cover at least one word and at least ``min_share``
    of all its words.
    """

    window: int = 13
    shingle: int = 5
    containment: float = 1.0
    min_share: float = 0.05

    def __post_init__(self) -> None:
        if not (1 <= self.shingle <= self.window and 0 < self.containment <= 1):
            raise ValueError(
                "a shingle must fit into a window, and containment be above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated``.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``spans`` holds the
    merged matches as end-exclusive word ranges, and ``item_ids`` holds the sorted ids of the matched benchmark items.

    Null and empty texts have no words: such documents are clean, and such items produce no windows. Items with a null
    id still match but are omitted from ``item_ids``, and duplicate items count once. Duplicate documents get the same
    result. Other columns are ignored. An empty benchmark flags nothing, and an empty corpus gives an empty result.
    """
    windows, window_items = _build_benchmark_windows(benchmark, rule)
    shingles = windows.select(
        "window", posexplode("shingles").alias("offset", "shingle"), "n_needed", "words"
    )
    widths = [
        width
        for (width,) in windows.select(least(size("words"), lit(rule.shingle)))
        .distinct()
        .collect()
    ]
    prefixes = stored(
        _select_prefix_shingles(
            shingles, _count_shingle_frequencies(docs, shingles, widths)
        )
    )

    bloom_filter = BloomFilter.of(prefixes.select("shingle"))
    texts = docs.select(row_key().alias("key"), "text")
    schema = f"key STRUCT<doc_id: BIGINT, text_hash: BIGINT>, n_words BIGINT, probes ARRAY<{_PROBE_SCHEMA}>"
    probes = stored(
        map_texts(
            texts,
            partial(_extract_probes, sieved=bloom_filter, widths=widths, rule=rule),
            schema,
        )
    )

    matches = stored(
        _find_occurrences(
            probes.select("key", "n_words", inline("probes")), prefixes, rule
        )
    )
    item_hits = join_skewed(
        matches,
        window_items,
        ["window"],
        "count",
        "key",
        sizes=matches.groupBy("window").count(),
    )
    item_ids = item_hits.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    ratio = Fraction(rule.min_share).limit_denominator(10**6)
    return (
        probes.select("key", "key.doc_id", "n_words")
        .join(_merge_overlapping_spans(matches), "key", "left")
        .join(item_ids, "key", "left")
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .withColumn("n_hit", n_hit)
        .withColumn(
            "contaminated",
            expr(
                f"n_hit > 0 AND n_hit * {ratio.denominator} >= n_words * {ratio.numerator}"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`, preserving all columns. Only candidate rows are shuffled."""
    contaminated = stored(
        find_contamination(docs, benchmark, rule)
        .where("contaminated")
        .select("key")
        .distinct()
    )
    rows = flag_candidate_rows(
        docs.select(pack_row(docs), row_key().alias("key")),
        col("key"),
        contaminated,
        "suspect",
    )
    false_positives = rows.where("suspect").join(contaminated, "key", "left_anti")
    return unpack_row(rows.where("NOT suspect").unionByName(false_positives))


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct windows with their words and shingles, and the window-to-item mapping."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = TokenisedTexts(batch["text"], ALPHANUMERIC)
            item_indices, starts, ends = words.shingles(rule.window)
            n_shingles = np.maximum(ends - starts - rule.shingle + 1, 1)
            window_indices, offsets = enumerate_lists(n_shingles)
            shingle_starts = starts[window_indices] + offsets
            hashes = words.run_hashes(
                shingle_starts,
                np.minimum(shingle_starts + rule.shingle, ends[window_indices]),
            )
            shingles = pa.ListArray.from_arrays(
                lengths_to_offsets(n_shingles), hashes.view(np.int64)
            )
            columns = [
                batch["item_id"].take(item_indices),
                _extract_word_lists(words, starts, ends),
                shingles,
            ]
            yield pa.record_batch(columns, ["item_id", "words", "shingles"])

    item_id_type = benchmark.select("item_id").schema[0].dataType.simpleString()
    schema = f"item_id {item_id_type}, words ARRAY<STRING>, shingles ARRAY<BIGINT>"
    digest = unhex(sha2(array_join("words", " "), 256))
    windows = stored(
        map_texts(
            benchmark.select("item_id", "text"), extract_windows, schema
        ).withColumn("window", digest)
    )
    ratio = Fraction(rule.containment).limit_denominator(10**6)
    n_needed = ceil(size("shingles") * ratio.numerator / ratio.denominator)
    distinct_windows = (
        windows.drop("item_id")
        .dropDuplicates(["window"])
        .withColumn("n_needed", n_needed)
    )
    return stored(distinct_windows), stored(
        windows.select("window", "item_id").distinct()
    )


def _extract_word_lists(
    words: TokenisedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    span_indices, offsets = enumerate_lists(ends - starts)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(ends - starts), words.strings(starts[span_indices] + offsets)
    )


def _find_candidate_shingles(
    words: TokenisedTexts, widths: Sequence[int], sieved: BloomFilter
) -> np.ndarray:
    """Return shingles passing the Bloom filter as a 4-row array (text index, start, width, hash), sorted by start."""
    chunks = [np.empty((4, 0), np.int64)]
    for width in widths:
        text_indices, starts = words.runs(width)
        hashes = words.run_hashes(starts, starts + width)
        hits = sieved.passing(hashes)
        chunks.append(
            np.stack(
                [
                    text_indices[hits],
                    starts[hits],
                    np.full(len(hits), width),
                    hashes[hits].view(np.int64),
                ]
            )
        )
    candidates = np.hstack(chunks)
    return candidates[:, np.argsort(candidates[1], kind="stable")]


def _count_shingle_frequencies(
    docs: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Count occurrences of each benchmark shingle in the corpus and in the benchmark windows."""
    bloom_filter = BloomFilter.of(shingles.select("shingle"))

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *_, hashes = _find_candidate_shingles(
                TokenisedTexts(batch["text"], ALPHANUMERIC), widths, bloom_filter
            )
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "in_corpus"]
            )

    corpus_counts = map_texts(
        docs.select("text"), count_shingles, "shingle BIGINT, in_corpus BIGINT"
    )
    counts = corpus_counts.unionByName(
        shingles.selectExpr("shingle", "1L AS in_windows"), allowMissingColumns=True
    )
    totals = counts.groupBy("shingle").agg(
        F.sum("in_corpus").alias("in_corpus"), F.sum("in_windows").alias("in_windows")
    )
    return stored(totals.where("in_windows > 0"))


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where k is the number of mismatches allowed."""
    window_spec = Window.partitionBy("window")
    rank = row_number().over(
        window_spec.orderBy(
            asc_nulls_first("in_corpus"), "in_windows", "shingle", "offset"
        )
    )
    return (
        join_skewed(shingles, frequencies, ["shingle"], "in_windows", "window")
        .withColumn("remaining", count("*").over(window_spec) - rank + 1)
        .where("remaining >= n_needed")
        .select(*shingles.columns)
    )


def _extract_probes(
    batches: Iterator[pa.RecordBatch],
    sieved: BloomFilter,
    widths: Sequence[int],
    rule: ContaminationRule,
) -> Iterator[pa.RecordBatch]:
    """Extract each document's candidate prefix shingles, with enough context words to verify any enclosing window."""
    for batch in batches:
        words = TokenisedTexts(batch["text"], ALPHANUMERIC)
        text_indices, starts, width, hashes = _find_candidate_shingles(
            words, widths, sieved
        )
        doc_starts = words.offsets[text_indices]
        doc_ends = words.offsets[text_indices + 1]
        padding = np.where(width == rule.shingle, rule.window - rule.shingle, 0)
        ctx_starts = np.maximum(starts - padding, doc_starts)
        ctx_ends = np.minimum(starts + width + padding, doc_ends)
        fields = [
            hashes,
            starts - doc_starts,
            ctx_starts - doc_starts,
            _extract_word_lists(words, ctx_starts, ctx_ends),
        ]
        probes = pa.StructArray.from_arrays(
            fields, ["shingle", "position", "context_start", "context"]
        )
        doc_probes = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_indices, minlength=len(batch))), probes
        )
        yield pa.record_batch(
            [batch["key"], words.counts, doc_probes], ["key", "n_words", "probes"]
        )


def _find_occurrences(
    probes: DataFrame, prefixes: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Join probes with prefixes, drop out-of-bounds spans, and verify containment by comparing words."""
    candidates = join_skewed(
        probes,
        prefixes,
        ["shingle"],
        "count",
        "key",
        "inner",
        probes.groupBy("shingle").count(),
    )
    n_contained = f"""size(filter(sequence(1, greatest(size(words) - {rule.shingle} + 1, 1)),
        at -> slice(span, at, {rule.shingle}) = slice(words, at, {rule.shingle})))"""
    return (
        candidates.withColumn("start", col("position") - col("offset"))
        .withColumn("end", col("start") + size("words"))
        .where("start >= 0 AND end <= n_words")
        .withColumn(
            "span",
            expr(
                "slice(context, int(greatest(start - context_start, 0)) + 1, size(words))"
            ),
        )
        .where(
            f"span = words OR (n_needed <= size(words) - {rule.shingle} AND {n_contained} >= n_needed)"
        )
        .select("key", "window", "start", "end")
    )


def _merge_overlapping_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches. A gap after all previous matches starts a new span."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "opens", when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
        )
        .select("key", F.max("opens").over(window_spec).alias("start"), "end")
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
