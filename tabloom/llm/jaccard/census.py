"""Corpus-wide document frequencies of shingles, computed in one compact shuffle.

A corpus has about as many shingles as words, and nearly all occur in only one document. They are therefore shuffled as
packed counts, about six bytes each, rather than as rows. Each shingle hash is truncated to a ``key``: its bucket plus
32 bits. Key collisions overestimate frequencies, which slightly weakens pruning but never drops a similar pair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from tabloom.llm.dataflow import row_key, stored
from tabloom.llm.text_tasks import map_texts
from tabloom.llm.words import TokenisedTexts, splitmix64, text_slices
from tabloom.session import task_count

CHUNK_BYTES = 2 << 20
TEXT_BYTES_PER_BUCKET = 4 << 20
TEXT_BYTES_PER_TASK = 64 << 20
MIN_BUCKETS_PER_TASK = 2
# Split a bucket's per-document counts into at least this many rows, so that batches stay small even with few tasks.
MIN_SUBTOTALS = 128
SUBTOTAL_SLICE_BYTES = 2 << 20

_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "<u4"), ("holder", "<i8")])
_DOCUMENT_FIELDS = [
    ("key", pa.struct([("doc_id", pa.int64()), ("text_hash", pa.int64())])),
    ("fingerprint", pa.binary()),
    ("n_shingles", pa.int64()),
    ("n_shared", pa.int64()),
]
# Both stages emit several record types, each populating its own columns, so that they share one scan and one shuffle.
_PARTIAL_COUNT_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("tallies", pa.binary()), *_DOCUMENT_FIELDS]
)
_MERGED_COUNT_SCHEMA = pa.schema(
    [*_PARTIAL_COUNT_SCHEMA, ("shingle_key", pa.int64()), ("frequency", pa.int64())]
)


@dataclass(frozen=True)
class ShingleStats:
    """Per-document and per-shingle statistics for a corpus.

    ``documents`` has, per input row, its ``key``, the ``fingerprint`` and size ``n_shingles`` of its shingle set, and
    ``n_private``, a lower bound on the number of shingles unique to that row. ``frequent`` has the document
    ``frequency`` of each ``shingle_key`` above the cutoff for rare shingles.
    """

    documents: DataFrame
    frequent: DataFrame
    key_mask: int

    def shingle_key(self, shingle: Column) -> Column:
        """Return the key under which a shingle's hash was counted."""
        return shingle.bitwiseAND(self.key_mask)


def compute_shingle_stats(
    docs: DataFrame, width: int, max_rare_frequency: int
) -> ShingleStats:
    """Count the ``width``-word shingles of all documents. Those in over ``max_rare_frequency`` rows are frequent."""
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_tasks = max(task_count(docs.sparkSession), n_bytes // TEXT_BYTES_PER_TASK)
    n_buckets = max(MIN_BUCKETS_PER_TASK * n_tasks, n_bytes // TEXT_BYTES_PER_BUCKET)
    key_mask = (1 << 32 + (n_buckets - 1).bit_length()) - 1

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        return _count(
            bucket,
            max_rare_frequency,
            n_replies=n_tasks * math.ceil(MIN_SUBTOTALS / n_tasks),
        )

    texts = docs.select(row_key().alias("key"), "text")
    partial_counts = map_texts(
        texts,
        partial(_count_chunk_shingles, width=width, key_mask=key_mask),
        from_arrow_schema(_PARTIAL_COUNT_SCHEMA),
        CHUNK_BYTES,
    )
    buckets = partial_counts.repartitionById(n_tasks, "bucket").groupBy("bucket")
    merged_counts = stored(
        buckets.applyInArrow(aggregate_bucket, from_arrow_schema(_MERGED_COUNT_SCHEMA))
    )
    packed_doc_counts = (
        merged_counts.where("tallies IS NOT NULL")
        .repartitionById(n_tasks, "bucket")
        .select("tallies")
    )
    subtotals = packed_doc_counts.mapInArrow(
        _sum_shared_counts, "holder BIGINT, n_elsewhere BIGINT"
    )
    cross_chunk_counts = stored(
        subtotals.groupBy("holder").agg(F.sum("n_elsewhere").alias("n_elsewhere"))
    )
    n_unique = expr("greatest(0, n_shingles - n_shared - coalesce(n_elsewhere, 0))")
    documents = (
        merged_counts.where("n_shingles IS NOT NULL")
        .withColumn("holder", coalesce("key.doc_id", lit(0)))
        .join(cross_chunk_counts, "holder", "left")
        .select("key", "fingerprint", "n_shingles", n_unique.alias("n_private"))
    )
    frequent = merged_counts.where("frequency IS NOT NULL").select(
        "shingle_key", "frequency"
    )
    return ShingleStats(stored(documents), frequent, key_mask)


def _count_chunk_shingles(
    batches: Iterator[pa.RecordBatch], width: int, key_mask: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate shingle counts, so that each chunk of documents emits one count per shingle key.

    A shingle that occurs once in its chunk carries its document's ID as ``holder``, so that matches in other chunks
    can be attributed to it. Rows with the same ``doc_id`` share a ``holder``, which can only lower ``n_private``.
    """
    for chunk in batches:
        shingles, offsets = TokenisedTexts(chunk["text"]).shingle_sets(width)
        sizes = np.diff(offsets)
        fingerprints = [
            hashlib.blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ]
        shingles &= key_mask
        order = np.argsort(shingles)
        shingles, rows = shingles[order], np.repeat(np.arange(len(chunk)), sizes)[order]
        run_starts, counts = _find_runs(shingles)
        keys = shingles[run_starts]
        rows = rows[run_starts]

        doc_ids = chunk["key"].field("doc_id").fill_null(0).to_numpy()[rows]
        yield _pack_counts(_PARTIAL_COUNT_SCHEMA, keys >> 32, keys, counts, doc_ids)
        yield _build_record_batch(
            _PARTIAL_COUNT_SCHEMA,
            bucket=(chunk["key"].field("text_hash").to_numpy() + np.arange(len(chunk)))
            & (key_mask >> 32),
            key=chunk["key"],
            fingerprint=fingerprints,
            n_shingles=sizes,
            n_shared=sizes - np.bincount(rows[counts == 1], minlength=len(chunk)),
        )


def _count(
    partial_counts: pa.Table, max_rare_frequency: int, n_replies: int
) -> pa.Table:
    """Merge a bucket's partial counts. Return its documents, frequent keys and packed per-document shared counts."""
    counts = _unpack_counts(partial_counts)
    counts = np.take(counts, np.argsort(counts["key"]))
    run_starts, run_lengths = _find_runs(counts["key"])
    totals = np.add.reduceat(counts["count"].astype(np.int64), run_starts)
    is_shared_singleton = (counts["count"] == 1) & np.repeat(
        run_lengths > 1, run_lengths
    )
    doc_ids, n_shared = np.unique(
        counts["holder"][is_shared_singleton], return_counts=True
    )
    doc_buckets = splitmix64(doc_ids.view(np.uint64)) % n_replies
    order = np.argsort(doc_buckets, kind="stable")
    is_frequent = totals > max_rare_frequency
    keys = (
        counts["key"][run_starts[is_frequent]].astype(np.int64)
        | partial_counts["bucket"][0].as_py() << 32
    )
    documents = partial_counts.drop_columns(["bucket", "tallies"]).filter(
        partial_counts["n_shingles"].is_valid()
    )
    return pa.Table.from_batches(
        [
            _build_record_batch(
                _MERGED_COUNT_SCHEMA,
                **{
                    name: documents[name].combine_chunks()
                    for name in documents.column_names
                },
            ),
            _pack_counts(
                _MERGED_COUNT_SCHEMA,
                doc_buckets[order],
                0,
                n_shared[order],
                doc_ids[order],
            ),
            _build_record_batch(
                _MERGED_COUNT_SCHEMA, shingle_key=keys, frequency=totals[is_frequent]
            ),
        ]
    )


def _sum_shared_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-document subtotals of the shingles that were also found in other chunks.

    A task's input grows with both its document count and the bucket count, so it is unpacked one slice at a time.
    """
    for batch in batches:
        for row_slice in text_slices(batch["tallies"], SUBTOTAL_SLICE_BYTES):
            counts = _unpack_counts(batch[row_slice])
            doc_ids, inverse = np.unique(counts["holder"], return_inverse=True)
            totals = np.bincount(inverse, counts["count"]).astype(np.int64)
            yield pa.record_batch({"holder": doc_ids, "n_elsewhere": totals})


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(sorted_values))


def _pack_counts(
    schema: pa.Schema, buckets: np.ndarray, *fields: np.ndarray | int
) -> pa.RecordBatch:
    """Return one row per run of ``buckets``, with its count records serialised in byte-plane order.

    Most byte planes are constant, so they compress to almost nothing in the shuffle.
    """
    counts = np.empty(len(buckets), _COUNT_DTYPE)
    counts["key"], counts["count"], counts["holder"] = fields
    planes, (starts, lengths) = counts.view(np.uint8).reshape(
        -1, _COUNT_DTYPE.itemsize
    ), _find_runs(buckets)
    packed = [
        planes[start : start + length].T.tobytes()
        for start, length in zip(starts, lengths)
    ]
    return _build_record_batch(schema, bucket=buckets[starts], tallies=packed)


def _unpack_counts(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    packed = rows["tallies"].drop_null().to_pylist()
    planes = (
        np.frombuffer(buffer, np.uint8).reshape(_COUNT_DTYPE.itemsize, -1)
        for buffer in packed
    )
    return np.concatenate(
        [
            np.empty(0, _COUNT_DTYPE),
            *(matrix.T.ravel().view(_COUNT_DTYPE) for matrix in planes),
        ]
    )


def _build_record_batch(
    schema: pa.Schema, **columns: np.ndarray | pa.Array | list
) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling the schema's other columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    arrays = [
        pa.array(columns.get(field.name, pa.nulls(n_rows, field.type)), field.type)
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
