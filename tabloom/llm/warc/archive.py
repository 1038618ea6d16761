"""A WARC archive stored as two tables: ``heads`` (the raw header bytes of each record) and ``payloads``.

Payloads are content-addressed by SHA-256. The address is verified twice: on write, payloads with the same digest are
compared byte for byte, and on read, every payload is rehashed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    format_string,
    isnull,
    lit,
    octet_length,
    raise_error,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from tabloom.llm.dataflow import (
    SCRATCH_OPTIONS,
    eager_shuffle_cleanup,
    flag_candidate_rows,
    stored,
)
from tabloom.llm.warc.headers import RECORD_END, build_record_headers
from tabloom.operators.skew import join_salted, join_skewed

_HEAD_SCHEMA = "head BINARY, address BINARY, embedded BOOLEAN"
_PAYLOAD_SCHEMA = "address BINARY, payload BINARY"


@dataclass(frozen=True)
class Archive:
    """An archive in the ``root`` directory, on any file system that Spark supports."""

    spark: SparkSession
    root: str

    def heads(self) -> DataFrame:
        """Return each record's ``head``, its payload's ``address`` and whether the payload is ``embedded`` in it."""
        return self.spark.read.schema(_HEAD_SCHEMA).parquet(f"{self.root}/heads")

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload`` with its ``address``. Reading a payload fails on a digest mismatch."""
        payloads = self.spark.read.schema(_PAYLOAD_SCHEMA).parquet(
            f"{self.root}/payloads"
        )
        digest_matches = _address(col("payload")) == col("address")
        return payloads.withColumn(
            "payload", _validate_payload(digest_matches, "does not match its digest")
        )

    def records(self) -> DataFrame:
        """Return each original ``record`` byte for byte, with its ``head`` and ``payload`` (even for revisits).

        The join is salted to spread heavily duplicated payloads across tasks. A missing payload fails the job.
        """
        heads = self.heads()
        address_counts = stored(heads.groupBy("address").count())
        joined = join_salted(
            heads, self.payloads(), ["address"], "count", "head", sizes=address_counts
        )
        validated = joined.withColumn(
            "payload", _validate_payload(col("payload").isNotNull(), "is missing")
        )
        body = when(col("embedded"), col("payload")).otherwise(lit(b""))
        return validated.select(
            concat("head", body, lit(RECORD_END)).alias("record"), "head", "payload"
        )


def archive_pages(
    pages: DataFrame,
    root: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> Archive:
    """Write one record per page (page_id, url, html), captured at ``date``, to a new archive.

    The payload is the UTF-8 encoded HTML. Among pages with identical payloads of at least ``min_revisit_bytes``, the
    largest ``page_id`` becomes a response record and the rest become revisits. Smaller payloads are always responses.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Null IDs sort first, and ties are
    broken by URL. Duplicate rows produce duplicate records. Other columns are ignored, and empty input produces an
    empty archive. The ``heads`` table is written last, so a partially written archive cannot be read.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    page = struct(
        "page_id",
        "url",
        sha1(payload).alias("sha1"),
        octet_length(payload).alias("n_bytes"),
    )
    page_metadata = stored(
        pages.select(page.alias("page"), _address(payload).alias("address"))
    )
    groups = page_metadata.groupBy("address").agg(
        F.max("page").alias("original"), count("*").alias("n_pages")
    )
    duplicates = stored(groups.where("n_pages > 1"))

    is_revisit = (col("page") != col("original")) & (
        col("page.n_bytes") >= min_revisit_bytes
    )
    heads = (
        join_skewed(page_metadata, duplicates, ["address"], "n_pages", "page")
        .withColumn("original", when(is_revisit, col("original")))
        .withColumns(
            {
                "head": build_record_headers(col("page"), col("original"), date),
                "embedded": isnull("original"),
            }
        )
    )
    payloads = pages.select(payload.alias("payload"))
    return _write(root, heads, payloads, duplicates.select("address"))


def archive_records(records: DataFrame, root: str) -> Archive:
    """Write existing records, split into ``head`` and ``payload``, to a new archive. Nulls become empty bytes."""
    parts = records.select(
        *(coalesce(name, lit(b"")).alias(name) for name in ("head", "payload"))
    )
    heads = stored(
        parts.select(
            "head",
            _address(col("payload")).alias("address"),
            lit(True).alias("embedded"),
        )
    )
    duplicate_addresses = stored(
        heads.groupBy("address").count().where("count > 1").select("address")
    )
    return _write(root, heads, parts.select("payload"), duplicate_addresses)


def _write(
    root: str, heads: DataFrame, payloads: DataFrame, duplicate_addresses: DataFrame
) -> Archive:
    """Write heads and deduplicated payloads. Only duplicated payloads are shuffled, at most once per task."""
    hashed = payloads.select(_address(col("payload")).alias("address"), "payload")
    flagged = flag_candidate_rows(
        hashed, col("address"), duplicate_addresses, "repeated"
    )
    deduped = flagged.where("NOT repeated").drop("repeated")
    if not duplicate_addresses.isEmpty():
        candidates = flagged.where("repeated").select("address", "payload").distinct()
        merged = candidates.groupBy("address").agg(
            first("payload").alias("payload"), count("*").alias("count")
        )
        deduped = deduped.union(
            merged.select(
                "address",
                _validate_payload(col("count") == 1, "has a colliding digest"),
            )
        )
    with eager_shuffle_cleanup(heads.sparkSession):
        deduped.write.options(**SCRATCH_OPTIONS).parquet(f"{root}/payloads")
        heads.select("head", "address", "embedded").write.options(
            **SCRATCH_OPTIONS
        ).parquet(f"{root}/heads")
    return Archive(heads.sparkSession, root)


def _address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _validate_payload(is_valid: Column, reason: str) -> Column:
    """Return the payload where ``is_valid`` holds; otherwise fail the job with its address and ``reason``."""
    message = format_string(f"payload %s {reason}", F.hex("address"))
    return (
        when(is_valid, col("payload")).otherwise(raise_error(message)).alias("payload")
    )
