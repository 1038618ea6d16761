"""Reports that run each corpus operator with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    log1p,
    octet_length,
    replace,
    sha1,
    sha2,
    size,
    sort_array,
)

from tabloom.llm.dataflow import scratch_path, text
from tabloom.llm.decontamination import find_contamination
from tabloom.llm.exact_dedup import find_exact_duplicates, without_white_space
from tabloom.llm.jaccard import jaccard_join
from tabloom.llm.language import fit_text_model, identify_languages
from tabloom.llm.mixing import round_robin_weights, mix_sources
from tabloom.llm.quality import fit_quality
from tabloom.llm.sharding import category, shard_documents
from tabloom.llm.toxicity import fit_toxicity
from tabloom.llm.warc import archive_pages
from tabloom.llm.warc.headers import PAGE_ID, REFERS_TO_PAGE_ID, sha1_to_base32, field

SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 8
N_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def shard_dimensions() -> dict[str, Column]:
    """Return the dimensions that cluster shards for data loading. Source is excluded so every shard mixes sources."""
    return {
        "language": category(col("lang")),
        "length": log1p(octet_length(text())),
        "lines": log1p(octet_length(text()) - octet_length(replace(text(), lit("\n")))),
    }


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the records back and report their metadata."""
    archive = archive_pages(
        read_corpus_table(spark, data_dir, "pages"), scratch_path(spark, "archive")
    )
    header = col("head")
    records = archive.records().withColumn("sha1", sha1("payload"))
    return records.select(
        field(header, PAGE_ID).cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_to_base32(col("sha1")).alias("payload_digest"),
        field(header, "WARC-Type").alias("record_type"),
        field(header, REFERS_TO_PAGE_ID).cast("long").alias("refers_to"),
        octet_length("record").cast("long").alias("record_bytes"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count, with source weights 1, 2 and 3 assigned round-robin."""
    mix = mix_sources(
        read_corpus_table(spark, data_dir, "documents"),
        round_robin_weights(SOURCE_WEIGHTS),
    )
    return mix.allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the documents from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)
    scored = fit_toxicity(docs, labels.where(~held_out)).score(docs, "score")
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    docs = read_corpus_table(spark, data_dir, "documents")
    hashed_docs = docs.withColumn("text_sha256", sha2(without_white_space(text()), 256))
    groups = find_exact_duplicates(hashed_docs, carry=["doc_id", "text_sha256"])
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 13-grams, and summarise the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position in eight byte-balanced shards. Adding a shard requires rebuilding the tree."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text())
    )
    shards = shard_documents(
        docs, shard_dimensions(), n_shards=N_SHARDS, carry=["doc_id", "text_crc32"]
    )
    return shards.documents.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's connected component, linking pairs with 5-word shingle Jaccard similarity >= 0.75."""
    groups = jaccard_join(read_corpus_table(spark, data_dir, "documents")).groups()
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on the documents."""
    docs, pages = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    return identify_languages(pages, fit_text_model(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised model and flag whether it passes the threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        fit_quality(docs)
        .score(docs, "score")
        .select("doc_id", "score", (col("score") >= 0.5).alias("kept"))
    )
