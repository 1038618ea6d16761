"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output and the data directory. It preserves all input columns and
returns an empty DataFrame for empty input. Run with ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tabloom.llm.dataflow import stored
from tabloom.llm.decontamination import drop_contaminated
from tabloom.llm.jaccard import drop_near_duplicates
from tabloom.llm.mixing import round_robin_weights, mix_sources
from tabloom.llm.quality import fit_quality
from tabloom.llm.queries import (
    N_SHARDS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    shard_dimensions,
)
from tabloom.llm.sharding import shard_documents, write_shards
from tabloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a weakly supervised quality classifier and drop rejected documents and null, empty or blank texts."""
    return fit_quality(docs).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per exact or near-duplicate group, with the smallest ``doc_id``. Keep all texts without words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts without words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to round-robin weights of 1, 2 and 3. Upsampled rows keep their id."""
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS)).documents


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``size``, ``shard`` and ``slot`` for every row, including duplicates and null texts."""
    return shard_documents(docs, shard_dimensions(), n_shards=N_SHARDS).documents


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.data_dir), arguments.output_dir)
