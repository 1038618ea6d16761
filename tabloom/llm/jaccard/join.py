"""Jaccard similarity join: verify sets that share a signature and group similar documents into connected components."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    min_by,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tabloom.llm.components import connected_components
from tabloom.llm.dataflow import (
    pack_row,
    small_reader_batches,
    row_key,
    flag_candidate_rows,
    stored,
    unpack_row,
)
from tabloom.llm.jaccard.blocks import find_all_edges, find_component_edges
from tabloom.llm.jaccard.census import ShingleStats, compute_shingle_stats
from tabloom.llm.jaccard.signatures import (
    FREQUENCY_CLASS_LIMITS,
    ENTRY_SCHEMA,
    index_entries,
)
from tabloom.llm.text_tasks import map_texts
from tabloom.llm.words import TokenisedTexts
from tabloom.operators.skew import join_salted, join_skewed


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus indexed for the join. Rows with equal shingle sets share a ``node``, so duplicates are never paired.

    ``members`` has one row per input row, with a null node if its shingle counts rule out any match. ``sets`` has each
    node's shingles, and ``entries`` has its signatures.
    """

    members: DataFrame
    sets: DataFrame
    entries: DataFrame
    threshold: Fraction

    def links(self) -> DataFrame:
        """Return every similar pair of nodes ``a`` and ``b`` once, with its ``jaccard`` similarity.

        The result is quadratic in the size of a near-duplicate group. :meth:`groups` avoids materialising these pairs.
        """
        return find_all_edges(self.entries, self.sets, self.threshold)

    def groups(self) -> DataFrame:
        """Return each row's ``key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

        The ID is the smallest ``doc_id`` in the connected component, and ``component_key`` is that row's key. Nodes
        sharing a signature are first compared only with one representative, which connects a near-duplicate group in
        linear time. All candidates still in different components are then verified in blocks, so no edge is missed.
        """
        entries = stored(_with_hubs(self.entries))
        with small_reader_batches(entries.sparkSession):
            initial_components = connected_components(
                self._verified(
                    entries.selectExpr("node AS a", "hub AS b").where("a != b")
                )
            )
            labelled = _with_component(entries, initial_components, "signature")
            component_edges = stored(
                find_component_edges(labelled, self.sets, self.threshold)
            )
        components = (
            initial_components
            if component_edges.isEmpty()
            else connected_components(component_edges.union(initial_components))
        )

        labelled_members = _with_component(
            self.members.where("node IS NOT NULL"), components, "key"
        )
        canonical_key = F.min(struct(isnull("key.doc_id").alias("nameless"), "key"))[
            "key"
        ]
        groups = stored(
            labelled_members.groupBy("component").agg(
                canonical_key.alias("leader"), count("*").alias("n_rows")
            )
        )
        singletons = self.members.where("node IS NULL").selectExpr(
            "key", "n_shingles", "key AS leader", "1L AS n_rows"
        )
        grouped = join_skewed(
            labelled_members, groups, ["component"], "n_rows", "key"
        ).select(*singletons.columns)
        return grouped.union(singletons).selectExpr(
            "key",
            "key.doc_id",
            "n_shingles",
            "leader.doc_id AS component_id",
            "n_rows AS component_size",
            "leader AS component_key",
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs whose full shingle sets meet the threshold. High-degree nodes are salted across several tasks."""
        candidates = stored(pairs.distinct())
        degrees = stored(
            candidates.selectExpr("explode(array(a, b)) AS node")
            .groupBy("node")
            .count()
        )
        candidate_sets = flag_candidate_rows(
            self.sets, col("node"), degrees.select("node"), "wanted"
        ).where("wanted")
        for side, other_side in (("a", "b"), ("b", "a")):
            shingle_sets = candidate_sets.selectExpr(
                f"node AS {side}", f"shingles AS shingles_{side}"
            )
            candidates = join_salted(
                candidates,
                shingle_sets,
                [side],
                "count",
                other_side,
                "inner",
                degrees.withColumnRenamed("node", side),
            )
        filter_pairs = partial(_filter_similar_pairs, threshold=self.threshold)
        return candidates.mapInArrow(filter_pairs, "a BIGINT, b BIGINT")


def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> JaccardJoin:
    """Index documents to find all pairs whose sets of ``width``-word shingles meet the Jaccard ``threshold``.

    Words are split on ASCII whitespace and ASCII letters are lowercased; shingles are compared by 64-bit hash. A text
    shorter than ``width`` words is one shingle. Null, empty and blank texts have no shingles and match nothing, not
    even each other. Repeated rows are ordinary duplicates, and a null ``doc_id`` is never the ID of a group that has a
    non-null one. Other columns are ignored, and empty input gives empty results.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    stats = compute_shingle_stats(docs, width, FREQUENCY_CLASS_LIMITS[0])
    overlap_condition = f"(n_shingles - n_private) * {ratio.denominator} >= n_shingles * {ratio.numerator}"
    is_candidate = expr(f"n_shingles > 0 AND {overlap_condition}")
    nodes = stored(
        stats.documents.where(is_candidate)
        .groupBy("fingerprint")
        .agg(
            F.min("key").alias("key"),
            F.max("n_private").alias("n_private"),
            count("*").alias("n_rows"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    node_ids = nodes.select("fingerprint", "node", "n_rows")
    members = join_skewed(
        stats.documents.where(is_candidate), node_ids, ["fingerprint"], "n_rows", "key"
    )
    members = members.unionByName(
        stats.documents.where(~is_candidate), allowMissingColumns=True
    )
    shingle_sets = stored(_build_shingle_sets(docs, nodes, width))
    entries = _with_frequencies(shingle_sets, stats).mapInArrow(
        partial(index_entries, threshold=ratio), ENTRY_SCHEMA
    )
    with small_reader_batches(docs.sparkSession):
        return JaccardJoin(
            members.select("key", "n_shingles", "node"),
            shingle_sets,
            stored(entries),
            ratio,
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`jaccard_join` group, preserving all columns."""
    groups = jaccard_join(docs, width, threshold).groups().where("component_size > 1")
    keep_flags = stored(
        groups.selectExpr("key", "key = component_key AS stays").distinct()
    )
    rows = docs.select(pack_row(docs), row_key().alias("key"))
    rows = flag_candidate_rows(rows, col("key"), keep_flags.select("key"), "suspect")
    candidates = rows.where("suspect").join(keep_flags, "key", "left")
    canonical_rows = candidates.where("stays").dropDuplicates(["key"])
    unique_rows = (
        rows.where("NOT suspect")
        .select("row")
        .union(candidates.where("stays IS NULL").select("row"))
    )
    return unpack_row(unique_rows.union(canonical_rows.select("row")))


def _build_shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Recompute the shingles of one text per node. The rest, most of the corpus, are filtered out during the scan."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = TokenisedTexts(batch["text"]).shingle_sets(width)
            shingles = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            yield batch.drop_columns("text").append_column("shingles", shingles)

    texts = flag_candidate_rows(
        docs.select(row_key().alias("key"), "text"),
        col("key"),
        nodes.select("key"),
        "wanted",
    )
    node_texts = (
        texts.where("wanted")
        .dropDuplicates(["key"])
        .join(nodes, "key")
        .select("node", "n_private", "text")
    )
    return map_texts(
        node_texts,
        compute_shingles,
        "node BIGINT, n_private BIGINT, shingles ARRAY<BIGINT>",
    )


def _with_frequencies(shingle_sets: DataFrame, stats: ShingleStats) -> DataFrame:
    """Add the positions and document frequencies of each set's frequent shingles."""
    shingles = shingle_sets.select(
        "node", posexplode("shingles").alias("place", "shingle")
    )
    keyed = shingles.select(
        "node", "place", stats.shingle_key(col("shingle")).alias("shingle_key")
    )
    candidates = flag_candidate_rows(
        keyed, col("shingle_key"), stats.frequent.select("shingle_key"), "likely"
    ).where("likely")
    frequent = (
        join_skewed(
            candidates, stats.frequent, ["shingle_key"], "frequency", "node", "inner"
        )
        .groupBy("node")
        .agg(collect_list(struct("place", "frequency")).alias("frequent"))
    )
    return shingle_sets.join(frequent, "node", "left").select(
        "node", "n_private", "shingles", "frequent"
    )


def _with_hubs(entries: DataFrame) -> DataFrame:
    """Keep entries with a possible match on their signature, and add its lowest-``oddness`` node as ``hub``."""
    sort_key = shiftleft("oddness", 32) + shiftrightunsigned(xxhash64("node"), 32)
    buckets = entries.groupBy("signature").agg(
        count("*").alias("n_entries"),
        min_by("node", sort_key).alias("hub"),
        F.min("size").alias("smallest"),
    )
    shared_entries = join_skewed(
        entries,
        stored(buckets.where("n_entries > 1")),
        ["signature"],
        "n_entries",
        "node",
        "inner",
    )
    return shared_entries.where("largest >= smallest").select(
        "signature", "node", "size", "largest", "hub"
    )


def _with_component(rows: DataFrame, components: DataFrame, salt_col: str) -> DataFrame:
    labelled = join_skewed(
        rows,
        components,
        ["node"],
        "count",
        salt_col,
        sizes=rows.groupBy("node").count(),
    )
    return labelled.withColumn("component", coalesce("component", "node"))


def _filter_similar_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        intersection, union = np.zeros((2, len(batch)), np.int64)
        for row, (left, right) in enumerate(
            zip(batch["shingles_a"], batch["shingles_b"])
        ):
            merged = np.sort(
                np.concatenate([left.values.to_numpy(), right.values.to_numpy()])
            )
            intersection[row] = np.count_nonzero(merged[1:] == merged[:-1])
            union[row] = len(merged) - intersection[row]
        yield batch.select(["a", "b"]).filter(
            intersection * threshold.denominator >= union * threshold.numerator
        )
