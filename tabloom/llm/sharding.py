"""Sharding by a k-d tree over document metadata, so that shards are equal in bytes and alike inside.

Each node is split at the exact byte-weighted median of its widest dimension, all nodes of a level in the same jobs.
The tree is grown on a narrow table of points, and the documents themselves are shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    nanvl,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tabloom.llm.dataflow import (
    pack_row,
    stored,
    text,
    unpack_row,
    deterministic_uniform,
    find_weighted_cutoffs,
)
from tabloom.operators.execution import local_table
from tabloom.session import task_count

# Every table that is broadcast here has at most a few rows per shard or task, so this limit bounds them all.
MAX_SHARDS = 1 << 17
# Equal texts with equal metadata stay in one shard, unless they would fill more than this share of it.
MAX_GROUP_SHARE = 1 / 16
CELLS_PER_TASK = 4


def category(value: Column) -> Column:
    """Turn a name into a dimension. Equal names are neighbours, and null is a name like any other."""
    return deterministic_uniform(value)


@dataclass(frozen=True)
class ShardingResult:
    """The documents with their ``size``, ``shard`` and ``slot``, and the splits of the tree, one table per level.

    A node is named after its first shard. A split sends the keys above ``cut`` on to the node ``upper``.
    """

    documents: DataFrame
    levels: tuple[DataFrame, ...]


def shard_documents(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    target_bytes: int | None = None,
    n_shards: int | None = None,
    carry: Sequence[str] | None = None,
) -> ShardingResult:
    """Split documents along numeric ``dimensions`` into leaves of about ``target_bytes``, or into ``n_shards`` leaves.

    A document's size is its text in UTF-8 plus one byte, so null and empty texts weigh 1. Slots count from 0 without
    gaps, in a repeatable shuffled order. ``carry`` names the input columns to keep, by default all.

    A null or NaN coordinate sorts first. Ties are broken by text and then by ``doc_id``, so only a repeated row is
    never parted from its repeats. With fewer documents than shards, or one far larger than the rest, some shards stay
    empty. An empty table gives an empty one.
    """
    if (target_bytes is None) == (n_shards is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either target_bytes or n_shards"
        )
    rows = docs.select(
        pack_row(docs, carry),
        (octet_length(text()).cast("long") + 1).alias("size"),
        array(
            *(nanvl(value.cast("double"), lit(None)) for value in dimensions.values())
        ).alias("point"),
        xxhash64(text()).alias("group"),
        xxhash64("doc_id").alias("member"),
        # Every row starts at node 0. A literal would be folded away, and turn the first join into a nested loop.
        (F.hash("doc_id") % 1).alias("node"),
    )
    points = stored(rows.drop("row"))
    total = points.agg(F.sum("size")).first()[0] or 0
    n_shards = max(1, math.ceil(total / target_bytes)) if n_shards is None else n_shards
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must be from 1 to {MAX_SHARDS}, not {n_shards}"
        )

    weights = points.groupBy("group").agg(F.sum("size").alias("weight"))
    heavy = stored(
        weights.where(col("weight") > MAX_GROUP_SHARE * total / n_shards).select(
            "group"
        )
    )
    heavy = broadcast(heavy.withColumn("divisible", lit(True)))
    points = points.join(heavy, "group", "left")
    rows = rows.join(heavy, "group", "left")
    levels = _build_split_tree(points, list(dimensions), n_shards)
    placed = _assign_slots(
        reduce(_descend, levels, rows), reduce(_descend, levels, points), n_shards
    )
    return ShardingResult(
        unpack_row(placed, size=col("size"), shard=col("node"), slot=col("slot")),
        tuple(levels),
    )


def write_shards(documents: DataFrame, path: str) -> None:
    """Write sharded documents to a new ``path``, in one Parquet folder per shard whose files are ordered by slot."""
    documents.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _build_split_tree(
    points: DataFrame, dimensions: Sequence[str], n_shards: int
) -> list[DataFrame]:
    """Split all nodes that stand for several shards, level by level, in proportion to the shards on either side."""
    axes = range(len(dimensions))
    extents = array(
        *(
            coalesce(F.max(col("point")[no]) - F.min(col("point")[no]), lit(0.0))
            for no in axes
        )
    )
    schema = "node INT, axis INT, dimension STRING, goal DOUBLE, upper INT"
    shards_of, whole, levels = {0: n_shards}, None, []
    for _ in range((n_shards - 1).bit_length()):
        plans = []
        for node, weight, extent in (
            points.groupBy("node").agg(F.sum("size"), extents).collect()
        ):
            whole = whole or extent
            count = shards_of[node]
            if count > 1:
                axis = max(
                    axes, key=lambda no: extent[no] / whole[no] if whole[no] else 0.0
                )
                lower = count // 2
                plans.append(
                    (node, axis, dimensions[axis], weight * lower / count, node + lower)
                )
                shards_of[node], shards_of[node + lower] = lower, count - lower
        nodes = local_table(points.sparkSession, plans, schema)
        keyed = points.join(broadcast(nodes), "node").withColumns(
            {"key": _split_key(), "weight": col("size")}
        )
        levels.append(
            stored(
                nodes.drop("goal").join(
                    find_weighted_cutoffs(keyed, "node"), "node", "left"
                )
            )
        )
        points = _descend(points, levels[-1])
    return levels


def _split_key() -> Column:
    """Return a point's place along its node's axis. Only the members of a heavy group differ in the last part."""
    member = when(col("divisible"), col("member")).alias("member")
    return struct(get("point", col("axis")).alias("value"), "group", member)


def _descend(rows: DataFrame, splits: DataFrame) -> DataFrame:
    above = col("upper").isNotNull() & (
        col("cut").isNull() | (_split_key() > col("cut"))
    )
    moved = rows.join(broadcast(splits), "node", "left")
    return moved.withColumn(
        "node", when(above, col("upper")).otherwise(col("node"))
    ).select(*rows.columns)


def _assign_slots(rows: DataFrame, points: DataFrame, n_shards: int) -> DataFrame:
    """Number each shard's rows in cells of a task's size, whose first slots are counted on the narrow ``points``."""
    n_cells = math.ceil(CELLS_PER_TASK * task_count(rows.sparkSession) / n_shards)
    shuffled = xxhash64("member", "group")
    cell = pmod(shuffled, n_cells).alias("cell")
    first_slot = F.sum("count").over(Window.partitionBy("node").orderBy("cell")) - col(
        "count"
    )
    starts = (
        points.groupBy("node", cell)
        .count()
        .select("node", "cell", first_slot.alias("first_slot"))
    )
    place = row_number().over(Window.partitionBy("node", "cell").orderBy(shuffled)) - 1
    return (
        rows.select("*", cell)
        .join(broadcast(stored(starts)), ["node", "cell"], "left")
        .withColumn("slot", col("first_slot") + place)
    )
