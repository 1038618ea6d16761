"""Resample sources to target mixture weights using Pareto order sampling (Rosén, 1997).

Each document is first repeated once per full copy of its source that fits in the source's target. To fill the
remainder, documents are ranked by the odds of a uniform random value divided by their inclusion odds, then selected in
rank order until the sample size is reached. Unlike Bernoulli sampling, this meets the target to within half a document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    log1p,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tabloom.functions.sql import literal_map
from tabloom.llm.dataflow import (
    pack_row,
    row_key,
    running_total,
    stored,
    text,
    unpack_row,
    deterministic_uniform,
    find_weighted_cutoffs,
)
from tabloom.operators.execution import null_safe_join
from tabloom.operators.skew import join_skewed

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
SourceWeightFn = Callable[[DataFrame], DataFrame]


def word_count() -> Column:
    """Return the number of words in ``text``, split on ASCII whitespace."""
    return regexp_count(text(), lit(r"\S+")).cast("long")


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> SourceWeightFn:
    """Assign weights by source name. Unlisted sources, including the null source, get ``default``."""
    lookup = expr(
        literal_map({name: float(weight) for name, weight in weights.items()})
    ).cast("map<string,double>")
    return lambda sources: sources.withColumn(
        "weight", coalesce(try_element_at(lookup, "source"), lit(default))
    )


def round_robin_weights(weights: Sequence[float]) -> SourceWeightFn:
    """Assign ``weights`` to sources round-robin, in code point order with the null source last."""
    sort_key = struct(isnull("source").alias("nameless"), "source")
    weight = lit([float(weight) for weight in weights])[
        (col("place") - 1) % len(weights)
    ]
    return lambda sources: running_total(
        sources, [], sort_key, lit(1), "place"
    ).withColumn("weight", weight)


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan and output of a source mix.

    ``sources`` has each source's ``source_size``, ``target``, ``whole_copies`` and Pareto rank cutoff (``cut``).
    ``allocation`` has each document's ``size``, ``source_size``, ``target``, ``copies`` and sampled size (``taken``).
    ``documents`` has the input rows, each repeated ``copies`` times.
    """

    sources: DataFrame
    allocation: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weight_fn: SourceWeightFn,
    budget: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    preference: Callable[[Column], Column] = log1p,
    seed: int = 42,
) -> MixPlan:
    """Resample ``docs`` to ``budget`` times the corpus size, split across sources according to ``weight_fn``.

    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed to other sources.
    ``size`` defaults to the word count; use a size of 1 to sample a fixed number of documents. ``preference`` maps a
    document's size to a multiplier on its inclusion odds. The default favours full articles over short fragments.

    A null ``source`` is treated as a separate source. Null and empty texts have size 0 and get only their source's
    ``whole_copies``; a source with only such texts gets none. Duplicate rows share a random value, so they are selected
    or dropped together. Other columns pass through to ``documents``. Empty input produces empty DataFrames.
    """
    size = word_count() if size is None else coalesce(size.cast("long"), lit(0))
    random_value = deterministic_uniform(lit(seed), row_key())
    rows = docs.select(
        pack_row(docs),
        "doc_id",
        "source",
        size.alias("size"),
        random_value.alias("draw"),
    )
    rows = rows.withColumn("preference", preference(col("size")))
    doc_meta = stored(rows.drop("row"))

    source_totals = doc_meta.groupBy("source").agg(
        count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    sources = stored(
        _allocate_budget(stored(weight_fn(source_totals)), budget, max_copies)
    )
    ranked = _with_pareto_rank(doc_meta, sources).where("key IS NOT NULL")
    cutoffs = find_weighted_cutoffs(
        ranked.selectExpr("source", "key", "size AS weight", "remainder AS goal"),
        "source",
    )
    sources = stored(null_safe_join(sources, cutoffs, ["source"]))

    copies = col("whole_copies") + when(col("key") <= col("cut"), 1).otherwise(0)
    counts = [copies.alias("copies"), (copies * col("size")).alias("taken")]
    allocation = _with_pareto_rank(doc_meta, sources).select(
        "doc_id", "source", "size", "source_size", "target", *counts
    )
    replicated = _with_pareto_rank(rows, sources).select(
        "row", explode(array_repeat(lit(0), copies))
    )
    return MixPlan(sources, allocation, unpack_row(replicated))


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Compute each source's ``target`` and split it into ``whole_copies`` and a ``remainder`` to sample."""
    size_per_weight = _solve_size_per_weight(sources, budget, max_copies)
    target = least(
        col("weight") * size_per_weight,
        (col("source_size") * max_copies).cast("double"),
    )
    whole_copies = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast(
        "int"
    )
    return (
        sources.select(
            "source", "n_docs", "source_size", "weight", target.alias("target")
        )
        .withColumn("whole_copies", whole_copies)
        .withColumn(
            "remainder", col("target") - col("whole_copies") * col("source_size")
        )
    )


def _solve_size_per_weight(sources: DataFrame, budget: float, max_copies: int) -> float:
    """Use water-filling to find the size per unit weight that exhausts the budget, subject to each source's cap."""
    max_size = col("source_size") * max_copies
    size_per_weight = 0.0
    while True:
        capped = max_size <= col("weight") * size_per_weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(capped, max_size).otherwise(0)),
            F.sum(when(~capped, col("weight"))),
        ).first()
        next_estimate = (
            (budget * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _with_pareto_rank(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each row to its source and add the Pareto rank ``key``, which is null for rows that cannot be sampled."""
    random_odds = col("draw") / (1 - col("draw"))
    inclusion_odds = col("preference") * try_divide(
        "remainder", col("source_size") - col("remainder")
    )
    joined = join_skewed(rows, sources, ["source"], "n_docs", "draw")
    return joined.withColumn(
        "key", when(inclusion_odds > 0, random_odds / inclusion_odds)
    )
