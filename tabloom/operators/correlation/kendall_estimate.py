"""Approximate Kendall tau-b in linear time by comparing every row with a small random sample of other rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabloom.operators.blocks import to_matrix
from tabloom.operators.correlation.chunks import Chunks, Columns, value_codes
from tabloom.operators.correlation.kendall import (
    concordance,
    split_dataset_sums,
    untied,
)
from tabloom.operators.correlation.pairs import (
    PAIR_SUMS,
    added_up,
    pair_minima,
    pair_sums,
)
from tabloom.operators.execution import checkpoint, broadcast_if_small

CHUNK_ROWS = 32_768

# Approximate number of row pairs compared per dataset. Every row is compared with at least two others.
TARGET_COMPARISONS = 250_000
# With this many comparisons that are not tied in both columns, the standard error is at most 0.005.
MIN_INFORMATIVE_COMPARISONS = 40_000


def approx_kendall_matrix(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    by: Sequence[str] = (),
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Estimate each dataset's tau-b matrix. Counts and nulls are exact. ``key`` must be unique per row.

    If ties or missing values leave a column pair with too few informative comparisons, all row pairs within each
    chunk are counted instead. If there are still too few, that coefficient is computed exactly.
    """
    chunks = Chunks.of(df, columns, key, by, chunk_rows)
    partials_df = chunks.apply(
        _estimate_pair_sums,
        f"{PAIR_SUMS}, evidence DOUBLE, low_a DOUBLE, high_a DOUBLE, low_b DOUBLE, high_b DOUBLE",
    )
    if chunks.most_chunks <= 1:
        return chunks.matrix_of(partials_df)

    non_constant_sql = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    undersampled_sql = f"least(sum(spread_a), sum(spread_b)) = 0 OR a < b AND sum(evidence) < {MIN_INFORMATIVE_COMPARISONS}"
    sums_df = checkpoint(
        added_up(
            partials_df,
            ["dataset"],
            f"max(chunks) > 1 AND {non_constant_sql} AND ({undersampled_sql}) AS doubtful",
        )
    )
    unreliable_df = sums_df.where("doubtful").select("dataset", "a", "b")
    if unreliable_df.isEmpty():
        return chunks.matrix_of(sums_df)

    fallback_pairs_df = broadcast_if_small(
        unreliable_df.groupBy("dataset").agg(
            expr("collect_list(struct(a, b)) AS pairs")
        )
    )
    has_complete_pair_sql = "exists(pairs, pair -> values[pair.a] IS NOT NULL AND values[pair.b] IS NOT NULL)"
    fallback_chunks = replace(
        chunks,
        rows=chunks.rows.join(fallback_pairs_df, "dataset")
        .where(has_complete_pair_sql)
        .drop("pairs"),
    )
    exact_sums_df = added_up(
        split_dataset_sums(fallback_chunks, fallback_pairs_df), ["dataset"]
    ).join(unreliable_df, unreliable_df.columns, "semi")
    return chunks.matrix_of(
        sums_df.where("NOT doubtful").drop("doubtful").unionByName(exact_sums_df)
    )


def _estimate_pair_sums(chunk: pa.Table) -> Columns:
    """Estimate the sums over all row pairs in a chunk, and report the number of informative comparisons used."""
    n_chunks = chunk["chunks"][0].as_py()
    rows = to_matrix(chunk["values"])[np.argsort(chunk["draw"].to_numpy())]
    not_null = ~np.isnan(rows)
    n_neighbours = min(
        -(-TARGET_COMPARISONS // (n_chunks * len(rows))), (len(rows) - 1) // 2
    )
    net_concordance, untied_counts = _compare_neighbours(rows, not_null, n_neighbours)
    informative_counts = np.maximum(untied_counts, untied_counts.T)
    net_concordance, untied_counts = (
        np.array([net_concordance, untied_counts])
        * (len(rows) - 1)
        / (2 * max(n_neighbours, 1))
    )

    codes = value_codes(rows)
    for a, b in zip(
        *np.nonzero(
            np.triu(informative_counts * n_chunks < 1.25 * MIN_INFORMATIVE_COMPARISONS)
        )
    ):
        both_not_null = not_null[:, a] & not_null[:, b]
        net_concordance[a, b] = concordance(codes[a], codes[b])
        untied_counts[a, b], untied_counts[b, a] = (
            untied(np.bincount(codes[column][both_not_null])) for column in (a, b)
        )
        informative_counts[a, b] = max(untied_counts[a, b], untied_counts[b, a])

    minima = pair_minima(rows)
    maxima = -pair_minima(-rows)
    diagnostics = {
        "evidence": informative_counts,
        "low_a": minima,
        "high_a": maxima,
        "low_b": minima.T,
        "high_b": maxima.T,
    }
    upper_triangle = np.triu_indices(len(codes))
    return {
        **pair_sums(
            not_null.T.astype(float) @ not_null, net_concordance, untied_counts
        ),
        **{name: values[upper_triangle] for name, values in diagnostics.items()},
    }


def _compare_neighbours(
    rows: np.ndarray, not_null: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Compare each shuffled row with ``n_neighbours`` others using circular shifts, vectorised over all columns."""
    sums = np.zeros((2, rows.shape[1], rows.shape[1]))
    for shift in range(1, n_neighbours + 1):
        shifted_rows = np.roll(rows, shift, axis=0)
        signs = (rows > shifted_rows).astype(np.float32) - (rows < shifted_rows)
        sums += signs.T @ signs, np.abs(signs).T @ (
            not_null & np.roll(not_null, shift, axis=0)
        ).astype(np.float32)
    return sums
