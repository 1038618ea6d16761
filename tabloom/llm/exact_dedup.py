"""Exact deduplication by progressive refinement: length, then prefix hash, then full content hash.

Each step regroups only the remaining duplicate candidates, and only the last step hashes the full text. Text is
never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tabloom.llm.dataflow import pack_row, flag_candidate_rows, stored, text, unpack_row
from tabloom.operators.skew import join_salted

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(value: Column) -> Column:
    """Remove all ASCII whitespace. Literal replacements are several times faster here than a regular expression."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, value)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    prefix_length: int = 128,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns of every row with its ``keep_id``, ``group_size`` and ``kept`` flag.

    Texts are duplicates if they are identical after ``normalise``. Each group keeps the longest original text, with
    ties broken by smallest ``doc_id``, nulls last. Null, empty and blank texts form one group. Identical rows each
    count towards ``group_size``, and at most one of them is kept. Empty input produces empty output.
    """

    def normalise_and_rank(df: DataFrame) -> DataFrame:
        sort_key = struct(
            (-length(text())).alias("shortness"),
            isnull("doc_id").alias("nameless"),
            "doc_id",
        )
        return df.select(
            "row", "doc_id", sort_key.alias("rank"), normalise(text()).alias("content")
        )

    texts = docs.select(pack_row(docs, carry), "doc_id", "text")
    key_cols = {
        "length": octet_length("content"),
        "prefix_hash": xxhash64(substring("content", 1, prefix_length)),
    }
    fingerprints = stored(
        normalise_and_rank(texts).withColumns(key_cols).drop("content")
    )
    same_length = _filter_duplicate_candidates(fingerprints, col("length"))
    candidate_ids = stored(
        _filter_duplicate_candidates(same_length, struct(*key_cols)).select("doc_id")
    )

    candidates = normalise_and_rank(
        flag_candidate_rows(texts, col("doc_id"), candidate_ids, "survives").where(
            "survives"
        )
    )
    unique_rank = col("rank").withField("row_no", monotonically_increasing_id())
    hashed = stored(
        candidates.select(
            "row", unique_rank.alias("rank"), unhex(sha2("content", 256)).alias("hash")
        )
    )
    groups = stored(
        hashed.groupBy("hash").agg(
            F.min("rank").alias("best"), count("*").alias("size")
        )
    )
    joined = join_salted(hashed, groups, ["hash"], "size", "rank", "inner")
    singletons = flag_candidate_rows(
        fingerprints, col("doc_id"), candidate_ids, "survives"
    ).where("NOT survives")
    result = joined.selectExpr(
        "row", "best.doc_id AS keep_id", "size AS group_size", "rank = best AS kept"
    ).union(singletons.selectExpr("row", "doc_id", "1L", "true"))
    return unpack_row(result, **{name: col(name) for name in result.columns[1:]})


def _filter_duplicate_candidates(df: DataFrame, key: Column) -> DataFrame:
    """Keep rows with a duplicate ``key``. The result may include false positives."""
    duplicate_keys = (
        df.groupBy(key.alias("key")).count().where("count > 1").select("key")
    )
    return (
        flag_candidate_rows(df, key, duplicate_keys, "survives")
        .where("survives")
        .drop("survives")
    )
