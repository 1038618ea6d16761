"""Helpers for building small test corpora. All texts, addresses and credentials in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tabloom.operators.execution import local_table
from tests.support import collect_rows

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "node",
    "count",
    "Score",
    "shard",
    "weight",
    "_salt",
    "_word",
    "odd.name",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "vas",
    "éo",
    "shi",
    "pan",
    "dur",
    "be",
    "zö",
    "quil",
    "ne",
    "ar",
    "ot",
)
_FUNCTION_WORDS = ("the", "of", "and", "a", "to", "in")


def words(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic words, about a third of which are short function words."""
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate synthetic text of ``n_words`` words with random punctuation."""
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", ".", ".\n"])
        for word in words(rng, n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicate texts and duplicate IDs."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 40)
    return [
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \t\r\n\x0b\x0c", "en", None),
        (9004, generate_text(rng, 90_000), "en", "books"),
        (9005, "y" * 70_000, "en", "books"),
        (9006, duplicate_text, "en", "web"),
        (9006, duplicate_text, "en", "web"),
        (9007, generate_text(rng, 30), "de", "web"),
        (9007, generate_text(rng, 30), "de", "web"),
        (None, generate_text(rng, 30), "fr", "名"),
        (None, duplicate_text, "en", "web"),
        (None, None, None, None),
        (-5, "🙂 Ünï cödé\x00 İ ß", "en", ""),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with ``CONFLICTING_COLUMNS`` appended."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        local_table(spark, rows, schema).selectExpr("*", *extra_columns).repartition(3)
    )


def numbered(texts: Iterable[str], source: str = "web") -> list[tuple]:
    """Convert texts to document rows with sequential IDs starting at 0."""
    return [(doc_id, text, "en", source) for doc_id, text in enumerate(texts)]


def write_tables(data_dir, **tables: DataFrame) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of rows."""
    return Counter(collect_rows(df.select(*columns) if columns else df))


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def nulls_last(value: object) -> tuple:
    """Return a sort key that orders ``None`` last."""
    return value is None, value
