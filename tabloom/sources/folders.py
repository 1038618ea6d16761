"""Import existing directories of CSV and JSON files using the input table schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, posexplode, struct

from tabloom.functions.json_text import parse_json_strict
from tabloom.operators.ordering import range_partition_by_key
from tabloom.sources.files import literal_path


def read_upload_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<root>/<region>/<problem>.csv`` as raw rows of ``csv_files``."""
    return _read_whole_files(spark, root, "*/*.csv").selectExpr(
        "folder || '/' || name AS path",
        "folder AS region",
        "left(name, length(name) - 4) AS problem",
        "'raw' AS stage",
        "content",
    )


def read_card_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the JSON arrays in ``<root>/<region>/<problem>/cards.json`` as rows of ``run_cards``.

    A file that is not a valid JSON array becomes a single entry, which is quarantined on load.
    """
    card_array = coalesce(
        parse_json_strict("content", "ARRAY<STRING>"), array("content")
    )
    cards = _read_whole_files(spark, root, "*/*/cards.json").select(
        "uri", "folder", posexplode(card_array).alias("place", "card")
    )
    numbered_cards = range_partition_by_key(
        cards.withColumn("origin", struct("uri", "place")), "origin"
    ).numbered("entry_id")
    return numbered_cards.selectExpr(
        "entry_id", "folder AS problem", "coalesce(card, 'null') AS card"
    )


def _read_whole_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    path_parts_sql = "split(url_decode(replace(_metadata.file_path, '+', '%2B')), '/')"
    return spark.read.text(
        f"{literal_path(root)}/{pattern}", wholetext=True
    ).selectExpr(
        "_metadata.file_path AS uri",
        f"element_at({path_parts_sql}, -2) AS folder",
        f"element_at({path_parts_sql}, -1) AS name",
        "value AS content",
    )
