"""The output directory for jobs and the storage layout of each table in it."""

from __future__ import annotations

import uuid
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

from tabloom.session import ensure_checkpoint_dir
from tabloom.sources.csv_files import CSV_OPTIONS
from tabloom.sources.stored import StoredTable

_DATASET_KEYS = ("region", "problem")
_USER_KEYS = ("uid", "problem")

TABLES: dict[str, dict[str, Any]] = {
    # CSV uploads: parsed rows, quarantined lines, and working copies of whole files.
    "readings": {"partition_by": _DATASET_KEYS, "key": ["path"]},
    "quarantined_lines": {"key": ["path"]},
    "processed_files": {"partition_by": _DATASET_KEYS},
    "prepared_uploads": {"partition_by": ["problem"]},
    "upload_features": {"partition_by": ["problem"]},
    # Published datasets. The files are CSV, written as text because each dataset has its own header.
    "published": {"partition_by": _DATASET_KEYS, "file_format": "text"},
    "published_processed": {"partition_by": _DATASET_KEYS, "file_format": "text"},
    "manifest": {"key": ["problem"], "file_format": "json"},
    # Recipes, preprocessed observations, and fitted statistics and vocabularies.
    "recipes": {"key": ["problem"]},
    "rejected_edits": {"key": ["edit_id"]},
    "processed": {"partition_by": ["problem"]},
    "masked": {},
    "median_filled": {},
    "site_vocabulary": {},
    "holdout_statistics": {},
    "holdout_vocabulary": {},
    # Models, their predictions and their run cards.
    "problem_models": {"key": ["problem", "model"]},
    "skipped_problems": {},
    "label_report": {"key": ["problem"]},
    "predictions": {"partition_by": ["problem", "model"]},
    "upload_predictions": {"partition_by": ["problem", "model"]},
    "runs": {"partition_by": ["problem"], "key": ["problem", "digest"]},
    "quarantined_cards": {"key": ["entry_id"]},
    "card_export": {
        "partition_by": ["dataset"],
        "file_format": "csv",
        "options": {**CSV_OPTIONS, "multiLine": True},
    },
    # Tutorials.
    "progress": {"key": _USER_KEYS},
    "unknown_problems": {},
    # Tables maintained by streaming jobs.
    "live_spans": {"key": [*_USER_KEYS, "span"], "bucket_by": _USER_KEYS},
    "live_progress": {"key": _USER_KEYS, "bucket_by": _USER_KEYS},
    "live_missing_rates": {"key": ["problem", "month_start", "column_name"]},
    "live_confusion": {"key": ["problem", "model", "scored_on"]},
    "live_cards": {"key": ["problem", "model"]},
}


class Workspace:
    """Output directory shared by jobs with the same ``root``. Defaults to a new, empty workspace."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            root or f"{ensure_checkpoint_dir(spark)}/workspace-{uuid.uuid4().hex}"
        ).rstrip("/")

    def table(self, name: str) -> StoredTable:
        """Return a table defined in ``TABLES``, whether or not it has been written yet."""
        return StoredTable(self.spark, self.path(name), **TABLES[name])

    def path(self, *parts: str) -> str:
        """Return a path inside the workspace. Parts may come from data and are escaped to prevent path traversal."""
        return "/".join(
            [
                self.root,
                *(
                    quote(part, safe="()").replace(".", "%2E") or "%00"
                    for part in parts
                ),
            ]
        )

    def model_path(self, model: str) -> str:
        """Return the save path for a model trained on pooled rows from multiple problems."""
        return self.path("pooled_models", model)
