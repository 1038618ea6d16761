"""Versioned output tables with atomic commits, so an interrupted job cannot corrupt them.

Spark's overwrite mode deletes the old files before the new ones are complete. Here every write goes to a new directory
and is committed by a small marker file that references it. Readers never see a partial write, a DataFrame keeps
reading the snapshot it was created from, and nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    pmod,
    regexp_extract,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tabloom.functions.sql import names, quote_identifier
from tabloom.operators.execution import null_safe_join, local_table, broadcast_if_small
from tabloom.sources.files import HadoopFileSystem, literal_path

# Compact a partition after this many upserts, to bound the number of row versions a read has to deduplicate.
MAX_PENDING_WRITES = 16
NUM_BUCKETS = 32

_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BUCKET_COLUMN = "key_bucket"
# Write directories are named as partitions of this column, so a single scan can read any number of them.
_WRITE_ID_COLUMN = "write_id"


class CommitLog:
    """Log of committed writes under a path. Markers are numbered consecutively, so no directory listing is needed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self.files = HadoopFileSystem(spark, self.path)

    def add(self, write_fn: Callable[[str], Mapping[str, Any]]) -> None:
        """Call ``write_fn`` to populate a new directory, then commit it with the returned metadata."""
        version = self._count()
        dir_name = f"{_WRITE_ID_COLUMN}={version:08d}-{uuid.uuid4().hex[:8]}"
        metadata = write_fn(f"{self.path}/{dir_name}")
        self.files.create_text(
            self._marker(version), json.dumps({"folder": dir_name, **metadata})
        )

    def newest(self) -> tuple[str, dict[str, Any]]:
        """Return the directory and metadata of the latest commit."""
        if not self:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        metadata = json.loads(self.files.read_text(self._marker(self._count() - 1)))
        return f"{self.path}/{metadata['folder']}", metadata

    def __bool__(self) -> bool:
        return not self._is_free(0)

    def _count(self) -> int:
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=self._is_free)

    def _is_free(self, number: int) -> bool:
        return not self.files.exists(self._marker(number))

    def _marker(self, number: int) -> str:
        return f"{self.path}/{number:08d}.json"


class StoredTable:
    """A single-writer table that supports full overwrites, partition overwrites, appends and upserts by ``key``.

    Partition columns must be non-null strings. If ``bucket_by`` (a subset of the key) is set, rows are partitioned by
    its hash instead. Appended rows are never rewritten; upserted rows are rewritten only with their own partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, Any] | None = None,
    ) -> None:
        self.spark = spark
        self.versions = CommitLog(spark, path)
        self.key = list(key)
        self.bucket_by = list(bucket_by)
        self.partition_by = [_BUCKET_COLUMN] if bucket_by else list(partition_by)
        self.file_format = file_format
        self.options = dict(options or {})

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.versions)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, "replace")

    def replace_partitions(
        self, df: DataFrame, skip_rebalance: bool = False, note: Any = None
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Rows are rebalanced into evenly sized files; set ``skip_rebalance`` to preserve the caller's partitioning and
        order. ``note`` is any JSON value to store as partition metadata; see :meth:`notes`.
        """
        self._write(df, "partitions", skip_rebalance, note)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Only the given rows are written, unless a partition needs compaction."""
        self._write(df, "upsert")
        write_counts = Counter(
            partition for commit in self._writes() for partition in commit["partitions"]
        )
        if to_compact := {
            partition
            for partition, count in write_counts.items()
            if count > MAX_PENDING_WRITES
        }:
            self.replace_partitions(self._read(to_compact.__contains__))

    def append_new(self, df: DataFrame) -> None:
        """Append only rows with new keys, so that reruns are idempotent."""
        self.append(self.unseen(df))

    def append(self, df: DataFrame) -> None:
        """Append rows. The caller must ensure their keys are new; see :meth:`unseen`."""
        self._write(df, "append")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        return (
            null_safe_join(
                df, self.read().select(*names(self.key)).distinct(), self.key, "anti"
            )
            if self.exists()
            else df
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._read(lambda partition: True)

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys`` on the ``bucket_by`` columns, scanning only the relevant buckets."""
        lookup_keys = broadcast_if_small(keys.select(*names(self.bucket_by)).distinct())
        buckets = {
            f"{_BUCKET_COLUMN}={bucket}"
            for (bucket,) in lookup_keys.select(self._bucket()).distinct().collect()
        }
        return null_safe_join(
            self._read(buckets.__contains__), lookup_keys, self.bucket_by, "semi"
        )

    def folders(self) -> list[str]:
        """Return the current snapshot's data directories, for external tools. Other directories may be deleted."""
        return [
            self._folder(commit, partition)
            for commit in self._writes()
            for partition in commit["partitions"]
        ]

    def notes(self) -> dict[tuple[str, ...], Any]:
        """Return the note stored with each current partition, keyed by partition values."""

        def parse_values(partition: str) -> tuple[str, ...]:
            escaped_values = (part.partition("=")[2] for part in partition.split("/"))
            return tuple(
                "" if value == _EMPTY_PARTITION else unquote(value)
                for value in escaped_values
            )

        return {
            parse_values(partition): commit["note"]
            for commit in self._writes()
            for partition in commit["partitions"]
        }

    def _writes(self) -> list[dict[str, Any]]:
        """Return the active commits, oldest first, each listing its partitions that have not been overwritten."""
        return self.versions.newest()[1]["writes"] if self.exists() else []

    def _folder(self, commit: Mapping[str, Any], partition: str) -> str:
        return f"{self.versions.path}/{commit['folder']}/{partition}".rstrip("/")

    def _bucket(self) -> Column:
        return pmod(xxhash64(*names(self.bucket_by)), NUM_BUCKETS).cast("string")

    def _read(self, wanted: Callable[[str], bool]) -> DataFrame:
        _, metadata = self.versions.newest()
        schema = StructType.fromJson(metadata["schema"])
        paths = []
        for commit in metadata["writes"]:
            partitions = list(filter(wanted, commit["partitions"]))
            all_selected = len(partitions) == commit["n_written"]
            paths += [
                self._folder(commit, name)
                for name in ([""] if all_selected else partitions)
            ]
        if not paths:
            return local_table(self.spark, [], schema.toNullable().toDDL()).drop(
                _BUCKET_COLUMN
            )
        reader = self.spark.read.format(self.file_format).options(
            **self.options, basePath=self.versions.path
        )
        reader = reader.schema(StructType([*schema]).add(_WRITE_ID_COLUMN, "string"))
        # Empty strings cannot be stored in partition paths and are read back as null, so restore them.
        partition_exprs = {
            column: expr(f"coalesce({quote_identifier(column)}, '')")
            for column in self.partition_by
        }
        df = reader.load(list(map(literal_path, paths))).withColumns(partition_exprs)
        if any(commit["mode"] == "upsert" for commit in metadata["writes"][1:]):
            dedup_keys_sql = ", ".join(
                names(dict.fromkeys([*self.partition_by, *self.key]))
            )
            version_rank = expr(
                f"row_number() OVER (PARTITION BY {dedup_keys_sql} ORDER BY {_WRITE_ID_COLUMN} DESC)"
            )
            df = df.withColumn("_age", version_rank).where("_age = 1")
        return df.select(*names(schema.names)).drop(_BUCKET_COLUMN)

    def _write(
        self, df: DataFrame, mode: str, skip_rebalance: bool = False, note: Any = None
    ) -> None:
        df = df.withColumn(_BUCKET_COLUMN, self._bucket()) if self.bucket_by else df

        def write_version(directory: str) -> dict[str, Any]:
            output_df = (
                df.hint("rebalance", *self.partition_by)
                if self.partition_by and not skip_rebalance
                else df
            )
            output_df.write.format(self.file_format).options(
                **self.options
            ).partitionBy(*self.partition_by).save(directory)
            pattern = "/".join(f"{column}=*" for column in self.partition_by)
            partitions = (
                sorted(self.versions.files.matching(directory, pattern))
                if pattern
                else [""]
            )
            overwritten = set(partitions if mode == "partitions" else ())
            commits = [
                {
                    **commit,
                    "partitions": [
                        name for name in commit["partitions"] if name not in overwritten
                    ],
                }
                for commit in ([] if mode == "replace" else self._writes())
            ]
            new_commit = {
                "folder": directory.rpartition("/")[2],
                "mode": mode,
                "note": note,
            }
            commits.append(
                {**new_commit, "partitions": partitions, "n_written": len(partitions)}
            )
            return {
                "schema": df.schema.jsonValue(),
                "writes": [commit for commit in commits if commit["partitions"]],
            }

        self.versions.add(write_version)


def parse_partition_value(path: Column, name: str) -> Column:
    """Extract the value of partition column ``name`` from a URL-decoded file path."""
    escaped = regexp_extract(path, f".*/{name}=([^/]*)/", 1)
    return when(escaped == _EMPTY_PARTITION, "").otherwise(
        url_decode(F.replace(escaped, lit("+"), lit("%2B")))
    )
