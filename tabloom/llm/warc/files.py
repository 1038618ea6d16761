"""Read and write standard WARC files, to import records into an archive or export them to other tools."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, substring

from tabloom.llm.warc.headers import RECORD_END

BATCH_BYTES = 8 << 20

_GZIP_MAGIC = b"\x1f\x8b"
_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_BLOCK = re.compile(rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE)


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 20_000, compress: bool = True
) -> None:
    """Write the binary ``record`` column to WARC files in a new directory. Spark names them ``part-*.txt[.gz]``."""
    unterminated = substring("record", 1, octet_length("record") - len(RECORD_END))
    writer = records.select(unterminated.cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(
        path, compression="gzip" if compress else "none", lineSep=RECORD_END.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``head`` and ``payload`` of every record from plain or gzipped WARC files, each under 2 GB.

    The head is the WARC header plus the HTTP header, if present. A malformed or truncated record fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "head BINARY, payload BINARY")


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending, n_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            raw = content.as_py()
            stream = (
                gzip.open(io.BytesIO(raw))
                if raw.startswith(_GZIP_MAGIC)
                else io.BytesIO(raw)
            )
            for head, payload in _split_records(stream, path.as_py()):
                pending.append({"head": head, "payload": payload})
                n_bytes += len(head) + len(payload)
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pending)
                    pending, n_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending)


def _split_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while not header.endswith(RECORD_END) and (line := stream.readline()):
            header += line
        length_match = _LENGTH.search(header)
        if not header.startswith(b"WARC/") or length_match is None:
            raise ValueError(f"malformed WARC header in {path}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"cut-off WARC record in {path}")
        http_header, sep, payload = (
            block.partition(RECORD_END)
            if _HTTP_BLOCK.search(header)
            else (b"", b"", block)
        )
        yield header + http_header + sep, payload
