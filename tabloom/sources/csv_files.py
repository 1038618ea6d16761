"""Read and write CSV files on a file system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit
from pyspark.sql.types import StructField, StructType

from tabloom.functions.parsing import (
    parse_date,
    parse_integer,
    parse_number,
    parse_text,
)
from tabloom.functions.sql import array, literal, literal_array, names, evaluate_once
from tabloom.operators.execution import (
    checkpoint,
    collect_small,
    null_safe_join,
    broadcast_if_small,
)
from tabloom.operators.ordering import range_partition_by_key
from tabloom.session import task_count
from tabloom.sources.uploads import split_fields

# Standard CSV: header row, embedded quotes doubled, whitespace preserved, and ISO dates.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
ROWS_PER_FILE = 2_000_000
TASK_ROWS = 500_000

_FILE_PATH = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
_NEEDS_QUOTES = literal(r'[",\r\n]|\A\s|\s\z')


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str | None = None,
    multi_line: bool = True,
    quarantine: str | None = None,
) -> DataFrame:
    """Read CSV files that share a header.

    Passing a DDL ``schema`` avoids the extra scan in :func:`infer_types`. ``multi_line`` allows line breaks in quoted
    fields but limits each file to one task; disable it to make large files splittable. Records with more fields than
    their header are written to the new directory ``quarantine``, or raise an error if it is not set.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    header = spark.read.options(**CSV_OPTIONS, multiLine=multi_line).csv(paths).columns
    records = _read_records(spark.read, paths, len(header), multi_line).withColumn(
        "width", lit(len(header))
    )
    fields = (col("fields")[index].alias(name) for index, name in enumerate(header))
    return _cast_columns(
        _filter_well_formed(records, quarantine).select(*fields), schema
    )


def read_csv_collection(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str | None = None,
    multi_line: bool = True,
    quarantine: str | None = None,
) -> DataFrame:
    """Recursively read CSV files whose headers may differ, adding a ``path`` column. Options match :func:`read_csv`.

    Files are read by position in a single scan, then joined to a lookup table of each file's column positions.
    Only the distinct headers are collected to the driver, regardless of the number of files.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.option("recursiveFileLookup", True).text(paths)
    file_headers = checkpoint(
        lines.where("_metadata.file_block_start = 0 AND trim(value) != ''")
        .selectExpr(
            f"{_FILE_PATH} AS path",
            "value",
            "monotonically_increasing_id() AS position",
        )
        .groupBy("path")
        .agg(expr("trim(LEADING '\ufeff' FROM min_by(value, position)) AS line"))
        .selectExpr("path", f"{split_fields('line')} AS header")
    )
    headers = sorted(
        row["header"]
        for row in collect_small(
            file_headers.select("header").distinct(), "different headers"
        )
    )
    if not headers:
        raise FileNotFoundError(f"no CSV file with a header under {paths}")
    columns = list(dict.fromkeys(name for header in headers for name in header))
    positions_sql = f"transform({literal_array(columns)}, name -> int(array_position(header, name)) - 1) AS places"
    layouts = broadcast_if_small(
        file_headers.selectExpr("path", positions_sql, "size(header) AS width")
    )
    records = _read_records(
        spark.read.option("recursiveFileLookup", True),
        paths,
        max(map(len, headers)),
        multi_line,
    )
    fields = (
        get("fields", col("places")[index]).alias(name)
        for index, name in enumerate(columns)
    )
    raw_df = _filter_well_formed(records.join(layouts, "path"), quarantine).select(
        "path", *fields
    )
    return _cast_columns(raw_df, schema and f"path STRING, {schema}")


def _read_records(
    reader: DataFrameReader, paths: list[str], width: int, multi_line: bool
) -> DataFrame:
    """Read each record's ``path`` and first ``width`` ``fields``, plus its raw text if the field count differs."""
    fields = [f"_{index}" for index in range(width)]
    options = {
        "multiLine": multi_line,
        "columnNameOfCorruptRecord": "record",
        "columnPruning": False,
    }
    schema = ", ".join(f"{name} STRING" for name in [*fields, "record"])
    raw_df = reader.options(**CSV_OPTIONS, **options).csv(paths, schema)
    field_count_sql = (
        f"IF(record IS NULL, {width}, size({split_fields('record')})) AS n_fields"
    )
    return raw_df.selectExpr(
        f"{_FILE_PATH} AS path", f"{array(fields)} AS fields", "record", field_count_sql
    )


def _filter_well_formed(records: DataFrame, quarantine: str | None) -> DataFrame:
    if quarantine is None:
        error_sql = "raise_error(concat('a record in ', path, ' has more fields than its header: ', record))"
        return records.withColumn(
            "fields", expr(evaluate_once(f"IF(n_fields > width, {error_sql}, fields)"))
        )
    records.where("n_fields > width").select("path", "record", "fields").write.parquet(
        quarantine
    )
    return records.where("n_fields <= width").withColumn(
        "fields", expr(evaluate_once("fields"))
    )


def _cast_columns(text: DataFrame, schema: str | None) -> DataFrame:
    """Cast string columns to ``schema`` or to inferred types. Unparseable values and missing columns become null."""
    if schema is None:
        return infer_types(text)

    def cast_column(field: StructField) -> Column:
        if field.name not in text.columns:
            return lit(None).cast(field.dataType)
        parse = {"date": parse_date, "double": parse_number}.get(
            field.dataType.typeName(), parse_text
        )
        return parse(field.name).try_cast(field.dataType)

    return text.select(
        *(cast_column(field).alias(field.name) for field in StructType.fromDDL(schema))
    )


def infer_types(text: DataFrame) -> DataFrame:
    """Convert missing-value markers to null and cast each column to the first type that fits all remaining values."""
    parsers = (parse_integer, parse_number, parse_date, parse_text)
    cells = text.selectExpr(
        f"posexplode({array(names(text.columns))}) AS (place, field)"
    ).where("field IS NOT NULL")
    counts = dict(
        cells.groupBy("place")
        .agg(F.array(*(count(parse("field")) for parse in parsers)))
        .collect()
    )

    def cast_column(index: int, column: str) -> Column:
        parse_counts = counts.get(index, [0])
        return (
            parsers[parse_counts.index(parse_counts[-1])]
            if parse_counts[-1]
            else parse_number
        )(column).alias(column)

    return text.select(
        *(cast_column(index, column) for index, column in enumerate(text.columns))
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write standard UTF-8 CSV to a new directory, capping rows per file because each is read by a single task."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=TASK_ROWS).partitionBy(
        *partition_by
    ).csv(path)


def quote_csv_field(text: str) -> str:
    """Return SQL that formats a string expression as a CSV field, quoting it only when necessary."""
    return f"""IF({text} RLIKE {_NEEDS_QUOTES}, concat('"', replace({text}, '"', '""'), '"'), {text})"""


def partition_csv_lines(
    lines: DataFrame,
    headers: DataFrame,
    keys: Sequence[str],
    order_by: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Repartition formatted CSV lines so that a single partitioned text write gives each dataset its own header.

    Both DataFrames hold their text in ``line``. Each dataset is split by ``order_by`` into files of about
    ``rows_per_file`` lines. Every file starts with the header, and file names sort in row order.
    """
    ordered_df = range_partition_by_key(lines, order_by, keys).rows
    keys_sql = ", ".join(names(keys))
    offset_sql = f"sum(count) OVER (PARTITION BY {keys_sql} ORDER BY _range) - count"
    counts = ordered_df.groupBy(*keys, "_range").count()
    ranges = checkpoint(
        counts.withColumn("file", expr(f"({offset_sql}) DIV {rows_per_file}"))
    )
    file_tasks = checkpoint(_assign_file_tasks(ranges, keys))
    range_tasks = broadcast_if_small(
        null_safe_join(ranges, file_tasks, [*keys, "file"]).select(
            *keys, "_range", "_task"
        )
    )
    data_lines = null_safe_join(ordered_df, range_tasks, [*keys, "_range"]).select(
        *keys, "_task", "_order", "line"
    )
    header_lines = file_tasks.join(headers, list(keys)).select(*keys, "_task", "line")
    return (
        data_lines.unionByName(header_lines, allowMissingColumns=True)
        .repartitionById((file_tasks.agg(F.max("_task")).first()[0] or 0) + 1, "_task")
        .sortWithinPartitions(*keys, "_order")
        .select(*keys, "line")
    )


def _assign_file_tasks(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each file a ``_task`` ID so that a task sorts at most ``TASK_ROWS`` lines plus one file.

    Within a dataset, task IDs increase with the file number.
    """
    n_rows = ranges.agg(F.sum("count")).first()[0] or 0
    rows_per_task = min(TASK_ROWS, n_rows // task_count(ranges.sparkSession) + 1)
    offset_sql = f"sum(count) OVER (PARTITION BY hash(file) % 1 ORDER BY file, {', '.join(names(keys))}) - count"
    file_row_counts = ranges.groupBy(*keys, "file").agg(F.sum("count").alias("count"))
    return file_row_counts.selectExpr(
        *keys, "file", f"int(({offset_sql}) DIV {rows_per_task} + file) AS _task"
    )
