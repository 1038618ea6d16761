"""Column expressions for building and parsing WARC 1.1 record headers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    substring_index,
    to_json,
    translate,
    when,
)

NEWLINE = "\r\n"
RECORD_END = b"\r\n\r\n"
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to base32 in 40-bit chunks."""
    chunks = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(concat(*chunks), _SPARK_DIGITS, _BASE32_DIGITS)


def field(head: Column, name: str) -> Column:
    """Extract a WARC header field from ``head``, or null if it is absent. HTTP headers are not searched."""
    header = substring_index(head.cast("string"), NEWLINE * 2, 1)
    return get(
        regexp_extract_all(header, lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)"), 1), 0
    )


def build_record_headers(page: Column, original: Column, date: str) -> Column:
    """Build the WARC and HTTP headers that precede a page's payload, as bytes.

    ``page`` and ``original`` are structs of ``page_id``, ``url``, ``sha1`` and ``n_bytes``. Where ``original`` is not
    null, the record is a revisit of that page's response and has no payload.
    """
    is_revisit = original.isNotNull()
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": page.n_bytes,
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": lit(date),
        "WARC-Target-URI": _escape_uri(page.url),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_to_base32(page.sha1)),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": when(is_revisit, _escape_uri(original.url)),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID: page.page_id,
        REFERS_TO_PAGE_ID: original.page_id,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(page.n_bytes),
    }
    return concat(_format_header("WARC/1.1", warc_fields), http_header).cast("binary")


def _format_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(NEWLINE, lit(first_line), *lines, lit(NEWLINE))


def _record_id(page: Column) -> Column:
    """Return a deterministic, name-based UUID so that task retries write the same record."""
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(
        F.sha1(to_json(page)), uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def _escape_uri(url: Column) -> Column:
    """Percent-encode whitespace that would break a header. A null or empty URL becomes ``about:blank``."""
    uri = coalesce(nullif(url, lit("")), lit("about:blank"))
    return reduce(
        lambda acc, char: replace(acc, lit(char), lit(f"%{ord(char):02X}")),
        " \t\r\n",
        uri,
    )
