"""Strict JSON parsing for string columns."""

from __future__ import annotations

import json
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tabloom.functions.sql import literal, quote_identifier

Container = TypeVar("Container", dict, list)


def parse_json_or_default(text: str | None, default: Container) -> Container:
    """Parse a collected JSON object or array. Return ``default`` if it is missing, malformed or of the wrong type."""
    try:
        value = json.loads(text or "")
    except ValueError:
        return default
    return value if isinstance(value, type(default)) else default


def parse_json_strict(column: str, data_type: str) -> Column:
    """Parse a string containing exactly one complete JSON value of ``data_type``; return null otherwise.

    ``from_json`` returns partial results for truncated input and ignores trailing content. To reject both, the string
    is wrapped in an envelope that ends with its hash, and is accepted only if the parser reads that hash back.
    """
    quoted_col = quote_identifier(column)
    envelope = f"""concat('{{"items": [', {quoted_col}, '], "seal": ', xxhash64({quoted_col}), '}}')"""
    schema = literal(f"items ARRAY<{data_type}>, seal BIGINT")
    parsed = f"from_json({envelope}, {schema}, map('allowSingleQuotes', 'false'))"
    validated = f"IF(parsed.seal = xxhash64({quoted_col}) AND size(parsed.items) = 1, parsed.items[0], NULL)"
    return expr(f"transform(array({parsed}), parsed -> {validated})[0]")
