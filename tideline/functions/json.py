"""JSON payload access and JSON record output."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_schema(names: Iterable[str]) -> T.StructType:
    """An all-string struct schema for top-level payload fields (names compare exactly)."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in dict.fromkeys(names)])


def json_fields(payload: Column, names: Iterable[str]) -> Column:
    """Parse a payload once and return a struct of the named top-level fields as text.

    A JSON string is returned as is, a number as its JSON text, an object or array as JSON text;
    absent fields and JSON null are NULL. A payload that is not a JSON object gives NULL fields.
    """
    return F.from_json(payload, text_schema(names))


def iso_text(ts: Column) -> Column:
    """``timestamp_ntz`` as ISO-8601 text ``YYYY-MM-DDTHH:MM:SS``, adding ``.ffffff`` only when non-zero.

    Built from the zone-free string form of the value, so no session time zone is involved.
    """
    s = ts.cast("string")
    fraction = F.when(F.length(s) > 19, F.rpad(F.substring(s, 20, 7), 7, "0")).otherwise(F.lit(""))
    return F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 8), fraction)


def json_record(*cols: Column) -> Column:
    """Serialise named columns as one JSON object in the given order, writing NULLs as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
