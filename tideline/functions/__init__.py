"""Column builders. Every function takes and returns ``pyspark.sql.Column`` and stays JVM-side."""

from tideline.functions.json import json_fields, json_record, iso_text
from tideline.functions.numbers import safe_ratio, tolerant_double, tolerant_int
from tideline.functions.text import (
    BOROUGHS,
    blank_to_null,
    canonical_borough,
    first_present,
    trim_spaces,
)
from tideline.functions.time import (
    elapsed_minutes,
    is_overdue,
    minutes_between,
    parse_timestamp,
    wall_micros,
    wall_minute,
)

__all__ = [
    "BOROUGHS",
    "blank_to_null",
    "elapsed_minutes",
    "canonical_borough",
    "first_present",
    "is_overdue",
    "iso_text",
    "json_fields",
    "json_record",
    "minutes_between",
    "parse_timestamp",
    "safe_ratio",
    "tolerant_double",
    "tolerant_int",
    "trim_spaces",
    "wall_micros",
    "wall_minute",
]
