"""Tolerant numeric reads of JSON text and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number with an optional exponent: '1', '-2.5', '.5', '1e2', '+3.0E-1'.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def tolerant_double(text: Column) -> Column:
    """A double from number text; NULL for anything else ('', 'n/a', '1_000', 'NaN')."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def tolerant_int(text: Column) -> Column:
    """An int from number text, rounded half away from zero ('2.5' is 3, '1e2' is 100); else NULL."""
    exact = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,10)"))
    return F.round(exact, 0).try_cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))
