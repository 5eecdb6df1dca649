"""Text cleaning rules for categorical fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five canonical borough names; anything else folds to UNKNOWN_BOROUGH in the cross-source mart.
BOROUGHS = ("BROOKLYN", "QUEENS", "MANHATTAN", "BRONX", "STATEN ISLAND")
UNKNOWN_BOROUGH = "Unknown"

# Characters stripped from both ends of categorical text: the space and the no-break space (U+00A0).
# Tabs are deliberately kept.
TRIM_CHARS = " \u00a0"


def trim_spaces(col: Column) -> Column:
    """Strip spaces and no-break spaces from both ends; tabs and case are kept."""
    return F.btrim(col, F.lit(TRIM_CHARS))


def blank_to_null(col: Column) -> Column:
    """Trim spaces and no-break spaces; an empty result becomes NULL."""
    return F.nullif(trim_spaces(col), F.lit(""))


def canonical_borough(col: Column, allowed=BOROUGHS, other: str = UNKNOWN_BOROUGH) -> Column:
    """Trim and upper-case; values outside ``allowed`` (NULL included) become ``other``."""
    u = F.upper(trim_spaces(col))
    return F.when(u.isin(*allowed), u).otherwise(F.lit(other))


def first_present(*cols: Column) -> Column:
    """The first value that is neither NULL nor the empty string."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])
