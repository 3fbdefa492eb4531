"""Text rules of the cleanse stage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of an ISO instant with a literal trailing Z; a column with any cell
# *containing* it is read as instants.
ISO_INSTANT_PATTERN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z"
# Pattern of a whole cell that is a calendar day.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# Separator of two alternatives: white space, o/O/ó/Ó, r/R, white space.
ALTERNATIVE_SEPARATOR = r"\s+[oOóÓ][rR]\s+"
# Text stored in place of a missing string value.
NULL_TOKEN = "null"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and breaks stay)."""
    return F.trim(c)


def delete_commas(c: Column) -> Column:
    """Delete every U+002C comma; NULL stays NULL."""
    return F.translate(c, ",", "")


def fill_and_trim_text(c: Column, null_token: str | None = NULL_TOKEN) -> Column:
    """Trim outer spaces and replace a missing value with ``null_token``."""
    trimmed = trim_spaces(c)
    if null_token is None:
        return trimmed
    return F.coalesce(trimmed, F.lit(null_token))


def alternative_part(c: Column, index: int) -> Column:
    """Trimmed text of alternative ``index`` (0 = before the first separator,
    1 = between the first and second); NULL when there is no such part."""
    return F.trim(F.get(F.split(c, ALTERNATIVE_SEPARATOR), F.lit(index)))
