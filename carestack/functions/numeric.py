"""Numeric reading of text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestack.functions.text import trim_spaces

# Optional sign, digits, optional '.' and digits, optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def decimal_number(c: Column) -> Column:
    """The double of a cell that is a decimal number after trimming; else NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_NUMBER_PATTERN), t.try_cast("double"))
