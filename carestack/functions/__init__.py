"""Column expressions shared by the operators.  All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from carestack.functions.text import (
    ALTERNATIVE_SEPARATOR,
    DATE_PATTERN,
    ISO_INSTANT_PATTERN,
    NULL_TOKEN,
    alternative_part,
    delete_commas,
    fill_and_trim_text,
    trim_spaces,
)
from carestack.functions.temporal import (
    END_OF_TIME,
    iso_instant,
    loose_timestamp,
    run_id_for,
)
from carestack.functions.numeric import DECIMAL_NUMBER_PATTERN, decimal_number

__all__ = [
    "ALTERNATIVE_SEPARATOR", "DATE_PATTERN", "ISO_INSTANT_PATTERN", "NULL_TOKEN",
    "alternative_part", "delete_commas", "fill_and_trim_text", "trim_spaces",
    "END_OF_TIME", "iso_instant", "loose_timestamp", "run_id_for",
    "DECIMAL_NUMBER_PATTERN", "decimal_number",
]
