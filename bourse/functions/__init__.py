"""Column expressions shared by every job."""

from bourse.functions.numeric import pct_change, round2, whole_trend
from bourse.functions.text import (
    NA_TOKENS,
    null_if_na,
    parse_decimal,
    parse_integer,
    parse_iso_date,
    parse_loose_date,
    parse_truncated_long,
)

__all__ = [
    "NA_TOKENS",
    "null_if_na",
    "parse_decimal",
    "parse_integer",
    "parse_iso_date",
    "parse_loose_date",
    "parse_truncated_long",
    "pct_change",
    "round2",
    "whole_trend",
]
