"""Parsing raw text fields into typed values.

Every parser returns null instead of failing, so one bad field never stops a
job; validity is decided by the caller from those nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole cell values that mean "missing" in the raw files: the empty string and
# the default NA spellings of the common CSV readers. Matching is exact and
# case-sensitive, so a ticker spelled "NA" is missing too.
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# A plain decimal: optional sign, digits with an optional point, optional
# exponent. Thousands separators, hex, "inf" and padding are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Year, month and day; month and day may have one or two digits.
LOOSE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_INFINITY = float("inf")


def null_if_na(value: Column, tokens=None) -> Column:
    """Null when the whole value is one of the NA tokens, else the value unchanged."""
    tokens = NA_TOKENS if tokens is None else list(tokens)
    return F.when(~value.isin(tokens), value)


def decimal_or_null(value: Column) -> Column:
    """Double from decimal text, or null; may be infinite when the exponent overflows."""
    return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double"))


def finite_or_null(number: Column) -> Column:
    """The number when finite, else null."""
    return F.when(F.abs(number) < _INFINITY, number)


def parse_decimal(value: Column) -> Column:
    """Finite double from decimal text, or null.

    For many fields in one job, project ``decimal_or_null`` first and apply
    ``finite_or_null`` in a later projection: the cast then runs once per
    field instead of once per mention.
    """
    return finite_or_null(decimal_or_null(value))


def parse_truncated_long(value: Column) -> Column:
    """Decimal text truncated toward zero to a bigint, or null.

    The digits before the point are the result, however many follow it. An
    exponent moves the point within the text, so no digit is ever rounded.
    Values outside the bigint range give null.
    """
    whole = F.substring_index(value, ".", 1)
    plain = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    return F.when(value.rlike(DECIMAL_PATTERN), F.when(F.lower(value).contains("e"), _shifted_long(value)).otherwise(plain))


def _shifted_long(value: Column) -> Column:
    """Bigint from decimal text with an exponent."""
    number, exponent = F.substring_index(F.lower(value), "e", 1), F.substring_index(F.lower(value), "e", -1).try_cast("bigint")
    digits = F.translate(number, "+-.", "")
    counted = F.ltrim(digits, F.lit("0"))
    # How many of the digits after leading zeros stand before the point.
    place = F.length(F.translate(F.substring_index(number, ".", 1), "+-", "")) - F.length(digits) + F.length(counted) + exponent
    whole = F.rpad(F.substr(counted, F.lit(1), F.least(place, F.lit(20)).cast("int")), F.least(place, F.lit(20)).cast("int"), F.lit("0"))
    sign = F.when(number.startswith("-"), "-").otherwise("")
    return F.when((place <= 0) | (counted == ""), F.lit(0).cast("bigint")).otherwise(F.concat(sign, whole).try_cast("bigint"))


def parse_integer(value: Column) -> Column:
    """Bigint from integer text (no point, no exponent), or null."""
    return F.when(value.rlike(INTEGER_PATTERN), value.try_cast("bigint"))


def parse_loose_date(value: Column) -> Column:
    """Date from ``yyyy-M-d`` text with one- or two-digit month and day, or null.

    Impossible dates such as 2010-02-30 give null.
    """
    return F.when(value.rlike(LOOSE_DATE_PATTERN), F.try_to_date(value, "yyyy-M-d"))


def parse_iso_date(value: Column) -> Column:
    """Date from strict ``yyyy-MM-dd`` text, or null."""
    return F.when(value.rlike(ISO_DATE_PATTERN), F.try_to_date(value, "yyyy-MM-dd"))
