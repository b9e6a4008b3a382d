"""The headerless bars file: one comma-separated line per bar, twelve fields.

Lines are split at commas outside double quotes, wherever in a field the
quotes stand. A field in quotes loses them and a doubled quote inside becomes
one. Lines with fewer or more than twelve fields are malformed.

Lines can come from text files or from a parquet table with a ``line``
column; the parsing is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse import schemas
from bourse.functions.rows import keep_rows
from bourse.functions.text import decimal_or_null, finite_or_null, parse_decimal, parse_integer, parse_iso_date

# A comma and the field after it; quoted parts of the field may hold commas.
_COMMA_AND_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'
PRICE_FIELDS = ["open", "close", "adj_close", "low", "high"]
# Types a column can be guessed to have besides text, narrowest first.
GUESSED_TYPES = ["int", "bigint", "double", "date", "timestamp"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per raw line, column ``line``, from a parquet table or text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("line")
    return spark.read.text(path).select(F.col("value").alias("line"))


def _fields(line: Column) -> Column:
    """The fields of a line as an array of text; an empty field is null."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD), 1)
    in_quotes = lambda field: (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
    unquoted = F.transform(
        quoted,
        lambda field: F.when(
            in_quotes(field), F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(field),
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def _parsed(lines: DataFrame) -> DataFrame:
    """Each line split once: the struct ``_f`` of twelve text fields, and whether there are exactly twelve."""
    split = lines.select(_fields(F.col("line")).alias("_all"))
    fields = [F.nullif(F.get("_all", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(schemas.BAR_COLUMNS)]
    return split.select(F.struct(*fields).alias("_f"), (F.size("_all") == len(fields)).alias("_complete"))


def split_fields(lines: DataFrame) -> DataFrame:
    """The first twelve fields of each line as text; missing and empty fields are null."""
    return _parsed(lines).select("_f.*")


def typed_columns(field=F.col) -> list:
    """Typed bar columns from text fields; a field that fails its type is null.

    Prices are decimals, volume an integer, date ``yyyy-MM-dd``; text columns
    pass as they are. ``field`` maps a column name to its text column.
    """
    cols = []
    for c in schemas.BAR_COLUMNS:
        if c in PRICE_FIELDS:
            cols.append(parse_decimal(field(c)).alias(c))
        elif c == "volume":
            cols.append(parse_integer(field(c)).alias(c))
        elif c == "date":
            cols.append(parse_iso_date(field(c)).alias(c))
        else:
            cols.append(field(c).alias(c))
    return cols


def type_fields(fields: DataFrame) -> DataFrame:
    """Typed bar columns from a DataFrame of text fields."""
    return fields.select(*typed_columns())


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Every line as twelve typed columns, malformed lines included."""
    return type_fields(split_fields(lines))


def drop_malformed_bar_lines(lines: DataFrame) -> DataFrame:
    """Lines with exactly twelve fields, as twelve text columns."""
    parsed = _parsed(lines)
    row = F.struct(*[F.col("_f")[c].alias(c) for c in schemas.BAR_COLUMNS])
    return keep_rows(parsed, row, F.col("_complete"))


def well_typed_bars(lines: DataFrame) -> DataFrame:
    """Bars from lines with exactly twelve fields that all pass their types.

    Lines with a missing or unparseable price, volume or date are skipped,
    so a stray header line is skipped too. Empty sector or industry is null.
    Each line is split once and each field parsed once; the checks run on
    the parsed columns.
    """
    f = F.col("_f")
    parsed = _parsed(lines).select(
        "_complete",
        *[decimal_or_null(f[c]).alias(c) if c in PRICE_FIELDS else f[c].alias(c) for c in schemas.BAR_COLUMNS[:6]],
        parse_integer(f["volume"]).alias("volume"),
        parse_iso_date(f["date"]).alias("date"),
        *[f[c].alias(c) for c in schemas.BAR_COLUMNS[8:]],
    )
    row = F.struct(
        *[finite_or_null(F.col(c)).alias(c) if c in PRICE_FIELDS else F.col(c) for c in schemas.BAR_COLUMNS]
    )
    keep = F.col("_complete")
    for c in PRICE_FIELDS:
        keep = keep & (F.abs(F.col(c)) < float("inf"))
    keep = keep & F.col("volume").isNotNull() & F.col("date").isNotNull()
    return keep_rows(parsed, row, keep)


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless bar CSV files with the declared twelve-column schema."""
    return (
        spark.read.schema(schemas.BARS)
        .option("header", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_bars_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless bars with types guessed from the data, naming columns by position.

    A column gets the first of ``GUESSED_TYPES`` that every field with a value
    can be cast to, else it stays text; one without any value is text too. One
    aggregation over the lines finds the types of all columns.
    """
    fields = split_fields(read_lines(spark, path))
    fits = [
        (F.count(F.col(c)) == F.count(F.col(c).try_cast(t))).alias(f"{c} {t}") for c in fields.columns for t in GUESSED_TYPES
    ]
    found = fields.agg(*fits, *[F.count(c).alias(c) for c in fields.columns]).first()
    types = {c: next((t for t in GUESSED_TYPES if found[c] and found[f"{c} {t}"]), "string") for c in fields.columns}
    return fields.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])
