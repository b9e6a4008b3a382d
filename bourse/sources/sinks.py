"""Writers for bars and reports, and catalog staging.

CSV output quotes a field only when it holds a comma, a quote or a line
break, doubles inner quotes, and writes null as an empty field. Leading and
trailing spaces are kept, so text reads back unchanged. List columns become
JSON text, which CSV can hold.

Write ``mode`` is the caller's choice and defaults to failing when the
folder exists; ``"overwrite"`` replaces a previous run's folder.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _csv_writer(df: DataFrame, header: bool, mode: str):
    return (
        df.write.mode(mode)
        .option("header", header)
        .option("escape", '"')
        .option("quote", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
    )


def lists_as_json(df: DataFrame) -> DataFrame:
    """Replace array, map and struct columns by their JSON text."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(field.name), {"ignoreNullFields": "false"}).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_headerless_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as headerless comma-separated text."""
    _csv_writer(lists_as_json(df), False, mode).csv(path)


def write_report_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a report with a header; nested columns as JSON text.

    An empty report still writes its header.
    """
    _csv_writer(lists_as_json(df), True, mode).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_report_csv`` with its declared schema.

    Columns that were lists come back as JSON text unless ``schema`` asks for
    the list type, in which case the JSON is parsed back.
    """
    text_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else f.dataType)
            for f in schema.fields
        ]
    )
    df = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.from_json(F.col(f.name), f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def stage_table(df: DataFrame, name: str, mode: str = "ignore", path: str | None = None) -> DataFrame:
    """Save ``df`` as a catalog table and read it back by name.

    The table is managed by the catalog unless ``path`` names a folder for its
    files; those outlive the table.

    With the default ``mode="ignore"`` saving is skipped when the table
    already exists, so a rerun adds nothing twice; ``"append"`` adds the rows
    to an existing table.
    """
    spark = df.sparkSession
    df.write.mode(mode).saveAsTable(name, **({"path": path} if path else {}))
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def staged_table(df: DataFrame, name: str, mode: str = "ignore", path: str | None = None):
    """Context manager: the staged table's rows inside, the table dropped on exit.

    Only a table this call created is dropped; a table that already existed
    is read (and appended to with ``mode="append"``) but left in place. With a
    ``path``, the rows can still be read after the table is dropped.
    """
    spark = df.sparkSession
    created = not table_exists(spark, name)
    try:
        yield stage_table(df, name, mode, path)
    finally:
        if created:
            drop_table(spark, name)
