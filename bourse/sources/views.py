"""SQL over intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``query`` on it.

    The view lives in the session only; Spark plans the SQL and the
    DataFrame operations as one query.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)
