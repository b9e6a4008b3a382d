"""Volumes written with an exponent, and falls to negative prices."""

from decimal import Decimal

from pyspark.sql import functions as F

from bars_builder import bar, bars_df
from bourse.functions.text import parse_truncated_long
from bourse.operators.yearly import annual_risk


def test_exponents_are_truncated_without_rounding(spark):
    texts = ["1.299999999999999e1", "-1.9e0", "12e-1", "0.00012e4", "9223372036854775807e0", "9.223372036854775807E18", "0e99", "1e-30", "+.5e1", "123.e2", "0001.5e1"]
    outside = ["9223372036854775808e0", "1e19", "-1e300", "1e", "e5"]
    rows = spark.createDataFrame([(t,) for t in texts + outside], "value string")
    found = {r[0]: r[1] for r in rows.select("value", parse_truncated_long(F.col("value"))).collect()}
    assert found == {t: int(Decimal(t)) for t in texts} | dict.fromkeys(outside)


def test_deepest_fall_to_a_negative_close(spark):
    closes = [10.0, 2.0, 20.0, -4.0]
    bars = bars_df(spark, [bar("AAA", close, f"2001-01-0{i + 1}") for i, close in enumerate(closes)])
    assert annual_risk(bars).first()["worst_fall"] == -300.0
