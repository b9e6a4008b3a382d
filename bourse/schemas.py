"""Declared schemas of inputs and outputs.

Declaring them keeps reads to a single pass (no inference job) and pins the
column order the reports promise.
"""

from pyspark.sql import types as T

PRICE_COLUMNS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date"]
COMPANY_COLUMNS = ["ticker", "exchange", "name", "sector", "industry"]
BAR_COLUMNS = PRICE_COLUMNS + ["exchange", "name", "sector", "industry"]

# Raw files hold text only; cleaning decides what is a number or a date.
RAW_PRICES = T.StructType([T.StructField(c, T.StringType()) for c in PRICE_COLUMNS])
RAW_COMPANIES = T.StructType([T.StructField(c, T.StringType()) for c in COMPANY_COLUMNS])
RAW_BAR_FIELDS = T.StructType([T.StructField(c, T.StringType()) for c in BAR_COLUMNS])

PRICES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)

BARS = T.StructType(
    PRICES.fields
    + [
        T.StructField("exchange", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
    ]
)

ANNUAL_TREND = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("pct_change", T.DoubleType()),
        T.StructField("min_low", T.DoubleType()),
        T.StructField("max_high", T.DoubleType()),
        T.StructField("mean_volume", T.DoubleType()),
    ]
)

HISTORY_ENTRY = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("pct_change", T.DoubleType()),
        T.StructField("min_low", T.DoubleType()),
        T.StructField("max_high", T.DoubleType()),
        T.StructField("mean_volume", T.DoubleType()),
    ]
)

INDUSTRY_TREND = T.StructType(
    [
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("industry_pct_change", T.DoubleType()),
        T.StructField("top_gainer", T.StringType()),
        T.StructField("top_gain_pct", T.DoubleType()),
        T.StructField("most_traded", T.StringType()),
        T.StructField("most_traded_volume", T.LongType()),
    ]
)


def trend_group_schema(length: int = 3, lists_as_json: bool = False) -> T.StructType:
    """Schema of a trend-group report with ``length`` (year, trend) pairs."""
    fields = []
    for i in range(1, length + 1):
        fields.append(T.StructField(f"year{i}", T.IntegerType()))
        fields.append(T.StructField(f"trend{i}", T.LongType()))
    list_type = T.StringType() if lists_as_json else T.ArrayType(T.StringType())
    fields.append(T.StructField("tickers", list_type))
    fields.append(T.StructField("names", list_type))
    return T.StructType(fields)


TREND_GROUPS = trend_group_schema(3)
