import datetime
import re

from pyspark.sql import functions as F

from bourse.sources import bar_lines
from helpers import rows_of, spark_rows

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def split_line(line):
    """Split at commas outside double quotes; a fully quoted field loses its
    quotes and doubled quotes inside become one."""
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f if f != "" else None)
    return out


def typed(fields):
    def dec(x):
        return float(x) if x is not None and DECIMAL.match(x) else None

    def date(x):
        try:
            return datetime.date.fromisoformat(x) if x and re.match(r"^\d{4}-\d{2}-\d{2}$", x) else None
        except ValueError:
            return None

    vol = int(fields[6]) if fields[6] is not None and re.match(r"^[+-]?\d+$", fields[6]) else None
    return [fields[0], *[dec(x) for x in fields[1:6]], vol, date(fields[7]), *fields[8:12]]


def lines_of(data_dir, spark):
    return bar_lines.read_lines(spark, f"{data_dir}/bar_lines.parquet")


def test_drop_malformed_matches_python_split(spark, data_dir):
    lines = lines_of(data_dir, spark)
    expected = [tuple(f) for f in (split_line(r.line) for r in lines.collect()) if len(f) == 12]
    assert spark_rows(bar_lines.drop_malformed_bar_lines(lines)) == rows_of(expected)


def test_well_typed_bars_match_python_parse(spark, data_dir):
    lines = lines_of(data_dir, spark)
    expected = []
    for r in lines.collect():
        f = split_line(r.line)
        if len(f) == 12:
            t = typed(f)
            if all(v is not None for v in t[1:8]):
                expected.append(tuple(t))
    got = spark_rows(bar_lines.well_typed_bars(lines))
    assert got == rows_of(expected)


def test_parse_keeps_every_line(spark, data_dir):
    lines = lines_of(data_dir, spark)
    expected = [typed((split_line(r.line) + [None] * 12)[:12]) for r in lines.collect()]
    assert spark_rows(bar_lines.parse_bar_lines(lines)) == rows_of(expected)


def test_quotes_in_mid_field_and_blank_lines(spark):
    # Lines made up for the test.
    rows = [
        ('AAA,1,2,3,4,5,6,2010-01-04,NYSE,THE "A, B" CO,TECH,SOFTWARE',),
        ("",),
        (None,),
        ('BBB,1,2,3,4,5,6,2010-01-04,NYSE,"OPEN, NEVER CLOSED,TECH,SOFTWARE',),
    ]
    lines = spark.createDataFrame(rows, "line string")
    kept = spark_rows(bar_lines.drop_malformed_bar_lines(lines).select("ticker", "name", "industry"))
    assert kept == [("AAA", 'THE "A, B" CO', "SOFTWARE")]


def test_quotes_commas_and_short_lines(spark):
    # Lines made up for the test.
    rows = [
        ('AAA,1,2,3,4,5,6,2010-01-04,NYSE,"ALPHA ""A"", INC.",TECH,SOFTWARE',),
        ("AAA,1,2,3,4,5,6,2010-01-04",),
        ("AAA,1,2,3,4,5,6,2010-01-04,NYSE,ALPHA, INC.,TECH,SOFTWARE",),
        ("ticker,open,close,adj_close,low,high,volume,date,exchange,name,sector,industry",),
        ("BBB,1,2,3,4,5,300.0,2010-01-04,NYSE,BETA,,",),
    ]
    lines = spark.createDataFrame(rows, "line string")
    kept = spark_rows(bar_lines.drop_malformed_bar_lines(lines).select("ticker", "name"))
    assert kept == [("AAA", 'ALPHA "A", INC.'), ("BBB", "BETA"), ("ticker", "name")]
    typed_rows = bar_lines.well_typed_bars(lines).collect()
    assert [(r.ticker, r.name, r.sector) for r in typed_rows] == [("AAA", 'ALPHA "A", INC.', "TECH")]
    parsed = {r.ticker: r for r in bar_lines.parse_bar_lines(lines).collect()}
    assert parsed["BBB"].volume is None and parsed["BBB"].close == 2.0


def test_inferred_reader_names_columns_by_position(spark, data_dir, scratch_dir):
    text_dir = f"{scratch_dir}/lines"
    lines_of(data_dir, spark).write.text(text_dir)
    df = bar_lines.read_bars_inferred(spark, text_dir)
    assert df.columns[:12] == ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date",
                               "exchange", "name", "sector", "industry"]
    assert dict(df.dtypes)["close"] == "double"
    assert df.count() == lines_of(data_dir, spark).count()
    assert df.where(F.col("ticker").isNull()).count() == 0


def test_inferred_types_fit_every_value(spark, scratch_dir):
    rows = [("A,1,2.5,3,4,5,300,2010-01-04,X,7,,",), ("B,2,,3,4,x,3000000000,2010-01-05,X,eight,,",)]
    spark.createDataFrame(rows, "line string").write.parquet(f"{scratch_dir}/lines.parquet")
    df = bar_lines.read_bars_inferred(spark, f"{scratch_dir}/lines.parquet")
    assert [t for _, t in df.dtypes] == [
        "string", "int", "double", "int", "int", "string", "bigint", "date", "string", "string", "string", "string"]
    assert {(r.ticker, r.close, r.volume) for r in df.collect()} == {("A", 2.5, 300), ("B", None, 3_000_000_000)}
