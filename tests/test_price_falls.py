"""Alerts on falling prices: against a plain loop, and from a stream with late bars and a restart."""

import datetime
import random

from bars_builder import bar, bars_df
from bourse import streaming
from bourse.operators import falls
from helpers import assert_same_rows, rows_of, spark_rows
from test_streaming import run_in_two_sittings, split_bars


def alerts_of(bars):
    return falls.price_falls(falls.yearly_falls(falls.day_closes(bars)))


def start(stream, paths):
    return streaming.start_price_falls(stream, paths, available_now=True)


def random_bars(seed, tickers="ABC", days=60):
    """Made-up closes on days spread over six years; some days repeat, some closes are 0 or equal an earlier one."""
    source = random.Random(seed)
    first = datetime.date(2001, 1, 1)
    return [
        bar(ticker, source.choice([0, 60, 70, 79.996, 80, 90, 100, 100, 110, 130, 160]), first + datetime.timedelta(source.randrange(2190)))
        for ticker in tickers
        for _ in range(days)
    ]


def plain_alerts(bars):
    closes = {}
    for row in bars:
        ticker, close, date = row[0], row[2], row[7]
        if close > 0:
            days = closes.setdefault(ticker, {})
            days[date] = max(close, days.get(date, 0))
    found = []
    for ticker, days in closes.items():
        high, alerted = None, False
        for date in sorted(days):
            if high is None or days[date] > high[1]:
                high, alerted = (date, days[date]), False
            fall = round((high[1] - days[date]) / high[1] * 100, 2)
            if fall >= 20 and not alerted:
                found.append((ticker, *high, date, days[date], fall))
                alerted = True
    return found


def test_alerts_equal_a_plain_loop(spark):
    bars = random_bars(1, "ABCDEFGH")
    assert_same_rows(spark_rows(alerts_of(bars_df(spark, bars))), rows_of(plain_alerts(bars)))


def test_stream_in_any_order(spark, scratch_dir):
    """Every batch holds bars of all years, so each one changes alerts that were raised before."""
    bars = random_bars(2)
    parts = [bars_df(spark, bars[i::4]) for i in range(4)]
    paths = run_in_two_sittings(spark, scratch_dir, parts, start)
    assert_same_rows(spark_rows(streaming.read_price_falls(spark, paths)), rows_of(plain_alerts(bars)))


def test_stream_of_later_years(spark, scratch_dir):
    """A high and its alert may lie in different years and batches; the last batch corrects old years."""
    bars, parts = split_bars(spark, _written(spark, scratch_dir))
    paths = run_in_two_sittings(spark, scratch_dir, parts, start)
    assert_same_rows(spark_rows(streaming.read_price_falls(spark, paths)), spark_rows(alerts_of(bars)))


def _written(spark, folder):
    rows = [
        bar("AAA", 100, "1990-05-01"),
        bar("AAA", 85, "1996-05-01"),
        bar("AAA", 75, "2011-05-02"),  # the only alert, 21 years after its high
        bar("BBB", 100, "1990-05-01"),
        bar("BBB", 70, "1991-05-01"),  # alerts once
        bar("BBB", 60, "2012-05-01"),
        *[bar("CCC", 100 + day % 50, datetime.date(1994, 1, 1) + datetime.timedelta(97 * day)) for day in range(80)],
    ]
    bars_df(spark, rows).toPandas().to_parquet(f"{folder}/daily_bars.parquet", index=False)
    return folder


def test_late_bar_removes_an_alert(spark, scratch_dir):
    on_time = [bar("AAA", 100, "2001-05-01"), bar("AAA", 75, "2003-05-01")]
    late = [bar("AAA", 90, "2003-05-01")]
    paths = run_in_two_sittings(spark, scratch_dir, [bars_df(spark, on_time), bars_df(spark, late)], start)
    assert streaming.read_price_falls(spark, paths).count() == 0


def test_no_bars(spark, scratch_dir):
    paths = run_in_two_sittings(spark, scratch_dir, [bars_df(spark, []), bars_df(spark, [bar("AAA", 0, "2001-05-01")])], start)
    assert streaming.read_price_falls(spark, paths).columns == [
        "ticker", "high_date", "high_close", "alert_date", "alert_close", "fall_pct"
    ]
