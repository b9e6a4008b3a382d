"""Suspect price rows and the industry index on small made-up rows."""

import datetime

from bars_builder import bar, bars_df
from bourse import schemas
from bourse.operators.indexes import industry_index
from bourse.operators.suspects import suspect_price_rows


def price(ticker, day, close, open_=None, low=None, high=None):
    value = [close if v is None else v for v in (open_, low, high)]
    return (ticker, float(value[0]), float(close), 1.0, float(value[1]), float(value[2]), 5, datetime.date(2010, 3, day))


def reasons_by_day(spark, rows):
    found = suspect_price_rows(spark.createDataFrame(rows, schemas.PRICES)).collect()
    return sorted((r.ticker, r.date.day, r.close, r.reasons) for r in found)


def test_spikes_need_both_neighbours(spark):
    rows = [price("A", 1, 900), price("A", 3, 10), price("A", 4, 21), price("A", 9, 10), price("A", 10, 1)]
    # 10 on the 3rd is under half of 900 and of 21; 1 on the last day has no later date.
    assert reasons_by_day(spark, rows) == [("A", 3, 10.0, ["spike"]), ("A", 4, 21.0, ["spike"])]


def test_exactly_twice_is_no_spike(spark):
    assert reasons_by_day(spark, [price("A", 1, 10), price("A", 2, 20), price("A", 3, 10)]) == []


def test_rows_of_the_same_date(spark):
    """Each row of a date is judged alone, against every close of its neighbours; repeats stay."""
    rows = [price("A", 1, 10), price("A", 2, 30), price("A", 2, 30), price("A", 2, 11), price("A", 3, 10), price("A", 3, 14)]
    assert reasons_by_day(spark, rows) == [("A", 2, 30.0, ["spike"])] * 2
    assert reasons_by_day(spark, rows + [price("A", 3, 15)]) == []


def test_ranges(spark):
    rows = [
        price("A", 1, 10, low=11, high=12),
        price("B", 1, 10, open_=13, low=9, high=12),
        price("C", 1, 10, low=12, high=9),
        price("D", 1, 10, low=10, high=10),
        price("a", 1, 4), price("a", 2, 50, low=1, high=2), price("a", 3, 4),
    ]
    assert reasons_by_day(spark, rows) == [
        ("A", 1, 10.0, ["range"]), ("B", 1, 10.0, ["range"]), ("C", 1, 10.0, ["range"]), ("a", 2, 50.0, ["range", "spike"])
    ]


def index_by_day(spark, rows):
    found = industry_index(bars_df(spark, rows)).collect()
    return sorted((r.industry, r.date.day, r.stocks, round(r.index_value, 9)) for r in found)


def test_arrivals_and_departures_do_not_move_the_index(spark):
    rows = [
        bar("A", 10, "2010-03-01"), bar("A", 11, "2010-03-03"),
        bar("B", 1000, "2010-03-02"), bar("B", 1000, "2010-03-03"), bar("B", 1100, "2010-03-04"),
    ]
    assert index_by_day(spark, rows) == [
        ("SOFTWARE", 1, 1, 100.0),
        ("SOFTWARE", 2, 2, 100.0),  # A keeps its 10
        ("SOFTWARE", 3, 2, round(100 * 1011 / 1010, 9)),
        ("SOFTWARE", 4, 1, round(100 * 1011 / 1010 * 1.1, 9)),
    ]


def test_index_stays_when_all_stocks_change(spark):
    rows = [bar("A", 0.1, "2010-03-01"), bar("A", 0.3, "2010-03-02"), bar("B", 7, "2010-03-03"), bar("B", 14, "2010-03-04"),
            bar("B", 0, "2010-03-05")]
    assert [r[2:] for r in index_by_day(spark, rows)] == [(1, 100.0), (1, 300.0), (1, 300.0), (1, 600.0)]
