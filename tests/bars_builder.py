"""Small bar tables built by the tests. All companies and prices are made up."""

import datetime

from bourse import schemas


def bar(ticker, close, date, volume=100, name=None, sector="TECH", industry="SOFTWARE", low=None, high=None,
        exchange="NYSE", open_=None):
    if isinstance(date, str):
        date = datetime.date.fromisoformat(date)
    return (
        ticker,
        float(open_ if open_ is not None else close),
        float(close),
        float(close),
        float(low if low is not None else close),
        float(high if high is not None else close),
        int(volume),
        date,
        exchange,
        name if name is not None else ticker.lower(),
        sector,
        industry,
    )


def bars_df(spark, rows):
    return spark.createDataFrame(rows, schemas.BARS)


def golden_bars(spark):
    """Rows out of date order, a comma in a name, a volume above 32 bits, ties,
    a zero first close, a null sector and industry, and a year with one bar."""
    rows = [
        bar("AAA", 12, "2010-12-31", 300, "ALPHA, INC.", low=10, high=13, open_=11),
        bar("AAA", 10, "2010-01-04", 100, "ALPHA, INC.", low=9, high=11),
        bar("AAA", 15, "2010-06-15", 201, "ALPHA, INC.", low=8, high=16, open_=14),
        bar("BBB", 90, "2010-01-04", 3000000000, "BETA", low=88, high=91),
        bar("BBB", 81, "2010-12-31", 1000, "BETA", low=80, high=83, open_=82),
        bar("DDD", 40, "2010-01-04", 60, "DELTA", "ENERGY", "OIL", low=39, high=41),
        bar("DDD", 44, "2010-12-31", 40, "DELTA", "ENERGY", "OIL", low=43, high=45),
        bar("CCC", 20, "2010-03-01", 50, "GAMMA", "ENERGY", "OIL", low=19, high=21),
        bar("CCC", 22, "2010-11-30", 50, "GAMMA", "ENERGY", "OIL", low=21, high=23),
        bar("EEE", 0, "2010-01-04", 10, "EPSILON", None, None, low=0, high=1),
        bar("EEE", 5, "2010-12-31", 10, "EPSILON", None, None, low=4, high=6),
        bar("FFF", 7, "2010-07-01", 5, "ZETA", "TECH", "CHIPS", low=6, high=8, exchange="NASDAQ"),
    ]
    return bars_df(spark, rows)


def trend_bars(spark):
    """Two bars per company-year: a close of 100 on 4 January and the year's
    last close on 30 December; the name is the lower-case ticker."""
    years = [
        ("AAA", 2010, 99), ("AAA", 2011, 103), ("AAA", 2012, 105), ("AAA", 2013, 101),
        ("BBB", 2010, 99.2), ("BBB", 2011, 102.6), ("BBB", 2012, 105.4), ("BBB", 2013, 101),
        ("CCC", 2010, 99), ("CCC", 2011, 103), ("CCC", 2012, 110),
        ("DDD", 1998, 101), ("DDD", 1999, 101), ("DDD", 2000, 101),
        ("EEE", 1998, 101), ("EEE", 1999, 101), ("EEE", 2000, 101),
        ("FFF", 2004, 102.5), ("FFF", 2006, 100), ("FFF", 2007, 103.5),
        ("GGG", 2004, 101.496), ("GGG", 2006, 100), ("GGG", 2007, 104),
        ("HHH", 2010, 99), ("HHH", 2011, 103),
    ]
    rows = []
    for ticker, year, last in years:
        rows.append(bar(ticker, 100, f"{year}-01-04"))
        rows.append(bar(ticker, last, f"{year}-12-30"))
    return bars_df(spark, rows)
