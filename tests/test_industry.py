from bars_builder import bar, bars_df, golden_bars
from bourse.operators import industry
from helpers import rows_of, spark_rows


def test_industry_golden(spark):
    got = spark_rows(industry.industry_annual_trend(golden_bars(spark)))
    assert got == rows_of([
        ("ENERGY", "OIL", 2010, 10.0, "CCC", 10.0, "CCC", 100),
        ("TECH", "CHIPS", 2010, 0.0, "FFF", 0.0, "FFF", 5),
        ("TECH", "SOFTWARE", 2010, -7.0, "AAA", 20.0, "BBB", 3000001000),
        (None, None, 2010, None, None, None, "EEE", 20),
    ])


def test_all_ties_gives_every_pair(spark):
    all_ties = industry.industry_annual_trend_all_ties(golden_bars(spark))
    oil = spark_rows(all_ties.where("industry = 'OIL'").select("top_gainer", "most_traded"))
    assert oil == [("CCC", "CCC"), ("CCC", "DDD"), ("DDD", "CCC"), ("DDD", "DDD")]
    assert all_ties.count() == 7


def test_ties_in_a_very_large_group_without_an_industry(spark):
    """2,000 stocks without an industry: every tenth gains most, and two trade most."""
    rows = []
    for i in range(2000):
        last, volume = (12 if i % 10 == 0 else 11), (900 if i in (5, 7) else 100)
        rows += [bar(f"T{i:04d}", price, day, volume, sector=None, industry=None) for price, day in ((10, "2010-01-04"), (last, "2010-12-30"))]
    found = industry.industry_annual_trend_all_ties(bars_df(spark, rows))
    expected = {(f"T{g:04d}", 20.0, t, 1800) for g in range(0, 2000, 10) for t in ("T0005", "T0007")}
    got = [tuple(r) for r in found.select("top_gainer", "top_gain_pct", "most_traded", "most_traded_volume").collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_first_pick_is_one_of_the_ties(spark, data_dir):
    bars = spark.read.parquet(f"{data_dir}/daily_bars.parquet")
    first = set(spark_rows(industry.industry_annual_trend(bars)))
    ties = set(spark_rows(industry.industry_annual_trend_all_ties(bars)))
    assert first <= ties


def test_negative_change_can_top_the_group(spark):
    rows = [
        bar("AAA", 10, "2009-01-02"), bar("AAA", 9, "2009-12-30"),
        bar("BBB", 10, "2009-01-02"), bar("BBB", 8, "2009-12-30"),
    ]
    (row,) = industry.industry_annual_trend(bars_df(spark, rows)).collect()
    assert (row.top_gainer, row.top_gain_pct) == ("AAA", -10.0)


def test_sector_rolls_up_industries(spark):
    got = spark_rows(industry.sector_annual_trend(golden_bars(spark)).where("sector = 'TECH'"))
    # First closes 10 + 90 + 7 = 107, last closes 12 + 81 + 7 = 100.
    assert got == [("TECH", 2010, -6.54, "AAA", 20.0, "BBB", 3000001000)]


def test_industry_history_explodes_to_the_report(spark, data_dir):
    from pyspark.sql import functions as F

    bars = spark.read.parquet(f"{data_dir}/daily_bars.parquet")
    history = industry.industry_history(bars)
    exploded = history.select("sector", "industry", F.inline("history")).select(
        "sector", "industry", "year", "industry_pct_change", "top_gainer", "top_gain_pct", "most_traded",
        "most_traded_volume",
    )
    assert spark_rows(exploded) == spark_rows(industry.industry_annual_trend(bars))
    for row in history.select(F.col("history.year").alias("y")).collect():
        assert row.y == sorted(row.y)


def test_volume_leaders_by_exchange_golden(spark):
    got = spark_rows(industry.volume_leaders_by_exchange(golden_bars(spark)))
    # NYSE: AAA 601, BBB 3000001000, CCC 100, DDD 100, EEE 20; NASDAQ: FFF 5.
    assert got == rows_of([
        ("NASDAQ", 2010, "FFF", 5, 5, 100.0),
        ("NYSE", 2010, "BBB", 3000001000, 3000001821, 100.0),
    ])
