import json

from bars_builder import bar, bars_df, trend_bars
from bourse.operators import trends
from bourse.plans import files
from bourse.sources import sinks
from bourse.sources.tables import read_raw_listings, read_raw_prices
from helpers import spark_rows


def awkward_bars(spark):
    # Company names made up for the test.
    return bars_df(
        spark,
        [
            bar("AAA", 1.1, "2001-02-03", 3_000_000_000, name='QUOTE "Q", COMMA, INC.'),
            bar("BBB", 0.1 + 0.2, "2001-02-03", 5, name="  SPACED  ", sector=None, industry=None),
            bar("CCC", 123456.789012345, "1970-01-02", 9_000_000_000_000, name="ÉCOLE GRÜN"),
        ],
    )


def test_bars_csv_round_trip(spark, scratch_dir):
    df = awkward_bars(spark)
    back = files.run_write_bars_csv(df, f"{scratch_dir}/bars")
    assert spark_rows(back) == spark_rows(df)


def test_bars_csv_round_trip_of_tables(spark, data_dir, scratch_dir):
    df = spark.read.parquet(f"{data_dir}/daily_bars.parquet")
    back = files.run_write_bars_csv(df, f"{scratch_dir}/bars")
    assert spark_rows(back) == spark_rows(df)


def test_bars_csv_refuses_an_existing_folder_unless_asked(spark, scratch_dir):
    df = awkward_bars(spark)
    files.run_write_bars_csv(df, f"{scratch_dir}/bars")
    try:
        files.run_write_bars_csv(df, f"{scratch_dir}/bars")
        raise AssertionError("second write should fail")
    except Exception as err:
        assert "already exists" in str(err).lower() or "PATH_ALREADY_EXISTS" in str(err)
    again = files.run_write_bars_csv(df.limit(1), f"{scratch_dir}/bars", mode="overwrite")
    assert again.count() == 1


def test_trend_groups_csv_holds_json_lists(spark, scratch_dir):
    groups = trends.three_year_trend(trend_bars(spark))
    back = files.run_write_trend_groups_csv(groups, f"{scratch_dir}/groups")
    rows = back.collect()
    assert dict(back.dtypes)["tickers"] == "string"
    assert sorted(json.loads(r.tickers) for r in rows) == sorted(list(r.tickers) for r in groups.collect())
    years = [r.year1 for r in rows]
    assert years == sorted(years)


def test_empty_trend_groups_still_write_a_header(spark, scratch_dir):
    groups = trends.three_year_trend(trend_bars(spark)).where("year1 < 0")
    back = files.run_write_trend_groups_csv(groups, f"{scratch_dir}/empty")
    assert back.count() == 0
    assert back.columns == ["year1", "trend1", "year2", "trend2", "year3", "trend3", "tickers", "names"]


def test_staged_table_is_dropped_after_use(spark):
    df = awkward_bars(spark)
    with sinks.staged_table(df, "staged_test_bars") as staged:
        assert spark_rows(staged) == spark_rows(df)
        with sinks.staged_table(df, "staged_test_bars") as again:
            assert again.count() == 3
    assert not spark.catalog.tableExists("staged_test_bars")


def test_existing_table_is_read_but_not_dropped(spark):
    df = awkward_bars(spark)
    sinks.stage_table(df, "kept_bars")
    with sinks.staged_table(df.limit(1), "kept_bars") as staged:
        assert staged.count() == 3
    assert spark.catalog.tableExists("kept_bars")
    sinks.drop_table(spark, "kept_bars")


def test_staged_table_append_adds_rows(spark):
    df = awkward_bars(spark)
    with sinks.staged_table(df, "staged_append_bars") as staged:
        assert staged.count() == 3
        assert sinks.stage_table(df, "staged_append_bars", mode="append").count() == 6
    assert not spark.catalog.tableExists("staged_append_bars")


def test_raw_csv_reader_keeps_text_and_nulls_tokens(spark, scratch_dir):
    path = f"{scratch_dir}/companies.csv"
    with open(path, "w", encoding="utf-8") as out:
        # Rows made up for the test.
        out.write("ticker,exchange,name,sector,industry\n")
        out.write('AAA,NYSE,"ALPHA ""A"", INC.",TECH,SOFTWARE\n')
        out.write("NA,NYSE, SPACED ,N/A,n/a\n")
        out.write("BBB,,None,#N/A,\n")
    got = spark_rows(read_raw_listings(spark, path))
    assert got == [
        ("AAA", "NYSE", 'ALPHA "A", INC.', "TECH", "SOFTWARE"),
        ("BBB", None, None, None, None),
        (None, "NYSE", " SPACED ", None, None),
    ]


def test_raw_prices_from_csv_equal_the_table(spark, data_dir, scratch_dir):
    table = spark.read.parquet(f"{data_dir}/price_rows.parquet")
    path = f"{scratch_dir}/prices"
    table.write.option("header", True).option("escape", '"').option("nullValue", "").option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    from_csv = read_raw_prices(spark, path)
    from_table = read_raw_prices(spark, f"{data_dir}/price_rows.parquet")
    assert spark_rows(from_csv) == spark_rows(from_table)


def test_report_reads_back_lists(spark, scratch_dir):
    groups = trends.three_year_trend(trend_bars(spark))
    sinks.write_report_csv(groups, f"{scratch_dir}/r")
    from bourse import schemas

    back = sinks.read_report_csv(spark, f"{scratch_dir}/r", schemas.TREND_GROUPS)
    assert spark_rows(back) == spark_rows(groups)
