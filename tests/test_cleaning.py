import datetime

from bourse import schemas
from bourse.operators import cleaning
from bourse.sources.tables import null_na_tokens
from helpers import rows_of, spark_rows

# Raw rows made up for the test; each invalid one carries one defect.
RAW_PRICES = [
    ("AAA", "10", "10", "10", "9", "11", "100", "2010-01-04"),
    ("AAA", "11", "12", "12", "10", "13", "300.0", "2010-12-31"),
    ("AAA", "11", "12", None, "10", "13", "300", "2010-06-01"),
    ("AAA", "abc", "12", "12", "10", "13", "300", "2010-06-02"),
    ("AAA", "11", "12", "12", "-1", "13", "300", "2010-06-03"),
    ("AAA", "11", "NaN", "12", "10", "13", "300", "2010-06-04"),
    ("AAA", "11", "12", "12", "10", "13", "300", "2010-02-30"),
    ("BBB", "0", "0", "-5", "0", "0", "0", "2010-01-04"),
    ("CCC", "5", "5", "5", "5", "5", "10", "2010-01-04"),
    ("ZZZ", "5", "5", "5", "5", "5", "10", "2010-01-04"),
    ("NA", "5", "5", "5", "5", "5", "10", "2010-01-04"),
    ("AAA", "1,234.5", "5", "5", "5", "5", "10", "2010-01-05"),
    ("AAA", "0x1F", "5", "5", "5", "5", "10", "2010-01-05"),
    ("AAA", "5", "5", "5", "5", "5", "10", "04/01/2010"),
    ("AAA", "5", "5", "5", "5", "5", "1e400", "2010-01-05"),
    ("AAA", "5", "5", "inf", "5", "5", "10", "2010-01-05"),
    ("AAA", "5", "5", "5", "5", "5", "4000000000", "2010-6-1"),
    ("AAA", " 5", "5", "5", "5", "5", "10", "2010-01-05"),
    ("AAA", "5", "5", "5", "5", "5", "12.9", "2010-01-06"),
]
RAW_COMPANIES = [
    ("AAA", "NYSE", 'ALPHA "A", INC.', "TECH", "SOFTWARE"),
    ("BBB", "NASDAQ", "BETA", "N/A", "N/A"),
    ("CCC", "NYSE", None, "TECH", "SOFTWARE"),
    ("DDD", "NYSE", "DELTA", "ENERGY", "OIL"),
]


def raw(spark):
    prices = spark.createDataFrame(RAW_PRICES, schemas.RAW_PRICES)
    companies = spark.createDataFrame(RAW_COMPANIES, schemas.RAW_COMPANIES)
    return prices, null_na_tokens(prices), null_na_tokens(companies)


def test_clean_prices_keeps_valid_rows_typed(spark):
    _, prices, _ = raw(spark)
    got = spark_rows(cleaning.clean_prices(prices))
    d = datetime.date
    assert got == rows_of([
        ("AAA", 10.0, 10.0, 10.0, 9.0, 11.0, 100, d(2010, 1, 4)),
        ("AAA", 11.0, 12.0, 12.0, 10.0, 13.0, 300, d(2010, 12, 31)),
        ("AAA", 5.0, 5.0, 5.0, 5.0, 5.0, 12, d(2010, 1, 6)),
        ("AAA", 5.0, 5.0, 5.0, 5.0, 5.0, 4000000000, d(2010, 6, 1)),
        ("BBB", 0.0, 0.0, -5.0, 0.0, 0.0, 0, d(2010, 1, 4)),
        ("CCC", 5.0, 5.0, 5.0, 5.0, 5.0, 10, d(2010, 1, 4)),
        ("ZZZ", 5.0, 5.0, 5.0, 5.0, 5.0, 10, d(2010, 1, 4)),
    ])


def test_rejected_rows_keep_their_text_and_complete_the_input(spark):
    text, prices, _ = raw(spark)
    rejected = cleaning.rejected_price_rows(text)
    assert rejected.count() + cleaning.clean_prices(prices).count() == len(RAW_PRICES)
    assert ("NA", "5", "5", "5", "5", "5", "10", "2010-01-04") in spark_rows(rejected)


def test_audit_counts_before_the_merge(spark):
    _, prices, companies = raw(spark)
    got = spark_rows(cleaning.cleaning_audit(prices, companies))
    assert got == [("listings", 1, 4), ("price_rows", 12, 19)]


def test_merge_pairs_prices_with_companies(spark):
    _, prices, companies = raw(spark)
    got = spark_rows(cleaning.clean_and_merge(prices, companies).select("ticker", "close", "name", "sector"))
    assert got == rows_of([
        ("AAA", 5.0, 'ALPHA "A", INC.', "TECH"),
        ("AAA", 5.0, 'ALPHA "A", INC.', "TECH"),
        ("AAA", 10.0, 'ALPHA "A", INC.', "TECH"),
        ("AAA", 12.0, 'ALPHA "A", INC.', "TECH"),
        ("BBB", 0.0, "BETA", None),
    ])


def test_duplicate_companies_multiply_merge_but_not_semi_join(spark):
    _, prices, companies = raw(spark)
    twice = companies.unionByName(companies.where("ticker = 'BBB'"))
    assert cleaning.clean_and_merge(prices, twice).where("ticker = 'BBB'").count() == 2
    assert cleaning.keep_listed_tickers(cleaning.clean_prices(prices), twice).where("ticker = 'BBB'").count() == 1
    dup = spark_rows(cleaning.duplicate_listings(twice))
    assert dup == [("BBB", 2, ("BETA",))]


def test_unlisted_tickers(spark):
    _, prices, companies = raw(spark)
    got = spark_rows(cleaning.unlisted_price_tickers(cleaning.clean_prices(prices), companies))
    d = datetime.date(2010, 1, 4)
    assert got == [("CCC", 1, d, d), ("ZZZ", 1, d, d)]


def test_step_operators_compose_to_clean_prices(spark):
    _, prices, _ = raw(spark)
    steps = cleaning.drop_negative_prices(cleaning.coerce_price_types(cleaning.drop_incomplete_prices(prices)))
    assert spark_rows(steps) == spark_rows(cleaning.clean_prices(prices))


def test_written_audit_equals_separate_audit(spark, data_dir, scratch_dir):
    from bourse.plans import raw as raw_jobs
    from bourse.sources import tables

    result = raw_jobs.run_clean_and_merge(
        spark, tables.raw_prices_path(data_dir), tables.raw_listings_path(data_dir), f"{scratch_dir}/out"
    )
    expected = cleaning.cleaning_audit(
        tables.read_raw_prices(spark, tables.raw_prices_path(data_dir)),
        tables.read_raw_listings(spark, tables.raw_listings_path(data_dir)),
    )
    assert spark_rows(result.audit) == spark_rows(expected)
    assert result.bars.count() == spark.read.parquet(result.bars_path).count()
