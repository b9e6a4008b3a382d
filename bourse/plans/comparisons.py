"""Reports that compare stocks over months, and the market by all its parts.

Each job takes a SparkSession and the folder holding ``daily_bars.parquet``, or
``listings.parquet`` for company names. The DuckDB SQL beside the jobs states what they return, over a view named ``daily_bars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.operators import breaks, companies, curves, indexes, monthly, peers, rollup
from bourse.plans import raw
from bourse.sources.tables import read_daily_bars


def month_end_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock and month: its last known close at the month's end."""
    return monthly.month_end_values(read_daily_bars(spark, data_dir))


def new_yearly_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a stock closed above all its closes of the past 365 days."""
    return monthly.new_yearly_highs(read_daily_bars(spark, data_dir))


def closest_industry_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock: the one of its industry whose monthly changes moved most like its own."""
    return peers.closest_industry_peer(read_daily_bars(spark, data_dir))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals of the market, its exchanges, sectors and industries, with every subtotal."""
    return rollup.market_rollup(read_daily_bars(spark, data_dir))


def industry_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry and trading day: a price-weighted index that new and vanishing stocks don't move."""
    return indexes.industry_index(read_daily_bars(spark, data_dir))


def similar_price_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock and year: the one whose price curve had the most similar shape, up to two months apart."""
    return curves.similar_price_curves(read_daily_bars(spark, data_dir))


def trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months in which a stock's price trend changed."""
    return breaks.trend_breaks(read_daily_bars(spark, data_dir))


def probable_same_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different tickers whose company names are equal or differ by a few typing errors."""
    return companies.probable_same_company(raw.clean_listings(spark, data_dir))


MONTH_END_VALUES_SQL = """
WITH days AS (
    SELECT ticker, date, max(close) AS close FROM daily_bars GROUP BY ALL
), spans AS (
    SELECT ticker, date_trunc('month', min(date)) AS a, date_trunc('month', max(date)) AS b FROM days GROUP BY ticker
), months AS (
    SELECT ticker, last_day(unnest(generate_series(a::TIMESTAMP, b::TIMESTAMP, INTERVAL 1 MONTH))::DATE) AS month_end FROM spans
)
SELECT m.ticker, m.month_end, d.close, d.date AS traded_on
FROM months m ASOF JOIN days d ON m.ticker = d.ticker AND m.month_end >= d.date
"""

NEW_YEARLY_HIGHS_SQL = """
WITH days AS (
    SELECT ticker, date, max(close) AS close FROM daily_bars GROUP BY ALL
), highs AS (
    SELECT a.ticker, a.date, a.close, max(b.close) AS previous_high
    FROM days a JOIN days b ON a.ticker = b.ticker AND b.date BETWEEN a.date - 365 AND a.date - 1
    GROUP BY ALL HAVING a.close > max(b.close)
)
SELECT h.*, (
    SELECT max(d.date) FROM days d
    WHERE d.ticker = h.ticker AND d.close = h.previous_high AND d.date BETWEEN h.date - 365 AND h.date - 1
) AS previous_high_date
FROM highs h
"""

CLOSEST_INDUSTRY_PEER_SQL = """
WITH closes AS (
    SELECT sector, industry, ticker, year(date) * 12 + month(date) AS month, max({'date': date, 'close': close}).close AS close
    FROM daily_bars WHERE industry IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT b.sector, b.industry, b.ticker, b.month, (b.close - a.close) / a.close * 100 AS change
    FROM closes a JOIN closes b
      ON a.sector IS NOT DISTINCT FROM b.sector AND a.industry = b.industry AND a.ticker = b.ticker AND a.month + 1 = b.month
    WHERE a.close > 0
), pairs AS (
    SELECT a.sector, a.industry, a.ticker, b.ticker AS peer, round(corr(a.change, b.change), 4) + 0.0 AS correlation, count(*)::INT AS months
    FROM changes a JOIN changes b
      ON a.sector IS NOT DISTINCT FROM b.sector AND a.industry = b.industry AND a.ticker <> b.ticker AND a.month = b.month
    GROUP BY ALL
    HAVING count(*) >= 12 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
)
SELECT * FROM pairs
QUALIFY row_number() OVER (PARTITION BY sector, industry, ticker ORDER BY correlation DESC, peer) = 1
"""

INDUSTRY_INDEX_SQL = """
WITH closes AS (
    SELECT {'s': sector, 'i': industry} AS part, ticker, date, max(close) AS close FROM daily_bars WHERE close > 0 GROUP BY ALL
), dates AS (
    SELECT part, date, row_number() OVER (PARTITION BY part ORDER BY date) AS day FROM (SELECT DISTINCT part, date FROM closes)
), held AS (
    SELECT c.part, c.ticker, c.close, a.day,
        coalesce(lead(a.day) OVER (PARTITION BY c.part, c.ticker ORDER BY a.day), a.day + 1) AS until
    FROM closes c JOIN dates a ON c.part IS NOT DISTINCT FROM a.part AND c.date = a.date
), known AS (
    SELECT part, ticker, close, unnest(range(day, until)) AS day FROM held
), compared AS (
    SELECT *, lag(close) OVER (PARTITION BY part, ticker ORDER BY day) AS before FROM known
), growth AS (
    SELECT part, day, count(*) AS stocks,
        coalesce(sum(close) FILTER (WHERE before IS NOT NULL) / sum(before), 1) AS growth
    FROM compared GROUP BY ALL
)
SELECT g.part.s AS sector, g.part.i AS industry, date, stocks,
    100 * product(growth) OVER (PARTITION BY g.part ORDER BY g.day ROWS UNBOUNDED PRECEDING) AS index_value
FROM growth g JOIN dates d ON g.part IS NOT DISTINCT FROM d.part AND g.day = d.day
"""


def _level_sql(level: str, columns: list[str]) -> str:
    """One level of the market report, grouped from the bars themselves."""
    keys = "".join(f"{c}, " for c in columns)
    parts = ", ".join(c if c in columns else f"CAST(NULL AS VARCHAR) AS {c}" for c in rollup.PARTS)
    return f"""
SELECT '{level}' AS level, {parts}, year, count(*) AS stocks, CAST(sum(volume) AS BIGINT) AS volume,
    CASE WHEN sum(first) <> 0 THEN round((sum(last) - sum(first)) / sum(first) * 100, 2) + 0.0 END AS pct_change
FROM (
    SELECT {keys}ticker, CAST(year(date) AS INTEGER) AS year, sum(volume) AS volume,
        min({{'date': date, 'close': close}}).close AS first, max({{'date': date, 'close': close}}).close AS last
    FROM daily_bars GROUP BY ALL
)
GROUP BY {keys}year"""


MARKET_ROLLUP_SQL = " UNION ALL ".join(_level_sql(level, columns) for level, columns in rollup.LEVELS.items())
