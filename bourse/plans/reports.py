"""Reports over the merged daily bars of a data folder.

Each job takes a SparkSession and the folder holding ``daily_bars.parquet``
and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.operators import estimates, industry, ranking, trends, yearly
from bourse.sources.tables import read_daily_bars


def annual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock and year: change, price range and mean volume."""
    return yearly.annual_trend(read_daily_bars(spark, data_dir))


def ticker_year_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and year: the name, sector and industry it began with, and whether they changed."""
    return yearly.ticker_year_attributes(read_daily_bars(spark, data_dir))


def annual_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock and year: how much the close varied from day to day, and its deepest fall."""
    return yearly.annual_risk(read_daily_bars(spark, data_dir))


def trend_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the winners of one year keep winning in the next."""
    return yearly.trend_persistence(yearly.annual_trend(read_daily_bars(spark, data_dir)))


def ticker_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, industry and year: first and last close, change and total volume."""
    return yearly.ticker_years(read_daily_bars(spark, data_dir))


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock: its yearly statistics as one list in year order."""
    return yearly.stock_history(read_daily_bars(spark, data_dir))


def bars_with_year_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar with the first and last close of its ticker's year."""
    return yearly.bars_with_year_endpoints(read_daily_bars(spark, data_dir))


def ticker_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock: first and last year with bars and the years missing between."""
    return yearly.ticker_year_coverage(read_daily_bars(spark, data_dir))


def duplicate_bar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker days holding more than one bar."""
    return yearly.duplicate_bar_days(read_daily_bars(spark, data_dir))


def industry_annual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry and year: weighted change, top gainer, most traded stock."""
    return industry.industry_annual_trend(read_daily_bars(spark, data_dir))


def industry_annual_trend_all_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The industry report with every tied leader kept, one row per pair."""
    return industry.industry_annual_trend_all_ties(read_daily_bars(spark, data_dir))


def industry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry: its yearly change, top gainer and most traded stock as a list."""
    return industry.industry_history(read_daily_bars(spark, data_dir))


def volume_leaders_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and year: the most traded stock and its share of the exchange's volume."""
    return industry.volume_leaders_by_exchange(read_daily_bars(spark, data_dir))


def sector_annual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year: weighted change, top gainer, most traded stock."""
    return industry.sector_annual_trend(read_daily_bars(spark, data_dir))


def three_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups whose trends matched over three successive observed years."""
    return trends.three_year_trend(read_daily_bars(spark, data_dir))


def consecutive_trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups with equal trends for three consecutive years from 2000."""
    return trends.consecutive_trend_groups(read_daily_bars(spark, data_dir), since=2000, length=3)


def four_year_trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups with equal trends for four consecutive years from 2000."""
    return trends.consecutive_trend_groups(read_daily_bars(spark, data_dir), since=2000, length=4)


def maximal_trend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups sharing a trend sequence over a maximal run of 3+ years from 2000."""
    return trends.maximal_trend_runs(read_daily_bars(spark, data_dir), since=2000, min_years=3)


def yearly_top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the ten greatest changes with ties at the cut kept."""
    return ranking.yearly_top_gainers(read_daily_bars(spark, data_dir), k=10)


def approx_tickers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and year: bars and an estimate of distinct tickers."""
    return estimates.approx_tickers_per_year(read_daily_bars(spark, data_dir))


def approx_change_quantiles_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year: estimated quartiles of the stocks' yearly change."""
    return estimates.approx_change_quantiles_by_sector(read_daily_bars(spark, data_dir))


# Expected-result SQL (DuckDB dialect) stating what the reports above return, over
# a view named ``daily_bars``. The year's first and last close are found by
# joining each group's earliest and latest date back to its bars, a different
# route from the struct ordering the Spark jobs use.


def _year_endpoints_sql(keys, where="TRUE") -> str:
    k = ", ".join(keys)
    sk = ", ".join(f"s.{c}" for c in keys)
    on = " AND ".join(f"b.{c} IS NOT DISTINCT FROM s.{c}" for c in keys)
    return f"""
  bars AS (SELECT * FROM daily_bars WHERE {where}),
  span AS (
    SELECT {k}, CAST(year(date) AS INTEGER) AS year, min(date) AS d0, max(date) AS d1
    FROM bars GROUP BY ALL
  ),
  ends AS (
    SELECT {sk}, s.year,
           min(b.close) FILTER (WHERE b.date = s.d0) AS first_close,
           max(b.close) FILTER (WHERE b.date = s.d1) AS last_close
    FROM bars b JOIN span s ON {on} AND CAST(year(b.date) AS INTEGER) = s.year
    GROUP BY ALL
  )"""


def _pct_sql(first: str, last: str) -> str:
    return f"CASE WHEN {first} <> 0 THEN round(({last} - {first}) / {first} * 100, 2) + 0.0 END"


ANNUAL_TREND_SQL = f"""
WITH {_year_endpoints_sql(["ticker", "name"])},
  stats AS (
    SELECT ticker, name, CAST(year(date) AS INTEGER) AS year,
           min(low) AS lo, max(high) AS hi, avg(volume) AS vol
    FROM bars GROUP BY ALL
  )
SELECT e.ticker, e.name, e.year,
       {_pct_sql("first_close", "last_close")} AS pct_change,
       round(lo, 2) + 0.0 AS min_low, round(hi, 2) + 0.0 AS max_high, round(vol, 2) + 0.0 AS mean_volume
FROM ends e JOIN stats s ON e.ticker = s.ticker AND e.name = s.name AND e.year = s.year
"""

TICKER_YEARS_SQL = f"""
WITH {_year_endpoints_sql(["ticker", "sector", "industry"])},
  vol AS (
    SELECT ticker, sector, industry, CAST(year(date) AS INTEGER) AS year,
           CAST(sum(volume) AS BIGINT) AS total_volume
    FROM bars GROUP BY ALL
  )
SELECT e.ticker, e.sector, e.industry, e.year, e.first_close, e.last_close,
       {_pct_sql("e.first_close", "e.last_close")} AS pct_change, v.total_volume
FROM ends e JOIN vol v
  ON e.ticker = v.ticker AND e.sector IS NOT DISTINCT FROM v.sector
 AND e.industry IS NOT DISTINCT FROM v.industry AND e.year = v.year
"""

INDUSTRY_ANNUAL_TREND_SQL = f"""
WITH ty AS ({TICKER_YEARS_SQL}),
  grp AS (
    SELECT sector, industry, year, sum(first_close) AS sf, sum(last_close) AS sl,
           max(pct_change) AS max_pct, max(total_volume) AS max_vol
    FROM ty GROUP BY ALL
  )
SELECT g.sector, g.industry, g.year,
       {_pct_sql("g.sf", "g.sl")} AS industry_pct_change,
       (SELECT min(t.ticker) FROM ty t
         WHERE t.sector IS NOT DISTINCT FROM g.sector AND t.industry IS NOT DISTINCT FROM g.industry
           AND t.year = g.year AND t.pct_change = g.max_pct) AS top_gainer,
       g.max_pct + 0.0 AS top_gain_pct,
       (SELECT min(t.ticker) FROM ty t
         WHERE t.sector IS NOT DISTINCT FROM g.sector AND t.industry IS NOT DISTINCT FROM g.industry
           AND t.year = g.year AND t.total_volume = g.max_vol) AS most_traded,
       g.max_vol AS most_traded_volume
FROM grp g
"""

INDUSTRY_ANNUAL_TREND_ALL_TIES_SQL = f"""
WITH ty AS ({TICKER_YEARS_SQL}),
  grp AS (
    SELECT sector, industry, year, sum(first_close) AS sf, sum(last_close) AS sl,
           max(pct_change) AS max_pct, max(total_volume) AS max_vol
    FROM ty GROUP BY ALL
  ),
  traded AS (
    SELECT g.*, t.ticker AS most_traded FROM grp g JOIN ty t
      ON t.sector IS NOT DISTINCT FROM g.sector AND t.industry IS NOT DISTINCT FROM g.industry
     AND t.year = g.year AND t.total_volume = g.max_vol
  ),
  gainers AS (
    SELECT g.sector, g.industry, g.year, t.ticker AS top_gainer FROM grp g JOIN ty t
      ON t.sector IS NOT DISTINCT FROM g.sector AND t.industry IS NOT DISTINCT FROM g.industry
     AND t.year = g.year AND t.pct_change = g.max_pct
  )
SELECT m.sector, m.industry, m.year, {_pct_sql("m.sf", "m.sl")} AS industry_pct_change,
       w.top_gainer, CASE WHEN w.top_gainer IS NOT NULL THEN m.max_pct + 0.0 END AS top_gain_pct,
       m.most_traded, m.max_vol AS most_traded_volume
FROM traded m LEFT JOIN gainers w
  ON w.sector IS NOT DISTINCT FROM m.sector AND w.industry IS NOT DISTINCT FROM m.industry AND w.year = m.year
"""

SECTOR_ANNUAL_TREND_SQL = f"""
WITH {_year_endpoints_sql(["ticker", "sector"])},
  vol AS (
    SELECT ticker, sector, CAST(year(date) AS INTEGER) AS year, CAST(sum(volume) AS BIGINT) AS total_volume
    FROM bars GROUP BY ALL
  ),
  ty AS (
    SELECT e.*, {_pct_sql("e.first_close", "e.last_close")} AS pct_change, v.total_volume
    FROM ends e JOIN vol v ON e.ticker = v.ticker AND e.sector IS NOT DISTINCT FROM v.sector AND e.year = v.year
  ),
  grp AS (
    SELECT sector, year, sum(first_close) AS sf, sum(last_close) AS sl,
           max(pct_change) AS max_pct, max(total_volume) AS max_vol
    FROM ty GROUP BY ALL
  )
SELECT g.sector, g.year, {_pct_sql("g.sf", "g.sl")} AS sector_pct_change,
       (SELECT min(t.ticker) FROM ty t WHERE t.sector IS NOT DISTINCT FROM g.sector
           AND t.year = g.year AND t.pct_change = g.max_pct) AS top_gainer,
       g.max_pct + 0.0 AS top_gain_pct,
       (SELECT min(t.ticker) FROM ty t WHERE t.sector IS NOT DISTINCT FROM g.sector
           AND t.year = g.year AND t.total_volume = g.max_vol) AS most_traded,
       g.max_vol AS most_traded_volume
FROM grp g
"""


def _trend_groups_sql(length: int, where: str, consecutive: bool) -> str:
    leads = []
    conds = []
    sig = []
    for i in range(1, length + 1):
        if i == 1:
            leads.append("year AS year1, trend AS trend1")
        else:
            leads.append(
                f"lead(year, {i - 1}) OVER w AS year{i}, lead(trend, {i - 1}) OVER w AS trend{i}"
            )
        conds.append(f"year{i} IS NOT NULL AND trend{i} IS NOT NULL")
        if consecutive and i > 1:
            conds.append(f"year{i} = year1 + {i - 1}")
        sig.append(f"year{i}, trend{i}")
    return f"""
WITH {_year_endpoints_sql(["ticker", "name"], where)},
  tr AS (
    SELECT ticker, name, year,
           CAST(round_even({_pct_sql("first_close", "last_close")}, 0) AS BIGINT) AS trend
    FROM ends
  ),
  win AS (
    SELECT ticker, name, {", ".join(leads)}
    FROM tr WINDOW w AS (PARTITION BY ticker, name ORDER BY year)
  )
SELECT {", ".join(sig)},
       list(ticker ORDER BY ticker, name) AS tickers, list(name ORDER BY ticker, name) AS names
FROM win WHERE {" AND ".join(conds)}
GROUP BY ALL HAVING count(*) >= 2
"""


THREE_YEAR_TREND_SQL = _trend_groups_sql(3, "TRUE", consecutive=False)
CONSECUTIVE_TREND_GROUPS_SQL = _trend_groups_sql(3, "date >= DATE '2000-01-01'", consecutive=True)
FOUR_YEAR_TREND_GROUPS_SQL = _trend_groups_sql(4, "date >= DATE '2000-01-01'", consecutive=True)

INDUSTRY_HISTORY_SQL = f"""
WITH r AS ({INDUSTRY_ANNUAL_TREND_SQL})
SELECT sector, industry,
       list({{'year': year, 'industry_pct_change': industry_pct_change, 'top_gainer': top_gainer,
              'top_gain_pct': top_gain_pct, 'most_traded': most_traded,
              'most_traded_volume': most_traded_volume}} ORDER BY year) AS history
FROM r GROUP BY sector, industry
"""

VOLUME_LEADERS_BY_EXCHANGE_SQL = """
WITH ty AS (
  SELECT ticker, exchange, CAST(year(date) AS INTEGER) AS year, CAST(sum(volume) AS BIGINT) AS total_volume
  FROM daily_bars GROUP BY ALL
), ex AS (
  SELECT exchange, year, CAST(sum(total_volume) AS BIGINT) AS exchange_volume, max(total_volume) AS max_volume
  FROM ty GROUP BY ALL
)
SELECT ex.exchange, ex.year,
       (SELECT min(ticker) FROM ty WHERE ty.exchange = ex.exchange AND ty.year = ex.year
          AND ty.total_volume = ex.max_volume) AS most_traded,
       ex.max_volume AS most_traded_volume, ex.exchange_volume,
       CASE WHEN ex.exchange_volume <> 0
            THEN round(ex.max_volume / ex.exchange_volume * 100, 2) + 0.0 END AS share_pct
FROM ex
"""

STOCK_HISTORY_SQL = f"""
WITH a AS ({ANNUAL_TREND_SQL})
SELECT ticker, name,
       list({{'year': year, 'pct_change': pct_change, 'min_low': min_low,
              'max_high': max_high, 'mean_volume': mean_volume}} ORDER BY year) AS history
FROM a GROUP BY ticker, name
"""

BARS_WITH_YEAR_ENDPOINTS_SQL = f"""
WITH {_year_endpoints_sql(["ticker"])}
SELECT b.*, CAST(year(b.date) AS INTEGER) AS year, e.first_close, e.last_close
FROM bars b JOIN ends e ON b.ticker = e.ticker AND CAST(year(b.date) AS INTEGER) = e.year
"""

TICKER_YEAR_COVERAGE_SQL = """
SELECT ticker, name,
       CAST(min(year(date)) AS INTEGER) AS first_year, CAST(max(year(date)) AS INTEGER) AS last_year,
       CAST(count(DISTINCT year(date)) AS INTEGER) AS years,
       CAST(max(year(date)) - min(year(date)) + 1 - count(DISTINCT year(date)) AS INTEGER) AS missing_years,
       CAST(count(*) AS BIGINT) AS bars
FROM daily_bars GROUP BY ticker, name
"""

DUPLICATE_BAR_DAYS_SQL = """
SELECT ticker, date, CAST(count(*) AS BIGINT) AS bars,
       CAST(count(DISTINCT close) AS BIGINT) AS closes, CAST(count(DISTINCT name) AS BIGINT) AS names
FROM daily_bars GROUP BY ticker, date HAVING count(*) >= 2
"""

YEARLY_TOP_GAINERS_SQL = f"""
WITH a AS ({ANNUAL_TREND_SQL}),
  r AS (
    SELECT year, CAST(rank() OVER (PARTITION BY year ORDER BY pct_change DESC) AS INTEGER) AS rank,
           ticker, name, pct_change
    FROM a WHERE pct_change IS NOT NULL
  )
SELECT * FROM r WHERE rank <= 10
"""

APPROX_TICKERS_PER_YEAR_SQL = """
SELECT exchange, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS bars,
       CAST(count(DISTINCT ticker) AS BIGINT) AS tickers
FROM daily_bars GROUP BY ALL
"""


TICKER_YEAR_ATTRIBUTES_SQL = """
SELECT ticker, year, name, sector, industry, names, industries
FROM (
    SELECT ticker, year(date) AS year, name, sector, industry,
        row_number() OVER (
            PARTITION BY ticker, year(date)
            ORDER BY date, name NULLS FIRST, sector NULLS FIRST, industry NULLS FIRST
        ) AS place
    FROM daily_bars
)
JOIN (
    SELECT ticker, year(date) AS year, count(DISTINCT name) AS names,
        count(DISTINCT coalesce('s' || sector, '') || '|' || coalesce('i' || industry, '')) AS industries
    FROM daily_bars GROUP BY ALL
) USING (ticker, year)
WHERE place = 1
"""

ANNUAL_RISK_SQL = """
WITH days AS (
    SELECT ticker, name, year(date) AS year, date, max(close) AS close FROM daily_bars GROUP BY ALL
), moves AS (
    SELECT ticker, name, year, date, close, lag(close) OVER (PARTITION BY ticker, name, year ORDER BY date) AS before FROM days
), falls AS (
    SELECT a.ticker, a.name, a.year, min((b.close - a.close) / a.close * 100) AS fall
    FROM days a JOIN days b ON a.ticker = b.ticker AND a.name = b.name AND a.year = b.year AND a.date < b.date
    WHERE a.close > 0 GROUP BY ALL
)
SELECT ticker, name, year, count(*)::INT AS trading_days,
    round(stddev_samp(CASE WHEN before > 0 THEN (close - before) / before * 100 END), 2) AS volatility,
    round(least(coalesce(any_value(fall), 0), 0), 2) AS worst_fall
FROM moves LEFT JOIN falls USING (ticker, name, year)
GROUP BY ticker, name, year
"""

TREND_PERSISTENCE_SQL = f"""
WITH trends AS ({ANNUAL_TREND_SQL}), pairs AS (
    SELECT b.year, b.pct_change, a.pct_change AS before
    FROM trends a JOIN trends b ON a.ticker = b.ticker AND a.name = b.name AND a.year + 1 = b.year
    WHERE a.pct_change IS NOT NULL AND b.pct_change IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY before) AS place, count(*) OVER (PARTITION BY year) AS n FROM pairs
)
SELECT year, (1 + 5 * (place - 1) // n)::INT AS fifth, count(*) AS stocks, median(pct_change) AS median_change,
    count(*) FILTER (pct_change > 0) AS risers
FROM ranked GROUP BY ALL
"""
