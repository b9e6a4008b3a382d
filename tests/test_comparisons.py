"""Reports over months and market levels, against DuckDB SQL and on small made-up bars."""

import functools
import itertools
import math

import numpy as np
import pytest

from bourse.operators import breaks, companies, curves, peers
from bourse.plans import comparisons
from bourse.sources.tables import read_daily_bars
from helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    (comparisons.month_end_values, comparisons.MONTH_END_VALUES_SQL),
    (comparisons.new_yearly_highs, comparisons.NEW_YEARLY_HIGHS_SQL),
    (comparisons.closest_industry_peer, comparisons.CLOSEST_INDUSTRY_PEER_SQL),
    (comparisons.market_rollup, comparisons.MARKET_ROLLUP_SQL),
    (comparisons.industry_index, comparisons.INDUSTRY_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, data_dir, job, sql):
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(sql, data_dir))


def test_industry_in_blocks(spark, small_dir):
    """Cutting an industry into many blocks changes nothing."""
    found = peers.closest_industry_peer(read_daily_bars(spark, small_dir), block_stocks=2)
    assert_same_rows(spark_rows(found), spark_rows(comparisons.closest_industry_peer(spark, small_dir)))


def test_correlations():
    random = np.random.default_rng(2)
    changes = random.normal(3, 5, (9, 40))
    changes[random.random(changes.shape) < 0.3] = np.nan
    changes[7], changes[8, 5:] = 4.1, 0.1  # equal throughout, and nearly throughout
    found, months = peers.correlations(changes, changes)
    for i, a in enumerate(changes):
        for j, b in enumerate(changes):
            common = ~np.isnan(a) & ~np.isnan(b)
            assert months[i, j] == common.sum()
            if common.sum() < 12 or np.ptp(a[common]) == 0 or np.ptp(b[common]) == 0:
                assert np.isnan(found[i, j])
            else:
                assert found[i, j] == pytest.approx(np.corrcoef(a[common], b[common])[0, 1], abs=1e-9)


def test_no_bars(spark, small_dir):
    none = read_daily_bars(spark, small_dir).where("ticker is null")
    assert peers.closest_industry_peer(none).collect() == []


def test_price_curves_match_brute_force(spark, data_dir):
    closes = {}
    for ticker, month_end, close, _ in duck_rows(comparisons.MONTH_END_VALUES_SQL, data_dir):
        closes.setdefault((month_end.year, ticker), {})[month_end.month] = close
    shapes = {}
    for (year, ticker), months in closes.items():
        values = [months[m] for m in sorted(months)]
        if len(values) == 12 and len(set(values)) > 1 and sum(values) > 0:
            shapes.setdefault(year, {})[ticker] = [v * 12 / sum(values) for v in values]

    def distance(a, b):
        @functools.cache
        def least(i, j):
            if min(i, j) < 0 or abs(i - j) > 2:
                return math.inf
            before = min(least(i - 1, j - 1), least(i - 1, j), least(i, j - 1)) if i or j else 0
            return before + (a[i] - b[j]) ** 2

        return math.sqrt(least(11, 11))

    found = {(r["year"], r["ticker"]): r for r in curves.similar_price_curves(read_daily_bars(spark, data_dir), block_curves=7).collect()}
    assert found.keys() == {(year, t) for year, of_year in shapes.items() if len(of_year) > 1 for t in of_year}
    for (year, ticker), row in list(found.items())[::7]:
        of_year = shapes[year]
        others = {t: distance(of_year[ticker], shape) for t, shape in of_year.items() if t != ticker}
        assert row["distance"] == pytest.approx(min(others.values()), abs=2e-6)
        assert others[row["peer"]] == pytest.approx(min(others.values()), abs=2e-6)


def test_trend_breaks_match_brute_force(spark, data_dir):
    random = np.random.default_rng(3)

    def cost(changes, cuts):
        borders = [0, *cuts, len(changes)]
        spread = sum(((changes[a:b] - changes[a:b].mean()) ** 2).sum() for a, b in zip(borders, borders[1:]))
        return spread + len(cuts) * 2 * math.log(len(changes)) * changes.var()

    def ways(n, shortest, start=0):
        yield []
        for cut in range(start + shortest, n - shortest + 1):
            yield from ([cut, *rest] for rest in ways(n, shortest, cut))

    for n in [*range(2, 16)] * 4:
        changes = np.repeat(random.normal(0, 4, n), random.integers(1, 4, n))[:n] + random.normal(0, 0.5, n)
        best = min(cost(changes, cuts) for cuts in ways(n, 3))
        assert cost(changes, breaks.cut_stretches(changes, shortest=3)) == pytest.approx(best)
    assert breaks.cut_stretches(np.full(50, 1.5)) == []
    assert breaks.cut_stretches(np.repeat([1.0, 9.0, 1.0], 20)) == [20, 40]
    found = comparisons.trend_breaks(spark, data_dir).collect()
    assert all(row["month"].day == 1 and row["mean_before"] != row["mean_after"] for row in found)


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_company_names_match_brute_force(spark, small_dir):
    random, letters = np.random.default_rng(4), list("ABCé .")
    rows = [(r["ticker"], r["name"]) for r in comparisons.raw.clean_listings(spark, small_dir).limit(60).collect()]
    # Names with made-up typing errors: characters removed, changed, added or repeated.
    for i in range(120):
        name = list(rows[random.integers(len(rows))][1])
        for _ in range(random.integers(0, 5)):
            at = random.integers(len(name) + 1)
            name[at : at + random.integers(0, 2)] = random.choice(letters, random.integers(0, 2)).tolist()
        rows.append((f"T{i % 90}", "".join(name)))
    expected = {}
    for (a, name_a), (b, name_b) in itertools.permutations(set(rows), 2):
        longest = max(len(name_a), len(name_b))
        if a < b and abs(len(name_a) - len(name_b)) * 10 <= longest:
            edits = edits_between(name_a.upper(), name_b.upper())
            if edits * 10 <= longest:
                expected[a, b] = min(expected.get((a, b), (edits, name_a, name_b)), (edits, name_a, name_b), key=lambda p: (p[0], p[1].encode(), p[2].encode()))
    found = companies.probable_same_company(spark.createDataFrame(rows, "ticker string, name string")).collect()
    assert {(r[0], r[1]): (r[4], r[2], r[3]) for r in found} == expected and len(expected) > 50


def test_long_repetitive_company_names_match_brute_force_without_broadcasts(spark):
    """Names that share most of their pieces, which are far larger than the table of names."""
    random, names = np.random.default_rng(7), []
    for i in range(60):  # made-up names with made-up typing errors
        name = list(("GLOBAL TRUST " * 12 + "HOLDINGS OF ÅRHUS ")[: (9, 10, 19, 20, 95, 170)[i % 6]])
        for at in random.integers(len(name), size=random.integers(0, len(name) // 8 + 2)):
            name[at : at + random.integers(0, 2)] = random.choice(list("GLX "), random.integers(0, 2)).tolist()
        names.append("".join(name))
    rows = [(f"T{i:02}", name) for i, name in enumerate(names)]
    expected = set()
    for (a, one), (b, two) in itertools.combinations(rows, 2):
        edits = edits_between(one, two)
        if edits * 10 <= max(len(one), len(two)):
            expected.add((a, b, one, two, edits))
    found = companies.probable_same_company(spark.createDataFrame(rows, "ticker string, name string"))
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 50
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
