"""Runs of repeated words, against a search that tries every period at every place."""

import hashlib
import random
from fractions import Fraction

from bourse.llm.periodic_runs import collapse_runs, find_runs, summarize_runs

SCHEMA = "doc_id long, text string, runs int, collapsed string, id int"


def runs_by_brute_force(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smallest = all(run[:-p] != run[p:] for p in range(1, period))
            if end > start and smallest and len(run) >= max(24, 3 * period):
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_words(random_source):
    """Made-up words that often repeat themselves with different periods."""
    words = []
    for _ in range(random_source.randint(0, 5)):
        unit = random_source.choices([b"a", b"b", b"c"], k=random_source.choice([1, 2, 3, 5, 8, 9, 16, 17, 30]))
        words += (unit * 9)[: random_source.randint(0, 200)] + random_source.choices([b"a", b"b"], k=random_source.randint(0, 6))
    return words


def test_find_runs():
    source = random.Random(5)
    for _ in range(150):
        texts = [repetitive_words(source) for _ in range(source.randint(0, 5))]
        expected = [(i, *run) for i, words in enumerate(texts) for run in runs_by_brute_force(words)]
        assert [tuple(run) for run in find_runs(texts).tolist()] == expected


def test_collapse_and_summarize(spark):
    source = random.Random(6)
    texts = [b" ".join(repetitive_words(source)).decode() for _ in range(30)]
    texts += [None, "", " \n\t", "one", " é " * 30, "a " * 50_000, "x y " * 12 + "z " * 24, texts[0]]
    docs = spark.createDataFrame([(i, t, 1, "x", 0) for i, t in enumerate(texts)] + [(None, "a", 1, "x", 0)], SCHEMA).repartition(3)
    found = {r["doc_id"]: tuple(r)[1:] for r in summarize_runs(collapse_runs(docs)).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_by_brute_force(words) if len(words) < 5_000 else [(0, len(words), 1)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        collapsed = b" ".join(word for k, word in enumerate(words) if k not in dropped)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        exponent = 1000 * best[1] // best[2] if runs else None
        digests = hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest()
        assert found[i] == (len(runs), *best, exponent, *digests)


def test_no_documents(spark):
    assert summarize_runs(collapse_runs(spark.createDataFrame([], SCHEMA))).collect() == []
