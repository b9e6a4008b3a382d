"""Differences between sources, against counting and comparing every term."""

import random
import re
from collections import Counter, defaultdict

import pytest
from bourse.llm import source_divergence as module
from bourse.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int, value int"


def by_brute_force(docs):
    """The expected rows for (text, lang, source)."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    lower = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
    for text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    expected = []
    for lang, frequent in documents.items():
        kept = [term for term, n in frequent.items() if n >= 10]
        sources = {source: counts[lang, source] for of, source in counts if of == lang}

        def shares(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 2) // (total + 2 * len(kept)) for term in kept}

        difference = lambda p, q: (p - q) ** 2 // (p + q)
        in_lang = shares(sum(sources.values(), Counter()))
        of_source = {source: shares(count) for source, count in sources.items()}
        for source, p in of_source.items():
            pairs = {other: sum(difference(p[t], q[t]) for t in kept) for other, q in of_source.items() if other != source}
            telling = {t: difference(p[t], in_lang[t]) for t in kept if sources[source][t] and p[t] > in_lang[t]}
            for part, values, last in (("pair", pairs, None), ("term", telling, 10)):
                ranked = sorted(values, key=lambda item: (-values[item], item.encode()))[:last]
                expected += [(lang, source, part, item, values[item], rank) for rank, item in enumerate(ranked, 1)]
    return sorted(expected)


@pytest.mark.parametrize("block_terms", [4096, 5])
def test_source_divergence(spark, monkeypatch, block_terms):
    monkeypatch.setattr(module, "BLOCK_TERMS", block_terms)
    source = random.Random(9)
    words = ["Tree", "tree", "ÉTÉ", "été", "a_b", "x1y", "中文", "it's", " ", *(f"w{chr(97 + i)}" for i in range(20))]
    docs = [
        (" ".join(source.choices(words, range(1, len(words) + 1), k=source.randint(0, 40))), source.choice(["en", "de", None]), source.choice(["a", "b", "é", None]))
        for _ in range(300)
    ]
    docs += [(None, "en", "no text"), ("few words only here", "fr", "a"), ("few", "fr", "b"), ("", "it", "alone"), ("tree " * 3000, "en", "a")]
    docs += docs[:20]
    rows = [(i, *doc, "x", 1, 1) for i, doc in enumerate(docs)]
    found = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted(map(tuple, found.collect())) == by_brute_force(docs)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_in_pieces_and_counts_in_parts(monkeypatch):
    monkeypatch.setattr(module, "PIECE_BYTES", 7)
    text = b"one, Two three  four-five\nsix"
    assert sum(module._words(text), []) == [b"one", b"two", b"three", b"four", b"five", b"six"]
