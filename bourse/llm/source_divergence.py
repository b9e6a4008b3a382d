"""How the vocabulary of each source differs from the other sources of its language, and by which terms.

A term's share in a source is its smoothed frequency there in billionths, a
whole number, and two shares p and q differ by ``(p - q)**2 / (p + q)``, rounded
down. All of it is exact, so results don't depend on the order of the rows.

1. Terms are counted inside the scan; only counts are shuffled.
2. Terms with the same count in the source and in the language are equally
   telling. They form a cell, and the difference is worked out once for each.
3. Cells of equal value are merged and ranked, and their sizes are summed up from
   the top. Only cells that reach into the first ranks are expanded into terms.
4. For the distance between whole sources, blocks of terms are compared at once
   for all pairs of sources, and the blocks' results are added up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.joins import join_measured
from bourse.session import reliable_checkpoint

MIN_DOCUMENTS = 10
TOP_TERMS = 10
BLOCK_TERMS = 4096
COUNTED_AT_ONCE = 250_000
PIECE_BYTES = 1 << 20

# Terms are runs of ASCII letters, in lower case, and of all characters beyond ASCII.
TERM_BYTES = bytes(b if b > 0x7F else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded piece at a time."""
    text, start = text.translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: how often it occurs and in how many documents."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in counts.items():
            terms = list(occurrences)
            for a in range(0, len(terms), 50_000):
                part = terms[a : a + 50_000]
                columns = [
                    pa.array([lang] * len(part), pa.string()),
                    pa.array([source] * len(part), pa.string()),
                    pa.array(part, pa.binary()).cast(pa.string()),
                    pa.array([occurrences[t] for t in part], pa.int64()),
                    pa.array([documents[t] for t in part], pa.int64()),
                ]
                yield pa.record_batch(columns, ["lang", "source", "term", "n", "documents"])

    for batch in batches:
        langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        texts = batch.column(2).cast(pa.binary())
        for lang, source, text in zip(langs, sources, texts):
            occurrences, documents = counts.setdefault((lang, source), (Counter(), Counter()))
            before, distinct = len(occurrences), set()
            for words in _words(text.as_py()):
                occurrences.update(words)
                distinct.update(words)
            documents.update(distinct)
            size += len(occurrences) - before
            if size >= COUNTED_AT_ONCE:
                yield from counted()
                counts.clear()
                size = 0
    yield from counted()
    counts.clear()
    pa.default_memory_pool().release_unused()  # this process waits while others sort the counts


def _shares(n: str, total: str) -> str:
    """SQL for the share, in billionths, of a term with ``n`` occurrences among ``total``, each of ``terms`` terms smoothed by 2."""
    above = f"cast(1000000000 as decimal(10, 0)) * cast({n} + 2 as decimal(20, 0))"
    return f"coalesce(1 + ({above}) div nullif(cast({total} + 2 * terms as decimal(20, 0)), 0), 1)"


def _telling_terms(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``TOP_TERMS`` terms that are most over-represented in each source."""
    cell, best = ["lang", "source", "n", "lang_n"], Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    cells = join_measured(counts.groupBy(*cell).agg(F.count("term").alias("size")), groups, ["lang", "source"])
    cells = cells.selectExpr(*cell, "size", f"{_shares('n', 'total')} as p", f"{_shares('lang_n', 'lang_total')} as q")
    cells = reliable_checkpoint(cells.where("p > q").selectExpr(*cell, "size", "(p - q) * (p - q) div (p + q) as value"))
    # Every value has a term at least, so the first terms are among the first values.
    values = cells.groupBy("lang", "source", "value").agg(F.sum("size").alias("size"))
    values = values.withColumn("place", F.row_number().over(best)).where(F.col("place") <= TOP_TERMS)
    above = F.coalesce(F.sum("size").over(best.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("above", above).where(F.col("above") < TOP_TERMS).select("lang", "source", "value")
    terms = join_measured(counts, cells.drop("size").join(values, ["lang", "source", "value"]), cell)
    rank = F.row_number().over(best.orderBy(F.desc("value"), "term"))
    return terms.select("lang", "source", F.col("term").alias("item"), "value", rank.alias("rank")).where(F.col("rank") <= TOP_TERMS)


def _compare_sources(table: pa.Table) -> pa.Table:
    """The summed differences of all pairs of sources over one block of terms of a language.

    Rows without a term tell the share that a source gives to terms it doesn't have.
    """
    sources, owner = np.unique(table["source"].to_numpy(zero_copy_only=False), return_inverse=True)
    terms, shares = table["term"].combine_chunks(), table["p"].to_numpy()
    absent = terms.is_null().to_numpy(zero_copy_only=False)
    none = np.zeros(len(sources), np.int64)
    none[owner[absent]] = shares[absent]
    codes = terms.dictionary_encode()
    matrix = np.tile(none, (len(codes.dictionary), 1))
    matrix[codes.indices.to_numpy(zero_copy_only=False)[~absent].astype(np.int64), owner[~absent]] = shares[~absent]
    # Terms with the same counts in all sources are compared once.
    cells, sizes = np.unique(matrix, axis=0, return_counts=True) if len(matrix) else (matrix, np.zeros(0, np.int64))
    values = [((cells - p[:, None]) ** 2 // (cells + p[:, None]) * sizes[:, None]).sum(axis=0) for p in cells.T]
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    lang = pa.array([table["lang"][0].as_py()] * len(one), pa.string())
    columns = [lang, pa.array(sources[one], pa.string()), pa.array(sources[other], pa.string()), np.array(values, np.int64)[one, other]]
    return pa.table(columns, ["lang", "source", "item", "value"])


def _source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Each source's distance to every other source of its language, farthest first."""
    blocks = 1 + (groups.agg(F.max("terms")).first()[0] or 0) // BLOCK_TERMS
    present = join_measured(counts, groups, ["lang", "source"]).selectExpr(
        "lang", "source", "term", f"{_shares('n', 'total')} as p", f"pmod(xxhash64(term), {blocks}) as block"
    )
    absent = groups.selectExpr(
        "lang", "source", "cast(null as string) as term", f"{_shares('0', 'total')} as p", f"explode(sequence(0L, {blocks - 1}L)) as block"
    )
    of_blocks = present.unionByName(absent).groupBy("lang", "block").applyInArrow(
        _compare_sources, "lang string, source string, item string, value long"
    )
    distances = of_blocks.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return distances.select("*", rank.alias("rank"))


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Rows of ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of each language.

    * ``part`` "pair": ``item`` is another source of the language and ``value``
      the summed difference over all terms; all other sources are ranked.
    * ``part`` "term": ``item`` is a term more frequent in the source than in the
      whole language and ``value`` its difference; only the first ``TOP_TERMS``.

    Greater values come first and ties go by the item's bytes. Only terms in at
    least ``MIN_DOCUMENTS`` documents of the language count. Null texts, languages
    and sources count as empty ones, and an empty language or source is one of its
    own. Repeated rows count each time. A source without such terms still has its
    pairs. Other columns are ignored.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = docs.select(filled(lang_col).alias("lang"), filled(source_col).alias("source"), filled(text_col).alias("text"))
    counted = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    # All rows of a term go to one task, at most one per source and input task, and are summed up for both keys there.
    counted = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    of_term = Window.partitionBy("lang", "term")
    counts = counted.select(
        "lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"), F.sum("documents").over(of_term).alias("documents")
    )
    counts = reliable_checkpoint(counts.where(F.col("documents") >= MIN_DOCUMENTS).drop("documents"))

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("n"))
    langs = terms.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("n").alias("lang_total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = reliable_checkpoint(groups.fillna(0, ["total", "terms", "lang_total"]))

    pairs = _source_distances(counts, groups).withColumn("part", F.lit("pair"))
    telling = _telling_terms(counts, groups).withColumn("part", F.lit("term"))
    return pairs.unionByName(telling).select("lang", "source", "part", "item", "value", "rank")
