"""Benchmark passages in documents, found with SimHash fingerprints of windows.

1. A window of a document is as long as a benchmark item. Only windows that
   share a five-word shingle with an item of that length, at the same place in
   both, can be similar to one; those are cut out in the scan of the documents,
   and each is only compared with the items it shares a shingle with.
2. Windows with the same words are looked at once, however many documents
   hold them.
3. Each window and item gets a 64-bit SimHash of its words. Fingerprints that
   differ in at most ``RADIUS`` bits agree in at least one of ``RADIUS + 1``
   blocks of bits, so a join on the blocks finds all of them. The radius is wide
   enough for windows that are just similar enough.
4. The weighted Jaccard similarity of the shingles decides.

All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.session import reliable_checkpoint

SHINGLE_WORDS = 5
SIMILARITY = 0.8
FINGERPRINT_BITS = 64
RADIUS = 20
BLOCK_BITS = FINGERPRINT_BITS // (RADIUS + 1)
BROADCAST_SHINGLES = 1_000_000  # about 50 MB


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits, in order; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _with_shingles(df: DataFrame, words: str = "words") -> DataFrame:
    """One row per shingle, with its place ``at`` and its hash ``shingle``. Fewer than five words give none."""
    last = F.size(words) - SHINGLE_WORDS
    places = F.when(last >= 0, F.sequence(F.lit(0), last))
    return df.select("*", F.explode(places).alias("at")).withColumn(
        "shingle", F.xxhash64(*[F.col(words)[F.col("at") + k] for k in range(SHINGLE_WORDS)])
    )


def _windows_with_shared_shingles(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(id, start, length, window, item): the windows of the documents that can be similar to an item, for each such item.

    The items' shingles are broadcast in parts of at most ``BROADCAST_SHINGLES``.
    """
    of_items = _with_shingles(items).select("shingle", F.col("at").alias("item_at"), F.size("words").alias("length"), "item")
    of_items = reliable_checkpoint(of_items.distinct())
    parts = -(-of_items.count() // BROADCAST_SHINGLES) or 1
    start = F.col("at") - F.col("item_at")
    window = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length") + F.least(start, F.lit(0)))
    found = None
    for part in range(parts):
        chosen = of_items.where(F.pmod(F.col("shingle"), F.lit(parts)) == part)
        hits = _with_shingles(docs).join(F.broadcast(chosen), "shingle")
        hits = hits.select(
            "id", F.greatest(start, F.lit(0)).alias("start"), "length", F.concat_ws(" ", window).alias("window"), "item"
        )
        found = hits if found is None else found.union(hits)
    return found.distinct()


def simhash(texts: DataFrame, key: list[str], words: str) -> DataFrame:
    """``key`` and ``fingerprint``, whose bit i tells which value bit i has in most words' hashes."""
    hashed = texts.select(*key, F.explode(words).alias("word")).select(*key, F.xxhash64("word").alias("hash"))
    votes = [F.sum(F.getbit("hash", F.lit(i)) * 2 - 1).alias(f"vote{i}") for i in range(FINGERPRINT_BITS)]
    voted = hashed.groupBy(*key).agg(*votes)
    fingerprint = F.lit(0).cast("long")
    for i in range(FINGERPRINT_BITS):
        fingerprint = fingerprint.bitwiseOR(F.shiftleft((F.col(f"vote{i}") > 0).cast("long"), i))
    return voted.select(*key, fingerprint.alias("fingerprint"))


def _with_blocks(df: DataFrame) -> DataFrame:
    mask = (1 << BLOCK_BITS) - 1
    blocks = [
        F.shiftrightunsigned("fingerprint", k * BLOCK_BITS).bitwiseAND(F.lit(mask).cast("long")) for k in range(RADIUS + 1)
    ]
    return df.select("*", F.posexplode(F.array(*blocks)).alias("block", "bits"))


def _short_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(id, item): documents that are an item of fewer than ``SHINGLE_WORDS`` words, which are too common to look for in longer texts."""
    short = lambda df: df.where(F.size("words").between(1, SHINGLE_WORDS - 1)).withColumn("whole", F.concat_ws(" ", "words"))
    return short(docs).join(short(items), "whole").select("id", "item").distinct()


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """One row for each document and benchmark item that it holds a passage of.

    Columns: the document's id, the item's id, ``similarity`` of the closest
    window and ``start_word``, its first word's number in the document from 0.
    Windows are as long as the item and have a run of five words at its place.
    The similarity of a window and an item is the sum of the smaller counts of
    their five-word shingles over the sum of the larger counts. Case and
    punctuation don't matter.

    An item of fewer than five words is only found in a document that has just
    these words. Null and empty texts match nothing. Repeated items and rows give
    no repeated result. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_id_col).alias("item"), words_of(F.col(item_text_col)).alias("words"))
    short, items = items, items.where(F.size("words") >= SHINGLE_WORDS).distinct()
    source = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    places = reliable_checkpoint(_windows_with_shared_shingles(source, items))

    windows = places.select("length", "window").distinct().withColumn("words", F.split("window", " "))
    sized_items = items.select("item", F.size("words").alias("length"), "words")
    marked_windows = simhash(windows, ["length", "window"], "words")
    marked_items = simhash(sized_items, ["item", "length"], "words")
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS
    pairs = places.select("length", "window", "item").distinct().join(marked_windows, ["length", "window"])
    candidates = (
        _with_blocks(pairs)
        .join(_with_blocks(marked_items).withColumnRenamed("fingerprint", "item_fingerprint"), ["item", "length", "block", "bits"])
        .where(close)
        .select("length", "window", "item")
        .distinct()
    )

    counts = lambda df, *key: _with_shingles(df).groupBy(*key, "shingle").agg(F.count("at").alias("n"))
    common = (
        counts(windows, "length", "window")
        .join(candidates, ["length", "window"])
        .join(counts(sized_items, "item").withColumnRenamed("n", "item_n"), ["item", "shingle"])
        .groupBy("length", "window", "item")
        .agg(F.sum(F.least("n", "item_n")).alias("common"))
    )
    sizes = F.size(F.split("window", " ")) + F.col("length") - 2 * (SHINGLE_WORDS - 1)
    verified = common.withColumn("similarity", F.col("common") / (sizes - F.col("common"))).where(
        F.col("similarity") >= similarity
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("backwards"))).alias("best")
    found = places.join(verified, ["length", "window", "item"]).groupBy("id", "item").agg(best)
    whole = F.struct(F.lit(1.0).alias("similarity"), F.lit(0).alias("backwards"))
    found = found.union(_short_texts(source, short).select("id", "item", whole.alias("best")))
    return found.select(
        F.col("id").alias(id_col),
        F.col("item").alias(item_id_col),
        F.col("best.similarity").alias("similarity"),
        (-F.col("best.backwards")).alias("start_word"),
    )
