"""Finds different tickers whose company names are equal but for a few typing errors.

If at most ``k`` edits turn one name into another, at least one of any ``k + 1``
separate pieces of the longer one is untouched and stands at most ``k`` places
away in the other name. So the rarest pieces of each name are looked up in the
other names, and only names that share one are compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.session import reliable_checkpoint

LENGTH_PER_EDIT = 10
PIECE = LENGTH_PER_EDIT // 2  # short enough for one piece more than edits in a name of any length


def _size_class(length: Column) -> Column:
    """A number that grows by about one when a name gets as much longer as a close name can be."""
    return F.floor(F.log(length) / math.log(LENGTH_PER_EDIT / (LENGTH_PER_EDIT - 1)))


def _similar_texts(texts: DataFrame) -> DataFrame:
    """(one, two, edits) for different texts with at most an edit for each ``LENGTH_PER_EDIT`` characters of the longer one.

    ``one`` is the longer text; two of the same length can come in both orders.
    The pieces are many times larger than the texts, which Spark's estimates miss,
    so they are always merged, never broadcast.
    """
    sized = texts.select("text", F.length("text").alias("length")).where(F.col("length") >= LENGTH_PER_EDIT - 1)
    pieces = sized.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - PIECE + 1)))
    pieces = pieces.withColumn("piece", F.substr("text", "at", F.lit(PIECE)))

    edits = F.floor(F.col("longer") / LENGTH_PER_EDIT).cast("int")
    separate = pieces.where((F.col("length") >= LENGTH_PER_EDIT) & ((F.col("at") - 1) % PIECE == 0))
    counted = separate.join(pieces.groupBy("piece").count().hint("merge"), "piece")
    rarest = counted.groupBy(F.col("text").alias("one"), F.col("length").alias("longer")).agg(
        F.sort_array(F.collect_list(F.struct("count", "at", "piece"))).alias("pieces")
    )
    rarest = rarest.withColumn("edits", edits).select("one", "longer", "edits", "pieces", F.posexplode(F.slice("pieces", 1, edits + 1)).alias("rank", "of_one"))
    sought = rarest.select(
        "one", "longer", F.col("edits").alias("most"), F.col("of_one.at").alias("place"), F.col("of_one.piece").alias("piece"),
        F.slice("pieces", 1, F.col("rank")).alias("rarer"),
        F.explode(F.sequence(_size_class(F.col("longer") - F.col("edits")), _size_class(F.col("longer")))).alias("size_class"),
    )
    met = sought.join(pieces.withColumn("size_class", _size_class(F.col("length"))).hint("merge"), ["piece", "size_class"])
    met = met.where(F.col("length").between(F.col("longer") - F.col("most"), F.col("longer")))
    met = met.where((F.abs(F.col("at") - F.col("place")) <= F.col("most")) & (F.col("one") != F.col("text")))
    # Names that share several pieces are compared where they share the rarest.
    begin = lambda piece: F.greatest(piece["at"] - F.col("most"), F.lit(1))
    around = lambda piece: F.substr("text", begin(piece), piece["at"] + F.col("most") + PIECE - begin(piece))
    met = met.where(~F.exists("rarer", lambda piece: F.contains(around(piece), piece["piece"])))
    compared = met.select("one", F.col("text").alias("two"), F.expr("levenshtein(one, text, most)").alias("edits"))
    return compared.where("edits >= 0").distinct()


def probable_same_company(companies: DataFrame) -> DataFrame:
    """One row per pair of different tickers with close names: both tickers and names, and ``edits``.

    Names are compared in upper case; ``ticker_a`` is the smaller ticker. Of
    several names the pair with the fewest edits counts, then the smallest names.
    """
    names = companies.select("ticker", "name", F.upper("name").alias("text")).distinct()
    names = reliable_checkpoint(names)
    similar = _similar_texts(names.select("text").distinct())
    pairs = similar.union(similar.select("two", "one", "edits")).distinct()
    pairs = pairs.union(names.select("text", "text", F.lit(0)).distinct())
    side = lambda letter, text: names.select(*[F.col(c).alias(f"{c}_{letter}") for c in ("ticker", "name")], F.col("text").alias(text)).hint("merge")
    found = pairs.join(side("a", "one"), "one").join(side("b", "two"), "two").where("ticker_a < ticker_b")
    closest = F.min(F.struct("edits", "name_a", "name_b")).alias("_closest")
    of_pair = found.groupBy("ticker_a", "ticker_b").agg(closest)
    return of_pair.select("ticker_a", "ticker_b", "_closest.name_a", "_closest.name_b", F.col("_closest.edits").cast("int").alias("edits"))
