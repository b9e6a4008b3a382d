"""Documents whose word n-gram sets have a Jaccard similarity of at least a threshold.

1. Every document gets a key of its shingle set and its MinHash band hashes.
   Documents with equal sets form one *text*; only texts are compared.
2. Texts that share a band hash meet in a bucket. Buckets that hold the same
   texts as an earlier one are dropped.
3. Large buckets mostly hold copies of one original with small changes. The
   shingles that most of them have make up a *centre*. The Jaccard distance obeys
   the triangle inequality, so texts within half the permitted distance of a
   centre are all linked to each other. They form a *cluster* and needn't be
   compared among themselves; work grows with their number, not its square.
4. All other pairs are compared: a bucket is cut into blocks of texts, and one
   task compares two blocks on their full shingle sets. It returns sums for each
   text, never a row per pair, so a bucket of any size is spread over many tasks.
5. Links between texts are joined up to groups by label propagation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.features import SHINGLE_WORDS, blocks, mix, shingle_hashes
from bourse.operators.joins import join_measured
from bourse.session import reliable_checkpoint

SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 128
BLOCK_TEXTS = 128
CENTRE_TEXTS = 16  # about so many texts of a bucket decide on its centre
PART_TEXTS = 1024  # about so many are compared with it in one task
DENSE_CELLS = 1 << 22


SETS = "text_id long, copies long, places array<struct<bucket: long, size: long>>, shingles binary"


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most rows per band for which pairs at ``similarity`` meet with probability ``recall``."""
    for rows in range(max_hashes, 0, -1):
        meets = similarity**rows
        bands = 1 if meets >= recall else int(np.ceil(np.log(1 - recall) / np.log1p(-meets)))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError(f"{max_hashes} hashes can't reach a recall of {recall} at similarity {similarity}")


def _distinct_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, one after another, and where each text starts."""
    shingles, starts = shingle_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    first = np.ones(len(shingles), bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[first], np.searchsorted(owner[first], np.arange(len(texts) + 1))


def _band_hashes(shingles: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Array of texts by bands. Every text must have a shingle."""
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    out = np.zeros((len(starts) - 1, bands), np.uint64)
    for band in range(bands):
        for row in range(band * rows, band * rows + rows):
            permuted = (shingles ^ seeds[2 * row]) * (seeds[2 * row + 1] | np.uint64(1))
            out[:, band] = mix(out[:, band] + np.minimum.reduceat(permuted, starts[:-1]))
        out[:, band] = mix(out[:, band] + np.uint64(band))
    return out


def _signatures(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in blocks(texts):
                shingles, starts = _distinct_shingles(texts[a:b])
                keys = [xxhash.xxh3_128_digest(shingles[s:e]) if e > s else None for s, e in zip(starts, starts[1:])]
                hashes = np.zeros((b - a, bands), np.uint64)
                full = np.flatnonzero(np.diff(starts))
                if len(full):
                    hashes[full] = _band_hashes(shingles, np.append(starts[full], starts[-1]), bands, rows)
                flat = pa.array(hashes.view(np.int64).ravel())
                lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, bands, dtype=np.int32), flat)
                yield pa.record_batch([batch.column(0)[a:b], pa.array(keys, pa.binary()), lists], ["id", "text_key", "bands"])

    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, a text, by its shingle set as bytes."""
    for batch in batches:
        texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
        for a, b in blocks(texts):
            shingles, starts = _distinct_shingles(texts[a:b])
            sets = pa.array([shingles[s:e].tobytes() for s, e in zip(starts, starts[1:])], pa.binary())
            yield pa.record_batch(
                [c[a:b] for c in batch.columns[:-1]] + [sets], [*batch.schema.names[:-1], "shingles"]
            )


def _intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set on the left with every set on the right.

    Shingles are numbered, and the 0/1 matrices of sets by shingles are
    multiplied a slice of shingles at a time, so memory stays bounded.
    """
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), np.float32)
    width = max(1, DENSE_CELLS // max(len(left), len(right)))

    def cells(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        place = np.minimum(np.searchsorted(shared, values), max(len(shared) - 1, 0))
        known = shared[place] == values if len(shared) else np.zeros(len(values), bool)
        order = np.argsort(place[known], kind="stable")
        return place[known][order], owner[known][order]

    (left_place, left_owner), (right_place, right_owner) = cells(left), cells(right)
    for start in range(0, len(shared), width):
        size = min(width, len(shared) - start)
        dense = []
        for place, owner, rows in ((left_place, left_owner, len(left)), (right_place, right_owner, len(right))):
            a, b = np.searchsorted(place, [start, start + size])
            matrix = np.zeros((rows, size), np.float32)
            matrix[owner[a:b], place[a:b] - start] = 1
            dense.append(matrix)
        out += dense[0] @ dense[1].T
    return out


def _earlier_buckets(buckets: pd.Series, bucket: int, filler: int) -> np.ndarray:
    """Array of texts by the buckets below ``bucket`` that they are in, padded with ``filler``."""
    earlier = [x[x < bucket] for x in buckets]
    out = np.full((len(earlier), max(map(len, earlier))), filler, np.int64)
    for row, found in zip(out, earlier):
        row[: len(found)] = found
    return out


def _met_before(left: pd.Series, right: pd.Series, bucket: int) -> np.ndarray:
    """Which pairs share a smaller bucket, where they are compared as well."""
    met = np.zeros((len(left), len(right)), bool)
    for a in _earlier_buckets(left, bucket, -1).T:
        for b in _earlier_buckets(right, bucket, -2).T:
            met |= (a[:, None] == b[None, :]) & (a[:, None] != -1)
    return met


def _near_centre(similarity: float):
    """The texts of a part of a bucket that are near the centre of the rows marked ``decides``, and the centre's hash."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        deciding = [np.frombuffer(x, np.uint64) for x in rows["shingles"][rows["decides"]]]
        values, counts = np.unique(np.concatenate(deciding or [np.zeros(0, np.uint64)]), return_counts=True)
        centre = values[2 * counts > len(deciding)]
        rows = rows[rows["at_home"]]
        sizes = rows["shingles"].map(len).to_numpy(np.int64) // 8
        common = np.array([np.isin(np.frombuffer(x, np.uint64), centre).sum() for x in rows["shingles"]], np.int64)
        near = common >= (1 + similarity) / 2 * (sizes + len(centre) - common)
        found = rows.loc[near, ["text_id", "copies"]]
        return found.assign(centre=xxhash.xxh3_128_digest(centre))

    return run


def _clusters(places: DataFrame, source: DataFrame, similarity: float) -> DataFrame:
    """(text_id, copies, cluster, cluster_copies): texts of large buckets that are all linked to each other.

    ``cluster`` is the smallest text of the cluster. A text is compared with the
    centre of its largest bucket only; equal centres make one cluster.
    """
    large = F.filter("places", lambda p: p["size"] > BLOCK_TEXTS)
    crowded = places.select("text_id", "copies", large.alias("places")).where(F.size("places") > 0)
    texts = join_measured(source, crowded, "text_id").select("text_id", "copies", "places", "text")
    sets = texts.mapInArrow(_shingle_sets, SETS)
    home = F.array_max(F.transform("places", lambda p: F.struct(p["size"], p["bucket"])))["bucket"]
    in_bucket = sets.select("text_id", "copies", "shingles", home.alias("home"), F.explode("places").alias("place"))
    size, bucket = F.col("place.size"), F.col("place.bucket")
    parts = F.ceil(size / PART_TEXTS)
    own_part = F.pmod(F.xxhash64("text_id"), parts)
    chosen = in_bucket.withColumn("decides", F.pmod(F.xxhash64("text_id", bucket), F.ceil(size / CENTRE_TEXTS)) == 0)
    in_part = chosen.where(F.col("decides") | (F.col("home") == bucket)).withColumn(
        "part", F.explode(F.when(F.col("decides"), F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(own_part)))
    )
    in_part = in_part.withColumn("at_home", (F.col("home") == bucket) & (F.col("part") == own_part))
    near = in_part.groupBy(bucket.alias("bucket"), "part").applyInPandas(
        _near_centre(similarity), "text_id long, copies long, centre binary"
    )
    near = reliable_checkpoint(near)
    clusters = near.groupBy("centre").agg(F.min("text_id").alias("cluster"), F.sum("copies").alias("cluster_copies"))
    return join_measured(near, clusters, "centre").drop("centre")


def _places_by_cluster(places: DataFrame, clusters: DataFrame) -> DataFrame:
    """``places`` with each text's cluster, its own id if it has none, and what is known of the buckets' largest clusters.

    ``inside`` is the number of a bucket's texts in its largest cluster, and
    ``member`` tells whether the text is one of them.
    """
    placed = join_measured(places, clusters.select("text_id", "cluster"), "text_id", "left")
    placed = placed.select("text_id", "copies", "cluster", F.explode("places").alias("place"))
    placed = placed.select("text_id", "copies", "cluster", "place.*")
    sizes = placed.where(F.col("cluster").isNotNull() & (F.col("size") > BLOCK_TEXTS)).groupBy("bucket", "cluster").count()
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("count", "cluster")).alias("largest"))
    placed = join_measured(placed, largest, "bucket", "left")
    place = F.struct(
        "bucket",
        "size",
        F.coalesce("largest.count", F.lit(0)).alias("inside"),
        F.coalesce(F.col("cluster") == F.col("largest.cluster"), F.lit(False)).alias("member"),
    )
    return placed.groupBy("text_id", "copies", F.coalesce("cluster", "text_id").alias("cluster")).agg(
        F.collect_list(place).alias("places")
    )


def _compare_blocks(similarity: float):
    """Compare two blocks of a bucket, or one with itself if both numbers are equal.

    Pairs of one cluster are known to be linked and don't count here.
    Returns for each text with a link here the number of documents it is linked
    to, and the smallest text it is joined to by links of these blocks.
    """

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bucket, low, high = key
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        texts, copies, clusters = (rows[c].to_numpy() for c in ("text_id", "copies", "cluster"))
        left, right = (np.flatnonzero(rows["block"] == x) for x in (low, high))
        if len(left) == 0 or len(right) == 0 or len(rows) == 1:
            return pd.DataFrame({"text_id": [], "links": [], "linked_to": []}, dtype="int64")
        common = _intersections([sets[i] for i in left], [sets[i] for i in right]).astype(np.float64)
        union = sizes[left][:, None] + sizes[right][None, :] - common
        linked = common >= similarity * union - 1e-9
        linked &= ~_met_before(rows["buckets"].iloc[left], rows["buckets"].iloc[right], bucket)
        linked &= clusters[left][:, None] != clusters[right][None, :]
        links = np.zeros(len(rows), np.int64)
        links[left] += linked @ copies[right]
        if low != high:
            links[right] += copies[left] @ linked
        a, b = np.nonzero(linked)
        a, b, smallest, before = left[a], right[b], texts.copy(), None
        while before is None or (before != smallest).any():
            before = smallest.copy()
            np.minimum.at(smallest, a, smallest[b])
            np.minimum.at(smallest, b, smallest[a])
        return pd.DataFrame({"text_id": texts, "links": links, "linked_to": smallest})[links > 0]

    return run


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at the smallest of the node and its neighbours."""
    both = edges.union(edges.select("other", "node"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of these."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    below = edges.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return below.union(least.withColumnRenamed("least", "other")).where("node <> other").distinct()


def connected_groups(edges: DataFrame) -> DataFrame:
    """(node, other) for each node of a group but its smallest, ``other`` being that smallest node.

    ``edges`` has the same two columns, in any direction. The two steps repeat
    until nothing changes; the number of rounds grows slowly with the length of
    the longest chain of links. All rounds stay distributed.
    """
    larger, smaller = F.greatest("node", "other"), F.least("node", "other")
    edges = edges.where("node <> other").select(larger.alias("node"), smaller.alias("other")).distinct()
    state = None
    while True:
        edges = reliable_checkpoint(_to_smallest_below(_to_smallest_neighbour(edges)))
        before, state = state, edges.agg(F.count("node"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return edges


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """One row per document: its id, ``class_id``, ``n_links`` and ``copies``.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word shingles is at least ``similarity``; case and punctuation don't
    matter. ``n_links`` counts a document's links and ``copies`` the documents
    with exactly its set, itself included. ``class_id`` is the smallest id among
    all documents it is joined to by links, its own if there are none.

    Ids are unique whole numbers. A text of fewer than five words is one shingle.
    A null text or one without words is linked to nothing. Rows without an id
    have no class. Other columns are ignored; an empty table gives no rows.
    Pairs at exactly ``similarity`` are found with probability ``recall``, and
    closer ones more surely.
    """
    bands, rows = choose_bands(similarity, recall)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = reliable_checkpoint(
        source.mapInArrow(_signatures(bands, rows), "id long, text_key binary, bands array<long>")
    )
    texts = signed.where("id is not null and text_key is not null").groupBy("text_key").agg(
        F.min(F.struct("id", "bands")).alias("first"), F.count("id").alias("copies")
    )
    texts = texts.select("text_key", "copies", F.col("first.id").alias("text_id"), F.col("first.bands").alias("bands"))

    in_band = texts.select("text_id", "copies", F.explode("bands").alias("bucket"))
    buckets = in_band.groupBy("bucket").agg(
        F.count("text_id").alias("size"),
        F.bit_xor(F.xxhash64("text_id")).alias("members"),
        F.bit_xor(F.xxhash64(F.lit("again"), "text_id")).alias("members_again"),
    )
    different = buckets.where("size > 1").groupBy("size", "members", "members_again").agg(F.min("bucket").alias("bucket"))
    places = in_band.join(different.select("bucket", "size"), "bucket").groupBy("text_id", "copies").agg(
        F.collect_list(F.struct("bucket", "size")).alias("places")
    )
    places, by_text = reliable_checkpoint(places), source.withColumnRenamed("id", "text_id")
    clusters = reliable_checkpoint(_clusters(places, by_text, similarity))

    to_compare = _places_by_cluster(places, clusters).join(by_text, "text_id")
    sets = to_compare.select("text_id", "copies", "cluster", "places", "text").mapInArrow(
        _shingle_sets,
        "text_id long, copies long, cluster long, "
        "places array<struct<bucket: long, size: long, inside: long, member: boolean>>, shingles binary",
    )
    in_bucket = sets.select(
        "text_id", "copies", "cluster", "shingles", F.col("places.bucket").alias("buckets"), F.explode("places").alias("place")
    )
    # The blocks of the largest cluster come after the others and aren't compared with each other.
    member, of_texts = F.col("place.member"), F.xxhash64("text_id")
    outer = F.ceil((F.col("place.size") - F.col("place.inside")) / BLOCK_TEXTS)
    inner = F.ceil(F.col("place.inside") / BLOCK_TEXTS)
    block = F.when(member, outer + F.pmod(of_texts, F.greatest(inner, F.lit(1)))).otherwise(
        F.pmod(of_texts, F.greatest(outer, F.lit(1)))
    )
    others = F.when(member, outer).otherwise(outer + inner)
    with_other = in_bucket.withColumn("block", block).where(others > 0).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(others, F.lit(1)) - 1))
    )
    compared = with_other.groupBy(
        F.col("place.bucket").alias("bucket"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    ).applyInPandas(_compare_blocks(similarity), "text_id long, links long, linked_to long")
    in_cluster = clusters.select("text_id", (F.col("cluster_copies") - F.col("copies")).alias("links"), "cluster")
    compared = reliable_checkpoint(compared.union(in_cluster))

    links = compared.groupBy("text_id").agg(F.sum("links").alias("links"))
    groups = connected_groups(compared.select(F.col("text_id").alias("node"), F.col("linked_to").alias("other")))
    of_text = (
        texts.select("text_key", "text_id", "copies")
        .join(links, "text_id", "left")
        .join(groups.select(F.col("node").alias("text_id"), F.col("other").alias("group")), "text_id", "left")
    )
    return signed.select("id", "text_key").join(of_text, "text_key", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNotNull(), F.coalesce("group", "text_id", "id")).alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )
