"""Removes passages of 100 bytes and more that occurred before, in any document.

A full suffix array of a large corpus would have to move every suffix. Here
only suffixes that can have an equal start elsewhere are sorted:

1. Every string of 100 bytes has an *anchor*, its part of 24 bytes with the
   smallest hash. Equal strings have equal anchors at the same place, and about
   40 neighbouring strings share one, so anchors are few.
2. Only the strings around anchors that occur more than once are cut out, and
   meet by anchor. Of pieces that repeat whole within a task only the earliest is
   sent, so that a passage of a third of all documents doesn't fill one task.
3. There the strings are ordered by deep-shallow sorting. A multikey quicksort
   takes them apart to a shallow depth, eight bytes at a time. Groups that still
   agree have long common prefixes; a blind trie, which branches only where two
   members first differ, orders those.
4. Of equal strings, the earliest keeps its bytes and the others lose theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.features import blocks, hash_powers, mix
from bourse.llm.remembered import Remembered

LENGTH = 100
ANCHOR = 24
SHALLOW_DEPTH = 24
SORTED_BYTES = 1 << 23
REMEMBERED_BYTES = 1 << 25


def anchored_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same anchor.

    Returns each run's text, the start of its first string in the text, the
    number of strings and the hash of the anchor.
    """
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    strings = len(data) - LENGTH + 1
    if strings < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    powers, inverses = hash_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    grams = len(data) - ANCHOR + 1
    hashes = mix((sums[ANCHOR:] - sums[:grams]) * inverses[:grams])
    # The upper half of each value is a hash and the lower half its place, so the smallest value tells the first place.
    smallest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(grams, dtype=np.uint64)
    width, wanted = 1, LENGTH - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    anchors = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.searchsorted(ends, np.arange(strings), side="right")
    inside = np.flatnonzero(np.arange(strings) + LENGTH <= ends[owner])
    if len(inside) == 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    first = np.flatnonzero(np.concatenate([[True], np.diff(anchors[inside]) != 0]))
    counts = np.diff(np.append(first, len(inside)))
    starts = inside[first]
    return owner[starts], starts - (ends - [len(t) for t in texts])[owner[starts]], counts, hashes[anchors[starts]]


def equal_strings(data: np.ndarray, places: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of ``length`` bytes at ``places`` and number the groups of equal ones.

    Returns the places in sorted order, as indexes into ``places``, and the
    group of each. Strings without an equal are left out.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    order, group = np.arange(len(places)), np.zeros(len(places), np.int64)

    def split(order: np.ndarray, group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort each group by a key, make groups of equal keys and drop groups of one."""
        by_key = np.lexsort((key, group))
        order, group, key = order[by_key], group[by_key], key[by_key]
        border = np.ones(len(order) + 1, bool)
        border[1:-1] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        kept = ~(border[:-1] & border[1:])
        return order[kept], np.cumsum(border[:-1])[kept], by_key[kept]

    for depth in range(0, SHALLOW_DEPTH, 8):
        at = places[order] + depth
        key = np.zeros(len(at), np.uint64)
        for k in range(8):
            key = key << np.uint64(8) | padded[at + k]
        order, group, _ = split(order, group, key)

    # Blind tries of all remaining groups, a level at a time: a member branches off where it first differs from the
    # first member of its group. Members that never do are equal.
    done_order, done_group, numbered = [], [], 0
    while len(order):
        pivot = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        pivot = np.repeat(pivot, np.diff(np.append(pivot, len(order))))
        differs = np.full(len(order), length)
        for a in range(0, len(order), 1 << 16):
            rows = slice(a, a + (1 << 16))
            depths = np.arange(SHALLOW_DEPTH, length)
            unequal = data[places[order[rows]][:, None] + depths] != data[places[order[pivot[rows]]][:, None] + depths]
            found = unequal.any(axis=1)
            differs[rows][found] = SHALLOW_DEPTH + unequal[found].argmax(axis=1)
        equal = differs == length
        numbers = np.unique(group[equal], return_inverse=True)[1]
        done_order.append(order[equal])
        done_group.append(numbered + numbers)
        numbered += len(np.unique(numbers))
        order, group, differs = order[~equal], group[~equal], differs[~equal]
        branch = differs.astype(np.uint64) << np.uint64(8) | padded[places[order] + differs]
        order, group, _ = split(order, group, branch)
    found = np.concatenate(done_order or [np.zeros(0, np.int64)]), np.concatenate(done_group or [np.zeros(0, np.int64)])
    repeated = np.bincount(found[1], minlength=1)[found[1]] > 1 if len(found[1]) else np.zeros(0, bool)
    return found[0][repeated], found[1][repeated]


def _later_strings(rows: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
    """(id, start, end) of bytes covered by strings that start earlier among ``rows`` of (id, start, piece of text)."""
    earliest: dict[bytes, tuple[int, int]] = {}
    for doc, start, piece in sorted(rows, key=lambda r: r[:2]):
        if piece in earliest:  # the whole piece occurred before
            yield doc, start, start + len(piece)
        else:
            earliest[piece] = doc, start
    pieces = list(earliest)
    counts = np.array([len(p) - LENGTH + 1 for p in pieces])
    offsets = np.cumsum([0, *map(len, pieces)])[:-1]
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    owner = np.repeat(np.arange(len(pieces)), counts)
    order, group = equal_strings(np.frombuffer(b"".join(pieces), np.uint8), offsets[owner] + within)
    # Pieces are in ascending order of their places, so the first string of a group is the earliest.
    by_group = np.lexsort((order, group))
    order, group = order[by_group], group[by_group]
    later = np.sort(order[1:][group[1:] == group[:-1]])
    borders = np.flatnonzero((np.diff(later) != 1) | (np.diff(owner[later]) != 0)) + 1 if len(later) else []
    for run in np.split(later, borders) if len(later) else []:
        doc, start = earliest[pieces[owner[run[0]]]]
        yield doc, int(start + within[run[0]]), int(start + within[run[-1]] + LENGTH)


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(), _texts(batch.column(1))
        for a, b in blocks(texts):
            owner, _, _, hashes = anchored_runs(texts[a:b])
            yield pa.record_batch([hashes.view(np.int64), ids[a:b][owner]], ["anchor", "id"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each repeated anchor; the third column lists the repeated anchors of a document.

    A piece of which this task has sent an equal, earlier one is null: all its
    bytes are known to repeat. Its row has the id in place of the anchor, as it
    needn't meet the others.
    """
    place = (0, 0)
    sent = Remembered(lambda piece: place, REMEMBERED_BYTES)
    for batch in batches:
        ids, texts, lists = batch.column(0).to_numpy(), _texts(batch.column(1)), batch.column(2)
        for a, b in blocks(texts):
            owner, starts, counts, hashes = anchored_runs(texts[a:b])
            repeated = np.flatnonzero(np.isin(hashes.view(np.int64), lists[a:b].flatten().to_numpy()))
            owner, starts, counts, anchors = owner[repeated], starts[repeated], counts[repeated], hashes[repeated].view(np.int64)
            docs, ends = ids[a:b][owner], starts + counts + LENGTH - 1
            pieces: list[bytes | None] = []
            for text, *place, end in zip(owner.tolist(), docs.tolist(), starts.tolist(), ends.tolist()):
                place = tuple(place)
                piece = texts[a + text][place[1] : end]
                pieces.append(None if sent[piece] < place else piece)
            pieces = pa.array(pieces, pa.binary())
            anchors = np.where(pieces.is_null().to_numpy(zero_copy_only=False), docs, anchors)
            yield pa.record_batch([anchors, docs, starts, ends, pieces], ["anchor", "id", "start", "end", "piece"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the pieces of each anchor; they arrive next to each other. Null pieces are known to repeat."""
    waiting: list[tuple[int, int, bytes]] = []
    size, last = 0, None

    def result() -> pa.RecordBatch:
        found = np.array(list(_later_strings(waiting)), np.int64).reshape(-1, 3)
        return pa.record_batch([found[:, 0].copy(), found[:, 1].copy(), found[:, 2].copy()], ["id", "start", "end"])

    for batch in batches:
        known = batch.column("piece").is_null()
        yield batch.filter(known).select(["id", "start", "end"])
        columns = [c.to_pylist() for c in batch.filter(pc.invert(known)).select(["anchor", "id", "start", "piece"]).columns]
        for anchor, doc, start, piece in zip(*columns):
            if size > SORTED_BYTES and anchor != last:
                yield result()
                waiting, size = [], 0
            waiting.append((doc, start, piece))
            size, last = size + len(piece), anchor
    if waiting:
        yield result()


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
    for batch in batches:
        rows = []
        for doc, text, spans in zip(batch.column(0).to_pylist(), _texts(batch.column(1)), batch.column(2).to_pylist()):
            kept, at, n_spans = [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                if start > at or n_spans == 0:
                    kept.append(text[at:start])
                    n_spans += 1
                at = max(at, end)
            kept = b"".join([*kept, text[at:]])
            rows.append((doc, len(text), len(text) - len(kept), n_spans, kept))
        types = [pa.int64()] * 4 + [pa.binary()]
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)], names)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document without the passages that occurred before.

    Columns: the id, ``n_bytes`` of the UTF-8 text, ``n_removed`` bytes,
    ``n_spans`` removed runs and ``kept``, the remaining bytes. A byte is removed
    if a string of ``LENGTH`` bytes covers it that also starts earlier: in a
    document with a smaller id, or earlier in the same one. The input texts
    decide, not what is left of them.

    Ids are unique whole numbers; rows without one are left out. A null text
    counts as an empty one. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    anchors = source.mapInArrow(_anchors, "anchor long, id long")
    repeated = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    of_document = anchors.join(repeated, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    # In order of ids, so that a task that runs again sends the same pieces.
    to_cut = source.join(of_document, "id").select("id", "text", "anchors").sortWithinPartitions("id")
    pieces = to_cut.mapInArrow(_pieces, "anchor long, id long, start long, end long, piece binary")
    together = pieces.repartition("anchor").sortWithinPartitions("anchor")
    spans = together.mapInArrow(_removed, "id long, start long, end long")
    by_document = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    # Both joins of the texts are by id within one plan, so Spark moves the texts once.
    joined = source.join(by_document, "id", "left").select("id", "text", "spans")
    kept = joined.mapInArrow(_remaining, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumnRenamed("id", id_col)
