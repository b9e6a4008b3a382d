"""Finds passages that repeat themselves, such as a sentence copied over and over, and keeps one copy.

A run is a stretch of words with a period: words that far apart are the same.
It counts if it holds its period three times and has ``SHORTEST_RUN`` words.

The runs of a text come from its dictionary of basic factors, which names every
part of 1, 2, 4, 8, ... words so that equal parts have equal names:

1. The names of one length, taken in pairs, give those of twice the length. Only
   parts that occur again in the same text are carried on, so ordinary prose
   drops out after a few words.
2. Each part looks for its next occurrence within its own length. Inside a run
   these occurrences form an arithmetic progression, whose step is the period.
3. Neighbouring parts with the same step belong to one run, which reaches from
   the first part to the end of the last one's next occurrence. Each period is
   taken from one length only, the first that isn't shorter, so no run comes twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.features import blocks

SHORTEST_RUN = 24
REPETITIONS = 3
FIRST_LENGTH = 8  # with the periods up to it, a part and its next occurrence fit into the shortest run
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _named(at: np.ndarray, keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name the parts at the places ``at`` by their keys.

    Returns the names by place (-1 for a part that occurs once), the places of
    parts that occur again and the distances to their next occurrences.
    """
    order = np.argsort(keys, kind="stable")
    at, keys = at[order], keys[order]
    again = keys[1:] == keys[:-1]
    names = np.full(size, -1)
    repeated = np.zeros(len(at), bool)
    repeated[1:] |= again
    repeated[:-1] |= again
    names[at[repeated]] = np.cumsum(np.concatenate([[0], ~again]))[repeated] if len(at) else 0
    return names, at[:-1][again], (at[1:] - at[:-1])[again]


def find_runs(texts: list[list[bytes]]) -> np.ndarray:
    """The runs of all texts, given as lists of words: rows of text number, start, length and period, in that order."""
    sizes = np.array([len(words) for words in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1  # a place without a word follows each text
    numbers = defaultdict(count().__next__)
    words = np.fromiter((numbers[word] for text in texts for word in text), np.int64, sizes.sum())
    owner = np.repeat(np.arange(len(texts)), sizes)
    at, size = np.arange(len(words)) + owner, len(words) + len(texts)
    names, places, steps = _named(at, owner * max(len(numbers), 1) + words, size)
    found, length = [np.zeros((0, 3), np.int64)], 1
    while len(places):
        at = np.flatnonzero((names[:-length] >= 0) & (names[length:] >= 0)) if length < size else places[:0]
        names, places, steps = _named(at, names[at] * size + names[at + length], size)
        length *= 2
        if length < FIRST_LENGTH:
            continue
        near = (steps <= length) & ((steps > length // 2) | (length == FIRST_LENGTH))
        by_place = np.argsort(places[near])
        first, step = places[near][by_place], steps[near][by_place]
        borders = np.flatnonzero((np.diff(first, prepend=-2) != 1) | (np.diff(step, prepend=-1) != 0))
        last = np.append(borders[1:], len(first))[: len(borders)] - 1
        found.append(np.column_stack([first[borders], first[last] + length + step[last] - first[borders], step[borders]]))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(SHORTEST_RUN, REPETITIONS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    return np.column_stack([text, runs[:, 0] - starts[text], runs[:, 1:]])


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those of a run after its first period."""
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            kept[start + period : start + length] = False
        words = compress(words, kept.tolist())
    return b" ".join(words)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``runs`` and ``collapsed``, the text with one copy of what each run repeats.

    ``runs`` lists start (a word's number from 0), length and period in words, by
    start and then period. Words lie between ASCII white space and compare
    exactly. In ``collapsed`` a single space stands between words.

    A null or empty text has no runs and an empty result. Repeated rows give
    repeated rows, null ids stay null and other columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            for a, b in blocks(texts):
                words = [t.split() for t in texts[a:b]]
                runs = find_runs(words)
                borders = np.searchsorted(runs[:, 0], np.arange(b - a + 1))
                collapsed = [_collapse(w, runs[i:j, 1:]) for w, i, j in zip(words, borders, borders[1:])]
                fields = pa.StructArray.from_arrays([runs[:, k].copy() for k in (1, 2, 3)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(borders.astype(np.int32), fields)
                yield pa.record_batch(
                    [batch.column(0).slice(a, b - a), lists, pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["id", "runs", "collapsed"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(collapse, f"id {id_type}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)


def _strongest_first(a: Column, b: Column) -> Column:
    """Orders runs by descending length over period, compared without division, then start, then period."""
    stronger = b["length"] * a["period"] - a["length"] * b["period"]
    order = F.when(stronger != 0, stronger).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
    return F.signum(order).cast("int")


def summarize_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """A short row for each of ``collapse_runs``: how many runs, the strongest one, and checksums of the runs and the text.

    The strongest run holds its period most often; on a tie the first, then the
    one with the smaller period. ``exponent_milli`` is that number in thousandths.
    """
    best = F.array_sort("runs", _strongest_first)
    ranked = found.select(id_col, "runs", "collapsed", F.when(F.size("runs") > 0, best[0]).alias("best"))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    lines = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    return ranked.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
