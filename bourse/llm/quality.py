"""Document quality by co-training two classifiers on separate views.

One classifier sees only the text, the other only the page's metadata (source,
language and length). In each round, each labels the documents it is surest about,
among all those without a known label, and the other learns from them. In the end
the scores of both are calibrated on labelled documents and combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.features import blocks, mix, word_hashes
from bourse.llm.labelled import choose_labels
from bourse.llm.logistic import fit_logistic, sigmoid, with_constant
from bourse.session import materialize

LABELLED_ROWS = 20_000
ROUNDS = 4
TAKEN_EACH_ROUND = 500  # at most, for each view and label
SURE = 0.95
LOOKS = 9  # columns of the text view that describe what the writing looks like
WORD_SLOTS = 128
METADATA_SLOTS = 32
VIEWS = "text_view array<float>, metadata_view array<float>"


def word_view(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What the texts say: their words and pairs of neighbouring words, hashed into ``WORD_SLOTS`` columns each.

    Texts of any length are equally long vectors.
    """
    texts = len(starts) - 1
    owners = np.repeat(np.arange(texts), np.diff(starts))
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    inside = owners[:-1] == owners[1:]
    views = []
    for values, rows in ((hashes, owners), (pairs[inside], owners[:-1][inside])):
        slots = rows * WORD_SLOTS + (values % np.uint64(WORD_SLOTS)).astype(np.int64)
        signs = (values >> np.uint64(63)).astype(float) * 2 - 1
        sums = np.bincount(slots, signs, texts * WORD_SLOTS).reshape(texts, WORD_SLOTS)
        views.append(sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1))
    return np.hstack(views)


def text_view(texts: list[str]) -> np.ndarray:
    """The words of the texts, and what the writing looks like: kinds of characters, word and line lengths, repetition."""
    rows = np.zeros((len(texts), LOOKS + 2 * WORD_SLOTS), np.float32)
    for a, b in blocks(texts):
        hashes, starts = word_hashes(texts[a:b])
        rows[a:b, LOOKS:] = word_view(hashes, starts)
        for i, text in enumerate(texts[a:b]):
            words, size = hashes[starts[i] : starts[i + 1]], max(len(text), 1)
            ascii_bytes = np.frombuffer(text.encode("utf-8"), np.uint8)
            kinds = np.bincount(ascii_bytes, minlength=256) / max(len(ascii_bytes), 1)
            spaces, lines = kinds[32], text.count("\n") + 1
            digits, upper, letters = kinds[48:58].sum(), kinds[65:91].sum(), kinds[97:123].sum() + kinds[128:].sum()
            punctuation = kinds[[33, 44, 46, 58, 59, 63]].sum()
            rows[a + i, :LOOKS] = (
                letters, digits, upper, punctuation, 1 - letters - digits - upper - punctuation - spaces - kinds[10],
                len(np.unique(words)) / max(len(words), 1), np.log1p(len(words)), np.log1p(size / max(len(words), 1)), np.log1p(size / lines),
            )
    return rows


def metadata_view(sources: list, langs: list, sizes: list[int]) -> np.ndarray:
    """Where the page comes from and how long it is. Sources and languages share ``METADATA_SLOTS`` columns by hash."""
    rows = np.zeros((len(sources), METADATA_SLOTS + 2), np.float32)
    for name, values in (("source", sources), ("lang", langs)):
        slots = [zlib.crc32(f"{name} {value}".encode("utf-8", "replace")) % METADATA_SLOTS for value in values]
        rows[np.arange(len(rows)), slots] += 1
    rows[:, -2] = np.log1p(sizes)
    rows[:, -1] = rows[:, -2] ** 2 / 10
    return rows


@dataclass(frozen=True)
class View:
    """A logistic classifier on scaled features, with the slope and offset that calibrate it."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        raw = with_constant((features - self.mean) / self.scale) @ self.weights
        return with_constant(raw[:, None]) @ self.calibration


@dataclass(frozen=True)
class QualityModel:
    text: View
    metadata: View
    combination: np.ndarray


def surest_rows(described: DataFrame, classifiers: list[tuple[np.ndarray, np.ndarray, np.ndarray]], taken: int) -> DataFrame:
    """The rows of ``described`` that each classifier is surest about: at most ``taken`` for each classifier and label.

    ``classifiers`` holds the mean, scale and weights for each view. All rows are
    scored. They are spread over ``taken`` groups by a hash of the text features, and
    the surest row of each group is returned, so that copies of one text count once.
    A task passes on no more rows than the result may have.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int, int], tuple] = {}
        for batch in batches:
            views = [_matrix(batch.column(i)) for i in range(2)]
            bits = np.ascontiguousarray(views[0]).view(np.uint32).astype(np.uint64)
            keys = mix((mix(bits + np.arange(bits.shape[1], dtype=np.uint64)[None, :] * np.uint64(1 << 32))).sum(axis=1, dtype=np.uint64))
            for teacher, (view, (mean, scale, weights)) in enumerate(zip(views, classifiers)):
                scores = sigmoid(with_constant((view - mean) / scale) @ weights)
                sureness = np.maximum(scores, 1 - scores)
                for i in np.flatnonzero(sureness >= SURE):
                    place = (teacher, int(scores[i] >= 0.5), int(keys[i] % np.uint64(taken)))
                    rank = (float(sureness[i]), int(keys[i] >> np.uint64(1)))
                    if place not in best or rank > best[place][0]:
                        best[place] = (rank, views[0][i].copy(), views[1][i].copy())
        if best:
            teachers, labels, groups = (pa.array(c, pa.int32()) for c in zip(*best))
            ranks, texts, metadata = zip(*best.values())
            rank = pa.StructArray.from_arrays([pa.array(c) for c in zip(*ranks)], ["sureness", "key"])
            yield pa.record_batch(
                [teachers, labels, groups, rank, _lists(np.array(texts)), _lists(np.array(metadata))],
                ["teacher", "label", "part", "rank", "text_view", "metadata_view"],
            )

    schema = f"teacher int, label int, part int, rank struct<sureness: double, key: bigint>, {VIEWS}"
    chosen = described.select("text_view", "metadata_view").mapInArrow(choose, schema)
    return chosen.groupBy("teacher", "label", "part").agg(
        F.max_by(F.struct("text_view", "metadata_view"), "rank").alias("views")
    ).select("teacher", "label", "views.*")


def co_train(labelled: tuple[np.ndarray, np.ndarray], labels: np.ndarray, unlabelled: DataFrame) -> QualityModel:
    """Train both views on ``labelled``, the text features and the metadata features, and on ``unlabelled`` rows of both.

    A third of the labelled rows is kept back to calibrate and combine the views.
    Each round chooses anew what the views teach each other, and more than the last.
    """
    kept_back = np.arange(len(labels)) % 3 == 0
    mean = [x.mean(axis=0) if len(x) else np.zeros(x.shape[1]) for x in labelled]
    scale = [np.maximum(x.std(axis=0), 1e-3) if len(x) else np.ones(x.shape[1]) for x in labelled]
    scale[0][LOOKS:] *= np.sqrt(2 * WORD_SLOTS)  # all words together weigh as much as one other column

    def fit(view: int, taught: np.ndarray, taught_labels: np.ndarray) -> np.ndarray:
        x = (np.vstack([labelled[view][~kept_back], taught]) - mean[view]) / scale[view]
        return fit_logistic(x, np.concatenate([labels[~kept_back], taught_labels]))

    weights = [fit(view, labelled[view][:0], labels[:0]) for view in range(2)]
    for number in range(1, ROUNDS + 1 if len(labels) else 1):
        chosen = surest_rows(unlabelled, list(zip(mean, scale, weights)), TAKEN_EACH_ROUND * number // ROUNDS)
        views, found = _collect(chosen, "teacher", "label")
        weights = [fit(view, views[view][found[0] != view], found[1][found[0] != view]) for view in range(2)]

    views = []
    for x, m, s, w in zip(labelled, mean, scale, weights):
        raw = with_constant((x[kept_back] - m) / s) @ w
        views.append(View(m, s, w, fit_logistic(raw[:, None], labels[kept_back], ridge=0.01)))
    both = np.column_stack([view.logits(x[kept_back]) for view, x in zip(views, labelled)])
    return QualityModel(*views, fit_logistic(both, labels[kept_back], ridge=0.01))


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Both views of a batch whose first columns are text, source and language."""
    texts, sources, langs = (batch.column(i).to_pylist() for i in range(3))
    texts = [t or "" for t in texts]
    return text_view(texts), metadata_view(sources, langs, [len(t) for t in texts])


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(matrix.ravel(), pa.float32()))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1 if len(lists) else 0)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch.column(3), *map(_lists, _views(batch))], ["id", "text_view", "metadata_view"])


def _collect(rows: DataFrame, *numbers: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Both views of a bounded number of rows, and their columns ``numbers``, in an order that doesn't depend on the run."""
    found = rows.select("text_view", "metadata_view", *numbers).orderBy(*numbers, F.xxhash64("text_view", "metadata_view")).toArrow()
    widths = text_view([]).shape[1], metadata_view([], [], []).shape[1]
    views = [found[i].combine_chunks().flatten().to_numpy().reshape(-1, w) for i, w in enumerate(widths)]
    return views, [found[c].to_numpy().astype(float) for c in numbers]


def _standard(docs: DataFrame, id_col: str) -> DataFrame:
    columns = [F.col(c).cast("string").alias(c) for c in ("text", "source", "lang")]
    return docs.select(*columns, F.col(id_col).alias("id"))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> QualityModel:
    """Co-train on about ``LABELLED_ROWS`` labelled documents, or all if there are fewer, and on all others.

    ``docs`` has the columns text, source and lang; ``labels`` has ids and labels
    of 0 or 1. Null labels count as missing. Repeated rows count each time among
    the labelled documents and once among the others. The features of all documents
    are written once and read in each round.
    """
    rows = _standard(docs, id_col)
    id_type = rows.schema["id"].dataType.simpleString()
    described = materialize(rows.mapInArrow(_describe, f"id {id_type}, {VIEWS}"), "quality-features")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    known = choose_labels(known, LABELLED_ROWS, "id")
    views, (known_labels,) = _collect(described.join(known, "id"), "label")
    return co_train((views[0], views[1]), known_labels, described.join(known, "id", "left_anti"))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``score``, ``text_score`` and ``metadata_score`` from 0 to 1.

    Null texts count as empty ones; a null source or language is a value of its own.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, metadata = _views(batch)
            logits = np.column_stack([model.text.logits(text), model.metadata.logits(metadata)])
            combined = sigmoid(with_constant(logits) @ model.combination)
            yield pa.record_batch(
                [batch.column(3), combined, sigmoid(logits[:, 0]), sigmoid(logits[:, 1])],
                [id_col, "score", "text_score", "metadata_score"],
            )

    rows = _standard(docs, id_col)
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"`{id_col}` {id_type}, score double, text_score double, metadata_score double")
