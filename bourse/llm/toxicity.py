"""Toxicity scores that see through disguised spelling.

Writers hide insults with digits and signs for letters, repeated letters and
gaps between letters. Such words are read as the output of a noisy channel: a
lattice holds the letters that each character may stand for, and a Viterbi
search picks the word that a character language model of the corpus finds most
likely. The document is then scored with the restored words added.

The language model counts letter trigrams over all texts. Word weights compare
in how many toxic and other labelled documents a word or its beginning occurs.
"""

from __future__ import annotations

import functools
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.features import blocks, letter_ngrams, word_hashes
from bourse.llm.logistic import fit_logistic, sigmoid, with_constant

# Letters that a digit or sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
FILLERS = "-_.*~'^"
DISGUISED = re.compile(
    "[" + re.escape("".join(LOOKALIKES)) + r"]|[^\W\d_][" + re.escape(FILLERS) + r"]+[^\W\d_]|(\w)\1"
)
REPEATED = re.compile(r"(.)\1+")
LONG_RUN = re.compile(r"(.)\1{2,}")
SPACED_LETTERS = re.compile(r"(?<!\w)[^\W\d_](?:[ .*_-]{1,2}[\w@$!](?!\w)){2,}")
GAPS = " .*_-"

TRIGRAMS_KEPT = 100_000
PREFIXES = (None, 4, 5)
COUNTED_AT_ONCE = 1 << 21
PRIOR_DOCUMENTS = 10.0
STRONG_WEIGHT = 3.0
LABELLED_ROWS = 20_000
REMEMBERED_WORDS = 300_000


@dataclass(frozen=True)
class LetterModel:
    """Log-probability of a letter after two others; a space is the gap between words."""

    counts: dict[str, int]

    @functools.cached_property
    def _after(self) -> dict[str, int]:
        after: dict[str, int] = defaultdict(int)
        for trigram, n in self.counts.items():
            after[trigram[:2]] += n
        return after

    @functools.cached_property
    def log_probabilities(self) -> "LogProbabilities":
        return LogProbabilities(self.counts, self._after)

    @functools.cached_property
    def runs(self) -> "Runs":
        return Runs(self.log_probabilities)


class LogProbabilities(dict):
    """Maps a trigram to the log-probability of its last letter after the other two; computed once each."""

    def __init__(self, counts: dict[str, int], after: dict[str, int]):
        super().__init__()
        self.counts, self.after = counts, after

    def __missing__(self, trigram: str) -> float:
        self[trigram] = found = math.log((self.counts.get(trigram, 0) + 0.01) / (self.after.get(trigram[:2], 0) + 1.0))
        return found


class Runs(dict):
    """Maps a run of one letter, with its neighbours, to the likeliest number of letters to keep.

    One letter after the run, all paths of the search have the same last two
    letters. So in a word of plain letters each run is decided by itself.
    """

    def __init__(self, log_probabilities: LogProbabilities):
        super().__init__()
        self.log_probabilities = log_probabilities

    def __missing__(self, found: str) -> int:
        def score(kept: int) -> float:
            text = found[0] + found[1] * kept + found[-1]
            return sum(self.log_probabilities[text[i : i + 3]] for i in range(len(text) - 2)) - 1.5 * (len(found) - 2 - kept)

        # From the third letter on, each further one adds the same: all or three.
        self[found] = best = max(sorted({1, 2, min(3, len(found) - 2), len(found) - 2}), key=score)
        return best

    def shorten(self, word: str) -> str:
        padded = f" {word} "
        return REPEATED.sub(lambda m: m[1] * self[padded[m.start() : m.end() + 2]], word)


def restore_word(word: str, model: LetterModel, drop_repeats: bool = True, gaps: str = "") -> str:
    """The most likely text behind ``word``, by a Viterbi search over what its characters may stand for.

    A state is the last two letters. A character is a letter, a sign for one, or
    is dropped: signs that only fill gaps and, with ``drop_repeats``, repetitions
    of the character before. Characters in ``gaps`` lie between words or within one.
    """
    log_probabilities = model.log_probabilities
    # Each path has its score and its letters, the last one first, as nested pairs.
    paths, before = {"  ": (0.0, None)}, ""
    for char in word.lower():
        gap, repeats = char in gaps, drop_repeats and char == before
        letters = [(" ", 0.0)] if gap else [(char, 0.0)] if char.isalpha() else [(c, -1.0) for c in LOOKALIKES.get(char, "")]
        dropped = gap or repeats or not letters or char in FILLERS
        cost_of_dropping = 0.0 if gap else 1.5
        before = char
        following: dict[str, tuple] = {}
        for state, (score, path) in paths.items():
            for c, cost in letters:
                after, total = state[1] + c, score + cost + log_probabilities[state + c]
                if after not in following or total > following[after][0]:
                    following[after] = total, (c, path)
            if dropped and (state not in following or score - cost_of_dropping > following[state][0]):
                following[state] = score - cost_of_dropping, path
        paths = following
    path, found = max((score + log_probabilities[state + " "], i, path) for i, (state, (score, path)) in enumerate(paths.items()))[2], []
    while path:
        letter, path = path
        found.append(letter)
    return "".join(reversed(found))


class Restorer(dict):
    """Maps a word to what it hides, or to an empty text if it isn't disguised."""

    def __init__(self, model: LetterModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> str:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        outer = word.lower().strip(".,;:?\"')*_-")
        if outer.isalpha():
            found = self._readings(outer)
        else:  # an opening bracket or an exclamation mark may be a letter or punctuation: both are tried
            found = [r for inner in {outer: 0, outer.strip("(!"): 0} if DISGUISED.search(inner) for r in self._readings(inner)]
        self[word] = restored = " ".join(r for r in dict.fromkeys(found) if r != outer)
        return restored

    def _readings(self, word: str) -> list[str]:
        """The likeliest word, and the likeliest one that keeps double letters: "a$$" is not only "as"."""
        if word.isalpha():
            shortened = self.model.runs.shorten(word)
            return [shortened, LONG_RUN.sub(r"\1\1", word)] if shortened != word else []
        return [restore_word(word, self.model), restore_word(LONG_RUN.sub(r"\1\1", word), self.model, drop_repeats=False)]

    def reveal(self, text: str) -> str:
        """``text`` followed by its disguised words in plain spelling."""
        found = [word for word in map(self.__getitem__, text.split()) if word]
        for run in SPACED_LETTERS.findall(text):  # may be a single word, or several
            found += [restore_word(re.sub(f"[{GAPS}]", "", run), self.model), restore_word(run, self.model, gaps=GAPS)]
        return " ".join([text, *found])


@dataclass(frozen=True)
class WordWeights:
    """Weights of words and beginnings of words, by their 64-bit hashes in ascending order."""

    hashes: np.ndarray
    weights: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The weight of each hash; 0 for a word without one."""
        if not len(self.hashes):
            return np.zeros(len(hashes))
        places = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[places] == hashes, self.weights[places], 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    letters: LetterModel
    word_weights: WordWeights
    evidence_weights: np.ndarray

    def score(self, revealed: list[str]) -> np.ndarray:
        return sigmoid(with_constant(_evidence(revealed, self.word_weights)) @ self.evidence_weights)


def _hashes(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For whole words and each length of prefix, the hash of every word; and where each text starts."""
    found = [word_hashes(texts, prefix) for prefix in PREFIXES]
    return [hashes + np.uint64(i) for i, (hashes, _) in enumerate(found)], found[0][1]


def _evidence(texts: list[str], word_weights: WordWeights) -> np.ndarray:
    """Per text: the greatest weight of a word, and the logarithm of the number of strong words."""
    hashes, starts = _hashes(texts)
    weights = np.append(np.max([word_weights.of(h) for h in hashes], axis=0), 0.0)
    full = np.diff(starts) > 0
    greatest = np.where(full, np.maximum.reduceat(weights, starts[:-1]), 0.0)
    strong = np.where(full, np.add.reduceat((weights > STRONG_WEIGHT).astype(float), starts[:-1]), 0.0)
    return np.column_stack([greatest, np.log1p(strong)])


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column(0).to_pylist()]
        for a, b in blocks(texts, 1 << 22):
            trigrams, counts = np.unique(letter_ngrams([f" {t} " for t in texts[a:b]], 3, packed=True)[0], return_counts=True)
            yield pa.record_batch([trigrams.view(np.int64), counts.astype(np.int64)], ["trigram", "n"])


def fit_letter_model(docs: DataFrame, text_col: str = "text") -> LetterModel:
    """Count the letter trigrams of all texts; the ``TRIGRAMS_KEPT`` most frequent ones make the model."""
    counted = docs.select(text_col).mapInArrow(_count_trigrams, "trigram long, n long")
    rows = counted.groupBy("trigram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "trigram").limit(TRIGRAMS_KEPT)
    code = lambda value, shift: chr((value >> shift) & 0x1FFFFF or 32)
    return LetterModel({code(v, 42) + code(v, 21) + code(v, 0): n for v, n in rows.collect()})


def _count_documents(letters: LetterModel):
    """Per word hash, the number of toxic and of other documents that have the word, summed over many documents."""

    def summed(found: list[np.ndarray], toxic: list[int]) -> Iterator[pa.RecordBatch]:
        hashes, places = np.unique(np.concatenate(found), return_inverse=True)
        documents = np.bincount(places, minlength=len(hashes))
        of_toxic = np.bincount(places, np.repeat(toxic, [len(f) for f in found]), len(hashes)).astype(np.int64)
        batch = pa.record_batch([hashes.view(np.int64), of_toxic, documents - of_toxic], ["word", "toxic", "other"])
        for a in range(0, len(hashes), 50_000):
            yield batch.slice(a, 50_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, found, labels, size = Restorer(letters), [], [], 0
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.append(np.unique(np.concatenate(_hashes([restorer.reveal(text)])[0])))
                labels.append(int(toxic))
                size += len(found[-1])
                if size >= COUNTED_AT_ONCE:
                    yield from summed(found, labels)
                    found, labels, size = [], [], 0
        if found:
            yield from summed(found, labels)

    return run


def fit_toxicity(labelled: DataFrame, docs: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from ``labelled`` rows (a text and a label of 0 or 1) and from the spelling of all ``docs``.

    Rows with a null text or label are left out and repeated rows count each
    time. All labelled rows are used; ``choose_labels`` with ``LABELLED_ROWS``
    bounds their number before their texts are read.
    """
    letters = fit_letter_model(docs, text_col)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    # One condition per column: where the labels come from a join, Spark can count them without moving the texts.
    rows = rows.where(F.col("text").isNotNull() & F.col("toxic").isNotNull())
    total = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic_share = (total.get(1, 0) + 1) / (sum(total.values()) + 2)
    counted = rows.mapInArrow(_count_documents(letters), "word long, toxic long, other long")
    counted = counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # Only words that are more frequent in toxic texts have a weight.
    table = counted.where((F.col("toxic") > 2) & (F.col("toxic") > toxic_share * (F.col("toxic") + F.col("other")))).toPandas()
    share = (table["toxic"] + PRIOR_DOCUMENTS * toxic_share) / (table["toxic"] + table["other"] + PRIOR_DOCUMENTS)
    odds = np.log(share / (1 - share)) - math.log(toxic_share / (1 - toxic_share))
    hashes = table["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    word_weights = WordWeights(hashes[order], odds.to_numpy(np.float32)[order])

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters)
        for batch in batches:
            found = _evidence([restorer.reveal(t) for t in batch.column(0).to_pylist()], word_weights)
            yield pa.record_batch([found[:, 0], found[:, 1], batch.column(1)], ["greatest", "strong", "toxic"])

    fitted_on = rows.mapInArrow(evidence, "greatest double, strong double, toxic int").toPandas()
    weights = fit_logistic(fitted_on[["greatest", "strong"]].to_numpy(float), fitted_on["toxic"].to_numpy(float), ridge=0.1)
    return ToxicityModel(letters, word_weights, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.5).

    Only the text decides. A null or empty text gets the score of a text
    without any sign of toxicity. Repeated rows give repeated rows.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.letters)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            scores = [model.score([restorer.reveal(t) for t in texts[a:b]]) for a, b in blocks(texts)]
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.record_batch([batch.column(0), scores, (scores >= 0.5).astype(np.int32)], [id_col, "score", "predicted"])

    rows = docs.select(id_col, F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, score double, predicted int")
