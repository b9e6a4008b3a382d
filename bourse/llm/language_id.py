"""Language identification with bit-sliced Bloom filters of letter n-grams.

Each language has a Bloom filter of its most frequent n-grams. The filters lie
side by side: slot ``i`` of the table is a bit mask that holds bit ``i`` of
every language's filter. Looking up an n-gram therefore returns all languages
that contain it at once. A document's language is the one that holds the
largest share of its n-grams, after taking off the share that the filter would
report by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.features import blocks, letter_ngrams

NGRAM = 4
PROFILE_SIZE = 4000
PROFILE_PARTS = 16
SLOTS = 1 << 17
PROBES = 3
MAX_LANGUAGES = 64
UNDETERMINED = "und"
CLEAR_EVIDENCE = 500  # different n-grams; a text of a known language would share some, even if few of its n-grams are kept


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[i]`` has bit ``l`` set if slot ``i`` of the filter of ``languages[l]`` is."""

    languages: list[str]
    masks: np.ndarray
    ngram: int = NGRAM

    def false_positive_rates(self) -> np.ndarray:
        return np.array([self._bit(self.masks, i).mean() ** PROBES for i in range(len(self.languages))])

    @staticmethod
    def _bit(masks: np.ndarray, i: int) -> np.ndarray:
        return (masks >> np.uint64(i)) & np.uint64(1)

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram hash, the mask of languages whose filter contains it."""
        found = self.masks[_slot(grams, 0, len(self.masks))]
        for probe in range(1, PROBES):
            found &= self.masks[_slot(grams, probe, len(self.masks))]
        return found

    def shares(self, texts: list[str]) -> np.ndarray:
        """Per text and language: share of its n-grams in the language, corrected for false positives."""
        grams, starts = letter_ngrams(texts, self.ngram)
        found = np.append(self.containing(grams), np.uint64(0))
        counts = np.diff(starts)
        by_chance = self.false_positive_rates()
        shares = np.zeros((len(texts), len(self.languages)))
        full = counts > 0
        for i, chance in enumerate(by_chance):
            hits = np.add.reduceat(self._bit(found, i).astype(np.int64), starts[:-1])
            observed = hits[full] / counts[full]
            shares[full, i] = np.maximum(observed - chance, 0) / max(1 - chance, 1e-9)
        return shares


def _slot(grams: np.ndarray, probe: int, slots: int) -> np.ndarray:
    return ((grams >> np.uint64(20 * probe)) % np.uint64(slots)).astype(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language, summed over each batch."""
    for batch in batches:
        texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
        for lang in sorted(set(langs)):
            of_lang = [texts[i] for i in np.flatnonzero(langs == lang)]
            found = [np.unique(letter_ngrams(of_lang[a:b], NGRAM)[0], return_counts=True) for a, b in blocks(of_lang)]
            grams, places = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            counts = np.bincount(places, np.concatenate([n for _, n in found]), len(grams)).astype(np.int64)
            yield pa.record_batch(
                [pa.array([lang] * len(grams), pa.string()), grams.view(np.int64), counts], ["lang", "gram", "n"]
            )


def fit_language_filters(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Learn the filters from all rows with a text and a language.

    N-grams are counted over the whole table; each language keeps its
    ``PROFILE_SIZE`` most frequent ones, so what reaches the driver is bounded
    by the number of languages (64 at most).
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counted = labelled.mapInArrow(_count_ngrams, "lang string, gram long, n long")
    counted = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    profiles = counted.withColumn("part", F.pmod("gram", F.lit(PROFILE_PARTS)))
    for group in (["lang", "part"], ["lang"]):  # the most frequent of each part first, so no task sorts a whole language
        by_frequency = Window.partitionBy(*group).orderBy(F.desc("n"), "gram")
        profiles = profiles.withColumn("rank", F.row_number().over(by_frequency)).where(F.col("rank") <= PROFILE_SIZE)
    rows = profiles.select("lang", "gram").toPandas()
    languages = sorted(rows["lang"].unique())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; a mask holds {MAX_LANGUAGES}")
    masks = np.zeros(SLOTS, np.uint64)
    for i, lang in enumerate(languages):
        grams = rows["gram"][rows["lang"] == lang].to_numpy(np.int64).view(np.uint64)
        for probe in range(PROBES):
            masks[_slot(grams, probe, SLOTS)] |= np.uint64(1) << np.uint64(i)
    return LanguageFilters(languages, masks)


def predict_language(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``lang_pred`` and ``score`` between 0 and 1.

    ``score`` is the winner's part of all languages' shares. Ties go to the
    first language in alphabetical order. A text that is null or has no letter
    is ``und`` with score 0. With letters but no known n-gram, the first
    language is returned with score 0. Only the text decides.
    """
    languages = np.array([*filters.languages, UNDETERMINED], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            best, scores = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
            for a, b in blocks(texts):
                lettered = np.array([any(map(str.isalpha, t)) for t in texts[a:b]])
                if len(filters.languages):
                    shares = filters.shares(texts[a:b])
                    total = shares.sum(axis=1)
                    best[a:b] = np.where(lettered, shares.argmax(axis=1), len(languages) - 1)
                    scores[a:b] = np.where(lettered, shares.max(axis=1) / np.where(total > 0, total, 1), 0)
            yield pa.record_batch(
                [batch.column(0), pa.array(languages[best], pa.string()), scores], [id_col, "lang_pred", "score"]
            )

    rows = docs.select(id_col, F.col(text_col).alias("text"))
    id_type = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(predict, f"`{id_col}` {id_type}, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with a letter in the text, but for texts that are clearly in none of the languages.

    That takes ``CLEAR_EVIDENCE`` different n-grams of which no language holds
    more than by chance. Shorter texts stay, and so do all texts with letters if
    there are no languages. Each row is decided by its own text.
    """
    place = docs.columns.index(text_col)

    def known(texts: list[str]) -> np.ndarray:
        kept = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        if filters.languages:
            for i in np.flatnonzero(kept & (filters.shares(texts).max(axis=1) == 0)):
                kept[i] = len(np.unique(letter_ngrams([texts[i]], filters.ngram)[0])) < CLEAR_EVIDENCE
        return kept

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(place).to_pylist()]
            for a, b in blocks(texts):
                yield batch.slice(a, b - a).filter(pa.array(known(texts[a:b])))

    return docs.mapInArrow(keep, docs.schema)


def hash_fold(id_column: Column, folds: int) -> Column:
    """A fixed fold from 0 to ``folds`` - 1 for each id."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds
