"""Vectorized text features: words, word shingles and letter n-grams as 64-bit hashes.

Texts are handled in blocks of bounded size: the characters of a block lie in
one numpy array, and every feature is computed for all of them at once. Hashes
depend on the characters alone, so they agree between processes and machines.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

BLOCK_CHARS = 1 << 19
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that powers have an inverse modulo 2**64
_STEP = np.uint64(0xD1342543DE82EF95)


def blocks(texts: list[str], limit: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with about ``limit`` characters each; a longer text has a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@functools.cache
def _character_table(kind: str) -> np.ndarray:
    return np.fromiter((getattr(chr(i), kind)() for i in range(0x110000)), bool, 0x110000)


@functools.cache
def _powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    powers = np.full(size, _BASE, np.uint64)
    inverses = np.full(size, inverse, np.uint64)
    powers[0] = inverses[0] = 1
    return np.cumprod(powers), np.cumprod(inverses)


def hash_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, at least ``size`` of them."""
    return _powers_up_to(1 << max(20, (size - 1).bit_length()))


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of all texts, a zero after each, and where each text starts."""
    lowered = [t.lower() for t in texts]
    starts = np.zeros(len(lowered) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in lowered], out=starts[1:])
    joined = "\0".join(lowered) + "\0" if lowered else ""
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4"), starts


def word_hashes(texts: list[str], prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the position of each text's first word (one more entry at the end).

    A word is a run of letters and digits; case is ignored. With ``prefix``,
    only so many of its first characters count.
    """
    codes, text_starts = _codes(texts)
    inside = np.zeros(len(codes) + 1, bool)
    inside[1:] = _character_table("isalnum")[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    if prefix:
        ends = np.minimum(ends, begins + prefix)
    powers, inverses = hash_powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes.astype(np.uint64) + _STEP) * powers[: len(codes)], out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * inverses[begins])
    return hashes, np.searchsorted(begins, text_starts)


def shingle_hashes(texts: list[str], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``words`` words, and the position of each text's first one.

    A text with fewer words has one shingle of all its words; a text without
    words has none.
    """
    hashes, starts = word_hashes(texts)
    counts = np.diff(starts)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    rolled = np.zeros(len(hashes), np.uint64)
    owner_end = np.repeat(starts[1:], counts)
    place = np.arange(len(hashes))
    for k in range(words):
        rolled = rolled * _STEP + np.where(place + k < owner_end, padded[k : k + len(hashes)], np.uint64(k))
    kept = (place + words <= owner_end) | (place == np.repeat(starts[:-1], counts))
    sizes = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    return mix(rolled[kept]), np.concatenate([[0], np.cumsum(sizes)])


def letter_ngrams(texts: list[str], size: int, packed: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` letters or word gaps, and the position of each text's first one.

    Case is ignored and whatever lies between two words counts as one gap. With
    ``packed``, for three letters at most, the value is not a hash but holds the
    code points, 21 bits each and 0 for a gap.
    """
    codes, text_starts = _codes(texts)
    letters = np.where(_character_table("isalpha")[codes], codes, 0).astype(np.uint64)
    kept = np.ones(len(letters), bool)
    kept[1:] = (letters[1:] != 0) | (letters[:-1] != 0)
    starts = np.concatenate([[0], np.cumsum(kept)])[text_starts]
    letters = letters[kept]
    total = max(0, len(letters) - size + 1)
    rolled = np.zeros(total, np.uint64)
    for k in range(size):
        rolled = rolled * (np.uint64(1 << 21) if packed else _STEP) + letters[k : k + total] + np.uint64(not packed)
    counts = np.maximum(np.diff(starts) - size + 1, 0)
    places = np.repeat(starts[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    return rolled[places] if packed else mix(rolled[places]), np.concatenate([[0], np.cumsum(counts)])
