"""Byte-level BPE encoding by a table of merge ranks, and decoding.

A text falls into pre-tokens. The bytes of one are merged pair by pair, always
the pair with the lowest rank, the leftmost one on a tie. Searching all pairs
for the next merge would take time that grows with the square of a pre-token's
length, so pairs wait in a queue by rank:

* a pre-token is a linked list of parts, and each rank has a bucket with the
  places of the pairs that would merge into it;
* two levels of bitmaps tell which buckets are filled, and the lowest set bit
  of each leads to the next rank;
* a merge changes the pairs at its sides. Their old places stay in the buckets
  and are skipped when they come up.

A very long pre-token has a queue of its own. All others that are new share one:
each step merges a bucket's leftmost pair in every pre-token at once.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.features import blocks

# Contractions, words, numbers and signs, each with the space before it, and other white space.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_BYTES = 48 << 20
ENTRY_BYTES = 200  # a place in a dictionary and the heads of two Python objects
SLICE_CHARS = 3 << 20
SLICE_ROWS = 1000
LONG_PRE_TOKEN = 200
GROUP_BITS = 8


class RankQueue:
    """Buckets of places by rank, lowest rank first."""

    def __init__(self, ranks: int):
        self.groups = [0] * ((ranks >> GROUP_BITS) + 1)
        self.filled = 0
        self.buckets: dict[int, list] = {}

    def add(self, rank: int, places) -> None:
        if rank in self.buckets:
            self.buckets[rank].append(places)
        else:
            self.buckets[rank] = [places]
            self.groups[rank >> GROUP_BITS] |= 1 << (rank & ((1 << GROUP_BITS) - 1))
            self.filled |= 1 << (rank >> GROUP_BITS)

    def add_all(self, ranks: np.ndarray, places: np.ndarray) -> None:
        """Put each place into the bucket of its rank; places of -1 ranks are left out."""
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        borders = [*(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        begin = 0
        for rank, end in zip(ranks[[0, *borders[:-1]]].tolist() if len(ranks) else [], borders):
            if rank >= 0:
                self.add(rank, places[begin:end])
            begin = end

    def pop(self) -> tuple[int, list]:
        group = (self.filled & -self.filled).bit_length() - 1
        bits = self.groups[group]
        rank = group << GROUP_BITS | (bits & -bits).bit_length() - 1
        self.groups[group] = bits & (bits - 1)
        if not self.groups[group]:
            self.filled &= self.filled - 1
        return rank, self.buckets.pop(rank)


class Merges:
    """For each token, the tokens that merge with it on one side, and into what."""

    def __init__(self, tokens: np.ndarray, others: np.ndarray, merged: np.ndarray, size: int):
        order = np.lexsort((others, tokens))
        self.others, self.merged = others[order], merged[order]
        self.borders = np.searchsorted(tokens[order], np.arange(size + 1)).tolist()

    def find(self, token: int, others: np.ndarray) -> np.ndarray | None:
        """The rank of ``token`` merged with each of the others, -1 for none; None if it never merges on this side."""
        begin, end = self.borders[token : token + 2]
        if begin == end:
            return None
        known = self.others[begin:end]
        at = known.searchsorted(others)
        at[at == end - begin] = 0
        return np.where(known[at] == others, self.merged[begin:end][at], -1)


class BytePairEncoder:
    """Encodes texts with the ranks of all tokens, which are also their ids. Every single byte has a rank."""

    # No pre-token goes on after white space that follows something else, so a text can be cut there.
    # The control characters from 1c to 1f are white space to this module, but not to the pattern.
    CHUNKS = re.compile(r"[^\S\x1c-\x1f]*+[\S\x1c-\x1f]++|[^\S\x1c-\x1f]++")

    def __init__(self, ranks: dict[bytes, int], pattern: str = PRE_TOKENS):
        self.ranks, self.size = ranks, max(ranks.values()) + 1
        self.pre_tokens = regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        self.after, self.before = Merges(left, right, merged, self.size), Merges(right, left, merged, self.size)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.byte_pairs = np.array([[ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)], np.int32)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned integers of 32 bits."""
        chunks = [self.CHUNKS.findall(text) for text in texts]
        found = set().union(*chunks)
        self._learn(found)
        return [b"".join(map(self.known.__getitem__, text)) for text in chunks]

    def _learn(self, chunks: set[str]) -> None:
        """Work out the ids of new chunks. If too many are known, those not needed now are forgotten."""
        if self.known_bytes > REMEMBERED_BYTES:
            self.known = {chunk: self.known[chunk] for chunk in chunks & self.known.keys()}
            self.known_bytes = sum(ENTRY_BYTES + len(c) + len(ids) for c, ids in self.known.items())
        new = {chunk: self.pre_tokens.findall(chunk) for chunk in chunks - self.known.keys()}
        ids: dict[str, bytes] = {}
        merged: dict[str, bytes] = {}
        for pre_token in set().union(*new.values()):
            data = pre_token.encode()
            if data in self.ranks:
                ids[pre_token] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > LONG_PRE_TOKEN:
                ids[pre_token] = self.merge(data).tobytes()
            else:
                merged[pre_token] = data
        ids |= zip(merged, self.merge_all(list(merged.values())))
        for chunk, pre_tokens in new.items():
            self.known[chunk] = found = b"".join(map(ids.__getitem__, pre_tokens))
            self.known_bytes += ENTRY_BYTES + len(chunk) + len(found)

    def merge(self, data: bytes) -> np.ndarray:
        """The ids that merging the bytes of ``data`` leaves, in time that hardly grows faster than its length."""
        rank_of, queue, end = self.ranks.get, RankQueue(self.size), len(data)
        after, before = list(range(1, end + 2)), list(range(-1, end))
        # The rank of each part with the one after it. None: the pair doesn't merge, or no part starts there.
        pairs = [rank_of(data[i : i + 2]) for i in range(end - 1)] + [None]
        for at, rank in enumerate(pairs):
            if rank is not None:
                queue.add(rank, at)
        while queue.filled:
            lowest, places = queue.pop()
            places.sort()
            for done, at in enumerate(places, 1):
                if pairs[at] != lowest:
                    continue
                middle, previous = after[at], before[at]
                following = after[at] = after[middle]
                before[following], pairs[middle] = at, None
                pairs[at] = rank_of(data[at : after[following]]) if following < end else None
                changed = [at]
                if previous >= 0:
                    pairs[previous] = rank_of(data[previous:following])
                    changed.append(previous)
                new = [(pairs[place], place) for place in changed if pairs[place] is not None]
                for rank, place in new:
                    queue.add(rank, place)
                if new and min(new)[0] < lowest:  # goes before the other places of this bucket
                    for place in places[done:]:
                        queue.add(lowest, place)
                    break
        ids, at = [], 0
        while at < end:
            ids.append(self.ranks[data[at : after[at]]])
            at = after[at]
        return np.array(ids, "<u4")

    def merge_all(self, pre_tokens: list[bytes]) -> list[bytes]:
        """The ids that merging leaves of each pre-token, all worked out together."""
        if not pre_tokens:
            return []
        codes = np.frombuffer(b"\0".join(pre_tokens) + b"\0", np.uint8)
        sizes = np.array([len(data) + 1 for data in pre_tokens])
        borders = np.cumsum(sizes) - 1  # a place that merges with nothing follows each pre-token
        owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        parts = self.byte_ids[codes]
        parts[borders] = self.size
        places = np.arange(-1, len(codes) + 1, dtype=np.int32)
        after, before = places[2:].copy(), places[:-2].copy()
        pairs = np.append(self.byte_pairs[codes[:-1], codes[1:]], np.int32(-1))
        pairs[borders] = pairs[borders - 1] = -1
        queue = RankQueue(self.size)
        queue.add_all(pairs, places[1:-1])
        while queue.filled:
            lowest, found = queue.pop()
            at = found[0] if len(found) == 1 else np.sort(np.concatenate(found))
            at = at[pairs[at] == lowest]
            of = owner[at]
            leftmost = np.ones(len(at), bool)
            np.not_equal(of[1:], of[:-1], out=leftmost[1:])
            if not leftmost.all():
                queue.add(lowest, at[~leftmost])
                at = at[leftmost]
            middle, previous = after[at], before[at]
            following = after[middle]
            after[at], before[following] = following, at
            parts[at], parts[middle] = lowest, -1
            pairs[at] = pairs[middle] = pairs[previous] = -1
            for places, ranks in (
                (at, self.after.find(lowest, parts[following])),
                (previous, self.before.find(lowest, parts[previous])),
            ):
                if ranks is not None:
                    pairs[places] = ranks
                    merging = ranks >= 0
                    if merging.any():
                        queue.add_all(ranks[merging], places[merging])
        left = (parts >= 0) & (parts < self.size)
        ends = (np.cumsum(left)[borders] * 4).tolist()
        ids = parts[left].astype("<u4").tobytes()
        return [ids[begin:end] for begin, end in zip([0, *ends], ends)]


@functools.cache
def _ranks(ranks_file: str) -> dict[bytes, int]:
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def _encoder(ranks_file: str, pattern: str) -> BytePairEncoder:
    return BytePairEncoder(_ranks(ranks_file), pattern)


def encode_byte_pairs(
    docs: DataFrame, ranks_file: str, text_col: str = "text", ids_col: str = "token_ids", pattern: str = PRE_TOKENS
) -> DataFrame:
    """``docs`` with a column of the token ids of each whole text, as little-endian unsigned 32-bit integers.

    Each line of ``ranks_file`` has a token in base64 and its rank; every machine
    can open it under this path. ``pattern`` splits a text into pre-tokens, none
    of which may have white space after another character. A null or empty text
    has no ids. Repeated rows stay. A column named ``ids_col`` is replaced.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(os.fspath(ranks_file), pattern)
        for texts in batches:
            encoded = [pa.array([], pa.binary())]
            for first in range(0, len(texts), SLICE_ROWS):  # only a few rows at a time are Python objects
                part = [t or "" for t in texts.slice(first, SLICE_ROWS).to_pylist()]
                encoded += [pa.array(encoder.encode(part[a:b]), pa.binary()) for a, b in blocks(part, SLICE_CHARS)]
            yield pa.concat_arrays(encoded)
            del encoded
            pa.default_memory_pool().release_unused()

    return docs.withColumn(ids_col, F.arrow_udf(encode, "binary")(text_col))


def decode_byte_pairs(docs: DataFrame, ranks_file: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with a column of the bytes that the ids of ``encode_byte_pairs`` spell; null or no ids give none.

    The bytes of any ids are returned, also if they aren't UTF-8. A column named
    ``bytes_col`` is replaced. An id without a token is an error.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in _ranks(os.fspath(ranks_file)).items()}
        for ids in batches:
            spelled = (b"".join(map(tokens.__getitem__, np.frombuffer(i.as_buffer(), "<u4").tolist())) if i.is_valid else b"" for i in ids)
            yield pa.array(spelled, pa.binary())

    return docs.withColumn(bytes_col, F.arrow_udf(decode, "binary")(ids_col))
