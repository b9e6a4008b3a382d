"""SentencePiece encoding and decoding with an Aho-Corasick automaton over the pieces.

The automaton reports every piece that ends at a character, longest first, by
following its output links. One pass from left to right keeps the best piece
that ends at each position, and the last position leads back through the
others:

* a unigram model keeps the piece with the highest sum of scores (Viterbi);
* a merge-based (BPE) model keeps the piece that the merges would leave there,
  which is the only one that stays apart from the piece before it.

Texts fall into chunks that no piece crosses, usually words, and every worker
remembers the chunks it has met.
"""

from __future__ import annotations

import functools
import gc
import os
import re
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.remembered import Remembered

SPACE = "▁"
REMEMBERED_BYTES = 96 << 20
REMEMBERED_PAIRS = 1_000_000
SLICE_ROWS = 500
UNKNOWN_PENALTY = 10.0


class PieceEncoder(Remembered):
    """Maps a chunk of normalized text to its ids as bytes (32-bit integers).

    ``pieces`` maps each piece to its id and score, ``byte_ids`` has the ids of
    the 256 byte pieces that spell characters without a piece, or is empty, in
    which case ``unknown_id`` stands for them. ``merges`` says whether the
    scores rank merges.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], unknown_id: int, merges: bool):
        super().__init__(self._encode, REMEMBERED_BYTES)
        self.byte_ids, self.unknown_id, self.merges = byte_ids, unknown_id, merges
        self.score_of = {piece: score for piece, (_, score) in pieces.items()}
        alphabet = set("".join(pieces))
        spelled = sorted(alphabet - pieces.keys())  # these only occur inside longer pieces
        self.nodes = ["", *pieces, *spelled]
        self.node_ids = [[], *([i] for i, _ in pieces.values()), *map(self.spell, spelled)]
        lowest = min(self.score_of.values(), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for node, piece in enumerate(self.nodes[1:], 1):
            self.automaton.add_word(piece, (len(piece), node, self.score_of.get(piece, lowest)))
        self.automaton.make_automaton()
        self.unknown = re.compile("([^" + re.escape("".join(sorted(alphabet))) + "])")
        self.halves: dict[str, list[str]] = {}
        self.apart: dict[int, bool] = {}

    def _encode(self, chunk: str) -> bytes:
        if len(self.apart) >= REMEMBERED_PAIRS:
            self.apart.clear()
        best = self._last_by_merges if self.merges else self._last_by_score
        ids: list[int] = []
        for i, run in enumerate(self.unknown.split(chunk) if self.unknown.search(chunk) else [chunk]):
            ids += self.spell(run) if i % 2 else self._follow_back(best(run), len(run))
        return array("i", ids).tobytes()

    def spell(self, character: str) -> list[int]:
        if not self.byte_ids:
            return [self.unknown_id]
        return [self.byte_ids[b] for b in character.encode("utf-8", "replace")]

    def _follow_back(self, last: list[int], end: int) -> list[int]:
        ids: list[int] = []
        while end:
            node = last[end]
            ids += reversed(self.node_ids[node])
            end -= len(self.nodes[node])
        return ids[::-1]

    def _last_by_score(self, run: str) -> list[int]:
        """For each position, the last piece of the best-scored way there."""
        last, scores = [0] * (len(run) + 1), [0.0] + [-np.inf] * len(run)
        for at, (length, node, score) in self.automaton.iter(run):
            score += scores[at + 1 - length]
            if score > scores[at + 1]:
                scores[at + 1], last[at + 1] = score, node
        return last

    def _last_by_merges(self, run: str) -> list[int]:
        """For each position, the last piece that merging the characters before it leaves."""
        last, apart, size = [0] * (len(run) + 1), self.apart, len(self.nodes)
        done = -1
        for at, (length, node, _) in self.automaton.iter(run):
            if at == done:
                continue
            left = last[at + 1 - length]
            pair = left * size + node
            if pair not in apart:
                piece = self.nodes[node]
                apart[pair] = self.stay_apart(self.nodes[left], piece) if left else len(self.merged(piece)) == 1
            if apart[pair]:
                last[at + 1], done = node, at
        return last

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces leaves just these two.

        Takes back the merges that formed the two parts beside the border,
        latest first. The pieces don't stay apart if at some point the parts
        at the border would have been merged before the merge just taken back.
        """
        score_of, undone, undone_right = self.score_of, -np.inf, False
        while True:
            across = score_of.get(left + right, -np.inf)
            if across > undone or (across == undone != -np.inf and undone_right):
                return False
            left_score = score_of[left] if len(left) > 1 else np.inf
            right_score = score_of[right] if len(right) > 1 else np.inf
            if left_score == right_score == np.inf:
                return True
            undone_right = right_score <= left_score
            if undone_right:
                undone, right = right_score, self._halves(right)[0]
            else:
                undone, left = left_score, self._halves(left)[1]

    def _halves(self, piece: str) -> list[str]:
        if piece not in self.halves:
            self.halves[piece] = self.merged(piece, 2)
        return self.halves[piece]

    def merged(self, text: str, parts_left: int = 1) -> list[str]:
        """Merge the neighbours that form the best-ranked piece, the first ones on a tie.

        Ends when no neighbours form a piece or ``parts_left`` parts are left.
        """
        parts = list(text)
        while len(parts) > parts_left:
            ranks = [self.score_of.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(ranks)
            if best == -np.inf:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts


class PieceCodec:
    """Encodes and decodes texts with a SentencePiece model file."""

    def __init__(self, model_file: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        byte_ids = [i for i in ids if model.is_byte(i)]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        pieces = {names[i]: (i, model.get_score(i)) for i in ids if i not in special}
        scores = [score for _, score in pieces.values()]
        merges = all(float(s).is_integer() for s in scores)
        self.new_encoder = functools.partial(PieceEncoder, pieces, byte_ids, model.unk_id(), merges)
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)
        self.chunks = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.spelling = [bytes([byte_ids.index(i)]) if i in byte_ids else b"" if i in special else names[i].encode() for i in ids]

    @functools.cached_property
    def encoder(self) -> PieceEncoder:
        """Only made where texts are encoded; decoding needs no automaton."""
        return self.new_encoder()

    def encode(self, text: str) -> bytes:
        chunks = self.chunks.findall(self.model.normalize(text))
        return b"".join(map(self.encoder.__getitem__, chunks))

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.spelling.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.replace(SPACE, " ").removeprefix(" ")


@functools.cache
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def _list_array(values: list[bytes]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) // 4 for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(values), "<i4")))


def _in_slices(column: pa.Array, convert: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``convert`` applied to a few rows at a time, so that only their Python objects are in memory."""
    starts = range(0, max(len(column), 1), SLICE_ROWS)
    return pa.concat_arrays([convert(column.slice(a, SLICE_ROWS)) for a in starts])


def encode_pieces(
    docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids", keep_model: bool = True
) -> DataFrame:
    """``docs`` with a column of the ids of each whole text; a null or empty text has none.

    ``model_file`` is a path that every machine can open. Python workers outlive
    their tasks. With ``keep_model`` they keep the model and the chunks they have
    met for the next task, which saves time; without it, other steps of the same
    session get that memory back.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(os.fspath(model_file)) if keep_model else PieceCodec(os.fspath(model_file))
        for texts in batches:
            yield _in_slices(texts, lambda part: _list_array([codec.encode(t or "") for t in part.to_pylist()]))
            pa.default_memory_pool().release_unused()
        if not keep_model:
            del codec
            gc.collect()  # the encoder refers to itself

    return docs.withColumn(ids_col, F.arrow_udf(encode, "array<int>")(text_col))


def decode_pieces(docs: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with a column of the text that the ids spell; null or no ids give an empty text.

    It is the encoded text as the model normalizes it. Bytes that are not UTF-8
    become replacement characters.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(os.fspath(model_file))
        texts = lambda part: pa.array([codec.decode(i.values.to_numpy()) if i.is_valid else "" for i in part], pa.string())
        for ids in batches:
            yield _in_slices(ids, texts)

    return docs.withColumn(text_col, F.arrow_udf(decode, "string")(ids_col))
