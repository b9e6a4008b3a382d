"""Token ids of a corpus as flat binary files that can be memory-mapped.

A folder of token files holds pairs of files with the same part number:

* ``kind=ids/part-N...``: the ids of the part's documents one after another, each
  document closed by an end id, as little-endian unsigned integers of 16 bits
  if the vocabulary allows it, else 32;
* ``kind=offsets/part-N...``: for each document its id and the position after
  its last token in the part, as two little-endian 64-bit integers.

Documents are in ascending order of their ids through all parts. A part's place
in the whole corpus is the number of tokens in the parts before it, a prefix
sum over the sizes of the files.

Spark's text writer stores the files, so any shared file system will do and
repeated tasks leave no second copy. It puts a line separator after each value;
that is set to a zero byte and each value is written without its own last byte,
which is always zero.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

REMEMBERED_CHUNKS = 800_000
BLOCK_DOCUMENTS = 500
# Byte-level tokenizers write each byte as a character: printable ones as they are, the others from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(0x100) if b not in PRINTABLE)}
OFFSET = np.dtype([("id", "<i8"), ("end", "<i8")])


class Remembered(dict):
    """A dictionary that works out missing values, and starts anew when it is full."""

    def __init__(self, value_of: Callable[[str], bytes | None]):
        super().__init__()
        self.value_of = value_of

    def __missing__(self, key: str) -> bytes | None:
        if len(self) >= REMEMBERED_CHUNKS:
            self.clear()
        self[key] = value = self.value_of(key)
        return value


class ChunkedTokenizer:
    """Encodes texts word by word and remembers the ids of the words it has met.

    The byte-level pre-tokenizer always splits a text before a single space
    that stands between two other characters, and after a run of letters, so
    the ids are those of the whole text.
    """

    # White space and then either a run of letters or everything up to the next white space.
    # The control characters from 1c to 1f are white space to Python, but not to the tokenizer.
    PART = re.compile(r"[^\S\x1c-\x1f]*+(?:[^\W\d_]++(?!\w)|[\S\x1c-\x1f]++)|\s+")

    def __init__(self, tokenizer_file: str, dtype: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer, self.code = Tokenizer.from_file(tokenizer_file), np.dtype(dtype).char
        self.parts = Remembered(self._encode_part)
        self.words = Remembered(self._after_space)

    def _encode_part(self, part: str) -> bytes:
        if part.removeprefix(" ").isalpha():  # the pre-tokenizer would leave it whole
            ids = [t.id for t in self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(BYTE_CHARACTERS))]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        return array(self.code, ids).tobytes()

    def _after_space(self, word: str) -> bytes | None:
        """Ids of a word after a space, or None if the text can't be split there."""
        return None if not word or word[0].isspace() or word[-1].isspace() else self._by_parts(" " + word)

    def _by_parts(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, self.PART.findall(text)))

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        found = None if first[-1:].isspace() else list(map(self.words.__getitem__, words))
        if found is None or None in found:
            return self._by_parts(text)
        return self._by_parts(first) + b"".join(found)


@functools.cache
def _tokenizer(tokenizer_file: str, dtype: str) -> ChunkedTokenizer:
    return ChunkedTokenizer(tokenizer_file, dtype)


def id_type(tokenizer_file: str, end_id: int) -> str:
    """The numpy type of the ids in the files: the smaller one that holds all ids and ends ``end_id`` with a zero byte."""
    small = Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 and end_id < 1 << 8
    return "<u2" if small else "<u4"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize every whole text and write the files into the new folder ``path``.

    ``tokenizer_file`` is a byte-level BPE tokenizer that every machine can open
    under this path. A null text counts as an empty one, of which only the end
    id is written. Ids are whole numbers; rows without one are left out. Rows
    that repeat an id are written one after another. Other columns are ignored.
    """
    dtype = id_type(tokenizer_file, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end, ends, place = _tokenizer(tokenizer_file, dtype), np.array(end_id, dtype).tobytes(), [], 0
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), [t or "" for t in batch.column(1).to_pylist()]
            for a in range(0, len(texts), BLOCK_DOCUMENTS):
                values = [tokenizer.encode(t) + end for t in texts[a : a + BLOCK_DOCUMENTS]]
                counts = np.cumsum([len(v) // len(end) for v in values])
                ends.append(np.rec.fromarrays([ids[a : a + BLOCK_DOCUMENTS], place + counts], dtype=OFFSET))
                places = np.concatenate([[place], place + counts[:-1]])
                place += int(counts[-1])
                yield rows("ids", places, [v[:-1] for v in values])
        if ends:
            yield rows("offsets", np.zeros(1, np.int64), [np.concatenate(ends).tobytes()[:-1]])

    def rows(kind: str, places: np.ndarray, values: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([kind] * len(values)), places, pa.array(values, pa.binary())], ["kind", "place", "value"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    ordered = source.repartitionByRange("id").sortWithinPartitions("id")
    encoded = ordered.mapInArrow(encode, "kind string, place long, value binary")
    values = encoded.sortWithinPartitions("kind", "place").select("kind", F.col("value").cast("string"))
    values.write.partitionBy("kind").option("lineSep", "\0").text(path)


def read_token_files(spark: SparkSession, path: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """One row per document in the files: ``id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of tokens before the document in the whole corpus
    and ``ids`` its tokens, end id included, as little-endian unsigned 32-bit
    integers. Files on a mounted file system are memory-mapped; from other
    stores each file is read whole.
    """
    dtype = np.dtype(id_type(tokenizer_file, end_id))
    files = spark.read.format("binaryFile").load(path)
    if "kind" not in files.columns:  # the corpus was empty
        return spark.createDataFrame([], "id long, start long, n_tokens long, ids binary")
    files = files.withColumn("part", F.regexp_extract("path", r"/part-(\d+)[^/]*$", 1).cast("long"))
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tokens = files.where("kind = 'ids'")
    bases = tokens.select("part", F.coalesce(F.sum(F.col("length") / dtype.itemsize).over(in_order), F.lit(0)).cast("long").alias("base"))
    mounted = urlparse(path).scheme in ("", "file")
    content = F.lit(None).cast("binary") if mounted else F.col("content")
    parts = (
        tokens.select("part", "path", content.alias("tokens"))
        .join(files.where("kind = 'offsets'").select("part", F.col("content").alias("offsets")), "part")
        .join(bases, "part")
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["tokens"] is None:
                tokens = np.memmap(unquote(urlparse(row["path"]).path), dtype, "r")
            else:
                tokens = np.frombuffer(row["tokens"], dtype)
            offsets = np.frombuffer(row["offsets"], OFFSET)
            starts = np.concatenate([[0], offsets["end"][:-1]])
            for a in range(0, len(offsets), BLOCK_DOCUMENTS):
                block = list(zip(starts[a : a + BLOCK_DOCUMENTS], offsets["end"][a : a + BLOCK_DOCUMENTS]))
                yield pa.record_batch(
                    [
                        offsets["id"][a : a + BLOCK_DOCUMENTS].copy(),
                        row["base"] + starts[a : a + BLOCK_DOCUMENTS],
                        pa.array([e - s for s, e in block], pa.int64()),
                        pa.array([tokens[s:e].astype("<u4").tobytes() for s, e in block], pa.binary()),
                    ],
                    ["id", "start", "n_tokens", "ids"],
                )

    return parts.mapInArrow(documents, "id long, start long, n_tokens long, ids binary")
