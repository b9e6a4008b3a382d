"""Byte-level BPE against the tiktoken library, and back to the text."""

import os
import random
import time

import numpy as np
import pytest
import tiktoken
from bourse.llm import byte_pairs
from bourse.llm.byte_pairs import PRE_TOKENS, BytePairEncoder, decode_byte_pairs, encode_byte_pairs

ALPHABET = " \n\t'stremvdlabcéßжд中文0123!?.-　\x1c\x85\xa0"


@pytest.fixture(scope="module")
def ranks_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    ranks = byte_pairs._ranks(ranks_file)
    return tiktoken.Encoding("own", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


def ids_of(encoded):
    return np.frombuffer(encoded, "<u4").tolist()


def test_same_ids_as_the_library(ranks_file, library, monkeypatch):
    source = random.Random(4)
    texts = ["".join(source.choices(ALPHABET, k=source.randint(0, 60))) for _ in range(3000)]
    texts += ["".join(source.choices("abé ", (9, 9, 9, 1), k=400)) for _ in range(50)]
    monkeypatch.setattr(byte_pairs, "REMEMBERED_BYTES", 50_000)  # chunks are forgotten again and again
    encoder = BytePairEncoder(byte_pairs._ranks(ranks_file))
    for a in range(0, len(texts), 500):
        assert list(map(ids_of, encoder.encode(texts[a : a + 500]))) == [library.encode_ordinary(t) for t in texts[a : a + 500]]


def test_ranks_out_of_order():
    """A merge can make a pair of a lower rank than its own; that pair goes first. Both ways to merge agree with a plain search."""
    letters = {bytes([b]): b for b in range(256)}
    ranks = letters | {b"abc": 256, b"cab": 257, b"ab": 258, b"bc": 259, b"aba": 260, b"abab": 261, b"aa": 262}
    encoder, source = BytePairEncoder(ranks), random.Random(7)

    def plain(data):
        parts = [data[i : i + 1] for i in range(len(data))]
        while True:
            found = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
            if not found:
                return [ranks[part] for part in parts]
            _, i = min(found)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    words = [bytes(source.choices(b"abc", k=source.randint(1, 12))) for _ in range(2000)]
    expected = [plain(word) for word in words]
    assert [encoder.merge(word).tolist() for word in words] == expected
    assert list(map(ids_of, encoder.merge_all(words))) == expected


def test_very_long_pre_tokens(ranks_file, library):
    encoder = BytePairEncoder(byte_pairs._ranks(ranks_file))
    for unit in ("a", "the", "中文", "".join(random.Random(8).choices("abcdefgé", k=5000))):
        text, start = (unit * 300_000)[:300_000], time.process_time()
        encoded = encoder.encode([text])[0]
        assert time.process_time() - start < 20
        assert ids_of(encoded) == library.encode_ordinary(text)


def test_columns(spark, ranks_file, library):
    texts = ["Hello  world's 12 trees", None, "", "Hello  world's 12 trees", "Ünï\ncode 中文", "x" * 5000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, decoded string")
    rows = decode_byte_pairs(encode_byte_pairs(docs, ranks_file), ranks_file).orderBy("doc_id").collect()
    assert [ids_of(r["token_ids"]) for r in rows] == [library.encode_ordinary(t or "") for t in texts]
    assert [bytes(r["decoded"]).decode() for r in rows] == [t or "" for t in texts]
    assert encode_byte_pairs(docs.limit(0), ranks_file).collect() == []
