"""The stages from raw documents to token ids, on small made-up documents."""

import gc
import itertools
import os
import shutil
from collections import Counter

import corpus_pipeline
import pyarrow as pa
import pytest

SCHEMA = "doc_id long, text string, lang string"


def kept(stage, docs):
    return sorted(stage(docs.sparkSession, docs, "").select("doc_id", "text").collect(), key=str)


@pytest.mark.parametrize("lang", ["en", None])
def test_texts_that_lack_evidence_of_a_language_stay(spark, lang):
    # The last text is made up of letters that no other text has.
    foreign = " ".join(map("".join, itertools.product("αβγδε", repeat=4)))
    texts = ["the river and the stone " * 9, "Re.", "A.", "Xyzzy", "12 --", "", None, foreign]
    docs = spark.createDataFrame([(i, t, lang if i == 0 else None) for i, t in enumerate(texts)], SCHEMA)
    found = [r["doc_id"] for r in kept(corpus_pipeline.keep_known_languages, docs)]
    assert found == ([0, 1, 2, 3] if lang else [0, 1, 2, 3, 7])


def test_rows_are_told_apart_without_unique_ids(spark, scratch_dir):
    a, b, c, leak = (" ".join(f"{x}{i}" for i in range(40)) for x in ("a", "b", "c", "leak"))
    rows = [(5, a), (5, a), (3, a), (None, b), (None, b), (3, c), (None, leak), (5, leak + " end")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], SCHEMA)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    once = [(3, a), (3, c), (None, b)]
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_duplicates):
        found = [tuple(r) for r in kept(stage, docs)]
        assert sorted((r for r in found if "leak" not in r[1]), key=str) == once
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir).select("doc_id", "text").collect()
    assert sorted(map(tuple, clean), key=str) == sorted((r for r in rows if "leak" not in r[1]), key=str)


def encoders_by_worker(spark):
    """How many piece encoders each Python worker holds."""

    def count(batches):
        for _ in batches:
            held = sum(type(x).__name__ == "PieceEncoder" for x in gc.get_objects())
            yield pa.record_batch([pa.array([os.getpid()]), pa.array([held])], ["worker", "held"])

    counted = spark.range(0, 32, 1, 16).mapInArrow(count, "worker long, held long").collect()
    return Counter({r["worker"]: r["held"] for r in counted})


def test_workers_release_the_piece_model(spark, scratch_dir, monkeypatch):
    model_file = shutil.copy(corpus_pipeline.vocabulary_file("piece_bpe_32k.model"), f"{scratch_dir}/pieces.model")
    monkeypatch.setattr(corpus_pipeline, "vocabulary_file", lambda name: model_file)
    docs = spark.createDataFrame([(i, f"the river and the stone {i}", "en") for i in range(40)], SCHEMA).repartition(8)
    before = encoders_by_worker(spark)
    assert all(r["n_pieces"] > 4 for r in corpus_pipeline.encode_documents(spark, docs, "").collect())
    assert not encoders_by_worker(spark) - before
