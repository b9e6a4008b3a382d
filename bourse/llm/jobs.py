"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds ``documents``
(and ``labels`` or ``benchmark`` where needed) as parquet tables.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.byte_pairs import decode_byte_pairs, encode_byte_pairs
from bourse.llm.decontamination import benchmark_passages
from bourse.llm.exact_dedup import exact_duplicates
from bourse.llm.labelled import choose_labels
from bourse.llm.language_id import fit_language_filters, hash_fold, predict_language
from bourse.llm.ngram_join import similar_documents
from bourse.llm.piece_codec import decode_pieces, encode_pieces
from bourse.llm.pseudonyms import pseudonymize
from bourse.llm.quality import fit_quality, score_quality
from bourse.llm.repeated_passages import remove_repeated_passages
from bourse.llm.source_divergence import source_divergence
from bourse.llm.token_files import read_token_files, write_token_files
from bourse.llm.toxicity import LABELLED_ROWS, fit_toxicity, score_toxicity
from bourse.session import fresh_folder
from bourse.sources.tables import read_table


def vocabulary_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of every text stays: the one with the largest id."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned on three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = hash_fold(F.col("doc_id"), 4) == 2
    filters = fit_language_filters(docs.where(~held_out))
    predicted = predict_language(docs, filters)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same text, with each document's number of links."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def pieces_and_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives its text back."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model_file = vocabulary_file("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(docs, model_file), model_file)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", same.alias("round_trip"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and return where each document lies, with a checksum."""
    tokenizer_file = vocabulary_file("byte_bpe_50k.json")
    path = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file)
    found = read_token_files(spark, path, tokenizer_file)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = hash_fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out).dropna()
    labelled = docs.select("doc_id", "text").join(choose_labels(labels, LABELLED_ROWS), "doc_id")
    scored = score_toxicity(docs, fit_toxicity(labelled, docs))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal values, under a key from PSEUDONYM_KEY or a fixed one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    if "PSEUDONYM_KEY" not in os.environ:
        logging.getLogger(__name__).warning("PSEUDONYM_KEY is not set: anyone can undo pseudonyms made with the example key")
    return pseudonymize(docs, os.environ.get("PSEUDONYM_KEY", "example key"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from those that are labelled."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurred before, with a checksum of the rest."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and each source's most telling terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's byte-level BPE ids and of the bytes that they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ranks_file = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_byte_pairs(encode_byte_pairs(docs, ranks_file), ranks_file)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
