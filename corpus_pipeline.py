"""From raw documents to token ids, in five stages.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)``
and returns the documents it keeps, with all their columns and a row number;
the last returns
the ids of their pieces. ``run`` applies them to the ``documents`` of a data
folder. What a stage returns is written before the next one starts, so lost
executors never set the job back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.decontamination import benchmark_passages
from bourse.llm.exact_dedup import exact_duplicates
from bourse.llm.jobs import vocabulary_file
from bourse.llm.language_id import fit_language_filters
from bourse.llm.language_id import keep_known_languages as in_known_languages
from bourse.llm.ngram_join import similar_documents
from bourse.llm.piece_codec import encode_pieces
from bourse.operators.joins import join_measured
from bourse.session import materialize, reliable_checkpoint
from bourse.sources.tables import read_table


ROW = "_row"  # a unique number of each row, since ids can be missing or repeated


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``ROW``. If an earlier stage hasn't added it, it is written, so that it stays the same."""
    return docs if ROW in docs.columns else reliable_checkpoint(docs.withColumn(ROW, F.monotonically_increasing_id()))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows in ``rejected``."""
    return join_measured(docs, rejected.select(ROW).distinct(), ROW, "left_anti")


def first_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` without the rows in ``groups`` (``ROW`` and ``group``), but for the one with the smallest id of each group."""
    members = reliable_checkpoint(groups.join(docs.select(ROW, "doc_id"), ROW))
    first = F.min(F.struct(F.isnull("doc_id").alias("without_id"), "doc_id", ROW)).alias("first")
    stay = members.groupBy("group").agg(first).select(F.col(f"first.{ROW}").alias(ROW))
    return without(docs, members.select(ROW).join(stay, ROW, "left_anti"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that are clearly in no language of the corpus."""
    return in_known_languages(docs, fit_language_filters(docs)).withColumn(ROW, F.monotonically_increasing_id())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each text."""
    docs = with_row_numbers(docs)
    copies = exact_duplicates(docs, id_col=ROW).where("group_size > 1")
    return first_of_each_group(docs, copies.select(ROW, F.col("keep_id").alias("group")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of nearly equal texts."""
    docs = with_row_numbers(docs)
    similar = similar_documents(docs, id_col=ROW).where("n_links > 0")
    return first_of_each_group(docs, similar.select(ROW, F.col("class_id").alias("group")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    docs = with_row_numbers(docs)
    return without(docs, benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), id_col=ROW))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    encoded = encode_pieces(docs.select("doc_id", "text"), vocabulary_file("piece_bpe_32k.model"), keep_model=False)
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"))


STAGES = [
    ("known languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_leaks),
    ("piece ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of the documents that all stages keep."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
