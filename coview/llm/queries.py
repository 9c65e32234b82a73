"""The text operators as jobs over a folder of tables, with production parameters.

Each function takes (spark, data_dir), reads whole tables from Parquet and
returns a result that can be compared row by row: ids, counts and digests.
The operators themselves return the texts, ids and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.llm import (chat, classifier, exact_dedup, language, line_dedup, lm_scoring, near_duplicates,
                        packing, piece_sampling, quality_rules, repeated_passages)
from coview.llm.stored import Work

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# A document stays in the corpus from this score on.
MIN_QUALITY = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest(text) -> F.Column:
    """SHA-256 of a string's UTF-8 bytes, in lowercase hex."""
    return F.sha2(F.encode(text, "UTF-8"), 256)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays, the size of its group and the text's digest."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return placed_pieces(table(spark, data_dir, "documents"))


def placed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` in their sequences, each with the checksum of its ids in their place."""
    work = Work(docs.sparkSession, "packed-pieces")
    pieces = packing.tokenised_pieces(docs, tokenizer_path())
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack(work.store("pieces", pieces), work)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines, how many of them go, and the digest of what is left."""
    left = line_dedup.drop_repeated_lines(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", digest("text").alias("kept_sha256"))


def quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's figures, whether the quality rules keep it, and the digest of its text without boilerplate."""
    judged = quality_rules.apply_rules(table(spark, data_dir, "documents"))
    return judged.withColumn("rest_sha256", digest("text")).drop("text")


def quality_model(spark: SparkSession, data_dir: str) -> classifier.Model:
    """The quality classifier, trained on labelled documents outside the held-out fifth."""
    return classifier.train(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), "quality",
                            ~held_out())


def held_out(id_col: str = "doc_id"):
    """A fifth of the ids, chosen by checksum, that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good text."""
    scored = classifier.scores(table(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and the digest of the text decoded from it."""
    model = tokenizer_path(PIECE_FILE)
    encoded = piece_sampling.sampled_pieces(table(spark, data_dir, "documents"), model)
    return piece_sampling.decoded(encoded, model).select("doc_id", "piece_ids", digest("text").alias("decoded_sha256"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page."""
    return language.page_languages(table(spark, data_dir, "pages"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as seen by each of its participants, turn by turn."""
    return chat.perspectives(table(spark, data_dir, "conversations"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates and the number of documents it is linked to."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur twice."""
    left = repeated_passages.remove_repeated(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability by word counts and by the attention model, a tenth being held out."""
    return lm_scoring.scores(table(spark, data_dir, "documents"), tokenizer_path(),
                             F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
