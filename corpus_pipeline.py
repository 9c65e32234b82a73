"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, so it can be run, stored and
restarted on its own.  All but the last return the columns of ``documents``.
Ids may be missing or occur twice: stages tell rows apart by their places in the
stored files, so no stage needs a copy of the texts with numbers of its own.
"""

from __future__ import annotations

from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coview.llm import classifier, exact_dedup, near_duplicates, queries, repeated_passages
from coview.llm.stored import Work


# A row's number: its file's in the upper bits, its place in the file in these lower ones.
ROW_BITS = 28


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, read from Parquet files, with a number ``_row`` for every row that is the same in each reading.

    Rows that do not come from files are stored first.
    """
    if not docs.inputFiles():
        docs = Work(docs.sparkSession, "corpus-rows").store("rows", docs)
    path = F.col("_metadata.file_path")
    files = docs.select(path.alias("path")).distinct()
    for seed in count():  # until all files have different numbers
        file_number = lambda p: F.pmod(F.xxhash64(F.lit(seed), p), F.lit(1 << 63 - ROW_BITS))
        n = files.agg(F.count("path").alias("files"), F.count_distinct(file_number("path")).alias("numbers")).first()
        if n.files == n.numbers:
            return docs.withColumn("_row", F.shiftleft(file_number(path), ROW_BITS) + F.col("_metadata.row_index"))


def first_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The row with the smallest id of each group in ``groups`` (_row, group); one without an id if there is no other."""
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("group").agg(F.min(order).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").drop("_row")


def good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them."""
    model = classifier.train(docs, queries.table(spark, data_dir, "labels"), "quality", ~queries.held_out())
    return classifier.accepted(docs, model, queries.MIN_QUALITY)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows = numbered(docs)
    copies = exact_dedup.exact_duplicates(rows, "_row").select("_row", F.col("keep_id").alias("group"))
    return first_of_each(rows, copies).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    rows = numbered(docs)
    classes = near_duplicates.near_duplicates(rows, id_col="_row").select("_row", F.col("class_id").alias("group"))
    return first_of_each(rows, classes).select(docs.columns)


@F.pandas_udf(StringType())
def whole_characters(kept: pd.Series) -> pd.Series:
    """Text of the bytes that are left; characters that were cut in two go."""
    return kept.map(lambda b: b.decode(errors="ignore"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that occur twice; one that has nothing else is left empty."""
    rows = numbered(docs)
    left = repeated_passages.remove_repeated(rows, id_col="_row").select("_row", whole_characters("kept").alias("text"))
    return (rows.drop("text", "n_chars").join(left, "_row")
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each piece of each tokenised document in the training sequences."""
    return queries.placed_pieces(docs)


STAGES = [
    ("quality classifier", good_text),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents in ``data_dir``, each one stored before the next."""
    work, docs = Work(spark, "corpus"), queries.table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = work.store(f"stage-{k + 1}", stage(spark, docs, data_dir))
    return docs
