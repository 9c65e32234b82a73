"""Rows of the serving relation table (related products shown on a product page).

relationtype 2 marks rows generated by the recommender; types 1 and 3 belong
to other processes and are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GENERATED = 2


def relation_rows(recs: DataFrame, relation_type: int = GENERATED) -> DataFrame:
    """(productid, productidrelation, stt, relationtype) from (id1, pos, id2)."""
    return recs.select(F.col("id1").alias("productid"), F.col("id2").alias("productidrelation"),
                       F.col("pos").cast("int").alias("stt"),
                       F.lit(relation_type).cast("int").alias("relationtype"))


def purge_generated(relations: DataFrame, relation_type: int = GENERATED) -> DataFrame:
    """The rows whose relationtype is not ``relation_type``, unchanged."""
    return relations.where(~F.col("relationtype").eqNullSafe(relation_type))


def relation_count(relations: DataFrame) -> DataFrame:
    """One row, n_rows: every row of every type."""
    return relations.agg(F.count(F.lit(1)).alias("n_rows"))


def relation_counts_by_type(relations: DataFrame) -> DataFrame:
    """(relationtype, n_rows, n_products) per relation type."""
    return relations.groupBy("relationtype").agg(F.count(F.lit(1)).alias("n_rows"),
                                                 F.count_distinct("productid").alias("n_products"))


def with_fresh_ids(rows: DataFrame, first_id: int) -> DataFrame:
    """Give ``rows`` ids from ``first_id`` upward, unique without a global sort.

    Ids are ``first_id`` plus Spark's monotonically increasing id (partition
    index in the upper bits, row position in the lower ones): unique, but
    not dense.  They are stable on recomputation as long as ``rows`` is read
    from files, so callers pass a table read back from storage.
    """
    return rows.select((F.lit(first_id) + F.monotonically_increasing_id()).alias("id"),
                       "productid", "productidrelation", "stt", "relationtype")


def replace_generated(relations: DataFrame, fresh: DataFrame, first_id: int,
                      relation_type: int = GENERATED) -> DataFrame:
    """The serving table after a publish: other types unchanged, generated rows replaced."""
    kept = purge_generated(relations, relation_type).select(
        "id", "productid", "productidrelation", "stt", "relationtype")
    return kept.unionByName(with_fresh_ids(fresh, first_id))


def relation_changes(relations: DataFrame, wanted: DataFrame, relation_type: int = GENERATED) -> DataFrame:
    """(action, id, productid, productidrelation, stt): what turns the generated rows into ``wanted``.

    ``wanted`` has one row for each product and related product, as :func:`relation_rows` gives.
    Of several stored rows for one of them, the one with the lowest id is kept: it is listed as
    'update' if its place differs, with the new place, and not at all if it is right.  Every other
    stored row is a 'delete'; wanted rows without a stored one are an 'insert' without an id.
    """
    keys = ["productid", "productidrelation"]
    stored = relations.where(F.col("relationtype") == relation_type).select(
        *keys, "id", F.col("stt").alias("old"), (F.col("id") == F.min("id").over(Window.partitionBy(*keys))).alias("kept"))
    both = stored.join(wanted.select(*keys, F.col("stt").alias("new"), F.lit(True).alias("wanted")), keys, "full")
    action = (F.when(F.col("id").isNull(), "insert")
              .when(F.col("wanted").isNull() | ~F.col("kept"), "delete")
              .when(~F.col("old").eqNullSafe(F.col("new")), "update"))
    stt = F.when(action == "delete", F.col("old")).otherwise(F.col("new"))
    return (both.select(action.alias("action"), "id", *keys, stt.alias("stt")).where(F.col("action").isNotNull()))


def with_changes(relations: DataFrame, changes: DataFrame, first_id: int, relation_type: int = GENERATED) -> DataFrame:
    """The serving table after ``changes``; inserted rows get ids from ``first_id`` upward."""
    columns = ["id", "productid", "productidrelation", "stt", "relationtype"]
    new = changes.withColumn("relationtype", F.lit(relation_type).cast("int"))
    return (relations.select(columns).join(changes.where("id IS NOT NULL"), "id", "left_anti")
            .unionByName(new.where("action = 'update'").select(columns))
            .unionByName(with_fresh_ids(new.where("action = 'insert'"), first_id)))
