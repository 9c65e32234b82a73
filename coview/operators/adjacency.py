"""Adjacency tables of the user-item graph and their legacy comma-list text form.

Each row holds one key's whole list, so a popular item's visitor list is as
long as its audience; these tables are outputs, and the recommender never
builds them on its way to the scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coview.functions.ids import format_id_list, parse_id_list


def _lists(interactions: DataFrame, key: str, value: str, name: str) -> DataFrame:
    # The input is already distinct, so collect_list needs no set semantics.
    return (interactions.groupBy(key)
            .agg(F.array_sort(F.collect_list(value)).alias(name)))


def item_users(interactions: DataFrame) -> DataFrame:
    """(item_id, user_ids): each item's distinct visitors, ascending."""
    return _lists(interactions, "item_id", "user_id", "user_ids")


def user_items(interactions: DataFrame) -> DataFrame:
    """(user_id, item_ids): each user's distinct items, ascending."""
    return _lists(interactions, "user_id", "item_id", "item_ids")


def export_id_lists(adjacency: DataFrame, key: str, ids: str) -> DataFrame:
    """(id, list): the legacy text form, every id followed by ',' ('1,2,')."""
    return adjacency.select(F.col(key).alias("id"), format_id_list(F.col(ids)).alias("list"))


def import_id_lists(legacy: DataFrame) -> DataFrame:
    """(id, ids): legacy (id, list) rows with the list read into a BIGINT array."""
    return legacy.select("id", parse_id_list(F.col("list")).alias("ids"))
