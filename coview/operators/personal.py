"""Recommendations for single users, and how well they foretell what users view next."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coview.operators.ranking import ranked
from coview.operators.similarity import TOP_K

METHODS = ["co_view", "most_viewed"]


def user_recommendations(interactions: DataFrame, recs: DataFrame, k: int = TOP_K) -> DataFrame:
    """(user_id, pos, item_id, n_sources, best_score): each user's k best-supported new items.

    Candidates are the neighbours in ``recs`` (id1, id2, score) of the items a user viewed.
    They are ordered by how many of those items they are neighbours of, then by their best
    score, then by id.  An item has few neighbours, so a user's candidates grow with the
    items viewed and never with their pairs; they are counted and trimmed before any
    user's rows meet in one task.
    """
    candidates = (interactions.join(recs.select(F.col("id1").alias("item_id"), "id2", "score"), "item_id")
                  .groupBy("user_id", F.col("id2").alias("item_id"))
                  .agg(F.count(F.lit(1)).alias("n_sources"), F.max("score").alias("best_score")))
    new = candidates.join(interactions, ["user_id", "item_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("n_sources"), F.desc("best_score"), "item_id")
    return (new.withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= k)
            .select("user_id", (F.col("rn") - 1).cast("int").alias("pos"), "item_id", "n_sources", "best_score"))


def most_viewed_unseen(interactions: DataFrame, users: DataFrame, k: int,
                       store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(user_id, item_id): for each of ``users``, the k items with most visitors that the user has not viewed.

    A user with n items finds them among the n + k most viewed, so the places tried are as
    many as the interactions plus k for each user.  Ties are ordered by item id.
    """
    visitors = interactions.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_visitors"))
    places = store(ranked(visitors.withColumn("all", F.lit(0)), "all", [F.desc("n_visitors"), "item_id"], store)
                   .select("item_id", "pos", "n"))
    seen = interactions.join(users, "user_id", "left_semi").join(places, "item_id").select("user_id", "pos", "n")
    tried = (seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("viewed"), F.first("n").alias("n"))
             .where("viewed < n")
             .select("user_id", F.explode(F.sequence(F.lit(0), F.least(F.col("viewed") + k, "n") - 1)).alias("pos")))
    order = Window.partitionBy("user_id").orderBy("pos")
    best = (tried.join(seen, ["user_id", "pos"], "left_anti")
            .withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= k))
    return best.join(places, "pos").select("user_id", "item_id")


def evaluate(history: DataFrame, later: DataFrame, recs: DataFrame, store: Callable[[DataFrame], DataFrame],
             k: int = TOP_K) -> DataFrame:
    """How often users went on to view what they would have been recommended, one row per method.

    ``history`` and ``later`` are distinct interactions, ``recs`` the neighbours found from
    history.  Test pairs are later interactions that are new to a user with history.  The
    co-view recommendations are compared with the most viewed items each user had not seen.
    Both methods always have a row; a ratio by zero is null.
    """
    test = store(later.join(history, ["user_id", "item_id"], "left_anti")
                 .join(history.select("user_id").distinct(), "user_id", "left_semi").select("user_id", "item_id"))
    users = test.select("user_id").distinct()
    theirs = history.join(users, "user_id", "left_semi")
    given = store(user_recommendations(theirs, recs, k).select(F.lit(METHODS[0]).alias("method"), "user_id", "item_id")
                  .unionAll(most_viewed_unseen(history, users, k, store)
                            .select(F.lit(METHODS[1]).alias("method"), "user_id", "item_id")))
    hits = (given.join(test, ["user_id", "item_id"]).groupBy("method")
            .agg(F.count(F.lit(1)).alias("n_hits"), F.count_distinct("user_id").alias("hit_users")))
    totals = test.agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_test"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.nullif(F.col(b), F.lit(0)))
    return (totals.withColumn("method", F.explode(F.array(*map(F.lit, METHODS))))
            .join(given.groupBy("method").agg(F.count(F.lit(1)).alias("n_given")), "method", "left")
            .join(hits, "method", "left")
            .select("method", "n_users", "n_test", count("n_given").alias("n_given"), count("n_hits").alias("n_hits"),
                    count("hit_users").alias("hit_users"))
            .select("method", "n_users", "n_test", "n_given", "n_hits", ratio("n_hits", "n_given").alias("precision"),
                    ratio("n_hits", "n_test").alias("recall"), ratio("hit_users", "n_users").alias("hit_rate")))
