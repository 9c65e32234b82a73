"""Incremental maintenance of the recommendation tables.

"History" is the stored interaction table, a "batch" the distinct
interactions of new log rows, and the "delta" the batch rows history does
not hold yet.  Counts are merged additively, so a refresh gives what a
rebuild over history plus delta gives:

* visitors gain one per delta row of the item;
* a pair gains one per user for each pair of two delta items and for each
  pair of a delta item with one of the same user's history items (users
  seen for the first time included);
* an item that gains visitors changes its scores against all items co-viewed with it,
  so a day's batch touches nearly every ranking.  All pairs are therefore scored again, but
  only those that can be among an item's best are ranked (:func:`rerank`).

Only the history of users present in the batch is read in full: it is
narrowed by a semi-join on the batch's users, which the planner broadcasts
when the batch is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coview.operators import similarity as S
from coview.operators.adjacency import user_items

KEY = ["user_id", "item_id"]


def history_of_batch_users(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History rows of the users who appear in ``batch``."""
    return history.join(batch.select("user_id").distinct(), "user_id", "left_semi")


def new_interactions(batch: DataFrame, history: DataFrame) -> DataFrame:
    """The delta: distinct batch interactions that history does not hold."""
    return batch.select(*KEY).distinct().join(history_of_batch_users(history, batch), KEY, "left_anti")


def append_interactions(history: DataFrame, delta: DataFrame) -> DataFrame:
    """History plus delta; still a set because the delta excludes history."""
    return history.select(*KEY).unionByName(delta.select(*KEY))


def delta_user_items(delta: DataFrame) -> DataFrame:
    """(user_id, item_ids): each batch user's new items, ascending."""
    return user_items(delta)


def delta_visitors(delta: DataFrame) -> DataFrame:
    """(item_id, n_visitors): new visitors per item; returning viewers are not in the delta."""
    return S.item_visitors(delta)


def delta_pair_increments(delta: DataFrame, history: DataFrame, block: int = S.PAIR_BLOCK) -> DataFrame:
    """(id1, id2, c), id1 < id2: growth of each pair's co-view count from the delta."""
    own = history_of_batch_users(history, delta)
    rows = own.select(*KEY, F.lit(0).alias("v")).unionByName(delta.select(*KEY, F.lit(1).alias("v")))
    pairs = S.dealt_pairs(rows, S.pair_tasks(delta, append_interactions(own, delta)), block)
    return pairs.where("v1 + v2 > 0").groupBy("task", "id1", "id2").agg(F.count(F.lit(1)).alias("c")).drop("task")


def directed(increments: DataFrame) -> DataFrame:
    """Each unordered pair's increment listed in both directions."""
    both = F.array(F.struct(F.col("id1").alias("id1"), F.col("id2").alias("id2"), F.col("c").alias("c")),
                   F.struct(F.col("id2").alias("id1"), F.col("id1").alias("id2"), F.col("c").alias("c")))
    return increments.select(F.inline(both))


def add_counts(stored: DataFrame, increments: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Stored counts plus increments per key; a side missing a key counts 0 there.

    Union and sum rather than a full outer join: the aggregation adds
    map-side partial sums and tolerates a key repeated on either side.
    """
    both = stored.select(*keys, value).unionByName(increments.select(*keys, value))
    return both.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def merge_cooccurrence(cooc: DataFrame, increments: DataFrame) -> DataFrame:
    return add_counts(cooc, increments, ["id1", "id2"], "c")


def merge_item_visitors(visitors: DataFrame, increments: DataFrame) -> DataFrame:
    return add_counts(visitors, increments, ["item_id"], "n_visitors")


def merge_user_items(stored: DataFrame, new: DataFrame) -> DataFrame:
    """(user_id, item_ids): each user's stored list united with the new items, ascending."""
    empty = F.array().cast("array<bigint>")
    joined = stored.alias("o").join(new.alias("n"), "user_id", "full")
    merged = F.array_sort(F.array_union(F.coalesce(F.col("o.item_ids"), empty),
                                        F.coalesce(F.col("n.item_ids"), empty)))
    return joined.select("user_id", merged.alias("item_ids"))


def least_scores(recs: DataFrame, before: DataFrame, visitors: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """(item_id, least): a score that each item's k best neighbours still reach after visitors came or went.

    Visitors that came can widen the joint audience of a stored neighbour by their number, and
    those that went can take as many common ones.  Items with fewer than k neighbours have no row.
    """
    change = F.coalesce("n_visitors", F.lit(0)) - F.col("old")
    sizes = (before.select("item_id", F.col("n_visitors").alias("old")).join(visitors, "item_id", "left")
             .select("item_id", "old", F.greatest(change, F.lit(0)).alias("came"), F.greatest(-change, F.lit(0)).alias("went")))
    one, two = (sizes.select(F.col("item_id").alias(key), F.struct("old", "came", "went").alias(side))
                for key, side in (("id1", "a"), ("id2", "b")))
    largest = F.greatest("a.old", "b.old")
    kept = F.col("score") - F.least("a.went", "b.went") / largest
    still = kept / (1 + (F.col("a.came") + F.col("b.came")) / largest)
    # A little less, as the exact scores are rounded in another way.
    return (recs.join(one, "id1").join(two, "id2").groupBy(F.col("id1").alias("item_id"))
            .agg((F.min(still) - 1e-9).alias("least"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).drop("n"))


def rerank(recs: DataFrame, cooc: DataFrame, before: DataFrame, visitors: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """The recommendations that follow from ``cooc`` and ``visitors``, found with the help of earlier ones.

    ``recs`` and ``before`` (visitor counts) are those from before a batch came or users went; not both at once.
    ``cooc`` may hold a pair's count in several increments.  Each pair is scored once, and goes on to the
    ranking of an item only if it reaches what the item's earlier neighbours still score.
    """
    items = visitors.join(least_scores(recs, before, visitors, k), "item_id", "left").fillna(0.0, ["least"])
    one = items.select(F.col("item_id").alias("id1"), F.col("n_visitors").alias("a"), F.col("least").alias("least1"))
    two = items.select(F.col("item_id").alias("id2"), F.col("n_visitors").alias("b"), F.col("least").alias("least2"))
    total = (cooc.repartition(S.tasks_of(cooc.count()), "id1")
             .groupBy("id1", "id2").agg(F.sum("c").cast("bigint").alias("c")))
    scored = total.join(one, "id1").join(two, "id2").withColumn("score", S.jaccard(F.col("a"), F.col("b"), F.col("c")))
    both = F.array(F.struct("id1", "id2", "score", F.col("least1").alias("least")),
                   F.struct(F.col("id2").alias("id1"), F.col("id1").alias("id2"), "score", F.col("least2").alias("least")))
    near = scored.select(F.inline(F.filter(both, lambda x: x.score >= x.least))).drop("least")
    return S.top_neighbours(near, k)
