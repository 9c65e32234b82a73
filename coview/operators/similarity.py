"""Item-to-item similarity from distinct user-item interactions.

For items x and y: a = distinct visitors of x, b = of y, c = visitors of
both, and the Jaccard score is c / (a + b - c).  Each co-viewed pair is kept
once with id1 < id2 until the final ranking, which mirrors it so that every
item sees all of its neighbours.

Scale notes
-----------
A user with n items yields n(n-1)/2 pairs, so one heavy user (a crawler)
can own a large share of all pairs while owning few input rows; adaptive
skew handling judges by input size and misses that.  :func:`user_pairs`
therefore salts per user: a user with n items is split into
ceil(n / block) salt groups by a hash of one side's item, and the other
side is replicated to each group.  Each task then does at most about
``block * n`` pair checks, and the output is exactly the same pairs.
Pairs take far more room than the interactions they come from, so they are never
moved where only their counts are wanted: :func:`dealt_pairs` sends lists of items to
the tasks that count, as many as :func:`pair_tasks` finds from the number of pairs.
Where both visitor counts are wanted too, :func:`interaction_stats` takes them
along from the interactions, as joining them to the pairs would shuffle all pairs
twice once the catalogue is too large to be broadcast.  The
top-k ranking is planned as a WindowGroupLimit, which trims each item's
candidates to k before and after the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Items per salt group of one user in pair generation.
PAIR_BLOCK = 2048
# Pairs counted by one task, so that their counts take some hundred MB at most.
PAIRS_PER_TASK = 1_000_000
# Neighbours kept per item.
TOP_K = 10


def item_visitors(interactions: DataFrame) -> DataFrame:
    """(item_id, n_visitors): distinct visitors per item of a distinct interaction table."""
    return interactions.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_visitors"))


def _salts(right: DataFrame, block: int) -> DataFrame:
    """(user_id, s_max): the last salt group of each user with more than one."""
    n = F.count(F.lit(1))
    return right.groupBy("user_id").agg(((n - 1) / F.lit(block)).cast("int").alias("s_max")).where("s_max > 0")


def pair_tasks(left: DataFrame, right: DataFrame | None = None) -> int:
    """How many tasks the pairs of each user's items are counted in; ``right`` as in :func:`user_pairs`.

    Runs a small job over the number of items of each user.
    """
    n = left.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    if right is None:
        pairs = n.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2))
    else:
        pairs = n.join(right.groupBy("user_id").agg(F.count(F.lit(1)).alias("m")), "user_id").agg(F.sum(F.col("n") * F.col("m")))
    return tasks_of(pairs.first()[0] or 0)


def tasks_of(n_pairs: float) -> int:
    # Two at least, as everything after a single task would be left to one task too.
    return max(2, math.ceil(n_pairs / PAIRS_PER_TASK))


def user_pairs(left: DataFrame, right: DataFrame | None = None, block: int = PAIR_BLOCK,
               ordered: bool = True) -> DataFrame:
    """(user_id, id1, id2) for items id1 of ``left`` and id2 of ``right`` viewed by the same user.

    With ``right`` omitted the pairs are taken within ``left`` and only
    ``id1 < id2`` is kept, once per unordered pair.  With ``right`` given,
    every combination with id1 != id2 is returned; ``ordered=True`` then
    puts the smaller id first.  Work per task is bounded by salting heavy
    users (see the module notes); the result does not depend on ``block``.
    """
    self_pairs = right is None
    right = left if self_pairs else right
    salts = _salts(right, block)
    s_max = F.coalesce("s_max", F.lit(0))
    # Right side: each item goes to one salt group of its user.
    r = (right.join(salts, "user_id", "left")
         .select("user_id", F.col("item_id").alias("r_item"),
                 F.pmod(F.xxhash64("item_id"), s_max + 1).cast("int").alias("salt")))
    # Left side: each item is replicated to every salt group of its user.
    l_ = (left.join(salts, "user_id", "left")
          .select("user_id", F.col("item_id").alias("l_item"),
                  F.explode(F.sequence(F.lit(0), s_max)).alias("salt")))
    joined = l_.join(r, ["user_id", "salt"])
    if self_pairs:
        return joined.where(F.col("l_item") < F.col("r_item")).select(
            "user_id", F.col("l_item").alias("id1"), F.col("r_item").alias("id2"))
    joined = joined.where(F.col("l_item") != F.col("r_item"))
    if ordered:
        return joined.select("user_id",
                             F.least("l_item", "r_item").alias("id1"),
                             F.greatest("l_item", "r_item").alias("id2"))
    return joined.select("user_id", F.col("l_item").alias("id1"), F.col("r_item").alias("id2"))


def item_pairs(interactions: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """(user_id, id1, id2), id1 < id2: each unordered pair of a user's items, once."""
    return user_pairs(interactions, block=block)


def dealt_pairs(rows: DataFrame, tasks: int, block: int = PAIR_BLOCK) -> DataFrame:
    """(task, id1, v1, id2, v2), id1 < id2: the pairs of each user's items in ``rows`` (user_id, item_id, v).

    All pairs with one ``id1`` are made in one of ``tasks`` tasks, so grouping by ``task`` and ids moves no
    pair.  A user's items go to each task that has some of them, in lists of at most ``block``: a
    user with n items takes up ``tasks`` * n places at most on the way, and not n * n.
    """
    item, by_user = F.struct("item_id", "v"), rows.select("user_id", "item_id", "v").repartition("user_id")
    own = (by_user.groupBy("user_id", F.pmod(F.xxhash64("item_id"), F.lit(tasks)).cast("int").alias("task"))
           .agg(F.collect_list(item).alias("own"), F.min("item_id").alias("least")))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("item_id"))
    lists = (by_user.withColumn("list", F.floor((place - 1) / block)).groupBy("user_id", "list")
             .agg(F.collect_list(item).alias("items")))
    larger = F.filter("items", lambda y: y.item_id > F.col("least"))
    sent = (own.join(lists, "user_id").select("task", "own", larger.alias("items")).where(F.size("items") > 0)
            .select("task", "own", F.col("items.item_id").alias("ids"), F.col("items.v").alias("vs")))
    return (sent.repartitionById(tasks, "task").select("task", F.inline("own").alias("id1", "v1"), "ids", "vs")
            .select("task", "id1", "v1", F.inline(F.arrays_zip("ids", "vs")).alias("id2", "v2")).where("id1 < id2"))


def cooccurrence(interactions: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """(id1, id2, c): users who viewed both items; pairs never seen together have no row."""
    pairs = dealt_pairs(interactions.withColumn("v", F.lit(0)), pair_tasks(interactions), block)
    return pairs.groupBy("task", "id1", "id2").agg(F.count(F.lit(1)).alias("c")).drop("task")


def pair_stats(cooc: DataFrame, visitors: DataFrame) -> DataFrame:
    """(id1, id2, a, b, c): attach both items' visitor counts to each pair.

    The visitor table has one row per item; the planner broadcasts it when
    its measured size allows and shuffles both sides otherwise.
    """
    va = visitors.select(F.col("item_id").alias("id1"), F.col("n_visitors").alias("a"))
    vb = visitors.select(F.col("item_id").alias("id2"), F.col("n_visitors").alias("b"))
    return cooc.join(va, "id1").join(vb, "id2").select("id1", "id2", "a", "b", "c")


def interaction_stats(interactions: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """(id1, id2, a, b, c): what :func:`pair_stats` makes of the interactions' pair and visitor counts."""
    known = interactions.join(item_visitors(interactions), "item_id").withColumnRenamed("n_visitors", "v")
    return (dealt_pairs(known, pair_tasks(interactions), block)
            .groupBy("task", "id1", "id2", F.col("v1").alias("a"), F.col("v2").alias("b"))
            .agg(F.count(F.lit(1)).alias("c")).drop("task"))


def jaccard(a: Column, b: Column, c: Column, integer_score: bool = False) -> Column:
    """c / (a + b - c) as DOUBLE; ``integer_score`` truncates the quotient first."""
    union = a + b - c
    if integer_score:
        return F.try_divide(c, union).cast("bigint").cast("double")
    return F.try_divide(c.cast("double"), union)


def jaccard_scores(stats: DataFrame, integer_score: bool = False) -> DataFrame:
    """(id1, id2, score) for every co-viewed pair."""
    return stats.select("id1", "id2", jaccard(F.col("a"), F.col("b"), F.col("c"), integer_score).alias("score"))


def symmetric_scores(scores: DataFrame) -> DataFrame:
    """Each scored pair in both directions: id1 is the item, id2 the neighbour."""
    both = F.array(
        F.struct(F.col("id1").alias("id1"), F.col("id2").alias("id2"), F.col("score").alias("score")),
        F.struct(F.col("id2").alias("id1"), F.col("id1").alias("id2"), F.col("score").alias("score")))
    return scores.select(F.inline(both))


def top_neighbours(sym: DataFrame, k: int = TOP_K, ascending: bool = False) -> DataFrame:
    """(id1, pos, id2, score): each item's k best neighbours, pos from 0.

    Ordered by score descending (ascending with ``ascending=True``), ties by
    id2 ascending.  Filtering on the bare row number lets the planner insert
    a WindowGroupLimit, so no item's full neighbour list is sorted at once.
    """
    order = F.col("score").asc() if ascending else F.col("score").desc()
    w = Window.partitionBy("id1").orderBy(order, F.col("id2").asc())
    ranked = sym.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    return ranked.select("id1", (F.col("rn") - 1).cast("int").alias("pos"), "id2", "score")


def recommend(interactions: DataFrame, k: int = TOP_K, block: int = PAIR_BLOCK,
              integer_score: bool = False, ascending: bool = False) -> DataFrame:
    """Interactions → recommendations in one lazy plan."""
    stats = interaction_stats(interactions, block)
    return top_neighbours(symmetric_scores(jaccard_scores(stats, integer_score)), k, ascending)
