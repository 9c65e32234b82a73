"""Groups of products that are recommended for one another."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A level ends once at most this share of its nodes would be better off elsewhere, or after so many rounds.
UNSETTLED_SHARE = 0.05
ROUNDS = 25


def recommendation_links(recs: DataFrame) -> DataFrame:
    """(a, b, w) in both directions: two items are linked once if either is recommended for the other."""
    one = recs.where("id1 <> id2").select(F.least("id1", "id2").alias("a"), F.greatest("id1", "id2").alias("b")).distinct()
    w = F.lit(1).cast("bigint").alias("w")
    return one.select(F.inline(F.array(F.struct("a", "b", w), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), w))))


def product_groups(recs: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(item_id, group_id): linked items in groups of high modularity, each named by its lowest item.

    The Louvain method, with many moves at a time.  In each round an item may leave its group for
    the linked one that raises the modularity most.  A coin per group and round says whether
    its items may leave or others may join, so two items never change places and groups do not
    lose and gain members at once.  When few items want to move, groups become the items of the
    next level, with their links added up; a level that does not raise the modularity is discarded
    and ends the search.  Groups grow along links only, so unlinked parts of the catalogue stay apart.

    ``store`` writes a table and reads it back, so each round starts from files.  A round
    works on sums for each item and group that are linked; only totals reach the driver, as the
    tables of items and groups are merged by key and never broadcast.
    """
    links = store(recommendation_links(recs))
    groups = store(links.select(F.col("a").alias("item_id")).distinct().withColumn("g", F.col("item_id")))
    best, total = _modularity(links)
    turn = 0
    while total:
        nodes, turn = _moved(links, total, store, turn)
        to = nodes.select("x", F.col("g").alias("to")).hint("merge")
        links = store(links.join(to, links.a == to.x).drop("a", "x").withColumnRenamed("to", "a")
                      .join(to, F.col("b") == to.x).groupBy("a", F.col("to").alias("b")).agg(F.sum("w").alias("w")))
        reached, _ = _modularity(links)
        if reached <= best:
            break
        best = reached
        groups = store(groups.join(to, groups.g == to.x).select("item_id", F.col("to").alias("g")))
    names = groups.groupBy("g").agg(F.min("item_id").alias("group_id"))
    return groups.join(names.hint("merge"), "g").select("item_id", "group_id")


def _modularity(links: DataFrame) -> tuple[float, int]:
    """The modularity if each node is a group, and the weight of all links in both directions."""
    degrees = links.groupBy("a").agg(F.sum("w").alias("d"), F.sum(F.when(F.col("a") == F.col("b"), F.col("w"))).alias("own"))
    d = F.col("d").cast("double")
    sums = degrees.agg(F.sum("d").alias("total"), F.sum("own").alias("own"), F.sum(d * d).alias("squares")).first()
    if not sums.total:
        return 0.0, 0
    return (sums.own or 0) / sums.total - sums.squares / sums.total ** 2, sums.total


def _moved(links: DataFrame, total: int, store: Callable[[DataFrame], DataFrame], turn: int) -> tuple[DataFrame, int]:
    """(x, g, d): the nodes of one level in their new groups, and the number of the next round."""
    nodes = store(links.groupBy(F.col("a").alias("x")).agg(F.sum("w").alias("d")).select("x", F.col("x").alias("g"), "d"))
    n = nodes.count()
    others = links.where("a <> b")
    for turn in range(turn, turn + ROUNDS):
        sizes = nodes.groupBy("g").agg(F.sum("d").alias("size")).withColumnRenamed("g", "z")
        near = nodes.select(F.col("x").alias("b"), F.col("g").alias("z"))
        stay = nodes.select("x", F.col("g").alias("z"), F.lit(0).cast("bigint").alias("w"))
        ties = (others.join(near.hint("merge"), "b").select(F.col("a").alias("x"), "z", "w").unionByName(stay)
                .groupBy("x", "z").agg(F.sum("w").alias("w")))
        own = F.col("z") == F.col("g")
        leaves, joined = (F.pmod(F.xxhash64(group, F.lit(turn)), F.lit(2)) for group in ("g", "z"))
        rest = F.col("size") - F.when(own, F.col("d")).otherwise(0)
        gain = F.col("w") - rest * F.col("d").cast("double") / total
        choice = F.struct(gain.alias("gain"), own.alias("own"), (-F.col("z")).alias("lowest"))
        allowed = own | ((leaves == 0) & (joined == 1))
        new = store(ties.join(nodes.hint("merge"), "x").join(sizes.hint("merge"), "z").groupBy("x")
                    .agg(F.max_by("z", F.when(allowed, choice)).alias("g"), F.max("d").alias("d"),
                         F.max_by(own, choice).alias("settled")))
        nodes = new.select("x", "g", "d")
        if new.where("not settled").count() <= UNSETTLED_SHARE * n:
            break
    return nodes, turn + 1
