"""Erasing users from a stored recommendation snapshot."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.operators import adjacency, delta as D, similarity as S
from coview.sources.store import Snapshot, SnapshotStore


@dataclass
class Erased:
    """``left``: folders of earlier runs' snapshots, which may still hold the users and have to be deleted."""

    snapshot: Snapshot
    n_users: int
    n_interactions: int
    left: list[str]


def _less(stored: DataFrame, gone: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Stored counts minus those in ``gone``; a key whose count falls to zero has no row."""
    negative = gone.withColumn(value, -F.col(value))
    return D.add_counts(stored, negative, keys, value).where(F.col(value) > 0)


def forget_users(spark: SparkSession, root: str, users: DataFrame, k: int = S.TOP_K, block: int = S.PAIR_BLOCK) -> Erased:
    """Erase ``users`` (user_id) from the newest snapshot under ``root``, and all older snapshots.

    Only the erased users' own pairs are counted again, and taken off the stored counts, from which
    the recommendations are ranked anew, so the result is that of a rebuild without
    these users.  The corrected tables are committed as one version.  Then the files of older
    versions are deleted, as far as this process has made them; the folders of earlier runs
    are returned.  Erasing users that the snapshot does not hold changes nothing in it.

    The log itself is not touched: take the users out there too, or a later refresh that
    reads their old rows brings them back.
    """
    store = SnapshotStore(spark, root)
    base = store.latest()
    if base is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    listed = users.select("user_id").distinct()
    history = base.read("interactions")
    gone = history.join(listed, "user_id", "left_semi")
    found = gone.agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("rows")).first()
    if not found.rows:
        return Erased(base, 0, 0, store.remove_before(base))

    w = store.begin(base=base)
    kept = w.write("interactions", history.join(listed, "user_id", "left_anti"))
    fewer = S.item_visitors(gone)
    visitors = w.write("item_visitors", _less(base.read("item_visitors"), fewer, ["item_id"], "n_visitors"))
    cooc = w.write("cooccurrence", _less(base.read("cooccurrence"), S.cooccurrence(gone, block), ["id1", "id2"], "c"))
    w.drop("pair_stats")
    w.write("recommendations", D.rerank(base.read("recommendations"), cooc, base.read("item_visitors"), visitors, k))
    if base.has("batch"):
        w.write("batch", base.read("batch").join(listed, "user_id", "left_anti"))
    if base.has("user_items"):
        w.write("user_items", base.read("user_items").join(listed, "user_id", "left_anti"))
    if base.has("item_users"):
        w.write("item_users", adjacency.item_users(kept))
    snapshot = w.commit(f"forget: users={found.users} interactions={found.rows}")
    return Erased(snapshot, found.users, found.rows, store.remove_before(snapshot))
