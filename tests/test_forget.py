"""Erasing users gives what a rebuild without them gives, and leaves none of their rows."""

import pytest
from conftest import interactions

from coview.plans import forget, rebuild as RB, refresh as RF
from coview.session import run_folder
from coview.sources import store as store_module

PAIRS = [(u, (u * k) % 17) for u in range(1, 30) for k in range(1, 6)]
TABLES = ["interactions", "item_visitors", "cooccurrence", "pair_stats", "recommendations"]


def tables(snap):
    return {t: sorted(map(tuple, snap.read(t).collect())) for t in TABLES}


@pytest.fixture
def snapshots(spark, scratch):
    """A snapshot with an older version, in which user 5 comes with the refresh."""
    RB.rebuild(spark, interactions(spark, sorted({p for p in PAIRS if p[0] != 5})), scratch)
    RF.refresh(spark, scratch, interactions(spark, sorted(set(PAIRS))))
    return scratch


def users(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "user_id long")


def test_equals_a_rebuild_without_the_users(spark, snapshots):
    gone = (5, 10, 11, 29)
    erased = forget.forget_users(spark, snapshots, users(spark, *gone, 10, 777), block=2)
    left = sorted({p for p in PAIRS if p[0] not in gone})
    assert (erased.n_users, erased.n_interactions) == (4, len(set(PAIRS)) - len(left))
    assert tables(erased.snapshot) == tables(RB.rebuild(spark, interactions(spark, left), run_folder(spark, "without")))


def test_no_stored_file_holds_an_erased_user(spark, snapshots):
    erased = forget.forget_users(spark, snapshots, users(spark, 5, 10))
    assert erased.left == []
    stored = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(f"{snapshots}/v*")
    assert stored.where("user_id IS NOT NULL").count() > 0
    assert stored.where("user_id IN (5, 10)").isEmpty()


def test_erasing_again_changes_nothing(spark, snapshots):
    first = forget.forget_users(spark, snapshots, users(spark, 5))
    again = forget.forget_users(spark, snapshots, users(spark, 5, 1234))
    assert (again.n_users, again.n_interactions, again.snapshot.version) == (0, 0, first.snapshot.version)


def test_folders_of_earlier_runs_are_named_and_left(spark, snapshots, monkeypatch):
    monkeypatch.setattr(store_module, "_made", set())  # as in a new process
    erased = forget.forget_users(spark, snapshots, users(spark, 5))
    assert len(erased.left) == 2
    assert all(not spark.read.parquet(f"{folder}/recommendations").isEmpty() for folder in erased.left)
