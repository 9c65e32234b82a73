"""The rebuild on hand-sized interactions, its invariants and its physical plan."""

import math

import pytest
from conftest import interactions
from pyspark.sql import functions as F

from coview.operators import delta as D, similarity as S
from coview.plans import rebuild as RB
from coview.sources.store import SnapshotStore

PAIRS = [(1, 10), (1, 20), (1, 30), (2, 10), (2, 20), (3, 30), (3, 40), (4, 50)]


def recs_of(df):
    out = {}
    for r in df.orderBy("id1", "pos").collect():
        out.setdefault(r.id1, []).append(r.id2)
    return out


def test_pair_stats_and_scores(spark):
    inter = interactions(spark, PAIRS)
    stats = S.pair_stats(S.cooccurrence(inter), S.item_visitors(inter))
    got = {(r.id1, r.id2): (r.a, r.b, r.c) for r in stats.collect()}
    assert got == {(10, 20): (2, 2, 2), (10, 30): (2, 2, 1), (20, 30): (2, 2, 1), (30, 40): (2, 1, 1)}
    scores = {(r.id1, r.id2): r.score for r in S.jaccard_scores(stats).collect()}
    assert scores == {(10, 20): 1.0, (10, 30): 1 / 3, (20, 30): 1 / 3, (30, 40): 0.5}


def test_recommend_default_and_as_written(spark):
    inter = interactions(spark, PAIRS)
    assert recs_of(S.recommend(inter)) == {10: [20, 30], 20: [10, 30], 30: [40, 10, 20], 40: [30]}
    literal = S.recommend(inter, integer_score=True, ascending=True)
    assert recs_of(literal) == {10: [30, 20], 20: [30, 10], 30: [10, 20, 40], 40: [30]}


def test_salting_does_not_change_pairs(spark):
    # One heavy user and a few light ones; tiny blocks force many salt groups.
    pairs = [(1, i) for i in range(60)] + [(2, i) for i in range(0, 60, 7)] + [(3, 5), (3, 6)]
    inter = interactions(spark, pairs)
    ref = sorted(S.cooccurrence(inter, block=10_000).collect())
    for block in (1, 3, 16):
        assert sorted(S.cooccurrence(inter, block=block).collect()) == ref
    assert sum(r.c for r in ref) == 60 * 59 // 2 + 9 * 8 // 2 + 1


def test_stats_of_interactions_equal_those_of_both_tables_without_shuffling_pairs_again(spark):
    pairs = [(1, i) for i in range(40)] + [(2, i) for i in range(0, 40, 7)] + [(3, 5), (3, 6), (4, 90)]
    inter = interactions(spark, pairs)
    expected = sorted(map(tuple, S.pair_stats(S.cooccurrence(inter), S.item_visitors(inter)).collect()))
    for block in (3, 10_000):
        stats = S.interaction_stats(inter, block)
        assert stats.columns == ["id1", "id2", "a", "b", "c"] and sorted(map(tuple, stats.collect())) == expected
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:  # as with a large catalogue: once pairs are made, only the ranking shuffles them
        plan = S.recommend(inter)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    above = plan.split("Generate inline(arrays_zip")[0]
    assert above.count("Exchange") == 1


def test_invariants_on_log(spark, data_root):
    from coview import catalog
    d = f"{data_root}/sf0.001"
    inter = catalog._interactions(spark, d)
    stats = S.pair_stats(S.cooccurrence(inter), S.item_visitors(inter)).cache()
    assert stats.where((F.col("id1") >= F.col("id2")) | (F.col("c") < 1)
                       | (F.col("c") > F.least("a", "b"))).count() == 0
    per_user = inter.groupBy("user_id").count().select((F.col("count") * (F.col("count") - 1) / 2).alias("p"))
    assert stats.agg(F.sum("c")).collect()[0][0] == per_user.agg(F.sum("p")).collect()[0][0]
    recs = S.top_neighbours(S.symmetric_scores(S.jaccard_scores(stats)))
    bad = recs.where((F.col("score") <= 0) | (F.col("score") > 1)).count()
    assert bad == 0
    gaps = recs.groupBy("id1").agg((F.max("pos") + 1 - F.count("*")).alias("g")).where("g <> 0").count()
    assert gaps == 0


def test_plan_shape(spark, data_root):
    from coview import catalog
    d = f"{data_root}/sf0.001"
    recs = S.recommend(catalog._interactions(spark, d))
    text = recs._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "Python" not in text
    scan = catalog.page_views(spark, d)
    from coview.operators import views
    pv_plan = views.parse_product_views(scan)._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith(uri,so-sanh.htm)" in pv_plan
    assert "ReadSchema: struct<event_ts:timestamp,uri:string,user_id:string>" in pv_plan


def test_rebuild_snapshot_refuses_existing_root(spark, scratch):
    inter = interactions(spark, PAIRS)
    snap = RB.rebuild(spark, inter, scratch, k=2)
    assert snap.version == 1
    assert set(snap.tables) >= {"interactions", "item_visitors", "cooccurrence", "pair_stats", "recommendations"}
    assert recs_of(snap.read("recommendations")) == {10: [20, 30], 20: [10, 30], 30: [40, 10], 40: [30]}
    with pytest.raises(FileExistsError):
        RB.rebuild(spark, inter, scratch)
    assert SnapshotStore(spark, scratch).latest().version == 1


def test_uncommitted_version_is_invisible(spark, scratch):
    inter = interactions(spark, PAIRS)
    RB.rebuild(spark, inter, scratch, k=2)
    store = SnapshotStore(spark, scratch)
    w = store.begin(base=store.latest())
    w.write("recommendations", interactions(spark, [(0, 0)]).selectExpr(
        "user_id AS id1", "CAST(0 AS INT) AS pos", "item_id AS id2", "1.0D AS score"))
    # No commit: readers still see version 1.
    assert store.latest().version == 1
    assert recs_of(store.latest().read("recommendations"))[10] == [20, 30]


def _brute_force_counts(pairs):
    users = {}
    for u, i in set(pairs):
        users.setdefault(u, set()).add(i)
    counts = {}
    for items in users.values():
        for a in items:
            for b in items:
                if a < b:
                    counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts


def test_salted_counts_match_brute_force_on_random_inputs(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    rows = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 25)), min_size=0, max_size=80)

    @settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(rows, st.integers(1, 8))
    def check(pairs, block):
        got = {(r.id1, r.id2): r.c for r in S.cooccurrence(interactions(spark, sorted(set(pairs))), block).collect()}
        assert got == _brute_force_counts(pairs)

    check()


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    inter = interactions(spark, [(u, i) for u in (1, 2) for i in range(40)] + [(3, 5)])
    monkeypatch.setattr(S, "PAIRS_PER_TASK", 100)
    assert S.pair_tasks(inter) == math.ceil(2 * 40 * 39 / 2 / 100) == 16
    assert S.pair_tasks(inter.where("user_id = 3"), inter) == 2
    for counts in (S.cooccurrence(inter), S.interaction_stats(inter)):
        assert counts.rdd.getNumPartitions() == 16 and counts.count() == 40 * 39 // 2


def shuffled_bytes(plan):
    """What the exchanges of an executed plan wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_bytes(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_bytes(plan.plan())
    own = plan.metrics().apply("shuffleBytesWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size()))


def test_counting_a_heavy_users_pairs_does_not_shuffle_them(spark):
    n = 400
    inter = spark.range(n).select(F.lit(1).cast("long").alias("user_id"), F.xxhash64("id").alias("item_id"))
    for counts in (S.cooccurrence(inter), S.interaction_stats(inter), D.delta_pair_increments(inter, inter.limit(0))):
        assert len(counts.collect()) == n * (n - 1) // 2
        assert shuffled_bytes(counts._jdf.queryExecution().executedPlan()) < 500 * n
