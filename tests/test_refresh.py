"""Incremental refresh: hand-sized case, equality with a rebuild, replay and restart."""

import datetime as dt
import os
import random

import pytest

from conftest import interactions, make_log
from pyspark.sql import functions as F

from coview.operators import delta as D, similarity as S
from coview.plans import rebuild as RB, refresh as RF
from coview.sources.store import SnapshotStore

HISTORY = [(1, 10), (1, 20), (1, 30), (2, 10), (2, 20), (3, 30), (3, 40), (4, 50)]
BATCH = [(1, 10), (2, 30), (2, 40), (5, 10), (5, 60)]


def test_delta_steps(spark):
    h, b = interactions(spark, HISTORY), interactions(spark, BATCH)
    delta = D.new_interactions(b, h)
    assert sorted(map(tuple, delta.collect())) == [(2, 30), (2, 40), (5, 10), (5, 60)]
    inc = {(r.id1, r.id2): r.c for r in D.delta_pair_increments(delta, h).collect()}
    assert inc == {(10, 30): 1, (10, 40): 1, (10, 60): 1, (20, 30): 1, (20, 40): 1, (30, 40): 1}
    vis = D.merge_item_visitors(S.item_visitors(h), D.delta_visitors(delta))
    assert {r.item_id: r.n_visitors for r in vis.collect()} == {10: 3, 20: 2, 30: 3, 40: 2, 50: 1, 60: 1}
    cooc = D.merge_cooccurrence(S.cooccurrence(h), D.delta_pair_increments(delta, h))
    stats = {(r.id1, r.id2): (r.a, r.b, r.c) for r in S.pair_stats(cooc, vis).collect()}
    assert stats == {(10, 20): (3, 2, 2), (10, 30): (3, 3, 2), (10, 40): (3, 2, 1), (10, 60): (3, 1, 1),
                     (20, 30): (2, 3, 2), (20, 40): (2, 2, 1), (30, 40): (3, 2, 2)}
    merged = D.merge_user_items(D.user_items(h), D.delta_user_items(delta))
    assert {r.user_id: r.item_ids for r in merged.collect()}[2] == [10, 20, 30, 40]


def test_refresh_hand_case_and_replay(spark, scratch):
    RB.rebuild(spark, interactions(spark, HISTORY), scratch, k=2)
    snap = RF.refresh(spark, scratch, interactions(spark, BATCH), k=2)
    got = {}
    for r in snap.read("recommendations").orderBy("id1", "pos").collect():
        got.setdefault(r.id1, []).append(r.id2)
    assert got == {10: [20, 30], 20: [10, 30], 30: [20, 40], 40: [30, 20], 60: [10]}
    again = RF.refresh(spark, scratch, interactions(spark, BATCH), k=2)
    assert sorted(again.read("recommendations").collect()) == sorted(snap.read("recommendations").collect())
    assert again.read("interactions").count() == 12


def _split_equals_rebuild(spark, root, data_dir, cut):
    from coview import catalog
    log = catalog.page_views(spark, data_dir)
    RB.rebuild(spark, RF.log_interactions(log, None, cut), root)
    snap = RF.refresh(spark, root, RF.log_interactions(log, cut, None))
    full = S.recommend(RF.log_interactions(log, None, None))
    a = sorted(map(tuple, snap.read("recommendations").collect()))
    b = sorted(map(tuple, full.collect()))
    assert a == b


def test_refresh_equals_rebuild_on_log(spark, scratch, data_root):
    cut = dt.datetime(2015, 3, 10, tzinfo=dt.UTC)
    _split_equals_rebuild(spark, scratch, f"{data_root}/sf0.001", cut)


def test_heavy_user_refresh_with_small_blocks(spark, scratch):
    hist = [(1, i) for i in range(40)] + [(2, 3), (2, 4)]
    batch = [(1, i) for i in range(35, 50)] + [(3, 1), (3, 2)]
    RB.rebuild(spark, interactions(spark, hist), scratch, block=4)
    snap = RF.refresh(spark, scratch, interactions(spark, batch), block=4)
    union = interactions(spark, sorted(set(hist + batch)))
    full = S.recommend(union, block=10_000)
    assert sorted(map(tuple, snap.read("recommendations").collect())) == sorted(map(tuple, full.collect()))
    assert sorted(map(tuple, snap.read("cooccurrence").collect())) == sorted(
        map(tuple, S.cooccurrence(union).collect()))


def test_daily_refresh_resumes_without_repeating_a_day(spark, scratch):
    z = "+07:00"
    def t(d, h):
        return dt.datetime(2015, 3, d, h, tzinfo=dt.timezone(dt.timedelta(hours=7)))
    u = "http://shop.example/p/{}/so-sanh.htm"
    rows = [(t(1, 9), u.format(10), "1"), (t(1, 9), u.format(20), "1"),
            (t(2, 9), u.format(30), "1"), (t(2, 10), u.format(30), "2"), (t(2, 11), u.format(10), "2"),
            (t(3, 9), u.format(20), "2"), (t(4, 9), u.format(40), "3"), (t(4, 9), u.format(10), "3")]
    log = make_log(spark, rows)
    start = dt.datetime(2015, 3, 2, tzinfo=dt.timezone(dt.timedelta(hours=7)))
    RB.rebuild(spark, RF.log_interactions(log, None, start), scratch,
               marks={"daily": int(start.timestamp() * 1000)})
    # One day, then a "restart" that continues to the end.
    RF.daily_refresh(spark, log, scratch, start, 0, z, job="daily")
    end = dt.datetime(2015, 3, 5, tzinfo=dt.timezone(dt.timedelta(hours=7)))
    snap = RF.refresh_days(spark, log, scratch, end, z, job="daily")
    assert snap.version == 4
    assert snap.marks["daily"] == int(end.timestamp() * 1000)
    full = S.recommend(RF.log_interactions(log, None, end))
    assert sorted(map(tuple, snap.read("recommendations").collect())) == sorted(map(tuple, full.collect()))
    assert snap.read("interactions").count() == 8
    before = {t: sorted(map(tuple, snap.read(t).collect())) for t in snap.tables}
    compacted = RF.compact(spark, scratch)
    assert {t: sorted(map(tuple, compacted.read(t).collect())) for t in compacted.tables} == before
    assert all(len(folders) == 1 for folders in compacted.tables.values())
    assert all(len(compacted.read(t).inputFiles()) <= 1 for t in compacted.tables)
    # Nothing left to do: no new version.
    assert RF.refresh_days(spark, log, scratch, end, z, job="daily").version == 5


def test_compaction_of_a_large_table_is_spread(spark, scratch):
    w = SnapshotStore(spark, scratch).begin()
    w.write("numbers", spark.range(2_000_000).coalesce(1))
    w.commit()
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    usual = spark.conf.get(size)
    spark.conf.set(size, "2m")
    try:
        numbers = RF.compact(spark, scratch).read("numbers")
    finally:
        spark.conf.set(size, usual)
    assert len(numbers.inputFiles()) > 1 and numbers.distinct().count() == 2_000_000


def test_ingest_since_mark(spark, scratch):
    u = "http://shop.example/p/{}/so-sanh.htm"
    base = dt.datetime(2015, 3, 1, tzinfo=dt.UTC)
    rows = [(base, u.format(1), "7"), (base + dt.timedelta(milliseconds=1), u.format(2), "7"),
            (base + dt.timedelta(hours=1), u.format(2), "7"), (base + dt.timedelta(days=40), u.format(3), "7")]
    log = make_log(spark, rows)
    marks = spark.createDataFrame([("job", int(base.timestamp() * 1000) + 1)], "job_name string, mark_ms bigint")
    now = base + dt.timedelta(days=1)
    snap = RF.ingest_since_mark(spark, log, scratch, "job", now, marks)
    assert sorted(map(tuple, snap.read("batch").collect())) == [(7, 2)]
    assert snap.marks["job"] == int(now.timestamp() * 1000)
    # The next run starts at the stored mark.
    later = RF.ingest_since_mark(spark, log, scratch, "job", base + dt.timedelta(days=50), marks)
    assert sorted(map(tuple, later.read("batch").collect())) == [(7, 3)]
    assert later.read("batch").where(F.col("item_id") == 2).count() == 0


def test_ingest_by_arrival_takes_late_rows_once(spark, scratch):
    from coview import schemas
    u = "http://shop.example/p/{}/so-sanh.htm"
    mark = dt.datetime(2015, 3, 2, tzinfo=dt.UTC)
    day = dt.timedelta(days=1)
    rows = [
        (201503, mark - day, u.format(1), "7", mark - day),          # on time, before the mark
        (201503, mark - day, u.format(2), "7", mark + day),          # a day late: arrives after the mark
        (201503, mark + day, u.format(3), "8", mark + day),          # on time, after the mark
        (201503, mark + day, u.format(4), "8", mark + day - day / 2),  # logged just before its event
        (201503, mark + 3 * day, u.format(5), "9", mark + 3 * day),  # arrives after the first run
    ]
    log = spark.createDataFrame(rows, schemas.PAGE_VIEWS)
    marks = spark.createDataFrame([("job", int(mark.timestamp() * 1000))], "job_name string, mark_ms bigint")
    first = RF.ingest_since_mark(spark, log, scratch, "job", mark + 2 * day, marks, time_column="logged_ts")
    assert sorted(map(tuple, first.read("batch").collect())) == [(7, 2), (8, 3), (8, 4)]
    second = RF.ingest_since_mark(spark, log, scratch, "job", mark + 5 * day, marks, time_column="logged_ts")
    assert sorted(map(tuple, second.read("batch").collect())) == [(9, 5)]
    # By event time the late row would have been missed by both runs.
    by_event = RF.ingest_since_mark(spark, log, scratch + "-event", "job", mark + 2 * day, marks)
    assert (7, 2) not in {tuple(r) for r in by_event.read("batch").collect()}


def _shop_log(spark):
    """Made-up views on five days; the row of 2 March reached the log on 4 March."""
    zone = dt.timezone(dt.timedelta(hours=7))
    u = "http://shop.example/p/{}/so-sanh.htm"
    rows = [(dt.datetime(2015, 3, d, 9, tzinfo=zone), u.format(i), v) for d, i, v in
            [(1, 10, "1"), (1, 20, "1"), (2, 30, "1"), (3, 30, "2"), (3, 10, "2"), (4, 20, "2"), (5, 40, "1")]]
    late = F.when(F.dayofmonth("event_ts") == 2, F.col("event_ts") + F.expr("INTERVAL 2 DAYS"))
    return make_log(spark, rows).withColumn("logged_ts", F.coalesce(late, "event_ts")), zone


def test_daily_refresh_folds_in_missed_days_and_never_lowers_the_mark(spark, scratch):
    log, zone = _shop_log(spark)
    start = dt.datetime(2015, 3, 2, tzinfo=zone)
    RB.rebuild(spark, RF.log_interactions(log, None, start), scratch, marks={"daily": int(start.timestamp() * 1000)})
    snap = RF.daily_refresh(spark, log, scratch, dt.datetime(2015, 3, 4, 8, tzinfo=zone), 0, "+07:00", job="daily")
    full = S.recommend(RF.log_interactions(log, None, dt.datetime(2015, 3, 5, tzinfo=zone)))
    assert sorted(map(tuple, snap.read("recommendations").collect())) == sorted(map(tuple, full.collect()))
    again = RF.daily_refresh(spark, log, scratch, dt.datetime(2015, 3, 3, 8, tzinfo=zone), 0, "+07:00", job="daily")
    assert again.marks == snap.marks


def test_refresh_from_mark_counts_late_rows_once(spark, scratch):
    log, zone = _shop_log(spark)
    mark = dt.datetime(2015, 3, 3, tzinfo=zone)
    RB.rebuild(spark, RF.log_interactions(log, None, mark, "logged_ts"), scratch,
               marks={"job": int(mark.timestamp() * 1000)})
    for day in (4, 5, 4):
        snap = RF.refresh_from_mark(spark, log, scratch, "job", dt.datetime(2015, 3, day, tzinfo=zone))
    assert snap.version == 3 and snap.marks["job"] == int(dt.datetime(2015, 3, 5, tzinfo=zone).timestamp() * 1000)
    full = S.recommend(RF.log_interactions(log, None, dt.datetime(2015, 3, 5, tzinfo=zone), "logged_ts"))
    assert snap.read("interactions").count() == 6
    assert sorted(map(tuple, snap.read("recommendations").collect())) == sorted(map(tuple, full.collect()))


@pytest.mark.parametrize("begin_late", [False, True])
def test_one_of_two_writers_from_one_base_is_refused(spark, scratch, begin_late):
    RB.rebuild(spark, interactions(spark, [(1, 1), (1, 10)]), scratch)
    store = SnapshotStore(spark, scratch)
    base = store.latest()
    first = store.begin(base=base)
    second = None if begin_late else store.begin(base=base)
    first.append("interactions", interactions(spark, [(1, 20)]))
    first.commit()
    second = second or store.begin(base=base)
    second.append("interactions", interactions(spark, [(1, 30)]))
    with pytest.raises(RuntimeError, match="newer version"):
        second.commit()
    assert store.versions() == [1, 2]
    assert {r.item_id for r in store.latest().read("interactions").collect()} == {1, 10, 20}


def test_writers_at_the_same_time_lose_no_row(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor
    RB.rebuild(spark, interactions(spark, [(1, 1)]), scratch)
    store = SnapshotStore(spark, scratch)

    def add(item):
        while True:
            w = store.begin(base=store.latest())
            w.append("interactions", interactions(spark, [(1, item)]))
            try:
                return w.commit().version
            except RuntimeError:
                continue
    with ThreadPoolExecutor(4) as pool:
        versions = list(pool.map(add, range(2, 8)))
    assert sorted(versions) == list(range(2, 8))
    assert {r.item_id for r in store.latest().read("interactions").collect()} == set(range(1, 8))


def test_a_small_batch_writes_only_its_own_counts(spark, scratch):
    history = [(u, (u * k) % 997) for u in range(1, 400) for k in range(1, 12)]
    base = RB.rebuild(spark, interactions(spark, sorted(set(history))), scratch)
    snap = RF.refresh(spark, scratch, interactions(spark, [(1, 500), (1, 501)]))
    for table, n in (("interactions", 2), ("item_visitors", 2), ("cooccurrence", 2 * 11 + 1)):
        kept, added = snap.tables[table]
        assert [kept] == base.tables[table]
        assert spark.read.parquet(added).count() == n
    full = RB.rebuild(spark, interactions(spark, sorted({*history, (1, 500), (1, 501)})), f"{scratch}-full")
    for table in full.tables:
        assert sorted(map(tuple, snap.read(table).collect())) == sorted(map(tuple, full.read(table).collect())), table


def test_many_batches_leave_few_parts(spark, scratch):
    store = SnapshotStore(spark, scratch)
    snap = None
    for i in range(12):
        w = store.begin(base=snap)
        added = w.append("item_visitors", spark.createDataFrame([(0, 1), (i, 1)], "item_id long, n_visitors long").coalesce(1))
        assert added.count() == 2
        snap = w.commit()
    assert len(snap.tables["item_visitors"]) <= 4
    assert {r.item_id: r.n_visitors for r in snap.read("item_visitors").collect()} == {0: 13, **{i: 1 for i in range(1, 12)}}


def test_only_pairs_near_the_top_are_ranked_again(spark):
    rnd = random.Random(5)
    everyone = sorted({(u, int(rnd.paretovariate(0.6)) % 60) for u in range(300) for _ in range(12)})
    tables = {}
    for name, rows in (("all", everyone), ("fewer", [r for r in everyone if r[0] % 20])):
        inter = interactions(spark, rows)
        tables[name] = [t.localCheckpoint() for t in (S.recommend(inter, 3), S.cooccurrence(inter), S.item_visitors(inter))]
    for old, new in (("fewer", "all"), ("all", "fewer")):
        (recs, _, before), (expected, cooc, visitors) = tables[old], tables[new]
        got = D.rerank(recs, cooc, before, visitors, 3)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
        # The third neighbour of an item never scores less than foretold, and most pairs do.
        least = D.least_scores(recs, before, visitors, 3).withColumnRenamed("item_id", "id1")
        assert expected.where("pos = 2").join(least, "id1").where("score < least").count() == 0
        scores = S.symmetric_scores(S.jaccard_scores(S.pair_stats(cooc, visitors))).join(least, "id1")
        assert scores.where("score >= least").count() < 0.5 * scores.count()


def test_days_that_are_due_are_read_from_files_of_their_own(spark, scratch, monkeypatch):
    log, zone = _shop_log(spark)
    start, end = (dt.datetime(2015, 3, d, tzinfo=zone) for d in (2, 6))
    RB.rebuild(spark, RF.log_interactions(log, None, start), scratch, marks={"daily": int(start.timestamp() * 1000)})
    read, daily = [], RF.daily_refresh

    def noted(spark, log, *rest):
        read.extend(log.inputFiles())
        return daily(spark, log, *rest)
    monkeypatch.setattr(RF, "daily_refresh", noted)
    snap = RF.refresh_days(spark, log, scratch, end, "+07:00", job="daily")
    assert read and all("/days-" in f for f in read)
    # No copy of the log stays in the store, where an erased user could be found again.
    assert not [f for f in os.listdir(scratch) if f.startswith("days-")]
    full = S.recommend(RF.log_interactions(log, None, end))
    assert snap.version == 5 and sorted(map(tuple, snap.read("recommendations").collect())) == sorted(map(tuple, full.collect()))
