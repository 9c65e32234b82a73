"""Incremental refresh of a committed recommendation snapshot.

A refresh reads the newest committed version, folds a batch of
interactions into it and commits a new complete version:

1. delta = batch rows history lacks; it is appended to the interaction
   table as a new part;
2. visitor and pair-count increments are appended to the stored counts in the
   same way, so what is written follows the batch and not the history;
3. the recommendations are ranked anew from the counts, with the help of the stored ones.

Pair stats change for most pairs with every batch; a refreshed snapshot makes
them from the counts when they are read.

Replaying a batch finds an empty delta and changes nothing.  A run that
stops before its commit leaves the previous version current, so it can be
rerun as is.  Progress marks are stored in the commit file: a mark advances
exactly when the snapshot holding the data up to it is committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.functions import clock
from coview.operators import delta as D, similarity as S, views
from coview.sources.log import read_page_views, time_window
from coview.sources.store import Snapshot, SnapshotStore


def refresh(spark: SparkSession, root: str, batch: DataFrame, k: int = S.TOP_K,
            block: int = S.PAIR_BLOCK, marks: dict[str, int] | None = None,
            note: str = "refresh") -> Snapshot:
    """Fold distinct ``batch`` interactions into the newest snapshot under ``root``."""
    store = SnapshotStore(spark, root)
    base = store.latest()
    if base is None:
        raise FileNotFoundError(f"no committed snapshot under {root}; run a rebuild first")
    history = base.read("interactions")
    w = store.begin(base=base)
    delta = w.append("interactions", D.new_interactions(batch, history))

    w.append("item_visitors", D.delta_visitors(delta))
    w.append("cooccurrence", D.delta_pair_increments(delta, history, block))
    w.drop("pair_stats")
    w.write("recommendations", D.rerank(base.read("recommendations"), w.parts("cooccurrence"), base.read("item_visitors"),
                                        w.read("item_visitors"), k))
    for job, mark in (marks or {}).items():
        w.set_mark(job, mark)
    return w.commit(note)


def compact(spark: SparkSession, root: str) -> Snapshot:
    """Rewrite every table of the newest snapshot in few files, and commit them as a new one.

    Adaptive execution sizes the files, so a large table is written by many tasks.  Rows
    stay the same.  The old files remain for readers of earlier versions, and the commit is
    refused if another run has committed meanwhile.
    """
    store = SnapshotStore(spark, root)
    base = store.latest()
    if base is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    w = store.begin(base=base)
    for name in base.tables:
        w.write(name, base.read(name).hint("rebalance"))
    return w.commit("compact")


def refresh_from_mark(spark: SparkSession, log: DataFrame, root: str, job: str, now: dt.datetime,
                      k: int = S.TOP_K, block: int = S.PAIR_BLOCK) -> Snapshot:
    """Fold in every row that reached the log from the job's saved mark up to ``now``; save ``now`` as the mark.

    Rows are taken by arrival, so a late event counts, and counts once.  Data and
    mark are committed together.  A ``now`` that is not after the mark changes nothing.
    """
    base = SnapshotStore(spark, root).latest()
    if base is None or job not in base.marks:
        raise FileNotFoundError(f"no snapshot with a mark for {job} under {root}")
    now_ms = clock.to_micros(now) // 1000
    if now_ms <= base.marks[job]:
        return base
    batch = log_interactions(log, clock.to_datetime_ms(base.marks[job]), now, "logged_ts")
    return refresh(spark, root, batch, k, block, marks={job: now_ms}, note=f"{job} up to {now_ms}")


def log_interactions(log: DataFrame, lo: dt.datetime | None, hi: dt.datetime | None,
                     time_column: str = "event_ts") -> DataFrame:
    """Distinct interactions of the product views with lo <= time_column < hi."""
    return views.interactions_from_log(time_window(log, lo, hi, time_column=time_column))


def ingest_since_mark(spark: SparkSession, log: DataFrame, root: str, job: str,
                      now: dt.datetime, initial_marks: DataFrame | None = None,
                      time_column: str = "event_ts") -> Snapshot:
    """Store the interactions logged from the job's mark up to ``now``; then move the mark to ``now``.

    The mark comes from the newest snapshot, or from ``initial_marks``
    (job_name, mark_ms) when the store has none for ``job``.  Every month
    between the two bounds is read.  The batch is written first and the
    mark travels in the commit file, so a stop before the commit rereads the
    same rows on the next run.

    With ``time_column="logged_ts"`` the window is taken on arrival time:
    the log is stored in arrival order, so every row, however late its
    event, falls in exactly one run's window.  A row repeated in a later
    run only repeats an interaction, which a refresh drops as already held.
    """
    store = SnapshotStore(spark, root)
    base = store.latest()
    mark = base.marks.get(job) if base else None
    if mark is None and initial_marks is not None:
        # One row per job: the marks table is a handful of rows.
        rows = initial_marks.where(F.col("job_name") == job).select("mark_ms").limit(1).collect()
        mark = rows[0].mark_ms if rows else None
    lo = clock.to_datetime_ms(mark) if mark is not None else None
    w = store.begin(base=base)
    w.write("batch", log_interactions(log, lo, now, time_column))
    w.set_mark(job, clock.to_micros(now) // 1000)
    return w.commit(f"ingest {job}")


def daily_refresh(spark: SparkSession, log: DataFrame, root: str, anchor: dt.datetime,
                  offset_days: int = -1, tz: str = clock.SITE_ZONE, k: int = S.TOP_K,
                  job: str = "daily_refresh", block: int = S.PAIR_BLOCK) -> Snapshot:
    """Refresh with one local day's product views (anchor's date + offset); mark = the day's end.

    Days between the job's mark and that day, missed by earlier runs, are folded
    in with it.  A day run again leaves a later mark where it is.
    """
    lo, hi = clock.day_bounds(anchor, offset_days, tz)
    latest = SnapshotStore(spark, root).latest()
    mark = latest.marks.get(job) if latest else None
    hi_ms = clock.to_micros(hi) // 1000
    since = lo if mark is None else min(lo, clock.to_datetime_ms(mark))
    return refresh(spark, root, log_interactions(log, since, hi), k, block,
                   marks={job: hi_ms if mark is None else max(mark, hi_ms)}, note=f"daily {lo.date()}")


def _by_time(spark: SparkSession, log: DataFrame, folder: str) -> DataFrame:
    """The product views of ``log``, written to ``folder`` in files that each hold a span of time, and read back."""
    views.product_view_filter(log).repartitionByRange("event_ts").sortWithinPartitions("event_ts").write.parquet(folder)
    return spark.read.schema(log.schema).parquet(folder)


def refresh_days(spark: SparkSession, log: DataFrame, root: str, until: dt.datetime,
                 tz: str = clock.SITE_ZONE, k: int = S.TOP_K, job: str = "daily_refresh",
                 block: int = S.PAIR_BLOCK) -> Snapshot:
    """Apply each local day from the job's mark up to ``until`` in order, one commit per day.

    The newest snapshot's mark says where to resume, so a restart continues
    at the first uncommitted day and no day is applied twice.  The product views of
    all these days are first written in order of time, so that each day reads its own files
    and not the whole log; these files are deleted at the end.
    """
    store = SnapshotStore(spark, root)
    snap = store.latest()
    if snap is None or job not in snap.marks:
        raise FileNotFoundError(f"no snapshot with a mark for {job} under {root}")
    first = clock.to_datetime_ms(snap.marks[job])
    if first >= until:
        return snap
    folder = store.own_folder("days")
    try:
        # The last day may end after ``until``.
        due = _by_time(spark, time_window(log, first, until + dt.timedelta(days=1)), folder)
        while clock.to_datetime_ms(snap.marks[job]) < until:
            start = clock.to_datetime_ms(snap.marks[job])
            snap = daily_refresh(spark, due, root, start, 0, tz, k, job, block)
    finally:
        store.remove_own(folder)
    return snap


def refresh_from_log(spark: SparkSession, root: str, log_path: str, cut: dt.datetime,
                     until: dt.datetime | None = None, k: int = S.TOP_K) -> Snapshot:
    """Entry point: fold the product views at ``log_path`` with event_ts >= ``cut`` into ``root``."""
    log = read_page_views(spark, log_path)
    return refresh(spark, root, log_interactions(log, cut, until), k)
