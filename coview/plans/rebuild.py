"""Full rebuild of the recommendation snapshot.

Each table is written to a fresh version folder and read back before the
next step uses it, which keeps every stage's lineage short; the commit file
is appended last, so readers see either the whole snapshot or none of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from coview.functions import clock
from coview.operators import adjacency, similarity as S, views
from coview.sources.log import read_interaction_lines, read_page_views, time_window
from coview.sources.store import Snapshot, SnapshotStore, SnapshotWriter


# The tables of a snapshot that each one is stored with, besides the interactions.
STORED_WITH = {
    "interactions": [],
    "item_visitors": [],
    "cooccurrence": [],
    "pair_stats": ["item_visitors", "cooccurrence"],
    "recommendations": ["item_visitors", "cooccurrence", "pair_stats"],
}


def write_tables(w: SnapshotWriter, last: str, k: int = S.TOP_K, block: int = S.PAIR_BLOCK) -> None:
    """Write table ``last`` and those it is stored with; ``w`` has to hold the interactions.

    Pair stats hold the co-view counts too, so both tables are read from the same files.
    """
    inter, names = w.read("interactions"), {last, *STORED_WITH[last]}
    if "item_visitors" in names:
        w.write("item_visitors", S.item_visitors(inter))
    if "pair_stats" in names:
        w.write("pair_stats", S.interaction_stats(inter, block))
        w.tables["cooccurrence"] = list(w.tables["pair_stats"])
    elif "cooccurrence" in names:
        w.write("cooccurrence", S.cooccurrence(inter, block))
    if "recommendations" in names:
        scores = S.jaccard_scores(w.read("pair_stats"))
        w.write("recommendations", S.top_neighbours(S.symmetric_scores(scores), k))


def rebuild(spark: SparkSession, interactions: DataFrame, root: str, k: int = S.TOP_K,
            block: int = S.PAIR_BLOCK, marks: dict[str, int] | None = None,
            note: str = "rebuild", last: str = "recommendations") -> Snapshot:
    """Build and commit a complete snapshot from distinct interactions.

    With ``last`` naming an earlier table, only that one and those it is stored with are written.

    Fails if ``root`` already holds a committed snapshot: a rebuild never
    replaces tables in place.
    """
    w = SnapshotStore(spark, root).begin(require_empty=True)
    w.write("interactions", interactions)
    write_tables(w, last, k, block)
    for job, mark in (marks or {}).items():
        w.set_mark(job, mark)
    return w.commit(note)


def rebuild_from_log(spark: SparkSession, log_path: str, root: str, k: int = S.TOP_K,
                     tz: str = clock.SITE_ZONE, lo: dt.datetime | None = None,
                     hi: dt.datetime | None = None, block: int = S.PAIR_BLOCK,
                     mark_job: str | None = None, last: str = "recommendations") -> Snapshot:
    """Entry point: page-view log at ``log_path`` → committed snapshot at ``root``.

    ``lo``/``hi`` optionally restrict the log to [lo, hi) (local bounds are
    built with ``tz``); with ``mark_job`` the snapshot records ``hi`` as that
    job's progress mark, so a later refresh continues from there.
    """
    log = read_page_views(spark, log_path)
    if lo is not None or hi is not None:
        log = time_window(log, lo, hi, tz=tz)
    marks = {mark_job: clock.to_micros(hi) // 1000} if mark_job and hi is not None else None
    return rebuild(spark, views.interactions_from_log(log), root, k, block, marks, last=last)


def rebuild_from_lines(spark: SparkSession, lines: DataFrame, root: str, k: int = S.TOP_K,
                       block: int = S.PAIR_BLOCK, strict: bool = False,
                       last: str = "recommendations") -> tuple[Snapshot, int]:
    """Text interaction log → committed snapshot, and the number of rejected lines.

    ``strict`` fails on the first malformed line instead of skipping it.
    """
    if strict:
        views.require_clean(views.interaction_lines_quarantine(lines), "interaction line")
    rejected = views.interaction_lines_quarantine(lines).count()
    inter = views.distinct_interactions(views.parse_interaction_lines(lines))
    return rebuild(spark, inter, root, k, block, note=f"rebuild from lines; rejected={rejected}",
                   last=last), rejected


def rebuild_from_lines_path(spark: SparkSession, path: str, root: str, k: int = S.TOP_K,
                            fmt: str = "text", strict: bool = False) -> tuple[Snapshot, int]:
    return rebuild_from_lines(spark, read_interaction_lines(spark, path, fmt), root, k, strict=strict)


def store_adjacency(spark: SparkSession, interactions: DataFrame, root: str) -> Snapshot:
    """Commit a version holding interactions and both adjacency tables of the user-item graph."""
    store = SnapshotStore(spark, root)
    w = store.begin(base=store.latest())
    inter = w.write("interactions", interactions)
    w.write("item_users", adjacency.item_users(inter))
    w.write("user_items", adjacency.user_items(inter))
    return w.commit("adjacency")
