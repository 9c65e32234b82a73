"""Stored reports: one on a file given by the caller, and one kept up to date from the log."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview import schemas
from coview.functions import clock
from coview.operators import clicks
from coview.sources.log import read_id_list, read_page_views, time_window
from coview.sources.store import SnapshotStore

log_ = logging.getLogger(__name__)


def partner_file_clicks(spark: SparkSession, log_path: str, ids_path: str, out: str, lo: dt.datetime, hi: dt.datetime,
                        tz: str = clock.SITE_ZONE) -> DataFrame:
    """(product_key, n_clicks) for each product id in a partner's text file, strictly between ``lo`` and ``hi``.

    ``log_path`` is a log laid out by local month (``year_month=...`` folders, as
    :func:`coview.operators.clicks.with_month` and ``partitionBy`` write it), of which only the
    window's months are read.  ``ids_path`` has one id on each line; an empty line is an empty id.
    The report is written to ``out``, a new folder, and its totals are logged.
    """
    window = clicks.page_view_window(read_page_views(spark, log_path), lo, hi, month_column="year_month", tz=tz)
    report = clicks.listed_product_clicks(window, read_id_list(spark, ids_path))
    report.write.mode("errorifexists").parquet(out)
    report = spark.read.schema(report.schema).parquet(out)
    n = report.agg(F.count_if(F.col("n_clicks") > 0).alias("products"), F.sum("n_clicks").alias("clicks")).first()
    log_.info("%d products of %s were clicked, %d clicks in all", n.products, ids_path, n.clicks or 0)
    return report


def store_click_report(spark: SparkSession, log: DataFrame, root: str, job: str, until: dt.datetime,
                       tz: str = clock.SITE_ZONE) -> None:
    """Commit the monthly clicks of all rows that reached the log before ``until``, with that as the job's mark."""
    w = SnapshotStore(spark, root).begin(require_empty=True)
    w.write("monthly_clicks", clicks.monthly_product_clicks(time_window(log, None, until, time_column="logged_ts"), tz))
    w.set_mark(job, clock.to_micros(until) // 1000)
    w.commit(f"{job} up to {until}")


def refresh_click_report(spark: SparkSession, log: DataFrame, root: str, job: str, now: dt.datetime,
                         tz: str = clock.SITE_ZONE) -> DataFrame:
    """Add the clicks that reached the log from the job's mark up to ``now``, and return what they changed.

    (year_month, product_key, n_before, n_clicks), one row for each count that grew, in closed
    months too.  Only the increments are added to the stored report; they are committed together
    with the new mark.  A ``now`` that is not after the mark changes nothing and gives no row.
    """
    store = SnapshotStore(spark, root)
    base = store.latest()
    if base is None or job not in base.marks:
        raise FileNotFoundError(f"no report with a mark for {job} under {root}")
    now_ms = clock.to_micros(now) // 1000
    if now_ms <= base.marks[job]:
        return spark.createDataFrame([], schemas.CLICK_CHANGES)
    rows = time_window(log, clock.to_datetime_ms(base.marks[job]), now, time_column="logged_ts")
    w = store.begin(base=base)
    added = w.append("monthly_clicks", clicks.monthly_product_clicks(rows, tz))
    before = base.read("monthly_clicks").withColumnRenamed("n_clicks", "n_before")
    n_before = F.coalesce("n_before", F.lit(0))
    w.write("click_changes", added.join(before, ["year_month", "product_key"], "left").select(
        "year_month", "product_key", n_before.alias("n_before"), (n_before + F.col("n_clicks")).alias("n_clicks")))
    w.set_mark(job, now_ms)
    return w.commit(f"{job} up to {now}").read("click_changes")
