"""Readers for the page-view log and the side inputs.

The log is read with an explicit schema, so no file is sampled for
inference, and every reader returns a lazy DataFrame: filters and column
selections written later reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coview import schemas
from coview.functions import clock


def read_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Any input table; Parquet by default, or another source such as JDBC or Cassandra by ``fmt``."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None and fmt in ("parquet", "orc", "json", "csv"):
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def read_page_views(spark: SparkSession, path: str, fmt: str = "parquet",
                    options: dict | None = None) -> DataFrame:
    """The tracking log: year_month, event_ts, uri, user_id, logged_ts."""
    return read_table(spark, path, schemas.PAGE_VIEWS, fmt, options).select(*schemas.LOG_COLUMNS)


def time_window(log: DataFrame, lo: dt.datetime | None, hi: dt.datetime | None,
                include_lo: bool = True, include_hi: bool = False,
                month_column: str | None = None, tz: str = clock.SITE_ZONE,
                time_column: str = "event_ts") -> DataFrame:
    """Rows of ``log`` whose ``time_column`` (event_ts by default) lies between ``lo`` and ``hi``.

    Ends are half-open ``[lo, hi)`` by default; ``include_lo=False,
    include_hi=False`` gives the strict window of the monthly scan.  When the
    log is laid out by a month column that is known to agree with event_ts
    (as :func:`coview.operators.clicks.bucket_log_by_month` writes it), pass
    ``month_column`` so the month predicate derived from the bounds prunes
    whole partitions; otherwise the event_ts bounds alone prune row groups.
    """
    ts = F.col(time_column)
    cond: Column = F.lit(True)
    if lo is not None:
        cond = cond & ((ts >= clock.instant(lo)) if include_lo else (ts > clock.instant(lo)))
    if hi is not None:
        cond = cond & ((ts <= clock.instant(hi)) if include_hi else (ts < clock.instant(hi)))
    if month_column is not None and lo is not None and hi is not None:
        cond = cond & F.col(month_column).between(clock.year_month_of(lo, tz),
                                                  clock.year_month_of(hi, tz))
    return log.where(cond)


def read_interaction_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """The text interaction log, one ``user,item`` line per row, as column ``line``.

    Plain text files by default; a Parquet table with a ``line`` column when
    ``fmt='parquet'``.
    """
    if fmt == "text":
        return spark.read.text(path).withColumnRenamed("value", "line")
    return read_table(spark, path, schemas.INTERACTION_LINES, fmt).select("line")


def read_id_list(spark: SparkSession, path: str, partner: str | None = None) -> DataFrame:
    """A partner's product id file, one id per line, as (partner, product_key) text rows."""
    lines = spark.read.text(path).withColumnRenamed("value", "product_key")
    return lines.select(F.lit(partner).cast("string").alias("partner"), "product_key")
