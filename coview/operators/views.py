"""From the raw log to user-item interactions.

A *product view* is a log row with a numeric visitor id and a compare-page
URI ``.../<digits>/so-sanh.htm``; both numbers must fit a signed 64-bit
integer.  Every other row (anonymous or junk visitors, malformed or
overflowing product ids) counts nowhere in the recommender.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coview.functions import clock, urls
from coview.functions.ids import strict_long


def _compare_candidates(log: DataFrame) -> DataFrame:
    # endswith is handed to the Parquet scan and spares the regex on other rows.
    return log.where(F.col("uri").endswith(urls.COMPARE_SUFFIX))


def product_view_filter(log: DataFrame) -> DataFrame:
    """Rows by a known (non-null) user whose URI ends with 'so-sanh.htm', all columns kept.

    Case-sensitive and untrimmed, so a query string, fragment or trailing '/'
    after the suffix fails.  The user text itself is not checked here.
    """
    return _compare_candidates(log).where(F.col("user_id").isNotNull())


def tag_product_ids(log: DataFrame) -> DataFrame:
    """Every log row plus ``item_key``, the product id text of a compare-page URI or NULL."""
    return log.withColumn("item_key", urls.compare_item_key(F.col("uri")))


def parse_product_views(log: DataFrame, unmatched_item: int | None = None) -> DataFrame:
    """(event_ts, user_id, item_id) of every product view, repeats kept.

    With ``unmatched_item`` set (the historical behaviour used -1), a row by
    a valid user whose URI ends in 'so-sanh.htm' but has no '/<digits>/'
    segment before it is kept with that item id instead of being dropped.
    Ids that are digits but overflow 64 bits are always dropped.
    """
    user = strict_long(F.col("user_id"))
    uri = F.col("uri")
    if unmatched_item is None:
        item = urls.compare_item_id(uri)
    else:
        key = urls.compare_item_key(uri)
        item = F.when(key.isNull(), F.lit(unmatched_item).cast("bigint")).otherwise(key.try_cast("bigint"))
    return (_compare_candidates(log)
            .select("event_ts", user.alias("user_id"), item.alias("item_id"))
            .where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()))


def distinct_interactions(views: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id): the only signal is 'viewed at least once'."""
    return views.select("user_id", "item_id").distinct()


def interactions_from_log(log: DataFrame, unmatched_item: int | None = None) -> DataFrame:
    return distinct_interactions(parse_product_views(log, unmatched_item))


def quarantine_page_views(log: DataFrame) -> DataFrame:
    """Compare-page rows the recommender rejects, with the first reason that applies.

    'null_user', then 'bad_user' (not a signed integer, blanks included, or out
    of range), then 'bad_item' (no '/<digits>/so-sanh.htm' ending, or out of
    range).  Candidates = accepted product views + these rows.
    """
    user = strict_long(F.col("user_id"))
    item = urls.compare_item_id(F.col("uri"))
    reason = (F.when(F.col("user_id").isNull(), F.lit("null_user"))
              .when(user.isNull(), F.lit("bad_user"))
              .when(item.isNull(), F.lit("bad_item")))
    return (_compare_candidates(log).withColumn("reason", reason)
            .where(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- text log

def _line_fields(line):
    parts = F.split(line, ",", -1)
    return parts, F.size(parts)


def parse_interaction_lines(lines: DataFrame) -> DataFrame:
    """(user_id, item_id) of every well-formed ``user,item[,...]`` line, repeats kept.

    Fields 1 and 2 must be exact signed integers within 64 bits; further
    fields are ignored.  Apply :func:`distinct_interactions` for the table.
    """
    parts, n = _line_fields(F.col("line"))
    user = strict_long(F.get(parts, 0))
    item = strict_long(F.get(parts, 1))
    return (lines.select(user.alias("user_id"), F.when(n >= 2, item).alias("item_id"))
            .where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()))


def interaction_lines_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that yield no interaction, with the reason: 'fields', 'user' or 'item'."""
    parts, n = _line_fields(F.col("line"))
    reason = (F.when(n < 2, F.lit("fields"))
              .when(strict_long(F.get(parts, 0)).isNull(), F.lit("user"))
              .when(strict_long(F.get(parts, 1)).isNull(), F.lit("item")))
    return (lines.select("line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


class MalformedInputError(ValueError):
    """Raised by strict mode on the first rejected input row."""


def require_clean(rejected: DataFrame, what: str) -> None:
    """Strict mode: fail when ``rejected`` has any row, naming the first one found."""
    first = rejected.limit(1).collect()
    if first:
        raise MalformedInputError(f"malformed {what}: {first[0].asDict()}")


def item_view_counts_by_month(views: DataFrame, tz: str) -> DataFrame:
    """(year_month, item_id, n_views, n_viewers): product views, repeats counted, and distinct viewers.

    The month is the local calendar month of event_ts in ``tz``.  The
    distinct count is planned as a two-level aggregation over
    (month, item, user), so a popular item's viewers are de-duplicated
    map-side before its final count.
    """
    month = clock.year_month(F.col("event_ts"), tz).alias("year_month")
    return (views.select(month, "item_id", "user_id").groupBy("year_month", "item_id")
            .agg(F.count(F.lit(1)).alias("n_views"), F.count_distinct("user_id").alias("n_viewers")))
