"""Time slices of the log, URL hit counts and product click-out reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coview import schemas
from coview.functions import clock, urls
from coview.sources.log import time_window


def page_view_window(log: DataFrame, lo: dt.datetime, hi: dt.datetime, **kw) -> DataFrame:
    """Rows with lo < event_ts < hi, both ends strict, as the monthly scan reads them."""
    return time_window(log, lo, hi, include_lo=False, include_hi=False, **kw)


def day_slice(log: DataFrame, anchor: dt.datetime, offset_days: int = -1,
              tz: str = clock.SITE_ZONE, **kw) -> DataFrame:
    """One local calendar day: the anchor's local date plus ``offset_days``, [start, end)."""
    lo, hi = clock.day_bounds(anchor, offset_days, tz)
    return time_window(log, lo, hi, tz=tz, **kw)


def month_slice(log: DataFrame, year: int, month: int, tz: str = clock.SITE_ZONE, **kw) -> DataFrame:
    """One local calendar month (month 1-12), judged by event_ts, [start, end)."""
    lo, hi = clock.month_bounds(year, month, tz)
    return time_window(log, lo, hi, tz=tz, **kw)


def bucket_log_by_month(log: DataFrame, tz: str = clock.SITE_ZONE) -> DataFrame:
    """Every row with year_month recomputed from event_ts in ``tz`` and its local-time text."""
    ts = F.col("event_ts")
    return log.select(clock.year_month(ts, tz).alias("year_month"), "event_ts", "uri", "user_id",
                      "logged_ts", clock.local_time_text(ts, tz).alias("local_time"))


def with_month(log: DataFrame, tz: str = clock.SITE_ZONE) -> DataFrame:
    """The five log columns with year_month recomputed from event_ts."""
    return log.select(clock.year_month(F.col("event_ts"), tz).alias("year_month"),
                      *schemas.LOG_COLUMNS[1:])


def url_hit_count(log: DataFrame, url: str) -> DataFrame:
    """One row, n_hits: rows whose URI equals ``url`` exactly; 0 when none."""
    return log.where(F.col("uri") == F.lit(url)).agg(F.count(F.lit(1)).alias("n_hits"))


def url_hit_counts(log: DataFrame) -> DataFrame:
    """(uri, n_hits) per exact URI text; NULL URIs are left out."""
    return (log.where(F.col("uri").isNotNull())
            .groupBy("uri").agg(F.count(F.lit(1)).alias("n_hits")))


def click_rows(log: DataFrame) -> DataFrame:
    """Click-out rows with their product key text: the log columns plus product_key."""
    # 'direct.htm' somewhere in the URI is a pushed-down prefilter; the exact
    # test after trimming trailing slashes follows.
    key = urls.click_product_key(F.col("uri"))
    return (log.where(F.col("uri").contains(urls.CLICK_SUFFIX))
            .withColumn("product_key", key).where(F.col("product_key").isNotNull()))


def product_clicks(log: DataFrame) -> DataFrame:
    """(product_key, n_clicks) over every click-out row, repeats counted."""
    return (click_rows(log).groupBy("product_key")
            .agg(F.count(F.lit(1)).alias("n_clicks")))


def monthly_product_clicks(log: DataFrame, tz: str = clock.SITE_ZONE) -> DataFrame:
    """(year_month, product_key, n_clicks) with the month recomputed in ``tz``."""
    rows = click_rows(log).select(clock.year_month(F.col("event_ts"), tz).alias("year_month"),
                                  "product_key")
    return rows.groupBy("year_month", "product_key").agg(F.count(F.lit(1)).alias("n_clicks"))


def partner_clicked_products(clicks: DataFrame, partner_products: DataFrame) -> DataFrame:
    """(partner, product_key, n_clicks) for each listed key with a click; a key listed twice counts once."""
    listed = partner_products.select("partner", "product_key").distinct()
    return listed.join(clicks, "product_key").select("partner", "product_key", "n_clicks")


def partner_click_report(clicks: DataFrame, partner_products: DataFrame) -> DataFrame:
    """(partner, n_products, n_clicks) per distinct partner; 0 and 0 when nothing matched."""
    matched = (partner_clicked_products(clicks, partner_products).groupBy("partner")
               .agg(F.count(F.lit(1)).alias("n_products"), F.sum("n_clicks").alias("n_clicks")))
    partners = partner_products.select("partner").distinct()
    return partners.join(matched, "partner", "left").select(
        "partner",
        F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"),
        F.coalesce("n_clicks", F.lit(0)).cast("bigint").alias("n_clicks"))


def product_click_through(log: DataFrame) -> DataFrame:
    """(item_id, n_views, n_clicks, ctr) per product, any user, repeats counted.

    One pass over the log: each row is tagged as a view or a click of a
    numeric product id, then a single aggregation counts both.
    """
    uri = F.col("uri")
    view_id = urls.compare_item_id(uri)
    click_id = urls.click_item_id(uri)
    tagged = (log.where(uri.endswith(urls.COMPARE_SUFFIX) | uri.contains(urls.CLICK_SUFFIX))
              .select(view_id.alias("v"), F.when(view_id.isNull(), click_id).alias("k")))
    per_item = (tagged.select(F.coalesce("v", "k").alias("item_id"),
                              F.col("v").isNotNull().cast("int").alias("is_view"),
                              F.col("k").isNotNull().cast("int").alias("is_click"))
                .where(F.col("item_id").isNotNull())
                .groupBy("item_id")
                .agg(F.sum("is_view").cast("bigint").alias("n_views"),
                     F.sum("is_click").cast("bigint").alias("n_clicks")))
    return per_item.withColumn("ctr", F.try_divide(F.col("n_clicks").cast("double"),
                                                   F.nullif(F.col("n_views"), F.lit(0))))


def monthly_partner_click_report(monthly_clicks: DataFrame, partner_products: DataFrame) -> DataFrame:
    """(partner, year_month, n_products, n_clicks) for each month in which a partner's products were clicked.

    ``monthly_clicks`` is :func:`monthly_product_clicks`; a key the partner
    lists twice counts once.  Months without a click of the partner's
    products have no row.  The partner list joins the click counts per
    (month, key), which are already aggregated, so a hot product adds one
    row per month, not one per click.
    """
    listed = partner_products.select("partner", "product_key").distinct()
    return (listed.join(monthly_clicks, "product_key")
            .groupBy("partner", "year_month")
            .agg(F.count(F.lit(1)).alias("n_products"), F.sum("n_clicks").cast("bigint").alias("n_clicks")))


def listed_product_clicks(log: DataFrame, listed: DataFrame) -> DataFrame:
    """(product_key, n_clicks) for every distinct key in ``listed``, 0 when it was not clicked."""
    return (listed.select("product_key").distinct().join(product_clicks(log), "product_key", "left")
            .select("product_key", F.coalesce("n_clicks", F.lit(0)).cast("bigint").alias("n_clicks")))
