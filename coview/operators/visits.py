"""What visitors do after one another: visits, click-outs after searches, products viewed after related ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coview.functions import clock, urls
from coview.functions.ids import strict_long
from coview.operators import clicks, search, similarity as S

# The longest pause within a visit.
PAUSE = dt.timedelta(minutes=30)
MICROS_PER_HOUR = 3_600_000_000


def _slot(micros: Column, length: int) -> Column:
    """The start of the stretch of ``length`` that a time lies in."""
    return micros - F.pmod(micros, F.lit(length))


def visits(log: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """One row per visit: a numeric user's rows with no pause longer than ``pause`` between them.

    (user_id, started, ended, n_pages, n_product_views, n_searches, n_click_outs); rows that
    repeat user, time and URI count once, and a null URI is a page of no kind.

    Rows within one stretch of the length of a pause always belong together.  They are counted
    with a plain aggregation, and only these stretches, of which a day has 48 whatever a user
    does in it, are put in order to find the pauses between them.
    """
    length = pause // dt.timedelta(microseconds=1)
    uri = F.col("uri")
    pages = (log.select(strict_long(F.col("user_id")).alias("user_id"), "event_ts", "uri")
             .where(F.col("user_id").isNotNull()).distinct())
    stretches = (pages.groupBy("user_id", _slot(F.unix_micros("event_ts"), length).alias("slot"))
                 .agg(F.min("event_ts").alias("started"), F.max("event_ts").alias("ended"),
                      F.count(F.lit(1)).alias("n_pages"),
                      F.count_if(urls.compare_item_id(uri).isNotNull()).alias("n_product_views"),
                      F.count_if(urls.is_search_uri(uri)).alias("n_searches"),
                      F.count_if(urls.click_product_key(uri).isNotNull()).alias("n_click_outs")))
    order = Window.partitionBy("user_id").orderBy("slot")
    paused = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(order)) > length
    counts = ["n_pages", "n_product_views", "n_searches", "n_click_outs"]
    return (stretches.withColumn("_new", F.coalesce(paused, F.lit(False)).cast("int"))
            .withColumn("_visit", F.sum("_new").over(order))
            .groupBy("user_id", "_visit")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), *(F.sum(c).alias(c) for c in counts))
            .drop("_visit"))


def search_click_outs(log: DataFrame, tz: str = clock.SITE_ZONE) -> DataFrame:
    """(term, n_clicks, n_products): click-outs credited to the user's latest earlier search of the same local day.

    Of several terms searched at that time the lowest counts.  Clicks without such a search, and
    those of no numeric user, are credited to the null term, so ``n_clicks`` adds up to all clicks.

    A user's day is looked at by the hour: the last search of each hour is handed on to the
    hours after it, so no task sorts more than one hour of one user.
    """
    user = strict_long(F.col("user_id")).alias("user_id")
    hour = _slot(clock.local_micros(F.col("event_ts"), tz), MICROS_PER_HOUR).alias("hour")
    clicked = (clicks.click_rows(log).select(user, hour, "event_ts", "product_key")
               .groupBy("user_id", "hour", "event_ts", "product_key").agg(F.count(F.lit(1)).alias("n")))
    searched = (search.search_term_log(log).where(F.col("term") != "").select(user, hour, "event_ts", "term")
                .where(F.col("user_id").isNotNull())
                .groupBy("user_id", "hour", "event_ts").agg(F.min("term").alias("term")))

    # At one time clicks (no term) come first: a search has to be strictly earlier.
    order = (Window.partitionBy("user_id", "hour").orderBy("event_ts", F.col("term").isNotNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (clicked.where(F.col("user_id").isNotNull()).unionByName(searched, allowMissingColumns=True)
              .withColumn("within", F.last("term", ignorenulls=True).over(order)).where(F.col("n").isNotNull()))

    day = _slot(F.col("hour"), 24 * MICROS_PER_HOUR)
    before = Window.partitionBy("user_id", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (within.select("user_id", "hour").distinct()
             .unionByName(searched.groupBy("user_id", "hour").agg(F.max_by("term", "event_ts").alias("term")),
                          allowMissingColumns=True)
             .groupBy("user_id", "hour").agg(F.max("term").alias("term"))
             .withColumn("day", day)
             .select("user_id", "hour", F.last("term", ignorenulls=True).over(before).alias("earlier")))
    credited = (within.join(hours, ["user_id", "hour"])
                .select(F.coalesce("within", "earlier").alias("term"), "product_key", "n"))
    unknown = clicked.where(F.col("user_id").isNull()).select(F.lit(None).cast("string").alias("term"), "product_key", "n")
    return (credited.unionByName(unknown).groupBy("term", "product_key").agg(F.sum("n").alias("n"))
            .groupBy("term").agg(F.sum("n").alias("n_clicks"), F.count(F.lit(1)).alias("n_products")))


def first_views(views: DataFrame) -> DataFrame:
    """(user_id, item_id, first_ts): when each user first viewed each item."""
    return views.groupBy("user_id", "item_id").agg(F.min("event_ts").alias("first_ts"))


def relation_follow_through(firsts: DataFrame, relations: DataFrame) -> DataFrame:
    """(relationtype, stt, n_shown, n_followed, follow_rate): how often users go on to the related product.

    ``firsts`` is :func:`first_views`, best stored, as it is read three times.  A relation is
    shown to everyone who viewed its product, except those who had viewed the related one by
    then; it is followed by those who viewed that later.  Repeated relations and those of
    a product to itself count nowhere.  Users are counted once for each two products, however many
    types and places list them.
    """
    listed = (relations.where("productid <> productidrelation")
              .select("productid", "productidrelation", "relationtype", "stt").distinct())
    pairs = listed.select(F.col("productid").alias("item_id"), "productidrelation").distinct()
    related = firsts.select("user_id", F.col("item_id").alias("productidrelation"), F.col("first_ts").alias("related_ts"))
    both = (firsts.join(pairs, "item_id").join(related, ["user_id", "productidrelation"])
            .groupBy(F.col("item_id").alias("productid"), "productidrelation")
            .agg(F.count_if(F.col("related_ts") <= F.col("first_ts")).alias("knew"),
                 F.count_if(F.col("related_ts") > F.col("first_ts")).alias("followed")))
    viewers = S.item_visitors(firsts).withColumnRenamed("item_id", "productid")
    none = F.lit(0)
    return (listed.join(viewers, "productid", "left").join(both, ["productid", "productidrelation"], "left")
            .groupBy("relationtype", "stt")
            .agg(F.sum(F.coalesce("n_visitors", none) - F.coalesce("knew", none)).cast("bigint").alias("n_shown"),
                 F.sum(F.coalesce("followed", none)).cast("bigint").alias("n_followed"))
            .withColumn("follow_rate", F.try_divide(F.col("n_followed").cast("double"), F.col("n_shown"))))
