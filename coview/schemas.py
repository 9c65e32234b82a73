"""Schemas of the input log and of every table the library stores."""

from __future__ import annotations

from pyspark.sql import types as T

PAGE_VIEWS = T.StructType([
    T.StructField("year_month", T.IntegerType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("uri", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("logged_ts", T.TimestampType()),
])
LOG_COLUMNS = [f.name for f in PAGE_VIEWS.fields]

INTERACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
])
ITEM_VISITORS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("n_visitors", T.LongType()),
])
COOCCURRENCE = T.StructType([
    T.StructField("id1", T.LongType()),
    T.StructField("id2", T.LongType()),
    T.StructField("c", T.LongType()),
])
PAIR_STATS = T.StructType([
    T.StructField("id1", T.LongType()),
    T.StructField("id2", T.LongType()),
    T.StructField("a", T.LongType()),
    T.StructField("b", T.LongType()),
    T.StructField("c", T.LongType()),
])
RECOMMENDATIONS = T.StructType([
    T.StructField("id1", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("id2", T.LongType()),
    T.StructField("score", T.DoubleType()),
])
ITEM_USERS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("user_ids", T.ArrayType(T.LongType())),
])
USER_ITEMS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_ids", T.ArrayType(T.LongType())),
])
RELATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("productid", T.LongType()),
    T.StructField("productidrelation", T.LongType()),
    T.StructField("stt", T.IntegerType()),
    T.StructField("relationtype", T.IntegerType()),
])
MONTHLY_CLICKS = T.StructType([
    T.StructField("year_month", T.IntegerType()),
    T.StructField("product_key", T.StringType()),
    T.StructField("n_clicks", T.LongType()),
])
CLICK_CHANGES = T.StructType([
    T.StructField("year_month", T.IntegerType()),
    T.StructField("product_key", T.StringType()),
    T.StructField("n_before", T.LongType()),
    T.StructField("n_clicks", T.LongType()),
])
INTERACTION_LINES = T.StructType([T.StructField("line", T.StringType())])
PARTNER_PRODUCTS = T.StructType([
    T.StructField("partner", T.StringType()),
    T.StructField("product_key", T.StringType()),
])
SEARCH_KEYWORDS = T.StructType([
    T.StructField("keyword_id", T.LongType()),
    T.StructField("keyword", T.StringType()),
])
RUN_MARKS = T.StructType([
    T.StructField("job_name", T.StringType()),
    T.StructField("mark_ms", T.LongType()),
])

# Tables of counts, with their keys: their parts are increments, which add up to the table.
COUNTS = {"item_visitors": ["item_id"], "cooccurrence": ["id1", "id2"], "monthly_clicks": ["year_month", "product_key"]}

# Tables of the snapshots, by name.
SNAPSHOT_TABLES = {
    "interactions": INTERACTIONS,
    "item_visitors": ITEM_VISITORS,
    "cooccurrence": COOCCURRENCE,
    "pair_stats": PAIR_STATS,
    "recommendations": RECOMMENDATIONS,
    "item_users": ITEM_USERS,
    "user_items": USER_ITEMS,
    "relations": RELATIONS,
    "batch": INTERACTIONS,
    "monthly_clicks": MONTHLY_CLICKS,
    "click_changes": CLICK_CHANGES,
}
