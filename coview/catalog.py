"""Named jobs over a folder of input tables.

Each function takes a SparkSession and a folder holding the input tables
as Parquet (``page_views.parquet``, ``interaction_lines.parquet``,
``partner_products.parquet``, ``product_relations.parquet``,
``legacy_item_lists.parquet``, ``search_keywords.parquet``,
``run_marks.parquet``) and returns the job's result as a DataFrame.
Jobs that store tables write them under a fresh run folder inside the
session's ``spark.checkpoint.dir`` and return what they committed, read
back from storage.

The fixed parameters below are those of the site's scheduled reports:
the site's zone is UTC+07:00, the monthly scan covers March 2015 and the
incremental jobs split the log at the start of April 2015.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview import schemas
from coview.functions import clock
from coview.operators import adjacency, approx, clicks, delta as D, groups, personal, relations as R, search
from coview.operators import similarity as S, views, visits as V
from coview.plans import publish as P, rebuild as RB, refresh as RF, reports
from coview.session import run_folder
from coview.sources.log import read_page_views, read_table
from coview.sources.store import SnapshotStore

log_ = logging.getLogger(__name__)

ZONE = clock.SITE_ZONE
K = S.TOP_K
# The monthly scan: strictly between these two local instants.
WINDOW_LO = clock.local_instant(2015, 3, 1, ZONE)
WINDOW_HI = clock.local_instant(2015, 3, 31, ZONE, 23, 59, 59)
# The incremental jobs: history before the cut, the batch from it on.
CUT = clock.local_instant(2015, 4, 1, ZONE)
# The URL whose hits the click count reports: the best-selling product's click-out page.
CLICK_URL = "http://compare.example/lumexa-dien-ghe-ep-ti-sofa-may-cham-kinh/74177219860905550/direct.htm"
# The later of two runs that continue from a saved mark.
LATER = clock.local_instant(2015, 5, 1, ZONE)
DAY_SLICE_ANCHOR = clock.local_instant(2015, 3, 1, ZONE, 10)
DAILY_ANCHOR = clock.local_instant(2015, 3, 21, ZONE, 10)
INGEST_JOB = "recommendation_refresh"
REFRESH_JOB = "recommendation_refresh"
CLICK_JOB = "click_report"
INGEST_NOW = CUT
DAILY_JOB = "daily_refresh"


# ------------------------------------------------------------------ inputs

def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-view log of the folder, with its five columns."""
    return read_page_views(spark, _path(data_dir, "page_views"))


def _table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return read_table(spark, _path(data_dir, name), schema)


def _written(spark, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh run folder and read back.

    Jobs whose plans read the interactions in several branches (salt
    counts, both sides of the pair join, visitor counts) then scan the
    small distinct table instead of filtering and de-duplicating the whole
    log once per branch, and a lost executor recomputes from the files.
    """
    folder = run_folder(spark, name)
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _interactions(spark, data_dir) -> DataFrame:
    return _written(spark, views.interactions_from_log(page_views(spark, data_dir)), "interactions")


def _split(spark, data_dir):
    """(history, batch): distinct interactions of product views before / from the cut."""
    pv = views.parse_product_views(page_views(spark, data_dir))
    history = views.distinct_interactions(pv.where(F.col("event_ts") < clock.instant(CUT)))
    batch = views.distinct_interactions(pv.where(F.col("event_ts") >= clock.instant(CUT)))
    return history, batch


def _delta(spark, data_dir):
    """(history, delta), each written once: the log is read twice, however often a job uses them."""
    history, batch = (_written(spark, df, "interactions") for df in _split(spark, data_dir))
    return history, _written(spark, D.new_interactions(batch, history), "interactions")


# ------------------------------------------------------------ the log itself

def product_view_filter(spark, data_dir):
    """Log rows of known visitors on compare pages, before any id parsing."""
    return views.product_view_filter(page_views(spark, data_dir))


def tag_product_ids(spark, data_dir):
    """Every log row with the product id text of its compare-page URI, NULL elsewhere."""
    return views.tag_product_ids(page_views(spark, data_dir))


def parse_product_views(spark, data_dir):
    """Numeric (user, item) rows of all product views, repeats kept."""
    return views.parse_product_views(page_views(spark, data_dir))


def quarantine_page_views(spark, data_dir):
    """Rejected compare-page rows, written to their own table and read back."""
    folder = run_folder(spark, "quarantine")
    views.quarantine_page_views(page_views(spark, data_dir)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def page_view_window(spark, data_dir):
    """Log rows strictly inside the monthly scan's two local-time bounds."""
    return clicks.page_view_window(page_views(spark, data_dir), WINDOW_LO, WINDOW_HI)


def day_slice(spark, data_dir):
    """Log rows of the local day before the anchor time."""
    return clicks.day_slice(page_views(spark, data_dir), DAY_SLICE_ANCHOR, -1, ZONE)


def month_slice(spark, data_dir):
    """Log rows of local March 2015."""
    return clicks.month_slice(page_views(spark, data_dir), 2015, 3, ZONE)


def bucket_log_by_month(spark, data_dir):
    """The log with recomputed month buckets, written partitioned by year_month and read back."""
    folder = run_folder(spark, "month-buckets")
    out = clicks.bucket_log_by_month(page_views(spark, data_dir), ZONE)
    out.write.mode("errorifexists").partitionBy("year_month").parquet(folder)
    schema = out.schema
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


# --------------------------------------------------------------- similarity

def _rebuilt(spark, data_dir, table):
    """``table`` of a rebuilt snapshot that holds it and what it is made from."""
    root = run_folder(spark, "rebuild")
    return RB.rebuild_from_log(spark, _path(data_dir, "page_views"), root, K, ZONE, last=table).read(table)


def rebuild_recommendations(spark, data_dir):
    """Full rebuild: each item's ten best neighbours by Jaccard similarity, from a committed snapshot."""
    return _rebuilt(spark, data_dir, "recommendations")


def item_view_counts_by_month(spark, data_dir):
    """Monthly product views and distinct viewers per item, in the site's zone."""
    return views.item_view_counts_by_month(views.parse_product_views(page_views(spark, data_dir)), ZONE)


def distinct_interactions(spark, data_dir):
    """The distinct (user, item) table that a snapshot starts from."""
    return _rebuilt(spark, data_dir, "interactions")


def item_visitors(spark, data_dir):
    """Distinct visitors per item, as stored in a snapshot."""
    return _rebuilt(spark, data_dir, "item_visitors")


def cooccurrence(spark, data_dir):
    """Co-visitors per item pair, as stored in a snapshot."""
    return _rebuilt(spark, data_dir, "cooccurrence")


def pair_stats(spark, data_dir):
    """Each co-viewed pair with both items' visitor counts, as stored in a snapshot."""
    return _rebuilt(spark, data_dir, "pair_stats")


def item_pairs(spark, data_dir):
    """Per user, every unordered pair of two different items the user viewed."""
    return S.item_pairs(_interactions(spark, data_dir))


def _stats(spark, data_dir):
    return S.interaction_stats(_interactions(spark, data_dir))


def jaccard_scores(spark, data_dir):
    """Jaccard score of every co-viewed pair."""
    return S.jaccard_scores(_stats(spark, data_dir))


def symmetric_scores(spark, data_dir):
    """Every scored pair in both directions."""
    return S.symmetric_scores(S.jaccard_scores(_stats(spark, data_dir)))


def top_neighbours(spark, data_dir):
    """Each item's three best neighbours."""
    return S.top_neighbours(S.symmetric_scores(S.jaccard_scores(_stats(spark, data_dir))), 3)


def recommendations_as_written(spark, data_dir):
    """The historical ranking: integer score, least similar first, unparsable ids as item -1."""
    inter = views.interactions_from_log(page_views(spark, data_dir), unmatched_item=-1)
    return S.recommend(_written(spark, inter, "interactions"), K, integer_score=True, ascending=True)


def user_recommendations(spark, data_dir):
    """Each user's ten products most supported by what the user has viewed, without those viewed."""
    inter = _interactions(spark, data_dir)
    return personal.user_recommendations(inter, _written(spark, S.recommend(inter, K), "recommendations"), K)


def evaluate_recommendations(spark, data_dir):
    """How well the history before the cut foretells what users view from then on, against the most viewed items."""
    history, later = (_written(spark, df, "interactions") for df in _split(spark, data_dir))
    return personal.evaluate(history, later, _written(spark, S.recommend(history, K), "recommendations"),
                             lambda df: _written(spark, df, "evaluation"), K)


def product_groups(spark, data_dir):
    """The catalogue in groups of products that the same visitors look at."""
    recs = S.recommend(_interactions(spark, data_dir), K)
    return groups.product_groups(_written(spark, recs, "recommendations"), lambda df: _written(spark, df, "groups"))


def monthly_recommendations(spark, data_dir):
    """Recommendations from March 2015 (local time) only."""
    lo, hi = clock.month_bounds(2015, 3, ZONE)
    root = run_folder(spark, "monthly")
    return RB.rebuild_from_log(spark, _path(data_dir, "page_views"), root, K, ZONE, lo, hi).read(
        "recommendations")


def union_pair_tables(spark, data_dir):
    """Pair stats united by column name with a two-column pair-key table; absent counts are NULL."""
    stats = _written(spark, _stats(spark, data_dir), "pair-stats")  # both parts read it
    return stats.unionByName(stats.select("id1", "id2"), allowMissingColumns=True)


# ------------------------------------------------------- adjacency and text

def _adjacency(spark, data_dir):
    return RB.store_adjacency(spark, _interactions(spark, data_dir), run_folder(spark, "adjacency"))


def item_users(spark, data_dir):
    """Each item's sorted visitor list, stored with the interactions."""
    return _adjacency(spark, data_dir).read("item_users")


def user_items(spark, data_dir):
    """Each user's sorted item list, stored with the interactions."""
    return _adjacency(spark, data_dir).read("user_items")


def export_item_user_text(spark, data_dir):
    """Item-users lists in the legacy text form, written to the legacy folder and read back."""
    folder = run_folder(spark, "legacy-item-users")
    out = adjacency.export_id_lists(adjacency.item_users(_interactions(spark, data_dir)), "item_id", "user_ids")
    out.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def export_user_item_text(spark, data_dir):
    """User-items lists as text, each id followed by a comma."""
    return adjacency.export_id_lists(adjacency.user_items(_interactions(spark, data_dir)), "user_id", "item_ids")


def import_legacy_lists(spark, data_dir):
    """Stored comma-separated visitor lists turned into integer arrays."""
    legacy = _table(spark, data_dir, "legacy_item_lists", None).select("id", "list")
    return adjacency.import_id_lists(legacy)


def _lines(spark, data_dir):
    return _table(spark, data_dir, "interaction_lines", schemas.INTERACTION_LINES)


def parse_interaction_lines(spark, data_dir):
    """Distinct numeric interactions of the text interaction log; malformed lines dropped."""
    snap, rejected = RB.rebuild_from_lines(spark, _lines(spark, data_dir), run_folder(spark, "lines"), K,
                                           last="interactions")
    log_.info("interaction lines rejected: %d", rejected)
    return snap.read("interactions")


def interaction_lines_quarantine(spark, data_dir, strict=False):
    """Lines of the text interaction log that give no interaction, with the reason; ``strict`` fails on the first one."""
    rejected = views.interaction_lines_quarantine(_lines(spark, data_dir))
    if strict:
        views.require_clean(rejected, "interaction line")
    return rejected


def rebuild_from_interaction_lines(spark, data_dir):
    """Full rebuild starting from the text interaction log."""
    snap, rejected = RB.rebuild_from_lines(spark, _lines(spark, data_dir), run_folder(spark, "lines"), K)
    log_.info("interaction lines rejected: %d", rejected)
    return snap.read("recommendations")


# -------------------------------------------------------------- incremental

def new_interactions(spark, data_dir):
    """Interactions from the cut on that the history before it lacks."""
    return _delta(spark, data_dir)[1]


def append_interactions(spark, data_dir):
    """History committed first; the batch's new rows then appended as a part of the next version."""
    history, batch = _split(spark, data_dir)
    store = SnapshotStore(spark, run_folder(spark, "append"))
    w = store.begin()
    w.write("interactions", history)
    base = w.commit("history")
    w = store.begin(base=base)
    w.append("interactions", D.new_interactions(batch, base.read("interactions")))
    return w.commit("append").read("interactions")


def delta_user_items(spark, data_dir):
    """Each batch user's items that are new for that user."""
    return D.delta_user_items(_delta(spark, data_dir)[1])


def delta_visitors(spark, data_dir):
    """New visitors per item from the batch."""
    return D.delta_visitors(_delta(spark, data_dir)[1])


def delta_pair_increments(spark, data_dir):
    """Growth of each pair's co-view count from the batch, smaller id first."""
    history, delta = _delta(spark, data_dir)
    return D.delta_pair_increments(delta, history)


def delta_pair_increments_directed(spark, data_dir):
    """The pair-count growth from the batch, listed in both directions."""
    history, delta = _delta(spark, data_dir)
    return D.directed(D.delta_pair_increments(delta, history))


def merge_cooccurrence(spark, data_dir):
    """Stored pair counts plus the batch's increments."""
    history, delta = _delta(spark, data_dir)
    return D.merge_cooccurrence(S.cooccurrence(history), D.delta_pair_increments(delta, history))


def merge_item_visitors(spark, data_dir):
    """Stored visitor counts plus the batch's new visitors."""
    history, delta = _delta(spark, data_dir)
    return D.merge_item_visitors(S.item_visitors(history), D.delta_visitors(delta))


def merge_user_items(spark, data_dir):
    """Each user's stored item list united with the user's new items."""
    history, delta = _delta(spark, data_dir)
    return D.merge_user_items(adjacency.user_items(history), D.delta_user_items(delta))


def refresh_pair_stats(spark, data_dir):
    """Pair counts and both visitor counts after folding in the batch."""
    history, delta = _delta(spark, data_dir)
    visitors = D.merge_item_visitors(S.item_visitors(history), D.delta_visitors(delta))
    cooc = D.merge_cooccurrence(S.cooccurrence(history), D.delta_pair_increments(delta, history))
    return S.pair_stats(cooc, visitors)


def _history_snapshot(spark, data_dir, hi, name, job=None):
    root = run_folder(spark, name)
    RB.rebuild_from_log(spark, _path(data_dir, "page_views"), root, K, ZONE, None, hi, mark_job=job)
    return root


def refresh_recommendations(spark, data_dir):
    """Rebuild from the rows before the cut, then refresh with the rest."""
    root = _history_snapshot(spark, data_dir, CUT, "refresh")
    return RF.refresh_from_log(spark, root, _path(data_dir, "page_views"), CUT, None, K).read(
        "recommendations")


def ingest_since_mark(spark, data_dir):
    """Interactions viewed from the job's stored mark up to the cut; the mark then moves to the cut."""
    marks = _table(spark, data_dir, "run_marks", schemas.RUN_MARKS)
    snap = RF.ingest_since_mark(spark, page_views(spark, data_dir), run_folder(spark, "ingest"),
                                INGEST_JOB, INGEST_NOW, marks)
    return snap.read("batch")


def ingest_by_arrival(spark, data_dir):
    """The batch of interactions whose rows reached the log since the job's mark, late events included."""
    marks = _table(spark, data_dir, "run_marks", schemas.RUN_MARKS)
    snap = RF.ingest_since_mark(spark, page_views(spark, data_dir), run_folder(spark, "ingest-arrival"),
                                INGEST_JOB, INGEST_NOW, marks, time_column="logged_ts")
    return snap.read("batch")


def _saved_mark(spark, data_dir, job) -> int:
    marks = _table(spark, data_dir, "run_marks", schemas.RUN_MARKS)
    # One small row per job.
    saved = marks.where(F.col("job_name") == job).select("mark_ms").first()
    if saved is None:
        raise LookupError(f"run_marks has no mark for {job}")
    return saved.mark_ms


def refresh_from_saved_mark(spark, data_dir):
    """Two runs that continue from the job's saved mark with all rows that reached the log since."""
    mark = _saved_mark(spark, data_dir, REFRESH_JOB)
    log, root = page_views(spark, data_dir), run_folder(spark, "from-mark")
    RB.rebuild(spark, RF.log_interactions(log, None, clock.to_datetime_ms(mark), "logged_ts"), root, K,
               marks={REFRESH_JOB: mark})
    for now in (CUT, LATER):
        snap = RF.refresh_from_mark(spark, log, root, REFRESH_JOB, now, K)
    return snap.read("recommendations")


def compact_snapshot(spark, data_dir):
    """The pair counts of a snapshot that eight refreshes have split, after its compaction."""
    start = clock.local_instant(2015, 3, 25, ZONE)
    root = _history_snapshot(spark, data_dir, start, "compact", DAILY_JOB)
    log = page_views(spark, data_dir)
    RF.refresh_days(spark, log, root, CUT, ZONE, K, DAILY_JOB)
    RF.refresh(spark, root, RF.log_interactions(log, CUT, None), K)
    return RF.compact(spark, root).read("cooccurrence")


def daily_refresh_recommendations(spark, data_dir):
    """Snapshot of the days before 2015-03-20 (local), refreshed with that day."""
    day_lo, _ = clock.day_bounds(DAILY_ANCHOR, -1, ZONE)
    root = _history_snapshot(spark, data_dir, day_lo, "daily", DAILY_JOB)
    snap = RF.daily_refresh(spark, page_views(spark, data_dir), root, DAILY_ANCHOR, -1, ZONE, K, DAILY_JOB)
    return snap.read("recommendations")


def iterative_daily_refresh(spark, data_dir):
    """February snapshot, then one committed refresh per local day of March 2015."""
    start, end = clock.month_bounds(2015, 3, ZONE)
    root = _history_snapshot(spark, data_dir, start, "iterative", DAILY_JOB)
    snap = RF.refresh_days(spark, page_views(spark, data_dir), root, end, ZONE, K, DAILY_JOB)
    return snap.read("recommendations")


# ------------------------------------------------------------ click reports

def url_click_count(spark, data_dir):
    """Hits on the click-out URL within the monthly scan's window, as one row."""
    window = clicks.page_view_window(page_views(spark, data_dir), WINDOW_LO, WINDOW_HI)
    counted = clicks.url_hit_count(window, CLICK_URL)
    n_hits = counted.first().n_hits
    log_.info("%d hits on %s", n_hits, CLICK_URL)
    return spark.createDataFrame([(n_hits,)], counted.schema)


def url_hit_counts(spark, data_dir):
    """Hits per exact URI within the monthly scan's window."""
    return clicks.url_hit_counts(clicks.page_view_window(page_views(spark, data_dir), WINDOW_LO, WINDOW_HI))


def product_clicks(spark, data_dir):
    """Click-outs per product key over the whole log."""
    return clicks.product_clicks(page_views(spark, data_dir))


def monthly_product_clicks(spark, data_dir):
    """Click-outs per product key and local month."""
    return clicks.monthly_product_clicks(page_views(spark, data_dir), ZONE)


def _partners(spark, data_dir):
    return _table(spark, data_dir, "partner_products", schemas.PARTNER_PRODUCTS)


def partner_click_report(spark, data_dir):
    """Per partner merchant: listed products that were clicked, and their clicks."""
    return clicks.partner_click_report(clicks.product_clicks(page_views(spark, data_dir)),
                                       _partners(spark, data_dir))


def monthly_partner_click_report(spark, data_dir):
    """Per partner and local month: clicked listed products and their clicks."""
    monthly = clicks.monthly_product_clicks(page_views(spark, data_dir), ZONE)
    return clicks.monthly_partner_click_report(monthly, _partners(spark, data_dir))


def partner_clicked_products(spark, data_dir):
    """Each partner's clicked listed products with their clicks."""
    return clicks.partner_clicked_products(clicks.product_clicks(page_views(spark, data_dir)),
                                           _partners(spark, data_dir))


def product_click_through(spark, data_dir):
    """Per product: compare-page views, click-outs and their ratio."""
    return clicks.product_click_through(page_views(spark, data_dir))


def refresh_click_report(spark, data_dir):
    """The monthly click counts that changed when clicks logged since the report's saved mark were added."""
    log, root = page_views(spark, data_dir), run_folder(spark, "click-report")
    reports.store_click_report(spark, log, root, CLICK_JOB, clock.to_datetime_ms(_saved_mark(spark, data_dir, CLICK_JOB)), ZONE)
    return reports.refresh_click_report(spark, log, root, CLICK_JOB, LATER, ZONE)


def visits(spark, data_dir):
    """Each visit with its first and last page and what was done in it."""
    return V.visits(page_views(spark, data_dir))


# ------------------------------------------------------------------- search

def _terms(spark, data_dir):
    return search.search_term_log(page_views(spark, data_dir))


def search_term_log(spark, data_dir):
    """One search term per site-search page view."""
    return _terms(spark, data_dir)


def search_term_counts(spark, data_dir):
    """Searches and distinct searchers per term."""
    return search.search_term_counts(_terms(spark, data_dir))


def keyword_search_counts(spark, data_dir):
    """How often each keyword of the keyword table was searched."""
    keywords = _table(spark, data_dir, "search_keywords", schemas.SEARCH_KEYWORDS)
    return search.keyword_search_counts(keywords, _terms(spark, data_dir))


def top_search_terms_by_month(spark, data_dir):
    """The ten most searched terms of each local month."""
    return search.top_search_terms_by_month(_terms(spark, data_dir), 10, ZONE)


def search_term_products(spark, data_dir):
    """For each search term, the ten products most users viewed after searching for it."""
    log = page_views(spark, data_dir)
    return search.search_term_products(search.search_term_log(log), views.parse_product_views(log), 10, ZONE)


def search_click_outs(spark, data_dir):
    """Click-outs to merchants credited to the search before them, per search term."""
    return V.search_click_outs(page_views(spark, data_dir), ZONE)


def approx_search_term_users(spark, data_dir):
    """Estimated distinct searchers per term from HyperLogLog sketches."""
    return approx.approx_search_term_users(_terms(spark, data_dir))


def approx_top_neighbours(spark, data_dir):
    """Each item's ten best neighbours by MinHash-estimated audience overlap."""
    return approx.approx_top_neighbours(_interactions(spark, data_dir), K)


def approx_item_visitors(spark, data_dir):
    """Estimated distinct visitors per item from HyperLogLog sketches."""
    return approx.approx_item_visitors(views.parse_product_views(page_views(spark, data_dir)))


# ---------------------------------------------------------- serving table

def _relations(spark, data_dir):
    return _table(spark, data_dir, "product_relations", schemas.RELATIONS)


def relation_rows(spark, data_dir):
    """Rebuilt recommendations as rows of the serving relation table."""
    return R.relation_rows(S.recommend(_interactions(spark, data_dir), K))


def relation_follow_through(spark, data_dir):
    """How often visitors go on to the related products of the serving table, per type and place."""
    firsts = _written(spark, V.first_views(views.parse_product_views(page_views(spark, data_dir))), "first-views")
    return V.relation_follow_through(firsts, _relations(spark, data_dir))


def purge_generated_relations(spark, data_dir):
    """The serving table with every generated row removed."""
    result = P.purge(spark, run_folder(spark, "serving"), _relations(spark, data_dir))
    log_.info("generated relations deleted: %d", result.n_deleted)
    return result.snapshot.read("relations")


def relation_count(spark, data_dir):
    """Rows of the serving relation table, all types together."""
    return R.relation_count(_relations(spark, data_dir))


def relation_counts_by_type(spark, data_dir):
    """Rows and distinct products of the serving table per relation type."""
    return R.relation_counts_by_type(_relations(spark, data_dir))


def publish_recommendations(spark, data_dir):
    """Rebuild, then replace the generated rows of the serving table with the new recommendations."""
    recs = _rebuilt(spark, data_dir, "recommendations")
    result = P.publish(spark, recs, run_folder(spark, "serving"), _relations(spark, data_dir))
    log_.info("published: %d deleted, %d inserted", result.n_deleted, result.n_inserted)
    return result.snapshot.read("relations")


def publish_relation_changes(spark, data_dir):
    """The changes that bring the serving table up to date with fresh recommendations, once applied."""
    recs = S.recommend(_interactions(spark, data_dir), K)
    result = P.publish_changes(spark, recs, run_folder(spark, "serving"), _relations(spark, data_dir))
    log_.info("published: %d inserted, %d updated, %d deleted", result.n_inserted, result.n_updated, result.n_deleted)
    return result.changes


# ---------------------------------------------------------------- streaming

def _stream(spark, data_dir):
    from coview.streaming import jobs
    # A source has to be a folder or a glob; this one matches the table alone, be it a file or a folder.
    path = _path(data_dir, "page_views")
    return jobs, jobs.read_log_stream(spark, f"{path[:-1]}[{path[-1]}]", max_files_per_trigger=1000)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_new_interactions(spark, data_dir):
    """Interactions appended once each as the log streams in."""
    jobs, log = _stream(spark, data_dir)
    folder = run_folder(spark, "stream-interactions")
    _await(jobs.stream_new_interactions(log, f"{folder}/out", f"{folder}/checkpoint"))
    return spark.read.schema(schemas.INTERACTIONS).parquet(f"{folder}/out")


def stream_refresh_recommendations(spark, data_dir):
    """Recommendations kept current by folding each streamed micro-batch into the snapshot."""
    jobs, log = _stream(spark, data_dir)
    folder = run_folder(spark, "stream-refresh")
    _await(jobs.stream_refresh(log, f"{folder}/snapshot", f"{folder}/checkpoint", K))
    return SnapshotStore(spark, f"{folder}/snapshot").latest().read("recommendations")


def stream_product_clicks(spark, data_dir):
    """Running click-outs per product key over the streamed log."""
    jobs, log = _stream(spark, data_dir)
    folder = run_folder(spark, "stream-clicks")
    _await(jobs.stream_product_clicks(log, f"{folder}/out", f"{folder}/checkpoint"))
    return jobs.current_counts(spark, f"{folder}/out", "product_key", "n_clicks")


def stream_search_term_counts(spark, data_dir):
    """Running searches per term over the streamed log."""
    jobs, log = _stream(spark, data_dir)
    folder = run_folder(spark, "stream-search")
    _await(jobs.stream_search_term_counts(log, f"{folder}/out", f"{folder}/checkpoint"))
    return jobs.current_counts(spark, f"{folder}/out", "term", "n_searches")


def stream_partner_click_report(spark, data_dir):
    """The partner click report kept current over the streamed log."""
    jobs, log = _stream(spark, data_dir)
    folder = run_folder(spark, "stream-partners")
    _await(jobs.stream_partner_click_report(log, _partners(spark, data_dir), f"{folder}/out",
                                            f"{folder}/checkpoint"))
    return jobs.current_report(spark, f"{folder}/out")


def stream_month_buckets(spark, data_dir):
    """Streamed log rows filed into local month partitions."""
    jobs, log = _stream(spark, data_dir)
    folder = run_folder(spark, "stream-months")
    _await(jobs.stream_month_buckets(log, f"{folder}/out", f"{folder}/checkpoint", ZONE))
    return spark.read.schema(schemas.PAGE_VIEWS).parquet(f"{folder}/out").select(*schemas.LOG_COLUMNS)
