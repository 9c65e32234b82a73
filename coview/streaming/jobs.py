"""Structured Streaming jobs over the page-view log.

Every job keeps its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch with no row lost or counted twice:

* :func:`stream_new_interactions` de-duplicates (user, item) over all time
  in the state store (no watermark: a returning viewer is never new again)
  and appends each interaction once to a Parquet table, whose file sink is
  exactly-once;
* :func:`stream_refresh` folds each micro-batch into the recommendation
  snapshot with :func:`coview.plans.refresh.refresh`; a micro-batch
  that is replayed is folded in again and changes nothing, and a half-done
  one leaves no commit and is redone;
* :func:`stream_counts` keeps running counts in the state store and writes
  only the keys that changed, one folder per micro-batch (rewritten as a
  whole on replay); the current table is the latest value of every key;
* :func:`stream_month_buckets` files rows into year_month partitions.

For a one-off catch-up, ``available_now=True`` processes everything present
in bounded micro-batches and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coview import schemas
from coview.functions import clock
from coview.operators import clicks, search, similarity as S, views
from coview.plans import rebuild as RB, refresh as RF
from coview.sources.store import SnapshotStore


def read_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """The log as a stream of files arriving under ``source``."""
    reader = spark.readStream.schema(schemas.PAGE_VIEWS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source).select(*schemas.LOG_COLUMNS)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_new_interactions(log: DataFrame, output: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append each (user_id, item_id) to ``output`` once, when first seen."""
    firsts = (views.parse_product_views(log).select("user_id", "item_id")
              .dropDuplicates(["user_id", "item_id"]))
    writer = (firsts.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def fold_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int,
               k: int = S.TOP_K, block: int = S.PAIR_BLOCK) -> None:
    """Fold one micro-batch of interactions into the snapshot under ``root``.

    A batch that comes again, after a stop or from a new checkpoint, holds no
    interaction that the snapshot lacks, so it changes no row.
    """
    inter = views.distinct_interactions(batch)
    if SnapshotStore(spark, root).latest() is None:
        RB.rebuild(spark, inter, root, k, block, note=f"stream batch {batch_id}")
    else:
        RF.refresh(spark, root, inter, k, block, note=f"stream batch {batch_id}")


def stream_refresh(log: DataFrame, root: str, checkpoint: str, k: int = S.TOP_K,
                   block: int = S.PAIR_BLOCK, available_now: bool = True) -> StreamingQuery:
    """Keep the recommendation snapshot under ``root`` current from the log stream."""
    spark = log.sparkSession
    pairs = views.parse_product_views(log).select("user_id", "item_id")

    def each(batch: DataFrame, batch_id: int) -> None:
        fold_batch(spark, root, batch, batch_id, k, block)

    writer = pairs.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def stream_counts(rows: DataFrame, key: str, name: str, output: str, checkpoint: str,
                  available_now: bool = True,
                  on_batch: Callable[[SparkSession, int], None] | None = None) -> StreamingQuery:
    """Running ``count(*)`` per ``key``; each micro-batch writes its changed keys to ``output/batch_id=<n>``."""
    spark = rows.sparkSession
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))

    def each(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        if on_batch is not None:
            on_batch(spark, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def current_counts(spark: SparkSession, output: str, key: str, name: str) -> DataFrame:
    """The running counts as of the newest micro-batch: each key's value from its latest change."""
    changes = spark.read.parquet(output)
    return changes.groupBy(key).agg(F.max_by(name, "batch_id").cast("bigint").alias(name))


def stream_product_clicks(log: DataFrame, output: str, checkpoint: str, **kw) -> StreamingQuery:
    rows = clicks.click_rows(log).select("product_key")
    return stream_counts(rows, "product_key", "n_clicks", output, checkpoint, **kw)


def stream_search_term_counts(log: DataFrame, output: str, checkpoint: str, **kw) -> StreamingQuery:
    rows = search.search_term_log(log).select("term")
    return stream_counts(rows, "term", "n_searches", output, checkpoint, **kw)


def stream_partner_click_report(log: DataFrame, partner_products: DataFrame, output: str,
                                checkpoint: str, **kw) -> StreamingQuery:
    """Running clicks per key, and after each micro-batch the partner report over the current totals.

    The report is written to ``output/report/batch_id=<n>``; the newest one is current.
    """
    totals_path = f"{output}/clicks"

    def report(spark: SparkSession, batch_id: int) -> None:
        totals = current_counts(spark, totals_path, "product_key", "n_clicks")
        (clicks.partner_click_report(totals, partner_products)
         .write.mode("overwrite").parquet(f"{output}/report/batch_id={batch_id}"))

    rows = clicks.click_rows(log).select("product_key")
    return stream_counts(rows, "product_key", "n_clicks", totals_path, checkpoint, on_batch=report, **kw)


def current_report(spark: SparkSession, output: str) -> DataFrame:
    reports = spark.read.parquet(f"{output}/report")
    newest = reports.agg(F.max("batch_id").alias("batch_id"))
    return reports.join(newest, "batch_id").drop("batch_id")


def stream_month_buckets(log: DataFrame, output: str, checkpoint: str, tz: str = clock.SITE_ZONE,
                         available_now: bool = True) -> StreamingQuery:
    """File each row once into ``output/year_month=<m>``, the month recomputed from event_ts."""
    writer = (clicks.with_month(log, tz).writeStream.format("parquet").outputMode("append")
              .partitionBy("year_month").option("path", output)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)
