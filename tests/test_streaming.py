"""Streaming jobs over a log split into files, with a stop and restart in between."""

import datetime as dt
import os

from coview import schemas
from coview.operators import clicks
from coview.sources.store import SnapshotStore
from coview.streaming import jobs

U = "http://shop.example/p/{}/so-sanh.htm"
C = "http://shop.example/p/{}/direct.htm"


def _rows():
    t0 = dt.datetime(2015, 3, 1, tzinfo=dt.UTC)
    out = []
    for n in range(60):
        user = str(n % 7)
        out.append((t0 + dt.timedelta(hours=n), U.format(10 + (n * 3) % 9), user))
        out.append((t0 + dt.timedelta(hours=n, minutes=1), C.format(10 + n % 4), user))
        if n % 5 == 0:
            out.append((t0 + dt.timedelta(hours=n, minutes=2), f"http://shop.example/s/Tv+{n % 3}.htm", None))
    # Repeats and a late row.
    out += out[:6]
    out.append((t0 - dt.timedelta(days=3), U.format(10), "3"))
    return out


def _land(spark, folder, log, parts):
    """Write the log as ``parts`` files in logged_ts order, as a landing folder receives them."""
    ordered = log.repartitionByRange(parts, "logged_ts").sortWithinPartitions("logged_ts")
    ordered.write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_replayed_micro_batch_changes_nothing_and_a_new_checkpoint_loses_nothing(spark, scratch):
    inter = spark.createDataFrame([(1, 10), (1, 20)], schemas.INTERACTIONS)
    jobs.fold_batch(spark, scratch, inter, 0)
    first = SnapshotStore(spark, scratch).latest().read("recommendations").collect()
    jobs.fold_batch(spark, scratch, inter, 0)
    assert sorted(SnapshotStore(spark, scratch).latest().read("recommendations").collect()) == sorted(first)
    # A new checkpoint numbers its batches from 0 again; its rows are new all the same.
    jobs.fold_batch(spark, scratch, spark.createDataFrame([(1, 30), (2, 30)], schemas.INTERACTIONS), 0)
    assert SnapshotStore(spark, scratch).latest().read("interactions").count() == 4
