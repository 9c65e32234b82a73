"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts from measured sizes and splits skewed join partitions.
# A join side is broadcast only when its size, estimated before the run or
# measured after a shuffle, is under the broadcast bound; the side tables
# that qualify (per-item counts of a small catalogue, a batch's users) stay
# within it, and larger ones fall back to a shuffle join.  On a cluster set
# spark.sql.shuffle.partitions (or the adaptive initial partition number) to
# about the largest shuffle divided by the advisory partition size; adaptive
# execution then merges the partitions that turn out small.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Streaming state (all-time distinct interactions, running counts) lives
    # in RocksDB on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "coview", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``, which has to be set before the session starts."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        raise RuntimeError(f"start the session with {CHECKPOINT_CONF}: a folder that all machines share")
    return value.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
