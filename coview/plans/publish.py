"""Publishing recommendations to the serving relation table.

Two stores are supported:

* a Parquet serving table kept in a :class:`~coview.sources.store.SnapshotStore`:
  the new table (other relation types untouched, generated rows replaced)
  is written as a new version and becomes visible at once on commit;
* a JDBC table: the new rows are written in parallel from the executors to
  a staging table, then one database transaction deletes the old generated
  rows and inserts the staged ones, so readers never see a half-published
  table.  Errors raise instead of being logged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.operators import relations as R
from coview.sources.store import Snapshot, SnapshotStore


@dataclass
class PublishResult:
    snapshot: Snapshot | None
    n_deleted: int
    n_inserted: int


def publish(spark: SparkSession, recs: DataFrame, root: str, initial: DataFrame | None = None,
            relation_type: int = R.GENERATED) -> PublishResult:
    """Replace the generated rows of the serving table under ``root`` with ``recs``.

    The current table is the newest committed version, or ``initial`` (for
    example the table loaded from the old store) when ``root`` is empty.
    """
    store = SnapshotStore(spark, root)
    base = store.latest()
    current = base.read("relations") if base is not None and base.has("relations") else initial
    if current is None:
        raise FileNotFoundError(f"no serving table under {root} and no initial table given")
    # Two scalars from one pass over the current table.
    stats = current.agg(F.max("id").alias("max_id"),
                        F.count(F.when(F.col("relationtype").eqNullSafe(relation_type), 1)).alias("n_old")
                        ).collect()[0]
    first_id = (stats.max_id or 0) + 1
    w = store.begin(base=base)
    fresh = w.write("relation_rows", R.relation_rows(recs, relation_type))
    w.write("relations", R.replace_generated(current, fresh, first_id, relation_type))
    n_new = fresh.count()
    snap = w.commit(f"publish: deleted={stats.n_old} inserted={n_new}")
    return PublishResult(snap, int(stats.n_old), int(n_new))


def purge(spark: SparkSession, root: str, initial: DataFrame | None = None,
          relation_type: int = R.GENERATED) -> PublishResult:
    """Remove every generated row from the serving table under ``root``; report how many went."""
    store = SnapshotStore(spark, root)
    base = store.latest()
    current = base.read("relations") if base is not None and base.has("relations") else initial
    if current is None:
        raise FileNotFoundError(f"no serving table under {root} and no initial table given")
    n_old = current.where(F.col("relationtype").eqNullSafe(relation_type)).count()
    w = store.begin(base=base)
    w.write("relations", R.purge_generated(current, relation_type))
    return PublishResult(w.commit(f"purge: deleted={n_old}"), int(n_old), 0)


@dataclass
class ChangeResult:
    """``changes`` as applied, and how many rows they inserted, updated and deleted."""

    snapshot: Snapshot
    changes: DataFrame
    n_inserted: int
    n_updated: int
    n_deleted: int


def publish_changes(spark: SparkSession, recs: DataFrame, root: str, initial: DataFrame | None = None,
                    relation_type: int = R.GENERATED) -> ChangeResult:
    """Bring the serving table under ``root`` up to date with ``recs``, changing only rows that differ.

    Rows that are right keep their ids.  The changes are stored with the new version of the table,
    and both become visible in one commit, so all of them apply or none.  Without a change, the
    table stays as it is.
    """
    store = SnapshotStore(spark, root)
    base = store.latest()
    current = base.read("relations") if base is not None and base.has("relations") else initial
    if current is None:
        raise FileNotFoundError(f"no serving table under {root} and no initial table given")
    w = store.begin(base=base)
    changes = w.write("relation_changes", R.relation_changes(current, R.relation_rows(recs, relation_type), relation_type))
    n = {r.action: r["count"] for r in changes.groupBy("action").count().collect()}
    if n or base is None:
        last = current.agg(F.max("id").alias("id")).first().id or 0
        w.write("relations", R.with_changes(current, changes, last + 1, relation_type))
    counts = [n.get(a, 0) for a in ("insert", "update", "delete")]
    snapshot = w.commit("changes: inserted={} updated={} deleted={}".format(*counts))
    return ChangeResult(snapshot, changes, *counts)


def publish_jdbc(spark: SparkSession, recs: DataFrame, url: str, table: str,
                 properties: dict[str, str], staging: str | None = None,
                 relation_type: int = R.GENERATED, num_partitions: int = 8,
                 batch_size: int = 10_000) -> PublishResult:
    """Publish to a JDBC serving table whose ``id`` is assigned by the database.

    The staged rows are written by the executors; the swap runs in one
    transaction through the JDBC driver on the Spark driver and needs the
    classic (non-Connect) Python API.  Column names are quoted, as some
    databases fold case.
    """
    staging = staging or f"{table}_staging"
    rows = R.relation_rows(recs, relation_type)
    (rows.repartition(num_partitions).write.mode("overwrite")
     .option("batchsize", batch_size).jdbc(url, staging, properties=properties))
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    cols = '"productid", "productidrelation", "stt", "relationtype"'
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        n_deleted = stmt.executeUpdate(f'DELETE FROM {table} WHERE "relationtype" = {int(relation_type)}')
        n_inserted = stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
    return PublishResult(None, int(n_deleted), int(n_inserted))


def read_relations_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                        lower: int, upper: int, num_partitions: int = 8) -> DataFrame:
    """The whole serving table, read in ``num_partitions`` ranges of ``id``."""
    return spark.read.jdbc(url, table, column="id", lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties)
