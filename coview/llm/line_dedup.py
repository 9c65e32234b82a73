"""Repeated lines across documents, found with levelled sorted runs of line hashes.

Documents are taken in batches, largest ids first.  Each batch's line hashes
are anti-joined with the runs: lines already known to be over the limit need
no more counting.  The rest is added as a new sorted run, and when a level
holds ``FANOUT`` runs they are merged into one of the next level, so there are
few runs to read however many batches have come.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coview.llm.stored import Work

WHITE = " \t\n\x0b\x0c\r"
BATCHES = 4
FANOUT = 2


class Runs:
    """Levels of stored runs (line, docs, last): documents holding a line and the largest id among them."""

    def __init__(self, work: Work, fanout: int = FANOUT):
        self.work, self.fanout, self.written = work, fanout, 0
        self.levels: list[list[DataFrame]] = []

    def _write(self, rows: DataFrame) -> DataFrame:
        self.written += 1
        return self.work.store(f"run-{self.written}", rows.repartition("line").sortWithinPartitions("line"))

    def merged(self) -> DataFrame | None:
        """All runs as one, a row for each line."""
        return _merge([r for level in self.levels for r in level])

    def add(self, rows: DataFrame) -> None:
        """Add a run, then merge each level that is full into the next."""
        if not self.levels:
            self.levels.append([])
        self.levels[0].append(self._write(rows))
        k = 0
        while len(self.levels[k]) >= self.fanout:
            if k + 1 == len(self.levels):
                self.levels.append([])
            full, self.levels[k] = self.levels[k], []
            self.levels[k + 1].append(self._write(_merge(full)))
            k += 1


def _merge(runs: list[DataFrame]) -> DataFrame | None:
    if not runs:
        return None
    rows = runs[0]
    for r in runs[1:]:
        rows = rows.unionByName(r)
    return rows.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        texts, n_lines, n_dropped = [], [], []
        for text, drop in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
            lines = (text or "").split("\n")
            gone = set(drop or ())
            texts.append("\n".join(x for k, x in enumerate(lines) if k not in gone) if gone else text or "")
            n_lines.append(len(lines))
            n_dropped.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [b.column(0), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
             pa.array(n_dropped, pa.int64())], names=["id", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = BATCHES,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, n_lines, n_dropped): the documents without lines that others repeat.

    A line whose key has at least ``min_chars`` characters and is found in at
    least ``min_docs`` documents stays only in the largest id that holds it,
    there with all its repeats; all other lines stay.  A null or empty text is
    one empty line.  Rows that share an id are one document to the count, and
    each of them loses the lines.  A row without an id keeps all its lines and
    counts for none.  An empty table gives none.
    """
    work = Work(docs.sparkSession, "line-dedup")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    cuts = F.percentile_approx("id", [k / batches for k in range(1, batches + 1)])
    edges = sorted(set(rows.agg(cuts).first()[0] or []))[:-1]
    batch = F.lit(0)
    for e in edges:
        batch = batch + (F.col("id") <= e).cast("int")
    lines = rows.where("id IS NOT NULL").select("id", batch.alias("batch"), F.posexplode(
        F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("place", "line"))
    lines = lines.withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_chars)
    # Two hashes with different seeds: 128 bits, so that no two lines of any corpus meet.
    lines = work.store("lines", lines.select("id", "batch", "place", F.struct(
        F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")).alias("line")))

    runs = Runs(work)
    for k in range(len(edges) + 1):
        own = (lines.where(F.col("batch") == k).select("line", "id").distinct()
               .groupBy("line").agg(F.count("*").alias("docs"), F.max("id").alias("last")))
        known = runs.merged()
        if known is not None:
            own = own.join(known.where(F.col("docs") >= min_docs), "line", "left_anti")
        runs.add(own)
    repeated = work.store("repeated", runs.merged().where(F.col("docs") >= min_docs).select("line", "last"))
    drops = (lines.join(repeated, "line").where("id < last")
             .groupBy("id").agg(F.collect_set("place").alias("drop")))
    return (rows.join(drops, "id", "left").select("id", "text", "drop")
            .mapInArrow(_without, "id long, text string, n_lines long, n_dropped long")
            .withColumnRenamed("id", id_col).withColumnRenamed("text", text_col))
