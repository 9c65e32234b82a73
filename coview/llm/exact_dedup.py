"""Exact duplicates by an exchange of Golomb-coded fingerprints.

Every block of rows sends each owner of a hash range its sorted distinct
fingerprints, coded in little more than a byte or two for each, and gets back
a bitmap of those that another block has as well.  Only rows whose
fingerprint occurs twice are suspects; only their texts are shuffled, and
they are grouped by the text itself, so a collision of fingerprints cannot
join different texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coview.llm import golomb
from coview.llm.stored import Work

# Rows in a block: bounds what a task sorts at once.
BLOCK_ROWS = 1_000_000
# Fingerprints that one owner is to receive: bounds an owner's memory.
OWNER_ROWS = 4_000_000

_LISTS = ("block long, owner int, n int, bits int, unary binary, rest binary, "
          "ids binary, places binary, local binary")


def normalised(text) -> F.Column:
    """White-space runs as single blanks; null is an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _lists(owners: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, held, rows = TaskContext.get().partitionId(), 0, [], 0

        def flush():
            ids = np.concatenate([h[0] for h in held])
            prints = np.concatenate([h[1] for h in held])
            distinct, places, counts = np.unique(prints, return_inverse=True, return_counts=True)
            owner = _owner(distinct, owners)
            order = np.argsort(places, kind="stable")
            edges = np.searchsorted(owner, np.arange(owners + 1))
            rows_at = np.searchsorted(places[order], edges)
            out = []
            for o in range(owners):
                a, b = edges[o], edges[o + 1]
                if a == b:
                    continue
                mine = order[rows_at[o]:rows_at[o + 1]]
                bits, unary, rest = golomb.encode(distinct[a:b])
                out.append((part << 24 | block, o, int(b - a), bits, unary, rest, ids[mine].tobytes(),
                            (places[mine] - a).astype(np.int32).tobytes(), np.packbits(counts[a:b] > 1).tobytes()))
            names = [c.split()[0] for c in _LISTS.split(", ")]
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int32()] + [pa.binary()] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

        for b in batches:
            held.append((b.column(0).to_numpy(), b.column(1).to_numpy().view(np.uint64)))
            rows += b.num_rows
            if rows >= BLOCK_ROWS:
                yield flush()
                block, held, rows = block + 1, [], 0
        if rows:
            yield flush()
    return run


def _owner(prints: np.ndarray, owners: int) -> np.ndarray:
    """Owner of each fingerprint: equal ranges of the hash space, in order."""
    return ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)


def _bitmaps(lists: pd.DataFrame) -> pd.DataFrame:
    """An owner's answer to each block: which of its fingerprints another block has too."""
    decoded = [golomb.decode(r.n, r.bits, r.unary, r.rest) for r in lists.itertuples()]
    distinct, places, counts = np.unique(np.concatenate(decoded), return_inverse=True, return_counts=True)
    twice = np.split(counts[places] > 1, np.cumsum([len(d) for d in decoded])[:-1])
    return pd.DataFrame({"block": lists.block, "owner": lists.owner,
                         "shared": [np.packbits(t).tobytes() for t in twice]})


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The row ids whose fingerprint occurs again, in their own block or in another."""
    for b in batches:
        found = [np.zeros(0, np.int64)]
        for r in b.to_pylist():
            bits = np.frombuffer(r["local"], np.uint8) | np.frombuffer(r["shared"], np.uint8)
            again = np.unpackbits(bits).astype(bool)[np.frombuffer(r["places"], np.int32)]
            found.append(np.frombuffer(r["ids"], np.int64)[again])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], names=["id"])


def suspects(prints: DataFrame, work: Work) -> DataFrame:
    """Ids of the rows of ``prints`` (id, print) whose fingerprint occurs more than once."""
    owners = max(prints.sparkSession.sparkContext.defaultParallelism, -(-prints.count() // OWNER_ROWS))
    lists = work.store("lists", prints.mapInArrow(_lists(owners), _LISTS))
    answers = (lists.select("block", "owner", "n", "bits", "unary", "rest")
               .groupBy("owner").applyInPandas(_bitmaps, "block long, owner int, shared binary"))
    return (lists.select("block", "owner", "ids", "places", "local").join(answers, ["block", "owner"])
            .select("ids", "places", "local", "shared").mapInArrow(_suspects, "id long"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they are identical after each white-space run is
    replaced by one blank; a null text counts as empty.  Of equal texts the row
    with the smallest id stays.  Ids are integers: rows without an id are never
    suspects of the exchange, so they are returned as kept, in a group of one.
    A row repeated with its id is a copy like any other: both count in
    ``group_size`` and, as both carry the smallest id, both are kept.  Other
    columns, whatever their names, are not read.  An empty table gives none.
    """
    work = Work(docs.sparkSession, "exact-duplicates")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), normalised(F.col(text_col)).alias("text"))
    prints = work.store("prints", rows.select(
        "id", F.xxhash64("text").alias("print"), F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256")))
    found = work.store("suspects", suspects(
        prints.where("id IS NOT NULL").select("id", "print"), work).distinct())
    # Copies are counted and their smallest id found before the shuffle, so a huge group is a few rows.
    groups = (rows.join(found, "id", "left_semi").groupBy("text")
              .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"), "keep_id", "group_size"))
    groups = work.store("groups", groups)
    keep = F.when(F.col("id").isNotNull(), F.col("keep_id"))
    return (prints.join(groups, "text_sha256", "left")
            .select(F.col("id").alias(id_col), F.coalesce(keep, "id").alias("keep_id"),
                    F.when(F.col("id").isNotNull() & F.col("keep_id").isNotNull(), F.col("group_size"))
                    .otherwise(F.lit(1)).cast("long").alias("group_size"),
                    (F.col("id").isNull() | F.coalesce(F.col("id") == keep, F.lit(True))).alias("kept"),
                    "text_sha256"))
