"""Near duplicates: a Jaccard join of word n-gram sets by MinHash banding.

Texts with the same set of n-grams are one set with many copies.  Sets that
agree in all rows of a band meet in a bucket.  In a bucket, a pair is looked
at only by the first band that it shares, first by its signatures; the full
n-gram sets of those that may be similar then meet again and are compared
exactly.  Pairs are counted where they are compared, never written: a bucket
returns one row for each of its sets.  Large buckets are split into blocks
whose pairs of blocks are compared in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coview.llm.components import components
from coview.llm.stored import Work
from coview.llm.text import byte_hashes, chunks, mixed, ranges, window_hashes, words

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 100
# Sets of one bucket compared in one task with as many others.
BLOCK_SETS = 1024
# Bucket blocks are dealt to this many rows a task.
TASK_ROWS = 20_000
# Signatures must agree in the similarity less this much: over six deviations of the estimate.
SLACK = 0.25


def band_shape(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands, so the fewest chance meetings, that find a pair with chance ``recall``."""
    best = None
    for rows in range(1, hashes + 1):
        bands = int(np.ceil(np.log1p(-recall) / np.log1p(-similarity ** rows)))
        if bands * rows <= hashes:
            best = bands, rows
    if best is None:
        raise ValueError("more hashes are needed for this recall")
    return best


def _gram_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """The sorted distinct n-gram hashes of each text of a batch."""
    for t in chunks(column):
        w = words(t)
        hashes = window_hashes(byte_hashes(w.distinct)[w.codes], n)
        for i in range(len(t)):
            yield t.first + i, np.unique(hashes[w.first[i]:max(w.first[i], w.first[i + 1] - n + 1)])


def _signatures(n: int, size: int):
    """MinHash signatures of ``size`` 16-bit values, and a digest of each set."""
    factors = mixed(np.arange(1, size + 1).astype(np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, sizes, prints, signs = [], [], [], []
            for k, grams in _gram_sets(b.column(1), n):
                rows.append(k)
                sizes.append(len(grams))
                prints.append(np.array([grams.sum(dtype=np.uint64), mixed(grams).sum(dtype=np.uint64)]).tobytes())
                low = np.empty(size, np.uint16)
                for h, f in enumerate(factors):
                    low[h] = int((grams * f).min()) >> 13 & 0xFFFF if len(grams) else 0
                signs.append(low.tobytes())
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()),
                 pa.array(prints, pa.binary()), pa.array(signs, pa.binary())], names=["id", "n", "print", "sign"])
    return run


def _first_shared(signs: np.ndarray, bands: int, rows: int, band: int) -> np.ndarray:
    """Which pairs of sets agree in ``band`` and in no band before it."""
    keys = np.ascontiguousarray(signs[:, :bands * rows]).reshape(len(signs), bands, rows)
    codes = [np.unique(keys[:, k], axis=0, return_inverse=True)[1].ravel() for k in range(band + 1)]
    pairs = codes[band][:, None] == codes[band]
    for k in range(band):
        pairs &= codes[k][:, None] != codes[k]
    np.fill_diagonal(pairs, False)
    return pairs


def _overlaps(grams: list[np.ndarray]) -> np.ndarray:
    """The number of n-grams that each pair of sets has in common."""
    flat = np.concatenate(grams)
    who = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    _, code, times = np.unique(flat, return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    on = shared[code]
    who, code = who[on], place[code[on]]
    order = np.argsort(code, kind="stable")
    who, code = who[order], code[order]
    out = np.zeros((len(grams), len(grams)))  # whole numbers of any size, and exact products with them
    step = max(256, (32 << 20) // (4 * len(grams)))  # 32 MB of the incidence matrix at a time
    for a in range(0, int(shared.sum()), step):
        i, j = np.searchsorted(code, [a, a + step])
        part = np.zeros((len(grams), min(step, int(shared.sum()) - a)), np.float32)
        part[who[i:j], code[i:j] - a] = 1
        out += part @ part.T
    return out


def _buckets(rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The block pairs in a task's rows, and which pairs of sets each one has to look at."""
    for (_, band, one, two), b in rows.groupby(["bucket", "band", "one", "two"], sort=False):
        if len(b) > 1:
            part = b.part.to_numpy()
            yield b, (np.ones((len(b), len(b)), bool) if one == two else part[:, None] != part)


def _needed(bands: int, rows: int, similarity: float):
    """The sets of each block pair whose signature is near enough to another's."""
    def run(task: pd.DataFrame) -> pd.DataFrame:
        out = []
        for b, pairs in _buckets(task):
            signs = np.frombuffer(b"".join(b["sign"]), np.uint16).reshape(len(b), -1)
            pairs = pairs & _first_shared(signs, bands, rows, int(b.band.iloc[0]))
            if pairs.any():
                same = np.zeros(pairs.shape, np.int16)
                for column in signs.T:
                    same += column[:, None] == column
                near = (pairs & (same >= (similarity - SLACK) * signs.shape[1])).any(1)
                out.append(b[near])
        return pd.concat(out or [task[:0]])
    return run


def _smallest_reached(linked: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The smallest name that each row of a symmetric matrix of links can reach."""
    found, unseen = names.copy(), linked.any(1)
    for k in np.argsort(names, kind="stable"):
        front = np.array([k]) if unseen[k] else np.zeros(0, np.int64)
        while len(front):
            unseen[front] = False
            found[front] = names[k]
            front = np.flatnonzero(linked[front].any(0) & unseen)
    return found


def _links(bands: int, rows: int, similarity: float):
    """For each set of a block pair, how many documents it is linked to here, and the first set it can reach here.

    These edges join the same sets as all links of the block do, with one row for each set.
    """
    def run(task: pd.DataFrame) -> pd.DataFrame:
        out = []
        for b, pairs in _buckets(task):
            signs = np.frombuffer(b"".join(b["sign"]), np.uint16).reshape(len(b), -1)
            pairs = pairs & _first_shared(signs, bands, rows, int(b.band.iloc[0]))
            common = _overlaps([np.frombuffer(g, np.uint64) for g in b.grams])
            n = b.n.to_numpy(np.float64)
            linked = pairs & (common * (1 + similarity) >= similarity * (n[:, None] + n) - 1e-6)
            on = linked.any(1)
            if on.any():
                near = _smallest_reached(linked, b["set"].to_numpy())
                out.append(pd.DataFrame({"set": b["set"][on], "near": near[on],
                                         "links": (linked @ b.copies.to_numpy())[on]}))
        return pd.concat(out) if out else pd.DataFrame({"set": [], "near": [], "links": []})
    return run


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, n: int = WORDS, recall: float = RECALL,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, class_id, n_links) of every row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of word
    ``n``-grams is at least ``similarity``; ``n_links`` counts a document's links
    and ``class_id`` is the smallest id that can be reached over links.  A text
    of fewer than ``n`` words, a null text among them, has no n-grams and links to
    nothing, and neither does a row without an id.  Rows that repeat an id are
    copies like any other.
    """
    work = Work(docs.sparkSession, "near-duplicates")
    bands, rows = band_shape(similarity, recall)
    text = F.col(text_col).cast("string").alias("text")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), text)
    signed = work.store("signed", docs.where("id IS NOT NULL").mapInArrow(
        _signatures(n, bands * rows), "id long, n long, print binary, sign binary").where("n > 0"))
    sets = work.store("sets", signed.groupBy("print", "n").agg(
        F.min("id").alias("set"), F.count("*").alias("copies"), F.first("sign").alias("sign")))

    size = 2 * rows  # bytes of a band in a signature
    keys = F.array(*[F.xxhash64(F.lit(k), F.substring("sign", k * size + 1, size)) for k in range(bands)])
    members = sets.select("set", F.posexplode(keys).alias("band", "bucket"))
    crowded = work.store("crowded", members.groupBy("band", "bucket").agg(F.count("*").alias("m")).where("m > 1"))
    # A bucket of m sets has p = m / BLOCK_SETS blocks; a set goes to the p pairs of blocks with its own.
    blocks = F.ceil(F.col("m") / BLOCK_SETS).cast("int")
    met = (members.join(crowded, ["band", "bucket"])
           .withColumn("part", F.pmod(F.xxhash64("set"), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .select("set", "band", "bucket", "part", F.least("part", "other").alias("one"),
                   F.greatest("part", "other").alias("two")))
    met = work.store("met", met)
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-met.count() // TASK_ROWS))
    task = F.pmod(F.xxhash64("band", "bucket", "one", "two"), F.lit(tasks)).alias("task")
    kinds = "set long, band int, bucket long, part int, one int, two int"
    # These sides grow with the corpus: always a shuffle join, never a broadcast.
    needed = work.store("needed", met.join(sets.select("set", "sign").hint("merge"), "set").groupBy(task).applyInPandas(
        _needed(bands, rows, similarity), f"{kinds}, sign binary"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [g.tobytes() for _, g in _gram_sets(b.column(1), n)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.binary())], names=["set", "grams"])

    wanted = needed.select(F.col("set").alias("id")).distinct()
    full = docs.join(wanted.hint("merge"), "id", "left_semi").mapInArrow(grams, "set long, grams binary").dropDuplicates(["set"])
    full = full.join(sets.select("set", "n", "copies"), "set")
    links = work.store("links", needed.join(full, "set").groupBy(task).applyInPandas(
        _links(bands, rows, similarity), "set long, near long, links long"))

    roots = components(links.select(F.col("set").alias("a"), F.col("near").alias("b")), work)
    counts = links.groupBy("set").agg(F.sum("links").alias("links"))
    found = (sets.select("print", "n", "set", "copies").join(counts, "set", "left")
             .join(roots.withColumnRenamed("node", "set"), "set", "left")
             .select("print", "n", F.coalesce("root", "set").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = signed.select("id", "print", "n").join(found, ["print", "n"]).select("id", "class_id", "n_links")
    alone = (docs.select("id").join(found.select("id").distinct(), "id", "left_anti")
             .select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))
    return found.unionByName(alone).withColumnRenamed("id", id_col)
