"""Removal of every passage that occurs twice anywhere in the corpus.

A byte goes if it lies in a string of ``size`` bytes that also starts at another
place.  Each such string is filed under its anchor, the byte run in it with the
smallest hash: equal strings have equal anchors at equal places, and
neighbouring strings mostly share one, so a document is a few spans instead
of thousands of suffixes.  Spans that are copied whole are settled by their
digests.  The different spans of one anchor are suffix-sorted together, one
bounded block of anchors at a time, with a difference cover whose ranks settle
long ties.  An anchor with very many different spans is dealt to several
blocks, which then compare one fingerprint for each of their strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coview.llm.stored import Work
from coview.llm.suffix_sort import repeated
from coview.llm.text import Texts, chunks, mixed, odd_powers

PASSAGE_BYTES = 400
ANCHOR_BYTES = 48
# Different spans of one anchor that are sorted in one block, and spans that a block is to have.
ANCHOR_SPANS = 8000
BLOCK_SPANS = 2000
CHUNK = 1 << 19
BASE = 0x9E3779B97F4A7C15
_BYTE = mixed(np.arange(1, 257).astype(np.uint64))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return odd_powers(n), odd_powers(n, pow(BASE | 1, -1, 1 << 64))


class Hashes:
    """Hashes of any byte ranges of a text, from running sums."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTE):
        size = 1 << max(10, int(len(data)).bit_length())
        up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def anchored_spans(t: Texts, size: int) -> tuple[np.ndarray, ...]:
    """(text, start, count, anchor, digest) of the runs of strings with one anchor.

    A run is ``count`` strings of ``size`` bytes that start at ``start`` and after it.
    """
    width = size - ANCHOR_BYTES + 1
    n = len(t.data)
    if n < size:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = Hashes(t.data)
    grams = hashes.of(slice(0, n - ANCHOR_BYTES + 1), slice(ANCHOR_BYTES, n + 1))
    # The smallest of each window of ``width`` grams: running minima from both sides of blocks of that width.
    bits = np.uint64(len(grams).bit_length())
    keyed = grams >> bits << bits | np.arange(len(grams)).astype(np.uint64)
    padded = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(grams)] = keyed
    padded = padded.reshape(-1, width)
    left = np.minimum.accumulate(padded, 1).ravel()
    right = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    m = n - size + 1
    anchor = (np.minimum(right[:m], left[width - 1:width - 1 + m]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(t)), np.diff(t.offsets))
    start = np.flatnonzero(text[:m] == text[size - 1:])
    anchor = anchor[start]
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    count = np.diff(np.append(first, len(start)))
    begin, anchor = start[first], anchor[first]
    digest = hashes.of(begin, begin + count + size - 1) + mixed((anchor - begin).astype(np.uint64))
    return text[begin], begin - t.offsets[text[begin]], count, grams[anchor], digest


def _spans(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for t in chunks(b.column(1), CHUNK):
                text, start, count, anchor, digest = anchored_spans(t, size)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(text + t.first)), pa.array(start, pa.int64()),
                     pa.array(count.astype(np.int32)), pa.array(anchor.astype(np.uint64).view(np.int64)),
                     pa.array(digest.astype(np.uint64).view(np.int64))],
                    names=["id", "start", "count", "anchor", "digest"])
    return run


def _cut_out(size: int):
    """The bytes of the spans that are to be sorted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for t in chunks(b["text"], CHUNK):
                part = b.slice(t.first, len(t))
                text, spans = pc.list_parent_indices(part["spans"]).to_numpy(), pc.list_flatten(part["spans"])
                start, count = (spans.field(n).to_numpy() for n in ("start", "count"))
                last, data = t.offsets[text + 1], t.data.tobytes()
                begin = t.offsets[text] + start
                end = np.minimum(begin + count + size - 1, last)
                columns = {n: spans.field(n) for n in ("start", "count", "anchor", "part", "parts", "copies")}
                columns |= {"id": part["id"].take(pa.array(text)),
                            "data": pa.array([data[i:j] for i, j in zip(begin, end)], pa.binary())}
                yield pa.RecordBatch.from_arrays([columns[n] for n in _SPAN_SCHEMA.names], schema=_SPAN_SCHEMA)
    return run


_SPAN_SCHEMA = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("count", pa.int32()), ("anchor", pa.int64()),
                          ("part", pa.int32()), ("parts", pa.int32()), ("copies", pa.int64()), ("data", pa.binary())])
_SPAN_COLUMNS = "id long, start long, count int, anchor long, part int, parts int, copies long, data binary"
_FOUND = "id long, start long, end long, name_a long, name_b long"


def _sorted_block(size: int):
    """Strings of a block that occur twice in it, and the fingerprints of those that other blocks may have."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        # 0xFF is in no UTF-8 text, so it parts the spans.
        text = np.frombuffer(b"\xff".join(block.data) + b"\xff", np.uint8)
        length = block.data.str.len().to_numpy()
        count = block["count"].to_numpy(np.int64)
        at = np.cumsum(length + 1) - length - 1
        span = np.repeat(np.arange(len(block)), count)
        inner = np.arange(len(span)) - np.repeat(np.cumsum(count) - count, count)
        owner = np.empty(len(text), np.int64)
        owner[at[span] + inner] = np.arange(len(span))
        order, group = repeated(text, at[span] + inner, size)
        mine = owner[order]
        twice = np.empty(len(span), bool)
        twice[mine] = np.bincount(group)[group] > 1
        ids, starts = block.id.to_numpy(), block.start.to_numpy()

        # Strings in a row that are repeated make one range of bytes; copied spans are settled already.
        on = np.flatnonzero(twice & (block.copies.to_numpy()[span] == 1))
        first = np.flatnonzero((np.diff(on, prepend=-2) != 1) | (np.diff(span[on], prepend=-1) != 0))
        last = np.append(first[1:], len(on)) - 1
        a, b = on[first], on[last] if len(on) else on
        out = [pd.DataFrame({"id": ids[span[a]], "start": starts[span[a]] + inner[a],
                             "end": starts[span[a]] + inner[b] + size, "name_a": None, "name_b": None})]
        # One string of each group stands for all in the exchange between the blocks of a split anchor.
        one = mine[np.flatnonzero(np.diff(group, prepend=-1))]
        one = one[block.parts.to_numpy()[span[one]] > 1]
        if len(one):
            p = at[span[one]] + inner[one]
            names = [Hashes(text, v).of(p, p + size).view(np.int64) for v in (_BYTE, mixed(_BYTE))]
            out.append(pd.DataFrame({"id": ids[span[one]], "start": starts[span[one]] + inner[one],
                                     "end": starts[span[one]] + inner[one] + size,
                                     "name_a": names[0], "name_b": names[1]}))
        return pd.concat(out).astype({"name_a": "Int64", "name_b": "Int64"})
    return run


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in (batch.slice(t.first, len(t)) for batch in batches for t in chunks(batch.column(1), CHUNK)):
        out = []
        for text, ranges in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
            data = (text or "").encode()
            kept, done, spans, gone = [], 0, 0, 0
            end = -1
            for r in sorted((r["start"], min(r["end"], len(data))) for r in ranges or ()):
                if r[0] > end:
                    spans += 1
                    kept.append(data[done:r[0]])
                    gone += r[1] - r[0]
                elif r[1] > end:
                    gone += r[1] - end
                end = max(end, r[1])
                done = end
            kept.append(data[done:])
            out.append((b"".join(kept), len(data), gone, spans))
        kept, size, gone, spans = zip(*out) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [b.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (size, gone, spans))],
            names=["id", "kept", "n_bytes", "n_removed", "n_spans"])


def repeated_ranges(docs: DataFrame, work: Work, size: int = PASSAGE_BYTES) -> DataFrame:
    """(id, start, end): the byte ranges of ``docs`` (id, text) that lie in repeated strings; they may overlap."""
    spans = work.store("spans", docs.mapInArrow(
        _spans(size), "id long, start long, count int, anchor long, digest long"))
    place = F.struct("id", "start", "count")
    kinds = work.store("kinds", spans.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(place).alias("at")))
    copied = (spans.join(kinds.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"])
              .select("id", "start", (F.col("start") + F.col("count") + size - 1).alias("end")))

    mixed_anchors = kinds.groupBy("anchor").agg(F.count("*").alias("m")).where("m > 1")
    parts = F.ceil(F.col("m") / ANCHOR_SPANS).cast("int")
    open_spans = work.store("open", kinds.join(mixed_anchors, "anchor").select(
        "at.id", "at.start", "at.count", "anchor", F.pmod("digest", parts).cast("int").alias("part"),
        parts.alias("parts"), "copies"))
    blocks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-open_spans.count() // BLOCK_SPANS))
    listed = open_spans.groupBy("id").agg(F.collect_list(
        F.struct("start", "count", "anchor", "part", "parts", "copies")).alias("spans"))
    block = F.pmod(F.xxhash64("anchor", "part"), F.lit(blocks)).alias("block")
    found = work.store("found", docs.join(listed, "id").select("id", "text", "spans")
                       .mapInArrow(_cut_out(size), _SPAN_COLUMNS)
                       .groupBy(block).applyInPandas(_sorted_block(size), _FOUND))
    named = found.where("name_a IS NOT NULL")
    shared = named.groupBy("name_a", "name_b").agg(F.count("*").alias("n")).where("n > 1")
    return (copied.unionByName(found.where("name_a IS NULL").select("id", "start", "end"))
            .unionByName(named.join(shared, ["name_a", "name_b"]).select("id", "start", "end")))


def remove_repeated(docs: DataFrame, size: int = PASSAGE_BYTES, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, kept, n_bytes, n_removed, n_spans) of every row of ``docs``.

    ``kept`` holds the bytes of the text that are in no string of ``size`` bytes
    occurring twice, in the same document or in another; overlaps count, and
    all occurrences go.  Strings are judged on the texts as given and never
    reach over two documents.  A null text is empty.  Ids have to be different:
    rows that share one each lose the ranges found in either.  Rows without an
    id stay whole and are compared with none.
    """
    work = Work(docs.sparkSession, "repeated-passages")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ranges = repeated_ranges(rows.where("id IS NOT NULL"), work, size)
    by_doc = ranges.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return (rows.join(by_doc, "id", "left").select("id", "text", "ranges")
            .mapInArrow(_removed, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
            .withColumnRenamed("id", id_col))
