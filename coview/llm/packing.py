"""Packing tokenised documents into training sequences of a fixed length.

A document longer than a sequence is cut into full sequences and a rest.  The
lengths of all pieces go into a histogram of bounded size; cutting-stock
patterns for it say which lengths share a sequence; and each piece finds its
sequence by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coview.llm import cutting_stock
from coview.llm.stored import Work
from coview.llm.text import chunks
from coview.llm.tokens import BatchTokenizer

SEQUENCE_TOKENS = 2048
# The histogram's step: a piece is planned as the next multiple of it.
STEP_TOKENS = 16
END_ID = 1
# Pieces of one length are ranked in so many independent groups.
RANK_GROUPS = 1024
# Bytes tokenised at once.
TOKEN_CHUNK = 6 << 20

PIECES = "start long, length long, doc_tokens long, token_ids binary"


def tokenised_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``size`` ids.

    Returns (id, start, length, doc_tokens, token_ids); ``token_ids`` holds
    little-endian unsigned 32-bit numbers.  A null or empty text is the one id
    ``end_id``.  ``tokenizer`` is the path of the tokenizer file on every machine.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchTokenizer(tokenizer)
        for b in batches:
            for t in chunks(b.column(1), TOKEN_CHUNK):
                ids, at = encoder.encode(t)
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at = at + np.arange(len(at))
                tokens = np.diff(at)
                cuts = -(-tokens // size)
                doc = np.repeat(np.arange(len(t)), cuts)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * size
                length = np.minimum(size, tokens[doc] - start)
                edges = 4 * np.append(at[doc] + start, at[-1])
                data = pa.Array.from_buffers(pa.binary(), len(doc), [
                    None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(t.first, len(t)).take(pa.array(doc)), pa.array(start), pa.array(length),
                     pa.array(tokens[doc]), data], names=[id_col, "start", "length", "doc_tokens", "token_ids"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` long, {PIECES}")


def _slots(histogram: dict[int, int], size: int, step: int) -> list[tuple[int, int, int, int, int]]:
    """(bin, first rank, end rank, items of the bin in a sequence, first sequence) for each pattern and bin."""
    capacity = size // step
    demand = np.zeros(capacity, np.int64)
    for b, n in histogram.items():
        demand[b - 1] = n
    slots, taken, sequence = [], np.zeros(capacity, np.int64), 0
    for times, pattern in cutting_stock.rounded(demand, capacity):
        for b in np.flatnonzero(pattern):
            n = int(pattern[b])
            slots.append((int(b) + 1, int(taken[b]), int(taken[b]) + times * n, n, sequence))
            taken[b] += times * n
        sequence += times
    return slots


def pack(pieces: DataFrame, work: Work, size: int = SEQUENCE_TOKENS, step: int = STEP_TOKENS,
         order_by: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` with a ``length`` from 1 to ``size``.

    ``size`` is a multiple of ``step``.  Offsets run without gaps from 0 in
    each sequence, and no sequence exceeds ``size``.  Pieces are ranked by
    ``order_by``; ties fall in any order.  Every other column is carried along.
    """
    spark = pieces.sparkSession
    binned = pieces.withColumns({
        "_bin": F.ceil(F.col("length") / step).cast("int"),
        "_group": F.pmod(F.xxhash64(*order_by), F.lit(RANK_GROUPS)).cast("int")})
    counts = work.store("counts", binned.groupBy("_bin", "_group").agg(F.count("*").alias("_n")))
    # At most size / step rows.
    histogram = {r["_bin"]: r["n"] for r in counts.groupBy("_bin").agg(F.sum("_n").alias("n")).collect()}
    slots = spark.createDataFrame(_slots(histogram, size, step),
                                  "_bin int, _from long, _to long, _each long, _sequence long")
    before = Window.partitionBy("_bin").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_bin", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inner = Window.partitionBy("_bin", "_group").orderBy(*order_by)
    ranked = (binned.withColumn("_row", F.row_number().over(inner) - 1).join(first, ["_bin", "_group"])
              .withColumn("_rank", F.col("_row") + F.col("_first")))
    # The slots are bounded by the patterns, at most (size / step) squared rows at any scale.
    placed = ranked.join(F.broadcast(slots), "_bin").where("_rank >= _from AND _rank < _to")
    placed = placed.withColumn("sequence_id", F.expr("_sequence + (_rank - _from) DIV _each"))
    along = (Window.partitionBy("sequence_id").orderBy(F.desc("_bin"), "_rank")
             .rowsBetween(Window.unboundedPreceding, -1))
    return (placed.withColumn("offset", F.coalesce(F.sum("length").over(along), F.lit(0)))
            .select(*pieces.columns, "sequence_id", "offset"))


def packed_sequences(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The training sequences themselves: (sequence_id, n_tokens, token_ids, doc_ids), ids as in the pieces."""
    work = Work(docs.sparkSession, "packed-sequences")
    placed = pack(work.store("pieces", tokenised_pieces(docs, tokenizer, size)), work, size)
    return (placed.groupBy("sequence_id")
            .agg(F.sum("length").alias("n_tokens"),
                 F.sort_array(F.collect_list(F.struct("offset", "token_ids", "doc_id"))).alias("p"))
            .select("sequence_id", "n_tokens",
                    F.expr("aggregate(p, X'', (a, x) -> concat(a, x.token_ids))").alias("token_ids"),
                    F.col("p.doc_id").alias("doc_ids")))
