"""A text classifier of averaged subword vectors.

Every word and every character n-gram of a word has a learned vector, found
by its hash in a table of fixed size; so has the pair of a word said twice.  A document is the average of the
vectors of all its words and n-grams, and a softmax layer gives the class.
The vectors and the layer are trained together by stochastic gradient
descent in numpy on a bounded sample of labelled documents; scoring reads
every word of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coview.llm.text import Texts, Words, byte_hashes, chunks, mixed, ranges, utf8, window_hashes, words

BUCKETS = 1 << 17
# The row after the hashed ones: the word pair of a word that repeats the one before it.
REPEAT = BUCKETS
NGRAMS = (3, 4)
# Labelled documents used for training, at most.
TRAINING_ROWS = 5000
SCORE_CHUNK = 8 << 20


def word_features(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word: its own and those of its character n-grams; and where each word's begin."""
    bounded = pc.binary_join_element_wise(b"<", distinct.cast(pa.binary()), b">", b"")
    data, at = utf8(bounded)
    head = (data & 0xC0) != 0x80
    starts = np.flatnonzero(head)
    place = np.arange(len(data)) - starts[np.cumsum(head) - 1] if len(data) else np.zeros(0, np.int64)
    chars = mixed(np.add.reduceat(mixed(data.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8))),
                                  starts)) if len(data) else np.zeros(0, np.uint64)
    first = np.searchsorted(starts, at)
    size = np.diff(first)
    counts = 1 + sum(np.maximum(size - n + 1, 0) for n in NGRAMS)
    begin = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(int(begin[-1]), np.int64)
    out[begin[:-1]] = byte_hashes(distinct) % np.uint64(BUCKETS)
    used = begin[:-1] + 1
    for n in NGRAMS:
        k = np.maximum(size - n + 1, 0)
        hashes = window_hashes(chars + np.uint64(n), n)
        out[ranges(used, k)] = hashes[ranges(first[:-1], k)] % np.uint64(BUCKETS)
        used = used + k
    return out, begin


def repeats(w: Words) -> np.ndarray:
    """For each word, whether the word before it in the same text is the same."""
    again = np.zeros(len(w.codes), bool)
    again[1:] = w.codes[1:] == w.codes[:-1]
    again[w.first[:-1][np.diff(w.first) > 0]] = False
    return again


@dataclass
class Model:
    """Softmax over averaged vectors, folded into one number for each table row and class 1 against 0."""

    weights: np.ndarray
    bias: float

    def score(self, t: Texts) -> np.ndarray:
        """Probability of class 1 of each text; a text without words has the bias alone."""
        w = words(t)
        rows, at = word_features(w.distinct)
        total = np.concatenate([[0.0], np.cumsum(self.weights[rows])])
        per_word, n = np.diff(total[at]), np.diff(at)
        again = repeats(w)
        sums = np.concatenate([[0.0], np.cumsum(per_word[w.codes] + again * self.weights[REPEAT])])
        counts = np.concatenate([[0], np.cumsum(n[w.codes] + again)])
        mean = np.diff(sums[w.first]) / np.maximum(np.diff(counts[w.first]), 1)
        return 1 / (1 + np.exp(-(mean + self.bias)))


def _document_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's table rows with their shares, as packed arrays: never more than the table holds."""
    for b in batches:
        out = []
        for t in chunks(b.column(1)):
            w = words(t)
            rows, at = word_features(w.distinct)
            n, again = np.diff(at), repeats(w)
            for i in range(len(t)):
                mine = slice(w.first[i], w.first[i + 1])
                codes = w.codes[mine]
                count = np.bincount(rows[ranges(at[codes], n[codes])], minlength=REPEAT + 1)
                count[REPEAT] = again[mine].sum()
                used = np.flatnonzero(count)
                out.append((used.astype(np.int32).tobytes(),
                            (count[used] / max(1, count.sum())).astype(np.float32).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [b.column(0), pa.array([r for r, _ in out], pa.binary()), pa.array([s for _, s in out], pa.binary())],
            names=["label", "rows", "shares"])


def descend(rows: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, dims: int = 8,
            epochs: int = 4, rate: float = 10.0, batch: int = 16, seed: int = 7) -> Model:
    """Stochastic gradient descent on the softmax loss, the rate falling to 0."""
    if not len(labels):
        return Model(np.zeros(REPEAT + 1), 0.0)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (REPEAT + 1, dims)).astype(np.float32)
    layer = np.zeros((dims, 2), np.float32)
    share1 = np.clip(labels.mean(), 0.01, 0.99)
    bias = np.array([0.0, np.log(share1 / (1 - share1))], np.float32)
    steps, step = epochs * -(-len(rows) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for a in range(0, len(order), batch):
            mine = order[a:a + batch]
            now = rate * (1 - step / steps)
            r, s = np.concatenate([rows[i] for i in mine]), np.concatenate([shares[i] for i in mine])
            doc = np.repeat(np.arange(len(mine)), [len(rows[i]) for i in mine])
            mean = np.stack([np.bincount(doc, s * vectors[r, d], len(mine)) for d in range(dims)], 1)
            z = mean @ layer + bias
            p = np.exp(z - z.max(1, keepdims=True))
            error = p / p.sum(1, keepdims=True)
            error[np.arange(len(mine)), labels[mine]] -= 1
            back = (error @ layer.T).astype(np.float32)
            layer -= (now / len(mine) * mean.T @ error).astype(np.float32)
            bias -= (now / len(mine) * 0.1 * error.sum(0)).astype(np.float32)
            distinct, place = np.unique(r, return_inverse=True)
            for d in range(dims):
                vectors[distinct, d] -= now * np.bincount(place, s * back[doc, d]).astype(np.float32)
            step += 1
    return Model((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, label_col: str, may_learn: Column, id_col: str = "doc_id",
          text_col: str = "text", limit: int = TRAINING_ROWS) -> Model:
    """A model of ``label_col`` (0 or 1) from at most ``limit`` labelled documents.

    The sample is the ``limit`` rows of ``labels`` with the smallest hashed ids
    among those that fulfil ``may_learn``; rows without a label are left out.
    Without any labelled document every score is one half.
    """
    chosen = (labels.where(may_learn & F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(limit))
    # The sample has at most ``limit`` small rows, so it is sent to the documents.
    texts = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
             .join(F.broadcast(chosen), "_id").select("_label", "_text"))
    found = texts.mapInArrow(_document_rows, "label int, rows binary, shares binary").toPandas()
    found = found.sort_values(["label", "rows", "shares"], kind="stable")  # any order of arrival, one model
    return descend([np.frombuffer(r, np.int32) for r in found.rows],
                   [np.frombuffer(s, np.float32) for s in found.shares], found.label.to_numpy(np.int64))


def scores(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row of ``docs``, from its whole text alone.

    Null and empty texts get the score of a text without words.  Repeated rows
    give repeated results, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # the table's fixed size: 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [shared.value.score(t) for t in chunks(b.column(1), SCORE_CHUNK)]
            score = np.concatenate(found) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(score)], names=[id_col, "score"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` long, score double")


def accepted(docs: DataFrame, model: Model, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(text: pa.Array) -> pa.Array:
        found = [shared.value.score(t) for t in chunks(text)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return docs.where(score(F.col(text_col)) >= least)
