"""How likely texts are under a small language model that is trained on the corpus itself.

A text is its words (runs of non-white characters, A-Z in lower case) and an end.
Two models score it:

* ``base_score``: each word by its count in the training texts;
* ``score``: a causal self-attention model over the words' subword ids, in windows
  that overlap so that each id is scored once and has context before it.

Texts are coded once and stored as rows, so no task holds more than a batch of them.  The counts of
frequent words are known to every task; there are at most ``COMMON`` such words, however large
the vocabulary.  Occurrences of the others are joined with their counts.

Counts of ids and of neighbouring classes, which the attention model starts from, cover all training
texts.  Its first weights come from a bounded number of windows (``START_WINDOWS``), so that all tasks
go on from one point; then every id of every training text is learned from, and the weights that
the tasks arrive at are averaged.

A null text is empty: its end alone is scored.  Repeated ids are scored row by row.
Without any training text, counts are zero and the attention model stays untrained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coview.llm import attention
from coview.llm.attention import OVERLAP, WINDOW
from coview.llm.stored import Work
from coview.llm.text import Texts, Words, binary_array, chunks, ranges, utf8, words
from coview.llm.tokens import BatchTokenizer

# Bytes of text and of ids that are worked on at once.
TEXT_BYTES = ID_BYTES = 1 << 20
# Words whose subword ids a task remembers from one batch to the next.
CACHED = 200_000
# A word is frequent if it makes up at least this part of the training texts: 1 / COMMON.
COMMON = 500_000
# Classes the model tells apart: the most frequent ids, and groups of rarer ones.
CLASSES, SHARED = 512, 16
START_WINDOWS, START_STEPS, STEP_WINDOWS = 48_000, 900, 64
START_RATE, RATE = 0.03, 0.002
SMOOTH = 0.1


@dataclass
class Block:
    """Some coded texts: text d is ``stream[begin[d]:begin[d + 1]]``, with the end's id before and after its own."""

    number: int
    held: np.ndarray
    stream: np.ndarray
    begin: np.ndarray

    def free(self) -> np.ndarray:
        """Which positions belong to training texts."""
        return np.repeat(~self.held, np.diff(self.begin))


def _id_type(n_ids: int) -> type:
    """What ids below ``n_ids`` are stored as: two bytes are enough for most tokenizers."""
    return np.uint16 if n_ids <= 1 << 16 else np.int32


def _blocks(batches: Iterator[pa.RecordBatch], n_ids: int) -> Iterator[Block]:
    kind = np.dtype(_id_type(n_ids))
    for batch in batches:
        held = batch["held"].to_numpy(zero_copy_only=False)
        for t in chunks(batch["ids"], ID_BYTES):
            yield Block(batch["number"][t.first].as_py(), held[t.first:t.last], t.data.view(kind).astype(np.int32),
                        t.offsets // kind.itemsize)


def windows(begin: np.ndarray, overlap: int = OVERLAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's text, its first position, and the position after the last one that predicts an id of the text."""
    size = np.diff(begin) - 1
    n = 1 + np.maximum(0, -(-(size - WINDOW) // (WINDOW - overlap)))
    text = np.repeat(np.arange(len(n)), n)
    start = begin[text] + ranges(np.zeros(len(n), np.int64), n) * (WINDOW - overlap)
    return text, start, begin[text] + size[text]


def _views(stream: np.ndarray, start: np.ndarray, stop: np.ndarray, begins: np.ndarray, overlap: int = OVERLAP):
    """Ids before and after each position of some windows, and the positions to be scored."""
    place = start[:, None] + np.arange(WINDOW)
    use = (place < stop[:, None]) & ((np.arange(WINDOW) >= overlap) | (start == begins)[:, None])
    place = np.minimum(place, len(stream) - 2)
    return stream[place], stream[place + 1], use


@dataclass
class Classes:
    """The class of every id, and the logarithm of its share of the class."""

    of: np.ndarray
    share: np.ndarray
    counts: np.ndarray

    @classmethod
    def by_count(cls, counts: np.ndarray) -> Classes:
        order = np.argsort(-counts, kind="stable")
        own, rank = CLASSES - SHARED, np.arange(len(counts))
        # Shared classes double in size from one to the next.
        group = np.log2(np.maximum(rank - own, 0) / len(counts) * (2 ** SHARED - 1) + 1).astype(int)
        of = np.empty(len(counts), np.int32)
        of[order] = np.where(rank < own, rank, own + np.minimum(group, SHARED - 1))
        smooth = counts + 0.01
        totals = np.bincount(of, weights=smooth, minlength=CLASSES)
        return cls(of, np.log(smooth / totals[of]).astype(np.float32), np.bincount(of, weights=counts, minlength=CLASSES))


def _train(flat: np.ndarray, table: np.ndarray, draw, steps: int, rate: float) -> np.ndarray:
    """Weights after ``steps`` steps on what ``draw(step)`` gives, at a falling rate."""
    model = attention.Model(flat.copy(), table)
    optimiser = attention.Adam(len(flat), rate)
    for step in range(steps):
        optimiser.rate = rate * (1 - 0.95 * step / steps)
        optimiser.update(model.flat, model.gradient(*draw(step)))
    return model.flat


def _joined(w: Words, ids: np.ndarray, at: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each begun and closed by ``end``, and where the texts begin; word c has the ids ``at[c]:at[c + 1]``."""
    length = np.diff(at)[w.codes]
    begin = np.concatenate([[0], np.cumsum(length)])[w.first] + 2 * np.arange(len(w.first))
    out = np.full(begin[-1], end, np.int32)
    inner = np.ones(len(out), bool)
    inner[begin[:-1]] = inner[begin[1:] - 1] = False
    out[inner] = ids[ranges(at[w.codes], length)]
    return out, begin


def _coded(tokenizer: str):
    """(number, id, held, text, ids): a number of its own for each row, the text in lower case and its ids."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, number = BatchTokenizer(tokenizer), TaskContext.get().partitionId() << 32
        space, nothing = (pa.scalar(b, pa.large_binary()) for b in (b" ", b""))
        for batch in batches:
            for t in chunks(batch["text"], TEXT_BYTES):
                upper = (t.data >= 65) & (t.data <= 90)
                t.data = t.data + upper * np.uint8(32)
                w = words(t)
                ids, at = tokens.encode(Texts(0, len(w.distinct), *utf8(pc.binary_join_element_wise(space, w.distinct, nothing))))
                if len(tokens.place) > CACHED:
                    tokens.forget()
                stream, begin = _joined(w, ids, at, tokens.encoding.n_vocab)
                stream = stream.astype(_id_type(tokens.encoding.n_vocab + 1))
                part = batch.slice(t.first, len(t))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(number, number + len(t))), part["id"], part["held"],
                     binary_array(t.data, t.offsets).cast(pa.binary()), binary_array(stream.view(np.uint8), begin * stream.itemsize).cast(pa.binary())],
                    ["number", "id", "held", "text", "ids"])
                number += len(t)
    return coded


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n): how often the words of training texts occur, added up for some texts at a time."""
    for batch in batches:
        batch = batch.filter(pc.invert(batch["held"]))
        for t in chunks(batch["text"], TEXT_BYTES):
            w = words(t)
            yield pa.RecordBatch.from_arrays([w.distinct.cast(pa.binary()), pa.array(np.bincount(w.codes, minlength=len(w.distinct)))],
                                             ["word", "n"])


def _rare_rows(common: pa.Array):
    """(number, word) for each occurrence of a word that is not in ``common``."""
    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in chunks(batch["text"], TEXT_BYTES):
                w = words(t)
                other = np.flatnonzero(~pc.is_in(w.distinct, common).to_numpy(zero_copy_only=False)[w.codes])
                text = np.searchsorted(w.first, other, "right") - 1
                yield pa.RecordBatch.from_arrays([batch["number"].take(pa.array(t.first + text)),
                                                  w.distinct.take(pa.array(w.codes[other])).cast(pa.binary())], ["number", "word"])
    return rare


def _count_rows(batches: Iterator[pa.RecordBatch], count, n_ids: int) -> Iterator[pa.RecordBatch]:
    """The sum of ``count`` over the texts of a partition, as (key, n) rows."""
    total = np.zeros(0, np.int64)
    for b in _blocks(batches, n_ids):
        n = count(b)
        if len(n) > len(total):
            total, n = n, total
        total[:len(n)] += n
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["key", "n"])


def _summed(coded: DataFrame, count, size: int, n_ids: int) -> np.ndarray:
    """``count`` of a block, an array of ``size`` numbers at most, added up over all texts."""
    found = (coded.mapInArrow(lambda batches: _count_rows(batches, count, n_ids), "key long, n long")
             .groupBy("key").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(size)
    out[found.key] = found.n
    return out


def _id_counts(b: Block) -> np.ndarray:
    """How often each id is predicted in the training texts; the end's counts texts."""
    free = b.free()
    free[b.begin[:-1]] = False
    return np.bincount(b.stream[free])


def _pair_counts(classes: Classes):
    """How often each class follows each other one in the training texts of a block."""
    def counted(b: Block) -> np.ndarray:
        free = b.free()
        free[b.begin[1:] - 1] = False  # the last position predicts nothing
        at, of = np.flatnonzero(free), classes.of[b.stream]
        return np.bincount(of[at] * CLASSES + of[at + 1])
    return counted


def _sample_rows(share: float, n_ids: int):
    """Windows of the training texts, drawn evenly; the number of a block's first text seeds the draw."""
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _blocks(batches, n_ids):
            text, start, stop = windows(b.begin)
            take = ~b.held[text] & (np.random.default_rng(b.number).random(len(text)) < share)
            x, y, use = _views(b.stream, start[take], stop[take], b.begin[text[take]])
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in a], pa.binary()) for a in (x, y, use)],
                                             ["x", "y", "use"])
    return sampled


def _refined_rows(flat: np.ndarray, table: np.ndarray, classes: Classes):
    """The weights that a task arrives at from ``flat``, times the number of windows they saw.

    Every id of the training texts is predicted once; the windows do not overlap.
    """
    def refined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new, weight = flat, 0
        for b in _blocks(batches, len(classes.of)):
            text, start, stop = windows(b.begin, 0)
            stream = classes.of[b.stream]
            seen = np.random.default_rng(b.number).permutation(np.flatnonzero(~b.held[text]))

            def draw(step: int):
                w = seen[step * STEP_WINDOWS:(step + 1) * STEP_WINDOWS]
                return _views(stream, start[w], stop[w], b.begin[text[w]], 0)
            if len(seen):
                new = _train(new, table, draw, -(-len(seen) // STEP_WINDOWS), RATE)
                weight += len(seen)
        if weight:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(new.astype(float) * weight),
                                              pa.array(np.full(len(flat), float(weight)))], ["place", "value", "weight"])
    return refined


@dataclass
class LanguageModel:
    flat: np.ndarray
    table: np.ndarray
    classes: Classes
    texts: int

    def log10_probs(self, b: Block) -> np.ndarray:
        """The log10 probability of each text of a block."""
        model = attention.Model(self.flat, self.table)
        text, start, stop = windows(b.begin)
        total = np.zeros(len(b.begin) - 1)
        for i in range(0, len(text), STEP_WINDOWS):
            some = slice(i, i + STEP_WINDOWS)
            x, y, use = _views(b.stream, start[some], stop[some], b.begin[text[some]])
            found = model.log_probs(self.classes.of[x], self.classes.of[y], use) + self.classes.share[y[use]]
            near = text[some]  # neighbouring texts
            total[near[0]:near[-1] + 1] += np.bincount(np.repeat(near - near[0], use.sum(axis=1)), weights=found)
        return total / np.log(10)


def fit(coded: DataFrame, end: int) -> LanguageModel:
    """The attention model of the training texts in ``coded``, whose ids are below ``end``."""
    coded = coded.select("number", "held", "ids")
    counts = _summed(coded, _id_counts, end + 1, end + 1)
    texts = int(counts[end])
    classes = Classes.by_count(counts)
    pairs = _summed(coded, _pair_counts(classes), CLASSES ** 2, end + 1).reshape(CLASSES, CLASSES)
    alone = (classes.counts + 0.5) / (classes.counts + 0.5).sum()
    table = np.log((pairs + 5 * alone) / (pairs.sum(axis=1, keepdims=True) + 5)).astype(np.float32)
    flat = attention.initial(CLASSES)
    if not texts:
        return LanguageModel(flat, table, classes, texts)
    share = min(1.0, START_WINDOWS / (counts.sum() / (WINDOW - OVERLAP) + texts))
    sample = coded.mapInArrow(_sample_rows(share, end + 1), "x binary, y binary, use binary").toPandas()
    x, y = (classes.of[np.frombuffer(b"".join(sample[c]), np.int32).reshape(-1, WINDOW)] for c in ("x", "y"))
    use, draws = np.frombuffer(b"".join(sample.use), bool).reshape(-1, WINDOW), np.random.default_rng(7)
    if len(x):
        def draw(step: int):
            w = draws.integers(0, len(x), STEP_WINDOWS)
            return x[w], y[w], use[w]
        flat = _train(flat, table, draw, START_STEPS, START_RATE)
    refined = (coded.mapInArrow(_refined_rows(flat, table, classes), "place long, value double, weight double")
               .groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value")).toPandas())  # a row for each weight
    flat[refined.place] = refined.value
    return LanguageModel(flat, table, classes, texts)


def scores(docs: DataFrame, tokenizer: str, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every document.

    Texts marked ``held_out`` (null: not marked) are scored but not learned from.  Scores are log10
    probabilities of whole texts; ``n_known`` counts the words and ends found in training texts.
    """
    spark, work = docs.sparkSession, Work(docs.sparkSession, "lm-scores")
    kind = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held"), F.col(text_col).alias("text"))
    coded = work.store("coded", rows.mapInArrow(_coded(tokenizer), T.StructType([
        T.StructField("number", T.LongType()), T.StructField("id", kind), T.StructField("held", T.BooleanType()),
        T.StructField("text", T.BinaryType()), T.StructField("ids", T.BinaryType())])))
    seen = Observation()
    counts = coded.select("held", "text").mapInArrow(_word_rows, "word binary, n long").groupBy("word").agg(F.sum("n").alias("count"))
    counts = work.store("counts", counts.observe(seen, F.count(F.lit(1)).alias("distinct"), F.sum("count").alias("tokens")))
    model = fit(coded, BatchTokenizer(tokenizer).encoding.n_vocab)
    ends = model.texts
    n_all, distinct = (seen.get["tokens"] or 0) + ends, seen.get["distinct"] + (ends > 0)
    least = n_all + SMOOTH * (distinct + 1)
    frequent = counts.where(F.col("count") * COMMON >= n_all).toPandas()
    common, log_common = pa.array(frequent.word, pa.large_binary()), np.log10((frequent["count"].to_numpy(float) + SMOOTH) / least)
    # Weights, one number for each id of the tokenizer, and the frequent words.
    shared = spark.sparkContext.broadcast((model, common, np.append(log_common, 0.0)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value[0]
        for batch in batches:
            found = [model.log10_probs(b) for b in _blocks([batch], len(model.classes.of))]
            yield pa.RecordBatch.from_arrays([batch["number"], batch["id"], batch["held"], pa.array(np.concatenate([np.zeros(0), *found]))],
                                             ["number", "id", "held_out", "score"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, common, logs = shared.value
        for batch in batches:
            for t in chunks(batch["text"], TEXT_BYTES):
                w = words(t)
                place = pc.fill_null(pc.index_in(w.distinct, common), len(common)).to_numpy()[w.codes]
                n_known, base = (np.diff(np.concatenate([[0], np.cumsum(v)])[w.first]) for v in ((place < len(common)).astype(int), logs[place]))
                yield pa.RecordBatch.from_arrays([batch["number"].slice(t.first, len(t)), pa.array(np.diff(w.first) + 1),
                                                  pa.array(n_known), pa.array(base)], ["number", "n_tokens", "known", "base"])
    # Ids and texts are read apart, so that a task holds a batch of one of them only.
    found = coded.select("number", "id", "held", "ids").mapInArrow(scored, T.StructType([
        T.StructField("number", T.LongType()), T.StructField("id", kind), T.StructField("held_out", T.BooleanType()),
        T.StructField("score", T.DoubleType())]))
    texts = coded.select("number", "text")
    frequent_words = texts.mapInArrow(counted, "number long, n_tokens long, known long, base double")
    count = F.coalesce("count", F.lit(0))
    rare = (texts.mapInArrow(lambda batches: _rare_rows(shared.value[1])(batches), "number long, word binary")
            .join(counts, "word", "left").groupBy("number")
            .agg(F.count("count").alias("more"), F.sum(F.log10((count + SMOOTH) / least)).alias("rest")))
    return found.join(frequent_words, "number").join(rare, "number", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0)) + float(np.log10((ends + SMOOTH) / least))).alias("base_score"), "score")
