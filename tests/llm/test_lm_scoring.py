"""Text probabilities: counts by hand, each id scored once, probabilities that sum to one, and what training gains."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coview.llm import attention, lm_scoring

SCHEMA = "doc_id long, text string, held boolean, block int, id string"


@pytest.fixture
def tokenizer(monkeypatch):
    monkeypatch.setattr(lm_scoring, "START_STEPS", 150)
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def scored(spark, tokenizer, rows):
    docs = spark.createDataFrame([(*r, 1, "extra") for r in rows], SCHEMA).repartition(3)
    return lm_scoring.scores(docs, tokenizer, F.col("held"))


def base_by_hand(rows):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")) + [None] for r in rows]
    seen = Counter(w for t, r in zip(texts, rows) if not r[2] for w in t)
    n = sum(seen.values())
    log = lambda w: math.log10((seen[w] + 0.1) / (n + 0.1 * (len(seen) + 1)))
    return sorted(((r[0] is not None, r[0] or 0), bool(r[2]), len(t), sum(seen[w] > 0 for w in t), n,
                   round(sum(map(log, t)), 6)) for r, t in zip(rows, texts))


ODD = [(1, "The cat  sat\non THE mat", False), (1, "The cat  sat\non THE mat", False), (2, None, False), (3, "", True),
       (None, "a null id", None), (4, "the Ünknown word \x0b<|endoftext|> ÀB", True), (5, "long " * 30_000 + "end", False)]


@pytest.mark.parametrize("rows", [ODD, ODD[3:4], []], ids=["odd rows", "nothing to learn from", "empty"])
def test_counts_equal_those_by_hand(spark, tokenizer, rows):
    got = scored(spark, tokenizer, rows).collect()
    assert sorted(((r.doc_id is not None, r.doc_id or 0), r.held_out, r.n_tokens, r.n_known, r.train_tokens,
                   round(r.base_score, 6)) for r in got) == base_by_hand(rows)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_rare_words_count_as_frequent_ones_do(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COMMON", 3)  # only a third of all words would be frequent
    test_counts_equal_those_by_hand(spark, tokenizer, ODD[:6] + [(6, "unknown rare words sat on the mat", True)])


def test_every_id_of_the_training_texts_is_learned_from(monkeypatch):
    learned = []

    def train(flat, table, draw, steps, rate):
        for x, y, use in map(draw, range(steps)):
            learned.extend(y[use])
        return flat + 1
    monkeypatch.setattr(lm_scoring, "_train", train)
    texts = [np.arange(n, dtype=np.uint16) for n in (2, 3, 33, 34, 5000, 40)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array([False] * 5 + [True]), pa.array([t.tobytes() for t in texts])],
                                       ["number", "held", "ids"])
    classes = lm_scoring.Classes(np.arange(5000), np.zeros(5000), np.zeros(5000))
    out, = lm_scoring._refined_rows(np.zeros(4), np.zeros((2, 2)), classes)([batch])
    assert sorted(learned) == sorted(np.concatenate([t[1:] for t in texts[:-1]]))
    assert (out["value"].to_numpy() == out["weight"].to_numpy()).all()


def test_context_helps_on_texts_that_were_held_out(spark, tokenizer):
    # Made-up text with an order that word counts cannot see.
    order = ["red", "green", "blue", "black", "white", "grey", "pink", "brown"]
    rows = [(i, " ".join(order[(i + k) % 8] for k in range(200)), i % 10 == 0) for i in range(200)]
    held = [r for r in scored(spark, tokenizer, rows).collect() if r.held_out]
    assert len(held) == 20 and all(r.score > 0.3 * r.base_score for r in held)


def test_windows_score_each_id_once():
    sizes = np.array([1, 2, 31, 32, 33, 56, 57, 500])
    begin = np.concatenate([[0], np.cumsum(sizes + 1)])
    text, start, stop = lm_scoring.windows(begin)
    stream = np.arange(begin[-1])
    x, y, use = lm_scoring._views(stream, start, stop, begin[text])
    assert sorted(y[use]) == sorted(np.delete(stream, begin[:-1]))
    assert (y[use] == x[use] + 1).all()


def test_later_ids_do_not_change_a_probability_and_all_classes_sum_to_one():
    draw = np.random.default_rng(5)
    counts = draw.random((7, 7))
    model = attention.Model(attention.initial(7) * 3, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))
    x = draw.integers(0, 7, (1, attention.WINDOW))
    at = np.zeros(x.shape, bool)
    at[0, 9] = True
    each = [model.log_probs(x, np.full_like(x, c), at)[0] for c in range(7)]
    assert all(model.log_probs(np.where(np.arange(x.size) > 9, 0, x), np.full_like(x, c), at)[0] == pytest.approx(each[c], abs=1e-5)
               for c in range(7))
    everywhere = np.ones(x.shape, bool)
    sums = sum(np.exp(model.log_probs(x, np.full_like(x, c), everywhere)) for c in range(7))
    assert sums == pytest.approx(np.ones(x.size), abs=1e-4)


def test_gradient_equals_differences():
    draw = np.random.default_rng(0)
    model = attention.Model(attention.initial(9).astype(np.float64) * 3, draw.normal(size=(9, 9)))
    x, y = draw.integers(0, 9, (2, 3, attention.WINDOW))
    use = draw.random(x.shape) < 0.7
    gradient = model.gradient(x, y, use)
    for i in draw.integers(0, len(model.flat), 40):
        kept, loss = model.flat[i], []
        for step in (1e-5, -1e-5):
            model.flat[i] = kept + step
            loss.append(-model.log_probs(x, y, use).mean())
        model.flat[i] = kept
        assert gradient[i] == pytest.approx((loss[0] - loss[1]) / 2e-5, abs=1e-6)
