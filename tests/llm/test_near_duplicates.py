import random

import numpy as np
import pandas as pd
import pytest

from coview.llm import near_duplicates as N


def made_up(seed, n):
    r = random.Random(seed)
    return [f"w{r.randint(0, 400)}" for _ in range(n)]


def edited(words, seed, edits):
    r, out = random.Random(seed), list(words)
    for _ in range(edits):
        out[r.randrange(len(out))] = f"e{r.randint(0, 10**6)}"
    return out


def brute_force(rows):
    grams = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows if t}
    grams = {i: g for i, g in grams.items() if g}
    ids = sorted(i for i, _ in rows)
    links = {i: {j for j in grams if i in grams and j != i
                 and len(grams[i] & grams[j]) * 5 >= 4 * len(grams[i] | grams[j])} for i in ids}
    out = {}
    for i in ids:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = min(seen), len(links[i])
    return out


@pytest.mark.parametrize("block", [1024, 7])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(N, "BLOCK_SETS", block)
    texts = []
    for g in range(8):  # groups of edited copies: some pairs are above the limit, some below
        base = made_up(g, 120)
        texts += [" ".join(edited(base, 100 * g + k, k % 5)) for k in range(12)]
    texts += [" ".join(made_up(99, 200))] * 5 + ["one two three", None, "", "one two three", "word " * 30000,
                                                  "word " * 20] + [" ".join(made_up(1000 + i, 50)) for i in range(30)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    got = {r.doc_id: (r.class_id, r.n_links) for r in N.near_duplicates(docs, recall=0.9999).collect()}
    assert got == brute_force(rows)


def test_chains_of_versions_stay_one_class(spark):
    # Made-up chains: each version is similar to the next one only, and ids are in no order.
    texts = []
    for g in range(40):
        words = [f"g{g}w{k}" for k in range(220)]
        texts += [" ".join(words[10 * v:10 * v + 104]) for v in range(12)]
    random.Random(5).shuffle(texts)
    rows = list(enumerate(texts))
    found = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), recall=0.9999).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == brute_force(rows)


def test_pairs_at_the_limit_are_linked():
    # Made-up sets in one bucket: 4 m of 5 m n-grams in common is a similarity of exactly 0.8.
    refused = []
    for m in range(1, 1500):
        grams = [np.arange(k * m, dtype=np.uint64).tobytes() for k in (4, 5)]
        pair = pd.DataFrame({"set": [1, 2], "band": 0, "bucket": 0, "part": 0, "one": 0, "two": 0, "copies": 1,
                             "n": [4 * m, 5 * m], "sign": [bytes(20)] * 2, "grams": grams})
        if len(N._links(1, 10, 0.8)(pair)) != 2:
            refused.append(m)
    assert refused == []


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert N.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f g"), (None, "a b c d e f g"), (2, "a b c d e f g"), (2, "a b c d e f g")]
    got = sorted((r.doc_id or 0, r.class_id, r.n_links)
                 for r in N.near_duplicates(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, None, 0), (0, None, 0), (2, 2, 1), (2, 2, 1)]


def test_band_shape_reaches_the_recall():
    bands, rows = N.band_shape(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= N.MAX_HASHES
