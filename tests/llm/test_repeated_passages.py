import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coview.llm import repeated_passages as R
from coview.llm import suffix_sort


@settings(max_examples=80, deadline=None)
@given(st.text("ab", max_size=80))
def test_suffix_order(text):
    data = np.frombuffer(text.encode(), np.uint8)
    order = suffix_sort.suffix_order(data, 100)
    assert sorted(order) == list(range(len(text)))
    assert [text[i:] for i in order] == sorted(text[i:] for i in range(len(text)))


def brute_force(rows, size):
    texts = {i: (t or "").encode() for i, t in rows if i is not None}
    times = Counter(t[k:k + size] for t in texts.values() for k in range(len(t) - size + 1))
    out = {}
    for i, t in texts.items():
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - size + 1):
            if times[t[k:k + size]] > 1:
                gone[k:k + size] = True
        out[i] = (bytes(b for b, g in zip(t, gone) if not g), len(t), int(gone.sum()),
                  int((gone & ~np.concatenate([[False], gone[:-1]])).sum()))
    return out


@pytest.mark.parametrize("limit", [8000, 3])
def test_matches_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(R, "ANCHOR_SPANS", limit)
    r = random.Random(1)

    def prose(n):  # made-up text with characters of one to four bytes
        return "".join(r.choices("abcdefgh éß漢🙂\n", k=n))

    shared, edge, long = prose(300), prose(110), prose(2000)
    texts = [prose(r.randint(0, 200)) + shared[r.randint(0, 30):300 - r.randint(0, 30)] + prose(r.randint(0, 200))
             for _ in range(12)]
    texts += [prose(90) + edge[:k] + prose(90) for k in range(60, 110, 6)]
    texts += [long, long, long[:900] + "x" + long[901:], None, "", "short", "short", "a" * 500, "ab" * 300 + prose(20),
              prose(30) + shared + prose(200) + shared]
    rows = [*enumerate(texts), (None, shared)]
    docs = spark.createDataFrame([(*x, 0) for x in rows], "doc_id long, text string, start int").repartition(4)
    got = {x.doc_id: (bytes(x.kept), x.n_bytes, x.n_removed, x.n_spans)
           for x in R.remove_repeated(docs, size=150).collect()}
    assert got.pop(None)[2] == 0
    assert got == brute_force(rows, 150)


def test_texts_of_a_large_batch_are_cut_a_few_at_a_time():
    spans = [[{"start": 3, "count": 2, "anchor": 1, "part": 0, "parts": 1, "copies": 1}]] * 40
    batch = pa.RecordBatch.from_pydict({"id": list(range(40)), "text": [f"{k:02}" + "x" * 100_000 for k in range(40)], "spans": spans})
    found = list(R._cut_out(50)(iter([batch])))
    assert 5 <= len(found) < 40 and max(len(b) for b in found) <= 5
    assert [i for b in found for i in b["id"].to_pylist()] == list(range(40))
    assert {x for b in found for x in b["data"].to_pylist()} == {b"x" * 51}


def test_empty_table(spark):
    assert R.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0
