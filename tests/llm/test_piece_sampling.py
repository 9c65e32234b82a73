import os
from collections import Counter

import numpy as np
import pyarrow as pa

from coview.llm import piece_sampling as S
from coview.llm.text import chunks

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts: blanks of all kinds, the model's own blank sign, characters outside its vocabulary.
TEXTS = ["the cat sat on the mat", "", None, "   ", " a  b   c ", "▁ literal ▁▁sign", "été 漢字 𓀀𓀁 🙂\n\ttabs", "nospace" * 3000,
         "the cat sat on the mat", "𓀀" * 300]


def test_decoding_gives_the_text_back(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, id string")
    one = S.decoded(S.sampled_pieces(docs.coalesce(1), MODEL), MODEL).collect()
    assert {r.doc_id: r.text for r in one} == {i: t or "" for i, t in enumerate(TEXTS)}
    other = S.sampled_pieces(docs.repartition(5), MODEL).collect()
    assert {r.doc_id: r.piece_ids for r in one} == {r.doc_id: r.piece_ids for r in other}
    assert {r.doc_id: r.piece_ids for r in S.sampled_pieces(docs, MODEL, seed=5).collect()} != {
        r.doc_id: r.piece_ids for r in one}
    empty = S.decoded(S.sampled_pieces(docs.limit(0), MODEL), MODEL)
    assert empty.count() == 0


def test_decoding_in_small_slices(spark, monkeypatch):
    rows = [(None, "a null id"), (1, None), (1, "one id"), (1, "two texts"), (2, "long " * 2000)] * 3
    slices = [s for b in [pa.record_batch({"p": [[1] * n for n in (0, 3, 9, 0, 2, 2)] + [None]})] for s in _sliced(monkeypatch, b)]
    assert [len(s) for s in slices] == [2, 1, 4] and pa.Table.from_batches(slices).num_rows == 7
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = S.decoded(S.sampled_pieces(docs, MODEL), MODEL).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((i, t or "") for i, t in rows)


def _sliced(monkeypatch, batch):
    monkeypatch.setattr(S, "DECODED", 4)
    return list(S._slices(batch, 0))


def test_samples_follow_the_piece_weights():
    pieces = S.Pieces(MODEL)
    text, n = "thin", 20000
    vocabulary = {b: i for i, b in enumerate(pieces.bytes_of) if len(b) > 1 or i > 258}

    def all_ways(rest):
        if not rest:
            yield (), 1.0
        for k in range(1, len(rest) + 1):
            if (i := vocabulary.get(rest[:k])) is not None:
                for more, w in all_ways(rest[k:]):
                    yield (i, *more), w * float(np.exp(pieces.log_weight[i]))

    ways = dict(all_ways(text.encode()))
    t, = chunks(pa.array([text] * n))
    ids, at = S.Sampler(pieces).encode(t, np.arange(n))
    seen = Counter(tuple(ids[a:b].tolist()) for a, b in zip(at[:-1], at[1:]))
    assert set(seen) <= set(ways)
    for way, w in ways.items():
        assert abs(seen[way] / n - w / sum(ways.values())) < 0.02
