import os

import numpy as np
import pytest

from coview.llm import cutting_stock, packing
from coview.llm.stored import Work

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts with white space of every kind, a special token's string and cuts inside words.
TEXTS = ["a <|endoftext|> b", "", None, "x  y\n\n z  q 　w\t\tb's it's 12 ", "  ", "\n", "don't\r\nstop  \n a",
         "éà ñ 漢字 かな 🙂🙂  x", "word " * 9000, "same", "same", "\x85 x\x1c y", "a  b  c"] + [
    f"line {i} of a text that is a little longer\n" * (i % 40 + 1) for i in range(200)]


def expected_ids(text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids + [packing.END_ID]


@pytest.mark.parametrize("seed", range(4))
def test_patterns_hold_the_demand(seed):
    rng = np.random.default_rng(seed)
    demand = rng.integers(0, 2000, 64) * (rng.random(64) < 0.6)
    total = np.zeros(64, np.int64)
    bins = 0
    for times, pattern in cutting_stock.rounded(demand, 64):
        assert pattern @ np.arange(1, 65) <= 64
        total += times * pattern
        bins += times
    assert (total == demand).all()
    _, amount = cutting_stock.fractional(demand, 64)
    assert bins <= amount.sum() + 64


def test_patterns_leave_little_room():
    demand = np.arange(128, 0, -1) * 40
    bins = sum(times for times, _ in cutting_stock.rounded(demand, 128))
    assert bins <= 1.01 * (demand @ np.arange(1, 129)) / 128 + 1


def test_pieces_and_sequences(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    work = Work(spark, "test")
    pieces = work.store("pieces", packing.tokenised_pieces(docs.repartition(3), TOKENIZER))
    rows = packing.pack(pieces, work).collect()
    for i, t in enumerate(TEXTS):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.token_ids for r in mine), "<u4").tolist()
        assert ids == expected_ids(t)
        assert [r.start for r in mine] == np.cumsum([0] + [r.length for r in mine])[:-1].tolist()
        assert {r.doc_tokens for r in mine} == {len(ids)}
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append(r)
    for s in by.values():
        s.sort(key=lambda r: r.offset)
        assert [r.offset for r in s] == np.cumsum([0] + [r.length for r in s])[:-1].tolist()
        assert sum(r.length for r in s) <= 2048
    assert len(by) <= -(-sum(r.length for r in rows) // 2048) * 1.05 + 1
    whole = packing.packed_sequences(docs, TOKENIZER).collect()
    assert sum(r.n_tokens for r in whole) == sum(r.length for r in rows)
    assert all(len(r.token_ids) == 4 * r.n_tokens for r in whole)


def test_empty_table(spark):
    work = Work(spark, "test")
    pieces = work.store("pieces", packing.tokenised_pieces(
        spark.createDataFrame([], "doc_id long, text string"), TOKENIZER))
    assert packing.pack(pieces, work).count() == 0
