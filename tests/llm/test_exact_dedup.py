import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coview.llm import exact_dedup, golomb


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=60))
def test_golomb_round_trip(values):
    v = np.unique(np.array(values, np.uint64))
    assert (golomb.decode(len(v), *golomb.encode(v)) == v).all()


# Made-up texts: copies that differ in white space only, near copies, empty and null texts.
ROWS = [(i, t, "x") for i, t in enumerate(
    ["a  b", "a\tb", "a b ", " a b", "", None, " ", "\n\n", "é è", "é  è", "long " * 5000, "long " * 4999 + "long\n",
     "A b"] + ["copy of a line"] * 50)]


def expected(rows):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    return {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}


@pytest.mark.parametrize("parts", [1, 5])
def test_matches_brute_force(spark, parts):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, keep_id string").repartition(parts)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
           for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == expected(ROWS)


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "x"), (None, "x"), (3, "x"), (1, "y"), (1, "y"), (2, "y")]
    got = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept)
                 for r in exact_dedup.exact_duplicates(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, None, 1, True), (0, None, 1, True), (1, 1, 3, True), (1, 1, 3, True),
                   (2, 1, 3, False), (3, 3, 1, True)]
