"""The manifest's digests against trees built by hand."""

import hashlib

import pytest
from pyspark.sql import functions as F

from coview.llm import manifest

SCHEMA = "lang string, doc_id long, text string, tree string, _row int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text=None):
    values = [str(row[1]) if row[1] is not None else None, row[2] if text is None else text]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def expected(rows, changed):
    """Rows of the report: one for each row of the table, by plain loops."""
    langs = sorted({r[0] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {v: sorted((r for r in rows if r[0] == v), key=lambda r: (r[1] is not None, r[1] or 0, leaf_of(r)))
             for v in langs}
    hashed = {v: levels([leaf_of(r) for r in trees[v]]) for v in langs}
    top = levels([hashed[v][-1][0] for v in langs])
    for g, v in enumerate(langs):
        for i, row in enumerate(trees[v]):
            folded, proof = leaf_of(row, "changed" if row[1] in changed else None), ""
            for at, tree in ((i, hashed[v]), (g, top)):
                for level in tree[:-1]:
                    pair = level[at & ~1:(at | 1) + 1]
                    proof += "".join(pair[:at & 1] + pair[(at & 1) + 1:])
                    pair[at & 1] = folded
                    folded, at = digest(*pair), at >> 1
            yield (row[1], leaf_of(row), hashed[v][-1][0], top[-1][0], digest(proof), folded, folded == top[-1][0])


CASES = {
    "one row": [("en", 1, "a")],
    "empty table": [],
    "groups of one": [("en", 1, "a"), ("de", 2, "b"), (None, 3, "")],
    "odd rows": [(None, None, None), ("en", 5, "x"), ("en", 5, "x"), ("en", 5, "y"), ("en", None, "ü" * 3),
                 ("", 5, "x"), ("é", 7, None), ("z", 8, "long " * 9999)],
    "more than a block": [("en", i * 7 % 601, str(i)) for i in range(601)] + [("fr", i, "same") for i in range(256)],
}


@pytest.mark.parametrize("case", CASES)
def test_equals_trees_built_by_hand(spark, case):
    rows = CASES[case]
    docs = spark.createDataFrame([(*r, "extra", 0) for r in rows], SCHEMA).repartition(3)
    leaf = manifest.row_digest(F.col("doc_id"), F.col("text"))
    changed = F.when(F.col("doc_id").isin(5, 300), manifest.row_digest(F.col("doc_id"), F.lit("changed")))
    got = manifest.verified(docs, leaf, F.coalesce(changed, leaf), "lang", "doc_id")
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected(rows, {5, 300})))
