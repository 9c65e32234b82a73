"""Hard negatives against a search that looks at every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coview.llm import hard_negatives as H

SCHEMA = "id long, vec array<double>, label int, row int, cell string"


def by_hand(rows, k=5, percent=80):
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) by plain loops."""
    used = [(i, [np.floor(256 * x) for x in v], c) for i, v, c in rows
            if i is not None and v is not None and c is not None and all(x is not None and np.isfinite(x) for x in v)]
    score = lambda a, b: int(sum(x * y for x, y in zip(a[1], b[1])))
    for n, a in enumerate(used):
        if a[0] % 100:
            continue
        others = sorted(((-score(a, b), b[0], b[2]) for m, b in enumerate(used) if m != n))
        for s, i, _ in [o for o in others if o[2] == a[2]][:k]:
            fit = [o for o in others if o[2] != a[2] and -percent * s <= -100 * o[0] <= -100 * s][:k]
            yield from ((a[0], i, rank + 1, j, -s, -t) for rank, (t, j, _) in enumerate(fit))


def found(spark, rows):
    table = spark.createDataFrame([(*r, 7, "extra") for r in rows], SCHEMA).repartition(3)
    out = H.hard_negatives(H.exact_vectors(table, "id", F.col("label"), "vec"), F.col("id") % 100 == 0)
    assert out.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(map(tuple, out.collect()))


def clustered(n, copies=0):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(i * 20, (centres[i % 6] + draw.normal(size=8) / 4).tolist(), int(draw.integers(3))) for i in range(n)]
    return rows + [(50_000 + 50 * i, [0.5] * 8, i % 2) for i in range(copies)]


ODD = [(0, [1.0, 0.5], 1), (0, [1.0, 0.5], 1), (100, [0.0, 0.0], 1), (200, [], 2), (300, None, 1), (400, [None, 1.0], 1),
       (500, [float("nan"), 1.0], 2), (600, [float("-inf"), 1.0], 2), (None, [1.0, 1.0], 2), (700, [1.0, 1.0], None),
       (7, [1.0], 2), (8, [0.9, 0.4], 2), (9, [0.9, 0.4], 2), (9, [0.9, 0.4], 2), (10, [-1.0, -1.0], 1), (11, [0.95, 0.5], 2)]


@pytest.mark.parametrize("rows", [[], ODD[:1], ODD, clustered(400), clustered(150, copies=300)],
                         ids=["empty", "one row", "odd rows", "clusters", "many copies"])
def test_equals_a_search_of_every_row(spark, monkeypatch, rows):
    # Small bounds, so that cells are split and anchors are dealt out.
    monkeypatch.setattr(H, "BLOCK", 40)
    monkeypatch.setattr(H, "SHARE", 3)
    monkeypatch.setattr(H, "CELLS", 8)
    assert found(spark, rows) == sorted(by_hand(rows))


def test_the_descent_skips_leaves_and_keeps_every_row_in_reach():
    vectors = np.floor(256 * np.array([r[1] for r in clustered(3000)]))
    sphere = H.Sphere(8, float(np.linalg.norm(vectors, axis=1).max()))
    tree, product = H.CoverTree.of(sphere.place(vectors)), vectors[:20] @ vectors.T
    low, high = np.percentile(product, 97, axis=1), np.percentile(product, 99, axis=1)
    reach = tree.leaves(sphere, vectors[:20], low, high)
    leaf = np.empty(len(vectors), int)
    leaf[tree.rows] = np.repeat(np.arange(len(tree.first) - 1), np.diff(tree.first))
    inside = (product >= low[:, None]) & (product <= high[:, None])
    assert (reach[:, leaf] >= product)[inside].all()
    assert np.isinf(reach).mean() > 0.4
