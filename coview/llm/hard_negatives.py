"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

For an anchor row, its positives are the rows of its label with the highest inner
products, and a positive's negatives are the rows of other labels with the highest
products between a share of the positive's and the positive's own.

Rows are indexed in cover trees.  A row is augmented by one component that gives all
rows the same norm, so they lie on a sphere and an inner product follows from an
angle: rows within a covering angle r of a node's centre have products between those
of the angles theta + r and theta - r.  A search goes down the levels, leaves out
nodes that lie outside its window of products, visits the remaining leaves best bound
first until no other can hold a better row, and computes their rows' products exactly.

The trees' top level are cells around a bounded sample of rows.  A cell of any size is
split into blocks of at most ``BLOCK`` rows on average, each with a tree of its own, so
copies of one vector are spread over many tasks.  Anchors go to the blocks of the cells
that their windows touch and descend there together, the leaf with the best bound first;
the best rows of the blocks are then put together.

Rows without an id, a label or a vector, or with a component that is null or not finite,
take no part.  Shorter vectors are filled up with zeros.  Equal scores are ordered by id;
rows that repeat an id count separately.  Anchors without a positive, and positives
without a negative, have no rows in the result.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coview.llm.stored import Work

# Rows whose vectors are centres of the top-level cells: a bounded sample, every row is indexed.
CELLS = 64
# Rows of a block, on average; a task holds one block's tree at a time.
BLOCK = 16384
# Anchors that a task takes to one block; more are dealt out over several tasks.
SHARE = 512
# Rows for each node of a tree's lowest level, on average, and rows looked at in one step.
LEAF_ROWS, STEP_ROWS = 24, 1024
# Components become integers by this factor, so that products are exact (below 2**53).
SCALE = 256
# Room for rounding in the bounds, in radians.
SLACK = 1e-6
NONE = np.iinfo(np.int64).min


def exact_vectors(rows: DataFrame, id_col: str, label: Column, vector_col: str) -> DataFrame:
    """(id, label, vec) of the rows that take part, each component being floor(256 * x)."""
    x = F.transform(vector_col, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: F.coalesce((F.abs(v) < float("inf")) & ~F.isnan(v), F.lit(False)))
    return (rows.select(F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label"),
                        F.when(usable, F.transform(x, lambda v: F.floor(v * SCALE).cast("double"))).alias("vec"))
            .where("id IS NOT NULL AND label IS NOT NULL AND vec IS NOT NULL"))


def _matrix(vectors: pd.Series, dim: int) -> np.ndarray:
    out = np.zeros((len(vectors), dim))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


@dataclass
class Sphere:
    """All rows with one more component, as unit vectors; ``norm`` is the longest row's."""

    dim: int
    norm: float

    def place(self, x: np.ndarray) -> np.ndarray:
        extra = np.sqrt(np.maximum(self.norm ** 2 - (x * x).sum(axis=1), 0))
        return np.column_stack([x, extra]) / self.norm

    def bounds(self, anchors: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product of each anchor with rows within ``radii`` of the centres."""
        size = np.linalg.norm(anchors, axis=1)[:, None]
        theta = _angles(anchors @ centres[:, :-1].T / np.maximum(size, 1e-300))
        room = 1e-6 * (1 + size)
        return (size * self.norm * np.cos(np.minimum(theta + radii + SLACK, np.pi)) - room,
                size * self.norm * np.cos(np.maximum(theta - radii - SLACK, 0)) + room)


@dataclass
class CoverTree:
    """Levels of centres with covering angles, from the top; the lowest level's nodes hold the rows.

    A level is (centres, radii, parents in the level above); ``rows[first[j]:first[j + 1]]``
    are the rows of leaf j.
    """

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    rows: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> CoverTree:
        """The farthest row becomes the next centre; each level up keeps the centres that are twice as far apart."""
        centres, apart = [0], [np.pi]
        near, owner = _angles(points @ points[0]), np.zeros(len(points), np.int64)
        while len(centres) * LEAF_ROWS < len(points) and near.max() > SLACK:
            new = int(near.argmax())
            apart.append(float(near[new]))
            away = _angles(points @ points[new])
            closer = away < near
            owner[closer], near[closer] = len(centres), away[closer]
            centres.append(new)
        at, sizes, least = points[centres], [len(centres)], apart[-1]
        while sizes[-1] > 1:
            least *= 2
            sizes.append(max(1, min(sizes[-1] - 1, int((np.array(apart) >= least).sum()))))
        levels, holder = [], owner
        for size, above in zip(sizes, [*sizes[1:], 1]):
            radii = np.zeros(size)
            np.maximum.at(radii, holder, _angles((points * at[holder]).sum(axis=1)))
            up = (at[:size] @ at[:above].T).argmax(axis=1)
            levels.append((at[:size], radii, up))
            holder = up[holder]
        order = np.argsort(owner, kind="stable")
        return cls(levels[::-1], order, np.searchsorted(owner[order], np.arange(len(centres) + 1)))

    def leaves(self, sphere: Sphere, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Each search's greatest possible product in each leaf; minus infinity where no row can be in its window."""
        held, greatest = np.ones((len(anchors), 1), bool), np.zeros((len(anchors), 1))
        for centres, radii, up in self.levels:
            held = held[:, up]
            least, greatest = np.full(held.shape, np.inf), np.full(held.shape, -np.inf)
            use = np.flatnonzero(held.any(axis=0))  # the others are below nodes that every search has left
            least[:, use], greatest[:, use] = sphere.bounds(anchors, centres[use], radii[use])
            held &= (greatest >= low[:, None]) & (least <= high[:, None])
        return np.where(held, greatest, -np.inf)


@dataclass
class Block:
    """Some rows of a cell with their tree; ``rank`` is their order by id."""

    tree: CoverTree
    vectors: np.ndarray
    ids: np.ndarray
    rows: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, rows: pd.DataFrame, sphere: Sphere) -> Block:
        rows = rows.sort_values(["id", "row"])
        vectors = _matrix(rows.vec, sphere.dim)
        return cls(CoverTree.of(sphere.place(vectors)), vectors, *(rows[c].to_numpy() for c in ("id", "row", "label")))

    def best(self, sphere: Sphere, searches: pd.DataFrame, same: bool, k: int) -> pd.DataFrame:
        """The k best rows for each window of each anchor."""
        times = searches.lows.map(len).to_numpy()
        own = np.repeat(np.arange(len(searches)), times)
        anchors = _matrix(searches.vec, sphere.dim)[own]
        label, self_row = (searches[c].to_numpy()[own, None] for c in ("label", "anchor_row"))
        floor, high = np.concatenate(searches.lows.to_list()), np.concatenate(searches.highs.to_list())
        greatest = self.tree.leaves(sphere, anchors, floor, high)
        n, best = len(self.ids), np.full((len(own), k), NONE)
        order = np.argsort(-greatest.max(axis=0), kind="stable")
        size = np.diff(self.tree.first)[order]
        for leaves in np.split(order, np.flatnonzero(np.diff(np.cumsum(size) // STEP_ROWS)) + 1):
            go = np.flatnonzero((greatest[:, leaves].max(axis=1) >= floor) & (greatest[:, leaves].max(axis=1) > -np.inf))
            if not len(go):
                continue
            near = np.concatenate([self.tree.rows[self.tree.first[j]:self.tree.first[j + 1]] for j in leaves])
            score = anchors[go] @ self.vectors[near].T
            fits = ((score >= floor[go, None]) & (score <= high[go, None])
                    & ((self.labels[near] == label[go]) == same) & (self.rows[near] != self_row[go]))
            some = fits.any(axis=1)
            go, score, fits = go[some], score[some], fits[some]
            # One number orders rows by score, then id: rows are sorted by id.
            keys = np.where(fits, score.astype(np.int64) * n + (n - 1 - near), NONE)
            keys = np.column_stack([best[go], keys])
            best[go] = np.partition(keys, keys.shape[1] - k, axis=1)[:, -k:]
            least = best[go].min(axis=1)
            floor[go] = np.where(least > NONE, np.maximum(floor[go], least // n), floor[go])
        search, place = np.nonzero(best > NONE)
        score, row = np.divmod(best[search, place], n)
        row = n - 1 - row
        window = np.arange(len(own)) - np.repeat(np.cumsum(times) - times, times)
        return pd.DataFrame({"search": searches.search.to_numpy()[own[search]], "window": window[search].astype(np.int32),
                             "score": score, "id": self.ids[row], "row": self.rows[row]})


FOUND = "search long, window int, score long, id long, row long"
ROUTED = [T.StructField(c, T.IntegerType()) for c in ("cell", "part")]


class Index:
    """Cover trees over ``rows`` (id, label, vec), for searches by inner product within windows."""

    def __init__(self, rows: DataFrame, work: Work):
        self.work = work
        self.rows = rows = work.store("vectors", rows.withColumn("row", F.monotonically_increasing_id()))
        longest = F.max(F.aggregate("vec", F.lit(0.0), lambda a, v: a + v * v))
        shape = rows.agg(F.max(F.size("vec")).alias("dim"), longest.alias("square")).first()
        self.sphere = sphere = Sphere(shape.dim or 0, max(float(shape.square or 0) ** 0.5, 1.0))
        sample = rows.select("vec").orderBy(F.xxhash64("id"), "row").limit(CELLS).toPandas()
        self.centres = self.sphere.place(_matrix(sample.vec, sphere.dim))
        dealt = work.store("dealt", rows.mapInPandas(self._cells(), T.StructType(
            rows.schema.fields + [ROUTED[0], T.StructField("angle", T.DoubleType())])))
        cells = work.store("cells", dealt.groupBy("cell").agg(
            F.max("angle").alias("radius"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")))
        self.cells = cells.toPandas()  # CELLS rows at most
        self.blocks = work.store("trees", dealt.join(cells.select("cell", "parts"), "cell")
                                 .groupBy("cell", F.pmod(F.xxhash64("row"), "parts").cast("int").alias("part"))
                                 .applyInPandas(lambda key, rows: pd.DataFrame({
                                     "cell": [key[0]], "part": [key[1]], "tree": [pickle.dumps(Block.of(rows, sphere))]}),
                                     "cell int, part int, tree binary"))

    def _cells(self):
        sphere, centres = self.sphere, self.centres

        def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                cosines = sphere.place(_matrix(b.vec, sphere.dim)) @ centres.T
                yield b.assign(cell=cosines.argmax(axis=1).astype(np.int32), angle=_angles(cosines.max(axis=1)))
        return cells

    def _routes(self, first: bool):
        sphere, used = self.sphere, self.cells.cell.to_numpy(np.int64)
        centres, radii, parts = self.centres[used], self.cells.radius.to_numpy(), self.cells.parts.to_numpy()

        def routes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                least, greatest = sphere.bounds(_matrix(b.vec, sphere.dim), centres, radii)
                goes = (greatest >= b.lows.map(min).to_numpy()[:, None]) & (least <= b.highs.map(max).to_numpy()[:, None])
                if first:
                    goes &= np.arange(len(used)) == np.where(goes, greatest, -np.inf).argmax(axis=1)[:, None]
                search, cell = np.nonzero(goes)
                times = np.ones(len(cell), np.int64) if first else parts[cell]
                part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                yield b.iloc[np.repeat(search, times)].assign(cell=np.repeat(used[cell], times).astype(np.int32),
                                                              part=part.astype(np.int32))
        return routes

    def _visit(self, anchors: DataFrame, windows: DataFrame, same: bool, k: int, first: bool, name: str) -> DataFrame:
        """The k best rows for each window in each block that its anchor is sent to; one block if ``first``."""
        sphere, key = self.sphere, ["cell", "part", "share"]
        lists = windows.groupBy("search").agg(F.array_sort(F.collect_list(F.struct("window", "low", "high"))).alias("w"))
        searches = anchors.join(lists, "search").select("search", "anchor_row", "label", "vec",
                                                        F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
        routed = self.work.store(name, searches.mapInPandas(
            self._routes(first), T.StructType(searches.schema.fields + ROUTED)))
        shares = routed.groupBy("cell", "part").agg(F.ceil(F.count(F.lit(1)) / SHARE).cast("int").alias("shares"))
        routed = routed.join(shares, key[:2]).withColumn("share", F.pmod(F.xxhash64("search"), "shares").cast("int")).drop("shares")
        blocks = self.blocks.join(shares, key[:2]).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")

        def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
            if not len(block) or not len(wanted):
                return pd.DataFrame({c.split()[0]: [] for c in FOUND.split(", ")})
            return pickle.loads(block.tree[0]).best(sphere, wanted, same, k)
        return blocks.groupBy(*key).cogroup(routed.groupBy(*key)).applyInPandas(search, FOUND)

    def best(self, anchors: DataFrame, windows: DataFrame, same: bool, k: int, name: str) -> DataFrame:
        """(search, window, rank, score, id): the k best rows for each window, by score, then id.

        ``anchors`` are (search, anchor_row, label, vec), ``windows`` (search, window, low, high) with
        windows numbered from 0.  Rows have the anchor's label if ``same``, else another; the anchor
        itself is left out.  A first visit to one promising block raises the windows' lower ends, so
        that the others are skipped where nothing better can be.
        """
        seen = (self._visit(anchors, windows, same, k, True, f"{name}-first").groupBy("search", "window")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("score").cast("double").alias("_least")))
        low = F.when(F.col("_n") >= k, F.greatest("low", "_least")).otherwise(F.col("low"))
        raised = self.work.store(f"{name}-raised", windows.join(seen, ["search", "window"], "left")
                                 .select("search", "window", low.alias("low"), "high"))
        order = Window.partitionBy("search", "window").orderBy(F.desc("score"), "id", "row")
        return self.work.store(name, self._visit(anchors, raised, same, k, False, f"{name}-all")
                               .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("row"))


def hard_negatives(rows: DataFrame, anchors: Column, k: int = 5, percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of ``exact_vectors``.

    ``anchors`` is a condition on the id.  Each anchor has up to ``k`` positives and each of these up to
    ``k`` negatives, whose scores are from ``percent`` of the positive's score to that score.
    """
    work = Work(rows.sparkSession, "hard-negatives")
    index = Index(rows, work)
    # An anchor is known by its row number, since ids may repeat.
    chosen = work.store("anchors", index.rows.where(anchors).select(
        F.col("row").alias("search"), F.col("row").alias("anchor_row"), "label", "vec", F.col("id").alias("anchor_id")))
    everything = chosen.select("search", F.lit(0).alias("window"), F.lit(float("-inf")).alias("low"),
                               F.lit(float("inf")).alias("high"))
    positives = index.best(chosen, everything, True, k, "positives").select(
        "search", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("window"))
    # Scores below zero have no window, as the share of such a score is above it.
    low = F.expr(f"(positive_score * {percent} + 99) div 100").cast("double")
    windows = positives.where("positive_score >= 0").select(
        "search", "window", low.alias("low"), F.col("positive_score").cast("double").alias("high"))
    negatives = index.best(chosen, work.store("windows", windows), False, k, "negatives")
    return (chosen.select("search", "anchor_id").join(positives, "search").join(
        negatives.select("search", "window", "rank", "id", F.col("score").alias("negative_score")), ["search", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", "negative_score"))
