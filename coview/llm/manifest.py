"""A Merkle manifest of a data set: one root digest for all rows, and a proof for each row.

Rows are leaves.  Each group of rows (a language, say) has a binary tree whose
subroots, in the groups' order, are the leaves of one more tree that ends in the
root.  The tree is built and stored in blocks of ``SPAN`` levels: a stored node
names its parent at the top of its block and lists the siblings on the way.  To
verify rows, a recursive query climbs from each leaf along these links, hashes the
claimed digest with the siblings and collects them.

Digests are lowercase hex; the digest of a node is the SHA-256 of its children's
digests, written one after the other.  A node without a sibling is hashed alone.
Nulls in the group and in the order column come first.  Rows with equal order
values are ordered by their leaves, so equal rows are interchangeable and the root
does not depend on the order of the input.  An empty table has no root.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coview.llm.stored import Work
from coview.operators.ranking import ranked

# Levels of a tree in one stored block: a task hashes 2**SPAN nodes at a time.
SPAN = 8
# The tree over the groups' subroots.
TOP = -1
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

LINKS = [T.StructField("parent", T.StringType()), T.StructField("steps", T.ArrayType(T.StringType())),
         T.StructField("top", T.StringType())]

# Each step is L or R, the side of the sibling, and the sibling's digest; or nothing if there is none.
FOLD = """aggregate({steps}, {digest}, (h, s) -> sha2(
    CASE left(s, 1) WHEN 'L' THEN concat(substr(s, 2), h) WHEN 'R' THEN concat(h, substr(s, 2)) ELSE h END, 256))"""
SIBLINGS = "unhex(array_join(transform({steps}, s -> substr(s, 2)), ''))"

CLIMB = f"""
WITH RECURSIVE climb(_row, node, folded, proof) AS (
  SELECT _row, parent, {FOLD.format(steps="steps", digest="claimed")}, {SIBLINGS.format(steps="steps")}
  FROM {{leaves}}
  UNION ALL
  SELECT c._row, n.parent, {FOLD.format(steps="n.steps", digest="c.folded")},
         concat(c.proof, {SIBLINGS.format(steps="n.steps")})
  FROM climb c JOIN {{nodes}} n ON c.node = n.node)
SELECT _row, folded AS folded_root, sha2(lower(hex(proof)), 256) AS proof_sha256 FROM climb WHERE node IS NULL"""


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and the value; a null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _parent(tree: int, level: int, pos: int, depth: int) -> str | None:
    """The name of the node at the top of a block, or of the leaf that a finished tree is in the last one."""
    if level < depth:
        return f"{tree}/{level}/{pos >> SPAN}"
    return None if tree == TOP else f"{TOP}/0/{tree}"


def _block(level: int):
    """Hash one block of at most 2**SPAN neighbouring nodes upwards from ``level``."""
    def hashed(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        tree, first, n = (rows[c][0].as_py() for c in ("tree", "pos", "n"))
        depth = (n - 1).bit_length()
        nodes = rows["digest"].to_pylist()
        steps: list[list[str]] = [[] for _ in nodes]
        for up in range(min(SPAN, depth - level)):
            for i, way in enumerate(steps):
                other = (i >> up) ^ 1
                way.append(("L" if i >> up & 1 else "R") + nodes[other] if other < len(nodes) else "")
            nodes = [hashlib.sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
        parent = _parent(tree, level + SPAN, first, depth)
        for field, value in zip(LINKS, ([parent] * len(steps), steps, [nodes[0]] * len(steps))):
            kind = pa.list_(pa.string()) if field.name == "steps" else pa.string()
            rows = rows.append_column(field.name, pa.array(value, kind))
        return rows
    return hashed


def _linked(nodes: DataFrame, level: int) -> DataFrame:
    schema = T.StructType(nodes.schema.fields + LINKS)
    return nodes.groupBy("tree", F.shiftright("pos", SPAN).alias("_block")).applyInArrow(_block(level), schema)


@dataclass
class Manifest:
    """``leaves``: the rows with their first links; ``nodes``: the links above; ``subroots``: group, tree, subroot."""

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None


def _tree(leaves: DataFrame, work: Work, name: str) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """Links of the leaves, links of each block level above, and (tree, subroot) of finished trees."""
    first = work.store(f"{name}-0", _linked(leaves, 0))
    deepest = (max(1, first.agg(F.max("n")).first()[0] or 0) - 1).bit_length()
    links, upper, tops = first, [], []
    for level in range(SPAN, deepest + SPAN, SPAN):
        heads = links.where(F.col("pos") % (1 << SPAN) == 0)
        tops.append(heads.where(F.col("n") <= 1 << level))
        if level < deepest:
            nodes = heads.where(F.col("n") > 1 << level).select(
                "tree", F.shiftright("pos", SPAN).alias("pos"), "n", F.col("top").alias("digest"))
            links = work.store(f"{name}-{level}", _linked(nodes, level))
            upper.append(links.withColumn("node", F.concat_ws("/", "tree", F.lit(level), "pos")))
    done = [t.select("tree", F.col("top").alias("subroot")) for t in tops or [first]]
    for more in done[1:]:
        done[0] = done[0].unionAll(more)
    return first, upper, done[0]


def build(leaves: DataFrame, work: Work, group: str, order: str, digest: str = "leaf") -> Manifest:
    """The manifest of ``leaves``, a row each, with the digest of the row in column ``digest``.

    Other columns are kept.  ``leaves`` is read several times and has to give the
    same rows each time, as a stored table does; ``_row`` has to differ in each row.
    """
    groups = ranked(leaves.select(F.col(group).alias("_group")).distinct().withColumn("_one", F.lit(1)),
                    "_one", ["_group"], lambda df: work.store("group-ranges", df)).select("_group", F.col("pos").alias("tree"), F.col("n").alias("n_trees"))
    groups = work.store("groups", groups)
    rows = leaves.join(groups.drop("n_trees"), F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
    placed = ranked(rows, "tree", [order, digest, "_row"], lambda df: work.store("leaf-ranges", df)).withColumn("digest", F.col(digest))
    first, upper, subroots = _tree(placed, work, "tree")
    subroots = work.store("subroots", subroots.join(groups, "tree"))
    top = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("pos"),
                          F.col("n_trees").alias("n"), F.col("subroot").alias("digest"))
    last, above, roots = _tree(top, work, "top")
    nodes = last.withColumn("node", F.concat_ws("/", "tree", F.lit(0), "pos"))
    for more in upper + above:
        nodes = nodes.unionByName(more)
    root = roots.first()
    return Manifest(first, work.store("nodes", nodes.select("node", "parent", "steps")),
                    subroots.select("tree", "subroot"), root and root.subroot)


def climb(manifest: Manifest, claimed: str, work: Work) -> DataFrame:
    """(_row, folded_root, proof_sha256) of every leaf, from the digest it has in column ``claimed``.

    ``folded_root`` is the root that this digest leads to, which is the manifest's
    root only if the row is unchanged; ``proof_sha256`` covers the siblings on the way.
    """
    spark = work.spark
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # the result has a row for each leaf
    try:
        return work.store("climb", spark.sql(CLIMB, leaves=manifest.leaves.withColumn("claimed", F.col(claimed)),
                                             nodes=manifest.nodes))
    finally:
        spark.conf.set(ROW_LIMIT, before)


def verified(rows: DataFrame, leaf: Column, claimed: Column, group: str, order: str) -> DataFrame:
    """Every row of ``rows`` with its digest and its proof, checked against the manifest of all rows.

    The manifest is built from ``leaf``; ``claimed`` is the digest to be checked, as
    recomputed from a copy of the row.  Returns the order column, leaf, subroot (of the row's
    group), root, proof_sha256, folded_root and verified.
    """
    work = Work(rows.sparkSession, "manifest")
    narrow = work.store("rows", rows.select(
        F.monotonically_increasing_id().alias("_row"), F.col(group).alias("_key"), F.col(order).alias("_order"),
        leaf.alias("leaf"), claimed.alias("claimed_leaf")))
    tree = build(narrow, work, "_key", "_order")
    root = F.lit(tree.root).cast("string")
    found = climb(tree, "claimed_leaf", work)
    return (tree.leaves.select("_row", "_order", "leaf", "tree").join(tree.subroots, "tree").join(found, "_row")
            .select(F.col("_order").alias(order), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                    (F.col("folded_root") == root).alias("verified")))
