"""Grouping linked products: laws, unlinked parts, and modularity against the best possible grouping."""

from collections import Counter

import duckdb
import pytest

from coview import catalog, sql
from coview.operators import groups
from coview.session import run_folder


def modularity(links, group):
    inside, degree = Counter(), Counter()
    for a, b in links:
        degree[group[a]] += 1
        degree[group[b]] += 1
        inside[group[a]] += group[a] == group[b]
    m = len(links)
    return sum(inside[g] / m - (degree[g] / (2 * m)) ** 2 for g in degree)


def groupings(items):
    """Every way to split a few items into groups."""
    if not items:
        yield []
        return
    first, rest = items[0], items[1:]
    for parts in groupings(rest):
        yield [[first], *parts]
        for i in range(len(parts)):
            yield [*parts[:i], [first, *parts[i]], *parts[i + 1:]]


def grouped(spark, pairs):
    def store(df):
        path = run_folder(spark, "test-groups")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    recs = spark.createDataFrame([(a, 0, b, 1.0) for a, b in pairs], "id1 long, pos int, id2 long, score double")
    rows = groups.product_groups(recs, store).collect()
    assert len(rows) == len({r.item_id for r in rows})
    return {r.item_id: r.group_id for r in rows}


def test_close_to_the_best_grouping(spark):
    links = [(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (5, 6), (4, 6), (7, 8)]
    group = grouped(spark, [*links, (2, 1), (8, 7)])  # recommended both ways: one link
    best = max(modularity(links, {x: i for i, part in enumerate(parts) for x in part}) for parts in groupings(list(range(1, 9))))
    assert modularity(links, group) >= best - 0.1
    assert group[7] == group[8] == 7 and set(group) == set(range(1, 9))
    assert all(group[g] == g for g in group.values())


def test_nothing_recommended_gives_no_group(spark):
    assert grouped(spark, []) == {}


def test_groups_of_the_log(spark, data_root):
    folder = f"{data_root}/sf0.001"
    group = {r.item_id: r.group_id for r in catalog.product_groups(spark, folder).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW page_views AS SELECT * FROM read_parquet('{folder}/page_views.parquet')")
    links = {(min(a, b), max(a, b)) for a, _, b, _ in con.sql(sql.load("rebuild_recommendations")).fetchall()}
    assert set(group) == {x for link in links for x in link}
    assert all(group[g] == g for g in group.values())
    # A long sequential search for the best grouping of these links reaches 0.51.
    assert modularity(links, group) == pytest.approx(0.49, abs=0.04)


def test_tables_of_items_are_not_broadcast(spark):
    plans = []

    def store(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        path = run_folder(spark, "test-groups")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    recs = spark.createDataFrame([(1, 0, 2, 1.0), (3, 0, 4, 1.0)], "id1 long, pos int, id2 long, score double")
    assert groups.product_groups(recs, store).count() == 4
    assert any("SortMergeJoin" in p for p in plans) and not any("BroadcastHashJoin" in p for p in plans)
