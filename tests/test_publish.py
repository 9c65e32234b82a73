"""Serving table: replace generated rows, keep other types, count rows."""

from conftest import interactions

from coview import schemas
from coview.operators import relations as R, similarity as S
from coview.plans import publish as P
from coview.session import run_folder

PAIRS = [(1, 10), (1, 20), (1, 30), (2, 10), (2, 20), (3, 30), (3, 40), (4, 50)]


def test_publish_replaces_generated_rows_only(spark, scratch):
    current = spark.createDataFrame([(1, 10, 99, 0, 1), (2, 10, 98, 0, 2)], schemas.RELATIONS)
    recs = S.recommend(interactions(spark, PAIRS))
    first = P.publish(spark, recs, scratch, current)
    assert (first.n_deleted, first.n_inserted) == (1, 8)
    table = first.snapshot.read("relations")
    assert table.count() == 9
    assert table.select("id").distinct().count() == 9
    assert table.where("relationtype = 1").collect()[0].asDict() == {
        "id": 1, "productid": 10, "productidrelation": 99, "stt": 0, "relationtype": 1}
    second = P.publish(spark, recs, scratch)
    assert (second.n_deleted, second.n_inserted) == (8, 8)
    again = second.snapshot.read("relations")
    def strip(df):
        return sorted(map(tuple, df.drop("id").collect()))
    assert strip(again) == strip(table)
    assert again.select("id").distinct().count() == 9


def test_purge_and_counts(spark, scratch):
    rows = [(1, 10, 99, 0, 1), (2, 10, 98, 0, 2), (3, 10, 98, 0, 2), (4, 11, -1, 1, 2), (5, 12, 12, 0, 3)]
    current = spark.createDataFrame(rows, schemas.RELATIONS)
    result = P.purge(spark, scratch, current)
    assert result.n_deleted == 3
    assert sorted(r.id for r in result.snapshot.read("relations").collect()) == [1, 5]
    assert P.purge(spark, scratch).n_deleted == 0
    assert R.relation_count(current).collect()[0].n_rows == 5
    by_type = {r.relationtype: (r.n_rows, r.n_products) for r in R.relation_counts_by_type(current).collect()}
    assert by_type == {1: (1, 1), 2: (3, 2), 3: (1, 1)}


def test_only_differing_relations_change(spark, scratch):
    rows = [(1, 10, 20, 0, 2), (2, 10, 30, 5, 2), (3, 10, 30, 1, 2), (4, 10, -1, 0, 2), (5, 10, 40, 0, 1), (6, 10, 20, 0, 2)]
    recs = spark.createDataFrame([(10, 0, 20, 0.9), (10, 1, 30, 0.8), (10, 2, 40, 0.7)], schemas.RECOMMENDATIONS)
    done = P.publish_changes(spark, recs, scratch, spark.createDataFrame(rows, schemas.RELATIONS))
    assert (done.n_inserted, done.n_updated, done.n_deleted) == (1, 1, 3)
    assert {tuple(r) for r in done.changes.collect()} == {
        ("insert", None, 10, 40, 2), ("update", 2, 10, 30, 1), ("delete", 3, 10, 30, 1), ("delete", 4, 10, -1, 0),
        ("delete", 6, 10, 20, 0)}
    table = done.snapshot.read("relations")
    # Rows 1 and 5 are as they were, row 2 has its new place, and the inserted row has a new id.
    assert {tuple(r) for r in table.collect()} == {
        (1, 10, 20, 0, 2), (2, 10, 30, 1, 2), (5, 10, 40, 0, 1), (table.agg({"id": "max"}).first()[0], 10, 40, 2, 2)}
    again = P.publish_changes(spark, recs, scratch)
    assert again.changes.isEmpty() and sorted(again.snapshot.read("relations").collect()) == sorted(table.collect())


def test_changes_lead_to_the_same_table_as_a_full_publish(spark, scratch):
    recs = S.recommend(interactions(spark, PAIRS))
    old = R.with_fresh_ids(R.relation_rows(S.recommend(interactions(spark, PAIRS[2:] + [(5, 10), (5, 50)]))), 7)
    current = old.union(spark.createDataFrame([(1, 10, 99, 0, 1), (2, 10, -1, 0, 2)], schemas.RELATIONS))
    changed = P.publish_changes(spark, recs, scratch, current).snapshot.read("relations")
    replaced = P.publish(spark, recs, run_folder(spark, "replaced"), current).snapshot.read("relations")
    assert sorted(map(tuple, changed.drop("id").collect())) == sorted(map(tuple, replaced.drop("id").collect()))
