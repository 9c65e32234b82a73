"""Recommendations for users and their evaluation, on interactions small enough to check by eye."""

from conftest import interactions

from coview import catalog
from coview.operators import personal, similarity as S
from coview.session import run_folder


def stored(spark):
    def store(df):
        path = run_folder(spark, "test-personal")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    return store


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_candidates_are_ordered_by_sources_then_score_then_id(spark):
    inter = interactions(spark, [(1, 10), (1, 11), (2, 10)])
    recs = spark.createDataFrame([(10, 0, 11, 0.9), (10, 1, 12, 0.5), (11, 0, 12, 0.4), (10, 2, 13, 0.8), (11, 1, 14, 0.8),
                                  (99, 0, 15, 1.0)], "id1 long, pos int, id2 long, score double")
    got = rows(personal.user_recommendations(inter, recs, 3), "user_id", "pos")
    assert got == [(1, 0, 12, 2, 0.5), (1, 1, 13, 1, 0.8), (1, 2, 14, 1, 0.8),
                   (2, 0, 11, 1, 0.9), (2, 1, 13, 1, 0.8), (2, 2, 12, 1, 0.5)]


def test_a_visitor_of_nearly_everything_is_offered_the_rest(spark):
    # User 0 behaves like a crawler; the others view two neighbouring items each.
    pairs = [(0, i) for i in range(1, 400)] + [(u, i) for u in range(1, 400) for i in (u, u + 1)]
    inter = interactions(spark, pairs)
    got = personal.user_recommendations(inter, stored(spark)(S.recommend(inter, block=64)))
    assert [r.item_id for r in got.where("user_id = 0").collect()] == [400]
    assert got.join(inter, ["user_id", "item_id"]).isEmpty()
    assert got.groupBy("user_id").count().where("count > 10").isEmpty()


def test_most_viewed_items_leave_out_what_the_user_knows(spark):
    inter = interactions(spark, [(u, i) for i in range(1, 6) for u in range(i, 6)] + [(9, i) for i in (1, 2, 3, 4, 5)])
    users = spark.createDataFrame([(5,), (1,), (9,)], "user_id long")
    got = rows(personal.most_viewed_unseen(inter, users, 2, stored(spark)), "user_id", "item_id")
    assert got == [(1, 2), (1, 3)]  # users 5 and 9 have seen everything


def test_evaluation_by_hand(spark):
    history = interactions(spark, [(1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3), (4, 3)])
    later = interactions(spark, [(1, 2), (1, 1), (1, 9), (4, 2), (8, 1), (2, 8)])
    # New pairs of known users: (1, 2), (1, 9), (4, 2), (2, 8).
    recs = spark.createDataFrame([(1, 0, 2, 0.7), (2, 0, 1, 0.7), (3, 0, 1, 0.3)], "id1 long, pos int, id2 long, score double")
    got = {r.method: r for r in personal.evaluate(history, later, recs, stored(spark), k=1).collect()}
    co_view, popular = got["co_view"], got["most_viewed"]
    # Users 1 and 4 are given items 2 and 1; user 2 knows item 1, so nothing is left.
    assert tuple(co_view)[1:] == (3, 4, 2, 1, 0.5, 0.25, 1 / 3)
    # User 1 gets item 2, user 2 item 3, user 4 item 1.
    assert tuple(popular)[1:] == (3, 4, 3, 1, 1 / 3, 0.25, 1 / 3)


def test_evaluation_without_test_pairs_has_both_rows(spark):
    history = interactions(spark, [(1, 1)])
    got = personal.evaluate(history, history, S.recommend(history), stored(spark)).collect()
    assert sorted(tuple(r) for r in got) == [(m, 0, 0, 0, 0, None, None, None) for m in sorted(personal.METHODS)]


def test_the_evaluation_reads_only_history_for_its_recommendations(spark, data_root):
    both = {r.method: r for r in catalog.evaluate_recommendations(spark, f"{data_root}/sf0.001").collect()}
    assert set(both) == set(personal.METHODS) and len({r.n_test for r in both.values()}) == 1
