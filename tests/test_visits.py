"""Visits, credited searches, follow-through and the refreshed click report, on logs made up for the tests."""

import datetime as dt

from conftest import make_log

from coview import schemas
from coview.operators import views, visits as V
from coview.plans import reports
from coview.sources.store import SnapshotStore

HOST = "http://shop.example"
ZONE = dt.timezone(dt.timedelta(hours=7))
PRODUCT, SEARCH, CLICK = HOST + "/p/{}/so-sanh.htm", HOST + "/s/{}.htm", HOST + "/p/{}/direct.htm"


def at(hour, minute=0, second=0, day=10):
    return dt.datetime(2015, 3, day, hour, minute, second, tzinfo=ZONE)


def test_visits_end_after_a_pause_and_not_at_midnight(spark):
    rows = [
        (at(9), PRODUCT.format(1), "7"), (at(9), PRODUCT.format(1), "+7"),    # the same user, time and page
        (at(9, 30), None, "7"), (at(9, 30), None, "7"),                       # exactly 30 minutes later: same visit
        (at(10, 0, 1), SEARCH.format("tv"), "7"),                             # a second more: a new one
        (at(23, 50), CLICK.format(1), "7"), (at(0, 10, day=11), SEARCH.format(""), "7"),
        (at(9), PRODUCT.format("x"), "8"), (at(9), PRODUCT.format(1), None), (at(9), PRODUCT.format(1), " 7"),
    ]
    got = sorted(tuple(r)[:1] + tuple(r)[3:] for r in V.visits(make_log(spark, rows)).collect())
    assert got == [(7, 1, 0, 1, 0), (7, 2, 0, 1, 1), (7, 2, 1, 0, 0), (8, 1, 0, 0, 0)]


def test_a_visit_of_many_hours_is_one(spark):
    rows = [(at(1) + dt.timedelta(minutes=29 * i), PRODUCT.format(i), "7") for i in range(120)]
    (visit,) = V.visits(make_log(spark, rows)).collect()
    assert visit.n_pages == visit.n_product_views == 120
    assert visit.ended - visit.started == dt.timedelta(minutes=29 * 119)


def test_clicks_are_credited_to_the_latest_earlier_search_of_the_day(spark):
    rows = [
        (at(9), CLICK.format(1), "7"),                                        # before any search
        (at(9, 5), SEARCH.format("tv"), "7"), (at(9, 5), CLICK.format(2), "7"),  # not strictly later
        (at(9, 6), CLICK.format(2), "7"), (at(9, 6), CLICK.format(2), "7"),   # repeats count
        (at(9, 7), SEARCH.format(""), "7"), (at(14), CLICK.format(3), "7"),   # hours later, past an empty term
        (at(15), SEARCH.format("z"), "7"), (at(15), SEARCH.format("b"), "7"), (at(15), SEARCH.format("b"), "7"),
        (at(15, 1), CLICK.format(3), "7"),
        (at(0, day=11), CLICK.format(3), "7"),                                # the next day
        (at(16), CLICK.format(4), None), (at(16), CLICK.format(4), "8"), (at(16), CLICK.format(5), "junk"),
    ]
    got = {r.term: (r.n_clicks, r.n_products) for r in V.search_click_outs(make_log(spark, rows)).collect()}
    assert got == {None: (6, 5), "tv": (3, 2), "b": (1, 1)}


def test_relations_are_followed_by_those_who_did_not_know_the_product(spark):
    rows = [(at(9), PRODUCT.format(1), "1"), (at(10), PRODUCT.format(2), "1"), (at(11), PRODUCT.format(1), "1"),
            (at(9), PRODUCT.format(2), "2"), (at(10), PRODUCT.format(1), "2"),
            (at(9), PRODUCT.format(1), "3"), (at(9), PRODUCT.format(2), "3"),
            (at(9), PRODUCT.format(1), "4")]
    firsts = V.first_views(views.parse_product_views(make_log(spark, rows)))
    relations = spark.createDataFrame([
        (1, 1, 2, 0, 2), (2, 1, 2, 0, 2),    # published twice
        (3, 1, -1, 1, 2), (4, 1, 1, 5, 2),   # never followed; a product to itself
        (5, 1, 2, 0, 1), (6, 9, 1, 0, 3)], schemas.RELATIONS)
    got = sorted(map(tuple, V.relation_follow_through(firsts, relations).collect()))
    assert got == [(1, 0, 2, 1, 0.5), (2, 0, 2, 1, 0.5), (2, 1, 4, 0, 0.0), (3, 0, 0, 0, None)]


def test_click_report_takes_late_clicks_once(spark, scratch):
    feb = dt.datetime(2015, 2, 10, tzinfo=ZONE)
    rows = [(201502, feb, CLICK.format(1), "7", feb), (201502, feb, CLICK.format(1), "7", at(12)),  # a month late
            (201503, at(12), CLICK.format(2), None, at(12)), (201503, at(13), CLICK.format(3), None, at(13))]
    log = spark.createDataFrame(rows, schemas.PAGE_VIEWS)
    reports.store_click_report(spark, log, scratch, "job", at(0))
    changed = reports.refresh_click_report(spark, log, scratch, "job", at(13))
    assert sorted(map(tuple, changed.collect())) == [(201502, "1", 1, 2), (201503, "2", 0, 1)]
    assert reports.refresh_click_report(spark, log, scratch, "job", at(13)).isEmpty()
    report = SnapshotStore(spark, scratch).latest()
    assert report.version == 2
    assert sorted(map(tuple, report.read("monthly_clicks").collect())) == [(201502, "1", 2), (201503, "2", 1)]
