"""Click, search and monthly view reports on hand-built logs with odd rows."""

import datetime as dt

from conftest import make_log

import pytest

from coview import catalog, schemas
from coview.operators import clicks, views
from coview.plans import reports
from coview.sources.log import read_id_list, read_page_views

HOST = "http://shop.example"
UTC = dt.timezone.utc
T0 = dt.datetime(2015, 3, 10, 5, 0, tzinfo=UTC)


def _log(spark, rows):
    return make_log(spark, [(T0 if ts is None else ts, uri, user) for ts, uri, user in rows])


def test_product_clicks_and_partner_report(spark):
    log = _log(spark, [
        (None, HOST + "/a/7/direct.htm", "1"),
        (None, HOST + "/a/7/direct.htm", "1"),   # repeated row counts again
        (None, HOST + "/a/7/direct.htm", None),  # anonymous clicks count too
        (None, HOST + "/b/8/direct.htm/", "2"),  # trailing slash
        (None, HOST + "/c/9/so-sanh.htm", "2"),  # a view, not a click
        (None, None, "3"),
    ])
    pc = clicks.product_clicks(log)
    assert {r.product_key: r.n_clicks for r in pc.collect()} == {"7": 3, "8": 1}
    partners = spark.createDataFrame(
        [("P1", "7"), ("P1", "7"), ("P1", "99"), ("P2", "8"), ("P3", "100")], schemas.PARTNER_PRODUCTS)
    report = {r.partner: (r.n_products, r.n_clicks) for r in clicks.partner_click_report(pc, partners).collect()}
    assert report == {"P1": (1, 3), "P2": (1, 1), "P3": (0, 0)}
    listed = sorted(map(tuple, clicks.partner_clicked_products(pc, partners).collect()))
    assert listed == [("P1", "7", 3), ("P2", "8", 1)]


def test_product_click_through(spark):
    log = _log(spark, [
        (None, HOST + "/x/7/so-sanh.htm", "1"),
        (None, HOST + "/x/7/so-sanh.htm", "1"),
        (None, HOST + "/a/7/direct.htm", "1"),
        (None, HOST + "/a/7/direct.htm", None),
        (None, HOST + "/a/7/direct.htm", "abc"),
        (None, HOST + "/a/8/direct.htm", "2"),
        (None, HOST + "/x/5/so-sanh.htm", "2"),
        (None, HOST + "/x/5/so-sanh.htm?x=1", "2"),  # query string: not a view
    ])
    got = {r.item_id: (r.n_views, r.n_clicks, r.ctr) for r in clicks.product_click_through(log).collect()}
    assert got == {7: (2, 3, 1.5), 8: (0, 1, None), 5: (1, 0, 0.0)}


def test_item_view_counts_by_month_uses_local_month(spark):
    late_feb_utc = dt.datetime(2015, 2, 28, 17, 30, tzinfo=UTC)  # 00:30 on 1 March at +07:00
    before = dt.datetime(2015, 2, 28, 16, 59, tzinfo=UTC)        # 23:59 on 28 February at +07:00
    log = _log(spark, [
        (late_feb_utc, HOST + "/x/10/so-sanh.htm", "1"),
        (late_feb_utc, HOST + "/x/10/so-sanh.htm", "1"),
        (late_feb_utc, HOST + "/x/10/so-sanh.htm", "2"),
        (before, HOST + "/x/10/so-sanh.htm", "2"),
        (before, HOST + "/x/10/so-sanh.htm", "abc"),                    # junk visitor
        (before, HOST + "/x/99999999999999999999/so-sanh.htm", "2"),    # id overflows 64 bits
    ])
    got = views.item_view_counts_by_month(views.parse_product_views(log), "+07:00")
    assert sorted(map(tuple, got.collect())) == [(201502, 10, 1, 1), (201503, 10, 3, 2)]


def _scan_of(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[plan.index("FileScan parquet"):].split("\n")[0]


def write_log_by_month(spark, folder):
    rows = [(dt.datetime(2015, m, d, 17, 30, tzinfo=UTC), f"{HOST}/a/{k}/direct.htm", None)
            for m, d, k in [(2, 27, 1), (2, 28, 1), (3, 9, 1), (3, 9, 2), (3, 31, 2), (4, 9, 2)]]
    clicks.with_month(make_log(spark, rows)).write.partitionBy("year_month").parquet(folder)


def test_clicks_of_a_partners_file(spark, scratch, tmp_path, caplog):
    write_log_by_month(spark, f"{scratch}/log")
    ids = tmp_path / "ids.txt"
    ids.write_bytes(b"1\r\n2\n2\r 2\n\n77")
    assert [r.product_key for r in read_id_list(spark, str(ids)).collect()] == ["1", "2", "2", " 2", "", "77"]
    caplog.set_level("INFO")
    got = reports.partner_file_clicks(spark, f"{scratch}/log", str(ids), f"{scratch}/report",
                                      catalog.WINDOW_LO, catalog.WINDOW_HI)
    assert {tuple(r) for r in got.collect()} == {("1", 2), ("2", 1), (" 2", 0), ("", 0), ("77", 0)}
    assert "2 products of" in caplog.text and "3 clicks in all" in caplog.text


def test_only_the_windows_months_are_read(spark, scratch):
    write_log_by_month(spark, f"{scratch}/log")
    window = clicks.page_view_window(read_page_views(spark, f"{scratch}/log"), catalog.WINDOW_LO, catalog.WINDOW_HI,
                                     month_column="year_month")
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_month" in plan and "(year_month#" in plan and "= 201503" in plan
    assert window.count() == 3


def test_strict_quarantine_fails_on_a_rejected_line(spark, tmp_path):
    lines = spark.createDataFrame([("1,2",), ("x,2",)], schemas.INTERACTION_LINES)
    lines.write.parquet(f"{tmp_path}/interaction_lines.parquet")
    assert catalog.interaction_lines_quarantine(spark, str(tmp_path)).count() == 1
    with pytest.raises(views.MalformedInputError, match="x,2"):
        catalog.interaction_lines_quarantine(spark, str(tmp_path), strict=True)
