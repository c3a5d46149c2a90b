"""Landed page parsing, validation and crawl audits on made-up pages."""

import datetime as dt

from pyspark.sql import functions as F

from lodgewatch.operators import crawl
from lodgewatch.sources import pages
from tests.pagegen import (
    T0,
    detail_body,
    details_frame,
    host_section,
    listing,
    name_section,
    page,
    pages_frame,
    search_body,
)

D1 = dt.date(2024, 1, 1)
D2 = dt.date(2024, 2, 1)


def _grid(spark):
    areas = spark.createDataFrame([(1, "Larkford", 2.0, 2.0, 0.0, 0.0, 1)], "area_id long, city string, ne_lat double, ne_lng double, sw_lat double, sw_lng double, subdivisions int")
    return crawl.tile_grid(areas)


def test_validation_reasons(spark):
    rows = [
        page(1, 10, D1, None),
        page(2, 10, D1, '{"data": {"presentation": '),
        page(3, 10, D1, '{"errors": [{"message": "Too many requests"}], "data": null}'),
        page(4, 10, D1, search_body([listing("a", city=None)])),
        page(5, 10, D1, search_body([listing("b", room=None)])),
        page(6, 10, D1, search_body([listing("c", city="Quillmont", room=None), None])),
        page(7, 10, D1, search_body([])),
        page(8, 10, D1, search_body([listing("d", coordinate=True)])),
        page(8, 10, D1, search_body([listing("d", coordinate=True)])),
    ]
    got = {r.page_id: r.reason for r in pages.validate_pages(pages_frame(spark, rows)).collect()}
    assert got == {1: "unreadable", 2: "unreadable", 3: "no_results", 4: "missing_city", 5: "missing_field", 8: "missing_field"}


def test_scan_and_flatten(spark):
    body = search_body([listing("a", rating="New"), None, listing("b", rating="4.9 (1,204)", name="two\nlines "), listing("c", city="LARKFORD")], cursor="c2")
    rows = [page(1, 10, D1, body), page(1, 10, D1, body), page(2, 10, D1, search_body([], cursor=None))]
    scanned = {r.page_id: r for r in pages.scan_search_pages(pages_frame(spark, rows)).collect()}
    assert (scanned[1].results, scanned[1].listings, scanned[1].next_cursor, scanned[1].readable) == (4, 3, "c2", True)
    assert (scanned[2].results, scanned[2].next_cursor) == (0, None)
    flat = pages.flatten_listings(pages_frame(spark, rows)).orderBy("position").collect()
    assert [(r.position, r.id, r.title, r.review_count) for r in flat] == [(0, "a", "Home a", None), (2, "b", "two\nlines ", None), (3, "c", "Home c", 10)]
    obs = crawl.crawl_observations(pages_frame(spark, rows)).collect()
    assert sorted(r.id for r in obs) == ["a", "b"]


def test_last_arrival_wins_within_a_crawl(spark):
    rows = [
        page(1, 10, D1, search_body([listing("a", name="early"), listing("a", name="later in page")]), tile=0),
        page(2, 10, D1, search_body([listing("a", name="other tile")]), tile=1),
    ]
    obs = crawl.crawl_observations(pages_frame(spark, rows)).collect()
    assert [(r.id, r.title) for r in obs] == [("a", "other tile")]


def test_frontier_cursor_rules(spark):
    rows = [
        page(1, 10, D1, search_body([listing("a")], cursor="c1"), page_no=0),
        page(2, 10, D1, search_body([listing("b")]), page_no=1),
        page(3, 11, D1, search_body([listing("a")], cursor="c9"), page_no=0),
    ]
    got = {(r.crawl_id, r.tile_id): r for r in crawl.crawl_frontier(_grid(spark), pages_frame(spark, rows)).collect()}
    assert (got[(10, 0)].pages, got[(10, 0)].last_page_no, got[(10, 0)].last_cursor, got[(10, 0)].complete) == (2, 1, None, True)
    assert (got[(11, 0)].last_cursor, got[(11, 0)].complete) == ("c9", False)


def test_late_landed_pages(spark):
    late = T0 + dt.timedelta(days=40)
    rows = [
        page(1, 10, D1, search_body([]), fetched=T0, landed=T0),
        page(2, 10, D1, search_body([]), fetched=T0, landed=late),
        page(3, 11, D2, search_body([]), fetched=T0 + dt.timedelta(days=31), landed=T0 + dt.timedelta(days=31)),
        page(4, 12, D2, search_body([]), fetched=T0 + dt.timedelta(days=32), landed=T0 + dt.timedelta(days=32)),
    ]
    got = [(r.page_id, r.crawl_id, r.overtaken_by) for r in crawl.late_landed_pages(pages_frame(spark, rows)).collect()]
    assert got == [(2, 10, 2)]


def test_approx_distinct_is_exact_when_small_and_close_when_large(spark):
    small = [page(1, 10, D1, search_body([listing(str(i)) for i in range(60)]))]
    big = [page(100 + k, 11, D2, search_body([listing(f"{k}-{i}") for i in range(50)])) for k in range(100)]
    got = {r.crawl_id: r.approx_listings for r in crawl.approx_distinct_listings_per_crawl(pages_frame(spark, small + big)).collect()}
    assert got[10] == 60.0
    assert abs(got[11] - 5000) / 5000 <= 0.05


def test_detail_sections(spark):
    rows = [
        (1, "a", T0, T0, detail_body([host_section("7"), host_section("8")], [name_section("Sam"), name_section("Kim")])),
        (2, "b", T0, T0, detail_body([], [])),
        (3, "c", T0, T0, detail_body(sections=None)),
        (4, "d", T0, T0, '{"data": {"presentation": {"stayProductDetailPage": {"metadata": {}}}}}'),
        (5, "e", T0, T0, None),
    ]
    got = {r.detail_id: (r.has_sections, r.host_id, r.host_name) for r in pages.scan_detail_pages(details_frame(spark, rows)).collect()}
    assert got == {1: (True, "7", "Sam"), 2: (True, None, None), 3: (False, None, None), 4: (False, None, None), 5: (False, None, None)}


def test_approx_distinct_on_landed_tables(spark):
    from lodgewatch.plans import jobs
    from tests.conftest import data_dir

    tables = data_dir("sf0.01")
    flat = jobs.flatten_listings(spark, tables)
    for key, approx in (
        (["crawl_id"], jobs.approx_distinct_listings_per_crawl(spark, tables)),
        (["crawl_id", "area_id", "tile_id"], jobs.approx_distinct_listings_per_tile(spark, tables)),
    ):
        exact = {tuple(r[:-1]): r[-1] for r in flat.groupBy(*key).agg(F.count_distinct("id")).collect()}
        got = {tuple(r[k] for k in key): r.approx_listings for r in approx.collect()}
        assert set(got) == set(exact)
        for k, n in exact.items():
            assert got[k] == n if n < 100 else abs(got[k] - n) / n <= 0.05


def test_crawls_without_listings_still_reported(spark):
    from lodgewatch.operators import history

    rows = [
        page(1, 10, D1, search_body([listing("a")])),
        page(2, 11, D2, None),
    ]
    pages_df = pages_frame(spark, rows)
    got = {r.crawl_id: r.approx_listings for r in crawl.approx_distinct_listings_per_crawl(pages_df).collect()}
    assert got == {10: 1.0, 11: 0.0}
    stored = spark.createDataFrame([("a",), ("z",)], "id string")
    summary = {
        r.crawl_id: (r.new, r.matched, r.stale)
        for r in history.crawl_merge_summary(stored, crawl.crawl_observations(pages_df), pages_df.select("crawl_id", "crawl_date")).collect()
    }
    assert summary == {10: (0, 1, 1), 11: (0, 0, 2)}
