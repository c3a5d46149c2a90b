"""Queries over stored registry versions and permit terms, on rows made up for the tests."""

import datetime as dt
import json

from lodgewatch.operators import addresses, crawl, versions
from lodgewatch.plans import jobs
from lodgewatch.schemas import REGISTRY_COLUMNS, REGISTRY_VERSIONS
from lodgewatch.sources.geojson import scan_regions
from tests.conftest import data_dir

D = [dt.date(2021, m, 1) for m in (1, 4, 7, 10)]


def register(spark, rows):
    """Rows of (version, id, and some registry columns); the others are empty."""
    full = [(D[v], *[{"id": i, **given}.get(c, "") for c in REGISTRY_COLUMNS]) for v, i, given in rows]
    return spark.createDataFrame(full, REGISTRY_VERSIONS)


def test_status_periods_end_at_changes_and_gaps(spark):
    home = {"street_number": "5", "street_name": "ELM ST"}
    table = register(spark, [
        (0, "a", {}), (1, "a", home), (2, "a", {**home, "approved": "true"}), (3, "a", {**home, "approved": "true"}),
        (0, "b", {}), (1, "b", {}), (3, "b", {}),
        (2, "c", home), (2, "c", {**home, "last_seen": "2021-05-05", "approved": "true"}),
    ])
    found = sorted(map(tuple, versions.status_history(table).collect()))
    assert found == [
        ("a", D[0], D[1], "gray", 1), ("a", D[1], D[2], "red", 1), ("a", D[2], None, "green", 2),
        ("b", D[0], D[2], "gray", 2), ("b", D[3], None, "gray", 1),
        ("c", D[2], D[3], "green", 1),
    ]


def test_blame_names_the_version_that_brought_a_value(spark):
    table = register(spark, [
        (0, "a", {"title": "x", "comments": "k"}), (1, "a", {"title": "y", "comments": "k"}), (2, "a", {"title": "y "}),
        (3, "a", {"title": "y ", "host_id": "3"}),
        (1, "b", {"title": "t"}), (3, "b", {"title": "t"}),
        (2, "gone", {"title": "t"}),
    ])
    rows = versions.registry_blame(table).collect()
    found = {(r["id"], r["column"]): (r["value"], r["since"], r["previous"]) for r in rows}
    assert len(rows) == len(found) == 30
    assert found["a", "title"] == ("y ", D[2], "y")
    assert found["a", "comments"] == (None, D[2], "k")
    assert found["a", "host_id"] == ("3", D[3], None)
    assert found["a", "lat"] == (None, D[0], None)
    assert found["b", "title"] == ("t", D[3], None)


def test_sightings_without_a_valid_permit(spark):
    registry = spark.createDataFrame([("a", "5", "ELM"), ("b", "6", "ELM"), ("c", None, "ELM"), ("d", "5", "ELM")], "id string, street_number string, street_name string")
    seen = spark.createDataFrame([(i, d) for i in "abc" for d in D], "id string, crawl_date date")
    terms = [("5", "ELM", D[1], D[2]), ("5", "ELM", D[1], D[1]), ("6", "ELM", None, None), ("6", "ELM", D[3], None), ("6", "elm", D[0], None)]
    terms = spark.createDataFrame(terms, "street_number string, street_name string, valid_from date, valid_to date")
    found = sorted(map(tuple, addresses.unpermitted_sightings(registry, seen, terms).collect()))
    assert found == [("a", "5", "ELM", 4, 2, D[0], D[3]), ("b", "6", "ELM", 4, 3, D[0], D[2])]


def test_sales_before_a_property_was_first_listed(spark):
    at = lambda number: {"lat": "1.0", "lon": "1.0", "street_number": number, "street_name": "Elm"}
    table = register(spark, [(0, "old", at("1")), (2, "a", at("2")), (3, "a", at("2")), (3, "b", at("2")), (3, "c", {**at("3"), "lat": ""})])
    utc = lambda *a: dt.datetime(*a, tzinfo=dt.timezone.utc)
    sales = spark.createDataFrame([
        (1, "p", utc(2020, 1, 1, 5), 10, "2", "ELM"), (2, "p", utc(2021, 6, 30, 23), 0, "2", "ELM"), (3, "p", utc(2021, 7, 1), 9, "2", "ELM"),
        (4, None, utc(1999, 1, 1), 9, "2", "ELM"), (5, "q", utc(2020, 1, 1), 9, "1", "ELM"), (6, "r", utc(2020, 1, 1), 9, "3", "ELM"),
    ], "sale_id long, parcel_number string, sale_date timestamp, sale_amount long, street_number string, street_name string")
    box = json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]})
    regions = scan_regions(spark.createDataFrame([(7, "in", box)], "neighborhood_id long, name string, geometry string"))
    found = versions.sales_turned_rentals(table, sales, regions).collect()
    assert [(r["neighborhood_id"], r["sale_id"], r["first_listed"], r["days_to_listing"]) for r in found] == [(7, 2, D[2], 1)]


def test_small_distinct_counts_are_exact(spark):
    ids = spark.range(99 * 20_000).selectExpr("id div 99 as tile", "cast(id * 7919 as string) as id")
    counts = ids.groupBy("tile").agg(crawl._approx_distinct(ids["id"]).alias("n"))
    assert counts.filter("n != 99").count() == 0


def test_jobs_read_the_tables(spark):
    tables = data_dir("odd")
    for job in (jobs.status_history, jobs.registry_blame, jobs.unpermitted_sightings):
        assert job(spark, tables).count() > 0
    found = jobs.sales_turned_rentals(spark, tables)
    assert found.count() == found.select("neighborhood_id", "sale_id").distinct().count()
