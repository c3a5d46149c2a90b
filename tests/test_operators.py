"""Operators on small hand-built tables, including odd rows."""

import datetime as dt

from lodgewatch.operators import addresses, crawl, hosts, merge, portfolios, sales
from lodgewatch.operators.joins import attach_key_count
from lodgewatch.schemas import REGISTRY_TEXT
from lodgewatch.sources import registry as reg
from lodgewatch.sources.sales import typed_sales


def _registry(spark, rows):
    """Stored registry text rows given as dicts; missing columns are blank."""
    full = [tuple(r.get(c, "") for c in REGISTRY_TEXT.fieldNames()) for r in rows]
    return reg.scan_registry(spark.createDataFrame(full, REGISTRY_TEXT))


def test_tile_grid_walks_south_then_west(spark):
    areas = spark.createDataFrame([(1, "X", 4.0, 8.0, 0.0, 0.0, 2)], "area_id long, city string, ne_lat double, ne_lng double, sw_lat double, sw_lng double, subdivisions int")
    got = crawl.tile_grid(areas).orderBy("tile_id").collect()
    assert [(r.tile_id, r.tile_ne_lat, r.tile_ne_lng) for r in got] == [(0, 4.0, 8.0), (1, 4.0, 4.0), (2, 2.0, 8.0), (3, 2.0, 4.0)]
    assert [(r.tile_sw_lat, r.tile_sw_lng) for r in got] == [(2.0, 4.0), (2.0, 0.0), (0.0, 4.0), (0.0, 0.0)]


def test_scan_registry_dedupes_and_parses(spark):
    rows = [
        {"id": "7", "lat": "2.0", "title": "A", "review_count": "3.0", "last_seen": "2023-12-01", "approved": "true"},
        {"id": "7", "lat": "2.0", "title": "B", "review_count": "3", "last_seen": "2023-11-01"},
        {"id": "8", "lat": "x", "last_seen": "2023-02-30", "count_by_host_id": "2.5"},
    ]
    got = {r.id: r for r in _registry(spark, rows).collect()}
    assert got["7"].title == "A" and got["7"].review_count == 3 and got["7"].approved is True
    assert got["8"].lat is None and got["8"].last_seen is None and got["8"].count_by_host_id is None
    assert got["8"].street_number is None


def test_merge_snapshot_cases(spark):
    stored = _registry(
        spark,
        [
            {"id": "stale", "lat": "2.0", "title": "A", "review_count": "3", "street_number": "10", "last_seen": "2023-12-01"},
            {"id": "both", "lat": "2.0", "title": "A", "review_count": "3", "street_number": "10", "last_seen": "2023-12-01"},
            {"id": "nullwins", "lat": "2.0", "title": "A", "review_count": "3", "street_number": "10", "last_seen": "2023-12-01"},
            {"id": "storednull", "title": "A", "review_count": "3", "street_number": "10", "last_seen": "2023-12-01"},
        ],
    )
    observed = spark.createDataFrame(
        [("new", 1.0, 1.0, "t", "B", 5), ("both", 1.0, 1.0, "t", "B", 5), ("nullwins", 1.0, 1.0, "t", "B", None), ("storednull", 1.0, 1.0, "t", "B", 5)],
        "id string, lat double, lon double, type string, title string, review_count long",
    )
    day = dt.date(2024, 2, 1)
    got = {r.id: r for r in merge.merge_snapshot(stored, observed, day).collect()}
    assert (got["new"].lat, got["new"].title, got["new"].review_count, got["new"].street_number, got["new"].last_seen, got["new"].change) == (1.0, "B", 5, None, day, "new")
    assert (got["stale"].lat, got["stale"].title, got["stale"].last_seen, got["stale"].change) == (2.0, "A", dt.date(2023, 12, 1), "stale")
    assert (got["both"].lat, got["both"].title, got["both"].review_count, got["both"].street_number, got["both"].change) == (2.0, "B", 5, "10", "matched")
    assert (got["nullwins"].title, got["nullwins"].review_count) == ("B", None)
    assert (got["storednull"].lat, got["storednull"].title) == (None, "B")
    again = merge.merge_snapshot(merge.merge_snapshot(stored, observed, day).drop("change"), observed, day)
    assert sorted(tuple(r)[:-1] for r in again.collect()) == sorted(tuple(r)[:-1] for r in got.values())


def _sales(spark, rows):
    raw = spark.createDataFrame(rows, "sale_id long, parcel_number string, sale_date string, sale_amount long, street_number string, street_name string")
    return typed_sales(raw)


def test_latest_sale_ordering(spark):
    typed = _sales(
        spark,
        [
            (1, "A", "2015/06/01 04:00:00+00", 0, "1", "X ST"),
            (2, "A", "2015/06/01 04:00:00+00", 300, "1", "X ST"),
            (3, "B", "2010/01/01 05:00:00+00", 300, "2", "X ST"),
            (4, "B", "2015-01-01", 0, "2", "X ST"),
            (5, None, "0000/00/00 00:00:00+00", 10, "3", "X ST"),
            (6, None, "", 20, "3", "X ST"),
            (7, "C", None, None, "4", "X ST"),
        ],
    )
    got = {r.parcel_number: r for r in sales.latest_sale_per_parcel(typed).collect()}
    assert got["A"].sale_id == 2
    assert got["B"].sale_id == 4 and got["B"].sale_date == dt.datetime(2015, 1, 1)
    assert got[None].sale_id == 6 and got[None].sale_date is None
    assert got["C"].sale_id == 7


def test_cutoff_is_inclusive_and_on_latest_only(spark):
    typed = _sales(
        spark,
        [
            (1, "A", "1999/12/31 23:59:59+00", 5, "1", "X ST"),
            (2, "B", "2000/01/01 00:00:00+00", 5, "1", "X ST"),
            (3, "C", None, 5, "1", "X ST"),
        ],
    )
    assert [r.parcel_number for r in sales.recent_latest_sales(typed).collect()] == ["B"]


def test_flag_approved_exact_and_normalized(spark):
    registry = _registry(
        spark,
        [
            {"id": "1", "street_number": "12", "street_name": "Elm St"},
            {"id": "2", "street_number": "12", "street_name": "elm St"},
            {"id": "3", "street_number": "", "street_name": "Elm St"},
            {"id": "4", "street_number": "14", "street_name": "Elm St"},
        ],
    )
    permits = spark.createDataFrame([("12", "Elm St"), ("12", "Elm St"), ("14", "Elm St ")], "street_number string, street_name string")
    exact = {r.id: r.approved for r in addresses.flag_approved(registry, permits).collect()}
    norm = {r.id: r.approved for r in addresses.flag_approved(registry, permits, normalize=True).collect()}
    assert exact == {"1": True, "2": False, "3": False, "4": False}
    assert norm == {"1": True, "2": True, "3": False, "4": True}


def test_distinct_addresses_smallest_id_as_text(spark):
    registry = _registry(
        spark,
        [
            {"id": "9", "lat": "1.0", "lon": "1.0", "street_number": "5", "street_name": "Oak St"},
            {"id": "10", "lat": "2.0", "lon": "2.0", "street_number": "5", "street_name": "OAK ST"},
        ],
    )
    got = addresses.distinct_listed_addresses(registry).collect()
    assert [(r.street_name, r.id, r.lat) for r in got] == [("OAK ST", "10", 2.0)]


def test_fill_hosts_never_overwrites(spark):
    # Made-up hosts and detail pages.
    registry = _registry(spark, [{"id": "7", "host_id": "", "host_name": "Kept"}, {"id": "8"}, {"id": "9", "host_id": "3"}])
    details = spark.createDataFrame(
        [
            ("7", 1, dt.datetime(2024, 1, 1), "70", "Sam"),
            ("8", 2, dt.datetime(2024, 1, 1), "80", "Sam"),
            ("8", 3, dt.datetime(2023, 1, 1), "81", "Old"),
        ],
        "listing_id string, detail_id long, fetched_at timestamp, host_id string, host_name string",
    )
    got = {r.id: r for r in hosts.fill_hosts(registry, hosts.extract_hosts(details)).collect()}
    assert (got["7"].host_id, got["7"].host_name, got["7"].filled) == ("70", "Kept", "id")
    assert (got["8"].host_id, got["8"].host_name, got["8"].filled) == ("80", "Sam", "both")
    assert (got["9"].host_id, got["9"].filled) == ("3", "none")


def test_key_counts_keep_null_keys(spark):
    df = spark.createDataFrame([("a", "7"), ("b", "7"), ("c", "8"), ("d", None)], "id string, host_id string")
    got = {r.id: r.count_by_host_id for r in attach_key_count(df, "host_id", "count_by_host_id").collect()}
    assert got == {"a": 2, "b": 2, "c": 1, "d": None}


def test_components_follow_hosts_and_owners(spark):
    listings = spark.createDataFrame(
        [("a", "h1", None), ("b", "h1", "Acme"), ("c", None, "Acme"), ("d", "h2", "Zed"), ("e", None, None), ("f", "h2", None)],
        "id string, host_id string, owner_name string",
    )
    got = {r.id: (r.component, r.size, r.hosts, r.owners) for r in portfolios.portfolio_components(listings).collect()}
    assert got["a"] == got["b"] == got["c"] == ("a", 3, 1, 1)
    assert got["d"] == got["f"] == ("d", 2, 1, 1)
    assert got["e"] == ("e", 1, 0, 0)


def test_components_on_a_long_chain(spark):
    # Listing i shares a host with i+1 when i is even and an owner when odd.
    rows = [(f"n{i:03d}", f"h{i // 2}", f"o{(i + 1) // 2}") for i in range(41)]
    listings = spark.createDataFrame(rows, "id string, host_id string, owner_name string")
    got = {r.component for r in portfolios.portfolio_components(listings).collect()}
    assert got == {"n000"}


def test_registry_csv_round_trip(spark, scratch):
    # Made-up registry rows with awkward text.
    typed = _registry(
        spark,
        [
            {"id": "1234567890123456789", "title": 'Loft, "quoted"\nsecond line', "comments": "  padded  ", "lat": "44.2615216"},
            {"id": "9", "title": "plain", "review_count": "3.0"},
            {"id": "10", "title": "back\\nslash"},
        ],
    )
    path = reg.write_registry_csv(typed, scratch + "/registry")
    back = reg.read_registry_csv(spark, path)
    got = {r.id: r for r in back.collect()}
    assert got["1234567890123456789"].title == 'Loft, "quoted"\nsecond line'
    assert got["1234567890123456789"].comments == "  padded  "
    assert got["1234567890123456789"].lat == "44.2615216"
    assert got["9"].review_count == "3" and got["9"].host_id == ""
    assert got["10"].title == "back\\nslash"
    assert sorted(got) == sorted(r.id for r in typed.collect())


def test_hot_keys_are_split_without_changing_results(spark, monkeypatch):
    import lodgewatch.operators.joins as joins

    monkeypatch.setattr(joins, "ROWS_PER_TASK", 3)
    rows = [(str(i), "hot" if i < 20 else ("cold" if i < 22 else None)) for i in range(25)]
    df = spark.createDataFrame(rows, "id string, host_id string")
    out = joins.attach_key_count(df, "host_id", "count_by_host_id")
    got = {r.id: r.count_by_host_id for r in out.collect()}
    assert out.count() == 25
    assert all(got[str(i)] == 20 for i in range(20)) and got["20"] == 2 and got["24"] is None


def test_components_with_hot_keys(spark, monkeypatch):
    import lodgewatch.operators.joins as joins

    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2)
    rows = [(f"n{i:02d}", "big" if i < 10 else f"h{i}", "Acme" if i in (9, 12) else None) for i in range(15)]
    listings = spark.createDataFrame(rows, "id string, host_id string, owner_name string")
    got = {r.id: (r.component, r.size) for r in portfolios.portfolio_components(listings).collect()}
    assert all(got[f"n{i:02d}"] == ("n00", 11) for i in list(range(10)) + [12])
    assert got["n13"] == ("n13", 1)
