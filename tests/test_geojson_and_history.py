"""GeoJSON scans against plain Python; adaptive tiles and review recency on built rows."""

import datetime as dt
import json

from lodgewatch.operators import history, tiles
from lodgewatch.plans import jobs
from lodgewatch.sources.tables import read_table
from tests.conftest import data_dir


def _positions(coords, depth):
    if depth == 0:
        return [coords]
    return [p for c in coords for p in _positions(c, depth - 1)]


def test_scan_regions_and_streets_match_python(spark):
    tables = data_dir("odd")
    raw = {r.neighborhood_id: r.geometry for r in read_table(spark, tables, "neighborhoods").collect()}
    for r in jobs.scan_regions(spark, tables).collect():
        text = raw[r.neighborhood_id]
        g = json.loads(text) if text else None
        if not g or g.get("type") not in ("Polygon", "MultiPolygon"):
            assert r.valid is False and r.polygons is None and r.vertex_count is None
            continue
        polys = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        pts = _positions(polys, 3)
        assert r.valid and [[[list(p) for p in ring] for ring in poly] for poly in r.polygons] == polys
        assert (r.polygon_count, r.ring_count, r.vertex_count) == (len(polys), sum(len(p) for p in polys), len(pts))
        assert (r.min_lon, r.min_lat, r.max_lon, r.max_lat) == (
            min(p[0] for p in pts), min(p[1] for p in pts), max(p[0] for p in pts), max(p[1] for p in pts))
    raw = {r.street_id: json.loads(r.geometry) for r in read_table(spark, tables, "streets").collect()}
    for r in jobs.scan_streets(spark, tables).collect():
        g = raw[r.street_id]
        lines = [g["coordinates"]] if g["type"] == "LineString" else g["coordinates"]
        pts = _positions(lines, 2)
        assert [[list(p) for p in ln] for ln in r.lines] == lines
        assert (r.line_count, r.vertex_count, r.min_lon, r.max_lat) == (len(lines), len(pts), min(p[0] for p in pts), max(p[1] for p in pts))


def test_adaptive_tiles_split_until_under_cap(spark):
    grid = spark.createDataFrame([(1, 0, 4.0, 4.0, 0.0, 0.0)], "area_id long, tile_id int, tile_ne_lat double, tile_ne_lng double, tile_sw_lat double, tile_sw_lng double")
    # Ten listings crowd the north-east corner, two sit elsewhere.
    rows = [(7, 1, 0, f"ne{i}", 3.9 - i * 0.01, 3.9 - i * 0.01) for i in range(10)] + [(7, 1, 0, "sw", 0.5, 0.5), (7, 1, 0, "se", 0.5, 3.5)]
    listings = spark.createDataFrame(rows, "crawl_id long, area_id long, tile_id int, id string, lat double, lon double")
    out = tiles.adaptive_tile_subdivision(grid, listings, cap=4).collect()
    assert sum(r.listings for r in out) == 12
    # With the empty ones, the tiles cover the whole base tile.
    assert sum((r.ne_lat - r.sw_lat) * (r.ne_lng - r.sw_lng) for r in out) == 16.0
    assert min(r.listings for r in out) == 0
    assert all(r.listings < 4 and not r.over_cap for r in out)
    assert max(r.depth for r in out) >= 3
    for r in out:
        assert r.sw_lat < r.ne_lat and r.sw_lng < r.ne_lng


def test_adaptive_tiles_stop_on_identical_points(spark):
    grid = spark.createDataFrame([(1, 0, 4.0, 4.0, 0.0, 0.0)], "area_id long, tile_id int, tile_ne_lat double, tile_ne_lng double, tile_sw_lat double, tile_sw_lng double")
    rows = [(7, 1, 0, f"same{i}", 1.0, 1.0) for i in range(5)]
    listings = spark.createDataFrame(rows, "crawl_id long, area_id long, tile_id int, id string, lat double, lon double")
    out = tiles.adaptive_tile_subdivision(grid, listings, cap=3).collect()
    assert [(r.depth, r.listings, r.over_cap) for r in out] == [(0, 5, True)]


def test_review_recency_brackets_last_review(spark):
    d = dt.date
    obs = spark.createDataFrame(
        [
            ("a", 1, d(2024, 1, 1), 10),
            ("a", 2, d(2024, 2, 1), 12),
            ("a", 3, d(2024, 3, 1), 12),
            ("b", 1, d(2024, 1, 1), 5),
            ("b", 2, d(2024, 2, 1), 5),
            ("c", 1, d(2024, 1, 1), None),
            ("e", 1, d(2024, 1, 1), 10),
            ("e", 2, d(2024, 2, 1), 12),
            ("e", 3, d(2024, 3, 1), 11),
        ],
        "id string, crawl_id long, crawl_date date, review_count long",
    )
    got = {r.id: r for r in history.review_recency(obs).collect()}
    assert (got["a"].reviews, got["a"].last_review_after, got["a"].last_review_by, got["a"].days_since_last_review) == (12, d(2024, 1, 1), d(2024, 2, 1), 29)
    assert (got["b"].reviews, got["b"].last_review_after, got["b"].last_review_by) == (5, None, d(2024, 1, 1))
    assert (got["e"].reviews, got["e"].last_review_by) == (12, d(2024, 2, 1))
    assert got["c"].reviews is None and got["c"].last_seen == d(2024, 1, 1)
