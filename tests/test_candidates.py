"""Nearest streets with open permits, compared with all pairs of listings and streets."""

import json
import math
import random

import pytest

from lodgewatch.operators import nearest
from lodgewatch.plans import jobs
from lodgewatch.sources import registry as reg
from tests.conftest import data_dir

POINTS = "id string, lat double, lon double"
LINES = "name string, lines array<array<array<double>>>"


def metres(lat, lon, a, b):
    east = 111320 * math.cos(math.radians(lat))
    (ax, ay), (bx, by) = [(east * (p[0] - lon), 111320 * (p[1] - lat)) for p in (a, b)]
    dx, dy = bx - ax, by - ay
    share = max(0, min(1, -(ax * dx + ay * dy) / (dx * dx + dy * dy))) if dx or dy else 0
    return math.hypot(ax + share * dx, ay + share * dy)


def plain_nearest(points, lines, k):
    streets = {}
    for name, parts in lines:
        for line in parts or []:
            streets.setdefault(name, []).extend(zip(line, line[1:] if len(line) > 1 else line))
    return {
        i: sorted((min(metres(lat, lon, a, b) for a, b in pieces), name) for name, pieces in streets.items() if pieces)[:k]
        for i, lat, lon in points
        if lat is not None and lon is not None
    }


def assert_same(found, expected):
    assert set(found) == {i for i, rows in expected.items() if rows}
    for i, rows in found.items():
        assert [r[0] for r in rows] == list(range(1, len(expected[i]) + 1))
        assert [r[2] for r in rows] == pytest.approx([d for d, _ in expected[i]], abs=1e-6)
        # Streets at nearly the same distance may swap places.
        apart = [abs(a[0] - b[0]) > 1e-3 for a, b in zip(expected[i], expected[i][1:])]
        if all(apart):
            assert [r[1] for r in rows] == [name for _, name in expected[i]]


def ranked(df):
    found = {}
    for r in df.collect():
        found.setdefault(r["id"], []).append((r["rank"], r["name"], r["distance_m"]))
    return {i: sorted(rows) for i, rows in found.items()}


@pytest.mark.parametrize("streets", [0, 3, 60])
def test_nearest_lines_equal_all_pairs(spark, streets):
    rng = random.Random(streets)
    lines = []
    for i in range(streets):
        lon, lat, line = rng.uniform(-78.6, -78.3), rng.uniform(38.0, 38.2), []
        for _ in range(rng.randint(1, 6)):
            line.append([lon, lat])
            lon, lat = lon + rng.gauss(0, 0.004), lat + rng.gauss(0, 0.004)
        lines.append((f"S{i % 50:02d}", [line]))
    # A road across the map, one without lines and one in another hemisphere.
    lines += [("LONG", [[[-79.5, 37.0], [-77.0, 39.4]]]), ("NONE", None), ("FAR", [[[20.0, -30.0]]])] if streets else []
    points = [(str(i), rng.uniform(37.99, 38.21), rng.uniform(-78.61, -78.29)) for i in range(60)]
    points += [("zero", 0.0, 0.0), ("pole", 90.0, 10.0), ("south", -33.9, 151.2), ("none", None, 1.0), ("on it", *([lines[0][1][0][0][1], lines[0][1][0][0][0]] if lines else [1.0, 1.0]))]
    found = nearest.nearest_lines(spark.createDataFrame(points, POINTS), spark.createDataFrame(lines, LINES), 5)
    assert_same(ranked(found), plain_nearest(points, lines, 5))


def test_points_near_each_other_share_one_search(spark, monkeypatch):
    rng = random.Random(2)
    lines = [(f"S{i:02d}", [[[-78.5 + rng.gauss(0, 0.002), 38.0 + rng.gauss(0, 0.002)] for _ in range(2)]]) for i in range(40)]
    points = [(str(i), 38.0002 + rng.random() * 0.0006, -78.4998 + rng.random() * 0.0006) for i in range(200)]
    searched, bounds = [], nearest._bounds
    monkeypatch.setattr(nearest, "_bounds", lambda found, *more: searched.append(found.count()) or bounds(found, *more))
    found = nearest.nearest_lines(spark.createDataFrame(points, POINTS), spark.createDataFrame(lines, LINES), 5)
    assert_same(ranked(found), plain_nearest(points, lines, 5))
    assert searched == [1]


def test_points_are_ranked_among_few_lines_where_lines_are_dense(spark, monkeypatch):
    rng = random.Random(3)
    lines = [(f"S{i:03d}", [[[-78.5 + rng.gauss(0, 0.004), 38.0 + rng.gauss(0, 0.004)] for _ in range(2)]]) for i in range(400)]
    points = [(str(i), 38.0 + rng.random() * 0.001, -78.5 + rng.random() * 0.001) for i in range(100)]
    kept, contenders = [], nearest._contenders
    monkeypatch.setattr(nearest, "_contenders", lambda *given: kept.append(contenders(*given)) or kept[0])
    found = nearest.nearest_lines(spark.createDataFrame(points, POINTS), spark.createDataFrame(lines, LINES), 5)
    assert_same(ranked(found), plain_nearest(points, lines, 5))
    near = sum(metres(lat, lon, *line[0]) <= 2 * nearest.TO_CORNER for _, lat, lon in points for _, line in lines)
    assert 5 * len(points) <= kept[0].count() < near / 2


def norm(value):
    return (value or "").strip(" ").upper()


def plain_candidates(listings, permits, streets):
    listed = {(norm(r["street_number"]), norm(r["street_name"])) for r in listings}
    open_ = {a for a in ((norm(r[0]), norm(r[1])) for r in permits) if all(a)} - listed
    lines = []
    for name, text in streets:
        try:
            shape = json.loads(text)
        except ValueError:
            continue
        parts = {"LineString": lambda c: [c], "MultiLineString": lambda c: c}.get(shape["type"], lambda c: [])(shape["coordinates"])
        if any(s == norm(name) for _, s in open_):
            lines.append((norm(name), parts))
    gray = [(r["id"], r["lat"], r["lon"]) for r in listings if not r["street_number"]]
    return plain_nearest(gray, lines, 5), open_


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_candidates_equal_all_pairs(spark, name):
    tables = data_dir(name)
    rows = lambda table, *c: [tuple(r) for r in spark.read.parquet(f"{tables}/{table}.parquet").select(*c).collect()]
    listings = reg.scan_registry(spark.read.parquet(f"{tables}/registry.parquet")).collect()
    expected, open_ = plain_candidates(listings, rows("permits", "street_number", "street_name"), rows("streets", "name", "geometry"))
    found = jobs.address_candidates(spark, tables)
    assert found.columns == ["id", "rank", "street_name", "distance_m", "street_numbers"]
    assert all(r["street_numbers"] == sorted(n for n, s in open_ if s == r["street_name"]) for r in found.collect())
    assert_same(ranked(found.withColumnRenamed("street_name", "name")), expected)
    assert expected


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_accuracy_equals_a_recount(spark, name):
    tables = data_dir(name)
    rows = lambda table, *c: [tuple(r) for r in spark.read.parquet(f"{tables}/{table}.parquet").select(*c).collect()]
    versions = {}
    for r in reg.scan_registry(spark.read.parquet(f"{tables}/registry_versions.parquet"), ["version_date"]).collect():
        versions.setdefault(r["version_date"], []).append(r)
    newest = versions.pop(max(versions))
    truth = {r["id"]: (norm(r["street_number"]), norm(r["street_name"])) for r in newest}
    permits, streets = rows("permits", "street_number", "street_name"), rows("streets", "name", "geometry")
    expected = set()
    for date, listings in versions.items():
        suggested, open_ = plain_candidates(listings, permits, streets)
        judged = [i for i in suggested if truth.get(i) in open_]
        places = [[s for _, s in suggested[i]].index(truth[i][1]) if truth[i][1] in [s for _, s in suggested[i]] else None for i in judged]
        expected.add((date, len(judged), places.count(0), sum(p is not None for p in places)))
    assert {tuple(r) for r in jobs.address_candidate_accuracy(spark, tables).collect()} == expected
