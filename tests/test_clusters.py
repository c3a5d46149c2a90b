"""Density clusters, compared with distances between all pairs."""

import math
import random

import pytest

from lodgewatch.operators import clusters
from lodgewatch.operators.portfolios import connected_components
from lodgewatch.plans import jobs
from tests.conftest import data_dir

SCHEMA = "id string, lat double, lon double"


def metres(a, b):
    (p, l), (q, m) = [tuple(map(math.radians, x[1:3])) for x in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))


def plain_clusters(points, reach, least):
    points = [p for p in points if None not in p]
    near = {p: [q for q in points if metres(p, q) <= reach] for p in points}
    cores = {p for p in points if len(near[p]) >= least}
    label = {}
    for start in sorted(cores):
        open_ = [start]
        while open_:
            p = open_.pop()
            if p not in label:
                label[p] = start[0]
                open_ += [q for q in near[p] if q in cores]
    for p in set(points) - cores:
        best = min(((metres(p, q), q[0], q) for q in near[p] if q in cores), default=None)
        if best:
            label[p] = label[best[2]]
    return {(p[0], c, p in cores, sum(o == c for o in label.values())) for p, c in label.items()}


def spots(rng, lat, lon, n):
    wide = 1 / max(math.cos(math.radians(lat)), 0.01)
    return [(lat + rng.gauss(0, 0.004), lon + rng.gauss(0, 0.004) * wide) for _ in range(n)]


@pytest.mark.parametrize("place", [(38.03, -78.48), (0.0, 0.0), (-71.2, 179.999), (89.99, 20.0)])
def test_equals_all_pairs(spark, place):
    rng = random.Random(str(place))
    found = spots(rng, *place, 170)
    # One spot with many points and a chain that only just holds together.
    found += [(place[0] - 0.02, place[1])] * 30 + [(place[0] - 0.03, place[1] + 0.0004 * i) for i in range(25)]
    points = [(str(i), min(lat, 90.0), (lon + 180) % 360 - 180) for i, (lat, lon) in enumerate(found)]
    rows = clusters.density_clusters(spark.createDataFrame([*points, ("none", None, 1.0)], SCHEMA), 200.0, 5).collect()
    expected = plain_clusters(points, 200.0, 5)
    assert len(rows) == len(expected) > 50 and {tuple(r) for r in rows} == expected


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_unpermitted_clusters(spark, name):
    tables = data_dir(name)
    red = {r["id"] for r in jobs.compliance_status(spark, tables).collect() if r["status"] == "red"}
    points = [(r["id"], r["lat"], r["lon"]) for r in jobs.scan_registry(spark, tables).collect() if r["id"] in red]
    assert {tuple(r) for r in jobs.unpermitted_clusters(spark, tables).collect()} == plain_clusters(points, 200.0, 5)


def test_size_estimate_stays_small_over_many_rounds(spark):
    # Along a chain whose names are shuffled, the smallest label needs several rounds.
    chain = [f"{i:02d}" for i in range(20)]
    random.Random(3).shuffle(chain)
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "a string, b string")
    labels = connected_components(edges, spark.createDataFrame([(n,) for n in [*chain, "alone"]], "node string"))
    assert {tuple(r) for r in labels.collect()} == {("alone", "alone"), *((n, "00") for n in chain)}
    assert labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**9
