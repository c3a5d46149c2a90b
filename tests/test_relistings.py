"""Relisted properties against a comparison of every pair."""

import datetime as dt
import math
import random

from lodgewatch.operators.history import relisted_properties


def _distance(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_relistings_equal_all_pairs(spark):
    rng = random.Random(5)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rows, first = [], {}
    for i in range(300):
        lat, lon = 38 + rng.randrange(12) * 0.0009, rng.choice([180, -180]) + rng.randrange(-12, 12) * 0.0009
        lon = (lon + 180) % 360 - 180
        seen = rng.randrange(60)
        first[str(i)] = day(max(0, seen - rng.randrange(20)))
        rows.append((str(i), rng.choice(["h1", "h1", "h2", None]), rng.choice([lat, lat, lat, None]), lon, day(seen)))
    stored = {str(i) for i in range(0, 300, 3)}
    expected = {}
    for id_, host, lat, lon, _ in rows:
        if id_ in stored or None in (host, lat):
            continue
        near = [
            ((first[id_] - gone).days, _distance((lat, lon), (y, x)), other)
            for other, h, y, x, gone in rows
            if h == host and y is not None and gone < first[id_] and _distance((lat, lon), (y, x)) <= 250
        ]
        if near:
            gap = min(n[0] for n in near)
            nearest = min(n[1] for n in near if n[0] == gap)
            expected[id_] = (gap, round(nearest, 3))
    found = relisted_properties(
        spark.createDataFrame(rows, "id string, host_id string, lat double, lon double, last_seen date"),
        spark.createDataFrame([(s,) for s in stored], "id string"),
        spark.createDataFrame(list(first.items()), "id string, first_seen date"),
    ).collect()
    assert expected and {r["id"]: (r["gap_days"], round(r["distance_m"], 3)) for r in found} == expected
    assert len(found) == len(expected)
