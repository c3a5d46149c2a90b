"""Survival curves and missed listings, compared with plain Python."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from lodgewatch.operators import turnover
from lodgewatch.plans import jobs
from lodgewatch.sources import pages
from tests.conftest import data_dir


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def plain_survival(observations, known, dates):
    dates, lives = sorted(set(dates)), {}
    for i, date, crawl, kind in sorted(observations, key=lambda r: (r[1], r[2])):
        first = lives.setdefault(i, [date, date, kind])
        first[1] = date
    lengths = defaultdict(list)
    for i, (first, last, kind) in lives.items():
        if i in known or first == dates[0]:
            continue
        gone = next((d for d in dates if d > last), None)
        lengths[kind].append((((gone or last) - first).days, gone is not None))
    result = {}
    for kind, rows in lengths.items():
        survival = 1.0
        for days in sorted({0} | {n for n, over in rows if over}):
            at_risk, ended = sum(n >= days for n, _ in rows), sum(over and n == days for n, over in rows)
            survival *= 1 - ended / at_risk
            result[kind, days] = (at_risk, ended, pytest.approx(survival, abs=1e-12))
    return result


def plain_missed(observations, crawls):
    order = {c: n for n, (_, c) in enumerate(sorted((d, c) for c, d in crawls))}
    seen, tiles = defaultdict(dict), defaultdict(lambda: [0, 0, 0])
    for i, crawl, tile in observations:
        seen[i][order[crawl]] = tile
    for places in seen.values():
        for n, crawl in enumerate(sorted(order, key=order.get)):
            known = min(places) < n < max(places)
            if n in places:
                tiles[crawl, places[n]][0] += 1
                tiles[crawl, places[n]][2] += known
            if known:
                tiles[crawl, places[max(p for p in places if p <= n)]][1] += 1
    result = {}
    for (crawl, tile), (s, k, f) in tiles.items():
        if k:
            estimate = (s + 1) * (k + 1) / (f + 1) - 1
            spread = 1.96 * math.sqrt((s + 1) * (k + 1) * (s - f) * (k - f) / ((f + 1) ** 2 * (f + 2)))
            result[crawl, *tile] = (s, k, f, *map(pytest.approx, (estimate, max(s + k - f, estimate - spread), estimate + spread)))
    return result


def test_survival_of_made_up_listings(spark):
    rows = [("old", day(0), 1, "a"), ("old", day(9), 3, "a"), ("stored", day(5), 2, "a"), ("gone", day(5), 2, "a")]
    rows += [("stays", day(5), 2, "b"), ("stays", day(20), 4, "a"), ("gap", day(5), 2, None), ("gap", day(9), 3, "a"), ("late", day(20), 4, "a")]
    observations = spark.createDataFrame(rows, "id string, crawl_date date, crawl_id long, type string")
    dates = spark.createDataFrame([(day(n),) for n in (0, 5, 9, 9, 20)], "crawl_date date")
    found = turnover.listing_survival(observations, spark.createDataFrame([("stored",)], "id string"), dates)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()}
    assert got == {("a", 0): (2, 0, 1.0), ("a", 4): (1, 1, 0.0), ("b", 0): (1, 0, 1.0), (None, 0): (1, 0, 1.0), (None, 15): (1, 1, 0.0)}
    assert turnover.listing_survival(observations.limit(0), observations, dates.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_tables_equal_plain_python(spark, name):
    tables = data_dir(name)
    search = spark.read.parquet(f"{tables}/search_pages.parquet")
    dates = [tuple(r) for r in search.select("crawl_id", "crawl_date").distinct().collect()]
    rows = [r for r in pages.explode_listings(pages.parse_search_pages(search)).collect() if r["reason"] is None and r["city"] == "Larkford"]
    order = ("area_id", "tile_id", "page_no", "fetched_at", "page_id", "position")
    last = {}
    for r in sorted(rows, key=lambda r: tuple(r[c] for c in order)):
        last[r["crawl_id"], r["id"]] = r
    known = {r["id"] for r in jobs.scan_registry(spark, tables).collect()}
    expected = plain_survival([(r["id"], r["crawl_date"], r["crawl_id"], r["room_type"]) for r in last.values()], known, [d for _, d in dates])
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.listing_survival(spark, tables).collect()} == expected
    expected = plain_missed([(r["id"], r["crawl_id"], (r["area_id"], r["tile_id"])) for r in last.values()], dates)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.missed_listings(spark, tables).collect()} == expected
