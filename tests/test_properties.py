"""Properties: tiles cover their box, streaming equals crawl-by-crawl merging,
results do not depend on input partitioning, and no plan runs Python."""

import inspect

import pytest
from pyspark.sql import functions as F

from lodgewatch.operators import crawl, merge
from lodgewatch.plans import jobs
from lodgewatch.plans import registry as registry_jobs
from lodgewatch.sources import pages as landed
from lodgewatch.sources.tables import read_table
from tests.conftest import data_dir


def test_tiles_cover_their_box(spark):
    areas = read_table(spark, data_dir("sf0.001"), "search_areas")
    tiles = crawl.tile_grid(areas).collect()
    for a in areas.collect():
        mine = [t for t in tiles if t.area_id == a.area_id]
        assert len(mine) == a.subdivisions ** 2
        if a.ne_lat >= a.sw_lat and a.ne_lng >= a.sw_lng:
            area = sum((t.tile_ne_lat - t.tile_sw_lat) * (t.tile_ne_lng - t.tile_sw_lng) for t in mine)
            assert abs(area - (a.ne_lat - a.sw_lat) * (a.ne_lng - a.sw_lng)) < 1e-9
            assert abs(min(t.tile_sw_lat for t in mine) - a.sw_lat) < 1e-9
            assert abs(min(t.tile_sw_lng for t in mine) - a.sw_lng) < 1e-9
            assert max(t.tile_ne_lat for t in mine) == a.ne_lat and max(t.tile_ne_lng for t in mine) == a.ne_lng


def test_accumulated_crawls_equal_merging_crawl_by_crawl(spark):
    tables = data_dir("odd")
    stored = registry_jobs.stored_registry(spark, tables)
    pages = read_table(spark, tables, "search_pages")
    order = [r.crawl_id for r in crawl.crawls(pages).orderBy("crawl_date", "crawl_id").collect()]
    current = stored
    for crawl_id in order:
        chosen, as_of = merge.resolve_crawl(pages, crawl_id)
        observed = crawl.crawl_observations(pages.filter(F.col("crawl_id") == chosen))
        current = merge.merge_snapshot(current, observed, as_of).drop("change").checkpoint()
    rows = landed.explode_listings(landed.parse_search_pages(pages)).filter(
        F.col("reason").isNull() & (F.col("city") == "Larkford")
    )
    folded = merge.apply_accumulated(stored, merge.accumulate_observations(rows))
    assert sorted(map(tuple, folded.collect())) == sorted(map(tuple, current.collect()))


def test_results_do_not_depend_on_partitioning(spark):
    tables = data_dir("odd")
    pages = read_table(spark, tables, "search_pages")
    base = sorted(map(tuple, crawl.crawl_observations(pages).collect()))
    for n in (1, 7):
        shuffled = pages.repartition(n, F.rand(seed=n))
        assert sorted(map(tuple, crawl.crawl_observations(shuffled).collect())) == base


QUERIES = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "d"]
]


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_plans(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def _union_find_components(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for i, host, owner in rows:
        find(("n", i))
        if host is not None:
            union(("n", i), ("h", host))
        if owner is not None:
            union(("n", i), ("o", owner))
    groups = {}
    for i, _, _ in rows:
        groups.setdefault(find(("n", i)), []).append(i)
    out = {}
    for members in groups.values():
        hosts = {h for i, h, _ in rows if i in members and h is not None}
        owners = {o for i, _, o in rows if i in members and o is not None}
        for i in members:
            out[i] = (min(members), len(members), len(hosts), len(owners))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_portfolio_components_match_union_find(spark, folder):
    tables = data_dir(folder)
    from lodgewatch.operators import addresses, hosts

    hosted = hosts.fill_hosts(registry_jobs.stored_registry(spark, tables), registry_jobs.registry_hosts(spark, tables))
    owned = addresses.attach_owner(hosted, read_table(spark, tables, "parcels")).select("id", "host_id", "owner_name")
    want = _union_find_components([tuple(r) for r in owned.collect()])
    got = {r.id: (r.component, r.size, r.hosts, r.owners) for r in jobs.portfolio_components(spark, tables).collect()}
    assert got == want


def test_review_recency_matches_python(spark):
    tables = data_dir("sf0.01")
    obs = sorted(jobs.dedupe_crawl_listings(spark, tables).collect(), key=lambda r: (r.id, r.crawl_date, r.crawl_id))
    by_id = {}
    for r in obs:
        by_id.setdefault(r.id, []).append(r)
    got = {r.id: r for r in jobs.review_recency(spark, tables).collect()}
    assert set(got) == set(by_id)
    for i, rows in by_id.items():
        counted = [r for r in rows if r.review_count is not None]
        last_rise = None
        for k, r in enumerate(counted):
            if k == 0 or r.review_count > counted[k - 1].review_count:
                last_rise = (r, counted[k - 1] if k else None)
        g = got[i]
        assert g.last_seen == rows[-1].crawl_date
        if last_rise is None:
            assert g.reviews is None
        else:
            rise, before = last_rise
            assert (g.reviews, g.last_review_by) == (rise.review_count, rise.crawl_date)
            assert g.last_review_after == (before.crawl_date if before else None)
