"""Streaming jobs equal their batch versions whatever the landing order,
batch boundaries, copies and restarts."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from lodgewatch.operators import crawl, hosts
from lodgewatch.plans import registry as registry_jobs
from lodgewatch.sources import pages, versions
from lodgewatch.sources import registry as reg
from lodgewatch.sources.tables import read_table, table_path
from lodgewatch.streaming import batches
from lodgewatch.streaming.hosts import PER_LISTING, run_host_updates
from lodgewatch.streaming.progress import run_crawl_progress
from lodgewatch.streaming.refresh import fold_batch, publish_registry, run_incremental_refresh
from tests.conftest import data_dir

TABLES = "sf0.001"


def _land(groups, folder):
    """Write each group of rows as its own landed file, oldest first."""
    os.makedirs(folder, exist_ok=True)
    for k, part in enumerate(groups):
        path = os.path.join(folder, f"landed-{k:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + k * 10, 1_700_000_000 + k * 10))


def _crawl_files(tables_dir):
    table = pq.read_table(table_path(tables_dir, "search_pages"))
    crawl_ids = sorted(set(table.column("crawl_id").to_pylist()))
    by_crawl = {c: table.filter(pc.equal(table["crawl_id"], c)) for c in crawl_ids}
    newest, oldest, middle = crawl_ids[-1], crawl_ids[0], crawl_ids[1:-1]
    middle_rows = table.filter(pc.is_in(table["crawl_id"], value_set=pa.array(middle)))
    # Newest crawl lands first, then the middle ones, then the oldest late, and the oldest again as a copy.
    return [by_crawl[newest], middle_rows, by_crawl[oldest], by_crawl[oldest]]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_refresh_equals_rebuild(spark, scratch):
    tables = data_dir(TABLES)
    landing = os.path.join(scratch, "landing")
    _land(_crawl_files(tables), landing)
    work = os.path.join(scratch, "work")
    seed = registry_jobs.seed_table(tables)
    path = run_incremental_refresh(spark, tables, landing, work, seed_table=seed, max_files_per_trigger=1)
    # One registry is published for four batches.
    assert len(versions.complete_versions(spark, os.path.join(work, "state/changes"))) == 4
    assert len(versions.complete_versions(spark, os.path.join(work, "registry"))) == 1
    streamed = reg.scan_registry(reg.read_registry_csv(spark, path))
    stored = reg.scan_registry(spark.read.schema(reg.REGISTRY_TEXT).parquet(seed))
    rebuilt = registry_jobs.rebuild_registry_frame(spark, tables, stored)
    assert _rows(streamed) == _rows(rebuilt)

    # A restart finds nothing new; a replayed batch changes nothing.
    again = run_incremental_refresh(spark, tables, landing, work, seed_table=seed, max_files_per_trigger=1)
    assert again == path
    batch = spark.read.parquet(landing + "/landed-002.parquet")
    fold_batch(spark, batch, 2, work)
    assert len(versions.complete_versions(spark, os.path.join(work, "state/changes"))) == 4
    assert publish_registry(spark, tables, work) == path


def test_small_batch_writes_few_rows(spark, scratch, monkeypatch):
    """A page that lands alone changes its own listings only, also when the table is compacted."""
    monkeypatch.setattr(batches, "COMPACT_AT", 3)
    tables = data_dir(TABLES)
    table = pq.read_table(table_path(tables, "search_pages"))
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    _land([table.slice(6), *[table.slice(i, 1) for i in range(6)]], landing)
    seed = registry_jobs.seed_table(tables)
    path = run_incremental_refresh(spark, tables, landing, work, seed_table=seed, max_files_per_trigger=1)
    sizes = [spark.read.parquet(f"{work}/state/changes/{n}").count() for n in versions.complete_versions(spark, work + "/state/changes")]
    assert len(sizes) == 7 and sum(sizes[1:]) < sizes[0]
    assert [int(n[6:18]) for n in versions.complete_versions(spark, work + "/state/compacted")] == [3, 6]
    stored = reg.scan_registry(spark.read.schema(reg.REGISTRY_TEXT).parquet(seed))
    rebuilt = registry_jobs.rebuild_registry_frame(spark, tables, stored)
    assert _rows(reg.scan_registry(reg.read_registry_csv(spark, path))) == _rows(rebuilt)


def test_refresh_without_permits(spark, scratch):
    tables, landing, bare = data_dir(TABLES), os.path.join(scratch, "landing"), os.path.join(scratch, "tables")
    _land([pq.read_table(table_path(tables, "search_pages")).slice(0, 20)], landing)
    os.makedirs(bare)
    for name in ("detail_pages", "parcels"):
        os.symlink(table_path(tables, name), os.path.join(bare, f"{name}.parquet"))
    path = run_incremental_refresh(spark, bare, landing, os.path.join(scratch, "work"))
    rows = reg.scan_registry(reg.read_registry_csv(spark, path)).collect()
    assert rows and all(r["approved"] is None for r in rows)


def test_incremental_refresh_one_batch_equals_many(spark, scratch):
    tables = data_dir(TABLES)
    landing = os.path.join(scratch, "landing")
    _land(_crawl_files(tables), landing)
    seed = registry_jobs.seed_table(tables)
    one = run_incremental_refresh(spark, tables, landing, os.path.join(scratch, "one"), seed_table=seed)
    many = run_incremental_refresh(spark, tables, landing, os.path.join(scratch, "many"), seed_table=seed, max_files_per_trigger=1)
    assert _rows(reg.read_registry_csv(spark, one)) == _rows(reg.read_registry_csv(spark, many))


def test_host_stream_keeps_newest_page(spark, scratch):
    tables = data_dir(TABLES)
    table = pq.read_table(table_path(tables, "detail_pages"))
    order = pc.sort_indices(table, sort_keys=[("fetched_at", "descending")])
    newest_first = table.take(order)
    half = newest_first.num_rows // 2
    groups = [newest_first.slice(0, half), newest_first.slice(half), newest_first.slice(0, 10)]
    landing = os.path.join(scratch, "details")
    _land(groups, landing)
    table = run_host_updates(spark, landing, scratch + "/hosts", scratch + "/hosts_ck", max_files_per_trigger=1)
    want = hosts.extract_hosts(pages.parse_detail_pages(read_table(spark, tables, "detail_pages")))
    assert _rows(table.select(*want.columns)) == _rows(want)


def test_crawl_progress_stream_equals_frontier(spark, scratch):
    tables = data_dir(TABLES)
    landing = os.path.join(scratch, "pages")
    _land(_crawl_files(tables), landing)
    progress = run_crawl_progress(spark, landing, scratch + "/progress", scratch + "/progress_ck", max_files_per_trigger=1)
    grid = crawl.tile_grid(read_table(spark, tables, "search_areas"))
    frontier = crawl.crawl_frontier(grid, read_table(spark, tables, "search_pages")).filter("pages > 0")
    got = progress.select(*frontier.columns)
    assert _rows(got) == _rows(frontier)


def test_live_host_stream_picks_up_new_files(spark, scratch):
    import time

    from lodgewatch.streaming.hosts import start_host_updates

    tables = data_dir(TABLES)
    table = pq.read_table(table_path(tables, "detail_pages"))
    landing = os.path.join(scratch, "live")
    _land([table.slice(0, 20)], landing)
    query = start_host_updates(spark, landing, scratch + "/live_hosts", scratch + "/live_ck", trigger_interval="1 second")
    try:
        query.processAllAvailable()
        first = batches.read_changes(spark, scratch + "/live_hosts", PER_LISTING).count()
        pq.write_table(table.slice(20), os.path.join(landing, "landed-later.parquet"))
        time.sleep(2)
        query.processAllAvailable()
    finally:
        query.stop()
    want = hosts.extract_hosts(pages.parse_detail_pages(read_table(spark, tables, "detail_pages")))
    got = batches.read_changes(spark, scratch + "/live_hosts", PER_LISTING)
    assert first <= got.count()
    assert _rows(got.select(*want.columns)) == _rows(want)
