"""Incremental registry refresh: fold every landed crawl into the registry.

Per listing the job keeps two accumulated observations, from its latest and
from its earliest crawl (see ``accumulate_observations``). Both are a max or
a min, so folding a batch into the state gives the same result whatever the
batch boundaries, the landing order or the number of replays; a page of an
old crawl landing late cannot make that crawl win. A batch is parsed once and
writes only the listings it saw. The registry is made when it is published:
the state is applied to the registry the stream started from, then hosts, the
permit flag, owners and portfolio counts are derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from lodgewatch import DEFAULT_CITY
from lodgewatch.operators import merge
from lodgewatch.plans.registry import enrich_registry, load_stored, registry_hosts
from lodgewatch.schemas import SEARCH_PAGES
from lodgewatch.sources import registry as reg
from lodgewatch.sources import versions
from lodgewatch.sources.pages import explode_listings, parse_search_pages
from lodgewatch.sources.tables import read_table, read_table_if_any
from lodgewatch.streaming.batches import (
    all_rows,
    batch_version,
    newest_batch,
    read_changes,
    write_batch_version,
    write_changes,
)


def _merge_state(batches: list[DataFrame]) -> DataFrame:
    return merge.merge_accumulated(*batches[:1], all_rows(batches[1:])) if len(batches) > 1 else batches[0]


def fold_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, city: str = DEFAULT_CITY) -> None:
    """Fold one micro-batch of landed search pages into the state and the quarantine table."""
    if batch_version(spark, f"{root}/state/changes", batch_id):
        return
    parsed = versions.cut_lineage(parse_search_pages(batch, city))
    bad = parsed.filter(F.col("reason").isNotNull()).select("page_id", "crawl_id", "reason").dropDuplicates(["page_id"])
    write_batch_version(spark, bad, f"{root}/quarantine", batch_id)
    rows = explode_listings(parsed).filter(F.col("reason").isNull() & (F.col("city") == F.lit(city)))
    write_changes(spark, merge.accumulate_observations(rows), f"{root}/state", batch_id, _merge_state)


def publish_registry(spark: SparkSession, tables_dir: str, work_root: str) -> str:
    """Write the registry after all batches folded so far as a new version; returns its path.

    Without a new batch since the last call, that is the version written then; before
    the first batch, the registry the stream starts from. Details, permits and parcels
    are read from ``tables_dir``; without a permits table, ``approved`` is null.
    """
    root = work_root.rstrip("/")
    stored = spark.read.parquet(versions.latest_version(spark, f"{root}/seed"))
    batch = newest_batch(spark, f"{root}/state")
    if batch is None:
        start = versions.latest_version(spark, f"{root}/registry")
        text = reg.registry_as_text(stored).orderBy("id")
        # Names of batches sort after this one.
        return start or versions.write_version(text, f"{root}/registry", "at-start", "csv", reg.CSV_WRITE_OPTIONS)
    done = batch_version(spark, f"{root}/registry", batch)
    if done:
        return done
    registry = enrich_registry(
        merge.apply_accumulated(stored, read_changes(spark, f"{root}/state", _merge_state)),
        registry_hosts(spark, tables_dir),
        read_table_if_any(spark, tables_dir, "permits"),
        read_table(spark, tables_dir, "parcels"),
    )
    text = versions.cut_lineage(reg.registry_as_text(registry)).orderBy("id")
    return write_batch_version(spark, text, f"{root}/registry", batch, fmt="csv", options=reg.CSV_WRITE_OPTIONS)


def start_incremental_refresh(
    spark: SparkSession,
    landing_dir: str,
    work_root: str,
    city: str = DEFAULT_CITY,
    seed_table: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the incremental refresh and return its handle.

    ``work_root`` holds the stream checkpoint, the accumulated state, the
    quarantine table and the registry versions. The registry the stream starts
    from is the seed table (or empty), stored typed as a version of its own so
    a restarted job starts from the same rows. With ``trigger_interval`` the stream
    keeps running and folds files as they land; without it, it stops when caught up.
    ``publish_registry`` writes the registry of what has been folded, at any time.
    """
    root = work_root.rstrip("/")
    seed_root = f"{root}/seed"
    if versions.latest_version(spark, seed_root) is None:
        versions.write_version(load_stored(spark, f"{root}/none", seed_table), seed_root)
    reader = spark.readStream.schema(SEARCH_PAGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        fold_batch(spark, batch, batch_id, root, city)

    writer = reader.parquet(landing_dir).writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(fold)
    writer = writer.trigger(processingTime=trigger_interval) if trigger_interval else writer.trigger(availableNow=True)
    return writer.start()


def run_incremental_refresh(
    spark: SparkSession,
    tables_dir: str,
    landing_dir: str,
    work_root: str,
    city: str = DEFAULT_CITY,
    seed_table: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Fold every search-page file landed in ``landing_dir`` so far into the
    registry and publish it (see ``start_incremental_refresh``); returns the newest
    registry version."""
    start_incremental_refresh(
        spark, landing_dir, work_root, city, seed_table, file_glob, max_files_per_trigger
    ).awaitTermination()
    return publish_registry(spark, tables_dir, work_root)
