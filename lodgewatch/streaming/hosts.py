"""Keep the per-listing host table current as detail pages land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from lodgewatch.schemas import DETAIL_PAGES
from lodgewatch.sources.pages import parse_detail_pages
from lodgewatch.streaming.batches import newest_row, read_changes, write_changes

PER_LISTING = newest_row(["listing_id"])


def host_updates(details: DataFrame) -> DataFrame:
    """Streaming aggregation: per listing, the newest detail page's host.

    The page with the latest fetched_at (ties: greatest detail id) wins, so an
    older page landing late never replaces a newer one, and a page landed
    twice changes nothing. The state store keeps one row per listing.
    """
    newest = F.max(F.struct("fetched_at", "detail_id", "host_id", "host_name")).alias("_w")
    return parse_detail_pages(details).groupBy("listing_id").agg(newest)


def start_host_updates(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the host table stream and return its handle; with
    ``trigger_interval`` it keeps running, without it it stops when caught up."""
    reader = spark.readStream.schema(DETAIL_PAGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = host_updates(reader.parquet(landing_dir))

    def fold(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("listing_id", "_w.detail_id", "_w.fetched_at", "_w.host_id", "_w.host_name")
        write_changes(spark, rows, table_root, batch_id, PER_LISTING)

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(fold)
    writer = writer.trigger(processingTime=trigger_interval) if trigger_interval else writer.trigger(availableNow=True)
    return writer.start()


def run_host_updates(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame | None:
    """Process every detail file landed so far into the host table kept under
    ``table_root``; returns the table, or None if nothing has landed yet."""
    start_host_updates(spark, landing_dir, table_root, checkpoint, file_glob, max_files_per_trigger).awaitTermination()
    return read_changes(spark, table_root, PER_LISTING)
