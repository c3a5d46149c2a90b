"""Live crawl audit: pages landed and completion per crawl and tile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from lodgewatch.schemas import SEARCH_PAGES
from lodgewatch.sources.pages import parse_search_pages
from lodgewatch.streaming.batches import newest_row, read_changes, write_changes

TILE_KEY = ["crawl_id", "area_id", "tile_id"]
PER_TILE = newest_row(TILE_KEY)


def crawl_progress(pages: DataFrame) -> DataFrame:
    """Streaming aggregation keyed by crawl and tile.

    Copies of a landed page are dropped by page id first (the state store
    remembers the ids seen), so ``pages`` counts distinct pages. The last
    cursor is the one of the page with the greatest page number, then latest
    fetch, then greatest page id.
    """
    parsed = parse_search_pages(pages).select(*TILE_KEY, "page_id", "page_no", "fetched_at", "next_cursor")
    last = F.max(F.struct("page_no", "fetched_at", "page_id", "next_cursor"))
    return (
        parsed.dropDuplicates(["page_id"])
        .groupBy(*TILE_KEY)
        .agg(F.count(F.lit(1)).alias("pages"), F.max("page_no").alias("last_page_no"), last.alias("_last"))
    )


def start_crawl_progress(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the crawl progress stream and return its handle.

    With ``trigger_interval`` (such as "1 minute") the stream keeps running and
    updates the table as pages land; without it, it processes what has landed
    so far and stops.
    """
    reader = spark.readStream.schema(SEARCH_PAGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = crawl_progress(reader.parquet(landing_dir))

    def fold(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            *TILE_KEY,
            F.col("pages").cast("long").alias("pages"),
            "last_page_no",
            F.col("_last.next_cursor").alias("last_cursor"),
            ((F.col("pages") > 0) & F.col("_last.next_cursor").isNull()).alias("complete"),
        )
        write_changes(spark, rows, table_root, batch_id, PER_TILE)

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(fold)
    writer = writer.trigger(processingTime=trigger_interval) if trigger_interval else writer.trigger(availableNow=True)
    return writer.start()


def run_crawl_progress(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame | None:
    """Process every search file landed so far into the progress table kept under
    ``table_root``; returns the table, or None if nothing has landed yet."""
    start_crawl_progress(spark, landing_dir, table_root, checkpoint, file_glob, max_files_per_trigger).awaitTermination()
    return read_changes(spark, table_root, PER_TILE)
