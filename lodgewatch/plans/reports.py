"""Neighbourhood sales report and the map layer.

The sales report answers: what was the latest sale since a cutoff of every
listed property inside each neighbourhood? Listing addresses are reduced to
one surviving listing per address first (its coordinates decide the
neighbourhood), points are joined to neighbourhoods once, and only then are
addresses matched to the latest sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewatch.operators import addresses, maps, sales, spatial
from lodgewatch.sources import versions
from lodgewatch.sources.geojson import scan_regions
from lodgewatch.sources.sales import typed_sales
from lodgewatch.sources.tables import read_table

REPORT_COLUMNS = [
    "neighborhood_id",
    "street_name",
    "street_number",
    "parcel_number",
    "sale_id",
    "sale_date",
    "sale_amount",
]

# Timestamps in the report look like 2020-11-17 05:00:00+00:00.
REPORT_CSV_OPTIONS = {"header": "true", "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx", "timeZone": "UTC"}


def region_sales(
    registry: DataFrame, parcel_sales: DataFrame, regions: DataFrame, cutoff=sales.DEFAULT_CUTOFF
) -> DataFrame:
    """Per neighbourhood and sale: the latest sale since ``cutoff`` of each listed
    property inside it. ``registry`` is typed, ``parcel_sales`` raw, ``regions``
    the output of ``scan_regions``."""
    listed = addresses.distinct_listed_addresses(registry)
    inside = spatial.spatial_join(listed, regions, ["neighborhood_id"]).select(
        "neighborhood_id", "street_name", "street_number"
    )
    recent = sales.recent_latest_sales(typed_sales(parcel_sales), cutoff)
    pairs = sales.join_sales_to_addresses(recent, inside)
    return pairs.select(*REPORT_COLUMNS)


def write_sales_report(report: DataFrame, root: str) -> str:
    """Write the report as headed CSV sorted by street name then number, as a new version."""
    ordered = report.orderBy("street_name", "street_number", "neighborhood_id", "sale_id")
    return versions.write_version(ordered, root, fmt="csv", options=REPORT_CSV_OPTIONS)


def run_region_sales(
    spark: SparkSession,
    tables_dir: str,
    report_root: str,
    cutoff=sales.DEFAULT_CUTOFF,
    neighborhoods_table: str | None = None,
    registry: DataFrame | None = None,
) -> tuple[DataFrame, str]:
    """Build and write the sales report; returns the report rows and the written path.

    ``neighborhoods_table`` is a Parquet table of (neighborhood_id, name,
    geometry) replacing the one in ``tables_dir``; ``registry`` a typed registry
    replacing the stored one.
    """
    from lodgewatch.plans.registry import stored_registry

    hoods = (
        spark.read.schema(read_table(spark, tables_dir, "neighborhoods").schema).parquet(neighborhoods_table)
        if neighborhoods_table
        else read_table(spark, tables_dir, "neighborhoods")
    )
    report = region_sales(
        registry if registry is not None else stored_registry(spark, tables_dir),
        read_table(spark, tables_dir, "parcel_sales"),
        scan_regions(hoods),
        cutoff,
    )
    # Computed once: the sorted write samples its input before writing it.
    report = versions.cut_lineage(report)
    return report, write_sales_report(report, report_root)


def region_report_count(counts: DataFrame, name: str, count_col: str = "listed_addresses") -> int:
    """The count reported for one neighbourhood, by name (0 when it has none)."""
    row = counts.filter(F.col("name") == F.lit(name)).agg(F.sum(count_col).alias("n")).first()
    return int(row["n"] or 0)


def run_map_layer(classified: DataFrame, streets: DataFrame, root: str) -> tuple[DataFrame, str]:
    """Build the map features and write them as one GeoJSON FeatureCollection."""
    features = versions.cut_lineage(maps.map_features(classified, streets))
    return features, maps.write_feature_collection(features, root)


def registry_report(registry: DataFrame, as_of) -> DataFrame:
    """A readable summary of a refreshed registry: per section and item, the
    number of listings and their share of the registry.

    Sections: compliance ``status`` (green, red, gray), ``rental_type``,
    ``activity`` (active when the refreshing crawl saw the listing, else
    stale), ``address`` and ``host`` (known or unknown).
    """
    day = F.lit(as_of).cast("date")
    status = (
        F.when(F.col("street_number").isNull(), F.lit("gray"))
        .when(F.col("approved"), F.lit("green"))
        .otherwise(F.lit("red"))
    )

    def known(c: str):
        return F.when(F.col(c).isNull(), F.lit("unknown")).otherwise(F.lit("known"))

    items = F.array(
        F.struct(F.lit("status").alias("section"), status.alias("item")),
        F.struct(F.lit("rental_type").alias("section"), F.coalesce("type", F.lit("unknown")).alias("item")),
        F.struct(
            F.lit("activity").alias("section"),
            F.when(F.col("last_seen") == day, F.lit("active")).otherwise(F.lit("stale")).alias("item"),
        ),
        F.struct(F.lit("address").alias("section"), known("street_number").alias("item")),
        F.struct(F.lit("host").alias("section"), known("host_id").alias("item")),
    )
    counts = (
        registry.select(F.explode(items).alias("e"))
        .groupBy(F.col("e.section").alias("section"), F.col("e.item").alias("item"))
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    per_section = Window.partitionBy("section")
    return counts.withColumn("share", F.col("listings") / F.sum("listings").over(per_section))
