"""What the registry's stored versions tell: status periods, origin of values, new rentals.

Versions are numbered by date, so that rows of consecutive versions are told
from rows with a gap between them. Windows are partitioned by listing id: a
group holds one row per version at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgewatch.operators.addresses import ADDRESS
from lodgewatch.operators.maps import compliance_status
from lodgewatch.operators.sales import DEFAULT_CUTOFF, cutoff_literal, join_sales_to_addresses, latest_sale
from lodgewatch.operators.spatial import spatial_join
from lodgewatch.schemas import REGISTRY_COLUMNS
from lodgewatch.sources.registry import scan_registry, stored_rows

VERSION = ["version_date"]


def _numbered(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Rows with their version's number and the date of the version after it."""
    by_date = Window.orderBy("version_date")
    dates = versions.select("version_date").distinct().select(
        "version_date",
        F.row_number().over(by_date).alias("version_no"),
        F.lead("version_date").over(by_date).alias("next_date"),
    )
    return rows.join(dates, "version_date")


def status_history(versions: DataFrame) -> DataFrame:
    """Periods in which each listing was green, red or gray.

    A period is an unbroken run of versions that hold the listing with one
    status. It ends at the first version after it, and is open if there is none.
    """
    rows = _numbered(compliance_status(scan_registry(versions, VERSION)), versions)
    ordered = Window.partitionBy("id").orderBy("version_no")
    goes_on = (F.lag("version_no").over(ordered) == F.col("version_no") - 1) & (
        F.lag("status").over(ordered) == F.col("status")
    )
    starts = rows.select("id", "version_no", "version_date", "next_date", "status", F.when(goes_on, 0).otherwise(1).alias("_starts"))
    period = F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        starts.withColumn("_period", period)
        .groupBy("id", "_period")
        .agg(
            F.min("version_date").alias("valid_from"),
            F.max(F.struct("version_no", "next_date")).alias("_last"),
            F.max("status").alias("status"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select("id", "valid_from", F.col("_last.next_date").alias("valid_to"), "status", "versions")
    )


def registry_blame(versions: DataFrame) -> DataFrame:
    """For each value in the newest version: since when it has stood there, and
    what the version before that held.

    Values are compared as stored text; a version without the listing breaks a run.
    """
    rows = _numbered(stored_rows(versions, VERSION), versions)
    ordered = Window.partitionBy("id").orderBy("version_no")
    follows = F.coalesce(F.lag("version_no").over(ordered) == F.col("version_no") - 1, F.lit(False))
    columns = REGISTRY_COLUMNS[1:]

    def introduced(name: str) -> F.Column:
        before = F.lag(name).over(ordered)
        return F.when(
            ~(follows & before.eqNullSafe(F.col(name))),
            F.struct(
                "version_no",
                F.col("version_date").alias("since"),
                F.col(name).alias("value"),
                F.when(follows, before).alias("previous"),
            ),
        )

    latest = (
        rows.select("id", F.col("next_date").isNull().alias("_newest"), *[introduced(c).alias(c) for c in columns])
        .groupBy("id")
        .agg(F.max("_newest").alias("_newest"), *[F.max(c).alias(c) for c in columns])
        .filter("_newest")
    )
    cells = [F.struct(F.lit(c).alias("column"), *[F.col(c)[f].alias(f) for f in ("value", "since", "previous")]) for c in columns]
    return latest.select("id", F.inline(F.array(*cells)))


def sales_turned_rentals(versions: DataFrame, sales: DataFrame, regions: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Latest sale of each parcel before its address was first listed, per neighbourhood.

    ``sales`` are typed. Addresses in the earliest version are left out: since
    when they have been listed is unknown.
    """
    rows = scan_registry(versions, VERSION)
    per_id = rows.groupBy("id").agg(
        F.min("version_date").alias("first_listed"),
        F.max(F.struct("version_date", "lat", "lon", "street_number", "street_name")).alias("_n"),
    )
    known = per_id.select(
        "id", "first_listed", "_n.lat", "_n.lon", "_n.street_number", F.upper("_n.street_name").alias("street_name")
    ).dropna(subset=["lat", "lon", *ADDRESS])
    earliest = versions.agg(F.min("version_date")).first()[0]
    listed = (
        known.groupBy(*ADDRESS)
        .agg(F.min("first_listed").alias("first_listed"), F.min(F.struct("id", "lat", "lon")).alias("_w"))
        .filter(F.col("first_listed") > F.lit(earliest))
        .select(*ADDRESS, "first_listed", "_w.lat", "_w.lon")
    )
    listed_day = F.unix_date("first_listed")
    sold = join_sales_to_addresses(sales.filter(F.col("sale_date") >= cutoff_literal(cutoff)), listed).filter(
        F.col("sale_date") < F.timestamp_seconds(listed_day.cast("long") * 86400)
    )
    latest = (
        sold.groupBy(*ADDRESS, "first_listed", "lat", "lon", "parcel_number")
        .agg(latest_sale().alias("_s"))
        .select(*ADDRESS, "first_listed", "lat", "lon", "parcel_number", "_s.sale_id", "_s.sale_date", "_s.sale_amount")
    )
    sale_day = F.floor(F.unix_seconds("sale_date") / 86400)
    return spatial_join(latest, regions, ["neighborhood_id"]).select(
        "neighborhood_id", "sale_id", "street_name", "street_number", "parcel_number", "sale_date", "sale_amount",
        "first_listed", (listed_day - sale_day).cast("int").alias("days_to_listing"),
    )
