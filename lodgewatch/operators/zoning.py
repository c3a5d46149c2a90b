"""Zoning districts where short-term rentals must register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.operators.spatial import spatial_join


def zoning_requirement(classified: DataFrame, zones: DataFrame) -> DataFrame:
    """Per listing: the districts that require registration and contain it, whether it
    must register, and whether it lacks the permit it needs.

    ``classified`` holds id, lat, lon, approved and status (from
    ``compliance_status``); ``zones`` has the columns of ``scan_regions``, with its
    id in ``zone_id``, and ``registration_required``. A listing must register if any
    of its districts says so; where none does but a rule is pending (null), that is
    unknown. ``unregistered_in_zone`` is null where that or the address is unknown.
    """
    points = classified.select("id", "lat", "lon")
    matched = spatial_join(points, zones, ["zone_id", "name", "registration_required"])
    per_id = matched.groupBy("id").agg(
        F.array_sort(F.collect_set(F.when(F.col("registration_required"), F.col("name")))).alias("zones"),
        F.max("registration_required").alias("_any"),
        F.max(F.col("registration_required").isNull()).alias("_pending"),
    )
    joined = classified.select("id", "lat", "lon", "approved", "status").join(per_id, "id", "left")
    requires = F.when(F.col("_any"), F.lit(True)).when(~F.coalesce("_pending", F.lit(False)), F.lit(False))
    known = F.when(F.col("status") != "gray", ~F.col("approved"))
    return joined.select(
        "id",
        "lat",
        "lon",
        F.coalesce("zones", F.array().cast("array<string>")).alias("zones"),
        requires.alias("requires_registration"),
        "status",
        (requires & known).alias("unregistered_in_zone"),
    )
