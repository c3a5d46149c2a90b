"""Where listings without an address may be: nearby streets with permits nobody accounts for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.functions.text import blank_to_null, norm_address_part
from lodgewatch.operators.addresses import ADDRESS
from lodgewatch.operators.maps import compliance_status
from lodgewatch.operators.nearest import nearest_lines
from lodgewatch.sources.geojson import scan_streets
from lodgewatch.sources.versions import cut_lineage

# Streets suggested for each listing.
SUGGESTED = 5


def _normed(df: DataFrame, *keep: str) -> DataFrame:
    """Addresses trimmed and in capitals, those with a blank part left out."""
    parts = [blank_to_null(norm_address_part(F.col(c))).alias(c) for c in ADDRESS]
    return df.select(*keep, *parts).dropna(subset=ADDRESS)


def open_permits(registry: DataFrame, permits: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Permitted addresses that no listing has, case and outer spaces aside.

    With ``within``, columns of the registry with few values such as a version's date,
    each value has its own open permits.
    """
    within = within or []
    permitted = _normed(permits).distinct()
    listed = _normed(registry, *within).distinct()
    for c in within:
        kept = [F.lit(r[0]) for r in registry.select(c).distinct().collect()]
        permitted = permitted.withColumn(c, F.explode(F.array(*kept).cast(f"array<{registry.schema[c].dataType.simpleString()}>")))
    return permitted.join(listed, [*within, *ADDRESS], "left_anti")


def _without_address(registry: DataFrame) -> DataFrame:
    # Permits play no part in which listings are gray.
    return compliance_status(registry.withColumn("approved", F.lit(False))).filter("status = 'gray'")


def address_candidates(
    registry: DataFrame, permits: DataFrame, streets: DataFrame, within: list[str] | None = None
) -> DataFrame:
    """Per listing without an address, the nearest streets that have open permits.

    A street is all rows of ``streets`` with one name, case and outer spaces aside. Columns:
    id, rank (1 is nearest), street_name, distance_m and street_numbers, those of the
    street's open permits. Listings without coordinates are left out. ``within`` as in
    ``open_permits``.
    """
    within = within or []
    numbers = cut_lineage(
        open_permits(registry, permits, within)
        .groupBy(*within, F.col("street_name").alias("name"))
        .agg(F.array_sort(F.collect_list("street_number")).alias("street_numbers"))
    )
    lines = scan_streets(streets).select(norm_address_part(F.col("name")).alias("name"), "lines").dropna()
    unknown = _without_address(registry)
    nearest = nearest_lines(unknown, lines.join(numbers.drop("street_numbers"), "name"), SUGGESTED, within)
    return nearest.join(numbers, [*within, "name"]).select(
        *within, "id", "rank", F.col("name").alias("street_name"), "distance_m", "street_numbers"
    )


def candidate_accuracy(versions: DataFrame, permits: DataFrame, streets: DataFrame) -> DataFrame:
    """How often the right street was suggested, judged by addresses that were found later.

    ``versions`` holds typed registries by version_date. In each but the newest, listings
    without an address are judged whose newest address was an open permit then: only those
    could be suggested. ``first`` counts those whose street came first, ``top_five`` those
    where it was among the suggestions. Every past version has a row.
    """
    versions = cut_lineage(versions)
    newest = versions.agg(F.max("version_date")).first()[0]
    past = versions.filter(F.col("version_date") < F.lit(newest))
    truth = _normed(versions.filter(F.col("version_date") == F.lit(newest)), "id")
    key = ["version_date"]
    judged = (
        _without_address(past).dropna(subset=["lat", "lon"]).select(*key, "id").join(truth, "id")
        .join(open_permits(past, permits, key), [*key, *ADDRESS], "left_semi")
    )
    suggested = address_candidates(past, permits, streets, key).select(*key, "id", "street_name", "rank")
    counts = (
        judged.join(suggested, [*key, "id", "street_name"], "left").groupBy(*key)
        .agg(F.count(F.lit(1)).alias("judged"), F.count_if(F.col("rank") == 1).alias("first"), F.count("rank").alias("top_five"))
    )
    every = past.select(*key).distinct().join(counts, key, "left")
    return every.select(*key, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("judged", "first", "top_five")])
