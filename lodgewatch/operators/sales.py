"""Latest recorded sale of each parcel, and the sales of listed addresses."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.operators.joins import hot_keys, salted_join
from lodgewatch.sources.versions import cut_lineage

DEFAULT_CUTOFF = _dt.datetime(2000, 1, 1, tzinfo=_dt.timezone.utc)


def cutoff_literal(cutoff) -> F.Column:
    """A cutoff instant as a timestamp literal; naive datetimes are read as UTC."""
    if isinstance(cutoff, _dt.datetime):
        value = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=_dt.timezone.utc)
        text = value.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f+00:00")
    elif isinstance(cutoff, _dt.date):
        text = f"{cutoff.isoformat()} 00:00:00+00:00"
    else:
        text = str(cutoff)
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")


def latest_sale() -> F.Column:
    """The latest sale of a group, as a struct.

    Order: latest sale date, then greatest amount, nulls below all values, then
    the smallest sale id. A later zero-amount transfer beats an earlier priced
    sale. The choice is a max over a struct, combined map-side, so no group
    ever gathers whole in one task.
    """
    return F.max(
        F.struct(
            F.col("sale_date").isNotNull().alias("_has_date"),
            "sale_date",
            F.col("sale_amount").isNotNull().alias("_has_amount"),
            "sale_amount",
            (-F.col("sale_id")).alias("_first_id"),
            "sale_id",
            "street_number",
            "street_name",
        )
    )


def latest_sale_per_parcel(sales: DataFrame) -> DataFrame:
    """One row per parcel number (null numbers form one group): its latest sale."""
    return (
        sales.groupBy("parcel_number")
        .agg(latest_sale().alias("_w"))
        .select("parcel_number", "_w.sale_id", "_w.sale_date", "_w.sale_amount", "_w.street_number", "_w.street_name")
    )


def recent_latest_sales(sales: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Parcels whose latest sale is on or after the cutoff.

    The cutoff is applied before choosing the latest sale. That is the same
    answer, since the cutoff bounds the leading ordering key from below, and
    it lets the filter reach the scan and shrinks the shuffle.
    """
    return latest_sale_per_parcel(sales.filter(F.col("sale_date") >= cutoff_literal(cutoff)))


ADDRESS = ["street_number", "street_name"]


def join_sales_to_addresses(recent: DataFrame, addresses: DataFrame) -> DataFrame:
    """Inner join of latest sales to address rows on exact street number and name.

    An address may carry very many parcels (a condominium tower). The latest
    sales, one row per parcel, are stored once, counted per address, and
    addresses above the per-task limit are split over as many tasks as they
    need.
    """
    recent = cut_lineage(recent)
    per_address = recent.groupBy(*ADDRESS).agg(F.count(F.lit(1)).alias("_n"))
    return salted_join(recent, addresses, ADDRESS, "inner", hot=hot_keys(per_address, ADDRESS, "_n"))


def listed_address_sales(addresses: DataFrame, recent: DataFrame) -> DataFrame:
    """Every recent latest sale at a listed address, matched on exact text."""
    addr = addresses.select("street_name", "street_number", "id")
    joined = join_sales_to_addresses(recent, addr)
    return joined.select(
        "id", "street_name", "street_number", "parcel_number", "sale_id", "sale_date", "sale_amount"
    )
