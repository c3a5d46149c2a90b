"""Recorded property transfers with their sale date text parsed to an instant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.functions.text import blank_to_null

# Layouts of the recorder's sale dates: a timestamp in UTC, or a bare day
# read as midnight UTC. Anything else, zero or impossible dates included, is null.
TIMESTAMP_TEXT = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\+00$"
DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_sale_date(text: Column) -> Column:
    return F.when(text.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(text, F.lit("yyyy/MM/dd HH:mm:ssX"))).when(
        text.rlike(DAY_TEXT), F.try_to_timestamp(F.concat(text, F.lit(" 00:00:00+00")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    )


def typed_sales(raw: DataFrame) -> DataFrame:
    """One row per sale with ``sale_date`` as a timestamp and blank text as null."""
    return raw.select(
        "sale_id",
        blank_to_null(F.col("parcel_number")).alias("parcel_number"),
        parse_sale_date(F.col("sale_date")).alias("sale_date"),
        "sale_amount",
        blank_to_null(F.col("street_number")).alias("street_number"),
        blank_to_null(F.col("street_name")).alias("street_name"),
    )


def unparsable_sale_dates(raw: DataFrame) -> DataFrame:
    """How many sale dates are missing and how many are present but unreadable."""
    parsed = parse_sale_date(F.col("sale_date"))
    present = F.col("sale_date").isNotNull() & (F.col("sale_date") != "")
    return raw.agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum((~present).cast("long")).alias("missing"),
        F.sum((present & parsed.isNull()).cast("long")).alias("unparsable"),
    )
