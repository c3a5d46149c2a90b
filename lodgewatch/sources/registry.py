"""The hand-curated listing registry: typed reading, quality checks and the CSV form.

The registry is kept as text so manual edits survive: a person corrects an
address, a coordinate or a comment and the next refresh must keep it. Reading
it turns blanks into nulls and parses the typed columns; unparsable text
becomes null and is counted by ``registry_quality_report``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.text import blank_to_null, double_text, is_blank
from lodgewatch.schemas import REGISTRY_COLUMNS, REGISTRY_TEXT
from lodgewatch.sources import versions

DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_TEXT = r"^-?[0-9]+(\.0)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

DOUBLE_COLUMNS = ["lat", "lon"]
LONG_COLUMNS = ["review_count", "count_by_host_id", "count_by_owner_name"]

# CSV dialect of the registry files: header row, double quotes, a quote inside
# a value doubled, spaces kept, and nothing treated as null on reading.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def parse_double(c: Column) -> Column:
    return F.when(c.rlike(DECIMAL_TEXT), c.cast("double"))


def parse_whole(c: Column) -> Column:
    return F.when(c.rlike(WHOLE_TEXT), F.regexp_replace(c, r"\.0$", "").try_cast("bigint"))


def parse_bool(c: Column) -> Column:
    return F.when(c == F.lit("true"), F.lit(True)).when(c == F.lit("false"), F.lit(False))


def parse_date(c: Column) -> Column:
    return F.when(c.rlike(DATE_TEXT), F.call_function("try_to_date", c, F.lit("yyyy-MM-dd")))


_PARSERS = {
    "lat": parse_double,
    "lon": parse_double,
    "approved": parse_bool,
    "last_seen": parse_date,
    "review_count": parse_whole,
    "count_by_host_id": parse_whole,
    "count_by_owner_name": parse_whole,
}


def parse_column(name: str, c: Column) -> Column:
    return _PARSERS.get(name, lambda x: x)(c)


def stored_rows(raw: DataFrame, within: list[str] | None = None) -> DataFrame:
    """The registry as stored text, blanks as null, one row per listing id.

    An id stored more than once keeps the row with the latest ``last_seen``
    (null lowest); remaining ties keep the row that is greatest by its 16
    columns compared as text in table order. One hash aggregation on id with
    map-side combining does the choice, so no group is ever gathered whole.
    With ``within``, columns such as a version's date, each of their values
    has rows of its own.
    """
    more = within or []
    text = raw.select(*more, *[blank_to_null(F.col(c)).alias(c) for c in REGISTRY_COLUMNS])
    ranked = text.select(
        *more, "id", F.struct(parse_date(F.col("last_seen")).alias("_seen"), *REGISTRY_COLUMNS).alias("_row")
    )
    best = ranked.groupBy(*more, "id").agg(F.max("_row").alias("_row"))
    return best.select(*more, *[F.col("_row")[c].alias(c) for c in REGISTRY_COLUMNS])


def scan_registry(raw: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Typed registry, one row per listing id, chosen as in ``stored_rows``."""
    return stored_rows(raw, within).select(
        *(within or []), *[parse_column(c, F.col(c)).alias(c) for c in REGISTRY_COLUMNS]
    )


def duplicate_registry_ids(raw: DataFrame) -> DataFrame:
    """Ids stored more than once, with how many rows each has."""
    return raw.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def _unparsable(name: str, c: Column) -> Column:
    if name not in _PARSERS:
        return F.lit(False)
    return ~is_blank(c) & parse_column(name, c).isNull()


def registry_quality_report(raw: DataFrame) -> DataFrame:
    """Blank and unparsable value counts per stored column, duplicates included.

    Two aggregation levels (per id, then overall) give the column counts and the
    number of rows whose id repeats in one pass; the 16 counters are then
    unpivoted to one row per column.
    """
    per_id = raw.groupBy("id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(is_blank(F.col(c)).cast("long")).alias(f"b_{c}") for c in REGISTRY_COLUMNS],
        *[F.sum(_unparsable(c, F.col(c)).cast("long")).alias(f"u_{c}") for c in REGISTRY_COLUMNS],
    )
    totals = per_id.agg(
        F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))), F.lit(0)).alias("duplicate_ids"),
        *[F.coalesce(F.sum(f"b_{c}"), F.lit(0)).alias(f"b_{c}") for c in REGISTRY_COLUMNS],
        *[F.coalesce(F.sum(f"u_{c}"), F.lit(0)).alias(f"u_{c}") for c in REGISTRY_COLUMNS],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"b_{c}").cast("long").alias("blank"),
                    F.col(f"u_{c}").cast("long").alias("unparsable"),
                )
                for c in REGISTRY_COLUMNS
            ]
        )
    )
    return totals.select(stacked.alias("s"), "duplicate_ids").select(
        "s.column", "s.blank", "s.unparsable", F.col("duplicate_ids").cast("long")
    )


def registry_as_text(typed: DataFrame) -> DataFrame:
    """The 16 columns as the text written to disk: null as '', booleans
    'true'/'false', dates YYYY-MM-DD, counts as whole numbers, coordinates as
    the shortest decimal that reads back to the same double."""

    def fmt(c: str) -> Column:
        col = F.col(c)
        if c in DOUBLE_COLUMNS:
            col = double_text(col)
        elif c == "approved":
            col = F.when(col, F.lit("true")).when(~col, F.lit("false"))
        elif c == "last_seen":
            col = F.date_format(col, "yyyy-MM-dd")
        elif c in LONG_COLUMNS:
            col = col.cast("string")
        return F.coalesce(col, F.lit("")).alias(c)

    return typed.select(*[fmt(c) for c in REGISTRY_COLUMNS])


def write_registry_csv(typed: DataFrame, root: str, name: str | None = None) -> str:
    """Write the registry as a new version directory of headed CSV, sorted by id.

    The rows are computed once and checkpointed, since the global sort first
    samples its input and then reads it again. The sort is a range
    partitioning on id, so part files follow each other in id order and each
    is sorted inside; concatenated they give the file kept under version
    control.
    """
    text = versions.cut_lineage(registry_as_text(typed))
    return versions.write_version(text.orderBy("id"), root, name=name, fmt="csv", options=CSV_WRITE_OPTIONS)


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry CSV version back as text, '' kept as ''."""
    return spark.read.schema(REGISTRY_TEXT).options(**CSV_READ_OPTIONS).csv(path)


def read_latest_registry(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete registry version under root, as text, or None."""
    latest = versions.latest_version(spark, root)
    return read_registry_csv(spark, latest) if latest else None


def empty_registry(spark: SparkSession) -> DataFrame:
    """A registry with no rows, the starting point when none is stored yet."""
    return spark.createDataFrame([], REGISTRY_TEXT)
