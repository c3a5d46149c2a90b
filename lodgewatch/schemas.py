"""Declared schemas of every landed table.

Nothing is inferred: each reader binds columns by name to these types, so a
file with extra or reordered columns still reads the same way.
"""

from pyspark.sql import types as T

# The stored registry columns, in the order the project keeps them on disk.
REGISTRY_COLUMNS = [
    "id",
    "lat",
    "lon",
    "type",
    "title",
    "street_number",
    "street_name",
    "approved",
    "last_seen",
    "review_count",
    "host_id",
    "host_name",
    "owner_name",
    "count_by_host_id",
    "count_by_owner_name",
    "comments",
]

REGISTRY_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in REGISTRY_COLUMNS])

_REGISTRY_TYPES = {
    "lat": T.DoubleType(),
    "lon": T.DoubleType(),
    "approved": T.BooleanType(),
    "last_seen": T.DateType(),
    "review_count": T.LongType(),
    "count_by_host_id": T.LongType(),
    "count_by_owner_name": T.LongType(),
}

REGISTRY_TYPED = T.StructType(
    [T.StructField(c, _REGISTRY_TYPES.get(c, T.StringType())) for c in REGISTRY_COLUMNS]
)

SEARCH_AREAS = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("ne_lat", T.DoubleType()),
        T.StructField("ne_lng", T.DoubleType()),
        T.StructField("sw_lat", T.DoubleType()),
        T.StructField("sw_lng", T.DoubleType()),
        T.StructField("subdivisions", T.IntegerType()),
    ]
)

SEARCH_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("crawl_date", T.DateType()),
        T.StructField("area_id", T.LongType()),
        T.StructField("tile_id", T.IntegerType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

DETAIL_PAGES = T.StructType(
    [
        T.StructField("detail_id", T.LongType()),
        T.StructField("listing_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

PERMITS = T.StructType(
    [T.StructField("street_number", T.StringType()), T.StructField("street_name", T.StringType())]
)

PARCELS = T.StructType(
    [
        T.StructField("parcel_id", T.LongType()),
        T.StructField("parcel_number", T.StringType()),
        T.StructField("street_number", T.StringType()),
        T.StructField("street_name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("owner_name", T.StringType()),
        T.StructField("land_use", T.StringType()),
        T.StructField("assessed_value", T.LongType()),
    ]
)

PARCEL_SALES = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("parcel_number", T.StringType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("sale_amount", T.LongType()),
        T.StructField("street_number", T.StringType()),
        T.StructField("street_name", T.StringType()),
    ]
)

NEIGHBORHOODS = T.StructType(
    [
        T.StructField("neighborhood_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("geometry", T.StringType()),
    ]
)

STREETS = T.StructType(
    [
        T.StructField("street_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("geometry", T.StringType()),
    ]
)

REGISTRY_VERSIONS = T.StructType([T.StructField("version_date", T.DateType()), *REGISTRY_TEXT.fields])

PERMIT_TERMS = T.StructType(
    [
        T.StructField("permit_id", T.LongType()),
        T.StructField("street_number", T.StringType()),
        T.StructField("street_name", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)

TABLES = {
    "search_areas": SEARCH_AREAS,
    "search_pages": SEARCH_PAGES,
    "detail_pages": DETAIL_PAGES,
    "registry": REGISTRY_TEXT,
    "permits": PERMITS,
    "parcels": PARCELS,
    "parcel_sales": PARCEL_SALES,
    "neighborhoods": NEIGHBORHOODS,
    "streets": STREETS,
    "registry_versions": REGISTRY_VERSIONS,
    "permit_terms": PERMIT_TERMS,
}
