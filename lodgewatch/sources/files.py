"""Landing CSV and GeoJSON files, as offices publish them, as tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from lodgewatch.schemas import TABLES
from lodgewatch.sources.geojson import read_geojson
from lodgewatch.sources.tables import read_csv_table, table_path

# Headings that don't spell the name of their column.
OTHER_HEADINGS = {"2023 approved": "approved", "ratings": "review_count"}
GEOJSON_TABLES = {"neighborhoods": "neighborhood_id", "streets": "street_id"}


def column_of(heading: str) -> str:
    """The table column that a heading such as 'StreetNumber' or 'street number' names."""
    words = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", heading.strip())
    return OTHER_HEADINGS.get(heading.strip(), re.sub(r"\s+", "_", words).lower())


def read_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Rows of a GeoJSON file (neighbourhoods, streets) or headed CSV file (other tables)."""
    if table in GEOJSON_TABLES:
        return read_geojson(spark, path, GEOJSON_TABLES[table])
    headings = spark.read.options(header="true", multiLine="true", escape='"').csv(path).columns
    return read_csv_table(spark, path, table, {h: column_of(h) for h in headings if column_of(h) in TABLES[table].names})


def land_file(spark: SparkSession, path: str, table: str, tables_dir: str) -> str:
    """Land a file as a table under ``tables_dir``, which must not have it yet; returns its path."""
    target = table_path(tables_dir, table)
    read_file(spark, path, table).write.mode("errorifexists").parquet(target)
    return target
