"""Landed tables, one Parquet dataset per name under a tables folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.schemas import TABLES
from lodgewatch.sources import versions


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def landed_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name pattern from which a stream reads a table's files.

    A table is a folder of files, which may grow, or a single file beside others.
    """
    path = table_path(tables_dir, name)
    if versions.is_folder(spark, path):
        return path, None
    return tables_dir, f"{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema (columns bound by name)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_table_if_any(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """The landed table, or None where there is none."""
    return read_table(spark, tables_dir, name) if versions.exists(spark, table_path(tables_dir, name)) else None


def read_csv_table(spark: SparkSession, path: str, name: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Read a landed headed CSV copy of a table (permits, parcels, sales, ...).

    Every field is read as text, columns are bound by header name (after
    ``renames``, header to table column) rather than by position, blank text
    becomes null, and each column is cast to the table's declared type.
    Columns the file lacks are null; extra columns are dropped.
    """
    schema = TABLES[name]
    raw = spark.read.options(header="true", multiLine="true", escape='"', inferSchema="false").csv(path)
    for old, new in (renames or {}).items():
        raw = raw.withColumnRenamed(old, new)
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            text = F.col(field.name)
            value = F.when(text != "", text)
            cols.append(value.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)
