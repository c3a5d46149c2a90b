"""Small coordinates, odd page bodies, and tables held as one file or as many."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lodgewatch.functions.text import double_text
from lodgewatch.plans import jobs
from lodgewatch.schemas import SEARCH_PAGES
from lodgewatch.sources.pages import parse_body
from lodgewatch.sources.sales import parse_sale_date
from lodgewatch.sources.tables import table_path
from tests.conftest import data_dir


def test_small_numbers_have_plain_text(spark):
    values = [0.00005, -0.00001234, 1.2345678901234567e-05, 4e-12, 0.0005, 0.5, -78.5, 12345678.9, 0.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_text(F.col("v")).alias("t"))
    for r in rows.collect():
        assert "E" not in r.t and float(r.t) == r.v


def test_a_body_is_one_document(spark):
    # Bodies made up for the test.
    bodies = [('{"a": 1}', True), ('{"a": 1} garbage', False), ('{"a": 1}{"a": 2}', False), ('{"a": 1}, 2', False), ("", False), ('{"a": 1, "a": 2}', False), (None, False), (" {} ", True)]
    rows = spark.createDataFrame(bodies, "body string, good boolean")
    assert all(r.good == r.found for r in rows.select("good", parse_body(F.col("body")).isNotNull().alias("found")).collect())


def test_only_utc_sale_dates(spark):
    texts = ["2020/01/01 05:00:00+00", "2020/01/01 05:00:00-05", "2020/01/01 05:00:00+01"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_sale_date(F.col("t"))).collect()
    assert [r[0] for r in found] == [dt.datetime(2020, 1, 1, 5), None, None]


@pytest.fixture()
def many_files(spark, scratch):
    """The smallest tables with each landed table as a folder of files."""
    source = data_dir("sf0.001")
    for name in os.listdir(source):
        table = name.removesuffix(".parquet")
        if table in ("search_pages", "detail_pages"):
            spark.read.parquet(table_path(source, table)).repartition(3).write.parquet(table_path(scratch, table))
        else:
            os.symlink(table_path(source, table), table_path(scratch, table))
    return scratch


@pytest.mark.parametrize("name", ["incremental_refresh", "stream_host_updates", "stream_crawl_progress"])
def test_streams_read_tables_of_many_files(spark, many_files, name):
    run = getattr(jobs, name)
    one, many = (sorted(map(str, run(spark, d).collect())) for d in (data_dir("sf0.001"), many_files))
    assert one == many and one


def test_nothing_landed_gives_the_stored_registry(spark, many_files, scratch):
    empty = os.path.join(scratch, "empty")
    os.mkdir(empty)
    for name in os.listdir(many_files):
        if name.endswith(".parquet") and name != "search_pages.parquet":
            os.symlink(os.path.join(many_files, name), os.path.join(empty, name))
    spark.createDataFrame([], SEARCH_PAGES).write.parquet(table_path(empty, "search_pages"))
    found = {r.id for r in jobs.incremental_refresh(spark, empty).collect()}
    assert found == {r.id for r in jobs.scan_registry(spark, empty).collect()}
