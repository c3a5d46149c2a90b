"""The command-line entry runs the jobs and writes new versions."""

import os

from lodgewatch.plans import cli, jobs
from lodgewatch.plans import registry as registry_jobs
from lodgewatch.sources import versions
from tests.conftest import data_dir


def test_every_query_is_offered():
    names = cli.query_names()
    assert "compliance_status" in names and "refresh_registry" in names and "_stored" not in names


def test_cli_commands(spark, scratch):
    tables = data_dir("sf0.001")
    seed = registry_jobs.seed_table(tables)
    reg_root = os.path.join(scratch, "registry")
    first = cli.main(["refresh", "--tables", tables, "--registry", reg_root, "--seed", seed], spark)
    assert versions.latest_version(spark, reg_root) == first
    report = cli.main(["sales-report", "--tables", tables, "--out", os.path.join(scratch, "report"), "--cutoff", "2010-01-01"], spark)
    assert versions.is_complete(spark, report)
    out = cli.main(["query", "compliance_status", "--tables", tables, "--out", os.path.join(scratch, "q")], spark)
    assert spark.read.parquet(out).count() == jobs.compliance_status(spark, tables).count()


def test_cli_map_layer_and_stream(spark, scratch):
    import glob
    import json

    tables = data_dir("sf0.001")
    out = cli.main(["map-layer", "--tables", tables, "--out", os.path.join(scratch, "map")], spark)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    assert json.loads(text)["type"] == "FeatureCollection"
    work = os.path.join(scratch, "stream")
    seed = registry_jobs.seed_table(tables)
    path = cli.main(
        ["stream-refresh", "--tables", tables, "--landing", tables, "--glob", "search_pages.parquet", "--work", work, "--seed", seed],
        spark,
    )
    from lodgewatch.sources import registry as reg

    streamed = sorted(map(tuple, reg.scan_registry(reg.read_registry_csv(spark, path)).collect()))
    rebuilt = registry_jobs.rebuild_registry_frame(spark, tables, registry_jobs.stored_registry(spark, tables))
    assert streamed == sorted(map(tuple, rebuilt.collect()))
