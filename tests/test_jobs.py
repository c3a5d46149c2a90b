"""End-to-end jobs write new versions, quarantine bad pages and keep file formats."""

import csv
import glob
import io
import os

from lodgewatch.plans import registry as registry_jobs
from lodgewatch.plans import reports
from lodgewatch.schemas import REGISTRY_COLUMNS
from lodgewatch.sources import registry as reg
from lodgewatch.sources import versions
from tests.conftest import data_dir


def _csv_text(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    chunks = [open(p, encoding="utf-8", newline="").read() for p in parts]
    header = chunks[0].split("\n", 1)[0]
    body = "".join(c.split("\n", 1)[1] if c.startswith(header) else c for c in chunks)
    return header, body


def test_refresh_writes_new_sorted_versions(spark, scratch):
    tables = data_dir("odd")
    root = os.path.join(scratch, "registry")
    seed = registry_jobs.seed_table(tables)
    first = registry_jobs.run_refresh(spark, tables, root, seed_table=seed)
    second = registry_jobs.run_refresh(spark, tables, root, seed_table=seed)
    assert first != second and versions.complete_versions(spark, root) == sorted([os.path.basename(first), os.path.basename(second)])
    assert versions.latest_version(spark, root).endswith(os.path.basename(second))
    quarantine = spark.read.parquet(versions.latest_version(spark, root + "_quarantine"))
    assert quarantine.columns == ["page_id", "crawl_id", "reason"]
    one = reg.scan_registry(reg.read_registry_csv(spark, first))
    two = reg.scan_registry(reg.read_registry_csv(spark, second))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))
    header, body = _csv_text(second)
    assert header.replace('"', "").split(",") == REGISTRY_COLUMNS
    ids = [row[0] for row in csv.reader(io.StringIO(body))]
    assert ids == sorted(ids) and len(ids) == len(set(ids))
    stored = {r.id: r for r in registry_jobs.stored_registry(spark, tables).collect()}
    for r in one.collect():
        if r.id in stored:
            s = stored[r.id]
            assert (r.street_number, r.street_name, r.comments, r.lat, r.lon) == (s.street_number, s.street_name, s.comments, s.lat, s.lon)


def test_rebuild_is_repeatable(spark, scratch):
    tables = data_dir("odd")
    seed = registry_jobs.seed_table(tables)
    a = registry_jobs.run_rebuild(spark, tables, os.path.join(scratch, "a"), seed_table=seed)
    b = registry_jobs.run_rebuild(spark, tables, os.path.join(scratch, "b"), seed_table=seed)
    def rows(path):
        return sorted(map(tuple, reg.read_registry_csv(spark, path).collect()))

    assert rows(a) == rows(b)


def test_export_quotes_by_doubling(spark, scratch):
    tables = data_dir("odd")
    out = registry_jobs.export_registry(spark, registry_jobs.stored_registry(spark, tables), os.path.join(scratch, "csv"))
    rows = out.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [r.id for r in rows] == sorted(r.id for r in rows)
    path = versions.latest_version(spark, os.path.join(scratch, "csv"))
    header, body = _csv_text(path)
    assert header == ",".join(f'"{c}"' for c in REGISTRY_COLUMNS)
    parsed = list(csv.reader(io.StringIO(body)))
    assert [p[0] for p in parsed] == [r.id for r in rows]
    assert [p for p in parsed] == [[getattr(r, c) for c in REGISTRY_COLUMNS] for r in rows]
    quoted = [r for r in rows if '"' in r.comments or '"' in r.title]
    for r in quoted:
        assert ('"' + r.comments.replace('"', '""') + '"') in body or ('"' + r.title.replace('"', '""') + '"') in body


def test_sales_report_format(spark, scratch):
    tables = data_dir("odd")
    report, path = reports.run_region_sales(spark, tables, os.path.join(scratch, "report"))
    header, body = _csv_text(path)
    assert header.split(",") == reports.REPORT_COLUMNS
    lines = list(csv.reader(io.StringIO(body)))
    assert len(lines) == report.count()
    keys = [(l[1], l[2]) for l in lines]
    assert keys == sorted(keys)
    dated = [l[5] for l in lines if l[5]]
    assert dated and all(d.endswith("+00:00") and len(d) == len("2020-11-17 05:00:00+00:00") for d in dated)


def test_strict_refresh_fails_on_quarantined_pages(spark, scratch):
    import pytest

    tables = data_dir("odd")
    with pytest.raises(ValueError, match="failed validation"):
        registry_jobs.run_rebuild(spark, tables, os.path.join(scratch, "strict"), seed_table=registry_jobs.seed_table(tables), strict=True)
    assert versions.latest_version(spark, os.path.join(scratch, "strict")) is None
