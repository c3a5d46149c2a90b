"""Map markers and GeoJSON features against plain Python."""

import glob
import json
import os
from lodgewatch.plans import jobs
from lodgewatch.sources.tables import read_table
from tests.conftest import data_dir


def _num(v):
    return "" if v is None else repr(v)


def test_features_parse_and_collection_is_one_document(spark, scratch):
    tables = data_dir("odd")
    classified = jobs._classified(spark, tables)
    streets = read_table(spark, tables, "streets")
    from lodgewatch.plans.reports import run_map_layer

    features, path = run_map_layer(classified, streets, os.path.join(scratch, "map"))
    rows = features.collect()
    given = {str(r.street_id): json.loads(r.geometry) for r in streets.collect()}
    coords = {r.id: (r.lat, r.lon) for r in jobs.scan_registry(spark, tables).collect()}
    for r in rows:
        f = json.loads(r.feature)
        assert f["type"] == "Feature" and f["properties"]["kind"] == r.kind
        if r.kind == "street":
            assert f["geometry"] == given[r.feature_id]
        else:
            lat, lon = coords[r.feature_id]
            if lat is None or lon is None:
                assert f["geometry"] is None
            else:
                assert f["geometry"] == {"type": "Point", "coordinates": [lon, lat]}
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    text = "".join(open(p, encoding="utf-8").read() for p in parts)
    collection = json.loads(text)
    assert collection["type"] == "FeatureCollection"
    assert len(collection["features"]) == len(rows)


def test_host_compliance_counts(spark):
    tables = data_dir("odd")
    status = {r.id: r.status for r in jobs.compliance_status(spark, tables).collect()}
    host = {r.id: r.host_id for r in jobs.fill_hosts(spark, tables).collect()}
    got = {r.host_id: r for r in jobs.host_compliance(spark, tables).collect()}
    hosts_seen = {h for h in host.values() if h is not None}
    assert set(got) == hosts_seen
    for h, r in got.items():
        mine = [status[i] for i, hh in host.items() if hh == h]
        assert (r.listings, r.green, r.red, r.gray) == (len(mine), mine.count("green"), mine.count("red"), mine.count("gray"))
        known = r.green + r.red
        assert r.unpermitted_share == (r.red / known if known else None)


def test_registry_report_sections_add_up(spark):
    tables = data_dir("odd")
    rows = jobs.registry_report(spark, tables).collect()
    total = jobs.refresh_registry(spark, tables).count()
    sections = {}
    for r in rows:
        sections.setdefault(r.section, []).append(r)
    assert set(sections) == {"status", "rental_type", "activity", "address", "host"}
    for items in sections.values():
        assert sum(r.listings for r in items) == total
        assert abs(sum(r.share for r in items) - 1.0) < 1e-9
