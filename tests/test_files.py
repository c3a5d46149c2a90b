"""From published CSV and GeoJSON files to a refreshed registry and a sales report."""

import json
import os

from lodgewatch.plans import cli
from lodgewatch.sources import registry as reg
from lodgewatch.sources.files import column_of
from tests.conftest import data_dir

# Made up for the test.
FILES = {
    "registry": (
        "title,id,lat,lon,street number,street name,last seen,2023 approved,ratings\n"
        '"Loft, ""The\nNest""",1234567890123456789,0.5,0.5,007,Elm St,2020-01-01,,3\n'
    ),
    "parcels": "StreetName,StreetNumber,Unit,OwnerName,ParcelNumber\nELM ST,007,,Ada Poe,P1\n",
    "parcel_sales": "ParcelNumber,SaleDate,SaleAmount,StreetNumber,StreetName\nP1,2015/06/01 04:00:00+00,90,007,ELM ST\n",
    "neighborhoods": json.dumps(
        {
            "type": "FeatureCollection",
            "features": [
                {
                    "type": "Feature",
                    "properties": {"id": 4, "name": "Mill"},
                    "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]},
                }
            ],
        }
    ),
}


def test_headings_name_columns():
    headings = ["StreetNumber", "street name", "2023 approved", "ratings", "count by host id", "id"]
    assert [column_of(h) for h in headings] == [
        "street_number", "street_name", "approved", "review_count", "count_by_host_id", "id",
    ]


def test_files_to_registry_and_report(spark, scratch):
    records = os.path.join(scratch, "records")
    for table, text in FILES.items():
        path = os.path.join(scratch, table)
        with open(path, "w", encoding="utf-8") as out:
            out.write(text)
        cli.main(["land", table, path, "--tables", records], spark)
    path = cli.main(
        ["refresh", "--tables", data_dir("sf0.001"), "--records", records, "--registry", os.path.join(scratch, "versions"),
         "--seed", os.path.join(records, "registry.parquet")],
        spark,
    )
    rows = {r["id"]: r for r in reg.scan_registry(reg.read_registry_csv(spark, path)).collect()}
    loft = rows["1234567890123456789"]
    assert (loft["title"], loft["street_number"], loft["owner_name"]) == ('Loft, "The\nNest"', "007", "Ada Poe")
    assert len(rows) > 1 and all(r["approved"] is None for r in rows.values())
    report = cli.main(["sales-report", "--tables", records, "--out", os.path.join(scratch, "report")], spark)
    sales = spark.read.options(header="true").csv(report).collect()
    assert len(sales) == 1 and sales[0]["street_number"] == "007"
