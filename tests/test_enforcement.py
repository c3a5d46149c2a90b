"""Enforcement cases and purchase prices, compared with plain Python on the tables."""

import datetime as dt
from collections import defaultdict
from statistics import median

import pytest

from lodgewatch.plans import jobs
from tests.conftest import data_dir


def table(spark, tables, name):
    return [r.asDict(recursive=True) for r in spark.read.parquet(f"{tables}/{name}.parquet").collect()]


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request):
    return data_dir(request.param)


def test_enforcement_cases(spark, tables):
    # Which points lie in which district is compared elsewhere.
    strict = {z["name"] for z in table(spark, tables, "zoning_areas") if z["registration_required"]}
    inside = {r["id"] for r in jobs.zoning_requirement_lookup(spark, tables).collect() if strict & set(r["zones"])}
    days = {}
    for page in table(spark, tables, "review_pages"):
        for review in page["reviews"] or []:
            if review and review["review_id"] is not None and review["created_at"] is not None:
                key = page["listing_id"], review["review_id"]
                days[key] = min(days.get(key, review["created_at"]), review["created_at"])
    terms = [t for t in table(spark, tables, "permit_terms") if t["valid_from"]]
    start = min((t["valid_from"] for t in terms), default=dt.date.max)
    cases = defaultdict(lambda: [set(), set(), None, []])
    for r in jobs.unpermitted_listings(spark, tables).collect():
        if r["street_name"] is None or r["id"] not in inside:
            continue
        case = cases[r["street_name"].upper(), r["street_number"]]
        case[0].add(r["id"])
        case[1].update({r["host_id"]} - {None})
        case[2] = r["owner_name"]
        valid = [t for t in terms if (t["street_number"], t["street_name"]) == (r["street_number"], r["street_name"])]
        for (listing, _), at in days.items():
            day = at.date()
            if listing == r["id"] and day >= start and not any(t["valid_from"] <= day <= (t["valid_to"] or day) for t in valid):
                case[3].append(day)
    expected = {
        (*key, tuple(sorted(ids)), tuple(sorted(hosts)), owner, len(found), min(found, default=None), max(found, default=None))
        for key, (ids, hosts, owner, found) in cases.items()
    }
    rows = jobs.enforcement_cases(spark, tables).collect()
    assert {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows} == expected
    assert len(rows) == len(expected) > 0 and any(r["unpermitted_stays"] for r in rows)


def test_rental_purchase_prices(spark, tables):
    listed = {(r["street_number"], r["street_name"]) for r in jobs.distinct_listed_addresses(spark, tables).collect()}
    purchases = {}
    for s in jobs.typed_sales(spark, tables).collect():
        if s["sale_date"] is None or s["sale_date"].year < 2000 or s["parcel_number"] is None or (s["sale_amount"] or 0) <= 1:
            continue
        key = s["parcel_number"], s["sale_date"].date()
        sale = s["sale_amount"], (s["street_number"], s["street_name"]) in listed
        purchases[key] = max(purchases.get(key, sale), sale)
    years = defaultdict(list)
    for (_, day), (amount, is_listed) in purchases.items():
        years[day.year, is_listed].append(amount)
    expected = {(*key, len(amounts), float(median(amounts))) for key, amounts in years.items()}
    assert {tuple(r) for r in jobs.rental_purchase_prices(spark, tables).collect()} == expected
    assert {r[1] for r in expected} == {True, False}
