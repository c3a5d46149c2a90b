"""Made-up landed search and detail pages for tests."""

from __future__ import annotations

import datetime as dt
import json

from lodgewatch.schemas import DETAIL_PAGES, SEARCH_PAGES

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def listing(lid, city="Larkford", lat=44.1, lon=-91.2, room="entire_home", name=None, rating="4.5 (10)", **drop):
    out = {
        "id": lid,
        "city": city,
        "name": name if name is not None else f"Home {lid}",
        "coordinate": {"latitude": lat, "longitude": lon},
        "roomTypeCategory": room,
        "avgRatingLocalized": rating,
    }
    for key in drop:
        out.pop(key, None)
    return out


def search_body(listings, cursor="absent"):
    results = {"searchResults": [{"listing": l} if l is not None else {} for l in listings]}
    if cursor != "absent":
        results["paginationInfo"] = {"nextPageCursor": cursor}
    return json.dumps({"data": {"presentation": {"staysSearch": {"results": results}}}})


def page(page_id, crawl_id, crawl_date, body, area=1, tile=0, page_no=0, fetched=None, landed=None):
    fetched = fetched or T0 + dt.timedelta(minutes=page_id)
    return (page_id, crawl_id, crawl_date, area, tile, page_no, fetched, landed or fetched + dt.timedelta(minutes=1), body)


def pages_frame(spark, rows):
    return spark.createDataFrame(rows, SEARCH_PAGES)


def detail_body(host_sections=None, name_sections=None, sections="present"):
    if sections is None:
        inner = None
    else:
        inner = {
            "sbuiData": {"sectionConfiguration": {"root": {"sections": host_sections or []}}},
            "sections": name_sections or [],
        }
    return json.dumps({"data": {"presentation": {"stayProductDetailPage": {"sections": inner}}}})


def host_section(host_id):
    return {"sectionId": "HOST_OVERVIEW_DEFAULT", "loggingData": {"eventData": {"pdpContext": {"hostId": host_id}}}}


def name_section(name):
    return {"sectionId": "MEET_YOUR_HOST", "section": {"cardData": {"name": name}}}


def details_frame(spark, rows):
    return spark.createDataFrame(rows, DETAIL_PAGES)
