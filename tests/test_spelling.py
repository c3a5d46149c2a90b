"""Misspelt addresses, compared with all pairs of typed and city addresses."""

import random
import re

import pytest

from lodgewatch.operators import spelling
from lodgewatch.plans import jobs
from tests.conftest import data_dir

SCHEMA = "street_number string, street_name string"
SHORT = {"STREET": "ST", "AVENUE": "AVE", "ROAD": "RD", "LANE": "LN", "DRIVE": "DR"}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def short(name):
    return re.sub(r"\b(STREET|AVENUE|ROAD|LANE|DRIVE)\b", lambda m: SHORT[m[0]], name)


def plain_matches(typed, city, permits):
    norm = lambda rows: {a for a in (tuple((v or "").strip(" ").upper() for v in r) for r in rows) if all(a)}
    typed, city, permits = norm(typed), norm(city), {(n, short(s)) for n, s in norm(permits)}
    streets, result = {short(s) for _, s in city}, set()
    by_number = {}
    for n, s in city:
        by_number.setdefault(n, []).append(s)
    for number, name in typed - city:
        near = {}
        for n, s in city:
            if short(name) in streets and short(name) != short(s) or abs(len(n) - len(number)) > 1:
                continue
            if n != number and short(name) != short(s):
                continue
            apart = edits(number, n) + edits(short(name), short(s))
            if apart <= 1:
                near[n, s] = apart
        fewest = min(near.values(), default=None)
        result |= {(number, name, n, s, e, (n, short(s)) in permits) for (n, s), e in near.items() if e == fewest}
    return result


def test_equals_all_pairs_of_made_up_addresses(spark):
    rng = random.Random(1)
    names = ["OAK ST", "OAKS ST", "OAK STREET", "ELM ROAD", "EL RD", "ÉLAN LANE", "LANE LANE", "ST"]
    address = lambda: (rng.choice(["", "1", "11", "12", "112", " 12 ", "12 1/2", None]), rng.choice([*names, "oak  st", "OAC ST", "ELM RD ", "LN LN", "", None, "T"]))
    typed, city, permits = ([address() for _ in range(n)] for n in (150, 30, 20))
    city = [(n, rng.choice(names)) for n, _ in city[::2]]
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (typed[:40], typed[40:], city, permits)]
    found = spelling.misspelt_addresses(frames[:2], frames[2], frames[3]).collect()
    expected = plain_matches(typed, city, permits)
    assert len(found) == len(expected) > 20 and {tuple(r) for r in found} == expected
    assert {r["edits"] for r in found} == {0, 1}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_equals_all_pairs_on_tables(spark, name):
    rows = lambda t: [tuple(r) for r in spark.read.parquet(f"{data_dir(name)}/{t}.parquet").select("street_number", "street_name").collect()]
    typed = rows("registry_versions") + rows("permits") + rows("permit_terms")
    found = jobs.misspelt_addresses(spark, data_dir(name))
    assert found.columns == ["street_number", "street_name", "city_street_number", "city_street_name", "edits", "permitted"]
    assert {tuple(r) for r in found.collect()} == plain_matches(typed, rows("parcels"), rows("permits"))


def test_texts_are_dealt_out_not_handed_to_every_task(spark, capsys):
    texts = spark.createDataFrame([("OAK ST",), ("OAKS ST",), ("ELM ST",)], "name string")
    near = spelling.one_edit_join(texts, texts, [], "name")
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(r) for r in near.filter("edits = 1").select("name", "near_name").collect()} == {("OAK ST", "OAKS ST"), ("OAKS ST", "OAK ST")}
