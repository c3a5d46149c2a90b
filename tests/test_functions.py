"""Column expressions on small hand-built rows."""

import base64

import pytest
from pyspark.sql import functions as F

from lodgewatch.functions.geometry import point_in_multipolygon
from lodgewatch.functions.owners import normalize_owner_name
from lodgewatch.functions.text import double_text, lookup_key, percent_encode, review_count, title_case

# Made-up assessor owner names for the rewrite rules.
OWNER_CASES = [
    ("DOE, JANE", "Jane Doe"),
    ("DOE, JANE Q", "Jane Doe"),
    ("DOE, JANE ANN", "Jane Ann Doe"),
    ("DOE, JOHN Q, JR", "John Doe"),
    ("DOE, JOHN JR", "John Jr Doe"),
    ("DOE, JANE Q & JOHN R", "Jane Doe"),
    ("DOE, JANE & JOHN & ANN", "Doe, Jane & John"),
    ("DOE, JANE ANN ROE, JOHN PAUL", "Jane Ann Doe"),
    ("DOE, JANE Q ROE, JOHN P", "Doe, Jane Q Roe, John P"),
    ("O'NEIL, PAT", "O'Neil, Pat"),
    ("MUÑOZ, JOSÉ", "José Muñoz"),
    ("1ST STREET HOLDINGS LLC", "1St Street Holdings LLC"),
    ("ACME, LLC", "Llc Acme"),
    ("ROE & SONS LLC", "Roe"),
    ("DOE, JANE ", "Doe, Jane "),
    (None, None),
]


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_owner_names(spark):
    got = _one(spark, normalize_owner_name, [raw for raw, _ in OWNER_CASES])
    assert got == [want for _, want in OWNER_CASES]


def test_review_count(spark):
    values = ["4.92 (118)", "New", "4.9 (1,204)", "(12) stays", None, "5.0 (7)"]
    assert _one(spark, review_count, values) == [118, None, None, None, None, 7]


def test_title_case_runs_of_letters(spark):
    assert _one(spark, title_case, ["O'NEIL-ROE 1ST", "", None, "élan VITAL"]) == ["O'Neil-Roe 1St", "", None, "Élan Vital"]


def test_lookup_key_is_one_line(spark):
    long_id = "9" * 60
    got = _one(spark, lookup_key, ["123", long_id])
    assert got == [
        base64.b64encode(b"StayListing:123").decode(),
        base64.b64encode(("StayListing:" + long_id).encode()).decode(),
    ]


def test_percent_encode_unreserved_only(spark):
    assert _one(spark, percent_encode, ["12 Elm St ~*+/é"]) == ["12%20Elm%20St%20~%2A%2B%2F%C3%A9"]


def test_double_text_plain_and_shortest(spark):
    got = _one(spark, double_text, [44.2615216, -91.2606511, 44.0, 0.1 + 0.2, 12345678.9, 0.0005, None], "double")
    assert got == ["44.2615216", "-91.2606511", "44.0", "0.30000000000000004", "12345678.9", "0.0005", None]


# A notched square with a hole, plus an island.
SHAPE = [
    [[[0, 0], [8, 0], [8, 8], [4, 4], [0, 8], [0, 0]], [[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]],
    [[[10, 0], [12, 0], [12, 2], [10, 2], [10, 0]]],
]
INSIDE = [(6, 2), (1, 4), (11, 1), (8, 3), (6, 6), (4, 4), (1, 2)]
OUTSIDE = [(2, 2), (4, 6), (9, 1), (-1, 0)]


def test_point_in_multipolygon(spark):
    rows = [(float(x), float(y), True) for x, y in INSIDE] + [(float(x), float(y), False) for x, y in OUTSIDE]
    df = spark.createDataFrame(rows, "x double, y double, want boolean").withColumn(
        "poly", F.lit(F.array(*[F.array(*[F.array(*[F.array(*[F.lit(float(c)) for c in p]) for p in ring]) for ring in poly]) for poly in SHAPE]))
    )
    got = df.select("x", "y", "want", point_in_multipolygon(F.col("poly"), F.col("x"), F.col("y")).alias("hit")).collect()
    assert [(r.x, r.y, r.hit) for r in got] == [(r.x, r.y, r.want) for r in got]


@pytest.mark.parametrize("empty", [[], [[]]])
def test_point_in_empty_geometry(spark, empty):
    df = spark.createDataFrame([(1.0, 1.0)], "x double, y double").withColumn(
        "poly", F.lit(None).cast("array<array<array<array<double>>>>") if not empty else F.array().cast("array<array<array<array<double>>>>")
    )
    assert df.select(point_in_multipolygon(F.col("poly"), F.col("x"), F.col("y"))).first()[0] in (None, False)
