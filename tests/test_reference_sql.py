"""Every query that has a DuckDB statement returns the same rows as it."""

import pytest

from lodgewatch.plans import jobs
from lodgewatch.plans.reference_sql import reference_sql
from tests.compare import diff, duckdb_rows
from tests.conftest import data_dir

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    tables = data_dir(folder)
    df = getattr(jobs, name)(spark, tables)
    got = [tuple(r) for r in df.collect()]
    want = duckdb_rows(sql, tables, df.columns)
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, f"{name}: spark-only {only_spark} duckdb-only {only_duck}"
    assert len(got) == len(want)
