"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from starmart.jobs import changes, checks, dimensions, facts, feeds, insights, reports, sources, streams
from starmart.jobs import warehouse
from tests.compare import diff, duck, rows_of_spark, rows_of_sql

MODULES = (changes, checks, dimensions, facts, feeds, insights, reports, sources, streams, warehouse)


def _pairs():
    out = {}
    for module in MODULES:
        for name, value in vars(module).items():
            job = name[:-4].lower()
            if (name.endswith("_SQL") and name.isupper() and not name.startswith("_")
                    and hasattr(module, job)):
                out[job] = (getattr(module, job), value)
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, small_dir, con, name):
    job, sql = PAIRS[name]
    df = job(spark, small_dir)
    got, want = rows_of_spark(df), rows_of_sql(con, sql, df.columns)
    assert got == want, diff(got, want)
