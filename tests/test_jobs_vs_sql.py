"""Every job that has expected-result SQL must return the same multiset of rows as DuckDB."""

import pytest

from encore.jobs import checks, dimensions, facts, listening, loads, reports, staging, storage, upkeep
from oracle import compare

MODULES = [reports, checks, dimensions, facts, staging, storage, loads, listening, upkeep]


def _jobs_with_sql():
    out = []
    for m in MODULES:
        for name in dir(m):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(m, name[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(m, name), id=f"{m.__name__}.{fn.__name__}"))
    return out


JOBS = _jobs_with_sql()


def test_every_module_has_sql_checked_jobs():
    assert len(JOBS) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_expected_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert compare(job(spark, data_dir), data_dir, sql) == []
