"""Check every job that has a single exact result against an independent SQL implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from layerwarden.jobs import all_jobs
from layerwarden.session import checkpoint
from tests.support import (
    FORCE_HOT_KEYS_CONF,
    DST_TIME_ZONE_CONF,
    load_sql_statements,
    assert_same_rows,
    run_named_sql,
)

EXACT_JOBS = sorted(all_jobs().keys() & load_sql_statements().keys())


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir):
    return {"typical": data_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. These small jobs mostly wait, so they run concurrently."""

    def run_job(name, tables):
        session = spark.newSession()
        if tables == "awkward":
            for conf_key, value in (FORCE_HOT_KEYS_CONF | DST_TIME_ZONE_CONF).items():
                session.conf.set(conf_key, value)
        return checkpoint(all_jobs()[name](session, folders[tables]))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["typical", "awkward"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(results, folders, name, tables):
    expected = run_named_sql(folders[tables], name)
    assert expected, "the tables should give every job something to find"
    assert_same_rows(results[name, tables].result(), expected)
