"""Test each query against its reference SQL, where one exists, on the sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfline.operators.skew import HOT_KEY_ROWS_SETTING
from tests.support.compare import assert_matches_sql
from tests.support.queries import QUERIES, REFERENCE_SQL


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Yield futures for the selected comparisons, run concurrently because a single one leaves most cores idle."""
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set(HOT_KEY_ROWS_SETTING, "12")
    setups = {
        "sample": (spark, sample_dir),
        "awkward": (low_threshold_session, awkward_dir),
    }

    def compare(tables, name):
        session, data_dir = setups[tables]
        assert_matches_sql(
            QUERIES[name](session, data_dir), REFERENCE_SQL[name], data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
