"""Test each query against its plain SQL equivalent on sample, messy and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from devpulse.catalog import QUERIES
from devpulse.plain_sql import has_sql
from tests.compare import collect_dicts

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_sql(name)]

# For the messy tables, simulate a cluster with a large UTC offset and tables too large to broadcast.
ADVERSE_SPARK_CONF = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    adverse_spark = spark.newSession()
    for key, value in ADVERSE_SPARK_CONF.items():
        adverse_spark.conf.set(key, value)

    def run_query(name: str, fixture_name: str, data_dir: str) -> list[dict]:
        return collect_dicts(
            QUERIES[name](
                adverse_spark if fixture_name == "messy_dir" else spark, data_dir
            )
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(run_query, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_accepts_empty_tables(results, name, tables):
    if name == "job_publish_tables":
        assert {row["row_count"] for row in results[name, tables].result()} == {0}
        return
    total_row = {"tag": None, "is_total": True, "row_count": 0, "approx_questions": 0}
    expected = [total_row] if name == "approx_distinct_questions" else []
    assert results[name, tables].result() == expected
