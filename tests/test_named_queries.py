"""Every named query with reference SQL must return exactly the same result as that SQL.

Each runs on the sample data, on messy data that is spread over many partitions with ANSI mode
off, and on empty tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pedalpost.plans.fleet import route_of_bike
from pedalpost.queries.catalog import all_queries, get_reference_sql
from pedalpost.queries.fleet import BIKE_ROUTES_SQL
from pedalpost.session import settings
from pedalpost.sources.tables import load_table
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql

QUERIES = all_queries()
SPARK_CONF_BY_FIXTURE = {
    "sample_dir": {},
    "messy_dir": {**CLUSTER_LIKE_CONF, "spark.sql.ansi.enabled": "false"},
    "empty_dir": {},
}
CASES = [
    (name, fixture_name)
    for fixture_name in SPARK_CONF_BY_FIXTURE
    for name, query in QUERIES.items()
    if get_reference_sql(query) or fixture_name == "empty_dir"
]


def check(spark, name, data_dir, session_settings):
    query, session = QUERIES[name], spark.newSession()
    with settings(session, session_settings):
        if get_reference_sql(query):
            assert_matches_sql(
                query(session, data_dir), get_reference_sql(query), data_dir
            )
        else:
            assert query(session, data_dir).collect() == []


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params for item in request.session.items if item.obj is test_query
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for case in selected_cases:
        name, fixture_name = case["name"], case["folder"]
        data_dir = request.getfixturevalue(fixture_name)
        futures[name, fixture_name] = pool.submit(
            check, spark, name, data_dir, SPARK_CONF_BY_FIXTURE[fixture_name]
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query(outcomes, name, folder):
    outcomes[name, folder].result()


def test_single_bike_route_matches_reference_sql(spark, messy_dir):
    route = route_of_bike(load_table(spark, messy_dir, "trips"), 3)
    assert_matches_sql(route, f"FROM ({BIKE_ROUTES_SQL}) WHERE bike_id = 3", messy_dir)
