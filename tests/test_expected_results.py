"""Compare every query with its independent reference SQL on several datasets."""

import re
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from typing import NamedTuple

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    configured,
    get_physical_plan,
)
from thriftwatt.limits import ROWS_PER_TASK_KEY
from thriftwatt.plans import get_query_catalogue

QUERIES = get_query_catalogue()
EXPECTED = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
QUERIES_GROUPED_BY_ZONE = [
    "savings_rollup",
    "rolling_sobriety_ratio",
    "sober_weeks_with_temperature",
    "missing_segment_weeks",
    "heating_threshold_search",
    "weather_adjusted_savings",
]


class Scenario(NamedTuple):
    """A test scenario: the input tables' fixture name, the session config and the queries to run."""

    tables: str
    settings: Mapping[str, object]
    queries: Collection[str]


SCENARIOS = {
    "as_if_huge": Scenario("awkward_tables", LARGE_SCALE_CONF, EXPECTED),
    "as_if_huge_but_even": Scenario(
        "small_tables",
        LARGE_SCALE_CONF | {ROWS_PER_TASK_KEY: 10_000},
        QUERIES_GROUPED_BY_ZONE,
    ),
    "generated": Scenario("small_tables", {}, EXPECTED),
    "awkward": Scenario(
        "awkward_tables", {"spark.sql.session.timeZone": "Pacific/Auckland"}, EXPECTED
    ),
    # Skip the user-defined query: without input files, its columns cannot be resolved and it raises an error.
    "empty": Scenario(
        "empty_tables",
        {},
        [name for name in QUERIES if name != "stored_query_any_column"],
    ),
}


def check(session, settings, name, tables):
    with configured(session, settings):
        result_df = QUERIES[name](session, tables)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )
        if name in EXPECTED:
            assert_matches_sql(result_df, tables, EXPECTED[name])
        else:
            assert result_df.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently in separate sessions, since one small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for case in selected_cases:
        scenario = SCENARIOS[case["scenario"]]
        args = (
            spark.newSession(),
            scenario.settings,
            case["name"],
            request.getfixturevalue(scenario.tables),
        )
        futures[case["scenario"], case["name"]] = pool.submit(check, *args)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("scenario", "name"),
    [
        (label, name)
        for label, scenario in SCENARIOS.items()
        for name in scenario.queries
    ],
)
def test_query_returns_expected_result(checks, scenario, name):
    checks[scenario, name].result()
