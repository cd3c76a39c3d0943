"""Tests for query execution: pushdown, shuffles and task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    configured,
    get_physical_plan,
)
from thriftwatt.jobs.screening import write_validated_rows
from thriftwatt.limits import LARGE_INPUT_BYTES_KEY
from thriftwatt.operators import quality, regional, revisions
from thriftwatt.plans import get_query_catalogue
from thriftwatt.sources.tables import read_table, read_tables
from thriftwatt.storage.workspace import checkpoint_with_metrics

QUERIES = get_query_catalogue()


def get_query_plan(spark, tables, query_name):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        return get_physical_plan(QUERIES[query_name](spark, tables))


def test_weekly_weather_uses_column_pruning_and_partial_aggregation(
    spark, small_tables
):
    plan = get_query_plan(spark, small_tables, "weather_weekly")
    assert (
        "ReadSchema: struct<date_obs:string,region_name:string,temperature_c:double>"
        in plan
    )
    assert "EqualTo(region_name,Bretagne)" in plan and "partial_sum" in plan


def test_date_filter_on_sorted_view_is_pushed_down(spark, small_tables):
    QUERIES["sober_weeks"](spark, small_tables)
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(
            spark.sql(
                "SELECT * FROM result_api_residentiels WHERE date_fin = DATE '2023-01-08'"
            )
        )
    assert re.search(r"PushedFilters: .*EqualTo\(date_fin,2023-01-08\)", plan)


def test_timestamps_are_parsed_once_despite_downstream_filters(spark, small_tables):
    assert (
        get_query_plan(spark, small_tables, "station_outages").count(
            "octet_length(date_obs"
        )
        == 1
    )


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("weather_weekly_iso", 1),
        ("reconcile_consumption_feeds", 1),
        ("sober_streaks", 2),
        ("sobriety_onset", 2),
    ],
)
def test_number_of_shuffles(spark, small_tables, name, n_shuffles):
    assert count_shuffles(get_query_plan(spark, small_tables, name)) == n_shuffles


@pytest.mark.parametrize(
    "name",
    [
        "sober_streaks",
        "sobriety_onset",
        "missing_segment_weeks",
        "heating_threshold_search",
        "consumption_anomalies",
    ],
)
def test_large_feed_without_zone_skew_is_shuffled_once(spark, small_tables, name):
    with configured(spark, {LARGE_INPUT_BYTES_KEY: 0}):
        assert count_shuffles(get_query_plan(spark, small_tables, name)) == 1


def test_large_feed_is_filtered_and_aggregated_by_station_and_week_before_shuffle(
    spark, small_tables
):
    with configured(spark, {LARGE_INPUT_BYTES_KEY: 0}):
        plan = get_query_plan(spark, small_tables, "station_balanced_temperature")
    operators = re.findall(
        r"^\(\d+\) (BroadcastHashJoin|HashAggregate|Exchange)", plan, re.MULTILINE
    )
    assert operators[:3] == ["BroadcastHashJoin", "HashAggregate", "Exchange"]
    assert count_shuffles(plan) == 2 and not re.search(
        r"hashpartitioning\(.*day#", plan
    )


def test_ranking_applies_partial_limit_before_shuffle(spark, small_tables):
    assert "row_number(), 10, Partial" in get_query_plan(
        spark, small_tables, "top_saving_zones"
    )


def test_counting_sorted_view_skips_sort(spark, small_tables):
    assert "rangepartitioning" not in get_query_plan(
        spark, small_tables, "published_views_report"
    )


def inject_task_failures(df):
    """Return the same rows, with each task failing its first attempt after emitting all its batches."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.mapInArrow(fail_once, df.schema)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, awkward_tables, tmp_path):
    feed_df = read_table(spark, awkward_tables, "segment_weeks")
    facts_df, readings_df = read_tables(
        spark, awkward_tables, "regional_weeks", "weather_obs"
    )
    weekly_df = regional.build_weekly_lookup(readings_df).rows
    with configured(spark, LARGE_SCALE_CONF):
        checkpointed_df, metrics = checkpoint_with_metrics(
            inject_task_failures(feed_df), n_rows=F.count("*")
        )
        assert metrics["n_rows"] == checkpointed_df.count() == feed_df.count()
        table = write_validated_rows(
            quality.validate_segment_rows(inject_task_failures(feed_df)), str(tmp_path)
        )
        assert_rows_equal(table.read().drop("reason"), feed_df)
        assert_rows_equal(
            revisions.build_revision_history(inject_task_failures(feed_df)),
            revisions.build_revision_history(feed_df),
        )
        assert_rows_equal(
            regional.beside_weather(inject_task_failures(facts_df), weekly_df),
            regional.beside_weather(facts_df, weekly_df),
        )
