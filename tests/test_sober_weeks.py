"""Tests for filtering, sorting, publishing and storing sober weeks (consumption below normal)."""

import random
import unicodedata
from datetime import date, datetime, timedelta

from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    configured,
    make_df,
    write_tables,
)
from thriftwatt.domain import SEGMENTS
from thriftwatt.operators import sobriety
from thriftwatt.plans.sobriety import (
    published_views_report,
    sober_weeks,
    sober_weeks_all_segments,
)
from thriftwatt.storage.stored_table import StoredTable

SUNDAY = date(2023, 1, 8)


def make_segment_row(
    actual,
    normal,
    *,
    segment="Résidentiels",
    day=SUNDAY,
    published=datetime(2023, 1, 12)
):
    return 1, day, 1, segment, actual, normal, published


def test_sober_week_requires_non_null_values_and_actual_strictly_below_normal(spark):
    measures = [
        (1.5, 2.0),
        (-3.0, 0.0),
        (2.0, 2.0),
        (3.0, 2.0),
        (None, 2.0),
        (1.0, None),
    ]
    weeks = sobriety.sober_weeks(
        make_df(spark, "segment_weeks", [make_segment_row(*pair) for pair in measures]),
        "Résidentiels",
    )
    assert_rows_equal(weeks.select("conso_tr", "conso_tn"), measures[:2])


def test_segment_must_match_exactly(spark):
    decomposed = unicodedata.normalize("NFD", "Résidentiels")
    labels = [
        "Résidentiels",
        "residentiels",
        "RÉSIDENTIELS",
        "Résidentiels ",
        decomposed,
    ]
    df = make_df(
        spark,
        "segment_weeks",
        [make_segment_row(1.0, 2.0, segment=label) for label in labels],
    )
    assert sobriety.sober_weeks(df, "Résidentiels").count() == 1


def test_weeks_are_sorted_by_date_with_nulls_first(spark, tmp_path, log):
    days = [None] * 3 + sorted([SUNDAY + timedelta(weeks=n) for n in range(50)] * 4)
    rows = [
        make_segment_row(1.0, 2.0, day=day)
        for day in random.Random(1).sample(days, len(days))
    ]
    tables = write_tables(tmp_path, segment_weeks=rows)
    with configured(spark, LARGE_SCALE_CONF):
        assert [week.date_fin for week in sober_weeks(spark, tables).collect()] == days
    assert [
        week.date_fin for week in spark.table("result_api_residentiels").collect()
    ] == days
    assert (
        "result_api_residentiels holds 203 rows" in log.text
        and "First 20 rows" in log.text
    )


def test_sort_spreads_skewed_date_across_partitions(spark):
    skewed_df = make_df(
        spark, "segment_weeks", [make_segment_row(1.0, 2.0)] * 4000
    ).repartition(16)
    with configured(spark, LARGE_SCALE_CONF):
        partition_sizes = sobriety.sort_by_date(skewed_df).rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 1000


def test_get_latest_figures_keeps_latest_complete_record(spark):
    later = datetime(2023, 2, 1)
    latest = datetime(2023, 3, 1)
    rows = [
        make_segment_row(9.0, 9.0),
        make_segment_row(2.0, 1.0, published=later),
        make_segment_row(2.0, 3.0, published=later),
        make_segment_row(1.0, 8.0, published=later),
        make_segment_row(None, 5.0, published=latest),
    ]
    latest_df = sobriety.get_latest_figures(make_df(spark, "segment_weeks", rows))
    assert_rows_equal(latest_df, [(1, "Résidentiels", SUNDAY, later, 2.0, 3.0)])


def test_rerun_overwrites_all_segment_partitions(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        segment_weeks=[
            make_segment_row(1.0, 2.0, segment=segment) for segment in SEGMENTS
        ],
    )
    output = str(tmp_path / "sober")
    assert sober_weeks_all_segments(spark, tables, output_dir=output).count() == 3
    assert len(StoredTable(spark, output).folders()) == 3
    rerun_df = sober_weeks_all_segments(
        spark, tables, segments=["Entreprises", "Entreprises"], output_dir=output
    )
    assert_rows_equal(rerun_df.select("segment"), [("Entreprises",)])


def test_publishing_is_idempotent(spark, small_tables):
    assert_rows_equal(
        published_views_report(spark, small_tables).collect(),
        published_views_report(spark, small_tables),
    )
