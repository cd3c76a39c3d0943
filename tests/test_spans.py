"""Tests for restricting scans to the date ranges covered by a batch."""

from datetime import date

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, configured, make_df, get_physical_plan
from thriftwatt.functions.weeks import quarter_label
from thriftwatt.operators.spans import get_date_spans, build_span_filter
from thriftwatt.storage.workspace import materialize_as_parquet


def make_dates_df(spark, days):
    return make_df(spark, "date_fin date", [(day,) for day in days])


def test_outlier_date_does_not_widen_range_and_filter_is_pushed_down(spark):
    batch_dates = [date(1, 1, 7), date(2023, 1, 8), date(2023, 1, 22)]
    stored_df = materialize_as_parquet(
        make_dates_df(
            spark,
            [
                *batch_dates,
                date(2022, 5, 1),
                date(2023, 1, 15),
                date(2023, 1, 29),
                None,
            ],
        ),
        "test",
    )
    filtered_df = stored_df.where(
        build_span_filter(
            get_date_spans(
                make_dates_df(spark, batch_dates), part=quarter_label("date_fin")
            )
        )
    )
    assert_rows_equal(
        filtered_df, [(day,) for day in (*batch_dates, date(2023, 1, 15))]
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert (
            "GreaterThanOrEqual(date_fin,2023-01-08),LessThanOrEqual(date_fin,2023-01-22)"
            in get_physical_plan(filtered_df)
        )


def test_span_filter_handles_empty_batch_and_batch_covering_all_quarters(spark):
    days = [
        date(year, month, 1) for year in range(1900, 2200) for month in (1, 4, 7, 10)
    ]
    stored_df = materialize_as_parquet(make_dates_df(spark, days), "test")
    for batch_df, n_rows in (
        (stored_df.where(F.lit(False)), 0),
        (stored_df, len(days)),
    ):
        span_filter = build_span_filter(
            get_date_spans(batch_df, part=quarter_label("date_fin"))
        )
        assert (
            stored_df.where(span_filter).count(),
            stored_df.where(~span_filter).count(),
        ) == (n_rows, len(days) - n_rows)
