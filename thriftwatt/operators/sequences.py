"""Ordered operations within groups: deduplication, lag/lead, running totals, consecutive runs and gaps.

A window processes each group in a single task. For unbounded groups, `with_range_bucket` splits the
sort order into task-sized range buckets. Windows then run per bucket, and one summary row per bucket
supplies the offsets and boundary values from the preceding and following buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from thriftwatt.functions.names import named
from thriftwatt.operators.skew import compute_salt_factors
from thriftwatt.storage.workspace import checkpoint

RANGE_BUCKET_COLUMN = "stretch"


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `precedence` values. Nulls sort lowest.

    Uses an aggregation rather than a window, so duplicates are combined before the shuffle. Reapplying
    it to partial results selects the same rows, which allows batches to be merged in any order.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*precedence)).alias("winner"))
        .select(*keys, "winner.*")
    )


def get_top_n_rows(rows: DataFrame, sort_col: str, n_rows: int) -> DataFrame:
    """Return the first `n_rows` ordered by `sort_col` and then all other columns, numbered by `row_no`.

    Each task emits only its own top rows, which avoids a full sort.
    """
    order_by = [
        named(sort_col),
        *(named(name) for name in rows.columns if name != sort_col),
    ]
    return (
        rows.orderBy(*order_by)
        .limit(n_rows)
        .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("rows"))
        .select(F.posexplode("rows").alias("place", "row"))
        .select(
            (F.col("place") + 1).alias("row_no"),
            *(F.col("row")[name].alias(name) for name in rows.columns),
        )
    )


def with_range_bucket(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `stretch`, the ID of a task-sized range bucket, non-decreasing along `order_by` within a group.

    Spark resamples range boundaries on every evaluation, so the result is checkpointed to keep them stable.
    """
    return checkpoint(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            RANGE_BUCKET_COLUMN, F.spark_partition_id()
        )
    )


def with_lag_and_lead(
    rows: DataFrame, keys: Sequence[str], order_by: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add each row's `position` in its group, and the `previous` and `following` row as structs.

    The structs contain `order_by`, which must be unique within a group, and `value_cols`. Input from
    `with_range_bucket` is sorted per bucket and must have non-null keys.
    """
    row_struct = F.struct(order_by, *value_cols)
    group_keys = (
        [*keys, RANGE_BUCKET_COLUMN]
        if RANGE_BUCKET_COLUMN in rows.columns
        else list(keys)
    )
    row_window = Window.partitionBy(*group_keys).orderBy(order_by)
    lag_lead_df = rows.withColumns(
        {
            "position": F.row_number().over(row_window),
            "previous": F.lag(row_struct).over(row_window),
            "following": F.lead(row_struct).over(row_window),
        }
    )
    if RANGE_BUCKET_COLUMN not in group_keys:
        return lag_lead_df

    bucket_window = Window.partitionBy(*keys).orderBy(RANGE_BUCKET_COLUMN)
    boundaries_df = (
        rows.groupBy(*group_keys)
        .agg(
            F.count("*").alias("n"),
            F.min(row_struct).alias("first"),
            F.max(row_struct).alias("last"),
        )
        .select(
            *group_keys,
            (F.sum("n").over(bucket_window) - F.col("n")).alias("_n_before"),
            F.lag("last").over(bucket_window).alias("_before"),
            F.lead("first").over(bucket_window).alias("_after"),
        )
    )
    corrections = {
        "position": (F.col("position") + F.col("_n_before")).cast("int"),
        "previous": F.coalesce("previous", "_before"),
        "following": F.coalesce("following", "_after"),
    }
    return (
        lag_lead_df.join(boundaries_df, group_keys)
        .withColumns(corrections)
        .drop("_n_before", "_before", "_after")
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
) -> DataFrame:
    """Add each row's `position`, the cumulative sum of `value_col` as `running`, and its group's `total`.

    Supports groups of any size: rows are counted first, and skewed groups are split with `with_range_bucket`.
    `order_by` must be unique within a group, and keys and values must not be null.
    """
    rows = checkpoint(rows)
    salt_factor = compute_salt_factors(rows, keys)
    if salt_factor is None:
        return _with_window_totals(rows, keys, order_by, value_col)

    skewed_df = with_range_bucket(rows.where(salt_factor > 1), keys, order_by)
    group_keys = [*keys, RANGE_BUCKET_COLUMN]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_BUCKET_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        skewed_df.groupBy(*group_keys)
        .agg(F.count("*").alias("_n"), F.sum(value_col).alias("_sum"))
        .select(
            *group_keys,
            F.zeroifnull(F.sum("_n").over(preceding_window)).alias("_n_before"),
            F.zeroifnull(F.sum("_sum").over(preceding_window)).alias("_sum_before"),
            F.sum("_sum").over(Window.partitionBy(*keys)).alias("_total"),
        )
    )
    skewed_totals_df = (
        _with_window_totals(skewed_df, group_keys, order_by, value_col)
        .join(offsets_df, group_keys)
        .select(
            *rows.columns,
            (F.col("position") + F.col("_n_before")).alias("position"),
            (F.col("running") + F.col("_sum_before")).alias("running"),
            F.col("_total").alias("total"),
        )
    )
    return _with_window_totals(
        rows.where(salt_factor == 1), keys, order_by, value_col
    ).unionByName(skewed_totals_df)


def group_consecutive_runs(
    rows: DataFrame, keys: Sequence[str], date_col: str, *, step_days: int
) -> GroupedData:
    """Group rows into maximal runs of dates `step_days` apart. Expects at most one row per key and date."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return rows.withColumn(
        "run", F.unix_date(date_col) - row_number * step_days
    ).groupBy(*keys, "run")


def interpolate_weeks(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add rows for missing weeks, flagged with `is_filled`. Expects at most one row per key and `week_end`.

    `value_cols` are linearly interpolated between the surrounding weeks, regardless of gap length.
    """
    window = Window.partitionBy(*keys).orderBy("week_end")
    days_to_next = F.coalesce(
        F.datediff(F.lead("week_end").over(window), "week_end"), F.lit(7)
    )
    deltas = {
        f"{name}_rise": F.zeroifnull(F.lead(name).over(window) - F.col(name))
        for name in value_cols
    }
    offset_days = F.col("days_on")
    return (
        rows.withColumns({"span": days_to_next, **deltas})
        .withColumn(
            "days_on", F.explode(F.sequence(F.lit(0), F.col("span") - 7, F.lit(7)))
        )
        .select(
            *keys,
            F.date_add("week_end", offset_days).alias("week_end"),
            *(
                (
                    F.col(name) + F.col(f"{name}_rise") * offset_days / F.col("span")
                ).alias(name)
                for name in value_cols
            ),
            (offset_days > 0).alias("is_filled"),
        )
    )


def _with_window_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "running": F.sum(value_col).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": F.sum(value_col).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
