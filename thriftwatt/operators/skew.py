"""Skew-aware joins and repartitioning for data with hot keys."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from thriftwatt.functions.names import named
from thriftwatt.limits import (
    num_partitions_for_rows,
    is_large,
    max_broadcast_bytes,
    rows_per_task,
    num_shuffle_partitions,
)
from thriftwatt.storage.workspace import checkpoint_with_metrics

# A key with over 1/32 of the rows counts as hot even if the session uses fewer shuffle partitions.
_MIN_TASKS = 32
# Enough to keep a bucket without hot keys well below one task's share of the rows.
_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and whether it is small enough to broadcast."""

    rows: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame, *, share: float = 1.0) -> "Lookup":
        """Checkpoint `df` and estimate its size in the same pass.

        Spark estimates an aggregate's size from its input, so it would shuffle terabytes of facts
        before finding that the weekly weather lookup is only a few megabytes. A job that holds
        several lookups at once gives each a `share` of the broadcast limit.
        """
        row_bytes = sum(
            (_estimate_bytes(field) for field in df.schema), F.lit(32).cast("bigint")
        )
        checkpointed_df, metrics = checkpoint_with_metrics(df, n_bytes=F.sum(row_bytes))
        return cls(
            checkpointed_df,
            (metrics["n_bytes"] or 0) <= share * max_broadcast_bytes(df.sparkSession),
        )

    def select(self, *columns: Column | str) -> "Lookup":
        """Select or rename columns, reusing the broadcast decision since the size does not grow."""
        return Lookup(self.rows.select(*columns), self.fits_broadcast)

    def where(self, condition: Column) -> "Lookup":
        """Filter rows, reusing the broadcast decision since the size does not grow."""
        return Lookup(self.rows.where(condition), self.fits_broadcast)

    def hinted(self) -> DataFrame:
        """Return the DataFrame for use in SQL joins, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows


class KeyDistribution(dict):
    """Row counts by a low-cardinality `label`. `slices` holds the salt factors computed in the same pass."""

    def __init__(self, df: DataFrame, keys: Sequence[str], label: Column):
        counts, self.slices = _compute_counts_and_salt_factors(df, keys, label)
        super().__init__(counts)


def join_lookup(
    facts_df: DataFrame, lookup: DataFrame | Lookup, keys: Sequence[str], how: str
) -> DataFrame:
    """Join (`left` or `inner`) a possibly skewed fact table to a lookup with few rows per key.

    A lookup measured to be small is broadcast to avoid shuffling the facts. A larger one uses
    a shuffle join with salted hot keys.
    """
    if isinstance(lookup, DataFrame):
        lookup = Lookup.of(lookup)
    return make_lookup_joiner(facts_df, keys, like=lookup)(lookup.rows, how)


def make_lookup_joiner(
    facts_df: DataFrame, keys: Sequence[str], *, like: Lookup
) -> Callable[[DataFrame, str], DataFrame]:
    """Choose a join strategy once and return a function that joins `facts_df` to lookups no larger than `like`."""
    if like.fits_broadcast:
        return lambda lookup_df, how: facts_df.join(
            F.broadcast(lookup_df), list(keys), how
        )
    salt_factor = compute_salt_factors(facts_df, keys)
    if salt_factor is None:
        return lambda lookup_df, how: facts_df.join(lookup_df, list(keys), how)
    # A row keeps its partition ID when a task is retried, so this salt is deterministic. Unlike a
    # row hash, it also spreads exact duplicates.
    salted_df = facts_df.withColumn(
        "_salt", F.pmod(F.spark_partition_id(), salt_factor)
    )
    salt_values = F.explode(F.sequence(F.lit(0), salt_factor - 1))

    def join_salted(lookup_df: DataFrame, how: str) -> DataFrame:
        return salted_df.join(
            lookup_df.withColumn("_salt", salt_values), [*keys, "_salt"], how
        ).drop("_salt")

    return join_salted


def gathered(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame] | None = None,
    *,
    max_rows: int | None = None,
) -> DataFrame:
    """Return `df` or its `aggregate`, repartitioned by `keys` into bounded partitions if `df` is large.

    Downstream aggregations and windows within these keys reuse this shuffle. The grouping columns of
    `aggregate` must include `keys`. If a count finds hot keys, their rows are aggregated before being
    repartitioned; if there are hot keys but no `aggregate`, `df` is returned unchanged.

    If the keys are known not to be skewed, pass `max_rows`, an upper bound on the row count, to skip the count.
    """
    if not is_large(df):
        return aggregate(df) if aggregate else df
    salt_factor = None
    if max_rows is None:
        counts, salt_factor = _compute_counts_and_salt_factors(df, keys)
        max_rows = sum(counts.values())
    n_partitions = num_partitions_for_rows(df.sparkSession, max_rows)
    if aggregate is None:
        return df.repartition(n_partitions, *keys) if salt_factor is None else df
    if salt_factor is None:
        return aggregate(df.repartition(n_partitions, *keys))
    unskewed_df = df.where(salt_factor == 1).repartition(n_partitions, *keys)
    skewed_df = df.where(salt_factor > 1)
    return (
        aggregate(unskewed_df)
        .unionByName(aggregate(skewed_df))
        .repartition(n_partitions, *keys)
    )


def compute_salt_factors(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a column with the number of tasks to spread each key over, or `None` if there are no hot keys.

    Detects every key with more than one task's share of the rows. Rows are counted in a few hash buckets
    per task, so the shuffle and collected result stay small regardless of key cardinality. Keys that
    share a bucket with a hot key are also salted, which is harmless.
    """
    return _compute_counts_and_salt_factors(df, keys)[1]


def _compute_counts_and_salt_factors(
    df: DataFrame, keys: Sequence[str], label: Column | None = None
) -> tuple[dict, Column | None]:
    """Return row counts per `label` (or per hash bucket if omitted) and the salt factor column."""
    spark = df.sparkSession
    n_tasks = max(num_shuffle_partitions(spark), _MIN_TASKS)
    # The expression is also applied to the other side of a join, so cast the keys to get matching hashes.
    typed_keys = [F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    bucket = F.pmod(F.xxhash64(*typed_keys), F.lit(n_tasks * _BUCKETS_PER_TASK)).cast(
        "int"
    )
    if label is None:
        counts = bucket_counts = dict(df.groupBy(bucket).count().collect())
    else:
        counts, bucket_counts = _count_by_label_and_bucket(df, label, bucket)
    total_rows = sum(bucket_counts.values())
    threshold = max(total_rows / n_tasks, rows_per_task(spark))
    salt_factors = {
        bucket_id: math.ceil(n / threshold)
        for bucket_id, n in bucket_counts.items()
        if n > threshold
    }
    if not salt_factors:
        return counts, None
    factor_by_bucket = F.map_from_arrays(
        F.lit(list(salt_factors)), F.lit(list(salt_factors.values()))
    )
    return counts, F.when(
        bucket.isin(list(salt_factors)), factor_by_bucket[bucket]
    ).otherwise(1)


def _count_by_label_and_bucket(
    df: DataFrame, label: Column, bucket: Column
) -> tuple[dict, dict]:
    """Count rows per `label` and per non-nullable `bucket`. Grouping by both would collect far more rows."""
    labelled_df = df.select(label.alias("label"), bucket.alias("bucket"))
    count_rows = (
        labelled_df.groupingSets([["label"], ["bucket"]], "label", "bucket")
        .count()
        .collect()
    )
    return (
        {
            label_value: n_rows
            for label_value, bucket_id, n_rows in count_rows
            if bucket_id is None
        },
        {
            bucket_id: n_rows
            for _, bucket_id, n_rows in count_rows
            if bucket_id is not None
        },
    )


def _estimate_bytes(field: StructField) -> Column:
    """Estimate the in-memory size of one value in bytes, erring on the high side."""
    value = named(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 16
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return F.coalesce(F.octet_length(value.cast("string")), F.lit(0)) * 3 + 32
    return F.lit(8)
