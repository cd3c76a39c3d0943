"""Size thresholds at which jobs switch to large-input strategies. They never affect results.

They are Spark session settings, so they can be tuned per cluster with `spark-submit --conf`.
"""

import math

from pyspark.sql import DataFrame, SparkSession

MAX_BROADCAST_BYTES_KEY = "spark.thriftwatt.maxBroadcastBytes"
LARGE_INPUT_BYTES_KEY = "spark.thriftwatt.largeInputBytes"
ROWS_PER_TASK_KEY = "spark.thriftwatt.rowsPerTask"
GATHERED_ROWS_PER_TASK_KEY = "spark.thriftwatt.gatheredRowsPerTask"
MAX_BATCH_BYTES_KEY = "spark.thriftwatt.maxBatchBytes"


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the measured size above which a lookup table uses a shuffle join instead of a broadcast join."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(128 * 2**20)))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per streaming micro-batch. A single larger file may exceed the limit."""
    return int(spark.conf.get(MAX_BATCH_BYTES_KEY, str(16 * 2**30)))


def is_large(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` justifies an extra stage to reduce per-row work."""
    if df.isStreaming:
        return False
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes > int(
        df.sparkSession.conf.get(LARGE_INPUT_BYTES_KEY, str(32 * 2**20))
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count up to which a group is not worth splitting across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "50000"))


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a shuffle partition count that scales with `n_rows` to keep partition size bounded."""
    return max(
        math.ceil(n_rows / int(spark.conf.get(GATHERED_ROWS_PER_TASK_KEY, "300000"))),
        num_shuffle_partitions(spark),
    )


def target_rows_per_partition(spark: SparkSession, n_rows: int) -> int:
    """Return the rows per partition for an even shuffle of `n_rows`, with a minimum of `rows_per_task`."""
    return max(n_rows // num_shuffle_partitions(spark), rows_per_task(spark))
