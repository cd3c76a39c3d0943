"""Exact medians for groups of any size.

Spark's `median` keeps all distinct values of a group in one task's memory. This module counts each
distinct value first, then uses a cumulative count to locate the one or two middle values. The
cumulative count distributes skewed groups across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thriftwatt.operators.sequences import with_running_total


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return `n_values` and `median` per non-null key, averaging the two middle values for an even count."""
    value_counts = (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n"))
    )
    return (
        with_running_total(value_counts, keys, [value_col], "n")
        .where("total BETWEEN 2 * (running - n) AND 2 * running")
        .groupBy(*keys)
        .agg(F.max("total").alias("n_values"), F.avg(value_col).alias("median"))
    )
