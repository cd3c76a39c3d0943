"""Date ranges covered by a batch of weekly figures, used for data skipping."""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_MAX_RANGES = 8


def get_date_spans(figures: DataFrame, **periods: Column) -> list[Row]:
    """Collect `n_rows` and the `first` and `last` `date_fin` in epoch days, grouped by low-cardinality `periods`."""
    epoch_day = F.unix_date("date_fin")
    return (
        figures.groupBy(*(period.alias(name) for name, period in periods.items()))
        .agg(
            F.count("*").alias("n_rows"),
            F.min(epoch_day).alias("first"),
            F.max(epoch_day).alias("last"),
        )
        .collect()
    )


def build_span_filter(spans: Sequence[Row]) -> Column:
    """Build a `date_fin` predicate that covers the spans from `get_date_spans` and lets Parquet skip row groups.

    Separate ranges prevent one mistyped year from widening the scan to all the years in between. With many
    spans, adjacent ones are merged, because a predicate with hundreds of ranges overflows the JVM stack.
    """
    sorted_spans = sorted(spans, key=lambda span: span.first)
    predicate = F.lit(False)
    for span_group in batched(sorted_spans, math.ceil(len(spans) / _MAX_RANGES) or 1):
        bounds = span_group[0].first, max(span.last for span in span_group)
        predicate |= F.col("date_fin").between(
            *(F.date_from_unix_date(F.lit(epoch_day)) for epoch_day in bounds)
        )
    return predicate
