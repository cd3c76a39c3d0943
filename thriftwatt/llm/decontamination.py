"""Detect benchmark contamination in training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thriftwatt.llm.positional_index import PositionalIndex


def measure_contamination(
    index: PositionalIndex, benchmark: DataFrame, *, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's n-gram overlap with `benchmark` (item_id, text).

    Returns doc_id, n_words, n_hit (words covered by any match), item_ids (distinct matched ids,
    sorted as strings) and contaminated. See `PositionalIndex.search` for the definition of a match.

    Null or empty text on either side has no words and never matches. Benchmark rows that share an id count
    as one item, and a null id is treated as the empty string. An empty benchmark flags no documents.
    """
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    item_ids = F.array_sort(F.collect_set(F.coalesce("item_id", F.lit(""))))
    matches = index.search(benchmark, window=window, slop=slop)
    hits = matches.groupBy("doc_id").agg(
        _count_covered_words(spans).alias("n_hit"), item_ids.alias("item_ids")
    )
    return (
        index.documents()
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        return F.struct(
            (acc.n + max_end - F.greatest(acc.reach, span.start)).alias("n"),
            max_end.alias("reach"),
        )

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        sorted_spans, F.struct(zero.alias("n"), zero.alias("reach")), merge_span
    ).n
