"""Helpers for normalising document tables and joining operator results back to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thriftwatt.functions.names import named
from thriftwatt.limits import num_shuffle_partitions
from thriftwatt.operators.skew import Lookup, join_lookup
from thriftwatt.storage.workspace import checkpoint

# An operator holds several lookups at once, on executors that also run Python workers.
_BROADCAST_FRACTION = 0.25
# Number of shuffle partitions of operator results to coalesce into one.
_COMPACTION_FACTOR = 8


def compact_partitions(df: DataFrame) -> DataFrame:
    """Coalesce `df` to avoid small files, since shuffles are sized for document text rather than operator results.

    The partition count scales with the shuffle partitions, so a larger corpus gets more tasks, not longer ones.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            num_shuffle_partitions(spark) // _COMPACTION_FACTOR,
        )
    )


def materialize_lookup(df: DataFrame) -> Lookup:
    """Materialize `df` in shared storage and measure its size."""
    return Lookup.of(compact_partitions(df), share=_BROADCAST_FRACTION)


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame | Lookup, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a `lookup` with few rows per key, using a broadcast if its measured size fits, else a salted shuffle."""
    return join_lookup(
        df,
        lookup if isinstance(lookup, Lookup) else materialize_lookup(lookup),
        keys,
        how,
    )


def join_by_doc_id(
    docs: DataFrame, lookup: DataFrame | Lookup, *, how: str = "inner"
) -> DataFrame:
    """Run `broadcast_or_salted_join` on `doc_id`, shuffling as little text as possible.

    If the lookup is too large to broadcast, a bitmap of its ids may still fit. In that case only the
    documents in the bitmap are shuffled.
    """
    lookup = lookup if isinstance(lookup, Lookup) else materialize_lookup(lookup)
    if (
        lookup.fits_broadcast
        or not (bitmap := _build_id_bitmap(lookup.rows)).fits_broadcast
    ):
        return broadcast_or_salted_join(docs, lookup, "doc_id", how=how)
    flagged_df = _flag_ids_in_bitmap(docs, bitmap)
    joined_df = broadcast_or_salted_join(
        flagged_df.where("is_listed IS NOT FALSE").select("row.*"),
        lookup,
        "doc_id",
        how=how,
    )
    unmatched_df = flagged_df.where("is_listed IS FALSE").select("row.*")
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a `row` struct of all columns, avoiding name collisions with temporary columns."""
    return docs.select("doc_id", F.struct(*map(named, docs.columns)).alias("row"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id`, keeping the row whose text sorts last. Rows with a null id are dropped.

    Only ids are shuffled to detect duplicates, followed by just the rows that have a duplicate id.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().where("count > 1")
    if duplicate_ids.isEmpty():
        return docs
    flagged_df = broadcast_or_salted_join(
        wrap_rows_in_struct(docs), duplicate_ids, "doc_id", how="left"
    )
    sort_key = F.struct(F.col("row.text"), F.col("row").cast("string"))
    deduplicated_df = (
        flagged_df.where("count > 1")
        .groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return (
        flagged_df.where("count IS NULL")
        .select("row.*")
        .union(checkpoint(deduplicated_df).select("row.*"))
    )


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, then apply `deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    )


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join `docs` with `rejected_df` on `doc_id`, keeping all columns. `rejected_df` is evaluated eagerly."""
    return (
        _flag_ids_in_bitmap(docs, _build_id_bitmap(rejected_df))
        .where("is_listed IS NOT TRUE")
        .select("row.*")
    )


def _build_id_bitmap(df: DataFrame) -> Lookup:
    """Build a sparse bitmap of the ids in `df`, with one `mask` per non-empty `block` of 64 consecutive ids."""
    block, bit = _bitmap_position()
    return materialize_lookup(
        df.groupBy(block.alias("block")).agg(F.bit_or(bit).alias("mask"))
    )


def _flag_ids_in_bitmap(docs: DataFrame, bitmap: Lookup) -> DataFrame:
    """Return each `row` struct with `is_listed`: whether its id is in `bitmap`, or null for a non-integer id."""
    block, bit = _bitmap_position()
    joined_df = broadcast_or_salted_join(
        wrap_rows_in_struct(docs).withColumn("block", block),
        bitmap,
        "block",
        how="left",
    )
    return joined_df.select(
        "row", (F.coalesce("mask", F.lit(0)).bitwiseAND(bit) != 0).alias("is_listed")
    )


def _bitmap_position() -> tuple[Column, Column]:
    doc_id = F.col("doc_id").try_cast("bigint")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), doc_id.bitwiseAND(63).cast("int")
    )
    return F.shiftright(doc_id, 6), bit
