"""Exact and fuzzy (edit distance) line deduplication, using only native Spark expressions.

Two lines are within one edit if and only if deleting at most one character from each, at the same
position, makes them equal. Each line's deletion variants are therefore hashed into join keys, and the
candidate pairs are verified with `levenshtein`. A key includes the deletion position, so all lines
that share it are near duplicates and each only needs comparing with the earliest one.

One key per character would be many times the size of the corpus, so spans in which no deletion could
match are pruned first. Pruning relies on the text around a span being equal, and loses no matches.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thriftwatt.errors import SettingError
from thriftwatt.llm.corpus import (
    wrap_rows_in_struct,
    broadcast_or_salted_join,
    deduplicate_by_id,
    join_by_doc_id,
)
from thriftwatt.storage.workspace import materialize_as_parquet

_BLOCKS_PER_PASS = 8
_SHORT_SPAN_LENGTH = 16


def remove_duplicate_lines(
    docs: DataFrame, *, max_edits: int = 1, min_near_chars: int = 20
) -> DataFrame:
    """Remove the lines reported by `find_duplicate_lines`, adding n_lines (before removal) and n_removed_lines.

    Existing columns with those two names are overwritten; all others are preserved. Null text stays null
    and has zero lines, and text with all its lines removed becomes empty. Ids are handled as in
    `corpus.deduplicate_by_id`, so a repeated row does not count as a duplicate. Empty input gives empty output.
    """
    docs = deduplicate_by_id(docs)
    duplicates = _find_duplicates(
        docs.select("doc_id", "text"), max_edits, min_near_chars
    )
    annotated_docs = join_by_doc_id(
        wrap_rows_in_struct(docs), _collect_line_numbers(duplicates), how="left"
    )
    lines = F.col("lines")
    removed_indices = F.col("line_numbers")
    updated_row = (
        F.col("row")
        .withField(
            "text",
            F.when(removed_indices.isNull(), F.col("row.text")).otherwise(
                _join_remaining_lines(lines, removed_indices)
            ),
        )
        .withField("n_lines", F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint"))
        .withField(
            "n_removed_lines",
            F.coalesce(F.array_size(removed_indices), F.lit(0)).cast("bigint"),
        )
    )
    return (
        annotated_docs.withColumn("lines", F.split("row.text", "\n"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def find_duplicate_lines(
    docs: DataFrame, *, max_edits: int = 1, min_near_chars: int = 20
) -> DataFrame:
    """Return one row per duplicate line: doc_id, line_no (0-based), earlier_doc_id, earlier_line_no, n_edits.

    Lines are split on line feeds and ordered by doc_id and line_no. A line duplicates an earlier one if
    they are equal, or if both have at least `min_near_chars` characters and their Levenshtein distance is
    at most `max_edits`. The earlier line may itself be a duplicate. The first exact match is reported,
    falling back to the first near match. Blank lines are ignored. Each edit beyond the first multiplies
    the cost by twice the line length.
    """
    duplicates = _find_duplicates(
        deduplicate_by_id(docs.select("doc_id", "text")), max_edits, min_near_chars
    )
    output_columns = (
        "doc_id",
        "line_no",
        "earlier_doc_id",
        "earlier_line_no",
        "n_edits",
    )
    return duplicates.select("place.*", "earlier.*", "n_edits").toDF(*output_columns)


def _find_duplicates(
    texts: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    if max_edits < 0:
        raise SettingError(f"max_edits must not be negative, as {max_edits} is")
    numbered_lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = numbered_lines.where(F.col("line").rlike(r"\S")).withColumn(
        "length", F.length("line")
    )
    blocking_keys = F.when(
        F.col("length") >= min_near_chars, _half_line_blocking_keys()
    ).alias("halves")
    digests = materialize_as_parquet(
        lines.select(
            _line_position(), F.unhex(F.md5("line")).alias("digest"), blocking_keys
        ),
        "lines",
    )
    with_first_position = broadcast_or_salted_join(
        digests,
        _first_position_per_duplicate_key(digests, "digest"),
        "digest",
        how="left",
    )
    is_exact_duplicate = F.coalesce(F.col("place") != F.col("earlier"), F.lit(False))
    exact_duplicates = with_first_position.where(is_exact_duplicate).select(
        "place", "earlier", F.lit(0).alias("n_edits")
    )
    if max_edits == 0:
        return exact_duplicates

    candidates = with_first_position.where(
        ~is_exact_duplicate & F.col("halves").isNotNull()
    )
    if max_edits == 1:
        candidates = _filter_shared_contexts(
            candidates.select("place", F.explode("halves").alias("context"))
        )
    candidate_docs = join_by_doc_id(
        texts, _collect_line_numbers(candidates)
    ).withColumn("lines", F.split("text", "\n"))
    line_structs = F.transform(
        "line_numbers",
        lambda n: F.struct(n.alias("line_no"), F.get("lines", n).alias("line")),
    )
    candidate_lines = candidate_docs.select("doc_id", F.inline(line_structs)).select(
        _line_position(), "line"
    )
    return exact_duplicates.unionByName(
        _find_near_duplicates(
            materialize_as_parquet(candidate_lines, "suspects"), max_edits
        )
    )


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Find near duplicates by joining distinct lines on their deletion variants.

    The `stretch` column holds the span of a line that may still be edited; `context` is a hash of the rest.
    """
    spans = lines.select(
        "place",
        F.lit(0).cast("bigint").alias("context"),
        F.col("line").alias("stretch"),
    )
    for _ in range(max_edits - 1):
        spans = _generate_deletion_variants(spans)
    max_length = lines.agg(F.max(F.length("line"))).first()[0] or 0
    deletions = _generate_deletion_variants(_narrow_spans(spans, max_length))
    variants = deletions.select(
        "place", F.xxhash64("context", "stretch").alias("variant")
    )
    matched_variants = broadcast_or_salted_join(
        variants, _first_position_per_duplicate_key(variants, "variant"), "variant"
    )
    candidate_pairs = (
        matched_variants.where(F.col("place") != F.col("earlier"))
        .select("place", "earlier")
        .distinct()
    )

    pairs_with_text = candidate_pairs.join(
        lines.toDF("earlier", "earlier_line"), "earlier"
    ).join(lines, "place")
    verified_pairs = pairs_with_text.withColumn(
        "n_edits", F.levenshtein("line", "earlier_line", max_edits)
    ).where("n_edits >= 0")
    earliest_match = F.min(F.struct("earlier", "n_edits")).alias("first")
    return (
        verified_pairs.groupBy("place").agg(earliest_match).select("place", "first.*")
    )


def _generate_deletion_variants(spans: DataFrame) -> DataFrame:
    """Emit variants with zero or one character deleted at each position, hashing the prefix into `context`."""
    exploded_spans = spans.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), 2 * F.length("stretch")))
    )
    offset = F.shiftright("cut", 1)
    n_deleted = F.col("cut") % 2
    context = F.xxhash64("context", offset, F.left("stretch", offset)).alias("context")
    return exploded_spans.select(
        "place", context, F.substr("stretch", offset + n_deleted + 1).alias("stretch")
    )


def _narrow_spans(spans: DataFrame, max_length: int) -> DataFrame:
    """Repeatedly split spans into shorter blocks, keeping those whose surrounding text matches another line's.

    Spans one edit apart must be split at the same offsets, so both use `size`, the length of the shorter one.
    """
    sizes = F.sequence(
        F.greatest(F.length("stretch") - 1, F.lit(0)), F.length("stretch")
    )
    spans = spans.withColumn("size", F.explode(sizes))
    size = F.col("size")
    while max_length > _SHORT_SPAN_LENGTH:
        stride = F.greatest(
            F.ceil(size / _BLOCKS_PER_PASS), F.lit(_SHORT_SPAN_LENGTH)
        ).cast("int")
        starts = F.explode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), stride))
        exploded_spans = spans.withColumn(
            "surplus", F.length("stretch") - size
        ).withColumn("start", starts)
        start = F.col("start")
        block_size = F.least(stride, size - F.col("start"))
        prefix = F.left("stretch", start)
        suffix = F.substr("stretch", start + block_size + F.col("surplus") + 1)
        blocks = exploded_spans.select(
            "place",
            F.xxhash64("context", size, start, prefix, suffix).alias("context"),
            F.substr("stretch", start + 1, block_size + F.col("surplus")).alias(
                "stretch"
            ),
            block_size.alias("size"),
        )
        spans = materialize_as_parquet(_filter_shared_contexts(blocks), "stretches")
        max_length = math.ceil(max_length / _BLOCKS_PER_PASS)
    return spans


def _half_line_blocking_keys() -> Column:
    """Build four blocking keys per line. Any two lines one edit apart share at least one key."""
    keys = []
    for size in (F.col("length"), F.col("length") - 1):
        prefix_length = F.shiftright(size, 1)
        keys.append(F.xxhash64(size, F.lit("front"), F.left("line", prefix_length)))
        keys.append(
            F.xxhash64(
                size,
                F.lit("back"),
                F.substr("line", F.col("length") - size + prefix_length + 1),
            )
        )
    return F.array(*keys)


def _filter_shared_contexts(df: DataFrame) -> DataFrame:
    """Keep rows whose `context` occurs more than once."""
    return broadcast_or_salted_join(
        df,
        df.groupBy("context").count().where("count > 1").select("context"),
        "context",
    )


def _first_position_per_duplicate_key(df: DataFrame, key: str) -> DataFrame:
    """Return the earliest line position, as `earlier`, for each `key` value that occurs more than once."""
    groups = df.groupBy(key).agg(
        F.min("place").alias("earlier"), F.count("*").alias("n")
    )
    return groups.where("n > 1").drop("n")


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return (
        lines.select("place.*")
        .groupBy("doc_id")
        .agg(F.collect_set("line_no").alias("line_numbers"))
    )


def _join_remaining_lines(lines: Column, removed_indices: Column) -> Column:
    """Concatenate the remaining lines. Avoids index lookups, which could make Spark re-split the text for each line."""
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    tagged_indices = F.sort_array(
        F.concat(
            F.transform(removed_indices, lambda n: 2 * n),
            F.transform(retained_indices, lambda n: 2 * n + 1),
        )
    )
    return F.array_join(
        F.zip_with(
            lines,
            tagged_indices,
            lambda line, tagged_index: F.when(tagged_index % 2 == 1, line),
        ),
        "\n",
    )


def _line_position() -> Column:
    return F.struct("doc_id", "line_no").alias("place")
