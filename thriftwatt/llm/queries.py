"""Queries that run the operators with production settings, as functions of `(spark, data_dir)`.

`data_dir` contains `<name>.parquet` for documents (doc_id, text, lang, source, n_chars), labels (doc_id,
toxic), benchmark (item_id, text) and pages (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thriftwatt.errors import require_text
from thriftwatt.llm.decontamination import measure_contamination
from thriftwatt.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from thriftwatt.llm.jaccard_join import cluster_near_duplicates
from thriftwatt.llm.licenses import scan_licenses
from thriftwatt.llm.line_dedup import remove_duplicate_lines
from thriftwatt.llm.packing import pack_pieces
from thriftwatt.llm.positional_index import PositionalIndex
from thriftwatt.llm.quality import flag_low_quality_documents
from thriftwatt.llm.substring_dedup import remove_repeated_passages
from thriftwatt.llm.tokens import tokenize_into_pieces
from thriftwatt.llm.toxicity import fit_toxicity, score_toxicity
from thriftwatt.llm.url_filter import classify_urls
from thriftwatt.sources.tables import read_table

TOXIC_FROM = 0.3
# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table without enforcing a declared schema."""
    return read_table(spark, data_dir, name, declared=False)


def get_default_tokenizer_path() -> str:
    """Return the path to the byte-level BPE vocabulary in `TOKENIZER_DIR`."""
    return os.path.join(
        require_text(os.environ.get("TOKENIZER_DIR"), "TOKENIZER_DIR"),
        "byte_bpe_50k.json",
    )


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% split held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file or get_default_tokenizer_path(),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest id in its connected component (five-word shingle Jaccard >= 0.75)."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).classes


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    return remove_duplicate_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word benchmark passages, and hash the matching item ids."""
    index = PositionalIndex.build(read_corpus_table(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained without held-out labels, flagging scores >= `TOXIC_FROM` as toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to `URL_RULES`. Pages that match no rule are allowed."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages whose markup identifies the main content."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_extractor(label_by_markup(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality signals and mark documents as kept if they pass both document-level and host-level checks."""
    flagged_docs = flag_low_quality_documents(
        read_corpus_table(spark, data_dir, "documents")
    )
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return flagged_docs.select(
        "doc_id", *signal_columns, "base_failed", "kept", "host", "host_failure_rate"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences declared in each document, with the most restrictive category and supporting sentences."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of repeated 35-word passages, returning per-document counts and a hash of the remaining words."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
