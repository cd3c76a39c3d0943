"""Pipeline stages that turn raw documents into packed training sequences.

Each stage is a function of `(spark, docs, data_dir)`. All but the last preserve the columns of `docs`.
Edge cases are documented per stage; empty input always returns no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thriftwatt.llm.corpus import (
    wrap_rows_in_struct,
    deduplicate_by_id,
    exclude_documents,
)
from thriftwatt.llm.decontamination import measure_contamination
from thriftwatt.llm.jaccard_join import cluster_near_duplicates
from thriftwatt.llm.line_dedup import remove_duplicate_lines
from thriftwatt.llm.packing import pack_pieces
from thriftwatt.llm.positional_index import PositionalIndex
from thriftwatt.llm.queries import (
    TOXIC_FROM,
    read_corpus_table,
    get_default_tokenizer_path,
    read_training_labels,
)
from thriftwatt.llm.tokens import tokenize_into_pieces
from thriftwatt.llm.toxicity import fit_toxicity, score_toxicity
from thriftwatt.storage.workspace import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `data_dir`.

    Null and empty texts are kept. Ids are handled as in `corpus.deduplicate_by_id`.
    """
    model = fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir),
    )
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, score_toxicity(docs, model).where(F.col("score") >= TOXIC_FROM)
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank as a result.

    Texts that were already null or blank are kept. n_chars, if present, is recomputed for changed texts.
    Ids are handled as in `corpus.deduplicate_by_id`.
    """
    rows = wrap_rows_in_struct(docs).select(
        "doc_id", "row.text", F.col("row").withField("text", F.lit("")).alias("rest")
    )
    cleaned = remove_duplicate_lines(rows)
    is_changed = F.col("n_removed_lines") > 0
    row = F.col("rest").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_changed, length).otherwise(F.col("rest.n_chars"))
        )
    return (
        cleaned.where(~is_changed | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest doc_id in each near-duplicate cluster.

    Texts without words never match and are kept. Ids are handled as in `corpus.deduplicate_by_id`.
    """
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, cluster_near_duplicates(docs).classes.where("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `data_dir`.

    Texts without words are kept. Ids are handled as in `corpus.deduplicate_by_id`.
    """
    docs = deduplicate_by_id(docs)
    with scratch_folder(spark, "index") as location:
        overlap = measure_contamination(
            PositionalIndex.build(docs, location),
            read_corpus_table(spark, data_dir, "benchmark"),
        )
        return exclude_documents(docs, overlap.where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning each piece's token ids and position.

    A null or empty text yields only the end token. Ids are handled as in `corpus.deduplicate_by_id`.
    """
    pieces = pack_pieces(tokenize_into_pieces(docs, get_default_tokenizer_path()))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )
