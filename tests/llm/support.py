"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_df
from thriftwatt.limits import MAX_BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from thriftwatt.llm.parcels import ENTRIES_PER_TASK_KEY

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Force small corpora through the large-scale code paths: no broadcast, salted keys, many shards and pages.
LARGE_SCALE_CONF = {
    MAX_BROADCAST_BYTES_KEY: 0,
    ROWS_PER_TASK_KEY: 50,
    ENTRIES_PER_TASK_KEY: 2000,
    "spark.sql.shuffle.partitions": 2,
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "É\u00a0é\u2028\x1f🔌\x00z",
    "\n\n",
    "A b",
    "a  B",
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row count lines line place page hash score rejected n_lines length piece _salt class_id `odd.name`".split()


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words. Separate calls are unlikely to share an n-gram unless `vocab_size` is small."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from `texts`, with ids starting at 0 and `CONFLICTING_COLUMNS` added."""
    return add_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", enumerate(texts))
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CONFLICTING_COLUMNS`."""
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def add_duplicates_and_null_ids(docs: DataFrame) -> DataFrame:
    """Append some exact duplicate rows and some copies with a null `doc_id`."""
    return docs.union(docs.where("doc_id % 3 = 0")).union(
        docs.where("doc_id < 9").withColumn("doc_id", F.lit(None))
    )


def write_corpus(
    data_dir: Path, texts: Iterable[str | None] = (), **tables: Iterable[tuple]
) -> str:
    """Write all `TABLES` to `data_dir` as Parquet, with `texts` as the documents. Other tables default to empty."""
    tables["documents"] = [
        (n, text, "en", f"host{n % 3}", len(text or "")) for n, text in enumerate(texts)
    ]
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def load_sample_texts(data_dir: str) -> dict[int, str | None]:
    """Load the document texts in `data_dir`, keyed by `doc_id`."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
