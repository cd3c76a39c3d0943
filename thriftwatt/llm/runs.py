"""Sequential stage execution with checkpoints, so an interrupted run loses only its current stage."""

import hashlib
import json
import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thriftwatt.llm.queries import read_corpus_table
from thriftwatt.sources.deliveries import list_files
from thriftwatt.sources.tables import table_location
from thriftwatt.storage.files import SharedPath, escape_glob
from thriftwatt.storage.workspace import resolve_output_folder

log = logging.getLogger(__name__)

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "labels", "benchmark")


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Iterable[tuple[str, Stage]],
    *,
    work_dir: str | None = None,
) -> DataFrame:
    """Apply the named `stages` to the documents, checkpointing each result to Parquet and logging its row count.

    Checkpoints are written to `work_dir`, which defaults to a new folder in the shared workspace. A stage
    is skipped if `work_dir` has a completed checkpoint for the same input files and upstream stages.
    Files are identified by path, size and modification time. Stages are identified by name only, so
    rename a stage when its code or settings change.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    checkpoint_dir = SharedPath(
        spark, resolve_output_folder(spark, work_dir, "pipeline")
    )
    lineage = [] if work_dir is None else _get_input_versions(spark, data_dir)
    for name, stage in stages:
        lineage.append(name)
        manifest_path = SharedPath(
            spark,
            f"{checkpoint_dir}/{name}-{hashlib.sha256(json.dumps(lineage).encode()).hexdigest()}.json",
        )
        if manifest_path.exists():
            log.info("Stage %s was finished by an earlier run", name)
        else:
            manifest_path.create(
                json.dumps(
                    _store(
                        stage(spark, docs, data_dir), checkpoint_dir.new_subfolder(name)
                    )
                ).encode()
            )
        manifest = json.loads(manifest_path.read_bytes())
        log.info(
            "Stage %s left %d rows at %s",
            name,
            manifest["n_rows"],
            manifest["location"],
        )
        docs = spark.read.parquet(escape_glob(manifest["location"]))
    return docs


def _store(df: DataFrame, output_dir: str) -> dict[str, str | int]:
    location = f"{output_dir}/rows"
    df.write.parquet(location)
    return {
        "location": location,
        "n_rows": df.sparkSession.read.parquet(escape_glob(location)).count(),
    }


def _get_input_versions(spark: SparkSession, data_dir: str) -> list[int | str]:
    """Return a checksum of each existing input table's file listing, without opening any files."""
    checksum = F.bit_xor(F.xxhash64("path", "n_bytes", "modified"))
    table_paths = [
        SharedPath(spark, table_location(data_dir, name)) for name in _INPUT_TABLES
    ]
    return [
        list_files(spark, str(path)).agg(checksum).first()[0]
        for path in table_paths
        if path.exists()
    ]
