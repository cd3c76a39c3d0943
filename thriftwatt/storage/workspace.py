"""Working storage that outlives any executor: the folder named by `spark.checkpoint.dir`."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from thriftwatt.errors import SettingError, require_text
from thriftwatt.storage.files import SharedPath


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise SettingError(
                "spark.checkpoint.dir must name a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="thriftwatt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_unique_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty, uniquely named folder under the shared folder."""
    return _get_workspace_path(spark).new_subfolder(purpose)


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, purpose: str
) -> str:
    """Return `output_folder` if given, otherwise a new folder from `create_unique_folder`."""
    return (
        create_unique_folder(spark, purpose)
        if output_folder is None
        else require_text(output_folder, "the output folder")
    )


def scratch_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Like `create_unique_folder`, but for temporary files scoped to a `with` block."""
    return _get_workspace_path(spark).temporary_subfolder(purpose)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute the named `aggregates` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, *(c.alias(name) for name, c in aggregates.items()))
    )
    return checkpointed_df, observation.get


def materialize_as_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and read them back.

    Unlike caching, this survives executor loss and allows predicate pushdown and column pruning.
    """
    location = f"{create_unique_folder(rows.sparkSession, purpose)}/rows"
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor memory and disk for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_workspace_path(spark: SparkSession) -> SharedPath:
    return SharedPath(spark, f"{get_shared_folder(spark)}/thriftwatt")
