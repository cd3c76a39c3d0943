"""Helpers for running NumPy and Arrow code in Spark tasks, on batches of bounded size."""

import ctypes
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thriftwatt.storage.files import SharedPath
from thriftwatt.storage.workspace import create_unique_folder

# One list, NumPy array or Arrow array for each field of a schema.
type Columns = Sequence[Any]

# Keep slices small: intermediate arrays use about 20 times the memory of the input text.
_SLICE_BYTES = 3 * 2**20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "thriftwatt-tasks.zip"


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch of `df` and return everything it yields as a DataFrame."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(batches):
        for batch in batches:
            for columns in func(batch):
                yield _to_record_batch(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    text: str = "text",
) -> DataFrame:
    """Apply `func` to slices of `df` holding a few megabytes of the `text` column. A single text is never split."""
    return map_batches(df, lambda batch: map(func, _slice_batch(batch, text)), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group `df` by `keys` and apply `func` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_group(group):
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def _slice_batch(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch[text]).fill_null(0).to_numpy()
    _, starts, lengths = np.unique(
        (np.cumsum(sizes) - sizes) // _SLICE_BYTES,
        return_index=True,
        return_counts=True,
    )
    return map(batch.slice, starts, lengths)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    _ship_library(spark)
    # Lower Spark's 64 MB default: each batch is buffered several times off-heap, in both the JVM and Python.
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_SLICE_BYTES))
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip archive so executors can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    archive_path = f"{create_unique_folder(spark, 'code')}/{_ARCHIVE_NAME}"
    SharedPath(spark, archive_path).create(buffer.getvalue())
    sc.addPyFile(archive_path)
