"""Restore delivered files from an archive table of lines (`file_id`, `line_no`, `line_text`)."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thriftwatt.functions.delimited import has_content
from thriftwatt.limits import target_rows_per_partition
from thriftwatt.storage.workspace import scratch_folder


def restore_files(archive: DataFrame, location: str) -> None:
    """Append the archived files to `location`, partitioned as `file_id=<n>`.

    Files that exceed the target partition size are split into chunks, `file_id=<n>/piece=<k>`, each
    starting with the header. Loading the chunks returns the same rows as loading the original file.
    """
    n_lines, max_line_no = archive.agg(F.count("*"), F.max("line_no")).first()
    chunk_size = target_rows_per_partition(archive.sparkSession, n_lines)
    if n_lines and max_line_no > chunk_size:
        lines = _split_into_chunks(archive, chunk_size)
        partition_cols = ["file_id", "piece"]
    else:
        lines, partition_cols = archive, ["file_id"]
    (
        lines.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, F.asc_nulls_first("line_no"))
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(location)
    )


@contextmanager
def restored(archive: DataFrame) -> Iterator[str]:
    """Restore the archived files to a temporary shared directory, yield its path and delete it on exit."""
    with scratch_folder(archive.sparkSession, "deliveries") as location:
        restore_files(archive, location)
        yield location


def _split_into_chunks(archive: DataFrame, chunk_size: int) -> DataFrame:
    """Assign each line a chunk number (`piece`) and repeat the header, with a null `line_no`, in later chunks."""
    lines = archive.withColumn("piece", F.expr(f"line_no DIV {chunk_size}"))
    file_window = Window.partitionBy("file_id").orderBy("piece")
    repeated_headers = (
        lines.where(has_content(F.col("line_text")))
        .groupBy("file_id", "piece")
        .agg(F.min_by("line_text", "line_no").alias("line_text"))
        .withColumns(
            {
                "line_text": F.first("line_text").over(file_window),
                "rank": F.row_number().over(file_window),
            }
        )
        .where(F.col("rank") > 1)
        .drop("rank")
    )
    return lines.unionByName(repeated_headers, allowMissingColumns=True)
