"""Read the header of each delivered file without scanning its data.

The header is the first line with content other than whitespace and byte-order marks. Tasks open the files
directly and stop at that line. A scan is only needed for file systems or codecs that only Spark can read.
"""

import io
import posixpath
from collections.abc import Callable, Collection, Iterator
from functools import cache
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thriftwatt.functions.delimited import has_content
from thriftwatt.storage.workspace import checkpoint, checkpoint_with_metrics

DIRECT_SCHEMES_KEY = "spark.thriftwatt.directSchemes"

_HEADERS_SCHEMA = "file string, first_line string, header string, is_read boolean"


def find_headers(files: DataFrame, scan: Callable[[], DataFrame]) -> DataFrame:
    """Return each `file` with its `header` (null if absent) and its first non-blank line, `first_line`.

    The two differ only if a line of byte-order marks comes first. The fallback `scan` reads all lines as a text source.
    """
    spark = files.sparkSession
    schemes = spark.conf.get(DIRECT_SCHEMES_KEY, "file,hdfs").split(",")
    headers = (
        files.select("file")
        .coalesce(spark.sparkContext.defaultParallelism)
        .mapInArrow(_reader(schemes), _HEADERS_SCHEMA)
    )
    headers, metrics = checkpoint_with_metrics(
        headers, n_unread=F.count_if(~F.col("is_read"))
    )
    if not metrics["n_unread"]:
        return headers.drop("is_read")
    scanned = (
        headers.where("NOT is_read")
        .select("file")
        .join(_extract_headers_from_lines(scan()), "file", "left")
    )
    return checkpoint(headers.where("is_read").drop("is_read").unionByName(scanned))


def _extract_headers_from_lines(lines: DataFrame) -> DataFrame:
    first_block = lines.where(
        (F.col("_metadata.file_block_start") == 0)
        & F.col("value").rlike(r"[^\x00-\x20]")
    )
    numbered = first_block.selectExpr(
        "_metadata.file_path AS file", "value", "monotonically_increasing_id() AS place"
    )
    header = F.min_by("value", F.when(has_content(F.col("value")), F.col("place")))
    return numbered.groupBy("file").agg(
        F.min_by("value", "place").alias("first_line"), header.alias("header")
    )


def _reader(
    schemes: Collection[str],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` header reader as a closure, so executors do not need this library installed."""
    blank_chars = "".join(map(chr, range(ord(" ") + 1)))
    codecs = {".gz": "gzip", ".bz2": "bz2"}
    hadoop_only_extensions = (
        ".deflate",
        ".gzip",
        ".lz4",
        ".lzo",
        ".snappy",
        ".zst",
        ".zstd",
    )

    def read_header(stream: pa.NativeFile) -> tuple[str | None, str | None]:
        first_line = None
        for line in io.TextIOWrapper(
            io.BufferedReader(stream), "utf-8-sig", "replace", newline="\n"
        ):
            line = line.removesuffix("\n")
            first_line = first_line or (line if line.strip(blank_chars) else None)
            if line.strip(blank_chars + "\ufeff"):
                return first_line, line
        return first_line, None

    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_filesystem = cache(pyarrow.fs.FileSystem.from_uri)

        def build_header_row(file_uri: str) -> tuple:
            scheme, authority, path, *_ = urlsplit(file_uri)
            if scheme not in schemes or path.lower().endswith(hadoop_only_extensions):
                return file_uri, None, None, False
            try:
                filesystem, root = get_filesystem(
                    f"{scheme.replace('s3a', 's3')}://{authority}/"
                )
                codec = codecs.get(posixpath.splitext(path)[1].lower())
                with filesystem.open_input_stream(
                    root.rstrip("/") + unquote(path), codec
                ) as stream:
                    return file_uri, *read_header(stream), True
            except (OSError, pa.ArrowException):
                return file_uri, None, None, False

        row_type = pa.struct(
            dict.fromkeys(("file", "first_line", "header"), pa.string())
            | {"is_read": pa.bool_()}
        )
        for batch in batches:
            yield pa.RecordBatch.from_struct_array(
                pa.array(map(build_header_row, batch["file"].to_pylist()), row_type)
            )

    return read_headers
