"""Read delimited files with varying delimiters, column orders and extra columns.

Spark's CSV reader applies one delimiter and column order to a whole directory. This module parses each
file's header into one row of a small layout table and joins it to the lines. A single scan can then read
any number of layouts, and large files are still split across tasks.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thriftwatt.errors import SourceError, require_text
from thriftwatt.functions import delimited
from thriftwatt.functions.names import quote_identifier
from thriftwatt.functions.parsing import evaluate_once, long_integer
from thriftwatt.operators.skew import Lookup, join_lookup
from thriftwatt.sources.headers import find_headers

log = logging.getLogger(__name__)

SKIPPED_FILES_SCHEMA = "file string, file_id bigint, missing array<string>"

_LINE_READ_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}
# Lines never contain a line feed, so with it as delimiter and quote, the CSV reader only drops each header.
_DATA_LINE_READ_OPTIONS = _LINE_READ_OPTIONS | {
    "header": True,
    "sep": "\n",
    "quote": "\n",
    "maxColumns": 2,
}


@dataclass(frozen=True)
class Field:
    """A mapping from the source column `header` to the typed column `name`, converted by `parse`."""

    name: str
    header: str
    parse: Callable[[Column], Column]
    required: bool = True


@dataclass(frozen=True)
class Deliveries:
    """A set of files keyed by `file`, with one `headers` row per file and their non-blank `lines`.

    `headers` has `file`, `file_id` and `header`; `lines` has `file` and `line`. A header left in
    `lines` is identified by comparing `line_no` with `header_no`, or by matching `stray_header`.
    """

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, *locations: str) -> "Deliveries":
        """Load UTF-8 files from the given paths, directories or glob patterns. Headers are read eagerly."""
        paths = list(locations)
        file_col = F.col("_metadata.file_path").alias("file")
        files = list_files(spark, *paths)
        try:
            headers = find_headers(
                files, lambda: spark.read.options(**_LINE_READ_OPTIONS).text(paths)
            )
            data_lines = (
                spark.read.schema("line string")
                .options(**_DATA_LINE_READ_OPTIONS)
                .csv(paths)
            )
        except (PySparkException, Py4JJavaError) as error:
            raise SourceError(
                f"the files at {', '.join(paths)} cannot be read"
            ) from error
        # The CSV reader drops the first line even if it is only a byte-order mark, leaving the header in the data.
        stray_header = F.nullif("header", "first_line").alias("stray_header")
        headers = headers.select(
            "file",
            extract_file_id(F.col("file")).alias("file_id"),
            "header",
            stray_header,
        )
        return cls(
            headers,
            data_lines.where(delimited.has_content(F.col("line"))).select(
                file_col, "line"
            ),
        )

    @classmethod
    def in_archive(cls, archive: DataFrame) -> "Deliveries":
        """Load files from an archive table with `file_id`, `line_no` and `line_text` columns."""
        lines = archive.select(
            F.col("file_id").alias("file"), "line_no", F.col("line_text").alias("line")
        )
        has_content = delimited.has_content(F.col("line"))
        line_no = F.when(has_content, F.col("line_no"))
        headers = lines.groupBy("file").agg(
            F.min_by("line", line_no).alias("header"), F.min(line_no).alias("header_no")
        )
        return cls(
            headers.withColumn("file_id", F.col("file")), lines.where(has_content)
        )

    def column_names(self) -> DataFrame:
        """Return `headers` with the detected delimiter `sep` and the parsed column `names`."""
        header = delimited.strip_trailing_carriage_returns(F.col("header"))
        names = F.coalesce(delimited.parse_header(header, F.col("sep")), F.array())
        return self.headers.withColumn(
            "sep", delimited.detect_delimiter(F.col("header"))
        ).withColumn("names", names)

    def split_lines(self, layouts: DataFrame | Lookup) -> DataFrame:
        """Join each data line to its file's row in `layouts` and split it into `fields` on `sep`."""
        rows = join_lookup(self.lines, layouts, ["file"], "inner")
        if "line_no" in self.lines.columns:
            rows = rows.where(F.col("line_no") > F.col("header_no"))
        else:
            rows = rows.where("NOT line <=> stray_header")
        line = delimited.strip_trailing_carriage_returns(F.col("line"))
        return rows.withColumn("fields", delimited.split_fields(line, F.col("sep")))


class FileReader:
    """Reads the given `fields` from delivered files, regardless of each file's column order."""

    def __init__(self, deliveries: Deliveries, fields: Sequence[Field]):
        self._deliveries = deliveries
        self._fields = fields
        required_headers = F.array(
            *(F.lit(field.header) for field in fields if field.required)
        )
        layout_cols = {
            f"at_{i}": F.array_position("names", field.header).cast("int")
            for i, field in enumerate(fields)
        }
        layout_cols["width"] = F.size("names")
        layout_cols["missing"] = F.array_except(required_headers, "names")
        layout_cols["bad_header"] = F.when(
            F.size(layout_cols["missing"]) > 0, F.col("header")
        )
        self._layouts = Lookup.of(
            deliveries.column_names().withColumns(layout_cols).drop("header", "names")
        )

    @classmethod
    def at(
        cls, spark: SparkSession, locations: Sequence[str], fields: Sequence[Field]
    ) -> "FileReader":
        """Create a reader for the files at `locations`."""
        return cls(Deliveries.at(spark, *locations), fields)

    def files(self) -> DataFrame:
        """Return each `file` with its `file_id`, `sep`, `missing` required columns and `bad_header` (null if valid)."""
        return self._layouts.rows.select(
            "file", "file_id", "sep", "missing", "bad_header"
        )

    def skipped(self) -> DataFrame:
        """Return the files that `rows` skips for missing required columns, with schema `SKIPPED_FILES_SCHEMA`."""
        return (
            self.files()
            .where(F.size("missing") > 0)
            .select("file", "file_id", "missing")
        )

    def texts(self) -> DataFrame:
        """Return the data lines of all files, with the raw `line` and a string column per field (see `text_of`)."""
        text_cols = {
            f"text_{i}": F.get("fields", F.col(f"at_{i}") - 1)
            for i in range(len(self._fields))
        }
        return (
            self._deliveries.split_lines(self._layouts)
            .withColumns(text_cols)
            .withColumns({name: delimited.unquote(F.col(name)) for name in text_cols})
        )

    def text_of(self, field: Field) -> Column:
        """Return the `texts` column with the field's unquoted value, which is null if absent from the line."""
        return F.col(f"text_{self._fields.index(field)}")

    def rows(self) -> DataFrame:
        """Return one typed row per data line from the files that have all required columns.

        Missing, empty and unparseable fields become null. Extra fields are ignored.
        """
        typed_cols = [
            field.parse(self.text_of(field)).alias(field.name) for field in self._fields
        ]
        return self.texts().where(F.size("missing") == 0).select("file_id", *typed_cols)

    def complete_rows(self) -> DataFrame:
        """Return the `rows` in which every field parses to a non-null value."""
        rows = (
            self.rows()
            .select(evaluate_once(F.struct("*")).alias("row"))
            .select("row.*")
        )
        return rows.dropna(
            subset=[quote_identifier(field.name) for field in self._fields]
        )

    def report_skipped(self, report_location: str, max_logged: int = 100) -> None:
        """Log up to `max_logged` skipped files, the total count and where the caller stored the full list."""
        sample = self.skipped().orderBy("file").take(max_logged)
        for row in sample:
            log.warning(
                "Skipped %s: no column %s", row.file, ", ".join(map(repr, row.missing))
            )
        if sample:
            n_skipped = (
                len(sample) if len(sample) < max_logged else self.skipped().count()
            )
            log.warning(
                "Skipped %d files in all; they are listed at %s",
                n_skipped,
                report_location,
            )


def list_files(spark: SparkSession, *locations: str) -> DataFrame:
    """List the files at `locations` without opening them, as `file`, `file_id`, `path`, `n_bytes` and `modified`."""
    paths = [require_text(location, "the files' location") for location in locations]
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
    except (PySparkException, Py4JJavaError) as error:
        raise SourceError(f"the files at {', '.join(paths)} cannot be read") from error
    files = files.selectExpr(
        "_metadata.file_path AS file",
        "path",
        "length AS n_bytes",
        "modificationTime AS modified",
    )
    return files.withColumn("file_id", extract_file_id(F.col("file")))


def extract_file_id(path: Column) -> Column:
    """Extract the ID from a `file_id=<n>` directory in the path, falling back to the last number in the file name."""
    id_from_dir = F.regexp_extract(path, r".*/file_id=(-?\d+)/", 1)
    id_from_name = F.regexp_extract(
        F.regexp_replace(path, "%..", "_"), r"/[^/.]*?(\d+)[^/.\d]*(?:\.[^/]*)?\z", 1
    )
    return F.coalesce(long_integer(id_from_dir), long_integer(id_from_name))
