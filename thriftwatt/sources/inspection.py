"""Validate delivered files before loading them."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thriftwatt.functions.delimited import count_character, detect_delimiter
from thriftwatt.functions.parsing import evaluate_once
from thriftwatt.sources.deliveries import Deliveries, Field, FileReader


def delimiters(archive: DataFrame) -> DataFrame:
    """Count the semicolons and commas in each archived file's first line and detect its delimiter."""
    header = F.col("header")
    return (
        archive.groupBy("file_id")
        .agg(F.min_by("line_text", "line_no").alias("header"))
        .select(
            "file_id",
            count_character(header, ";").alias("n_semicolons"),
            count_character(header, ",").alias("n_commas"),
            detect_delimiter(header).alias("sep"),
        )
    )


class FileValidator:
    """Finds lines that would be skipped or silently produce nulls when loading `fields`."""

    def __init__(self, deliveries: Deliveries, fields: Sequence[Field]):
        self._fields = fields
        self._reader = FileReader(deliveries, fields)

    def rejected_lines(self) -> DataFrame:
        """Return each invalid raw line with its file and `reason`. A bad header is rejected with all its data lines."""
        text_cols = [(field, self._reader.text_of(field)) for field in self._fields]
        has_parse_error = reduce(
            or_,
            ((text != "") & field.parse(text).isNull() for field, text in text_cols),
        )
        reason = (
            F.when(F.size("missing") > 0, "bad_header")
            .when(F.size("fields") != F.col("width"), "wrong_width")
            .when(has_parse_error, "unreadable")
        )
        lines = self._reader.texts()
        lineage_cols = [
            name for name in ("file", "file_id", "line_no") if name in lines.columns
        ]
        rejected = lines.select(
            *lineage_cols, "line", evaluate_once(reason).alias("reason")
        ).where("reason IS NOT NULL")
        headers = self._reader.files().selectExpr(
            "file", "file_id", "bad_header AS line", "'bad_header' AS reason"
        )
        return rejected.unionByName(
            headers.where("line IS NOT NULL"), allowMissingColumns=True
        )

    def summary(self, rejected: DataFrame) -> DataFrame:
        """Count each file's data lines by validation result, using the stored output of `rejected_lines`."""
        line_counts = (
            self._reader.texts().groupBy("file").agg(F.count("*").alias("n_lines"))
        )
        error_counts = rejected.groupBy("file").agg(
            F.count_if(F.col("reason") == "wrong_width").alias("n_wrong_width"),
            F.count_if(F.col("reason") == "unreadable").alias("n_unreadable"),
        )
        return (
            self._reader.files()
            .withColumn("header_ok", F.size("missing") == 0)
            .join(line_counts, "file", "left")
            .join(error_counts, "file", "left")
            .fillna(0, subset=["n_lines", "n_wrong_width", "n_unreadable"])
            .selectExpr(
                "file_id",
                "header_ok",
                "n_lines",
                "if(header_ok, n_wrong_width, NULL) AS n_wrong_width",
                "if(header_ok, n_unreadable, NULL) AS n_unreadable",
                "if(header_ok, n_lines - n_wrong_width - n_unreadable, NULL) AS n_good",
            )
        )
