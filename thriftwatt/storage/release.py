"""Publish results as plain CSV files for consumers that do not use this library.

    <location>/files/<release>/rows/part=<label>/*.csv
    <location>/files/<release>/inputs/*.csv
    <location>/manifests/<number>.csv

The highest-numbered manifest lists the current data files, relative to the location, with their row
counts. It is written last, so an interrupted run is never visible to readers. No files are deleted.
"""

import csv
import io
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thriftwatt.errors import SourceError, require_text
from thriftwatt.storage.files import SharedPath, escape_glob

# RFC 4180 quoting, with leading and trailing whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Release:
    """A versioned CSV dataset at `location` with the given `schema`. Null strings are read back as empty."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self._spark = spark
        self._schema = schema
        self.location = require_text(location, "the release's location").rstrip("/")

    def publish(
        self, df: DataFrame, partition_col: Column, inputs_df: DataFrame
    ) -> str:
        """Publish `df` as the new release, partitioned by `partition_col`. Return the output path of `inputs_df`."""
        version = self._latest() + 1
        folder = f"files/{version:08d}-{uuid.uuid4().hex}"
        inputs_df.write.options(**_CSV_OPTIONS).csv(f"{self.location}/{folder}/inputs")
        partitioned_df = df.withColumn("part", partition_col).hint("rebalance", "part")
        partitioned_df.write.options(**_CSV_OPTIONS).partitionBy("part").csv(
            f"{self.location}/{folder}/rows"
        )

        relative_path = F.concat(
            F.lit(f"{folder}/rows/"), F.substring_index("_metadata.file_path", "/", -2)
        )
        row_counts = (
            self._scan([f"{folder}/rows"]).groupBy(relative_path).count().collect()
        )
        manifest = io.StringIO()
        csv.writer(manifest, lineterminator="\n").writerows(
            [("file", "n_rows"), *sorted(row_counts)]
        )
        self._manifest(version).create(manifest.getvalue().encode())
        return f"{self.location}/{folder}/inputs"

    def files(self) -> dict[str, int]:
        """Return the row count of each file in the current manifest."""
        if not (version := self._latest()):
            raise SourceError(f"nothing has been released at {self.location}")
        entries = csv.DictReader(
            io.StringIO(self._manifest(version).read_bytes().decode())
        )
        return {entry["file"]: int(entry["n_rows"]) for entry in entries}

    def read(self) -> DataFrame:
        """Read the files listed in the current manifest."""
        return self._scan(list(self.files())).fillna("")

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self._spark.read.schema(self._schema).options(
            **_CSV_OPTIONS, multiLine=True
        )
        return reader.csv([escape_glob(f"{self.location}/{path}") for path in paths])

    def _latest(self) -> int:
        file_names = SharedPath(self._spark, f"{self.location}/manifests").children()
        return max(
            (
                int(name.removesuffix(".csv"))
                for name in file_names
                if name.endswith(".csv")
            ),
            default=0,
        )

    def _manifest(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self.location}/manifests/{version:08d}.csv")
