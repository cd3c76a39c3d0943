"""Parquet tables that support atomic overwrites of the whole table or of individual partitions.

Spark's overwrite mode deletes before it writes, so a job that fails in between loses the table.
Here each write goes to a new folder and is committed by a small JSON manifest, created last, that
lists the folders in the new version:

    <location>/data/<write>/[part=<label>/]*.parquet
    <location>/versions/<number>.json

The manifest also records the processed batches, so data and progress are committed together. No
files are deleted; `unused_folders` lists what a retention job can remove. Concurrent writers are
not supported.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thriftwatt.errors import SourceError, require_text
from thriftwatt.storage.files import SharedPath, escape_glob

Progress = Mapping[str, int]
"""The last processed offset of each named source, for example `{"stream": 41}`."""

_PARTITION_COLUMN = "part"
# Between full snapshots, an append's manifest lists only its new folders, so manifests stay small
# for long-running streams.
_SNAPSHOT_INTERVAL = 256


@dataclass(frozen=True)
class DataFolder:
    """A folder of Parquet files for partition `part`, at `path` relative to the table location.

    `max_rows` is an upper bound on the row count, or 0 if the writer did not provide one.
    """

    path: str
    part: str = ""
    max_rows: int = 0


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: list[DataFolder] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A versioned table at `location`, with optional partitions that can be overwritten independently.

    Partition values come from a string column (letters, digits, `-`, `_`, `.`) derived from the row key.
    Reading before the first commit returns an empty DataFrame if `schema` was given, and raises otherwise.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str | None = None):
        self.spark = spark
        self._declared = schema
        self.location = require_text(location, "the table's location").rstrip("/")
        manifest_names = [
            name for name in self._path("versions").children() if name.endswith(".json")
        ]
        self._version = _Version()
        if manifest_names:
            self._version = self._load(int(manifest_names[-1].removesuffix(".json")))

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table does not exist yet."""
        return self._current().number

    @property
    def progress(self) -> Progress:
        """The committed offset of each source."""
        return self._current().progress

    def holds(self, progress: Progress) -> bool:
        """Return whether every offset in `progress` has already been committed."""
        committed = self.progress
        return all(
            source in committed and committed[source] >= offset
            for source, offset in progress.items()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given `partitions`. Later writes do not affect it."""
        return self.scan(self.folders(partitions))

    def replace(
        self,
        df: DataFrame,
        *,
        part: Column | None = None,
        only: Collection[str] | None = None,
        progress: Progress | None = None,
    ) -> None:
        """Overwrite the whole table, or the partitions listed in `only`, with `df`."""
        self.commit(df, replacing=self.folders(only), part=part, progress=progress)

    def append(self, df: DataFrame, *, progress: Progress | None = None) -> None:
        """Append `df` unless `progress` is already committed. An empty DataFrame adds no folder."""
        if not (progress and self.holds(progress)):
            self.commit(df, replacing=(), part=F.lit("appended"), progress=progress)

    def folders(self, partitions: Collection[str] | None = None) -> list[DataFolder]:
        """Return the data folders of the table, or of the given `partitions`, oldest first."""
        return [
            folder
            for folder in self._current().folders
            if partitions is None or folder.part in partitions
        ]

    def scan(self, folders: Collection[DataFolder]) -> DataFrame:
        """Read the given data `folders` of the table."""
        stored_schema = self._current().schema
        if stored_schema is None and self._declared is None:
            raise SourceError(f"no table has been stored at {self.location}")
        schema = (
            StructType.fromDDL(self._declared)
            if stored_schema is None
            else StructType.fromJson(stored_schema)
        )
        if not folders:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        return self.spark.read.schema(schema).parquet(
            *(escape_glob(f"{self.location}/{f.path}") for f in folders)
        )

    def commit(
        self,
        df: DataFrame,
        *,
        replacing: Collection[DataFolder],
        part: Column | None = None,
        max_rows: Mapping[str, int] | None = None,
        progress: Progress | None = None,
    ) -> None:
        """Write `df`, then commit a new version in which it replaces the folders in `replacing`."""
        base_version = self._current()
        removed_folders = set(replacing)
        write_path = f"data/{base_version.number + 1:08d}-{uuid.uuid4().hex}"
        if part is None:
            df.write.parquet(f"{self.location}/{write_path}")
            new_folders = [DataFolder(write_path)]
        else:
            df.select("*", part.alias(_PARTITION_COLUMN)).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(f"{self.location}/{write_path}")
            row_bounds = max_rows or {}
            new_folders = [
                DataFolder(path, name, row_bounds.get(name, 0))
                for name, path in self._parts_in(write_path).items()
            ]
        version = _Version(
            number=base_version.number + 1,
            schema=df.schema.jsonValue(),
            folders=[
                folder
                for folder in base_version.folders
                if folder not in removed_folders
            ]
            + new_folders,
            progress={**base_version.progress, **(progress or {})},
        )
        is_incremental = bool(
            base_version.folders
            and not removed_folders
            and version.number % _SNAPSHOT_INTERVAL
        )
        manifest = asdict(
            replace(version, folders=new_folders) if is_incremental else version
        ) | {"extends": is_incremental}
        self._note(version.number).create(json.dumps(manifest).encode())
        self._version = version

    def current_folders(self) -> list[str]:
        """Return the full paths from which any Parquet reader can load the same rows as `read`."""
        if not self.version:
            raise SourceError(f"no table has been stored at {self.location}")
        return [f"{self.location}/{folder.path}" for folder in self.folders()]

    def unused_folders(self) -> list[str]:
        """Return the folders left by superseded or interrupted writes. Do not call during a write."""
        active_paths = set(self.current_folders())
        write_paths = [f"data/{name}" for name in self._path("data").children()]
        all_paths = [
            f"{self.location}/{path}"
            for root in write_paths
            for path in self._parts_in(root).values() or [root]
        ]
        return [folder for folder in all_paths if folder not in active_paths]

    def _parts_in(self, write_path: str) -> dict[str, str]:
        folder_names = [
            name
            for name in self._path(write_path).children()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{write_path}/{name}"
            for name in folder_names
        }

    def _current(self) -> _Version:
        while self._note(self._version.number + 1).exists():
            self._version = self._load(self._version.number + 1)
        return self._version

    def _load(self, version: int) -> _Version:
        if version == self._version.number:
            return self._version
        manifest = json.loads(self._note(version).read_bytes())
        base_folders = (
            self._load(version - 1).folders if manifest.get("extends") else []
        )
        return _Version(
            version,
            manifest["schema"],
            base_folders + [DataFolder(**entry) for entry in manifest["folders"]],
            manifest["progress"],
        )

    def _note(self, version: int) -> SharedPath:
        return self._path(f"versions/{version:08d}.json")

    def _path(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{relative_path}")
