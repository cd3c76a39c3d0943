"""A stored table with one row per key, maintained by batch upserts.

A merge reads and rewrites only the partitions that the batch touches. However, late rows keep arriving
in old partitions for months, and rewriting terabytes for a few rows is wasteful. When a partition is
much larger than its incoming rows, those rows are written to a separate delta folder instead. Deltas
are merged on read and compacted by a later merge once enough rows have accumulated.
"""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from thriftwatt.limits import rows_per_task
from thriftwatt.operators.skew import KeyDistribution, gathered, compute_salt_factors
from thriftwatt.storage.stored_table import DataFolder, Progress, StoredTable

# A merge rewrites an existing folder unless its ratio of stored to incoming rows exceeds this threshold.
_REWRITE_RATIO = 8


class MergedTable:
    """A table at `location`, partitioned by the expression `part`, which must depend only on the row key.

    `combine` reduces rows to one per key and preserves the schema. Like sum or max, it must support partial
    aggregation: combining partial results must give the same output as combining all rows at once.

    If `gather_by` lists the key columns, large inputs are repartitioned by key (see `gathered`) before combining.
    Only the batch is counted for this: a stored folder has one row per key and a recorded row count upper bound.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        *,
        part: Column,
        combine: Callable[[DataFrame], DataFrame],
        gather_by: Sequence[str] = (),
    ):
        self.stored = StoredTable(spark, location, schema)
        self.part = part
        self._aggregate = combine
        self._gather_by = gather_by

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current row for each key, optionally limited to the given `partitions`."""
        folders = self.stored.folders(partitions)
        unmerged = _find_unmerged_folders(folders)
        compacted_df = self.stored.scan(
            [folder for folder in folders if folder not in unmerged]
        )
        max_rows = sum(folder.max_rows for folder in unmerged)
        return (
            compacted_df.unionByName(
                self._combine(self.stored.scan(unmerged), max_rows)
            )
            if unmerged
            else compacted_df
        )

    def rows_by_part(self, batch: DataFrame) -> dict[str, int]:
        """Count the rows of `batch` per partition. If `gather_by` is set, also detect skewed keys."""
        if self._gather_by:
            return KeyDistribution(batch, self._gather_by, self.part)
        return dict(batch.groupBy(self.part).count().collect())

    def merge(
        self,
        batch: DataFrame,
        *,
        progress: Progress | None = None,
        rows_by_part: Mapping[str, int] | None = None,
    ) -> None:
        """Upsert `batch`, unless `progress` shows that it was already committed.

        Pass precomputed `rows_by_part` counts to avoid an extra scan of the batch.
        """
        if progress and self.stored.holds(progress):
            return
        counts = self.rows_by_part(batch) if rows_by_part is None else rows_by_part
        batch = self._uncrowded(batch, counts)
        max_rows = dict(counts)
        task_row_limit = rows_per_task(batch.sparkSession)
        folders_to_rewrite = []
        for part in max_rows:
            for folder in reversed(self.stored.folders([part])):
                if folder.max_rows > _REWRITE_RATIO * max(
                    max_rows[part], task_row_limit
                ):
                    break
                folders_to_rewrite.append(folder)
                max_rows[part] += folder.max_rows
        df = (
            self.stored.scan(folders_to_rewrite).unionByName(batch)
            if folders_to_rewrite
            else batch
        )
        self._store(df, folders_to_rewrite, max_rows, progress)

    def replace(self, df: DataFrame, *, progress: Progress | None = None) -> None:
        """Atomically overwrite the table with `df`, reduced to one row per key."""
        counts = self.rows_by_part(df)
        self._store(
            self._uncrowded(df, counts), self.stored.folders(), counts, progress
        )

    def settle(self) -> None:
        """Compact partitions that have delta folders, so that external readers see one row per key."""
        unmerged = _find_unmerged_folders(self.stored.folders())
        max_rows = Counter()
        for folder in unmerged:
            max_rows[folder.part] += folder.max_rows
        if unmerged:
            self._store(self.stored.scan(unmerged), unmerged, max_rows, None)

    def _uncrowded(self, batch: DataFrame, counts: Mapping[str, int]) -> DataFrame:
        """Pre-aggregate the skewed keys in `batch`, so that no single task receives all their rows."""
        if not self._gather_by:
            return batch
        salt_factor = (
            counts.slices
            if isinstance(counts, KeyDistribution)
            else compute_salt_factors(batch, self._gather_by)
        )
        if salt_factor is None:
            return batch
        return batch.where(salt_factor == 1).unionByName(
            self._aggregate(batch.where(salt_factor > 1))
        )

    def _combine(self, df: DataFrame, max_rows: int | None = None) -> DataFrame:
        if not self._gather_by:
            return self._aggregate(df)
        return gathered(df, self._gather_by, self._aggregate, max_rows=max_rows)

    def _store(
        self,
        df: DataFrame,
        replacing: list[DataFolder],
        max_rows: Mapping[str, int],
        progress: Progress | None,
    ) -> None:
        combined_df = self._combine(df, sum(max_rows.values()))
        # Rebalance so tasks do not each write a file to every partition. Only AQE can re-split large partitions.
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            combined_df = (
                combined_df.withColumn("_part", self.part)
                .hint("rebalance", "_part")
                .drop("_part")
            )
        self.stored.commit(
            combined_df,
            replacing=replacing,
            part=self.part,
            max_rows=max_rows,
            progress=progress,
        )


def _find_unmerged_folders(folders: list[DataFolder]) -> list[DataFolder]:
    folder_counts = Counter(folder.part for folder in folders)
    return [folder for folder in folders if folder_counts[folder.part] > 1]
