"""Incremental batch updates for stored tables.

Each job can be interrupted at any point and safely rerun with the same arguments. Tables are
partitioned by period, and a batch updates only the partitions it has rows for.
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Collection
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from thriftwatt.errors import require_positive
from thriftwatt.functions.parsing import utc_literal
from thriftwatt.functions.weeks import quarter_label, week_block_label, year_label
from thriftwatt.operators.regional import WEEK_KEY
from thriftwatt.operators.sequences import greatest_per_key
from thriftwatt.operators.weather import merge_subtotals, aggregate_by_week_label
from thriftwatt.sources.deliveries import FileReader, list_files
from thriftwatt.sources.feeds import REGIONAL_FIELDS, ZONE_FIELD
from thriftwatt.sources.tables import SCHEMAS
from thriftwatt.storage.files import escape_glob
from thriftwatt.storage.merged_table import MergedTable
from thriftwatt.storage.stored_table import Progress, StoredTable
from thriftwatt.storage.workspace import (
    cached,
    checkpoint,
    checkpoint_with_metrics,
    scratch_folder,
)

log = logging.getLogger(__name__)

SEGMENT_KEY = ("zone_id", "segment_client", "date_fin")
REGIONAL_KEY = ("zone_id", "annee", "week", "categorie")


class SegmentStore:
    """Stores the latest record for each zone, segment and date under `location`.

    Records are ranked by publication time, with ties broken by the highest measures and week number,
    so merges are idempotent and order-independent. Rows with a null key are quarantined.
    """

    def __init__(self, spark: SparkSession, location: str):
        schema = SCHEMAS["segment_weeks"]
        quarter = quarter_label("date_fin")
        self.figures = MergedTable(
            spark, f"{location}/figures", schema, part=quarter, combine=self._winners
        )
        self.quarantine = StoredTable(spark, f"{location}/quarantine", schema)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert rows in one batch per publication year, skipping batches that are already merged.

        Batches are identified by a checksum of their rows, so different rows for the same year are still merged.
        One scan computes all checksums, and a second stages the pending batches, partitioned by year.
        """
        has_null_key = _any_null(SEGMENT_KEY)
        columns = self.quarantine.read().columns
        df = updates_df.select(
            *columns, year_label(F.year("published_at")).alias("year")
        )
        pending = self._pending_batches(df, columns)
        if not pending:
            return
        with scratch_folder(updates_df.sparkSession, "batches") as staging_dir:
            df.where(F.col("year").isin(list(pending))).write.partitionBy(
                "year"
            ).parquet(f"{staging_dir}/rows")
            staged_df = updates_df.sparkSession.read.schema(df.schema).parquet(
                f"{staging_dir}/rows"
            )
            self._quarantine(staged_df.where(has_null_key).drop("year"), years=pending)
            for year, (progress, row_counts) in pending.items():
                batch_df = staged_df.where(
                    (F.col("year") == year) & ~has_null_key
                ).drop("year")
                n_null_keys = row_counts.pop(None, 0)
                self.figures.merge(batch_df, progress=progress, rows_by_part=row_counts)
                log.info(
                    "Merged the year %s: %d rows, and quarantined %d",
                    year,
                    sum(row_counts.values()),
                    n_null_keys,
                )

    def _pending_batches(
        self, df: DataFrame, columns: list[str]
    ) -> dict[str, tuple[Progress, dict]]:
        """Map each pending year to its progress marker and partition row counts (null-key rows under `None`)."""
        # xxhash64 skips nulls, so also hash null flags to distinguish which columns are null.
        row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")
        partition = F.when(~_any_null(SEGMENT_KEY), self.figures.part).alias("part")
        stats_df = df.groupBy("year", partition).agg(
            F.count("*").alias("n_rows"), F.sum(row_hash).alias("checksum")
        )
        checksums, counts = Counter(), defaultdict(dict)
        for row in stats_df.collect():
            checksums[row.year] += int(row.checksum)
            counts[row.year][row.part] = row.n_rows
        markers = {
            year: {f"{year}:{sum(counts[year].values())}:{checksums[year]:x}": 1}
            for year in sorted(counts)
        }
        return {
            year: (marker, counts[year])
            for year, marker in markers.items()
            if not self.figures.stored.holds(marker)
        }

    def _quarantine(self, null_key_df: DataFrame, years: Collection[str]) -> None:
        """Quarantine each row up to its highest count in any one delivery, regardless of replays or order."""
        new_df = null_key_df.exceptAll(self.quarantine.read(years))
        self.quarantine.commit(
            new_df, replacing=(), part=year_label(F.year("published_at"))
        )

    @staticmethod
    def _winners(df: DataFrame) -> DataFrame:
        measures = ("conso_lissee_tr_ref", "conso_lissee_tn_ref")
        latest_df = greatest_per_key(
            df, SEGMENT_KEY, ["published_at", *measures, "week"]
        )
        return latest_df.select(*SEGMENT_KEY, "week", *measures, "published_at")


class RegionalStore:
    """Stores the latest version of each regional record under `location`, with a ledger of processed files.

    Versions are ordered by the ID in the file name (see `deliveries.extract_file_id`). Files are
    identified by path, so a corrected file must be delivered under a new name.
    """

    _FIGURES = "zone_id bigint, annee int, week int, categorie string, file_id bigint, valeur double, region string"
    _LEDGER = "file string, file_id bigint, status string, missing array<string>"

    def __init__(self, spark: SparkSession, location: str):
        deduplicate = partial(
            greatest_per_key,
            keys=REGIONAL_KEY,
            precedence=["file_id", "valeur", "region"],
        )
        partition = week_block_label("annee", "week")
        self._spark = spark
        self.figures = MergedTable(
            spark,
            f"{location}/figures",
            self._FIGURES,
            part=partition,
            combine=deduplicate,
        )
        self.quarantine = StoredTable(spark, f"{location}/quarantine", self._FIGURES)
        self.ledger = StoredTable(spark, f"{location}/ledger", self._LEDGER)

    def merge_new_files(self, input_path: str, *, files_per_batch: int = 10_000) -> int:
        """Merge the files at `input_path` that are not yet in the ledger and return the number processed."""
        require_positive(files_per_batch=files_per_batch)
        files_df = list_files(self._spark, input_path)
        n_files = 0
        while True:
            pending_df = files_df.join(self.ledger.read(), "file", "left_anti")
            batch_df = checkpoint(
                pending_df.orderBy("file_id", "file").limit(files_per_batch)
            )
            paths = [escape_glob(file.path) for file in batch_df.collect()]
            if paths:
                self._merge(
                    batch_df,
                    FileReader.at(self._spark, paths, (ZONE_FIELD, *REGIONAL_FIELDS)),
                )
            n_files += len(paths)
            if len(paths) < files_per_batch:
                return n_files

    def _merge(self, files_df: DataFrame, reader: FileReader) -> None:
        """Merge one batch of files. The ledger is written last; retrying before that point is idempotent."""
        reader.report_skipped(self.ledger.location)
        has_null_key = _any_null(REGIONAL_KEY)
        batch_name = f"batch-{self.ledger.version + 1}"
        with cached(reader.rows()) as df:
            self.quarantine.replace(
                df.where(has_null_key), part=F.lit(batch_name), only=[batch_name]
            )
            self.figures.merge(df.where(~has_null_key))
        status = F.when(F.size("missing") == 0, "merged").otherwise("skipped")
        entries_df = files_df.join(reader.files().drop("file_id"), "file", "left")
        self.ledger.append(
            entries_df.select("file", "file_id", status.alias("status"), "missing")
        )


class WeeklyWeatherStore:
    """Stores temperature sums and counts per region, calendar year and ISO week at `location`.

    Late-arriving readings are added to their week's aggregates without reprocessing earlier readings.
    """

    _SUMS = (
        "region string, annee int, week int, n_obs bigint, temp_sum double, temp_moy double, temp_min double, "
        "first_received timestamp_ntz, last_received timestamp_ntz"
    )
    _FILE = ("file", "n_bytes", "modified")
    _LEDGER = (
        "file string, n_bytes bigint, modified timestamp, taken_before timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._sums = MergedTable(
            spark,
            location,
            self._SUMS,
            part=year_label(F.col("annee")),
            combine=self._added_up,
        )
        self._ledgers = StoredTable(spark, f"{location}/ledgers", self._LEDGER)

    def read(self) -> DataFrame:
        """Return the weekly aggregates, including `n_obs`, `temp_moy`, `first_received` and `last_received`."""
        return self._sums.read()

    def refresh(
        self,
        input_path: str,
        received_before: datetime = datetime.max,
        *,
        files_per_batch: int = 10_000,
    ) -> None:
        """Add unprocessed readings from the Parquet files at `input_path`, up to an optional UTC cutoff.

        A ledger tracks a high-water mark per file, so fully processed files are not reopened and new
        files are included however old their readings are. If a processed file has been modified or
        deleted, the table is rebuilt.
        """
        require_positive(files_per_batch=files_per_batch)
        files_df = list_files(self._spark, input_path).select(*self._FILE, "path")
        while (
            self._take_files(files_df, utc_literal(received_before), files_per_batch)
            == files_per_batch
        ):
            pass

    def _take_files(self, files_df: DataFrame, cutoff: Column, max_files: int) -> int:
        current_version = str(self._sums.stored.progress.get("ledger", 0))
        state_df = files_df.join(
            self._ledgers.read([current_version]), list(self._FILE), "full"
        )
        state_df, metrics = checkpoint_with_metrics(
            state_df, n_outdated=F.count_if(F.isnull("path"))
        )
        watermark = F.col("taken_before")
        if metrics["n_outdated"]:
            log.warning(
                "Rebuilding the weekly weather: %d of its files have changed or gone",
                metrics["n_outdated"],
            )
            state_df = state_df.dropna(subset="path").withColumn(
                "taken_before", F.lit(None).cast("timestamp_ntz")
            )
        is_pending = watermark.isNull() | (watermark < cutoff)
        batch = state_df.where(is_pending).orderBy("file").take(max_files)
        if not batch and not metrics["n_outdated"]:
            return 0

        # Write the new ledger first; it takes effect only once the aggregates are committed with its version.
        next_version = self._ledgers.version + 1
        last_file = batch[-1].file if batch else ""
        new_watermark = F.when(
            is_pending & (F.col("file") <= last_file), cutoff
        ).otherwise(watermark)
        ledger_df = state_df.select(
            *self._FILE, new_watermark.alias("taken_before")
        ).dropna(subset="taken_before")
        stale_versions = {folder.part for folder in self._ledgers.folders()} - {
            current_version
        }
        self._ledgers.replace(
            ledger_df, part=F.lit(str(next_version)), only=stale_versions
        )
        write_aggregates = (
            self._sums.replace if metrics["n_outdated"] else self._sums.merge
        )
        readings_df = self._uncounted(batch).where(F.col("received_at") < cutoff)
        write_aggregates(
            checkpoint(self._sums_of(readings_df)), progress={"ledger": next_version}
        )
        return len(batch)

    def _uncounted(self, files: list[Row]) -> DataFrame:
        paths_by_watermark = defaultdict(list)
        for file in files:
            paths_by_watermark[file.taken_before].append(escape_glob(file.path))
        reader = self._spark.read.schema(SCHEMAS["weather_obs"])
        new_df = reader.parquet(*paths_by_watermark.pop(None, []))
        remaining_dfs = (
            reader.parquet(*paths).where(F.col("received_at") >= utc_literal(ts))
            for ts, paths in paths_by_watermark.items()
        )
        return reduce(DataFrame.union, remaining_dfs, new_df)

    def add(self, readings_df: DataFrame, progress: Progress) -> None:
        """Add a batch of readings, unless `progress` shows that it was already merged."""
        self._sums.merge(checkpoint(self._sums_of(readings_df)), progress=progress)

    @staticmethod
    def _sums_of(readings_df: DataFrame) -> DataFrame:
        return aggregate_by_week_label(
            readings_df.where(F.col("temperature_c").isNotNull()), iso=False
        ).dropna(subset=WEEK_KEY)

    @staticmethod
    def _added_up(subtotals_df: DataFrame) -> DataFrame:
        return merge_subtotals(subtotals_df, "annee", "week")


def _any_null(columns: tuple[str, ...]) -> Column:
    return F.expr(" OR ".join(f"{column} IS NULL" for column in columns))
