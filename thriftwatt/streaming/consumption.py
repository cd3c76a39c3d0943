"""Streaming jobs for the segment consumption feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thriftwatt.functions.weeks import quarter_label
from thriftwatt.operators import sobriety
from thriftwatt.operators.spans import get_date_spans, build_span_filter
from thriftwatt.storage.merged_table import MergedTable
from thriftwatt.storage.stored_table import Progress, StoredTable
from thriftwatt.storage.workspace import cached
from thriftwatt.streaming import running


class SoberWeeksStream:
    """Appends every sober row to a Parquet folder. The job is stateless and never retracts rows."""

    _SCHEMA = (
        "zone_id bigint, date_fin date, week int, segment string, conso_tr double, conso_tn double, "
        "published_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def start(
        self, segment_weeks_df: DataFrame, *, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume processing the segment feed."""
        return [
            running.start_appending(
                sobriety.filter_sober_rows(segment_weeks_df), self._location, every
            )
        ]

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return running.read_appended(self._spark, self._location, self._SCHEMA)


class NationalTotalsStream:
    """Maintains national totals using the latest record for each zone.

    Totals for the date ranges in a batch are recomputed from the current records. This retracts
    superseded values without the floating-point drift that subtracting them would accumulate.
    """

    _FIGURES = "zone_id bigint, segment string, date_fin date, published_at timestamp_ntz, conso_tr double, conso_tn double"
    _TOTALS = (
        "segment string, date_fin date, n_zones bigint, n_sober bigint, conso_tr double, conso_tn double, "
        "last_published timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, location: str):
        quarter = quarter_label("date_fin")
        deduplicate = sobriety.latest_figures
        self._location = location
        self.figures = MergedTable(
            spark,
            f"{location}/figures",
            self._FIGURES,
            part=quarter,
            combine=deduplicate,
        )
        self.totals = StoredTable(spark, f"{location}/totals", self._TOTALS)

    def start(
        self, segment_weeks_df: DataFrame, *, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume processing the segment feed."""
        return [
            running.start_foreach_batch(
                sobriety.filter_valid_figures(segment_weeks_df),
                self._take_in,
                self._location,
                every,
            )
        ]

    def read(self) -> DataFrame:
        """Return the totals as of the last committed batch."""
        return self.totals.read()

    def _take_in(self, batch_df: DataFrame, progress: Progress) -> None:
        with cached(batch_df):
            spans = get_date_spans(batch_df, part=self.figures.part)
            partition_counts = {span.part: span.n_rows for span in spans}
            is_affected = build_span_filter(spans)
            self.figures.merge(
                batch_df, progress=progress, rows_by_part=partition_counts
            )
        recomputed_df = sobriety.national_totals(
            self.figures.read(partition_counts).where(is_affected)
        )
        totals_df = (
            self.totals.read(partition_counts)
            .where(~is_affected)
            .unionByName(recomputed_df)
        )
        self.totals.replace(
            totals_df, part=self.figures.part, only=partition_counts, progress=progress
        )
