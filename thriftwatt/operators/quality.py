"""Data quality checks for the feeds. Validators add a `reason` column, which is null for valid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thriftwatt.domain import VALID_TEMPERATURE_RANGE, SEGMENTS
from thriftwatt.functions.names import named
from thriftwatt.functions.weeks import is_sunday, iso_year, week_end, week_label
from thriftwatt.operators.skew import gathered, join_lookup
from thriftwatt.operators.weather import with_observation_time
from thriftwatt.storage.workspace import checkpoint_with_metrics


def validate_segment_rows(segment_weeks: DataFrame) -> DataFrame:
    """Tag each row with its first failed check: `date`, `week`, `segment` or `measure`."""
    return _with_first_failed_check(
        segment_weeks,
        date=is_sunday("date_fin"),
        week=F.col("week") == F.weekofyear("date_fin"),
        segment=F.col("segment_client").isin(*SEGMENTS),
        measure=F.expr("conso_lissee_tr_ref >= 0 AND conso_lissee_tn_ref >= 0"),
    )


def validate_readings(readings: DataFrame, regions: DataFrame) -> DataFrame:
    """Add each reading's UTC timestamp and first failed check: `date`, `region` or `temperature`."""
    known_regions = regions.select(
        F.col("region").alias("region_name"), F.lit(True).alias("is_known")
    )
    validated = _with_first_failed_check(
        join_lookup(
            with_observation_time(readings), known_regions, ["region_name"], "left"
        ),
        date=F.col("observed_at").isNotNull(),
        region=F.col("is_known"),
        temperature=F.col("temperature_c").between(*VALID_TEMPERATURE_RANGE),
    )
    return validated.select(*readings.columns, "observed_at", "reason")


def summarize_station_quality(validated_readings: DataFrame) -> DataFrame:
    """Count each station's readings by validation result, and the accepted ones received over 24 hours late."""
    is_accepted = F.col("reason").isNull()
    failure_counts = [
        F.count_if(F.col("reason") == name).alias(f"n_bad_{name}")
        for name in ("date", "region", "temperature")
    ]
    return validated_readings.groupBy("station_id").agg(
        F.count("*").alias("n_rows"),
        *failure_counts,
        F.count_if(is_accepted).alias("n_accepted"),
        F.count_if(
            is_accepted & F.expr("received_at > observed_at + INTERVAL 24 HOURS")
        ).alias("n_late"),
    )


def find_feed_mismatches(
    segment_weeks: DataFrame, regional_weeks: DataFrame
) -> DataFrame:
    """Return the zone weeks whose latest actual consumption differs between the feeds or is missing from one.

    Unioning the feeds lets a single shuffle both select each side's latest revision and match them.
    """
    key_cols = ["zone_id", "segment", "annee", "week"]
    segment_rows = segment_weeks.select(
        "zone_id",
        F.col("segment_client").alias("segment"),
        *week_label("date_fin", iso=True),
        F.struct("published_at", F.col("conso_lissee_tr_ref").alias("conso_tr")).alias(
            "by_segment"
        ),
    )
    regional_rows = regional_weeks.withColumnRenamed("categorie", "segment").select(
        *key_cols, F.struct("published_at", "valeur").alias("by_region")
    )
    status = (
        F.when(F.col("by_region").isNull(), "segment_only")
        .when(F.col("by_segment").isNull(), "regional_only")
        .when(F.expr("NOT by_segment.conso_tr <=> by_region.valeur"), "different")
    )
    return (
        gathered(
            segment_rows.unionByName(regional_rows, allowMissingColumns=True),
            ["zone_id"],
        )
        .dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            F.max("by_segment").alias("by_segment"),
            F.max("by_region").alias("by_region"),
        )
        .select(
            *key_cols, "by_segment.conso_tr", "by_region.valeur", status.alias("status")
        )
        .where(F.col("status").isNotNull())
    )


def compare_results(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row with the row counts `n_left`, `n_right` and `n_different`.

    `n_different` is the size of the symmetric difference of whole rows, counting duplicates.
    Both inputs must have the same columns.
    """
    combined = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    return (
        combined.groupBy(*map(named, left.columns))
        .agg(
            F.count_if("_is_left").alias("_n_left"),
            F.count_if(~F.col("_is_left")).alias("_n_right"),
        )
        .selectExpr(
            "coalesce(sum(_n_left), 0) AS n_left",
            "coalesce(sum(_n_right), 0) AS n_right",
            "coalesce(sum(abs(_n_left - _n_right)), 0) AS n_different",
        )
    )


def build_week_calendar(segment_weeks: DataFrame) -> DataFrame:
    """Return every week in the feed's date range, numbered from 0, with its row count."""
    weekly_counts, date_range = checkpoint_with_metrics(
        segment_weeks.where(F.col("date_fin").isNotNull())
        .groupBy(week_end("date_fin").alias("week_end"))
        .agg(F.count("*").alias("n_rows")),
        first_day=F.expr("coalesce(unix_date(min(week_end)), 0)"),
        n_weeks=F.expr("coalesce(datediff(max(week_end), min(week_end)) DIV 7 + 1, 0)"),
    )
    week_end_date = F.date_from_unix_date(
        (F.col("id") * 7 + date_range["first_day"]).cast("int")
    )
    weeks = segment_weeks.sparkSession.range(date_range["n_weeks"]).withColumn(
        "week_end", week_end_date
    )
    return weeks.join(weekly_counts, "week_end", "left").select(
        "id",
        "week_end",
        F.weekofyear("week_end").alias("week"),
        iso_year("week_end").alias("iso_year"),
        F.year("week_end").alias("annee"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
    )


def _with_first_failed_check(df: DataFrame, **checks: Column) -> DataFrame:
    """Add `reason`, the name of the first check that evaluates to false or null."""
    failure_reasons = (
        F.when(~condition.eqNullSafe(True), name) for name, condition in checks.items()
    )
    return df.withColumn("reason", F.coalesce(*failure_reasons))
