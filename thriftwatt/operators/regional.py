"""Reports joining the regional consumption feed to weekly temperatures.

These reports label a reading with its calendar year and ISO week number. The `iso` option uses the
ISO year instead, so weeks spanning New Year are not split; `weather.audit_year_end_weeks` shows
the difference.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thriftwatt.domain import DEFAULT_CATEGORY, DEFAULT_REGION, SEGMENTS
from thriftwatt.functions.weeks import week_label
from thriftwatt.operators.labels import resolve_regions
from thriftwatt.operators.sequences import greatest_per_key
from thriftwatt.operators.skew import Lookup, join_lookup
from thriftwatt.operators.weather import (
    fill_gaps,
    filter_known_regions,
    filter_plausible_temperatures,
    aggregate_by_week_label,
    aggregate_by_week_end,
)

WEEK_KEY = ("region", "annee", "week")
FACT_COLUMNS = (*WEEK_KEY, "categorie", "valeur")
ZONE_FACTS_SCHEMA = "zone_id bigint, region string, annee int, week int, categorie string, valeur double"


def build_weekly_lookup(readings: DataFrame, *, iso: bool = False) -> Lookup:
    """Build a lookup of mean temperature (`temp_moy`) by region, year and week."""
    return Lookup.of(
        aggregate_by_week_label(readings, iso=iso).select(*WEEK_KEY, "temp_moy")
    )


def beside_weather(facts: DataFrame, weekly: DataFrame | Lookup) -> DataFrame:
    """Left join `temp_moy` to each row, null for weeks without a temperature. No rows are added or dropped."""
    return join_lookup(facts, weekly, WEEK_KEY, "left").select(
        *facts.columns, "temp_moy"
    )


def build_regional_report(
    facts: DataFrame,
    readings: DataFrame,
    region: str,
    categories: Collection[str],
    *,
    iso: bool = False
) -> DataFrame:
    """Return one region's consumption rows for the given categories, with the weekly mean temperature."""
    filtered_facts = facts.where(
        (F.col("region") == region) & F.col("categorie").isin(*categories)
    ).select(*FACT_COLUMNS)
    return beside_weather(
        filtered_facts,
        build_weekly_lookup(readings.where(F.col("region_name") == region), iso=iso),
    )


def build_requested_reports(
    requests: DataFrame, facts: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return the `build_regional_report` rows for every request, scanning each feed once.

    A null region or category in a request falls back to the default.
    """
    request_params = requests.select("request_id", "region", "categorie")
    request_params = request_params.fillna(
        {"region": DEFAULT_REGION, "categorie": DEFAULT_CATEGORY}
    )
    weekly = filter_known_regions(
        aggregate_by_week_label(readings, iso=False), request_params
    )
    matched_facts = join_lookup(
        facts, request_params, ["region", "categorie"], "inner"
    ).select("request_id", *FACT_COLUMNS)
    return beside_weather(matched_facts, weekly.select(*WEEK_KEY, "temp_moy"))


def find_weeks_without_weather(facts: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the consumption weeks that have no matching temperature, with their row count and the reason."""
    weekly = Lookup.of(
        aggregate_by_week_label(readings, iso=False).select(*WEEK_KEY, "n_obs")
    )
    regions_with_readings = (
        weekly.rows.select("region").distinct().withColumn("heard_of", F.lit(True))
    )
    reason = (
        F.when(F.expr("region IS NULL OR annee IS NULL OR week IS NULL"), "null_key")
        .when(F.col("heard_of").isNull(), "no_region")
        .when(F.col("n_obs").isNull(), "no_reading")
        .otherwise("no_temperature")
    )
    fact_counts = facts.groupBy(*WEEK_KEY).agg(F.count("*").alias("n_facts"))
    return (
        fact_counts.join(weekly.hinted(), list(WEEK_KEY), "left")
        .where("n_obs IS NULL OR n_obs = 0")
        .join(regions_with_readings, "region", "left")
        .select(*WEEK_KEY, "n_facts", reason.alias("reason"))
    )


def build_cleaned_report(
    facts: DataFrame, readings: DataFrame, regions: DataFrame
) -> DataFrame:
    """Clean both feeds and return total consumption and mean temperature per known region, category and ISO week."""
    return (
        _clean_consumption(facts, regions)
        .join(_clean_weather(readings, regions), list(WEEK_KEY), "left")
        .select(
            "region",
            "categorie",
            "annee",
            "week",
            "n_zones",
            "valeur",
            "temp_moy",
            "is_filled",
        )
    )


def _clean_consumption(facts: DataFrame, regions: DataFrame) -> DataFrame:
    # Some zones label the week spanning New Year with the year of its last day, so it appears
    # to have been published months early.
    has_wrong_year = F.expr(
        "week >= 52 AND year(published_at) = annee AND month(published_at) < 12"
    )
    valid_facts = (
        facts.where(F.col("categorie").isin(*SEGMENTS) & F.col("week").between(1, 53))
        .where("annee IS NOT NULL AND valeur >= 0")
        .withColumn("annee", F.col("annee") - has_wrong_year.cast("int"))
    )
    by_label = (
        greatest_per_key(
            valid_facts,
            ["zone_id", "categorie", "annee", "week"],
            ["published_at", "valeur", "region"],
        )
        .groupBy(F.col("region").alias("raw_label"), "categorie", "annee", "week")
        .agg(F.count("*").alias("n_zones"), F.sum("valeur").alias("valeur"))
    )
    return (
        resolve_regions(by_label, regions)
        .where(F.col("region").isNotNull())
        .groupBy("categorie", *WEEK_KEY)
        .agg(F.sum("n_zones").alias("n_zones"), F.sum("valeur").alias("valeur"))
    )


def _clean_weather(readings: DataFrame, regions: DataFrame) -> DataFrame:
    by_label = aggregate_by_week_end(
        filter_plausible_temperatures(readings)
    ).withColumnRenamed("region", "raw_label")
    weekly = (
        resolve_regions(by_label, regions)
        .groupBy("region", "week_end")
        .agg((F.sum("temp_sum") / F.sum("n_obs")).alias("temp_moy"))
    )
    return fill_gaps(weekly).select(
        "region", *week_label("week_end", iso=True), "temp_moy", "is_filled"
    )
