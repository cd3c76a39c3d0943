"""Streaming job that maintains the regional result from the consumption and weather feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thriftwatt.domain import DEFAULT_CATEGORY, DEFAULT_REGION
from thriftwatt.operators.regional import (
    FACT_COLUMNS,
    WEEK_KEY,
    ZONE_FACTS_SCHEMA,
    beside_weather,
)
from thriftwatt.streaming import running
from thriftwatt.streaming.weather import WeeklyWeatherStream


class RegionalWeatherStream:
    """Enriches consumption for one region and category with the running weekly mean temperature.

    A stream-stream join cannot retract emitted rows, and every reading changes the temperature for
    all rows in its week. The temperature is therefore stored once per week: one query appends
    consumption, the other updates the weekly aggregates, and `read` joins them. A late reading
    corrects all earlier rows in its week without rewriting any of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        region: str = DEFAULT_REGION,
        category: str = DEFAULT_CATEGORY,
    ):
        self._spark = spark
        self._region = region
        self._category = category
        self._consumption = f"{location}/consumption"
        self._weather = WeeklyWeatherStream(spark, f"{location}/weather")

    def start(
        self, facts_df: DataFrame, readings_df: DataFrame, *, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume processing the regional feed and the weather readings."""
        filtered_df = facts_df.where(
            (F.col("region") == self._region) & (F.col("categorie") == self._category)
        )
        return [
            running.start_appending(
                filtered_df.select("zone_id", *FACT_COLUMNS), self._consumption, every
            ),
            *self._weather.start(
                readings_df.where(F.col("region_name") == self._region), every=every
            ),
        ]

    def read(self) -> DataFrame:
        """Return the joined result as of each query's last committed batch."""
        facts_df = running.read_appended(
            self._spark, self._consumption, ZONE_FACTS_SCHEMA
        )
        return beside_weather(
            facts_df, self._weather.read().select(*WEEK_KEY, "temp_moy")
        )
