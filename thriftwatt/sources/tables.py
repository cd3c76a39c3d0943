"""Readers for the study's Parquet tables. Explicit schemas avoid a Spark job for schema inference."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from thriftwatt.errors import SourceError, require_text
from thriftwatt.limits import max_batch_bytes

# By default, a file stream ignores files over a week older than the newest, which can drop late-arriving files.
UNLIMITED_FILE_AGE = "36500d"

_ARCHIVE_SCHEMA = "file_id bigint, line_no bigint, line_text string"

SCHEMAS = {
    "segment_weeks": (
        "zone_id bigint, date_fin date, week int, segment_client string, "
        "conso_lissee_tr_ref double, conso_lissee_tn_ref double, published_at timestamp_ntz"
    ),
    "regional_weeks": (
        "zone_id bigint, region string, annee int, week int, categorie string, valeur double, "
        "published_at timestamp_ntz"
    ),
    "weather_obs": (
        "station_id bigint, date_obs string, region_name string, temperature_c double, remark string, "
        "received_at timestamp_ntz"
    ),
    "segment_csv": _ARCHIVE_SCHEMA,
    "regional_csv": _ARCHIVE_SCHEMA,
    "weather_csv": _ARCHIVE_SCHEMA,
    "supply_zones": "zone_id bigint, zone_name string, region string, x_m int, y_m int",
    "zone_details": (
        "zone_id bigint, altitude_m int, customers array<struct<segment:string,counted_on:date,n_customers:int>>"
    ),
    "weather_stations": (
        "station_id bigint, station_name string, region_name string, altitude_m int, x_m int, y_m int"
    ),
    "study_regions": "region string, region_code string",
    "report_requests": "request_id bigint, region string, categorie string",
}


def table_location(data_dir: str, name: str) -> str:
    """Return the table's path, `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return f"{require_text(data_dir, 'the data folder').rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, declared: bool = True
) -> DataFrame:
    """Read the table `name` with its declared schema, or infer the schema if `declared` is false."""
    location = table_location(data_dir, name)
    reader = spark.read.schema(SCHEMAS[name]) if declared else spark.read
    try:
        return reader.parquet(location)
    except AnalysisException as error:
        raise SourceError(f"the table {name} cannot be read from {location}") from error


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream Parquet files from `input_dir` in size-limited micro-batches, using the schema of table `name`."""
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": max_batch_bytes(spark),
        "maxFileAge": UNLIMITED_FILE_AGE,
    }
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(require_text(input_dir, "the watched folder"))
    )
