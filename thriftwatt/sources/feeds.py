"""Field definitions for each input feed."""

from thriftwatt.functions.parsing import (
    decimal_number,
    integer,
    iso_date,
    long_integer,
    plain_text,
    utc_time,
)
from thriftwatt.settings import Settings
from thriftwatt.sources.deliveries import Field

SEGMENT_FIELDS = (
    Field("date_fin", "date_fin", iso_date),
    Field("week", "week", integer),
    Field("segment_client", "Segment client", plain_text),
    Field("conso_lissee_tr_ref", "conso_lissee_tr_ref", decimal_number),
    Field("conso_lissee_tn_ref", "conso_lissee_tn_ref", decimal_number),
)

REGIONAL_FIELDS = (
    Field("region", "region", plain_text),
    Field("annee", "annee", integer),
    Field("week", "week", integer),
    Field("categorie", "categorie", plain_text),
    Field("valeur", "valeur", decimal_number),
)

ZONE_FIELD = Field("zone_id", "Code zone", long_integer)

# Data contract for each feed: the column names and types agreed with its providers.
DECLARED_COLUMNS = {
    "segment_csv": {
        "date_fin": "date",
        "week": "int",
        "Code zone": "bigint",
        "Segment client": "string",
        "conso_lissee_tr_ref": "double",
        "conso_lissee_tn_ref": "double",
    },
    "regional_csv": {
        "region": "string",
        "Code zone": "bigint",
        "annee": "int",
        "week": "int",
        "categorie": "string",
        "valeur": "double",
    },
    "weather_csv": {
        "Date": "timestamp",
        "ID station": "bigint",
        "region (name)": "string",
        "region": "int",
        "Température (°C)": "double",
    },
}


def build_weather_fields(settings: Settings) -> tuple[Field, ...]:
    """Build the three weather fields using the header names configured in `settings`."""
    return (
        Field("observed_at", settings.require("meteo.col.datetime"), utc_time),
        Field("region", settings.require("meteo.col.region"), plain_text),
        Field("temperature", settings.require("meteo.col.temperature"), decimal_number),
    )
