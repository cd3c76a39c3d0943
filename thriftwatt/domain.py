"""Domain constants shared by every layer."""

# Customer segments covered by the study, exactly as they appear in the feeds.
SEGMENTS = ("Résidentiels", "Professionnels", "Entreprises")

# Default filters for regional reports.
DEFAULT_REGION = "Bretagne"
DEFAULT_CATEGORY = "Entreprises"

# Inclusive bounds in degrees Celsius. Excludes sensor faults, sentinel values and readings in kelvins.
VALID_TEMPERATURE_RANGE = (-60.0, 60.0)

# Names of the session views that stored queries read.
CONSUMPTION_VIEW = "conso_sobriete"
RAW_WEATHER_VIEW = "meteo_raw"
WEEKLY_WEATHER_VIEW = "meteo_agg"
