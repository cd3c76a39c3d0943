"""DuckDB reference SQL defining the expected results of the queries in `streams`, computed in one batch."""

from thriftwatt.plans.files_sql import WEATHER_ROWS_CTE
from thriftwatt.plans.shared_sql import (
    LATEST_FIGURES,
    FACTS_WITH_WEATHER,
    RENAMED_FIGURES,
    SEGMENTS,
    TIMESTAMPED_READINGS,
)

STREAM_SOBER_WEEKS = f"""
WITH {RENAMED_FIGURES}
SELECT * FROM renamed WHERE segment IN {SEGMENTS} AND conso_tr < conso_tn
"""

STREAM_NATIONAL_SOBRIETY = f"""
WITH {LATEST_FIGURES}
SELECT segment, date_fin, count(*) AS n_zones, count(*) FILTER (f.conso_tr < f.conso_tn) AS n_sober,
       sum(f.conso_tr) AS conso_tr, sum(f.conso_tn) AS conso_tn, max(published_at) AS last_published
FROM figures f GROUP BY segment, date_fin
"""

STREAM_WEATHER_WEEKLY = f"""
WITH {TIMESTAMPED_READINGS}
SELECT region_name AS region, year(observed_at)::INT AS annee, weekofyear(observed_at)::INT AS week,
       count(*) AS n_obs, avg(temperature_c) AS temp_moy, max(received_at) AS last_received
FROM timed WHERE region_name IS NOT NULL AND temperature_c IS NOT NULL AND observed_at IS NOT NULL
GROUP BY ALL
"""

STREAM_WEATHER_DEDUP = f"""
WITH {TIMESTAMPED_READINGS}
SELECT station_id, observed_at, region_name, temperature_c, received_at FROM timed WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, observed_at
    ORDER BY received_at DESC, temperature_c DESC NULLS LAST, region_name DESC NULLS LAST) = 1
"""

STREAM_REGIONAL_WEATHER = f"""
WITH {FACTS_WITH_WEATHER}
SELECT zone_id, region, annee, week, categorie, valeur, temp_moy FROM beside_weather
WHERE region = 'Bretagne' AND categorie = 'Entreprises'
"""

STREAM_WEATHER_FILES = f"""
WITH {WEATHER_ROWS_CTE}
SELECT file_id, count(*) AS n_rows,
       count(*) FILTER (observed_at IS NOT NULL AND region IS NOT NULL AND temperature IS NOT NULL) AS n_complete,
       min(observed_at) AS first_obs, max(observed_at) AS last_obs
FROM weather_rows GROUP BY file_id
"""
