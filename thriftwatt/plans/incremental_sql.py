"""DuckDB SQL reference queries that give the expected results for `incremental`, using a full rebuild."""

from thriftwatt.plans.files_sql import REGIONAL_ROWS_CTE
from thriftwatt.plans.shared_sql import RENAMED_FIGURES, TIMESTAMPED_READINGS

UPSERT_SEGMENT_WEEKS = """
SELECT zone_id, segment_client, date_fin, week, conso_lissee_tr_ref, conso_lissee_tn_ref, published_at
FROM segment_weeks WHERE segment_client IS NOT NULL AND date_fin IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY zone_id, segment_client, date_fin
    ORDER BY published_at DESC, conso_lissee_tr_ref DESC NULLS LAST, conso_lissee_tn_ref DESC NULLS LAST,
             week DESC NULLS LAST) = 1
"""

MERGE_REGIONAL_FILES = f"""
WITH {REGIONAL_ROWS_CTE}
SELECT zone_id, annee, week, categorie, region, valeur, file_id FROM regional_rows
WHERE zone_id IS NOT NULL AND annee IS NOT NULL AND week IS NOT NULL AND categorie IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY zone_id, annee, week, categorie
    ORDER BY file_id DESC, valeur DESC NULLS LAST, region DESC NULLS LAST) = 1
"""

REVISION_HISTORY = f"""
WITH {RENAMED_FIGURES},
    publications AS (
        SELECT *, coalesce(conso_tr < conso_tn, false) AS is_sober FROM renamed
        WHERE segment IS NOT NULL AND date_fin IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY zone_id, segment, date_fin, published_at
            ORDER BY conso_tr DESC NULLS LAST, conso_tn DESC NULLS LAST) = 1),
    versions AS (
        SELECT * FROM publications
        WINDOW figure AS (PARTITION BY zone_id, segment, date_fin ORDER BY published_at)
        QUALIFY row_number() OVER figure = 1 OR conso_tr IS DISTINCT FROM lag(conso_tr) OVER figure
             OR conso_tn IS DISTINCT FROM lag(conso_tn) OVER figure)
SELECT zone_id, segment, date_fin, (row_number() OVER history)::INT AS version_no, conso_tr, conso_tn,
       published_at AS valid_from, lead(published_at) OVER history AS valid_to, is_sober,
       coalesce(is_sober <> lag(is_sober) OVER history, false) AS overturned
FROM versions
WINDOW history AS (PARTITION BY zone_id, segment, date_fin ORDER BY published_at)
"""

REFRESH_WEATHER_WEEKLY = f"""
WITH {TIMESTAMPED_READINGS}
SELECT region_name AS region, year(observed_at)::INT AS annee, weekofyear(observed_at)::INT AS week,
       count(*) AS n_obs, avg(temperature_c) AS temp_moy,
       CASE count(*) FILTER (received_at < TIMESTAMP '2024-01-01')
            WHEN count(*) THEN 'kept' WHEN 0 THEN 'added' ELSE 'updated' END AS status
FROM timed WHERE region_name IS NOT NULL AND temperature_c IS NOT NULL AND observed_at IS NOT NULL
GROUP BY ALL
"""
