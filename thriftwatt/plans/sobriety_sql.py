"""DuckDB reference SQL defining the expected results of the queries in `sobriety`."""

from thriftwatt.plans.shared_sql import LATEST_FIGURES, RENAMED_FIGURES, SEGMENTS

SOBER_WEEKS = f"""
WITH {RENAMED_FIGURES}
SELECT date_fin, week, segment, conso_tr, conso_tn FROM renamed
WHERE segment = 'Résidentiels' AND conso_tr < conso_tn
ORDER BY date_fin NULLS FIRST
"""

SOBER_WEEKS_ALL_SEGMENTS = f"""
WITH {RENAMED_FIGURES}
SELECT * EXCLUDE (published_at) FROM renamed WHERE segment IN {SEGMENTS} AND conso_tr < conso_tn
"""

NATIONAL_WEEKLY_SOBRIETY = f"""
WITH {LATEST_FIGURES}
SELECT segment, date_fin, count(*) AS n_zones, count(*) FILTER (f.conso_tr < f.conso_tn) AS n_sober,
       sum(f.conso_tr) AS conso_tr, sum(f.conso_tn) AS conso_tn,
       round(sum(f.conso_tn) - sum(f.conso_tr), 3) > 0 AS is_sober
FROM figures f GROUP BY segment, date_fin
"""

SEGMENT_QUERY_ROUTING = """
SELECT segment_client AS segment, count(*) AS n_rows,
       CASE segment_client WHEN 'Résidentiels' THEN 'sql.residentiels.ref'
                           WHEN 'Professionnels' THEN 'sql.professionnels.ref'
                           WHEN 'Entreprises' THEN 'sql.entreprises.ref' END AS query_key,
       'result_' || replace(query_key, '.', '_') AS view_name
FROM segment_weeks GROUP BY segment_client
"""

SAFE_IDENTIFIERS = """
WITH labels AS (
        SELECT segment_client AS raw_name FROM segment_weeks
        UNION SELECT zone_name FROM supply_zones UNION SELECT station_name FROM weather_stations),
    plain AS (
        SELECT raw_name, regexp_replace(lower(strip_accents(raw_name)), '[^a-z0-9_]', '_', 'g') AS body,
               if(regexp_matches(body, '^[a-z]'), body, 't_' || body) AS safe_name
        FROM labels WHERE raw_name IS NOT NULL)
SELECT raw_name, safe_name, count(*) OVER (PARTITION BY safe_name) AS n_sharing FROM plain
"""

PUBLISHED_VIEWS_REPORT = f"""
WITH {RENAMED_FIGURES},
    views AS (
        SELECT 'meteo_raw' AS view_name, count(*) AS n_rows,
               ['station_id', 'date_obs', 'region_name', 'temperature_c', 'remark', 'received_at'] AS names,
               ['bigint', 'string', 'string', 'double', 'string', 'timestamp_ntz'] AS kinds
        FROM weather_obs
        UNION ALL
        SELECT 'result_api_' || lower(strip_accents(label)),
               (SELECT count(*) FROM renamed WHERE segment = label AND conso_tr < conso_tn),
               ['date_fin', 'week', 'segment', 'conso_tr', 'conso_tn'], ['date', 'int', 'string', 'double', 'double']
        FROM unnest(['Résidentiels', 'Professionnels', 'Entreprises']) AS listed(label))
SELECT view_name, generate_subscripts(names, 1)::INT AS col_no, unnest(names) AS col_name,
       unnest(kinds) AS data_type, true AS is_temporary, n_rows
FROM views
"""
