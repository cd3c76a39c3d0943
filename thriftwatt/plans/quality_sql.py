"""DuckDB reference SQL for the expected results of the queries in `quality`."""

from thriftwatt.plans.shared_sql import (
    LATEST_FIGURES,
    RENAMED_FIGURES,
    SEGMENTS,
    TIMESTAMPED_READINGS,
    sunday,
)

VALIDATE_SEGMENT_WEEKS = f"""
SELECT *,
       CASE WHEN date_fin IS NULL OR isodow(date_fin) <> 7 THEN 'date'
            WHEN week IS NULL OR week <> weekofyear(date_fin) THEN 'week'
            WHEN segment_client IS NULL OR segment_client NOT IN {SEGMENTS} THEN 'segment'
            WHEN coalesce(conso_lissee_tr_ref, -1) < 0 OR coalesce(conso_lissee_tn_ref, -1) < 0 THEN 'measure'
       END AS reason
FROM segment_weeks WHERE reason IS NOT NULL
"""

VALIDATE_WEATHER_OBS = f"""
WITH {TIMESTAMPED_READINGS},
    classed AS (
        SELECT *,
               CASE WHEN observed_at IS NULL THEN 'date'
                    WHEN region_name IS NULL OR region_name NOT IN (SELECT region FROM study_regions) THEN 'region'
                    WHEN temperature_c IS NULL OR abs(temperature_c) > 60 THEN 'temperature'
                    ELSE 'accepted' END AS class
        FROM timed)
SELECT station_id, count(*) AS n_rows, count(*) FILTER (class = 'date') AS n_bad_date,
       count(*) FILTER (class = 'region') AS n_bad_region,
       count(*) FILTER (class = 'temperature') AS n_bad_temperature,
       count(*) FILTER (class = 'accepted') AS n_accepted,
       count(*) FILTER (class = 'accepted' AND received_at > observed_at + INTERVAL 24 HOUR) AS n_late
FROM classed GROUP BY station_id
"""

HARMONIZE_REGION_LABELS = """
WITH labels AS (
        SELECT 'regional_weeks' AS feed, region AS raw_label, count(*) AS n_rows FROM regional_weeks GROUP BY region
        UNION ALL SELECT 'weather_obs', region_name, count(*) FROM weather_obs GROUP BY region_name),
    known AS (
        SELECT region, regexp_replace(lower(strip_accents(region)), '[^a-z0-9]', '', 'g') AS fold FROM study_regions)
SELECT feed, raw_label,
       coalesce(
           (SELECT region FROM known WHERE region = raw_label),
           (SELECT if(count(*) = 1, min(region), NULL) FROM known
            WHERE fold <> '' AND fold = regexp_replace(lower(strip_accents(raw_label)), '[^a-z0-9]', '', 'g'))
       ) AS region,
       n_rows
FROM labels
"""

RECONCILE_CONSUMPTION_FEEDS = f"""
WITH {RENAMED_FIGURES},
    by_segment AS (
        SELECT zone_id, segment, isoyear(date_fin)::INT AS annee, weekofyear(date_fin)::INT AS week, conso_tr,
               true AS in_segments
        FROM renamed WHERE segment IS NOT NULL AND date_fin IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY zone_id, segment, yearweek(date_fin)
            ORDER BY published_at DESC, conso_tr DESC NULLS LAST) = 1),
    by_region AS (
        SELECT zone_id, categorie AS segment, annee, week, valeur, true AS in_regions
        FROM regional_weeks WHERE categorie IS NOT NULL AND annee IS NOT NULL AND week IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY zone_id, categorie, annee, week ORDER BY published_at DESC, valeur DESC NULLS LAST) = 1)
SELECT zone_id, segment, annee, week, conso_tr, valeur,
       CASE WHEN in_regions IS NULL THEN 'segment_only' WHEN in_segments IS NULL THEN 'regional_only'
            WHEN conso_tr IS DISTINCT FROM valeur THEN 'different' END AS status
FROM by_segment FULL JOIN by_region USING (zone_id, segment, annee, week)
WHERE status IS NOT NULL
"""

MISSING_SEGMENT_WEEKS = f"""
WITH {RENAMED_FIGURES},
    seen AS (
        SELECT zone_id, segment, {sunday("date_fin")} AS week_end, count(conso_tr < conso_tn) AS n_usable
        FROM renamed WHERE segment IN {SEGMENTS} AND date_fin IS NOT NULL GROUP BY ALL),
    expected AS (
        SELECT zone_id, segment, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
        FROM seen GROUP BY zone_id, segment)
SELECT zone_id, segment, week_end, if(n_usable IS NULL, 'absent', 'null_measure') AS reason
FROM expected LEFT JOIN seen USING (zone_id, segment, week_end)
WHERE coalesce(n_usable, 0) = 0
"""

WEEK_CALENDAR = f"""
WITH dated AS (SELECT {sunday("date_fin")} AS sunday FROM segment_weeks),
    weeks AS (SELECT unnest(generate_series(min(sunday), max(sunday), INTERVAL 7 DAY))::DATE AS week_end FROM dated)
SELECT row_number() OVER (ORDER BY week_end) - 1 AS id, week_end, weekofyear(week_end)::INT AS week,
       isoyear(week_end)::INT AS iso_year, year(week_end)::INT AS annee, count(sunday) AS n_rows
FROM weeks LEFT JOIN dated ON week_end = sunday
GROUP BY week_end
"""

STATION_REGISTRY_AUDIT = """
SELECT coalesce(o.station_id, s.station_id) AS station_id, s.region_name AS region, count(o.station_id) AS n_rows,
       count(*) FILTER (known.region <> s.region_name) AS n_elsewhere,
       count(o.station_id) - count(known.region) AS n_unplaced,
       CASE WHEN s.station_id IS NULL THEN 'unregistered' WHEN n_rows = 0 THEN 'silent'
            WHEN s.region_name IS NULL THEN 'no_region' WHEN n_elsewhere > 0 THEN 'conflicting'
            ELSE 'consistent' END AS status
FROM weather_obs o
LEFT JOIN study_regions known ON known.region = o.region_name
FULL JOIN weather_stations s ON s.station_id = o.station_id
GROUP BY o.station_id, s.station_id, s.region_name
"""

CONSUMPTION_ANOMALIES = f"""
WITH {LATEST_FIGURES},
    measures AS (
        SELECT zone_id, segment, date_fin, 'conso_tr' AS measure, conso_tr AS value FROM figures
        UNION ALL SELECT zone_id, segment, date_fin, 'conso_tn', conso_tn FROM figures),
    compared AS (
        SELECT m.zone_id, m.segment, m.date_fin, m.measure, m.value,
               list_sort(list(near.value))[(count(*) + 1) // 2] AS typical
        FROM measures m JOIN measures near USING (zone_id, segment, measure)
        WHERE abs(near.date_fin - m.date_fin) <= 28
        GROUP BY m.zone_id, m.segment, m.date_fin, m.measure, m.value HAVING count(*) >= 5)
SELECT *,
       CASE WHEN value = 0 THEN 'zero' WHEN -value BETWEEN typical / 2 AND typical * 2 THEN 'sign'
            WHEN value / 10 BETWEEN typical / 2 AND typical * 2 THEN 'tenfold' ELSE 'unexplained' END AS fault,
       CASE fault WHEN 'sign' THEN -value WHEN 'tenfold' THEN value / 10 ELSE typical END AS repaired
FROM compared WHERE typical > 0 AND (value < typical / 3 OR value > typical * 3)
"""

PUBLICATION_DELAYS = f"""
WITH {LATEST_FIGURES},
    waits AS (
        SELECT zone_id, segment, date_fin, min(published_at::DATE - date_fin) AS days,
               count(DISTINCT published_at) AS n_publications
        FROM usable GROUP BY ALL)
SELECT segment, date_trunc('month', date_fin)::DATE AS month_start, count(*) AS n_figures,
       count(*) FILTER (days > 7) AS n_late, count(*) FILTER (n_publications > 1) AS n_republished,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.99) AS p99_days, max(days)::INT AS max_days
FROM waits GROUP BY ALL
"""

FIRST_ESTIMATE_ACCURACY = f"""
WITH {LATEST_FIGURES},
    timely AS (
        SELECT * FROM usable WHERE published_at < date_fin + INTERVAL 8 DAY
        QUALIFY row_number() OVER (
            PARTITION BY zone_id, segment, date_fin ORDER BY published_at DESC, conso_tr DESC, conso_tn DESC) = 1),
    early AS (
        SELECT segment, date_fin, count(*) AS n, round(sum(conso_tn - conso_tr), 3) AS saved FROM timely GROUP BY ALL),
    late AS (
        SELECT segment, date_fin, count(*) AS n, round(sum(conso_tn - conso_tr), 3) AS saved FROM figures GROUP BY ALL)
SELECT segment, date_fin, coalesce(early.n, 0) AS n_zones_first, early.saved AS saved_first,
       late.n AS n_zones_final, late.saved AS saved_final, (early.saved > 0) <> (late.saved > 0) AS overturned
FROM late LEFT JOIN early USING (segment, date_fin)
"""
