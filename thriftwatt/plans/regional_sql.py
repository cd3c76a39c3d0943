"""DuckDB reference SQL for the expected results of the queries in `regional`."""

from thriftwatt.plans.quality_sql import HARMONIZE_REGION_LABELS
from thriftwatt.plans.shared_sql import (
    FACTS_WITH_WEATHER,
    SEGMENTS,
    TIMESTAMPED_READINGS,
    build_interpolation_query,
    sunday,
)

REGIONAL_WEATHER = f"""
WITH {FACTS_WITH_WEATHER}
SELECT region, annee, week, categorie, valeur, temp_moy FROM beside_weather
WHERE region = 'Bretagne' AND categorie = 'Entreprises'
"""

REGIONAL_WEATHER_DB_EXPORT = f"""
WITH {FACTS_WITH_WEATHER}
SELECT region, annee, week, categorie, valeur, temp_moy FROM beside_weather
WHERE region = 'Bretagne' AND categorie IN ('Entreprises', 'Professionnels')
"""

REGIONAL_WEATHER_REQUESTS = f"""
WITH {FACTS_WITH_WEATHER}
SELECT request_id, b.region, annee, week, b.categorie, valeur, temp_moy
FROM report_requests r JOIN beside_weather b
  ON b.region = coalesce(r.region, 'Bretagne') AND b.categorie = coalesce(r.categorie, 'Entreprises')
"""

REGIONAL_WEATHER_OVERRIDE = f"""
WITH {TIMESTAMPED_READINGS},
    medians AS (
        SELECT region_name AS region, isoyear(observed_at)::INT AS annee, weekofyear(observed_at)::INT AS week,
               median(temperature_c) AS temp_moy
        FROM timed GROUP BY ALL)
SELECT region, annee, week, categorie, valeur, temp_moy
FROM regional_weeks LEFT JOIN medians USING (region, annee, week)
WHERE region = 'Côte-d''Aubrève' AND categorie = 'Résidentiels'
"""

REGIONAL_WEATHER_BACKFILL = f"""
WITH {FACTS_WITH_WEATHER}
SELECT zone_id, region, annee, week, categorie, valeur, temp_moy FROM beside_weather
WHERE region IN (SELECT region FROM study_regions) AND categorie IN {SEGMENTS}
"""

WEATHER_COVERAGE = f"""
WITH {FACTS_WITH_WEATHER}
SELECT f.region, f.annee, f.week, count(*) AS n_facts,
       CASE WHEN f.region IS NULL OR f.annee IS NULL OR f.week IS NULL THEN 'null_key'
            WHEN heard.region IS NULL THEN 'no_region'
            WHEN w.region IS NULL THEN 'no_reading' ELSE 'no_temperature' END AS reason
FROM regional_weeks f
LEFT JOIN calendar_weeks w ON f.region = w.region AND f.annee = w.annee AND f.week = w.week
LEFT JOIN (SELECT DISTINCT region_name AS region FROM weather_obs) heard ON f.region = heard.region
WHERE w.temp_moy IS NULL
GROUP BY ALL
"""

REGIONAL_WEATHER_CLEANED = f"""
WITH {TIMESTAMPED_READINGS},
    spellings AS (SELECT DISTINCT raw_label, region FROM ({HARMONIZE_REGION_LABELS}) WHERE region IS NOT NULL),
    measured AS (
        SELECT region, {sunday("observed_at")} AS week_end, avg(temperature_c) AS temp_moy
        FROM timed JOIN spellings ON raw_label = region_name
        WHERE abs(temperature_c) <= 60 AND observed_at IS NOT NULL GROUP BY ALL),
    weeks AS (
        SELECT *, isoyear(week_end)::INT AS annee, weekofyear(week_end)::INT AS week FROM ({build_interpolation_query("measured")})),
    redated AS (
        SELECT zone_id, region AS raw_label, categorie, week, valeur, published_at,
               if(week >= 52 AND year(published_at) = annee AND month(published_at) < 12, annee - 1, annee) AS annee
        FROM regional_weeks
        WHERE categorie IN {SEGMENTS} AND week BETWEEN 1 AND 53 AND regional_weeks.annee IS NOT NULL AND valeur >= 0),
    latest AS (
        SELECT * FROM redated
        QUALIFY row_number() OVER (
            PARTITION BY zone_id, categorie, annee, week
            ORDER BY published_at DESC, valeur DESC, raw_label DESC NULLS LAST) = 1)
SELECT region, categorie, annee, week, count(*) AS n_zones, sum(valeur) AS valeur, temp_moy, is_filled
FROM latest JOIN spellings USING (raw_label) LEFT JOIN weeks USING (region, annee, week)
GROUP BY region, categorie, annee, week, temp_moy, is_filled
"""
