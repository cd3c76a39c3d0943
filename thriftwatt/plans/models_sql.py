"""DuckDB reference SQL for the queries in `models` that have a unique expected result."""

from thriftwatt.plans.shared_sql import SEGMENTS, TRUSTED_READINGS

CONSUMPTION_POINTS_CTE = f"""{TRUSTED_READINGS},
    points AS (
        SELECT zone_id, region, categorie, annee, week, valeur, temp_moy, greatest(15 - temp_moy, 0) AS h
        FROM regional_weeks JOIN trusted_weeks USING (region, annee, week)
        WHERE categorie IN {SEGMENTS} AND valeur IS NOT NULL)"""

TEMPERATURE_CONSUMPTION_CORRELATION = f"""
WITH {CONSUMPTION_POINTS_CTE},
    levels AS (SELECT region, categorie, annee, week, temp_moy, avg(valeur) AS mean FROM points GROUP BY ALL)
SELECT region, categorie, count(*) AS n_weeks,
       if(stddev(mean) < 1e-9 OR stddev(temp_moy) < 1e-9, NULL, corr(mean, temp_moy)) AS correlation
FROM levels GROUP BY region, categorie HAVING count(*) >= 10
"""

THERMOSENSITIVITY_FIT = f"""
WITH {CONSUMPTION_POINTS_CTE},
    lines AS (
        SELECT zone_id, categorie, regr_intercept(valeur, h) AS base_load, regr_slope(valeur, h) AS slope
        FROM points GROUP BY zone_id, categorie HAVING max(h) - min(h) >= 1e-6)
SELECT zone_id, categorie, count(*) AS n_points, base_load, slope,
       sqrt(avg(pow(valeur - base_load - slope * h, 2))) AS rmse
FROM points LEFT JOIN lines USING (zone_id, categorie)
GROUP BY zone_id, categorie, base_load, slope HAVING count(*) >= 26
"""

HEATING_THRESHOLD_SEARCH = f"""
WITH {CONSUMPTION_POINTS_CTE},
    tried AS (
        SELECT zone_id, categorie, valeur, threshold, greatest(threshold - temp_moy, 0) AS need
        FROM (SELECT *, unnest(range(20, 41)) / 2 AS threshold FROM points)),
    lines AS (
        SELECT zone_id, categorie, threshold, regr_intercept(valeur, need) AS base, regr_slope(valeur, need) AS slope
        FROM tried GROUP BY zone_id, categorie, threshold HAVING max(need) - min(need) >= 1e-6),
    fits AS (
        SELECT zone_id, categorie, threshold, slope, sqrt(avg(pow(valeur - base - slope * need, 2))) AS rmse
        FROM tried JOIN lines USING (zone_id, categorie, threshold) GROUP BY ALL),
    best AS (SELECT * FROM fits QUALIFY rmse <= min(rmse) OVER (PARTITION BY zone_id, categorie) + 1e-6),
    sizes AS (SELECT zone_id, categorie, count(*) AS n_points FROM points GROUP BY ALL HAVING count(*) >= 26)
SELECT zone_id, categorie, n_points, threshold, slope, rmse FROM sizes LEFT JOIN best USING (zone_id, categorie)
QUALIFY row_number() OVER (PARTITION BY zone_id, categorie ORDER BY threshold) = 1
"""

WEATHER_ADJUSTED_SAVINGS = f"""
WITH {CONSUMPTION_POINTS_CTE},
    baselines AS (
        SELECT zone_id, categorie, regr_intercept(valeur, h) AS base, regr_slope(valeur, h) AS slope
        FROM points WHERE annee <= 2021 GROUP BY zone_id, categorie HAVING count(*) >= 26 AND max(h) - min(h) >= 1)
SELECT region, categorie, annee, count(*) AS n_points, sum(valeur) AS actual, sum(base + slope * h) AS expected
FROM points JOIN baselines USING (zone_id, categorie) WHERE annee > 2021 GROUP BY ALL
"""

COLD_SNAP_SCENARIO = f"""
WITH {CONSUMPTION_POINTS_CTE},
    lines AS (
        SELECT region, categorie, regr_intercept(valeur, h) AS base, regr_slope(valeur, h) AS slope,
               min(min(temp_moy)) OVER (PARTITION BY region, categorie) - 2 AS temp_scenario
        FROM points GROUP BY region, categorie, zone_id HAVING count(*) >= 26 AND max(h) - min(h) >= 1e-6)
SELECT region, categorie, count(*) AS n_zones, sum(base) AS base_load, sum(slope) AS load_per_degree, temp_scenario,
       sum(base + slope * (15 - temp_scenario)) AS peak_load
FROM lines GROUP BY region, categorie, temp_scenario
"""
