"""DuckDB SQL reference queries that define the expected results for `weather`."""

from thriftwatt.plans.shared_sql import (
    TIMESTAMPED_READINGS,
    TRUSTED_READINGS,
    build_interpolation_query,
    sunday,
)

_DAILY_TEMPERATURES = f"""{TRUSTED_READINGS},
    days AS (
        SELECT region, annee, week, day, avg(temperature_c) AS temp_day, min(temperature_c) AS lowest
        FROM trusted GROUP BY ALL)"""

WEATHER_WEEKLY = f"""
WITH {TIMESTAMPED_READINGS}
SELECT region_name AS region, weekofyear(observed_at)::INT AS week, year(observed_at)::INT AS annee,
       avg(temperature_c) AS temp_moy
FROM timed WHERE region_name = 'Bretagne' GROUP BY ALL
"""

WEATHER_WEEKLY_ISO = f"""
WITH {TIMESTAMPED_READINGS}
SELECT region_name AS region, isoyear(observed_at)::INT AS annee, weekofyear(observed_at)::INT AS week,
       count(temperature_c) AS n_obs, avg(temperature_c) AS temp_moy
FROM timed WHERE region_name IS NOT NULL AND observed_at IS NOT NULL GROUP BY ALL
"""

YEAR_END_WEEK_AUDIT = f"""
WITH {TRUSTED_READINGS},
    affected AS (
        SELECT region, annee, week FROM trusted WHERE annee <> year(day)
        UNION SELECT region, year(day)::INT, week FROM trusted WHERE annee <> year(day)),
    by_calendar AS (
        SELECT region, year(day)::INT AS annee, week, count(*) AS n, avg(temperature_c) AS temp_calendar
        FROM trusted GROUP BY region, year(day), week),
    by_iso AS (SELECT region, annee, week, count(*) AS n, avg(temperature_c) AS temp_iso FROM trusted GROUP BY ALL)
SELECT region, annee, week, coalesce(by_calendar.n, 0) AS n_calendar, temp_calendar,
       coalesce(by_iso.n, 0) AS n_iso, temp_iso
FROM affected LEFT JOIN by_calendar USING (region, annee, week) LEFT JOIN by_iso USING (region, annee, week)
"""

HEATING_DEGREE_DAYS = f"""
WITH {_DAILY_TEMPERATURES}
SELECT region, annee, week, count(*)::INT AS n_days, sum(if(18 - temp_day < 1e-9, 0, 18 - temp_day)) AS degree_days
FROM days GROUP BY ALL
"""

COLD_SPELLS = f"""
WITH {_DAILY_TEMPERATURES},
    cold AS (
        SELECT *, day - 1 IS DISTINCT FROM lag(day) OVER (PARTITION BY region ORDER BY day) AS starts
        FROM days WHERE round(temp_day, 6) < 5),
    numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY region ORDER BY day) AS spell FROM cold)
SELECT region, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days, min(lowest) AS temp_min
FROM numbered GROUP BY region, spell HAVING count(*) >= 3
"""

TEMPERATURE_VS_NORMAL = f"""
WITH {TRUSTED_READINGS}
SELECT w.region, w.annee, w.week, w.temp_moy, count(o.annee)::INT AS n_years, avg(o.temp_moy) AS temp_normal,
       if(abs(w.temp_moy - temp_normal) <= 1e-9, 0, w.temp_moy - temp_normal) AS anomaly
FROM trusted_weeks w LEFT JOIN trusted_weeks o ON o.region = w.region AND o.week = w.week AND o.annee <> w.annee
GROUP BY w.region, w.annee, w.week, w.temp_moy
"""

FILL_WEATHER_GAPS = (
    f"WITH {TRUSTED_READINGS} {build_interpolation_query('trusted_weeks')}"
)

STATION_BALANCED_TEMPERATURE = f"""
WITH {TRUSTED_READINGS},
    days AS (
        SELECT region, annee, week, station_id, day, avg(temperature_c) AS t, count(*) AS n FROM trusted GROUP BY ALL),
    stations AS (SELECT region, annee, week, station_id, avg(t) AS t, sum(n) AS n FROM days GROUP BY ALL)
SELECT region, annee, week, count(*) AS n_stations, avg(t) AS temp_balanced, temp_moy, max(n) / sum(n) AS top_share
FROM stations JOIN trusted_weeks USING (region, annee, week) GROUP BY ALL
"""

STATION_OUTAGES = f"""
WITH {TIMESTAMPED_READINGS},
    instants AS (
        SELECT DISTINCT station_id, observed_at FROM timed WHERE observed_at IS NOT NULL AND temperature_c IS NOT NULL)
SELECT station_id, observed_at AS last_seen,
       lead(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS next_seen,
       (epoch_us(next_seen) - epoch_us(last_seen)) / 3.6e9 AS gap_hours
FROM instants QUALIFY gap_hours > 48
"""

TEMPERATURE_OUTLIERS = f"""
WITH {TIMESTAMPED_READINGS}
SELECT station_id, region_name AS region, observed_at, temperature_c, median(temperature_c) OVER same_day AS day_median
FROM timed WHERE region_name IS NOT NULL AND temperature_c IS NOT NULL AND observed_at IS NOT NULL
WINDOW same_day AS (PARTITION BY region_name, observed_at::DATE)
QUALIFY count(*) OVER same_day >= 3 AND round(abs(temperature_c - day_median), 6) > 10
"""

NEAREST_STATION = """
SELECT zone_id, nearest.station_id, sqrt(nearest.squared) AS distance_m
FROM (
    SELECT zone_id, (
        SELECT min({
            'squared': (s.x_m::HUGEINT - z.x_m) * (s.x_m::HUGEINT - z.x_m)
                     + (s.y_m::HUGEINT - z.y_m) * (s.y_m::HUGEINT - z.y_m),
            'station_id': s.station_id})
        FROM weather_stations s
        WHERE s.x_m IS NOT NULL AND s.y_m IS NOT NULL AND z.x_m IS NOT NULL AND z.y_m IS NOT NULL) AS nearest
    FROM supply_zones z)
"""

ZONE_LOCAL_TEMPERATURE = f"""
WITH {TIMESTAMPED_READINGS},
    plausible AS (SELECT *, {sunday("observed_at")} AS week_end FROM timed WHERE abs(temperature_c) <= 60),
    by_station AS (SELECT station_id, week_end, avg(temperature_c) AS near FROM plausible GROUP BY ALL),
    by_region AS (SELECT region_name AS region, week_end, avg(temperature_c) AS wide FROM plausible GROUP BY ALL)
SELECT zone_id, week_end, station_id, coalesce(near, wide) AS temp_local,
       CASE WHEN near IS NOT NULL THEN 'station' WHEN wide IS NOT NULL THEN 'region' END AS source
FROM (SELECT DISTINCT zone_id, {sunday("date_fin")} AS week_end FROM segment_weeks WHERE date_fin IS NOT NULL)
LEFT JOIN supply_zones USING (zone_id)
LEFT JOIN ({NEAREST_STATION}) USING (zone_id)
LEFT JOIN by_station USING (station_id, week_end)
LEFT JOIN by_region USING (region, week_end)
"""

TEMPERATURE_LAPSE_RATE = f"""
WITH {TRUSTED_READINGS},
    days AS (
        SELECT region, day, station_id, altitude_m, avg(temperature_c) AS t
        FROM trusted JOIN weather_stations USING (station_id) WHERE altitude_m IS NOT NULL GROUP BY ALL),
    centred AS (
        SELECT region, day, altitude_m - avg(altitude_m) OVER same_day AS x, t - avg(t) OVER same_day AS y
        FROM days WINDOW same_day AS (PARTITION BY region, day)
        QUALIFY count(DISTINCT altitude_m) OVER same_day > 1)
SELECT region, count(DISTINCT day) AS n_days, 100 * sum(x * y) / sum(x * x) AS degrees_per_100m
FROM centred GROUP BY region
"""
