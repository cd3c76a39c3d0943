"""DuckDB reference SQL defining the expected results of the queries in `savings`."""

from thriftwatt.plans.shared_sql import LATEST_FIGURES, TRUSTED_READINGS, sunday
from thriftwatt.plans.weather_sql import COLD_SPELLS, TEMPERATURE_VS_NORMAL

_FIGURES_WITH_REGION_CTE = f"""{LATEST_FIGURES},
    located AS (
        SELECT *, isoyear(date_fin)::INT AS annee, conso_tn - conso_tr AS saving
        FROM figures LEFT JOIN supply_zones USING (zone_id))"""

_FIGURES_WITH_TEMPERATURE_CTE = f"""{_FIGURES_WITH_REGION_CTE}, {TRUSTED_READINGS},
    with_temperature AS (
        SELECT l.*, temp_moy
        FROM located l LEFT JOIN trusted_weeks w ON l.region = w.region AND week_end = {sunday("date_fin")})"""

SAVINGS_ROLLUP = f"""
WITH {_FIGURES_WITH_REGION_CTE}
SELECT (3 - grouping(segment) - grouping(annee) - grouping(region))::INT AS depth, segment, annee, region,
       count(*) AS n_weeks, avg((conso_tr < conso_tn)::INT) AS sober_share, round(sum(saving), 3) AS saved
FROM located GROUP BY ROLLUP (segment, annee, region) HAVING count(*) > 0
"""

TOP_SAVING_ZONES = f"""
WITH {_FIGURES_WITH_REGION_CTE}
SELECT segment, annee,
       (row_number() OVER (PARTITION BY segment, annee ORDER BY round(sum(saving), 3) DESC, zone_id))::INT AS rank_no,
       zone_id, zone_name, region, count(*)::INT AS n_weeks, round(sum(saving), 3) AS saved
FROM located GROUP BY segment, annee, zone_id, zone_name, region
QUALIFY rank_no <= 10
"""

WINTER_CUMULATIVE_SAVINGS = f"""
WITH {_FIGURES_WITH_REGION_CTE},
    winters AS (
        SELECT *, (year(date_fin) - if(month(date_fin) <= 3, 1, 0))::INT AS winter FROM located
        WHERE region IS NOT NULL AND month(date_fin) IN (10, 11, 12, 1, 2, 3))
SELECT region, segment, date_fin, winter, sum(sum(conso_tr)) OVER season AS cum_tr,
       sum(sum(conso_tn)) OVER season AS cum_tn, round(cum_tn - cum_tr, 3) AS cum_saved
FROM winters GROUP BY region, segment, date_fin, winter
WINDOW season AS (PARTITION BY region, segment, winter ORDER BY date_fin)
"""

SEGMENTS_SIDE_BY_SIDE = f"""
WITH {LATEST_FIGURES}
SELECT zone_id, date_fin,
       sum(conso_tn - conso_tr) FILTER (segment = 'Résidentiels') AS saved_residentiels,
       sum(conso_tn - conso_tr) FILTER (segment = 'Professionnels') AS saved_professionnels,
       sum(conso_tn - conso_tr) FILTER (segment = 'Entreprises') AS saved_entreprises,
       count(*)::INT AS n_segments, (count(*) FILTER (conso_tr < conso_tn))::INT AS n_sober
FROM figures GROUP BY zone_id, date_fin
"""

SOBER_STREAKS = f"""
WITH {LATEST_FIGURES},
    sober AS (
        SELECT *, date_fin - 7 IS DISTINCT FROM lag(date_fin) OVER (
            PARTITION BY zone_id, segment ORDER BY date_fin) AS starts
        FROM figures WHERE conso_tr < conso_tn AND isodow(date_fin) = 7),
    numbered AS (
        SELECT *, sum(starts::INT) OVER (PARTITION BY zone_id, segment ORDER BY date_fin) AS streak FROM sober)
SELECT zone_id, segment, min(date_fin) AS first_date, max(date_fin) AS last_date, count(*)::INT AS n_weeks,
       sum(conso_tn - conso_tr) AS saved
FROM numbered GROUP BY zone_id, segment, streak
"""

ROLLING_SOBRIETY_RATIO = f"""
WITH {LATEST_FIGURES}
SELECT f.zone_id, f.segment, f.date_fin, count(*)::INT AS n_weeks,
       if(round(sum(p.conso_tn), 3) > 0, sum(p.conso_tr) / sum(p.conso_tn), NULL) AS ratio
FROM figures f JOIN figures p
  ON p.zone_id = f.zone_id AND p.segment = f.segment AND p.date_fin BETWEEN f.date_fin - 27 AND f.date_fin
GROUP BY ALL
"""

YEAR_OVER_YEAR_CONSUMPTION = f"""
WITH {LATEST_FIGURES}
SELECT f.segment, f.date_fin, count(*) AS n_zones, count(*) FILTER (f.conso_tr < p.conso_tr) AS n_lower,
       sum(f.conso_tr) AS conso_tr, sum(p.conso_tr) AS prior_tr,
       if(round(sum(p.conso_tr), 3) = 0, NULL, sum(f.conso_tr) / sum(p.conso_tr)) AS ratio
FROM figures f JOIN figures p ON p.zone_id = f.zone_id AND p.segment = f.segment AND p.date_fin = f.date_fin - 364
GROUP BY f.segment, f.date_fin
"""

CONSUMPTION_CHANGE_BRIDGE = f"""
WITH {LATEST_FIGURES}, year_before AS (SELECT * REPLACE (date_fin + 364 AS date_fin) FROM figures)
SELECT segment, date_fin, sum(p.conso_tr) AS prior_tr,
       round(coalesce(sum(f.conso_tr) FILTER (p.conso_tr IS NULL), 0), 3) AS zones_joined,
       round(coalesce(-sum(p.conso_tr) FILTER (f.conso_tr IS NULL), 0), 3) AS zones_left,
       round(coalesce(sum(f.conso_tn - p.conso_tn), 0), 3) AS normal_change,
       round(coalesce(sum((f.conso_tr - f.conso_tn) - (p.conso_tr - p.conso_tn)), 0), 3) AS excess_change,
       sum(f.conso_tr) AS conso_tr
FROM figures f FULL JOIN year_before p USING (zone_id, segment, date_fin)
GROUP BY segment, date_fin HAVING count(f.conso_tr) > 0 AND count(p.conso_tr) > 0
"""

SOBRIETY_ONSET = f"""
WITH {LATEST_FIGURES},
    ratios AS (SELECT *, least(1.5, greatest(0.5, conso_tr / conso_tn)) AS r FROM figures WHERE conso_tn > 0),
    splits AS (
        SELECT zone_id, segment, date_fin, count(*) OVER earlier AS n_before, count(*) OVER later AS n_after,
               avg(r) OVER earlier AS ratio_before, avg(r) OVER later AS ratio_after,
               n_before * var_pop(r) OVER earlier + n_after * var_pop(r) OVER later AS deviation
        FROM ratios
        WINDOW earlier AS (
                   PARTITION BY zone_id, segment ORDER BY date_fin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
               later AS (
                   PARTITION BY zone_id, segment ORDER BY date_fin ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
    best AS (
        SELECT * FROM splits WHERE n_before >= 13 AND n_after >= 13
        QUALIFY deviation <= min(deviation) OVER (PARTITION BY zone_id, segment) + 1e-9)
SELECT zone_id, segment, (n_before + n_after)::INT AS n_weeks, date_fin AS onset_date, ratio_before, ratio_after
FROM best QUALIFY row_number() OVER (PARTITION BY zone_id, segment ORDER BY date_fin) = 1
"""

SOBER_WEEKS_WITH_TEMPERATURE = f"""
WITH {_FIGURES_WITH_TEMPERATURE_CTE}
SELECT zone_id, segment, date_fin, region, conso_tr, conso_tn, temp_moy FROM with_temperature
WHERE conso_tr < conso_tn
"""

SOBRIETY_BY_TEMPERATURE_BAND = f"""
WITH {_FIGURES_WITH_TEMPERATURE_CTE}
SELECT segment, (floor(round(temp_moy, 6) / 5) * 5)::INT AS band_from, count(*) AS n_weeks,
       count(*) FILTER (conso_tr < conso_tn) AS n_sober, round(sum(saving), 3) AS saved
FROM with_temperature GROUP BY ALL
"""

LOAD_WEIGHTED_TEMPERATURE = f"""
WITH {_FIGURES_WITH_TEMPERATURE_CTE}
SELECT segment, date_fin, weighted_avg(temp_moy, conso_tn) AS temp_weighted,
       sum(if(temp_moy IS NULL, 0, conso_tn)) / sum(conso_tn) AS covered_share
FROM with_temperature WHERE conso_tn > 0 GROUP BY segment, date_fin
"""

MONTHLY_SAVINGS = f"""
WITH {_FIGURES_WITH_REGION_CTE},
    days AS (SELECT *, date_fin - unnest(range(7))::INT AS day FROM located)
SELECT region, segment, date_trunc('month', day)::DATE AS month_start, count(DISTINCT day)::INT AS n_days,
       sum(d.conso_tr) / 7 AS conso_tr, sum(d.conso_tn) / 7 AS conso_tn, sum(saving) / 7 AS saved
FROM days d GROUP BY ALL
"""

ZONE_PEER_RANKS = f"""
WITH {_FIGURES_WITH_REGION_CTE},
    rates AS (
        SELECT zone_id, region, segment, annee,
               round(sum(saving), 3) / round(sum(conso_tn), 3) AS saving_rate
        FROM located WHERE region IS NOT NULL GROUP BY ALL HAVING round(sum(conso_tn), 3) > 0)
SELECT z.zone_id, region, segment, annee, z.saving_rate, count(*) AS n_peers,
       avg((1 + sign(z.saving_rate - peer.saving_rate)) / 2) AS percentile
FROM rates z JOIN rates peer USING (region, segment, annee)
GROUP BY z.zone_id, region, segment, annee, z.saving_rate
"""

SAVINGS_CONCENTRATION = f"""
WITH {_FIGURES_WITH_REGION_CTE},
    years AS (SELECT segment, annee, zone_id, round_even(sum(saving) * 1000, 0) AS kwh FROM located GROUP BY ALL),
    savers AS (
        SELECT *, sum(kwh) OVER (PARTITION BY segment, annee) AS total,
               sum(kwh) OVER (PARTITION BY segment, annee ORDER BY kwh DESC, zone_id) - kwh AS ahead
        FROM years WHERE kwh > 0),
    spreads AS (
        SELECT segment, annee, avg(abs(a.kwh - b.kwh)) / (2 * avg(a.kwh)) AS gini
        FROM savers a JOIN savers b USING (segment, annee) GROUP BY segment, annee)
SELECT segment, annee, count(*) AS n_savers, sum(kwh) / 1000 AS saved,
       count(*) FILTER (2 * ahead < total) AS n_for_half,
       count(*) FILTER (10 * ahead < 9 * total) AS n_for_nine_tenths, gini
FROM savers JOIN spreads USING (segment, annee) GROUP BY segment, annee, gini
"""

SOBRIETY_PERSISTENCE = f"""
WITH {LATEST_FIGURES},
    winters AS (
        SELECT zone_id, segment, year(date_fin - INTERVAL 6 MONTH)::INT AS winter,
               round(sum(conso_tn - conso_tr), 3) > 0 AS saves
        FROM figures WHERE month(date_fin) NOT BETWEEN 4 AND 9 GROUP BY ALL HAVING count(*) >= 13)
SELECT w.segment, w.winter, count(*) FILTER (p.saves AND w.saves) AS n_kept,
       count(*) FILTER (p.saves AND NOT w.saves) AS n_lapsed, count(*) FILTER (w.saves AND NOT p.saves) AS n_started,
       count(*) FILTER (NOT (p.saves OR w.saves)) AS n_neither, avg(w.saves::INT) FILTER (p.saves) AS retention
FROM winters w JOIN winters p ON p.zone_id = w.zone_id AND p.segment = w.segment AND p.winter = w.winter - 1
GROUP BY w.segment, w.winter
"""

COLD_SPELL_SAVINGS = f"""
WITH {_FIGURES_WITH_REGION_CTE}
SELECT region, first_day, last_day, temp_min, segment, count(*) AS n_figures, count(*) FILTER (saving > 0) AS n_sober,
       sum(l.conso_tr) AS conso_tr, sum(l.conso_tn) AS conso_tn,
       if(round(sum(l.conso_tn), 3) > 0, sum(l.conso_tr) / sum(l.conso_tn), NULL) AS ratio
FROM ({COLD_SPELLS}) JOIN located l USING (region)
WHERE {sunday("date_fin")} BETWEEN first_day AND last_day + 6
GROUP BY region, first_day, last_day, temp_min, segment
"""

WEEKLY_BULLETIN = f"""
WITH {_FIGURES_WITH_REGION_CTE},
    regions AS (
        SELECT region, segment, annee, weekofyear(date_fin) AS week, {sunday("date_fin")} AS week_end, count(*) AS n,
               count(*) FILTER (saving > 0) AS n_sober, sum(saving) AS saved, sum(conso_tn) AS normal
        FROM located GROUP BY ALL),
    weeks AS (
        SELECT segment, annee, week_end, sum(n) AS n, sum(n_sober) AS n_sober, sum(saved) AS saved, sum(normal) AS tn,
               weighted_avg(if(normal > 0, temp_moy, NULL), normal) AS temp_weighted,
               weighted_avg(if(normal > 0, anomaly, NULL), normal) AS temp_anomaly
        FROM regions LEFT JOIN ({TEMPERATURE_VS_NORMAL}) USING (region, annee, week) GROUP BY ALL),
    earlier AS (
        SELECT w.*, e.saved AS e_saved, e.tn AS e_tn, e.week_end > w.week_end - 28 AS recent, e.annee AS e_annee
        FROM weeks w JOIN weeks e ON e.segment = w.segment AND e.week_end BETWEEN w.week_end - 371 AND w.week_end)
SELECT segment, week_end, n::BIGINT AS n_figures, n_sober / n AS sober_share,
       if(round(tn, 3) > 0, saved / tn, NULL) AS saving_rate,
       if(round(sum(e_tn) FILTER (recent), 3) > 0, sum(e_saved) FILTER (recent) / sum(e_tn) FILTER (recent), NULL)
           AS four_week_rate,
       round(sum(e_saved) FILTER (e_annee = annee), 3) AS saved_this_year, temp_weighted, temp_anomaly
FROM earlier GROUP BY segment, week_end, n, n_sober, saved, tn, temp_weighted, temp_anomaly
"""

WINTER_PEAK_WEEKS = f"""
WITH {LATEST_FIGURES}, {TRUSTED_READINGS},
    weekly AS (
        SELECT zone_id, segment, date_fin + (3 - (isodow(date_fin) + 3) % 7)::INT AS week_end, conso_tr, conso_tn
        FROM usable
        QUALIFY row_number() OVER (
            PARTITION BY zone_id, segment, week_end ORDER BY published_at DESC, conso_tr DESC, conso_tn DESC) = 1),
    measures AS (UNPIVOT weekly ON conso_tr, conso_tn INTO NAME measure VALUE given),
    compared AS (
        SELECT zone_id, segment, measure, m.week_end, m.given,
               if(count(*) >= 5, list_sort(list(near.given))[(count(*) + 1) // 2], 0) AS typical
        FROM measures m JOIN measures near USING (zone_id, segment, measure)
        WHERE abs(near.week_end - m.week_end) <= 28 GROUP BY zone_id, segment, measure, m.week_end, m.given),
    mended AS (
        SELECT *, typical > 0 AND given NOT BETWEEN typical / 3 AND typical * 3 AS is_wrong,
               CASE WHEN NOT is_wrong THEN given WHEN -given BETWEEN typical / 2 AND typical * 2 THEN -given
                    WHEN given / 10 BETWEEN typical / 2 AND typical * 2 THEN given / 10 ELSE typical END AS amount
        FROM compared),
    weeks AS (
        SELECT region, year(week_end - INTERVAL 6 MONTH)::INT AS winter, week_end,
               sum(amount) FILTER (measure = 'conso_tr') AS peak_tr, sum(amount) FILTER (measure = 'conso_tn') AS tn,
               count(*) FILTER (is_wrong) AS n_wrong
        FROM mended JOIN supply_zones USING (zone_id)
        WHERE region IS NOT NULL AND month(week_end) NOT BETWEEN 4 AND 9 GROUP BY ALL)
SELECT region, winter, week_end, peak_tr, max(tn) OVER season AS peak_tn,
       if(round(peak_tn, 3) > 0, peak_tr / peak_tn, NULL) AS ratio, temp_moy,
       (sum(n_wrong) OVER season)::BIGINT AS n_repaired
FROM weeks LEFT JOIN trusted_weeks USING (region, week_end)
WINDOW season AS (PARTITION BY region, winter)
QUALIFY row_number() OVER (season ORDER BY round(peak_tr, 3) DESC, week_end DESC) = 1
"""

SAVINGS_PER_CUSTOMER = f"""
WITH {_FIGURES_WITH_REGION_CTE},
    counts AS (
        SELECT zone_id, segment, counted_on, max(n_customers) AS n
        FROM (SELECT zone_id, unnest(customers, recursive := true) FROM zone_details)
        WHERE n_customers > 0 AND counted_on IS NOT NULL GROUP BY ALL)
SELECT region, f.segment, annee, count(*) AS n_weeks, count(n) AS n_counted,
       coalesce(sum(n), 0)::BIGINT AS customer_weeks,
       1000 * sum(saving) FILTER (n IS NOT NULL) / sum(n) AS kwh_per_customer_week
FROM located f ASOF LEFT JOIN counts c ON f.zone_id = c.zone_id AND f.segment = c.segment AND date_fin >= counted_on
GROUP BY ALL
"""

SAVINGS_HOTSPOTS = f"""
WITH {_FIGURES_WITH_REGION_CTE},
    rates AS (
        SELECT annee, zone_id, floor(x_m / 25000)::BIGINT AS cell_x, floor(y_m / 25000)::BIGINT AS cell_y,
               greatest(-1, least(1, sum(saving) / sum(conso_tn))) AS rate
        FROM located WHERE x_m IS NOT NULL AND y_m IS NOT NULL GROUP BY ALL HAVING round(sum(conso_tn), 3) > 0),
    pairs AS (
        SELECT annee, c.cell_x, c.cell_y, rate, greatest(abs(r.cell_x - c.cell_x), abs(r.cell_y - c.cell_y)) AS steps
        FROM (SELECT DISTINCT annee, cell_x, cell_y FROM rates) c JOIN rates r USING (annee))
SELECT annee, cell_x, cell_y, count(*) FILTER (steps = 0) AS n_zones, count(*) FILTER (steps <= 1) AS n_around,
       avg(rate) FILTER (steps <= 1) AS rate_around,
       CASE WHEN var_pop(rate) > 1e-12 AND n_around < count(*) THEN
           (sum(rate) FILTER (steps <= 1) - n_around * avg(rate))
           / (stddev_pop(rate) * sqrt((count(*) * n_around - n_around * n_around) / (count(*) - 1))) END AS z_score
FROM pairs GROUP BY annee, cell_x, cell_y
"""

COMPLETED_SEGMENT_WEEKS = f"""
WITH {LATEST_FIGURES},
    known AS (
        SELECT zone_id, segment, {sunday("date_fin")} AS week_end, arg_max(conso_tr, date_fin) AS tr,
               arg_max(conso_tn, date_fin) AS tn
        FROM figures GROUP BY ALL),
    grid AS (
        SELECT zone_id, segment, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
        FROM known GROUP BY zone_id, segment),
    flanked AS (
        SELECT g.*, a.tr AS a_tr, a.tn AS a_tn, b.tr AS b_tr, b.tn AS b_tn,
               (g.week_end - a.week_end) / greatest(b.week_end - a.week_end, 1) AS along
        FROM grid g
        ASOF JOIN known a ON g.zone_id = a.zone_id AND g.segment = a.segment AND g.week_end >= a.week_end
        ASOF JOIN known b ON g.zone_id = b.zone_id AND g.segment = b.segment AND g.week_end <= b.week_end)
SELECT zone_id, segment, week_end, a_tr * (1 - along) + b_tr * along AS conso_tr,
       a_tn * (1 - along) + b_tn * along AS conso_tn, along > 0 AS is_filled
FROM flanked
"""
