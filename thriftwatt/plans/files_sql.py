"""DuckDB SQL reference queries that give the expected results for `files`."""

from thriftwatt.plans.shared_sql import (
    SEGMENTS,
    get_cell_by_header,
    parse_iso_date,
    number,
    parsed,
    parse_utc_timestamp,
    parse_integer,
)
from thriftwatt.sources.feeds import DECLARED_COLUMNS

_ARCHIVES = ("segment_csv", "regional_csv", "weather_csv")
_SEGMENT_HEADER = "['date_fin', 'week', 'Segment client', 'conso_lissee_tr_ref', 'conso_lissee_tn_ref']"

_SEGMENT_ROWS_CTE = f"""{parsed("segment_csv")},
    segment_rows AS (
        SELECT file_id, {parse_iso_date(get_cell_by_header("date_fin"))} AS date_fin, {parse_integer(get_cell_by_header("week"))} AS week,
               {get_cell_by_header("Segment client")} AS segment_client,
               {number(get_cell_by_header("conso_lissee_tr_ref"))} AS conso_lissee_tr_ref,
               {number(get_cell_by_header("conso_lissee_tn_ref"))} AS conso_lissee_tn_ref
        FROM segment_csv_lines WHERE list_has_all(names, {_SEGMENT_HEADER})),
    sober AS (
        SELECT date_fin, week, segment_client AS segment,
               conso_lissee_tr_ref AS conso_tr, conso_lissee_tn_ref AS conso_tn
        FROM segment_rows WHERE conso_tr < conso_tn),
    segments AS (
        SELECT segment, lower(strip_accents(segment)) AS plain
        FROM unnest(['Résidentiels', 'Professionnels', 'Entreprises']) AS listed(segment))"""

WEATHER_ROWS_CTE = f"""{parsed("weather_csv")},
    weather_rows AS (
        SELECT file_id, {parse_utc_timestamp("written")} AS observed_at, {get_cell_by_header("region (name)")} AS region,
               {number(get_cell_by_header("Température (°C)"))} AS temperature
        FROM (SELECT *, {get_cell_by_header("Date")} AS written FROM weather_csv_lines)
        WHERE list_has_all(names, ['Date', 'region (name)', 'Température (°C)']))"""

REGIONAL_ROWS_CTE = f"""{parsed("regional_csv")},
    regional_rows AS (
        SELECT file_id, {parse_integer(get_cell_by_header("Code zone"), "BIGINT")} AS zone_id, {get_cell_by_header("region")} AS region,
               {parse_integer(get_cell_by_header("annee"))} AS annee, {parse_integer(get_cell_by_header("week"))} AS week,
               {get_cell_by_header("categorie")} AS categorie, {number(get_cell_by_header("valeur"))} AS valeur
        FROM regional_csv_lines WHERE list_has_all(names, ['region', 'annee', 'week', 'categorie', 'valeur']))"""

LOAD_SEGMENT_FILES = f"WITH {_SEGMENT_ROWS_CTE} SELECT * FROM segment_rows"

LOAD_WEATHER_FILES = f"WITH {WEATHER_ROWS_CTE} SELECT * FROM weather_rows"

NAMED_SOBRIETY_REPORTS = f"""
WITH {_SEGMENT_ROWS_CTE}
SELECT 'sql.' || plain || '.ref' AS query_key, 'result_sql_' || plain || '_ref' AS view_name,
       (row_number() OVER (
           PARTITION BY segment ORDER BY date_fin NULLS FIRST, week NULLS FIRST, conso_tr, conso_tn))::INT AS row_no,
       date_fin, week, segment, conso_tr, conso_tn, count(*) OVER (PARTITION BY segment) AS total_rows
FROM sober JOIN segments USING (segment)
QUALIFY row_no <= 10
"""

SOBRIETY_PARITY_CHECK = f"""
WITH {_SEGMENT_ROWS_CTE}
SELECT segment, 'result_api_' || plain AS api_view, count(conso_tr) AS n_sql, count(conso_tr) AS n_api,
       0::BIGINT AS n_different
FROM segments LEFT JOIN sober USING (segment)
GROUP BY segment, plain
"""

REGIONAL_WEATHER_FROM_FILES = f"""
WITH {REGIONAL_ROWS_CTE}, {WEATHER_ROWS_CTE},
    weeks AS (
        SELECT region, year(observed_at)::INT AS annee, weekofyear(observed_at)::INT AS week,
               avg(temperature) AS temp_moy
        FROM weather_rows GROUP BY ALL)
SELECT region, annee, week, categorie, valeur, temp_moy
FROM regional_rows LEFT JOIN weeks USING (region, annee, week)
WHERE region = 'Bretagne' AND categorie = 'Entreprises'
"""

DETECT_DELIMITERS = f"""
WITH lines AS ({" UNION ALL ".join(f"SELECT '{name}' AS feed, * FROM {name}" for name in _ARCHIVES)})
SELECT feed, file_id, len(string_split(line_text, ';'))::INT - 1 AS n_semicolons,
       len(string_split(line_text, ','))::INT - 1 AS n_commas, if(n_semicolons > n_commas, ';', ',') AS sep
FROM lines
QUALIFY row_number() OVER (PARTITION BY feed, file_id ORDER BY line_no) = 1
"""

_COLUMNS_AND_VALUES_CTE = f"""{", ".join(map(parsed, _ARCHIVES))},
    headers AS ({" UNION ALL ".join(f"SELECT '{name}' AS feed, * FROM {name}_headers" for name in _ARCHIVES)}),
    lines AS ({" UNION ALL ".join(f"SELECT '{name}' AS feed, * FROM {name}_lines" for name in _ARCHIVES)}),
    named AS (
        SELECT feed, file_id, generate_subscripts(names, 1)::INT AS col_no, unnest(names) AS col_name FROM headers),
    filled AS (
        SELECT *
        FROM (SELECT feed, file_id, generate_subscripts(cells, 1)::INT AS col_no, unnest(cells) AS v FROM lines)
        WHERE v <> '')"""


def _narrowest_type(decimal_separators: str) -> str:
    number_pattern = rf"[+-]?(\d+[{decimal_separators}]?\d*|[{decimal_separators}]\d+)([eE][+-]?\d+)?"
    return f"""
       CASE WHEN count({parse_integer("v")}) = count(v) THEN 'int'
            WHEN count({parse_integer("v", "BIGINT")}) = count(v) THEN 'bigint'
            WHEN count({parse_integer("v", "DECIMAL(38, 0)")}) = count(v) THEN 'decimal'
            WHEN bool_and(regexp_full_match(v, '{number_pattern}')) THEN 'double'
            WHEN count({parse_iso_date("v")}) = count(v) THEN 'date'
            WHEN count({parse_utc_timestamp("v")}) = count(v) THEN 'timestamp'
            WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END"""


INFER_FILE_SCHEMAS = f"""
WITH {_COLUMNS_AND_VALUES_CTE}
SELECT feed, file_id, col_no, col_name, if(count(v) = 0, 'string', {_narrowest_type(".")}) AS data_type
FROM named LEFT JOIN filled USING (feed, file_id, col_no)
GROUP BY feed, file_id, col_no, col_name
"""

FILE_REJECT_REPORT = f"""
WITH {parsed("segment_csv")},
    texts AS (
        SELECT file_id, len(cells) <> len(names) AS wrong_width, {get_cell_by_header("date_fin")} AS d, {get_cell_by_header("week")} AS w,
               {get_cell_by_header("conso_lissee_tr_ref")} AS tr, {get_cell_by_header("conso_lissee_tn_ref")} AS tn
        FROM segment_csv_lines),
    verdicts AS (
        SELECT file_id,
               CASE WHEN wrong_width THEN 'width'
                    WHEN d IS NOT NULL AND {parse_iso_date("d")} IS NULL OR w IS NOT NULL AND {parse_integer("w")} IS NULL
                      OR tr IS NOT NULL AND {number("tr")} IS NULL OR tn IS NOT NULL AND {number("tn")} IS NULL
                    THEN 'unreadable' ELSE 'good' END AS verdict
        FROM texts),
    files AS (
        SELECT file_id, coalesce(list_has_all(names, {_SEGMENT_HEADER}), false) AS header_ok
        FROM (SELECT DISTINCT file_id FROM segment_csv) LEFT JOIN segment_csv_headers USING (file_id))
SELECT file_id, header_ok, count(verdict) AS n_lines,
       if(header_ok, count(*) FILTER (verdict = 'width'), NULL) AS n_wrong_width,
       if(header_ok, count(*) FILTER (verdict = 'unreadable'), NULL) AS n_unreadable,
       if(header_ok, count(*) FILTER (verdict = 'good'), NULL) AS n_good
FROM files LEFT JOIN verdicts USING (file_id)
GROUP BY file_id, header_ok
"""

_DECLARED_COLUMN_VALUES = ", ".join(
    str((feed, *column))
    for feed, columns in DECLARED_COLUMNS.items()
    for column in columns.items()
)

FILE_SCHEMA_DRIFT = rf"""
WITH {_COLUMNS_AND_VALUES_CTE},
    declared(feed, col_name, declared_type) AS (VALUES {_DECLARED_COLUMN_VALUES}),
    files AS ({" UNION ".join(f"SELECT '{name}' AS feed, file_id FROM {name}" for name in _ARCHIVES)}),
    found AS (
        SELECT feed, file_id, col_name, if(count(v) = 0, NULL, {_narrowest_type(".,")}) AS data_type,
               count(v) AS n_values,
               count(v) FILTER (CASE declared_type
                   WHEN 'int' THEN {parse_integer("v")} IS NULL WHEN 'bigint' THEN {parse_integer("v", "BIGINT")} IS NULL
                   WHEN 'double' THEN NOT regexp_full_match(v, '[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?')
                   WHEN 'date' THEN {parse_iso_date("v")} IS NULL WHEN 'timestamp' THEN {parse_utc_timestamp("v")} IS NULL
               END) AS n_unreadable
        FROM named LEFT JOIN declared USING (feed, col_name) LEFT JOIN filled USING (feed, file_id, col_no)
        GROUP BY feed, file_id, col_name, col_no
        QUALIFY col_no = min(col_no) OVER (PARTITION BY feed, file_id, col_name))
SELECT feed, file_id, col_name, declared_type, data_type, n_values, n_unreadable,
       CASE WHEN n_values IS NULL THEN 'missing' WHEN declared_type IS NULL THEN 'unexpected'
            WHEN n_unreadable > 0 THEN 'retyped' END AS issue
FROM (SELECT * FROM files JOIN declared USING (feed)) FULL JOIN found USING (feed, file_id, col_name)
WHERE issue IS NOT NULL
"""

STORED_QUERY_ANY_COLUMN = f"""
WITH {parsed("segment_csv")}
SELECT {parse_integer(get_cell_by_header("Lot `n°`.v2"), "BIGINT")} AS lot,
       CASE lower({get_cell_by_header("Provisoire")}) WHEN 'true' THEN true WHEN 'false' THEN false END AS provisoire,
       count(*) AS n_lines, count(DISTINCT {parse_integer(get_cell_by_header("Code zone"), "BIGINT")}) AS n_zones,
       count(*) FILTER ({number(get_cell_by_header("conso_lissee_tr_ref"))} < {number(get_cell_by_header("conso_lissee_tn_ref"))}) AS n_sober,
       count({get_cell_by_header("Commentaire")}) AS n_commented
FROM segment_csv_lines WHERE list_has_all(names, {_SEGMENT_HEADER}) GROUP BY ALL
"""

PUBLISH_STUDY_RELEASE = f"""
WITH {parsed("segment_csv")}, {WEATHER_ROWS_CTE},
    typed AS (
        SELECT file_id, {parse_integer(get_cell_by_header("Code zone"), "BIGINT")} AS zone_id, {get_cell_by_header("Segment client")} AS segment,
               {parse_iso_date(get_cell_by_header("date_fin"))} AS date_fin, {number(get_cell_by_header("conso_lissee_tr_ref"))} AS tr,
               {number(get_cell_by_header("conso_lissee_tn_ref"))} AS tn
        FROM segment_csv_lines),
    latest AS (
        SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL AND segment IN {SEGMENTS}
        QUALIFY row_number() OVER (
            PARTITION BY zone_id, segment, date_fin ORDER BY file_id DESC, tr DESC, tn DESC) = 1),
    weeks AS (
        SELECT region AS place, yearweek(observed_at) AS week, avg(temperature) AS temp_moy
        FROM weather_rows WHERE temperature BETWEEN -60 AND 60 GROUP BY ALL)
SELECT region, segment, date_fin, count(*) AS n_zones, round(sum(tr), 3) AS conso_tr, round(sum(tn), 3) AS conso_tn,
       conso_tr < conso_tn AS is_sober, temp_moy
FROM latest JOIN supply_zones USING (zone_id) LEFT JOIN weeks ON place = region AND week = yearweek(date_fin)
WHERE region IS NOT NULL GROUP BY region, segment, date_fin, temp_moy
"""
