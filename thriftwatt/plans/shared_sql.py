"""Shared DuckDB expressions and CTEs used to build the reference queries."""

SEGMENTS = "('Résidentiels', 'Professionnels', 'Entreprises')"


def parse_utc_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO date or datetime as a UTC timestamp, or null if invalid."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
    tz_pattern = r"(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d)?)"
    with_time = f"if(length({expr}) = 10, {expr} || ' 00:00', {expr})"
    with_seconds = rf"regexp_replace({with_time}, '^(.{{16}})([^:]|$)', '\1:00\2')"
    with_offset = f"{with_seconds} || if(regexp_matches({expr}[11:], '[Z+-]'), '', 'Z')"
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d([T ]{time_pattern}{tz_pattern}?)?') AND {expr} > '0001'
        THEN make_timestamp(epoch_us(try_cast({with_offset} AS TIMESTAMPTZ))) END"""


def parse_iso_date(expr: str) -> str:
    """Return SQL that parses a yyyy-MM-dd date, or null if invalid."""
    return rf"if(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} > '0001', try_cast({expr} AS DATE), NULL)"


def parse_integer(expr: str, sql_type: str = "INT") -> str:
    """Return SQL that parses an integer as `sql_type`, or null if invalid or out of range."""
    return rf"if(regexp_full_match({expr}, '[+-]?\d+'), try_cast({expr} AS {sql_type}), NULL)"


def number(expr: str) -> str:
    """Return SQL that parses a finite number with a decimal point or comma, or null if invalid."""
    pattern = r"[+-]?(\d+([.,]\d*)?|[.,]\d+)([eE][+-]?\d+)?"
    value = f"try_cast(replace({expr}, ',', '.') AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def sunday(date_expr: str) -> str:
    """Return SQL for the Sunday ending the ISO week that contains `date_expr`."""
    return f"({date_expr}::DATE + (7 - isodow({date_expr}))::INT)"


def build_interpolation_query(weekly_table: str) -> str:
    """Return SQL that linearly interpolates missing weeks in a table of `region`, `week_end` and `temp_moy`."""
    return f"""
    SELECT g.region, g.week_end,
           if(a.week_end = b.week_end, a.temp_moy,
              a.temp_moy + (b.temp_moy - a.temp_moy) * (g.week_end - a.week_end) / (b.week_end - a.week_end)
           ) AS temp_moy,
           a.week_end <> b.week_end AS is_filled
    FROM (SELECT region, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
          FROM {weekly_table} GROUP BY region) g
    ASOF JOIN {weekly_table} a ON g.region = a.region AND g.week_end >= a.week_end
    ASOF JOIN {weekly_table} b ON g.region = b.region AND g.week_end <= b.week_end"""


def get_cell_by_header(header: str) -> str:
    """Return SQL that looks up a cell of an `<archive>_lines` row by header, or null if missing or empty."""
    return f"nullif(cells[list_position(names, '{header}')], '')"


def parsed(archive: str) -> str:
    """Return the CSV parsing CTEs: `<archive>_headers` (`names` per file) and `<archive>_lines` (`cells` per row)."""

    def split_csv_line(line_expr: str) -> str:
        pattern = """'("(?:[^"]|"")*"|[^' || sep || ']*)' || sep"""
        unquoted = """if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)"""
        return f"list_transform(regexp_extract_all({line_expr} || sep, {pattern}, 1), lambda f: {unquoted})"

    return f"""
    {archive}_filled AS (
        SELECT file_id, rtrim(line_text, chr(13)) AS line,
               row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place
        FROM {archive} WHERE trim(line_text, ' ' || chr(9) || chr(13) || chr(65279)) <> ''),
    {archive}_headers AS (
        SELECT file_id, if(len(string_split(line, ';')) > len(string_split(line, ',')), ';', ',') AS sep,
               {split_csv_line("ltrim(line, chr(65279))")} AS names
        FROM {archive}_filled WHERE place = 1),
    {archive}_lines AS (
        SELECT file_id, names, {split_csv_line("line")} AS cells
        FROM {archive}_filled JOIN {archive}_headers USING (file_id) WHERE place > 1)"""


TIMESTAMPED_READINGS = f"timed AS (SELECT *, {parse_utc_timestamp('date_obs')} AS observed_at FROM weather_obs)"

TRUSTED_READINGS = f"""{TIMESTAMPED_READINGS},
    trusted AS (
        SELECT station_id, region_name AS region, temperature_c, observed_at::DATE AS day,
               isoyear(observed_at)::INT AS annee, weekofyear(observed_at)::INT AS week
        FROM timed
        WHERE region_name IN (SELECT region FROM study_regions)
          AND temperature_c BETWEEN -60 AND 60 AND observed_at IS NOT NULL),
    trusted_weeks AS (
        SELECT region, annee, week, {sunday("day")} AS week_end, avg(temperature_c) AS temp_moy
        FROM trusted GROUP BY ALL)"""

FACTS_WITH_WEATHER = f"""{TIMESTAMPED_READINGS},
    calendar_weeks AS (
        SELECT region_name AS region, year(observed_at)::INT AS annee, weekofyear(observed_at)::INT AS week,
               avg(temperature_c) AS temp_moy
        FROM timed GROUP BY ALL),
    beside_weather AS (SELECT * FROM regional_weeks LEFT JOIN calendar_weeks USING (region, annee, week))"""

RENAMED_FIGURES = """
    renamed AS (
        SELECT zone_id, date_fin, week, segment_client AS segment,
               conso_lissee_tr_ref AS conso_tr, conso_lissee_tn_ref AS conso_tn, published_at
        FROM segment_weeks)"""

LATEST_FIGURES = f"""{RENAMED_FIGURES},
    usable AS (
        SELECT * FROM renamed
        WHERE segment IN {SEGMENTS} AND date_fin IS NOT NULL AND conso_tr IS NOT NULL AND conso_tn IS NOT NULL),
    figures AS (
        SELECT * FROM usable
        QUALIFY row_number() OVER (
            PARTITION BY zone_id, segment, date_fin ORDER BY published_at DESC, conso_tr DESC, conso_tn DESC) = 1)"""
