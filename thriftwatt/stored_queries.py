"""SQL queries stored by key, so that analysts can override them through settings alone.

Queries read the registered views, whose column names match the source files. Parameters are written
as `:region` and `:categorie`, or inside string literals as `'${REGION}'` and `'${CATEGORIE}'`.
Both forms are bound as parameters and never interpolated into the SQL.
"""

import logging
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from thriftwatt.domain import WEEKLY_WEATHER_VIEW
from thriftwatt.errors import SettingError
from thriftwatt.functions.names import quote_identifier, safe_name
from thriftwatt.settings import Settings
from thriftwatt.storage.views import publish

log = logging.getLogger(__name__)

# Keys of the built-in queries: one per customer segment, plus the two steps of the regional analysis.
SEGMENT_KEYS = {
    "Résidentiels": "sql.residentiels.ref",
    "Professionnels": "sql.professionnels.ref",
    "Entreprises": "sql.entreprises.ref",
}
WEEKLY_WEATHER_KEY = "sql.meteo.aggregate"
REGIONAL_KEY = "sql.regional.ref"
# Conventional key for the query returned by `build_lots_sql`.
LOTS_KEY = "sql.lots.ref"

_SOBER_WEEKS_SQL = """
SELECT date_fin, week, `Segment client` AS segment,
       conso_lissee_tr_ref AS conso_tr, conso_lissee_tn_ref AS conso_tn
FROM {consumption}
WHERE `Segment client` = '{segment}' AND conso_lissee_tr_ref < conso_lissee_tn_ref
"""

_READINGS_SQL = "SELECT {region} AS region, date({datetime}) AS day, {temperature} AS temperature FROM {view}"

_WEEKLY_MEAN_SQL = """
WITH readings AS ({readings})
SELECT region, weekofyear(day) AS week, year(day) AS annee, avg(temperature) AS temp_moy
FROM readings
WHERE region = :region
GROUP BY ALL
"""

_CONSUMPTION_WITH_WEATHER_SQL = """
SELECT region, annee, week, categorie, valeur, temp_moy
FROM {consumption} LEFT JOIN {weekly} USING (region, annee, week)
WHERE region = :region AND categorie = :categorie
"""

_WEEKLY_MEDIAN_SQL = """
WITH readings AS ({readings}), tallies AS (
    SELECT extract(YEAROFWEEK FROM day) AS annee, weekofyear(day) AS week,
           temperature, rint(temperature * 100) AS band, count(*) AS n
    FROM readings
    WHERE region = :region AND temperature IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
), bands AS (
    SELECT annee, week, band, sum(n) AS n_band,
           sum(sum(n)) OVER (PARTITION BY annee, week ORDER BY band) - sum(n) AS n_below,
           sum(sum(n)) OVER (PARTITION BY annee, week) AS n_week
    FROM tallies
    GROUP BY annee, week, band
), middle_bands AS (
    SELECT annee, week, temperature, n, n_week,
           n_below + sum(n) OVER (PARTITION BY annee, week, band ORDER BY temperature) AS n_through
    FROM tallies JOIN bands USING (annee, week, band)
    WHERE n_week BETWEEN 2 * n_below AND 2 * (n_below + n_band)
)
SELECT :region AS region, week, annee, avg(temperature) AS temp_moy
FROM middle_bands
WHERE n_week BETWEEN 2 * (n_through - n) AND 2 * n_through
GROUP BY annee, week
"""

# Extra columns have inferred types that depend on their values, so cast them to string before parsing.
_LOTS_SQL = """
SELECT try_cast(regexp_extract(string(`Lot ``n°``.v2`), {whole}) AS BIGINT) AS lot,
       CASE lower(string(Provisoire)) WHEN 'true' THEN true WHEN 'false' THEN false END AS provisoire,
       count(*) AS n_lines,
       count(DISTINCT try_cast(regexp_extract(string(`Code zone`), {whole}) AS BIGINT)) AS n_zones,
       count_if(conso_lissee_tr_ref < conso_lissee_tn_ref) AS n_sober,
       count(Commentaire) AS n_commented
FROM {consumption}
GROUP BY ALL
"""

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_VIEW_DEFINITION = re.compile(
    rf"(?:\s|{_COMMENT_PATTERN})*+CREATE\s+(?:OR\s+REPLACE\s+)?TEMP(?:ORARY)?\s+VIEW\s+`?(\w+)`?\s+AS\b",
    re.IGNORECASE | re.DOTALL,
)
_PLACEHOLDER = re.compile(r"\$\{(REGION|CATEGORIE)}")
_QUOTED_OR_COMMENT = re.compile(
    rf"""{_COMMENT_PATTERN}|`[^`]*`|(['"])(?:\\.|\1\1|(?!\1).)*+\1""", re.DOTALL
)


def get_query_sql(settings: Settings, key: str) -> str:
    """The text stored under `key`; the built-in one if the settings leave it missing or blank."""
    sources = _build_query_sources(settings)
    defaults = {
        key: _SOBER_WEEKS_SQL.format(segment=segment, **sources)
        for segment, key in SEGMENT_KEYS.items()
    }
    defaults[WEEKLY_WEATHER_KEY] = _WEEKLY_MEAN_SQL.format(**sources)
    defaults[REGIONAL_KEY] = _CONSUMPTION_WITH_WEATHER_SQL.format(**sources)
    sql = settings.get(key) or defaults.get(key)
    if sql is None:
        raise SettingError(
            f"unknown query key {key!r}; the built-in ones are {', '.join(defaults)}"
        )
    return sql


def build_weekly_median_sql(settings: Settings) -> str:
    """Build an alternative weekly weather query that computes the exact median per ISO week.

    A histogram with 0.01-degree buckets locates the median, so only values in the middle buckets are sorted.
    """
    return _WEEKLY_MEDIAN_SQL.format(**_build_query_sources(settings))


def build_lots_sql(settings: Settings) -> str:
    """Build a query counting provisional and commented records per lot, using columns only some providers send."""
    return _LOTS_SQL.format(
        whole="'^([+-]?[0-9]+)([.]0)?$'", **_build_query_sources(settings)
    )


def run_stored_query(
    spark: SparkSession, settings: Settings, key: str, **params: str
) -> DataFrame:
    """Run the query stored under `key`, binding `params` as named parameters.

    If the SQL defines a temporary view, return that view's rows. The view is registered here instead
    of in SQL because Spark re-parses a view definition with the parameters inlined, which would expand
    a value such as `${env:HOME}`.
    """
    sql = _QUOTED_OR_COMMENT.sub(_rewrite_placeholders, get_query_sql(settings, key))
    view_match = _VIEW_DEFINITION.match(sql)
    log.info("Running the query under %s:\n%s", key, sql.strip())
    try:
        result_df = spark.sql(
            sql[view_match.end() :] if view_match else sql, args=params
        )
    except AnalysisException as error:
        message = f"the query under {key} cannot be run: {error.getMessage()}"
        if (error.getCondition() or "").startswith(
            "UNRESOLVED_COLUMN"
        ) and not settings.flag("files.all_columns"):
            message += (
                " To use further columns of the files, set files.all_columns=true."
            )
        raise SettingError(message) from error
    return publish(result_df, view_match[1]) if view_match else result_df


def get_result_view_name(key: str) -> str:
    """Return the name of the result view for a stored query."""
    return "result_" + key.replace(".", "_")


def get_result_view_names(keys: Sequence[str]) -> dict[str, str]:
    """Map each distinct key to its result view name. Raise if `keys` is empty or view names collide."""
    view_names = {key: get_result_view_name(key) for key in keys}
    if not view_names:
        raise SettingError("no query key was given")
    if len({view_name.lower() for view_name in view_names.values()}) < len(view_names):
        raise SettingError(
            f"some of the keys {', '.join(view_names)} would share a view"
        )
    return view_names


def programmed_view(segment: str) -> str:
    """Return the view name for a segment's sober weeks when computed with the DataFrame API."""
    return "result_api_" + safe_name(segment)


def _build_query_sources(settings: Settings) -> dict[str, str]:
    """Build the source views and subquery for the built-in SQL, using the configured view and column names."""
    columns = {
        field: quote_identifier(settings.require(f"meteo.col.{field}"))
        for field in ("datetime", "region", "temperature")
    }
    return {
        "consumption": quote_identifier(settings.require("conso.view")),
        "readings": _READINGS_SQL.format(
            view=quote_identifier(settings.require("meteo.view.raw")), **columns
        ),
        "weekly": WEEKLY_WEATHER_VIEW,
    }


def _rewrite_placeholders(match: re.Match[str]) -> str:
    """Rewrite a literal like `'%${REGION}'` as `('%' || :region || '')`; return other matches unchanged."""
    quote = match[1]
    if quote is None or not _PLACEHOLDER.search(match[0]):
        return match[0]
    return (
        "("
        + _PLACEHOLDER.sub(
            lambda placeholder: f"{quote} || :{placeholder[1].lower()} || {quote}",
            match[0],
        )
        + ")"
    )
