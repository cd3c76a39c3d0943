"""Column expressions for Monday-to-Sunday weeks and period labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_end(day: Column | str) -> Column:
    """Return the Sunday on or after `day`."""
    return F.date_add(day, 6 - F.weekday(day))


def is_sunday(day: Column | str) -> Column:
    """Check whether `day` is a Sunday, the last day of the week."""
    return F.weekday(day) == 6


def iso_year(day: Column | str) -> Column:
    """Return the ISO week-numbering year of `day`, e.g. 2020 for 2021-01-01."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def week_label(day: Column | str, *, iso: bool) -> tuple[Column, Column]:
    """Return the `annee` (year) and `week` columns for `day`.

    `week` is always the ISO week number. Pairing it with the calendar year (`iso=False`), as the
    regional reports do, splits the week at the year boundary: 2024-12-30 maps to (2024, 1).
    """
    year = iso_year(day) if iso else F.year(day)
    return year.alias("annee"), F.weekofyear(day).alias("week")


def heating_season(day: Column | str) -> Column:
    """Return the start year of the October-to-March heating season containing `day`, or null out of season."""
    return F.when(F.month(day) >= 10, F.year(day)).when(
        F.month(day) <= 3, F.year(day) - 1
    )


def quarter_label(moment: Column | str) -> Column:
    """Return the calendar quarter label for a date or timestamp, e.g. `2023-q1` to `2023-q4`."""
    day = F.to_date(moment)
    return _period_label(F.year(day), F.concat(F.lit("q"), F.quarter(day)))


def week_block_label(year_col: str, week_col: str) -> Column:
    """Return the 13-week block label for a year and week number, e.g. `2023-q1` to `2023-q4`."""
    block = F.least(F.greatest(F.ceil(F.col(week_col) / 13), F.lit(1)), F.lit(4))
    return _period_label(F.col(year_col), F.concat(F.lit("q"), block))


def year_label(year: Column) -> Column:
    """Return the partition label for a year."""
    return _period_label(year)


def _period_label(year: Column, *suffixes: Column) -> Column:
    """Build a partition label. Source years are unvalidated, so out-of-range years share the `other` folder."""
    return F.when(
        year.between(1900, 2199), F.concat_ws("-", year, *suffixes)
    ).otherwise("other")
