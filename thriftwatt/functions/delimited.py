"""Parse delimited lines. The delimiter is a column, so one scan can read files with different delimiters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a field and its trailing delimiter. An escaped (doubled) quote matches as two adjacent quoted sections.
_FIELD_PATTERN = '((?:"[^"]*+")*+[^{sep}]*+){sep}'


def count_character(text: Column, character: str) -> Column:
    """Count the occurrences of `character` in `text`."""
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def detect_delimiter(header: Column) -> Column:
    """Return `;` if the header has more semicolons than commas (including quoted ones), otherwise `,`."""
    return F.when(
        count_character(header, ";") > count_character(header, ","), ";"
    ).otherwise(",")


def has_content(line: Column) -> Column:
    """Check whether a line contains anything other than whitespace and a byte-order mark."""
    starts_with_content = (line >= "!") & (line < "\ufeff")
    return starts_with_content | line.rlike(r"[^\x00-\x20\uFEFF]")


def strip_trailing_carriage_returns(line: Column) -> Column:
    """Remove trailing carriage returns from a line."""
    return F.when(line.endswith("\r"), F.rtrim(line, F.lit("\r"))).otherwise(line)


def split_fields(line: Column, sep: Column) -> Column:
    """Split a line on `sep` (`;` or `,`), ignoring delimiters inside RFC 4180 quotes. Quotes are preserved."""
    terminated_line = F.concat(line, sep)
    return (
        F.when(~line.contains('"'), F.split(line, sep))
        .when(
            sep == ";",
            F.regexp_extract_all(
                terminated_line, F.lit(_FIELD_PATTERN.format(sep=";"))
            ),
        )
        .otherwise(
            F.regexp_extract_all(terminated_line, F.lit(_FIELD_PATTERN.format(sep=",")))
        )
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape doubled quotes."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def parse_header(header: Column, sep: Column) -> Column:
    """Parse a header line into column names, removing the byte-order mark and quotes."""
    return F.transform(
        split_fields(F.regexp_replace(header, r"^\uFEFF", ""), sep), unquote
    )
