"""URL allowlist and blocklist matching via an equi-join on hash prefixes, using only built-in Spark expressions.

Each URL is expanded into every `host suffix + path prefix` expression that could match a rule. Expressions
are joined to rules on the first four bytes of their SHA-256, and matches are verified against the full
digest. The cost per URL is independent of the number of rules.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thriftwatt.errors import SettingError
from thriftwatt.llm.corpus import broadcast_or_salted_join

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Classify each `url` in `pages` using `rules` (host, path, verdict). Return page_id, host, path, rule and verdict.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule
    takes precedence, with ties broken by longer host and then in favour of `block`. If no rule matches,
    rule is null and the verdict is `default`.

    The host runs from the first `://` to `/`, `?` or `#`, with ASCII letters lower-cased, and the path from
    there to `?` or `#`. Both are empty if the URL is null or has no `://`. Duplicate rows and null ids are
    preserved; other columns are ignored. A null rule path is treated as empty. Rules without a host, or with
    a verdict that is not in `VERDICTS`, are ignored.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise SettingError(
            f"default must be one of {VERDICTS} and prefix_bytes from 1 to 7"
        )
    rules = _clean_rules(rules)
    # Expand only to host depths and path lengths that can match. The longest rule bounds the number of distinct lengths.
    max_labels, path_lengths = rules.agg(
        F.max(F.size(_labels("host"))), F.collect_set(F.length("path"))
    ).first()

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    expressions = _with_hash_prefix(
        _expand_url_expressions(parsed, max_labels or 1, sorted(path_lengths)),
        "suffix",
        "prefix",
        prefix_bytes,
    )

    rule_name = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_name), F.length("host"), "verdict", rule_name.alias("name")
    ).alias("rule")
    hashed_rules = _with_hash_prefix(rules, "host", "path", prefix_bytes).select(
        "short", F.col("digest").alias("listed"), precedence
    )
    matches = broadcast_or_salted_join(expressions, hashed_rules, "short").where(
        F.col("digest") == F.col("listed")
    )
    best_matches = matches.groupBy("host", "path").agg(F.max("rule").alias("rule"))
    verdict = F.coalesce("rule.verdict", F.lit(default)).alias("verdict")
    classified = broadcast_or_salted_join(
        parsed, best_matches, "host", "path", how="left"
    )
    return classified.select(
        "page_id", "host", "path", F.col("rule.name").alias("rule"), verdict
    )


def _clean_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.where((F.col("host") != "") & F.col("verdict").isin(*VERDICTS))
    return valid_rules.select(
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )


def _expand_url_expressions(
    parsed: DataFrame, max_labels: int, path_lengths: list[int]
) -> DataFrame:
    depths = F.sequence(F.lit(1), F.least(F.size(_labels("host")), F.lit(max_labels)))
    lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )
    expanded = parsed.withColumn("depth", F.explode(depths)).withColumn(
        "length", F.explode(lengths)
    )
    suffix = F.expr("substring_index(host, '.', -depth)")
    return expanded.select(
        "host", "path", suffix.alias("suffix"), F.left("path", "length").alias("prefix")
    )


def _with_hash_prefix(
    df: DataFrame, host_col: str, path_col: str, prefix_bytes: int
) -> DataFrame:
    # A host cannot contain a question mark, so it is an unambiguous delimiter.
    hashed = df.withColumn("digest", F.sha2(F.concat_ws("?", host_col, path_col), 256))
    return hashed.withColumn(
        "short",
        F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("bigint"),
    )


def _labels(host_col: str) -> Column:
    return F.split(host_col, r"\.")


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
