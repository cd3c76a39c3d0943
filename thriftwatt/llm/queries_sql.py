"""DuckDB reference queries that compute the expected results for the `queries` expressible in SQL."""

import string

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _build_window_ctes(width: int) -> str:
    """Build the CTEs `tokens` (each word and its position, `place`) and `windows` (each `width`-word `passage`)."""
    return f"""
    worded AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER run AS passage FROM tokens
        WINDOW run AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
        QUALIFY count(*) OVER run = {width})"""


_TERMS = rf"""regexp_extract_all({_ascii_lower("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT coalesce(item_id::VARCHAR, '') AS item_id, {_TERMS} AS words FROM benchmark),
    phrases AS (
        SELECT DISTINCT item_id, words[first : first + 9] AS phrase
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS first FROM items WHERE len(words) > 0)),
    worded AS (SELECT doc_id, {_TERMS} AS words FROM documents),
    ahead AS (
        SELECT doc_id, place, word,
               list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)),
    hits AS (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
        FROM (SELECT *, run[1:width] AS phrase FROM ahead, (SELECT DISTINCT len(phrase) AS width FROM phrases))
        JOIN phrases USING (phrase) WHERE len(phrase) = width)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

URL_VERDICTS = f"""
WITH rules(site, prefix, verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
               ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
    located AS (
        SELECT page_id,
               if(contains(url, '://'), url[strpos(url, '://') + 3 :], '') AS address,
               split_part(split_part(address, '?', 1), '#', 1) AS rest
        FROM pages),
    parsed AS (
        SELECT page_id, {_ascii_lower("split_part(rest, '/', 1)")} AS host, rest[length(host) + 1 :] AS path
        FROM located)
SELECT page_id, host, path, site || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

QUALITY_VERDICTS = rf"""
WITH {_build_window_ctes(8)},
    repeats AS (
        SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
        FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered
              FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1))
        GROUP BY doc_id),
    measured AS (
        SELECT doc_id, source AS host, {_WORDS} AS words, len(words) AS n_words,
               coalesce(length(array_to_string(words, '')), 0) AS word_chars,
               len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
               list_filter(string_split(coalesce(text, ''), chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
               coalesce(n_repeat_words, 0) AS n_repeated, n_words < 20 OR 100 * n_repeated > 30 * n_words AS base_failed
        FROM documents LEFT JOIN repeats USING (doc_id)),
    hosts AS (
        SELECT host, count(*) AS n, count(*) FILTER (base_failed) AS k
        FROM measured WHERE host IS NOT NULL GROUP BY host),
    prior AS (
        SELECT avg(k / n) AS mean, var_pop(k / n) AS spread, spread - mean * (1 - mean) * avg(1 / n) AS excess,
               if(excess > 1e-12, least(greatest((mean * (1 - mean) - spread) / excess, 2), 10000), 10000) AS weight
        FROM hosts),
    rates AS (SELECT host, (k + mean * weight) / (n + weight) AS host_failure_rate FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       n_repeated AS n_repeat_words, base_failed, NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept,
       host, host_failure_rate
FROM measured LEFT JOIN rates USING (host)
"""

REPEATED_PASSAGES = f"""
WITH {_build_window_ctes(35)},
    removed AS (
        SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place, true AS is_removed
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1))
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN tokens USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""
