"""Tests for URL rule matching against a brute-force scan of all rules, using synthetic URLs."""

import random
import re

import pytest

from tests.llm.support import LARGE_SCALE_CONF, add_conflicting_columns
from tests.support import assert_rows_equal, configured, make_df, get_physical_plan
from thriftwatt.llm.url_filter import classify_urls

RULES_SCHEMA = "host string, path string, verdict string"


@pytest.mark.parametrize(("settings", "prefix_bytes"), [({}, 4), (LARGE_SCALE_CONF, 1)])
def test_selects_longest_matching_rule_despite_hash_prefix_collisions(
    spark, settings, prefix_bytes
):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(1, 3)))
        return host, rng.choice(
            ["", "/"]
            + ["/" + "".join(rng.choices("x/é", k=n)) for n in range(1, 5)] * 4
        )

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    url_parts = [random_host_and_path() for _ in range(200)] + [("b.a", "/x")] * 100
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                *(
                    (best_rule[0] + best_rule[1], best_rule[2])
                    if best_rule
                    else (None, "block")
                ),
            )
        )
    urls = (f"http://{host.upper()}{path}?q=/x" for host, path in url_parts)
    pages_df = make_df(spark, "page_id bigint, url string", enumerate(urls))
    with configured(spark, settings):
        classified_df = classify_urls(
            pages_df,
            make_df(spark, RULES_SCHEMA, rules),
            default="block",
            prefix_bytes=prefix_bytes,
        )
        assert not re.search(
            "Python|InArrow|InPandas|NestedLoop", get_physical_plan(classified_df)
        )
        assert_rows_equal(classified_df, expected)


def test_preserves_duplicate_rows_and_ignores_invalid_rules(spark):
    pages_df = add_conflicting_columns(
        make_df(
            spark,
            "page_id bigint, url string",
            [(1, "x://a.org"), (1, "x://a.org"), (None, None)],
        )
    )
    rules = [(host, None, "block") for host in ("ORG", "org", None, "")] + [
        ("a.org", "", "maybe")
    ]
    expected = [(1, "a.org", "", "org", "block")] * 2 + [(None, "", "", None, "allow")]
    assert_rows_equal(
        classify_urls(pages_df, make_df(spark, RULES_SCHEMA, rules)), expected
    )
    assert {
        row.rule
        for row in classify_urls(pages_df, make_df(spark, RULES_SCHEMA, [])).collect()
    } == {None}
