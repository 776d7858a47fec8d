"""All URLs in this module are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from everthen.llm.jobs import SITE_RULES, url_verdicts
from everthen.llm.sql import FITTING_SITE_RULES_SQL
from everthen.llm.url_filter import (
    RuleMiningConfig,
    TokenRule,
    classify_urls,
    mine_rules,
    url_tokens,
)
from tests.compare import assert_matches_sql, assert_rows_equal, physical_plan
from tests.llm.corpora import with_conflicting_columns

EXAMPLE_SCHEMA = "page_id bigint, url string, unwanted boolean"


def make_labelled_urls(spark, seed: int):
    """Generate URLs labelled as unwanted only if they have both `free` in the host and `prize` in the path."""
    rng, rows = random.Random(seed), []
    for page_id in range(600):
        host = rng.choice(["free", "news", "shop"])
        path = rng.choice(["prize", "about", "help"])
        url = (
            f"https://{host}.example.{rng.choice(['test', 'invalid'])}/{path}/{page_id}"
        )
        rows.append((page_id, url, (host, path) == ("free", "prize")))
    return spark.createDataFrame(rows, EXAMPLE_SCHEMA).coalesce(2)


def brute_force_rules(examples_df):
    """Return non-redundant rules with support >= 30 and confidence >= 0.9 by counting all sets of up to 3 tokens."""
    counts = Counter(
        (tokens, verdict)
        for row_tokens, unwanted in examples_df.select(
            url_tokens("url"), "unwanted"
        ).collect()
        for size in (1, 2, 3)
        for tokens in combinations(sorted(row_tokens), size)
        for verdict in ("block" if unwanted else "allow", None)
    )
    confidences = {
        key: n / counts[key[0], None] for key, n in counts.items() if key[1] and n >= 30
    }
    return [
        (tokens, verdict, counts[tokens, verdict], confidence)
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= 0.9
        and not any(
            {*subset} < {*tokens} and v == verdict and c >= confidence
            for (subset, v), c in confidences.items()
        )
    ]


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(spark):
    examples_df = make_labelled_urls(spark, 1)
    rules = mine_rules(
        examples_df, RuleMiningConfig(min_support=0.05, min_confidence=0.9)
    )
    assert_rows_equal(rules, brute_force_rules(examples_df))
    assert [rule.tokens for rule in rules if rule.verdict == "block"] == [
        ("host:free", "path:prize")
    ]

    unseen_df = make_labelled_urls(spark, 2)
    classified_df = classify_urls(unseen_df, rules)
    assert "Exchange" not in physical_plan(classified_df)
    assert_rows_equal(
        classified_df.selectExpr("page_id", "verdict = 'block'"), unseen_df.drop("url")
    )


@pytest.mark.parametrize(
    "basket_tokens", [0, 12], ids=["all long", "half of them long"]
)
def test_mines_rules_from_long_urls_when_tokens_are_only_jointly_predictive(
    spark, basket_tokens
):
    rng, rows = random.Random(3), []
    for page_id in range(600):
        signal_words = [word for word in ("one", "two", "three") if rng.random() < 0.5]
        path = "/".join(
            signal_words + rng.sample("abcdefghijklmnop", 14 if page_id % 2 else 2)
        )
        rows.append((page_id, f"http://site.test/{path}", len(signal_words) % 2 == 1))
    examples_df = spark.createDataFrame(rows, EXAMPLE_SCHEMA).coalesce(2)
    rules = mine_rules(
        examples_df,
        RuleMiningConfig(
            min_support=0.05, min_confidence=0.9, basket_tokens=basket_tokens
        ),
    )
    assert ("path:one", "path:three", "path:two") in [rule.tokens for rule in rules]
    assert_rows_equal(rules, brute_force_rules(examples_df))


def test_site_rules_take_precedence_and_use_longest_match(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/x?y#z",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/spam", "example.org", "/ES/spam", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?u=http://a.com/de/", "example.org", "", None, "allow"),
        ("http://com/de/\n", "com", "/de/\n", "com/de/", "block"),
        ("http://É.example.com:80/de/", "É.example.com:80", "/de/", None, "allow"),
        (
            f"x://a.test/{'y/' * 50_000}spam",
            "a.test",
            f"/{'y/' * 50_000}spam",
            None,
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = spark.createDataFrame(
        [(None, url, "mine") for url, *_ in cases],
        "page_id bigint, url string, host string",
    )
    classified_df = classify_urls(
        pages_df, [TokenRule(("path:spam",), "block", 10, 1.0)], SITE_RULES
    )
    assert_rows_equal(
        classified_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_repeated_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    url = "http://a.test/" + "/".join(
        first + second for first in "abcdefgh" for second in "abcdefgh"
    )
    rows = [(1, url, True)] * 20 + [(None, None, False)] * 20 + [(2, url, None)] * 50
    rules = mine_rules(
        with_conflicting_columns(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    )
    assert len(rules) == 66 and all(rule[1:] == ("block", 20, 1.0) for rule in rules)


def test_handles_empty_inputs(spark):
    empty_df = spark.createDataFrame([], EXAMPLE_SCHEMA)
    assert (
        mine_rules(empty_df) == [] and classify_urls(empty_df, [], SITE_RULES).isEmpty()
    )
    assert (
        classify_urls(make_labelled_urls(spark, 1), [])
        .filter("verdict <> 'allow'")
        .isEmpty()
    )


def test_job_url_parsing_and_site_rules_match_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result_df = url_verdicts(spark, data_dir).select("page_id", "host", "path", "rule")
    assert_matches_sql(result_df, FITTING_SITE_RULES_SQL, data_dir)
