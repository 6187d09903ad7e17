"""Test URL rule matching against a linear scan of all rules. All URLs are synthetic."""

import random

import pytest

from eventmill.llm.url_filter import (
    CRAWL_RULES,
    URL_VERDICTS_SQL,
    Rule,
    RuleTrie,
    apply_url_rules,
    url_verdicts,
)
from eventmill.sources.tables import create_small_dataframe
from tests.support import assert_matches_sql, collect_sorted_rows

CASES = {
    "https://A.Example.NET/en/x?y=/#z": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net?next=http://example.com/de/": (
        "example.net",
        "",
        None,
        "allow",
    ),
    "http://example.com/de/\nx": ("example.com", "/de/\nx", "example.com/de/", "block"),
    "://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def create_pages_df(spark, urls):
    return create_small_dataframe(spark, enumerate(urls), "page_id long, url string")


def test_url_parsing_and_rule_precedence(spark):
    verdicts_df = apply_url_rules(create_pages_df(spark, CASES), CRAWL_RULES)
    assert [row[1:] for row in collect_sorted_rows(verdicts_df)] == list(CASES.values())


@pytest.mark.parametrize("chars_per_trie", [120, 10_000])
def test_random_rule_verdicts_match_linear_scan(spark, chars_per_trie):
    rng = random.Random(0)

    def generate_host_and_path(max_path_length):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return (
            host,
            ("/" + "".join(rng.choices("x/y", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    def match_by_linear_scan(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == "block"),
            default=None,
        )
        return (
            (best_rule.host + best_rule.path, best_rule.verdict)
            if best_rule
            else (None, "block")
        )

    rules = [
        Rule(rng.choice(["allow", "block"]), *generate_host_and_path(4))
        for _ in range(60)
    ]
    url_parts = [generate_host_and_path(7) for _ in range(500)]
    pages_df = create_pages_df(
        spark, [f"http://{host}{path}" for host, path in url_parts]
    )
    verdicts_df = apply_url_rules(
        pages_df, rules, default="block", chars_per_trie=chars_per_trie
    )
    assert [row[-2:] for row in collect_sorted_rows(verdicts_df)] == [
        match_by_linear_scan(*parts) for parts in url_parts
    ]


def test_handles_edge_case_pages_and_empty_inputs(spark):
    rows = [(None, "http://x.net/" + "a/" * 200_000, 1, 2)] * 2
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, host int, match int"
    )
    verdicts_df = apply_url_rules(
        pages_df, CRAWL_RULES, keep=["page_id", "host", "match"]
    )
    assert (
        collect_sorted_rows(verdicts_df, "page_id", "match", "host", "verdict")
        == [(None, 2, "x.net", "block")] * 2
    )
    assert (
        collect_sorted_rows(apply_url_rules(pages_df, []), "verdict")
        == [("allow",)] * 2
    )
    assert apply_url_rules(pages_df.limit(0), CRAWL_RULES).count() == 0


def test_rejects_malformed_rule():
    with pytest.raises(ValueError, match="Not a rule"):
        RuleTrie([Rule("block", "example.org", "news")])


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(url_verdicts(spark, sample_dir), sample_dir, URL_VERDICTS_SQL)
