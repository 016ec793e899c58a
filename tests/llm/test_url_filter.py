"""Compare the URL filter with brute-force rule matching on synthetic URLs."""

import random
import re

from martwright.llm.url_filter import classify_urls
from tests.llm.corpora import sort_rows, with_conflicting_columns
from tests.support import create_df, collect_sorted

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def run_url_filter(spark, urls, rules) -> list[tuple]:
    pages_df = with_conflicting_columns(create_df(spark, PAGES, urls))
    return collect_sorted(
        classify_urls(
            pages_df, with_conflicting_columns(create_df(spark, RULES, rules))
        )
    )


def brute_force_url_verdict(page_id, url, rules) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule, verdict


def test_longest_matching_rule_applies_to_random_urls(any_plan):
    rng = random.Random(1)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "ba", "é", "com"], k=rng.randint(1, 4)))

    def generate_path(chars) -> str:
        return "".join(rng.choices(chars, k=rng.randint(0, 4)))

    rules = [
        (generate_host(), "/" + generate_path("/x😀"), rng.choice(["allow", "block"]))
        for _ in range(80)
    ]
    urls = [
        f"http://{generate_host().upper()}{generate_path('///x😀?#.')}"
        for _ in range(300)
    ]
    urls += [f"s://{generate_host()}/{generate_path('/x😀')}" for _ in range(300)]
    urls += [
        None,
        "",
        "com/",
        "://",
        "x?to=http://a.com/",
        "s://.com/\n",
        "s://com/" + "x" * 10**6,
    ]
    pages = [*enumerate(urls), (4, urls[4]), (None, urls[400]), (None, urls[400])]
    expected = sort_rows(brute_force_url_verdict(*page, rules) for page in pages)
    assert run_url_filter(any_plan, pages, rules * 2) == expected


def test_prefers_block_on_ties_and_tolerates_incomplete_rules(spark):
    rules = [("A.com", "/", "allow"), ("a.com", "/", "block"), ("net", None, "block")]
    rules += [(None, "/", "block"), ("", "", "block"), ("org", "/", None)]
    urls = ["s://a.com/", "s://b.net", "s://c.org/", None]
    verdicts = [row[3:] for row in run_url_filter(spark, list(enumerate(urls)), rules)]
    assert verdicts == [
        ("a.com/", "block"),
        ("net", "block"),
        (None, "allow"),
        (None, "allow"),
    ]


def test_hash_prefix_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr("martwright.llm.url_filter.HASH_PREFIX_BYTES", 1)
    rules = [(f"h{i}", "/", "block") for i in range(0, 600, 2)]
    pages = [(i, f"s://h{i}/") for i in range(600)]
    assert run_url_filter(spark, pages, rules) == [
        brute_force_url_verdict(*page, rules) for page in pages
    ]


def test_empty_rules_allow_all_urls_and_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, [(1, "s://a/b")], []) == [
        (1, "a", "/b", None, "allow")
    ]
    assert run_url_filter(spark, [], [("a", "/", "block")]) == []
