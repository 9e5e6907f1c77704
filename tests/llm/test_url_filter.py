"""Tests for URL allow and block rules."""

import random

import pytest

from practice_marts.llm.recipe import URL_RULES
from practice_marts.llm.url_filter import RuleIndex, apply_url_rules
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_sorted,
    table,
    add_conflicting_columns,
)

RULE_SCHEMA = "verdict string, host string, path string"


def pages(spark, urls):
    return table(spark, "page_id long, url string", enumerate(urls))


def run_url_filter(spark, urls, index, **options):
    rows = collect_sorted(
        apply_url_rules(pages(spark, urls), index, **options), "page_id"
    )
    return [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]


@pytest.fixture(scope="module")
def index(spark):
    return RuleIndex.build(table(spark, RULE_SCHEMA, URL_RULES))


def test_longest_matching_rule_takes_precedence(spark, index):
    expected = {
        "http://A.Example.COM/en/x?q=/": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://Ü.net/es#/": ("Ü.net", "/es", None, "allow"),
        "://net/fr/\nx://com/": ("net", "/fr/\nx://com/", "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert run_url_filter(spark, expected, index) == list(expected.values())


def test_credentials_port_and_trailing_dot_do_not_bypass_rules(spark, index):
    # These credentials are synthetic.
    hosts = [
        "a.net:8080",
        "a.net.",
        "a.net.:",
        "ann:made-up@net",
        "www.example.com@x@a.net:1",
    ]
    urls = [f"https://{host}/es/x" for host in hosts]
    assert [row[2:] for row in run_url_filter(spark, urls, index)] == [
        ("net/es/", "block")
    ] * 5
    unnormalized = run_url_filter(spark, urls, index, host_as_written=True)
    assert unnormalized == [(host, "/es/x", None, "allow") for host in hosts]
    unmatched = run_url_filter(spark, ["s://[::1]:80/", "s://a.net@b.org/es/"], index)
    assert unmatched == [
        ("[::1]", "/", None, "allow"),
        ("b.org", "/es/", None, "allow"),
    ]


@pytest.mark.parametrize("layout", [{}, {"digest_bits": 3, "file_bytes": 2000}])
def test_matches_brute_force_even_with_hash_collisions_and_multiple_index_files(
    spark, layout
):
    rng = random.Random(1)

    def generate_host_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("xy/é", k=rng.randint(0, 3)))

    rules = {generate_host_path(): rng.choice(["allow", "block"]) for _ in range(80)}
    host_paths = [generate_host_path() for _ in range(500)]

    def match_brute_force(host, path):
        host_matches = (key for key in rules if f".{host}".endswith(f".{key[0]}"))
        matches = [key for key in host_matches if path.startswith(key[1])]
        best_match = max(
            matches, key=lambda key: (len("".join(key)), len(key[0])), default=None
        )
        return (
            host,
            path,
            best_match and "".join(best_match),
            rules.get(best_match, "block"),
        )

    index = RuleIndex.build(
        table(spark, RULE_SCHEMA, [(rules[key], *key) for key in rules]), **layout
    )
    assert (len(index.files) > 1) == bool(layout)
    urls = [f"https://{host}{path}" for host, path in host_paths]
    assert run_url_filter(spark, urls, index, default="block") == [
        match_brute_force(*pair) for pair in host_paths
    ]


def test_handles_conflicting_malformed_and_empty_rules(spark):
    rules = [
        ("allow", "tie.org", "/"),
        ("block", "TIE.org", "/"),
        ("block", "all.org", None),
        ("block", "bare.org", "x"),
        ("block", None, "/"),
        ("perhaps", "org", "/"),
    ]
    urls = ["s://tie.org/", "s://all.org", "s://bare.org/xy", "s://other.org/", "s:///"]
    actual = run_url_filter(
        spark, urls, RuleIndex.build(table(spark, RULE_SCHEMA, rules))
    )
    assert [row[3] for row in actual] == ["block", "block", "block", "allow", "allow"]
    assert (
        run_url_filter(spark, urls[:1], RuleIndex.build(table(spark, RULE_SCHEMA, [])))[
            0
        ][2]
        is None
    )


def test_handles_long_urls_duplicate_rows_empty_input_and_conflicting_columns(
    spark, index
):
    url = "http://" + "a." * 200_000 + "net/es/" + "p" * 1_000_000
    assert [row[2] for row in run_url_filter(spark, [url, url], index)] == [
        "net/es/"
    ] * 2
    assert run_url_filter(spark, [], index) == []
    result_df = apply_url_rules(
        add_conflicting_columns(pages(spark, ["s://com/"]), "host", "rule"), index
    )
    assert_conflicting_columns_preserved(result_df)
    assert result_df.select("host", "rule").first() == ("com", "com/")
