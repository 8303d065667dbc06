"""Test that sweep-based URL matching selects the same rule as a brute-force search."""

import random

import pytest

from blotter.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from blotter.llm.urls import apply_url_rules
from blotter.workspace import create_local_dataframe
from tests.llm.support import assert_equals_sql, sort_by_repr
from tests.support import settings, tuples


def run_url_rules(spark, pages, rules, **options):
    rows = [(*page, "clash", "clash") for page in pages]
    pages = create_local_dataframe(
        spark, rows, "page_id long, url string, host string, key string"
    )
    return tuples(
        apply_url_rules(
            pages,
            create_local_dataframe(
                spark, rules, "host string, path string, verdict string"
            ),
            **options,
        )
    )


def test_url_verdicts_matches_sql(spark, medium_dir):
    assert_equals_sql(url_verdicts(spark, medium_dir), URL_VERDICTS_SQL, medium_dir)


def test_edge_case_urls(spark):
    long_path = "/en/" + "x" * 100_000
    cases = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://É.net?u=http://a.net/es/": ("É.net", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "://net/fr/\n\U0001f600": ("net", "/fr/\n\U0001f600", "net/fr/", "block"),
        f"x://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [*enumerate(cases), *enumerate(cases), *((None, url) for url in cases)]
    assert sort_by_repr(run_url_rules(spark, pages, URL_RULES)) == sort_by_repr(
        (page_id, *cases[url]) for page_id, url in pages
    )


@pytest.mark.parametrize("n_ranges", [1, 23])
def test_nested_rules_across_range_partitions_with_skewed_urls(spark, n_ranges):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/", k=rng.randint(0, 4)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(150)
    }
    url_parts = [generate_host_and_path() for _ in range(800)] + [("a.b", "/x")] * 400
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )
    pages = [
        (page_id, f"https://{host}{path}")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    spark_conf = {
        "spark.sql.shuffle.partitions": n_ranges,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with settings(spark, spark_conf):
        assert (
            sorted(
                run_url_rules(
                    spark,
                    pages,
                    [(*rule, rules[rule]) for rule in rules],
                    default="block",
                )
            )
            == expected
        )


def test_edge_case_rules(spark):
    rules = [
        ("Org", None, "allow"),
        ("org", "", "block"),
        (None, "/", "allow"),
        ("a.org", "/", None),
    ]
    assert run_url_rules(spark, [(1, "ftp://a.org/")], rules) == [
        (1, "a.org", "/", "org", "block")
    ]


def test_empty_tables(spark):
    assert run_url_rules(spark, [], URL_RULES) == run_url_rules(spark, [], []) == []
    assert run_url_rules(spark, [(1, "http://a.com/")], []) == [
        (1, "a.com", "/", None, "allow")
    ]
