import random

import pytest
from pyspark.sql.functions import col, expr

from macrofund.llm import queries
from macrofund.llm.bloom import build_cascade
from macrofund.llm.url_filter import apply_url_rules
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_matches_sql,
    get_executed_plan,
    with_conflicting_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"


def run_url_filter(spark, urls, rules, **options):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string").coalesce(2)
    rules_df = spark.createDataFrame(list(rules), RULES_SCHEMA).coalesce(1)
    return apply_url_rules(pages_df, rules_df, **options)


def test_sample_matches_reference_sql_without_joins_shuffles_or_udfs(spark, sample):
    result_df = queries.url_verdicts(spark, sample)
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Join", "Exchange", "Python", "Arrow")
    )
    assert_matches_sql(result_df, sample, "url_verdicts")


def test_bloom_filter_cascade_is_exact_on_its_universe(spark):
    universe_df = spark.range(60_000).select(
        "id", col("id").cast("string").alias("key")
    )
    cascade = build_cascade(universe_df.filter("id % 7 = 0"), universe_df)
    assert len(cascade.levels) >= 4
    assert sum(8 * len(level.words) for level in cascade.levels) < 2 * 60_000 / 7
    assert universe_df.filter(cascade.holds(col("key")) != expr("id % 7 = 0")).isEmpty()
    with pytest.raises(ValueError, match="bytes"):
        build_cascade(universe_df, universe_df, max_bytes=1000)


def test_handles_edge_case_urls(spark):
    long_path = "/es/" + "x" * 200_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "HTTP://A.Example.ORG/es/#x",
            "a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org/es", "example.org", "/es", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://É.com/de/a\nb?u=http://org/", "É.com", "/de/a\nb", "com/de/", "block"),
        ("file:///fr/", "", "/fr/", None, "allow"),
        ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
        ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
        (
            f"h://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    ]
    assert_same_rows(
        run_url_filter(spark, [row[0] for row in expected], queries.URL_RULES), expected
    )


def test_large_rule_set_matches_brute_force(spark):
    rng = random.Random(0)

    def make_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcde", k=rng.randint(1, max_labels)))
        return host, "/" + "".join(
            rng.choices("xyz/", k=rng.randint(1, max_path_chars))
        )

    rules = [
        (*make_host_and_path(3, 3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    expected = []
    for host, path in (make_host_and_path(4, 5) for _ in range(2000)):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]),
            default=None,
        )
        outcome = (
            (longest_match[0] + longest_match[1], longest_match[2])
            if longest_match
            else (None, "block")
        )
        expected.append((f"http://{host}{path}", host, path, *outcome))
    assert_same_rows(
        run_url_filter(spark, [row[0] for row in expected], rules, default="block"),
        expected,
    )


def test_handles_edge_case_rules_and_rejects_invalid_rules(spark):
    rules = [("NET", None, "block"), (None, "/", "block")]
    result_df = run_url_filter(spark, ["h://a.net", "h:///"], rules).select(
        "rule", "verdict"
    )
    assert_same_rows(result_df, [("net", "block"), (None, "allow")])
    assert_same_rows(
        run_url_filter(spark, ["h://net/"], []).select("rule", "verdict"),
        [(None, "allow")],
    )
    for rule in [("net", "/", None), ("net", "x", "block"), ("net/x", "", "block")]:
        with pytest.raises(ValueError):
            run_url_filter(spark, [], [rule])


def test_handles_conflicting_columns_and_empty_input(spark):
    pages_df = with_conflicting_columns(
        spark.sql("SELECT 'h://com/de/' AS url"), "host path rule verdict key"
    )
    rules_df = spark.sql(
        "SELECT 'com' AS host, '/de/' AS path, 'block' AS verdict, 1 AS key"
    )
    expected = [("h://com/de/", "com", "/de/", "com/de/", "block", "decoy", "decoy")]
    assert_same_rows(apply_url_rules(pages_df, rules_df), expected)
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
