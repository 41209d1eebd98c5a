"""Test the Bloom filter cascade, and URL rule matching against brute force. All URLs are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from logweir.llm.bloom_cascade import BloomFilterCascade
from logweir.llm.queries import URL_RULES, url_verdicts
from logweir.llm.urls import apply_url_rules
from tests.llm.support import (
    assert_no_python_udfs,
    read_table_as_dict,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows

RULE_SCHEMA = "host string, path string, verdict string"
RESULT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def match_rules_brute_force(urls: dict, rules, default: str = "allow") -> list[tuple]:
    results = []
    for page_id, url in urls.items():
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host = host_and_path.partition("/")[0].encode().lower().decode()
        path = host_and_path[len(host) :]
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=(default, None))
        results.append((page_id, host, path, rule, verdict))
    return sorted(results)


def create_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_cascade_is_compact_and_exact_for_known_keys(spark):
    universe_df = spark.range(300_000).selectExpr("id", "concat('key', id) AS key")
    cascade = BloomFilterCascade.of(universe_df.filter("id % 50 = 0"), universe_df)
    assert len(cascade.levels) > 2
    assert sum(8 * len(level.words) for level in cascade.levels) < 3 * 6000
    assert universe_df.filter(
        cascade.contains(F.col("key")) != F.expr("id % 50 = 0")
    ).isEmpty()


def test_stored_pages_are_classified_without_a_join(spark, larger_dir):
    verdicts_df = url_verdicts(spark, larger_dir)
    assert rows(verdicts_df) == match_rules_brute_force(
        read_table_as_dict(larger_dir, "pages", "page_id", "url"), URL_RULES
    )
    assert not re.search("Join|Exchange", physical_plan(verdicts_df))
    assert_no_python_udfs(verdicts_df)


def test_many_overlapping_rules(spark):
    rng = random.Random(1)

    def generate_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_length: int) -> str:
        return "".join(
            ["/", *rng.choices("xyz/", k=max_length)][: rng.randint(1, max_length)]
        )

    rules = [
        (generate_host(4), generate_path(5), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [f"http://{generate_host(6)}{generate_path(8)}" for _ in range(3000)]
    verdicts_df = apply_url_rules(
        create_pages_df(spark, urls),
        spark.createDataFrame(rules, RULE_SCHEMA),
        default="block",
    )
    assert rows(verdicts_df, *RESULT_COLUMNS) == match_rules_brute_force(
        dict(enumerate(urls)), rules, "block"
    )


def test_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://example.org",
            "http://notexample.org/es/",
        ),
        *(
            "HTTP://É.EXAMPLE.org/es/x",
            "http://example.org/ES/",
            "http://example.org?/es/",
        ),
        *(
            "http://example.org:80/es/",
            "http://a.com/de/\n#b",
            "x://a.com/de/?to=http://b.org/",
        ),
        *["http://" + "a." * 20_000 + "example.org/en/1" + "0" * 500_000] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_pages_df(spark, urls), "host", "rule", "verdict", "key"
    )
    verdicts_df = apply_url_rules(
        pages_df, spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    )
    assert rows(verdicts_df, *RESULT_COLUMNS) == match_rules_brute_force(
        dict(enumerate(urls)), URL_RULES
    )


def test_edge_case_rules(spark):
    rules = [("A.test", None, "block"), ("b.test", "x", "block"), (None, "/", "block")]
    rules = spark.createDataFrame([*rules, ("test", "/", None)], RULE_SCHEMA)
    verdicts_df = apply_url_rules(
        create_pages_df(spark, ["x://a.test", "x://b.test/xy", "x://c.test/"]), rules
    )
    assert rows(verdicts_df, "page_id", "rule") == [
        (0, "a.test"),
        (1, "b.test/x"),
        (2, None),
    ]


def test_empty_tables(spark):
    no_rules_df = apply_url_rules(
        create_pages_df(spark, ["x://a.test/"]), spark.createDataFrame([], RULE_SCHEMA)
    )
    assert rows(no_rules_df, "rule", "verdict") == [(None, "allow")]
    assert (
        rows(
            apply_url_rules(
                create_pages_df(spark, []),
                spark.createDataFrame(URL_RULES, RULE_SCHEMA),
            )
        )
        == []
    )
