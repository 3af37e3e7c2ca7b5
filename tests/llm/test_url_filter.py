import random
import re

import pytest
from pyspark.sql.functions import lit, struct

from flintwork.llm.prefix_sweep import with_active_prefixes
from flintwork.llm.url_filter import evaluate_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    largest_partition_share,
    get_physical_plan,
)

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "x://?q",
    "x://A.É.b#/x",
    "x://a?r=y://b/x",
    "x://.a/x\ny",
    "x://a./",
]
EDGE_CASE_URLS.append("x://a/" + "x" * 99_999)


def brute_force_rule_match(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


@pytest.mark.parametrize("large", [False, True])
def test_nested_rule_verdicts_match_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(large)

    def random_host():
        return ".".join(
            rng.choices(
                ["a", "b", "ab", "a-b", "é"], [5, 2, 1, 1, 1], k=rng.randint(1, 4)
            )
        )

    def random_path():
        return "".join(
            rng.choices(["/", "/x", "/xy", "/\U0010ffff"], k=rng.randint(0, 3))
        )

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    pages = [
        *enumerate(
            [
                *(f"https://{random_host()}{random_path()}?x" for _ in range(600)),
                *EDGE_CASE_URLS,
            ]
        ),
        *[(None, "x://a.a/x")] * 3,
    ]
    result_df = evaluate_urls(
        with_conflicting_columns(make_dataframe(spark, pages, PAGES)),
        with_conflicting_columns(make_dataframe(spark, rules * 2, RULES)),
    )
    assert_rows_equal(
        result_df,
        [(page_id, *brute_force_rule_match(url, rules)) for page_id, url in pages],
    )
    assert not [
        node for node in ("Python", "Join") if node in get_physical_plan(result_df)
    ]


def test_skewed_key_is_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(20_000).select(
        lit(1).alias("group"), lit("abc").alias("key"), struct("id").alias("row")
    )
    prefixes_df = make_dataframe(
        spark,
        [(1, "ab", 2), (1, "a", 1), (1, "b", 3), (2, "", 4)],
        "group int, key string, value int",
    )
    matched_df = with_active_prefixes(skewed_df, prefixes_df).filter(
        "stack = array(1, 2)"
    )
    assert matched_df.count() == 20_000 and largest_partition_share(matched_df) < 0.35


def test_incomplete_rules_bare_hosts_and_custom_default(spark):
    rules_df = make_dataframe(
        spark,
        [("Shop.org", None, "allow"), (None, "/", "allow"), ("net", "/", None)],
        RULES,
    )
    pages_df = make_dataframe(
        spark, [(1, "http://user@shop.org.:8080"), (2, "http://x.net/")], PAGES
    )
    result_df = evaluate_urls(pages_df, rules_df, default="block", bare_hosts=True)
    assert_rows_equal(
        result_df,
        [(1, "shop.org", "", "shop.org", "allow"), (2, "x.net", "/", None, "block")],
    )


def test_empty_tables(spark):
    pages_df = make_dataframe(spark, [(1, "x://a/")], PAGES)
    rules_df = make_dataframe(spark, [("a", "/", "block")], RULES)
    assert_rows_equal(
        evaluate_urls(pages_df, rules_df.limit(0)), [(1, "a", "/", None, "allow")]
    )
    assert evaluate_urls(pages_df.limit(0), rules_df).count() == 0
