import random

import pytest

from pacewright.llm import queries, sql
from pacewright.llm.ranges import prefix_join
from pacewright.llm.url_filter import apply_url_rules
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.support import run_duckdb, with_clashing_columns
from tests.made_up import make_df

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"

# Synthetic URLs, many of them deliberately malformed.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "X://WWW.Example.ORG/es/X",
    ),
    *(
        "http://badexample.org/es/",
        "http://example.org/ES/",
        "http://example.org:80/es/",
    ),
    *(
        "http://example.org?x=/es/",
        "http://a.example.org/en/1#/es/",
        "http://É.com/de/\nx",
    ),
    *("x://.com/de/?next=http://org/", "http://example.org./es/", "http://com.net/de/"),
    "http://" + "a." * 20_000 + "example.org/en/1" + "b" * 50_000,
]


def test_sample_matches_sql(spark, sample_dir):
    result = queries.url_filter(spark, sample_dir)
    assert_same_rows(collect_rows(result), run_duckdb(sql.URL_VERDICTS, sample_dir))


def test_handles_edge_case_urls_and_clashing_columns(spark):
    pages = make_df(spark, PAGES_SCHEMA, enumerate(EDGE_CASE_URLS))
    result = apply_url_rules(
        with_clashing_columns(pages), make_df(spark, RULES_SCHEMA, queries.URL_RULES)
    )
    assert_same_rows(collect_rows(result), run_duckdb(sql.URL_VERDICTS, pages=pages))


def test_handles_ties_duplicates_and_invalid_rules(spark):
    rules = [
        *[("A.net", "/", "allow"), ("net", "/xy", "block"), ("b.net", None, "allow")],
        *[("c.net", "/", "allow"), ("c.net", "/", "block"), ("c.net", "/", "allow")],
        *[
            (None, "/", "allow"),
            ("", "/", "allow"),
            ("d.net", "/", None),
            ("d.net", "/", "maybe"),
        ],
    ]
    pages = [
        (1, "x://a.net/xyz"),
        (2, "x://b.net"),
        (2, "x://b.net"),
        (2, "x://c.net/"),
    ]
    pages = make_df(spark, PAGES_SCHEMA, [*pages, (None, "x://d.net/")])
    result = apply_url_rules(
        pages, make_df(spark, RULES_SCHEMA, rules), default="block"
    )
    assert result.orderBy("host").select("page_id", "rule", "verdict").collect() == [
        (1, "a.net/", "allow"),
        (2, "b.net", "allow"),
        (2, "b.net", "allow"),
        (2, "c.net/", "block"),
        (None, None, "block"),
    ]


def test_empty_tables(spark):
    rules = make_df(spark, RULES_SCHEMA, queries.URL_RULES)
    pages = make_df(spark, PAGES_SCHEMA, [(1, "x://org/")])
    assert apply_url_rules(pages.limit(0), rules).isEmpty()
    assert apply_url_rules(pages, rules.limit(0)).collect() == [
        (1, "org", "/", None, "allow")
    ]


@pytest.mark.usefixtures("many_partitions", "tiny_shards")
def test_prefix_join_matches_across_range_partitions_with_hot_key(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices("abé\U0001f600", k=rng.randint(0, 5))) for _ in range(600)
    ]
    prefixes, keys = sorted(set(keys[:60]), key=len), keys + ["abab"] * 300
    joined = prefix_join(
        make_df(spark, "probe bigint, key string", enumerate(keys)),
        make_df(spark, "key string, rule string", zip(prefixes, prefixes)),
    )
    assert sorted(joined.collect()) == [
        (probe_id, [prefix for prefix in prefixes if key.startswith(prefix)])
        for probe_id, key in enumerate(keys)
    ]
