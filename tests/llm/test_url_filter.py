import random
import re

import pytest

from fleetmotion.llm import plans, plans_sql
from fleetmotion.llm.url_filter import apply_url_rules
from tests.llm.support import (
    make_dataframe,
    lower_ascii,
    run_sql,
    with_extra_columns,
    write_data_dir,
)
from tests.support import assert_same_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://org",
    "http://org/",
    "HTTP://WWW.Example.ORG/es/1?x=/en/#y",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org.evil.net/es/",
    "http://example.org:80/es/",
    "http://example.org./es/",
    "http://.example.org/en/15",
    "http://example.org?/es/",
    "a://b.com/de/?next=http://example.org/",
    "http://É.com/fr/\n🚚",
    "http://b.com/de/" + "x" * 100_000,
]


def brute_force(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower_ascii(host)
    matches = [
        (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
        for verdict, rule_host, prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    return host, path, *max(matches, default=(0, 0, None, "allow"))[2:]


def make_rules_df(spark, rules):
    return spark.createDataFrame(rules, "verdict string, host string, path string")


@pytest.mark.parametrize("ranges", [1, 37])
def test_nested_rules_match_brute_force(spark, ranges):
    rng = random.Random(ranges)

    def random_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(
            rng.choices("x/🚚", k=rng.randint(0, max_path_chars))
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(3, 4))
        for _ in range(300)
    ]
    urls = [
        *EDGE_CASE_URLS,
        *("http://" + "".join(random_host_and_path(4, 6)) for _ in range(1_500)),
    ]
    pages = make_dataframe(spark, "pages", enumerate(urls))
    actual = apply_url_rules(
        pages, make_rules_df(spark, rules), keep=["page_id"], ranges=ranges
    )
    assert_same_rows(
        actual, [(n, *brute_force(url, rules)) for n, url in enumerate(urls)]
    )


def test_handles_edge_case_rules_duplicate_pages_and_column_collisions(spark):
    rules = [("allow", "A.com", None), ("block", "a.com", "")]
    rules += [("allow", None, "/"), (None, "b", "")]
    rows = [(1, "x://a.com"), (1, "x://a.com"), (None, "x://b/")]
    pages = with_extra_columns(
        make_dataframe(spark, "pages", rows), ["host", "entry", "key"]
    )
    actual = apply_url_rules(pages, make_rules_df(spark, rules), default="review")
    expected = [(1, "entry", "a.com", "block")] * 2 + [(None, "entry", None, "review")]
    assert_same_rows(actual.select("page_id", "entry", "rule", "verdict"), expected)
    assert_same_rows(
        apply_url_rules(pages, make_rules_df(spark, [])).select("rule"), [(None,)] * 3
    )


@pytest.mark.parametrize(
    "urls", [EDGE_CASE_URLS * 2, [], None], ids=["odd", "empty", "sample"]
)
def test_plan_matches_reference_sql(spark, tmp_path, sample_dir, urls):
    data_dir = (
        sample_dir if urls is None else write_data_dir(tmp_path, pages=enumerate(urls))
    )
    assert_same_rows(
        plans.url_verdicts(spark, data_dir), run_sql(data_dir, plans_sql.URL_VERDICTS)
    )


def test_host_normalisation_prevents_rule_bypass(spark):
    # The username and password are dummy values.
    expected = {
        "http://Bad.example:8080/a": ("bad.example", "/a", "block"),
        "http://www.bad.example./": ("www.bad.example", "/", "block"),
        "http://name:word@bad.example.:?q": ("bad.example", "/", "block"),
        "http://bad.example@good.example/": ("good.example", "/", "allow"),
        "http://[::1]:80": ("[::1]", "/", "allow"),
        None: ("", "", "allow"),
    }
    rules = spark.sql("SELECT 'block' AS verdict, 'bad.example' AS host, '/' AS path")
    actual = apply_url_rules(
        make_dataframe(spark, "pages", enumerate(expected)), rules, normalise=True
    )
    assert {
        row.url: (row.host, row.path, row.verdict) for row in actual.collect()
    } == expected
