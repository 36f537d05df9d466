import random
import re

import pytest
from pyspark.sql.functions import array

from footfall.llm.queries import url_verdicts
from footfall.llm.urls import Cascade, classify_urls
from tests.llm.corpus import preserves_conflicting_columns, with_conflicting_columns
from tests.support import assert_same_rows, make_df, get_executed_plan

RULE_SCHEMA = "verdict string, host string, path string"


def classify_url_reference(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule_host + rule_path), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return url, host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("allow", "org", "/"),
        ("block", "Example.ORG", "/en/1"),
        ("allow", "both.net", None),
        ("block", "both.net", ""),
        ("block", "both.net", ""),
        *[
            ("block", host, path)
            for host, path in [(None, "/"), ("", ""), ("org", "en"), ("org/en", "/")]
        ],
        (None, "com", "/"),
    ]
    expected = [
        (
            "https://A.Example.org/en/12?x=/y#z",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://badexample.org/en/12", "badexample.org", "/en/12", "org/", "allow"),
        ("https://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("https://example.org?/en/1", "example.org", "", None, "block"),
        ("x://both.net", "both.net", "", "both.net", "block"),
        ("x://both.net", "both.net", "", "both.net", "block"),
        ("a://É.com/\nb://c.org/", "É.com", "/\nb://c.org/", None, "block"),
        ("h://" + "a." * 50_000 + "org/", "a." * 50_000 + "org", "/", "org/", "allow"),
        ("example.org/en/1", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    pages_df = with_conflicting_columns(
        make_df(
            spark, [(row[0], "old") for row in expected], "url string, verdict string"
        )
    )
    classified_df = classify_urls(
        pages_df, make_df(spark, rules, RULE_SCHEMA), default="block"
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert preserves_conflicting_columns(classified_df)


def test_rules_split_across_cascades_match_linear_scan(spark):
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices("abcdef", k=rng.randint(2, 4)))

    def generate_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(400)
    ]
    urls = [f"http://{generate_host()}{generate_path()}" for _ in range(1500)]
    classified_df = classify_urls(
        make_df(spark, zip(urls), "url string"),
        make_df(spark, rules, RULE_SCHEMA),
        rules_per_cascade=250,
    )
    assert_same_rows(
        classified_df, [classify_url_reference(url, rules) for url in urls]
    )


def test_later_cascade_levels_correct_false_positives(spark):
    all_keys_df = spark.range(60_000).toDF("key")
    cascade = Cascade.of(all_keys_df.where("key % 10 = 0"), all_keys_df, 60_000)
    assert len(cascade.levels) >= 3
    matched_df = cascade.with_listed(all_keys_df, "found", array("key")).where(
        "size(found) > 0"
    )
    assert sorted(row.key for row in matched_df.collect()) == list(range(0, 60_000, 10))


@pytest.mark.parametrize(
    "urls, rules", [([], [("block", "org", "/")]), (["h://org/"], [])]
)
def test_no_pages_or_no_rules(spark, urls, rules):
    classified_df = classify_urls(
        make_df(spark, zip(urls), "url string"), make_df(spark, rules, RULE_SCHEMA)
    )
    assert_same_rows(
        classified_df, [classify_url_reference(url, rules) for url in urls]
    )


def test_classification_plan_has_no_join_shuffle_or_python_udf(spark, data_root):
    plan = get_executed_plan(url_verdicts(spark, str(data_root / "sf0.001")))
    assert not re.search("Join|Exchange|Python|Arrow|html", plan)
