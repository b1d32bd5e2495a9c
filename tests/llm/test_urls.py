"""Test URL rules and path templates. All pages are synthetic."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql.functions import col

from tests.llm.support import (
    assert_native_plan,
    generate_prose,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import collect_by_key, collect_dicts
from tillhouse.llm import queries, recipe, urls
from tillhouse.sources.parquet import create_local_df


def judge(spark, rows, rules=(), depth=2):
    pages = with_clashing_columns(
        create_local_df(spark, rows, "page_id int, url string, bad boolean")
    )
    return urls.classify_urls(pages, col("bad"), rules, urls.TreeSettings(depth=depth))


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/a" * 50_000
    cases = {
        "https://A.Example.COM/en/1?x=/y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/#/en/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/es/b://c": ("net", "/es/b://c", "net/es/", "block"),
        "http://É.net:80/fr/\nx": ("É.net:80", "/fr/\nx", None, "allow"),
        f"http://a.org{long_path}": ("a.org", long_path, None, "allow"),
        "example.net/fr/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    classified_df = judge(
        spark, [*rows, rows[0], (None, None, None)], recipe.URL_RULES, depth=1
    )
    assert_native_plan(classified_df)
    actual = [tuple(row)[1:5] for row in classified_df.orderBy("page_id").collect()]
    assert actual == [cases[None], cases[rows[0][1]], *cases.values()]


def test_templates_generalise_merge_and_block_bad_paths(spark):
    pages = [
        (
            f"http://shop.org/{section}/{n}",
            None if n % 5 == 0 else (n % 20 == 1) != is_spam,
        )
        for section, is_spam in {
            "tag": True,
            "search": True,
            "item": False,
            "news": False,
        }.items()
        for n in range(100)
    ]
    pages += [
        (f"http://forum.org/{name}/{leaf}", leaf == "login")
        for name in (first + second for first in "abcdefg" for second in "hijklm")
        for leaf in ("login", "posts")
    ]
    pages += [
        ("http://other.org/tag/1", True),
        ("http://shop.org/tag/7/more/below", None),
    ]
    rules = [urls.Rule("allow", "shop.org", "/tag/99")]
    classified = collect_by_key(
        judge(spark, [(n, *page) for n, page in enumerate(pages)], rules), "page_id"
    )
    actual = {
        url: (classified[n]["template"], classified[n]["verdict"])
        for n, (url, _) in enumerate(pages)
    }
    assert actual["http://shop.org/tag/5"] == ("/{search,+1}/{n}", "block")
    assert actual["http://shop.org/item/1"] == ("/{item,+1}/{n}", "allow")
    assert actual["http://shop.org/tag/99"] == ("/{search,+1}/{n}", "allow")
    assert actual["http://shop.org/tag/7/more/below"][0] == "/{search,+1}/{n}/**"
    assert actual["http://forum.org/ah/login"] == ("/*/login", "block")
    assert actual["http://forum.org/ah/posts"] == ("/*/posts", "allow")
    assert actual["http://other.org/tag/1"] == ("/*/*", "allow")


def test_pages_are_labelled_by_their_visible_text(spark):
    article = f"<p>{generate_prose(1, 90)}</p>"
    cases = {article: False, "<a b c>x</a>" * 30: True, "a### " * 90: True, None: None}
    pages = create_local_df(spark, [(html,) for html in cases], "html string")
    labelled = collect_dicts(pages.withColumn("junk", urls.is_junk_page(col("html"))))
    assert {row["html"]: row["junk"] for row in labelled} == cases


def test_classify_urls_handles_empty_input(spark):
    assert judge(spark, [], recipe.URL_RULES).isEmpty()


def test_url_verdicts_applies_rules_to_every_page(spark, sample_dir):
    classified = collect_by_key(queries.url_verdicts(spark, sample_dir), "page_id")
    for page in read_sample_table(sample_dir, "pages"):
        _, host, path, *_ = urlsplit(page["url"])
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in recipe.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        row, rule = classified[page["page_id"]], max(
            matching_rules, key=len, default=None
        )
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == matching_rules.get(
            rule, "block" if row["bad_share"] > 0.7 else "allow"
        )
