import itertools
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from starcast.llm import queries
from starcast.llm.tables import SCHEMAS, read_table
from starcast.llm.url_templates import (
    Rule,
    extend_templates,
    classify_urls,
    learn_templates,
)
from tests.llm.corpora import to_multiset, add_conflicting_columns

SCHEMA = "url string, bad boolean"
NAMES = ["".join(letters) for letters in itertools.product("ghijkl", repeat=2)]


def make_shop_url(path):
    return f"https://shop.test{path}"


@pytest.fixture(scope="module")
def crawl(spark):
    # Synthetic site: tag, tags and profile pages are junk; articles and posts are not.
    rows = [(make_shop_url(f"/article/{n}"), n == 0) for n in range(30)]
    rows += [
        (make_shop_url(f"/{section}/{n}"), True)
        for section in ("tag", "tags")
        for n in range(3)
    ]
    for page in ("profile", "post"):
        rows += [
            (make_shop_url(f"/user/{name}/{page}"), page == "profile") for name in NAMES
        ]
    rows += [(make_shop_url(f"/forum/{n}"), n < 18) for n in range(30)]
    rows += [(f"https://ads.test/click/{n:032x}", True) for n in range(40)]
    rows += [(f"https://ads.test/mixed/{n}", n < 22) for n in range(40)]
    rows += [
        (make_shop_url("/user/newcomer/profile"), None),
        ("https://lone.test/tag/1", True),
    ]
    rows += [("https://ads.test/about", None), (None, True), ("no scheme", True)]
    rows += [("https://deep.test" + "/x" * 5_000, None)] * 2
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def templates(crawl):
    return learn_templates(
        crawl.filter("url IS NULL OR url NOT LIKE '%/forum/%'"), F.col("bad")
    )


def test_templates_are_blocked_based_on_own_and_merged_labels(crawl, templates):
    rows = classify_urls(
        add_conflicting_columns(crawl, "host", "shape", "rejected"), templates
    ).collect()
    assert len(rows) == crawl.count() and {row.shape for row in rows} == {"shape"}
    assert {(row.host, row.template) for row in rows if row.verdict == "block"} == {
        ("shop.test", "/tag/{n}"),
        ("shop.test", "/tags/{n}"),
        ("shop.test", "/user/*/profile"),
        ("ads.test", "/click/{id}"),
    }
    verdicts = {row.url: row.verdict for row in rows}
    assert (
        verdicts[make_shop_url("/user/newcomer/profile")] == "block"
        and verdicts[make_shop_url("/forum/1")] == "allow"
    )


def test_wildcard_templates_match_unseen_urls(spark, templates):
    cases = [
        *[(make_shop_url("/user/stranger/profile"), "block", "/user/*/profile")] * 2,
        (make_shop_url("/user/stranger/post"), "allow", "/user/*/post"),
        (make_shop_url("/user/stranger/photos"), "allow", None),
        (make_shop_url("/tag/77"), "block", "/tag/{n}"),
        ("https://elsewhere.test/user/stranger/profile", "allow", None),
        (None, "allow", None),
    ]
    new_urls_df = add_conflicting_columns(
        spark.createDataFrame([case[:1] for case in cases], "url string"), "shape"
    )
    extended_df = extend_templates(templates, new_urls_df)
    assert to_multiset(
        classify_urls(new_urls_df, extended_df).select("url", "verdict", "template")
    ) == to_multiset(cases)
    assert (
        extended_df.count() - 2
        == templates.count()
        == extend_templates(templates, new_urls_df.limit(0)).count()
    )


def test_merges_only_indistinguishable_sibling_templates(templates):
    templates_by_key = {(row.host, row.template): row for row in templates.collect()}
    tag = templates_by_key["shop.test", "/tag/{n}"]
    mixed = templates_by_key["ads.test", "/mixed/{n}"]
    assert (tag.merged_template, tag.n_labelled) == ("/tags/{n}", 6)
    assert (mixed.merged_template, mixed.n_labelled) == ("/mixed/{n}", 40)


def test_purity_is_smoothed_toward_host_prior(templates):
    purity = {(row.host, row.template): row.purity for row in templates.collect()}
    host_prior = (22 + 2 * 0.5) / (40 + 2)
    assert purity["ads.test", "/click/{id}"] == pytest.approx(
        (40 + 2 * host_prior) / (40 + 2)
    )
    assert purity["lone.test", "/tag/{n}"] == pytest.approx((1 + 2 * 0.5) / (1 + 2))
    assert purity["deep.test", "/x" * 5_000] == 0.5


def test_longest_matching_rule_takes_precedence(spark, templates):
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/en/1", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/A?b#c",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?to=x://y/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "://É.example.com/de/\nx#y",
            "É.example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        ("http://a.org/fr/", "a.org", "/fr/", "org/fr/", "allow"),
        (f"x://{string.ascii_uppercase}", string.ascii_lowercase, "", None, "allow"),
    ]
    urls_df = spark.createDataFrame([case[:1] for case in cases], "url string")
    assert to_multiset(
        classify_urls(urls_df, templates, queries.URL_RULES).drop("template", "purity")
    ) == to_multiset(cases)


def test_rule_length_ties_break_by_list_order(spark, templates):
    urls_df = spark.createDataFrame([("http://a.org/b/c",)], "url string")
    rules = [Rule("block", "a.org", "/"), Rule("allow", "org", "/b/")]
    assert classify_urls(urls_df, templates, rules).first().verdict == "block"
    assert classify_urls(urls_df, templates, rules[::-1]).first().verdict == "allow"


def test_url_verdicts_match_python_reference_and_block_junk_template(spark, tmp_path):
    def build_expected_row(page_id, url):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.lower()
        host_rules = (
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        )
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in host_rules
            if path.startswith(rule.path)
        }
        rule = max(matching_rules, key=len, default=None)
        return (
            page_id,
            host,
            path,
            rule,
            matching_rules.get(rule, "block" if "/junk/" in path else "allow"),
        )

    # Synthetic sites. Only junk pages are labelled bad, and a third of all pages are unlabelled.
    rng = random.Random(27)
    hosts = ["Example.net", "a.example.com", "b.org", "c.net", "shop.test"]
    url_parts = (
        ["https://", "https://", ""],
        hosts,
        ["/en", "/de", "/fr"],
        ["/news/", "/junk/"],
    )
    urls = [
        None,
        *("".join(map(rng.choice, url_parts)) + f"{n}?p=0" for n in range(1, 2_000)),
    ]
    labels = [(n, int("/junk/" not in url), 0) for n, url in enumerate(urls) if n % 3]
    for name, rows in {
        "pages": [(*page, "") for page in enumerate(urls)],
        "labels": labels,
    }.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    rows = queries.url_verdicts(spark, str(tmp_path)).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        build_expected_row(*page) for page in enumerate(urls)
    )
    assert any(row.verdict == "block" and row.rule is None for row in rows)


def test_empty_input_yields_empty_output(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert (
        classify_urls(
            empty_df, learn_templates(empty_df, F.col("bad")), queries.URL_RULES
        ).collect()
        == []
    )


def test_url_verdicts_cover_every_page(spark, small_dir):
    rows = queries.url_verdicts(spark, small_dir).collect()
    assert to_multiset([row.page_id] for row in rows) == to_multiset(
        read_table(spark, small_dir, "pages").select("page_id")
    )
    assert list(rows[0].asDict())[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert {row.verdict for row in rows} == {"allow", "block"} and all(
        "{n}" in row.template for row in rows
    )
