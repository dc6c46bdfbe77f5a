"""URL rules against a plain reading of them, and learned templates."""

from __future__ import annotations

import re

from cabline.llm import queries, url_filter


def test_rules_and_parts(spark, tmp_path):
    hosts = ["a.com", "example.com", "www.example.com", "x.www.example.com", "notexample.com",
             "a.net", "net", "b.org", "WWW.Example.COM"]
    paths = ["", "/", "/en", "/en/", "/en/1", "/es/2?q=/en/", "/fr/#x", "?u=http://a.com/en/", "/de/x"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "a.com/en/", "://", "x:///en/"]
    spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)],
                          "page_id long, url string, path string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in queries.url_filter(spark, str(tmp_path)).collect()}
    rules = url_filter.parse_rules(queries.URL_RULES)
    for i, u in enumerate(urls):
        rest = u.split("://", 1)[1] if u and "://" in u else ""
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = host.lower()
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert (got[i].host, got[i].path) == (host, path), u
        assert got[i].rule == (best and best.host + best.path), u
        if best:
            assert got[i].verdict == best.verdict


def test_templates_separate_branches_that_differ(spark):
    rows = [(f"http://h.net/{lang}/{i}",) for lang in ("es", "en", "de") for i in range(50)]
    rows += [("http://h.net/es",)] * 2
    pages = spark.createDataFrame(rows, "url string")
    got = {r.url: r for r in url_filter.filter_urls(
        pages, url_filter.parse_rules(["block net/es/"])).collect()}
    assert got["http://h.net/en/3"].verdict == "allow" and got["http://h.net/en/3"].template == "/en/*"
    assert got["http://h.net/es/3"].template == "/es/*"


def test_template_blocks_pages_without_a_rule(spark):
    # Rules name 12 of 30 folders.  On one host all of these are blocked, on the other only half.
    rows = [(f"http://{h}.net/u{i}/{i * 7}", i, "x") for h in ("bad", "mixed") for i in range(30)]
    rows += [("http://unknown.org/u1/1", -1, "x")]
    rules = [f"block bad.net/u{i}/" for i in range(12)]
    rules += [f"{'block' if i % 2 else 'allow'} mixed.net/u{i}/" for i in range(12)]
    pages = spark.createDataFrame(rows, "url string, kept int, Template string")
    got = {r.url: r for r in url_filter.filter_urls(pages, url_filter.parse_rules(rules)).collect()}
    assert len(got) == len(rows)
    for url, i, _ in rows:
        expected = "block" if "bad" in url or ("mixed" in url and i < 12 and i % 2) else "allow"
        assert (got[url].verdict, got[url].kept) == (expected, i), url
        assert (got[url].rule is None) == (not 0 <= i < 12)


def test_tree_goes_as_deep_as_branches_differ(spark):
    rows = [(f"http://h.net/{i}/a/b/c/d/{kind}/{i}",) for kind in ("ads", "news") for i in range(40)]
    # Three in four advertisements have a rule of their own.
    rules = [f"block h.net/{i}/a/b/c/d/ads/" for i in range(30)]
    got = url_filter.filter_urls(spark.createDataFrame(rows, "url string"), url_filter.parse_rules(rules)).collect()
    assert all(r.verdict == ("block" if "/ads/" in r.url else "allow") for r in got)
    assert {r.template.split("/")[6] for r in got} == {"ads", "news"}


def test_empty_table(spark):
    pages = spark.createDataFrame([], "url string")
    assert url_filter.filter_urls(pages, url_filter.parse_rules(["block net/es/"])).count() == 0
