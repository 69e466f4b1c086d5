"""Url parts, rules and templates."""

import re

from playledger.llm.queries import URL_RULES
from playledger.llm.url_templates import Rule, judge_urls

PAGES = "page_id long, url string, html string, template string"


def judged(spark, urls, rules):
    rows = [(i, url, None, None) for i, url in enumerate(urls)]
    return [r for r in judge_urls(spark.createDataFrame(rows, PAGES), rules).orderBy("page_id").collect()]


def slow_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return "".join(c.lower() if c.isascii() else c for c in host), re.match(r"[^?#]*", rest[len(host) :])[0]


def test_parts_and_rules(spark):
    urls = [
        None, "", "no scheme/at all", "http://", "http://A.Example.ORG/es/1?x", "https://example.org", "https://example.org/en/17#a",
        "https://b.example.org/en/27", "https://x.com/fr/a://b", "https://x.com/de", "https://x.com/de/", "https://notexample.org/es/1",
        "https://É.com/fr/É?://", "ftp://org/es/", "https://x.net/a\nb/c", "https://fakecom/de/1", "x://" + "/".join("abcdefgh" * 3),
    ]
    got = judged(spark, urls, URL_RULES)
    assert [(r.host, r.path) for r in got] == [slow_parts(url) for url in urls]
    for r in got:
        fits = [x for x in URL_RULES if (r.host == x.host or r.host.endswith("." + x.host)) and r.path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.host + x.path), default=None)
        assert r.rule == (best and best.host + best.path)
        assert r.verdict in ("allow", "block") and (best is None or r.verdict == best.action)


def test_templates_learn_from_ruled_pages(spark):
    rules = [Rule("block", "a.net", "/ads/"), Rule("allow", "a.net", "/news/")]
    urls = [f"http://{host}/{part}/{i}.html" for host in ("a.net", "b.net") for part in ("ads", "news") for i in range(40)]
    got = judged(spark, [*urls, urls[0]], rules)
    assert len(got) == len(urls) + 1
    assert {(r.path.split("/")[1], r.verdict) for r in got if r.host == "b.net"} == {("ads", "block"), ("news", "allow")}
    assert {r.template for r in got} == {"/ads/{n}.html", "/news/{n}.html"}


def test_a_blocked_section_among_many_is_found(spark):
    names = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    rules = [Rule("block", "a.net", "/aa/1"), *[Rule("allow", "a.net", f"/{name}/") for name in names[1:20]]]
    got = judged(spark, [f"http://a.net/{name}/{i}.html" for name in names for i in range(30)], rules)
    assert {r.path.split("/")[1] for r in got if r.verdict == "block"} == {"aa"}
    assert all(r.verdict == "block" for r in got if r.path.startswith("/aa/"))


def test_branches_that_differ_deep_down_are_told_apart(spark):
    rules = [Rule("block", "a.net", "/a/b/c/d/e/ads/x"), Rule("allow", "a.net", "/a/b/c/d/e/news/")]
    ends = [a + b + c for a in "xyz" for b in "abcdefgh" for c in "abc"]
    got = judged(spark, [f"http://a.net/a/b/c/d/e/{part}/{end}" for part in ("ads", "news") for end in ends], rules)
    assert {(r.path.split("/")[6], r.verdict) for r in got} == {("ads", "block"), ("news", "allow")}
    assert {r.template for r in got} == {"/a/b/c/d/e/ads/*", "/a/b/c/d/e/news/*"}


def test_no_pages(spark):
    assert judged(spark, [None], [])[0].verdict == "allow"
    assert judge_urls(spark.createDataFrame([], PAGES), URL_RULES).count() == 0
