"""Url verdicts against a plain reading of the rules, and estimates of rare hosts."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetwatch.llm import host_reputation as hr
from fleetwatch.llm.tables import pages
from tests.conftest import data_dir


def split_url(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    path = rest[cut:]
    end = min((i for i in map(path.find, "?#") if i >= 0), default=len(path))
    return "".join(c.lower() if c.isascii() else c for c in rest[:cut]), path[:end]


def rule_of(host, path):
    fits = [r for r in hr.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return (best.host + best.path, best.verdict) if best else None


def check(rows, urls):
    assert len(rows) == len(urls)
    for r in rows:
        host, path = split_url(urls[r.page_id])
        assert (r.host, r.path) == (host, path)
        rule = rule_of(host, path)
        assert r.rule == (rule and rule[0])
        assert r.verdict in ({rule[1]} if rule else {"allow", "block"})


def test_stored_pages(spark):
    for name in ("sf0.01", "odd"):
        urls = {r.page_id: r.url for r in pages(spark, data_dir(name)).collect()}
        check(hr.page_verdicts(spark, data_dir(name)).collect(), urls)


def test_unusual_urls(spark):
    urls = [None, "", "example.org/es/", "HTTP://A.Example.ORG/es/1?x#y", "http://example.org", "http://example.org?/es/", "http://x/://y.org/",
            "x://notexample.org/es/", "a://com/fr/#", "://org/", "a://Éa.com/de/\n?", "a://b.com/FR/", "http://example.org/en/12"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    none = spark.createDataFrame([], "page_id long, good int")
    check(hr.judge_pages(rows, none).collect(), dict(enumerate(urls)))


def test_rare_hosts_follow_their_domain(spark):
    """A bad host is blocked, a new host of a good domain is allowed, and one of a bad domain is blocked."""
    urls, outcomes = [], []
    for host, n, good in [("a.fine.net", 60, 60), ("b.fine.net", 60, 57), ("bad.fine.net", 60, 3), ("a.poor.io", 60, 2), ("b.poor.io", 60, 4)]:
        for i in range(n):
            outcomes.append((len(urls), int(i < good)))
            urls.append(f"http://{host}/{i}")
    asked = {"a.fine.net": "allow", "bad.fine.net": "block", "new.poor.io": "block"}
    for host in asked:
        urls.append(f"http://{host}/new")
    judged = hr.judge_pages(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
        spark.createDataFrame(outcomes + [(10**6, 1), (0, None)], "page_id long, good int"),
    )
    assert {r.host: r.verdict for r in judged.filter("path = '/new'").collect()} == asked
    estimates, _ = hr.host_reputations(judged.limit(0).selectExpr("host", "1 as good"))
    assert estimates.count() == 0


def test_addresses_ports_and_country_endings(spark):
    hosts = {
        "a.b.example.org": ("org", "example.org"), "a.example.org:8080": ("org", "example.org"), "me@a.example.org": ("org", "example.org"),
        "8.8.0.1": ("address", "8.8.0.1"), "10.20.0.1:80": ("address", "10.20.0.1"), "[::1]:80": ("address", "[::1]"),
        "a.shop.com.cn": ("com.cn", "shop.com.cn"), "tax.gov.uk": ("gov.uk", "tax.gov.uk"), "com.example": ("example", "com.example"), "": ("", ""),
    }
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    levels = rows.withColumns(hr._levels(F.col("host"), hr.SECOND_LEVEL)).collect()
    assert {r.host: (r.suffix, r.domain) for r in levels} == hosts
    (plain,) = rows.where("host = 'tax.gov.uk'").withColumns(hr._levels(F.col("host"), ())).collect()
    assert (plain.suffix, plain.domain) == ("uk", "gov.uk")
