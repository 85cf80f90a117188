"""Verdicts on URLs against every rule tried on every URL."""

from __future__ import annotations

import random
import re

import pytest

from jobledger.llm import url_rules


def plain(url, rules):
    rest = url.partition("://")[2] if url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


@pytest.mark.parametrize("range_rows", [20_000, 50])
def test_matches_trying_all_rules(spark, monkeypatch, range_rows):
    monkeypatch.setattr(url_rules, "RANGE_ROWS", range_rows)
    rng = random.Random(1)
    hosts = ["example.org", "www.example.org", "a.b.example.org", "org", "xexample.org", "example.com", "m.example.com", "other.net", "example.org:80", ""]
    paths = ["", "/", "/es/1", "/en/1", "/en/12", "/en/2", "/fr/", "/de/x", "/deep/er/path", "/é"]
    tails = ["", "?q=/es/", "#top"]
    urls = [f"{rng.choice(['http', 'HTTPS'])}://{rng.choice([h, h.upper()])}{rng.choice(paths)}{rng.choice(tails)}" for h in rng.choices(hosts, k=600)]
    urls += [None, "", "no scheme/es/", "http://example.org/es/"] + ["http://hot.example.org/es/"] * 300
    rules = url_rules.RULES + [("example.org", "/e", "allow"), ("b.example.org", "/", "block"), ("example.com", "/deep/", "block"), ("net", "/deep/er", "block")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, key string")
    given = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r[0]: tuple(r[1:]) for r in url_rules.judged_urls(pages, given).collect()}
    assert got == {i: plain(u, rules) for i, u in enumerate(urls)}


def test_empty_tables(spark):
    given = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(None, "http://a.org/"), (None, "http://a.org/")], "page_id long, url string")
    assert url_rules.judged_urls(pages.limit(0), given).count() == 0
    assert [tuple(r) for r in url_rules.judged_urls(pages, given.limit(0)).collect()] == [(None, "a.org", "/", None, "allow")] * 2
