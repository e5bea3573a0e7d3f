"""Address rules, against trying every rule on every address. All addresses are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import address_rules as ar

ODD = [None, "", "example.org/es/", "://", "http://", "HTTP://WWW.Example.ORG", "http://example.org?x=/es/", "http://example.org/es/",
       "http://badexample.org/es/", "http://a.example.org/ES/1", "http://example.org/en/1?q=2", "http://example.org:80/es/", "x://b.com/fr/#://",
       "http://casino.example.org/en/2", "http://b.net/CASINO/", "http://b.net/casinos/", "http://\u212aasino.net/\n/login", "http://com/de/\u00e9",
       "http://b.net/free-best-film-download/", "http://b.net/?sessionid=3", "a://b://c.com/fr/x", "http://b.com/de"]


def expected(url: str | None) -> tuple:
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url[url.index("://") + 3:]
    end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), re.split("[?#]", rest[end:])[0]
    fits = []
    for rule in ar.SITES:
        site, _, start = rule.text.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append((len(rule.text), rule.text, rule.verdict))
    if fits:
        return host, path, *max(fits)[1:]
    found = any(re.search(rule.expression, host + rest[end:], re.ASCII | re.DOTALL) for rule in ar.UNWANTED)
    return host, path, None, "block" if found else "allow"


def test_verdicts_match_trying_every_rule(spark, tmp_path):
    rng = np.random.default_rng(5)
    pick = lambda *options: str(rng.choice(options))
    urls = [pick("http://", "https://") + pick("", "m.", "WWW.") + pick("example", "casino-win", "spam-farm", "other") + pick(".org", ".com", ".net")
            + pick("/en/", "/es/", "/de/", "/fr/", "/x/") + pick("1", "21", "login", "a.html") + pick("", "?x=1", "#ads") for _ in range(400)]
    rows = list(enumerate([*urls, *ODD, *urls[:5]]))
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = ar.page_verdicts(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r[1:5]) for r in got} == {page: expected(url) for page, url in rows}
    assert len(got) == len(rows)


def test_rules_are_filed_under_their_rarest_whole_token():
    held = {"example": 50, "org": 90, "com": 80, "es": 7, "en": 70, "de": 9, "fr": 9}
    filed = ar.file_rules([ar.SITES, [ar.pattern_rule("loose", "block"), ar.pattern_rule("^a-*b^", "block")]], held)
    assert {token: {entry[3] for entry in entries} for token, entries in filed.items()} == {
        "org": {"org/"}, "es": {"example.org/es/"}, "example": {"example.org/en/1"}, "fr": {"com/fr/"}, "de": {"com/de/"},
        None: {"loose"}, "a": {"^a-*b^"}}
    for text in ("example.org", "/es/"):
        with pytest.raises(ValueError):
            ar.site_rule(text, "block")


def test_only_fetched_rules_run(monkeypatch):
    rules = [ar.site_rule(f"site{i}.org/", "block") for i in range(1000)]
    tried = []
    monkeypatch.setattr(ar.re, "compile", lambda expression, flags=0, own=re.compile: tried.append(expression) or own(expression, flags))
    judge = ar.matcher(ar.file_rules([rules], {"org": 1000}))
    assert judge("http://www.site7.org/a")[2][3] == "site7.org/" and judge("http://www.other.org/a")[2] is None
    assert tried == [rules[7].expression]


def test_empty_tables_and_other_columns(spark):
    rows = spark.createDataFrame([("a", "http://x.org/", 1)], "_id string, address string, url int")
    got = ar.judge_addresses(rows, F.col("address"), [ar.SITES], ["_id", "url"])
    assert [tuple(r) for r in got.collect()] == [("a", 1, "x.org", "/", 0, "org/", "allow")]
    assert ar.judge_addresses(rows.where("false"), F.col("address"), [[]], ["_id"]).collect() == []
