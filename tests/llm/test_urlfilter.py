import random
import re

import numpy as np
import pytest

from gridledger.llm import urlfilter
from gridledger.llm.scratch import Scratch

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("example.org", "/", "block"), ("a.example.org", "", "allow"), ("com", "/long", "allow"), ("twice.com", "/", "allow"),
    ("twice.com", "/", "block"), ("b.com", "/xyz", "allow"), ("com", "/xyz12", "block"), (None, "/", "block"), ("null.com", None, "block"),
]


def split(url):
    found = re.match(r"(?s)(?:(?!://).)*://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


def brute_force(url):
    host, path = split(url)
    fits = [
        (len(h + p), len(h), v == "block", h + p)
        for h, p, v in RULES
        if h is not None and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, max(fits)[3], "block" if max(fits)[2] else "allow") if fits else (host, path, None, "allow")


@pytest.fixture(scope="module")
def urls():
    chance = random.Random(5)
    hosts = ["net", "example.net", "x.EXAMPLE.net", "notexample.net", "example.com", "m.example.com", "fr.org", "example.org",
             "a.example.org", "b.a.example.org", "twice.com", "b.com", "x.com:80", "net.", ".net", "", "null.com", "é.net"]
    paths = ["", "/", "/en/", "/en", "/en/1", "/de/2?x=/fr/", "/fr/#top", "/long/way", "/xyz123", "?q=://a.net/", "#://", "/EN/", "/en/\nx"]
    found = [f"{chance.choice(['http', 'HTTPS', ''])}://{h}{p}" for h in hosts for p in paths]
    return found + [None, "", "nothing", "http:/net/", "a://b://net/", found[0], "http://net/" + "x" * 100_000, "http://" + "a." * 3000 + "net/"]


def test_verdicts_match_brute_force(spark, urls):
    pages = spark.createDataFrame([(k, u, "clash", 1) for k, u in enumerate(urls)], "page_id long, url string, rule string, a int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = urlfilter.judge(pages, rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {k: brute_force(u) for k, u in enumerate(urls)}
    assert len(got) == len(urls) and got[0].a == 1
    none = urlfilter.judge(pages, rules.where("false"), default="block").collect()
    assert {(r.rule, r.verdict) for r in none} == {(None, "block")}
    assert urlfilter.judge(pages.where("false"), rules).collect() == []


def test_cascade_makes_no_mistake(spark):
    """Many keys, so that several filters are needed."""
    chance = np.random.default_rng(2)
    keys = chance.integers(-(1 << 63), 1 << 63, (60_000, 2))
    table = spark.createDataFrame([(k, int(a), int(b)) for k, (a, b) in enumerate(keys)], "k long, a long, b long")
    members = table.where("k < 4000").select("a", "b")
    cascade = urlfilter.build(members, table.select("a", "b"), len(keys), Scratch(spark))
    assert len(cascade.filters) > 3
    assert cascade.holds(keys[:, 0].copy(), keys[:, 1].copy()).tolist() == [k < 4000 for k in range(len(keys))]
