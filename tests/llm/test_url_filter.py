"""Verdicts equal those of trying every rule on every URL."""

import random

from tierpay.llm.url_filter import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
         ("com", "/de/", "block"), ("a.b", "/x", "block"), ("a.b", "/x", "allow"), ("b", "/xyz", "allow"), ("net", "", "block")]


def expected(url):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:]
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), len(h), h + p) for h, p, _ in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule = max(fits, default=(0, 0, None))[2]
    return host, path, rule, "block" if rule and (rule, "block") in {(h + p, v) for h, p, v in RULES} else "allow"


def test_same_as_trying_every_rule(spark):
    rng = random.Random(3)
    hosts = ["org", "Example.ORG", "x.example.org", "notexample.org", "m.com", "com", "a.b", "z.a.b", "b", "net", "É.net", ".org", ""]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/123", "/en/2", "/fr/x", "/de/", "/x", "/xyz/?q", "?a=/es/", "#/de/", "/fr\n/x"]
    urls = [f"https://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?r=1', str(i)])}" for i in range(1500)]
    urls += [None, "", "no scheme", "x://y://org/", "http://", "http://org/" + "long" * 5000, urls[0]]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == expected(r.url), r.url
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
