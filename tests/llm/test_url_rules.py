"""Address rules against a plain search through all of them. All addresses are made up for the tests."""

from __future__ import annotations

import random
import string

from tagpulse.llm import url_rules

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[cut:]
    return rest[:cut].translate(LOWER), path[:min([path.index(c) for c in "?#" if c in path], default=len(path))]


def judge(url, rules, otherwise):
    host, path = split(url)
    fits = []
    for rule, verdict in rules:
        at = rule.index("/")
        if (host == rule[:at] or host.endswith("." + rule[:at])) and path.startswith(rule[at:]):
            fits.append((len(rule), at, verdict == "block", rule))
    best = max(fits, default=None)
    return host, path, best and best[3], otherwise if best is None else "block" if best[2] else "allow"


def test_rules_match_a_plain_search(spark):
    rng = random.Random(3)
    names, words = ["a", "b", "a.b", "c.a.b", "x.c.a.b", "B", "é.b", ""], ["", "/", "/en", "/en/", "/en/x", "/english/", "/en/x/y", "//"]
    urls = [f"{s}://{h}{p}{q}" for s in ("http", "") for h in names for p in words for q in ("", "?a=/en/", "#://b/")]
    urls += [None, "", "b/en/", "://", "http:/b/", "http://b\n/en/", "http://" + "a." * 5000 + "b/en/", "http://b/" + "en/" * 5000, "http://a.b:80/en/", "http://u@a.b/en/"]
    urls += ["http://a.b/en/"] * 50
    rules = [(h + p, rng.choice(["allow", "block"])) for h in names[:5] for p in words[1:] if rng.random() < 0.6] + [("b/en/", "allow"), ("b/en/", "block")]
    pages = spark.createDataFrame([(i // 2, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, rule string, task string")
    table = spark.createDataFrame([*rules, (None, "block"), ("b/", None), ("no slash", "block")], "rule string, verdict string")
    for otherwise in ("allow", "block"):
        got = [tuple(r) for r in url_rules.judged_urls(pages, table, otherwise).collect()]
        want = [(i // 2, *judge(u, rules, otherwise)) for i, u in enumerate(urls)]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert {r.verdict for r in url_rules.judged_urls(pages, table.limit(0)).collect()} == {"allow"}
    assert url_rules.judged_urls(pages.limit(0), table).count() == 0


def test_page_lists(spark, scratch_dir):
    urls = {"http://www.example.net/de/1": "net/", "http://EXAMPLE.net/en/1": "example.net/en/", "https://m.example.com/de/": "example.com/de/", "http://a.org/fr/?x": "org/fr/", "http://example.net": None, "http://planet/": None}
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch_dir}/pages.parquet")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.page_verdicts(spark, scratch_dir).collect()}
    verdicts = dict(url_rules.PAGE_RULES)
    assert got == {i: (rule, verdicts.get(rule, "allow")) for i, rule in enumerate(urls.values())}
