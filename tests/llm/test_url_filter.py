"""Rules and spelling models for URLs on small rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import log

import pytest

from querylens.llm import url_filter as u

RULES = [(True, "org", "/"), (False, "example.org", "/es/"), (True, "com", "/fr/"), (False, "com", "/de/")]


def test_addresses_and_longest_rules(spark):
    cases = {
        "HTTPS://WWW.Example.ORG/es/A?x=/en/": ("www.example.org", "/es/A", "example.org/es/", False),
        "x://org/es/": ("org", "/es/", "org/", True), "http://example.org": ("example.org", "", None, None),
        "http://notexample.org/es/#a?b": ("notexample.org", "/es/", "org/", True), "a://b.com/fr/://d": ("b.com", "/fr/://d", "com/fr/", True),
        "http://evilcom/de/": ("evilcom", "/de/", None, None), "b.com/de/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None)}
    pages = spark.createDataFrame([(x,) for x in cases], "url string")
    parsed = pages.select("url", u.host_of(pages["url"]).alias("host"), u.path_of(pages["url"]).alias("path"))
    assert {r.url: (r.host, r.path, r.rule, r.accepts) for r in u.with_rule(parsed, RULES).collect()} == cases


def test_ratios_match_a_model_counted_by_hand(spark):
    pick = random.Random(2)
    rows = [("".join(pick.choice("abé/") for _ in range(pick.randrange(9))), "", pick.choice([True, False, None])) for _ in range(60)]
    counts = {True: defaultdict(Counter), False: defaultdict(Counter)}
    grams = set()
    for host, _, trains in rows:
        text = "\2" * u.CONTEXT + host + "\3"
        for at in range(u.CONTEXT, len(text)):
            grams.add(text[at - u.CONTEXT : at + 1])
            for size in range(u.CONTEXT + 1):
                if trains is not None:
                    counts[trains][text[at - size : at]][text[at]] += 1

    def chance(side, gram):
        p = u.UNSEEN
        for size in range(u.CONTEXT + 1):
            after = counts[side][gram[u.CONTEXT - size : -1]]
            if after:
                p = (after[gram[-1]] + len(after) * p) / (after.total() + len(after))
        return p

    got = {r.gram: r.ratio for r in u.character_model(spark.createDataFrame(rows, "host string, path string, trains boolean")).collect()}
    assert got == pytest.approx({g: log(chance(True, g)) - log(chance(False, g)) for g in grams})


def test_pages_without_a_rule_follow_their_like(spark):
    """Half of the rows are one page; repeated rows, null ids and clashing columns stay."""
    pick = random.Random(1)
    site = lambda: pick.choice("shop news blog wiki mail maps docs".split())
    rows = [(k, f"https://{site()}.{pick.choice(['com', 'net'])}/{pick.choice(['fr', 'de'])}/{k % 9}?q", "x") for k in range(900)]
    rows += [(None, "http://news.net/de/1", "y")] * 400 + [(1, None, None), (2, "", "z")]
    got = u.judge(spark.createDataFrame(rows, "page_id bigint, url string, rule string").withColumnRenamed("rule", "gram"), RULES)
    assert got.columns == ["page_id", "url", "gram", "host", "path", "rule", "score", "accepts"]
    found = got.collect()
    assert Counter((r.page_id, r.url, r.gram) for r in found) == Counter(rows)
    assert all(r.accepts is not None for r in found)
    free = {r.url: r.accepts == ("/fr/" in r.url) for r in found if r.url and not r.rule}
    assert sum(free.values()) >= 0.95 * len(free) > 100 and free["http://news.net/de/1"]
    assert all((r.score is None) == (r.rule is not None) for r in found)


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id bigint, url string")
    assert u.judge(pages.limit(0), RULES).collect() == []
    assert [(r.score, r.accepts) for r in u.judge(pages, []).collect()] == [(0.0, False)]
