"""The URL filter on addresses made up for these tests."""

from __future__ import annotations

from talentlake.llm import urls

SCHEMA = "page_id long, url string, html string, words string, host string, n int"


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "clash", "clash", 1) for i, (u, h) in enumerate(rows)], SCHEMA).repartition(3)


def test_hosts_paths_and_rules(spark):
    rows = {
        "http://A.Example.net/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "https://example.com/de/1://x.net/": ("example.com", "/de/1://x.net/", "example.com/de/", "block"),
        "x\ny://b.org/fr/#/": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://b.net": ("b.net", "", None, "allow"), "http://internet/": ("internet", "/", None, "allow"),
        "http://É.ORG?a/b": ("É.org", "", None, "allow"), "mailto:a@b.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "http://" + "z" * 5000 + ".org/": ("z" * 5000 + ".org", "/", None, "allow"),
    }
    found = urls.url_verdicts(pages(spark, [(u, None) for u in rows])).collect()
    want = list(rows.values())
    assert len(found) == len(rows)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == dict(enumerate(want))


def test_likely_words_are_the_best_of_all_splits():
    counts = {"free": 9, "casino": 5, "cas": 2, "in": 40, "o": 3, "bets": 4, "be": 50, "ts": 1}
    assert urls.likely_words("freecasinobets", counts, 1000) == ["free", "casino", "bets"]
    assert urls.likely_words("qqq", counts, 1000) == ["qqq"]
    assert urls.likely_words("", counts, 1000) == []


def test_classifier_finds_unwanted_hosts_that_it_never_saw(spark):
    text = "<p>free garden spin win lucky river stone recipes blog the of and</p>" * 20
    seen = [(f"http://{a}-{b}.example.com/{i}", text) for i in range(12)
            for a, b in (("lucky", "casino"), ("spin", "poker"), ("win", "slots"), ("garden", "recipes"), ("river", "blog"),
                         ("stone", "garden"), ("the", "river"))]
    held_out = [("http://www.luckyspinwin.example.com/", None), ("http://spinlucky.example.com/a", None),
                ("http://www.gardenriver.example.com/", None), ("http://stonerecipesblog.example.com/a", None)]
    found = urls.url_verdicts(pages(spark, seen + held_out * 2)).orderBy("page_id").collect()
    assert [r.verdict for r in found[len(seen):]] == ["block", "block", "allow", "allow"] * 2


def test_empty_table(spark):
    assert urls.url_verdicts(pages(spark, [("http://a.org/", None)]).limit(0)).count() == 0
