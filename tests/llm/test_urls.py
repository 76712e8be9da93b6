"""Rules and learned verdicts on web addresses."""

from __future__ import annotations

from bucketwise.llm import url_filter
from tests.llm.samples import rows


def test_rules_and_classifier(spark):
    cases = {
        "http://WWW.Example.NET/en/1?x#y": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "https://a.example.com/de/#z": ("a.example.com", "/de/", "example.com/de/", "block"),
        "https://a.org/fr/x://y": ("a.org", "/fr/x://y", "org/fr/", "allow"),
        "http://some.net": ("some.net", "", None, "allow"),
        "http://www.casino-jackpot.example.com/en/5": ("www.casino-jackpot.example.com", "/en/5", None, "block"),
        "http://blog.tiontion.example.com/en/853/": ("blog.tiontion.example.com", "/en/853/", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    model = url_filter.train_classifier(url_filter.example_addresses(spark))
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows(url_filter.judge_urls(pages, model))}
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def test_addresses_that_are_not_in_training(spark):
    """Made-up addresses in other forms than the labelled ones."""
    bad = """royal-casino.example.net/play fastpoker.example.com/room/3 www.jackpot-city.example.com/fr/5 freeporn.example.org/v/91
    cheap-viagra.example.com/buy slots4you.example.com/ bigbets.example.org/odds/8 www.replica-bags.example.com/sale
    lottery-results.example.com/en/77 adults-only.example.org/x""".split()
    good = """www.thegardener.example.com/roses/4 oldlibrary.example.org/catalogue citynews.example.com/2019/04/12 m.example.com/fr/81
    www.cookery.example.org/bread/55 blog.thewriter.example.com/en/3 naturalhistory.example.com/es/9 example.org/
    schoolbooks.example.com/list en.encyclopedia.example.com/wiki/Tulip""".split()
    model = url_filter.train_classifier(url_filter.example_addresses(spark))
    pages = spark.createDataFrame([(i, f"http://{a}") for i, a in enumerate(bad + good)], "page_id long, url string")
    blocked = {r["page_id"] for r in rows(url_filter.judge_urls(pages, model, rules=())) if r["verdict"] == "block"}
    assert len(blocked & set(range(10))) >= 8 and len(blocked - set(range(10))) <= 1
