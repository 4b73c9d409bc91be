"""Templates judge pages of which nothing is known, and stay with their own branch."""

from __future__ import annotations

import time

from hydrolake.llm import urls

CLEAN, SPAM = "<p>Plain words</p><script>casino()</script>", "<title>Best <b>casino</b> here</title>"


def judge(spark, rows, **options):
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    return {r.page_id: r for r in urls.judge_urls(pages, **options).collect()}


def test_known_pages_of_a_template_judge_the_others(spark):
    # Made-up site with a spammed forum: what is known comes from the pages' own texts.
    site = "http://club.example.net"
    rows = [(f"{site}/forum/{i}", SPAM) for i in range(30)] + [(f"{site}/news/{i}", CLEAN) for i in range(30)]
    rows += [(f"{site}/forum/99", None), (f"{site}/forum/98", CLEAN), (f"{site}/news/99", None),
             (f"{site}/news/98", SPAM), (f"{site}/about", None), (f"{site}/forum/rules/team", None)]
    found = judge(spark, rows)
    assert [found[i].verdict for i in range(60, 66)] == ["block", "block", "allow", "allow", "allow", "allow"]
    assert all(found[i].verdict == ("block" if i < 30 else "allow") for i in range(60))
    assert found[0].template != found[30].template and found[60].template == found[0].template


def test_alike_branches_share_a_template_and_unlike_ones_do_not(spark):
    rows = [(f"http://a.net/{lang}/{i}", CLEAN) for lang in ("en", "fr", "it") for i in range(20)]
    rows += [(f"http://b.net/{lang}/{i}", SPAM) for lang in ("en", "fr") for i in range(9)]
    rows += [("http://b.net/it/1", CLEAN)]
    found = judge(spark, rows)
    assert len({found[i].template for i in range(60)}) == 1 and {found[i].verdict for i in range(60)} == {"allow"}
    assert {found[i].verdict for i in range(60, 78)} == {"block"} and found[78].verdict == "allow"
    # One site's German pages fall under a rule; that says nothing about its other languages.
    rows = [(f"http://c.com/de/{i}", CLEAN) for i in range(7)] + [("http://c.com/en/1", CLEAN), ("http://c.com/es/1", None)]
    found = judge(spark, rows)
    assert [found[i].verdict for i in range(9)] == ["block"] * 7 + ["allow"] * 2


def test_very_long_and_repeated_paths(spark):
    trap = "http://trap.net" + "/loop/again" * 1000
    spark.range(1).count()
    start = time.perf_counter()
    found = judge(spark, [(trap, SPAM)] * 25 + [(trap + "/x", None), (None, None), ("", None)])
    assert time.perf_counter() - start < 60
    assert {found[i].verdict for i in range(25)} == {"block"}
    assert (found[26].host, found[26].verdict, found[27].verdict) == ("", "allow", "allow")
