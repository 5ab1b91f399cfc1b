"""Operators on web pages, on rows made up for the tests."""

from __future__ import annotations

from storylake.llm.site_lines import html_lines, without_boilerplate
from storylake.llm.url_filter import judge_urls
from pyspark.sql import functions as F


def test_longest_entry_decides(spark):
    entries = spark.createDataFrame([("isle.example", "/", "allow"), ("isle.example", "/bad/", "block"),
                                     ("ok.isle.example", "/bad/", "allow"), ("example", "/x", "block")],
                                    "host string, path string, verdict string")
    want = {
        "http://isle.example/": ("isle.example/", "allow"),
        "https://a.b.ISLE.example/bad/1?q": ("isle.example/bad/", "block"),
        "https://ok.isle.example/bad/": ("ok.isle.example/bad/", "allow"),
        "https://isle.example/bad": ("isle.example/", "allow"),
        "http://misle.example/bad/": (None, "allow"),
        "http://other.example/xyz#top": ("example/x", "block"),
        "http://isle.example": (None, "allow"),
        "isle.example/bad/": (None, "allow"),
        "": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(url, "old") for url in want] * 2, "url string, rule string")
    rows = judge_urls(pages, entries).collect()
    assert len(rows) == 2 * len(want) and {r.url: (r.rule, r.verdict) for r in rows} == want


def test_boilerplate_goes_by_site(spark):
    pages = [("a", ["menu", f"text {i}", "menu"]) for i in range(10)] + [("b", ["menu", "only"]), ("", [])]
    kept = without_boilerplate(spark.createDataFrame(pages, "host string, lines array<string>")).collect()
    assert sorted((r.host, *r.kept_lines) for r in kept) == sorted(
        [("a", f"text {i}") for i in range(10)] + [("b", "menu", "only"), ("",)])


def test_small_sites_lose_what_two_pages_share(spark):
    pages = [("two", ["menu", f"text {i}"]) for i in range(2)] + [("one", ["menu", "text"])]
    pages += [("six", ["menu", f"text {i}"] if i < 2 else [f"text {i}"]) for i in range(6)]
    pages += [("seven", ["menu", f"text {i}"] if i < 2 else [f"text {i}"]) for i in range(7)]
    kept = without_boilerplate(spark.createDataFrame(pages, "host string, lines array<string>")).collect()
    assert sorted((r.host, *r.kept_lines) for r in kept) == sorted(
        [(host, f"text {i}") for host, n in (("two", 2), ("six", 6)) for i in range(n)] + [("one", "menu", "text")]
        + [("seven", "menu", f"text {i}") for i in range(2)] + [("seven", f"text {i}") for i in range(2, 7)])


def test_lines_of_html(spark):
    html = "<head><style>p{}</style></head><!-- x --><p>One <b>line</b></p><script>var t='</p>'</script><br> two<li> </li>"
    rows = spark.createDataFrame([(html,), (None,)], "html string").select(html_lines(F.col("html")).alias("l")).collect()
    assert [r.l for r in rows] == [["One line", "two"], []]
