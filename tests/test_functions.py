"""Column functions: root domain, white-space strip and JSON body typing, on built rows."""

from __future__ import annotations

import string

from hypothesis import given, settings, strategies as st

from storylake.functions.items import body_kind, parse_body
from storylake.functions.text import WHITESPACE, root_domain, strip_ws

DOMAIN_CASES = [
    ("http://museum.gov.au/opening-hours", "gov.au"),
    ("https://maps.lake.example/boats?from=a.b", "lake.example"),
    ("https://Lake.EXAMPLE", "Lake.EXAMPLE"),
    ("http://shop.lake.example:81#top", "lake.example:81"),
    ("http://me:secret.word@lake.example/", "word@lake.example"),
    ("ftp://192.168.7.20/file", "7.20"),
    ("http://lake.example./", "example."),
    ("git+ssh://code.lake.example/repo", "lake.example"),
    ("//img.lake.example", "lake.example"),
    ("lake.example/boats", ""),
    ("http://intranet/", ""),
    ("2http://lake.example/", ""),
    ("", ""),
    (None, ""),
]


def test_root_domain_cases(spark):
    df = spark.createDataFrame(DOMAIN_CASES, "url string, want string")
    got = df.select("want", root_domain("url").alias("got")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_root_domain_keeps_single_label_on_request(spark):
    df = spark.createDataFrame([("http://localhost:8080",), ("https://a.b.c/",)], "url string")
    got = [r[0] for r in df.select(root_domain("url", keep_single_label=True)).collect()]
    assert got == ["localhost:8080", "b.c"]


def test_whitespace_set_is_pythons():
    assert sorted(WHITESPACE) == sorted(chr(c) for c in range(0x110000) if chr(c).isspace())


_texts = st.text(alphabet=st.sampled_from(list(WHITESPACE) + list(string.ascii_letters) + ["é", "​", "-"]),
                 max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(_texts, min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert got == [v.strip() for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["http", "https", "ftp", "", "1x"]),
                          st.text(alphabet="abc.:@-", max_size=10), st.sampled_from(["", "/p", "?q=.", "#.f"])),
                min_size=1, max_size=15))
def test_root_domain_matches_rule_written_in_python(spark, parts):
    # The rule written out in plain Python: authority after '//' (at the start or after a scheme).
    import re

    def expect(url):
        m = re.match(r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)", url)
        a = m.group(1) if m else ""
        return ".".join(a.split(".")[-2:]) if "." in a else ""

    urls = [f"{s}://{h}{tail}" if s else f"//{h}{tail}" for s, h, tail in parts]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in df.select(root_domain("url")).collect()] == [expect(u) for u in urls]


def test_body_kinds(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Bodies made up for the test, one per rejection reason and two stories.
    bodies = [
        (None, "fetch_error"), ("null", "empty"), ("{}", "empty"), ('{"id": 1', "not_json"), ("[1, 2]", "not_json"),
        ('"story"', "not_json"), ('{"id": "12", "type": "story"}', "bad_type"), ('{"score": 1.5, "type": "story"}', "bad_type"),
        ('{"title": 5, "type": "story"}', "bad_type"), ('{"kids": [1, "2"], "type": "story"}', "bad_type"),
        ('{"kids": [1, null], "type": "story"}', "bad_type"), ('{"id": 1, "type": "Story"}', "not_story"),
        ('{"id": 1}', "not_story"), ('{"id": 1, "type": null}', "not_story"), ('{"id": 1, "type": "job"}', "not_story"),
        ('{"id": 1, "type": "story", "kids": [], "url": null, "dead": true}', "story"),
        ('{"title": "caf\\u00e9", "type": "story"}', "story"),
        ('{"id": 1, "type": "story"} more', "not_json"), ('{"type": "story"}{"type": "story"}', "not_json"),
        ('{"type": "story"}, 7', "not_json"), ('  {"type": "story"}\n', "story"), ("", "not_json"),
        ('{"type": "job", "type": "story"}', "story"),
    ]
    df = spark.createDataFrame(bodies, "body string, want string")
    got = df.select("want", body_kind("body", parse_body("body")).alias("got")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]
