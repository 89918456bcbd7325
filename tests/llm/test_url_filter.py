"""URL rules, canonical URLs and the Bloom filter against plain look-ups."""

from tests.oracle import data_dir

from ledgerline.llm.bloom import build_filter
from ledgerline.llm.url_filter import Rule, judge_urls

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def test_rules_and_odd_urls(spark):
    cases = [("http://A.example.NET/en/1", "a.example.net", "/en/1", "example.net/en/", "allow"),
             ("http://a.example.net/fr?x", "a.example.net", "/fr", "net/", "block"),
             ("https://example.net", "example.net", "", None, "allow"),
             ("https://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
             ("x://example.com/de/#a://b", "example.com", "/de/", "example.com/de/", "block"),
             ("https://www.b.org/page/?utm_source=x#top", "www.b.org", "/page/", None, "block"),
             ("http://b.org:80/page?b=2&a=1", "b.org:80", "/page", None, "block"),
             ("http://b.org/fr/9", "b.org", "/fr/9", "org/fr/", "allow"),
             ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow")]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)] * 2, "page_id long, url string")
    listed = spark.createDataFrame([("http://b.org/page",), ("http://b.org/page/?a=1&b=2",), ("https://b.org/fr/9",), (None,), ("x",)], "url string")
    got = judge_urls(pages, listed, RULES).collect()
    assert sorted((r["page_id"], r["host"], r["path"], r["rule"] or "", r["verdict"]) for r in got) == \
        sorted((i, *c[1:3], c[3] or "", c[4]) for i, c in enumerate(cases) for _ in range(2))
    assert judge_urls(pages.limit(0), listed.limit(0)).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, listed.limit(0)).collect()} == {"allow"}


def test_small_filter_still_gives_the_exact_list(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet").select("page_id", "url")
    listed = pages.filter("url like '%/en/%'").select("url")
    for most_bytes in (64, 1_000_000):
        got = judge_urls(pages, listed, most_filter_bytes=most_bytes)
        assert got.filter("listed != (url like '%/en/%')").count() == 0
    assert build_filter(listed.selectExpr("xxhash64(url) hash"), 64).shape == (2, 8)
