from mdflow.llm.jobs import URL_RULES
from mdflow.llm.url_rules import judge_urls

URLS = [
    "http://Example.COM/en/1.html", "https://www.example.com/en/", "http://a.www.example.com/en/x?y", "http://example.com/en",
    "http://example.com", "http://com/", "http://x.net/fr/1#top", "http://net/es/?q", "http://notexample.com/en/", "http://x.net/FR/",
    "//example.com/en/", "mailto:x", "", None, "a://b://c/d", "http://example.com?x=/en/", "http://.com/", "http://example.com./en/",
]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_each_url_gets_its_longest_rule(spark):
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate([*URLS, URLS[0]])], "page_id long, url string, host string")
    rules = spark.createDataFrame([*URL_RULES, (None, "/", "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate([*URLS, URLS[0]])}


def test_empty_tables(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a/b")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, rules).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), rules).count() == 0
