from pawprint.llm.url_rules import PAGE_RULES, judge_urls, mine_rules

RULES = "host string, path string, verdict string"


def _expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:].split("#")[0].split("?")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in PAGE_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_longest_listed_rule_wins(spark):
    urls = [None, "", "example.com/en/", "http://", "http://com", "http://com/", "http://EXAMPLE.com/en/1?x=1", "x://example.com/en",
            "http://www.example.com/en/a#b", "http://a.www.example.com/en/", "http://notexample.com/en/", "http://a.net/es/?q",
            "http://a.net/ES/", "http://net/fr/1", "http://a.net?/fr/", "http://a.net#://b.com/", "a://b://c/d", "http://É.com/",
            "http://ünï.net/es/\n/x", "http://x..com/", "http://a.net/es/", "http://a.net/es/"]
    pages = spark.createDataFrame([(k, u, "clash", "clash") for k, u in enumerate(urls)],
                                  "page_id long, url string, domain string, key string")
    mined = spark.createDataFrame([], "key string, tokens array<string>, confidence double")
    found = judge_urls(pages, spark.createDataFrame(PAGE_RULES, RULES), mined).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {k: _expected(u) for k, u in enumerate(urls)}
    assert len(found) == len(urls)


def test_mined_rules_judge_the_rest(spark):
    """Made-up hosts: casino pages with a ref key are bad, each token alone is not."""
    rows = [(f"http://a{k % 9}.org/{path}/{k}{query}", bad) for k in range(90) for path, query, bad in [
        ("casino", "?ref=1", True), ("casino", "", False), ("news", "?ref=1", False), ("news", "", None)]]
    mined = mine_rules(spark.createDataFrame(rows, "url string, blocked boolean"), min_support=0.05)
    assert [(sorted(r.tokens), r.key in r.tokens) for r in mined.collect()] == [(["path=casino", "query=ref"], True)]
    pages = spark.createDataFrame([(1, "http://new.org/casino/7?ref=2&z=1"), (2, "http://new.org/casino/"), (3, None)], "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame([], RULES), mined).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "allow", 3: "allow"}


def test_a_few_urls_make_no_rule(spark):
    """Made-up hosts: one has 19 blocked URLs, one has 20."""
    rows = [(f"http://{host}/{k}", True) for host, n in (("few", 19), ("many", 20)) for k in range(n)]
    rows += [(f"http://other{k}/", False) for k in range(100)]
    mined = mine_rules(spark.createDataFrame(rows, "url string, blocked boolean"))
    assert [r.tokens for r in mined.collect()] == [["host=many"]]


def test_no_labels_and_no_pages(spark):
    mined = mine_rules(spark.createDataFrame([("http://a.b/", None)], "url string, blocked boolean"))
    assert mined.collect() == []
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, spark.createDataFrame(PAGE_RULES, RULES), mined).collect() == []
