import pytest

from logtide.llm.url_filter import RULES, judge_urls

URLS = {
    "http://a.b.example.net/en/1?x=/de/": ("a.b.example.net", "/en/1", "example.net/en/", "allow"),
    "https://EXAMPLE.net/de/1#/en/": ("example.net", "/de/1", "net/", "block"),
    "https://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
    "https://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"),
    "https://m.example.com/de": ("m.example.com", "/de", None, "allow"),
    "https://x.org/fr/a/b": ("x.org", "/fr/a/b", "org/fr/", "allow"),
    "https://x.net": ("x.net", "", None, "allow"),
    "https://x.net?/en/": ("x.net", "", None, "allow"),
    "https://x.net:80/": ("x.net:80", "/", None, "allow"),
    "x.net/en/": ("", "", None, "allow"),
    "see://": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def brute_force(rules, host, path):
    """The longest rule, found by trying them all."""
    fits = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[3:] if fits else (None, "allow")


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return {urls[r.page_id]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}


def test_production_rules(spark):
    assert judged(spark, list(URLS)) == URLS


def test_longest_rule_wins_whatever_the_rules(spark):
    hosts, paths = ["a", "b.a", "c.b.a", "b"], ["", "/", "/x", "/x/", "/x/y", "/xy/"]
    rules = [(("allow", "block")[(i + j) % 2], h, p) for i, h in enumerate(hosts[:3]) for j, p in enumerate(paths) if (i * 7 + j) % 3]
    urls = [f"http://{h}{p}" for h in hosts for p in paths]
    found = judged(spark, urls, rules)
    assert {u: f[2:] for u, f in found.items()} == {u: brute_force(rules, f[0], f[1]) for u, f in found.items()}


def test_block_wins_over_allow_of_the_same_rule(spark):
    assert judged(spark, ["http://a/"], [("block", "a", "/"), ("allow", "a", "/")])["http://a/"][3] == "block"
    with pytest.raises(ValueError):
        judged(spark, ["http://a/"], [("deny", "a", "/")])


def test_empty_table_and_repeated_rows(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
    assert judge_urls(spark.createDataFrame([(1, "http://a/")] * 3, "page_id long, url string")).count() == 3
