"""Url rules and host reputations."""

from __future__ import annotations

from tidemark.llm.url_filters import Rule, judge_urls, reputations

RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]


def test_longest_rule_wins(spark):
    # Invented urls.
    cases = {
        "http://a.example.com/en/1?x=://": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.Example.com/en/1#x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
        "x://shop.com": ("shop.com", "", None, "allow"),
        "x://shop.com?/en/": ("shop.com", "", None, "allow"),
        "x://ÄB.net/es/": ("Äb.net", "/es/", "net/es/", "block"),
        "no url": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    frame = spark.createDataFrame([(u, "kept") for u in cases], "url string, rule string")
    found = judge_urls(frame, RULES).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases


def test_bad_hosts_are_blocked_beyond_their_labelled_pages(spark):
    rows = [f"http://bad.org.net/es/{i}" for i in range(60)] + [f"http://good.net/de/{i}" for i in range(60)] + ["http://bad.org.net/de/1", "http://x.bad.org.net/de/1"]
    found = {r.url: r for r in judge_urls(spark.createDataFrame([(u,) for u in rows], "url string"), RULES).collect()}
    assert found["http://bad.org.net/de/1"].verdict == "block"
    assert found["http://good.net/de/1"].rule is None


def test_hosts_without_a_blocked_page_are_allowed_among_bad_ones(spark):
    # Invented urls: most pages are blocked, but none of the quiet hosts.
    rows = [f"http://h{i % 20}.bad{i % 4}.net/es/{i}" for i in range(2000)]
    quiet = [f"http://{host}/de/{i}" for host in ("quiet.org", "quiet.net", "bad1.org") for i in range(3)]
    mixed = [f"http://mixed.net/{'es' if i % 4 == 0 else 'de'}/{i}" for i in range(200)]
    new = ["http://new.bad1.net/de/1"]
    found = {r.url: r for r in judge_urls(spark.createDataFrame([(u, 1) for u in rows + quiet + mixed + new], "url string, _blocked int"), RULES).collect()}
    assert found[new[0]].verdict == "block"
    assert {found[u].verdict for u in quiet} == {"allow"}
    assert {found[u].verdict for u in mixed if "/de/" in u} == {"allow"}
    assert {found[u].verdict for u in rows} == {"block"}


def test_reputation_is_shrunk_towards_the_domain(spark):
    outcomes = [("a.site.org", True)] * 50 + [("b.site.org", False)] + [("c.other.org", False)] * 50 + [("d.other.org", None)]
    shares = {r.host: (r.pages, r.bad_share, r.bad_low) for r in reputations(spark.createDataFrame(outcomes, "host string, blocked boolean")).collect()}
    assert shares["a.site.org"][1] > shares["b.site.org"][1] > shares["c.other.org"][1]
    assert shares["d.other.org"][0] == 0
    assert all(0 < mean < 1 and low < mean for _, mean, low in shares.values())


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), RULES).count() == 0
