from skein.llm import host_reputation

RULES = {"org/": "allow", "example.org/es/": "block", "com/": "allow"}


def test_rules_and_reputation(spark):
    good = [(i, f"https://good.com/a{i}") for i in range(40)]
    rules = RULES | {"bad.net/x": "block"}
    bad = [(100 + i, f"http://w.BAD.net/x{i}?q") for i in range(40)]
    odd = [(200, None), (201, "no scheme"), (202, "http://www.example.org/es/1"), (203, "http://example.org/en"), (204, "http://w.bad.net/other"), (205, "http://new.net/"), (206, "http://org"), (207, "a://É.ORG/p#f"), (207, "a://É.ORG/p#f")]
    got = {r.page_id: r for r in host_reputation.judge_urls(spark.createDataFrame(good + bad + odd, "page_id long, url string"), rules).collect()}
    assert all(got[i].verdict == "allow" and got[i].rule == "com/" for i, _ in good)
    assert all(got[i].verdict == "block" and got[i].host == "w.bad.net" and got[i].path == f"/x{i - 100}" for i, _ in bad)
    assert (got[200].host, got[200].path, got[201].host, got[200].rule) == ("", "", "", None)
    assert (got[202].rule, got[203].rule, got[206].rule, got[207].host) == ("example.org/es/", "org/", None, "É.org")
    assert got[204].rule is None and got[204].verdict == "block"
    assert got[204].expected < got[205].expected < got[0].expected


def test_no_rows_and_no_outcomes(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert host_reputation.judge_urls(pages, {}).first().verdict == "allow"
    assert host_reputation.judge_urls(pages.limit(0), RULES).count() == 0


def test_hosts_of_empty_pages_are_blocked(spark):
    # Pages made up for the test: one host has text, the other only menus and scripts.
    full = "<html><nav>menu</nav><p>" + "words of text " * 30 + "</p></html>"
    thin = "<html><nav>" + "menu " * 90 + "</nav><script>var a='<p>';" + "b " * 90 + "</script><p>Buy now</p></html>"
    rows = [(i, f"http://{host}/{i}", html) for i, (host, html) in enumerate([("a.shop.co.uk", full)] * 40 + [("b.spam.co.uk", thin)] * 40)] + [(99, "http://c.org/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    outcomes = host_reputation.content_outcomes(pages)
    assert [r.good for r in outcomes.orderBy("page_id").collect()] == [1] * 40 + [0] * 41
    got = {r.page_id: r.verdict for r in host_reputation.judge_urls(pages, {"c.org/": "allow"}, outcomes).collect()}
    assert got == {i: "allow" if i < 40 or i == 99 else "block" for i in got} and len(got) == 81


def test_registered_domains(spark):
    hosts = spark.createDataFrame([("w.a.co.uk",), ("a.com",), ("x.y.a.com",), ("org",), ("",)], "host string").withColumns(host_reputation._levels())
    assert {tuple(r) for r in hosts.collect()} == {
        ("w.a.co.uk", "co.uk", "a.co.uk"), ("a.com", "com", "a.com"), ("x.y.a.com", "com", "a.com"), ("org", "org", "org"), ("", "", "")
    }
