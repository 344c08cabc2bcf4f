from strata.llm.url_reputation import host_reputation, judge_urls

RULES = [("org/", "allow"), ("a.org/x/", "block"), ("com/de/", "block")]


def test_rules_hosts_and_paths(spark):
    urls = ["http://www.A.org/x/1?q#f", "http://a.org/y", "https://b.com/de/2", "no url", None, "",
            "x://org", "x://borg/x", "http://a.org/x/1?q#f", "http://a.org?u=/x/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r[1:5] for r in judge_urls(pages, spark.createDataFrame([], "url string, bad boolean"), RULES).collect()}
    assert found[0] == ("www.a.org", "/x/1", "a.org/x/", "block")
    assert found[1] == ("a.org", "/y", "org/", "allow")
    assert found[2] == ("b.com", "/de/2", "com/de/", "block")
    assert found[3] == found[4] == found[5] == ("", "", None, "allow")
    assert found[6] == ("org", "", None, "allow")
    assert found[7] == ("borg", "/x", None, "allow")
    assert found[9] == ("a.org", "", None, "allow")
    assert judge_urls(pages.limit(0), pages.limit(0).selectExpr("url", "true as bad"), RULES).count() == 0


def test_few_labels_are_shrunk_towards_the_domain(spark):
    good = [(f"h{i % 20}.good.net", False) for i in range(400)]
    bad = [(f"h{i % 20}.bad.net", True) for i in range(400)]
    labelled = spark.createDataFrame(good + bad + [("one.good.net", True), ("null.good.net", None)], "host string, bad boolean")
    hosts = labelled.select("host").union(spark.createDataFrame([("new.bad.net",), ("new.good.net",)], "host string"))
    share = {r.host: r.host_mean for r in host_reputation(hosts, labelled).collect()}
    assert share["one.good.net"] < 0.7 < share["h1.bad.net"]
    assert share["new.good.net"] < 0.1 and share["new.bad.net"] > 0.9
