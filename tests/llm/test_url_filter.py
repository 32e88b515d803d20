from flowprep.llm.url_filter import Rule, filter_urls

RULES = (Rule("bad.example/", "block"), Rule("bad.example/good/", "allow"), Rule("ample/x/", "allow"))


def test_rules_and_parts(spark):
    urls = ["http://BAD.example/a?b", "https://www.bad.example/good/1", "http://notbad.example/a", "http://bad.example",
            "http://bad.example?x=/a", "no url", None, "", "a://b://c/d#e", "http://x.ample/x/\n?"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(0, urls[0], "x")],
                                  "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, RULES).collect()}
    assert filter_urls(pages, RULES).count() == len(urls) + 1
    assert got[0] == ("bad.example", "/a", "bad.example/", "block")
    assert got[1] == ("www.bad.example", "/good/1", "bad.example/good/", "allow")
    assert got[2][:3] == ("notbad.example", "/a", None)
    assert got[3][:3] == ("bad.example", "", None) and got[4][:3] == ("bad.example", "", None)
    assert all(got[i][:3] == ("", "", None) for i in (5, 6, 7))
    assert got[8][:3] == ("b:", "//c/d", None)
    assert got[9][:3] == ("x.ample", "/x/\n", "ample/x/")


def test_templates_of_mostly_blocked_hosts_are_rejected(spark):
    rules = (Rule("spam.example/offers/", "block"), Rule("fine.example/offers/", "block"))
    urls = [f"http://spam.example/offers/{i}" for i in range(60)] + ["http://spam.example/about"]
    urls += [f"http://fine.example/news/{i}" for i in range(60)] + ["http://fine.example/offers/1", "http://fine.example/team"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r.page_id]: r for r in filter_urls(pages, rules).collect()}
    assert got["http://spam.example/about"].verdict == "block"
    assert got["http://fine.example/team"].verdict == "allow"
    assert got["http://fine.example/news/5"].template == "/news/*"
    assert got["http://fine.example/news/5"].verdict == "allow"


def letters(number):
    return "".join(chr(ord("a") + int(digit)) for digit in f"{number:03d}")


def test_a_blocked_section_leaves_the_others_of_a_large_host_alone(spark):
    for sections in (10, 40):
        urls = [f"http://big.example/de/{i}" for i in range(900)]
        urls += [f"http://big.example/{letters(k)}/{i}" for k in range(sections) for i in range(12)]
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
        got = filter_urls(pages, (Rule("big.example/de/", "block"),)).collect()
        assert len(got) == len(urls)
        assert {(r.path.startswith("/de/"), r.verdict) for r in got} == {(True, "block"), (False, "allow")}


def test_wildcards_belong_to_their_branch(spark):
    paths = [f"/tags/{letters(i)}/{name}" for i in range(30) for name in ("top", letters(i))] + ["/7/top"]
    paths += ["/shop/shoes/red", "/shop/hats/red"]
    pages = spark.createDataFrame([(i, f"http://a.example{p}") for i, p in enumerate(paths)], "page_id long, url string")
    got = {r.path: r.template for r in filter_urls(pages, ()).collect()}
    assert got["/shop/shoes/red"] == "/shop/shoes/red" and got["/shop/hats/red"] == "/shop/hats/red"
    # The last segments are many only once the tags above them are one branch.
    assert {got[p] for p in paths if p.startswith("/tags/")} == {"/tags/*/*"}
    assert got["/7/top"] == "/*/top"


def test_empty_table(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []
