from reelhouse.llm import urls

URLS = {1: ("https://a.EXAMPLE.com/en/1?x", "a.example.com", "/en/1", "example.com/en/", "block"),
        2: ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("http://shop.com/fr#a", "shop.com", "/fr", "com/", "allow"),
        4: ("ftp://b.net/es/x", "b.net", "/es/x", "net/es/", "block"),
        5: ("http://telecom/x", "telecom", "/x", None, None), 6: ("http://x.com", "x.com", "", None, None),
        7: (None, "", "", None, None), 8: ("no address", "", "", None, None), 9: ("", "", "", None, None)}


def test_rules_and_classifier(spark):
    rows = [(i, u[0], "x") for i, u in URLS.items()] + [(1, URLS[1][0], "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = urls.judge_urls(pages).collect()
    assert len(got) == len(rows)
    for r in got:
        _, host, path, rule, verdict = URLS[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert urls.judge_urls(pages.limit(0)).count() == 0
    nothing = urls.example_addresses(spark).limit(0)
    assert {r.verdict for r in urls.judge_urls(pages, rules=(), labelled=nothing).collect()} == {"allow"}


def test_classifier_learns_from_labelled_addresses(spark):
    # Made-up hosts: casino names are to be blocked.
    host = lambda i: f"{'casino' if i % 2 else 'library'}{i * 37 % 101}.org"
    labelled = spark.createDataFrame([(host(i), "/", i % 2) for i in range(80)], "host string, path string, label int")
    pages = spark.createDataFrame([(i, f"http://{host(i)}/") for i in range(80, 100)], "page_id long, url string")
    got = urls.judge_urls(pages, labelled=labelled).collect()
    assert all((r.verdict == "block") == (r.page_id % 2 == 1) for r in got)


def test_hosts_that_no_rule_names(spark):
    # Made-up addresses, none of them among the examples.
    block = ["grand-casino-slots.biz/free-spins/now", "video-poker-bonus.org/deposit", "xxx-live-cams.info/watch/9",
             "cheap-cialis-online.biz/buy", "games-crack-keygen.org/download", "www.lamp-store.org/cart/checkout",
             "www.board-games.info/user/login"]
    allow = ["www.county-library.org/reading-room", "blog.mountain-walks.org/2021/alps", "docs.compiler-guide.org/reference/loops",
             "www.evening-news.info/2022/harvest", "www.natural-history.org/species/owl", "m.rentholi.net/en/4821",
             "www.rentholi.org/de/77.html", "therasi.org/fr/6034/"]
    pages = spark.createDataFrame(list(enumerate(f"https://{u}?page=2" for u in block + allow)), "page_id long, url string")
    got = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert all(r.rule is None for r in got.values())
    assert [i for i, r in got.items() if (r.verdict == "block") != (i < len(block))] == []
