from reelhouse.llm import language


def test_wrong_declarations_are_overruled(spark):
    # Made-up pages in two invented languages; page 1 declares the wrong one.
    text = {"en": "the house and the river with that thing ", "de": "das schloss und der wald mit dem ding "}
    page = lambda lang, said, n: f"<html lang='{said}'><script>the the the</script><p>{text[lang] * n}</p>"
    rows = [(i, f"http://h{i % 3}.{'de' if i % 2 else 'com'}/", page("de" if i % 2 else "en", "de" if i % 2 else "en", 5), "x")
            for i in range(2, 42)]
    rows += [(1, "http://h1.de/", page("de", "en", 9), "x"), (1, "http://h1.de/", page("de", "en", 9), "x"),
             (50, None, None, "x"), (51, "http://new.de/", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, lang string")
    got = language.identify(pages).collect()
    assert len(got) == len(rows)
    lang = {r.page_id: r.lang for r in got}
    assert lang[1] == "de" and lang[51] == "de" and lang[50] in ("de", "en")
    assert all(lang[i] == ("de" if i % 2 else "en") for i in range(2, 42))
    assert language.identify(pages.limit(0)).count() == 0


def test_rare_languages_are_told_in_a_large_crawl(spark):
    # Made-up pages: 12 of 7,212 are in the rare language.
    text = {"en": "the house and the river with that thing ", "fo": "hetta er ein sjaldsom tunga vid fjord og oyggj "}
    rows = [(i, f"http://h{i % 50}.{lang}/", f"<html lang='{lang}'><p>{text[lang] * 5}</p>")
            for i in range(7_212) for lang in ["fo" if i < 12 else "en"]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.lang for r in language.identify(pages).collect()}
    assert all(got[i] == ("fo" if i < 12 else "en") for i in got)
