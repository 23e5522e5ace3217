"""Wrappers and extracted articles of pages made up for the test."""

from reelhouse.llm.page_wrappers import align, extract_articles, fold_repeats, page_pattern, slots


def plain_page(i: int, paragraphs: int, advert: bool = True) -> str:
    body = "".join(f"<p>Text {i} of   part&nbsp;{k} &lt;b&gt; caf&eacute; &amp" + ("</p>" if k % 2 else "") for k in range(paragraphs))
    return (f"<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
            f"<nav><ul><li><a href='/{i}'>Menu {i}</a></li><li>Home</li></ul></nav><!-- <p>no</p> -->"
            + ("<div class='top ad'>Buy <b>this</b></div>" if advert else "") +
            f"<article><h1>Head{i}</h1>{body}<form><p>Your mail</p></form><div id=comments><p>First!</p></div></article>"
            "<aside>More</aside><footer>&copy; us</footer></body></html>")


def plain_text(i: int, paragraphs: int) -> str:
    return "\n".join([f"Head{i}", *(f"Text {i} of part {k} <b> café &" for k in range(paragraphs))])


def test_articles(spark):
    pages = [(i, f"https://h{i % 2}.example/{i}", plain_page(i, i % 5, i % 3 > 0), "x") for i in range(20)]
    odd = [(100, None, None, "x"), (101, "https://h0.example/", "", "x"), (102, "no url", "just text", "x"), pages[1]]
    rows = spark.createDataFrame(pages + odd, "page_id long, url string, html string, host string")
    found = extract_articles(rows).collect()
    assert len(found) == 24
    texts = {r.page_id: r.text for r in found}
    assert all(texts[i] == plain_text(i, i % 5) for i in range(20))
    assert [texts[i] for i in (100, 101, 102)] == ["", "", "just text"]
    assert extract_articles(rows.limit(0)).count() == 0


def test_pages_without_an_article_element_keep_what_varies(spark):
    pages = [(i, "http://a.example/x", f"<div class=top>Our site</div><div class=story><p>Story {i}<p>goes on {i}</div>") for i in range(6)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_articles(rows).collect()} == {i: f"Story {i}\ngoes on {i}" for i in range(6)}


def test_templates_of_one_host_and_marked_layouts(spark):
    pages = [(i, f"http://a.example/{i}", f"<body class='has-sidebar'><article><p>Story {i}</p></article></body>") for i in range(4)]
    pages += [(i, f"http://a.example/{i}", f"<nav>Menu</nav><div class=story><p>Old story {i}</p></div>") for i in range(4, 8)]
    pages += [(i, f"http://b.example/{i}", f"<body><div class='layout with-sidebar'><div class=text><p>Story {i}</p></div><div class=post>"
               f"<p>more {i}</p></div><div class=sidebar>Links {i}</div></div><footer>us</footer></body>") for i in range(8, 11)]
    pages += [(11, None, "<main><p>One page</p></main>"), (12, None, "<div class=x><p>Another</p></div>")]
    found = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == ({i: f"Story {i}" for i in range(4)} | {i: f"Old story {i}" for i in range(4, 8)}
                     | {i: f"Story {i}\nmore {i}" for i in range(8, 11)} | {11: "One page", 12: "Another"})


def test_repeats_fold_and_differences_become_optional_or_slots():
    a, b = ["#", "a", "x"], ["#", "b", "y"]
    assert fold_repeats([a, b, a, b, a]) == [["+", [a, b]], a]
    one, other = page_pattern("<div>same</div><nav>n1</nav>"), page_pattern("<div>same</div><nav>n2</nav><aside>z</aside>")
    merged = align(one, other)
    assert merged == [["#", "div", "same"], ["#", "nav", None], ["?", [["#", "aside", "z"]]]]
    assert align(merged, one) == merged
    assert list(slots(merged)) == [("div", False), ("nav", True), ("aside", False)]
