"""Pages whose elements have misleading names. The pages are made up for the tests."""

import json

from framewise.llm import wrappers


def texts(html):
    return [text for _, text in wrappers.blocks(html)]


def test_layout_names_and_headings_do_not_hide_the_article():
    menu, end = "<div class='main-menu'>Home</div>", "<div class='sidebar'>Latest</div><div id='comments'><article>first!</article></div>"
    story = "<h1 class='page-header'>Title</h1><p>A long story about a garden.</p>"
    for name in ("content has-sidebar", "no-sidebar", "content-sidebar-wrap", "with-comments"):
        assert texts(f"<body>{menu}<div class='{name}'><div class='story'>{story}</div></div>{end.replace('article', 'p')}") == ["Title", "A long story about a garden."]
    assert texts(f"<body>{menu}<div class='widget'><article>{story}</article>{end}</div>") == ["Title", "A long story about a garden."]
    assert texts(f"<body>{menu}<div class='search-page'>{story}</div>") == ["Title", "A long story about a garden."]


def test_wrappers_do_not_grow_with_ids_of_single_pages(spark):
    word = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    page = "<body><div id='top'>Site</div><div id='story'>{}</div>"
    rows = [("a.example", page.format("".join(f"<h2 id='{word(i)}-{word(k)}'>Part {i} {k}</h2><p>Text {i} {k} goes on.</p>" for k in range(3)))) for i in range(100, 300)]
    pages = spark.createDataFrame(rows, "host string, html string")
    names = wrappers.shared_names(pages)
    assert [tuple(r) for r in names.collect()] == [("a.example", " story top")]
    wrapper = json.loads(wrappers.host_wrappers(pages.join(names, "host").select("host", "html", "names")).first().wrapper)
    assert len(wrapper["parts"]) == 3
    urls = pages.selectExpr("'http://a.example/' as url", "html", "1 as page_id")
    assert all(r.text.startswith("Part ") and "Site" not in r.text for r in wrappers.extracted(urls).collect())


def test_small_drawings_prices_and_usual_headings_stay_in_the_article(spark):
    assert texts("<p>One</p><svg class='icon'/><p>Two</p><svg><text>drawn</text></svg><p>Three</p>") == ["One", "Two", "Three"]
    assert texts("<article><p>One</p><p class='share-price'>12.50</p><div class='share-buttons'>Send</div></article>") == ["One", "12.50"]
    page = "<body><div>Site</div><article><h1>Title {0}</h1><p>Text {0} goes on.</p><h2>Sources</h2><p>Book {0}</p></article>"
    pages = spark.createDataFrame([(i, "http://a.example/", page.format(i)) for i in range(20)], "page_id long, url string, html string")
    assert {r.text for r in wrappers.extracted(pages).collect()} == {f"Title {i} Text {i} goes on. Sources Book {i}" for i in range(20)}
