"""Page text and URL verdicts on small invented pages."""

from tickwise.llm import html_text, url_filter
from tickwise.session import ship_package

LONG = "A paragraph that says something at length, so that the sums of the text lengths surge here."


def test_marked_article_is_kept_whole():
    page = (f"<html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body><nav><li><a href=x>Menu</a></li></nav>"
            f"<div class='ad'>Buy &amp; buy</div><article><h1>Head</h1><p>{LONG}<br>More <b>bold</b>\n text<p>So.</p>"
            f"<div id=comments><p>First!</p></div></article><aside>Side</aside><footer>&copy; me</footer></body></html>")
    assert html_text.main_text(page) == f"Head\n{LONG} More bold text\nSo."


def test_unmarked_text_lies_between_surge_and_dive():
    page = f"<body><ul><li><a href=a>One</a><li><a href=b>Two</a></ul><p>{LONG}</p><p>Short.</p><p>{LONG}</p><div class=cookie-notice>{LONG}</div></body>"
    assert html_text.main_text(page) == f"{LONG}\nShort.\n{LONG}"


def test_class_words_do_not_delete_the_article():
    assert html_text.main_text('<p class="a"">Hello "world" again</p>') == 'Hello "world" again'
    for names in ("content with-sidebar", "sidebar-left", "ad"):
        assert html_text.main_text(f'<div class="{names}"><article><p>Whole text.</p></article></div>') == "Whole text."
    assert html_text.main_text('<article><p>One.</p><section class="social science"><p>Two.</p></section>'
                               '<div class="social">Follow us</div></article>') == "One.\nTwo."
    assert html_text.main_text(f"<form id=form1><div class=menu>Home</div><h1>Head</h1><p>{LONG}</p></form>") == f"Head\n{LONG}"


def test_a_page_without_an_article_element_gives_the_same_text():
    inner = f"<h1>Head</h1><p>Short.</p><p>Also short.</p><p>{LONG}</p><p>{LONG}</p><p>End.</p>"
    page = f"<body><nav><a href=a>Menu</a></nav><div class='ad'>{LONG}</div><article>{inner}</article><footer>{LONG}</footer></body>"
    expected = f"Head\nShort.\nAlso short.\n{LONG}\n{LONG}\nEnd."
    assert html_text.main_text(page) == html_text.main_text(page.replace("article>", "div>")) == expected


def test_long_text_outside_the_marked_element_counts():
    page = f"<article><p>A teaser.</p></article><div><p>{LONG * 12}</p></div><div>Small print.</div>"
    assert html_text.main_text(page).split("\n")[:2] == ["A teaser.", LONG * 12]


def test_a_column_of_pages(spark):
    """Null and repeated pages, an empty table and other columns."""
    ship_package(spark)
    rows = [(1, None, "x"), (2, "", "x"), (3, "<p>Same</p>", "y"), (3, "<p>Same</p>", "y"), (None, "<b>", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = pages.withColumn("main", html_text.extract_text("html"))
    assert [r["main"] for r in found.collect()] == ["", "", "Same", "Same", ""]
    assert found.limit(0).count() == 0


def test_odd_pages():
    assert [html_text.main_text(p) for p in (None, "", "<", "<p", "<!-- x", "plain &lt;b&gt;", "<article><p>cut o")] == \
        ["", "", "<", "", "", "plain <b>", "cut o"]
    assert html_text.main_text("<div>" * 3000 + "deep") == "deep"


def test_urls(spark):
    ship_package(spark)
    rules = [("allow", "org/"), ("block", "bad.org/x/"), ("allow", "www.bad.org/x/y")]
    urls = ["http://Good.ORG/news/1", "https://a.bad.org/x/1?u=/", "http://www.bad.org/x/y", "http://notbad.org", "no address", None,
            "ftp://h#f", "http://other.net/news/2", "http://other.net/x/77"] + [f"http://p{i}.org/news/{i}" for i in range(20)] + \
           [f"http://p{i}.bad.org/x/{i}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    parts = {i: (found[i]["host"], found[i]["path"], found[i]["rule"]) for i in range(9)}
    assert parts == {0: ("good.org", "/news/1", "org/"), 1: ("a.bad.org", "/x/1", "bad.org/x/"), 2: ("www.bad.org", "/x/y", "www.bad.org/x/y"),
                     3: ("notbad.org", "", None), 4: ("", "", None), 5: ("", "", None), 6: ("h", "", None),
                     7: ("other.net", "/news/2", None), 8: ("other.net", "/x/77", None)}
    assert [found[i]["verdict"] for i in (0, 1, 2, 7, 8)] == ["allow", "block", "allow", "allow", "block"]
    assert {r["verdict"] for r in found.values()} == {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
