from lakestrata.llm.html_text import extract, main_text

LONG = "The house is at the end of the road and it was built by the people of this town in the old days."
PAGE = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body><header>Site <a href="/">home</a></header>
<nav><ul><li><a href="/a">One</a></li></ul></nav><div class="cookie-notice">{LONG}</div><!-- <p>{LONG}</p> --><article><h1>A &amp; B</h1>
<p><b>{LONG}<br><p>Short &eacute;nd.</p><script>var t="</p>";</script><p>x &lt;y&gt;
 z</p></article><div id=comments><p>{LONG}</div><aside>{LONG}</aside><form>{LONG}</form><footer>&copy; {LONG}</footer></body></html>"""


def test_article_without_furniture():
    assert main_text(PAGE) == f"A & B\n\n{LONG}\n\nShort énd.\n\nx <y> z"


def test_pages_without_article_use_their_neighbours():
    page = f"<div><a href=x>Menu item</a></div><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p><ul><li>x</li><li><a>b c</a></li></ul>"
    assert main_text(page) == f"Title\n\n{LONG}\n\nShort.\n\n{LONG}\n\nx"
    assert main_text("<article><p>Only this</p></article>") == "Only this"


def test_only_whole_names_mark_furniture_and_articles_inside_are_text():
    article = f"<article><p>{LONG}</p></article>"
    for wrapper in ("layout has-sidebar", "no-ads", "content-sidebar-wrap", "with-comments page", "sidebar-container", "widget"):
        assert main_text(f'<div class="{wrapper}">{article}</div>') == LONG, wrapper
    for name in ("ad", "x sidebar", "site-footer", "cookie-notice", "related-posts", "main_nav"):
        assert main_text(f'<div class="{name}"><p>{LONG}</p></div>') == "", name
    assert main_text(f'<div id="comments"><article class="comment-body"><p>{LONG}</p></article></div>') == ""
    assert main_text(f'<aside><div class="widget">{article}</div></aside>{article}') == LONG


def test_linked_titles_and_items_of_an_article_stay():
    page = f"<article><h1><a href=x>Title</a></h1><p>{LONG}</p><ul><li><a href=y>Item</a></li></ul></article>"
    assert main_text(page) == f"Title\n\n{LONG}\n\nItem"
    assert main_text(f"<ul><li><a>Menu</a></ul><h1><a href=x>Title</a></h1><p>{LONG}</p>") == f"Title\n\n{LONG}"


def test_unusual_markup_loses_no_text():
    article = f"<article><p>{LONG}</p></article>"
    assert main_text(f"<html><head><title>No</title><meta a=b><body>{article}") == LONG
    assert main_text(f"<form action=x><nav>Menu</nav>{article}<input></form>") == LONG
    assert main_text(f"{article}<form><label>Name</label></form>") == LONG
    for tag in ("<video-player>", "<svg/>", '<svg class="x" />', "<header-x>", f'<a title="{"<b>x</b> " * 400}"></a>'):
        assert main_text(f"<p>{LONG}</p>{tag}<p>{LONG}</p>") == f"{LONG}\n\n{LONG}", tag
    assert main_text(f'<p>{LONG}</p><div data-x="{"<i>" * 900}" class="sidebar"><p>{LONG}</p></div>') == LONG


def test_other_languages_and_short_paragraphs():
    japanese = "この家は道の終わりにあり、昔この町の人々によって建てられました。今も多くの人が訪れます。"
    assert main_text(f"<ul><li><a href=x>ホーム</a></li></ul><h1>家</h1><p>{japanese}</p><p>{japanese}</p><footer>©</footer>") == (
        f"家\n\n{japanese}\n\n{japanese}")
    assert main_text("<nav>Menu</nav><h1>Log</h1><p>Rain today.</p><p>Then sun.</p><footer>x</footer>") == "Log\n\nRain today.\n\nThen sun."


def test_every_row_has_a_result(spark):
    pages = spark.createDataFrame([(1, "u", None, 1), (1, None, "", 1), (None, "v", PAGE, 1), (3, "w", "<<<a <p" * 9000, 1)],
                                  "page_id int, url string, html string, text int")
    rows = extract(pages).collect()
    assert len(rows) == 4 and sum(r.n_chars == 0 and r.text == "" for r in rows) >= 2
    assert extract(pages.limit(0)).count() == 0
