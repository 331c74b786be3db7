from __future__ import annotations

import pytest

from tablediff.llm.pages import Wrapper, extract_text, main_text, placed_lines

# Pages made up for these tests.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>no";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/a">One<li><a href="/b">Two</ul></nav>
<div class="cookie-notice">We use cookies</div><div class="ad">Buy</div>
<article><header><h1>Title &amp; more</h1></header><!-- no --><p><b>First<br>line<br><p>Second   <i>wo</i>rd
 here &lt;b&gt;</p><aside>Side</aside><form>Mail <input></form><div class="share">Tweet</div></article>
<section id="comments"><article class="comment"><p>Nice!</p></article></section><footer>&copy; x</footer>"""


def test_only_the_article_stays():
    assert main_text(PAGE) == "Title & more\nFirst line\nSecond word here <b>"


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("plain < text", "plain < text"),
        ("<div class='sidebar'>no</div><div>yes<p>and<div>so</div>on", "yes\nand\nso\non"),
        ("<p>a<script>never closed", "a"),
        ("<main><nav>x</nav><h2>b</h2><table><tr><td>1<td>2</table></main><p>out", "b\n1\n2"),
        ("<div><p>Main text</p></div><section id='comments'><article class='comment'>Nice!</article></section>", "Main text"),
        ("<div><p>Main text</p></div><aside><article>Other</article></aside><article class='teaser'>More</article>", "Main text"),
        ("<form><div class='with-sidebar'><article>Main text</article></div></form>", "Main text"),
        ('<article><div class="elementor-widget elementor-widget-text-editor"><p>Body</p></div><div class="widget-content">more</div></article>', "Body\nmore"),
        ('<article><div class="privacy-notice-explained">Why</div><h2 id="comments">Comments</h2><p id="search">Search</p></article>', "Why\nComments\nSearch"),
        ('<article>a<div class="widget">x</div><div class="cookie-notice-text">x</div><div id="comments-list">x</div><p class="ad">x</p></article>', "a"),
        ("<div><b>" * 5000 + "deep", "deep"),
        ("<p>" + "x " * 100_000, "x " * 99_999 + "x"),
    ],
)
def test_odd_markup(page, text):
    assert main_text(page) == text


def test_wrapper_has_slots_options_and_repeats():
    pages = [f"<div><b>Read on</b><ul>{''.join(f'<li>{i}.{k}</li>' for k in range(i + 1))}</ul>{'<h2>new</h2>' * (i % 2)}<p>Text {i}</p></div>" for i in range(4)]
    found = Wrapper()
    for page in pages:
        found.align(placed_lines(page))
    assert str(found) == "(/page/div Read on)(/page/div/ul #)+(/page/div/h2 new)?(/page/div/p #)"
    assert found.fixed_texts() == {"Read on": 4, "new": 2}


def test_fixed_texts_of_a_host_go(spark):
    rows = [(i, f"http://Host.example/{i}", f"<div><div>Read on</div><p>Text {i}</p></div>") for i in range(40)]
    rows += [(99, None, "<p>alone</p>"), (98, "http://host.example/x", None), (98, "http://host.example/x", None), (None, "x", "<p>y")]
    got = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: (r.text, r.n_chars) for r in got}
    assert texts == {i: (f"Text {i}", len(f"Text {i}")) for i in range(40)} | {99: ("alone", 5), 98: ("", 0), None: ("y", 1)}
    assert extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []


def test_other_columns_are_ignored(spark):
    page = spark.createDataFrame([(1, "http://h.example/", "<p>x", "a", "b", 1, "c")], "page_id int, url string, html string, text string, host string, article int, parts string")
    assert [tuple(r) for r in extract_text(page).collect()] == [(1, "http://h.example/", "x", 1)]


def test_copies_of_an_article_stay(spark):
    rows = [(i, f"http://h.example/{i}", f"<p>Menu {i}</p><article><p>Same text</p></article>") for i in range(20)]
    got = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.text for r in got} == {"Same text"}


def texts(spark, pages):
    rows = [(i, "http://h.example/", page) for i, page in enumerate(pages)]
    return [r.text for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).orderBy("page_id").collect()]


def test_site_texts_in_marked_articles_go(spark):
    page = "<main id='post-{0}'><h1>Title {0}</h1><p>a{0} b{0} c{0}</p><table><tr><td>yes<td>{0}</table><p>Follow us</p><p>All prices include taxes</p></main>"
    assert texts(spark, [page.format(i) for i in range(5)]) == [f"Title {i}\na{i} b{i} c{i}\nyes\n{i}" for i in range(5)]


def test_all_pages_of_a_host_count(spark):
    pages = [f"<div>{'<div>Read on</div>' * (i % 20 > 0)}<ul><li>Home<li>News</ul><p>a{i} b{i} c{i}</p></div>" for i in range(200)]
    assert texts(spark, pages) == [f"a{i} b{i} c{i}" for i in range(200)]


def test_most_articles_decide_on_a_large_host(spark):
    """Brute force over 600 articles: only texts in more than half of them go, however the rest vary."""
    shown = {"Read on": lambda i: i % 100 < 52, "Sign up": lambda i: i % 100 < 48, "Top": lambda i: True}
    lines = [[t for t, on in shown.items() if on(i * 37)] for i in range(600)]
    count = {t: sum(t in own for own in lines) for t in shown}
    pages = [f"<div>{''.join(f'<div>{t}</div>' for t in own)}<p>a{i} b{i} c{i}</p></div>" for i, own in enumerate(lines)]
    want = ["\n".join([*[t for t in own if 2 * count[t] <= 600], f"a{i} b{i} c{i}"]) for i, own in enumerate(lines)]
    assert texts(spark, pages + pages[:1] * 500) == want + want[:1] * 500


def test_near_copies_keep_their_title(spark):
    same = " ".join(f"word{i}" for i in range(300))
    pages = [f"<article><h1>Title</h1><p>{same} edit{i}</p></article>" for i in range(20)]
    assert texts(spark, pages) == [f"Title\n{same} edit{i}" for i in range(20)]


def test_articles_may_share_a_heading(spark):
    pages = [f"<article><h1>Weather report</h1><p>a{i} b{i} c{i}</p><p>Follow us</p></article>" for i in range(6)]
    assert texts(spark, pages) == [f"Weather report\na{i} b{i} c{i}" for i in range(6)]
