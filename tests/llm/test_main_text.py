import tracemalloc

import pytest

from spacetile.llm.main_text import extract_main_text, main_text, read_page

# Pages made up for these tests.
BLOG = """<html><head><title>x</title><script>if (a < b) "</p>"</script></head><body class="home no-sidebar">
<header><h1>Site</h1><p>tag line</p></header><nav><a href=/>Home</a></nav><div id="page">
<div class="cookie-notice">We use cookies to make this site better for everybody who reads it.</div>
<div class="post-content" id="post-{n}"><header class="entry-header"><h1>Title &amp; more</h1></header>
<p>First  para with&nbsp;text<br>and <a href=x>link</a>, {text}<p>Second <b>para</b> here<ul><li>one<li>two</ul></div>
<div class="sidebar"><p>Sidebar text that is very long, longer than the article itself, on and on.</p></div>
<div id="comments"><article class="comment"><p>I like this very much, great article indeed.</p></article></div>
<form><p>Search here</p></form></div><footer>foot</footer></body></html>"""


def blog_text(text):
    return f"Title & more\n\nFirst para with text and link, {text}\n\nSecond para here\n\none\n\ntwo"


def text_of(html):
    return main_text(read_page(html), [])


def test_article_without_its_surroundings():
    assert text_of(BLOG.format(n=1, text="some words.")) == blog_text("some words.")


@pytest.mark.parametrize("html, want", [
    ("", ""),
    ("plain text only", "plain text only"),
    ("<p>a &lt;b&gt; &#233;<p>c", "a <b> é\n\nc"),
    ("<article><p>never closed <b>bold", "never closed bold"),
    ("<nav>menu<article><h1>T</h1><section><p>one</p></section><section><p>two</p></section></article>", "T\n\none\n\ntwo"),
    ("<body><!-- <p>no</p> --><div><p title='a > b'>1 < 2 & 3</p></div><script>x", "1 < 2 & 3"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a\n\nb\n\nc"),
    ("<article><p>a</span> b</p></article>", "a b"),
])
def test_odd_markup(html, want):
    assert read_page(html).text_in({0}) == want


STORY = "A made-up story that goes on for a while, as stories do. " * 6
AROUND = "<nav><a href=/>Home</a></nav>{}<div class=sidebar><p>" + "Things beside the story. " * 9 + "</p></div><footer>foot</footer>"


@pytest.mark.parametrize("wrapper", [
    "<form action=/post id=aspnetForm>{}</form>", "<div class='has-sidebar'>{}</div>", "<div class='page with-comments'>{}</div>",
    "<form><div class='content-sidebar-wrap'>{}</div></form>"])
def test_wrappers_of_the_whole_page_keep_the_article(wrapper):
    story = f"<div class=story><h1>Title</h1><p>{STORY}</p></div><form><p>Your address, please</p></form>"
    assert text_of(wrapper.format(AROUND.format(story))) == f"Title\n\n{STORY.strip()}"
    assert text_of(wrapper.format(AROUND.format("<div><p>Short.</p></div>"))) == "Short."


def test_forms_and_long_comments_are_left_out():
    page = f"<div class=story><p>{STORY}</p></div><form><p>{STORY}</p></form><div class='comment-list'><p>{STORY * 30}</p></div>"
    assert text_of(page) == STORY.strip()
    assert text_of("<form><p>Your name</p></form>") == ""


def test_lead_beside_the_story():
    lead = "What this made-up story is about, told in a sentence or two that stand in a block before the story itself."
    page = f"<div class=wrap><div class=lead><p>{lead}</p></div><div class=story><p>{STORY}</p></div><div><a href=x>{lead}</a></div></div>"
    assert text_of(page) == f"{lead}\n\n{STORY.strip()}"


def test_unclosed_tags_take_memory_in_proportion():
    tracemalloc.start()
    page = read_page("<div class=deep><p>some words</p>" * 20_000)
    assert page.text_in({0}).count("some words") == 20_000
    assert tracemalloc.get_traced_memory()[1] < 60e6
    tracemalloc.stop()


def test_host_agrees_on_the_article(spark):
    # On the last page the teaser is longer than the article; the host's other pages tell which is which.
    teaser = '<div class="lead"><p>{}</p></div><div class="story"><p>{}</p></div>'
    pages = [(i, f"http://h.example/{i}", teaser.format("short", f"long text number {i} " * 20), i) for i in range(9)]
    pages += [(9, "http://h.example/9", teaser.format("a longer teaser", "tiny story"), 9)]
    pages += [(10, None, None, 1), (11, "http://other.example", "", 1), (0, *pages[0][1:])]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string, text int")).collect()
    assert len(rows) == len(pages)
    texts = {r.page_id: r.text for r in rows}
    assert texts[9] == "tiny story"
    assert texts[3] == ("long text number 3 " * 20).strip()
    assert texts[10] == texts[11] == ""
    assert all(r.n_chars == len(r.text) for r in rows)


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
