"""Main text of pages made up for the tests."""

import time

import pytest

from shopstream.llm import html_text

LONG = "This is the long text of an article that has more than twenty words in it, so that it counts as a long block."


@pytest.mark.parametrize("inside, text", [
    ("<ul><li class='ad'>Buy this<li>Second item.<li>Third.</ul>", "Second item.\nThird."),
    ("<p class='notice'>We use cookies<div>Words of the body.</div>", "Words of the body."),
    ("<p>See <a href='x'>the long report of the commission</a>.</p><p>Last one.</p>", "See the long report of the commission.\nLast one."),
    ("<table><tr><td class=ad>Buy<td>A cell.<tr><td>Next row.</table><dl><dt>Term<dd class=ad>Buy<dt>Other", "A cell.\nNext row.\nTerm\nOther"),
    ("<p>One <b class='x'>bold<p>Two.</b> More</p>", "One bold\nTwo. More")])
def test_end_tags_may_be_missing(inside, text):
    assert html_text.main_text(f"<article><h1>Title</h1><p>{LONG}</p>{inside}</article>") == f"Title\n{LONG}\n{text}"
    assert html_text.main_text(f"<article><h1>Title</h1>{inside}</article>") == f"Title\n{text}"


@pytest.mark.parametrize("comments", [
    "<div class='comment-body'>Great text.</div>", "<section id='post-comments'><p>Great text.</p></section>", "<div class='userComments'>Great text.</div>",
    "<div itemprop='comment'>Great text.</div>", "<section><h2>3 Comments</h2><p>Great text.</p></section>", "<h3>Kommentare (2)</h3><p>Sehr gut.</p>",
    "<article><p>Great text.</p></article>"])
def test_comments_are_not_text(comments):
    page = f"<body class='has-comments'><div class='with-comments'><article class='comments-open'><h1>Title</h1><p>{LONG}</p>{comments}</article></div>"
    assert html_text.main_text(page) == f"Title\n{LONG}"


def test_time_grows_with_the_length():
    def seconds(items):
        pages = ["<article>" + "<li>word word" * items, "<div><b id=x>t" * items + "</b>" * items, "<b id=x>" * items + "<div>" * items + "</b>" * items]
        start = time.process_time()
        for page in pages:
            html_text.main_text(page)
        return time.process_time() - start

    seconds(500)
    assert seconds(32_000) < 40 * seconds(2_000)


def test_pages_as_a_table(spark):
    schema = "page_id bigint, url string, html string, text string, n_chars string"
    rows = [(1, "u", f"<article><p>{LONG} é😀", "own", "column"), (1, "u", f"<article><p>{LONG} é😀", "own", "column"), (2, None, None, None, None), (None, "v", "", "", ""),
            (4, "w", "<<<p <!-- </", "", ""), (5, "x", "<main><p>" + "long " * 100_000, "", "")]
    got = html_text.extract(spark.createDataFrame(rows, schema))
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    found = {r.page_id: (r.url, r.text, r.n_chars) for r in got.collect()}
    assert got.where("page_id = 1").count() == 2 and found[1] == ("u", f"{LONG} é😀", len(LONG) + 3)
    assert found[2] == (None, "", 0) and found[None] == ("v", "", 0) and found[5][2] == 499_999
    assert html_text.extract(spark.createDataFrame([], schema)).collect() == []
