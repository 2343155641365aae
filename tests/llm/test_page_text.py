"""Pages made up for the tests, with known main text."""

from __future__ import annotations

import pytest

from logweave.llm.page_text import main_text

SCHEMA = "page_id long, url string, html string, id string"


def texts(spark, pages: list[tuple[str | None, str | None]]) -> dict:
    rows = [(i, url, page, "x") for i, (url, page) in enumerate(pages)]
    return {r.id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


ARTICLE = """<html><head><title>no</title><script>var t = "</p>";</script></head><body>
<nav><ul><li><a href="/a">no</a></li></ul></nav><!-- no --><div class="ad">no</div>
<article><header><h1>A &amp; B</h1></header><p><b>First   line<br>second
line.<p>Third <i>one</i>.</p><aside>no</aside><div id="user-comments"><p>no</p></div><form>no</form></article>
<footer>&copy; no"""


@pytest.mark.parametrize(
    "page,text",
    [
        (ARTICLE, "A & B First line second line. Third one ."),
        ("<main>a<style>no</style>b</main> no", "ab"),
        ("<p>no article</p><div class='x'>but &lt;text&gt;</div><footer>no</footer>", "no article but <text>"),
        ("plain text", "plain text"),
        ("", ""),
        (None, ""),
        ("<article>", ""),
        ("<article>a < b and <3 c</article>", "a < b and <3 c"),
        ("<article>open <script>no", "open"),
        ("<html><head><meta charset=utf-8><title>no</title><style>no</style><body><article>kept</article>", "kept"),
        ("<head><title>no</title><p>kept", "kept"),
        ("<article><svg-icon name=x></svg-icon>a<video-player src='b'>b</video-player> c</article>", "a b c"),
        ("<form><nav>no</nav><article>a<input name=q><form>no</form>b</article>no</form><p>no", "a b"),
        ("<article><p title=5\">a</p><a href='u>v'>b</a> <b title=it's>c</b></article>", "a b c"),
        ("<article>a</article" + "<a b=\"" * 50_000, "a"),
    ],
)
def test_markup(spark, page, text):
    found = texts(spark, [("http://h/1", page)])[0]
    assert found.replace(" .", ".") == text.replace(" .", ".")


def test_repeated_open_text_of_a_host_is_removed(spark):
    notice = "all pages of this site carry the very same notice at their end"
    pages = [(f"http://one.example/{i}", f"<div>unique{i} text{i} of page{i}</div><div>{notice}</div>") for i in range(4)]
    pages += [("http://two.example/1", f"<div>quoting</div><div>{notice}</div>"), (None, f"<p>{notice}</p>")]
    # An article stays whole even if other pages of the host copy it.
    pages += [("http://one.example/x", f"<article>{notice}</article>")] * 3
    out = texts(spark, pages)
    assert [out[i] for i in range(4)] == [f"unique{i} text{i} of page{i}" for i in range(4)]
    assert out[4] == f"quoting {notice}" and out[5] == notice
    assert {out[6], out[7], out[8]} == {notice}


@pytest.mark.parametrize(
    "page,text",
    [
        ("<div class='content-sidebar-wrap'>no<article>a</article><div class='sidebar'>no</div></div>", "a"),
        ("<div class='has-sidebar'><div id='nav-left'><main class='has-sidebar'>a</main></div><nav>no</nav></div>", "a"),
        ("<main><div class='has-sidebar'><h1>a</h1><article>b<div class='ad'>no</div></article></div></main>", "a b"),
        ("<article>a<div class='related'><article>no</article></div></article>", "a"),
        ("<article>a</article><div id='comments'><article class='comment'>no</article></div><article class='ad'>no</article>", "a"),
        ("<p>no</p><article class='post tag-social'>a</article>", "a"),
        ("<aside><article>no</article></aside><p>a</p><div class='menu'>no</div>", "a"),
    ],
)
def test_classes_mark_only_what_holds_no_article(spark, page, text):
    assert texts(spark, [("http://h/1", page)])[0] == text


def test_copies_of_a_page_are_no_boilerplate(spark):
    notice = "all pages of this site carry the very same notice at their end"
    story = "a story without any markup that is longer than one run of tokens"
    pages = [("http://h/a", f"<div>{story}</div><div>{notice}</div>")] * 4 + [("http://h/b", f"<p>other</p><p>{notice}</p>")] * 2
    assert set(texts(spark, pages).values()) == {f"{story} {notice}", f"other {notice}"}
    out = texts(spark, [*pages, ("http://h/c", f"<p>third</p><p>{notice}</p>")])
    assert set(out.values()) == {story, "other", "third"}


def test_no_pages(spark):
    assert texts(spark, []) == {}
