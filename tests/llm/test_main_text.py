import html
import re

import pytest

from appgrove.llm.main_text import main_text, page_texts

# Pages made up for these tests.
STORY = "The river rose again on Monday, and the lower fields, as every spring, were under water."


def _page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>Title, of the page</title><style>p{{}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize(
    "body",
    [
        f"<nav><a href=/>Home</a></nav><article><p>{STORY}</p></article><footer>&copy; us</footer>",
        f"<div id=menu><a href=/>Home</a></div><div class=text><p>{STORY}</p></div><div class='side-bar sidebar'><p>News, and more, of us</p></div>",
        f"<header><h1>Our Paper, daily</h1></header><main><p>{STORY}</main><aside>Weather, sport, money</aside>",
        f"<div class=page-with-sidebar><article>{STORY}</article></div><section class='reader-comments'><p>I, too, saw it, really, I did</p></section>",
        f"<script>var t='</p><p>no, no, no';</script><div><p>{STORY}</p><form><label>Mail, name</label><input></form></div>",
        f"<div class='cookieNotice'>We use cookies, many, many</div><table><tr><td><p>{STORY}</p></td></tr></table>",
        f"<div><ul><li><a href=a>One, two, three, four</a><li><a href=b>Five, six, seven, eight</a></ul></div><div><p>{STORY}</p></div>",
        f"<article class=story>{STORY}<div style='display: none'>secret, hidden, text</div><footer>By us, today</footer>",
    ],
)
def test_only_the_story_is_kept(body):
    assert main_text(_page(body)) == STORY


def test_blocks_and_inline_markup():
    body = "<article><h1>Head&shy;line</h1><p>One <b>bo</b>ld\n\t word&nbsp;&amp; a&#32;line<br>break<p>x &lt;p&gt; y</p><ul><li>a<li>b</ul></article>"
    assert main_text(_page(body)) == "Head­line One bold word & a line break x <p> y a b"


def test_an_article_in_sections_is_kept_whole():
    parts = [f"<div class=part><h2 id=notice>Part {i}</h2><p>{STORY * (i + 1)}</p></div>" for i in range(4)]
    expected = " ".join(f"Part {i} {STORY * (i + 1)}" for i in range(4))
    assert main_text(_page(f"<article>{''.join(parts)}</article>")) == expected
    assert main_text(_page(f"<div>{''.join(parts)}</div>")) == expected


@pytest.mark.parametrize("page", [None, "", " ", "<", "<!--", "<p", "<script>x", "<html></html>", "</div></p></b>", "<nav>only, a, menu</nav>"])
def test_pages_without_text(page):
    assert main_text(page) in ("", "<", "<p")


def test_deep_and_long_pages():
    assert main_text("<div>" * 20000 + "deep") == "deep"
    assert main_text("<b>" * 3000 + "<p>a" * 3000).split() == ["a"] * 3000
    long = ", ".join(f"word{i}" for i in range(200_000))
    assert main_text(_page(f"<article><p>{long}</p></article>")) == long


def test_odd_rows(spark):
    article = f"<article><p>{STORY}</p></article>"
    rows = [(1, "u", article, 7), (1, "u", article, 7), (2, None, None, 7), (None, "v", "", None), (3, "w", "plain, text", 1)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, n_chars int")
    found = sorted(map(tuple, page_texts(pages).collect()), key=str)
    expected = [(1, "u", STORY, len(STORY))] * 2 + [(2, None, "", 0), (None, "v", "", 0), (3, "w", "plain, text", 11)]
    assert found == sorted(expected, key=str)
    assert page_texts(pages.limit(0)).count() == 0


def test_marked_articles_of_the_tables(spark, data_root):
    """Pages whose article is marked: all its text, and nothing else."""
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    found = {r.page_id: r.text for r in page_texts(pages).collect()}
    for row in pages.where("html is not null").collect():
        inner = re.search("<article>(.*)</article>", row.html, re.S)[1]
        spaced = re.sub("<[^>]*>", "", re.sub(r"</?(?:p|h1|br)\b[^>]*>", " ", inner))
        assert found[row.page_id] == " ".join(html.unescape(spaced).split())
