"""Tests for HTML main-text extraction. All pages, articles and reader comments are synthetic."""

import re
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelbook.llm.html_text import extract_main_text, extract_article_text
from reelbook.llm.queries import page_texts
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns

PARAGRAPH_ONE = "The river rose in the night, slowly at first, and by morning it had covered the lower meadows."
PARAGRAPH_TWO = "Farmers moved their cattle uphill, as they do every spring, and waited for the water to fall."
PARAGRAPH_THREE = (
    "By Friday the road was open again, although the bridge will need repairs."
)
BODY = f"<p>{PARAGRAPH_ONE}</p><p>{PARAGRAPH_TWO}</p><p>{PARAGRAPH_THREE}</p>"
FRAGMENTS = (
    "<p>|</p>|<div>|</div>|<a href>|</a>|<li>|<td>|<nav>|<![x|<|&#|9|a, b|<svg>".split(
        "|"
    )
)
MENU = (
    "<ul>"
    + '<li><a href="/x">A long link to some other story, with commas, in it</a></li>'
    * 9
    + "</ul>"
)
COMMENTS = (
    "<p>Well, I think, as I always have, that rivers, on the whole, are far too wet for my liking.</p>"
    * 8
)
COMMENT_THREAD = (
    "<div><b>A reader</b> wrote<p>Well, well, well, what a lot of water, I must say, and so wet.</p></div>"
    * 9
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><article><h1>Flood</h1>{BODY}</article><footer>{PARAGRAPH_ONE}</footer>",
        f"<div>{MENU}</div><div><h1>Flood</h1>{BODY}</div><div>All rights reserved.</div>",
        f'<main><h1>Flood</h1><div class="x">{BODY}</div><section id="comments">{COMMENTS}</section></main>',
        f"<article><header><h1>Flood</h1><p>By me</p></header><div>{BODY}</div><aside>{COMMENTS}</aside></article>",
        f'<article><h1>Flood</h1><p>{PARAGRAPH_ONE}<div class="adSlot">Buy, buy, buy</div><p>{PARAGRAPH_TWO}{MENU}<p>{PARAGRAPH_THREE}</article>',
        f'<form><div class="with-sidebar"><h1>Flood</h1>{BODY}<form><p>Sign up, today</p></form></div></form>',
        f'<h1>Flood</h1><div class="part"><p>{PARAGRAPH_ONE}<p>{PARAGRAPH_TWO}</div><div>Advert</div><div class="part"><p>{PARAGRAPH_THREE}</div>',
        f"<table><tr><td>{MENU}<td><h1>Flood</h1>{BODY}<td>Weather</table>",
        f"<div><h1>Flood</h1><div>{PARAGRAPH_ONE}</div><div>{PARAGRAPH_TWO}</div>{PARAGRAPH_THREE}</div><div hidden>{COMMENTS}</div>",
        f'<div class="cookie-notice">{COMMENTS}</div><script>x="<p>{PARAGRAPH_ONE}</p>"</script><h1>Flood</h1>{BODY}<!-- no -->',
        f"<article><h1>Flood</h1><section><p><b>{PARAGRAPH_ONE}<br><p>{PARAGRAPH_TWO}</b></section><section><p>{PARAGRAPH_THREE}",
        f"<div><h1>Flood</h1>{BODY}</div><div><h3>Nine thoughts</h3>{COMMENT_THREAD}</div>",
        f"<div>Welcome</div><div><h1>Flood</h1>{PARAGRAPH_ONE}<br><br>{PARAGRAPH_TWO}<br/> <br/>{PARAGRAPH_THREE}</div><div>Goodbye</div>",
        f"<div><h1>Flood</h1><div><div><p>{PARAGRAPH_ONE}<p>{PARAGRAPH_TWO}</div></div><div><p>{PARAGRAPH_THREE}</div></div><div>Bye</div>",
        f"<div><div><h1>Flood</h1></div><div><div>{BODY}</div></div><div>Goodbye</div></div>",
        f'<div class="sidebar-right"><article><h2>Flood</h2>{BODY}</article><div><p>Weather</p></div></div>',
    ],
)
def test_extracts_article_from_surrounding_boilerplate(page):
    assert extract_article_text(
        f"<!DOCTYPE html><title>Tab</title><style>p{{}}</style>{page}"
    ).split("\n\n") == [
        "Flood",
        PARAGRAPH_ONE,
        PARAGRAPH_TWO,
        PARAGRAPH_THREE,
    ]


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="layout-sidebar"><div>{BODY}</div><div class="sidebar"><p>About us, and more</p></div></div>',
        f'<a href="#x">Skip</a><form><div id="menu"><a href="/">Home</a></div><div>{BODY}</div></form>',
        f'<header><h1>Site</h1></header><div class="content-sidebar-wrap"><article>{BODY}</article><aside>Us</aside>',
        f'<form><div class="page-sidebar-left"><nav>{MENU}</nav><div>{BODY}</div></div></form>',
        f'<header><h1>Site</h1></header><article class="post comments-open">{BODY}</article>',
    ],
)
def test_extracts_article_without_headline_from_boilerplate_like_wrapper(page):
    assert extract_article_text(page).split("\n\n") == [
        PARAGRAPH_ONE,
        PARAGRAPH_TWO,
        PARAGRAPH_THREE,
    ]


@pytest.mark.parametrize(
    "page",
    [
        f'<nav>{MENU}</nav><form><p>{PARAGRAPH_ONE}</p><input name="email"></form>',
        f'<div class="sidebar"><nav>{MENU}</nav>{BODY}</div>',
        f'<div class="sidebar-wrapper"><div class="widget">{BODY}</div><p>More</p></div>',
        f'<div class="comments-wrapper">{COMMENTS}<form>Reply</form></div>',
        f'<footer class="site-footer"><nav>{MENU}</nav>{BODY}</footer>',
        f'<div class="site-footer"><nav>{MENU}</nav>{BODY}</div>',
    ],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert extract_article_text(page) == ""


@pytest.mark.parametrize(
    "intruder",
    [
        '<div class="x7"><span>Advertisement</span></div>',
        '<div class="x7"><p>- Anzeige -</p><a href="/shoes">Buy now</a></div>',
        '<div class="adslot">Buy our fine shoes</div>',
        '<p><a href="/1">Previous</a> | <a href="/3">Next</a></p>',
        "<div><label>Your email</label><input><button>Go</button></div>",
    ],
)
def test_removes_boilerplate_between_paragraphs(intruder):
    page = f"<article><p>{PARAGRAPH_ONE}</p>{intruder}<p>{PARAGRAPH_TWO}</p></article>"
    assert extract_article_text(page).split("\n\n") == [PARAGRAPH_ONE, PARAGRAPH_TWO]


@pytest.mark.parametrize(
    "page",
    [
        f"<p>We use cookies to count our readers. <button>OK</button></p><div>{BODY}</div><p>© 2024 The Valley</p>",
        f'<div class="topnav"><p>{PARAGRAPH_THREE}</p></div><div>{BODY}</div><div id="sitefooter"><p>{PARAGRAPH_ONE}</p></div>',
        f"<table><tr><td>The Valley<tr><td>{MENU}<td>{BODY}<td>Sunny, mild<tr><td>Written in the valley</table>",
        f"<table><tr><td><p>{PARAGRAPH_ONE}</p><p>{PARAGRAPH_TWO}</p></td></tr><tr><td><p>{PARAGRAPH_THREE}</p></td></tr></table>",
    ],
)
def test_keeps_only_siblings_that_continue_the_article(page):
    assert extract_article_text(page).split("\n\n") == [
        PARAGRAPH_ONE,
        PARAGRAPH_TWO,
        PARAGRAPH_THREE,
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            '<pre>depth = 1 <span class="code-comment"># metres</span></pre>',
            "depth = 1 # metres",
        ),
        (
            '<p>See <a class="related-link" href="/r">the report</a> for more.</p>',
            "See the report for more.",
        ),
        ('<p>It rained. <a class="share" href="/s">Share this</a></p>', "It rained."),
        ('<p>«<a href="/r">La crue</a>»</p>', "«La crue»"),
        (
            "<p>The council's site uses cookies, it admits.</p>",
            "The council's site uses cookies, it admits.",
        ),
        ("<h2>Advertisement</h2>", "Advertisement"),
    ],
)
def test_article_content_is_not_classified_as_boilerplate(markup, text):
    assert extract_article_text(f"<article>{BODY}{markup}</article>").split("\n\n") == [
        PARAGRAPH_ONE,
        PARAGRAPH_TWO,
        PARAGRAPH_THREE,
        text,
    ]


@pytest.mark.parametrize(
    "frame", ["<article>{}{}</article>", "<div><div>{}</div><div>{}</div></div>"]
)
@pytest.mark.parametrize(
    "appendage",
    [
        f"<h3>1 comment</h3><div><b>A reader</b><p>{PARAGRAPH_ONE}</p></div>",
        f"<h3>Reader comments</h3>{COMMENTS}",
        f"<section><div><h2>Comments (9)</h2></div>{COMMENT_THREAD}<h3>Older ones</h3>{COMMENTS}</section>",
        f"<h2>Comments</h2>{COMMENT_THREAD}",
        f'<h2>Kommentare</h2><div class="comment">{COMMENTS}</div>',
        f"<h3>Leave a reply</h3><p>{PARAGRAPH_TWO}</p>",
        f"<h3>Related articles</h3>{MENU}",
        f'<div itemprop="comment">{COMMENTS}</div>',
        f'<div class="side">{COMMENTS}</div><div id="foot">{COMMENTS}</div>',
        f"<noframes>{PARAGRAPH_ONE}</noframes>",
    ],
)
def test_removes_trailing_boilerplate(frame, appendage):
    page = "\N{BYTE ORDER MARK}" + frame.format(f"<h1>Flood</h1>{BODY}", appendage)
    assert extract_article_text(page).split("\n\n") == [
        "Flood",
        PARAGRAPH_ONE,
        PARAGRAPH_TWO,
        PARAGRAPH_THREE,
    ]


@pytest.mark.parametrize(
    ("markup", "kept"),
    [
        ("<h2>Comments</h2>", ["Comments"]),
        ("<h2>Comments</h2><h3>By the mayor</h3>", ["Comments", "By the mayor"]),
        ("<h2>3 responses to the flood</h2>", ["3 responses to the flood"]),
        ("<h2>See also</h2>", ["See also"]),
        (f"<h2>Read more</h2>{MENU}", []),
        (f"<div><h2>2 comments</h2>{COMMENTS}</div>", []),
        (f"<h2>2 comments</h2>{COMMENTS}<h2>Later</h2>", ["Later"]),
        (
            '<div class="side-by-side"><p>Before</p><p>After</p></div>',
            ["Before", "After"],
        ),
    ],
)
def test_keeps_article_content_after_boilerplate_like_heading(markup, kept):
    page = f'<div class="post comments-on"><p>{PARAGRAPH_ONE}</p>{markup}<p>{PARAGRAPH_TWO}</p></div>'
    assert extract_article_text(page).split("\n\n") == [
        PARAGRAPH_ONE,
        *kept,
        PARAGRAPH_TWO,
    ]


def test_strips_byte_order_mark():
    assert (
        extract_article_text(f"\N{BYTE ORDER MARK}<p>{PARAGRAPH_ONE}</p>")
        == PARAGRAPH_ONE
    )


def test_decodes_entities_and_keeps_short_or_linked_article_text():
    page = "<article><p> a &amp;lt;\n b&#233;<i>c</i><br>d </p><p>No.</p><ul><li>x<li><a href=y>y</a> z z</ul><p>No."
    assert extract_article_text(page) == "a &lt; béc d\n\nNo.\n\nx\n\ny z z\n\nNo."


def test_titled_sections_are_not_classified_as_comments():
    sections = f"<div><div>First</div><p>{PARAGRAPH_TWO}</p></div><div><div>Second</div><p>{PARAGRAPH_THREE}</p></div>"
    assert extract_article_text(f"<article><p>{PARAGRAPH_ONE}<div>{sections}").split(
        "\n\n"
    ) == [PARAGRAPH_ONE, "First", PARAGRAPH_TWO, "Second", PARAGRAPH_THREE]
    assert PARAGRAPH_THREE in extract_article_text(
        f"<div>{PARAGRAPH_ONE}</div><div><h1>Flood</h1>{sections * 3}</div>"
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert (
        extract_article_text("<div>" * 20_000 + BODY)
        == f"{PARAGRAPH_ONE}\n\n{PARAGRAPH_TWO}\n\n{PARAGRAPH_THREE}"
    )
    assert (
        extract_article_text(f"<article>{BODY * 5_000}").count(PARAGRAPH_THREE) == 5_000
    )


@pytest.mark.parametrize("unfinished", ["<a ", "<!-- a > b", "</p ", "<?x ", "<![x "])
def test_skips_unterminated_markup_quickly(unfinished):
    start_time = time.process_time()
    assert extract_article_text(f"<p>{PARAGRAPH_ONE} {unfinished}") == PARAGRAPH_ONE
    assert (
        extract_article_text(f"<p>{PARAGRAPH_ONE} {unfinished * 50_000}")
        == PARAGRAPH_ONE
    )
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("ending", ["1 <", "1 < 2", "Q&A", "R&"])
def test_trailing_text_is_not_treated_as_unterminated_markup(ending):
    assert (
        extract_article_text(f"<p>{PARAGRAPH_ONE} {ending}")
        == f"{PARAGRAPH_ONE} {ending}"
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    text = extract_article_text("".join(fragments))
    assert text == text.strip()


def test_edge_case_rows_produce_non_null_text(spark):
    rows = [
        (1, BODY),
        (1, BODY),
        (None, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        (4, "plain &#" + "9" * 5_000),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "text bigint, html string")
    )
    actual = extract_main_text(pages).collect()
    assert_columns_preserved(actual)
    article = f"{PARAGRAPH_ONE}\n\n{PARAGRAPH_TWO}\n\n{PARAGRAPH_THREE}"
    assert [row.text for row in actual] == [
        article,
        article,
        "",
        "",
        "",
        "plain \N{REPLACEMENT CHARACTER}",
    ]


def test_extracts_only_article_text_from_sample_pages(spark, sample):
    html_by_page_id = dict(
        spark.read.parquet(f"{sample}/pages.parquet")
        .select("page_id", "html")
        .collect()
    )
    for row in page_texts(spark, sample).collect():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search(
                "<article>(.*)</article>", html_by_page_id[row.page_id], re.DOTALL
            )[1],
        )
        expected = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        assert row.text == "\n\n".join(filter(None, expected)) and row.n_chars == len(
            row.text
        )
