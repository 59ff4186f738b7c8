from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedgate.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpora import with_conflicting_columns

# All test pages are synthetic.
ENGLISH_PARAGRAPH = (
    "The ferry left the harbour at dawn, and it was in the open sea by noon. " * 3
    + "Rain."
)
GERMAN_PARAGRAPH = (
    "Die Fähre ist mit der Flut in den Hafen gekommen, und es war nicht leicht. " * 3
    + "Ende."
)
COOKIE_NOTICE = (
    "We use a few of these to make the site work, and it is in your power to say no. "
    * 3
)
MENU_HTML = "<ul>" + "<li><a href='/a'>Section</a>" * 5 + "</ul>"


def join_paragraphs(*paragraphs):
    return "\n\n".join(paragraphs)


def test_removes_boilerplate_around_article_element():
    html = f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style>
        <script>var end = "</p>";</script></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav>{MENU_HTML}</nav><div id="cookieBar">{COOKIE_NOTICE}</div>
        <div class="layout sidebar-right"><main><article><header><h1>Title</h1></header>
        <p>{ENGLISH_PARAGRAPH}<div class="ad-slot">{COOKIE_NOTICE}</div><!-- note --><p>Short.<p hidden>Unseen
        <p>{GERMAN_PARAGRAPH}</p><form><label>{COOKIE_NOTICE}</label><button>Send</button></form></article>
        <section id="comments"><article><p>{COOKIE_NOTICE}</p></article></section></main>
        <aside><p>{COOKIE_NOTICE}</p></aside></div><div>{COOKIE_NOTICE}</div><footer>&copy; {COOKIE_NOTICE}</footer>"""
    assert extract_page_text(html) == join_paragraphs(
        "Title", ENGLISH_PARAGRAPH, "Short.", GERMAN_PARAGRAPH
    )


def test_classifies_short_blocks_by_neighbours_without_semantic_markup():
    html = f"""<div>Welcome back</div><div>{MENU_HTML}</div><div>Buy now</div>
        <div><h2>Heading</h2><p>Lead.</p><p>{ENGLISH_PARAGRAPH}</p><div>Between.</div><p>{GERMAN_PARAGRAPH}</p>
        <ul><li>An item</li></ul><p>Last.</p></div>
        <div><h3>Read next</h3>{MENU_HTML}</div><div>Imprint</div>"""
    expected = join_paragraphs(
        "Heading",
        "Lead.",
        ENGLISH_PARAGRAPH,
        "Between.",
        GERMAN_PARAGRAPH,
        "An item",
        "Last.",
    )
    assert extract_page_text(html) == expected


def test_removes_unmarked_prose_far_from_title():
    article_html = f"<div><div><h1>Title</h1></div><div><p>{ENGLISH_PARAGRAPH}</p><p>{GERMAN_PARAGRAPH}</p></div></div>"
    assert extract_page_text(
        f"{article_html}<div><p>{COOKIE_NOTICE}</p></div>"
    ) == join_paragraphs("Title", ENGLISH_PARAGRAPH, GERMAN_PARAGRAPH)


def test_stop_words_distinguish_prose_from_keywords():
    keywords = "ferry harbour tickets timetable cabins deals " * 10
    html = f"<div><p>{ENGLISH_PARAGRAPH}</p></div>{MENU_HTML}<div>{keywords}</div>{MENU_HTML}<div>{GERMAN_PARAGRAPH}</div>{MENU_HTML}"
    assert extract_page_text(html) == join_paragraphs(
        ENGLISH_PARAGRAPH, GERMAN_PARAGRAPH
    )


def test_removes_link_lists_and_their_captions_inside_article():
    paragraph_with_link = f"{ENGLISH_PARAGRAPH} See <a href='/x'>the timetable</a>."
    html = f"<article><p>{paragraph_with_link}</p>{MENU_HTML}<p>More</p>{MENU_HTML}<p>{GERMAN_PARAGRAPH}</p><h2>Also</h2>{MENU_HTML}"
    assert extract_page_text(html) == join_paragraphs(
        f"{ENGLISH_PARAGRAPH} See the timetable.", GERMAN_PARAGRAPH
    )


@pytest.mark.parametrize("caption", ["3 Comments", "Kommentare (3)", "Leave a reply"])
def test_removes_unmarked_comments_by_heading(caption):
    comments_html = (
        f"<h3>{caption}</h3>"
        + f"<div><div>Reader</div><p>{COOKIE_NOTICE}</p></div>" * 3
    )
    assert extract_page_text(
        f"<div><h1>Title</h1><p>{ENGLISH_PARAGRAPH}</p>{comments_html}"
    ) == join_paragraphs("Title", ENGLISH_PARAGRAPH)


def test_keeps_article_section_titled_comments():
    html = f"<article><h1>Title</h1><p>{ENGLISH_PARAGRAPH}</p><h2>Comments</h2><p>{GERMAN_PARAGRAPH}</p></article>"
    assert extract_page_text(html) == join_paragraphs(
        "Title", ENGLISH_PARAGRAPH, "Comments", GERMAN_PARAGRAPH
    )


def test_removes_ads_and_notices_between_paragraphs():
    html = f"""<article><p>{ENGLISH_PARAGRAPH}</p><div>- Advertisement -</div><span class="ad"><b>Buy</b></span>
        <div id="cookiebar">{COOKIE_NOTICE}</div><p class="commentary">{GERMAN_PARAGRAPH}</p>
        <pre>x = 1 <span class="comment"># one</span></pre></article>"""
    assert extract_page_text(html) == join_paragraphs(
        ENGLISH_PARAGRAPH, GERMAN_PARAGRAPH, "x = 1 # one"
    )


def test_keeps_sole_titled_article_regardless_of_css_class():
    html = f"""<article class="post comments-open"><h1>Title</h1><p>{ENGLISH_PARAGRAPH}</p></article>
        <ol class="commentlist">{f"<li><p>{COOKIE_NOTICE}</p>" * 5}</ol>"""
    assert extract_page_text(html) == join_paragraphs("Title", ENGLISH_PARAGRAPH)


def test_keeps_title_and_prose_between_link_lists_in_article_body():
    short_paragraph = (
        "It was not the first time that the crew had to wait for the tide to turn."
    )
    article_html = f"<h1>Title</h1>{MENU_HTML}<p>{short_paragraph}</p>{MENU_HTML}<p>{ENGLISH_PARAGRAPH}</p>"
    html = f"{MENU_HTML}<div>{article_html}</div>{MENU_HTML}<div><p>{short_paragraph}</p></div>"
    assert extract_page_text(html) == join_paragraphs(
        "Title", short_paragraph, ENGLISH_PARAGRAPH
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<article><p> a\n\t<b>b</b>c &amp;lt; &#x1F642;&nbsp;&eacute; </p>",
            "a bc &lt; 🙂 é",
        ),
        (
            "<article><p><b>one<br>line<br> <br>two<br><p>three",
            "one line\n\ntwo\n\nthree",
        ),
        (
            "<article><h1>x | y</h1><p>" + "@@ | " * 99,
            "x | y\n\n" + ("@@ | " * 99).strip(),
        ),
        (f"<form><div><p>{ENGLISH_PARAGRAPH}</p></div></form>", ENGLISH_PARAGRAPH),
        ("plain words, 1 < 2", "plain words, 1 < 2"),
        (f"<nav>{MENU_HTML}</nav>{MENU_HTML}", ""),
        ("<![odd]><div>" * 20_000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "breaks",
        "no prose",
        "form",
        "no markup",
        "menus only",
        "nested",
    ],
)
def test_handles_edge_case_pages(html, text):
    assert extract_page_text(html) == text


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <!-- p a li nav article h1 br &# ; = ' x".split()
        )
    )
)
def test_accepts_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_extracts_text_from_each_row_independently(spark):
    long_html = "<article>" + f"<p>{ENGLISH_PARAGRAPH}</p>" * 10_000
    rows = [(1, None), (2, ""), (None, "<p>é🙂"), (3, long_html), (3, long_html)]
    pages_df = spark.createDataFrame(rows, "page_id long, html string")
    result_df = extract_main_text(
        with_conflicting_columns(pages_df, "text", "n_chars", "a.b")
    )
    long_text = join_paragraphs(*[ENGLISH_PARAGRAPH] * 10_000)
    assert result_df.columns == ["page_id", "text", "n_chars", "a.b"]
    assert Counter(row[:3] for row in result_df.collect()) == Counter(
        [
            (1, "", 0),
            (2, "", 0),
            (None, "é🙂", 2),
            *[(3, long_text, len(long_text))] * 2,
        ]
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
