"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexmast.llm.main_text import extract_main_text, main_text
from lexmast.llm.queries import page_texts
from lexmast.session import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows, run_sql

FIRST_PARAGRAPH = (
    "The river rose overnight, covered the lower road, and reached the mill by morning."
)
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, although the bridge, the school and the inn stay shut."
ASIDE_TEXT = "Something else entirely, with commas, more commas, and still more, to lure the scoring."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
LINKS_HTML = (
    "<ul>" + "<li><a href='/x'>Another story, well worth a click</a></li>" * 9 + "</ul>"
)
BOILERPLATE_HTML = f"<p>{ASIDE_TEXT}</p>" * 5
COMMENTS_HTML = (
    f"<div><div><a href=/u>kim</a> 2 days ago</div><p>{ASIDE_TEXT}</p></div>" * 8
)
TEASERS_HTML = (
    f"<article><h3><a href=/x>Another story</a></h3><p>{ASIDE_TEXT}</p></article>" * 3
)
ARTICLE_TEXT_WITH_TITLE = f"Flood\n{ARTICLE_TEXT}"

PAGE_CASES = {
    "furniture tags": (
        f"<header><h1>Site</h1>{BOILERPLATE_HTML}</header><nav>{LINKS_HTML}</nav><main>{ARTICLE_HTML}</main>"
        f"<aside>{BOILERPLATE_HTML}</aside><form>{BOILERPLATE_HTML}</form><footer>{BOILERPLATE_HTML}</footer>",
        ARTICLE_TEXT,
    ),
    "furniture names": (
        f"<div id=cookieNotice>{BOILERPLATE_HTML}</div><div>{ARTICLE_HTML}</div><div class='x comment-list'>{BOILERPLATE_HTML}",
        ARTICLE_TEXT,
    ),
    "no hints at all": (
        f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>© 2024</div>",
        ARTICLE_TEXT,
    ),
    "link density": (
        "<div>"
        + f"<p><a href=x>{ASIDE_TEXT}</a></p>" * 9
        + f"</div><div>{ARTICLE_HTML}",
        ARTICLE_TEXT,
    ),
    "siblings join": (
        f"<div><h1>Flood</h1><div>{ARTICLE_HTML * 3}</div><div>Share</div><div>{ARTICLE_HTML * 2}</div>"
        f"<p>End.</p>{LINKS_HTML}</div>",
        "\n".join(["Flood", *[ARTICLE_TEXT] * 5, "End."]),
    ),
    "divs as paragraphs": (
        f"<div>Welcome</div><div><div>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</div><div>End.</div></div><div>Bye</div>",
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}\nEnd.",
    ),
    "furniture inside the article": (
        f"<article><header><h1>Flood</h1><p>By us</header><p>{FIRST_PARAGRAPH}<span class=ad>Buy</span></p>"
        f"<div class=ad>{ASIDE_TEXT}</div><p hidden>x</p><p style='display: none'>y</p>{LINKS_HTML}"
        f"<section><p>{SECOND_PARAGRAPH}<button>Like</button></p></section><footer>Tags</footer></article>",
        f"Flood\n{ARTICLE_TEXT}",
    ),
    "comments that outweigh the article": (
        f"<article><p>Short.</p></article><section id=comments><article>{BOILERPLATE_HTML * 9}</article>",
        "Short.",
    ),
    "page wrapped in a form": (
        f"<form><nav>{LINKS_HTML}</nav><h1>Flood</h1>{ARTICLE_HTML * 3}",
        "\n".join(["Flood", *[ARTICLE_TEXT] * 3]),
    ),
    "descriptive names": (
        f"<div class='has-sidebar overflow-hidden'>{ARTICLE_HTML}</div>",
        ARTICLE_TEXT,
    ),
    "layout table": (
        f"<table><tr><td>{LINKS_HTML}<td>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}<tr><td>© 2024</table>",
        ARTICLE_TEXT,
    ),
    "lists, quotes and tables": (
        "<article><ul><li>one<li>two <a href=x>link</a> here</ul><blockquote>said</blockquote>"
        "<table><tr><td>a<td>b</table><p><a href=x>only a link</a></p>" + ARTICLE_HTML,
        f"one\ntwo link here\nsaid\na\nb\nonly a link\n{ARTICLE_TEXT}",
    ),
    "references and white space": (
        "<p> a&amp;b &lt;p&gt;\n\t&#233;&#xE9;&eacute; &amp;lt; <b>bo</b>ld &unknown; 1 < 2 </p>",
        "a&b <p> ééé &lt; bold &unknown; 1 < 2",
    ),
    "unclosed tags": (
        "<article><h1>T</h1><p><b>one<br><p>two</b> too</i><P>three",
        "T\none\ntwo too\nthree",
    ),
    "code and comments": (
        "<title>T</title><script>if (a<b) x='</p><p>no'</SCRIPT ><style>p{}</style>"
        "<!-- <p>no</p> --><p title='a>b'>yes<?php no ?></p><script>never closed",
        "yes",
    ),
    "furniture alone": (f"<nav>{LINKS_HTML}</nav><footer>{ASIDE_TEXT}</footer>", ""),
    "named furniture alone": (
        f"<div class=content><div class=sidebar>{BOILERPLATE_HTML * 3}</div></div>"
        f"<div class=comments><div class=content>{BOILERPLATE_HTML}</div></div>",
        "",
    ),
    "layout named after its sidebar": (
        f"<div class=sidebar-right><div class=content><h2>Flood</h2>{ARTICLE_HTML}</div>"
        f"<div class=sidebar>{BOILERPLATE_HTML}</div></div>",
        ARTICLE_TEXT_WITH_TITLE,
    ),
    "such a layout before long comments": (
        f"<div class=content-sidebar-wrap><main><h1>Flood</h1>{ARTICLE_HTML}</main></div>"
        f"<div id=comments>{BOILERPLATE_HTML}</div>",
        ARTICLE_TEXT_WITH_TITLE,
    ),
    "form around an untitled article": (
        f"<form><div id=content>{ARTICLE_HTML}</div></form>",
        ARTICLE_TEXT,
    ),
    "name of a state": (
        f"<article class='post comments-open'>{ARTICLE_HTML}</article>",
        ARTICLE_TEXT,
    ),
    "article built from widgets": (
        f"<main><h1>Flood</h1><div class=text-widget>{ARTICLE_HTML}</div></main>"
        f"<div class=widget>{BOILERPLATE_HTML}</div>",
        ARTICLE_TEXT_WITH_TITLE,
    ),
    "comments under a heading": (
        f"<article><h1>Flood</h1>{ARTICLE_HTML}<section><h2>3 Comments</h2>{BOILERPLATE_HTML}</section></article>",
        ARTICLE_TEXT_WITH_TITLE,
    ),
    "comments with only bylines": (
        f"<div><div class=a><h1>Flood</h1>{ARTICLE_HTML}</div><div class=b>{COMMENTS_HTML}</div></div>",
        ARTICLE_TEXT_WITH_TITLE,
    ),
    "forum thread": (
        f"<div>{COMMENTS_HTML}</div>",
        "\n".join([f"kim 2 days ago\n{ASIDE_TEXT}"] * 8),
    ),
    "ids that repeat a heading": (
        f"<main><h2 id=related-work>Related work</h2><p>{FIRST_PARAGRAPH}</p>"
        f"<section id=binary-search><h2>Binary search</h2><p>{SECOND_PARAGRAPH}</p></section>"
        "<h2><span id=Social_life>Social life</span></h2>"
        f"<section id=newsletter><h2>Newsletter</h2>{BOILERPLATE_HTML}</section></main>",
        f"Related work\n{FIRST_PARAGRAPH}\nBinary search\n{SECOND_PARAGRAPH}\nSocial life",
    ),
    "headline above the columns": (
        f"<div><div><h1>Flood</h1></div><div class=row><div>{ARTICLE_HTML * 2}</div>{LINKS_HTML}</div></div>",
        f"{ARTICLE_TEXT_WITH_TITLE}\n{ARTICLE_TEXT}",
    ),
    "teasers": (
        f"<div class=a><h1>Flood</h1>{ARTICLE_HTML}</div><div class=b>{TEASERS_HTML}</div>",
        ARTICLE_TEXT_WITH_TITLE,
    ),
    "labels beside the article": (
        f"<p>Skip to it</p><div>{ARTICLE_HTML}</div><p>© 2024 Us</p>",
        ARTICLE_TEXT,
    ),
    "unclosed menu": (
        f"<nav>{LINKS_HTML}<main><h1>Flood</h1>{ARTICLE_HTML}</main>",
        ARTICLE_TEXT_WITH_TITLE,
    ),
    "unclosed link target": (
        f"<div><a name=top><h1>Flood</h1>{ARTICLE_HTML}</div>",
        ARTICLE_TEXT_WITH_TITLE,
    ),
    "self-closing raw tags": (
        f"<script src='x.js'/><svg><title/></svg><div>{ARTICLE_HTML}</div>",
        ARTICLE_TEXT,
    ),
    "hidden only on small screens": (
        f"<div class='hidden md:block'>{ARTICLE_HTML}</div><div class=hidden>{BOILERPLATE_HTML}</div>",
        ARTICLE_TEXT,
    ),
    "text for screen readers": (
        f"<article><p class=sr-only>Skip.</p>{ARTICLE_HTML}</article>",
        ARTICLE_TEXT,
    ),
    "notice above a one-line article": (
        f"<div><p>{ASIDE_TEXT} {ASIDE_TEXT}</p></div><div><h1>Flood</h1><p>Short.</p></div>",
        "Flood\nShort.",
    ),
    "form without its tag": (
        f"<main><h1>Flood</h1>{ARTICLE_HTML}<div><p>{ASIDE_TEXT}</p><input><button>Go</button></div></main>",
        ARTICLE_TEXT_WITH_TITLE,
    ),
    "one paragraph and a button": (
        f"<div><p>{FIRST_PARAGRAPH}</p><button>Like</button></div>",
        FIRST_PARAGRAPH,
    ),
    "code with a copy button": (
        f"<main>{ARTICLE_HTML}<div><pre>a = 1</pre><button>Copy</button></div></main>",
        f"{ARTICLE_TEXT}\na = 1",
    ),
    "comments as nested articles": (
        f"<article><h1>Flood</h1>{ARTICLE_HTML}<section>{f'<article>{BOILERPLATE_HTML}</article>' * 2}</section>",
        ARTICLE_TEXT_WITH_TITLE,
    ),
    "comments as later articles": (
        f"<main><article><h1>Flood</h1>{ARTICLE_HTML}</article><div><article>{BOILERPLATE_HTML}</article></div>",
        ARTICLE_TEXT_WITH_TITLE,
    ),
    "body as a nested article": (
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><article><p>{SECOND_PARAGRAPH}</p>{ARTICLE_HTML}</article></article>",
        f"{ARTICLE_TEXT_WITH_TITLE}\n{ARTICLE_TEXT}",
    ),
    "comments without a container": (
        f"<div><h1>Flood</h1>{ARTICLE_HTML}<h3>Comments</h3>{BOILERPLATE_HTML}<h4>kim</h4>{BOILERPLATE_HTML}</div>",
        ARTICLE_TEXT_WITH_TITLE,
    ),
    "a middle section named Comments loses only its heading": (
        f"<div><h1>Flood</h1><h2>Comments</h2><p>{FIRST_PARAGRAPH}</p><h2>Later</h2><p>{SECOND_PARAGRAPH}</p></div>",
        f"Flood\n{FIRST_PARAGRAPH}\nLater\n{SECOND_PARAGRAPH}",
    ),
    "a short last section": (
        f"<div><h1>Flood</h1><div id=a><h2>A</h2>{ARTICLE_HTML * 4}</div><div id=b><h2>B</h2><p>End.",
        "\n".join(["Flood", "A", *[ARTICLE_TEXT] * 4, "B", "End."]),
    ),
    "paragraphs wrapped twice": (
        f"<div><h1>Flood</h1><div><div><p>{FIRST_PARAGRAPH}</div></div><div><div><p>{SECOND_PARAGRAPH}</div></div>",
        ARTICLE_TEXT_WITH_TITLE,
    ),
    "a wordy table in the text": (
        f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><table><tr><td>{SECOND_PARAGRAPH} {SECOND_PARAGRAPH} {SECOND_PARAGRAPH}<td>b</table>",
        f"{ARTICLE_TEXT_WITH_TITLE} {SECOND_PARAGRAPH} {SECOND_PARAGRAPH}\nb",
    ),
    "unnamed column beside the main one": (
        f"<div role=main><h1>Flood</h1>{ARTICLE_HTML}</div><div>{BOILERPLATE_HTML * 3}</div>",
        ARTICLE_TEXT_WITH_TITLE,
    ),
    "unnamed column beside a short article": (
        f"<div><article><h1>Flood</h1><p>Short.</p></article></div><div>{BOILERPLATE_HTML * 3}</div>",
        "Flood\nShort.",
    ),
    "custom elements": (
        f"<app-root><site-header>{ASIDE_TEXT}</site-header><app-sidebar-layout><div>{ARTICLE_HTML}</div>"
        f"</app-sidebar-layout><cookie-banner>{BOILERPLATE_HTML}</cookie-banner></app-root>",
        ARTICLE_TEXT,
    ),
    "headline that links to its page": (
        f"<article><header><h1><a href=/flood>Flood</a></h1></header>{ARTICLE_HTML}</article>",
        ARTICLE_TEXT_WITH_TITLE,
    ),
    "plain text": ("no markup", "no markup"),
    "endless reference": ("<p>&#" + "9" * 5000 + ";</p>", "\N{REPLACEMENT CHARACTER}"),
}


@pytest.mark.parametrize("case", PAGE_CASES)
def test_main_text(case):
    markup, expected = PAGE_CASES[case]
    assert main_text(markup) == expected


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text(f"<div>{ARTICLE_HTML * 20_000}</div>") == "\n".join(
        [ARTICLE_TEXT] * 20_000
    )
    assert (
        main_text("<div><b>" * 30_000 + ARTICLE_HTML + "</i>" * 30_000) == ARTICLE_TEXT
    )
    assert main_text(ARTICLE_HTML + "<a " * 100_000) == ARTICLE_TEXT


HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <a> </a> <li> <ul> </ul> <td> <h1> </h2> <nav> <svg> </svg> <b> x, & "
    "<main> <table> <section> <input> <h2> Comments </article>"
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS.split(), " ", "<", "<!--", "<article>", "<form>", "<br>"]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [(None, None), (1, ""), (2, "<p>é🙂"), (2, "<p>é🙂")]
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, html string"), "text", "n_chars"
    )
    result_df = extract_main_text(pages_df).drop("html")
    expected = [(1, "mine", "", 0), *[(2, "mine", "é🙂", 2)] * 2, (None, "mine", "", 0)]
    assert collect_sorted_rows(result_df) == expected
    assert extract_main_text(
        pages_df.limit(0)
    ).count() == 0 and "Exchange" not in get_physical_plan(result_df)


def test_extracts_article_blocks_from_sample_pages(spark, data_dir):
    expected = []
    for page_id, url, markup in collect_sorted_rows(
        run_sql("SELECT page_id, url, html FROM pages", data_dir)
    ):
        article = re.search("(?s)<article>(.*)</article>", markup)[1]
        blocks = re.split("</?p>|<br>|</?h1>|<b>", article)
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(page_texts(spark, data_dir)) == expected
