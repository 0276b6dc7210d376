"""Tests for main-text extraction from synthetic HTML pages in several layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postgrove.llm import queries
from postgrove.llm.html_tokens import LINK_WORD, TABLE, WORD, tokenize
from postgrove.llm.main_text import (
    PRIOR_SCORES,
    UNMARKED,
    find_max_subarray,
    extract_main_text,
    fit_token_scores,
)
from tests.llm.prose import make_prose, make_words

TITLE = "Title"
FIRST = make_prose(40, 1)
SECOND = make_prose(30, 2)
NOISE = make_prose(25, 3)
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
EXPECTED = f"{TITLE}\n{FIRST}\n{SECOND}\nEnd."
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a></li>' for word in make_words(6, 4))
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU}</nav><main><article>{ARTICLE}</article>"
    f"<aside>{NOISE}</aside></main><footer>{NOISE}</footer>",
    "named boxes": f'<div id="cookieNotice">{NOISE}</div><div class="story">{ARTICLE}</div>'
    f'<div class="left sidebar"><p>{NOISE}</p></div>',
    "anonymous boxes": f"<div>{MENU}</div><div>{ARTICLE}</div><div>{MENU}</div><div>(c) Site</div>",
    "long comments": f'<article>{ARTICLE}</article><section id="comments">'
    + f"<article><p>{NOISE}</p></article>" * 9,
    "anonymous comments": f"<div><div>{ARTICLE}</div><div><p>{NOISE}</p><p>{NOISE}</p></div></div>",
    "advert and form within": f'<article><h1>{TITLE}</h1><p>{FIRST}<div class="ad">{NOISE}</div>'
    f"<p>{SECOND}</p><form><label>Mail</label><input></form><p>End.</p></article>",
    "title in a header": f"<article><header><h1>{TITLE}</h1>By someone</header>"
    f"<p>{FIRST}<p>{SECOND}<p>End.</article>",
    "title deep in a header": f"<article><header><div><h2><b>{TITLE}</b></h2>By someone</div>"
    f'<div class="share"><h3>Share</h3></div></header><p>{FIRST}<p>{SECOND}<p>End.'
    '<h3 class="comments-header">Comments</h3></article>',
    "article named like furniture": f'<article class="post comments-open">{ARTICLE}</article>'
    + f'<article class="comment"><header><h4>Reader</h4></header><p>{NOISE}</p></article>'
    * 9,
    "wrapped in a form": f'<body class="menu-open"><form><div class="has-sidebar">{ARTICLE}</div>',
    "unmarked text outside": f"<p>{NOISE}</p><article>{ARTICLE}</article><p>{NOISE * 5}</p>",
    "inert markup": f'<title>{NOISE}</title><style>p{{}}</style><script>x="</p>{NOISE}"</script>'
    f"<!-- <p>{NOISE}</p> --><p hidden>{NOISE}</p>{ARTICLE}<script>{NOISE}",
}


@pytest.fixture(scope="module")
def learned(spark, sample_dir):
    return fit_token_scores(queries.read_table(spark, sample_dir, "pages"))


def extract_texts(table, pages, scores=PRIOR_SCORES):
    rows = extract_main_text(
        table([(page,) for page in pages], "html string"), scores
    ).collect()
    return [row.text for row in rows]


def test_extracts_all_layouts_with_prior_and_learned_scores(table, learned):
    for scores in (PRIOR_SCORES, learned):
        texts = dict(zip(LAYOUTS, extract_texts(table, LAYOUTS.values(), scores)))
        assert texts == dict.fromkeys(LAYOUTS, EXPECTED)


def test_html_entities_whitespace_and_block_elements(table):
    page = (
        '<article><p title="a > b">  Fish &amp;\n chips,&nbsp;&#8364;5 &lt;b&gt; un<b>bro</b>ken'
        f"<br>1 < 2 &#{'0' * 5000}65; &#{'9' * 5000};</p><ul><li>one<li>two</ul></article>"
    )
    assert extract_texts(table, [page]) == [
        "Fish & chips, €5 <b> unbroken\n1 < 2 A \ufffd\none\ntwo"
    ]


def test_heading_anchors_and_highlighted_code_are_not_boilerplate(table):
    page = (
        f'<article><p>{FIRST}</p><h2 id="side-effects">Side effects</h2>'
        '<pre><code>x = 1 <span class="token comment"># one</span></code></pre>'
        f'<h3 class="section-header">More</h3><p>{SECOND}</p><h2 id="comments">Comments</h2>'
    )
    assert extract_texts(table, [page]) == [
        f"{FIRST}\nSide effects\nx = 1 # one\nMore\n{SECOND}"
    ]


def test_edge_case_and_very_long_pages(table):
    edge_case_pages = [
        None,
        "",
        "<",
        "<p",
        "<!--",
        f"<nav>{MENU}</nav>",
        "<div>" * 50_000,
    ]
    assert extract_texts(table, edge_case_pages) == ["", "", "<", "", "", "", ""]
    long_page = f"<article>{ARTICLE * 2000}</article>"
    assert (
        extract_texts(table, [long_page, long_page])
        == ["\n".join([EXPECTED] * 2000)] * 2
    )
    assert extract_texts(table, []) == []
    column_collision_df = table(
        [(None, 3, ARTICLE)], "url string, text int, html string"
    )
    assert tuple(extract_main_text(column_collision_df).first()) == (
        None,
        ARTICLE,
        EXPECTED,
    )


def test_scores_are_learned_from_labelled_pages(table):
    table_html = "<table>" + "<tr><td>12 euro</td></tr>" * 3 + "</table>"
    page = f"<div>{MENU}</div><div>{ARTICLE}{table_html}</div>"
    labelled_df = table([(page, EXPECTED)] * 50, "html string, main string")
    scores = fit_token_scores(labelled_df, label_column="main")
    assert scores[UNMARKED, WORD] > 0 > max(scores[UNMARKED, [TABLE, LINK_WORD]])
    assert (
        extract_texts(table, [page], scores)
        == [EXPECTED]
        != extract_texts(table, [page])
    )
    unlabelled_df = table([(None,), (page,)], "html string")
    assert np.allclose(fit_token_scores(unlabelled_df), PRIOR_SCORES)


def test_sample_page_text_matches_article_content(spark, sample_dir):
    pages_df = queries.read_table(spark, sample_dir, "pages")
    rows = queries.page_texts(spark, sample_dir).join(pages_df, "page_id").collect()
    assert len(rows) == pages_df.count()
    for row in rows:
        blocks = re.split(
            "</?(?:p|br|h1)>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert row.text == "\n".join(filter(None, lines)) and row.n_chars == len(
            row.text
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    spans = [(a, b) for b in range(len(scores) + 1) for a in range(b + 1)]
    assert sum(scores[start:end]) == max(sum(scores[a:b]) for a, b in spans)


HTML_FRAGMENTS = "<p> </p> <div> </div> <article> <header> <h1> </h1> <li> <a < > = ' x & <!-- <script>"


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split()), max_size=20).map("".join))
def test_tokenize_handles_malformed_html(page):
    assert all(token.size >= 0 for token in tokenize(page))
