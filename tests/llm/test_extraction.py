"""Tests for HTML main-text extraction. All pages defined here are synthetic."""

import html
import re
import time
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import LONG_TEXT, prose, with_conflicting_columns
from tests.support import read_stored_rows
from vitalrisk.llm import queries
from vitalrisk.llm.extraction import (
    CORE,
    FRINGE,
    ItemKind,
    ExtractionWeights,
    extract_text,
    learn_weights,
)
from vitalrisk.runtime import create_local_df

RNG = Random(10)
TITLE = prose(RNG, 5)
PARAGRAPHS = [prose(RNG, n_words) for n_words in (60, 3, 45, 80, 1)]
ARTICLE = "\n\n".join([TITLE, *PARAGRAPHS])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{prose(RNG, 3)}</a>' for i in range(8))
    + "</ul>"
)
COMMENT_TEXT = prose(RNG, 40, "bb")


def body(tag="p", between=""):
    return f"<h1>{TITLE}</h1>" + between.join(
        f"<{tag}>{text}</{tag}>" for text in PARAGRAPHS
    )


def make_comments_html(open_tag="<div>", close_tag="</div>", count=3):
    return (
        f"{open_tag}<div><a href=u>someone</a></div><p>{COMMENT_TEXT}</p>{close_tag}"
        * count
    )


LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS}</header><main><article>{body()}</article>"
    f"<section>{make_comments_html('<article>', '</article>', 9)}</section></main><footer>{COMMENT_TEXT}</footer>",
    "interrupted": f"<article>{body(between=f'<aside>{LINKS}</aside><p class=ad>{COMMENT_TEXT}</p>')}"
    f"<form><p>{COMMENT_TEXT}</p><button>Send</button></form><div id=comments>{make_comments_html()}</div>",
    "links inside": f"<article>{body(between=LINKS)}<div><a href=s>Share</a></div></article>",
    "article header": f"<article><header><h1>{TITLE}</h1><p>By someone</p></header>"
    f"{body().partition('</h1>')[2]}<footer>Share</footer></article>",
    "named parts": f'<div class="cookie-notice">{COMMENT_TEXT}</div><div class="page has-sidebar">'
    f'<div class=post>{body()}</div><div id="right_sidebar"><p>{COMMENT_TEXT * 9}</div></div>',
    "nameless": f"<div>{LINKS}</div><div><p>{COMMENT_TEXT}</p></div><div><div>{body()}</div>"
    f"<div>{make_comments_html()}</div><div>{LINKS}</div></div><div>{COMMENT_TEXT}</div>",
    "paragraphs as divs": f"<div>{LINKS}</div><div>{body('div')}</div><div>{LINKS}</div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{'<br> <br>'.join(PARAGRAPHS)}"
    f"<tr><td colspan=2>{prose(RNG, 9)}</table>",
    "inside a form": f"<form><nav>{LINKS}</nav><div>{body()}</div></form>",
    "flat": f"<body>{LINKS}{body()}{LINKS}</body>",
}


@pytest.fixture(scope="module")
def learned(spark, medium_dir):
    return learn_weights(spark.read.parquet(f"{medium_dir}/pages.parquet"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_with_learned_and_default_weights(learned, layout):
    assert learned.main_text(LAYOUTS[layout]) == ARTICLE
    assert ExtractionWeights().main_text(LAYOUTS[layout]) == ARTICLE


def test_extracts_full_article_split_across_sibling_elements(learned):
    extra_paragraphs = [prose(Random(n_words), n_words) for n_words in (70, 25, 4)]
    page = f"<article>{body()}</article>" + "".join(
        f"<article><p>{p}</article>" for p in extra_paragraphs
    )
    assert (
        learned.main_text(page)
        == ExtractionWeights().main_text(page)
        == "\n\n".join([ARTICLE, *extra_paragraphs])
    )


@pytest.mark.parametrize("tag", ["main", "div", "article"])
def test_prefers_longer_article_over_teaser(learned, tag):
    teaser = f"<article><h1>Read next</h1><p>{COMMENT_TEXT}</p></article>"
    untitled_body = body().partition("</h1>")[2]
    for weights in (learned, ExtractionWeights()):
        assert weights.main_text(f"{teaser}<{tag}>{body()}</{tag}>") == ARTICLE
        assert "\n\n".join(PARAGRAPHS) in weights.main_text(
            f"{teaser}<{tag}>{untitled_body}</{tag}>"
        )


def test_excludes_shorter_text_adjacent_to_article(learned):
    teaser = f"<article><h2><a href=n>Read next</a></h2><p>{COMMENT_TEXT}</p></article>"
    page = f"<article>{body()}</article>{teaser}<div><p>{COMMENT_TEXT * 3}</p></div>"
    assert learned.main_text(page) == ARTICLE


def test_learned_item_kinds_do_not_leak_label(learned):
    assert {kind.zone for kind in learned.counts} == {CORE, FRINGE}


def test_words_score_positive_and_tags_negative(learned):
    assert all(
        (learned.of(kind) < 0) == (kind.form == "tag") for kind in learned.counts
    )


def test_learns_multi_section_articles_from_labelled_pages(spark):
    first, second = prose(RNG, 50), prose(RNG, 12)
    sections = f"<section><p>{first}</p></section><section><p>{second}</p></section>"
    rows = [(i, f"<article>{sections}</article>") for i in range(2000)]
    pages = create_local_df(spark, rows, "page_id bigint, html string")
    learned_weights = learn_weights(pages, sample_pages=200)
    kind = ItemKind(FRINGE, "p", "text")
    assert 150 < learned_weights.counts[kind][1] < 250
    assert learned_weights.of(kind) > 4 * ExtractionWeights().of(kind)
    assert ExtractionWeights().main_text(sections) == first
    assert learned_weights.main_text(sections) == f"{first}\n\n{second}"


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("<P>a &amp;lt; b&#233;&#x41;&copy &nope; 1 < 2", "a &lt; béA© &nope; 1 < 2"),
        (
            "<p> a\n\t<b>b</b>c<br>d <a href='x>y'>e</a>.</p><p> </p><p>f",
            "a bc d e.\n\nf",
        ),
        (
            "<p>a<script>'</p>'</script><!-- <p>x --><style>p{}</style>b<svg><g>x</g></svg>",
            "ab",
        ),
        (
            "<p>a <span class=ad>x<span>y</span>z</span>b</p><p hidden>x</p><p>c</div>",
            "a b\n\nc",
        ),
        ("\ufeffplain text", "plain text"),
        ("<title>x</title><nav>y</nav><footer>z", ""),
        ("<p>cut off <a href='", "cut off"),
    ],
)
def test_converts_markup_to_plain_text(source, expected):
    assert ExtractionWeights().main_text(source) == expected


@given(
    st.lists(
        st.sampled_from(
            "< > </ p div article header h1 a br svg = ' <!-- &# 1 x".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "\n\n\n" not in ExtractionWeights().main_text("".join(fragments))


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a ", "<a b='", "<!--", "<style ", "</p>", "&#1", "<"]
)
def test_parses_pathological_pages_in_linear_time(unit):
    start_time = time.process_time()
    ExtractionWeights().main_text(unit * 50_000 + "1" * 5000)
    assert time.process_time() - start_time < 10


def test_query_extracts_article_element_from_each_page(spark, medium_dir):
    expected = []
    for page in read_stored_rows(medium_dir, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_texts(spark, medium_dir).collect()) == sorted(expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<p>{LONG_TEXT}"),
        *[(None, "u", "<p>a")] * 2,
    ]
    pages = create_local_df(spark, rows, "page_id bigint, url string, html string")
    pages = with_conflicting_columns(pages).withColumn("text", pages.url)
    actual = extract_text(pages, learn_weights(pages), ["page_id", "text"]).collect()
    assert actual == [(1, ""), (2, ""), (3, LONG_TEXT), (None, "a"), (None, "a")]
    assert extract_text(pages.limit(0), learn_weights(pages.limit(0))).isEmpty()
