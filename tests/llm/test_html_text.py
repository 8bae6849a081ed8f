"""Tests for HTML main-text extraction. All pages are synthetic, including their ads and reader comments."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courseshelf.llm import queries
from courseshelf.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    extract_article_text,
    gaussian_smooth,
)
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
CHATTER = generate_text(3, 200)
BLOCKS = [
    "A title",
    f"{FIRST} & a link.",
    "Short.",
    "Part two",
    "one",
    "two",
    SECOND,
    "End",
]
ARTICLE = f"""<h1>A title</h1><p>{FIRST}\n  &amp; a <a href="/x">li<b>nk</b></a>.<p>Short.
    <h2 id="comments">Part two</h2><div class="inline-ad">Buy this now</div>
    <ul><li>one<li>two</ul><script>let end = "</p>";</script>
    <blockquote>{SECOND}<span hidden>unseen</span></blockquote><p>&#69;nd</p>"""
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
MARKUP = "<p> </p> <div> </div> <nav> <a <![x <!-- --> </a> <td> <h1> <h1/class=ad> <header> <main> &# x < >".split()
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}</article>
        <section id="comments"><article><p>{CHATTER}</p></article></section></main><aside><p>{CHATTER}</p></aside>
        <form><label>Your address</label><input></form><footer>&copy; Site</footer>""",
    "named": f"""<div id="cookieNotice">{CHATTER}</div><div class="top-menu">{LINKS}</div>
        <div class="post">{ARTICLE}</div><div class="comment_list"><p>{CHATTER}</p></div>
        <div role="contentinfo">Site</div>""",
    "unnamed": f"""<div class="a">{LINKS}</div><div class="b">We use biscuits.</div><div class="c">{ARTICLE}</div>
        <div class="d"><div><b>ann</b> <i>says</i> {generate_text(4, 25)}</div></div><div class="e">&copy; Site</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>Sponsored words</table><center>&copy; Site</center>",
    "flat": f"<div>{LINKS}</div><div>We use biscuits.</div>{ARTICLE}<div>{LINKS}</div><div>&copy; Site</div>",
    "outweighed": f"""<div>{LINKS}</div><div class="has-comments">{ARTICLE}</div>
        <div>{f'<div class="c"><p>{CHATTER}</p></div>' * 3}</div>""",
    "wrapped": f'<form><div class="sidebar-layout"><div>{ARTICLE}</div><div class="sidebar">More</div></div></form>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><body>{LAYOUTS[layout]}</body></html>"
    assert extract_article_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize("words", [30, 150, 2000])
@pytest.mark.parametrize(
    "layout",
    [
        '<div class="intro">{}</div>{}<div class="body">{}</div>',
        "<div>{}</div>{}<div>{}</div>",
        '{}{}<div class="body">{}</div>',
        '<section>{}</section><div class="ad">Buy this now</div>{}<div class="body">{}</div>',
        '<div><div class="intro">{}</div></div>{}<div class="body"><div class="inner">{}</div></div>',
    ],
)
def test_extracts_article_split_across_dissimilar_siblings(layout, words):
    intro = generate_text(5, words)
    body = [generate_text(seed, 100) for seed in (6, 7, 8)]
    article = layout.format(
        f"<p>{intro}</p>",
        "<h2>Part two</h2>",
        "".join(f"<p>{text}</p>" for text in body),
    )
    page = f'<body><div>{LINKS}</div><h1>Title</h1>{article}<div class="comments"><p>{CHATTER}</p></div><div>Site</div>'
    assert extract_article_text(page).split("\n") == ["Title", intro, "Part two", *body]


def test_keeps_text_adjacent_to_paragraphs_but_drops_notices():
    intro = generate_text(5, 20)
    outro = generate_text(6, 100)
    notice = f"<div>{generate_text(7, 12)}</div>"
    article = (
        f'<div class="intro">{intro}</div><div class="body"><p>{FIRST}<p>{SECOND}</div>'
    )
    article += f'<div class="more">{outro}</div>'
    assert extract_article_text(f"{notice}<h1>Title</h1>{article}{notice}").split(
        "\n"
    ) == ["Title", intro, FIRST, SECOND, outro]


def test_treats_plain_divs_as_paragraphs():
    divs = "".join(f"<div>{text}</div>" for text in ["Brief.", FIRST, "Short.", SECOND])
    assert (
        extract_article_text(f"<ul>{LINKS}</ul><div>{divs}</div><div>Site</div>")
        == f"Brief.\n{FIRST}\nShort.\n{SECOND}"
    )


def test_keeps_headline_and_drops_link_list():
    header = "<header><h1>Title</h1>By someone</header>"
    page = (
        f"<article>{header}<p>{FIRST}</p><p>{SECOND}</p><ul>{LINKS * 2}</ul></article>"
    )
    assert extract_article_text(page).split("\n") == ["Title", FIRST, SECOND]


@given(st.lists(st.floats(0, 9), min_size=2, max_size=12, unique=True))
def test_smoothing_and_clustering_match_brute_force(numbers):
    values = np.array(numbers)
    positions = np.arange(len(numbers))
    distances = np.abs(positions[:, None] - positions)
    kernel = np.exp(-0.5 * distances**2) * (distances <= 3)
    assert gaussian_smooth(values, 1.0) == pytest.approx(
        kernel @ values / kernel.sum(axis=1)
    )

    def squared_error(threshold):
        lower = values[values < threshold]
        upper = values[values >= threshold]
        return np.square(lower).sum() + len(upper) * upper.var()

    assert squared_error(cluster_threshold(values)) == pytest.approx(
        min(map(squared_error, values)), abs=1e-9
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP)))
def test_malformed_markup_does_not_raise(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_article_text(" ".join(fragments)).splitlines()
    )


def test_handles_edge_case_pages(spark):
    long_text = generate_text(1, 100_000)
    cases = [
        (None, ""),
        ("", ""),
        ("404", "404"),
        ("404", "404"),
        (f"<nav>{LINKS}</nav>", ""),
    ]
    cases += [
        (f"<p>{long_text.replace('é', '&eacute;')}", long_text),
        ("<div>" * 5000 + "deep", "deep"),
    ]
    pages = spark.createDataFrame(
        [(page, "old") for page, _ in cases], "html string, text string"
    )
    rows = extract_main_text(with_conflicting_columns(pages)).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        cases
    ) and preserves_conflicting_columns(rows)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_page_texts_query_extracts_generated_articles(spark, sample_dir):
    def get_expected_text(page):
        article_html = page.partition("<article>")[2].partition("</article>")[0] or page
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("<p>|<br>", article_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in queries.page_texts(spark, sample_dir).collect()
    }
    assert actual == {
        page["page_id"]: (text, len(text))
        for page in pages
        for text in [get_expected_text(page["html"] or "")]
    }
