"""Test main-text extraction on synthetic HTML pages with known article text."""

import html
import itertools
import re
import time

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelward.llm import jobs
from modelward.llm.html_extraction import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    extract_page_text,
    weights_from_counts,
)
from tests.llm.support import (
    to_multiset,
    make_random_text,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, html string"
FIRST = make_random_text(1, 40)
SECOND = make_random_text(2, 30)
OTHER = make_random_text(3, 60)
LINKS = "".join(f'<li><a href="/{n}">link number {n}</a>' for n in range(8))
BODY = f"<h1>A  title</h1><p>{FIRST}<p>Fish &amp; <b>ch</b>ips&#33;\n1 < 2</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"A title\n{FIRST}\nFish & chips! 1 < 2\n{SECOND}"
BODY_WITH_ADVERT = BODY.replace(
    "<p>Fish", f'<div class="ad-slot">Buy now <ul>{LINKS}</ul></div><p>Fish'
)

LAYOUTS = {
    "semantic": f"""<html><head><title>Site</title><script>if (a<b) x = "</p><p>";</script></head>
        <body><header><p>Welcome to the site</p></header><nav><ul>{LINKS}</ul></nav>
        <main><article>{BODY}</article><aside><p>{OTHER}</p></aside></main>
        <form><label>Your address</label><input></form><footer>{OTHER}</footer>""",
    "by class": f"""<div id="cookie-notice"><p>{OTHER}</p></div><div class="post">{BODY}</div>
        <div class='comments'><p>{OTHER}</p><p>{OTHER}</p></div>""",
    "anonymous": f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div><ul>{LINKS}</ul></div>",
    "table": f"<TABLE><TR><TD><ul>{LINKS}</ul><TD>{BODY}<TR><TD><a href=/x>Contact</a></TABLE>",
    "advert inside": f"<article>{BODY_WITH_ADVERT}<section id=comments><p>{OTHER}</section></article>",
    "own header": f"<article><header>{BODY.replace('</h1>', '</h1></header>')}</article>",
    "hidden": f'<article>{BODY}<!-- <p>{OTHER} --><p hidden>{OTHER}</p><img alt="a > b"></article>',
    "all in a form": f"<form><ul>{LINKS}</ul><main>{BODY}</main><p>{OTHER}</p></form>",
    "article in a form": f"""<form><div><article>{BODY}</article><p>{OTHER}</p></div>
        <div class=comments><article><p>{OTHER}</p></article></div></form>""",
    "main by role": f'<div class="sidebar-layout"><div role="main">{BODY}</div><p>{OTHER}</div>',
    "body by property": f"<div class=widget><div itemprop='articleBody'>{BODY}</div></div>",
    "hidden main": f"<main hidden><p>{OTHER} {OTHER}</p></main><main>{BODY}</main>",
    "cut short": f'<body class="has-sidebar">{BODY}<script>{OTHER}',
    "named after its sidebar": f"""<div class="content-sidebar-wrap"><article>{BODY}</article>
        <div class="sidebar-left"><p>{OTHER}<p>{OTHER}<p>{OTHER}</div></div>""",
    "open for comments": f'<article class="post comments-open">{BODY}</article>',
    "in a widget": f"""<div><ul>{LINKS}</ul></div><div class="widget Blog">{BODY}</div>
        <div class="widget Archive"><h2>Archive</h2><ul>{LINKS}</ul></div>""",
    "in a page builder": f'<div class="elementor-widget-container">{BODY}</div>',
    "beside a widget": f'<div>{BODY}</div><div class="widget"><p>{OTHER}</p></div>',
    "discussed below": f'<article>{BODY}</article><div class="discussion">'
    + f"<p>{OTHER}" * 9,
    "discussed within": f'<article>{BODY}<div class="discussion"><p>{OTHER}</p></div></article>',
    "with teasers": f"""<article>{BODY}<div class=related><h3>More</h3><ul>{LINKS}</ul></div>
        </article><div class="related-posts"><article><p>{OTHER}</p></article></div>""",
    "over a row of links": f"<div>{BODY}<p><a>Home</a> | <a>About us</a> | <a>Legal</a></p></div>",
}

# Articles with content that resembles boilerplate, mapped to their expected text.
BOILERPLATE_LOOKALIKES = {
    f'{BODY}<section id="related-work"><h2>Related work</h2><p>{OTHER}</p></section>': (
        f"{ARTICLE_TEXT}\nRelated work\n{OTHER}"
    ),
    f'{BODY}<section id="discussion"><p>{OTHER}</p></section>': f"{ARTICLE_TEXT}\n{OTHER}",
    f'{BODY}<pre>x = 1 <span class="hljs-comment"># one</span></pre>': f"{ARTICLE_TEXT}\nx = 1 # one",
    f"<h1><a href=/>My own title</a></h1><p>{FIRST}</p>": f"My own title\n{FIRST}",
    f"<h1>Capitals</h1><p><a>Paris</a> is {FIRST}</p>": f"Capitals\nParis is {FIRST}",
    f"<p><a>Paris</a> is {FIRST}<p>See <a>Smith</a>.</p>": f"Paris is {FIRST}\nSee Smith.",
}


@pytest.fixture(scope="module", params=["assumed", "learned"])
def weights(request, spark, sample_dir):
    if request.param == "assumed":
        return weights_from_counts({})
    return fit_weights(spark.read.parquet(f"{sample_dir}/pages.parquet"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    assert extract_page_text(LAYOUTS[layout], weights) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "article", BOILERPLATE_LOOKALIKES, ids=range(len(BOILERPLATE_LOOKALIKES))
)
def test_preserves_content_that_resembles_boilerplate(weights, article):
    page = f"<nav><ul>{LINKS}</ul></nav><article>{article}</article><footer>{OTHER}</footer>"
    assert extract_page_text(page, weights) == BOILERPLATE_LOOKALIKES[article]


def test_job_requires_learned_weights_and_max_subarray_scan(spark, tmp_path):
    # The first div has no boilerplate markers, and the social div has enough text to look like content.
    layout = (
        f'<div>{OTHER}</div><main>{{}}<div class="social"><p>{OTHER}</p></div></main>'
    )
    assert (
        extract_page_text(layout.format(BODY), weights_from_counts({})).count(OTHER)
        == 2
    )
    rows = [
        (n, layout.format(f"<article>{BODY}</article>" if n else BODY))
        for n in range(50)
    ]
    pages_df = table(spark, rows, PAGE_SCHEMA).selectExpr("*", "'' AS url")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert [row.text for row in jobs.page_texts(spark, str(tmp_path)).collect()] == [
        ARTICLE_TEXT
    ] * 50


def test_weights_are_negative_for_tags_and_non_negative_for_words(weights):
    assert all(
        (weight < 0) == token_type.startswith("<")
        for (_, token_type), weight in weights.items()
    )


def test_learned_weights_correct_default_weight_errors(spark):
    layout = f"<div>{OTHER}</div><div>{{}}</div>"
    assert (
        extract_page_text(layout.format(BODY), weights_from_counts({})) != ARTICLE_TEXT
    )
    labelled = [(n, layout.format(f"<article>{BODY}</article>")) for n in range(50)]
    assert (
        extract_page_text(
            layout.format(BODY), fit_weights(table(spark, labelled, PAGE_SCHEMA))
        )
        == ARTICLE_TEXT
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, stop = find_max_subarray(scores)
    bounds = itertools.combinations_with_replacement(range(len(scores) + 1), 2)
    assert sum(scores[start:stop]) == max(sum(scores[a:b]) for a, b in bounds)


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<!--", "<svg ", "<div>", "</b>", "&#9", "9"]
)
def test_pathological_markup_is_parsed_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text("&#" + unit * 100_000 + "/>", weights_from_counts({}))
    assert time.process_time() - start_time < 5


def test_handles_edge_case_pages(session):
    long_text = make_random_text(4, 200_000)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "😀 plain", "😀 plain"),
        (4, f"<p>{long_text}", long_text),
    ] * 2
    pages_df = with_conflicting_columns(
        table(session, [row[:2] for row in cases], PAGE_SCHEMA), "text"
    )
    result_df = extract_main_text(pages_df, fit_weights(pages_df)).select(
        "page_id", "text", "n_chars"
    )
    assert to_multiset(result_df) == to_multiset(
        (n, text, len(text)) for n, _, text in cases
    )
    assert (
        extract_main_text(pages_df.limit(0), fit_weights(pages_df.limit(0))).collect()
        == []
    )


def test_job_extracts_article_from_each_sample_page(spark, sample_dir):
    def parse_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = pd.read_parquet(f"{sample_dir}/pages.parquet").itertuples()
    expected = [
        (p.page_id, p.url, parse_article(p.html), len(parse_article(p.html)))
        for p in pages
    ]
    assert to_multiset(jobs.page_texts(spark, sample_dir)) == to_multiset(expected)
