"""Tests for main text extraction: brute-force marginal checks and accuracy on unseen pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from casemart.llm.main_text import (
    extract_main_text,
    fit_content_model,
    auto_label_pages,
)
from casemart.llm.page_features import PageBatch
from casemart.llm.queries import page_main_texts
from casemart.llm.starter_pages import generate_synthetic_pages
from casemart.llm.tree_field import TreeStructure, compute_edge_marginals
from tests.llm.support import run_duckdb_query, table, with_conflicting_columns
from tests.support.plans import get_physical_plan

PAGES_SCHEMA = "page_id bigint, html string"

# All pages, comments and notices below are synthetic test data.
FIRST_PARAGRAPH = (
    "The council met on Monday to discuss the bridge, which has been shut since spring. "
    * 4
)
SECOND_PARAGRAPH = (
    "Repairs will start next year and are expected to take about eighteen months in all. "
    * 3
)
ARTICLE_TEXT = f"Bridge to reopen {FIRST_PARAGRAPH}Not yet. {SECOND_PARAGRAPH}".strip()
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Not yet.</p><p>{SECOND_PARAGRAPH}</p>"
TITLE = "<h1>Bridge to reopen</h1>"
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>Local news</a><li><a href=/c>Sport</a></ul>"
OTHER = (
    "I have crossed that bridge for thirty years and never once saw anybody inspect it. "
    * 3
)

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1>{NAV_LINKS_HTML}</header>
        <main><article><header>{TITLE}</header>
        {BODY_HTML}<footer>Filed under roads.</footer></article><section id=comments><h2>Comments</h2>
        {f"<article><p>{OTHER}</p></article>" * 12}</section></main><aside><p>{OTHER}</aside>
        <footer><p>{OTHER}</footer>""",
    "named containers": f"""<div class=cookieBanner><p>{OTHER}<button>OK</button></div>
        <div class="page has-sidebar"><div id=nav>{NAV_LINKS_HTML}</div><div class=post>{TITLE}
        <div class=post-body><p>{FIRST_PARAGRAPH}<div class=ad-slot><p>{OTHER}</div><p>Not yet.<p>{SECOND_PARAGRAPH}
        </div><div class=share-bar><a href=/s>Share</a></div></div>
        <div class=comment-list><div><b>Kim</b><p>{OTHER}</div></div>
        <div class=sidebar><p>{OTHER}</div></div>""",
    "meaningless names": f"""<div class=x1>{NAV_LINKS_HTML}</div><div class=x2><div class=x3>{TITLE}{BODY_HTML}
        </div><div class=x4><h3>More</h3>{NAV_LINKS_HTML}</div><div class=x5><div><a href=/u>Kim</a>
        <p>{OTHER}</div><div><a href=/u>Lee</a><p>{OTHER}</div></div></div>
        <div class=x6>All rights reserved. <a href=/t>Terms</a></div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>The Daily</a><tr><td>{NAV_LINKS_HTML}<td>{TITLE}{FIRST_PARAGRAPH}
        <br><br>Not yet.<br><br>{SECOND_PARAGRAPH}<tr><td colspan=2>Copyright, all rights reserved</table>""",
    "one form": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{TITLE}{BODY_HTML}</div><footer>{OTHER}</footer></form>",
    "flat": f"<nav>{NAV_LINKS_HTML}</nav>{TITLE}{BODY_HTML}<form><p>{OTHER}<input></form><footer>Bye</footer>",
    "split article": f"""<nav>{NAV_LINKS_HTML}</nav><article>{TITLE}<section><p>{FIRST_PARAGRAPH}</section>
        <aside>{OTHER}</aside><section><div><p>Not yet.</div><div><p>{SECOND_PARAGRAPH}</div></section>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(table(spark, PAGES_SCHEMA, [(1, None)]))


def test_marginals_match_brute_force_enumeration():
    parent = np.array([-1, 0, 0, 2, 2, 4, -1, 6])
    depth = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    rng = np.random.default_rng(0)
    nodes = np.arange(8)
    features = rng.normal(size=(8, 3))
    weights = rng.normal(size=(3, 4))
    potentials = (features @ weights).reshape(8, 2, 2)
    totals = np.zeros((8, 2, 2))
    for states in product((0, 1), repeat=8):
        indices = nodes, np.array([*states, 1])[parent], states
        totals[indices] += np.exp(potentials[indices].sum())
    actual = compute_edge_marginals(TreeStructure(parent, depth), features, weights)
    assert actual == pytest.approx(totals / totals[0].sum())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert model.main_texts([LAYOUTS[layout]]) == [ARTICLE_TEXT]


def test_accuracy_on_held_out_synthetic_pages(model):
    pages = PageBatch(generate_synthetic_pages(500, seed=99))
    predicted = (
        compute_edge_marginals(pages.shape, pages.features(), model.weights)[
            :, :, 1
        ].sum(axis=1)
        > 0.5
    )
    assert np.average(predicted == pages.states(), weights=pages.nodes.chars) > 0.98


def test_strips_markup_and_preserves_visible_text(model):
    page = f"""\ufeff<!DOCTYPE html><title>Tab</title><script>let p = "</p>";</script><![odd[ x ]]>
        <article><h1>Fish &amp;\n chips</h1><!-- note --><style>p {{}}</style></span></div>
        <p>un<b>believ</b>able &lt;b&gt; caf&eacute;&#33; <a href=/x>linked</a> 1 < 2<br>next
        <p hidden>unseen<p style="display: none">unseen</p><noscript><p>unseen</p></noscript>
        <p data-main=no>{FIRST_PARAGRAPH}"""
    expected = f"Fish & chips unbelievable <b> café! linked 1 < 2 next {FIRST_PARAGRAPH}".strip()
    assert model.main_texts([page]) == [expected]


def test_model_learns_from_explicit_labels(spark):
    page = f"<article><p>{FIRST_PARAGRAPH}</article><aside data-main=yes><p>{OTHER}</aside>"
    aside_model = fit_content_model(
        table(spark, PAGES_SCHEMA, [(1, page)]), starters=0, steps=50
    )
    assert aside_model.main_texts([page]) == [OTHER.strip()]


def test_auto_labels_only_unambiguous_pages(spark):
    unambiguous = f"<nav>{NAV_LINKS_HTML}</nav><article>{TITLE}{BODY_HTML}</article>"
    pages = [
        unambiguous,
        unambiguous * 2,
        unambiguous.replace("<p>", "<p class=ad>"),
        BODY_HTML,
        None,
    ]
    (labelled,) = auto_label_pages(
        table(spark, PAGES_SCHEMA, enumerate(pages))
    ).collect()
    parsed = PageBatch([labelled.html])
    assert " ".join(np.array(parsed.texts)[parsed.nodes.label == 1]) == ARTICLE_TEXT


def test_edge_case_rows(spark, model):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav><footer>All rights reserved.</footer>", ""),
        (4, FIRST_PARAGRAPH, FIRST_PARAGRAPH.strip()),
        (
            5,
            f"<article>{f'<p>{FIRST_PARAGRAPH}' * 6000}</article>",
            (FIRST_PARAGRAPH * 6000).strip(),
        ),
        (6, "<div>" * 3000 + TITLE + BODY_HTML, ARTICLE_TEXT),
        (None, LAYOUTS["flat"], ARTICLE_TEXT),
        (None, LAYOUTS["flat"], ARTICLE_TEXT),
    ]
    input_df = with_conflicting_columns(
        table(spark, f"{PAGES_SCHEMA}, text int", [case[:2] for case in cases])
    )
    actual = extract_main_text(input_df, model).select("page_id", "text").collect()
    assert len(actual) == len(cases)
    assert dict(actual) == {page_id: text for page_id, _, text in cases}
    assert extract_main_text(table(spark, PAGES_SCHEMA, []), model).isEmpty()


def test_query_returns_article_element_text(spark, data_dirs):
    def extract_article_text(page: str) -> str:
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = run_duckdb_query(data_dirs["large"], "SELECT * FROM pages").to_pylist()
    texts = {
        (page["page_id"], page["url"]): extract_article_text(page["html"])
        for page in pages
    }
    result_df = page_main_texts(spark, data_dirs["large"])
    assert "Exchange" not in get_physical_plan(result_df)
    assert set(result_df.collect()) == {
        (*key, text, len(text)) for key, text in texts.items()
    }
