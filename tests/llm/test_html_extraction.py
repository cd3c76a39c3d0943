"""Tests for the CRF against brute-force enumeration, and for extraction on held-out pages. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import TABLES, add_conflicting_columns
from tests.support import assert_rows_equal, make_df
from thriftwatt.llm.crf import Chain, ChainModel, Likelihood
from thriftwatt.llm.html_blocks import extract_leaf_blocks
from thriftwatt.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
    main_text,
)
from thriftwatt.llm.html_layouts import generate_synthetic_page
from thriftwatt.llm.queries import read_corpus_table

FIRST_PARAGRAPH = "The council met on Monday and agreed to repair the old bridge before the autumn floods arrive."
SECOND = "Work is to begin in June, and the road will stay open to cyclists and walkers for the whole summer."
READER_COMMENT = "I have crossed that bridge every day for thirty years, and it was about time that somebody did something."
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
ARTICLE_HTML = f"<h1>Bridge to be repaired</h1><p>{FIRST_PARAGRAPH}</p><h2>What next</h2><p>{SECOND}</p>"
BROKEN_MARKUP = "<p> </p> <html> </html> <li> <td> </div> <div <![x <!-- <a href> & &#0; &#xD800; x <svg> </ <".split()
LAYOUTS = {
    "semantic": f"<header><h1>Town News</h1><nav>{MENU}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{READER_COMMENT}</p></article></section></main><aside><p>{READER_COMMENT}</aside><footer>© Town",
    "named": f"<body class='has-sidebar'><div id=topNav>{MENU}</div>"
    "<div class=cookie-bar>We use cookies. Accept them.</div>"
    f"<div class=post-body>{ARTICLE_HTML}</div><div class=user-comments><div class=text><p>{READER_COMMENT}</div></div>",
    "bare": f"<div>{MENU}</div><div>{ARTICLE_HTML}</div>"
    "<div><a href=/t>Terms</a> | <a href=/p>Privacy</a></div><div>© Town</div>",
    "outweighed": f"<div>{MENU}</div><div>{ARTICLE_HTML}</div><div><h3>Readers</h3>"
    + f"<article><b>A reader</b><p>{READER_COMMENT}</p></article>" * 4,
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td>© 2020 Town News</table>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace("<h2>", f"<div class=advert>{READER_COMMENT}</div><h2>")
    + "<form><label>Your address</label><input><button>Send</button></form></article>",
    "wrapped": f"<form id=page><div class=menu>{MENU}</div><div class=content>{ARTICLE_HTML}</div>"
    "<div class=footer>© Town</div></form>",
}


@pytest.fixture(scope="module")
def model(spark, small_tables):
    return fit_extractor(
        label_by_markup(read_corpus_table(spark, small_tables, "pages"))
    )


def test_crf_loss_gradient_and_decoding_match_brute_force():
    rng = np.random.default_rng(1)
    chains = [
        Chain(*(rng.integers(high, size=n).tolist() for high in (16, 2, 2)))
        for n in (1, 2, 5, 7)
    ]
    parameters = rng.normal(size=71)
    crf = ChainModel(parameters[:63], parameters[63:].reshape(2, 2, 2))

    def score(chain, labels):
        emissions = [
            sum(crf.weights[bit] for bit in range(4) if features >> bit & 1)
            for features in chain.features
        ]
        return np.dot(emissions, labels) + sum(
            crf.transitions[transition]
            for transition in zip(chain.edges[1:], labels, labels[1:])
        )

    expected_loss = 0
    for chain in chains:
        scores = {
            labels: score(chain, labels)
            for labels in product((0, 1), repeat=len(chain.labels))
        }
        expected_loss += (
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(chain.labels)]
        )
        assert tuple(crf.decode(chain.features, chain.edges)) == max(
            scores, key=scores.get
        )
    evaluate = Likelihood(chains).loss_and_gradient
    loss, gradient = evaluate(parameters)
    assert loss == pytest.approx(expected_loss)
    numerical_gradient = [
        (evaluate(parameters + step)[0] - loss) / 1e-6 for step in 1e-6 * np.eye(71)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_blocks_contain_only_visible_text_with_entities_decoded():
    page = (
        "<title>T</title><style>p{}</style><script>var s='</p>';</script><!-- note --><p>Fish &amp;\n <b>ch</b>ips&#33;"
        "<br>&lt;p&gt;<p hidden>no<p><b>open<div style='display: none'><p>no</div>tail<button>Go</button>"
    )
    assert [block.text for block in extract_leaf_blocks(page)] == [
        "Fish & chips! <p>",
        "open",
        "tail",
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from(BROKEN_MARKUP)))
def test_parses_malformed_html(fragments):
    assert all(
        block.text.encode() for block in extract_leaf_blocks(" ".join(fragments))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert main_text(LAYOUTS[layout], model).split("\n") == [
        "Bridge to be repaired",
        FIRST_PARAGRAPH,
        "What next",
        SECOND,
    ]


def test_block_label_accuracy_on_held_out_layouts(model):
    is_correct = []
    for seed in range(200):
        page, content_indices = generate_synthetic_page(
            [
                "Bridge to be repaired",
                FIRST_PARAGRAPH,
                f"{SECOND} {FIRST_PARAGRAPH}",
                READER_COMMENT,
                SECOND,
            ],
            seed,
        )
        blocks = extract_leaf_blocks(page)
        labels = model.decode(
            [block.features for block in blocks],
            [block.is_adjacent for block in blocks],
        )
        is_correct += [
            label == (i in content_indices) for i, label in enumerate(labels)
        ]
    assert np.mean(is_correct) > 0.97


def test_extracts_exact_article_text_from_held_out_sample_pages(
    spark, medium_tables, model
):
    pages = read_corpus_table(spark, medium_tables, "pages")
    expected = []
    for page in pages.collect():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        expected.append((page.page_id, page.url, "\n".join(filter(None, lines))))
    assert_rows_equal(extract_main_text(pages, model), expected)


def test_returns_one_row_per_edge_case_page(spark, model):
    long_page = "<article>" + "<div>" * 5000 + f"<p>{FIRST_PARAGRAPH}" * 5000
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<nav>{MENU}</nav>"),
        (3, "u", long_page),
    ]
    expected = [(*row[:2], "") for row in rows[:-1]] + [
        (3, "u", "\n".join([FIRST_PARAGRAPH] * 5000))
    ]
    assert_rows_equal(
        extract_main_text(
            add_conflicting_columns(make_df(spark, TABLES["pages"], rows)), model
        ),
        expected,
    )
