"""Test leaf block parsing, the LSTM and extraction on unseen layouts. All pages are synthetic."""

import numpy as np
import pytest

from tests.support import rows
from twofold.llm.extraction import (
    BlockLabeller,
    MainTextExtractor,
    build_block_features,
)
from twofold.llm.html_blocks import parse_leaf_blocks
from twofold.llm.layouts import SyntheticPageGenerator
from twofold.llm.lstm import ForwardPass, initialize_weights
from twofold.sources.tables import load_table, create_small_table

PAGE_SCHEMA = "page_id LONG, url STRING, html STRING"
ARTICLE = [
    "The river rose again",
    "After three days of rain, the river left its bed on Tuesday and covered the lower meadows. "
    "Farmers had moved their cattle in time, and nobody was hurt.",
    "What comes next",
    "The council will meet on Friday to decide whether the old dyke should be raised, a step that "
    "engineers have urged for years. Work could begin in spring, if the money is found.",
]
BODY = "<h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</p>".format(*ARTICLE)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Start", "Sport", "Weather")
)
USER_COMMENT = "<p>I have lived here for forty years, and it has never been as bad as this week.</p>"
LAYOUTS = [
    f"<header><h1>Valley Post</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{BODY}"
    f'</article><section id="comments"><h3>Comments</h3><article>{USER_COMMENT}</article></section>'
    f"</main><aside>{USER_COMMENT}</aside><form><label>Mail</label><button>Go</button></form>"
    "<footer>Imprint",
    '<div class="cookie-bar">This site stores cookies.</div>'
    f'<div id="topMenu"><ul>{LINKS}</ul></div>'
    f'<div class="post">{BODY}<div class="ad-slot">Boots at half price, this week only.</div></div>'
    f'<div class="comment-list">{USER_COMMENT}{USER_COMMENT}</div><div id="footer">Valley Post</div>',
    f'<div class="x1"><ul>{LINKS}</ul></div><div class="x2">{BODY}</div>'
    '<div class="x3">© Valley Post. All rights reserved. <a href="/p">Privacy</a></div>',
    f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}</table>",
    f'<html class="has-sidebar"><cookie-banner>{USER_COMMENT}</cookie-banner><article>{BODY}'
    f"<video>{USER_COMMENT}</video><reader-comments>{USER_COMMENT}</reader-comments></article>",
    '<article><h1>{}</h1><p>{}<span hidden>Close</span></p><span class="ad"><span>Boots</span> at '
    "half price, this week only.</span><h2>{}</h2><p>{}</p></article>".format(*ARTICLE),
]


@pytest.fixture(scope="module")
def model(spark, small):
    return BlockLabeller().fit(load_table(spark, small, "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<P>a <b>b</b>c\n\t d<p>&lt;p&gt; &amp;amp; &#233;&eacute;",
            ["a bc d", "<p> &amp; éé"],
        ),
        (
            '<title>t</title><script>"</p>"</script ><style>p{}</style>a<!-- <p> -->b',
            ["ab"],
        ),
        (
            '<!DOCTYPE html><div title="a>b" x=\'"\'>1 < 2<br>3<br> <br>4</i></ul>',
            ["1 < 2 3", "4"],
        ),
        ("<p>kept<svg/> too<script>never closed <p>lost", ["kept too"]),
        ("a<div class=", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
        (
            "<p>a <b hidden>x<b>y</b><br><br>z</b>b<i style=display:none>x<p>c",
            ["a b", "c"],
        ),
        (
            "<p>a<img hidden> b<i hidden /> c <video><source>no player</video>d",
            ["a b c d"],
        ),
        (
            '<p><span class="tags">a</span> b</p><div>c <a class="share">d</a> e',
            ["a b", "c d e"],
        ),
        (
            '<div> <span class="ad">a</span> b <span class="text">c</span></div>',
            ["a", "b c"],
        ),
        ("<p>a" + "<b hidden>" * 20_000 + "x" + "</b>" * 20_000 + "b", ["ab"]),
    ],
    ids=range(12),
)
def test_parses_leaf_blocks(page, texts):
    assert [block.text for block in parse_leaf_blocks(page)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 3])
    weights = {
        name: weight.astype(float)
        for name, weight in initialize_weights(4, 3, rng).items()
    }
    inputs = rng.normal(size=(11, 4))
    labels = rng.integers(0, 2, 11)

    def compute_loss(name, perturbation):
        log_odds = ForwardPass(
            weights | {name: weights[name] + perturbation}, inputs, lengths
        ).log_odds
        return (np.logaddexp(0, log_odds) - labels * log_odds).mean()

    for name, gradient in (
        ForwardPass(weights, inputs, lengths).gradients(labels).items()
    ):
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_loss(name, perturbation) - compute_loss(name, -perturbation)
        ) / 2
        assert (gradient * perturbation).sum() == pytest.approx(
            central_difference, rel=1e-4
        )


def test_context_is_bidirectional_and_isolated_per_page():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 5])
    weights = initialize_weights(4, 8, rng)
    inputs = rng.normal(size=(8, 4))
    baseline = ForwardPass(weights, inputs, lengths).log_odds
    inputs[5] += 3
    changed = ForwardPass(weights, inputs, lengths).log_odds != baseline
    assert changed.tolist() == [False] * 3 + [True] * 5


def test_reloaded_model_extracts_article_from_handwritten_layouts(spark, model, folder):
    model.save(folder)
    pages = create_small_table(
        spark,
        [(page_id, "u", page) for page_id, page in enumerate(LAYOUTS)],
        PAGE_SCHEMA,
    )
    actual = rows(MainTextExtractor.load(folder).transform(pages))
    assert [row[2].split("\n\n") for row in actual] == [ARTICLE] * len(LAYOUTS)


def test_held_out_layouts_are_labelled_accurately(model):
    page_generator = SyntheticPageGenerator(ARTICLE * 9, seed=1)
    pages, labels = zip(*(page_generator.page() for _ in range(200)))
    log_odds = ForwardPass(
        model.weights, build_block_features(pages), np.array(list(map(len, pages)))
    ).log_odds
    assert ((log_odds > 0) == np.concatenate(labels)).mean() > 0.98


def test_returns_one_row_per_edge_case_page(spark, model):
    long_page = f"<nav>{LINKS}</nav><article>{BODY * 3000}</article>"
    records = [
        (1, "u", long_page),
        (2, None, ""),
        (2, None, ""),
        (3, "u", f"<nav>{LINKS}</nav>"),
    ]
    pages = create_small_table(
        spark, [*records, (None, "u", None)], PAGE_SCHEMA
    ).selectExpr("*", "1 AS text")
    texts = [row[2] for row in rows(model.transform(pages.repartition(3)))]
    assert texts == ["\n\n".join(ARTICLE * 3000), "", "", "", ""]
