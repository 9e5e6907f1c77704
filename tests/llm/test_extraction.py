"""Tests for the tree model and main text extraction from HTML."""

import random
from itertools import product

import numpy as np
import pytest

from practice_marts.llm.extraction import (
    UNTRAINED_MODEL,
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from practice_marts.llm.tree_model import Forest, ObservedForest, TreeModel
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_sorted,
    generate_sentence,
    table,
    add_conflicting_columns,
)

PARENTS = [-1, 0, 1, 1, 0, 4, -1, 6]
DEPTHS = [0, 1, 2, 2, 1, 2, 0, 1]

HTML_TEMPLATE = """<!DOCTYPE html><html><head><title>{0}</title><style>p {{}}</style>
<script>document.write("</p>{1}")</script></head><body class="has-sidebar">
<header><h1>{2}</h1></header><nav><ul><li><a href="/">{3}</a><li><a href="/b">{4}</a></ul></nav>
<div id="cookieNotice">{5}</div><main><article>{article}<div class="ad-slot">{6}</div>
<form><label>{7}</label><button>{8}</button></form>
<section class="comments"><article><p>{9}</p><p>{10}</p></article></section></article></main>
<aside><article><p>{11}</p></article></aside><footer>&copy; {12}</footer></body></html>"""

# No markup cues, and the main content is a list of short items, which the priors do not favour.
UNMARKED = """<body><div><a href="/">{0}</a></div><div><ul>{article}</ul></div>
<div><p>{1} {2} {3}</p><p>{4} {5} {6}</p></div></body>"""


def page(rng, template, tag="p", words=40) -> tuple[str, str]:
    blocks = [
        generate_sentence(rng, rng.randint(1, words)) for _ in range(rng.randint(2, 8))
    ]
    article = "".join(f"<{tag}>{block}</{tag}>" for block in blocks)
    boilerplate = [generate_sentence(rng, rng.randint(2, 40)) for _ in range(13)]
    return template.format(*boilerplate, article=article), "\n".join(blocks)


def pages(spark, html):
    return table(spark, "page_id long, html string", enumerate(html))


def texts(spark, html, model) -> list[str]:
    rows = collect_sorted(extract_main_text(pages(spark, html), model), "page_id")
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    return [row["text"] for row in rows]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return train_extractor(
        label_by_markup(pages(spark, [page(rng, HTML_TEMPLATE)[0] for _ in range(60)]))
    )


@pytest.fixture
def small():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 5, (8, 2))
    edges = rng.integers(0, 3, 8)
    observed = ObservedForest(Forest.of(PARENTS, DEPTHS), features, edges)
    return TreeModel(rng.normal(size=5), rng.normal(size=(3, 2))), observed


def compute_labelling_probabilities(model, observed) -> dict[tuple, float]:
    """Return the probability of every possible node labelling."""

    def compute_potential(labels):
        log_potential = np.dot(labels, model.weights[observed.features].sum(axis=1))
        for node, parent in enumerate(PARENTS):
            if parent >= 0 and labels[node] != labels[parent]:
                log_potential += model.disagreement[
                    observed.edges[node], labels[parent]
                ]
        return np.exp(log_potential)

    potentials = {
        labels: compute_potential(labels)
        for labels in product((0, 1), repeat=len(PARENTS))
    }
    return {
        labels: potential / sum(potentials.values())
        for labels, potential in potentials.items()
    }


def test_marginals_match_sum_over_all_labellings(small):
    expected = sum(
        np.multiply(*labels_and_prob)
        for labels_and_prob in compute_labelling_probabilities(*small).items()
    )
    assert small[0].marginals(small[1]) == pytest.approx(expected)


def test_gradient_matches_finite_differences(small):
    model, observed = small
    labels = (1, 0, 1, 0, 1, 1, 0, 1)
    model_params = np.append(model.weights, model.disagreement)

    def log_likelihood(params):
        return np.log(
            compute_labelling_probabilities(
                TreeModel(params[:5], params[5:].reshape(3, 2)), observed
            )[labels]
        )

    steps = 1e-5 * np.eye(11)
    differences = [
        log_likelihood(model_params + step) - log_likelihood(model_params - step)
        for step in steps
    ]
    gradient = model.gradient(observed, np.array(labels, float))
    assert gradient == pytest.approx(np.array(differences) / 2e-5, abs=1e-6)


def test_extracts_full_article_without_boilerplate_from_held_out_pages(spark, model):
    rng = random.Random(2)
    html, expected = zip(*(page(rng, HTML_TEMPLATE) for _ in range(100)))
    assert texts(spark, html, model) == list(expected)


def test_learns_layout_without_markup_cues_from_labelled_pages(spark):
    rng = random.Random(3)
    labelled_pages = [page(rng, UNMARKED, "li", words=4) for _ in range(160)]
    rows = [
        *labelled_pages[:60],
        labelled_pages[0],
        (None, "text"),
        ("<p>unlabelled", None),
    ]
    trained_model = train_extractor(
        table(spark, "html string, main_text string", rows), max_pages=50
    )
    html, expected = zip(*labelled_pages[60:])

    def accuracy(model):
        return np.mean(np.array(texts(spark, html, model)) == np.array(expected))

    assert accuracy(UNTRAINED_MODEL) < 0.2 and accuracy(trained_model) > 0.95


def test_decodes_entities_and_handles_markup_edge_cases(spark, model):
    cases = {
        "<article><h1> A &amp;\n B&#33; </h1><p>x<b>y<br>z&nbsp;😀<p>&lt;i&gt;": (
            "A & B!\nxy z 😀\n<i>"
        ),
        "<ARTICLE>one<div>two</div>three</span></div><!-- <p>no --></ARTICLE>": "one\ntwo\nthree",
        "<article><header><h1>Title</h1></header><p><a href=/>A link</a>": "Title\nA link",
        "<article><p>Shown<span hidden> not</span>.<p style='display: none'>No": "Shown.",
        "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><![if x]><![ ]>": "a\nb\nc\nd",
        "<form><nav>Menu</nav><article><p>All in one form.</article></form>": "All in one form.",
        "<div id=menu>Home</div><div class=post-content><p>The story.</div>": "The story.",
        "<nav><a href=/>Only a menu</a></nav><script>never closed": "",
        "<article></article><footer>Only a footer is left on this page.</footer>": "",
        "Plain text is a page too, and all of it is content.": (
            "Plain text is a page too, and all of it is content."
        ),
        " \n": "",
        "": "",
        None: "",
    }
    assert texts(spark, cases, model) == list(cases.values())


def test_long_and_deeply_nested_pages_are_not_truncated(spark, model):
    lines = [f"Line {number}." for number in range(30_000)]
    html = [
        "<article><p>" + "<p>".join(lines),
        "<article>" + "<div>" * 5000 + "Deep down.",
    ]
    assert texts(spark, html, model) == ["\n".join(lines), "Deep down."]


def test_handles_duplicate_rows_empty_input_and_conflicting_columns(spark, model):
    assert train_extractor(label_by_markup(pages(spark, []))) is UNTRAINED_MODEL
    assert texts(spark, [], model) == []
    pages_df = add_conflicting_columns(
        pages(spark, ["<main>Text.</main>"]), "text", "main_text"
    )
    extracted_df = extract_main_text(
        pages_df.union(pages_df), train_extractor(label_by_markup(pages_df))
    )
    assert_conflicting_columns_preserved(extracted_df)
    assert [row.text for row in extracted_df.collect()] == ["Text."] * 2
