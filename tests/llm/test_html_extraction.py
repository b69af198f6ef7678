"""Tests for HTML block parsing, BiLSTM gradients and article extraction from synthetic pages unseen in training."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landweave.llm.html_blocks import parse_page
from landweave.llm.html_extraction import fit_block_labeller
from landweave.llm.lstm import BiLstm
from landweave.llm.queries import read_corpus_table
from tests.llm.corpus import to_multiset, prose, table, with_clashing_columns

SCHEMA = "page_id long, url string, html string"
LINKS = "<ul>" + "<li><a href='/'>[1]</a></li>" * 4 + "</ul>"
# Placeholders: {n} is an article block of n words, and [n] is n words of boilerplate.
PAGE_TEMPLATES = {
    "semantic": f"""<header><a href='/'>[2]</a><p>[6]</p><nav>{LINKS}</nav></header><div role='dialog'><p>[25]</p></div>
        <main><article><h1>{{6}}</h1><p>{{60}}</p><p>{{1}}</p><aside><p>[30]</p></aside><h2>{{4}}</h2><p>{{45}}</p>
        <ul><li>{{5}}<li>{{7}}</ul><blockquote>{{20}}</blockquote></article>
        <section id='comments'><h2>[1]</h2><article><b>[1]</b><p>[150]</p></article>
        <article><p>[40]</p></article></section>
        </main><form><label>[5]</label><button>[1]</button></form><footer><p>[20]</p></footer>""",
    "class names": f"""<div id='topNav'>{LINKS}</div><div class='cookie-bar'>[30]</div><div class='page has-sidebar'>
        <div class='post'><h1>{{5}}</h1><div class='entry-content'><p>{{50}}</p>
        <div class='ad-slot'>[20]</div><p>{{70}}</p><p>{{9}}</p></div></div>
        <div class='comment-list'><div class='c'><p>[60]</p></div><div class='c'><p>[90]</p></div></div>
        <div class='sidebar'><h3>[2]</h3><p>[40]</p>{LINKS}</div></div><div id='footer'>[15]</div>""",
    "no hints": f"""<div class='x1'>{LINKS}</div><div class='x2'><p>[25]</p><button>[1]</button></div><div class='x3'>
        <div class='x4'><h1>{{7}}</h1><p>{{40}}</p><p>{{3}}</p><p>{{80}}</p><p>{{30}}</p></div>
        <div class='x5'><h3>[1]</h3><div><b>[1]</b><p>[40]</p></div><div><b>[1]</b><p>[55]</p></div></div></div>
        <div class='x6'><h3>[2]</h3>{LINKS}<p>[25]</p></div><div class='x7'>[18]</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>{{5}}</h1><p>{{50}}<p>{{35}}<p>{{60}}<td><a href='/'>[6]</a>
        <tr><td colspan=3>[10]</table>""",
    "modifiers": f"""<div class='page with-sidebar'><nav>{LINKS}</nav><article class='post has-comments tag-social'>
        <header><h1>{{6}}</h1></header><div class='entry-content'><p>{{40}}</p><p>{{25}}</p></div><footer>[6]</footer>
        </article><div class='sidebar'><p>[35]</p></div></div>""",
    "split body": f"""<nav>{LINKS}</nav><div class='story'><h1>{{6}}</h1><div><p>{{50}}</p><p>{{30}}</p></div>
        <div class='advert'><p>[14]</p></div><div><p>{{20}}</p></div></div><footer>[9]</footer>""",
}


def render_page(template: str, seed: int) -> tuple[str, str]:
    """Fill the template with generated text and return the page HTML and its expected article text."""
    article_blocks = []

    def fill_placeholder(match: re.Match) -> str:
        text = prose(seed + match.start(), int(match[2])) + "." * (int(match[2]) > 7)
        article_blocks.extend([text] * (match[1] == "{"))
        return text

    body = re.sub(r"([{\[])(\d+)[}\]]", fill_placeholder, template)
    return (
        f"<html><head><title>{article_blocks[0]} - site</title></head><body>{body}</body></html>",
        "\n".join(article_blocks),
    )


@pytest.fixture(scope="module")
def labeller(spark, corpus_dir):
    return fit_block_labeller(
        read_corpus_table(spark, corpus_dir, "pages").where("page_id % 2 = 0")
    )


@pytest.mark.parametrize("design", PAGE_TEMPLATES)
def test_extracts_articles_from_unseen_templates(labeller, design):
    pages, articles = zip(
        *(render_page(PAGE_TEMPLATES[design], 10_000 * seed) for seed in range(20))
    )
    assert (
        tuple(map("\n".join, labeller.articles(list(map(parse_page, pages)))))
        == articles
    )


def test_extracts_articles_from_held_out_pages(spark, corpus_dir, labeller):
    pages_df = read_corpus_table(spark, corpus_dir, "pages").where("page_id % 2 = 1")
    expected = set()
    for page in pages_df.collect():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.add((page.page_id, "\n".join(blocks)))
    assert (
        set(to_multiset(labeller.extract(pages_df).select("page_id", "text")))
        == expected
    )


def test_extract_handles_edge_case_pages(spark, labeller):
    lines = [prose(seed, 20) + "." for seed in range(5000)]
    long_page = (3, "u", "<nav><a>x</a></nav><article><p>" + "<p>".join(lines))
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<div>" * 20_000 + "<script>x</script>"),
        long_page,
        long_page,
    ]
    extracted_df = labeller.extract(
        with_clashing_columns(table(spark, rows, SCHEMA))
    ).select("page_id", "text")
    assert to_multiset(extracted_df) == Counter(
        [(None, ""), (1, ""), (2, ""), *[(3, "\n".join(lines))] * 2]
    )


def test_empty_table(spark):
    pages_df = table(spark, [], SCHEMA)
    assert fit_block_labeller(pages_df, layouts=20, steps=3).extract(pages_df).isEmpty()


def test_parser_decodes_entities_and_tolerates_malformed_html():
    page = parse_page(
        """<title>T &amp; t</title><style>p{}</style><script>var t="</p>";</script><!-- <p>no</p> --><![if x]>
        <p> a&lt;b&gt; <b>b<i>o</i>ld\n\t&#233;&copy;<p>next<br>line
        <div hidden>no</div><p style="display: none">no</p></i>tail"""
    )
    assert (page.title, [block.text for block in page.blocks]) == (
        "T & t",
        ["a<b> bold é©", "next", "line", "tail"],
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *'<>/&#;![-=" x',
                *"<p> </p> <td> <div </div> <a> <title> &#".split(),
                "9" * 5000,
            ]
        )
    )
)
def test_any_string_can_be_labelled(labeller, fragments):
    assert all(
        block == block.strip() != ""
        for block in labeller.articles([parse_page("".join(fragments))])[0]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(5, hidden=3, dtype=np.float64)
    features = rng.normal(size=(8, 5))
    lengths = np.array([3, 0, 4, 1])
    labels = np.array([1, 0, np.nan, 1, 1, 0, 0, 1])

    def compute_loss() -> float:
        probabilities = network.predict(features, lengths)
        return -np.nansum(
            labels * np.log(probabilities) + (1 - labels) * np.log(1 - probabilities)
        )

    for name, gradient in network.gradients(features, lengths, labels).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-13
        ), name


def test_context_is_bidirectional_and_does_not_leak_between_sequences():
    network = BiLstm(2, hidden=4, dtype=np.float64)
    lengths = np.array([5, 3])
    baseline = np.zeros((8, 2))
    perturbed = np.zeros((8, 2))
    perturbed[2] = 5
    assert (
        network.predict(baseline, lengths) != network.predict(perturbed, lengths)
    ).tolist() == [True] * 5 + [False] * 3
