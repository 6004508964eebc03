"""Test HTML block parsing and article extraction on layouts the labeller was not trained on.

All pages built in these tests are synthetic.
"""

import html
import random
import re

import numpy as np
import pytest

from jamcast.llm import html_extraction, queries
from jamcast.llm.kernels import lstm
from jamcast.llm.kernels.blocks import parse_blocks
from jamcast.llm.tables import read_corpus
from tests.llm.samples import random_text
from tests.support import count_shuffles, frame, collect_sorted_rows

PAGES_SCHEMA = "page_id long, html string"

SEMANTIC_HTML_TEMPLATE = """<!DOCTYPE html><html><head><title>{short}</title><style>p{{color:red}}</style></head>
<body class="has-sidebar"><div id="cookie-notice">{short} <button>OK</button></div>
<header><h1><a href="/">{word}</a></h1><nav><ul>{links}</ul></nav></header><main><article><header>
<h1>{title}</h1></header>{start}<div class="ad-slot">{short}</div><script>a="</p>"</script>{rest}
<footer>{short}</footer></article><section id="comments"><article><p>{long}</p></article></section>
</main><aside><p>{long}</p></aside><form><label>{word}</label></form><footer>{short}</footer>"""
DIV_HTML_TEMPLATE = """<form><div id="page"><div id="header">{short}</div><div class="topMenu">{links}</div>
<div class="sidebar"><p>{long}</p></div>
<div class="post-content"><h1>{title}</h1>{start}{rest}</div>
<div class="comment"><div class="content">{short}</div></div><div id="footer">{short}</div></div>"""
NON_SEMANTIC_LAYOUT = """<body><div><ul>{links}</ul></div><div><h1>{title}</h1>{start}{rest}</div>
<div><h3>{word}</h3><ul>{links}</ul></div><div>{short}</div></body>"""
TABLE_LAYOUT = """<table><tr><td colspan=3>{word}<tr><td><ul>{links}</ul><td><h1>{title}</h1>{start}{rest}
<td>{short}<tr><td colspan=3>&copy; {short}</table>"""


def generate_page_and_article(rng, layout):
    title = random_text(rng, 6)
    paragraphs = [random_text(rng, rng.randint(150, 250)) for _ in range(5)]
    page = layout.format(
        title=title,
        start=f"<p>{paragraphs[0]}",
        rest="".join(f"<p>\n  {paragraph}</p>" for paragraph in paragraphs[1:]),
        links="".join(f'<li><a href="/x">{random_text(rng, 1)}</a>' for _ in range(5)),
        word=random_text(rng, 1),
        short=random_text(rng, 12),
        long=random_text(rng, 70),
    )
    return page, " ".join([title, *paragraphs])


@pytest.fixture(scope="module")
def labeller(spark):
    return html_extraction.fit_block_labeller(frame(spark, PAGES_SCHEMA, []))


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a<b>b</b> <i>c</i><br>d\n\te</p>f", ["ab c d e", "f"]),
        ("<P>&amp;lt; &copy &#x41;&#66; &nope; 1 < 2", ["&lt; © AB &nope; 1 < 2"]),
        ('<a title="x > y">a</a><!-- <p>no --><script>"</p>"</script>b', ["ab"]),
        ("</div><ul><li>a<li>b</ul></p>c<script>never closed", ["a", "b", "c"]),
        ("<div>" * 50_000 + "deep<p title='", ["deep"]),
        ("<!DOCTYPE html><?xml?><title>t</title>", []),
    ],
    ids=range(6),
)
def test_parses_markup_into_blocks(page, blocks):
    assert parse_blocks([page]).texts.to_pylist() == blocks


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = lstm.Network(
        *(array.astype(float) for array in lstm.init_network(5, rng))
    )
    vectors = rng.normal(size=(9, 5))
    offsets = np.array([0, 3, 3, 8, 9])
    labels = rng.random(9) < 0.5
    weights = rng.random(9)

    def loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        probs = perturbed.probabilities(vectors, offsets)
        return -weights @ np.log(np.where(labels, probs, 1 - probs))

    for name, gradient in (
        network.gradient(vectors, offsets, labels, weights)._asdict().items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        central_diff = (loss(name, delta) - loss(name, -delta)) / 2
        assert np.vdot(gradient, delta) == pytest.approx(central_diff, rel=1e-4)
    unbatched_probs = network.probabilities(vectors[3:8], np.array([0, 5]))
    np.testing.assert_allclose(
        network.probabilities(vectors, offsets)[3:8], unbatched_probs
    )


@pytest.mark.parametrize(
    "layout",
    [SEMANTIC_HTML_TEMPLATE, DIV_HTML_TEMPLATE, NON_SEMANTIC_LAYOUT, TABLE_LAYOUT],
    ids=["semantic", "named", "bare", "table"],
)
def test_extracts_article_from_unseen_layouts(spark, labeller, layout):
    rng = random.Random(0)
    pages, articles = zip(*(generate_page_and_article(rng, layout) for _ in range(30)))
    extracted = html_extraction.extract_main_text(
        frame(spark, PAGES_SCHEMA, enumerate(pages)), labeller
    )
    assert count_shuffles(extracted) == 0
    assert collect_sorted_rows(extracted, "page_id", "text") == list(
        enumerate(articles)
    )


def test_extraction_handles_edge_case_pages(spark, labeller):
    long_page = f"<nav>menu</nav><article>{'<p>é 😀 word.</p>' * 20_000}</article><footer>end</footer>"
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "<nav>only a menu</nav>"),
        (3, long_page),
    ]
    pages = frame(spark, PAGES_SCHEMA, rows).selectExpr(
        "*", "1 AS text", "'x' AS n_chars"
    )
    article = " ".join(["é 😀 word."] * 20_000)
    actual = collect_sorted_rows(
        html_extraction.extract_main_text(pages, labeller), "page_id", "text", "n_chars"
    )
    assert actual == [
        (None, "", 0),
        (1, "", 0),
        (1, "", 0),
        (2, "", 0),
        (3, article, len(article)),
    ]
    assert not collect_sorted_rows(
        html_extraction.extract_main_text(frame(spark, PAGES_SCHEMA, []), labeller)
    )


def test_extracts_article_from_every_page_in_corpus(spark, data_dir):
    expected = []
    for page_id, page in collect_sorted_rows(
        read_corpus(spark, data_dir, "pages"), "page_id", "html"
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        expected.append((page_id, " ".join(html.unescape(article).split())))
    assert (
        collect_sorted_rows(queries.main_texts(spark, data_dir), "page_id", "text")
        == expected
    )
