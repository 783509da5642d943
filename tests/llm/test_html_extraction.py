"""Tests for HTML main text extraction. All pages and user comments are synthetic."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.prose import generate_text
from tests.support import collect_sorted
from tillhouse.llm.chain_crf import ChainCrf, compute_marginals
from tillhouse.llm.html_blocks import leaf_blocks
from tillhouse.llm.html_extraction import (
    extract_main_text,
    generate_training_pages,
    train_extractor,
)
from tillhouse.session import small_frame

TITLE = "Salt & Stone"
FIRST = generate_text(40, 1)
SHORT = "Not so."
LAST = generate_text(35, 2)
OTHER = generate_text(20, 3)
ARTICLE_TEMPLATE = f"<h1>Salt &amp; Stone</h1><p>{FIRST}<p>{SHORT}</p>%s<p>{LAST}</p>"
LINKS = "<ul>" + '<li><a href="/x">More news</a>' * 4 + "</ul>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{OTHER}</p></header><nav>{LINKS}</nav><div id="cookieBar">{OTHER}</div>
        <main><article>{ARTICLE_TEMPLATE % f'<div class="ad-slot"><p>{OTHER}</p></div>'}<footer>{OTHER}</footer></article>
        <section id="comments">{f'<article><p>{generate_text(40, 4)}</p></article>' * 9}</section></main>
        <aside><p>{OTHER}</p></aside><form><p>{OTHER}</p><button>Go</button></form><footer>{OTHER}</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="page with-sidebar"><div class="top-menu">{LINKS}</div>
        <div class="post-body">{ARTICLE_TEMPLATE % ''}</div><div class="comment-content"><p>{OTHER}</p></div>
        <div class="widget"><h3>Also</h3><p>{OTHER}</p></div></div><div id="foot">{OTHER}</div></body>""",
    "unnamed": f"""<div class="x1">{LINKS}</div><div class="x2"><div class="x3">{ARTICLE_TEMPLATE % ''}</div>
        <div class="x4"><h3>Also</h3>{LINKS}</div></div><div class="x5">&copy; Some site</div>""",
    "table": f"<form><table><tr><td>{LINKS}<td>{ARTICLE_TEMPLATE % ''}<tr><td>&copy; Some site</table></form>",
}


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<title>t</title><script>a='</p>'</script><p>a<b>b</b>\n c<p>&lt;d&#62;&nbsp;e<!-- f -->",
            ["ab c", "<d> e"],
        ),
        (
            "<div>a<br>b<br> <br>c<hr>d<div>e</div>f</span></div>g",
            ["a b", "c", "d", "e", "f", "g"],
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<div style='DISPLAY: none'><p>f</div><p>g",
            ["ae", "g"],
        ),
        ("<![odd[ x ]]><p>1 < 2 <a href='cut", ["1 < 2"]),
        ("<p>a<!-- never <b>closed</b>", ["a"]),
        pytest.param("<div>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"], id="deep"),
        ("", []),
    ],
)
def test_leaf_blocks(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


# Synthetic examples of unusual and malformed markup.
@pytest.mark.parametrize(
    "markup",
    [
        '<script>var s="<!--";</script>',
        '<style>p::after { content: "<!--" }</style>',
        "<textarea><!--</textarea>",
        "<title>On <!-- in pages</title>",
        "<noscript><!--</noscript><iframe><!--</iframe>",
        '<img alt="<!--">',
        "<!-->",
        "<!-- note --!>",
        "<form><textarea>never closed</form>",
        '<img alt="never closed>',
    ],
)
@pytest.mark.parametrize(
    "cut_off", ["", "<!-- never <b>closed</b>", "<a href='cut", "</di"]
)
def test_drops_only_trailing_unterminated_markup(markup, cut_off):
    assert [block.text for block in leaf_blocks(f"{markup}<p>a</p><p>b{cut_off}")] == [
        "a",
        "b",
    ]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 2, 6)
    transitions = rng.normal(0, 2, (2, 2))
    paths = np.array(list(product((0, 1), repeat=6)))
    path_weights = np.exp(
        [
            scores @ path + sum(transitions[pair] for pair in pairwise(path))
            for path in paths
        ]
    )
    pair_counts = np.array(
        [np.bincount(2 * path[:-1] + path[1:], minlength=4) for path in paths]
    )

    node_marginals, pair_marginals = compute_marginals(
        scores, transitions, [np.array([item]) for item in range(1, 6)]
    )
    assert node_marginals == pytest.approx(path_weights @ paths / path_weights.sum())
    assert pair_marginals.ravel() == pytest.approx(
        path_weights @ pair_counts / path_weights.sum()
    )
    model = ChainCrf(
        {str(item): score for item, score in enumerate(scores.tolist())},
        transitions.tolist(),
    )
    assert (
        model.decode([[str(item)] for item in range(6)])
        == paths[path_weights.argmax()].tolist()
    )


def test_extractor_trained_on_one_layout_generalizes_to_others(spark):
    crawl = [
        (
            f"<nav>{LINKS}</nav><article><h1>Title</h1><p>{generate_text(30, n)}</p></article>",
        )
        for n in range(20)
    ]
    model = train_extractor(
        generate_training_pages(small_frame(spark, crawl, "html string"))
    )
    without_article = {"menu only": f"<nav>{LINKS}</nav>", "null": None}
    pages = small_frame(
        spark, list((LAYOUTS | without_article).items()), "name string, html string"
    )
    expected = dict.fromkeys(
        LAYOUTS, "\n\n".join([TITLE, FIRST, SHORT, LAST])
    ) | dict.fromkeys(without_article, "")
    assert dict(collect_sorted(extract_main_text(pages, model))) == expected


def test_training_labels_determine_extracted_text(spark):
    rows = [
        (
            f"<p>{generate_text(20, n)}</p><aside>note {n}</aside><p>{generate_text(20, -n)}</p>",
            f"note {n}",
        )
        for n in range(20)
    ]
    labelled_df = small_frame(spark, rows, "html string, main_text string")
    assert (
        extract_main_text(labelled_df, train_extractor(labelled_df))
        .filter("text != main_text")
        .isEmpty()
    )
