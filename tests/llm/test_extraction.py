import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gamekin.llm import jobs
from gamekin.llm.boosting import fit_boosted_trees
from gamekin.llm.dom import parse_page
from gamekin.llm.dom_features import extract_node_features
from gamekin.llm.extraction import (
    select_content_blocks,
    extract_main_text,
    fit_extractor,
    extract_text_batch,
)
from gamekin.llm.layouts import SyntheticPageGenerator
from gamekin.sources.catalogue import read_source
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import assert_same_rows

# The pages and their reader comments are synthetic test data.
A, B, C, D = (f"{random_text(20, n)}, {random_text(20, -n)}." for n in range(1, 5))
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href=/c>Help</a></ul>'
STORY = f"<h1>Big news</h1><p>{A}</p><p>Yes.</p><p>{B}</p>"
LAYOUTS = [
    f"<nav>{MENU}</nav><div class=ad>{C}</div><article>{STORY}</article><footer>{D}</footer>",
    f"<header><h1>Daily</h1>{MENU}</header><main>{STORY}</main><aside><p>{C}</p><p>{D}</p></aside>",
    f'<div id="header">{MENU}</div><div class="post-body">{STORY}</div><div id="comments">'
    f'<h2>2 comments</h2><div class="comment"><p>{C} {D}</p></div><div><p>{D} {C}</p></div></div>',
    f"<div>{MENU}</div><div>{STORY}</div><div>&copy; 2024 Daily</div>",
    f'<div class="cookie-banner"><p>{C}</p><button>OK</button></div><main><article><header><h1>Big'
    f' news</h1></header><p>{A}</p><div class="advert">{D}</div><p>Yes.</p><aside>{C}</aside><p>{B}'
    f'</p><footer>Filed under news</footer><section class="comments"><article><p>{D}</p></article>'
    "</section></article><form><label>Your address</label><input></form></main>",
    f'<body class="has-sidebar"><form><div class="content">{STORY}</div><div class="sidebar">'
    f"<p>{C}</p></div></form></body>",
    f"<table><tr><td class=menu>{MENU}<td>{STORY}</table><div class=footer>{C}</div>",
    f"<nav>{MENU}</nav>{STORY}<footer><p>{C}</p></footer>",
    f"<div>{C}</div><main><article>{STORY}</article></main><div><p>{C}</p><p>{D}</p></div>",
    f"<div>{MENU}</div><div>{STORY}</div><div>{f'<div><b>Kim</b><p>{C} {D}</p></div>' * 3}</div>",
]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


@pytest.fixture(scope="module")
def forest(spark):
    return fit_extractor(pages(spark, []))


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_hand_written_layouts(forest, page):
    assert extract_text_batch([page], forest) == [f"Big news\n\n{A}\n\nYes.\n\n{B}"]


def test_extracts_exact_text_from_most_held_out_synthetic_pages(forest):
    generators = [SyntheticPageGenerator(seed) for seed in range(10_000, 10_400)]
    texts = extract_text_batch([gen.page() for gen in generators], forest)
    assert (
        np.mean(
            [
                text == "\n\n".join(gen.article_blocks)
                for text, gen in zip(texts, generators)
            ]
        )
        > 0.9
    )


def test_parser_repairs_malformed_html_and_decodes_entities():
    page = (
        '<title>t</title><script>var p = "</p>";</script><p> a &amp;\n<b>b</b>c<br>&#233;<!-- x -->'
        "<p>d</i></div><span hidden>no</span><![odd]><ul><li>e<li>f<style>p {}</style></ul>g &am"
    )
    assert [node.text for node in parse_page(page) if node.text] == [
        "a & bc é",
        *"def",
        "g &am",
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <div> </div> <li> <a <svg> <![ <!-- < > &# x".split())
    )
)
def test_arbitrary_markup_parses_to_valid_tree_with_finite_features(fragments):
    nodes = parse_page("".join(fragments))
    assert all(
        n.parent < i < n.end <= nodes[n.parent].end for i, n in enumerate(nodes) if i
    )
    assert np.isfinite(extract_node_features([nodes])).all()


def test_block_selection_excludes_descendants_of_dropped_elements():
    nodes = parse_page("<div>a<hr>b</div><div>c<hr>d</div>")
    assert list(select_content_blocks(nodes, [1, -9, 2, 2, 1, 3, -1])) == ["c"]
    assert list(select_content_blocks(nodes, [1, -3, 2, 2, 5, -2, -1])) == [
        "a",
        "b",
        "d",
    ]


def test_boosting_learns_feature_interaction():
    samples = np.random.default_rng(0).random((3_000, 4))
    labels = (samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)
    log_odds = fit_boosted_trees(samples[:2_000], labels[:2_000]).log_odds(
        samples[2_000:]
    )
    assert ((log_odds > 0) == labels[2_000:]).mean() > 0.96


def test_learns_site_specific_layout_from_gold_labels(spark):
    rows = [
        (f"<p>{random_text(30, n)}</p><footer>{random_text(9, n)}", random_text(9, n))
        for n in range(40)
    ]
    site_model = fit_extractor(
        spark.createDataFrame(rows, ["html", "gold"]), "gold", layout_pages=0
    )
    assert extract_text_batch(
        [f"<p>{A}</p><footer>{random_text(9, 99)}</footer>"], site_model
    ) == [random_text(9, 99)]


def test_handles_edge_case_rows(spark, forest):
    blocks = [random_text(25, n) for n in range(3_000)]
    long_page = f"{'<div>' * 3_000}<article><p>{'<p>'.join(blocks)}"
    rows = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", long_page),
        (4, "u", f"<nav>{MENU}</nav>"),
    ]
    rows += [(None, "u", "<article><p>é😀</p></article>")] * 2
    texts = ["", "", "\n\n".join(blocks), "", "é😀", "é😀"]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert_same_rows(
        extract_main_text(with_clashing_columns(pages(spark, rows)), forest), expected
    )
    assert extract_main_text(pages(spark, []), forest).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, block_texts))

    source_rows = read_source(spark, sample_dir, "pages").collect()
    texts = jobs.page_texts(spark, sample_dir).select("page_id", "text")
    assert_same_rows(
        texts, [(row.page_id, extract_article(row.html)) for row in source_rows]
    )
