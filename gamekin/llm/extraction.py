"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log odds that each element and text block contains main text. A pass over the
DOM tree then finds the most likely selection under two constraints: no node is kept under a dropped
element, and every kept element has a kept child. Extraction is a scan with no shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from gamekin.llm.boosting import BoostedTrees, fit_boosted_trees
from gamekin.llm.documents import bounded_sample
from gamekin.llm.dom import Node, parse_page
from gamekin.llm.dom_features import get_semantic_article_blocks, extract_node_features
from gamekin.llm.layouts import SyntheticPageGenerator
from gamekin.llm.words import CHUNK_BYTES, pieces

# Size limits for the training sample of pages.
MAX_PAGES = 300
MAX_BYTES = 8 << 20
N_SYNTHETIC_PAGES = 1_200
BLOCK_SEPARATOR = "\n\n"


def fit_extractor(
    pages: DataFrame,
    label_col: str | None = None,
    max_pages: int = MAX_PAGES,
    max_bytes: int = MAX_BYTES,
    layout_pages: int = N_SYNTHETIC_PAGES,
) -> BoostedTrees:
    """Fit the model on a sample of `pages` plus `layout_pages` synthetic pages in common layouts.

    The sample is limited to `max_pages` complete pages and `max_bytes` in total. `label_col` names
    the column with the ground-truth main text. An unlabelled page is used only if its semantic
    markup identifies the article unambiguously.
    """
    ground_truth = col(label_col) if label_col else lit(None).cast("string")
    candidates = pages.select(_html_or_empty(), ground_truth.alias("answer"))
    examples = []
    for row in bounded_sample(
        candidates, pages.count(), "html", max_pages, max_bytes
    ).collect():
        nodes = parse_page(row.html)
        if row.answer is not None:
            examples.append((nodes, set(row.answer.split(BLOCK_SEPARATOR))))
        elif (blocks := get_semantic_article_blocks(nodes)) is not None:
            examples.append((nodes, blocks))
    for generator in map(SyntheticPageGenerator, range(layout_pages)):
        examples.append((parse_page(generator.page()), set(generator.article_blocks)))
    if not examples:
        raise ValueError("There is no page with a known main text to learn from")
    labels = np.concatenate([_label_nodes(nodes, blocks) for nodes, blocks in examples])
    return fit_boosted_trees(
        extract_node_features([nodes for nodes, _ in examples]), labels
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Extract main text from each row's full `html`; return `page_id`, `url`, `text` and `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Pages that are null, empty or have no article produce an
    empty string. Null ids and URLs pass through, duplicate rows are preserved, other columns are
    ignored, and empty input produces an empty result.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, "html", CHUNK_BYTES // 2):
            texts = pa.array(
                extract_text_batch(chunk["html"].to_pylist(), model), pa.string()
            )
            chunk = chunk.drop_columns("html").append_column("text", texts)
            yield chunk.append_column("n_chars", pc.utf8_length(texts).cast(pa.int64()))

    input_cols = (
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        _html_or_empty(),
    )
    return pages.select(*input_cols).mapInArrow(
        extract_partition, "page_id bigint, url string, text string, n_chars bigint"
    )


def extract_text_batch(html_pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page, scoring all nodes in a single batch."""
    pages = [parse_page(html) for html in html_pages]
    log_odds = iter(model.log_odds(extract_node_features(pages)).tolist())
    return [
        BLOCK_SEPARATOR.join(
            select_content_blocks(nodes, [next(log_odds) for _ in nodes])
        )
        for nodes in pages
    ]


def select_content_blocks(
    nodes: list[Node], log_odds: Sequence[float]
) -> Iterator[str]:
    """Yield the text blocks of the valid node selection that maximizes the sum of `log_odds`.

    A bottom-up pass scores each node as its own log odds plus its children's positive scores, or
    its best child's score if none is positive. A top-down pass keeps those children of kept nodes.
    """
    scores = list(log_odds)
    child_gains = [0.0] * len(nodes)
    best_child = [None] * len(nodes)
    for index in reversed(range(len(nodes))):
        node = nodes[index]
        if best_child[index] is not None:
            scores[index] += child_gains[index] or scores[best_child[index]]
        elif not node.text:
            scores[index] = -np.inf
        if index:
            child_gains[node.parent] += max(scores[index], 0.0)
            if (
                best_child[node.parent] is None
                or scores[index] >= scores[best_child[node.parent]]
            ):
                best_child[node.parent] = index

    is_selected = [scores[0] > 0]
    for index, node in enumerate(nodes[1:], 1):
        is_selected.append(
            is_selected[node.parent]
            and (scores[index] > 0 or best_child[node.parent] == index)
        )
        if is_selected[index] and node.text:
            yield node.text


def _html_or_empty() -> Column:
    return coalesce(col("html"), lit("")).alias("html")


def _label_nodes(nodes: list[Node], blocks: set[str]) -> np.ndarray:
    """Label each node True if its subtree contains any of `blocks`."""
    cumulative_matches = np.cumsum(
        [0, *(bool(node.text) and node.text in blocks for node in nodes)]
    )
    return cumulative_matches[[node.end for node in nodes]] > cumulative_matches[:-1]
