"""Vectorized feature extraction for the DOM nodes of a batch of pages.

All features are independent of vocabulary: subtree densities, kinds and semantic hints of a node
and its ancestors, depths, sibling statistics, and the node's position relative to the page's
headline and densest container.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from gamekin.llm.dom import TAGS_BY_KIND, HINT_KEYWORDS, Node
from gamekin.llm.words import counts_to_offsets, expand_group_indices

# An element containing the headline counts as a layout wrapper above this share of the page's text.
_WRAPPER_SHARE = 0.3


class _NodeArrays:
    """Columnar representation of all nodes in a batch of pages, in document order."""

    def __init__(self, pages: Sequence[list[Node]]) -> None:
        sizes = np.array([len(nodes) for nodes in pages])
        self.roots, (self.page, _) = counts_to_offsets(sizes)[
            :-1
        ], expand_group_indices(sizes)
        self.number, self.root = np.arange(sizes.sum()), self.roots[self.page]
        rows = [
            (
                n.parent,
                n.end,
                n.kind,
                n.marks,
                len(n.text),
                n.link_chars,
                n.n_tags,
                _count_punctuation(n.text),
            )
            for nodes in pages
            for n in nodes
        ]
        parent, end, self.kind, self.marks, *counts = np.array(rows).T
        self.parent, self.end = parent + self.root, end + self.root
        self.depth = self.above(np.ones(len(rows)))

        self.chars, self.link_chars, self.n_tags, self.n_stops = map(self.below, counts)
        self.n_blocks = self.below(self.of_kind("text"))
        self.link_share = _safe_ratio(self.link_chars, self.chars)
        self.page_share = _safe_ratio(self.chars, self.chars[self.root])

        # Layout wrappers, such as a page-wide form or a "has-sidebar" div, are not boilerplate.
        is_wrapper = self.below(self.of_kind("main", "headline")) > 0
        is_wrapper &= (self.page_share > _WRAPPER_SHARE) | self.of_kind(
            "article", "main"
        )
        candidate_masks = (
            self.of_kind("form"),
            self.marked("clutter"),
            self.marked("discussion"),
        )
        self.asides = [
            self.of_kind("furniture"),
            *(mask & ~is_wrapper for mask in candidate_masks),
        ]
        self.in_aside = self.above(np.any(self.asides, axis=0)) > 0
        self.is_top = self.of_kind("header") | self.marked("top")
        self.is_content = self.of_kind("article", "main") | self.marked("content")

    def of_kind(self, *kinds: str) -> np.ndarray:
        return np.isin(self.kind, [list(TAGS_BY_KIND).index(kind) for kind in kinds])

    def marked(self, hint: str) -> np.ndarray:
        return (self.marks >> list(HINT_KEYWORDS).index(hint) & 1 == 1) & ~self.of_kind(
            "page"
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including itself, that match `mask`."""
        return np.cumsum(mask - np.bincount(self.end, mask, len(mask) + 1)[:-1])

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self matching `mask`, falling back to its root."""
        ancestors = np.where(mask, self.number, self.parent)
        while (ancestors != (next_ancestors := ancestors[ancestors])).any():
            ancestors = next_ancestors
        return ancestors

    def of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parent, values * (self.number != self.root), len(values)
        )

    def best(self, values: np.ndarray) -> np.ndarray:
        """Return the argmax of `values` within each node's page, taking the first node on ties."""
        return np.lexsort((-values, self.page))[self.root]

    def holds(self, ancestor: np.ndarray, descendant: np.ndarray) -> np.ndarray:
        return (ancestor <= descendant) & (descendant < self.end[ancestor])


def extract_node_features(pages: Sequence[list[Node]]) -> np.ndarray:
    """Return a feature matrix with one row per node across all pages."""
    trees = _NodeArrays(pages)
    feature_fns = (
        _subtree_features,
        _sibling_features,
        _ancestor_features,
        _landmark_features,
    )
    return np.stack(
        [column for fn in feature_fns for column in fn(trees)], 1, dtype=np.float32
    )


def get_semantic_article_blocks(nodes: list[Node]) -> set[str] | None:
    """Return the article's text blocks if the markup identifies them unambiguously, else None.

    The page must have exactly one `article` element, containing only text, headings and paragraphs.
    """
    trees = _NodeArrays([nodes])
    is_article = trees.of_kind("article")
    in_article = trees.above(is_article) > 0
    is_prose = trees.of_kind("article", "text", "headline", "heading", "paragraph")
    if is_article.sum() != 1 or (in_article & (trees.in_aside | ~is_prose)).any():
        return None
    return {
        nodes[index].text
        for index in np.flatnonzero(in_article & trees.of_kind("text"))
    }


def _subtree_features(trees: _NodeArrays) -> Iterator[np.ndarray]:
    yield from map(trees.of_kind, TAGS_BY_KIND)
    yield from (
        trees.chars,
        trees.n_blocks,
        trees.link_share,
        trees.page_share,
        trees.depth,
    )
    yield _safe_ratio(trees.chars, trees.n_blocks)
    yield _safe_ratio(trees.chars, trees.n_tags + trees.end - trees.number)
    yield _safe_ratio(trees.n_stops, trees.chars)


def _sibling_features(trees: _NodeArrays) -> Iterator[np.ndarray]:
    parent = trees.parent
    chars = trees.chars
    link_chars = trees.link_chars
    n_siblings = trees.of_children(chars > 0)[parent]
    _, parent_kind_group = np.unique(
        parent * len(TAGS_BY_KIND) + trees.kind, return_inverse=True
    )
    yield n_siblings
    yield np.bincount(parent_kind_group)[parent_kind_group]
    yield _safe_ratio(chars, chars[parent])
    yield _safe_ratio(chars[parent] - chars, n_siblings - 1)
    yield _safe_ratio(link_chars[parent] - link_chars, chars[parent] - chars)
    yield _safe_ratio(trees.of_children(trees.of_kind("paragraph"))[parent], n_siblings)
    yield _safe_ratio(trees.number - parent - 1, trees.end[parent] - parent - 1)


def _ancestor_features(trees: _NodeArrays) -> Iterator[np.ndarray]:
    is_boilerplate = np.any([*trees.asides, trees.is_top], axis=0)
    yield from map(trees.above, [*trees.asides, trees.is_top])
    yield trees.in_aside
    yield trees.depth[trees.nearest(trees.is_content)] - trees.depth[
        trees.nearest(is_boilerplate)
    ]
    for mask in (trees.of_kind("article"), trees.of_kind("main"), trees.is_content):
        n_ancestors = trees.above(mask)
        n_descendants = trees.below(mask & ~trees.in_aside)
        yield from (
            n_ancestors,
            n_descendants,
            (n_descendants[trees.root] > 0) & (n_ancestors + n_descendants == 0),
        )


def _landmark_features(trees: _NodeArrays) -> Iterator[np.ndarray]:
    node_index, depth = trees.number, trees.depth
    prose_chars = (trees.chars - trees.link_chars) * (
        trees.of_kind("text") & ~trees.in_aside
    )
    is_container = trees.of_kind("page", "box", "form", "table") & (trees.n_blocks > 1)
    container = trees.nearest(is_container | trees.of_kind("article", "main"))
    density = np.bincount(container, prose_chars, len(node_index))
    densest = trees.best(density)
    is_headline = trees.of_kind("headline") & ~trees.in_aside
    base_score = 2 - trees.link_share + (trees.above(trees.is_top) == 0)
    headline = trees.best(
        is_headline * (base_score + 2 * trees.above(trees.is_content))
    )

    yield _safe_ratio(trees.below(prose_chars), trees.below(prose_chars)[trees.root])
    yield _safe_ratio(density[container], density[densest])
    yield from (trees.link_share[container], is_headline[headline])
    for landmark in (densest, headline):
        yield from (trees.holds(node_index, landmark), np.sign(node_index - landmark))
    for ancestor in (densest, trees.parent[densest], container[headline], headline):
        yield np.where(trees.holds(ancestor, node_index), depth - depth[ancestor], -1)


def _count_punctuation(text: str) -> int:
    return text.count(".") + text.count(",") + text.count("。")


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
