"""Parse an HTML page into a tree of block-level elements with text blocks as leaves."""

import re
from collections import Counter
from html.parser import HTMLParser

# Node kinds and the block-level tags that map to each.
TAGS_BY_KIND = {
    "text": "",
    "page": "html body",
    "article": "article",
    "main": "main",
    "furniture": "nav aside footer menu dialog",
    "header": "header",
    "form": "form fieldset legend",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "paragraph": "p",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "inset": "blockquote pre figure figcaption details summary",
    "box": "div section center address",
}
# Semantic hints and the keywords in an element's class, id or role that trigger them.
HINT_KEYWORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "clutter": """ad ads adsense advert advertisement advertising alert banner breadcrumb
        breadcrumbs complementary consent contentinfo cookie cookies copyright disclaimer foot
        footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice pager
        pagination paywall popular popup promo recommended related search share sharing side
        sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar trending
        widget""",
    "top": "head header top",
    "discussion": "comment comments discussion disqus feedback replies reply responses",
}

_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(TAGS_BY_KIND.values()) for tag in tags.split()
}
_HINT_BIT_BY_KEYWORD = {
    word: 1 << bit
    for bit, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}
# Elements with no readable text content, and void elements, which have no end tag.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node:
    """An element or text block whose subtree spans from its own index to `end` (exclusive)."""

    __slots__ = "parent", "end", "kind", "marks", "text", "link_chars", "n_tags"

    def __init__(self, parent: int, end: int, kind: int = 0, marks: int = 0) -> None:
        self.parent = parent
        self.end = end
        self.kind = kind
        self.marks = marks
        self.text, self.link_chars, self.n_tags = "", 0, 0


def parse_page(html: str) -> list[Node]:
    """Parse a page into nodes in document order. Node 0 is the root and is its own parent.

    Malformed HTML is repaired where it affects block structure: unclosed paragraphs, list items and
    cells close when the next one starts, unmatched end tags are ignored, and any remaining open
    elements close at the end of the page.
    """
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(0, 1, _KIND_BY_TAG["html"])]
        self._open, self._n_open = [("", 0)], Counter()
        self._parts = []
        self._link_chars = 0
        self._n_tags = 0
        self._in_link = False
        # The tag of the element being skipped, and the counts of open tags in its subtree.
        self._unread, self._unread_open = None, Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unread:
            self._unread_open[tag] += 1
        elif tag in _VOID_TAGS:
            if tag == "hr":
                self._end_text()
            elif tag == "br":
                self._parts.append(" ")
        elif tag in _SKIPPED_TAGS or (
            attrs and tag not in ("html", "body") and _is_hidden(attrs)
        ):
            self._unread, self._unread_open = tag, Counter([tag])
        elif tag in _KIND_BY_TAG:
            self._end_text()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_element()
            self.nodes.append(
                Node(self._open[-1][1], 0, _KIND_BY_TAG[tag], _get_hint_bitmask(attrs))
            )
            self._open.append((tag, len(self.nodes) - 1))
            self._n_open[tag] += 1
        else:
            self._n_tags += 1
            if tag == "a":
                self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unread and self._unread_open[tag]:
            self._unread_open[tag] -= 1
            if not self._unread_open[self._unread]:
                self._unread = None
        elif self._n_open.get(tag):
            self._unread = None
            self._end_text()
            while self._end_element() != tag:
                pass
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._parts.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class fails on unknown ones."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        super().close()
        self._end_text()
        while self._open:
            self._end_element()

    def _end_text(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block = Node(self._open[-1][1], len(self.nodes) + 1)
            block.text, block.n_tags = text, self._n_tags
            block.link_chars = min(self._link_chars, len(text))
            self.nodes.append(block)
        self._parts, self._link_chars, self._n_tags = [], 0, 0

    def _end_element(self) -> str:
        tag, node_index = self._open.pop()
        self.nodes[node_index].end = len(self.nodes)
        self._n_open[tag] -= 1
        return tag


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    attrs_by_name = dict(attrs)
    return "hidden" in attrs_by_name or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs_by_name.get("style") or "")
    )


def _get_hint_bitmask(attrs: list[tuple[str, str | None]]) -> int:
    hint_text = " ".join(
        value for name, value in attrs if value and name in _HINT_ATTRIBUTES
    )
    return sum(
        {
            _HINT_BIT_BY_KEYWORD.get(token.lower(), 0)
            for token in _NAME_TOKEN_PATTERN.findall(hint_text)
        }
    )
