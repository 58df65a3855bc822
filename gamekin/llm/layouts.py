"""Generate synthetic training pages for the extractor, using random text in common web layouts.

Crawled pages rarely have their article labelled. These pages do, and they randomize signals that a
model must not overfit to: semantic tags, class names or plain divs, long comments under short
articles, and boilerplate within the article body.
"""

from random import Random

from gamekin.llm.dom import HINT_KEYWORDS

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_NEUTRAL_NAMES = "box col container grid inner module panel row wrapper x7".split()


class SyntheticPageGenerator:
    """Generates one random page and records its article's text blocks in `article_blocks`."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._style = self._random.choice(
            ["tags", "tags", "names", "names", "both", "bare"]
        )
        self._longest = self._random.choice(
            [15, 40, 90, 90] if self._style != "bare" else [90]
        )
        # Probability that an element outside the article omits semantic markup the article has.
        self._unmarked = self._random.choice([0, 0, 0.4, 0.9])
        self._has_headline = self._chance(0.75)
        self.article_blocks: list[str] = []

    def page(self) -> str:
        maybe, unmarked_probability, self._unmarked = self._maybe, self._unmarked, 0
        if article := maybe(0.97, self._article):
            self._unmarked = unmarked_probability
        header = (
            maybe(0.3, self._notice)
            + maybe(0.6, self._site_header)
            + maybe(0.6, self._menu)
        )
        leading_sidebar = maybe(0.3, self._sidebar)
        main_column = maybe(0.4, self._notice) + article
        main_column += (
            maybe(0.3, self._related)
            + maybe(0.4, self._comments)
            + maybe(0.2, self._form)
        )
        if self._chance(0.5):
            main_column = self._pick(
                self._box("main", "content", main_column), self._plain(main_column)
            )
        columns = leading_sidebar + main_column + maybe(0.4, self._sidebar)
        body = header + (self._plain(columns) if self._chance(0.4) else columns)
        body += (
            maybe(0.2, self._notice)
            + maybe(0.85, self._footer)
            + maybe(0.2, self._notice)
        )
        if self._chance(0.3):
            body = self._pick(
                '<div class="has-sidebar">{}', "<form>{}", "<div>{}"
            ).format(body)
        return f"<html><body>{body}</body></html>" if self._chance(0.9) else body

    def _article(self) -> str:
        level = 1 if self._has_headline else self._pick(2, 2, None)
        title = f"<h{level}>{self._kept(12)}</h{level}>" if level else ""
        if title and self._chance(0.25):
            title = self._box("header", "top", title)
        sections = [self._run() for _ in range(self._pick(1, 1, 1, 2, 3))]
        if self._chance(0.35):
            wrapper = self._pick(
                "<div>{}</div>", "<section>{}</section>", "<div id=text>{}</div>"
            )
            sections = map(wrapper.format, sections)
        body = "".join(sections) + self._maybe(0.15, self._related)
        if self._style != "bare":
            body += self._maybe(0.15, self._footer) + self._maybe(0.15, self._comments)
        elif self._chance(0.15):
            return title + body
        if self._chance(0.12):
            return self._plain(title + self._box("div", "content", body))
        return self._box(
            self._pick("article", "article", "main"), "content", title + body
        )

    def _run(self) -> str:
        """Generate paragraphs interleaved with other article elements and some boilerplate."""
        paragraph = self._pick(*["<p>{}</p>"] * 5, "<p><b>{}<br>", "<div>{}</div>")
        parts = [paragraph.format(self._kept(self._longest))]
        for _ in range(self._pick(0, 1, 2, 3, 5, 8, 14) + 2 * (self._style == "bare")):
            draw = self._random.random()
            if draw < 0.7:
                parts.append(
                    paragraph.format(self._kept(self._pick(3, *[self._longest] * 4)))
                )
            elif draw < 0.82:
                tag = self._pick("h2", "h2", "h3", "blockquote", "pre", "figcaption")
                parts.append(f"<{tag}>{self._kept(12)}</{tag}>")
            elif draw < 0.9:
                container_tag, item_prefix = self._pick(
                    ("ul", "<li>"), ("ol", "<li>"), ("table", "<tr><td>")
                )
                items = "".join(
                    item_prefix + self._kept(8) for _ in range(self._pick(2, 3, 6))
                )
                parts.append(f"<{container_tag}>{items}</{container_tag}>")
            elif self._style != "bare":
                parts.append(
                    self._pick(self._notice, self._related, self._form, self._sidebar)()
                )
        return "".join(parts)

    def _site_header(self) -> str:
        logo = self._pick(
            "<h1>{}</h1>", '<h1><a href="/">{}</a></h1>', "<div>{}</div>", "{}"
        )
        inner_html = logo.format(self._text(3)) + self._maybe(
            0.4, lambda: f"<p>{self._text(10)}</p>"
        )
        return self._box("header", "top", inner_html + self._maybe(0.6, self._menu))

    def _menu(self) -> str:
        return self._box("nav", "clutter", self._links(2))

    def _related(self) -> str:
        return self._box(
            "div", "clutter", self._maybe(0.6, self._heading) + self._links(10)
        )

    def _notice(self) -> str:
        inner_html = self._pick("{}", "{}", "<p>{}</p>").format(
            self._text(self._wordiness())
        )
        inner_html += self._maybe(0.3, self._link)
        return self._box(self._pick("div", "div", "p"), "clutter", inner_html)

    def _sidebar(self) -> str:
        def render_teaser() -> str:
            tag = self._pick("article", "div") if self._style != "bare" else "div"
            return f"<{tag}><h3>{self._link()}</h3><p>{self._text(20)}</p></{tag}>"

        def render_blurb() -> str:
            return f"{self._heading()}<p>{self._text(self._wordiness())}</p>"

        widgets = (
            self._pick(render_teaser, render_blurb, self._related)()
            for _ in range(self._pick(1, 2, 3))
        )
        return self._box("aside", "clutter", "".join(widgets))

    def _comments(self) -> str:
        author = self._pick("<b>{}</b>", '<a href="/u">{}</a>', "<h4>{}</h4>", "")
        tag = (
            self._pick("div", "div", "li", "article")
            if self._style != "bare"
            else "div"
        )
        max_words = self._pick(20, 60, 120) if self._has_headline else self._wordiness()
        posts = (
            f"<{tag}>{author.format(self._text(2))}<p>{self._text(max_words)}</p></{tag}>"
            for _ in range(self._pick(1, 2, 4, 7))
        )
        return self._box(
            "section", "discussion", self._maybe(0.7, self._heading) + "".join(posts)
        )

    def _form(self) -> str:
        return (
            f"<form><p>{self._text(25)}</p><label>{self._text(3)}</label><input></form>"
        )

    def _footer(self) -> str:
        footer_text = self._pick("{}", "<p>{}</p>").format(
            self._text(self._wordiness())
        )
        links = self._maybe(0.5, lambda: self._links(2))
        return self._box("footer", "clutter", links + footer_text)

    def _box(self, tag: str, hint: str, inner_html: str) -> str:
        """Wrap `inner_html` in an element with a semantic tag, a hint class, both or neither."""
        if self._style == "bare" or self._chance(self._unmarked):
            return self._plain(inner_html)
        if "<p>" in inner_html and tag == "p":
            tag = "div"
        is_semantic = tag not in ("div", "section", "p")
        if is_semantic and self._style == "tags":
            return f"<{tag}>{inner_html}</{tag}>"
        tag = "div" if is_semantic and self._style == "names" else tag
        return f'<{tag} class="{self._pick(*HINT_KEYWORDS[hint].split())}">{inner_html}</{tag}>'

    def _plain(self, inner_html: str) -> str:
        return f'<div class="{self._pick(*_NEUTRAL_NAMES)}">{inner_html}</div>'

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._pick(1, 3, 4, 6, 9))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _link(self, max_words: int = 5) -> str:
        return f'<a href="/a">{self._text(max_words)}</a>'

    def _heading(self) -> str:
        return f"<h3>{self._text(3)}</h3>"

    def _kept(self, max_words: int) -> str:
        """Generate and record an article text block, occasionally including a link."""
        words = self._text(max_words).split()
        self.article_blocks.append(" ".join(words))
        if len(words) > 3 and self._chance(0.2):
            n_linked = self._random.randint(1, min(len(words) - 2, 8))
            words[:n_linked] = [f'<a href="/a">{" ".join(words[:n_linked])}</a>']
        return " ".join(words)

    def _text(self, max_words: int) -> str:
        """Generate up to `max_words` words, starting with a random token to keep texts distinct."""
        suffixes = self._pick(
            ["", "", "", "", "", "", ",", "."], ["", "", "", "", "."], [""]
        )
        n_words = self._random.randint(0, max_words - 1)
        parts = [
            self._random.choices(choices, k=n_words)
            for choices in (*[_SYLLABLES] * 2, suffixes)
        ]
        return " ".join(
            [f"{self._random.getrandbits(24):x}", *map("".join, zip(*parts))]
        )

    def _wordiness(self) -> int:
        """Pick a word limit for boilerplate, which needs identifying markup if article-length."""
        return 20 if self._style == "bare" else self._pick(15, 30, 120)

    def _maybe(self, probability: float, render) -> str:
        return render() if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, *choices):
        return self._random.choice(choices)
