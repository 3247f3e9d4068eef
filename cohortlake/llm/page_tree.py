"""Parse HTML into a tree of block elements, flattening inline markup and removing obvious boilerplate."""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Text content elements, as opposed to layout elements.
PROSE_TAGS = HEADINGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption caption address".split()
)

_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav section summary "
    "table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Boilerplate is identified by tag, by ARIA role, or by a keyword in the class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# A class such as "has-sidebar" describes an element's context, not the element itself.
_MODIFIER_WORDS = frozenset("has with no category tag".split())

# Elements with optional end tags: start tag -> (tags it implicitly closes, ancestor tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

# References this long are not valid code points, and Python refuses to parse integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# A wrapper with a class like "sidebar-left" is not boilerplate if it contains an h1 and this much paragraph text.
_MIN_ARTICLE_CHARACTERS = 200

# Text in deeper elements is attached to the ancestor at this depth to prevent stack overflow.
_MAX_DEPTH = 100


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a text block (tag ``TEXT``) with ``linked`` characters of link text.

    An element is ``suspect`` if its class or id suggests boilerplate.
    """

    tag: str
    name: str = ""
    children: list[Node] = field(default_factory=list)
    text: str = ""
    linked: int = 0
    suspect: bool = False

    def blocks(self) -> list[Node]:
        """Return the text blocks in this subtree, in document order."""
        return (
            [self]
            if self.tag == TEXT
            else [block for child in self.children for block in child.blocks()]
        )

    def holds_article(self) -> bool:
        """Return whether a descendant is ``main``, or an ``h1`` in an ``article`` or beside enough paragraph text."""
        child_tags = {child.tag for child in self.children}
        prose_lengths = (
            len(block.text)
            for child in self.children
            if child.tag == "p"
            for block in child.blocks()
        )
        has_article = "main" in child_tags or (
            "h1" in child_tags
            and (self.tag == "article" or sum(prose_lengths) >= _MIN_ARTICLE_CHARACTERS)
        )
        return has_article or any(child.holds_article() for child in self.children)


def parse_page(html: str | None) -> Node:
    """Parse HTML into a block tree. Accepts any string, recovering from unclosed tags and unmatched end tags."""
    *markup_parts, tail = _OVERLONG_REFERENCE.sub(
        "\N{REPLACEMENT CHARACTER}", html or ""
    ).rpartition(">")
    builder = _TreeBuilder()
    # Drop a truncated trailing tag: it is not text, and parsing it would take quadratic time.
    builder.feed("".join(markup_parts) + re.split(r"<[a-zA-Z/!?]", tail, maxsplit=1)[0])
    builder.close()
    return builder.finish()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [Node("body")]
        self._words: list[str] = []
        self._linked = 0
        self._in_link = self._after_break = False
        # Stack depth at which the boilerplate element currently being skipped was opened.
        self._skipped_from: int | None = None

    def finish(self) -> Node:
        self._end_block()
        self._close_from(1)
        return self._open[0]

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat anything starting with ``<![`` as a comment, as browsers do. The base class raises in most cases."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self._break(tag)
        elif tag in _BLOCK_TAGS:
            self._end_block()
            self._close_implied(tag)
            self._enter(tag, *_classify_element(tag, _filter_relevant_attrs(attrs)))
        elif tag not in ("html", "head", "body") and any(
            _classify_element(tag, _filter_relevant_attrs(attrs))[1:]
        ):
            self._enter(tag, "", furniture=True, suspect=False)
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close_nearest(
            {tag},
            within=(
                () if tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS else _BLOCK_TAGS
            ),
        )

    def handle_data(self, data: str) -> None:
        if self._skipped_from is None:
            self._words.append(data)
            self._linked += len(data.strip()) if self._in_link else 0
            self._after_break = self._after_break and data.isspace()

    def _enter(self, tag: str, name: str, furniture: bool, suspect: bool) -> None:
        if furniture and self._skipped_from is None:
            self._skipped_from = len(self._open)
        self._open.append(Node(tag, name, suspect=suspect))

    def _break(self, tag: str) -> None:
        """Treat a single ``br`` as a space. End the block on ``hr`` or a second consecutive ``br``."""
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True

    def _end_block(self) -> None:
        if text := " ".join("".join(self._words).split()):
            visible_depth = (
                len(self._open) if self._skipped_from is None else self._skipped_from
            )
            self._open[min(visible_depth - 1, _MAX_DEPTH)].children.append(
                Node(TEXT, text=text, linked=self._linked)
            )
        self._words, self._linked, self._after_break = [], 0, False

    def _close_implied(self, tag: str) -> None:
        self._close_nearest(
            {"p"} | (HEADINGS if tag in PROSE_TAGS else set()), within=_BLOCK_TAGS
        )
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])

    def _close_nearest(
        self, tags: set[str], within: frozenset[str] | set[str] | tuple
    ) -> None:
        for depth in range(
            len(self._open) - 1, max(len(self._open) - _MAX_DEPTH, 0), -1
        ):
            if self._open[depth].tag in tags:
                self._close_from(depth)
            if depth == len(self._open) or self._open[depth].tag in within:
                return

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            node = self._open.pop()
            if node.children and (not node.suspect or node.holds_article()):
                self._open[-1].children.append(node)
        if self._skipped_from is not None and self._skipped_from >= depth:
            self._skipped_from = None


def _filter_relevant_attrs(
    attrs: list[tuple[str, str | None]],
) -> tuple[tuple[str, str], ...]:
    return tuple(
        (name, value or "")
        for name, value in attrs
        if name in ("class", "id", "role", "hidden", "style")
    )


@functools.lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attrs: tuple[tuple[str, str], ...]
) -> tuple[str, bool, bool]:
    """Return an element's class and id without digits, whether it is boilerplate, and whether they suggest it is."""
    attr_map = dict(attrs)
    names = (
        re.sub(
            r"(?<=[a-z])(?=[A-Z])",
            "-",
            f"{attr_map.get('class', '')} {attr_map.get('id', '')}",
        )
        .lower()
        .split()
    )
    word_sets = [set(re.findall(r"[a-z]+", name)) for name in names]
    is_suspect = tag != "main" and any(
        words & BOILERPLATE_WORDS and not words & _MODIFIER_WORDS for words in word_sets
    )
    is_hidden = (
        "hidden" in attr_map
        or re.search(r"display\s*:\s*none", attr_map.get("style", "")) is not None
    )
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or attr_map.get("role") in _BOILERPLATE_ROLES
    )
    return re.sub(r"\d+", "", " ".join(sorted(names))), is_boilerplate, is_suspect
