"""Parse an HTML page into a tree of visible elements and text blocks.

Only elements that can delimit a block become nodes: block-level elements, and inline elements whose
markup suggests boilerplate. The text between two block boundaries becomes a leaf node.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

LABEL_ATTRIBUTE = "data-main"

# Node kinds and the HTML tags that map to each.
KINDS = {
    "text": "",
    "page": "",
    "inline": "",
    "container": "div section center hgroup details fieldset",
    "article": "article",
    "main": "main",
    "paragraph": "p blockquote pre",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "figure": "figure figcaption caption",
    "frame": "nav menu header footer address aside form dialog",
}

# Hint categories and the keywords in a tag name, class, id or role that indicate each.
HINTS = {
    "article": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination "
    "skip tags toc toolbar topnav",
    "header": "banner brand branding header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary popular rail recommendations recommended related share sharing "
    "side sidebar social teaser teasers trending widget widgets",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice "
    "notification overlay paywall popup privacy",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising adverts promo promoted "
    "promotion sponsor sponsored",
    "form": "button form label login newsletter search signup subscribe",
    "comment": "comment commentlist comments discussion feedback reactions replies reply respond "
    "responses thread",
}

# Elements whose content is not rendered as text, and void elements (no content or end tag).
_INVISIBLE_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Start tag -> (open elements it implicitly closes, ancestors that limit the search scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
}

KIND_IDS = {kind: kind_id for kind_id, kind in enumerate(KINDS)}
HINT_BITS = {hint: 1 << bit for bit, hint in enumerate(HINTS)}

_KIND_BY_TAG = {
    tag: KIND_IDS[kind] for kind, tags in KINDS.items() for tag in tags.split()
}
_HINT_BY_WORD = {
    word: HINT_BITS[hint] for hint, words in HINTS.items() for word in words.split()
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node(NamedTuple):
    """A DOM tree node.

    ``parent`` is a node index, or -1 for a page root. ``hints`` is a bitmask of :data:`HINT_BITS`.
    Only leaves have character counts and a ``label``, which is 1 if they are marked as main text.
    """

    parent: int
    depth: int
    kind: int
    hints: int = 0
    chars: int = 0
    link_chars: int = 0
    label: int = 0


@dataclass
class Trees:
    """Flattened DOM trees for multiple pages: nodes in document order, and each node's text."""

    nodes: list[Node] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)

    def add_page(self, html: str) -> None:
        """Parse a page and append its tree. Accepts any string, even with missing or stray end tags."""
        parser = _DomParser(self)
        # Browsers treat marked sections as comments, but Python's parser may reject them.
        parser.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
        parser.close()
        parser.end_block()

    def add(self, node: Node, text: str = "") -> int:
        """Append a node and return its index."""
        self.nodes.append(node)
        self.texts.append(text)
        return len(self.nodes) - 1


class _OpenElement(NamedTuple):
    """An unclosed element on the parser stack. ``node`` is the parent index for its content."""

    tag: str
    node: int
    in_link: bool
    is_unseen: bool
    label: int


class _DomParser(HTMLParser):
    def __init__(self, trees: Trees):
        super().__init__()
        self._trees = trees
        self._open = [
            _OpenElement("", trees.add(Node(-1, 0, KIND_IDS["page"])), False, False, 0)
        ]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        kind = _KIND_BY_TAG.get(tag)
        if kind is not None:
            self._end_implied(tag)

        _, node, in_link, is_hidden, label = self._open[-1]
        hints = _HINT_BY_WORD.get(tag, 0)
        is_hidden = is_hidden or tag in _INVISIBLE_TAGS
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop"):
                for word in _NAME_WORD_PATTERN.findall(value or ""):
                    hints |= _HINT_BY_WORD.get(word.lower(), 0)
            elif name == "href":
                in_link = True
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                is_hidden = True
            elif name == LABEL_ATTRIBUTE:
                label = int(value != "no")

        if kind is None and hints & ~HINT_BITS["article"]:
            kind = KIND_IDS["inline"]
        if kind is not None and not is_hidden:
            self.end_block()
            node = self._trees.add(
                Node(node, self._trees.nodes[node].depth + 1, kind, hints)
            )
        self._open.append(_OpenElement(tag, node, in_link, is_hidden, label))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._open[-1].node != self._open[-2].node:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._pieces.append(data)
            if element.in_link:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf node."""
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            depth = self._trees.nodes[element.node].depth + 1
            leaf = Node(
                element.node,
                depth,
                KIND_IDS["text"],
                0,
                len(text),
                link_chars,
                element.label,
            )
            self._trees.add(leaf, text)
        self._pieces, self._link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        if self._open[-1].is_unseen and any(
            self._open_tags[name] for name in _INVISIBLE_TAGS
        ):
            return
        self.handle_endtag("p")
        end_tags, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[name] for name in end_tags):
            nearest = next(
                elem.tag
                for elem in reversed(self._open)
                if elem.tag in end_tags + scope_tags
            )
            if nearest in end_tags:
                self.handle_endtag(nearest)
