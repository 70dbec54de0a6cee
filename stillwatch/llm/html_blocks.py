"""Parse an HTML page into a tree of block elements with text blocks as leaves."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tag categories: block-level elements, void elements and elements without readable text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Start tag -> (open tags it implicitly closes, scope tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
}

# Tags, and words in a class, id or role, that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus footer gdpr login masthead menu menubar modal nav
    navbar navigation newsletter notice pager pagination paywall popup promo recommended related
    replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_NAMING_ATTRIBUTES = frozenset(["class", "id", "itemprop", "role"])
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A block element, or a text block if the tag is ``TEXT``.

    Attributes:
        parent: Index of the parent node, which comes earlier in the page's node list.
        mark: Category inferred from the markup: ``furniture`` (boilerplate), ``header``,
            ``article``, ``main``, ``content`` or empty.
        link_chars: Number of characters of ``text`` inside links.
        furniture_chars: Number of characters inside inline elements classified as boilerplate.
    """

    tag: str
    parent: int
    depth: int
    mark: str = ""
    text: str = ""
    link_chars: int = 0
    furniture_chars: int = 0


def parse_blocks(html: str) -> list[Node]:
    """Return a page's nodes in document order, root first, tolerating malformed markup."""
    builder = _BlockTreeBuilder()
    # The standard parser raises on unknown marked sections, which browsers treat as comments.
    builder.feed(html.removeprefix("\ufeff").replace("<![", "<!-["))
    builder.close()
    builder.end_block()
    return builder.nodes


class _OpenElement(NamedTuple):
    """An open element, the index of the node that owns its text, and flags that text inherits."""

    tag: str
    node: int
    in_link: bool = False
    in_furniture: bool = False
    is_unread: bool = False


class _BlockTreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("html", parent=0, depth=0)]
        self._open = [_OpenElement("", 0)]
        self._depths_by_tag = defaultdict(list)
        self._pieces = []
        self._link_chars = 0
        self._furniture_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
            if not self._open[-1].is_unread:
                self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        names = " ".join(
            [value for key, value in attrs if value and key in _NAMING_ATTRIBUTES]
        )
        category = _classify_element(tag, names, attributes.get("role"))
        node = parent.node
        is_skipped = parent.is_unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS and not is_skipped:
            node = self._add(tag, mark=category)
        in_link = parent.in_link or tag == "a" and "href" in attributes
        in_boilerplate = (
            parent.in_furniture or tag not in _BLOCK_TAGS and category == "furniture"
        )
        self._depths_by_tag[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, node, in_link, in_boilerplate, is_skipped))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].is_unread:
            self.end_block()
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag])
        element = self._open[depth]
        if depth and (
            tag in _BLOCK_TAGS or tag == "a" or element.node == self._open[-1].node
        ):
            self._close(depth)

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.is_unread:
            self._pieces.append(data)
            if current.in_link or current.in_furniture:
                length = len(" ".join(data.split()))
                self._link_chars += current.in_link * length
                self._furniture_chars += current.in_furniture * length

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._add(
                TEXT,
                text=text,
                link_chars=self._link_chars,
                furniture_chars=self._furniture_chars,
            )
        self._pieces, self._link_chars, self._furniture_chars = [], 0, 0

    def _add(self, tag: str, **fields: object) -> int:
        parent = self._open[-1].node
        self.nodes.append(Node(tag, parent, self.nodes[parent].depth + 1, **fields))
        return len(self.nodes) - 1

    def _end_implied(self, tag: str) -> None:
        for tags_to_close, scope_tags in (["p"], _SKIPPED_TAGS), _IMPLIED_END_TAGS.get(
            tag, ((), ())
        ):
            if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
                scope_tags
            ):
                self._close(depth)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            [
                0,
                *(
                    depths[-1]
                    for tag in tags
                    if (depths := self._depths_by_tag.get(tag))
                ),
            ]
        )

    def _close(self, depth: int) -> None:
        if self._open[depth - 1].node != self._open[-1].node:
            self.end_block()
        while len(self._open) > depth:
            self._depths_by_tag[self._open.pop().tag].pop()


@lru_cache(maxsize=10_000)
def _classify_element(tag: str, names: str, role: str | None) -> str:
    if tag in ("html", "body"):
        return ""
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names))
    }
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return "furniture"
    if tag == "header" or "header" in words:
        return "header"
    for landmark in ("article", "main"):
        if landmark in (tag, role):
            return landmark
    return "content" if words & _CONTENT_WORDS else ""


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
