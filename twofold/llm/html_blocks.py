"""Parse HTML into leaf text blocks with their tag paths. Malformed markup is tolerated."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# Elements that always start and end a block.
BLOCK_TAGS = (
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header label legend li main menu nav "
    "ol p pre section summary table td th tr ul"
).split()

# Maps each semantic role to the keywords that indicate it in a tag name, class, id or role.
ROLE_WORDS = {
    "content": "article main content entry post story text prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    "header": "header masthead topbar logo banner",
    "footer": "footer foot contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side widget rail complementary related recommended popular trending",
    "notice": "cookie cookies consent gdpr notice alert modal popup overlay dialog disclaimer",
    "advert": "ad ads advert adverts advertisement advertising promo sponsor sponsored",
    "form": "form button label search login signup newsletter subscribe",
    "social": "share sharing social tags meta byline",
    "comment": "comment comments commentlist reply replies responses discussion",
    "hidden": "",
}
ROLES = tuple(ROLE_WORDS)

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|template|iframe|select|svg)
             (?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\b[^>]*+>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_TAG_BITS = {name: 1 << index for index, name in enumerate(BLOCK_TAGS)}
_ROLE_BITS = {
    word: 1 << index
    for index, words in enumerate(ROLE_WORDS.values())
    for word in words.split()
}
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "button": (),
    "label": (),
}
# Elements that only format text, so their blocks belong to the enclosing region.
_PROSE_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
# Void elements have no end tag. Fallback content is rendered only if the element is unsupported.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_FALLBACK_TAGS = frozenset(
    "audio canvas datalist noembed noframes object video".split()
)
_CONTENT = 1 << ROLES.index("content")
_HIDDEN = 1 << ROLES.index("hidden")


class Block(NamedTuple):
    """The text and DOM position of a leaf block.

    Tags and roles are bitmasks over ``BLOCK_TAGS`` and ``ROLES``.
    """

    text: str
    link_chars: int
    leaf_tag: int
    path_tags: int
    nearest_roles: int
    path_roles: int
    region: int
    depth: int
    shared_depth: int


class _Element(NamedTuple):
    name: str
    leaf_tag: int
    path_tags: int
    nearest_roles: int
    path_roles: int
    region: int


def parse_leaf_blocks(page: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed.

    ``region`` identifies a block's container, and ``shared_depth`` is the depth of its lowest
    common ancestor with the previous block. One ``<br>`` becomes a space; two in a row end a block.

    An inline or custom element between blocks is treated as a ``div`` if it has a boilerplate
    role, such as ``<cookie-banner>``. Hidden elements within a block are skipped.
    """
    parts = _MARKUP.split(page)
    parser = _BlockParser()
    parser.add_text(parts[0].removeprefix("\ufeff"))
    for closing, name, attributes, text in zip(
        *(parts[offset::5] for offset in range(2, 6))
    ):
        if closing:
            parser.end_tag(name.lower())
        elif name:
            parser.start_tag(name.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks completed blocks, the stack of open elements and the current block's text buffer."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._path = [_Element("", 0, 0, 0, 0, 0)]
        self._n_open = Counter()
        self._pending: list[str] = []
        self._hidden: list[str] = []
        self._link_chars = self._shared_depth = self._n_regions = 0
        self._in_link = self._after_break = False

    def add_text(self, text: str) -> None:
        has_words = bool(text.strip())
        if not self._hidden and (has_words or self._pending):
            self._pending.append(text)
            self._link_chars += self._in_link * len(text)
            self._after_break &= not has_words

    def start_tag(self, name: str, attributes: str) -> None:
        if name in _TAG_BITS:
            self.end_block()
            while self._path[-1].name in _IMPLIED_END_TAGS.get(name, ("p",)):
                self._leave()
            self._enter(name, _infer_roles(name, attributes))
        elif name == "hr" or (name == "br" and self._after_break and not self._hidden):
            self.end_block()
        elif name == "br":
            self.add_text(" ")
        elif name not in _VOID_TAGS and not attributes.endswith("/"):
            self._start_inline(name, _infer_roles(name, attributes) & ~_CONTENT)
        if name == "a":
            self._in_link = "href" in attributes.lower()
        self._after_break = name == "br"

    def end_tag(self, name: str) -> None:
        if name in ("br", "hr"):
            return self.start_tag(name, "")
        if self._hidden and name == self._hidden[-1]:
            self._hidden.pop()
        elif self._n_open[name]:
            self.end_block()
            while self._leave() != name:
                pass
            self._in_link = False
        elif name in _TAG_BITS:
            self.end_block()
        self._in_link &= name != "a"
        self._after_break = False

    def end_block(self) -> None:
        if self._pending and (words := "".join(map(_unescape, self._pending)).split()):
            position = *self._path[-1][1:], len(self._path), self._shared_depth
            self.blocks.append(Block(" ".join(words), self._link_chars, *position))
            self._shared_depth = len(self._path)
        self._pending, self._hidden, self._link_chars = [], [], 0

    def _start_inline(self, name: str, roles: int) -> None:
        """Handle an inline start tag, tracking same-name nested elements so that end tags match."""
        is_standalone = not self._pending and self._path[-1].name not in _PROSE_TAGS
        if self._hidden:
            self._hidden += [name] * (name == self._hidden[-1])
        elif self._n_open[name] or (roles and is_standalone):
            self.end_block()
            self._enter(name, roles)
        elif roles & _HIDDEN:
            self._hidden.append(name)

    def _enter(self, name: str, roles: int) -> None:
        parent = self._path[-1]
        tag = _TAG_BITS.get(name, _TAG_BITS["div"])
        self._n_regions += 1
        self._n_open[name] += 1
        self._path.append(
            _Element(
                name,
                tag,
                parent.path_tags | tag,
                roles or parent.nearest_roles,
                parent.path_roles | roles,
                parent.region if name in _PROSE_TAGS else self._n_regions,
            )
        )

    def _leave(self) -> str:
        name = self._path.pop().name
        self._n_open[name] -= 1
        self._shared_depth = min(self._shared_depth, len(self._path))
        return name


@lru_cache(maxsize=1024)
def _infer_roles(name: str, attributes: str) -> int:
    # Classes on <html> and <body>, such as "has-sidebar", describe the page layout, not a region.
    if name in ("html", "body"):
        return 0
    if attributes and not _RELEVANT_ATTRIBUTE.search(attributes):
        return _infer_roles(name, "")
    values = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join([name, *(values.get(key, "") for key in ("class", "id", "role"))])
    roles = sum({_ROLE_BITS.get(word.lower(), 0) for word in _NAME_PART.findall(names)})
    is_hidden = "hidden" in values or _INVISIBLE.search(values.get("style", ""))
    return roles | _HIDDEN if is_hidden or name in _FALLBACK_TAGS else roles


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's integer
        # conversion limit and is not a valid code point.
        return html.unescape(re.sub(r"&#\d{100,};?", "�", text))
