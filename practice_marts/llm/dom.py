"""Parse HTML pages into trees of block-level elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser


class Kind(IntEnum):
    TEXT = 0
    CONTAINER = 1
    PARAGRAPH = 2
    HEADING = 3
    LIST = 4
    TABLE = 5


class Cue(IntEnum):
    """An element's role as inferred from its markup. Higher content cues are more reliable."""

    NONE = 0
    FURNITURE = 1
    HEADER = 2
    NAMED_CONTENT = 3
    MAIN = 4
    ARTICLE = 5


# Elements that start a new text block, grouped by kind.
_BLOCK_TAGS = {
    Kind.CONTAINER: "address article aside body center details dialog div fieldset figure footer "
    "form header hgroup hr main nav search section",
    Kind.PARAGRAPH: "blockquote figcaption legend p pre summary",
    Kind.HEADING: "h1 h2 h3 h4 h5 h6",
    Kind.LIST: "dd dl dt li menu ol ul",
    Kind.TABLE: "caption table tbody td tfoot th thead tr",
}
_KINDS = {tag: kind for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()}
# Void elements have no end tag; ignored elements contain no body text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Indicators of an element's purpose: tags and ARIA roles, then keywords in classes and ids.
_TAGS_BY_CUE = {
    Cue.FURNITURE: "alert alertdialog aside banner complementary contentinfo dialog footer form "
    "menu menubar nav navigation search",
    Cue.HEADER: "header",
    Cue.MAIN: "main",
    Cue.ARTICLE: "article",
}
_WORDS_BY_CUE = {
    Cue.FURNITURE: "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disqus footer login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sidebar "
    "signup social sponsor sponsored subscribe toolbar widget",
    Cue.HEADER: "header",
    Cue.NAMED_CONTENT: "article content entry main post story",
}
_TAG_CUES = {tag: cue for cue, tags in _TAGS_BY_CUE.items() for tag in tags.split()}
_WORD_CUES = {
    word: cue for cue, words in _WORDS_BY_CUE.items() for word in words.split()
}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-sidebar" or "tag-social" describe an element's content, not its purpose.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Nodes:
    """The nodes of a batch of pages in document order (parents first). Roots have parent -1."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    kinds: list[Kind] = field(default_factory=list)
    cues: list[Cue] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    linked_chars: list[int] = field(default_factory=list)

    @classmethod
    def of(cls, pages: list[str]) -> Nodes:
        """Parse any strings as HTML, closing unclosed elements and ignoring unmatched end tags."""
        nodes = cls()
        for page in pages:
            _NodeParser(nodes).read(page)
        return nodes

    def add(
        self, parent: int, kind: Kind, cue: Cue, text: str = "", linked_chars: int = 0
    ) -> int:
        self.parents.append(parent)
        self.depths.append(0 if parent < 0 else self.depths[parent] + 1)
        self.kinds.append(kind)
        self.cues.append(cue)
        self.texts.append(text)
        self.linked_chars.append(linked_chars)
        return len(self.parents) - 1


class _NodeParser(HTMLParser):
    def __init__(self, nodes: Nodes) -> None:
        super().__init__()
        self._nodes = nodes
        # Stack of open elements as (tag, node). The node is None in hidden or ignored subtrees.
        self._open: list[tuple[str, int | None]] = [
            ("", nodes.add(-1, Kind.CONTAINER, Cue.NONE))
        ]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._link_depth = 0

    def read(self, page: str) -> None:
        # Browsers parse "<![...>" as a comment, whereas HTMLParser may raise an error.
        self.feed(page.replace("<![", "<!-["))
        self.close()
        self._close_to(0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _KINDS
        if is_block:
            self._close_implied(tag)
        parent = self._open[-1][1]
        if parent is not None and is_block:
            self._end_block(parent)
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            return

        attributes = {name: value or "" for name, value in attrs}
        if (
            parent is None
            or tag in _IGNORED_TAGS
            or (attributes and _is_hidden(tag, attributes))
        ):
            self._push(tag, None)
        elif is_block:
            self._push(
                tag, self._nodes.add(parent, _KINDS[tag], _detect_cue(tag, attributes))
            )
        elif tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        target_open_count = self._open_tags[tag] - 1
        while 0 <= target_open_count < self._open_tags[tag]:
            self._close_to(len(self._open) - 1)

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._pieces.append(data)
            if self._link_depth:
                self._linked_chars += len(data.strip())

    def _push(self, tag: str, node: int | None) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _close_implied(self, tag: str) -> None:
        while (
            open_tag := self._open[-1][0]
        ) == "p" or open_tag in _IMPLICIT_CLOSE_RULES.get(tag, ()):
            self._close_to(len(self._open) - 1)

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, node = self._open.pop()
            self._open_tags[tag] -= 1
            if node is not None:
                self._end_block(node)
        if self._link_depth > depth:
            self._link_depth = 0

    def _end_block(self, parent: int) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                linked_chars = min(self._linked_chars, len(text))
                self._nodes.add(parent, Kind.TEXT, Cue.NONE, text, linked_chars)
            self._pieces, self._linked_chars = [], 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden by its ``hidden`` attribute or inline style.

    ``html`` and ``body`` are exempt because scripts often hide the whole page until it has loaded.
    """
    if tag in ("html", "body"):
        return False
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _detect_cue(tag: str, attributes: dict[str, str]) -> Cue:
    if not attributes or tag == "body":
        return _TAG_CUES.get(tag, Cue.NONE)
    names = _DESCRIPTIVE_CLASS.sub("", attributes.get("class", ""))
    # Skip heading ids, which are usually generated from the heading text.
    if _KINDS[tag] != Kind.HEADING:
        names += " " + attributes.get("id", "")
    cues = {
        _WORD_CUES.get(word.lower(), Cue.NONE) for word in _NAME_PARTS.findall(names)
    }
    cues |= {
        _TAG_CUES.get(name, Cue.NONE)
        for name in (tag, attributes.get("role", "").lower())
    }
    return min(cues & {Cue.FURNITURE, Cue.HEADER}, default=max(cues))
