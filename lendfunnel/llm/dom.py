"""Parse HTML, including malformed markup, into style nodes and text runs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

from lendfunnel.llm.hints import (
    LANDMARK_TAGS,
    NON_CONTENT_TAGS,
    Hint,
    get_boilerplate_hint,
    hint_of_name,
)

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches comments, elements whose content is never rendered as text, tags, and declarations. Each
# alternative also accepts the end of input as a terminator, so unclosed markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>"
    r".*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Python rejects very long integer strings. Eight digits already exceed the largest code point.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"(?i)(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)"
)
# Paragraphs shorter than this may be headings.
_SENTENCE_CHARS = 30

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
_LIST_AND_TABLE_TAGS = frozenset(
    "caption dd dl dt li ol table tbody tfoot th thead tr ul".split()
)
_OTHER_BLOCK_TAGS = frozenset(
    "address blockquote details fieldset figcaption figure hgroup legend p pre summary".split()
)
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | LANDMARK_TAGS
    | NON_CONTENT_TAGS
    | _LIST_AND_TABLE_TAGS
    | _OTHER_BLOCK_TAGS
)
_ALLOWED_IN_PARAGRAPH_TAGS = frozenset("button select svg template".split())
_LOOSE_TAGS = (CONTAINER_TAGS | {"p"}) - {"article", "td"}
# Inline elements that may be boilerplate, and those that hold fallback text or a control's label.
_INLINE_CONTAINER_TAGS = frozenset("a ins small span".split())
_INLINE_NON_CONTENT_TAGS = frozenset("audio canvas datalist label object video".split())
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}


class Style(NamedTuple):
    """The signature that distinguishes an element from its siblings."""

    kind: str  # tag and first name only; later classes often encode the page's topic or author
    names: str  # all classes, the id and the role, with serial numbers stripped
    numbered: bool
    hint: Hint


@dataclass(slots=True, eq=False)
class Node:
    """A group of elements on a page that share the same style and ancestors.

    Every block element maps to a node. Inline elements do only if their markup gives a hint.
    """

    key: int  # stable across all pages of a host
    parent: Node | None
    tag: str
    style: Style
    is_loose: bool = (
        True  # its text is not inside an article, table, list or similar element
    )
    first_run: int = 0  # number of text runs before its first element
    last_run: int = (
        -1
    )  # index of the last run it directly contains or that starts one of its elements
    children: dict[str, Node] = field(default_factory=dict)
    elements: int = 0
    chars: int = 0
    link_chars: int = 0
    has_paragraphs: bool = False

    @property
    def is_inline(self) -> bool:
        return self.parent is not None and self.tag not in _BLOCK_TAGS


class Page:
    """A parsed page: its ``nodes`` (parents before children) and their text ``runs``.

    Runs are in document order and preserve whitespace. Each block is terminated by a blank run
    whose node is None.
    """

    def __init__(self, html: str, host: str = "") -> None:
        self.nodes = [Node(_node_key(host, 0), None, "body", _parse_style("body", ""))]
        self.runs: list[tuple[Node | None, str]] = []
        self._open: list[tuple[Node, dict[str, int]]] = [(self.nodes[0], {})]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._inline: list[Node] = (
            []
        )  # The open inline node, repeated per nested same-tag element.
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        self._end_block()
        self._assign_keys()

    def text_of(self, nodes: set[Node], skipped_runs: Container[int] = ()) -> str:
        """Return the text of ``nodes``, collapsing whitespace and block breaks to single spaces."""
        runs = (
            run
            for run_index, run in enumerate(self.runs)
            if run_index not in skipped_runs
        )
        return _normalize_whitespace(
            "".join(text for node, text in runs if node is None or node in nodes)
        )

    def tree_keys(self) -> list[int]:
        """Return the node and paragraph keys that may appear in the site's style tree."""
        return [*(node.key for node in self.nodes), *set(self.paragraphs.values())]

    @cached_property
    def paragraphs(self) -> dict[int, int]:
        """Map run index to key (node key XOR text hash) for each whole ``is_loose`` paragraph."""
        run_nodes = [None, *(node for node, _ in self.runs)]
        keys = {}
        for run_index, (node, text) in enumerate(self.runs):
            if (
                node
                and node.is_loose
                and not (run_nodes[run_index] or run_nodes[run_index + 2])
            ):
                if len(text := _normalize_whitespace(text)) >= _SENTENCE_CHARS:
                    keys[run_index] = node.key ^ hash64(text.encode())
        return keys

    def captions(self) -> Iterator[tuple[Node, tuple[Node, str]]]:
        """Yield each single-element node with its first text run, unless in a nested container."""
        previous_index = -1
        for run_index, (node, text) in enumerate(self.runs):
            if not text.isspace():
                container = node if node.tag in CONTAINER_TAGS else node.parent
                if (
                    container
                    and container.first_run > previous_index
                    and container.elements == 1
                ):
                    yield container, (node, text)
                previous_index = run_index

    def wordings(self) -> list[tuple[Node, str]]:
        """Return the non-blank runs with whitespace normalized."""
        return [
            (node, _normalize_whitespace(text))
            for node, text in self.runs
            if not text.isspace()
        ]

    def _assign_keys(self) -> None:
        """Derive each node's key from its parent, its kind and its ordinal within that kind.

        An unnamed container is also keyed by its first child, so that a container present on only
        some pages does not shift the ordinals of its siblings.
        """
        kind_counts: Counter[int] = Counter()
        for node in self.nodes[1:]:
            kind_key = _node_key(node.style.kind, node.parent.key)
            if node.children and node.tag in CONTAINER_TAGS and not node.style.names:
                kind_key = _node_key(
                    next(iter(node.children.values())).style.kind, kind_key
                )
            kind_counts[kind_key] += 1
            node.key = _node_key(str(kind_counts[kind_key]), kind_key)

    def _add_text(self, text: str) -> None:
        if text:
            self._pieces.append(
                unescape(
                    _NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text) if "&#" in text else text
                )
            )
            if self._in_link and not self._inline:
                self._open[-1][0].link_chars += len(self._pieces[-1].strip())

    def _end_run(self) -> None:
        if text := "".join(self._pieces):
            node = self._inline[0] if self._inline else self._open[-1][0]
            if num_chars := len(_normalize_whitespace(text)):
                node.chars += num_chars
                node.last_run = len(self.runs)
            self.runs.append((node, text))
        self._pieces.clear()

    def _end_block(self) -> None:
        self._end_run()
        self._inline.clear()
        if self.runs and self.runs[-1][0]:
            self.runs.append((None, " "))

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _BLOCK_TAGS:
            self._start_inline(tag, attributes)
            return
        if tag == "svg" and attributes.endswith("/"):
            return
        self._end_block()
        while tag not in _ALLOWED_IN_PARAGRAPH_TAGS and (
            (open_tag := self._open[-1][0].tag) == "p"
            or (open_tag in HEADING_TAGS and tag in HEADING_TAGS)
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        self._open.append((self._node_of(tag, _parse_style(tag, attributes)), {}))
        self._open_tags[tag] += 1

    def _start_inline(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if tag == "hr" and not self._inline:
            self._end_block()
        elif tag in ("br", "hr"):
            self._pieces.append(" ")
        elif self._inline:
            self._inline += self._inline[:1] * (tag == self._inline[0].tag)
        elif (
            tag in _INLINE_CONTAINER_TAGS
            or tag in _INLINE_NON_CONTENT_TAGS
            or "-" in tag
        ):
            style = _parse_style(tag, attributes)
            # Ignore hints inside <pre>, where classes are only used for syntax highlighting.
            if (
                style.hint
                and not self._open_tags["pre"]
                and not attributes.endswith("/")
            ):
                self._end_run()
                self._inline.append(self._node_of(tag, style))

    def _node_of(self, tag: str, style: Style) -> Node:
        """Get or create the node for the element being opened."""
        parent, sibling_counts = self._open[-1]
        label = f"{style.kind} {style.names}"
        # Unnamed and numbered containers are distinguished by their position among siblings.
        if tag in CONTAINER_TAGS and (style.numbered or not style.names):
            sibling_counts[label] = sibling_counts.get(label, 0) + 1
            label = f"{label}:{sibling_counts[label]}"
        if label not in parent.children:
            is_loose = parent.is_loose and tag in _LOOSE_TAGS
            parent.children[label] = Node(
                0, parent, tag, style, is_loose, len(self.runs)
            )
            self.nodes.append(parent.children[label])
        parent.has_paragraphs |= tag == "p"
        node = parent.children[label]
        node.elements += 1
        node.last_run = len(self.runs)
        return node

    def _end(self, tag: str) -> None:
        if self._inline and tag == self._inline[0].tag:
            self._end_run()
            self._inline.pop()
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_block()
            self._in_link = False
            if self._open_tags[tag]:
                while self._close() != tag:
                    continue

    def _close(self) -> str:
        tag = self._open.pop()[0].tag
        self._open_tags[tag] -= 1
        return tag


def hash64(content: bytes, seed: int = 0) -> int:
    """Return a hash that fits in a signed 64-bit column."""
    return xxhash.xxh64_intdigest(content, seed) >> 1


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())


def _node_key(name: str, parent_key: int) -> int:
    return hash64(name.encode(), parent_key)


@lru_cache(maxsize=512)
def _parse_style(tag: str, attributes: str) -> Style:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes, num_class_serials = re.subn(r"[-_]\d+\b", "", attrs.get("class", ""))
    # A heading's id is an anchor generated from its text, so it is not part of the style.
    element_id, num_id_serials = re.subn(
        r"\d+", "", "" if tag in HEADING_TAGS else attrs.get("id", "")
    )
    role = attrs.get("role", "")
    names = f"{classes} {element_id} {role}".split()
    # These attributes are often article-specific, so include them only if they give a hint.
    names += filter(
        hint_of_name, (attrs.get("aria-label", ""), attrs.get("itemprop", ""))
    )
    is_decorative_link = tag == "a" and attrs.get("aria-hidden") == "true"
    is_css_hidden = bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    is_hidden = (
        "hidden" in attrs
        or is_css_hidden
        or is_decorative_link
        or tag in _INLINE_NON_CONTENT_TAGS
    )
    return Style(
        ".".join([tag, *names[:1], *["hidden"] * is_hidden]),
        " ".join(sorted(names)),
        num_class_serials + num_id_serials > 0,
        get_boilerplate_hint(tag, names, role, is_hidden),
    )
