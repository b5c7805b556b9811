"""Remove boilerplate subtrees from a page using statistics from its site's style tree.

Importance is derived from entropy, and a subtree's weight is its importance times its text length.
The article is located by descending into the highest-weight subtree. Content outside the article
is dropped; inside it, only low-importance containers are. Markup hints are trusted only where the
style tree has no evidence or is inconclusive.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from lendfunnel.llm.dom import CONTAINER_TAGS, HEADING_TAGS, Node, Page
from lendfunnel.llm.hints import ADVERT_CAPTION_PATTERN, COMMENTS_CAPTION_PATTERN, Hint

# Fraction of importance that a node with a single layout inherits from its descendants.
ATTENUATION = 0.9
# Minimum importance and weight, relative to the main subtree, for a sibling to be kept.
MIN_IMPORTANCE = 0.5
MIN_WEIGHT = 0.5
# Comments and teasers vary as much as articles do, but appear as lists of similar containers, so
# such lists are down-weighted by this factor.
LIST_WEIGHT = 0.2
# Minimum size for a subtree with the page title to count as a full article, not just its header.
WHOLE_PARAGRAPHS, WHOLE_CHARS = 1.5, 400

# Keeps weights comparable when all pages of a site are duplicates and every importance is zero.
_IMPORTANCE_FLOOR = 0.02
_NO_HEADING_TAG = "h7"
_LIST_ITEM_TAGS = {"article", "div", "li"}
_LIST_TAGS = {"ol", "ul"}
_SECTION_TAGS = {"article", "main", "section"}
_WRAPPER_TAGS = (CONTAINER_TAGS | {"body"}) - {"article"}
_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}


class SiteNode(NamedTuple):
    """A node of the site style tree. Both importance scores range from 0 to 1."""

    content: float  # 1 minus the entropy of its text across pages; 0 if the text never varies
    presentation: (
        float  # entropy of its children's layout; 0 if the layout never varies
    )
    layouts: int
    chars: float  # length of its own text, per page
    elements: float  # element count per page


@dataclass(slots=True)
class _Subtree:
    """Aggregated statistics for a node and its descendants, excluding boilerplate."""

    page_chars: int = 0
    fresh_chars: int = (
        0  # subset of page_chars in nodes whose text varies between pages
    )
    heading: str = (
        _NO_HEADING_TAG  # highest-level heading whose text varies between pages
    )
    link_chars: int = 0
    has_title: bool = False
    has_main: bool = False
    is_article: bool = (
        False  # is or wraps an <article> with the title and other content
    )
    is_list: bool = False
    is_furniture: bool = False
    own_importance: float = 0.0  # importance of the node's direct text
    paragraphs: float = 0.0
    chars: float = 0.0
    informative_chars: float = 0.0
    boxed_weight: float = 0.0  # portion of the weight that comes from nested containers
    weight: float = 0.0
    importance: float = 0.0

    @property
    def is_running_text(self) -> bool:
        return 2 * self.boxed_weight < self.weight

    @property
    def is_whole(self) -> bool:
        is_long = self.paragraphs >= WHOLE_PARAGRAPHS or self.weight >= WHOLE_CHARS
        return self.has_title and is_long


def extract_page_text(
    page: Page, site: Mapping[int, SiteNode], use_names: bool = True
) -> str:
    """Return the page text left after pruning. ``use_names`` enables class and id hints."""
    template_paragraphs = {run for run, key in page.paragraphs.items() if key in site}
    return page.text_of(
        _PagePruner(page, site, use_names).survivors(), template_paragraphs
    )


class _PagePruner:
    """Scores a page's subtrees bottom-up by the site's composite importance and prunes them."""

    def __init__(
        self, page: Page, site: Mapping[int, SiteNode], use_names: bool
    ) -> None:
        self._nodes = page.nodes
        self._site = site
        self._use_names = use_names
        # A node absent from the site's other pages has no entropy penalty.
        self._shared = {
            node: site.get(node.key) or SiteNode(1.0, 0.0, 0, node.chars, node.elements)
            for node in page.nodes
        }
        varying = [
            n
            for n in page.nodes
            if n.chars and self._shared[n].content >= MIN_IMPORTANCE
        ]
        self._fresh = set(varying)
        self._fresh_chars = sum(node.chars for node in varying)
        headings = (node for node in varying if node.tag in HEADING_TAGS)
        self._title = min(headings, key=lambda node: node.tag, default=None)
        self._captions = dict(page.captions()) if use_names else {}
        self._branches: dict[Node, _Subtree] = {}
        for node in reversed(page.nodes):
            self._branches[node] = self._weighed(node)

    def survivors(self) -> set[Node]:
        """Return the nodes whose direct text belongs to the article."""
        retained, article_nodes = {self._nodes[0]}, set()
        for node in filter(retained.__contains__, self._nodes):
            children = self._children(node)
            blocks = [child for child in children if not child.is_inline]
            # Inside the article, lists, tables and similar elements are kept or dropped as a unit.
            if len(blocks) > 1 and not (
                node in article_nodes and node.tag not in CONTAINER_TAGS
            ):
                main = self._main(blocks)
                if node in article_nodes or self._is_article_root(node, blocks, main):
                    article_nodes.add(node)
                blocks = (self._within if node in article_nodes else self._around)(
                    blocks, main
                )
            if node in article_nodes or node.tag == "article":
                article_nodes.update(blocks)
            retained.update(blocks)
            if self._only_wraps(node, blocks):
                retained.remove(node)
            else:
                retained.update(child for child in children if child.is_inline)
        return retained

    def _children(self, node: Node) -> list[Node]:
        subtrees = ((child, self._branches[child]) for child in node.children.values())
        return [
            child
            for child, stats in subtrees
            if stats.page_chars and not stats.is_furniture
        ]

    def _weighed(self, node: Node) -> _Subtree:
        """Compute a node's subtree statistics. Link text has zero importance, even if it varies."""
        site_node = self._shared[node]
        is_varying = node in self._fresh
        children = self._children(node)
        non_link_chars = site_node.chars * max(
            1 - node.link_chars / max(node.chars, 1), 0
        )
        own_weight = non_link_chars * max(site_node.content, _IMPORTANCE_FLOOR)
        subtree = _Subtree(
            page_chars=node.chars,
            fresh_chars=node.chars * is_varying,
            heading=(
                node.tag if is_varying and node.tag in HEADING_TAGS else _NO_HEADING_TAG
            ),
            link_chars=node.link_chars,
            has_title=node is self._title,
            has_main=node.tag == "main",
            own_importance=own_weight / (site_node.chars or 1),
            paragraphs=site_node.elements * (is_varying and node.tag == "p"),
            chars=site_node.chars,
            informative_chars=non_link_chars * site_node.content,
            weight=own_weight,
        )
        for child in children:
            child_subtree = self._branches[child]
            subtree.page_chars += child_subtree.page_chars
            subtree.fresh_chars += child_subtree.fresh_chars
            subtree.heading = min(subtree.heading, child_subtree.heading)
            subtree.link_chars += child_subtree.link_chars
            subtree.has_title |= child_subtree.has_title
            subtree.has_main |= child_subtree.has_main
            subtree.is_article |= child_subtree.is_article
            subtree.paragraphs += child_subtree.paragraphs
            subtree.chars += child_subtree.chars
            subtree.informative_chars += child_subtree.chars * child_subtree.importance
            subtree.boxed_weight += child_subtree.weight * (child.tag in CONTAINER_TAGS)
            subtree.weight += child_subtree.weight
        subtree.is_article |= (
            node.tag == "article" and subtree.has_title and len(children) > 1
        )
        attenuation = ATTENUATION**site_node.layouts if node.children else 1.0
        content = subtree.informative_chars / max(subtree.chars, 1)
        subtree.importance = (
            1 - attenuation
        ) * site_node.presentation + attenuation * content
        items_weight = sum(
            self._branches[item].weight for item in self._list_items(children)
        )
        if 2 * items_weight > subtree.weight and not subtree.has_title:
            subtree.is_list = True
            subtree.weight *= LIST_WEIGHT
        subtree.is_furniture = self._believes_hint(node, subtree) or self._is_captioned(
            node, subtree
        )
        return subtree

    def _list_items(self, siblings: list[Node]) -> list[Node]:
        """Return the sibling containers whose style typically repeats within a page of the site."""
        items = [n for n in siblings if n.children and n.tag in _LIST_ITEM_TAGS]
        style_counts = Counter()
        for item in items:
            style_counts[item.style] += self._shared[item].elements
        return [
            item
            for item in items
            if style_counts[item.style] > 1.5 and item.style.kind != "div"
        ]

    def _believes_hint(self, node: Node, subtree: _Subtree) -> bool:
        hint = node.style.hint
        has_evidence = node.key in self._site
        if hint in (Hint.NONE, Hint.UNSEEN):
            return hint is Hint.UNSEEN
        if subtree.has_main or (hint < Hint.LANDMARK and not self._use_names):
            return False
        is_varying = has_evidence and subtree.importance >= MIN_IMPORTANCE
        if is_varying and (hint is Hint.FIXED or _is_inline_content(node)):
            return False
        if node.tag == "header" and subtree.heading != _NO_HEADING_TAG:
            return not (has_evidence or node.parent.tag in _SECTION_TAGS)
        if (
            has_evidence
            and 0 < subtree.fresh_chars == self._fresh_chars
            and node.children
        ):
            return hint is Hint.LANDMARK and node.tag != "form"
        wraps_content = (
            node.tag == "article" or 2 * subtree.fresh_chars > self._fresh_chars
        )
        return not (subtree.has_title and wraps_content)

    def _is_captioned(self, node: Node, subtree: _Subtree) -> bool:
        """Check whether a container's caption marks it as a small advert or a comment section."""
        if (
            node not in self._captions
            or node.tag not in ("div", "section")
            or subtree.has_title
        ):
            return False
        caption_node, caption = self._captions[node]
        other_varying_chars = self._fresh_chars - subtree.fresh_chars
        if ADVERT_CAPTION_PATTERN.fullmatch(caption):
            is_small = (
                subtree.paragraphs < WHOLE_PARAGRAPHS
                and subtree.fresh_chars < other_varying_chars
            )
            return is_small and caption_node.tag not in HEADING_TAGS
        if (
            caption_node.tag not in HEADING_TAGS
            or not COMMENTS_CAPTION_PATTERN.fullmatch(caption)
        ):
            return False
        post_tags = {
            child.style: child.tag
            for child in self._children(node)
            if child is not caption_node
        }
        has_only_posts = len(post_tags) == caption_node.elements == 1 and not node.chars
        has_body_text = other_varying_chars > (self._title.chars if self._title else 0)
        return (
            has_only_posts
            and has_body_text
            and set(post_tags.values()) <= _LIST_TAGS | _LIST_ITEM_TAGS
        )

    def _main(self, siblings: list[Node]) -> Node:
        """Select the highest-weight sibling, penalizing threads and containers beside a full article."""

        def rank_key(node: Node) -> tuple[bool, bool, float]:
            subtree = self._branches[node]
            has_full_weight = (
                subtree.is_whole or subtree.is_running_text or not has_full_article
            )
            factor = (
                LIST_WEIGHT
                if self._is_thread(node)
                else 1 if has_full_weight else MIN_WEIGHT
            )
            return subtree.has_main, subtree.is_article, subtree.weight * factor

        has_full_article = any(self._branches[node].is_whole for node in siblings)
        return max(siblings, key=rank_key)

    def _is_informative(self, node: Node, main: Node) -> bool:
        subtree = self._branches[node]
        is_heading = subtree.has_title and subtree.fresh_chars * 2 > subtree.page_chars
        return (
            is_heading
            or subtree.importance >= MIN_IMPORTANCE * self._branches[main].importance
        )

    def _heads(self, siblings: list[Node], main: Node) -> list[Node]:
        """Return the informative siblings before ``main`` that contain a higher-level heading."""
        heading_cutoff = min(self._branches[main].heading, "h3")
        preceding = siblings[: siblings.index(main)]
        candidates = [
            node for node in preceding if self._branches[node].heading < heading_cutoff
        ]
        return [node for node in candidates if self._is_informative(node, main)]

    def _is_article_root(self, node: Node, children: list[Node], main: Node) -> bool:
        """Check whether a node directly contains body text, or both a heading and its body."""
        if node.tag == "article" or not (main.children and _is_layout(main)):
            return True
        return bool(
            node.parent and main.tag != "article" and self._heads(children, main)
        )

    def _around(self, siblings: list[Node], main: Node) -> list[Node]:
        """Return the main subtree, its headings, and similar siblings that continue its content."""

        def is_continuation(node: Node) -> bool:
            subtree = self._branches[node]
            if node.tag in _PROSE_TAGS or (
                node.tag == main.tag == "section" and not subtree.is_list
            ):
                return True
            is_similar = (
                node.tag == main.tag
                and subtree.is_running_text
                and main_subtree.is_running_text
            )
            return subtree.weight >= MIN_WEIGHT * main_subtree.weight and (
                is_similar or not main_subtree.is_whole
            )

        if (main_subtree := self._branches[main]).is_article:
            return [main]
        continuations = (
            node
            for node in siblings
            if self._is_informative(node, main) and is_continuation(node)
        )
        return [main, *self._heads(siblings, main), *continuations]

    def _within(self, siblings: list[Node], main: Node) -> list[Node]:
        """Filter out template containers, and any comment threads or links trailing the text."""

        def is_container(node: Node) -> bool:
            if self._is_menu(node) and not self._branches[node].fresh_chars:
                return True
            return node.tag not in HEADING_TAGS and bool(
                node.style.names or _is_layout(node)
            )

        def is_template_heading(node: Node) -> bool:
            return node.tag in HEADING_TAGS and not self._is_informative(node, main)

        def is_trailing_boilerplate(previous: Node, node: Node) -> bool:
            is_navigation = self._is_menu(node) and is_template_heading(previous)
            is_boilerplate = (
                is_navigation or is_template_heading(node) or self._is_thread(node)
            )
            return is_boilerplate and node is not main

        retained = [
            node
            for node in siblings
            if self._is_informative(node, main) or not is_container(node)
        ]
        while (
            len(retained) > 1
            and is_trailing_boilerplate(*retained[-2:])
            and self._ends_text(retained)
        ):
            retained.pop()
        return retained

    def _ends_text(self, siblings: list[Node]) -> bool:
        """Check whether the last sibling starts after all text of its siblings and parent."""
        *others, last = siblings
        return all(node.last_run < last.first_run for node in [*others, last.parent])

    def _is_menu(self, node: Node) -> bool:
        """Check whether a subtree is a list containing only links."""
        subtree = self._branches[node]
        return node.tag in _LIST_TAGS and subtree.link_chars >= subtree.page_chars

    def _is_thread(self, node: Node) -> bool:
        """Check whether a subtree is a thread: similar, untitled posts containing template text."""
        subtree = self._branches[node]
        if not subtree.is_list or subtree.heading < "h4":
            return False
        posts = self._list_items(self._children(node))
        parts = ((part, post) for post in posts for part in self._children(post))
        return not all(self._is_informative(part, post) for part, post in parts)

    def _only_wraps(self, node: Node, children: list[Node]) -> bool:
        """Check whether the direct text around retained children is boilerplate, e.g. a link row.

        If the children are all headings, the direct text is treated as their body.
        """
        body_importances = [
            self._branches[n].importance for n in children if n.tag not in HEADING_TAGS
        ]
        if node.tag not in _WRAPPER_TAGS or not body_importances:
            return False
        threshold = MIN_IMPORTANCE * max(_IMPORTANCE_FLOOR, *body_importances)
        return self._branches[node].own_importance < threshold


def _is_inline_content(node: Node) -> bool:
    """Check whether a node is inline and not a standalone element between paragraphs."""
    if not node.is_inline:
        return False
    parent = node.parent
    return bool(parent.chars) or not (
        parent.tag in CONTAINER_TAGS and parent.has_paragraphs
    )


def _is_layout(node: Node) -> bool:
    return node.tag in CONTAINER_TAGS or node.tag == "tr"
