"""Wrapper induction: separate a site's shared template from the content that varies by page.

The wrapper is a tree of slots. Each page is aligned with it by simple tree matching (Yang, 1991),
and its unmatched nodes become new slots, so each slot collects its texts across all pages.
Menus, ads and comments vary too, so the article is extracted from the region around the slot with
the most varying text, excluding any template text and boilerplate inside it.

Pages can be nested arbitrarily deep, so all traversals are iterative to avoid the recursion limit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass, field

from tripwake.llm.dom import FLOW_TAGS, LAYOUT_TAGS, TEXT_TAG, Node

_LAYOUT_CONTAINER_TAGS = (FLOW_TAGS | LAYOUT_TAGS) - {TEXT_TAG, "p"}
# Tags, and words in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_COMMENT_WORDS = frozenset(
    "comment comments discussion replies reply responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS.union(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog foot footer menu modal nav navbar navigation
    newsletter notice pagination popup promo related share sharing side sidebar social sponsor
    sponsored subscribe widget""".split()
)
_SITE_HEADERS = frozenset("head header logo masthead site-header".split())
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Above this count, siblings with the same label (e.g. paragraphs or teasers) share a single slot.
_MAX_POSITIONS = 6
# A container with more than this share of a page's text is a page frame, regardless of its name.
_FRAME_SHARE = 0.85
# A text is constant if this share of the distinct pages has it in the same slot. If the slot also
# holds other texts, a minimum number of pages is required to rule out coincidence.
_CONSTANT_SHARE = 0.8
_MIN_SUPPORT = 4
# Weight multiplier for text inside an article element, applied again under a headline.
_MARKUP_WEIGHT = 10


@dataclass(slots=True, eq=False)
class Slot:
    """A position in the shared page layout and the nodes aligned to it."""

    label: tuple[str, str]
    nodes: list[Node]
    children: list[Slot] = field(default_factory=list)


def _is_layout_node(node: Node) -> bool:
    return node.tag not in FLOW_TAGS and node.tag != "article"


def _run(generator: Generator):
    """Trampoline a generator that yields its recursive calls and is sent their results."""
    stack, result = [generator], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _build_slots(nodes: list[Node]) -> Generator:
    """Build the slot tree for one page, or for the repetitions of one element."""
    slot = Slot((nodes[0].tag, nodes[0].names), nodes)
    groups: dict[tuple, list[Node]] = {}
    for node in nodes:
        layout_labels = [
            (child.tag, child.names)
            for child in node.children
            if _is_layout_node(child)
        ]
        counts, seen = (
            (Counter(layout_labels), Counter()) if len(layout_labels) > 1 else ({}, {})
        )
        for child in node.children:
            label, position = (child.tag, child.names), 1
            if 1 < counts.get(label, 0) <= _MAX_POSITIONS:
                position = seen[label] = seen[label] + 1
            groups.setdefault((label, position), []).append(child)
    for group in groups.values():
        slot.children.append((yield _build_slots(group)))
    return slot


def match_trees(left: Slot, right: Slot) -> tuple[int, list]:
    """Find the largest matching that preserves labels, ancestry and order (simple tree matching).

    Returns the number of matches and the child pairs as (left index, right index, nested pairs).
    """
    return _run(_match_subtrees(left, right)) if left.label == right.label else (0, [])


def _match_subtrees(left: Slot, right: Slot) -> Generator:
    prev_row = [(0, None)] * (len(right.children) + 1)
    for i, left_child in enumerate(left.children):
        row = [(0, None)]
        for j, right_child in enumerate(right.children):
            best = prev_row[j + 1] if prev_row[j + 1][0] >= row[j][0] else row[j]
            if left_child.label == right_child.label:
                size, child_pairs = yield _match_subtrees(left_child, right_child)
                if prev_row[j][0] + size > best[0]:
                    best = prev_row[j][0] + size, (prev_row[j][1], (i, j, child_pairs))
            row.append(best)
        prev_row = row
    (size, backpointer), pairs = prev_row[-1], []
    while backpointer:
        backpointer, pair = backpointer
        pairs.append(pair)
    return size + 1, pairs[::-1]


def _merge_page(wrapper: Slot, page: Slot, pairs: list) -> Generator:
    """Merge a page into the wrapper, inserting each unmatched slot after its predecessor."""
    wrapper.nodes += page.nodes
    for i, j, child_pairs in pairs:
        yield _merge_page(wrapper.children[i], page.children[j], child_pairs)
    if len(pairs) == len(page.children):
        return
    matched = {j: wrapper.children[i] for i, j, _ in pairs}
    # Paragraphs, headings and lists can appear in any order, so match them by label alone.
    flow_slots = {
        slot.label: slot for slot in wrapper.children if slot.label[0] in FLOW_TAGS
    }
    insert_at = 0
    for j, child in enumerate(page.children):
        if j in matched:
            insert_at = wrapper.children.index(matched[j], insert_at) + 1
        elif existing_slot := flow_slots.get(child.label):
            yield _merge_page(
                existing_slot, child, match_trees(existing_slot, child)[1]
            )
        else:
            wrapper.children.insert(insert_at, child)
            insert_at += 1


def _walk(node: Node, allowed_tags: frozenset | None = None) -> list[Node]:
    """List a node and its descendants in document order, visiting only `allowed_tags` if given."""
    nodes, stack = [node], node.children[::-1]
    while stack:
        node = stack.pop()
        if allowed_tags is None or node.tag in allowed_tags:
            nodes.append(node)
            stack += node.children[::-1]
    return nodes


def _find_nodes_containing(page: Node, tag: str) -> set[Node]:
    """Return the elements with the given tag and all their ancestors."""
    matches = set()
    for node in reversed(_walk(page)):
        if node.tag == tag or not matches.isdisjoint(node.children):
            matches.add(node)
    return matches


class _ContentStats:
    """Each node's non-link text length, and whether it contains a main element or a headline."""

    def __init__(self, page: Node):
        self.with_main = _find_nodes_containing(page, "main")
        self.with_headline = _find_nodes_containing(page, "h1")
        self.lengths: dict[Node, int] = {}
        for node in reversed(_walk(page)):
            children_length = sum(map(self.lengths.get, node.children))
            self.lengths[node] = len(node.text) - node.linked + children_length
        self.page_length = self.lengths[page]


def _is_boilerplate(node: Node, stats: _ContentStats, in_article: bool) -> bool:
    """Return whether a node is boilerplate, based on its tag, names and content.

    Names can mislead: a "sidebar" container with a headline or most of the page's text is a
    layout that has a sidebar, not the sidebar itself.
    """
    if node.tag in _BOILERPLATE_TAGS or (node.tag == "header" and not in_article):
        return True
    if not node.names and node.tag != "form":
        return False
    names = [
        name for name in node.names.split() if not name.startswith(_MODIFIER_PREFIXES)
    ]
    words = {word.lower() for name in names for word in _WORD_PATTERN.findall(name)}
    is_site_header = not _SITE_HEADERS.isdisjoint(names)
    if (
        node.tag != "form"
        and words.isdisjoint(_BOILERPLATE_WORDS)
        and not is_site_header
    ):
        return False
    if node in stats.with_main or (node in stats.with_headline and not is_site_header):
        return False
    is_frame = words.isdisjoint(_COMMENT_WORDS) and any(
        c.tag not in FLOW_TAGS for c in node.children
    )
    return not (is_frame and stats.lengths[node] > _FRAME_SHARE * stats.page_length)


def _strip_boilerplate(page: Node) -> None:
    stats = _ContentStats(page)
    stack = [(page, False)]
    while stack:
        node, in_article = stack.pop()
        in_article = in_article or node.tag in ("article", "main")
        node.children = [
            child
            for child in node.children
            if not _is_boilerplate(child, stats, in_article)
        ]
        stack += [(child, in_article) for child in node.children if child.children]


def _text_blocks(node: Node, allowed_tags: frozenset | None = None) -> list[Node]:
    """List a node's text blocks in document order, visiting only `allowed_tags` if given."""
    return [
        descendant
        for descendant in _walk(node, allowed_tags)
        if descendant.tag == TEXT_TAG
    ]


class Wrapper:
    """The layout shared by pages of one site. With a single page, no text counts as constant."""

    def __init__(self, pages: Sequence[Node]):
        root = Slot(("body", ""), [])
        for page in pages:
            page_tree = _run(_build_slots([page]))
            _run(_merge_page(root, page_tree, match_trees(root, page_tree)[1]))
            _strip_boilerplate(page)
        self._slot: dict[Node, Slot] = {}
        self._index(root)
        self._n_pages = len(pages)
        self._sizes: dict[Slot, tuple[int, int]] = {}

        # Count duplicates of an article only once, or their shared text would look like template.
        self._cores = {page: self._core(page) for page in pages}
        self._witnessed: dict[Slot, Counter] = {}
        self._n_witnesses, seen_texts = 0, set()
        for page, path in self._cores.items():
            texts = {leaf.text for leaf in _text_blocks(path[-1])}
            if 2 * sum(map(len, texts - seen_texts)) > sum(map(len, texts)):
                self._n_witnesses += 1
                seen_texts |= texts
                for slot, text in {
                    (self._slot[leaf], leaf.text) for leaf in _text_blocks(page)
                }:
                    self._witnessed.setdefault(slot, Counter())[text] += 1
        self._menus = {
            slot
            for slot in self._witnessed
            if len(slot.nodes) >= 2 * len(pages)
            and sum(leaf.linked - 0.8 * len(leaf.text) for leaf in slot.nodes) > 0
        }

    def _index(self, root: Slot) -> None:
        stack = [root]
        while stack:
            slot = stack.pop()
            self._slot.update(dict.fromkeys(slot.nodes, slot))
            stack += slot.children

    def _size(self, node: Node) -> tuple[int, int]:
        """Return the flow text length of a node's slot as (distinct non-link text, all text)."""
        slot = self._slot[node]
        if slot not in self._sizes:
            leaves = [
                leaf
                for slot_node in slot.nodes
                for leaf in _text_blocks(slot_node, FLOW_TAGS)
            ]
            length_by_text = {
                leaf.text: len(leaf.text) - leaf.linked for leaf in leaves
            }
            self._sizes[slot] = sum(length_by_text.values()), sum(
                len(leaf.text) for leaf in leaves
            )
        return self._sizes[slot]

    def _core(self, page: Node) -> list[Node]:
        """Return the path from the root to the core node, the highest-weighted layout element."""
        parents, in_article, weights = {}, {}, {}
        for node in _walk(page, _LAYOUT_CONTAINER_TAGS):
            parents.update(dict.fromkeys(node.children, node))
            in_article[node] = in_article.get(parents.get(node)) or (
                node.tag in ("article", "main")
                and len(self._slot[node].nodes) <= self._n_pages
            )
            if node.tag not in FLOW_TAGS:
                weights[node] = self._weight(node, in_article[node])
        path = [max(weights, key=weights.get)]
        while path[-1] is not page:
            path.append(parents[path[-1]])
        return path[::-1]

    def _weight(self, node: Node, in_article: bool) -> float:
        """Score a container by its mean varying text length, boosted by semantic markup."""
        has_headline = any(child.tag == "h1" for child in node.children[:-1])
        mean_length = self._size(node)[0] / (len(self._slot[node].nodes) + 1)
        return mean_length * _MARKUP_WEIGHT ** (in_article + has_headline)

    def _varies(self, node: Node) -> bool:
        varying_length, total_length = self._size(node)
        return 2 * varying_length > total_length

    def _is_template(self, leaf: Node) -> bool:
        slot = self._slot[leaf]
        text_counts = self._witnessed.get(slot, {})
        min_support = 2 if len(text_counts) == 1 else _MIN_SUPPORT
        is_constant = text_counts.get(leaf.text, 0) >= max(
            min_support, _CONSTANT_SHARE * self._n_witnesses
        )
        return is_constant or slot in self._menus

    def _region(self, page: Node) -> list[Node]:
        """Return the core's enclosing article, or else the core, related siblings and headline."""
        *ancestors, core = self._cores[page]
        for node in (core, *reversed(ancestors)):
            if node.tag == "article":
                return [node]
        if not ancestors:
            return [core]

        def is_text_only(node: Node) -> bool:
            return all(child.tag == TEXT_TAG for child in node.children)

        def is_continuation(node: Node) -> bool:
            same_label = (node.tag, node.names) == (core.tag, core.names)
            matches_core = same_label and (
                core.names or (is_text_only(core) and is_text_only(node))
            )
            is_flow_content = node.tag in FLOW_TAGS or node.tag == core.tag == "section"
            return bool(is_flow_content or matches_core) and self._varies(node)

        region = [
            node
            for node in ancestors[-1].children
            if node is core or is_continuation(node)
        ]
        with_headline = _find_nodes_containing(page, "h1")
        if not with_headline.isdisjoint(region):
            return region
        for parent, child in zip(
            reversed(ancestors), (region[0], *reversed(ancestors))
        ):
            for candidate in reversed(parent.children[: parent.children.index(child)]):
                while candidate.tag != "h1" and candidate in with_headline:
                    candidate = next(
                        node for node in candidate.children if node in with_headline
                    )
                if candidate.tag == "h1" and self._varies(candidate):
                    return [candidate, *region]
        return region

    def main_text(self, page: Node) -> str:
        """Extract the article from one of the input pages, one line per block in document order."""
        leaves = (leaf for node in self._region(page) for leaf in _text_blocks(node))
        return "\n".join(leaf.text for leaf in leaves if not self._is_template(leaf))
