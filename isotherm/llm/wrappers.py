"""Wrapper induction: infer a site's template from its pages and extract their main content.

Pages are incrementally aligned with the template by simple tree matching, as in Zhai and Liu, "Web
data extraction based on partial tree alignment" (WWW 2005). Text at the same position on most pages
is boilerplate. The slot with the most variable text is the article.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from isotherm.llm.dom import LAYOUT_TAGS, Node

# Initial band width for aligning siblings. The band widens until the result is provably optimal.
FIRST_BAND = 32

# Minimum fraction and number of pages on which text must appear to count as boilerplate. Plain
# paragraphs within the article need more pages, since two articles may share a sentence.
CONSTANT_SHARE = 0.75
MIN_PAGES = 2
MIN_PAGES_FOR_PROSE = 5

# Fraction of an element's variable text that a child must exceed to be the article's container.
DOMINANT_SHARE = 0.6

# Weight that text in a list of records, such as comments or teasers, contributes to its container.
RECORD_WEIGHT = 0.1

# Pseudo-tag added to an element's set of subtree tags if it contains non-link text.
TEXT_NODE_LABEL = "#text"

Matches = list[tuple[int, int, "Matches"]]


@dataclass(slots=True, eq=False)
class Slot:
    """A template node. ``seen`` holds page counts per child label and per (label, text) pair."""

    label: str
    children: list["Slot"] = field(default_factory=list)
    seen: Counter | None = None
    pages: int = 0
    varying: float = 0


@dataclass(slots=True, eq=False)
class _Shape:
    """An interned tree shared by subtrees of equal structure and labels. Caches its matchings."""

    label: str
    children: tuple["_Shape", ...]
    size: int
    below: dict["_Shape", tuple[int, Matches]] = field(default_factory=dict)


def match_trees(
    slots: Sequence[Slot | Node], nodes: Sequence[Node]
) -> tuple[int, Matches]:
    """Find the maximum top-down, order-preserving matching of two forests (Yang, 1991).

    Returns its size and, for each matched pair of roots, their indices and child matches.
    """
    shapes: dict[tuple, _Shape] = {}

    def intern_shape(tree: Slot | Node) -> _Shape:
        children = tuple(map(intern_shape, tree.children))
        if (key := (tree.label, children)) not in shapes:
            shapes[key] = _Shape(*key, 1 + sum(child.size for child in children))
        return shapes[key]

    return _match_forests([*map(intern_shape, slots)], [*map(intern_shape, nodes)])


def _match_forests(
    slots: Sequence[_Shape], nodes: Sequence[_Shape]
) -> tuple[int, Matches]:
    """Match the common prefix and suffix directly, which is optimal, and search only the middle."""
    start, slots_end, nodes_end = 0, len(slots), len(nodes)
    while start < min(slots_end, nodes_end) and slots[start] is nodes[start]:
        start += 1
    while (
        start < min(slots_end, nodes_end)
        and slots[slots_end - 1] is nodes[nodes_end - 1]
    ):
        slots_end = slots_end - 1
        nodes_end = nodes_end - 1

    middle_pairs = _find_best_pairs(slots[start:slots_end], nodes[start:nodes_end])
    pairs = [(i, i) for i in range(start)] + [
        (start + i, start + j) for i, j in middle_pairs
    ]
    pairs += zip(range(slots_end, len(slots)), range(nodes_end, len(nodes)))
    total, matches = 0, []
    for i, j in pairs:
        size, child_matches = _match_children(slots[i], nodes[j])
        total += 1 + size
        matches.append((i, j, child_matches))
    return total, matches


def _match_children(slot: _Shape, node: _Shape) -> tuple[int, Matches]:
    if node not in slot.below:
        slot.below[node] = _match_forests(slot.children, node.children)
    return slot.below[node]


def _find_best_pairs(
    slots: Sequence[_Shape], nodes: Sequence[_Shape]
) -> list[tuple[int, int]]:
    """Return the index pairs of the roots in a maximum matching.

    A matching outside the band skips more than ``band`` roots of the shorter forest. Its size is
    therefore bounded by the total size of the largest remaining trees in either forest.
    """
    if not slots or not nodes:
        return []
    band = FIRST_BAND
    while True:
        size, pairs = _find_pairs_in_band(slots, nodes, band)
        max_roots = min(len(slots), len(nodes)) - band - 1
        if max_roots <= 0 or size >= min(
            _match_size_upper_bound(slots, nodes, max_roots),
            _match_size_upper_bound(nodes, slots, max_roots),
        ):
            return pairs
        band = 2 * band + 1


def _match_size_upper_bound(
    trees: Sequence[_Shape], other_trees: Sequence[_Shape], max_roots: int
) -> int:
    labels = {other.label for other in other_trees}
    return sum(sorted(tree.size for tree in trees if tree.label in labels)[-max_roots:])


def _find_pairs_in_band(
    slots: Sequence[_Shape], nodes: Sequence[_Shape], band: int
) -> tuple[int, list[tuple[int, int]]]:
    """Find the maximum matching with root offsets of at most ``band`` plus the length difference."""
    lookback = band + max(len(slots) - len(nodes), 0)
    lookahead = band + max(len(nodes) - len(slots), 0)
    best: list[tuple[int, tuple]] = [(0, ())] * (len(nodes) + 1)
    for i, slot in enumerate(slots):
        start = max(0, i - lookback)
        diagonal = best[start]
        for j in range(start, min(len(nodes), i + lookahead + 1)):
            choice = best[j] if best[j][0] > best[j + 1][0] else best[j + 1]
            if slot.label == nodes[j].label:
                size = diagonal[0] + 1 + _match_children(slot, nodes[j])[0]
                if size > choice[0]:
                    choice = (size, ((i, j), diagonal[1]))
            diagonal, best[j + 1] = best[j + 1], choice

    size, backpointer = max(best, key=lambda entry: entry[0])
    reversed_pairs = []
    while backpointer:
        pair, backpointer = backpointer
        reversed_pairs.append(pair)
    return size, reversed_pairs[::-1]


class Wrapper:
    """A template induced from one site's pages. Duplicate pages count once towards text support."""

    def __init__(self, pages: Sequence[Node]):
        self.slots: dict[Node, Slot] = {}
        self.support: dict[Node, int] = {}
        self.holds: dict[Node, set[str]] = {}
        root, seen_hashes = Slot("body"), set()
        for page in pages:
            content_hash = hash(tuple(_iter_texts(page)))
            self._align(root, page, match_trees(root.children, page.children)[1])
            if content_hash not in seen_hashes:
                seen_hashes.add(content_hash)
                self._count(page)
        for page in pages:
            self._weigh(page)

    def main_text(self, page: Node) -> str:
        """Extract the article text from one of the pages used to build the template."""
        return " ".join(self._towards_article(page, declared=False))

    def _align(self, slot: Slot, node: Node, matches: Matches) -> None:
        """Assign ``node`` to ``slot``, inserting a new slot at each unmatched child's position."""
        self.slots[node] = slot
        slot.pages += 1
        if not node.children:
            return
        merged, next_slot, next_node = [], 0, 0
        for i, j, child_matches in [
            *matches,
            (len(slot.children), len(node.children), None),
        ]:
            merged += slot.children[next_slot:i]
            for child in node.children[next_node:j]:
                merged.append(Slot(child.label))
                self._align(merged[-1], child, [])
            if child_matches is not None:
                merged.append(slot.children[i])
                self._align(slot.children[i], node.children[j], child_matches)
            next_slot, next_node = i + 1, j + 1
        slot.children = merged

    def _count(self, node: Node) -> None:
        slot = self.slots[node]
        children = _get_content_children(node)
        slot.seen = slot.seen or Counter()
        slot.seen.update(
            {key for c in children for key in (c.label, (c.label, c.text))}
        )
        for child in children:
            if child.children:
                self._count(child)

    def _weigh(self, node: Node) -> float:
        """Return the weight of variable non-link text under ``node`` and add it to its slot."""
        slot = self.slots[node]
        text_length = 0 if node.linked else len(node.text)
        subtree_tags = {node.tag, TEXT_NODE_LABEL} if text_length else {node.tag}
        total_weight = text_length if self.support.get(node, 0) < MIN_PAGES else 0
        if children := _get_content_children(node):
            page_counts = slot.seen or Counter()
            container_labels = {
                c.label for c in children if c.children and c.tag in ("div", "li")
            }
            record_labels = {
                label for label in container_labels if _is_repeating_label(slot, label)
            }
            for child in children:
                if (
                    page_counts[child.label, child.text]
                    >= CONSTANT_SHARE * page_counts[child.label]
                ):
                    self.support[child] = page_counts[child.label, child.text]
                weight = self._weigh(child)
                is_record = (
                    child.label in record_labels and "h1" not in self.holds[child]
                )
                total_weight += RECORD_WEIGHT * weight if is_record else weight
                subtree_tags |= self.holds[child]
        self.holds[node] = subtree_tags
        slot.varying += total_weight
        return total_weight

    def _weight(self, node: Node) -> float:
        return self.slots[node].varying / self.slots[node].pages

    def _towards_article(self, node: Node, declared: bool) -> Iterator[str]:
        """Descend to the article and yield its text, pruning lower-weight slots at each level."""
        children = _get_content_children(node)
        containers = [
            child
            for child in children
            if child.tag in LAYOUT_TAGS or child.tag == "form"
        ]
        semantic_containers = [
            c for c in containers if self.holds[c] & {"article", "main"}
        ]
        main = max(semantic_containers or containers, key=self._weight, default=None)
        declared = declared or node.tag in ("article", "main")
        if node.tag == "article" or main is None:
            yield from self._article(node, declared)
            return

        # Siblings with the main container's label are article sections, unless in a fixed grid.
        is_grid = (
            main.label in ("div", "table", "tr", "td") and self.slots[node].pages > 1
        )
        is_grid = is_grid and not _is_repeating_label(self.slots[node], main.label)
        sections = (
            [main]
            if is_grid
            else [c for c in semantic_containers or containers if c.label == main.label]
        )
        if not semantic_containers and sum(
            map(self._weight, sections)
        ) <= DOMINANT_SHARE * self._weight(node):
            yield from self._article(node, declared)
            return
        if (
            node.text
            and not semantic_containers
            and self.support.get(node, 0) < MIN_PAGES
        ):
            yield node.text
        selected = set(sections)
        for child in children:
            is_plain = child.label == child.tag and child.tag not in LAYOUT_TAGS
            if child is main and len(selected) == 1:
                yield from self._towards_article(child, declared)
            elif child in selected or (
                not semantic_containers and (is_plain or "h1" in self.holds[child])
            ):
                yield from (
                    self._article(child, bool(semantic_containers))
                    if self._weight(child)
                    else ()
                )

    def _article(self, node: Node, declared: bool) -> Iterator[str]:
        support_threshold = MIN_PAGES_FOR_PROSE if node.label == node.tag else MIN_PAGES
        if node.text and self.support.get(node, 0) < support_threshold:
            yield node.text
        for child in _get_content_children(node):
            if declared:
                is_content = child.tag != "div" or TEXT_NODE_LABEL in self.holds[child]
            else:
                is_content = self._weight(child) or not (
                    child.children or child.tag == "div"
                )
            if is_content:
                yield from self._article(child, declared)


def _is_repeating_label(slot: Slot, label: str) -> bool:
    """Return whether the children with ``label`` form a list whose length varies across pages."""
    page_counts = [child.pages for child in slot.children if child.label == label]
    return (
        len(page_counts) > 2
        if slot.pages == 1
        else len(page_counts) > 1 and min(page_counts) < slot.pages
    )


def _get_content_children(node: Node) -> list[Node]:
    return node.children and [child for child in node.children if not child.furniture]


def _iter_texts(node: Node) -> Iterator[str]:
    yield node.text
    for child in _get_content_children(node):
        yield from _iter_texts(child)
