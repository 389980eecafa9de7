"""Wrapper induction: infer a site's template from a few pages and extract their articles.

Each page's DOM tree is aligned with an incrementally built template using simple tree matching (Yang,
"Identifying syntactic differences between two programs", 1991). Text that repeats in the same slot across
pages is boilerplate. Slots whose text varies hold the content.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from playledger.llm.dom import TEXT_TAG, Node

# A node's tag, its names, and the distinct shapes of its children. Siblings with the same shape, such as the
# paragraphs of an article, share a slot, so their count does not affect the alignment.
Shape = tuple[str, tuple[str, ...], tuple]

_PROSE_TAGS = frozenset(
    (
        TEXT_TAG,
        "p",
        "h1",
        "h2",
        "h3",
        "h4",
        "h5",
        "h6",
        "ul",
        "ol",
        "dl",
        "blockquote",
        "pre",
    )
)

# Text is constant if it occurs in this share of a slot's stories (deduplicated pages), given a minimum story count.
# Articles occasionally share a paragraph by chance, so the minimum is higher for slots that also have varying text.
_CONSTANT_SHARE = 0.9
_STORIES_FOR_A_SLOT = 2
_STORIES_AMONG_VARYING = 3
_STORIES_IN_AN_ARTICLE = 8
# Minimum share of all stories that must fill a slot for it to count as part of the site's layout.
_LAYOUT_SHARE = 0.2


@dataclass(slots=True, eq=False)
class Slot:
    """A template node that maps each text seen at this position to the IDs of the stories containing it."""

    tag: str
    names: tuple[str, ...] = ()
    is_headline: bool = False
    in_article: bool = False
    children: list["Slot"] = field(default_factory=list)
    stories: dict[str, set[int]] = field(default_factory=lambda: defaultdict(set))
    chars: int = 0
    link_chars: int = 0

    def template_texts(self, story_count: int) -> set[str]:
        """Return this slot's boilerplate: its constant texts, or all texts if the slot is mostly links."""
        if self.is_headline and self.in_article:
            return set()
        if 2 * self.link_chars > self.chars and not (
            self.in_article or self.is_headline
        ):
            return set(self.stories)
        slot_story_count = len(set().union(*self.stories.values()))
        if slot_story_count < _LAYOUT_SHARE * story_count:
            return set()
        constant_texts = {
            text
            for text, ids in self.stories.items()
            if len(ids) >= _CONSTANT_SHARE * slot_story_count
        }
        if len(constant_texts) == len(self.stories):
            return constant_texts if slot_story_count >= _STORIES_FOR_A_SLOT else set()
        if not self.in_article:
            return (
                constant_texts if slot_story_count >= _STORIES_AMONG_VARYING else set()
            )
        # If most of an article is constant, the pages are near-duplicates of one story.
        is_minority = 2 * slot_story_count * sum(map(len, constant_texts)) < sum(
            len(t) * len(s) for t, s in self.stories.items()
        )
        return (
            constant_texts
            if slot_story_count >= _STORIES_IN_AN_ARTICLE and is_minority
            else set()
        )


def simple_tree_matching(slot: Slot, shape: Shape) -> tuple[int, tuple]:
    """Return the score and pairs of the best matching that preserves ancestry and sibling order.

    Nodes match if they have the same tag, and score double if their names also match. Each pair holds the
    index of one of the shape's children, its matched slot, and the pairs of its own children.
    """
    tag, names, children = shape
    if slot.tag != tag:
        return 0, ()
    dp_row = [(0, ())] * (len(children) + 1)
    for candidate in slot.children:
        prev_row, dp_row = dp_row, [(0, ())]
        for index, child in enumerate(children):
            score, pairs = simple_tree_matching(candidate, child)
            best_unmatched = max(
                prev_row[index + 1], dp_row[index], key=lambda entry: entry[0]
            )
            if prev_row[index][0] + score > best_unmatched[0]:
                dp_row.append(
                    (
                        prev_row[index][0] + score,
                        (*prev_row[index][1], (index, candidate, pairs)),
                    )
                )
            else:
                dp_row.append(best_unmatched)
    return dp_row[-1][0] + 1 + (slot.names == names), dp_row[-1][1]


def _extend_template(slot: Slot, shape: Shape, pairs: tuple) -> dict:
    """Add slots for unmatched children, and return a mapping from each child shape to its slot and nested mapping."""
    matches = {index: (child, child_pairs) for index, child, child_pairs in pairs}
    placements, insert_index = {}, 0
    for index, child_shape in enumerate(shape[2]):
        if index in matches:
            child, child_pairs = matches[index]
            insert_index = slot.children.index(child, insert_index) + 1
        else:
            (tag, names, _), child_pairs = child_shape, ()
            child = Slot(
                tag,
                names,
                slot.is_headline or tag == "h1",
                slot.in_article or tag == "article",
            )
            slot.children.insert(insert_index, child)
            insert_index += 1
        placements[child_shape] = child, _extend_template(
            child, child_shape, child_pairs
        )
    return placements


def _compute_shapes(page: Node) -> dict[Node, Shape]:
    shapes = {}
    for node in reversed(list(page.walk())):
        shapes[node] = (
            node.tag,
            node.names,
            tuple(dict.fromkeys(map(shapes.get, node.children))),
        )
    return shapes


class Wrapper:
    """An article extraction template induced from pages of a single host."""

    def __init__(self, pages: Sequence[Node]):
        self._template = Slot("body")
        self._slots: dict[Node, Slot] = {}
        self._placements: dict[Shape, dict] = {}
        story_ids: dict[tuple, int] = {}
        for page in pages:
            self._align(page)
            text_nodes = [node for node in page.walk() if node.tag == TEXT_TAG]
            # Duplicate pages share a story ID; otherwise all their text would look constant.
            story_nodes = [
                node for node in text_nodes if self._slots[node].in_article
            ] or text_nodes
            story_id = story_ids.setdefault(
                tuple(node.text for node in story_nodes), len(story_ids)
            )
            for node in text_nodes:
                slot = self._slots[node]
                slot.stories[node.text].add(story_id)
                slot.chars += node.chars
                slot.link_chars += node.link_chars
        text_slots = {slot for slot in self._slots.values() if slot.tag == TEXT_TAG}
        self._template_texts = {
            slot: slot.template_texts(len(story_ids)) for slot in text_slots
        }
        self._content_chars = Counter()
        self._uses = Counter()
        for page in pages:
            self._weigh(page)

    def article(self, page: Node) -> list[str]:
        """Extract the article's text blocks in document order. ``page`` must be one of the input pages."""
        candidates = {
            node for root in self._content_roots(page) for node in root.walk()
        }
        if not any(node.tag == "h1" for node in candidates):
            candidates.update(
                node for node in page.walk() if self._slots[node].is_headline
            )
        return [
            node.text
            for node in page.walk()
            if node in candidates and self._is_content(node)
        ]

    def _align(self, page: Node) -> None:
        shapes = _compute_shapes(page)
        shape = shapes[page]
        if shape not in self._placements:
            self._placements[shape] = _extend_template(
                self._template, shape, simple_tree_matching(self._template, shape)[1]
            )
        stack = [(page, self._template, self._placements[shape])]
        while stack:
            node, slot, placements = stack.pop()
            self._slots[node] = slot
            stack.extend((child, *placements[shapes[child]]) for child in node.children)

    def _is_content(self, node: Node) -> bool:
        return (
            node.tag == TEXT_TAG
            and node.text not in self._template_texts[self._slots[node]]
        )

    def _weigh(self, node: Node) -> int:
        chars = (
            node.chars
            if self._is_content(node)
            else sum(map(self._weigh, node.children))
        )
        self._content_chars[self._slots[node]] += chars
        self._uses[self._slots[node]] += 1
        return chars

    def _usual_chars(self, node: Node) -> float:
        """Return the slot's mean content length across pages, so a teaser does not outrank one short article."""
        return self._content_chars[self._slots[node]] / self._uses[self._slots[node]]

    def _content_roots(self, page: Node) -> list[Node]:
        """Return the page's plausible ``article`` elements, or else the innermost block with most of its content."""
        articles = [node for node in page.walk() if node.tag == "article"]
        long_articles = [
            node
            for node in articles
            if 3 * self._usual_chars(node) >= self._usual_chars(page)
        ]
        if (
            article_roots := [node for node in articles if node.has_headline]
            or long_articles
        ):
            return article_roots
        root = next((node for node in page.walk() if node.tag == "main"), page)
        title = self._title(root)
        while child := next(self._narrower(root, title), None):
            root = child
        return [root]

    def _title(self, root: Node) -> Node | None:
        """Return the first non-boilerplate h1, or else the only h2. Multiple h2s are treated as section headings."""
        headings = [
            node
            for node in root.walk()
            if node.tag in ("h1", "h2") and self._usual_chars(node)
        ]
        return next(
            (node for node in headings if node.tag == "h1" or len(headings) == 1), None
        )

    def _narrower(self, node: Node, title: Node | None) -> Iterator[Node]:
        """Yield the children that could contain the entire article, best candidate first."""
        total_chars = sum(map(self._usual_chars, node.children))
        slot_counts = Counter(self._slots[child] for child in node.children)
        containers = [
            child
            for child in node.children
            if child.tag not in _PROSE_TAGS and slot_counts[self._slots[child]] == 1
        ]
        for child in containers:
            # A block with little more than the title is only a heading for its siblings.
            if title in child.walk() and self._usual_chars(child) > max(
                total_chars / 4, 3 * self._usual_chars(title)
            ):
                yield child
        if not any(
            child.tag in (*_PROSE_TAGS, "section") and self._usual_chars(child)
            for child in node.children
        ):
            yield from (
                child
                for child in containers
                if 2 * self._usual_chars(child) > total_chars
            )
