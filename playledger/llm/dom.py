"""Parse HTML into a tree of block elements and remove boilerplate identified by tags and attributes."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_TAG = "#text"

# HTML tag categories.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CLOSED_BY = {
    "li": ("li",),
    "tr": ("tr",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th", "tr")),
}

# Tokens in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright disclaimer discussion footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sharing sidebar social sponsor sponsored subscribe topbar widget".split()
)
# Tokens that indicate the article or one of its parts.
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Matches modifier classes, such as "has-sidebar", that describe the layout or topic rather than the element itself.
_MODIFIER = re.compile(
    r"(?<!\S)(?:tag|category)-\S*|(?<![^\s_-])(?:has|with|no)[-_]\S*"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Matches numeric character references beyond the Unicode range that could exceed Python's int conversion limit.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{20,};?")
_TAG_OPENING = re.compile("<[A-Za-z/!?]")
_MAX_DEPTH = 100


@dataclass(slots=True, eq=False)
class Node:
    """A block element or a text node. ``names`` holds the tokens of the class, id and role attributes.

    ``chars``, ``link_chars`` and ``has_headline`` are aggregated over the node's subtree.
    """

    tag: str
    names: tuple[str, ...] = ()
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False
    children: list["Node"] = field(default_factory=list)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))


class _TreeBuilder(HTMLParser):
    """Builds the block tree, flattening inline markup and closing elements as browsers do in common cases."""

    def __init__(self):
        super().__init__()
        self._blocks = [Node("body")]
        # Stack of open elements: (tag, block depth before it opened, whether its content is hidden).
        self._open: list[tuple[str, int, bool]] = [("", 1, False)]
        self._open_tags = Counter()
        self._run: list[str] = []
        self._run_link_chars = 0

    def tree(self, html: str) -> Node:
        # Browsers ignore an unterminated tag, whereas HTMLParser would rescan it from each "<".
        if unterminated_tag := _TAG_OPENING.search(html, html.rfind(">") + 1):
            html = html[: unterminated_tag.start()]
        self.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html))
        self.close()
        self._end_run()
        return self._blocks[0]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat "<![" as the start of a comment, as browsers do. The base implementation may raise."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_run()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            while (
                innermost_tag := self._blocks[-1].tag
            ) == "p" or tag in _CLOSED_BY.get(innermost_tag, ()):
                self.handle_endtag(innermost_tag)
        names, is_hidden = _parse_attributes(dict(attrs)) if attrs else ((), False)
        is_hidden = is_hidden or self._open[-1][2] or tag in _IGNORED_TAGS
        if tag not in _BLOCK_TAGS and not (
            self._open_tags["pre"] or self._open_tags["code"]
        ):
            is_hidden = is_hidden or not _BOILERPLATE_WORDS.isdisjoint(names)
        is_parent_hidden = self._open[-1][2]
        self._open.append((tag, len(self._blocks), is_hidden))
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS and not is_parent_hidden:
            self._end_run()
            # Blocks past the depth limit still split text nodes, but are not nested any further.
            if len(self._blocks) < _MAX_DEPTH:
                self._blocks[-1].children.append(node := Node(tag, names))
                self._blocks.append(node)

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, depth, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS and not self._open[-1][2]:
                self._end_run()
                del self._blocks[depth:]

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._run.append(data)
            if self._open_tags["a"]:
                self._run_link_chars += len(data.strip())

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._blocks[-1].children.append(
                    Node(TEXT_TAG, (), text, len(text), self._run_link_chars)
                )
            self._run, self._run_link_chars = [], 0


def _parse_attributes(attributes: dict) -> tuple[tuple[str, ...], bool]:
    """Return an element's lowercased class, id and role tokens, and whether it is hidden."""
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    return (
        tuple(map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", names)))),
        is_hidden,
    )


def _prune_and_aggregate(node: Node) -> None:
    """Drop children without text and recompute the node's statistics from the rest."""
    node.children = [child for child in node.children if child.chars]
    node.chars = node.link_chars = 0
    node.has_headline = node.tag == "h1"
    for child in node.children:
        node.chars += child.chars
        node.link_chars += child.link_chars
        node.has_headline |= child.has_headline


def _is_boilerplate(node: Node, page_chars: int, ancestor_tags: frozenset[str]) -> bool:
    # An element with the headline and most of the text wraps the article, regardless of its tag or attributes.
    if node.has_headline and (
        node.tag in ("article", "main") or 2 * node.chars > page_chars
    ):
        return False
    # By HTML convention, a nested <article> is a user comment.
    is_comment = node.tag == "article" and "article" in ancestor_tags
    return (
        is_comment
        or node.tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(node.names)
    )


def _remove_boilerplate(
    node: Node, page_chars: int, ancestor_tags: frozenset[str] = frozenset()
) -> list[Node]:
    """Prune boilerplate in place and return the node's replacement: itself, nothing, or an article header's headings."""
    if node.tag == TEXT_TAG or node.tag == "h1" and "article" in ancestor_tags:
        return [node]
    if _is_boilerplate(node, page_chars, ancestor_tags):
        in_article = ancestor_tags & {"article", "main"} or _ARTICLE_WORDS.intersection(
            node.names
        )
        is_article_header = in_article and "header" in (node.tag, *node.names)
        return (
            [descendant for descendant in node.walk() if descendant.tag in ("h1", "h2")]
            if is_article_header
            else []
        )
    ancestor_tags |= {node.tag}
    node.children = [
        cleaned
        for child in node.children
        for cleaned in _remove_boilerplate(child, page_chars, ancestor_tags)
    ]
    _prune_and_aggregate(node)
    return [node]


def parse(html: str) -> Node:
    """Parse a page into a tree of visible content blocks, decoding character references and collapsing whitespace."""
    root = _TreeBuilder().tree(html)
    for node in reversed([node for node in root.walk() if node.tag != TEXT_TAG]):
        _prune_and_aggregate(node)
    _remove_boilerplate(root, root.chars)
    return root
