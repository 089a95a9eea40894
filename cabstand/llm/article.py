"""Separate a page's article text from its template, using slot statistics from the host's wrapper."""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from cabstand.llm.html_blocks import TEXT_TAG, Node
from cabstand.llm.wrappers import Term, iter_terms, build_expression, match_slots

# Tags, and keywords in class names, ids and roles, that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies footer header hidden masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl figure ol p pre ul".split())

# Article text counts as template only if it is on at least this many pages, and on every page that fills its slot.
MIN_TEMPLATE_PAGES = 4
MAX_LINK_DENSITY = 0.8
# Minimum fraction of the expected text that an element must contain to be selected as the article.
LANDMARK_SHARE = 0.25
CONTAINER_SHARE = 0.6

# Class names such as "has-sidebar" describe the surrounding layout, not the element itself.
_LAYOUT_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)-\S+")
_WORD_PATTERN = re.compile(r"[a-z]+")


@dataclass(frozen=True)
class Evidence:
    """Text statistics for one slot, aggregated over ``pages`` pages.

    ``constants`` holds the hashes of texts found in the slot on every page. ``lowest`` and ``highest`` are the min
    and max page fingerprints (headlines plus longest text), and are equal if all pages duplicate one article.
    """

    pages: int
    chars: int
    link_chars: int
    constants: frozenset[int]
    lowest: int
    highest: int

    def __add__(self, other: "Evidence") -> "Evidence":
        return Evidence(
            self.pages + other.pages,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            self.constants & other.constants,
            min(self.lowest, other.lowest),
            max(self.highest, other.highest),
        )

    def is_template(self, text: str) -> bool:
        return (
            bool(self.constants)
            and self.lowest != self.highest
            and _hash(text) in self.constants
        )


def build_page_sample(page: Node) -> list[Term]:
    """Build the expression for one page, with ``Evidence`` in each text slot."""
    expression = build_expression(page)
    texts = [(node.text, parent.tag) for node, parent in _iter_text_nodes(page, False)]
    longest_text = max((text for text, _ in texts), key=len, default="")
    fingerprint = _hash(
        "".join(text for text, tag in texts if tag in ("h1", "h2")) + longest_text
    )
    for term in iter_terms(expression):
        if term.label == TEXT_TAG:
            term.filling = _build_evidence(term.filling, fingerprint)
    return expression


def extract_article_blocks(page: Node, wrapper: list[Term]) -> list[str]:
    """Return the article's text blocks in document order. Text with no wrapper slot uses this page's statistics.

    The article is the element whose slots contain most of the non-template text across the host's pages. Using
    host-level averages rather than this page's text lengths finds a short article even next to a long sidebar.
    """
    stats_by_node: dict[Node, Evidence] = {}
    scores: dict[Node, float] = {}
    for wrapper_slot, page_slot in match_slots(wrapper, build_expression(page)):
        stats = (
            wrapper_slot.filling
            if wrapper_slot
            else _build_evidence(page_slot.filling, 0)
        )
        expected_chars = (
            (stats.chars - stats.link_chars) / stats.pages / len(page_slot.filling)
        )
        for node in page_slot.filling:
            stats_by_node[node], scores[node] = stats, (
                0.0 if stats.is_template(node.text) else expected_chars
            )

    def is_content(node: Node, parent: Node) -> bool:
        stats = stats_by_node[node]
        if (
            parent.tag != "h1"
            and stats.pages >= MIN_TEMPLATE_PAGES
            and stats.is_template(node.text)
        ):
            return False
        return (
            parent.tag == "p"
            or parent.tag in HEADING_TAGS
            or stats.link_chars <= MAX_LINK_DENSITY * stats.chars
        )

    _propagate_scores(page, False, scores)
    article_nodes = set(_find_article_element(page, scores).walk())
    text_nodes = list(_iter_text_nodes(page, False))
    if not any(
        parent.tag == "h1" and node in article_nodes for node, parent in text_nodes
    ):
        article_nodes.update(
            node for node, parent in text_nodes if parent.tag == "h1" and scores[node]
        )
    return [
        node.text
        for node, parent in text_nodes
        if node in article_nodes and is_content(node, parent)
    ]


def _hash(text: str) -> int:
    return zlib.crc32(text.encode())


def _build_evidence(nodes: list[Node], fingerprint: int) -> Evidence:
    text_hashes = frozenset(_hash(node.text) for node in nodes)
    chars = sum(len(node.text) for node in nodes)
    link_chars = sum(node.link_chars for node in nodes)
    return Evidence(1, chars, link_chars, text_hashes, fingerprint, fingerprint)


def _is_boilerplate(node: Node, in_article: bool) -> bool:
    if not node.names and node.tag not in BOILERPLATE_TAGS:
        return False
    markers = BOILERPLATE_KEYWORDS.intersection(
        _WORD_PATTERN.findall(_LAYOUT_CLASS_PATTERN.sub("", node.names))
    ) | BOILERPLATE_TAGS & {node.tag}
    if not markers:
        return False
    subtree_tags = {descendant.tag for descendant in node.walk()}
    is_article_header = (
        in_article
        and markers == {"header"}
        and not HEADING_TAGS.isdisjoint(subtree_tags)
    )
    return not (
        is_article_header or "main" in subtree_tags or {"article", "h1"} <= subtree_tags
    )


def _content_children(parent: Node, in_article: bool) -> list[Node]:
    return [node for node in parent.children if not _is_boilerplate(node, in_article)]


def _iter_text_nodes(parent: Node, in_article: bool) -> Iterator[tuple[Node, Node]]:
    """Yield each text node with its parent element, skipping boilerplate."""
    for node in _content_children(parent, in_article):
        if node.tag == TEXT_TAG:
            yield node, parent
        else:
            yield from _iter_text_nodes(
                node, in_article or node.tag in ("article", "main")
            )


def _propagate_scores(node: Node, in_article: bool, scores: dict[Node, float]) -> float:
    """Sum text node ``scores`` into their ancestor elements in place, skipping boilerplate."""
    if node.tag != TEXT_TAG:
        in_article = in_article or node.tag in ("article", "main")
        scores[node] = sum(
            _propagate_scores(child, in_article, scores)
            for child in _content_children(node, in_article)
        )
    return scores[node]


def _find_article_element(page: Node, scores: dict[Node, float]) -> Node:
    current = page
    for tag in ("main", "article"):
        landmarks = [
            node for node in current.walk() if node.tag == tag and node in scores
        ]
        best = max(landmarks, key=scores.get, default=None)
        if best and (
            scores[best] >= LANDMARK_SHARE * scores[current]
            or any(n.tag == "h1" for n in best.walk())
        ):
            current = best
    while current.tag != "article":
        candidates = [
            node for node in current.children if scores.get(node) and node.tag != "h1"
        ]
        best = max(candidates, key=scores.get, default=None)
        if (
            not best
            or best.tag == TEXT_TAG
            or scores[best] < CONTAINER_SHARE * scores[current]
        ):
            break
        if any(
            node.tag in PROSE_TAGS or node is not best and _is_continuation(node, best)
            for node in candidates
        ):
            break
        current = best
    return current


def _is_continuation(node: Node, other: Node) -> bool:
    """Return whether two siblings belong to the same repeated structure, such as the sections of an article."""
    return (node.tag, node.names) == (other.tag, other.names) and (
        node.tag == "section" or bool(node.names)
    )
