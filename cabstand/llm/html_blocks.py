"""Parse HTML into a tree of block elements and text nodes. Inline markup is flattened into the surrounding text."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

TEXT_TAG = "#text"
# Elements nested deeper than this still split the text, but do not get their own nodes.
MAX_DEPTH = 100

# HTML elements that start a new block, and the void elements among them.
BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table"
    " td th tr ul".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
# Elements whose content is skipped because it is not body text.
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects integer strings with thousands of digits, and no valid code point needs that many.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_DIGITS_PATTERN = re.compile(r"\d+")


@dataclass(eq=False)
class Node:
    """A block element or text node (``TEXT_TAG``). ``names`` holds its class, id and role with digits removed."""

    tag: str
    names: str = ""
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += node.children[::-1]


def parse_blocks(page_html: str) -> Node:
    """Parse any string into a block tree. Like a browser, close unclosed elements and ignore unmatched end tags."""
    builder = _BlockTreeBuilder()
    tokens = _MARKUP_PATTERN.split(page_html)
    builder.add_text(tokens[0])
    for closing_slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_text()
    return builder.open[0]


class _BlockTreeBuilder:
    def __init__(self) -> None:
        self.open = [Node("body")]
        # Open blocks omitted from the tree because they exceed MAX_DEPTH or are inside a SKIPPED_TAGS element.
        self._skipped: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._opaque: str | None = None

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and self._opaque:
            self._skipped[tag] += 1
        elif tag in BLOCK_TAGS:
            self.end_text()
            if tag not in BREAK_TAGS:
                self._push(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in SKIPPED_TAGS and not self._opaque and not attributes.endswith("/"):
            self._opaque = tag

    def end(self, tag: str) -> None:
        if tag == self._opaque:
            self._opaque = None
            self._skipped.clear()
        elif tag == "a":
            self._in_link = False
        elif self._skipped.get(tag):
            self._skipped[tag] -= 1
            if not self._opaque:
                self.end_text()
        elif tag in BLOCK_TAGS:
            self.end_text()
            self._pop(tag)

    def add_text(self, text: str) -> None:
        if not self._opaque:
            self._pieces.append(
                html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._link_chars += len(text.strip()) if self._in_link else 0

    def end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.open[-1].children.append(
                    Node(
                        TEXT_TAG, text=text, link_chars=min(self._link_chars, len(text))
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _push(self, tag: str, attributes: str) -> None:
        while self.open[-1].tag == "p" or self.open[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self.open.pop()
        if len(self.open) >= MAX_DEPTH:
            self._skipped[tag] += 1
            return
        node = Node(tag, _extract_selector_names(attributes) if attributes else "")
        self.open[-1].children.append(node)
        self.open.append(node)

    def _pop(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                self._skipped.clear()
                self._opaque = None
                return


def _extract_selector_names(attributes: str) -> str:
    values = {
        name: "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        names += " hidden"
    return " ".join(_DIGITS_PATTERN.sub("", names).split())
