"""Union-free regular expressions over page blocks, inferred by alignment (Crescenzi et al., 2001).

An expression is a sequence of terms: text slots, elements and groups, each possibly optional or repeated. There
is no alternation, so two expressions can always be aligned and merged into one that matches both.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from typing import Any

from cabstand.llm.html_blocks import TEXT_TAG, Node

# Maximum number of sibling terms in a detectable repeating pattern.
MAX_PERIOD = 4
# Without a class, these elements can only be distinguished by their content.
_GENERIC_TAGS = frozenset({"div", "table", "tr", "td"})


@dataclass(eq=False)
class Term:
    """An expression term. ``filling`` holds a text slot's matches and can be any type that supports ``+=``."""

    label: str
    body: list["Term"] = field(default_factory=list)
    filling: Any = None
    optional: bool = False
    repeated: bool = False

    @property
    def is_group(self) -> bool:
        return self.label.startswith("(")


def build_expression(parent: Node) -> list[Term]:
    """Build the expression for a page's blocks, collapsing repeats. Each slot holds its matched text nodes."""
    # Collapse single-term repeats first, so groups are detected regardless of the run lengths inside them.
    return _collapse_repeats(
        _collapse_repeats(map(_node_to_term, parent.children), 1), MAX_PERIOD
    )


def generalise(wrapper: list[Term], sample: list[Term]) -> list[Term]:
    """Merge two expressions into one that matches both, reusing their terms. Unmatched terms become optional."""
    merged = []
    for wrapper_term, sample_term in _align(wrapper, sample):
        if wrapper_term and sample_term:
            _merge_term(wrapper_term, sample_term)
        else:
            (wrapper_term or sample_term).optional = True
        merged.append(wrapper_term or sample_term)
    return merged


def match_slots(
    wrapper: list[Term], page: list[Term]
) -> Iterator[tuple[Term | None, Term]]:
    """Yield ``(wrapper_slot, page_slot)`` for each text slot in ``page``. The wrapper slot is None if unmatched."""
    for wrapper_term, page_term in _align(wrapper, page):
        if page_term and page_term.label == TEXT_TAG:
            yield wrapper_term, page_term
        elif page_term:
            yield from match_slots(
                wrapper_term.body if wrapper_term else [], page_term.body
            )


def iter_terms(expression: list[Term]) -> Iterator[Term]:
    for term in expression:
        yield term
        if term.body:
            yield from iter_terms(term.body)


def render_expression(expression: list[Term]) -> str:
    """The expression as text, such as ``<h1>#text</h1>(<p>#text</p>)+``."""
    parts = []
    for term in expression:
        inner = TEXT_TAG if term.label == TEXT_TAG else render_expression(term.body)
        if term.label != TEXT_TAG and not term.is_group:
            inner = f"<{term.label}>{inner}</{term.label.partition('.')[0]}>"
        quantifier = (
            ("*" if term.optional else "+")
            if term.repeated
            else ("?" if term.optional else "")
        )
        parts.append(f"({inner}){quantifier}" if quantifier else inner)
    return "".join(parts)


def _node_to_term(node: Node) -> Term:
    if node.tag == TEXT_TAG:
        return Term(TEXT_TAG, filling=[node])
    return Term(
        f"{node.tag}.{node.names.split()[0]}" if node.names else node.tag,
        build_expression(node),
    )


def _collapse_repeats(terms: Iterable[Term], max_period: int) -> list[Term]:
    collapsed: list[Term] = []
    for term in terms:
        collapsed.append(term)
        while len(collapsed) > 1 and _collapse_trailing_repeat(collapsed, max_period):
            pass
    return collapsed


def _labels(terms: list[Term]) -> list[str]:
    return [term.label for term in terms]


def _group_terms(terms: list[Term]) -> Term:
    return Term(f"({' '.join(_labels(terms))})", terms)


def _merge_term(target: Term, source: Term) -> None:
    target.optional |= source.optional
    target.repeated |= source.repeated
    if target.label == TEXT_TAG:
        target.filling += source.filling
    else:
        target.body = generalise(target.body, source.body)


def _have_same_structure(left: list[Term], right: list[Term]) -> bool:
    return len(left) == len(right) and all(
        a.label == b.label
        and (a.label not in _GENERIC_TAGS or _labels(a.body) == _labels(b.body))
        for a, b in zip(left, right)
    )


def _collapse_trailing_repeat(terms: list[Term], max_period: int) -> bool:
    """Collapse a trailing repetition into one repeated term in place. Return whether one was found."""
    for period in range(1, min(max_period, len(terms) - 1) + 1):
        suffix = terms[-period:]
        previous = terms[-period - 1]
        if not (previous.is_group and _have_same_structure(previous.body, suffix)):
            if not _have_same_structure(terms[-2 * period : -period], suffix):
                continue
            if period > 1:
                terms[-2 * period : -period] = [
                    previous := _group_terms(terms[-2 * period : -period])
                ]
        del terms[-period:]
        _merge_term(previous, _group_terms(suffix) if period > 1 else suffix[0])
        previous.repeated = True
        return True
    return False


def _align(
    left: list[Term], right: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    if _labels(left) == _labels(right):
        return list(zip(left, right))
    left, right = _regroup(left, right), _regroup(right, left)
    pairs: list[tuple[Term | None, Term | None]] = []
    # Disable autojunk: it ignores frequent labels in sequences of 200 or more terms, leaving them unaligned.
    for opcode, *bounds in SequenceMatcher(
        None, _labels(left), _labels(right), autojunk=False
    ).get_opcodes():
        left_terms, right_terms = (
            left[bounds[0] : bounds[1]],
            right[bounds[2] : bounds[3]],
        )
        if opcode == "equal":
            pairs += zip(left_terms, right_terms)
        else:
            pairs += [(term, None) for term in left_terms] + [
                (None, term) for term in right_terms
            ]
    return pairs


def _regroup(terms: list[Term], reference_terms: list[Term]) -> list[Term]:
    """Group each run of terms that matches one occurrence of a repeated group in ``reference_terms``."""
    group_labels = [
        _labels(reference.body) for reference in reference_terms if reference.is_group
    ]
    regrouped: list[Term] = []
    for term in terms:
        regrouped.append(term)
        for period in range(2, min(MAX_PERIOD, len(regrouped)) + 1):
            if _labels(regrouped[-period:]) in group_labels:
                regrouped[-period:] = [_group_terms(regrouped[-period:])]
                break
    return regrouped
