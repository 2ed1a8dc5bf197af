"""Match a page against its site's template and extract the article from the content slots.

Tokens that a template emits together occur equally often on every page. Tokens with the same
occurrence vector therefore form an equivalence class. A class is valid on a page if its tokens
appear in the expected order and nest properly with the other classes. Slots are the parts of the
page that no valid class covers.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby

from tabwarden.llm.html_tokens import ASIDE_TAGS, Node

# A text is fixed if it appears on at least this fraction of its element's pages. Likewise, an
# element is regular if it appears on at least this fraction of its layout's pages.
FIXED_TEXT_THRESHOLD = 0.8
# Maximum length of the label, such as a name and date, at the start of a user comment.
_LABEL_CHARS = 40
# Score multiplier, applied once for containing a headline and once for an article or main element.
_CUE_FACTOR = 4
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset(
    "article center div form main section table tbody td tr".split()
)


@dataclass(frozen=True)
class PageTemplate:
    """A page's equivalence classes, sorted by descending support, each with its tokens in order.

    For each element, ``weights`` gives the mean prose characters per page in its slots, and
    ``supports`` its page count. ``repeating`` holds elements that occur more than once on some page.
    """

    classes: Sequence[Sequence[int]]
    weights: Mapping[int, float]
    repeating: frozenset[int] = frozenset()
    supports: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str | None) -> PageTemplate:
        """Parse a JSON list of classes in the format written by ``html_extraction``."""
        classes = json.loads(text or "[]")
        classes.sort(
            key=lambda members: (
                -members[0]["support"],
                members[0]["place"],
                members[0]["token"],
            )
        )
        elements = [
            member for members in classes for member in members if "weight" in member
        ]
        return cls(
            [[member["token"] for member in members] for members in classes],
            {element["token"]: element["weight"] for element in elements},
            frozenset(element["token"] for element in elements if element["repeating"]),
            {element["token"]: element["support"] for element in elements},
        )

    def regular(self, body_token: int) -> set[int]:
        """Return the non-repeating elements with support near or above that of ``body_token``."""
        min_support = FIXED_TEXT_THRESHOLD * self.supports.get(body_token, 0)
        return {
            token for token, n in self.supports.items() if n >= min_support
        } - self.repeating

    def valid_tokens(self, nodes: Sequence[Node]) -> set[int]:
        """Return the tokens of the classes that are correctly ordered and nested on this page."""
        sequence = [
            self._places[node.token] for node in nodes if node.token in self._places
        ]
        while (invalid_id := self._first_invalid(sequence)) is not None:
            sequence = [
                (class_id, pos) for class_id, pos in sequence if class_id != invalid_id
            ]
        return {self.classes[class_id][pos] for class_id, pos in sequence}

    @cached_property
    def _places(self) -> dict[int, tuple[int, int]]:
        return {
            token: (class_id, pos)
            for class_id, tokens in enumerate(self.classes)
            for pos, token in enumerate(tokens)
        }

    def _first_invalid(self, sequence: Sequence[tuple[int, int]]) -> int | None:
        """Find an out-of-order class, or the less supported of two that overlap without nesting."""
        stack = []
        for class_id, pos in sequence:
            if pos == 0:
                stack.append((class_id, 0))
            if not stack or stack[-1] != (class_id, pos):
                return (
                    max(class_id, stack[-1][0])
                    if (class_id, pos) in stack
                    else class_id
                )
            stack.pop()
            if pos + 1 < len(self.classes[class_id]):
                stack.append((class_id, pos + 1))
        return stack[-1][0] if stack else None


def flag_aside_nodes(nodes: Sequence[Node]) -> list[bool]:
    """Flag nodes inside a declared aside, exempting wrappers of the headline and most prose."""
    prose = sum_subtrees(nodes, [node.prose for node in nodes])
    cue_counts = sum_subtrees(nodes, [node.tag in ("h1", "main") for node in nodes])
    flags = [False] * len(nodes)
    for i, node in enumerate(nodes):
        is_wrapper = (
            cue_counts[i] > 0 and 2 * prose[i] > prose[0] and node.tag not in ASIDE_TAGS
        )
        flags[i] = flags[node.parent] or (node.aside and not is_wrapper)
    return flags


def sum_subtrees(nodes: Sequence[Node], values: Sequence[int]) -> list[int]:
    """Return the sum of ``values`` over each node and its descendants."""
    sums = list(values)
    for i in range(len(nodes) - 1, 0, -1):
        sums[nodes[i].parent] += sums[i]
    return sums


def select_main_text(nodes: Sequence[Node], template: PageTemplate) -> str:
    """Return the text of the page's main slot, retrying without the template if none is found."""
    blocks = (
        _TemplateMatch(nodes, template).article()
        or _TemplateMatch(nodes, PageTemplate([], {})).article()
    )
    return "\n\n".join(nodes[i].text for i in blocks)


class _TemplateMatch:
    """A page matched to a template. ``free`` marks text blocks outside asides and valid classes."""

    def __init__(self, nodes: Sequence[Node], template: PageTemplate) -> None:
        self.nodes = nodes
        self.template = template
        self.aside = flag_aside_nodes(nodes)
        valid_tokens = template.valid_tokens(nodes)
        text_mask = [
            bool(node.text) and not is_aside
            for node, is_aside in zip(nodes, self.aside)
        ]
        self.free = [
            is_text and node.token not in valid_tokens
            for node, is_text in zip(nodes, text_mask)
        ]
        self.fixed_texts = sum_subtrees(
            nodes,
            [is_text != is_free for is_text, is_free in zip(text_mask, self.free)],
        )
        self.prose = sum_subtrees(
            nodes, [node.prose * is_free for node, is_free in zip(nodes, self.free)]
        )
        occurrences = Counter(node.token for node in nodes)
        self.repeated = {token for token, count in occurrences.items() if count > 1}
        self.usual = defaultdict(int)
        self.children = defaultdict(list)
        for i, node in enumerate(nodes):
            self.usual[node.token] += self.prose[i]
            if i and not self.aside[i]:
                self.children[node.parent].append(i)
        self.usual |= {
            token: template.weights[token]
            for token in template.weights.keys() & valid_tokens
        }
        self.regular = template.regular(self._body())
        self.is_headline = self._headlines()

    def article(self) -> list[int]:
        """Return the node indices of the article's text blocks, including its headline."""
        nodes, start = self.nodes, self._main_slot()
        after_slot = (
            i for i in range(start + 1, len(nodes)) if nodes[i].parent < start
        )
        stop = next(after_slot, len(nodes))
        excluded = self._appendices(start)
        for i in range(start + 1, stop):
            if nodes[i].parent in excluded:
                excluded.add(i)
        slot_indices = [i for i in range(start + 1, stop) if i not in excluded]
        blocks = _drop_comment_blocks(
            nodes, slot_indices, self.free, self.repeated | self.template.repeating
        )
        # A slot that only ever holds links or template text is boilerplate, regardless of its name.
        blocks = [i for i in blocks if self.usual[nodes[nodes[i].parent].token]]
        text_indices = (i for i in range(stop) if nodes[i].text)
        headlines = [i for i in text_indices if self.is_headline[nodes[i].parent]]
        slot_headlines = [
            i for i in headlines if i > start and (start > 0 or not self.aside[i])
        ]
        headline = slot_headlines[:1] or [i for i in headlines if self.free[i]][-1:]
        return sorted({*headline, *blocks}) if blocks else []

    def _body(self) -> int:
        """Return the highest-weight template element with free text. Its pages share a layout."""
        nodes = self.nodes
        parent_tokens = (
            nodes[node.parent].token
            for node, is_free in zip(nodes, self.free)
            if is_free
        )
        candidates = (
            token for token in parent_tokens if token in self.template.weights
        )
        return max(candidates, key=self.template.weights.get, default=0)

    def _headlines(self) -> list[bool]:
        """Flag the h1 nodes or, if none has free prose, the first regular h2 that does."""
        prose_nodes = [node for node, length in zip(self.nodes, self.prose) if length]
        h2_nodes = [
            node
            for node in prose_nodes
            if node.tag == "h2" and node.token in self.regular
        ]
        if h2_nodes and all(node.tag != "h1" for node in prose_nodes):
            return [node is h2_nodes[0] for node in self.nodes]
        return [node.tag == "h1" for node in self.nodes]

    def _main_slot(self) -> int:
        """Descend from the root while one child's score exceeds its siblings' combined weight."""
        nodes, prose = self.nodes, self.prose
        headline_prose = sum_subtrees(
            nodes, [length * flag for length, flag in zip(prose, self.is_headline)]
        )
        is_landmark = (node.tag in ("article", "main") for node in nodes)
        n_landmarks = sum_subtrees(
            nodes,
            [flag and not is_aside for flag, is_aside in zip(is_landmark, self.aside)],
        )

        def score(i: int) -> float:
            return self._weight(i) * _CUE_FACTOR ** (
                bool(headline_prose[i]) + bool(n_landmarks[i])
            )

        current = 0
        while nodes[current].tag != "article":
            children = self.children[current]
            titles = [
                c
                for c in children
                if 0 < headline_prose[c] == prose[c] and not n_landmarks[c]
            ]
            containers = (
                c
                for c in children
                if nodes[c].tag in _CONTAINERS and c not in titles[:1]
            )
            best = max(containers, key=score, default=0)
            siblings = [child for child in children if child != best and prose[child]]
            if not best or score(best) <= sum(map(self._weight, siblings)):
                break
            # Sibling paragraphs, headlines and elements with the same token belong to the same article.
            same_token = [nodes[c].token == nodes[best].token for c in siblings]
            has_sibling_content = (
                any(same_token)
                or any(nodes[c].tag in ("", "p") for c in siblings)
                or (current and titles)
            )
            has_article_cue = n_landmarks[best] or (
                headline_prose[best] and nodes[best].tag != "section"
            )
            if has_sibling_content and not has_article_cue:
                break
            # The body may follow the headline and lead paragraph in a separate container.
            larger_siblings = (
                c for c in siblings if c > best and self._weight(c) > self._weight(best)
            )
            if not n_landmarks[best] and any(
                map(self._is_plain_prose, larger_siblings)
            ):
                break
            current = best
        return current

    def _appendices(self, slot: int) -> set[int]:
        """Return template containers, such as comments or sidebars, after a slot's last paragraph.

        A container that typically has at least as much prose as the paragraphs is not returned,
        since it is the article body and they are its lead.
        """
        nodes, children = self.nodes, self.children[slot]
        body = [i for i in children if self._is_paragraph(i) or self._is_plain_prose(i)]
        body_weight = sum(self.usual[token] for token in {nodes[i].token for i in body})
        trailing = children[children.index(body[-1]) + 1 :] if body else []
        candidates = (i for i in trailing if self.usual[nodes[i].token] < body_weight)
        containers = (i for i in candidates if nodes[i].tag in ("div", "section"))
        return {
            i
            for i in containers
            if nodes[i].token in self.regular
            or (self.fixed_texts[i] and nodes[i].token not in self.template.repeating)
        }

    def _is_paragraph(self, index: int) -> bool:
        node = self.nodes[index]
        return (
            node.tag == "p"
            and node.token in self.template.repeating
            and self.prose[index] > 0
        )

    def _is_plain_prose(self, index: int) -> bool:
        """Return whether an element contains body paragraphs and no fixed template text."""
        return not self.fixed_texts[index] and any(
            map(self._is_paragraph, self.children[index])
        )

    def _weight(self, index: int) -> float:
        """Return an element's typical prose length, or its actual one if it repeats on this page."""
        token = self.nodes[index].token
        return self.prose[index] if token in self.repeated else self.usual[token]


def _get_parent_tag(nodes: Sequence[Node], index: int) -> str:
    return nodes[nodes[index].parent].tag


def _drop_comment_blocks(
    nodes: Sequence[Node],
    slot_indices: Sequence[int],
    is_free: Sequence[bool],
    repeating: Collection[int],
) -> list[int]:
    """Return a slot's free text blocks, excluding user comments.

    A comment is a repeating container with a short label and text, after the slot's first prose.
    """
    container_by_node = defaultdict(int)
    for i in slot_indices:
        is_container = nodes[i].token in repeating and nodes[i].tag in (
            "article",
            "div",
            "li",
        )
        container_by_node[i] = container_by_node[nodes[i].parent] or i * is_container
    blocks, body_started = [], False
    for container, group in groupby(
        (i for i in slot_indices if is_free[i]), container_by_node.get
    ):
        first, *rest = group
        is_heading = _get_parent_tag(nodes, first) in _HEADINGS
        is_label = len(nodes[first].text) <= _LABEL_CHARS and not is_heading
        parent_tokens = {
            nodes[nodes[i].parent].token
            for i in rest
            if _get_parent_tag(nodes, i) != "li"
        }
        if not (
            container
            and body_started
            and is_label
            and parent_tokens - {nodes[nodes[first].parent].token}
        ):
            blocks += [first, *rest]
            body_started = body_started or bool(rest) or not is_heading
    return blocks
