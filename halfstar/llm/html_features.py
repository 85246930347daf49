"""Feature extraction for the classifier that separates a page's content blocks from boilerplate.

Features describe a block's appearance, the hints on its enclosing elements, and its position relative to the lead
block: the longest block in the element with the most prose. Feature weights are learned.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable

from halfstar.llm.html_blocks import HEADINGS, Page
from halfstar.llm.html_hints import (
    CLASS_PART,
    COMMENTS_TITLE_HINT,
    ID_PART,
    MAIN,
    NAME,
    STORY,
    TAG,
    Hint,
    extract_hints,
    extract_unknown_words,
)

Features = dict[str, float]

_TAG_GROUPS = {
    "paragraph": "p",
    "heading": " ".join(HEADINGS),
    "item": "li dd dt",
    "cell": "td th caption",
    "set off": "blockquote figcaption pre summary",
}
_GROUP_OF_TAG = {
    tag: group for group, tags in _TAG_GROUPS.items() for tag in tags.split()
}

# Hints that can mark the article region, from strongest to weakest.
_REGION_HINTS = (Hint(TAG, STORY), Hint(NAME, STORY), Hint(TAG, MAIN), Hint(NAME, MAIN))

# Prose weights for selecting the lead block: content markup, ambiguous boilerplate, headings, and boilerplate.
_UNDER_MARK = 3.0
_IN_DOUBT = 0.4
_IN_HEADING = 0.1
_IN_FURNITURE = 1e-4

_IN_THE_REGION = "in the region"
_HINTED = "hinted at as furniture"
_RECORD_TAGS = frozenset("article blockquote div li section".split())
_RECORD_BLOCKS = 6
_BYLINE_CHARS = 60
_SENTENCE_TERMINATORS = tuple('.!?…。！？"”')
_COPYRIGHT_PATTERN = re.compile("(?i)©|copyright|all rights")
_BOILERPLATE_LABEL_PATTERN = re.compile(
    r"(?i)\W*(advertisement|sponsored( content)?|share this( \w+)?|related (articles|posts|stories))\W*"
)


def extract_block_features(page: Page) -> tuple[list[Features], list[frozenset[str]]]:
    """Return each block's named features and its context, the subset inherited from enclosing elements."""
    if not page.blocks:
        return [], []
    outline = _PageOutline(page)
    inherited = outline.surroundings()
    contexts = [
        (
            inherited[block.holder] | {"label"}
            if _BOILERPLATE_LABEL_PATTERN.fullmatch(block.text)
            else inherited[block.holder]
        )
        for block in page.blocks
    ]
    return [
        outline.features(block_idx, context)
        for block_idx, context in enumerate(contexts)
    ], contexts


class _PageOutline:
    """Page structure: each element's block range and hints, the lead block, and the article region enclosing it."""

    def __init__(self, page: Page) -> None:
        self.elements, self.blocks = page
        self.tags = [self.elements[block.element].tag for block in self.blocks]
        self.extents = self._extents()
        self.hints = {
            idx: self._hints(idx, extent) for idx, extent in self.extents.items()
        }
        for idx in self._chapters_on_comments():
            self.hints[idx].remove(COMMENTS_TITLE_HINT)
        for idx in self._loose_comments():
            self.hints[idx].add(COMMENTS_TITLE_HINT)
        self.titled = self._with_ancestors(
            block.holder for block, tag in zip(self.blocks, self.tags) if tag == "h1"
        )
        self.storied = self._with_ancestors(
            idx
            for idx, hints in self.hints.items()
            if hints.intersection(_REGION_HINTS)
        )

        self.container, self.span, lead_idx = self._lead()
        self.spine = self._with_ancestors([self.blocks[lead_idx].holder])
        candidates = [
            (hint, idx)
            for hint in _REGION_HINTS
            for idx in sorted(self.spine)
            if hint in self.hints[idx]
        ]
        self.mark, self.region = (
            candidates[0]
            if candidates
            else (Hint("without", "unmarked"), self.container)
        )
        self.wrappers = [self.elements[idx] for idx in self.spine if idx > self.region]
        self.wrapper_classes = {
            wrapper.classes for wrapper in self.wrappers if wrapper.classes
        }
        outermost = min((idx for _, idx in candidates), default=self.region)
        self.outer_extent = (
            ()
            if self.elements[outermost].tag in ("", "body")
            else self.extents[outermost]
        )
        self.headline = max(
            (idx for idx in range(self.span.start) if self.tags[idx] == "h1"),
            default=None,
        )

    def surroundings(self) -> dict[int, frozenset[str]]:
        """Map each element with text to the features its blocks inherit from it and its ancestors."""
        record_counts = Counter(
            self.elements[idx][:3]
            for idx in self.extents
            if self._looks_like_record(idx)
        )
        wrapper_keys = {
            wrapper[:3]
            for wrapper in self.wrappers
            if wrapper.classes or wrapper.tag == "section"
        }
        inherited = {0: frozenset()}
        for idx in sorted(self.extents):
            element = self.elements[idx]
            features = {
                name
                for hint in self.hints[idx]
                for name in self._hint_features(idx, hint)
            }
            if idx == self.region:
                features.add(_IN_THE_REGION)
            elif (
                element.tag in ("article", "section")
                and element[:3] == self.elements[self.region][:3]
            ):
                features = features - {"other story"} | {
                    _IN_THE_REGION,
                    "twin of the region",
                }
            elif (
                element.tag == "article"
                and idx not in self.spine
                and not self._opens_with_heading(idx)
            ):
                features.add("untitled story")
            elif element[:3] in wrapper_keys and idx not in self.spine:
                features.add("twin of a wrapper of the lead")
            elif record_counts[element[:3]] > 1 and idx not in self.spine:
                features.add(f"record {self._place(self.extents[idx].start)} lead")
            inherited[idx] = (
                inherited[element.parent] | features
                if features
                else inherited[element.parent]
            )
        return inherited

    def features(self, block_idx: int, context: frozenset[str]) -> Features:
        """Return all features for a single block."""
        block = self.blocks[block_idx]
        element = self.elements[self.blocks[block_idx].element]
        zone = (
            "furniture"
            if _HINTED in context
            else "inside" if _IN_THE_REGION in context else "outside"
        )
        containment = "in" if block_idx in self.extents[self.container] else "off"
        position = f"{zone}, {self._place(block_idx)} lead, {containment} its container"
        names = [
            *context,
            zone,
            position,
            f"{position}, {self.mark.kind}",
            f"{zone} {self.mark.source} {self.mark.kind}",
            f"{zone} {_GROUP_OF_TAG.get(element.tag, 'loose text')}",
            *(
                f"word {word}"
                for word in extract_unknown_words(element)
                | extract_unknown_words(self.elements[element.parent])
            ),
        ]
        return dict.fromkeys(names, 1.0) | {
            f"{zone} length, {self.mark.kind}": min(math.log2(len(block.text)) / 4, 2.5)
            - 1.5,
            f"{zone} headline": float(block_idx == self.headline),
            "headline just above": float(
                block_idx == self.headline == self.extents[self.region].start - 1
            ),
            f"legal line, {self.mark.kind}": float(
                _COPYRIGHT_PATTERN.match(block.text) is not None
            ),
            "links": block.link_chars / len(block.text) * (element.tag not in HEADINGS),
            "sentence": float(block.text.endswith(_SENTENCE_TERMINATORS)),
        }

    def _extents(self) -> dict[int, range]:
        """Map each element that contains blocks to its range of block indices."""
        first_blocks, last_blocks = {}, {}
        for bounds, order in (
            (first_blocks, range(len(self.blocks))),
            (last_blocks, reversed(range(len(self.blocks)))),
        ):
            for block_idx in order:
                element_idx = self.blocks[block_idx].holder
                while element_idx not in bounds:
                    bounds[element_idx], element_idx = (
                        block_idx,
                        self.elements[element_idx].parent,
                    )
        return {
            element_idx: range(first, last_blocks[element_idx] + 1)
            for element_idx, first in first_blocks.items()
        }

    def _hints(self, element_idx: int, extent: range) -> set[Hint]:
        heading = (
            self.blocks[extent.start].text
            if self.tags[extent.start] in HEADINGS
            else ""
        )
        hints = set(
            extract_hints(
                self.elements[element_idx],
                heading if len(heading) <= _BYLINE_CHARS else "",
            )
        )
        return (
            hints - {COMMENTS_TITLE_HINT} if self.tags[extent.start] == "h1" else hints
        )

    def _chapters_on_comments(self) -> list[int]:
        """Find elements titled just "Comments" that are article sections, as they lie between similar sections."""
        candidates = [
            idx for idx, hints in self.hints.items() if COMMENTS_TITLE_HINT in hints
        ]
        if not candidates:
            return []
        section_groups = defaultdict(list)
        for heading, idx in self._chapters().items():
            section_groups[self.tags[heading], self.elements[idx][:3]].append(
                (heading, idx)
            )
        interior_headings = set()
        for sections in section_groups.values():
            if content := [
                heading
                for heading, idx in sections
                if not self._announces_furniture(heading, idx)
            ]:
                interior_headings.update(
                    heading
                    for heading, _ in sections
                    if content[0] < heading < content[-1]
                )
        single_word_headings = {
            heading
            for heading in interior_headings
            if self.blocks[heading].text.isalpha()
        }
        return [
            idx for idx in candidates if self.extents[idx].start in single_word_headings
        ]

    def _chapters(self) -> dict[int, int]:
        """Map each heading, in page order, to the outermost element it starts that has no other same-level heading."""
        section_ends, next_by_level, sections = {}, {}, {}
        for block_idx in reversed(range(len(self.blocks))):
            if (tag := self.tags[block_idx]) in HEADINGS:
                section_ends[block_idx], next_by_level[tag] = (
                    next_by_level.get(tag, len(self.blocks)),
                    block_idx,
                )
        for element_idx, extent in sorted(self.extents.items()):
            if extent.stop <= section_ends.get(extent.start, 0):
                sections.setdefault(extent.start, element_idx)
        return sections

    def _announces_furniture(self, heading_idx: int, section_idx: int) -> bool:
        has_boilerplate_hint = any(
            hint.is_furniture and hint.source != ID_PART
            for hint in self.hints[section_idx]
        )
        return (
            has_boilerplate_hint
            or _BOILERPLATE_LABEL_PATTERN.fullmatch(self.blocks[heading_idx].text)
            is not None
        )

    def _loose_comments(self) -> list[int]:
        """Find the siblings that follow a heading such as "Comments", unless another heading comes after them."""
        siblings_by_parent: dict[int, list[int]] = {}
        for idx in sorted(self.extents):
            tag, parent = self.elements[idx][:2]
            if tag in HEADINGS and COMMENTS_TITLE_HINT in self.hints[idx]:
                siblings_by_parent.setdefault(parent, [])
            elif tag in HEADINGS:
                siblings_by_parent.pop(parent, None)
            elif parent in siblings_by_parent:
                siblings_by_parent[parent].append(idx)
        return [idx for siblings in siblings_by_parent.values() for idx in siblings]

    def _with_ancestors(self, element_indices: Iterable[int]) -> set[int]:
        visited = set()
        for idx in element_indices:
            while idx not in visited:
                visited.add(idx)
                idx = self.elements[idx].parent
        return visited

    def _is_doubtful(self, element_idx: int, hint: Hint) -> bool:
        """Check whether the element may wrap the article despite a boilerplate hint, e.g. `content-sidebar-wrap`."""
        if hint.source == NAME:
            return (
                element_idx in self.titled
                or element_idx in self.storied
                and hint.kind not in ("comments", "links")
            )
        return hint.source in (CLASS_PART, ID_PART) or hint.kind == "form"

    def _prose(self) -> list[float]:
        """Score each block by its non-link characters, weighted by how likely its location is to hold the article."""
        weights = {0: (1.0, 1.0)}
        for idx in sorted(self.extents):
            boost, discount = weights[self.elements[idx].parent]
            for hint in self.hints[idx]:
                if hint.is_furniture:
                    discount = min(
                        discount,
                        _IN_DOUBT if self._is_doubtful(idx, hint) else _IN_FURNITURE,
                    )
                elif not (self._looks_like_record(idx) or self._looks_like_teaser(idx)):
                    boost = max(
                        boost,
                        _UNDER_MARK
                        ** (1 + 2 * (hint.kind == STORY) + (idx in self.titled)),
                    )
            weights[idx] = boost, discount
        return [
            (len(block.text) - block.link_chars)
            * math.prod(weights[block.holder])
            * _IN_HEADING ** (tag in HEADINGS)
            for block, tag in zip(self.blocks, self.tags)
        ]

    def _lead(self) -> tuple[int, range, int]:
        """Return the top-scoring container, the span of its blocks with the lead block's tag, and the lead block."""
        # Bare text between line breaks or next to other blocks uses its own element as the container, not the parent.
        containers = [
            (
                block.element
                if tag not in _GROUP_OF_TAG
                and len(self.extents.get(block.element, ())) > 1
                else self.elements[block.element].parent
            )
            for block, tag in zip(self.blocks, self.tags)
        ]
        block_scores = self._prose()
        container_scores = Counter()
        for container, score in zip(containers, block_scores):
            container_scores[container] += score
        best_container = max(container_scores, key=container_scores.get)
        candidates = [
            idx
            for idx, container in enumerate(containers)
            if container == best_container
        ]
        lead_idx = max(candidates, key=block_scores.__getitem__)
        same_tag_blocks = [
            idx for idx in candidates if self.tags[idx] == self.tags[lead_idx]
        ]
        return (
            best_container,
            range(same_tag_blocks[0], same_tag_blocks[-1] + 1),
            lead_idx,
        )

    def _hint_features(self, element_idx: int, hint: Hint) -> list[str]:
        if not hint.is_furniture:
            return (
                ["other story"]
                if hint == Hint(TAG, STORY) and element_idx not in self.spine
                else []
            )
        if element_idx in self.spine and self._is_doubtful(element_idx, hint):
            return [f"doubtful {hint.source} around lead"]
        if (
            hint.source == CLASS_PART
            and self.elements[element_idx].classes in self.wrapper_classes
        ):
            return ["named like a wrapper of the lead"]
        if (
            hint.kind == "header"
            and self.extents[element_idx].start in self.outer_extent
        ):
            return ["header of the region"]
        if hint.source == ID_PART:
            return [hint.source]
        return [
            _HINTED,
            hint.source,
            f"{hint.kind} {'around lead' if element_idx in self.spine else hint.source}",
        ]

    def _opens_with_heading(self, element_idx: int) -> bool:
        return self.tags[self.extents[element_idx].start] in HEADINGS

    def _looks_like_record(self, element_idx: int) -> bool:
        """Check whether a multi-block element starts or ends with short bare text, like a comment with a byline."""
        extent = self.extents[element_idx]
        if (
            not 2 <= len(extent) <= _RECORD_BLOCKS
            or self.elements[element_idx].tag not in _RECORD_TAGS
        ):
            return False
        return not self._opens_with_heading(element_idx) and any(
            len(self.blocks[block_idx].text) <= _BYLINE_CHARS
            and self.tags[block_idx] not in _GROUP_OF_TAG
            for block_idx in (extent[0], extent[-1])
        )

    def _looks_like_teaser(self, element_idx: int) -> bool:
        """Check whether the element is a link followed by at most two blocks of description."""
        extent = self.extents[element_idx]
        return len(extent) <= 3 and 2 * self.blocks[extent.start].link_chars > len(
            self.blocks[extent.start].text
        )

    def _place(self, block_idx: int) -> str:
        return (
            "before"
            if block_idx < self.span.start
            else "within" if block_idx in self.span else "after"
        )
