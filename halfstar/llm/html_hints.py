"""Hints about an element's role, based on its tag, classes and id. Hints are classifier inputs, not final labels."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations, product
from typing import NamedTuple

from halfstar.llm.html_blocks import BLOCK_TAGS, HEADINGS, Element

STORY, MAIN = "story", "main"

# Hint sources: the tag; a name made up of known words only, e.g. `comment-list`; a class that also has unknown
# words, e.g. `comments-open`; an id that has unknown words or is a link target; a heading, e.g. "3 Comments".
TAG = "tag"
NAME = "name"
CLASS_PART = "class part"
ID_PART = "id part"
TITLE = "title"

KIND_TAGS = {
    STORY: "article",
    MAIN: "main",
    "header": "header",
    "footer": "footer",
    "menu": "nav menu",
    "aside": "aside",
    "notice": "dialog",
    "form": "form fieldset label",
}

# Keywords that sites use in classes, ids and roles to mark the article and the surrounding boilerplate.
KIND_WORDS = {
    STORY: "article entry post story",
    MAIN: "content main",
    "header": "header masthead topbar",
    "footer": "colophon contentinfo copyright footer",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination search toolbar",
    "aside": "aside complementary rail sidebar widget",
    "advert": "ad ads adsbygoogle advert advertisement advertising banner promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal newsletter notice popup signup subscribe",
    "comments": "comment comments discussion disqus feedback reactions replies reply respond responses",
    "links": "recommended related share sharing social trending",
}

# Words that describe an element's position or structure and so say nothing about its role.
LAYOUT_WORDS = """area articles bar block body bottom box btn button buttons col column container form global group
    icons inline inner item items js left link links list outer page panel posts primary reader right secondary
    section site slot stories text thread top unit user wrap wrapper""".split()

_KIND_OF_TAG = {tag: kind for kind, tags in KIND_TAGS.items() for tag in tags.split()}
_KIND_OF_WORD = {
    word: kind for kind, words in KIND_WORDS.items() for word in words.split()
}
_KNOWN_WORDS = frozenset([*_KIND_OF_WORD, *LAYOUT_WORDS])
_COMPOUNDS = {
    "".join(parts): parts
    for pair in product(_KIND_OF_WORD, LAYOUT_WORDS)
    for parts in permutations(pair)
    if "".join(parts) not in _KNOWN_WORDS
}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_COMMENTS_TITLE_PATTERN = re.compile(
    r"(?i)(\d+ )?(readers?'? |user )?comments?( \(\d+\))?:?|\d+ (repl(y|ies)|responses?)|leave a (reply|comment)"
)


class Hint(NamedTuple):
    """A suggested element `kind` and the `source` it was inferred from."""

    source: str
    kind: str

    @property
    def is_furniture(self) -> bool:
        """Whether the hint indicates boilerplate rather than article content."""
        return self.kind not in (STORY, MAIN)


COMMENTS_TITLE_HINT = Hint(TITLE, "comments")


def extract_hints(element: Element, heading: str) -> Iterator[Hint]:
    """Yield an element's hints. `heading` is the text of its opening heading, or empty if it has none."""
    if element.tag in _KIND_OF_TAG:
        yield Hint(TAG, _KIND_OF_TAG[element.tag])
    # Custom tags such as <cookie-banner> are named by the page author, so treat them like class names.
    for name in element.classes.split() + [element.tag] * ("-" in element.tag):
        yield from _extract_name_hints(_words(name), CLASS_PART)
    for words in filter(None, (_words(element.id), _words(element.label))):
        is_link_target = (
            element.tag in HEADINGS
            or element.tag not in BLOCK_TAGS
            or words <= _words(heading)
        )
        yield from _extract_name_hints(words, ID_PART, is_link_target)
    if _COMMENTS_TITLE_PATTERN.fullmatch(heading):
        yield COMMENTS_TITLE_HINT


def extract_unknown_words(element: Element) -> frozenset[str]:
    """Return the out-of-vocabulary class and id words, whose meaning must be learned from labelled pages."""
    return _words(f"{element.classes} {element.id}") - _KNOWN_WORDS


def _extract_name_hints(
    words: frozenset[str], partial_source: str, is_partial: bool = False
) -> list[Hint]:
    """Return a name's hints, preferring boilerplate: in `post-comments` or `main-nav`, the rest is just a qualifier."""
    source = partial_source if is_partial or words - _KNOWN_WORDS else NAME
    hints = [Hint(source, _KIND_OF_WORD[word]) for word in words & _KIND_OF_WORD.keys()]
    return [hint for hint in hints if hint.is_furniture] or [
        hint for hint in hints if source == NAME
    ]


@lru_cache(maxsize=1024)
def _words(name: str) -> frozenset[str]:
    """Tokenize a name into lowercase words, splitting compounds such as `commentlist`."""
    return frozenset(
        part
        for word in map(str.lower, _NAME_WORD_PATTERN.findall(name))
        for part in _COMPOUNDS.get(word, [word])
    )
