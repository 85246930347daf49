"""Synthetic training pages for the block classifier: filler text in random layouts, labelled with the main text.

Crawled pages are unlabelled, and pages from a single site offer little variety. These pages vary the markup of the
article and each kind of boilerplate, sometimes omit it, and use misleading names. Apart from a few English labels,
no feature depends on the words in the text, so a model trained on filler generalizes to any language.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.html_hints import KIND_TAGS, KIND_WORDS, LAYOUT_WORDS, MAIN, STORY

NUM_SYNTHETIC_PAGES = 1500

_KINDS_BEFORE_ARTICLE = ("header", "menu", "notice", "advert", "aside")
_KINDS_WITHIN_ARTICLE = ("advert", "links", "aside", "notice", "form", "menu")
_KINDS_AFTER_ARTICLE = (
    "comments",
    "links",
    "aside",
    "advert",
    "form",
    "notice",
    "footer",
)
_BOILERPLATE_LABELS = (
    "<div>Advertisement</div>",
    "<p>Sponsored</p>",
    "<h3>Share this:</h3>",
)


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = NUM_SYNTHETIC_PAGES, first_seed: int = 0
) -> DataFrame:
    """Generate `num_pages` pages from consecutive seeds, each with its `html` and main `text`."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_PageGenerator(seed).page() for seed in batch["id"].to_pylist()]
            )

    return spark.range(first_seed, first_seed + num_pages).mapInArrow(
        generate_batches, "html STRING, text STRING"
    )


class _PageGenerator(random.Random):
    """Generates one page in document order, recording its article blocks as the ground truth."""

    def page(self) -> dict[str, str]:
        self.kept: list[str] = []
        self.marked_share = self.choice([0.0, 0.7, 1.0, 1.0])
        self.is_table_layout = not self.marked_share and self._happens(0.3)
        top_html = self._furnishings(_KINDS_BEFORE_ARTICLE, 0.5)
        main_html = self._main() if self._happens(0.93) else ""
        if self.kept and self.marked_share == 1 and self._happens(0.5):
            name = self.choice(
                [
                    f"content-{self._word_for('aside')}-wrap",
                    self._partial_name(self.choice(_KINDS_BEFORE_ARTICLE)),
                ]
            )
            tag, attributes = self.choice(
                [("form", ""), ("div", f' class="{name}"'), ("div", f' id="{name}"')]
            )
            main_html = f"<{tag}{attributes}>{main_html}{self._furnishings(['aside'], 0.6)}</{tag}>"
        html = f"<html><body>{top_html}{main_html}{self._furnishings(_KINDS_AFTER_ARTICLE, 0.4)}</body></html>"
        return {"html": html, "text": "\n".join(self.kept)}

    def _main(self) -> str:
        title, body = self._title(), self._parts()
        if self._happens(0.3):
            body = f'<div class="{self.choice(["entry-content", "content", self._filler(1, 1)])}">{body}</div>'
        body += self._furnishings(
            ("footer", "links", "comments", "form"), 0.25, is_nested=True
        )
        if self._happens(0.05):
            return f"<article>{title}{body}</article><article>{self._title()}{self._parts()}</article>"
        if self._happens(0.25):
            return self._marked(MAIN, title + body)
        article = (
            title + self._marked(STORY, body)
            if self._happens(0.1)
            else self._marked(STORY, title + body)
        )
        return (
            self._marked(
                MAIN, article + self._furnishings(_KINDS_AFTER_ARTICLE[:4], 0.3)
            )
            if self._happens(0.4)
            else article
        )

    def _title(self) -> str:
        if self._happens(0.2):
            return ""
        title = self._keep(self.choice(["h1", "h1", "h1", "h2"]), self._filler(1, 12))
        if self._happens(0.25):
            title += self._keep(self.choice(["p", "div", "h2"]), self._filler(2, 20))
        return self._marked("header", title) if self._happens(0.3) else title

    def _parts(self) -> str:
        tag = self.choice(["p", "p", "p", "p", "div", "br"])

        def make_paragraphs() -> str:
            return self._several(1, 3, lambda: self._keep(tag, self._prose(45)))

        def make_section() -> str:
            slug = self._partial_name(
                self.choice([*_KINDS_BEFORE_ARTICLE, "links", "comments"])
            )
            attribute = self.choice(
                ["", f' id="{slug}"', f' class="{self._filler(1, 1)}"']
            )
            title = slug.replace("-", " ").capitalize()
            is_wrapped = self._happens(0.6)
            inner_html = (
                self._keep("h2", title, "" if is_wrapped else attribute)
                + make_paragraphs()
            )
            return (
                f"<section{attribute}>{inner_html}</section>"
                if is_wrapped
                else inner_html
            )

        def make_row() -> str:
            return f"<tr>{self._several(2, 3, lambda: self._keep('td', self._filler(1, 3)))}</tr>"

        factories = [
            make_paragraphs,
            make_section,
            make_section,
            lambda: f"<ul>{self._several(2, 4, lambda: self._keep('li', self._prose(5)))}</ul>",
            lambda: f"<table>{self._several(1, 2, make_row)}</table>",
            lambda: self._keep(
                self.choice(["blockquote", "pre", "figcaption", "div"]), self._prose(12)
            ),
            lambda: self._keep(
                self.choice(["p", "div"]), self._filler(1, 6), "", self._happens(0.15)
            )
            + make_paragraphs(),
            lambda: self._furniture(self.choice(_KINDS_WITHIN_ARTICLE), is_nested=True),
            lambda: self._furniture(self.choice(_KINDS_WITHIN_ARTICLE), is_nested=True)
            + make_paragraphs(),
        ]
        if self.marked_share == 1 and self._happens(0.25):
            return self._panels([make_paragraphs, *factories[:6]], factories[7])
        intro = make_paragraphs() + (
            self.choice(_BOILERPLATE_LABELS) + make_paragraphs()
            if self._happens(0.1)
            else ""
        )
        return intro + self._several(0, 5, lambda: self.choice(factories)())

    def _panels(
        self,
        content_factories: Sequence[Callable[[], str]],
        make_boilerplate: Callable[[], str],
    ) -> str:
        """Generate an article with every part in an identical wrapper element, as page builders do."""
        name = self.choice([self._filler(1, 1), self._partial_name("aside")])
        wrap = self.choice(
            ["<section>{}</section>", f'<div class="{name}">{{}}</div>']
        ).format

        def make_panel() -> str:
            return (make_boilerplate() if self._happens(0.2) else "") + wrap(
                self.choice(content_factories)()
            )

        return wrap(content_factories[0]()) + self._several(1, 4, make_panel)

    def _keep(
        self, tag: str, text: str, attributes: str = "", is_link: bool = False
    ) -> str:
        self.kept.append(text)
        first_word, _, rest = text.partition(" ")
        inner_html = (
            f"<a>{text}</a>"
            if is_link
            else f"<a>{first_word}</a> {rest}" if rest and self._happens(0.2) else text
        )
        return (
            f"{inner_html}<br>"
            if tag == "br"
            else f"<{tag}{attributes}>{inner_html}</{tag}>"
        )

    def _furnishings(
        self, kinds: Sequence[str], probability: float, is_nested: bool = False
    ) -> str:
        return "".join(
            self._furniture(kind, is_nested)
            for kind in kinds
            if self._happens(probability)
        )

    def _furniture(self, kind: str, is_nested: bool) -> str:
        """Within an article, only furniture that its shape gives away can go unmarked."""
        links = self._several(
            3,
            6,
            lambda: f"<li><a>{self._filler(1, 2 if kind == 'menu' else 6)}</a></li>",
        )
        heading = self._several(0, 1, lambda: f"<h3>{self._filler(1, 3)}</h3>")
        text = self.choice(
            [self._prose(14), self._several(1, 2, lambda: f"<p>{self._prose(20)}</p>")]
        )
        variants = {
            "header": [
                f"<h1>{self._filler(1, 3)}</h1>{text}",
                f"<a>{self._filler(1, 3)}</a><ul>{links}</ul>",
            ],
            "menu": [f"<ul>{links}</ul>", links.replace("li>", "span> ")],
            "links": [f"{heading}<ul>{links}</ul>", heading + self._teasers(), text],
            "aside": [
                f"{heading}<ul>{links}</ul>",
                heading + self._teasers(),
                heading + text,
                text,
            ],
            "footer": [
                f"<ul>{links}</ul>{text}",
                f"&copy; {self._prose(8)}",
                f"<p>Copyright {self._prose(6)}",
                text,
            ],
            "comments": [self._comments(), self._comments(), text],
        }
        inner_html = self.choice(variants.get(kind, [text, heading + text]))
        if self.is_table_layout and not is_nested:
            return f"<table><tr><td>{inner_html}</td></tr></table>"
        return self._marked(
            kind,
            inner_html,
            is_nested and not (kind in ("menu", "comments") and inner_html != text),
        )

    def _teasers(self) -> str:
        template = "<article><h3><a>{}</a></h3><p>{}</p></article>"
        return self._several(
            1, 3, lambda: template.format(self._filler(3, 8), self._prose(12))
        )

    def _comments(self) -> str:
        tag = self.choice(["div", "div", "li", "article"])
        title = self.choice(["", "3 Comments", self._filler(1, 3)])
        byline = self.choice(
            ["<div>{}</div>", "<div><a>{}</a></div>", "<b>{}</b>"]
            + [""] * 3 * (tag == "article")
        )
        comments = self._several(
            2,
            4,
            lambda: f"<{tag}>{byline.format(self._filler(1, 4))}<p>{self._prose(20)}</{tag}>",
        )
        return f"<h2>{title}</h2>{comments}"

    def _marked(self, kind: str, inner_html: str, require_hint: bool = False) -> str:
        """Wrap HTML in either a generic element or one whose tag, class or id hints at `kind`."""
        wrappers = [("div", ""), ("div", f' class="{self._filler(1, 1)}"')]
        if require_hint or self._happens(self.marked_share):
            wrappers = (
                [(KIND_TAGS[kind].split()[0], "")] * 4 if kind in KIND_TAGS else []
            )
            if kind in KIND_WORDS:
                name = self._word_for(kind) + self.choice(
                    ["", f"-{self.choice(LAYOUT_WORDS)}"]
                )
                tag = self.choice(
                    ["div", "div", "section", "div" if "<" in inner_html else "p"]
                )
                wrappers += [(tag, f' class="{name}"')] * 2 + [(tag, f' id="{name}"')]
                wrappers.append((tag, f' class="{self._partial_name(kind)}"'))
        tag, attributes = self.choice(wrappers)
        return f"<{tag}{attributes}>{inner_html}</{tag}>"

    def _partial_name(self, kind: str) -> str:
        return "-".join(self.sample([self._word_for(kind), self._filler(1, 1)], 2))

    def _word_for(self, kind: str) -> str:
        return self.choice(KIND_WORDS[kind].split())

    def _prose(self, median_words: int) -> str:
        num_words = max(1, min(round(median_words * self.lognormvariate(0, 1)), 200))
        return self._filler(num_words, num_words) + "." * self._happens(0.8)

    def _filler(self, min_words: int, max_words: int) -> str:
        """Generate filler words of typical length. Only the first is random, which is enough to distinguish blocks."""
        return "".join(
            self.choices(string.ascii_lowercase, k=6)
        ) + " lorem" * self.randint(min_words - 1, max_words - 1)

    def _several(
        self, min_count: int, max_count: int, factory: Callable[[], str]
    ) -> str:
        return "".join(factory() for _ in range(self.randint(min_count, max_count)))

    def _happens(self, probability: float) -> bool:
        return self.random() < probability
