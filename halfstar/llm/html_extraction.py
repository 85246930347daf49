"""Extract the main text of web pages by minimum-cut labelling of their blocks.

A logistic classifier gives each block its log-odds of being content. This is the difference between the costs
of the two labels and is used as the block's terminal capacity. Edges between adjacent or sibling blocks penalise
labelling them differently. A maximum flow finds the minimum-cost labelling, so a link surrounded by paragraphs
is kept and a sentence surrounded by menus is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import with_kernel_columns, slice_batches
from halfstar.llm.html_blocks import Page, read_page
from halfstar.llm.html_features import extract_block_features
from halfstar.llm.min_cut import find_min_cut_source_side
from halfstar.llm.tables import sanitize_text

SAMPLE_PAGES = 2000
SAMPLE_BLOCKS = 60_000
MAX_FEATURES = 300

# Penalties for labelling two blocks differently, in log-odds. They are scaled down when the blocks' contexts differ.
_ADJACENT = 0.25
_NEAR_IN_TREE = 1.5
_SAME_PARENT = 0.75
_CROSS_BOUNDARY_FACTOR = 0.1
_CAPACITY_SCALE = 1000

# The minimum number of pages a feature must occur on to get a weight, and the L2 regularisation strength.
_MIN_PAGES = 5
_WEIGHT_PENALTY = 1.0
_NEWTON_STEPS = 12

_EXAMPLES_SCHEMA = "ticket BIGINT, number BIGINT, names ARRAY<STRING>, amounts ARRAY<DOUBLE>, is_content BOOLEAN"


@dataclass(frozen=True)
class ContentExtractor:
    """Block classifier feature `weights` and a `smoothness` multiplier for edge costs (0 uses the classifier alone)."""

    weights: Mapping[str, float]
    smoothness: float = 1.0

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        html_col: str = "html",
        text_col: str = "text",
        sample_pages: int = SAMPLE_PAGES,
        sample_blocks: int = SAMPLE_BLOCKS,
        max_features: int = MAX_FEATURES,
    ) -> ContentExtractor:
        """Train on pages labelled with their main text, one block per line.

        Pages can come from `generate_synthetic_pages`, your own data, or both. Training uses at most `sample_blocks`
        blocks from `sample_pages` distinct pages, both sampled by hash, and the `max_features` features that occur on
        the most pages. Rows with null text are ignored, and an extractor with no weights keeps no blocks.
        """
        pages = labelled.dropna(subset=[text_col]).select(
            sanitize_text(html_col).alias("text"),
            sanitize_text(text_col).alias("main"),
            F.xxhash64(html_col).alias("ticket"),
        )
        hash_cutoff = (
            pages.select("ticket")
            .distinct()
            .orderBy("ticket")
            .limit(sample_pages)
            .agg(F.max("ticket"))
            .first()[0]
        )
        blocks = (
            pages.filter(F.col("ticket") <= F.lit(hash_cutoff))
            .distinct()
            .mapInArrow(_label_blocks, _EXAMPLES_SCHEMA)
        )
        sample = (
            blocks.orderBy(F.xxhash64("ticket", "number"), "is_content")
            .limit(sample_blocks)
            .toArrow()
        )
        return cls(_fit_weights(sample, max_features) if len(sample) else {})

    def extract(self, pages: DataFrame, html_col: str = "html") -> DataFrame:
        """Add or replace each page's main `text`, total block count `n_blocks` and content block count `n_kept`.

        The text is the content blocks in document order, one per line; blocks are kept or dropped whole. It is empty
        for pages that are null, empty or have no content. Malformed markup is parsed on a best-effort basis, and pages
        are never truncated. Ties are broken in favour of the labelling that keeps the fewest blocks. Rows are processed
        independently, so no shuffle is needed, duplicate rows have no effect and empty input gives empty output.
        """
        schema = "text STRING, n_blocks BIGINT, n_kept BIGINT"
        return with_kernel_columns(
            pages, lambda: self._extract, schema, text=sanitize_text(html_col)
        )

    def _extract(self, rows: pa.RecordBatch) -> Iterator[tuple[str, int, int]]:
        for page in map(read_page, rows["text"].to_pylist()):
            features, contexts = extract_block_features(page)
            logits = (
                sum(
                    self.weights.get(name, 0) * value
                    for name, value in block_features.items()
                )
                for block_features in features
            )
            edges = _build_edges(page, contexts)
            is_content = find_min_cut_source_side(
                (round(_CAPACITY_SCALE * logit) for logit in logits),
                (
                    (a, b, round(_CAPACITY_SCALE * self.smoothness * cost))
                    for a, b, cost in edges
                ),
            )
            content_texts = [
                block.text for block, keep in zip(page.blocks, is_content) if keep
            ]
            yield "\n".join(content_texts), len(page.blocks), len(content_texts)


def _build_edges(
    page: Page, contexts: Sequence[frozenset[str]]
) -> Iterator[tuple[int, int, float]]:
    def make_edge(a: int, b: int, cost: float) -> tuple[int, int, float]:
        return (
            a,
            b,
            cost if contexts[a] == contexts[b] else cost * _CROSS_BOUNDARY_FACTOR,
        )

    last_child: dict[int, int] = {}
    for index, block in enumerate(page.blocks):
        if index:
            yield make_edge(
                index - 1, index, _ADJACENT + _NEAR_IN_TREE / (1 + block.distance)
            )
        if (parent := page.elements[block.element].parent) in last_child:
            yield make_edge(last_child[parent], index, _SAME_PARENT)
        last_child[parent] = index


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slice_batches(batches):
        examples = []
        for row in rows.to_pylist():
            page = read_page(row["text"])
            content_lines = {" ".join(line.split()) for line in row["main"].split("\n")}
            for index, (block, features) in enumerate(
                zip(page.blocks, extract_block_features(page)[0])
            ):
                examples.append(
                    (
                        row["ticket"],
                        index,
                        list(features),
                        list(features.values()),
                        block.text in content_lines,
                    )
                )
        if examples:
            yield pa.record_batch(
                list(zip(*examples)),
                ["ticket", "number", "names", "amounts", "is_content"],
            )


def _fit_weights(sample: pa.Table, max_features: int) -> dict[str, float]:
    """Fit an L2-regularised logistic regression using Newton's method."""
    row_indices = pc.list_parent_indices(sample["names"].combine_chunks()).to_numpy()
    entries = pa.table(
        {
            "name": pc.list_flatten(sample["names"]),
            "ticket": sample["ticket"].take(row_indices),
        }
    )
    page_counts = (
        entries.group_by("name")
        .aggregate([("ticket", "count_distinct")])
        .rename_columns(["name", "pages"])
    )
    frequent = page_counts.filter(pc.field("pages") >= _MIN_PAGES).sort_by(
        [("pages", "descending"), ("name", "ascending")]
    )
    names = frequent["name"].combine_chunks()[:max_features]

    # Unselected features are written to an extra last column, which is then dropped.
    features = np.zeros((len(sample), len(names) + 1))
    col_indices = pc.index_in(entries["name"], names).fill_null(len(names)).to_numpy()
    features[row_indices, col_indices] = pc.list_flatten(sample["amounts"]).to_numpy()
    features = features[:, :-1]
    is_content = sample["is_content"].to_numpy()
    weights = np.zeros(len(names))
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - is_content) + _WEIGHT_PENALTY * weights
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _WEIGHT_PENALTY * np.eye(len(names))
        weights -= np.linalg.solve(hessian, gradient)
    return dict(zip(names.to_pylist(), weights.round(4).tolist()))
