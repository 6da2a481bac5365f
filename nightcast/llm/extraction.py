"""Main text extraction from web pages, using a tree-structured conditional random field (CRF) over the DOM.

Each node is labelled *outside* the main text, *wrapper* (an ancestor of the article), or *content*. Parent-child
potentials propagate evidence in both directions, so a two-word paragraph is kept with its article and a long reader
comment is dropped with its thread.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from nightcast.llm.models import tree_field
from nightcast.llm.models.learning import Weights
from nightcast.llm.support.batches import map_batches, slice_by_bytes, make_text_udf
from nightcast.llm.support.sampling import bounded_sample
from nightcast.llm.text.dom import parse_page
from nightcast.llm.text.layouts import layout_example
from nightcast.llm.text.page_features import NUM_FEATURES, NUM_KINDS, PageTrees
from nightcast.storage.scratch import materialize

OUTSIDE, WRAPPER, CONTENT = STATES = range(3)
MAX_TRAINING_PAGES = 3000
MAX_TRAINING_BYTES = 16 << 20

_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class Extractor:
    """Extracts the text blocks whose marginal probability of being content exceeds 0.5."""

    weights: Weights

    def main_text(self, html: Column | str) -> Column:
        """Return a column of content blocks in page order, one per line. Null HTML yields an empty string."""
        return make_text_udf(self.extract, "string")(html)

    def extract(self, pages: pa.Array) -> list[str]:
        """Return the main text of each page in a batch."""
        trees = _parse_page_trees(pages)
        probabilities, _ = tree_field.compute_marginals(self.weights, trees.forest())
        return _join_content_blocks(trees, probabilities[:, CONTENT] > 0.5)


def fit_extractor(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = 500,
) -> Extractor:
    """Train an extractor on at most ``max_pages`` rows and ``max_bytes`` of ``labelled_df`` (``html, main_text``).

    A block is labelled as content if it matches a line of ``main_text``. Rows with nulls are dropped and the rest are
    deduplicated. An extractor trained on no pages extracts no text.
    """
    sample = bounded_sample(
        labelled_df.select("html", "main_text").dropna(), "html", max_pages, max_bytes
    )
    sample = sample.take(np.random.default_rng(0).permutation(len(sample)))
    pages = sample["html"].combine_chunks()
    batches = []
    for batch_slice in slice_by_bytes(pages, _BATCH_BYTES) if len(sample) else []:
        trees = _parse_page_trees(pages[batch_slice])
        batches.append(
            (
                trees.forest(),
                _derive_node_labels(
                    trees, sample["main_text"][batch_slice].to_pylist()
                ),
            )
        )
    return Extractor(
        tree_field.train(batches, NUM_FEATURES, NUM_KINDS, len(STATES), steps)
    )


def bootstrap_labels(
    pages: DataFrame, max_pages: int = 200, num_layouts: int = 1500
) -> DataFrame:
    """Generate training data (``html, main_text``) for use when no labelled pages are available.

    Samples up to ``max_pages`` of ``pages`` and labels those whose markup declares a single article. Adds
    ``num_layouts`` synthetic pages to cover layouts that do not mark the article explicitly.
    """
    spark = pages.sparkSession
    sample_df = spark.createDataFrame(
        bounded_sample(pages.select("html"), "html", max_pages, MAX_TRAINING_BYTES // 4)
    )
    declared_df = sample_df.select(
        "html",
        make_text_udf(_extract_declared_articles, "string")("html").alias("main_text"),
    )

    def generate_pages(batch: pa.RecordBatch) -> dict:
        return dict(
            zip(
                ("html", "main_text"),
                zip(*map(layout_example, batch["id"].to_pylist())),
            )
        )

    synthetic_df = map_batches(
        spark.range(num_layouts, numPartitions=4),
        generate_pages,
        "html string, main_text string",
    )
    return materialize(declared_df.union(synthetic_df)).dropna()


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Replace ``html`` with the extracted ``text`` in every row. An existing ``text`` column is overwritten."""
    return pages.withColumn("text", extractor.main_text("html")).drop("html")


def _parse_page_trees(pages: pa.Array) -> PageTrees:
    return PageTrees([parse_page(html or "") for html in pages.to_pylist()])


def _join_content_blocks(trees: PageTrees, content_mask: np.ndarray) -> list[str]:
    leaves = np.flatnonzero(content_mask & (trees.chars > 0))
    blocks = [trees.texts[leaf] for leaf in leaves.tolist()]
    return [
        "\n".join(blocks[start:stop])
        for start, stop in pairwise(np.searchsorted(leaves, trees.offsets).tolist())
    ]


def _extract_declared_articles(pages: pa.Array) -> list[str | None]:
    trees = _parse_page_trees(pages)
    articles = trees.is_kind("article") & ~trees.in_furniture
    innermost = articles & (trees.total(articles) == 1)
    # Boxes and link-heavy nodes inside an article may or may not be content, so leave such pages to the model.
    ambiguous = (
        trees.is_kind("box") | (2 * trees.link_chars > trees.chars)
    ) & ~trees.in_furniture
    confident = trees.total(innermost) == 1
    confident &= trees.total(ambiguous & trees.under(innermost)) == 0
    texts = _join_content_blocks(trees, trees.under(innermost) & ~trees.in_furniture)
    return [
        text if is_confident else None
        for text, is_confident in zip(texts, confident[trees.offsets[:-1]])
    ]


def _derive_node_labels(trees: PageTrees, main_texts: list[str]) -> np.ndarray:
    """Label each node. Content extends from the matching blocks up to their lowest common ancestor element."""
    lines = [set(text.split("\n")) - {""} for text in main_texts]
    match_counts = trees.total(
        np.array(
            [
                text in lines[page]
                for text, page in zip(trees.texts, trees.page.tolist())
            ]
        )
    )
    is_common_ancestor = (match_counts == match_counts[trees.root]) & ~trees.is_kind(
        "text"
    )
    return np.select(
        [match_counts == 0, trees.total(is_common_ancestor) > 1],
        [OUTSIDE, WRAPPER],
        CONTENT,
    )
