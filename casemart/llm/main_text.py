"""Extract the main text of web pages with a graphical model over the DOM tree.

A node is in state 1 if it contains main text. Edge potentials couple each node to its parent, so a
two-word paragraph inside the article is kept while a long one in the comments is dropped. A text
block is kept if its marginal probability in the :mod:`~casemart.llm.tree_field` exceeds a threshold.

Training labels are embedded in the HTML: ``data-main="yes"`` marks an element's text as main text,
and ``data-main="no"`` excludes a nested element. The attribute is ignored at inference time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    contains,
    lit,
    make_valid_utf8,
    replace,
    size,
    split,
    substring_index,
)

from casemart.llm.dom import LABEL_ATTRIBUTE
from casemart.llm.frames import use_small_batches, sanitize_text
from casemart.llm.page_features import PageBatch
from casemart.llm.sampling import collect_texts, sample_per_label
from casemart.llm.starter_pages import generate_synthetic_pages
from casemart.llm.tree_field import TrainingBatch, compute_edge_marginals, fit_weights
from casemart.llm.words import slices

_SLICE_BYTES = 1 << 20
_PAGES_PER_STEP = 40

# Matches any non-prose tag, or a prose tag that has attributes.
_NON_PROSE_TAG_PATTERN = r"<(?!/?(?:h[1-6]|p|br|b|i|em|strong|blockquote)>)"


@dataclass(frozen=True)
class ContentModel:
    """Edge potential weights, with one row per feature and one column per pair of states."""

    weights: np.ndarray

    def main_texts(self, htmls: Sequence[str], threshold: float = 0.5) -> list[str]:
        """Return each page's text blocks with a marginal above ``threshold``, joined by spaces."""
        pages = PageBatch(htmls)
        marginals = compute_edge_marginals(pages.shape, pages.features(), self.weights)[
            :, :, 1
        ].sum(axis=1)
        blocks_by_page: list[list[str]] = [[] for _ in htmls]
        for node in np.flatnonzero(pages.is_text & (marginals > threshold)):
            blocks_by_page[pages.page[node]].append(pages.texts[node])
        return [" ".join(blocks) for blocks in blocks_by_page]


def auto_label_pages(pages_df: DataFrame) -> DataFrame:
    """Filter to pages with unambiguous markup and add training labels to their ``html``.

    A page qualifies if it has exactly one ``<article>``, with no attributes and only prose inside.
    """
    article = substring_index(substring_index("html", "<article>", -1), "</article>", 1)
    has_one_article = contains("html", lit("<article>")) & (
        size(split("html", "</?article")) == 3
    )
    labelled_html = replace(
        "html", lit("<article>"), lit(f'<article {LABEL_ATTRIBUTE}="yes">')
    )
    return pages_df.where(
        has_one_article & ~article.rlike(_NON_PROSE_TAG_PATTERN)
    ).withColumn("html", labelled_html)


def fit_content_model(
    labelled_df: DataFrame,
    *,
    max_pages: int = 200,
    max_bytes: int = 16 << 20,
    starters: int = 2000,
    steps: int = 1000,
    learning_rate: float = 0.4,
    penalty: float = 1e-6,
    seed: int = 0,
) -> ContentModel:
    """Train a content model on labelled ``html`` plus ``starters`` synthetic pages.

    Uses a seeded sample of distinct, untruncated pages, limited by ``max_pages`` and ``max_bytes``.
    Only that sample is collected to the driver. Synthetic pages from
    :mod:`~casemart.llm.starter_pages` cover layouts missing from the sample. Raises ``ValueError``
    if there are neither labelled nor synthetic pages.
    """
    html_df = labelled_df.select(
        make_valid_utf8("html").alias("text"), lit(0).alias("label")
    )
    sample = collect_texts(
        sample_per_label(html_df, "text", max_pages, seed), max_pages, max_bytes
    )
    htmls = sample["text"].to_pylist() + generate_synthetic_pages(starters, seed)
    if not htmls:
        raise ValueError("there are no pages to learn from")

    num_batches = max(len(htmls) // _PAGES_PER_STEP, 1)
    page_batches = (
        PageBatch(htmls[offset::num_batches]) for offset in range(num_batches)
    )
    training_batches = [
        TrainingBatch(pages.shape, pages.features(), pages.states())
        for pages in page_batches
    ]
    return ContentModel(fit_weights(training_batches, steps, learning_rate, penalty))


def extract_main_text(
    pages_df: DataFrame, model: ContentModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the main text extracted from the full ``html``.

    Decodes character references, collapses whitespace within each block, and joins the blocks in
    document order with single spaces. Null pages and pages with no main text yield an empty string.
    Preserves all rows, including duplicates, and overwrites any existing ``text`` column. Empty
    input returns an empty DataFrame. No shuffle is required.
    """

    @arrow_udf("string")
    def main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for htmls in batches:
            for chunk in slices(htmls, _SLICE_BYTES):
                yield pa.array(
                    model.main_texts(htmls[chunk].to_pylist(), threshold), pa.string()
                )

    use_small_batches(pages_df.sparkSession)
    return pages_df.withColumn("text", main_text(sanitize_text("html")))
