"""Extract the main content of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010): compute each
line's text-to-tag ratio, apply Gaussian smoothing, and threshold the ratios into two clusters.
Lines are blocks rather than source lines, since pages are often minified. Links, menus and forms do
not count as text, and a class name can only lower a ratio. The dense cluster then determines which
down-weighted elements are actually content, which regions make up the article, and where it ends.
"""

import numpy as np
from pyspark.sql import DataFrame

from loanflow.llm.batches import Batches, with_task_columns, split_batches, encode_utf8
from loanflow.llm.markup import Page
from loanflow.llm.regions import select_content_lines, compute_element_weights

BLOCK_BYTES = 2 << 20
SIGMA = 1.0
RADIUS = 3


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Add a `text` column with the main content of `html`, joining blocks with single spaces.

    The text is empty for null, empty and boilerplate-only pages. Malformed HTML is parsed on a
    best-effort basis. Rows are processed independently and never truncated. Other columns are
    preserved, and empty input produces no rows.
    """

    def extract_batches(batches: Batches):
        for batch in split_batches(batches, BLOCK_BYTES):
            html_pages = (
                html.decode("utf-8-sig", "replace")
                for html in batch["text"].to_pylist()
            )
            yield [list(map(main_text, html_pages))]

    return with_task_columns(
        pages_df, extract_batches, "text string", text=encode_utf8("html")
    )


def main_text(html: str) -> str:
    """Extract the main content of a single HTML page."""
    page = Page(html)
    weights = compute_element_weights(page)
    weighted_chars = np.array(
        [weights[line.element] * line.plain_chars for line in page.lines]
    )
    # Use a log scale so that one huge paragraph cannot push the others out of the dense cluster.
    ratios = np.log1p(weighted_chars / [max(line.tags, 1) for line in page.lines])
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(ratios)
    # Lines without text only affect smoothing, so a long menu does not shift the threshold.
    threshold = min(boundary(smoothed[ratios > 0]), ratios.max())
    raw_dense_mask = (ratios >= threshold) & (ratios > 0)
    dense_mask = raw_dense_mask | (smoothed >= threshold) & (ratios > 0)
    return " ".join(
        page.lines[i].text
        for i in select_content_lines(page, weights, raw_dense_mask, dense_mask)
    )


def gaussian_smooth(values: np.ndarray) -> np.ndarray:
    """Smooth values with a Gaussian kernel, padding with the edge values."""
    kernel = np.exp(-0.5 * (np.arange(-RADIUS, RADIUS + 1) / SIGMA) ** 2)
    padded = values.take(np.arange(-RADIUS, len(values) + RADIUS), mode="clip")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def find_cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the two-cluster split that minimizes squared error.

    An implicit zero is included so that even a text-only page has a lower cluster.
    """
    descending = np.sort(values)[::-1]
    upper_sums = np.cumsum(descending)
    upper_sizes = np.arange(1, len(values) + 1)
    return descending[
        np.argmax(
            upper_sums**2 / upper_sizes
            + (upper_sums[-1] - upper_sums) ** 2 / upper_sizes[::-1]
        )
    ]


def boundary(values: np.ndarray) -> float:
    """Return the midpoint of the two cluster means, which can also classify unclustered values."""
    upper_mask = values >= find_cluster_threshold(values)
    return (
        values[upper_mask].mean()
        + values[~upper_mask].sum() / (1 + (~upper_mask).sum())
    ) / 2
