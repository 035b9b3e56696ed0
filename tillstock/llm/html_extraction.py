"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Article content has a high text-to-tag ratio, while boilerplate has a low one. Each line's ratio is
smoothed with its neighbours', the smoothed ratios are clustered into high and low, and runs of
high-ratio lines form the content regions. The top-scoring regions are then expanded to their
enclosing element, so that an article keeps its title and its shortest paragraphs.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.llm.page_lines import HEADING_TAGS, PROSE_TAGS, Block, Line, parse_lines
from tillstock.llm.ragged import offsets_from_sizes
from tillstock.llm.workers import distribute_package

BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class ExtractionSettings:
    """Settings for separating content from boilerplate.

    ``sigma`` is the Gaussian smoothing width, in lines. A line with a link density of at least
    ``link_share`` is treated as navigation. A region's score is multiplied by ``preference`` if it
    is marked up as article or main content, and again if it follows the page title.
    """

    sigma: float = 1.0
    link_share: float = 0.6
    preference: float = 4.0


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Replace ``html`` with the extracted ``text`` and its length in code points, ``n_chars``.

    Applies :func:`main_text` to the whole page, however long or malformed. The text is empty for a
    null page or one without an article. Existing ``text`` and ``n_chars`` columns are overwritten,
    and other columns pass through unchanged. Rows are processed independently without a shuffle:
    duplicates are preserved, and empty input produces empty output.
    """
    distribute_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        encoded = (page.as_py() or b"" for page in html.cast(pa.large_binary()))
        texts = [
            main_text(page.decode("utf-8-sig", "replace"), settings) for page in encoded
        ]
        return pa.array(texts, pa.string())

    extracted = pages.withColumn("text", extract(F.col("html").cast("string"))).drop(
        "html"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, settings: ExtractionSettings = ExtractionSettings()) -> str:
    """Extract a page's article blocks in order, decoding entities and collapsing whitespace."""
    lines, blocks = parse_lines(html)
    boilerplate = _find_boilerplate_blocks(lines, blocks)
    content_chars = np.array(
        [
            0 if line.block in boilerplate else len(line.text) - line.n_linked
            for line in lines
        ]
    )
    if not content_chars.any():
        return ""
    ratios = content_chars / np.maximum([line.n_tags for line in lines], 1)
    # Use a log scale so that one very long paragraph does not make the others look like markup.
    smoothed = smooth(np.log1p(ratios), settings.sigma)
    in_region = smoothed >= min(
        find_cluster_threshold(smoothed), smoothed[content_chars > 0].max()
    )
    article_lines = _article_lines(lines, blocks, in_region, content_chars, settings)
    return BLOCK_SEPARATOR.join(
        line.text for line in article_lines if line.block not in boilerplate
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the values with a Gaussian kernel, zero-padding both ends."""
    kernel = _gaussian_kernel(sigma)
    return np.convolve(values, kernel)[len(kernel) // 2 :][: len(values)]


@cache
def _gaussian_kernel(sigma: float) -> np.ndarray:
    radius = np.ceil(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return weights / weights.sum()


def find_cluster_threshold(values: np.ndarray) -> float:
    """Find the threshold between two clusters, using k-means with the low centroid fixed at 0.

    Fixing that centroid allows a page with no boilerplate to form a single cluster.
    """
    threshold = values.max() / 2
    while (new_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = new_threshold
    return threshold


def _find_boilerplate_blocks(lines: list[Line], blocks: list[Block]) -> set[Block]:
    """Find blocks marked up as menus, notices and the like, whose text is not content.

    The markup is ignored if the block wraps the article, such as a form around the whole page or an
    unclosed menu. Headings in an article's own header are kept.
    """
    char_offsets = offsets_from_sizes([len(line.text) for line in lines])
    title_counts = offsets_from_sizes([line.block.tag == "h1" for line in lines])
    main_ancestors = _with_ancestors(block for block in blocks if block.is_main)
    article_ancestors = _with_ancestors(block for block in blocks if block.is_article)

    def wraps_article(block: Block) -> bool:
        has_most_text = (
            block.tag != "header"
            and 2 * (char_offsets[block.end] - char_offsets[block.first])
            > char_offsets[-1]
        )
        has_title = (
            title_counts[block.end] > title_counts[block.first]
            and block.end - block.first > 1
        )
        return (
            block in main_ancestors
            or has_title
            and (has_most_text or block in article_ancestors)
        )

    boilerplate, in_article = set(), set()
    for block in blocks:
        is_flagged = block.is_furniture or block.is_named_furniture
        is_title = (
            block.tag == "h1"
            or block.tag in HEADING_TAGS
            and block.parent.tag == "header"
        )
        if is_title and block.parent.parent in in_article:
            continue
        if block.parent in boilerplate or is_flagged and not wraps_article(block):
            boilerplate.add(block)
        elif block.is_article or block.is_main or block.parent in in_article:
            in_article.add(block)
    return boilerplate


def _with_ancestors(blocks: Iterator[Block]) -> set[Block]:
    visited = set()
    for block in blocks:
        while block and block not in visited:
            visited.add(block)
            block = block.parent
    return visited


@dataclass(frozen=True, slots=True)
class _BlockContext:
    """A block's container, the container's kind, and its enclosing article, if any.

    ``is_declared`` is true inside elements marked up as article or main content.
    """

    container: Block
    kind: int
    article: Block | None
    is_declared: bool


def _resolve_block_contexts(blocks: list[Block]) -> dict[Block, _BlockContext]:
    """Map each block to its context. Containers with the same tag and class path share a kind."""
    root, kinds = blocks[0], {}
    contexts = {root: _BlockContext(root, -1, None, False)}
    for block in blocks[1:]:
        parent_context = contexts[block.parent]
        is_layout_cell = block.tag == "td" and block.end - block.first > 1
        if block.tag in PROSE_TAGS and not is_layout_cell:
            contexts[block] = parent_context
        else:
            kind_key = (
                block
                if is_layout_cell
                else (parent_context.kind, block.tag, block.classes)
            )
            contexts[block] = _BlockContext(
                block,
                kinds.setdefault(kind_key, len(kinds)),
                block if block.is_article else parent_context.article,
                parent_context.is_declared or block.is_article or block.is_main,
            )
    return contexts


def _article_lines(
    lines: list[Line],
    blocks: list[Block],
    in_region: np.ndarray,
    content_chars: np.ndarray,
    settings: ExtractionSettings,
) -> Iterator[Line]:
    """Yield lines from the top-scoring container, its continuations and the regions in between."""
    by_block = _resolve_block_contexts(blocks)
    contexts = [by_block[line.block] for line in lines]
    content_indices = np.flatnonzero(in_region & (content_chars > 0)).tolist()
    title_indices = [
        i for i, line in enumerate(lines) if line.block.tag == "h1" and content_chars[i]
    ]

    scores = Counter()
    for i in content_indices:
        scores[contexts[i]] += (
            content_chars[i] * settings.preference ** contexts[i].is_declared
        )
    if title_indices and (
        lead_idx := next((i for i in content_indices if i > title_indices[0]), None)
    ):
        scores[contexts[lead_idx]] *= settings.preference
    best = max(scores, key=scores.get)

    body = {context for context in scores if _is_continuation(best, context)}
    containers = (
        [best.article] if best.article else [context.container for context in body]
    )
    first, end = min(block.first for block in containers), max(
        block.end for block in containers
    )
    if not any(first <= i < end for i in title_indices):
        preceding_titles = (
            i for i in title_indices if i < first and content_chars[i:first].all()
        )
        first = max(preceding_titles, default=first)

    is_link = [
        False,
        *(line.n_linked >= settings.link_share * len(line.text) for line in lines),
    ]
    is_link.append(False)
    for i in range(first, end):
        line, context = lines[i], contexts[i]
        prev_is_link, current_is_link, next_is_link = is_link[i : i + 3]
        # Skip nested articles, which are reader comments or teasers.
        if best.article and context.article not in (best.article, None):
            continue
        if current_is_link:
            is_standalone = (
                line.block.tag == "p"
                and in_region[i]
                and not (prev_is_link or next_is_link)
            )
            is_content = is_standalone or line.block.tag in HEADING_TAGS
        else:
            is_top_level = context.container.tag in ("", "html", "body")
            is_content = (
                in_region[i]
                or line.block.tag in PROSE_TAGS
                or context in body
                and not is_top_level
            )
        if is_content:
            yield line


def _is_continuation(best: _BlockContext, other: _BlockContext) -> bool:
    """Check whether ``other`` is a section of the same text as ``best``, rather than a sidebar."""
    if other.kind != best.kind or other.article is not best.article:
        return False
    container = best.container
    is_paragraph = container.end - container.first == 1
    return (
        other is best
        or is_paragraph
        or bool(container.classes)
        or container.tag == "section"
    )
