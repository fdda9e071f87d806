"""Main content extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

The text-to-tag ratio of each line is smoothed with a Gaussian kernel, and the ratios are split into
two clusters. The dense lines determine which region of the page is the article. That region and
adjacent dense regions are returned in full, so short paragraphs and headings inside them are
preserved.

Link text and text that the markup identifies as boilerplate (see `page_lines`) are not counted.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisper.llm.page_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    parse_page,
)

# Score multiplier for dense lines in an <article> or <main>, and for the region after the title.
LANDMARK_WEIGHT = 4
PAGE_TAGS = ("", "html", "body")


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add a `text` column with the article extracted from `html`, without a shuffle.

    Each block becomes one line. Character references are decoded and whitespace within a block is
    collapsed to a single space. `sigma` is the width of the smoothing kernel, in lines.

    Null, empty or boilerplate-only HTML yields an empty string. Malformed markup is parsed on a
    best-effort basis. All rows and other columns are preserved; an existing `text` column is
    overwritten. Pages are never truncated, and empty input returns an empty DataFrame.
    """

    @F.arrow_udf("string")
    def extract_articles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [main_text(html.as_py() or "", sigma) for html in batch], pa.string()
            )

    return pages.withColumn("text", extract_articles(F.col("html").cast("string")))


def main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    elements, lines = parse_page(html)
    boilerplate = _find_boilerplate_elements(elements, lines)
    chars = [
        0 if line.element in boilerplate else len(line.text) - line.link_chars
        for line in lines
    ]
    ratios = np.maximum(chars, 0) / np.maximum([line.tags for line in lines], 1)
    if not ratios.any():
        return ""
    # Use a log scale so that one very long paragraph cannot make all others look sparse.
    smoothed = gaussian_smooth(np.log1p(ratios), sigma)
    is_dense = (
        smoothed >= min(two_means_threshold(smoothed), smoothed[ratios > 0].max())
    ) & (ratios > 0)

    # Smoothing inflates short lines between paragraphs, so this threshold uses unsmoothed ratios.
    min_dense_chars = np.expm1(two_means_threshold(np.log1p(ratios)))
    region, is_delimited = _find_article_region(
        elements, lines, is_dense, boilerplate, min_dense_chars
    )
    line_indices = [i for i, line in enumerate(lines) if line.element in region]
    if not is_delimited:
        line_indices = _expand_dense_range(line_indices, lines, is_dense)
    return "\n".join(lines[i].text for i in line_indices)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel, normalised so the weights also sum to 1 at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    unpadded = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[unpadded]
        / np.convolve(np.ones(len(values)), kernel)[unpadded]
    )


def two_means_threshold(values: np.ndarray) -> float:
    """Return the threshold between two k-means clusters, with the lower centroid fixed at 0.

    Fixing the centroid prevents a page containing only article text from being split in two.
    """
    threshold = values.max() / 2
    while (new_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = new_threshold
    return threshold


def _find_boilerplate_elements(
    elements: list[Element], lines: list[Line]
) -> set[Element]:
    """Return boilerplate elements (menus, headers, adverts, etc.) and their descendants.

    Class names are unreliable: `<div class="with-sidebar">` or a `<form>` may wrap a whole page.
    They are therefore ignored for elements that contain `<main>`, or the title and most of the
    text. A header inside an article belongs to that article, so its headings are kept. An untitled
    `<article>` nested in the titled one is treated as a user comment.
    """
    chars = Counter()
    has_title = set()
    has_main = set()
    for line in lines:
        chars[line.element] += len(line.text)
    for element in reversed(elements[1:]):
        chars[element.parent] += chars[element]
        for tag, has_tag in (("h1", has_title), ("main", has_main)):
            if element.tag == tag or element in has_tag:
                has_tag.update((element, element.parent))

    boilerplate = set()
    in_article = set()
    in_titled_article = set()
    in_article_header = set()
    for element in elements[1:]:
        is_titled_article = element.tag == "article" and element in has_title
        if is_titled_article or element.parent in in_titled_article:
            in_titled_article.add(element)
        if element.tag in ("article", "main") or element.parent in in_article:
            in_article.add(element)
        wraps_page = (
            element.tag in ("html", "body")
            or element in has_main
            or is_titled_article
            or (element in has_title and 2 * chars[element] > chars[elements[0]])
        )
        is_header = element.tag == "header" or (element.is_header and not wraps_page)
        if (
            element.parent in boilerplate
            or element.marked
            or (element.named and not wraps_page)
            or (is_header and element not in in_article)
            or (
                element.tag == "article"
                and element in in_titled_article
                and not is_titled_article
            )
        ):
            boilerplate.add(element)
        elif is_header or element.parent in in_article_header:
            in_article_header.add(element)
    return boilerplate | {
        element for element in in_article_header if element.tag not in HEADING_TAGS
    }


def _find_article_region(
    elements: list[Element],
    lines: list[Line],
    is_dense: np.ndarray,
    boilerplate: set[Element],
    min_dense_chars: float,
) -> tuple[set[Element], bool]:
    """Return the article's elements and whether markup narrower than the page body delimits them.

    Each dense line adds its length to the score of its enclosing `<article>` or, failing that, of
    its nearest container grouped with siblings of the same kind. Unless the best candidate is an
    `<article>`, it is merged with adjacent regions (see `_find_continuation_lines`) that have at
    least `min_dense_chars` of dense text. The title preceding each region is also included.
    """
    root = elements[0]
    container_of = {root: root}
    article_of = {root: None}
    in_main = set()
    for element in elements[1:]:
        container_of[element] = (
            element if element.tag in CONTAINER_TAGS else container_of[element.parent]
        )
        article = element if element.tag == "article" else None
        article_of[element] = article_of[element.parent] or article
        if element.tag in ("article", "main") or element.parent in in_main:
            in_main.add(element)

    def region_key(element: Element) -> object:
        container = container_of[element]
        return article_of[element] or (container.parent, container.tag, container.names)

    scores, titles, title = Counter(), {}, None
    for line, dense in zip(lines, is_dense):
        if line.element.tag == "h1" and line.element not in boilerplate:
            title = line.element
        if dense:
            weight = LANDMARK_WEIGHT if line.element in in_main else 1
            scores[region_key(line.element)] += weight * len(line.text)
            if title and title is not line.element:
                titles.setdefault(region_key(line.element), title)
                title = None
    best_key = max(
        scores, key=lambda key: scores[key] * (LANDMARK_WEIGHT if key in titles else 1)
    )

    selected_keys = {best_key}
    top_level_elements = set()
    if not isinstance(best_key, Element):
        dense_indices = np.flatnonzero(is_dense).tolist()
        start_idx = next(
            i for i in dense_indices if region_key(lines[i].element) == best_key
        )
        chars = Counter()
        for i in _find_continuation_lines(elements, lines, container_of, start_idx):
            element = lines[i].element
            if is_dense[i] and not article_of[element]:
                if container_of[element].tag not in PAGE_TAGS:
                    chars[region_key(element)] += (
                        len(lines[i].text) - lines[i].link_chars
                    )
                elif element.tag not in PAGE_TAGS:
                    top_level_elements.add(element)
        selected_keys.update(key for key in chars if chars[key] >= min_dense_chars)

    region = set()
    for element in elements:
        if element.parent in region or region_key(element) in selected_keys:
            region.add(element)
    is_delimited = not any(element.tag in PAGE_TAGS for element in region)
    region |= top_level_elements | {
        titles[key] for key in selected_keys if key in titles
    }
    return region - boilerplate - _find_link_lists(elements, lines), is_delimited


def _find_continuation_lines(
    elements: list[Element],
    lines: list[Line],
    container_of: dict[Element, Element],
    start_idx: int,
) -> list[int]:
    """Return indices of lines that may continue the region whose dense text starts at `start_idx`.

    These are all lines in the region's `<main>` and, from its title onwards, the lines of its
    parent, its siblings and the lowest common ancestor of the region and the title.
    """

    def iter_ancestors(element: Element | None) -> Iterator[Element]:
        while element:
            yield element
            element = element.parent

    def get_subtree(root: Element | None) -> set[Element]:
        subtree = set()
        for element in elements:
            if element is root or element.parent in subtree:
                subtree.add(element)
        return subtree

    container = container_of[lines[start_idx].element]
    in_main = get_subtree(
        next((node for node in iter_ancestors(container) if node.tag == "main"), None)
    )
    title_idx = next(
        (i for i in range(start_idx, -1, -1) if lines[i].element.tag == "h1"), None
    )
    scope = container.parent or container
    if title_idx is not None:
        title_ancestors = set(iter_ancestors(lines[title_idx].element))
        scope = next(
            node for node in iter_ancestors(container) if node in title_ancestors
        )
    in_scope = set() if scope.tag in PAGE_TAGS else get_subtree(scope)

    def is_adjacent(element: Element) -> bool:
        return element in in_scope or container.parent in (
            container_of[element],
            container_of[element].parent,
        )

    return [
        i
        for i, line in enumerate(lines)
        if line.element in in_main
        or (i >= (title_idx or 0) and is_adjacent(line.element))
    ]


def _find_link_lists(elements: list[Element], lines: list[Line]) -> set[Element]:
    """Find unmarked menus: lists and divs that are almost all link text, and their descendants."""
    chars, link_chars = Counter(), Counter()
    for line in lines:
        chars[line.element] += len(line.text)
        link_chars[line.element] += (
            0 if line.element.tag in HEADING_TAGS else line.link_chars
        )
    for element in reversed(elements[1:]):
        chars[element.parent] += chars[element]
        link_chars[element.parent] += link_chars[element]
    menus = set()
    for element in elements[1:]:
        is_menu = (
            element.tag in ("div", "ol", "ul")
            and link_chars[element] > 0.8 * chars[element]
        )
        if (
            is_menu
            and chars[element] - link_chars[element] < 40
            or element.parent in menus
        ):
            menus.add(element)
    return menus


def _expand_dense_range(
    line_indices: list[int], lines: list[Line], is_dense: np.ndarray
) -> list[int]:
    """Return indices from the first to the last dense line, plus adjacent paragraphs and headings."""

    def is_prose(pos: int) -> bool:
        line = lines[line_indices[pos]]
        is_text = line.element.tag == "p" or line.element.tag in HEADING_TAGS
        return is_text and 2 * line.link_chars < len(line.text)

    dense_positions = [pos for pos, i in enumerate(line_indices) if is_dense[i]]
    if not dense_positions:
        return []
    first = dense_positions[0]
    last = dense_positions[-1]
    while first > 0 and is_prose(first - 1):
        first -= 1
    while last + 1 < len(line_indices) and is_prose(last + 1):
        last += 1
    return line_indices[first : last + 1]
