"""Segment a page's lines into regions and select the main content by text density."""

from collections import Counter
from collections.abc import Callable, Iterable
from itertools import accumulate, takewhile

import numpy as np

from loanflow.llm.markup import CONTAINER_TAGS, HEADING_TAGS, PROSE_TAGS, Element, Page

ROOT_TAGS = ("html", "body")
CELLS = {"li", "dd", "dt", "td", "th"}
LISTINGS = {"ul", "ol", "dl", "table"}
MAX_LINK_LINE_RATIO = 1 / 4
MIN_TEXT_CELL_RATIO = 1 / 4
# A line in a plain container has its own two tags, and occasionally one of the container's.
MAX_PLAIN_TAGS = 3
# Score multipliers for a region that is an article, has no link lists, follows the headline,
# or follows a headline that also appears in the page title.
ARTICLE_WEIGHT = 4
PLAIN_WEIGHT = 4
HEADLINE_WEIGHT = 4
TITLE_WEIGHT = 40


def compute_element_weights(page: Page) -> dict[Element, float]:
    """Return the multiplier for the density ratios of each element's lines.

    The weight is 0 inside boilerplate and below 1 inside elements with boilerplate-like names.
    Wrappers of the main content are never penalized, regardless of their name.
    """
    char_count = _build_range_sum(line.plain_chars for line in page.lines)
    h1_count = _build_range_sum(line.element.tag == "h1" for line in page.lines)
    main_wrappers, weights = set(), {}
    for element in reversed(page.elements):
        has_most_text = (
            2 * char_count(element) > char_count(page.elements[0])
            and element.tag != "header"
        )
        wraps_article = h1_count(element) and (
            has_most_text or element.tag == "article"
        )
        if element.tag == "main" or wraps_article or element in main_wrappers:
            main_wrappers.update([element, element.parent])
    for element in page.elements:
        own_weight = (
            1
            if element in main_wrappers
            else 0 if element.furniture else element.credit
        )
        weights[element] = min(own_weight, weights.get(element.parent, 1))
    return weights


def select_content_lines(
    page: Page,
    weights: dict[Element, float],
    raw_dense_mask: np.ndarray,
    dense_mask: np.ndarray,
) -> list[int]:
    """Return the line indices of the page's main content.

    `raw_dense_mask` and `dense_mask` flag the text-dense lines before and after smoothing.
    Selects the region with the most dense text, the dense containers that continue it, and its
    headline. Sparse, tag-heavy containers are trimmed from both ends.
    """
    boilerplate = _find_boilerplate(page, weights, raw_dense_mask)
    weighted_chars = np.array(
        [
            (
                0
                if line.element in boilerplate
                else line.plain_chars * weights[line.element]
            )
            for line in page.lines
        ]
    )
    if not (dense_mask := dense_mask & (weighted_chars > 0)).any():
        return []
    text_mask = _flag_text_lines(page, boilerplate, weighted_chars)
    plain_elements = _find_plain_elements(page, boilerplate, text_mask)
    line_regions = _assign_line_regions(page, plain_elements, boilerplate)
    intro_lines, headline_weight = _find_headline_and_lead(
        page, weighted_chars, line_regions
    )
    scores = Counter()
    for index in sorted({*np.flatnonzero(dense_mask).tolist(), *intro_lines}):
        scores[line_regions[index]] += weighted_chars[index]
    for region in scores:
        scores[region] *= ARTICLE_WEIGHT if region.tag == "article" else 1
        scores[region] *= (
            PLAIN_WEIGHT if region in plain_elements or region.tag == "article" else 1
        )
        scores[region] *= (
            headline_weight
            if intro_lines and region is line_regions[intro_lines[-1]]
            else 1
        )
    region = max(scores, key=scores.get)

    lengths = [
        0 if line.element in boilerplate else len(line.text) for line in page.lines
    ]
    net_dense_chars = _build_range_sum(
        size if is_dense else -size for size, is_dense in zip(lengths, dense_mask)
    )
    region_lines = [
        index for index, line_region in enumerate(line_regions) if line_region is region
    ]
    if region not in plain_elements and region.tag != "article":
        region_lines = _trim_outer_containers(
            page, [index for index in region_lines if text_mask[index]], region
        )
    elif region.tag != "article" and not (
        intro_lines and region.first <= intro_lines[0] < region.end
    ):
        next_siblings = (
            e
            for e in page.elements
            if e.parent is region.parent and e.first >= region.end
        )
        containers = (e for e in next_siblings if e.size and e not in boilerplate)
        region_lines += [
            e.end - 1
            for e in takewhile(
                lambda c: c in plain_elements and net_dense_chars(c) > 0, containers
            )
        ]
    selected = {
        i
        for i in range(region_lines[0], region_lines[-1] + 1)
        if line_regions[i] is region or line_regions[i] in plain_elements
    }
    if intro_lines and intro_lines[-1] in selected:
        selected.update(intro_lines)
    return _trim_region(
        page, sorted(selected), boilerplate, text_mask, net_dense_chars, intro_lines
    )


def _find_boilerplate(
    page: Page, weights: dict[Element, float], raw_dense_mask: np.ndarray
) -> set[Element]:
    """Return elements within boilerplate tags or boilerplate-named containers with no dense line."""
    dense_line_count = _build_range_sum(raw_dense_mask.tolist())
    boilerplate = set()
    for element in page.elements:
        is_penalized = element.credit < 1 and weights[element] < 1
        if (
            element.parent in boilerplate
            or not weights[element]
            or is_penalized
            and not dense_line_count(element)
        ):
            boilerplate.add(element)
    return boilerplate


def _flag_text_lines(
    page: Page, boilerplate: set[Element], weighted_chars: np.ndarray
) -> list[bool]:
    """Flag lines with non-link text, and links in lists or tables that have enough such lines."""
    text_line_count = _build_range_sum((weighted_chars > 0).tolist())
    enclosing_listings = {}
    for element in page.elements:
        enclosing_listings[element] = (
            element
            if element.tag in LISTINGS
            else enclosing_listings.get(element.parent)
        )

    def is_content_cell(element: Element) -> bool:
        listing = (
            element.tag in CELLS
            and element not in boilerplate
            and enclosing_listings[element]
        )
        return (
            bool(listing)
            and text_line_count(listing) >= MIN_TEXT_CELL_RATIO * listing.size
        )

    return [
        bool(chars) or is_content_cell(line.element)
        for line, chars in zip(page.lines, weighted_chars)
    ]


def _trim_region(
    page: Page,
    line_indices: list[int],
    boilerplate: set[Element],
    text_mask: list[bool],
    net_dense_chars: Callable[[Element], int],
    intro_lines: list[int],
) -> list[int]:
    """Return a region's text lines, trimming link lists and sparse, tag-heavy blocks at its ends.

    Tables and code are inherently tag-heavy, so their tags are not counted.
    """
    tag_count = _build_range_sum(
        0 if line.element.tag in ("td", "th", "pre") else line.tags
        for line in page.lines
    )
    link_line_count = _build_range_sum(not is_text for is_text in text_mask)
    noisy_elements = set()
    for block in page.elements:
        is_trimmable = block.tag in CONTAINER_TAGS and 1 < block.size < len(
            line_indices
        )
        is_trimmable = is_trimmable and not any(
            block.first <= index < block.end for index in intro_lines
        )
        is_markup_heavy = is_trimmable and (
            link_line_count(block) or tag_count(block) > MAX_PLAIN_TAGS * block.size
        )
        if (
            block.parent in noisy_elements
            or is_markup_heavy
            and net_dense_chars(block) <= 0
        ):
            noisy_elements.add(block)
    elements = {
        i: page.lines[i].element
        for i in line_indices
        if page.lines[i].element not in boilerplate
    }
    text_lines = {
        i
        for i, element in elements.items()
        if text_mask[i] or element.tag in {"p", *HEADING_TAGS}
    }
    body_lines = [
        index for index in text_lines if elements[index] not in noisy_elements
    ] or text_lines
    first, last = min(body_lines), max(body_lines)
    return [
        i
        for i, e in elements.items()
        if first <= i <= last and (i in text_lines or e.tag in PROSE_TAGS)
    ]


def _build_range_sum(line_values: Iterable[int]) -> Callable[[Element], int]:
    prefix_sums = [0, *accumulate(line_values)]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def _find_plain_elements(
    page: Page, boilerplate: set[Element], text_mask: list[bool]
) -> set[Element]:
    """Return elements with few link or button lines, overall and in every multi-line descendant.

    Known boilerplate is dropped anyway, so it does not count against its ancestors.
    """

    def is_control(element: Element, is_text: bool) -> bool:
        if element.tag == "button":
            return element.parent not in boilerplate
        return not is_text and element not in boilerplate

    control_count = _build_range_sum(
        map(is_control, (line.element for line in page.lines), text_mask)
    )
    link_heavy = set()
    for element in reversed(page.elements):
        if (
            element in link_heavy
            or control_count(element) > MAX_LINK_LINE_RATIO * element.size
        ):
            link_heavy.update(
                [element, element.parent] if element.size > 1 else [element]
            )
    return set(page.elements) - link_heavy


def _assign_line_regions(
    page: Page, plain_elements: set[Element], boilerplate: set[Element]
) -> list[Element]:
    """Return the element representing each line's region, usually its nearest multi-line container.

    An article forms one region. So does a plain container, excluding any part that holds the
    headline and its own text. Consecutive plain containers of one kind, such as sections, are merged.
    """
    h1_count = _build_range_sum(line.element.tag == "h1" for line in page.lines)
    root, *descendants = page.elements
    regions, last_child = {root: root}, {}
    for element in descendants:
        parent_region = regions[element.parent]
        prev_sibling = last_child.get(element.parent)
        has_headline = h1_count(element) and element.tag not in ("header", "section")
        if element.tag == "article":
            regions[element] = element
        elif (
            element.size < 2
            or element.tag not in CONTAINER_TAGS
            and element.tag != "td"
        ):
            regions[element] = parent_region
        elif (
            parent_region.tag == "article"
            or parent_region in plain_elements
            and parent_region.tag not in ROOT_TAGS
            and not has_headline
        ):
            regions[element] = parent_region
        elif {element, prev_sibling} <= plain_elements and _has_same_tag_and_style(
            element, prev_sibling
        ):
            regions[element] = regions[prev_sibling]
        else:
            regions[element] = element
        if element.size and element not in boilerplate:
            last_child[element.parent] = None if has_headline else element
    return [regions[line.element] for line in page.lines]


def _has_same_tag_and_style(left: Element, right: Element) -> bool:
    is_comparable = bool(left.style) or left.tag == "section"
    return is_comparable and (left.tag, left.style) == (right.tag, right.style)


def _find_headline_and_lead(
    page: Page, weighted_chars: np.ndarray, line_regions: list[Element]
) -> tuple[list[int], int]:
    """Return the indices of the headline and the first body line after it, and their multiplier.

    The body line is omitted if the headline is inside an article.
    """

    def headline_priority(index: int) -> tuple:
        line = page.lines[index]
        level = int(line.element.tag[1])
        in_article = line_regions[index].tag == "article"
        return (
            line.text in page.title,
            in_article and level == 1,
            -level,
            weighted_chars[index],
        )

    text_lines = np.flatnonzero(weighted_chars).tolist()
    headings = [
        index for index in text_lines if page.lines[index].element.tag in ("h1", "h2")
    ]
    if not headings:
        return [], 1
    headline = max(headings, key=headline_priority)
    body_lines = [
        i
        for i in text_lines
        if i > headline and page.lines[i].element.tag not in HEADING_TAGS
    ]
    intro_lines = (
        [headline]
        if line_regions[headline].tag == "article"
        else [headline, *body_lines[:1]]
    )
    return intro_lines, (
        TITLE_WEIGHT if headline_priority(headline)[0] else HEADLINE_WEIGHT
    )


def _trim_outer_containers(
    page: Page, line_indices: list[int], region: Element
) -> list[int]:
    """If the region has direct child paragraphs, keep only its own text and prose to set its bounds."""
    elements = {index: page.lines[index].element for index in line_indices}
    if not any(
        element.tag == "p" and element.parent is region for element in elements.values()
    ):
        return line_indices
    return [
        index
        for index, element in elements.items()
        if element is region
        or element.tag in PROSE_TAGS
        and (element.parent is region or element.parent.tag in PROSE_TAGS)
    ]
