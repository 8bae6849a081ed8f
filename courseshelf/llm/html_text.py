"""Extract a web page's main text using text-to-tag ratios (based on Weninger, Hsu and Han, WWW 2010).

Each line is scored by its ratio of text to tags. The ratios are smoothed with a Gaussian kernel, and a two-means
threshold separates content from boilerplate. Ratios alone would drop an article's headings and short paragraphs and
keep long comments, so the markup is also used in two ways: link text and elements marked as boilerplate do not count
as text, and the content region is expanded to the element containing most of it and to the siblings that continue it.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from courseshelf.llm.columns import text_or_empty
from courseshelf.llm.html_lines import HEADING_TAGS, Element, Line, parse_lines
from courseshelf.operators.skew import repartition_if_small

SMOOTHING_SIGMA = 1.0
# Minimum content, relative to the largest container, to select a classless sibling or a container under the headline.
MIN_CONTENT_RATIO = 0.25
# Text next to an article is treated as an advert or notice if it has no paragraph markup and is at most this long.
MAX_NOTICE_CHARS = 300
ARTICLES = ("article", "main")
WHOLE_PAGE = ("", "body", "main")


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, renormalizing the truncated kernel at the array boundaries."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in a two-means split with the lower centroid fixed at zero.

    Fixing that centroid avoids splitting a page that contains only content.
    """
    sorted_desc = np.sort(values)[::-1]
    return sorted_desc[
        (np.cumsum(sorted_desc) ** 2 / np.arange(1, len(values) + 1)).argmax()
    ]


def _find_boilerplate_elements(
    lines: list[Line], elements: list[Element]
) -> set[Element]:
    """Return the elements in menus, adverts and other boilerplate, exempting wrappers around the main content."""
    char_counts = Counter()
    for line in lines:
        char_counts[line.block] += len(line.text)
    main_ancestors = set()
    for element in reversed(elements):
        char_counts[element.parent] += char_counts[element]
        if element.tag in ("main", "h1") or element in main_ancestors:
            main_ancestors.update((element, element.parent))
    boilerplate = set()
    for element in elements:
        if element.parent in boilerplate:
            boilerplate.add(element)
        elif element.is_furniture:
            is_wrapper = (
                element in main_ancestors
                and 2 * char_counts[element] > char_counts[elements[0]]
            )
            if element.tag == "header" or not is_wrapper:
                boilerplate.add(element)
    return boilerplate


def _find_article_ancestor(container: Element) -> Element:
    """Return the nearest enclosing ``article`` or ``main`` element, falling back to ``container``."""
    element = container
    while element and element.tag not in ARTICLES:
        element = element.parent
    return element or container


def _group_similar_containers(content_lines: list[Line]) -> list[Counter[Element]]:
    """Count non-link characters per container, grouping siblings with the same structure."""
    char_counts = Counter()
    for line in content_lines:
        char_counts[line.block.container] += len(line.text) - line.linked
    with_blocks = {
        line.block.container
        for line in content_lines
        if line.block is not line.block.container
    }
    groups = defaultdict(Counter)
    for container, num_chars in char_counts.items():
        root = _find_article_ancestor(container)
        groups[
            root.parent,
            root.tag,
            root.classes,
            root.tag in ARTICLES or root in with_blocks,
        ][root] += num_chars
    return list(groups.values())


def _find_main_containers(
    content_lines: list[Line], lead_line: Line | None
) -> set[Element]:
    """Select the article's containers from the largest group, or from that of ``lead_line`` if it is large enough."""
    groups = _group_similar_containers(content_lines)
    groups = [group for group in groups if next(iter(group)).tag in ARTICLES] or groups
    main_group = max(groups, key=Counter.total)
    lead_root = lead_line and _find_article_ancestor(lead_line.block.container)
    main_group = next(
        (
            group
            for group in groups
            if lead_root in group
            and group.total() >= MIN_CONTENT_RATIO * max(main_group.values())
        ),
        main_group,
    )
    blocks = [
        line.block for line in content_lines if line.block.container in main_group
    ]
    if len(blocks) == len(main_group) > 1 and all(
        block.tag == "div" for block in blocks
    ):
        return {
            blocks[0].parent
        }  # Each div is a single paragraph, so use their parent.
    min_chars = MIN_CONTENT_RATIO * max(main_group.values())
    return {
        root
        for root in main_group
        if root.classes
        or root.tag == "section"
        or root is lead_root
        or main_group[root] >= min_chars
    }


def _map_to_top_level_children(
    elements: list[Element], parent: Element
) -> dict[Element, Element]:
    """Map each descendant of ``parent`` to the direct child that contains it. Direct children map to themselves."""
    top_level = {}
    for element in elements:
        if element.parent is parent or element.parent in top_level:
            top_level[element] = top_level.get(element.parent, element)
    return top_level


def _is_prose(content_lines: list[Line]) -> bool:
    """Check that the lines are prose rather than repeated containers (a thread) or short bare text (an advert)."""
    containers = {
        line.block.container
        for line in content_lines
        if line.block is not line.block.container
    }
    group_sizes = Counter(
        (container.parent, container.tag, container.classes) for container in containers
    )
    if group_sizes:
        return any(
            count == 1 or tag == "section" for (_, tag, _), count in group_sizes.items()
        )
    return sum(len(line.text) for line in content_lines) > MAX_NOTICE_CHARS


def _expand_containers(
    containers: set[Element],
    elements: list[Element],
    content_lines: list[Line],
    title: Line | None,
) -> set[Element]:
    """Expand ``containers`` with prose siblings of any class and the content between them and the ``title``."""
    line_counts = Counter(line.block for line in content_lines)
    title_ancestors = {title and title.block}
    for element in reversed(elements):
        line_counts[element.parent] += line_counts[element]
        if element in title_ancestors:
            title_ancestors.add(element.parent)
    # Move up through wrappers that add no content. Stop below one that contains the title, as it is the whole article.
    node, total_lines = next(iter(containers)), sum(
        line_counts[container] for container in containers
    )
    while (
        node.parent not in title_ancestors
        and node.parent.tag not in WHOLE_PAGE
        and line_counts[node.parent] == total_lines
    ):
        node = node.parent
    top_level = _map_to_top_level_children(elements, node.parent)
    lines_by_sibling = defaultdict(list)
    for line in content_lines:
        if line.block in top_level:
            lines_by_sibling[top_level[line.block]].append(line)
    main_siblings = {top_level[container] for container in containers}
    selected = main_siblings | {
        sibling for sibling in lines_by_sibling if _is_prose(lines_by_sibling[sibling])
    }
    siblings = [element for element in elements if element.parent is node.parent]
    indices = [
        index
        for index, sibling in enumerate(siblings)
        if sibling in selected or title and sibling is title.block
    ]
    span = siblings[indices[0] : indices[-1] + 1]
    return (
        containers
        | {
            sibling
            for sibling in span
            if sibling in lines_by_sibling or sibling is not sibling.container
        }
        - main_siblings
    )


def _select_article_lines(
    lines: list[Line],
    elements: list[Element],
    content_indices: np.ndarray,
    headline_index: int,
) -> set[int]:
    """Return the indices of the article's lines, given the indices of the content lines and the headline."""
    lead_line = next(
        (lines[index] for index in content_indices if index > headline_index), None
    )
    content_lines = [lines[index] for index in content_indices]
    containers = _find_main_containers(content_lines, lead_line)
    if not any(container.tag in ARTICLES + WHOLE_PAGE for container in containers):
        containers = _expand_containers(
            containers,
            elements,
            content_lines,
            lines[headline_index] if headline_index < len(lines) else None,
        )
    article_elements = set(containers)
    for element in elements:
        if element.parent in article_elements:
            article_elements.add(element)
    region = {
        index for index, line in enumerate(lines) if line.block in article_elements
    }
    if any(container.tag in WHOLE_PAGE for container in containers):
        # No element delimits the article, so exclude nested containers before and after the content.
        start = headline_index if headline_index in region else content_indices[0]
        return {
            index
            for index in region
            if start <= index <= content_indices[-1]
            or lines[index].block.container in containers
        }
    return region


def _find_link_list_lines(lines: list[Line], is_dense: np.ndarray) -> set[int]:
    """Return the indices of lines in runs of links that are not entirely within dense text."""

    def is_link(index: int) -> bool:
        line = lines[index]
        return (
            2 * line.linked > len(line.text)
            and line.block.tag != "p"
            and line.block.tag not in HEADING_TAGS
        )

    runs = (
        list(run)
        for is_link_run, run in groupby(range(len(lines)), is_link)
        if is_link_run
    )
    return {index for run in runs if not is_dense[run].all() for index in run}


def extract_article_text(html: str, sigma: float = SMOOTHING_SIGMA) -> str:
    """Return a page's article text, one block per line, with HTML entities decoded and whitespace collapsed."""
    lines, elements = parse_lines(html)
    boilerplate = _find_boilerplate_elements(lines, elements)
    text_lengths = np.array(
        [
            0 if line.block in boilerplate else len(line.text) - line.linked
            for line in lines
        ]
    )
    if not text_lengths.any():
        return ""
    # Use a log scale so that one very long paragraph cannot raise the threshold above all the others.
    ratios = np.log1p(text_lengths / np.array([line.tags or 1 for line in lines]))
    smoothed = gaussian_smooth(ratios, sigma)
    # A line is content if both its raw and smoothed ratios meet the threshold. The densest line always qualifies.
    density = np.minimum(ratios, smoothed)
    threshold = min(cluster_threshold(smoothed), density.max())
    headline_index = next(
        (
            index
            for index, line in enumerate(lines)
            if line.block.tag == "h1" and text_lengths[index]
        ),
        len(lines),
    )
    region = _select_article_lines(
        lines, elements, np.flatnonzero(density >= threshold), headline_index
    )
    link_list_indices = _find_link_list_lines(lines, smoothed >= threshold)

    def is_article_line(index: int, block: Element) -> bool:
        if index not in region:
            return (
                block.tag in HEADING_TAGS
                and index + 1 in region
                and text_lengths[index] > 0
            )
        if block in boilerplate:
            container = block.container
            is_headline = (
                block.tag == "h1"
                or block.tag in HEADING_TAGS
                and container.tag == "header"
            )
            return (
                is_headline
                and container.parent is not None
                and container.parent.tag in ARTICLES
                and container.parent not in boilerplate
            )
        return index not in link_list_indices

    return "\n".join(
        line.text
        for index, line in enumerate(lines)
        if is_article_line(index, line.block)
    )


def extract_main_text(
    pages: DataFrame, html_col: str = "html", sigma: float = SMOOTHING_SIGMA
) -> DataFrame:
    """Add a ``text`` column by applying ``extract_article_text`` to each full page. Duplicate rows are preserved.

    The extraction itself needs no shuffle. Null, empty and boilerplate-only pages yield an empty string. A page
    without tags is treated as a single block.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [extract_article_text(page.as_py(), sigma) for page in batch],
                pa.string(),
            )

    return repartition_if_small(pages).withColumn(
        "text", extract(text_or_empty(html_col))
    )
