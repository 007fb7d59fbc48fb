"""Extract the main text of web pages using text-to-tag ratios (Weninger et al., "CETR", 2010).

Each line's ratio is smoothed over its neighbours, and lines are clustered as dense or sparse. The
dense lines determine which page regions to keep, so headings and short paragraphs stay with their
article. Link text and elements marked as boilerplate count as markup. A dense region that starts
with a title becomes the main region, regardless of how much other text the page has.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.frames import sanitize_text, with_computed_columns
from starmart.llm.page_lines import HEADING_TAGS, Line, Region, parse_lines

SMOOTHING_LINES = 1.0
# Weight of text outside the article, on pages whose markup declares one.
OUTSIDE_ARTICLE_WEIGHT = 0.05
# Keep a neighbouring region if it has at least this fraction of the main region's dense text.
NEIGHBOUR_RATIO = 0.25
# A line with less than this fraction of its text outside links is classified as a link line.
MIN_PLAIN_TEXT_RATIO = 0.2
# Minimum dense lines for a title's region to count as an article rather than a masthead or summary.
MIN_BODY_LINES = 2
# Apparent boilerplate may be a page wrapper if it contains this fraction of the non-link text.
WRAPPER_TEXT_RATIO = 0.9
# Each nested wrapper requires reparsing the page. Deeper wrappers are treated as boilerplate.
WRAPPER_DEPTH = 4


def extract_text(pages: DataFrame, smoothing: float = SMOOTHING_LINES) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``, one block per line in page order.

    Character entities are decoded, and whitespace within a block is collapsed. ``smoothing`` is
    the Gaussian kernel's standard deviation in lines. The text is empty if the page is null, empty
    or all boilerplate. Each row is processed independently and in full, without a shuffle, so page
    length, duplicate rows and other columns have no effect. Ties between equally dense regions go
    to the first. Empty input produces an empty result.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")

    def extract_batch(html_batch: pa.Array) -> list[tuple]:
        return [
            (extract_main_text(html, smoothing),) for html in html_batch.to_pylist()
        ]

    return with_computed_columns(
        pages, extract_batch, "text string", sanitize_text("html")
    )


def extract_main_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Extract the main text of a single HTML page."""
    lines = _restrict_to_titled_article(_parse_unwrapped_lines(html))
    char_counts = _count_content_chars(lines)
    if not char_counts.any():
        return ""
    ratios = char_counts / np.maximum([line.tags for line in lines], 1)
    smoothed_ratios = np.where(
        char_counts > 0, gaussian_smoothing(np.log1p(ratios), smoothing), 0
    )
    is_dense = smoothed_ratios >= compute_cluster_threshold(smoothed_ratios)
    return "\n".join(
        line.text for line in _select_content_lines(lines, char_counts * is_dense)
    )


def gaussian_smoothing(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average, with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def compute_cluster_threshold(values: np.ndarray) -> float:
    """Return the k-means (k=2) decision boundary, with the sparse centroid fixed at zero."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _parse_unwrapped_lines(html: str) -> list[Line]:
    """Parse the page into lines, reparsing if a wrapper was misclassified as boilerplate."""
    lines, wrappers = parse_lines(html), set()
    while (
        len(wrappers) < WRAPPER_DEPTH
        and (wrapper := _find_page_wrapper(lines)) is not None
    ):
        wrappers.add(wrapper)
        lines = parse_lines(html, wrappers)
    return lines


def _find_page_wrapper(lines: list[Line]) -> int | None:
    """Find the element wrapping a heading and body text, if all prose is marked as boilerplate."""
    content_lines = (line for line in lines if not line.in_furniture)
    if any(
        line.in_article or line.block == "p" or line.block in HEADING_TAGS
        for line in content_lines
    ):
        return None
    char_counts: Counter[int | None] = Counter()
    for line in lines:
        char_counts[line.frame] += line.plain_chars
    wrapper = max(char_counts, key=char_counts.get, default=None)
    block_counts = Counter(
        line.block for line in lines if line.frame == wrapper and not _is_link(line)
    )
    is_article_like = block_counts[
        "p"
    ] >= MIN_BODY_LINES and not HEADING_TAGS.isdisjoint(block_counts)
    return (
        wrapper
        if is_article_like
        and char_counts[wrapper] >= WRAPPER_TEXT_RATIO * char_counts.total()
        else None
    )


def _find_title(lines: list[Line]) -> Line | None:
    """Return the first non-boilerplate ``h1`` line, preferring one inside a declared article."""
    titles = [line for line in lines if line.block == "h1" and not line.in_furniture]
    return max(titles, key=lambda line: line.in_article, default=None)


def _restrict_to_titled_article(lines: list[Line]) -> list[Line]:
    """If an ``article`` contains the title and other content, mark the rest as boilerplate."""
    title = _find_title(lines)
    if not title or title.region.tag != "article":
        return lines
    if sum(line.region is title.region and not line.in_furniture for line in lines) < 2:
        return lines
    return [
        line if line.region is title.region else line._replace(in_furniture=True)
        for line in lines
    ]


def _count_content_chars(lines: list[Line]) -> np.ndarray:
    counts = np.array(
        [0 if line.in_furniture else line.plain_chars for line in lines], float
    )
    in_article = np.array([line.in_article for line in lines], bool)
    return (
        np.where(in_article, counts, counts * OUTSIDE_ARTICLE_WEIGHT)
        if counts[in_article].any()
        else counts
    )


def _select_content_lines(lines: list[Line], dense_chars: np.ndarray) -> list[Line]:
    """Select the lines spanning the main region and its dense neighbours, plus their heading."""
    chars_by_region: Counter[Region] = Counter()
    body_line_counts: Counter[Region] = Counter()
    for line, char_count in zip(lines, dense_chars):
        chars_by_region[line.region] += char_count
        body_line_counts[line.region] += (
            char_count > 0 and line.block not in HEADING_TAGS
        )
    [(main_region, main_char_count)] = chars_by_region.most_common(1)
    title = _find_title(lines)
    if title and _is_article_title(
        title.region, main_region, body_line_counts[title.region]
    ):
        main_region, main_char_count = (
            title.region,
            chars_by_region[title.region] or main_char_count,
        )
        neighbours = _find_continuation_regions(lines[lines.index(title) :])
    else:
        neighbours = {
            region for region in chars_by_region if _are_neighbours(region, main_region)
        }
    content_regions = {main_region} | {
        region
        for region, char_count in chars_by_region.items()
        if (region in neighbours and char_count >= NEIGHBOUR_RATIO * main_char_count)
        or (
            region in neighbours
            and char_count > 0
            and region.tag == main_region.tag == "section"
        )
        or (char_count > 0 and region.parent is main_region)
        or _is_data_cell(region, main_region)
    }
    if any(line.in_article and line.region is main_region for line in lines):
        lines = [line for line in lines if line.in_article]
    indices = [
        i
        for i, line in enumerate(lines)
        if line.region in content_regions and not line.in_furniture
    ]
    content_lines = [
        line for line in lines[indices[0] : indices[-1] + 1] if not line.in_furniture
    ]
    if indices[0] and _is_heading_of(lines[indices[0] - 1], content_lines[0]):
        content_lines.insert(0, lines[indices[0] - 1])
    return _drop_navigation_lines(content_lines)


def _is_article_title(
    title_region: Region, densest_region: Region, num_body_lines: int
) -> bool:
    """Return whether the title's region contains the article text and is not the page ``body``."""
    has_content = (
        title_region in (densest_region, densest_region.parent)
        or num_body_lines >= MIN_BODY_LINES
    )
    return has_content and title_region.tag != "body"


def _find_continuation_regions(lines: list[Line]) -> set[Region]:
    """Return siblings of the first line's region with the same tag and classes and no link lines."""
    first_region = lines[0].region
    non_link_regions = {line.region for line in lines} - {
        line.region for line in lines if _is_link(line)
    }
    signature = first_region.parent, first_region.tag, first_region.classes
    return {
        region
        for region in non_link_regions
        if (region.parent, region.tag, region.classes) == signature
    }


def _is_data_cell(region: Region, main_region: Region) -> bool:
    """Return whether the region is a table cell in the main region, excluding page layout tables."""
    return (
        region.tag == "td"
        and region.parent.parent is main_region
        and main_region.tag != "body"
    )


def _is_heading_of(line: Line, first_line: Line) -> bool:
    """Return whether the line preceding the content is its heading, excluding the page header."""
    if line.block not in HEADING_TAGS or first_line.block in HEADING_TAGS:
        return False
    in_section_header = (
        line.in_header and (line.region.parent or line.region).tag != "body"
    )
    return _are_neighbours(line.region, first_line.region) and (
        in_section_header or not line.in_furniture
    )


def _is_link(line: Line) -> bool:
    return line.plain_chars < MIN_PLAIN_TEXT_RATIO * len(line.text)


def _are_neighbours(region: Region, other: Region) -> bool:
    """Return whether two regions are the same, siblings, or parent and child."""
    return (
        region.parent is other.parent
        or region.parent is other
        or other.parent is region
    )


def _drop_navigation_lines(lines: list[Line]) -> list[Line]:
    """Drop consecutive link lines, plus leading and trailing ones unless in a declared article."""
    trim_edges = not lines[0].in_article
    link_flags = [_is_link(line) for line in lines]
    neighbour_flags = zip([trim_edges, *link_flags], [*link_flags[1:], trim_edges])
    return [
        line
        for line, is_link, adjacent in zip(lines, link_flags, neighbour_flags)
        if not (is_link and any(adjacent))
    ]
