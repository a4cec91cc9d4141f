"""Main text extraction for web pages, based on the line-block distribution of text.

Stripping the markup turns a page into a list of lines, with blank lines inserted between layout containers. The
sliding-window sum of line lengths rises where prose begins and drops to zero where it ends or where only links
follow. Each nonzero run is a text region, and the article is the text from its first region to its last.
"""

import re
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.llm.blocks import iter_text_bytes
from contactweave.llm.markup import SUBHEADING_TAGS, Line, strip_markup

WINDOW_LINES = 3
# The opening region should reach this fraction of both the maximum peak and the maximum region weight.
OPENING_MIN_RATIO = 0.25
# A region that peaks at this many characters counts as prose and can continue the article after a gap.
MIN_PROSE_CHARS = 80

_HEADLINE_TAGS = ("h1", "h2")
_TITLE_SEPARATOR = re.compile(r" [-|:·»–—]+ ")
# With at least this many sibling containers, assume each paragraph has its own container and keep short ones too.
_BOXED_PARAGRAPHS = 4


class TextRegion(NamedTuple):
    """A range of lines with nonzero window sums, along with its peak window sum and total weight."""

    start: int
    end: int
    peak: int
    weight: int


def with_main_text(pages_df: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from ``html``.

    Null or empty pages yield an empty string, and long pages are not truncated. Duplicate rows and other columns are
    preserved. Empty input returns no rows.
    """
    return pages_df.withColumn("text", extract_main_text("html"))


def extract_main_text(html_col: Column | str) -> Column:
    """Return a column of article text, with whitespace collapsed in each block and blank lines between blocks.

    Null pages and pages without prose yield an empty string. Malformed markup never raises, and runtime is linear in
    page length.
    """

    @F.arrow_udf("string")
    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract(data.decode(errors="replace")) for data in iter_text_bytes(pages)],
            pa.string(),
        )

    return extract_batch(html_col)


def extract(page: str) -> str:
    """Extract the main text of a single page. Ties go to the first candidate."""
    title, lines = strip_markup(page)
    lines = _pad_between_containers(lines)
    regions = _find_text_regions([line.weight for line in lines])
    if not regions:
        return ""
    headline_region = _find_headline_region(title, lines, regions)
    opening_region = (
        _find_opening_region(headline_region, lines, regions)
        if headline_region
        else max(regions, key=lambda region: region.weight)
    )

    def is_continuation(region: TextRegion) -> bool:
        line = lines[region.start]
        return line.box == lines[opening_region.start].box and (
            line.in_article or region.peak >= MIN_PROSE_CHARS
        )

    split_regions = (
        _find_split_article_regions(headline_region, opening_region, lines, regions)
        if headline_region
        else set()
    )
    body_regions = [
        region
        for region in regions
        if region == opening_region
        or region in split_regions
        or is_continuation(region)
    ]
    selected_regions = [
        region
        for region in regions
        if region == headline_region or body_regions[0] <= region <= body_regions[-1]
    ]
    selected_lines = (
        line for region in selected_regions for line in lines[region.start : region.end]
    )
    # A link-only div is an ad or a menu, even if it is too short to end the region.
    blocks = [line for line in selected_lines if line.weight or line.tag != "div"]
    # Drop a trailing subheading that belongs to the links after it.
    if (
        len(blocks) > 1
        and blocks[-1].tag in SUBHEADING_TAGS
        and any(line.text for line in lines[selected_regions[-1].end :][:1])
    ):
        blocks.pop()
    return "\n\n".join(line.text for line in blocks)


def _pad_between_containers(lines: list[Line]) -> list[Line]:
    padding = [Line("", 0)] * WINDOW_LINES
    return [
        line
        for _, run in groupby(lines, lambda line: line.box)
        for line in (*padding, *run)
    ]


def _find_text_regions(weights: list[int]) -> list[TextRegion]:
    """Find runs of nonzero window sums.

    A region extends from the last line of its first window to the first line of its last window.
    """
    window_sums = [
        sum(weights[start : start + WINDOW_LINES]) for start in range(len(weights))
    ]
    runs = (
        list(run)
        for has_text, run in groupby(
            range(len(window_sums)), lambda start: window_sums[start] > 0
        )
        if has_text
    )
    spans = (slice(run[0], run[-1] + 1) for run in runs)
    return [
        TextRegion(
            span.start + WINDOW_LINES - 1,
            span.stop,
            max(window_sums[span]),
            sum(weights[span]),
        )
        for span in spans
    ]


def _find_opening_region(
    headline_region: TextRegion, lines: list[Line], regions: list[TextRegion]
) -> TextRegion:
    """Return the headline region if it has prose or is in an article, else the first dense region from there on."""
    prose_chars = sum(
        line.weight
        for line in lines[headline_region.start : headline_region.end]
        if line.tag not in _HEADLINE_TAGS
    )
    if prose_chars >= MIN_PROSE_CHARS or lines[headline_region.start].in_article:
        return headline_region
    candidates = regions[regions.index(headline_region) :]
    max_peak = max(region.peak for region in candidates)
    max_weight = max(region.weight for region in candidates)
    return max(
        candidates,
        key=lambda region: min(
            region.peak / max_peak, region.weight / max_weight, OPENING_MIN_RATIO
        ),
    )


def _find_split_article_regions(
    headline_region: TextRegion,
    opening_region: TextRegion,
    lines: list[Line],
    regions: list[TextRegion],
) -> set[TextRegion]:
    """Find the regions of an article split across sibling containers whose parent starts with the headline.

    Each region must start with an ``h2`` or the same tag as the opening prose. Containers with a link-only line are
    treated as sidebars or comments.
    """
    headline = lines[headline_region.start]
    prose_line = max(
        lines[opening_region.start : opening_region.end], key=lambda line: line.weight
    )
    parent_lines = (
        line
        for line in lines
        if line.text and prose_line.frame in (line.box, line.frame)
    )
    if (
        prose_line.frame is None
        or prose_line.box == headline.box
        or next(parent_lines) is not headline
    ):
        return set()
    link_containers = {line.box for line in lines if line.text and not line.weight}

    def is_article_part(region: TextRegion) -> bool:
        region_lines = lines[region.start : region.end]
        return (
            region_lines[0].frame == prose_line.frame
            and region_lines[0].box not in link_containers
            and region_lines[0].tag in (prose_line.tag, "h2")
        )

    parts = list(filter(is_article_part, regions))
    return {
        part
        for part in parts
        if part.peak >= MIN_PROSE_CHARS or len(parts) >= _BOXED_PARAGRAPHS
    }


def _find_headline_region(
    title: str, lines: list[Line], regions: list[TextRegion]
) -> TextRegion | None:
    """Return the region that the title or markup identifies as the start of the article, if any.

    Signals, strongest first: a headline matching the title and followed by prose, the page's only article element,
    a matching headline alone, any other ``h1``, and one of several article elements, which may be teasers or comments.
    """
    *leading_segments, last_segment = _TITLE_SEPARATOR.split(title)
    site_name = (
        last_segment
        if any(len(segment) > len(last_segment) for segment in leading_segments)
        else None
    )
    article_score = (
        4 if len({line.box for line in lines if line.in_article}) == 1 else 1
    )

    def score_region(region: TextRegion) -> tuple[int, int]:
        region_lines = lines[region.start : region.end]
        headlines = [
            line
            for line in region_lines
            if line.tag in _HEADLINE_TAGS and line.text != site_name
        ]
        title_match_lengths = [
            len(line.text) for line in headlines if line.text in title
        ]
        if title_match_lengths:
            headline_score = (
                5 if region.weight - sum(title_match_lengths) >= MIN_PROSE_CHARS else 3
            )
        else:
            headline_score = 2 * any(line.tag == "h1" for line in headlines)
        return headline_score + article_score * region_lines[0].in_article, max(
            title_match_lengths, default=region.peak
        )

    best_region = max(regions, key=score_region)
    return best_region if score_region(best_region)[0] else None
