"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first
pass classifies each block independently by length, link density and stop-word density. The second
resolves ambiguous blocks from their nearest good or bad neighbours. Both passes use markup hints:
blocks marked as navigation or ads are bad, and article boundaries count as good neighbours. If the
page has no article markup, the container that starts with the title is used instead.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.llm import tasks
from tillroll.llm.corpus import one_row_per_id, text_or_empty
from tillroll.llm.html_blocks import Block, Region, split_blocks
from tillroll.llm.tasks import Batches, Columns, map_batches

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all an and are as at be been but by can for from had has have he her his i if in
    is it its not of on one or she so than that the their there they this to was we were when which
    who will with would you
    aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat
    ich im in ist mit nach nicht noch sich sie sind und von war werden wie wird zu zum zur
    à au aux avec ce cette dans de des du elle en est et il je la le les mais ne nous on ou par pas
    plus pour que qui sa se son sont sur un une vous
    a al como con de del el en es esta este ha la las le lo los más no o para pero por que se sin
    sobre su sus un una y ya
    """.split())


class Label(Enum):
    BAD = "bad"
    SHORT = "too short to judge"
    NEAR_GOOD = "like prose, but not enough to stand alone"
    GOOD = "good"


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for the first, context-free classification pass. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS

    def text_length(self, block: Block) -> int:
        """Return the block's text length, or 0 if it is link-heavy or marked as boilerplate."""
        is_content = (
            block.region > Region.FURNITURE
            and block.link_density <= self.max_link_density
        )
        return len(block.text) if is_content else 0

    def label(self, block: Block) -> Label:
        if block.link_density > self.max_link_density and not _is_title(block):
            return Label.BAD
        if block.region < Region.CONTENT and block.text.startswith(
            ("©", "Copyright ©")
        ):
            return Label.BAD
        if len(block.text) < self.short_length:
            return Label.SHORT
        words = block.text.lower().split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return Label.GOOD
        # Headings and in-article code, tables and foreign-language quotes have few stop words.
        has_content_markup = block.region >= Region.CONTENT or block.heading_level
        return (
            Label.NEAR_GOOD
            if stop_density >= self.low_stop_density or has_content_markup
            else Label.BAD
        )


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of ``html``, one good block per line.

    Null or empty HTML and pages without an article produce empty text; a null URL stays null.
    There is no limit on page length or nesting depth, and unclosed tags end with the page. Rows
    with a null id are dropped and the rest are deduplicated by id. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """

    def extract_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in tasks.iter_chunks(batches):
            html_pages = (
                data.decode(errors="replace") for data in chunk["data"].to_pylist()
            )
            yield chunk["page_id"], chunk["url"], [
                extract_page_text(html, thresholds) for html in html_pages
            ]

    html_df = one_row_per_id(pages, "page_id", "html").select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("data"),
    )
    return map_batches(
        html_df, extract_batches, "page_id long, url string, text string"
    )


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Return the main text of a single HTML page."""
    good_blocks = _select_good_blocks(split_blocks(html), thresholds)
    if not good_blocks:
        # A form or a misleading class name may wrap the whole page. Retry unwrapped, and accept
        # the result only if it contains a title.
        fallback_blocks = _select_good_blocks(
            split_blocks(html, unwrap=True), thresholds
        )
        good_blocks = fallback_blocks if any(map(_is_title, fallback_blocks)) else []
    return "\n".join(block.text for block in good_blocks)


def _select_good_blocks(
    blocks: list[Block], thresholds: BlockThresholds
) -> list[Block]:
    region = _find_main_region(blocks, thresholds)
    if region > Region.UNMARKED:
        return _select_article_blocks(
            [block for block in blocks if block.region >= region], thresholds
        )

    labels = [
        thresholds.label(block) if block.region is region else Label.BAD
        for block in blocks
    ]
    if section := _find_titled_section(blocks, thresholds):
        section_blocks = [
            b._replace(region=Region.CONTENT)
            for b in blocks[section]
            if b.region is region
        ]
        # The article may continue in a later container, but must qualify there independently.
        trailing_blocks = _classify_by_context(
            blocks[section.stop :], labels[section.stop :], edge=Label.BAD
        )
        return _select_article_blocks(section_blocks, thresholds) + trailing_blocks

    if Label.GOOD not in labels and Label.NEAR_GOOD in labels:
        # A short article has no good block, so promote its longest near-good block as a seed.
        near_good_indices = [
            index for index, label in enumerate(labels) if label is Label.NEAR_GOOD
        ]
        labels[max(near_good_indices, key=lambda index: len(blocks[index].text))] = (
            Label.GOOD
        )
    return _classify_by_context(blocks, labels, edge=Label.BAD)


def _select_article_blocks(
    blocks: list[Block], thresholds: BlockThresholds
) -> list[Block]:
    return _classify_by_context(
        blocks, list(map(thresholds.label, blocks)), edge=Label.GOOD
    )


def _classify_by_context(
    blocks: list[Block], labels: list[Label], edge: Label
) -> list[Block]:
    """Return the blocks that are good by label or context, padding both ends with ``edge``."""
    prev_neighbours = _forward_fill_labels(blocks, labels, edge)
    next_neighbours = _forward_fill_labels(blocks[::-1], labels[::-1], edge)[::-1]
    blocks_with_context = zip(blocks, labels, prev_neighbours, next_neighbours)
    return [
        block for block, *context in blocks_with_context if _is_good(block, *context)
    ]


def _is_title(block: Block) -> bool:
    return block.heading_level == 1 and block.region >= Region.CONTENT


def _find_main_region(blocks: list[Block], thresholds: BlockThresholds) -> Region:
    """Return the most specific region containing the title or over a third of the page's text."""
    text_blocks = list(filter(thresholds.text_length, blocks))
    total_length = sum(len(block.text) for block in text_blocks)
    for region in (Region.ARTICLE, Region.CONTENT):
        region_blocks = [block for block in text_blocks if block.region >= region]
        if (
            any(map(_is_title, region_blocks))
            or 3 * sum(len(block.text) for block in region_blocks) > total_length
        ):
            return region
    return Region.UNMARKED


def _find_titled_section(
    blocks: list[Block], thresholds: BlockThresholds
) -> slice | None:
    """Return the slice from a title to the end of its smallest container with enough text.

    The slice must hold over a third of the page's text. Containers that wrap the whole page or
    include a list of links are skipped, since they do not indicate main content.
    """
    total_length = sum(map(thresholds.text_length, blocks))
    root_depth = min((block.shared_depth for block in blocks[1:]), default=0)
    next_depths = [*(block.shared_depth for block in blocks[1:]), root_depth]
    title_index = None
    depth = math.inf
    section_length = 0
    for index, (block, next_depth) in enumerate(zip(blocks, next_depths)):
        if block.region > Region.FURNITURE:
            if block.heading_level == 1 and title_index is None:
                title_index = index
                depth = math.inf
                section_length = 0
            elif block.link_density > thresholds.max_link_density:
                title_index = None
        section_length += thresholds.text_length(block)
        if title_index is not None and next_depth < depth:
            if index > title_index and 3 * section_length > total_length:
                return slice(title_index, index + 1)
            depth = next_depth
            if depth == root_depth:
                title_index = None
    return None


def _forward_fill_labels(
    blocks: list[Block], labels: list[Label], edge: Label
) -> list[tuple]:
    """Return the label and container of the last good or bad block at or before each block."""
    last_seen, filled = (edge, None), []
    for block, label in zip(blocks, labels):
        if label in (Label.GOOD, Label.BAD):
            last_seen = label, block.container
        filled.append(last_seen)
    return filled


def _is_good(
    block: Block, label: Label, prev_neighbour: tuple, next_neighbour: tuple
) -> bool:
    if label in (Label.GOOD, Label.BAD):
        return label is Label.GOOD
    if prev_neighbour[0] is next_neighbour[0]:
        return prev_neighbour[0] is Label.GOOD
    # Between a good and a bad neighbour, a short block is kept only with additional evidence.
    is_heading_before_good = block.heading_level > 0 and next_neighbour[0] is Label.GOOD
    shares_good_container = (Label.GOOD, block.container) in (
        prev_neighbour,
        next_neighbour,
    )
    return label is Label.NEAR_GOOD or is_heading_before_good or shares_good_container
