"""Main text extraction from web pages by two-pass, rule-based block classification.

The first pass classifies each block independently by length, stop word density and link density.
The second resolves ambiguous blocks from the nearest good or bad block on either side. The approach
follows Pomikálek, "Removing boilerplate and duplicate content from web corpora" (2011).
If a page has article markup, the rules apply only within the article and are more lenient.
"""

from collections.abc import Collection, Sequence
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import make_struct_array
from starloom.llm.documents import with_arrow_columns
from starloom.llm.html_blocks import Block, Zone, split_blocks

# The most common function words in English, German, French and Spanish, in that order.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he his in is it not of on or she that the
    their they this to was we were which will with you
    als auch auf aus bei das dem den der des die ein eine einer er es für im ist mit nach nicht
    sich sie und von wie zu
    au aux avec ce dans de du elle en est et il la le les ne par pas plus pour que qui se sur un une
    al como con del el las lo los más no para pero por su una y
    """.split())

SHORT_CHARS, LONG_CHARS = 70, 150
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.1, 0.2
MAX_LINK_DENSITY = 0.35
MAX_ARTICLE_LINK_DENSITY = 0.6

_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])


class _Label(Enum):
    GOOD = auto()
    NEAR_GOOD = auto()
    UNSURE = auto()
    BAD = auto()


def with_main_text(
    pages: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Add a ``text`` column with the main text extracted from ``html``, without a shuffle.

    Retained blocks are joined with a single space. The text is empty if the HTML is null, empty, or
    contains only boilerplate and links.
    """
    stop_words = frozenset(stop_words)

    def extract_batch(batch: pa.Array) -> pa.Array:
        texts = [
            extract_main_text(html or "", stop_words) for html in batch.to_pylist()
        ]
        return make_struct_array(text=pa.array(texts, pa.string()))

    return with_arrow_columns(pages, extract_batch, "text string", "html")


def extract_main_text(html: str, stop_words: Collection[str] = STOP_WORDS) -> str:
    """Extract the main text from a single HTML page."""
    blocks = split_blocks(html)
    article_blocks = _get_article_blocks(blocks)
    blocks = article_blocks or blocks
    labels = [
        _classify_block(block, stop_words, bool(article_blocks)) for block in blocks
    ]
    if not article_blocks and _Label.GOOD not in labels:
        _promote_best_block(blocks, labels)
    keep_mask = _resolve_labels(blocks, labels, bool(article_blocks))
    return " ".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def _get_article_blocks(blocks: list[Block]) -> list[Block]:
    """Return the blocks marked up as the article, including an ``h1`` directly before them.

    Returns an empty list if they look like a teaser: no ``h1`` and at most a third of the page's
    non-link text.
    """

    def count_non_link_chars(subset: Sequence[Block]) -> float:
        return sum(len(block.text) * (1 - block.link_density) for block in subset)

    for zone in (Zone.ARTICLE, Zone.MAIN):
        zone_blocks = [
            block
            for block, next_block in zip(blocks, blocks[1:] + blocks[-1:])
            if block.zone >= zone or (block.tag == "h1" and next_block.zone >= zone)
        ]
        if any(block.tag == "h1" for block in zone_blocks) or 3 * count_non_link_chars(
            zone_blocks
        ) > count_non_link_chars(blocks):
            return zone_blocks
    return []


def _classify_block(
    block: Block, stop_words: Collection[str], in_article: bool
) -> _Label:
    if in_article and block.tag == "h1":
        return _Label.GOOD
    if block.link_density > (
        MAX_ARTICLE_LINK_DENSITY if in_article else MAX_LINK_DENSITY
    ):
        return _Label.BAD
    if not in_article and "©" in block.text and len(block.text) < LONG_CHARS:
        return _Label.BAD
    if len(block.text) < SHORT_CHARS:
        return _Label.UNSURE
    words = block.text.lower().split()
    stop_word_density = sum(map(stop_words.__contains__, words)) / len(words)
    if stop_word_density >= MANY_STOP_WORDS and (
        in_article or len(block.text) >= LONG_CHARS
    ):
        return _Label.GOOD
    return _Label.NEAR_GOOD if stop_word_density >= FEW_STOP_WORDS else _Label.UNSURE


def _promote_best_block(blocks: list[Block], labels: list[_Label]) -> None:
    """Relabel the best block that is not ``BAD`` as ``GOOD``, in place.

    This gives the second pass an anchor on short pages and pages in unsupported languages.
    """
    candidates = [
        (label is _Label.NEAR_GOOD, len(block.text), -index)
        for index, (block, label) in enumerate(zip(blocks, labels))
        if label is not _Label.BAD
    ]
    if candidates:
        labels[-max(candidates)[-1]] = _Label.GOOD


def _resolve_labels(
    blocks: list[Block], labels: list[_Label], in_article: bool
) -> list[bool]:
    """Return a keep flag per block. Article boundaries count as good and page boundaries as bad.

    A block between a good and a bad neighbour is kept if it is in the article, is ``NEAR_GOOD``,
    shares a parent with the good neighbour, or is a heading above it.
    """

    def find_nearest_anchors(indices: range) -> dict[int, tuple[bool, int | None]]:
        anchors, last_anchor = {}, (in_article, None)
        for index in indices:
            if labels[index] in (_Label.GOOD, _Label.BAD):
                last_anchor = labels[index] is _Label.GOOD, blocks[index].parent
            anchors[index] = last_anchor
        return anchors

    block_indices = range(len(blocks))
    above = find_nearest_anchors(block_indices)
    below = find_nearest_anchors(block_indices[::-1])
    keep_mask = []
    for index, (block, label) in enumerate(zip(blocks, labels)):
        good_parents = [
            parent for is_good, parent in (above[index], below[index]) if is_good
        ]
        is_likely_content = (
            in_article
            or label is _Label.NEAR_GOOD
            or block.parent in good_parents
            or (block.tag in _HEADINGS and below[index][0])
        )
        always_keep = in_article and label is _Label.NEAR_GOOD
        keep_mask.append(
            always_keep
            or len(good_parents) == 2
            or (bool(good_parents) and is_likely_content)
        )
    return keep_mask
