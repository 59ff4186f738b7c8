"""Extract the main text of web pages using two-pass block classification.

As in Pomikálek, "Removing boilerplate and duplicate content from web corpora" (2011), the first
pass classifies each block by its length, link density and stop-word density, and the second
resolves uncertain blocks from their nearest classified neighbours. Semantic markup, such as
``<nav>`` or ``<article>``, is used to filter the blocks beforehand.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.frames import text_or_empty
from feedgate.llm.html_blocks import TextBlock, Element, parse_blocks
from feedgate.llm.tasks import map_values

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be been but by for from had has have he his i in is it not of on or she "
    "that the their they this to was we were which will with you "
    "au avec ce dans de des du elle en est et il la le les mais ne ou par pas pour que qui se sur "
    "un une à "
    "als auch auf das dem den der die ein eine er es für im ist mit nicht sich sie und von zu "
    "al como con del el las lo los no para por su una y".split()
)
_WORD_PATTERN = re.compile(r"\w+")
# Ad captions and comment section headings in the same languages.
_AD_CAPTION_PATTERN = re.compile(
    r"(?i)\W*(advertisement|sponsored|publicité|anzeige|publicidad)\W*"
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)[\W\d]*((readers?'? )?comments?|leave a (comment|reply)|replies|responses"
    r"|commentaires|kommentare|comentarios)[\W\d]*"
)


class BlockLabel(Enum):
    CONTENT = "content"
    BOILERPLATE = "boilerplate"
    LIKELY = "reads like prose, but is too short to be sure"
    AMBIGUOUS = "too short to tell, or neither prose nor links"


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds.

    Lengths are in characters. Densities are fractions of a block's characters or words.
    """

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.4
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: TextBlock) -> BlockLabel:
        """Classify a block independently of its neighbours (first pass)."""
        if block.link_density > self.max_link_density and block.element.tag != "h1":
            return BlockLabel.BOILERPLATE
        if len(block.text) < self.short_length:
            return BlockLabel.AMBIGUOUS
        words = _WORD_PATTERN.findall(block.text.lower())
        density = sum(map(self.stop_words.__contains__, words)) / max(len(words), 1)
        if density >= self.high_stop_density and len(block.text) >= self.long_length:
            return BlockLabel.CONTENT
        return (
            BlockLabel.LIKELY
            if density >= self.low_stop_density
            else BlockLabel.AMBIGUOUS
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the ``html`` column with the page's main ``text`` and its ``n_chars`` in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. Null or boilerplate-only pages produce an empty string. Pages are never
    truncated. Rows are processed independently, so duplicates are preserved and empty input returns
    no rows. Existing ``text`` and ``n_chars`` columns are overwritten; all others are preserved.
    """
    text = map_values(
        partial(_extract_text_batch, rules), "string", text_or_empty("html")
    )
    extracted_df = pages.withColumn("text", text).drop("html")
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the main text of a single HTML page."""
    blocks = [block for block in parse_blocks(html) if not block.element.is_chrome]
    blocks = _truncate_at_comments(
        [block for block in blocks if not _AD_CAPTION_PATTERN.fullmatch(block.text)]
    )
    article_blocks = _select_article_blocks(blocks)
    blocks = article_blocks or _select_title_container_blocks(blocks)
    labels = [rules.label(block) for block in blocks]
    if not article_blocks and BlockLabel.CONTENT not in labels:
        _promote_longest_block(blocks, labels)
    content_blocks = _filter_by_context(blocks, labels, is_marked=bool(article_blocks))
    return "\n\n".join(block.text for block in content_blocks)


def _extract_text_batch(rules: BlockRules, pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_page_text(html, rules) for html in pages.to_pylist()], pa.string()
    )


def _truncate_at_comments(blocks: list[TextBlock]) -> list[TextBlock]:
    """Truncate the page at the heading of a comment section that is not identified by markup.

    A matching heading is treated as part of the article if the block after it shares a container
    with the preceding paragraph.
    """
    title_idx = max(
        (idx for idx, block in enumerate(blocks) if block.element.tag == "h1"),
        default=0,
    )
    last_paragraph = None
    for idx, (block, next_block) in enumerate(
        pairwise(blocks[title_idx:]), start=title_idx
    ):
        if block.element.tag == "p":
            last_paragraph = block
        elif (
            last_paragraph
            and block.is_heading
            and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        ):
            if not _shares_container(next_block, last_paragraph):
                return blocks[:idx]
    return blocks


def _select_article_blocks(blocks: Sequence[TextBlock]) -> list[TextBlock]:
    """Return the blocks of the best ``<article>``, falling back to ``<main>``.

    The container must hold the title or at least a third of the text.
    """
    char_counts = [block.plain_chars for block in blocks]
    for containers in (
        [block.element.article for block in blocks],
        [block.element.main for block in blocks],
    ):
        sizes = Counter()
        for container, char_count in zip(containers, char_counts):
            if container:
                sizes[container] += char_count
        best = max(
            sizes,
            key=lambda element: (element.holds_title, sizes[element]),
            default=None,
        )
        if best and (best.holds_title or 3 * sizes[best] >= sum(char_counts)):
            return [
                block
                for block, container in zip(blocks, containers)
                if container is best
            ]
    return []


def _select_title_container_blocks(blocks: Sequence[TextBlock]) -> Sequence[TextBlock]:
    """Return the blocks under the last ``<h1>``'s nearest ancestor with at least half the text."""
    ancestor = next(
        (block.element for block in reversed(blocks) if block.element.tag == "h1"), None
    )
    heights: dict[Element, int] = {}
    while ancestor:
        heights[ancestor], ancestor = len(heights), ancestor.parent
    if not heights:
        return blocks

    def get_common_ancestor_height(element: Element) -> int:
        """Return the distance from the title to its lowest common ancestor with ``element``."""
        path = []
        while element not in heights:
            path.append(element)
            element = element.parent
        heights.update(dict.fromkeys(path, heights[element]))
        return heights[element]

    sorted_blocks = sorted(
        blocks, key=lambda block: get_common_ancestor_height(block.element)
    )
    cumulative_chars = list(accumulate(block.plain_chars for block in sorted_blocks))
    max_height = max(
        heights[
            sorted_blocks[
                bisect_left(cumulative_chars, cumulative_chars[-1] / 2)
            ].element
        ],
        1,
    )
    return [block for block in blocks if heights[block.element] <= max_height]


def _promote_longest_block(
    blocks: Sequence[TextBlock], labels: list[BlockLabel]
) -> None:
    """Relabel the longest non-boilerplate block as content, in place, to seed the second pass."""
    candidate_indices = [
        idx for idx, label in enumerate(labels) if label is not BlockLabel.BOILERPLATE
    ]
    if candidate_indices:
        labels[max(candidate_indices, key=lambda idx: len(blocks[idx].text))] = (
            BlockLabel.CONTENT
        )


def _filter_by_context(
    blocks: Sequence[TextBlock], labels: Sequence[BlockLabel], is_marked: bool
) -> Iterable[TextBlock]:
    """Yield content blocks, resolving uncertain ones from their neighbours (second pass).

    The boundaries of a marked-up article (``is_marked``) count as content; page boundaries do not.
    A block between content and boilerplate is kept if it appears to continue the content. A block
    surrounded by boilerplate is kept only if it is a title or prose within the article body.
    """
    content_parents = {
        block.element.parent
        for block, label in zip(blocks, labels)
        if label is BlockLabel.CONTENT
    }
    prev_indices = _find_nearest_classified(labels, range(len(blocks)))
    next_indices = _find_nearest_classified(labels, reversed(range(len(blocks))))
    for idx, block in enumerate(blocks):
        follows_content, precedes_content = (
            (
                is_marked
                if neighbour_idx is None
                else labels[neighbour_idx] is BlockLabel.CONTENT
            )
            for neighbour_idx in (prev_indices[idx], next_indices[idx])
        )
        if follows_content and precedes_content:
            should_keep = True
        elif not (follows_content or precedes_content):
            is_prose = block.element.tag == "p" and labels[idx] is BlockLabel.LIKELY
            is_title = block.element.tag == "h1" and not block.link_density
            should_keep = (is_prose or is_title) and (
                is_marked or block.element.parent in content_parents
            )
        elif block.is_heading:
            should_keep = precedes_content or (is_marked and block.element.tag == "h1")
        elif is_marked:
            should_keep = labels[idx] is BlockLabel.LIKELY or block.element.tag != "div"
        else:
            should_keep = _shares_container(
                block,
                blocks[prev_indices[idx] if follows_content else next_indices[idx]],
            )
        if should_keep:
            yield block


def _find_nearest_classified(
    labels: Sequence[BlockLabel], indices: Iterable[int]
) -> dict[int, int | None]:
    """Map each index to the most recently visited content or boilerplate index, including itself."""
    nearest, last_classified = {}, None
    for idx in indices:
        if labels[idx] in (BlockLabel.CONTENT, BlockLabel.BOILERPLATE):
            last_classified = idx
        nearest[idx] = last_classified
    return nearest


def _shares_container(block: TextBlock, content_block: TextBlock) -> bool:
    """Return whether ``block`` is a sibling of ``content_block``, or nested in one such as a list."""
    element = block.element
    container = content_block.element.parent
    if element.tag == content_block.element.tag:
        return element.parent is container
    return element.tag not in ("", "div") and container in (
        element.parent,
        element.parent.parent,
    )
