"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first
pass labels each block by its length, stop-word density and link density. The second resolves
ambiguous blocks using their nearest good or bad neighbours. Semantic markup provides hints when
available: `<article>` boundaries count as good neighbours, and boilerplate such as `<nav>` is bad
unless the first pass finds the page's main content inside it.
"""

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum
from itertools import groupby, pairwise, starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import add_struct_fields, text_of
from shelfwatch.llm.html_blocks import Block, Page, ends_sentence, parse_page
from shelfwatch.llm.workers import batch_udf

# Common function words of English, German, French, Spanish and Indonesian.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can for from had has have he her his how
    i if in into is it its more no not of on or our she so than that the their them there these they
    this to was we were what when which who will with would you your
    aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für
    hat ich im ist mit nach nicht noch oder sich sie sind über um und von vor war wie wir wird zu
    à au aux avec ce ces cette dans de des du elle en est et il ils je la le les mais ne nous ou par
    pas plus pour que qui sa se ses son sont sur un une vous
    al como con del el ella este fue ha las lo los más o para pero por su sus una y ya
    ada adalah akan atau bahwa dalam dan dari dengan di ini itu juga kami ke oleh pada tidak untuk
    yang
    """.split())

Label = Enum("Label", "GOOD NEARLY_GOOD SHORT BAD")
_FINAL_LABELS = (Label.GOOD, Label.BAD)
_PROSE_LABELS = (Label.GOOD, Label.NEARLY_GOOD)
_LATIN = re.compile("[\0-\u024f]+")


@dataclass(frozen=True)
class BlockRules:
    """Block thresholds: lengths in characters, densities as fractions of words or characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.15
    high_stop_density: float = 0.22
    max_link_density: float = 0.3
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def _stop_word_density(block: Block, rules: BlockRules) -> float:
    words = block.text.lower().split()
    return sum(map(rules.stop_words.__contains__, words)) / len(words)


def _is_in_unknown_language(
    block_densities: Sequence[tuple[Block, float]], rules: BlockRules
) -> bool:
    """Return whether most prose lacks stop words. Sentences and non-Latin text count as prose."""
    known_chars = unknown_chars = 0
    for block, stop_density in block_densities:
        length = len(block.text)
        if length < rules.short_length or block.link_density > rules.max_link_density:
            continue
        if stop_density >= rules.low_stop_density:
            known_chars += length
        elif ends_sentence(block.text) or 2 * len(_LATIN.sub("", block.text)) > length:
            unknown_chars += length
    return unknown_chars > known_chars


def _label_block(block: Block, stop_density: float, rules: BlockRules) -> Label:
    if block.in_article and block.link_density > rules.max_article_link_density:
        return Label.BAD if block.links > 1 or block.tag == "li" else Label.SHORT
    if not block.in_article and block.link_density > rules.max_link_density:
        return Label.BAD
    if len(block.text) < rules.short_length:
        return Label.SHORT
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return Label.GOOD
    has_enough_stop_words = stop_density >= rules.low_stop_density
    return Label.NEARLY_GOOD if has_enough_stop_words or block.in_article else Label.BAD


def label_blocks(blocks: Sequence[Block], rules: BlockRules) -> list[Label]:
    """Assign first-pass labels to blocks. Inside an article, only link lists are labelled bad.

    If the stop words do not cover the page's language, only length and links are used.
    """
    block_densities = [(block, _stop_word_density(block, rules)) for block in blocks]
    is_unknown_language = _is_in_unknown_language(block_densities, rules)
    return [
        _label_block(block, 1.0 if is_unknown_language else density, rules)
        for block, density in block_densities
    ]


def _sum_by_boilerplate(page: Page, values: Iterable[int]) -> Counter[int]:
    """Sum per-block values for each boilerplate element, including its descendants."""
    totals = Counter()
    for block, value in zip(page.blocks, values):
        totals[block.furniture] += value
    for idx in range(len(page.furniture) - 1, 0, -1):
        totals[page.furniture[idx].parent] += totals[idx]
    return totals


def _boilerplate_mask(page: Page, indices: Container[int]) -> list[bool]:
    """Return whether each block is inside any of the boilerplate elements in `indices`."""
    element_mask = [False]
    for idx, element in enumerate(page.furniture[1:], 1):
        element_mask.append(idx in indices or element_mask[element.parent])
    return [element_mask[block.furniture] for block in page.blocks]


def _find_content_wrappers(page: Page, labels: Sequence[Label]) -> set[int]:
    """Find boilerplate elements that wrap most of the prose, if no article is outside boilerplate.

    Text in comments, ads and similar elements counts only if they contain the page title.
    """
    root_blocks = [
        (block, label)
        for block, label in zip(page.blocks, labels)
        if not block.furniture
    ]
    has_root_article = any(
        prev.heading and label in _PROSE_LABELS
        for (prev, _), (_, label) in pairwise(root_blocks)
    )
    h1_counts = _sum_by_boilerplate(page, (block.tag == "h1" for block in page.blocks))
    non_content = {
        idx
        for idx, element in enumerate(page.furniture)
        if element.foreign and not h1_counts[idx]
    }
    labelled_blocks = list(
        zip(page.blocks, labels, _boilerplate_mask(page, non_content))
    )
    has_article_markup = any(
        block.in_article and not is_non_content
        for block, _, is_non_content in labelled_blocks
    )

    def count_prose_chars(block: Block, label: Label, is_non_content: bool) -> int:
        is_prose = (
            block.in_article and label is not Label.BAD
            if has_article_markup
            else label in _PROSE_LABELS
        )
        return len(block.text) if is_prose and not is_non_content else 0

    prose_chars = _sum_by_boilerplate(page, starmap(count_prose_chars, labelled_blocks))
    return (
        set()
        if has_root_article
        else {idx for idx in prose_chars if 2 * prose_chars[idx] > prose_chars[0]}
    )


def _find_content_sections(page: Page, labels: Sequence[Label]) -> set[int]:
    """Find content sections mistaken for layout only because their id is a slug of their heading."""
    return {
        block.furniture
        for block, next_label in zip(page.blocks, labels[1:])
        if block.heading and next_label is Label.GOOD
        if not (element := page.furniture[block.furniture]).foreign
        if block.text.lower().split() == re.split("[-_]", element.element_id.lower())
    }


def _neighbour_labels(
    labels: Sequence[Label], candidates: Container[Label], boundary_label: Label
) -> Iterator[tuple[Label, Label]]:
    """Return each block's nearest preceding and following labels that are in `candidates`."""

    def find_preceding(ordered_labels: Sequence[Label]) -> list[Label]:
        nearest = [boundary_label]
        for label in ordered_labels[:-1]:
            nearest.append(label if label in candidates else nearest[-1])
        return nearest

    return zip(find_preceding(labels), reversed(find_preceding(labels[::-1])))


def _filter_by_context(
    labelled_blocks: Sequence[tuple[Block, Label]], in_article: bool
) -> list[str]:
    """Second pass: return the texts to keep from consecutive blocks inside or outside an article."""
    labels = [label for _, label in labelled_blocks]
    boundary_label = Label.GOOD if in_article else Label.BAD
    final_neighbours = _neighbour_labels(labels, _FINAL_LABELS, boundary_label)
    non_short_neighbours = _neighbour_labels(
        labels, (*_FINAL_LABELS, Label.NEARLY_GOOD), boundary_label
    )

    def should_keep(
        block: Block, label: Label, nearest_final: tuple, nearest_non_short: tuple
    ) -> bool:
        if label in _FINAL_LABELS:
            return label is Label.GOOD
        if in_article and (label is Label.NEARLY_GOOD or ends_sentence(block.text)):
            return True
        if in_article or label is Label.NEARLY_GOOD:
            return Label.GOOD in nearest_final
        is_content_heading = block.heading and nearest_final[1] is Label.GOOD
        return (
            is_content_heading
            or Label.GOOD in nearest_final
            and Label.BAD not in nearest_non_short
        )

    with_context = zip(labelled_blocks, final_neighbours, non_short_neighbours)
    return [
        block.text
        for (block, label), *neighbours in with_context
        if should_keep(block, label, *neighbours)
    ]


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's good blocks in order, separated by blank lines.

    If article markup contains a good block, everything outside articles is dropped. If the page has
    neither an article nor a good block, fall back to the nearly good blocks.
    """
    page = parse_page(html)
    initial_labels = label_blocks(page.blocks, rules)
    content_indices = _find_content_wrappers(
        page, initial_labels
    ) | _find_content_sections(page, initial_labels)
    boilerplate_mask = _boilerplate_mask(
        page, set(range(len(page.furniture))) - content_indices
    )
    blocks, labels = [], []
    for block, label, is_boilerplate in zip(
        page.blocks, initial_labels, boilerplate_mask
    ):
        if not (is_boilerplate and block.in_article):
            blocks.append(block)
            labels.append(Label.BAD if is_boilerplate else label)
    good_blocks = [block for block, label in zip(blocks, labels) if label is Label.GOOD]
    if not good_blocks and not any(block.in_article for block in blocks):
        labels = [
            Label.GOOD if label is Label.NEARLY_GOOD else label for label in labels
        ]
    articles_only = any(block.in_article for block in good_blocks)
    return "\n\n".join(
        text
        for in_article, group in groupby(
            zip(blocks, labels), lambda pair: pair[0].in_article
        )
        if in_article or not articles_only
        for text in _filter_by_context(list(group), in_article)
    )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main text of the `html` column into `text`, in a single scan with no shuffle.

    Null or empty pages, and pages without a good block, produce empty text. Malformed HTML is
    parsed on a best-effort basis, and long pages are processed in full. All rows are preserved,
    including duplicates. An existing `text` column is overwritten. Empty input produces empty output.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, rules) for html in batch.to_pylist()], pa.string()
        )

    text = batch_udf(pages.sparkSession, extract, "string")(text_of("html"))
    return add_struct_fields(pages, F.struct(text.alias("text")))
