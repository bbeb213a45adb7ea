"""Assign each block of a page a region relative to the main article, based on the DOM structure.

The *body* is the part of the page with the most non-link text around a title. The *flow* is the path of nested boxes
(see ``Element``) that leads to its paragraphs. Ads and comments inside an article are detected regardless of their
class names, because they sit in boxes off that path: either isolated between two paragraphs or after the last one.
"""

from collections import Counter
from enum import IntEnum

from fanpulse.llm.html_blocks import (
    HEADING_TAGS,
    PARAGRAPH_CHARS,
    Block,
    Element,
    BoilerplateHint,
    Page,
)

PROSE_TAGS = ("blockquote", "p", "pre", *HEADING_TAGS)
# Elements often wrapped only for styling: code, tables and figures anywhere; quotes and lists between paragraphs.
EXHIBIT_TAGS = {"figure", "pre", "table"}
LISTING_TAGS = {"blockquote", "dl", "ol", "ul"}
SECTION_HEADINGS = ("h2", "h3")
# Score multiplier applied for each signal that a container holds the article.
BONUS = 3
MAX_TITLE_DISTANCE = 2


class BlockRegion(IntEnum):
    FLOW = 0
    BOX = 1
    INSERT = 2
    APPENDIX = 3
    NEAR_BODY = 4
    OUTSIDE = 5


def _find_densest_container(blocks: list[Block]) -> tuple[Element | None, Counter]:
    """Return the container whose own paragraphs score highest, and the non-link text length of every candidate."""
    text_lengths, n_paragraphs = Counter(), Counter()
    for block in blocks:
        if block.prose and block.element.name != BoilerplateHint.FURNITURE:
            container = (
                block.element.parent
                if block.element.tag in PROSE_TAGS
                else block.element
            )
            text_lengths[container] += block.prose
            n_paragraphs[container] += block.is_paragraph

    def score_container(container: Element) -> float:
        title_signals = container.holds_title * (1 + (n_paragraphs[container] > 1))
        markup_signals = container.in_main + (
            1 + 2 * container.article.holds_title if container.article else 0
        )
        return (
            text_lengths[container]
            * BONUS ** (title_signals + markup_signals - 2 * container.in_header)
            / (1 + container.name)
        )

    return max(text_lengths, key=score_container, default=None), text_lengths


def _find_body(page: Page) -> tuple[range, bool]:
    """Return the body's block range, and whether an article element or a title confirms its bounds."""
    best, text_lengths = _find_densest_container(page.blocks)
    if best is None:
        return range(0), False
    if best.article:
        return page.extent(best.article), True

    title_container = next(
        (element for element in best.lineage() if element.holds_title), page.elements[0]
    )
    if title_container.parent:
        extent = page.extent(title_container)
        title_index = next(
            (index for index in extent if page.blocks[index].element.is_title), None
        )
        if title_index is not None and (
            title_index == extent.start
            or title_container.in_main
            and title_index <= best.first_block
        ):
            return range(title_index, extent.stop), True

    sibling_key = best.parent, best.tag, best.attributes
    siblings = (
        other
        for other in text_lengths
        if (other.parent, other.tag, other.attributes) == sibling_key
    )
    spans = [
        page.extent(other)
        for other in siblings
        if best.attributes or 4 * text_lengths[other] > text_lengths[best]
    ]
    if len(spans) > 1 and all(len(span) == 1 for span in spans) and best.parent.parent:
        # Single-block siblings act as paragraphs, so their parent is the body.
        return page.extent(best.parent), False
    return (
        range(min(span.start for span in spans), max(span.stop for span in spans)),
        False,
    )


class _ContentFlow:
    """The path of nested boxes leading to the body's paragraphs, and the boxes that branch off it."""

    def __init__(self, page: Page, body: range):
        self._page = page
        blocks = [page.blocks[index] for index in body]
        self._n_paragraphs = Counter(
            block.element.box for block in blocks if block.is_paragraph
        )
        self._main = self._main_box(blocks, body)
        flow_path_ids = {element.route for element in self._main.lineage()}
        self._looks = {element.look for element in self._main.lineage()}

        # Maps each element outside the flow to the root box of its branch and the tags on the path from that box.
        self._branches: dict[Element, tuple[Element, set[str]]] = {}
        for element in page.elements:
            if element.route not in flow_path_ids:
                box, tags = self._branches.get(element.parent, (element, set()))
                self._branches[element] = box, tags | (
                    {element.tag} & (EXHIBIT_TAGS | LISTING_TAGS)
                )
        self._n_sections = Counter(
            box.route for box in self._n_paragraphs if self._opens_section(box)
        )

        content_indices = [
            index
            for index, block in zip(body, blocks)
            if block.element.route in flow_path_ids
            and (block.is_paragraph or block.element.box is self._main)
            if not block.is_heading
        ]
        self._span = (
            range(content_indices[0], content_indices[-1] + 1)
            if content_indices
            else body
        )

    def _main_box(self, blocks: list[Block], body: range) -> Element:
        """Select the main content box, aggregating text length across siblings with the same path id.

        The first group to reach two paragraphs gets a bonus, since comments come after the article.
        """
        text_lengths, n_paragraphs, groups, first_group = Counter(), Counter(), {}, None
        for block in blocks:
            box = block.element.box
            group = groups.setdefault((box.parent, box.route), box)
            text_lengths[group] += 0 if block.is_heading else block.prose
            n_paragraphs[group] += block.is_paragraph
            if (
                first_group is None
                and n_paragraphs[group] > 1
                and group.name != BoilerplateHint.FURNITURE
            ):
                first_group = group

        def score_box(box: Element) -> tuple[float, bool]:
            if box.name == BoilerplateHint.FURNITURE:
                # Select a box marked as boilerplate only if no other candidate could be the article.
                return 0, n_paragraphs[box] > 1
            covers_body = len(self._page.extent(box)) >= len(body)
            return (
                text_lengths[box]
                * BONUS ** ((box is first_group) - 2 * box.in_header)
                * (1 + covers_body)
                / (1 + box.name),
                False,
            )

        return max(text_lengths, key=score_box)

    def _opens_section(self, box: Element) -> bool:
        return (
            self._n_paragraphs[box] > 0
            and self._page.blocks[box.first_block].element.tag in SECTION_HEADINGS
        )

    def _continues(self, box: Element) -> bool:
        """Return whether a box after the last paragraph continues the article with another section or more text."""
        if self._opens_section(box):
            return self._n_sections[box.route] > 1 or box.look in self._looks
        has_only_paragraphs = self._n_paragraphs[box] == len(self._page.extent(box)) > 1
        return (
            has_only_paragraphs
            and box.parent is self._main.parent
            and box.name == self._main.name
        )

    def place(self, index: int) -> BlockRegion:
        block = self._page.blocks[index]
        if block.element not in self._branches:
            return BlockRegion.FLOW
        box, tags = self._branches[block.element]
        is_after_content = index >= self._span.stop
        if block.element.name == BoilerplateHint.FURNITURE:
            return BlockRegion.APPENDIX if is_after_content else BlockRegion.INSERT
        is_unflagged = block.element.name <= self._main.name
        if is_unflagged and tags & EXHIBIT_TAGS:
            return BlockRegion.FLOW
        if is_after_content:
            return BlockRegion.FLOW if self._continues(box) else BlockRegion.APPENDIX
        if (
            self._opens_section(box)
            or self._n_paragraphs[box] > 1
            or block.element.is_title
        ):
            return BlockRegion.FLOW
        if index < self._span.start:
            is_intro = (
                block.is_heading
                or block.is_sentence
                and block.element.tag in PROSE_TAGS
            )
            return BlockRegion.FLOW if is_unflagged and is_intro else BlockRegion.BOX
        is_wrapped = tags or block.is_heading and not self._n_paragraphs[box]
        return BlockRegion.FLOW if is_unflagged and is_wrapped else BlockRegion.INSERT


def places(page: Page) -> list[BlockRegion]:
    """Return the region of each block. If the body has no title, one just before it counts as part of the flow."""
    body, bounds_confirmed = _find_body(page)
    near_body_mask = (
        not bounds_confirmed and len(block.text) >= PARAGRAPH_CHARS
        for block in page.blocks
    )
    regions = [
        BlockRegion.NEAR_BODY if is_near else BlockRegion.OUTSIDE
        for is_near in near_body_mask
    ]
    if body:
        regions[body.start : body.stop] = map(_ContentFlow(page, body).place, body)
        if not any(page.blocks[index].element.is_title for index in body):
            for index in range(max(body.start - MAX_TITLE_DISTANCE, 0), body.start):
                if page.blocks[index].element.is_title:
                    regions[index] = BlockRegion.FLOW
    return regions
