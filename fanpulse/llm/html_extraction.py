"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A classifier estimates each block's log-odds of being content from its text features, its page region and its
boilerplate hint, whose weight is capped at the text features' limit. The log-odds become edge capacities to the source
or sink. Edges between consecutive blocks and between DOM siblings penalize assigning them different labels, so an
isolated link is kept with its article while a list of links is removed.
"""

import math
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, length, lit

from fanpulse.llm.batches import map_texts
from fanpulse.llm.corpus import sample_per_label
from fanpulse.llm.html_blocks import Block, BoilerplateHint, parse_page
from fanpulse.llm.html_layout import BlockRegion, places
from fanpulse.llm.min_cut import min_cut_source_side

# Prior weights of the untrained classifier. All costs are log-odds.
PLACE_PRIOR = {
    BlockRegion.FLOW: 5.0,
    BlockRegion.BOX: -0.75,
    BlockRegion.INSERT: -4.5,
    BlockRegion.APPENDIX: -4.5,
    BlockRegion.NEAR_BODY: -2.5,
    BlockRegion.OUTSIDE: -5.0,
}
NAME_PRIOR = {
    BoilerplateHint.PLAIN: 0.0,
    BoilerplateHint.SUSPECT: -1.5,
    BoilerplateHint.FURNITURE: -3.0,
}
SHAPE_LIMIT, LINK_LIST_LIMIT = 3.5, 6.0
ADJACENT, SIBLING, ACROSS_PLACES = 0.5, 1.0, 0.2
CAPACITY_UNITS = 1000

LONGEST_CLASS = 9
MOSTLY_LINKS = 2
PRIOR_BLOCKS = 50
# L2 regularization strength toward the prior (relative to the mean loss per block), and gradient descent steps.
PRIOR_PULL, FITTING_STEPS = 0.25, 100

BlockFeatures = tuple[int, int, bool, bool]
EXAMPLE = "length: int, links: int, sentence: boolean, heading: boolean, place: int, name: int, content: boolean"


def _extract_block_features(block: Block) -> BlockFeatures:
    """Return the block's log2 length bucket, link density bucket (in thirds), and sentence and heading flags."""
    length_bucket = min(len(block.text).bit_length(), LONGEST_CLASS)
    link_bucket = min(int(3 * block.link_share), MOSTLY_LINKS)
    return length_bucket, link_bucket, block.is_sentence, block.is_heading


@dataclass(frozen=True)
class BlockClassifier:
    """Scores blocks using content and boilerplate counts per feature tuple, plus region and hint weights.

    Unseen feature tuples fall back to a heuristic prior.
    """

    counts: dict[BlockFeatures, tuple[int, int]] = field(default_factory=dict)
    place_weights: tuple[float, ...] = tuple(PLACE_PRIOR.values())
    name_weights: tuple[float, ...] = tuple(NAME_PRIOR.values())

    def shape_log_odds(self, features: BlockFeatures) -> float:
        length_bucket, link_bucket, is_sentence, is_heading = features
        prior = 1 / (
            1
            + math.exp(
                6.5
                - max(length_bucket, 5)
                + 2.5 * link_bucket
                - is_sentence
                - is_heading
            )
        )
        n_content, n_boilerplate = self.counts.get(features, (0, 0))
        odds = (n_content + PRIOR_BLOCKS * prior) / (
            n_boilerplate + PRIOR_BLOCKS * (1 - prior)
        )
        return max(
            min(math.log(odds), SHAPE_LIMIT),
            -(LINK_LIST_LIMIT if link_bucket == MOSTLY_LINKS else SHAPE_LIMIT),
        )

    def log_odds(self, block: Block, region: BlockRegion) -> float:
        return (
            self.shape_log_odds(_extract_block_features(block))
            + self.place_weights[region]
            + self.name_weights[block.element.name]
        )

    @classmethod
    def fit(
        cls, example_counts: dict[tuple[BlockFeatures, int, int, bool], int]
    ) -> "BlockClassifier":
        """Fit a classifier from counts of ``(features, region, hint, is_content)``.

        Feature odds are estimated from the counts, and region and hint weights by logistic regression.
        """
        counts: dict[BlockFeatures, tuple[int, int]] = {}
        for (features, _, _, is_content), n in example_counts.items():
            n_content, n_boilerplate = counts.get(features, (0, 0))
            counts[features] = (
                (n_content + n, n_boilerplate)
                if is_content
                else (n_content, n_boilerplate + n)
            )
        base_model = cls(counts)
        if not example_counts:
            return base_model

        block_features, regions, hints, is_content = map(list, zip(*example_counts))
        design_matrix = np.hstack(
            [np.eye(len(BlockRegion))[regions], np.eye(len(BoilerplateHint))[hints]]
        )
        offsets = np.array(
            [base_model.shape_log_odds(features) for features in block_features]
        )
        sample_weights = np.array(list(example_counts.values())) / (
            sum(example_counts.values()) + PRIOR_BLOCKS
        )
        weights = prior = np.array(base_model.place_weights + base_model.name_weights)
        for _ in range(FITTING_STEPS):
            residuals = is_content - 1 / (
                1 + np.exp(-offsets - design_matrix @ weights)
            )
            weights = (
                weights
                + (sample_weights * residuals) @ design_matrix
                - PRIOR_PULL * (weights - prior)
            )
            weights[len(BlockRegion) :] = weights[len(BlockRegion) :].clip(
                -SHAPE_LIMIT, SHAPE_LIMIT
            )
        fitted = tuple(weights.tolist())
        return replace(
            base_model,
            place_weights=fitted[: len(BlockRegion)],
            name_weights=fitted[len(BlockRegion) :],
        )


def _extract_training_examples(markup: str) -> list[tuple]:
    """Return training examples for the blocks that the page's semantic markup labels unambiguously.

    Text in the page's only article, excluding nested boxes, is content. Blocks hinted as ``FURNITURE`` are boilerplate.
    """
    page, examples = parse_page(markup), []
    articles = {
        block.element.article
        for block in page.blocks
        if block.element.name == BoilerplateHint.PLAIN
    } - {None}
    for block, region in zip(page.blocks, places(page)):
        element = block.element
        is_content = (
            articles == {element.article} and element.box is element.article.box
        )
        # List items in an article are ambiguous: they are just as often links to other pages.
        if (
            is_content
            and element.tag != "li"
            or element.name == BoilerplateHint.FURNITURE
        ):
            examples.append(
                (
                    *_extract_block_features(block),
                    int(region),
                    int(element.name),
                    is_content,
                )
            )
    return examples


def fit_block_classifier(pages: DataFrame, max_pages: int = 2000) -> BlockClassifier:
    """Fit the classifier on up to ``max_pages`` rows of ``(page_id, html)``, deriving labels from semantic markup.

    Rows with a null id, or null or empty HTML, are ignored. Rows are deduplicated by id, keeping the maximum ``html``
    value. Other columns are ignored, and empty input returns an untrained classifier.
    """
    docs = pages.select(
        col("page_id").alias("doc_id"),
        col("html").alias("text"),
        lit("page").alias("label"),
    )
    sample = sample_per_label(docs, docs, max_pages)
    examples = map_texts(
        sample,
        "text",
        f"blocks array<struct<{EXAMPLE}>>",
        lambda markup: (_extract_training_examples(markup),),
    )
    blocks = examples.select(inline("blocks"))
    # Safe to collect: at most 120 feature tuples x 6 regions x 3 hints x 2 labels.
    rows = sorted(blocks.groupBy(*blocks.columns).count().collect())
    return BlockClassifier.fit({(row[:4], *row[4:7]): row["count"] for row in rows})


def _smoothness_edges(
    blocks: list[Block], regions: list[BlockRegion]
) -> list[tuple[int, int, int]]:
    edges, last_child = [], {}
    for index, block in enumerate(blocks):
        if index:
            edges.append((index - 1, index, ADJACENT))
        if block.element.parent in last_child:
            edges.append((last_child[block.element.parent], index, SIBLING))
        last_child[block.element.parent] = index
    return [
        (
            u,
            v,
            round(
                CAPACITY_UNITS
                * cost
                * (1 if regions[u] == regions[v] else ACROSS_PLACES)
            ),
        )
        for u, v, cost in edges
    ]


def main_text(markup: str, classifier: BlockClassifier = BlockClassifier()) -> str:
    """Return the text of the blocks that the minimum cut labels as content, in page order and joined by spaces."""
    page = parse_page(markup)
    regions = places(page)
    terminal_capacities = [
        round(CAPACITY_UNITS * log_odds)
        for log_odds in map(classifier.log_odds, page.blocks, regions)
    ]
    content_mask = min_cut_source_side(
        terminal_capacities, _smoothness_edges(page.blocks, regions)
    )
    return " ".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Add ``text``, the main text of each row's ``html``, and ``n_chars``, its length in code points.

    The HTML is never truncated. Null, empty and boilerplate-only pages produce an empty string. Each result depends
    only on the row's HTML, so ids, ties and duplicate rows need no special handling and there is no shuffle. The new
    columns overwrite existing columns of the same name, other columns pass through, and empty input returns no rows.
    """
    extracted = map_texts(
        pages, "html", "text string", lambda markup: (main_text(markup, classifier),)
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
