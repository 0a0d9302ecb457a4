"""Extract the main content of web pages using a minimum cut.

A classifier assigns each block of a page its log-odds of being content. These become edge capacities to two
terminals, content and boilerplate, and smoothness edges connect consecutive blocks and DOM siblings. The minimum cut
is the lowest-cost labelling, so a short line inside an article is kept while a long line among links is dropped.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import offsets_from_counts
from tillhouse.llm.corpus import bounded_sample, configure_session
from tillhouse.llm.flow import FlowNetwork
from tillhouse.llm.logistic import fit_logistic
from tillhouse.llm.markup import ARTICLE, MAIN, NAMED_CONTENT, Block, Element, Page

# Classifier features and their prior weights.
PRIOR_WEIGHTS = {
    "constant": -3.0,
    "length": 0.5,
    "link_share": -5.0,
    "ends_sentence": 0.5,
    "is_heading": 1.0,
    "is_title": 2.8,
    "is_prose": 0.5,
    "has_copyright": -3.0,
    "in_densest_part": 4.5,
}
# Regularization toward the prior, per labelled block. Labels come from pages with semantic markup, but the model
# must also generalize to pages without it.
PRIOR_STRENGTH = 0.05

# The cap on log-odds from a block's features, and the adjustments for its enclosing markup.
MAX_FEATURE_LOG_ODDS = 4.0
BOILERPLATE_LOG_ODDS = -12.0
CONTENT_MARKUP_LOG_ODDS = {NAMED_CONTENT: 2.5, MAIN: 2.5, ARTICLE: 5.0}
OUTSIDE_CONTENT_LOG_ODDS = -5.0

# Penalty for labelling two blocks of the same element differently. Decays with DOM distance.
SMOOTHNESS = 4.0

# Score multiplier for the container with the title, so that it outranks a long comment thread.
TITLE_FACTOR = 4

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("p blockquote pre".split())
_TEXT_LEVEL_TAGS = (
    _HEADING_TAGS
    | _PROSE_TAGS
    | frozenset("ul ol li dl dt dd figure figcaption".split())
)
_CONTAINER_TAGS = frozenset("form div section main article".split())
_CAPACITY_SCALE = 1000


class BlockFeatures(NamedTuple):
    """Each block's feature vector (`shapes`) and the log-odds from its enclosing markup (`markup`)."""

    shapes: np.ndarray
    markup: np.ndarray


@dataclass(frozen=True)
class Extractor:
    weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())

    @classmethod
    def fit(
        cls, pages_df: DataFrame, *, max_pages: int = 500, blocks_per_page: int = 200
    ) -> Self:
        """Train on a hash sample of up to `max_pages` pages, using up to `blocks_per_page` evenly spaced blocks each.

        Labels are derived from the markup: blocks in an `article` are positive and blocks in boilerplate elements
        are negative. If there are no labelled blocks, the prior weights are kept.
        """
        configure_session(pages_df.sparkSession)

        def label_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for html in (
                html for batch in batches for html in batch["html"].to_pylist()
            ):
                features, markup = extract_features(Page(html or ""))
                labelled = np.flatnonzero(
                    (markup == BOILERPLATE_LOG_ODDS)
                    | (markup > CONTENT_MARKUP_LOG_ODDS[MAIN])
                )
                if len(labelled):
                    labelled = labelled[:: math.ceil(len(labelled) / blocks_per_page)]
                    yield pa.record_batch(
                        {
                            "shape": features[labelled].tolist(),
                            "is_content": markup[labelled] > 0,
                        }
                    )

        sample_df = bounded_sample(
            pages_df.select(F.make_valid_utf8("html").alias("html")), "html", max_pages
        )
        blocks = sample_df.mapInArrow(
            label_blocks, "shape array<double>, is_content boolean"
        ).toArrow()
        features = (
            pc.list_flatten(blocks["shape"]).to_numpy().reshape(-1, len(PRIOR_WEIGHTS))
        )
        reg_strength = PRIOR_STRENGTH * max(len(blocks), 1)
        return cls(
            tuple(
                fit_logistic(
                    features,
                    blocks["is_content"].to_numpy(),
                    np.array(cls.weights),
                    reg_strength,
                )
            )
        )

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Add or replace the `text` column with all content blocks from `html`, joined by spaces.

        Character references are decoded and ASCII whitespace is collapsed. Null, empty and boilerplate-only pages
        produce an empty string. Malformed, deeply nested and very long markup is parsed in full. A block is dropped
        if both labels have the same cost. Rows are processed independently, including duplicates, and empty input
        produces empty output.
        """
        configure_session(pages_df.sparkSession)

        @F.arrow_udf("string")
        def extract_main_text(pages: pa.Array) -> pa.Array:
            return pa.array(
                [self.main_text(html or "") for html in pages.to_pylist()], pa.string()
            )

        return pages_df.withColumn(
            "text", extract_main_text.asNondeterministic()(F.make_valid_utf8("html"))
        )

    def main_text(self, html: str) -> str:
        page = Page(html)
        features, markup = extract_features(page)
        logits = (features @ self.weights).clip(
            -MAX_FEATURE_LOG_ODDS, MAX_FEATURE_LOG_ODDS
        ) + markup
        return " ".join(
            block.text
            for block in compress(
                page.blocks, minimum_cut(logits, smoothness_edges(page.blocks))
            )
        )


def minimum_cut(
    logits: np.ndarray, edges: Iterable[tuple[int, int, float]]
) -> list[bool]:
    """Return the content mask that minimizes the cost of contradicted logits plus edges between different labels."""
    source, sink = len(logits), len(logits) + 1
    network = FlowNetwork(len(logits) + 2)
    for u, v, cost in edges:
        network.connect(
            u, v, round(cost * _CAPACITY_SCALE), round(cost * _CAPACITY_SCALE)
        )
    for block, capacity in enumerate(
        np.rint(logits * _CAPACITY_SCALE).astype(int).tolist()
    ):
        network.connect(
            *((source, block) if capacity > 0 else (block, sink)), abs(capacity)
        )
    return network.saturate(source, sink)[:source]


def smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield an edge to each block's predecessor, and to its previous sibling if something (e.g. an ad) separates them."""
    last_child = {}
    for i, block in enumerate(blocks):
        if i:
            yield i - 1, i, SMOOTHNESS / (1 + block.distance**2 / 4)
        sibling = last_child.get(block.element.parent, i - 1)
        if sibling < i - 1:
            yield sibling, i, SMOOTHNESS / 4
        last_child[block.element.parent] = i


def extract_features(page: Page) -> BlockFeatures:
    blocks = page.blocks
    is_title = np.array([block.element.tag == "h1" for block in blocks], bool)
    non_link_ratios = np.array([1 - block.link_share for block in blocks])
    non_link_chars = non_link_ratios * [len(block.text) for block in blocks]
    in_boilerplate = _block_mask(
        page, _find_boilerplate(page, non_link_chars, is_title)
    )
    content_chars = np.where(in_boilerplate, 0, non_link_chars)

    # Use the strongest content hint that covers the title or over a quarter of the candidate text.
    # This rules out teasers wrapped in an `article`.
    markup = np.zeros(len(blocks))
    for hint in (ARTICLE, MAIN, NAMED_CONTENT):
        in_content = _block_mask(
            page, (element for element in page.elements if element.claim >= hint)
        )
        if (in_content & is_title & ~in_boilerplate).any() or 4 * content_chars[
            in_content
        ].sum() > content_chars.sum():
            content_logits = CONTENT_MARKUP_LOG_ODDS[hint] * np.maximum(
                non_link_ratios, is_title
            )
            markup = np.where(
                in_content, content_logits, OUTSIDE_CONTENT_LOG_ODDS * ~is_title
            )
            content_chars = content_chars * in_content
            break

    in_densest = _block_mask(
        page, _find_densest_containers(blocks, content_chars.tolist())
    )
    features = np.array(
        [
            _feature_vector(*args)
            for args in zip(blocks, in_densest.tolist(), strict=True)
        ],
        float,
    )
    return BlockFeatures(
        features.reshape(-1, len(PRIOR_WEIGHTS)),
        np.where(in_boilerplate, BOILERPLATE_LOG_ODDS, markup),
    )


def _feature_vector(block: Block, in_densest_part: bool) -> tuple:
    """Return the block's features in `PRIOR_WEIGHTS` order."""
    text, tag = block.text, block.element.tag
    length = min(math.log(len(text) / 80), 2)
    tag_flags = tag in _HEADING_TAGS, tag == "h1", tag in _PROSE_TAGS
    return (
        1,
        length,
        block.link_share,
        text[-1] in '.!?"”。',
        *tag_flags,
        "©" in text and length < 1,
        in_densest_part,
    )


def _block_mask(page: Page, elements: Iterable[Element]) -> np.ndarray:
    """Return a boolean mask of the blocks contained in any of `elements`."""
    deltas = [0] * (len(page.blocks) + 2)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.stop] -= 1
    return np.cumsum(deltas[:-2]) > 0


def _find_boilerplate(
    page: Page, non_link_chars: np.ndarray, is_title: np.ndarray
) -> Iterator[Element]:
    """Yield the elements flagged as boilerplate, excluding two common false positives.

    One is a form or layout container that wraps most of the page, including its title or `main`. The other is the
    article's header.
    """
    in_main = _block_mask(
        page, (element for element in page.elements if element.claim == MAIN)
    )
    cum_chars, cum_titles, cum_main = (
        offsets_from_counts(x).tolist() for x in (non_link_chars, is_title, in_main)
    )
    for element in page.elements:
        if element.is_furniture and (start := element.start) < (stop := element.stop):
            has_title = cum_titles[stop] > cum_titles[start]
            has_main = cum_main[stop] > cum_main[start]
            is_wrapper = (
                2 * (cum_chars[stop] - cum_chars[start]) > cum_chars[-1]
                and element.tag in _CONTAINER_TAGS
            )
            if not (
                is_wrapper
                and (has_title or has_main)
                or has_title
                and element.parent.claim
            ):
                yield element


def _find_densest_containers(
    blocks: Sequence[Block], char_counts: list[float]
) -> list[Element]:
    """Return the container that directly holds the most text, along with its siblings of the same class.

    Text nested one level deeper gets half weight. Similar single-block elements count as paragraphs, not containers.
    """
    nodes = []
    for block in blocks:
        nodes.append(block.element)
        while nodes[-1].tag in _TEXT_LEVEL_TAGS:
            nodes[-1] = nodes[-1].parent
    single_block_counts = Counter(
        node.look for node in nodes if node.stop - node.start == 1
    )

    scores, title_nodes = Counter(), set()
    for block, node, char_count in zip(blocks, nodes, char_counts, strict=True):
        if char_count and block.element.tag == "h1":
            title_nodes.add(node)
        container = (
            node.parent
            if node.stop - node.start == 1 and single_block_counts[node.look] > 1
            else node
        )
        scores.update({container: char_count, container.parent: char_count / 2})
    del scores[None]
    best = max(
        scores,
        key=lambda node: scores[node] * (TITLE_FACTOR if node in title_nodes else 1),
        default=None,
    )
    return [
        node
        for node in +scores
        if node is best or node.classes and node.look == best.look
    ]
