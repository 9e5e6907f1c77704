"""Extract the main text of web pages with a graphical model over their DOM trees.

The model is trained on pages labelled with their main text. Each page is used twice, with and
without its markup cues, so the model also learns to identify content on pages that have no cues.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_marts.llm.blocks import lengths_to_offsets, map_blocks, strings
from practice_marts.llm.columns import sanitize_text, with_struct_fields
from practice_marts.llm.dom import Cue, Kind, Nodes
from practice_marts.llm.tree_model import Forest, ObservedForest, TreeModel


class _Zone(IntEnum):
    """A node's page region, inferred from the cues of its ancestors and the rest of the page."""

    UNMARKED = 0
    FURNITURE = 1
    ARTICLE = 2
    BESIDE_ARTICLE = 3
    NAMED_CONTENT = 4
    BESIDE_NAMED_CONTENT = 5


_LENGTH_BIN_EDGES = [1, 20, 50, 120, 300, 1000]
_LINK_DENSITY_BIN_EDGES = [0.05, 0.35, 0.7]
_PAGE_SHARE_BIN_EDGES = [0.05, 0.2, 0.5, 0.9]
# Initial weights for each feature family, indexed by feature value.
_PRIOR_WEIGHTS = {
    "zone": [0.0, -8.0, 8.0, -6.0, 1.0, -1.0],
    "kind": [0.0, 0.0, 0.5, 0.5, 0.0, 0.0],
    "length": [0.0, -0.5, -0.25, 0.0, 0.5, 0.75, 1.0],
    "linked": [0.25, 0.0, -1.0, -2.0],
    "page share": [-0.25, 0.0, 0.0, 0.5, 1.0],
    "sentences": [-0.25, 0.25],
}
_FAMILY_OFFSETS = lengths_to_offsets(
    [len(weights) for weights in _PRIOR_WEIGHTS.values()]
)
# Each feature has a second weight used where the markup is explicit; of these, only zone weights
# start nonzero. Edge types depend on the child: a text block, a plain element or one with a cue.
_PRIOR_IF_EXPLICIT = np.pad(
    _PRIOR_WEIGHTS["zone"], (0, _FAMILY_OFFSETS[-1] - len(_Zone))
)
UNTRAINED_MODEL = TreeModel(
    np.concatenate([*_PRIOR_WEIGHTS.values(), _PRIOR_IF_EXPLICIT]),
    np.array([[-4.0, -4.0], [-1.5, -1.5], [-0.25, -0.25]]),
)

_SENTENCE_ENDS = tuple('.!?…。！？"”»')
_CONTENT_TAG_PATTERN = r"(?i)<(article|main)[\s>]"
_EXTRACTION_TYPE = pa.struct([("text", pa.string()), ("n_chars", pa.int64())])


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return the ``html`` of pages with an article or main tag, with its text as ``main_text``.

    These weak labels need no annotation and can be used alone or with manually labelled pages.
    """

    def extract_article_text(html: pa.Array) -> pa.Array:
        layout = _Layout.of(strings(html))
        return pa.array(layout.join(layout.zones(layout.cues) == _Zone.ARTICLE))

    article_pages_df = pages.select("html").filter(
        F.col("html").rlike(_CONTENT_TAG_PATTERN)
    )
    # Coalescing makes the column non-nullable, so Spark computes labels only for sampled pages.
    main_text = F.coalesce(
        map_blocks(extract_article_text, pa.string(), "html"), F.lit("")
    )
    return article_pages_df.withColumn("main_text", main_text)


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 500, max_page_bytes: int = 200_000
) -> TreeModel:
    """Fit the model on pages with ``html`` and ``main_text`` (one content block per line).

    Training uses a deterministic sample: the ``max_pages`` distinct pages with the smallest hashes
    among those of at most ``max_page_bytes``. Rows with a null in either column are ignored. If a
    page has several labels, the maximum is used. Returns ``UNTRAINED_MODEL`` if no page qualifies.
    """
    eligible_df = labelled_pages.select(
        "html", "main_text", F.xxhash64("html").alias("draw")
    ).filter(
        F.col("main_text").isNotNull() & (F.octet_length("html") <= max_page_bytes)
    )
    sample_hashes_df = (
        eligible_df.select("draw").distinct().orderBy("draw").limit(max_pages)
    )
    hash_threshold = sample_hashes_df.agg(F.max("draw")).first()[0]
    if hash_threshold is None:
        return UNTRAINED_MODEL
    grouped_sample = eligible_df.filter(F.col("draw") <= hash_threshold).groupBy(
        sanitize_text("html")
    )
    html, main_texts = zip(
        *sorted(grouped_sample.agg(F.max(sanitize_text("main_text"))).collect())
    )

    layout = _Layout.of(html)
    views = [layout.observe(layout.cues), layout.observe(np.zeros_like(layout.cues))]
    return UNTRAINED_MODEL.fit(views, layout.labels(main_texts))


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page and ``n_chars``, its length in code points.

    The text contains the blocks with a content probability strictly above 0.5, one per line in
    document order, with character references decoded and whitespace collapsed to single spaces.
    Null or empty HTML and pages without content produce an empty string.

    Malformed HTML is parsed on a best-effort basis. Duplicate rows are preserved, and empty input
    gives empty output. Existing ``text`` and ``n_chars`` columns are replaced; others pass through.
    """

    def extract(html: pa.Array) -> pa.Array:
        layout = _Layout.of(strings(html))
        texts = layout.join(model.marginals(layout.observe(layout.cues)) > 0.5)
        return pa.array([(text, len(text)) for text in texts], _EXTRACTION_TYPE)

    return with_struct_fields(pages, map_blocks(extract, _EXTRACTION_TYPE, "html"))


@dataclass(frozen=True)
class _Layout:
    """The nodes of a batch of pages, with total, link and sentence character counts per subtree."""

    nodes: Nodes
    forest: Forest
    cues: np.ndarray
    pages: np.ndarray
    roots: np.ndarray
    chars: np.ndarray
    linked: np.ndarray
    in_sentences: np.ndarray

    @classmethod
    def of(cls, html: list[str]) -> _Layout:
        nodes = Nodes.of(html)
        forest = Forest.of(nodes.parents, nodes.depths)
        page_indices = np.cumsum(forest.parents < 0) - 1
        roots = np.flatnonzero(forest.parents < 0)[page_indices]
        char_counts = np.array([len(text) for text in nodes.texts])
        is_sentence = np.array([text.endswith(_SENTENCE_ENDS) for text in nodes.texts])
        subtree_totals = map(
            forest.upward,
            (char_counts, np.array(nodes.linked_chars), char_counts * is_sentence),
        )
        return cls(
            nodes, forest, np.array(nodes.cues), page_indices, roots, *subtree_totals
        )

    def zones(self, cues: np.ndarray) -> np.ndarray:
        forest = self.forest
        non_link_chars = self.chars - self.linked
        # A form or "sidebar layout" enclosing the article and most of the page is a wrapper, not
        # boilerplate.
        in_article = forest.downward(cues) >= Cue.MAIN
        is_boilerplate = (cues == Cue.FURNITURE) | ((cues == Cue.HEADER) & ~in_article)
        content_chars = non_link_chars * (cues >= Cue.NAMED_CONTENT)
        has_other_content = (
            forest.upward(content_chars * ~forest.downward(is_boilerplate))[self.roots]
            > 0
        )
        is_wrapper = ~has_other_content & (
            2 * forest.upward(content_chars, np.maximum) > non_link_chars[self.roots]
        )
        in_boilerplate = forest.downward(is_boilerplate & ~is_wrapper)

        # Use only each page's strongest cue, ignoring elements short enough to be teasers.
        cues = cues * (cues >= Cue.NAMED_CONTENT) * ~in_boilerplate
        strongest_cue = forest.upward(cues, np.maximum)[self.roots]
        max_content_chars = forest.upward(
            non_link_chars * (cues == strongest_cue), np.maximum
        )[self.roots]
        in_content = forest.downward(
            (cues == strongest_cue) & (4 * non_link_chars >= max_content_chars)
        )
        return np.select(
            [
                in_boilerplate,
                strongest_cue >= Cue.MAIN,
                strongest_cue == Cue.NAMED_CONTENT,
            ],
            [
                _Zone.FURNITURE,
                np.where(in_content, _Zone.ARTICLE, _Zone.BESIDE_ARTICLE),
                np.where(in_content, _Zone.NAMED_CONTENT, _Zone.BESIDE_NAMED_CONTENT),
            ],
            _Zone.UNMARKED,
        )

    def observe(self, cues: np.ndarray) -> ObservedForest:
        zones = self.zones(cues)
        kinds = np.array(self.nodes.kinds)
        non_link_chars = self.chars - self.linked
        feature_values = {
            "zone": zones,
            "kind": kinds,
            "length": np.digitize(self.chars, _LENGTH_BIN_EDGES),
            "linked": np.digitize(
                self.linked / np.maximum(self.chars, 1), _LINK_DENSITY_BIN_EDGES
            ),
            "page share": np.digitize(
                non_link_chars / np.maximum(non_link_chars[self.roots], 1),
                _PAGE_SHARE_BIN_EDGES,
            ),
            "sentences": 2 * self.in_sentences > self.chars,
        }
        is_explicit = np.isin(
            zones, [_Zone.FURNITURE, _Zone.ARTICLE, _Zone.BESIDE_ARTICLE]
        )
        features = np.column_stack(
            [feature_values[family] for family in _PRIOR_WEIGHTS]
        )
        features += _FAMILY_OFFSETS[:-1] + _FAMILY_OFFSETS[-1] * is_explicit[:, None]
        return ObservedForest(
            self.forest, features, np.where(kinds == Kind.TEXT, 0, 1 + (cues > 0))
        )

    def labels(self, main_texts: list[str]) -> np.ndarray:
        """Label a node 1 if most of its text is content or it holds most of its page's content."""
        content_lines = [
            {" ".join(line.split()) for line in text.split("\n")} for text in main_texts
        ]
        blocks = zip(self.pages.tolist(), self.nodes.texts)
        content_chars = np.array(
            [
                len(text) * (text in content_lines[page_index])
                for page_index, text in blocks
            ]
        )
        subtree_content_chars = self.forest.upward(content_chars)
        return (
            2 * subtree_content_chars
            > np.minimum(self.chars, subtree_content_chars[self.roots])
        ).astype(float)

    def join(self, is_content: np.ndarray) -> list[str]:
        """Join each page's content blocks into one newline-separated string."""
        blocks_by_page = [[] for _ in range(self.pages[-1] + 1)]
        for page_index, text, is_selected in zip(
            self.pages.tolist(), self.nodes.texts, is_content
        ):
            if text and is_selected:
                blocks_by_page[page_index].append(text)
        return ["\n".join(blocks) for blocks in blocks_by_page]
