"""Per-node features for the content extraction model: markup, subtree text statistics and position in the page."""

import re
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np

from nightcast.llm.models.tree_field import Forest
from nightcast.llm.text.dom import CONTROL_TAG, ROOT_TAG, TEXT_TAG, Node
from nightcast.llm.text.words import sizes_to_offsets, owners

# Tags grouped by structural role. Unlisted tags default to the first kind.
_TAGS_BY_KIND = {
    "box": "div section center details",
    "root": ROOT_TAG,
    "text": TEXT_TAG,
    "control": CONTROL_TAG,
    "article": "article main",
    "paragraph": "p pre blockquote figure figcaption caption",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl table thead tbody tr",
    "item": "li dt dd td th",
    "header": "header hgroup",
    "form": "form fieldset",
    "furniture": "nav aside footer menu dialog address",
}
_KIND_INDEX_BY_TAG = {
    tag: index
    for index, tags in enumerate(_TAGS_BY_KIND.values())
    for tag in tags.split()
}

# Keywords in class names, ids and roles that indicate main content, boilerplate, or a header of either.
CONTENT_WORDS = "article body content entry main post prose story text".split()
BOILERPLATE_WORDS = """
    ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies copyright discussion feedback foot footer gdpr legal login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo rail recommended related replies reply respond responses
    search share side sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar widget
""".split()
HEADER_WORDS = "head header top".split()
# Phrases typical of legal text and site notices.
NOTICE_PHRASES = [
    "©",
    "copyright",
    "all rights reserved",
    "cookie",
    "privacy",
    "subscribe",
    "sign in",
    "advertisement",
]

NUM_KINDS = len(_TAGS_BY_KIND)
NUM_FEATURES = NUM_KINDS + 29

_HINT_WORDS = [
    frozenset(words) for words in (CONTENT_WORDS, BOILERPLATE_WORDS, HEADER_WORDS)
]
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_NOTICE_PATTERN = re.compile("|".join(NOTICE_PHRASES))
_MAX_NOTICE_LENGTH = 300
_MAX_BYLINE_LENGTH = 50


class PageTrees:
    """The flattened nodes of a batch of pages. Each subtree is a contiguous range, so subtree sums need no traversal."""

    def __init__(self, pages: list[list[Node]]) -> None:
        self.offsets = sizes_to_offsets([len(nodes) for nodes in pages])
        self.page = owners(self.offsets)
        self.root = self.offsets[self.page]
        self.place = np.arange(len(self.page))
        parents, depths, tags, self.names, self.texts, link_chars, lead_chars = zip(
            *chain.from_iterable(pages)
        )
        self.parents = np.maximum(parents, 0) + self.root
        self.depths = np.array(depths)
        self.kinds = np.array([_KIND_INDEX_BY_TAG.get(tag, 0) for tag in tags])
        self.chars = np.array([len(text) for text in self.texts])
        self.link_chars = np.array(link_chars)
        self.ends_sentence = np.array(
            [text.endswith((".", "!", "?", "。")) for text in self.texts]
        )
        self.signed = np.isin(lead_chars, range(1, _MAX_BYLINE_LENGTH + 1))
        self.named_content, self.named_furniture, self.named_header = np.array(
            list(map(_match_hint_words, self.names))
        ).T

        subtree_ends = (self.place + 1).tolist()
        for node, parent in zip(self.place[::-1].tolist(), self.parents[::-1].tolist()):
            subtree_ends[parent] = max(subtree_ends[parent], subtree_ends[node])
        self.ends = np.array(subtree_ends)

    def is_kind(self, kind: str) -> np.ndarray:
        """Return a mask of the nodes of the given kind."""
        return self.kinds == list(_TAGS_BY_KIND).index(kind)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def under(self, mask: np.ndarray) -> np.ndarray:
        """Extend ``mask`` to all descendants of the selected nodes."""
        return np.maximum.accumulate(np.where(mask, self.ends, 0)) > self.place

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of each page's top-scoring node, if its score is positive. Ties go to the first node."""
        order = np.lexsort((-scores.astype(np.float64), self.page))
        return np.isin(self.place, order[self.offsets[:-1]]) & (scores > 0)

    @cached_property
    def in_furniture(self) -> np.ndarray:
        """Mask of nodes in elements whose tag or attributes indicate boilerplate. Article wrappers are exempt."""
        contains_headline = (
            self.total(self.is_kind("headline") & (self.total(self.link_chars) == 0))
            > 0
        )
        wraps_article = contains_headline & (
            2 * self.total(self.chars) > self.total(self.chars)[self.root]
        )
        return self.under(
            (self.is_kind("furniture") | self.is_kind("form") | self.named_furniture)
            & ~wraps_article
        )

    def forest(self) -> Forest:
        """Build a ``Forest`` of the page trees and their node features."""
        # Zero out position features for boilerplate nodes so that position cannot outweigh the markup.
        position_features = (
            np.column_stack(self._position()) * ~self.in_furniture[:, None]
        )
        columns = [
            np.eye(NUM_KINDS)[self.kinds],
            *self._markup(),
            *self._wording(),
            position_features,
        ]
        return Forest(
            self.parents,
            self.depths,
            self.kinds,
            np.column_stack(columns).astype(np.float32),
        )

    def _markup(self) -> list[np.ndarray]:
        is_boilerplate_root = self.in_furniture & ~self.in_furniture[self.parents]
        is_article = self.is_kind("article") & ~self.in_furniture & ~self._in_records
        in_article = (
            self.under(is_article & (self.total(is_article) == 1)) & ~self.in_furniture
        )
        has_article = self.total(in_article) > 0
        outside_article = has_article[self.root] & ~has_article
        hints = [self.named_content, self.named_furniture, self.named_header]
        return [
            *hints,
            self.in_furniture,
            is_boilerplate_root,
            in_article,
            outside_article,
            self._in_records,
        ]

    def _wording(self) -> list[np.ndarray]:
        char_counts = self.total(self.chars)
        leaf_counts = self.total(self.chars > 0)
        is_notice = np.array(
            [
                len(text) <= _MAX_NOTICE_LENGTH
                and bool(_NOTICE_PATTERN.search(text.lower()))
                for text in self.texts
            ]
        )
        is_record_leaf = self._in_records & (self.chars > 0)
        masks = (
            self.ends_sentence,
            is_notice,
            self._bylines,
            is_record_leaf,
            self.is_kind("control"),
        )
        leaf_ratios = [self.total(mask) / np.maximum(leaf_counts, 1) for mask in masks]
        link_leaf_ratio = self.total(2 * self.link_chars > self.chars) / np.maximum(
            leaf_counts, 1
        )
        link_density = self.total(self.link_chars) / np.maximum(char_counts, 1)
        length_features = [char_counts == 0, np.minimum(np.log1p(char_counts) / 7, 1)]
        return [
            *length_features,
            link_density,
            link_leaf_ratio,
            *(np.minimum(ratio, 1) for ratio in leaf_ratios),
        ]

    def _position(self) -> list[np.ndarray]:
        """Compute each node's position features relative to three reference nodes in its page.

        The *body* is the element that directly contains the most prose. The *headline* is the last main heading
        before the body ends, and the *container* is the headline's lowest ancestor that also contains prose.
        """
        prose_scores = (self.chars - self.link_chars) * np.where(
            self.in_furniture, 1, np.where(self._in_records, 30, 1000)
        )
        subtree_scores = self.total(prose_scores)
        is_title = self.is_kind("headline") & ~self.in_furniture
        boost = (
            1 + 8 * (self.total(is_title) > 0) + 2 * self.under(self.is_kind("article"))
        )
        is_body = self.best_of_page(
            np.bincount(self._holders(), prose_scores, len(prose_scores)) * boost
        )
        is_headline = self.best_of_page(
            (is_title & ~self._after(is_body)) * (self.place + 1)
        )
        contains_body = self.total(is_body) > 0
        contains_headline = self.total(is_headline) > 0
        is_prose = (
            (self.chars > self.link_chars)
            & ~self.in_furniture
            & ~self.under(is_title | self.is_kind("header"))
        )
        is_container = self.best_of_page(
            (contains_headline & (self.total(is_prose) > 0)) * (self.depths + 1)
        )
        return [
            subtree_scores / np.maximum(subtree_scores[self.root], 1),
            is_body,
            contains_body,
            self.under(is_body),
            self._after(is_body),
            self.under(
                self._like(contains_body & np.array(list(map(bool, self.names))))
                & ~contains_body
            ),
            contains_headline | self.under(is_headline),
            contains_headline[self.root]
            & ~(contains_headline | self.under(is_headline) | self._after(is_headline)),
            is_container,
            self.under(is_container & (self.depths > 0)),
            self._after(is_container),
            self._after(is_container & contains_body),
        ]

    def _holders(self) -> np.ndarray:
        """Return the index of each node's nearest ancestor-or-self that groups multiple blocks."""
        is_group = (
            (self.total(self.chars > 0) > 1) & ~self.is_kind("paragraph")
        ) | self.is_kind("article")
        ancestors = np.where(is_group, self.place, self.parents)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def _after(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that follow the subtree of their page's selected node."""
        return (
            self.place
            >= np.minimum.reduceat(
                np.where(mask, self.ends, len(mask)), self.offsets[:-1]
            )[self.page]
        )

    @cached_property
    def _bylines(self) -> np.ndarray:
        """Mask of leaves that look like an author name or teaser link followed by longer text."""
        leaf_indices = np.flatnonzero(self.chars)
        next_leaf_chars = np.zeros_like(self.chars)
        next_leaf_chars[leaf_indices[:-1]] = (self.chars - self.link_chars)[
            leaf_indices[1:]
        ] * (np.diff(self.page[leaf_indices]) == 0)
        in_prose = self.under(
            np.isin(self.kinds, [_KIND_INDEX_BY_TAG[tag] for tag in ("h1", "h2", "p")])
        )
        is_candidate = (self.link_chars == self.chars) | ~(
            in_prose | self.ends_sentence
        )
        return self.signed | (
            is_candidate
            & (self.chars <= _MAX_BYLINE_LENGTH)
            & (next_leaf_chars > _MAX_BYLINE_LENGTH)
        )

    @cached_property
    def _in_records(self) -> np.ndarray:
        """Mask of nodes in elements with a high byline density, such as comment threads and teaser lists."""
        byline_counts = self.total(self._bylines)
        leaf_counts = self.total(self.chars > 0)
        return self.under(
            (byline_counts > 1)
            & (3 * byline_counts >= leaf_counts)
            & (self.total(self.is_kind("headline")) == 0)
        )

    @cached_property
    def _look(self) -> np.ndarray:
        """Group ID per node, shared by siblings with the same kind and first class name."""
        group_ids = {}
        group_keys = zip(
            self.parents.tolist(),
            self.kinds.tolist(),
            (names.partition(" ")[0] for names in self.names),
        )
        return np.array(
            [group_ids.setdefault(key, len(group_ids)) for key in group_keys]
        )

    def _like(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(self._look, mask)[self._look] > 0


@lru_cache(maxsize=10_000)
def _match_hint_words(names: str) -> tuple[bool, ...]:
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
    return tuple(not words.isdisjoint(hints) for hints in _HINT_WORDS)
