"""Extract markup, text and position features of DOM nodes for the content model.

No feature depends on vocabulary, so a trained model transfers to other languages.
"""

from collections.abc import Iterable

import numpy as np

from casemart.llm.dom import HINT_BITS, KIND_IDS, Node, Trees
from casemart.llm.tree_field import TreeStructure

_SENTENCE_ENDS = tuple(".!?。")


class PageBatch:
    """A batch of parsed pages, stored as arrays with one entry per DOM node."""

    def __init__(self, html_pages: Iterable[str]):
        trees = Trees()
        for html in html_pages:
            trees.add_page(html)
        self.texts = trees.texts
        self.nodes = Node(
            *np.array(trees.nodes, np.int64).reshape(-1, len(Node._fields)).T
        )
        self.shape = TreeStructure(self.nodes.parent, self.nodes.depth)
        self.page = np.cumsum(self.nodes.parent < 0) - 1
        self.is_text = self._is("text")

        self._index = np.arange(len(self.page))
        self._parent = np.where(self.nodes.parent < 0, self._index, self.nodes.parent)
        self._prose = (self.nodes.chars - self.nodes.link_chars).astype(np.float64)

    def states(self) -> np.ndarray:
        """Return 1 for nodes whose subtree contains text labelled as main text, otherwise 0."""
        return self.shape.upward(self.nodes.label, np.maximum)

    def features(self) -> np.ndarray:
        """Return the feature matrix: one row per node, with values roughly in [0, 1]."""
        nodes, tree = self.nodes, self.shape
        own_hints = self._own_hints()
        hints = tree.downward(own_hints, np.bitwise_or)
        is_content_candidate = hints & ~HINT_BITS["article"] == 0
        is_title_candidate = hints & ~(HINT_BITS["article"] | HINT_BITS["header"]) == 0
        is_title = is_title_candidate & self._below(self._is("headline"))
        in_article = self._below(self._is("article"))

        subtree_chars = tree.upward(nodes.chars)
        link_density = tree.upward(nodes.link_chars) / np.maximum(subtree_chars, 1)
        ends_sentence = np.array([text.endswith(_SENTENCE_ENDS) for text in self.texts])
        kind = np.where(self.is_text, nodes.kind[self._parent], nodes.kind)
        columns = [
            *(kind == kind_id for kind_id in KIND_IDS.values()),
            *(hints & bit > 0 for bit in HINT_BITS.values()),
            self.is_text,
            own_hints == HINT_BITS["article"],
            is_content_candidate,
            is_title,
            is_title * link_density,
            in_article & is_title_candidate,
            in_article & is_content_candidate & (link_density < 0.5),
            subtree_chars == 0,
            np.log1p(np.minimum(subtree_chars, 3000)) / 8,
            link_density,
            link_density > 0.6,
            link_density[self._parent],
            link_density[self._parent[self._parent]],
            tree.upward(nodes.chars * ends_sentence) / np.maximum(subtree_chars, 1),
            *self._placement(
                is_content_candidate, is_title & (link_density < 0.5), in_article
            ),
        ]
        return np.array(columns, np.float32).T

    def _own_hints(self) -> np.ndarray:
        """Return node hints, ignoring page wrappers' layout hints like ``class="has-sidebar"``."""
        prose_ratio = self._share_of_page(self.shape.upward(self._prose))
        is_landmark = self._is("headline", "main")
        has_landmark = self.shape.upward(is_landmark, np.logical_or)
        has_paragraph = self.shape.upward(
            self._is("paragraph", "article"), np.logical_or
        )
        wraps_page = has_landmark & (prose_ratio > 0.5) & (
            has_paragraph | (prose_ratio > 0.9)
        ) | (prose_ratio > 0.98)
        is_wrapper = wraps_page & (
            self._is("container") | (self.nodes.hints & HINT_BITS["form"] > 0)
        )
        is_wrapper |= self._is("article", "main") & has_landmark
        return np.where(
            is_wrapper, self.nodes.hints & HINT_BITS["article"], self.nodes.hints
        )

    def _placement(
        self,
        is_content_candidate: np.ndarray,
        is_title: np.ndarray,
        in_article: np.ndarray,
    ) -> list[np.ndarray]:
        """Compute each node's position features relative to its page's title and article body.

        The *body* is the container with the highest content score, based on the non-link text in
        its own paragraphs. Text in the title's container is weighted up. The weight decays with the
        amount of preceding text, because comments follow the article.
        """
        tree, parent = self.shape, self._parent
        prose_chars = self._prose * is_content_candidate
        title_index = self._first(is_title & self.is_text)
        has_title = title_index < len(self._index)
        last_descendant = tree.upward(self._index, np.maximum)
        is_before_title = has_title & (last_descendant < title_index)

        weighted_chars = prose_chars * np.where(is_before_title, 0.2, 1)
        preceding_chars = np.cumsum(weighted_chars) - weighted_chars
        weight = weighted_chars / (
            1 + (preceding_chars - self._of_page(preceding_chars)) / 1000
        )
        in_paragraph = self._is("paragraph", "headline", "heading")[parent]
        is_only_child = np.bincount(parent, minlength=len(parent))[parent] == 1
        container = np.where(in_paragraph | is_only_child, parent[parent], parent)
        weight *= np.where(container == np.append(container, -1)[title_index], 3, 1)
        content_score = np.bincount(container, weight * ~is_title, len(parent))
        content_score /= np.maximum(
            self._of_page(tree.upward(content_score, np.maximum)), 1
        )
        is_body = self._index == self._first(content_score > 0.999)

        contains_body = tree.upward(is_body, np.logical_or)
        is_common_ancestor = contains_body & (
            tree.upward(self._index == title_index, np.logical_or) | ~has_title
        )
        article_chars = tree.upward(prose_chars * in_article)
        return [
            self._share_of_page(tree.upward(prose_chars)),
            is_before_title,
            self._index
            > self._of_page(tree.upward(last_descendant * is_body, np.maximum)),
            is_title & ~is_before_title & (self._index <= title_index),
            (self._of_page(article_chars) > 0) & (article_chars == 0) & ~in_article,
            contains_body,
            tree.downward(content_score, np.maximum),
            tree.upward(content_score[container] * self.is_text, np.maximum),
            *np.equal.outer(range(3), self._steps_from(contains_body)),
            *np.equal.outer(range(2), self._steps_from(is_common_ancestor)),
            np.minimum(self.nodes.depth - self._depth_of_nearest(contains_body), 5) / 5,
        ]

    def _is(self, *kinds: str) -> np.ndarray:
        return np.isin(self.nodes.kind, [KIND_IDS[kind] for kind in kinds])

    def _below(self, mask: np.ndarray) -> np.ndarray:
        return self.shape.downward(mask, np.logical_or)

    def _of_page(self, values: np.ndarray) -> np.ndarray:
        return values[self.shape.roots[self.page]]

    def _share_of_page(self, totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(self._of_page(totals), 1)

    def _first(self, mask: np.ndarray) -> np.ndarray:
        """For each node, return its page's first index set in ``mask``, else the node count."""
        indices = np.where(mask, self._index, len(self._index))
        return np.minimum.reduceat(indices, self.shape.roots)[self.page]

    def _depth_of_nearest(self, on_path: np.ndarray) -> np.ndarray:
        return self.shape.downward(self.nodes.depth * on_path, np.maximum)

    def _steps_from(self, on_path: np.ndarray) -> np.ndarray:
        """Return how many levels above the end of a path from the root each node branches off."""
        end_depth = self._of_page(
            self.shape.upward(self.nodes.depth * on_path, np.maximum)
        )
        return end_depth - self._depth_of_nearest(on_path)
