"""Prune low-importance subtrees from a page using statistics from its site style tree.

A node's *information* is its words per page times its content importance. Information is summed
bottom-up, attenuated where an element's layout never varies, and a subtree's *importance* is its
information per word. The *main path* descends from the root for as long as one child holds most of
the information, and ends at the *content root*. A subtree off the main path is kept only if it is
nearly as important as the content root; one inside the content root is dropped if it is far less
important.

Markup acts as a prior. An ambiguous class, id or role counts as one page of evidence against a
node. Explicit boilerplate markup is trusted, because reader comments vary just as articles do,
unless the style tree shows that the node holds the site's main content.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from motortally.llm.page_tree import ARTICLE, DOUBTFUL, FURNITURE, MAIN

# Minimum importance, relative to the content root, for subtrees inside it and for subtrees off the
# main path, respectively. The latter threshold decreases as a subtree holds more information.
NOISE_SHARE, SIDE_SHARE = 0.3, 0.98
# Fraction of information propagated up through an element whose child layout never varies.
ATTENUATION = 0.99
# Weight of a boilerplate subtree that overrides its markup, and the minimum information, in words
# across the whole site, required for that override.
FURNITURE_WEIGHT, OVERRULING_WORDS = 0.05, 60

# Lets even static text outweigh boilerplate, for hosts whose pages are all duplicates.
_MIN_CONTENT_SCORE = 0.02
_MAJORITY_THRESHOLD = 0.6


class Node(NamedTuple):
    """A page node with its statistics from ``build_site_style_tree``, listed after its ``parent``."""

    parent: int
    role: int
    is_flow: bool
    pages: int
    words: float
    branch_words: float
    presentation: float
    content: float


def compute_keep_mask(nodes: Sequence[Node]) -> list[bool]:
    """Return, for each node, whether its own text is kept."""
    scorer = _SubtreeScorer(nodes)
    main_path = scorer.trunk()
    content_root = main_path[-1]
    main_path_set = set(main_path)
    baseline = scorer.importance(content_root)
    landmarks = [index for index in main_path if nodes[index].role in (MAIN, ARTICLE)]
    # Use the content threshold throughout the outermost ARTICLE node, or else the innermost MAIN node.
    scope_root = next(
        (index for index in landmarks if nodes[index].role == ARTICLE),
        [content_root, *landmarks][-1],
    )
    outer_landmark = min(landmarks, default=0)

    keep_subtree = []
    in_content = []
    outside_landmark = []
    keep_mask = []
    for index, node in enumerate(nodes):
        parent = node.parent
        in_content.append(
            index == scope_root
            or index > 0
            and (in_content[parent] or parent not in main_path_set)
        )
        outside_landmark.append(
            index != outer_landmark and (not index or outside_landmark[parent])
        )
        side_ratio = SIDE_SHARE - NOISE_SHARE * min(
            scorer.share(index, content_root), index not in main_path_set
        )
        threshold = baseline * (NOISE_SHARE if in_content[index] else side_ratio)
        if node.role == DOUBTFUL or outside_landmark[index]:
            threshold *= (node.pages + 1) / node.pages
        if index in main_path_set:
            keep_subtree.append(True)
            keep_mask.append(in_content[index] or node.content >= threshold)
            continue
        is_teaser = (
            node.role == ARTICLE and scorer.share(index, content_root) < NOISE_SHARE
        )
        # Keep headings, paragraphs and lists within body text even if they repeat across pages.
        is_prose = (
            node.is_flow and in_content[index] and parent > 0 and node.branch_words > 0
        )
        is_relevant = is_prose or scorer.importance(index) >= threshold
        keep_subtree.append(
            keep_subtree[parent]
            and node.role != FURNITURE
            and not is_teaser
            and is_relevant
        )
        keep_mask.append(keep_subtree[index])
    return keep_mask


class _SubtreeScorer:
    def __init__(self, nodes: Sequence[Node]):
        self.nodes = nodes
        self.words = [node.words for node in nodes]
        self.information = [
            node.words * max(node.content, _MIN_CONTENT_SCORE) for node in nodes
        ]
        self.children = [[] for _ in nodes]
        for index in range(len(nodes) - 1, 0, -1):
            parent = nodes[index].parent
            weight = self._weight(index)
            attenuation = ATTENUATION + (1 - ATTENUATION) * nodes[parent].presentation
            self.words[parent] += weight * self.words[index]
            self.information[parent] += weight * attenuation * self.information[index]
            self.children[parent].append(index)

    def importance(self, index: int) -> float:
        return self.words[index] and self.information[index] / self.words[index]

    def share(self, index: int, reference_idx: int) -> float:
        total = self.information[reference_idx]
        return total and self._weight(index) * self.information[index] / total

    def trunk(self) -> list[int]:
        path = [0]
        while True:
            containers = [
                c for c in self.children[path[-1]] if not self.nodes[c].is_flow
            ]
            top_two = sorted(
                filter(self._weight, containers), key=self.information.__getitem__
            )[-2:]
            dominant = [child for child in top_two if self._leads(child)]
            if not dominant:
                return path
            path.append(dominant[-1])

    def _leads(self, index: int) -> bool:
        """Return whether a subtree holds most of its parent's information, excluding template siblings."""
        parent = self.nodes[index].parent
        min_importance = NOISE_SHARE * self.importance(index)
        templates = (
            sibling
            for sibling in self.children[parent]
            if self.importance(sibling) < min_importance
        )
        non_template_share = 1 - sum(
            self.share(sibling, parent) for sibling in templates
        )
        return self.share(index, parent) > _MAJORITY_THRESHOLD * non_template_share > 0

    def _weight(self, index: int) -> float:
        node = self.nodes[index]
        if node.role != FURNITURE:
            return 1.0
        has_most_words = 2 * node.branch_words > self.nodes[0].branch_words
        has_enough_evidence = self.information[index] * node.pages >= OVERRULING_WORDS
        return FURNITURE_WEIGHT if has_most_words and has_enough_evidence else 0.0
