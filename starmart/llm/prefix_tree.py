"""A trie of ordered sets for batched Jaccard similarity search with a threshold.

Tokens are weighted: a token's weight is the number of set elements it represents.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

import numpy as np

# Maximum number of edge tokens processed between pruning checks.
TOKENS_PER_STEP = 32
# Maximum number of cells in the token-by-probe membership matrix.
MEMBERSHIP_CELLS = 32_000_000


class OrderedSet(NamedTuple):
    """A set's tokens in ascending order. ``size`` also counts elements unique to this set."""

    tokens: np.ndarray
    size: int


@dataclass
class _Node:
    """A trie node with its incoming edge and the pruning bounds for the sets in its subtree."""

    edge: np.ndarray
    least_size: int
    most_weight: int
    ending: list[int] = field(default_factory=list)
    children: dict[int, "_Node"] = field(default_factory=dict)

    def split(self, length: int) -> None:
        """Split the edge after ``length`` tokens, moving the suffix and subtree to a new child."""
        child = _Node(
            self.edge[length:],
            self.least_size,
            self.most_weight,
            self.ending,
            self.children,
        )
        self.edge, self.ending, self.children = (
            self.edge[:length],
            [],
            {child.edge[0]: child},
        )


class _ProbeBatch:
    """A batch of query sets that probe the trie in a single traversal."""

    def __init__(self, sets: list[OrderedSet], weights: np.ndarray):
        lengths = [len(probe.tokens) for probe in sets]
        probe_ids = np.repeat(np.arange(len(sets)), lengths)
        tokens = np.concatenate([probe.tokens for probe in sets])
        self.sizes = np.array([probe.size for probe in sets])
        self._weights = weights
        self._holds = np.zeros((len(weights), len(sets)), bool)
        self._holds[tokens, probe_ids] = True
        self._entries = probe_ids * len(weights) + tokens
        self._weight_before = np.append(0, np.cumsum(weights[tokens]))
        self._weight_to_end = self._weight_before[np.cumsum(lengths)]

    def overlap(self, probe_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return self._weights[tokens] @ self._holds[tokens].take(probe_ids, axis=1)

    def weight_after(self, probe_ids: np.ndarray, token: int) -> np.ndarray:
        offsets = np.searchsorted(
            self._entries, probe_ids * len(self._weights) + token, side="right"
        )
        return self._weight_to_end[probe_ids] - self._weight_before[offsets]


class PrefixTree:
    """A compressed trie in which sets with a common prefix share a path and its comparisons."""

    def __init__(self, sets: list[OrderedSet], weights: np.ndarray):
        self._sizes = [ordered_set.size for ordered_set in sets]
        self._weights = weights
        self._roots: dict[int, _Node] = {}
        for set_id, ordered_set in enumerate(sets):
            self._insert(set_id, ordered_set)

    def _insert(self, number: int, ordered_set: OrderedSet) -> None:
        tokens, size = ordered_set
        weight = int(self._weights[tokens].sum())
        children = self._roots
        while len(tokens):
            node = children.setdefault(tokens[0], _Node(tokens, size, weight))
            length = min(len(tokens), len(node.edge))
            prefix_length = np.append(
                tokens[:length] != node.edge[:length], True
            ).argmax()
            if prefix_length < len(node.edge):
                node.split(prefix_length)
            node.least_size = min(node.least_size, size)
            node.most_weight = max(node.most_weight, weight)
            tokens = tokens[prefix_length:]
            children = node.children
            if not len(tokens):
                node.ending.append(number)

    def similar(
        self, sets: list[OrderedSet], threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set indices, each with the indices of ``sets`` that meet the threshold."""
        batch_size = max(MEMBERSHIP_CELLS // len(self._weights), 1)
        for offset in range(0, len(sets), batch_size):
            probes = _ProbeBatch(sets[offset : offset + batch_size], self._weights)
            for set_id, matches in self._traverse(probes, threshold):
                yield set_id, matches + offset

    def _traverse(
        self, probes: _ProbeBatch, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Accumulate overlaps depth first, pruning probes that cannot reach the threshold."""
        numerator, denominator = threshold.as_integer_ratio()

        def meets_threshold(
            overlap: np.ndarray, active_ids: np.ndarray, size: int
        ) -> np.ndarray:
            return denominator * overlap >= numerator * (
                probes.sizes[active_ids] + size - overlap
            )

        probe_ids = np.arange(len(probes.sizes))
        stack = [
            (root, probe_ids, np.zeros_like(probe_ids), 0)
            for root in self._roots.values()
        ]
        while stack:
            node, active_ids, overlap, path_weight = stack.pop()
            for start in range(0, len(node.edge), TOKENS_PER_STEP):
                tokens = node.edge[start : start + TOKENS_PER_STEP]
                overlap = overlap + probes.overlap(active_ids, tokens)
                path_weight += int(self._weights[tokens].sum())
                max_remaining = np.minimum(
                    probes.weight_after(active_ids, tokens[-1]),
                    node.most_weight - path_weight,
                )
                can_match = meets_threshold(
                    overlap + max_remaining, active_ids, node.least_size
                )
                active_ids, overlap = active_ids[can_match], overlap[can_match]
                if not len(active_ids):
                    break
            else:
                for set_id in node.ending:
                    yield set_id, active_ids[
                        meets_threshold(overlap, active_ids, self._sizes[set_id])
                    ]
                stack.extend(
                    (child, active_ids, overlap, path_weight)
                    for child in node.children.values()
                )
