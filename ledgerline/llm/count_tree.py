"""Finding sets that overlap, by an R-tree over vectors of token counts.

The tokens of a set are hashed into ``GROUPS`` groups; the numbers of tokens in the groups are a point.
Two sets share at most the sum, over the groups, of the smaller count.  Each node of the tree keeps the largest
count of each group below it, so the same sum bounds the overlap with anything below that node.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

GROUPS = 256
FANOUT = 16
#: So many sets are counted at once, as counting takes several times the memory of their tokens.
SETS_COUNTED = 256


def count_vectors(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The point of each set: how many of its tokens fall into each group."""
    points = np.zeros((len(counts), GROUPS), np.uint16)
    ends = np.concatenate(([0], np.cumsum(counts)))
    for first in range(0, len(counts), SETS_COUNTED):
        some = counts[first:first + SETS_COUNTED]
        tokens = hashes[ends[first]:ends[first + len(some)]]
        cells = np.repeat(np.arange(len(some)), some) * GROUPS + (tokens >> np.uint64(56)).astype(np.int64)
        points[first:first + len(some)] = np.minimum(np.bincount(cells, minlength=len(some) * GROUPS), 65535).reshape(-1, GROUPS)
    return points


def least_overlap(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The smallest number of shared tokens that makes sets of these sizes similar."""
    return -(-percent * (a + b) // (100 + percent))


class CountTree:
    """The tree's levels from the leaves up; a node has up to ``FANOUT`` children that lie side by side."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points[:, 1], points[:, 0], sizes))
        self.levels = [(points[self.order], sizes[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            most, smallest, largest = self.levels[-1]
            firsts = np.arange(0, len(most), FANOUT)
            self.levels.append((np.maximum.reduceat(most, firsts), np.minimum.reduceat(smallest, firsts), np.maximum.reduceat(largest, firsts)))

    def search(self, point: np.ndarray, size: int, percent: int, wanted: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places (in ``order``) whose bound allows similarity, and their bounds; ``wanted`` thins out the nodes of a level."""
        nodes = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            nodes = wanted(level, nodes)
            most, smallest, largest = self.levels[level]
            near = (100 * smallest[nodes] <= 100 * size * 100 // percent) & (100 * largest[nodes] >= percent * size)
            nodes = nodes[near]
            bound = np.minimum(most[nodes], point).sum(axis=1, dtype=np.int64)
            fits = bound >= least_overlap(size, smallest[nodes], percent)
            nodes, bound = nodes[fits], bound[fits]
            if level:
                below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = below[below < len(self.levels[level - 1][0])]
        return nodes, bound


def link_sets(points: np.ndarray, sizes: np.ndarray, percent: int, similar: Callable[[int, int], bool] | None = None) -> np.ndarray:
    """A label for each set; sets that are linked, directly or through others, have the same label.

    Sets are linked if their bound allows it and ``similar``, if given, confirms it.  Nodes of the tree whose sets all
    have the searcher's label are passed over, so groups of similar sets take few comparisons.
    """
    tree = CountTree(points, sizes)
    labels = np.arange(len(sizes))

    def uniform(label: np.ndarray) -> list[np.ndarray]:
        """For each level, the label that all sets below a node share, or -1."""
        found = [label]
        for most, _, _ in tree.levels[1:]:
            firsts = np.arange(0, len(found[-1]), FANOUT)
            low, high = np.minimum.reduceat(found[-1], firsts), np.maximum.reduceat(found[-1], firsts)
            found.append(np.where(low == high, low, -1))
        return found

    shared = uniform(labels)
    for place in range(len(sizes)):
        def wanted(level: int, nodes: np.ndarray, place: int = place) -> np.ndarray:
            return nodes[shared[level][nodes] != labels[place]]

        own = tree.order[place]
        found, bound = tree.search(points[own], int(sizes[own]), percent, wanted)
        if similar is None:
            joined = labels[found]
        else:
            joined = []
            for other in found[np.argsort(-bound, kind="stable")]:
                if labels[other] not in joined and similar(own, tree.order[other]):
                    joined.append(labels[other])
        if len(joined):
            labels[np.isin(labels, joined)] = labels[place]
            shared = uniform(labels)
    result = np.empty_like(labels)
    result[tree.order] = labels
    return result
