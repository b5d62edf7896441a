"""A prefix tree over ordered sets, searched for sets of high Jaccard similarity."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def in_common_order(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Elements as ranks, most widespread first, ties by value; those of one set only go.

    A common order lets similar sets share a long path from the root.
    """
    values, ranks, counts = np.unique(np.concatenate(sets), return_inverse=True,
                                      return_counts=True)
    order = np.lexsort((values, -counts))
    rank = np.empty(len(values), np.int64)
    rank[order] = np.arange(len(values))
    shared = counts[ranks] > 1
    ranks = rank[ranks]
    ends = np.cumsum([len(s) for s in sets])
    return [np.sort(part[keep]) for part, keep in
            zip(np.split(ranks, ends[:-1]), np.split(shared, ends[:-1]))]


class PrefixTree:
    """Ordered sets stored along shared paths.

    A search walks the tree level by level. The overlap with a path is counted once for
    all sets below it, and a subtree goes as soon as its remaining lengths can't lift any
    set to the wanted similarity. Sets can be taken out again, which prunes for good.
    """

    def __init__(self, paths: list[np.ndarray], sizes: np.ndarray, percent: int) -> None:
        self.paths, self.sizes, self.percent = paths, np.asarray(sizes, np.int64), percent
        self.width = 1 + max((int(p[-1]) for p in paths if len(p)), default=0)
        self.marks = np.zeros(self.width, np.int64)
        order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">i8").tobytes())
        shared = np.zeros(len(paths), np.int64)
        for i in range(1, len(order)):
            a, b = paths[order[i - 1]], paths[order[i]]
            n = min(len(a), len(b))
            unlike = np.flatnonzero(a[:n] != b[:n])
            shared[i] = unlike[0] if len(unlike) else n
        starts = np.concatenate([[0], np.cumsum([len(p) for p in paths])])
        self.elements = np.concatenate([*paths, np.zeros(1, np.int64)])
        nodes, ended, at = [(0, len(order), 0, -1)], [], 0
        rows = []
        while at < len(nodes):
            lo, hi, depth, parent = nodes[at]
            end = int(shared[lo + 1:hi].min()) if hi - lo > 1 else len(paths[order[lo]])
            first, inside = len(nodes), lo
            while inside < hi and len(paths[order[inside]]) == end:
                ended.append((at, order[inside]))
                inside += 1
            if inside < hi:
                cuts = [inside, *(inside + 1 + np.flatnonzero(shared[inside + 1:hi] == end)), hi]
                nodes += [(a, b, end, at) for a, b in zip(cuts, cuts[1:])]
            under = order[lo:hi]
            longest = max(len(paths[i]) for i in under)
            rows.append((starts[order[lo]] + depth, end - depth, first, len(nodes), parent,
                         longest - end, self.sizes[under].min(), hi - lo))
            at += 1
        (self.start, self.length, self.first, self.last, self.parent, self.left, self.least,
         self.alive) = np.array(rows, np.int64).T.copy()
        ended.sort()
        self.end_node = np.array([n for n, _ in ended], np.int64)
        self.end_set = np.array([i for _, i in ended], np.int64)
        self.node_of = np.empty(len(paths), np.int64)
        self.node_of[self.end_set] = self.end_node
        self.present = np.ones(len(paths), bool)

    def remove(self, i: int) -> None:
        self.present[i] = False
        node = self.node_of[i]
        while node >= 0:
            self.alive[node] -= 1
            node = self.parent[node]

    def similar(self, path: np.ndarray, size: int) -> np.ndarray:
        """The present sets at least ``percent`` similar to a set of ``size`` elements."""
        path = path[path < self.width]
        self.marks[path] = 1
        nodes, overlap, found = np.zeros(1, np.int64), np.zeros(1, np.int64), []
        while len(nodes):
            starts, lengths = self.start[nodes], self.length[nodes]
            ends = np.cumsum(lengths)
            at = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])
            counted = np.concatenate([[0], np.cumsum(self.marks[self.elements[at]])])
            overlap = overlap + counted[ends] - counted[ends - lengths]
            lo = np.searchsorted(self.end_node, nodes, "left")
            here = np.searchsorted(self.end_node, nodes, "right") - lo
            if here.any():
                sets = self.end_set[np.repeat(lo - np.cumsum(here) + here, here)
                                    + np.arange(here.sum())]
                both = np.repeat(overlap, here)
                alike = 100 * both >= self.percent * (size + self.sizes[sets] - both)
                found.append(sets[alike & self.present[sets]])
            last = np.where(lengths > 0, self.elements[np.maximum(starts + lengths - 1, 0)], -1)
            unused = len(path) - np.searchsorted(path, last, "right")
            best = overlap + np.minimum(self.left[nodes], unused)
            union = size + np.maximum(self.least[nodes], best) - best
            go = (self.alive[nodes] > 0) & (100 * best >= self.percent * union)
            first, count = self.first[nodes][go], (self.last - self.first)[nodes][go]
            overlap = np.repeat(overlap[go], count)
            nodes = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        self.marks[path] = 0
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def connected(tree: PrefixTree) -> np.ndarray:
    """For every set, the first set of those it is linked with, directly or through others.

    A set leaves the tree once it is reached, so a family of copies takes few searches.
    """
    group = np.full(len(tree.paths), -1, np.int64)
    for i in range(len(group)):
        if group[i] < 0:
            group[i] = i
            tree.remove(i)
            reached = [i]
            while reached:
                j = reached.pop()
                for k in tree.similar(tree.paths[j], int(tree.sizes[j])):
                    group[k] = i
                    tree.remove(k)
                    reached.append(k)
    return group
