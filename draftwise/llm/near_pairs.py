"""Near pairs of binary codes by vantage-point trees, and the groups that pairs form.

A vantage-point tree splits codes by their Hamming distance from one of them.
``fit_tree`` grows a small one from a sample and ``tree_shards`` deals any
number of codes to its leaves; ``tree_pairs`` splits one leaf's codes further
and finds the near pairs among them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Points compared with each other directly instead of being split further.
LEAF = 1024
ALL_BITS = np.uint64(2**64 - 1)


def fit_tree(codes: np.ndarray, depth: int, draw: np.random.Generator) -> tuple | None:
    """A tree of at most ``depth`` splits on the way to a leaf: ``(vantage, border, inner, outer)``, or None for a leaf."""
    if not depth or not len(codes):
        return None
    vantage = draw.choice(codes)
    away = np.bitwise_count(codes ^ vantage)
    if not away.any():
        return None
    border = min(int(np.median(away)), int(away.max()) - 1)
    inner = away <= border
    return vantage, border, fit_tree(codes[inner], depth - 1, draw), fit_tree(codes[~inner], depth - 1, draw)


def tree_shards(tree: tuple | None, codes: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves of ``tree`` that ``codes`` belong to: a leaf's number (1 for the root, then 2n and 2n + 1) and its indices.

    By the triangle inequality, codes at most ``reach`` bits apart are as far
    from a vantage point, give or take ``reach``. So inner codes that near the
    border go to the outer half as well, and each such pair shares a leaf.
    """
    todo = [(tree, np.arange(len(codes)), 1)]
    while todo:
        node, rows, number = todo.pop()
        if node is None:
            yield number, rows
        elif len(rows):
            vantage, border, inner, outer = node
            away = np.bitwise_count(codes[rows] ^ vantage).astype(np.int16)
            todo.append((inner, rows[away <= border], 2 * number))
            todo.append((outer, rows[away > border - reach], 2 * number + 1))


def tree_pairs(codes: np.ndarray, radius: int, part: np.uint64 = ALL_BITS, reach: int | None = None,
               leaf: int = LEAF) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All index pairs ``(i, j), i < j`` whose 64-bit codes differ in at most ``radius`` bits, in batches.

    The points are split by their Hamming distance from a vantage point into
    an inner and an outer half. A query enters a half only if the triangle
    inequality allows a near point there, so those near the boundary enter
    both. Halves of at most ``leaf`` points, and equal points, are compared
    directly. With ``part``, points are split by these bits alone, and only
    pairs that differ in at most ``reach`` of them are sure to be found.
    """
    everything = np.arange(len(codes))
    todo = [(everything, everything, part, radius if reach is None else reach)]
    while todo:
        points, queries, mask, slack = todo.pop()
        if not len(queries):
            continue
        vantage = codes[points[len(points) // 2]]
        away = np.bitwise_count((codes[points] ^ vantage) & mask).astype(np.int16)
        if len(points) > leaf and not away.any() and mask != ALL_BITS:
            todo.append((points, queries, ALL_BITS, radius))
            continue
        if len(points) <= leaf or not away.any():
            for own in np.array_split(queries, len(queries) * len(points) // (1 << 22) + 1):
                near = np.bitwise_count(codes[own][:, None] ^ codes[points][None, :]) <= radius
                q, p = np.nonzero(near & (own[:, None] < points[None, :]))
                if len(q):
                    yield own[q], points[p]
            continue
        border = min(int(np.median(away)), int(away.max()) - 1)
        inner = away <= border
        asked = np.bitwise_count((codes[queries] ^ vantage) & mask).astype(np.int16)
        todo.append((points[inner], queries[asked <= border + slack], mask, slack))
        todo.append((points[~inner], queries[asked > border - slack], mask, slack))


def group_roots(size: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` items the smallest item that ``pairs`` connect it to; batches are merged as they come."""
    root = np.arange(size)
    for left, right in pairs:
        while True:
            a, b = root[left], root[right]
            apart = a != b
            if not apart.any():
                break
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (root[root] != root).any():
                root = root[root]
    return root
