"""A sorted list of paths as a tree in balanced parentheses: one bit opens a node, one closes it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def shared_lengths(steps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first steps each path shares with the path before it; ``steps`` holds all paths in a row."""
    starts = np.cumsum(lengths) - lengths
    shared = np.minimum(lengths[1:], lengths[:-1])
    path = np.repeat(np.arange(len(shared)), shared)
    place = np.arange(len(path)) - np.repeat(np.cumsum(shared) - shared, shared)
    differ = np.flatnonzero((steps[starts[path] + place] != steps[starts[path + 1] + place]).any(axis=1))
    np.minimum.at(shared, path[differ], place[differ])
    return shared


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The closing parenthesis of each opening one: the first later place with a smaller excess.

    Blocks of two, four, eight... places keep their smallest excess. A search climbs over blocks that
    stay too high, then descends into the first that doesn't.
    """
    lows = [excess]
    while len(lows[-1]) > 1:
        low = lows[-1]
        if len(low) % 2:
            low = np.append(low, np.iinfo(low.dtype).max)
            lows[-1] = low
        lows.append(np.minimum(low[::2], low[1::2]))
    limit, at, found = excess[opens] - 1, opens + 1, np.full(len(opens), -1)
    for level, low in enumerate(lows):
        here = (found < 0) & ((at % 2 == 1) | (level == len(lows) - 1))
        here[here] = low[at[here]] <= limit[here]
        found[here] = level
        at = np.where(found < 0, (at + 1) // 2, at)
    for level in range(len(lows) - 1, 0, -1):
        down = found >= level
        left = at[down] * 2
        at[down] = left + (lows[level - 1][left] > limit[down])
    return at


@dataclass(frozen=True)
class PathTree:
    """Nodes of a tree of sorted paths, numbered in the order in which they open; the root is 0."""

    depth: np.ndarray
    #: The path that opens each node.
    path: np.ndarray
    #: The number after the last node below each node.
    stop: np.ndarray
    parent: np.ndarray
    #: The node at which each path ends.
    end: np.ndarray
    is_leaf: np.ndarray

    @classmethod
    def of(cls, steps: np.ndarray, lengths: np.ndarray) -> PathTree:
        """The tree of paths in ascending order, whose steps stand in a row in ``steps``."""
        shared = np.append(-1, shared_lengths(steps, lengths))
        opened, closed = lengths - shared, np.append(lengths[:-1] - shared[1:], lengths[-1] + 1)
        runs = np.stack([opened, closed], axis=1).reshape(-1)
        bits = np.repeat(np.tile(np.array([1, -1]), len(lengths)), runs)
        opens = np.flatnonzero(bits > 0)
        path = np.repeat(np.arange(len(lengths)), opened)
        first = np.cumsum(opened) - opened
        number = np.arange(len(opens))
        depth = number - first[path] + shared[path] + 1
        stop = number + (find_close(np.cumsum(bits), opens) - opens + 1) // 2
        tree = cls(depth, path, stop, np.full(len(opens), -1), np.cumsum(opened) - 1, bits[opens + 1] < 0)
        tree.parent[1:] = tree.above(number[1:], depth[1:] - 1)
        return tree

    def above(self, node: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The node at ``depth`` on the way from the root to ``node``: the last one opened there until then."""
        size = len(self.depth)
        placed = np.sort(self.depth * size + np.arange(size))
        return placed[np.searchsorted(placed, depth * size + node, "right") - 1] % size

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` over each node and all nodes below it."""
        upto = np.append(0, np.cumsum(values))
        return upto[self.stop] - upto[:-1]

    def lowest(self, values: np.ndarray) -> np.ndarray:
        """Smallest of ``values`` over each node and all nodes below it."""
        start = np.arange(len(values))
        reach = np.frexp(self.stop - start)[1] - 1
        out, low = values.copy(), values
        for power in range(reach.max() + 1):
            here = reach == power
            out[here] = np.minimum(low[start[here]], low[self.stop[here] - (1 << power)])
            low = np.minimum(low[:-(1 << power)], low[1 << power:]) if len(low) > 1 << power else low
        return out
