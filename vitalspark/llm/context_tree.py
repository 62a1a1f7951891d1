"""Context-tree weighting over byte contexts, each byte decomposed into eight binary decisions.

A gram is ``DEPTH`` context bytes and the byte after them, packed into one
number, the oldest first. The first ``k`` bits of the last byte pick a binary
decision; that decision after a context of ``d`` bytes is a node, whose counts
belong to all grams that end in the same ``8 d + k`` bits before the decision.
"""

from __future__ import annotations

import numpy as np

DEPTH = 5
# Nodes up to this depth are shared by all partitions of the grams and combined apart: at most 256 x 255 of them.
# Where grams with the same last two context bytes are too many for one partition, their nodes of depth 2 are, too.
SHARED_DEPTH = 1
SPLIT_DEPTH = 2
EDGE = b"\xff"  # never part of UTF-8: stands before and after a text
HALF = float(np.log(0.5))


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The grams that predict every byte of each text and its end, and how many each text has."""
    joined = EDGE * DEPTH + b"".join(text + EDGE * DEPTH for text in texts)
    symbols = np.frombuffer(joined, dtype=np.uint8).astype(np.uint64)
    codes = np.zeros(max(0, len(symbols) - DEPTH), dtype=np.uint64)
    for d in range(DEPTH + 1):
        codes = (codes << np.uint64(8)) | symbols[d : d + len(codes)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    ends = np.cumsum(lengths + DEPTH - 1)
    between = (ends[:, None] - np.arange(1, DEPTH)).ravel()
    return np.delete(codes, between), lengths


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series from 7 on."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5)) + np.log(x + 6)
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def next_one(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The estimator's probability that a one follows."""
    return (ones + 0.5) / (zeros + ones + 1)


def _runs(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1])))


def _last_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    return keys & np.uint64((1 << bits) - 1)


class Subtrees:
    """The nodes deeper than ``above`` for grams that have all grams with the same last ``above + 1`` context bytes by them."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, above: int = SHARED_DEPTH):
        self.above = above
        order = np.argsort(codes[counts > 0], kind="stable")
        codes, counts = codes[counts > 0][order], counts[counts > 0][order]
        self.keys: dict[tuple[int, int], np.ndarray] = {}
        self.one: dict[tuple[int, int], np.ndarray] = {}
        self.stop: dict[tuple[int, int], np.ndarray] = {}
        self.top: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        below: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for depth in range(DEPTH, above, -1):
            if depth < DEPTH and len(codes):
                shorter = _last_bits(codes, 8 * (depth + 1))
                order = np.argsort(shorter, kind="stable")
                starts = _runs(shorter[order])
                codes, counts = shorter[order][starts], np.add.reduceat(counts[order], starts)
            for k in range(8):
                keys = codes >> np.uint64(8 - k)
                starts = _runs(keys) if len(keys) else np.zeros(0, np.int64)
                bit = (codes >> np.uint64(7 - k)) & np.uint64(1) == 1
                ones = np.add.reduceat(counts * bit, starts).astype(float) if len(keys) else np.zeros(0)
                zeros = np.add.reduceat(counts * ~bit, starts).astype(float) if len(keys) else np.zeros(0)
                keys, own = keys[starts], log_kt(zeros, ones)
                if depth == DEPTH:
                    weighted, stop = own, np.ones(len(keys))
                else:
                    under, logs = below[k]
                    parent = np.searchsorted(keys, _last_bits(under, 8 * depth + k))
                    children = np.bincount(parent, weights=logs, minlength=len(keys))
                    weighted = np.logaddexp(own, children) + HALF
                    stop = np.exp(own + HALF - weighted)
                below[k] = keys, weighted
                self.keys[depth, k], self.one[depth, k], self.stop[depth, k] = keys, next_one(zeros, ones), stop
                if depth == above + 1:
                    self.top.append((self._shared(keys, k), zeros, ones, weighted))

    def _shared(self, keys: np.ndarray, k: int) -> np.ndarray:
        """Number of the shared node right above each key, whose last ``k`` bits begin the byte to predict."""
        prefix = _last_bits(keys, k).astype(np.int64)
        context = (_last_bits(keys, 8 * self.above + k) >> np.uint64(k)).astype(np.int64)
        return context * 256 + (1 << k) + prefix

    def shared_nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """The shared nodes above, numbered ``256 context + decision``: their zeros, ones and children's log sum."""
        nodes = np.concatenate([t[0] for t in self.top])
        found = np.unique(nodes)
        place = np.searchsorted(found, nodes)
        columns = [np.concatenate([t[i] for t in self.top]) for i in (1, 2, 3)]
        return found, np.array([np.bincount(place, weights=c, minlength=len(found)) for c in columns], dtype=np.float64)

    def log_probabilities(self, codes: np.ndarray, shared: SharedNodes) -> np.ndarray:
        """Natural log probability of each gram's last byte after its context bytes.

        Depths mix by their weights, down to the deepest context that has seen the decision.
        """
        total = np.zeros(len(codes))
        for k in range(8):
            one = shared.if_deepest(self.above, self._shared(codes >> np.uint64(8 - k), k))
            for depth in range(self.above + 1, DEPTH + 1):
                keys = self.keys[depth, k]
                if not len(keys):
                    break
                if depth == self.above + 1:
                    sure, open_ = shared.mixture(self.above, self._shared(keys, k))
                else:
                    above = np.searchsorted(self.keys[depth - 1, k], _last_bits(keys, 8 * (depth - 1) + k))
                    sure, open_ = next_sure[above], next_open[above]
                leaf = sure + open_ * self.one[depth, k]
                next_sure = sure + open_ * self.stop[depth, k] * self.one[depth, k]
                next_open = open_ * (1 - self.stop[depth, k])
                wanted = _last_bits(codes, 8 * (depth + 1)) >> np.uint64(8 - k)
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                one = np.where(keys[at] == wanted, leaf[at], one)
            bit = (codes >> np.uint64(7 - k)) & np.uint64(1) == 1
            total += np.log(np.where(bit, one, 1 - one))
        return total


class SharedNodes:
    """Mixture down to the shared nodes, by node number: ``sure`` probability of a one from the depths that
    stopped, ``open`` weight left for deeper ones, and ``leaf``, the probability if no deeper context is known.

    ``top`` and ``split`` hold number, zeros, ones and children's log sum of the
    nodes of depth 1 and 2. A pair of context bytes is in one of them only: the
    nodes of split pairs are added to those above them here.
    """

    def __init__(self, top: np.ndarray, split: np.ndarray):
        split = split[:, np.argsort(split[0])]
        self.split, zeros, ones, children = split[0].astype(np.int64), *split[1:]
        own = log_kt(zeros, ones)
        weighted = np.logaddexp(own, children) + HALF
        stop = np.exp(own + HALF - weighted)
        above = self.split & 0xFFFF  # the same decision after the last byte alone
        nodes = np.concatenate([top[0].astype(np.int64), above])
        values = np.concatenate([top[1:], np.array([zeros, ones, weighted])], axis=1)
        self.leaf, self.sure, self.open = self._shallow(nodes, values)
        one, sure, open_ = next_one(zeros, ones), self.sure[above], self.open[above]
        self.split_leaf = sure + open_ * one
        self.split_sure, self.split_open = sure + open_ * stop * one, open_ * (1 - stop)

    @staticmethod
    def _shallow(nodes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``leaf, sure, open`` of all nodes of depth 1, from sums over what lies below them."""
        counts = np.array([np.bincount(nodes, weights=v, minlength=1 << 16) for v in values]).reshape(3, 256, 256)
        seen = counts[0] + counts[1] > 0
        own = log_kt(counts[0], counts[1])
        weighted = np.where(seen, np.logaddexp(own, counts[2]) + HALF, 0.0)
        stop = np.where(seen, np.exp(own + HALF - weighted), 1.0)
        root = counts[:2].sum(axis=1)
        root_own = log_kt(*root)
        root_stop = np.exp(root_own + HALF - np.logaddexp(root_own, weighted.sum(axis=0)) - HALF)
        root_one = next_one(*root)
        one = next_one(counts[0], counts[1])
        sure, rest = root_stop * root_one, 1 - root_stop
        leaf = np.where(seen, sure + rest * one, root_one)
        return leaf.ravel(), (sure + rest * stop * one).ravel(), (rest * (1 - stop)).ravel()

    def mixture(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``sure`` and ``open`` of known nodes."""
        if depth == SHARED_DEPTH:
            return self.sure[nodes], self.open[nodes]
        at = np.searchsorted(self.split, nodes)
        return self.split_sure[at], self.split_open[at]

    def if_deepest(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        """Probability of a one where no context deeper than these nodes is known; they need not be known either."""
        one = self.leaf[nodes & 0xFFFF]
        if depth == SHARED_DEPTH or not len(self.split):
            return one
        at = np.minimum(np.searchsorted(self.split, nodes), len(self.split) - 1)
        return np.where(self.split[at] == nodes, self.split_leaf[at], one)
