"""A small causal self-attention model over subword ids, in numpy.

One attention layer reads up to ``BACK`` tokens before the current block of
``STEP`` tokens and those of the block itself, so windows overlap while each
token is predicted once. The next id is predicted along a binary tree over the
vocabulary: the root tells word starts from continuations, the rest is a Huffman
tree of the training counts. The upper ``LEVELS`` decisions are learned; below
them the counts decide.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np

STEP, BACK, WIDTH, LEVELS, INPUTS = 8, 8, 16, 6, 2048
_NODES = 1 << LEVELS
#: After so many steps of training, their size begins to shrink.
SETTLE = 100


class Tree(NamedTuple):
    """Ids below the same learned decisions share a ``leaf``; one more id, found by
    -1, has a leaf without decisions. For every level and leaf: the decision's node
    number and ``sign`` (1 or -1, 0 past the path's end). For every id: the
    log-probability of what follows below its leaf."""

    leaf: np.ndarray
    node: np.ndarray
    sign: np.ndarray
    rest: np.ndarray
    bias: np.ndarray


def build_tree(counts: np.ndarray, starts: np.ndarray) -> Tree:
    """The decision tree for ids with training ``counts``; ``starts`` marks the
    ids that begin a word or end a text. Every id keeps some probability."""
    weight = counts + 0.1
    child: dict[int, tuple[int, int]] = {}
    mass = dict(enumerate(weight.tolist()))
    roots, free = [], len(weight)
    for side in (starts, ~starts):
        heap = [(mass[i], i) for i in np.flatnonzero(side).tolist()]
        heapq.heapify(heap)
        while len(heap) > 1:
            (a, i), (b, j) = heapq.heappop(heap), heapq.heappop(heap)
            child[free], mass[free] = (j, i), a + b
            heapq.heappush(heap, (a + b, free))
            free += 1
        roots.append(heap[0][1])
    child[free], mass[free] = (roots[0], roots[1]), mass[roots[0]] + mass[roots[1]]
    node, sign = np.zeros((LEVELS, _NODES + 1), np.int64), np.zeros((LEVELS, _NODES + 1), np.float32)
    leaf, leaves = np.full(len(weight) + 1, _NODES), 0
    rest, bias = np.zeros(len(weight)), np.zeros(_NODES, np.float32)
    # Learned nodes are numbered as in a heap: 1 is the root, 2k and 2k + 1 are below k.
    waiting = [(free, 1, [])]
    while waiting:
        at, number, path = waiting.pop()
        if len(path) == LEVELS or at not in child:
            for level, (k, s) in enumerate(path):
                node[level, leaves], sign[level, leaves] = k, s
            below = [at]
            while below:
                one = below.pop()
                if one in child:
                    below += child[one]
                else:
                    leaf[one], rest[one] = leaves, np.log(mass[one] / mass[at])
            leaves += 1
            continue
        left, right = child[at]
        bias[number] = np.log(mass[left] / mass[right])
        waiting += [(left, 2 * number, [*path, (number, 1)]), (right, 2 * number + 1, [*path, (number, -1)])]
    return Tree(leaf, node, sign, rest, bias)


def initial_weights(bias: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
    tables = {name: small(INPUTS, WIDTH) for name in ("query", "key", "value", "last")}
    return tables | {"near": np.zeros((STEP, BACK + STEP), np.float32), "out": small(WIDTH, _NODES), "bias": bias.copy()}


_ALLOWED = np.arange(BACK + STEP)[None, :] <= np.arange(STEP)[:, None] + BACK


def _masked(near: np.ndarray) -> np.ndarray:
    """``near`` where a token may look, minus infinity elsewhere."""
    return np.where(_ALLOWED, near, -np.inf).astype(np.float32)


_ONES = np.ones((BACK + STEP, 1), np.float32)


def _attention(query: np.ndarray, key: np.ndarray, near: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much each token of a block looks at those before it, and each token's
    sum. ``key`` has a column for each of them; ``first``: blocks that have nothing
    before them."""
    share = np.matmul(query, key)
    share += near
    share[first, :, :BACK] = -np.inf
    # Maxima of columns are found faster than those of short rows.
    share -= np.ascontiguousarray(share.reshape(-1, BACK + STEP).T).max(axis=0).reshape(*share.shape[:2], 1)
    np.exp(share, out=share)
    return share, np.matmul(share.reshape(-1, BACK + STEP), _ONES).reshape(*share.shape[:2], 1)


def log_probabilities(
    w: dict[str, np.ndarray], tree: Tree, inputs: np.ndarray, targets: np.ndarray, first: np.ndarray, batch: int = 512
) -> tuple[np.ndarray, np.ndarray]:
    """Natural log-probability of each target, and that of a word start there.

    ``inputs`` and ``targets`` are blocks of ``STEP``; a block reads the one
    before it unless ``first`` marks it as a text's beginning."""
    total, start = np.zeros(targets.shape), np.zeros(targets.shape)
    near = _masked(w["near"])
    own, pair = np.concatenate((w["query"], w["last"]), axis=1), np.concatenate((w["key"], w["value"]), axis=1)
    inputs = np.concatenate((np.zeros_like(inputs[:1]), inputs))
    # Odds against each decision of a path; a decision past its end has sign 0 and doesn't count.
    for a in range(0, len(targets), batch):
        seen = pair.take(inputs[a : a + batch + 1].ravel(), axis=0)
        # Each block with the one before it, without a copy.
        row = seen.strides[0]
        seen = np.ndarray((len(seen) // STEP - 1, BACK + STEP, 2 * WIDTH), np.float32, seen, strides=(STEP * row, row, seen.itemsize))
        at = own.take(inputs[a + 1 : a + batch + 1], axis=0)
        share, whole = _attention(at[..., :WIDTH], seen[..., :WIDTH].transpose(0, 2, 1), near, first[a : a + batch])
        hidden = np.matmul(share, seen[..., WIDTH:])
        hidden /= whole
        hidden += at[..., WIDTH:]
        z = hidden.reshape(-1, WIDTH) @ w["out"]
        z += w["bias"]
        goal = targets[a : a + batch].ravel()
        leaf = tree.leaf.take(goal)
        path, sign = tree.node.take(leaf, axis=1), tree.sign.take(leaf, axis=1)
        path += np.arange(0, z.size, _NODES)
        odds = np.clip(z.reshape(-1).take(path), -12, 12)
        odds *= sign
        np.negative(odds, out=odds)
        np.exp(odds, out=odds)
        odds += sign != 0
        whole = odds[0].astype(np.float64)
        for level in range(1, LEVELS):
            whole *= odds[level]
        total[a : a + batch] = (tree.rest.take(goal) - np.log(whole)).reshape(-1, STEP)
        start[a : a + batch] = -np.log(1 + np.exp(-np.clip(z[:, 1], -12, 12))).reshape(-1, STEP)
    return total, start


class Training:
    """Weights in training and the running sums of their gradients (Adam).

    All weights lie in one array, the tables that are read together side by side;
    ``weights`` names its parts."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.steps = 0
        self.flat = np.zeros(sum(w.size for w in weights.values()), np.float32)
        self.mean, self.square, self.slope = (np.zeros_like(self.flat) for _ in range(3))
        named = self.parts(self.flat)
        self.weights = {name: named[name] for name in weights}
        for name, value in weights.items():
            self.weights[name][:] = value

    @staticmethod
    def parts(flat: np.ndarray) -> dict[str, np.ndarray]:
        """Views of an array that is laid out like the weights."""
        size = 2 * INPUTS * WIDTH
        own, pair = flat[:size].reshape(INPUTS, -1), flat[size : 2 * size].reshape(INPUTS, -1)
        near, out, bias = np.split(flat[2 * size :], np.cumsum([STEP * (BACK + STEP), WIDTH * _NODES]))
        return {
            "own": own, "query": own[:, :WIDTH], "last": own[:, WIDTH:],
            "pair": pair, "key": pair[:, :WIDTH], "value": pair[:, WIDTH:],
            "near": near.reshape(STEP, -1), "out": out.reshape(WIDTH, -1), "bias": bias,
        }

    def descend(self, rate: float) -> None:
        """One step against ``slope``, which is used up."""
        self.steps += 1
        # The sums stand for means 0.1 and 0.01 times as large, corrected for their start at 0.
        mean, square = 0.1 / (1 - 0.9**self.steps), math.sqrt(0.01 / (1 - 0.99**self.steps))
        slope = self.slope
        self.mean *= 0.9
        self.mean += slope
        self.square *= 0.99
        slope *= slope
        self.square += slope
        np.sqrt(self.square, out=slope)
        slope += 1e-8 / square
        np.divide(self.mean, slope, out=slope)
        slope *= rate / math.sqrt(1 + self.steps / SETTLE) * mean / square
        self.flat -= slope


_PLACES = np.arange(INPUTS * WIDTH).reshape(INPUTS, WIDTH)


def _add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Adds each of ``values`` to its row of ``total (INPUTS, 2 * WIDTH)``; rows may
    repeat. Neighbouring columns are added together, as one complex number."""
    places = _PLACES.take(rows.ravel(), axis=0)
    np.add.at(total.reshape(-1).view(np.complex64), places.ravel(), values.reshape(-1).view(np.complex64))


def train(
    state: Training, tree: Tree, seen: np.ndarray, targets: np.ndarray, first: np.ndarray, batch: int = 256, rate: float = 0.01
) -> None:
    """One pass of Adam over the windows; targets below 0 are left out.

    Steps shrink with the root of their number, so weights settle however much
    text a task holds."""
    w, slope = state.parts(state.flat), state.parts(state.slope)
    for a in range(0, len(seen), batch):
        part = slice(a, a + batch)
        x, goal = seen[part], targets[part].ravel()
        own, pair = w["own"].take(x[:, BACK:], axis=0), w["pair"].take(x, axis=0)
        q, k, v = own[..., :WIDTH], pair[..., :WIDTH], pair[..., WIDTH:]
        share, whole = _attention(q, k.transpose(0, 2, 1), _masked(w["near"]), first[part])
        share /= whole
        hidden = np.matmul(share, v)
        hidden += own[..., WIDTH:]
        hidden = hidden.reshape(-1, WIDTH)
        z = hidden @ w["out"]
        z += w["bias"]
        leaf = tree.leaf.take(goal)
        path, sign = tree.node.take(leaf, axis=1), tree.sign.take(leaf, axis=1)
        path += np.arange(0, z.size, _NODES)
        odds = np.clip(z.reshape(-1).take(path), -12, 12)
        odds *= sign
        np.exp(odds, out=odds)
        odds += 1
        odds *= -max(1, np.count_nonzero(goal >= 0))
        # A path's decisions are different nodes; those past its end add nothing to node 0.
        error = np.zeros_like(z)
        error.reshape(-1)[path] = sign / odds
        up = (error @ w["out"].T).reshape(q.shape)
        to_score = np.matmul(up, v.transpose(0, 2, 1))
        to_score *= share
        to_score -= share * np.matmul(to_score.reshape(-1, BACK + STEP), _ONES).reshape(whole.shape)
        to_own, to_pair = np.empty_like(own), np.empty_like(pair)
        np.matmul(to_score, k, out=to_own[..., :WIDTH])
        to_own[..., WIDTH:] = up
        np.matmul(to_score.transpose(0, 2, 1), q, out=to_pair[..., :WIDTH])
        np.matmul(share.transpose(0, 2, 1), up, out=to_pair[..., WIDTH:])
        state.slope[:] = 0
        _add_rows(slope["own"], x[:, BACK:], to_own)
        _add_rows(slope["pair"], x, to_pair)
        slope["near"][:] = to_score.sum(axis=0)
        np.matmul(hidden.T, error, out=slope["out"])
        np.matmul(np.ones(len(error), np.float32), error, out=slope["bias"])
        state.descend(rate)
