"""A small causal self-attention model over subword ids, in numpy.

The model reads blocks of tokens. Each query attends to the tokens of its own
block up to itself and to the whole block before, so context windows overlap by
half and every token is scored once. What it attends to decides every branch on
the way down a tree whose leaves are the tokens, so each token of the vocabulary
has a learned probability of its own, at the cost of its path alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK, WIDTH = 16, 16
BATCH = 128  #: blocks at a time


class Branches:
    """Huffman trees over groups of tokens; a token's path holds a branch and a side for each level."""

    def __init__(self, weights: np.ndarray, groups: np.ndarray):
        """``groups`` marks the tokens of the first tree; each tree needs two tokens at least, of positive weight."""
        groups = [np.flatnonzero(groups), np.flatnonzero(~groups)]
        members = [x[np.argsort(weights[x], kind="stable")].astype(np.int32) for x in groups]
        self._grow([(x, *_huffman(weights[x])) for x in members])

    def _grow(self, trees: list[tuple[np.ndarray, ...]]) -> None:
        """List the paths of all tokens, from each tree's members, parents, sides and prior."""
        self.trees = trees
        owners, nodes, sides = [], [], []
        self.count = 0
        for members, parents, right, prior in trees:
            at = np.arange(len(members))
            leaves = members
            while len(at):
                owners.append(leaves)
                nodes.append(parents[at] - len(members) + self.count)
                sides.append(np.where(right[at], 1, -1))
                at = parents[at]
                below = at < len(parents)  # the root has no parent
                at, leaves = at[below], leaves[below]
            self.count += len(prior)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        self.nodes = np.concatenate(nodes)[order].astype(np.int32)
        self.sides = np.concatenate(sides)[order].astype(np.float32)
        self.lengths = np.bincount(owner)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.prior = np.concatenate([x[-1] for x in trees]).astype(np.float32)  #: log odds of the right side by weight alone

    def __getstate__(self) -> list[tuple[np.ndarray, ...]]:
        """The trees alone, as their paths take many times the room."""
        return self.trees

    def __setstate__(self, trees: list[tuple[np.ndarray, ...]]) -> None:
        self._grow(trees)

    def paths(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Branches and sides of all tokens' paths, one after the other; where each begins and its length."""
        lengths = self.lengths[tokens]
        begins = np.cumsum(lengths) - lengths
        source = np.arange(int(lengths.sum())) + np.repeat(self.starts[tokens] - begins, lengths)
        return self.nodes[source], self.sides[source], begins, lengths


def _huffman(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For ascending weights: the parent and side of all nodes but the root, and each branch's log odds of its right side."""
    n = len(weights)
    total = [*weights.tolist(), *[0.0] * (n - 1)]
    parents, right, prior = np.empty(2 * n - 2, dtype=np.int64), np.zeros(2 * n - 2, dtype=bool), np.empty(n - 1)
    leaf, inner = 0, n
    for new in range(n, 2 * n - 1):
        pair = []
        for _ in range(2):
            if leaf < n and (inner == new or total[leaf] <= total[inner]):
                pair.append(leaf)
                leaf += 1
            else:
                pair.append(inner)
                inner += 1
        parents[pair], right[pair[1]] = new, True
        total[new] = total[pair[0]] + total[pair[1]]
        prior[new - n] = np.log(total[pair[1]] / total[pair[0]])
    return parents.astype(np.int32), right, prior


class Attention:
    """One layer with a single head. All weights are rows of one matrix, so that they can be averaged row by row."""

    def __init__(self, branches: Branches, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        tokens = len(branches.lengths)
        sizes = {"embed": tokens, "head": branches.count, "qkv": 3 * WIDTH, "out": WIDTH, "near": 2 * BLOCK // WIDTH}
        ends = np.cumsum(list(sizes.values())).tolist()
        self.places = {name: slice(end - size, end) for (name, size), end in zip(sizes.items(), ends)}
        self.branches, self.seed = branches, seed
        self.rows = (0.3 * draw(size=(ends[-1], WIDTH))).astype(np.float32)
        self.rows[self.places["head"]] = 0  # the first forecast is each token's share
        self.rows[self.places["near"]] = 0
        # Places of keys as seen from each query: BLOCK + query - key, out of reach where later.
        query, key = np.mgrid[0:BLOCK, 0 : 2 * BLOCK]
        self.distance = np.clip(BLOCK + query - key, 0, 2 * BLOCK - 1)
        self.later = key > BLOCK + query

    def __reduce__(self) -> tuple:
        """Sent to other processes with the rows alone that have changed since the start."""
        changed = np.flatnonzero((self.rows != Attention(self.branches, self.seed).rows).any(axis=1))
        return _with_rows, (self.branches, self.seed, changed, self.rows[changed])

    def weights(self, name: str) -> np.ndarray:
        return self.rows[self.places[name]]

    def forward(self, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, tuple]:
        """What the model makes of each of ``tokens`` (blocks + 1, BLOCK) and those before it.

        The first block is context only; ``first`` marks blocks that begin a text, whose context is masked.
        """
        e = self.weights("embed")[tokens]
        q, k, v = np.split(e @ self.weights("qkv").T, 3, axis=-1)
        q, keys, values = q[1:], np.concatenate([k[:-1], k[1:]], axis=1), np.concatenate([v[:-1], v[1:]], axis=1)
        scores = (q * np.float32(WIDTH**-0.5)) @ keys.transpose(0, 2, 1)
        scores += np.where(self.later, np.float32(-1e9), self.weights("near").ravel()[self.distance])
        scores[first, :, :BLOCK] = -1e9
        np.exp(np.minimum(scores, 60, out=scores), out=scores)
        scores /= scores @ np.ones((2 * BLOCK, 1), dtype=np.float32)
        seen = scores @ values
        return _flat(e[1:] + seen @ self.weights("out")), (e, q, keys, values, scores, seen)

    def odds(self, tokens: np.ndarray, first: np.ndarray, places: np.ndarray, goals: np.ndarray) -> np.ndarray:
        """Probability of each next token of ``goals``, which stand at ``places`` of the blocks, among those of its tree."""
        hidden, _ = self.forward(tokens, first)
        return np.exp(-np.add.reduceat(*self._losses(hidden[places], goals)[:2]))

    def _losses(self, hidden: np.ndarray, goals: np.ndarray) -> tuple[np.ndarray, ...]:
        """The loss at every branch on the way to each goal; where paths begin; and what their slopes need."""
        nodes, sides, begins, lengths = self.branches.paths(goals)
        head, hidden = self.weights("head")[nodes], np.repeat(hidden, lengths, axis=0)
        turn = np.exp(np.clip(-sides * (self.branches.prior[nodes] + np.einsum("ij,ij->i", head, hidden)), -60, 60))
        return np.log1p(turn), begins, nodes, -sides * turn / (1 + turn), head, hidden

    def gradients(self, tokens: np.ndarray, first: np.ndarray, places: np.ndarray, goals: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean loss over the goals, the rows of weights that it depends on, and its slopes by them."""
        hidden, (e, q, keys, values, scores, seen) = self.forward(tokens, first)
        losses, begins, nodes, d, head, at_nodes = self._losses(hidden[places], goals)
        d = (d / len(goals)).astype(np.float32)[:, None]
        d_hidden = np.zeros_like(hidden)
        d_hidden[places] = np.add.reduceat(d * head, begins)
        d_hidden = d_hidden.reshape(seen.shape)
        d_seen = d_hidden @ self.weights("out").T
        d_scores = d_seen @ values.transpose(0, 2, 1)
        d_values = scores.transpose(0, 2, 1) @ d_seen
        d_scores = scores * (d_scores - (d_scores * scores).sum(axis=-1, keepdims=True))
        near = np.bincount(self.distance.ravel(), (d_scores.sum(axis=0) * ~self.later).ravel(), 2 * BLOCK)
        d_scores *= np.float32(WIDTH**-0.5)
        d_qkv = np.zeros((*tokens.shape, 3 * WIDTH), dtype=np.float32)
        d_qkv[1:, :, :WIDTH] = d_scores @ keys
        for at, part in ((WIDTH, d_scores.transpose(0, 2, 1) @ q), (2 * WIDTH, d_values)):
            d_qkv[:-1, :, at : at + WIDTH] += part[:, :BLOCK]
            d_qkv[1:, :, at : at + WIDTH] += part[:, BLOCK:]
        d_e = d_qkv @ self.weights("qkv")
        d_e[1:] += d_hidden
        read, by_token = _summed(tokens.ravel(), _flat(d_e))
        passed, by_node = _summed(nodes, d * at_nodes)
        dense = np.arange(self.places["qkv"].start, len(self.rows))
        slopes = [by_token, by_node, _flat(d_qkv).T @ _flat(e), _flat(seen).T @ _flat(d_hidden), near.reshape(-1, WIDTH).astype(np.float32)]
        return float(losses.sum()) / len(goals), np.concatenate([read, passed + self.places["head"].start, dense]), np.concatenate(slopes)


def _with_rows(branches: Branches, seed: int, changed: np.ndarray, rows: np.ndarray) -> Attention:
    model = Attention(branches, seed)
    model.rows[changed] = rows
    return model


class Training:
    """Adam over batches of blocks; rows of weights that a batch doesn't use stay as they are."""

    def __init__(self, model: Attention, rate: float):
        self.model, self.rate = model, rate
        self.mean, self.square = np.zeros_like(model.rows), np.zeros_like(model.rows)
        self.uses = np.zeros(len(model.rows), dtype=np.int64)  #: batches that each row was changed by

    def fit(self, tokens: np.ndarray, first: np.ndarray, places: np.ndarray, goals: np.ndarray) -> None:
        for part, here in batches(len(first), places):
            _, rows, slopes = self.model.gradients(tokens[part.start : part.stop + 1], first[part], places[here] - part.start * BLOCK, goals[here])
            self.uses[rows] += 1
            step = self.uses[rows, None]
            mean = self.mean[rows] = np.float32(0.9) * self.mean[rows] + np.float32(0.1) * slopes
            square = self.square[rows] = np.float32(0.99) * self.square[rows] + np.float32(0.01) * slopes**2
            scale = (self.rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)).astype(np.float32)
            self.model.rows[rows] -= scale * mean / (np.sqrt(square) + np.float32(1e-8))


def _flat(x: np.ndarray) -> np.ndarray:
    return x.reshape(-1, x.shape[-1])


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of each one's rows."""
    small = keys.astype(np.uint16) if keys.max(initial=0) < 1 << 16 else keys  # numpy sorts these several times faster
    order = np.argsort(small, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(values[order], starts)


def batches(blocks: int, places: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Slices of ``BATCH`` blocks, each with the slice of ascending ``places`` that stand in it."""
    for start in range(0, blocks, BATCH):
        end = min(start + BATCH, blocks)
        yield slice(start, end), slice(*np.searchsorted(places, (start * BLOCK, end * BLOCK)).tolist())


def in_blocks(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Where texts of these lengths go in an array of blocks, each text on a fresh block.

    Returns the place of every token, which blocks begin a text, and the number of blocks.
    """
    blocks = -(-lengths // BLOCK)
    starts = np.cumsum(blocks) - blocks
    first = np.zeros(int(blocks.sum()), dtype=bool)
    first[starts[lengths > 0]] = True
    begins = np.cumsum(lengths) - lengths
    places = np.arange(int(lengths.sum())) + np.repeat(starts * BLOCK - begins, lengths)
    return places, first, len(first)
