"""A linear-chain conditional random field with two tags, for many texts at once.

The tokens of all texts stand in one row. A token's matrix holds the weight of each pair of the tag
before it and its own; at the first token of a text both rows are alike, so nothing passes between
texts. Forward and backward weights are running products of these matrices. They are taken in
blocks, then over the blocks' totals, so a text of a million words takes no loop over its words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 32


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of 2 x 2 matrices, stacked along the last axis, scaled to a sum of 1."""
    found = a[:, 0, None] * b[None, 0] + a[:, 1, None] * b[None, 1]
    return found / found.sum(axis=(0, 1))


def running_products(m: np.ndarray) -> np.ndarray:
    """The product of all matrices up to each one, scaled."""
    count = m.shape[-1]
    blocks = -(-count // BLOCK)
    padded = np.empty((2, 2, blocks * BLOCK))
    padded[..., :count] = m
    padded[..., count:] = np.eye(2)[..., None]
    steps = np.ascontiguousarray(padded.reshape(2, 2, blocks, BLOCK).transpose(0, 1, 3, 2))
    for k in range(1, BLOCK):
        steps[:, :, k] = _times(steps[:, :, k - 1], steps[:, :, k])
    if blocks > 1:
        before = running_products(steps[:, :, -1, :-1])
        steps[..., 1:] = _times(before[:, :, None], steps[..., 1:])
    return steps.transpose(0, 1, 3, 2).reshape(2, 2, -1)[..., :count]


class Chain(NamedTuple):
    """Log-weights of tag pairs (before, own) and of the first tag."""

    pairs: np.ndarray
    first: np.ndarray

    def marginals(self, odds: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of tag 1 for each token, and of each pair of tags, given every token's
        log-odds of tag 1 by itself and the places where texts start."""
        tag = np.stack([np.zeros(len(odds)), odds]) - np.maximum(odds, 0)
        weights = np.exp(self.pairs[:, :, None] + tag)
        weights[:, :, starts] = np.exp(self.first[None, :, None] + tag[:, starts])
        forward = running_products(weights)[0]
        forward = forward / forward.sum(axis=0)
        behind = running_products(weights.transpose(1, 0, 2)[..., ::-1])[..., ::-1].sum(axis=0)
        backward = np.ones((2, len(odds)))
        backward[:, :-1] = behind[:, 1:]
        both = forward * backward
        both = both / both.sum(axis=0)
        pairs = np.zeros((2, 2, len(odds)))
        pairs[..., 1:] = forward[:, None, :-1] * weights[..., 1:] * backward[None, :, 1:]
        pairs[..., starts] = 0
        return both[1], pairs / np.maximum(pairs.sum(axis=(0, 1)), 1e-300)
