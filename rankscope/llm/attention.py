"""A small causal self-attention model in numpy, over sequences of subword ids.

One attention layer and one feed-forward layer, each with a residual connection, predict the
next id from those before it in a window of `WINDOW` ids. For scoring, windows overlap by half.
The first one of a text scores all its ids, each later one its second half, so every id is scored
once and, past the first, from at least half a window of context.
"""

from __future__ import annotations

import numpy as np

WINDOW = 32
STEP = WINDOW // 2
WIDTH = 32
BATCH = 128  # windows for one training step

# Windows worked on together, few enough for their arrays to stay in the processor's cache.
AT_ONCE = 32

Weights = dict[str, np.ndarray]


def shapes(ids: int) -> dict[str, tuple[int, ...]]:
    return {"embed": (ids, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH),
            "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "join": (WIDTH, WIDTH),
            "widen": (WIDTH, 2 * WIDTH), "lift": (2 * WIDTH,), "narrow": (2 * WIDTH, WIDTH),
            "output": (WIDTH, ids), "prior": (ids,)}


def start_weights(shares: np.ndarray) -> Weights:
    """Small random weights; without them the model predicts `shares`."""
    draw = np.random.default_rng(3)
    weights = {name: (draw.standard_normal(shape) / WIDTH ** 0.5 / 2).astype(np.float32)
               for name, shape in shapes(len(shares)).items()}
    weights["output"] *= 0.1
    weights["prior"] = np.log(np.maximum(shares, 1e-9)).astype(np.float32)
    return weights


def flatten(weights: Weights) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def unflatten(values: np.ndarray, ids: int) -> Weights:
    found, at = {}, 0
    for name, shape in shapes(ids).items():
        size = int(np.prod(shape))
        found[name] = values[at:at + size].reshape(shape).astype(np.float32, copy=False)
        at += size
    return found


EARLIER = np.tril(np.ones((WINDOW, WINDOW), dtype=np.float32))
SCALE = np.float32(WIDTH ** -0.5)
SAFE = 60  # exp() of a number this far from 0 neither overflows nor vanishes, nor does a line's sum


def reuse_memory() -> None:
    """Let arrays take memory that earlier ones gave back. The C library returns large arrays to
    the system, and fetching their pages anew takes as long as the work on them; once an array of
    this size was freed, it keeps smaller ones."""
    np.empty(8 << 20, dtype=np.uint8)


def raised(x: np.ndarray, allowed: np.ndarray | None = None) -> np.ndarray:
    """exp(x) in place, but for a factor common to each line, and 0 where not allowed."""
    if not (x.max() < SAFE and x.min() > -SAFE):
        if allowed is not None:
            x -= 1e9 * (1 - allowed)
        x -= x.max(axis=-1, keepdims=True)
    np.exp(x, out=x)
    if allowed is not None:
        x *= allowed
    return x


def line_sums(x: np.ndarray) -> np.ndarray:
    return (x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], dtype=x.dtype)).reshape(*x.shape[:-1], 1)


def forward(w: Weights, inputs: np.ndarray, first: int = 0) -> tuple[np.ndarray, tuple]:
    """Hidden state at the places of every window from `first` on, and what the backward pass
    needs. Earlier places only give context."""
    x = w["embed"].take(inputs, axis=0)
    x += w["place"]
    k, v = x @ w["key"], x @ w["value"]
    x = x[:, first:] if first else x
    q = x @ (w["query"] * SCALE)
    a = raised(q @ k.transpose(0, 2, 1), EARLIER[first:])
    a *= 1 / line_sums(a)
    c = a @ v
    h = c @ w["join"]
    h += x
    z = h @ w["widen"]
    z += w["lift"]
    np.maximum(z, 0, out=z)
    g = z @ w["narrow"]
    g += h
    return g, (x, q, k, v, a, c, h, z)


def chances(w: Weights, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unnormalised chance of every id after each state, and their sum."""
    logits = states @ w["output"]
    logits += w["prior"]
    raised(logits)
    return logits, line_sums(logits)


def log_chance(w: Weights, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log of the chance of the target after each state."""
    every, total = chances(w, states)
    found = np.take_along_axis(every, targets[..., None], -1)
    return np.log(np.maximum(found, np.float32(1e-37)) / total)[..., 0]


def slopes(w: Weights, rows: np.ndarray) -> Weights:
    """Gradient of the mean loss over windows of `WINDOW + 1` ids; -1 marks what lies past the
    end of a text."""
    inputs, targets = np.maximum(rows[:, :-1], 0), np.maximum(rows[:, 1:], 0)
    shares = ((rows[:, 1:] >= 0) / max((rows[:, 1:] >= 0).sum(), 1))[..., None].astype(np.float32)
    total = None
    for at in range(0, len(rows), AT_ONCE):
        part = slice(at, at + AT_ONCE)
        found = _slopes(w, inputs[part], targets[part], shares[part])
        total = found if total is None else {name: total[name] + found[name] for name in total}
    return total


def _slopes(w: Weights, inputs: np.ndarray, targets: np.ndarray, shares: np.ndarray) -> Weights:
    """Gradient of the loss, each place weighing its share."""
    g, (x, q, k, v, a, c, h, z) = forward(w, inputs)
    d_logits, total = chances(w, g)
    d_logits *= shares / total
    line = np.arange(0, d_logits.size, d_logits.shape[-1])
    d_logits.reshape(-1)[line + targets.ravel()] -= shares.ravel()
    ones = np.ones(inputs.size, dtype=np.float32)

    def lines(values: np.ndarray) -> np.ndarray:
        return values.reshape(-1, values.shape[-1])

    x, c, h, z, g, d_logits = map(lines, (x, c, h, z, g, d_logits))
    d_g = d_logits @ w["output"].T
    output, prior = g.T @ d_logits, ones @ d_logits
    d_z = d_g @ w["narrow"].T
    d_z *= z > 0
    d_h = d_z @ w["widen"].T
    d_h += d_g
    d_c = d_h @ w["join"].T
    # The sum over a line of d_a * a is that of d_c * c, which is shorter.
    even = np.einsum("ij,ij->i", d_c, c).reshape(*inputs.shape, 1)
    d_c = d_c.reshape(v.shape)
    d_a = d_c @ v.transpose(0, 2, 1)
    d_a -= even
    d_a *= a
    d_qkv = np.concatenate([d_a @ k, d_a.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ d_c], axis=2)
    d_qkv = lines(d_qkv)
    d_x = d_qkv @ np.concatenate([w["query"] * SCALE, w["key"], w["value"]], axis=1).T
    d_x += d_h
    marks = d_logits  # no longer needed
    marks[:] = 0
    marks.reshape(-1)[line + inputs.ravel()] = 1
    query, key, value = np.split(x.T @ d_qkv, 3, axis=1)
    return {"embed": marks.T @ d_x, "place": d_x.reshape(v.shape).sum(axis=0), "query": query * SCALE,
            "key": key, "value": value, "join": c.T @ d_h, "widen": h.T @ d_z, "lift": ones @ d_z,
            "narrow": z.T @ d_g, "output": output, "prior": prior}


def train(w: Weights, windows: np.ndarray, least_steps: int, rate: float, seed: int) -> Weights:
    """Adam over windows of `WINDOW + 1` ids, in passes until `least_steps` are done. An id of
    -1 marks the end of a shorter window."""
    reuse_memory()
    ids, values = len(w["prior"]), flatten(w)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    draw, step = np.random.default_rng(seed), 0
    while step < least_steps:
        order = draw.permutation(len(windows))
        for first in range(0, len(order), BATCH):
            rows = windows[order[first:first + BATCH]].astype(np.int64)
            step += 1
            slope = flatten(slopes(unflatten(values, ids), rows))
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            values -= rate * (mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8))
    return unflatten(values, ids)


def cut_windows(ids: np.ndarray, bounds: np.ndarray, begin: int,
                step: int = STEP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over the texts ids[bounds[i]:bounds[i + 1]], one every `step` ids.

    Returns the windows (the id before each place first, `begin` at the start of a text, -1
    past the end), the text of each one, and whether it is the text's first.
    """
    sizes = np.diff(bounds)
    counts = np.where(sizes > 0, 1 + np.maximum(-(-(sizes - WINDOW) // step), 0), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
    place = start[:, None] + np.arange(-1, WINDOW)
    inside = place < sizes[text][:, None]
    found = ids[np.where(inside, bounds[text][:, None] + place, 0)].astype(np.int64)
    found[~inside] = -1
    found[start == 0, 0] = begin
    return found, text, start == 0


def score_texts(w: Weights, ids: np.ndarray, bounds: np.ndarray, begin: int) -> np.ndarray:
    """Natural log of the chance of each text's whole sequence of ids."""
    reuse_memory()
    windows, text, first = cut_windows(ids, bounds, begin)
    scores = np.zeros(len(bounds) - 1)
    for begins, rows in ((0, np.flatnonzero(first)), (STEP, np.flatnonzero(~first))):
        for at in range(0, len(rows), AT_ONCE):
            part = rows[at:at + AT_ONCE]
            targets = windows[part, 1 + begins:]
            states, _ = forward(w, np.maximum(windows[part, :-1], 0), begins)
            logs = log_chance(w, states, np.maximum(targets, 0)) * (targets >= 0)
            scores += np.bincount(text[part], logs.sum(axis=1, dtype=np.float64), len(scores))
    return scores
