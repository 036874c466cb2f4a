"""A small causal self-attention model in NumPy.

One attention layer and one feed-forward layer, both with residual links, over
windows of ids. The model gives a distribution of the next id at every place of
a window. All weights lie in one vector, so models can be averaged and stored.
"""

from __future__ import annotations

from math import prod

import numpy as np

WINDOW = 64   # ids that a window shows
HISTORY = 8   # ids at a window's start that only serve as context, but for the first window
WIDTH = 32
HIDDEN = 32


def shapes(ids: int) -> dict[str, tuple[int, ...]]:
    return {
        "embed": (ids, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
        "value": (WIDTH, WIDTH), "merge": (WIDTH, WIDTH), "widen": (WIDTH, HIDDEN), "narrow": (HIDDEN, WIDTH),
        "output": (WIDTH + 1, ids),  # its last row counts whatever the state
    }


def views(weights: np.ndarray, ids: int) -> dict[str, np.ndarray]:
    """The named parts of a weight vector, without copying."""
    out, at = {}, 0
    for name, shape in shapes(ids).items():
        size = prod(shape)
        out[name] = weights[at : at + size].reshape(shape)
        at += size
    return out


def new_weights(frequencies: np.ndarray) -> np.ndarray:
    """Weights of a model that predicts the given frequencies whatever it reads."""
    ids, rng = len(frequencies), np.random.default_rng(1)
    weights = np.concatenate([rng.normal(0, 0.1, prod(s)) for s in shapes(ids).values()]).astype(np.float32)
    parts = views(weights, ids)
    parts["output"][:] = 0
    parts["output"][-1] = np.log(frequencies / frequencies.sum())
    return weights


def window_count(places: int) -> int:
    return 1 + max(0, -(-(places - WINDOW) // (WINDOW - HISTORY)))


def windows(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over a text: (inputs, targets, scored).

    ``ids`` starts and ends with the end id; each place is asked for the id that
    follows it. Every id but the first is scored in exactly one window.
    """
    places = len(ids) - 1
    at = np.arange(window_count(places))[:, None] * (WINDOW - HISTORY) + np.arange(WINDOW)
    scored = at < places
    scored[1:, :HISTORY] = False
    at = np.minimum(at, places - 1)
    return ids[at], ids[at + 1], scored


EARLIER = np.tri(WINDOW, dtype=np.float32)
LARGEST = np.float32(60)  # of an exponent, so that its power is finite
SCALE = np.float32(WIDTH**-0.5)
BLOCK = 112  # places whose distributions are worked on together, so that they stay in the processor's cache

# The C allocator keeps freed memory up to the size of the largest array freed so
# far. Without this one, every step would get its arrays' memory from the system anew.
np.empty(1 << 24, np.uint8)


def _flat(y: np.ndarray) -> np.ndarray:
    return y.reshape(-1, y.shape[-1])


def _powers(x: np.ndarray) -> np.ndarray:
    """e to the power of x in its place, cut where it would be infinite."""
    if x.max(initial=0) > LARGEST:
        np.minimum(x, LARGEST, out=x)
    return np.exp(x, out=x)


def _told(state: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The states of the places ``at``, each with a one for the output's last row."""
    out = np.ones((len(at), WIDTH + 1), np.float32)
    out[:, :WIDTH] = _flat(state).take(at, axis=0)
    return out


def _paired(p: dict[str, np.ndarray]) -> np.ndarray:
    """Query and key only occur as a product, and so do value and merge: two
    matrices side by side do the work of four."""
    return np.concatenate([p["query"] @ p["key"].T * SCALE, p["value"] @ p["merge"]], axis=1)


def _forward(p: dict[str, np.ndarray], inputs: np.ndarray, paired: np.ndarray) -> tuple[np.ndarray, ...]:
    """The layers' values. Attention stays unscaled; ``share`` scales its sums."""
    x = p["embed"].take(inputs, axis=0)
    x += p["place"]
    both = x @ paired
    a = _powers(both[..., :WIDTH] @ x.transpose(0, 2, 1))
    a *= EARLIER
    share = 1 / (a @ np.ones((WINDOW, 1), np.float32))
    c = a @ both[..., WIDTH:]
    c *= share
    h = x + c
    r = h @ p["widen"]
    np.maximum(r, 0, out=r)
    state = r @ p["narrow"]
    state += h
    return x, both, a, share, c, h, r, state


def log_likelihood(weights: np.ndarray, ids: int, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> np.ndarray:
    """The natural logarithm of each scored target's probability, in order."""
    p = views(weights, ids)
    at = np.flatnonzero(scored)
    state, targets = _told(_forward(p, inputs, _paired(p))[-1], at), targets.take(at)
    found, ones, rows = np.empty(len(at), np.float32), np.ones(ids, np.float32), np.arange(BLOCK)
    for i in range(0, len(at), BLOCK):
        part = slice(i, i + BLOCK)
        powers = _powers(state[part] @ p["output"])
        np.divide(powers[rows[: len(powers)], targets[part]], powers @ ones, out=found[part])
    return np.log(found)


def gradient(weights: np.ndarray, ids: int, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> np.ndarray:
    """The gradient of the mean negative log-likelihood of the scored targets."""
    p, out = views(weights, ids), np.zeros_like(weights)
    g, paired = views(out, ids), _paired(p)
    x, both, a, share, c, h, r, state = _forward(p, inputs, paired)

    at = np.flatnonzero(scored)
    state, targets = _told(state, at), targets.take(at)
    ones, rows = np.ones(ids, np.float32), np.arange(BLOCK)
    told, to_state = np.empty((len(at), WIDTH), np.float32), np.ascontiguousarray(p["output"][:WIDTH].T)
    output = np.zeros((ids, WIDTH + 1), np.float32)
    for i in range(0, len(at), BLOCK):
        part = slice(i, i + BLOCK)
        d = _powers(state[part] @ p["output"])
        total = d @ ones
        d[rows[: len(d)], targets[part]] -= total
        # The narrow factors are scaled, not the wide distributions.
        scale = (1 / (total * np.float32(len(at))))[:, None]
        output += d.T @ (state[part] * scale)
        np.multiply(d @ to_state, scale, out=told[part])
    g["output"][:] = output.T

    ds = np.zeros_like(x)
    _flat(ds)[at] = told
    g["narrow"][:] = _flat(r).T @ _flat(ds)
    dr = ds @ p["narrow"].T
    dr *= r > 0
    g["widen"][:] = _flat(h).T @ _flat(dr)
    dh = dr @ p["widen"].T
    dh += ds

    dc, d_both = dh * share, np.empty_like(both)
    np.matmul(a.transpose(0, 2, 1), dc, out=d_both[..., WIDTH:])
    da = dc @ both[..., WIDTH:].transpose(0, 2, 1)
    da -= np.einsum("...i,...i->...", dc, c)[..., None]
    da *= a
    np.matmul(da, x, out=d_both[..., :WIDTH])
    d_paired = _flat(x).T @ _flat(d_both)
    asked, passed = d_paired[:, :WIDTH] * SCALE, d_paired[:, WIDTH:]
    g["query"][:], g["key"][:] = asked @ p["key"], asked.T @ p["query"]
    g["value"][:], g["merge"][:] = passed @ p["merge"].T, p["value"].T @ passed

    dx = d_both @ paired.T
    dx += da.transpose(0, 2, 1) @ both[..., :WIDTH]
    dx += dh
    g["place"][:] = dx.sum(axis=0)
    met = inputs.ravel().astype(np.min_scalar_type(ids))  # short numbers are sorted faster
    order = np.argsort(met, kind="stable")
    met = met[order]
    first = np.concatenate([[0], np.flatnonzero(met[1:] != met[:-1]) + 1])
    g["embed"][met[first]] = np.add.reduceat(_flat(dx).take(order, axis=0), first)
    return out


class Trainer:
    """Adam steps from given weights."""

    RATE, KEEP_MEAN, KEEP_SQUARE = 0.01, 0.9, 0.99

    def __init__(self, weights: np.ndarray, ids: int):
        self.weights, self.ids, self.steps = weights.copy(), ids, 0
        self.mean, self.square = np.zeros_like(weights), np.zeros_like(weights)

    def step(self, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> None:
        g = gradient(self.weights, self.ids, inputs, targets, scored)
        self.steps += 1
        self.mean += (1 - self.KEEP_MEAN) * (g - self.mean)
        self.square += (1 - self.KEEP_SQUARE) * (g * g - self.square)
        mean = self.mean / (1 - self.KEEP_MEAN**self.steps)
        square = self.square / (1 - self.KEEP_SQUARE**self.steps)
        self.weights -= np.float32(self.RATE) * mean / (np.sqrt(square) + np.float32(1e-8))
