"""A small causal self-attention model over subword ids, in numpy.

Texts are sequences of words, and a word is seen by its first and its last
subword. They are cut into blocks of ``BLOCK`` words. The window of a block is
the block before it and the block itself: each of its words is predicted once,
from all earlier words of the window. The model gives the first subword in two
steps, its class and then the id within the class, so that no step looks at
the whole vocabulary.
"""

from __future__ import annotations

import numpy as np

BLOCK = 16
WIDTH = 16
CLASSES = 32
MEMBERS = 32
IDS = CLASSES * MEMBERS

Weights = dict[str, np.ndarray]

SHAPES = {
    "first": (IDS, WIDTH), "last": (IDS, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "distance": (2 * BLOCK,),
    "mix": (2 * WIDTH, WIDTH), "mix_bias": (WIDTH,), "class": (WIDTH, CLASSES), "class_after": (IDS, CLASSES),
    "member": (CLASSES, WIDTH, MEMBERS), "member_after": (CLASSES, CLASSES, MEMBERS)}

_LATER = np.arange(2 * BLOCK)[None, :] > np.arange(BLOCK)[:, None] + BLOCK
_APART = np.where(_LATER, 0, np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)[None, :])
_HIDDEN = np.float32(-1e4)


def initial(pairs: np.ndarray) -> tuple[np.ndarray, Weights]:
    """The place of each id among the classes, and first weights, from how often each id follows each other one.

    Ids that follow the same ids are put into the same class. ``pairs`` is a matrix of ``IDS`` by ``IDS`` counts.
    """
    pairs = pairs + 0.01 * np.outer(pairs.sum(1) + 1, pairs.sum(0) + 1) / (pairs.sum() + IDS)
    left, size, right = np.linalg.svd(pairs / np.sqrt(np.outer(pairs.sum(1), pairs.sum(0))), full_matrices=False)
    after = right[1:WIDTH + 1].T * size[1:WIDTH + 1]
    order = np.arange(IDS)
    for step in range(CLASSES.bit_length() - 1):
        order = np.concatenate([g[np.argsort(after[g, step], kind="stable")] for g in order.reshape(2 ** step, -1)])
    place = np.empty(IDS, np.int32)
    place[order] = np.arange(IDS)
    pairs = pairs[order][:, order].reshape(IDS, CLASSES, MEMBERS)
    rng = np.random.default_rng(0)
    weights = {name: (rng.normal(size=shape) / np.sqrt(WIDTH)).astype(np.float32) for name, shape in SHAPES.items()}
    for name in ("distance", "mix_bias", "class", "member"):
        weights[name][:] = 0
    embed = left[:, 1:WIDTH + 1] * size[1:WIDTH + 1]
    weights["first"] = (embed / (embed.std(0) + 1e-9))[order].clip(-3, 3).astype(np.float32)
    by_class = pairs.sum(2)
    weights["class_after"] = np.log(by_class / by_class.sum(1, keepdims=True)).astype(np.float32)
    within = pairs.reshape(CLASSES, MEMBERS, CLASSES, MEMBERS).sum(1)
    weights["member_after"] = np.log(within / within.sum(2, keepdims=True)).transpose(1, 0, 2).astype(np.float32).copy()
    return place, weights


def unpacked(flat: np.ndarray) -> Weights:
    """Views of the single weights, which stand end to end in ``flat``."""
    ends = np.cumsum([0, *(int(np.prod(shape)) for shape in SHAPES.values())])
    return {name: flat[a:b].reshape(shape) for (name, shape), a, b in zip(SHAPES.items(), ends[:-1], ends[1:])}


def blocks(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the texts stands in their blocks, and which blocks begin a text.

    Text ``n`` has the words from ``ends[n]`` to ``ends[n + 1]``, at least one. Every text begins a block.
    """
    sizes = np.diff(ends)
    count = -(-sizes // BLOCK)
    begin = np.cumsum(count) - count
    starts = np.zeros(int(count.sum()), bool)
    starts[begin] = True
    return np.repeat(begin * BLOCK - ends[:-1], sizes) + np.arange(ends[-1]), starts


def _exp_shares(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``x``, changed in place to its exponentials, and their sum along the last axis. No entry may be large."""
    np.exp(x, out=x)
    return x, x @ np.ones(x.shape[-1], x.dtype)


def _share_of(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Of each row of ``x``, changed in place, the share of the entry ``at``. No entry may be large, as none is behind a tanh."""
    x, total = _exp_shares(x)
    return x[np.arange(len(at)), at] / total


def _missed(x: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The slope in the logits ``x``, changed in place, of the mean logarithm of the shares of ``right``."""
    x, total = _exp_shares(x)
    x *= (np.float32(-1 / len(right)) / total)[:, None]
    x[np.arange(len(right)), right] += np.float32(1 / len(right))
    return x


def _window(x: np.ndarray) -> np.ndarray:
    """Each block of the positions ``x`` after the block before it, as a view; before the first there are zeros."""
    padded = np.concatenate([np.zeros((BLOCK, x.shape[1]), x.dtype), x])
    row, item = padded.strides
    return np.lib.stride_tricks.as_strided(padded, (len(x) // BLOCK, 2 * BLOCK, x.shape[1]), (BLOCK * row, row, item), writeable=False)


def _attend(w: Weights, first: np.ndarray, last: np.ndarray, starts: np.ndarray) -> tuple:
    """What each position makes of its window. The first block of a batch sees no block before it."""
    x = w["first"].take(first.ravel(), 0)
    x += w["last"].take(last.ravel(), 0)
    asked = x @ np.concatenate([w["query"], w["key"], w["value"]], 1)
    window = _window(asked[:, WIDTH:])
    q, k, v = asked.reshape(-1, BLOCK, 3 * WIDTH)[..., :WIDTH], window[..., :WIDTH], window[..., WIDTH:]
    share = q @ k.transpose(0, 2, 1)
    share += np.where(_LATER, _HIDDEN, w["distance"][_APART])
    share[starts, :, :BLOCK] = _HIDDEN
    share[0, :, :BLOCK] = _HIDDEN
    flat = share.reshape(-1, 2 * BLOCK)
    flat -= flat.T.copy().max(0)[:, None]  # much faster than along short rows
    flat /= _exp_shares(flat)[1][:, None]
    both = np.concatenate([x, (share @ v).reshape(-1, WIDTH)], 1)
    return x, q, k, v, share, both, np.tanh(both @ w["mix"] + w["mix_bias"])


def _by_class(cls: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that brings the members of each class together, and where each class then stands."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(cls, minlength=CLASSES))]).tolist()
    return np.argsort(cls.astype(np.uint8), kind="stable"), [(c, slice(ends[c], ends[c + 1])) for c in range(CLASSES) if ends[c + 1] > ends[c]]


def _member_inputs(hidden: np.ndarray, seen: np.ndarray, order: np.ndarray) -> np.ndarray:
    """In this order, what the members of a class are told from: the hidden values, and a one at the class of the subword seen."""
    given = np.zeros((len(order), WIDTH + CLASSES), hidden.dtype)
    given[:, :WIDTH] = hidden.take(order, 0)
    given[np.arange(len(order)), WIDTH + (seen // MEMBERS)[order]] = 1
    return given


def _member_logits(members: np.ndarray, given: np.ndarray, classes: list[tuple[int, slice]]) -> np.ndarray:
    """For each row, ordered by class, the logits of the members of its class."""
    logits = np.empty((len(given), MEMBERS), given.dtype)
    for c, rows in classes:
        np.matmul(given[rows], members[c], out=logits[rows])
    return logits


def shares(w: Weights, first: np.ndarray, last: np.ndarray, starts: np.ndarray, at: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The probability of each of ``ids`` at the positions ``at``, in rising order.

    ``first`` and ``last`` are the subwords seen at each position of the blocks, those of the word before.
    """
    hidden, seen = _attend(w, first, last, starts)[-1].take(at, 0), first.ravel()[at]
    cls, member = np.divmod(ids, MEMBERS)
    found = _share_of(hidden @ w["class"] + w["class_after"].take(seen, 0), cls)
    order, classes = _by_class(cls)
    members = np.concatenate([w["member"], w["member_after"]], 1)
    found[order] *= _share_of(_member_logits(members, _member_inputs(hidden, seen, order), classes), member[order])
    return found


def gradient(w: Weights, first: np.ndarray, last: np.ndarray, starts: np.ndarray, at: np.ndarray, ids: np.ndarray) -> Weights:
    """The slope of the mean logarithm of ``shares`` in each weight."""
    x, q, k, v, share, both, everywhere = _attend(w, first, last, starts)
    hidden, seen = everywhere.take(at, 0), first.ravel()[at]
    cls, member = np.divmod(ids, MEMBERS)
    g = {}

    up = _missed(hidden @ w["class"] + w["class_after"].take(seen, 0), cls)
    g["class"] = hidden.T @ up
    up_class, slope = np.zeros((len(x), CLASSES), up.dtype), up @ w["class"].T
    up_class[at] = up
    order, classes = _by_class(cls)
    members, given = np.concatenate([w["member"], w["member_after"]], 1), _member_inputs(hidden, seen, order)
    up = _missed(_member_logits(members, given, classes), member[order])
    told, back, turned = np.zeros_like(members), np.empty((len(order), WIDTH), hidden.dtype), w["member"].transpose(0, 2, 1).copy()
    for c, rows in classes:
        np.matmul(given[rows].T, up[rows], out=told[c])
        np.matmul(up[rows], turned[c], out=back[rows])
    g["member"], g["member_after"] = told[:, :WIDTH], told[:, WIDTH:]
    slope[order] += back

    down = np.zeros_like(everywhere)
    down[at] = slope
    down *= 1 - everywhere ** 2
    g["mix"], g["mix_bias"] = both.T @ down, np.ones(len(down), down.dtype) @ down
    d_x, d_out = down @ w["mix"][:WIDTH].T, down @ w["mix"][WIDTH:].T
    out = d_out.reshape(-1, BLOCK, WIDTH)
    d_score = out @ v.transpose(0, 2, 1)
    d_score -= ((d_out * both[:, WIDTH:]) @ np.ones(WIDTH, down.dtype)).reshape(-1, BLOCK, 1)
    d_score *= share
    by_place = np.ones(len(d_score), down.dtype) @ d_score.reshape(len(d_score), -1)
    g["distance"] = np.bincount(_APART.ravel(), np.where(_LATER.ravel(), 0, by_place), 2 * BLOCK).astype(np.float32)
    for name, d in (("query", d_score @ k), ("key", _back(d_score.transpose(0, 2, 1) @ q)), ("value", _back(share.transpose(0, 2, 1) @ out))):
        d = d.reshape(-1, WIDTH)
        g[name] = x.T @ d
        d_x += d @ w[name].T
    by_first = _sum_rows(first.ravel(), np.concatenate([d_x, up_class], 1))
    g["first"], g["class_after"], g["last"] = by_first[:, :WIDTH], by_first[:, WIDTH:], _sum_rows(last.ravel(), d_x)
    return g


def _back(d: np.ndarray) -> np.ndarray:
    """The slopes of the blocks from those of ``_window``."""
    out = d[:, BLOCK:].copy()
    out[:-1] += d[1:, :BLOCK]
    return out


def _sum_rows(at: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each id, the sum of the ``rows`` whose ``at`` it is."""
    total = np.zeros((IDS, rows.shape[1]), np.float32)
    order = np.argsort(at.astype(np.uint16), kind="stable")
    ordered = at[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    total[ordered[first]] = np.add.reduceat(rows.take(order, 0), first, axis=0)
    return total


class Adam:
    """Steps towards higher likelihood, each weight at its own pace."""

    def __init__(self, weights: Weights, rate: float):
        self.flat = np.concatenate([weights[name].ravel() for name in SHAPES])
        self.weights = unpacked(self.flat)
        self.rate, self.steps = rate, 0
        self.mean, self.square, self.slope, self.spare = np.zeros((4, len(self.flat)), self.flat.dtype)

    def step(self, slope: Weights) -> None:
        self.steps += 1
        pace = np.float32(self.rate * np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps))
        g, spare = self.slope, self.spare
        np.concatenate([slope[name].ravel() for name in SHAPES], out=g)
        self.mean *= np.float32(0.9)  # ten times the mean slope, and below a hundred times that of its square
        self.mean += g
        self.square *= np.float32(0.99)
        g *= g
        self.square += g
        np.sqrt(self.square, out=spare)
        spare += np.float32(1e-6)
        np.divide(self.mean, spare, out=spare)
        spare *= pace
        self.flat += spare
