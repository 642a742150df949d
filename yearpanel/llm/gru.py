"""A small gated recurrent network over words, in numpy.

It predicts the next word in two steps: a class of words, then a word of that
class. Rare words form one class of their own, within which they are told apart
by their counts only. Documents run side by side in streams; a document's state
is carried through all its windows and cleared where the next one begins.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

HIDDEN = 16
CLASS_SIZE = 64
STEPS = 16  # words that errors are sent back through
WORDS_AT_ONCE = 1 << 14  # words that are scored together

Weights = dict[str, np.ndarray]


def new_weights(counts: np.ndarray, rare: float) -> Weights:
    """Weights that begin as the plain word frequencies; ``counts`` has the common words', a multiple of the class size."""
    draw = np.random.default_rng(3)
    n, n_classes = counts.size, counts.size // CLASS_SIZE
    by_class = counts.reshape(n_classes, CLASS_SIZE)
    totals = np.append(by_class.sum(1), rare)
    small = lambda *shape: (draw.standard_normal(shape) * 0.1).astype(np.float32)
    return {
        "input": small(n + 2, 3 * HIDDEN),  # then the rare words and the start of a document
        "state": small(HIDDEN, 3 * HIDDEN) * 2,
        "class": np.zeros((HIDDEN, n_classes + 1), np.float32),
        "class_bias": np.log(totals / totals.sum()).astype(np.float32),
        "word": np.zeros((n_classes, HIDDEN, CLASS_SIZE), np.float32),
        "word_bias": np.log(by_class / by_class.sum(1, keepdims=True)).astype(np.float32),
    }


@dataclass
class Streams:
    """Documents laid end to end in parallel streams: rows are steps, columns streams."""

    before: np.ndarray  # the word before, or the start mark
    word: np.ndarray  # the word to predict, or -1 after the last document
    text: np.ndarray  # the document's number


def streams(word: np.ndarray, first: np.ndarray, start_mark: int, most: int) -> Streams:
    """Deal whole documents out to streams of nearly equal length; words of text i begin at first[i]."""
    size = np.diff(first)
    n = int(max(1, min(most, size.sum() // max(1, size.max(initial=1)))))
    heap = [(0, s) for s in range(n)]
    column, row = np.zeros(size.size, np.int64), np.zeros(size.size, np.int64)
    for i in np.argsort(-size, kind="stable"):
        row[i], column[i] = heap[0]
        heapq.heapreplace(heap, (int(row[i] + size[i]), int(column[i])))
    steps = -(-max(end for end, _ in heap) // STEPS) * STEPS
    text = np.repeat(np.arange(size.size), size)
    at = (row[text] + np.arange(word.size) - first[text], column[text])
    out = Streams(*(np.full((steps, n), fill, np.int32) for fill in (start_mark, -1, 0)))
    before = np.concatenate([[start_mark], word[:-1]])[: word.size]
    before[first[:-1][size > 0]] = start_mark
    out.before[at], out.word[at], out.text[at] = before, word, text
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(np.minimum(x, 80, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _run(w: Weights, before: np.ndarray, h: np.ndarray, start_mark: int, keep: dict[str, np.ndarray] | None) -> tuple[np.ndarray, np.ndarray]:
    """States before which each word of a window is predicted, and the last one.

    ``keep`` receives what errors are sent back through: states before each word,
    gates, new states and what they got from the old ones.
    """
    states = np.empty((*before.shape, HIDDEN), np.float32)
    inputs, starts = w["input"][before], before == start_mark
    begins = starts.any(1)
    if keep is not None:
        keep |= {k: np.empty((*before.shape, n * HIDDEN), np.float32) for k, n in (("old", 1), ("gates", 2), ("new", 1), ("pre", 1))}
    for t in range(len(before)):
        if begins[t]:
            h = np.where(starts[t][:, None], np.float32(0), h)
        from_state = h @ w["state"]
        gates = _sigmoid(inputs[t, :, : 2 * HIDDEN] + from_state[:, : 2 * HIDDEN])
        new = gates[:, :HIDDEN] * from_state[:, 2 * HIDDEN :]
        new += inputs[t, :, 2 * HIDDEN :]
        np.tanh(new, out=new)
        if keep is not None:
            keep["old"][t], keep["gates"][t], keep["new"][t], keep["pre"][t] = h, gates, new, from_state[:, 2 * HIDDEN :]
        h = np.subtract(h, new, out=states[t])
        h *= gates[:, HIDDEN:]
        h += new
    return states, h


def _softmax(x: np.ndarray, parts: list[slice]) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of each row, in place, and their sums, part by part; a product with ones adds short rows up fastest."""
    np.minimum(x, 80, out=x)
    np.exp(x, out=x)
    total, ones = np.empty(len(x), np.float32), np.ones(x.shape[1], np.float32)
    for part in parts:
        np.matmul(x[part], ones, out=total[part])
    return x, total


def _predict(w: Weights, h: np.ndarray, word: np.ndarray, grad: Weights | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural logarithm of each word's probability; with ``grad``, also adds gradients and returns the states'."""
    n_classes = len(w["word"])
    kind = np.minimum(word // CLASS_SIZE, n_classes)
    each = np.arange(word.size)
    logits = h @ w["class"]
    logits += w["class_bias"]
    chosen = logits[each, kind]
    p, total = _softmax(logits, [slice(None)])
    score, back = chosen - np.log(total), None
    if grad is not None:
        p /= total[:, None]
        p[each, kind] -= 1
        grad["class"], grad["class_bias"] = h.T @ p, p.sum(0)
        grad["word"], grad["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
        back = p @ w["class"].T
    order = np.argsort(kind.astype(np.int16), kind="stable")
    bounds = np.searchsorted(kind[order], np.arange(n_classes + 1))
    order = order[: bounds[-1]]  # rare words have no place in a class
    if not order.size:
        return score, back
    own, member, mine = h[order], word[order] % CLASS_SIZE, each[: order.size]
    parts = [(c, slice(bounds[c], bounds[c + 1])) for c in np.flatnonzero(np.diff(bounds))]
    logits = np.empty((order.size, CLASS_SIZE), np.float32)
    for c, part in parts:
        np.matmul(own[part], w["word"][c], out=logits[part])
    logits += w["word_bias"][kind[order]]
    chosen = logits[mine, member]
    p, total = _softmax(logits, [part for _, part in parts])
    score[order] += chosen - np.log(total)
    if grad is not None:
        p /= total[:, None]
        p[mine, member] -= 1
        to_state = np.empty_like(own)
        for c, part in parts:
            np.matmul(own[part].T, p[part], out=grad["word"][c])
            p[part].sum(0, out=grad["word_bias"][c])
            np.matmul(p[part], w["word"][c].T, out=to_state[part])
        back[order] += to_state
    return score, back


def log_likelihood(w: Weights, word: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each document's words, rare ones taken as their class."""
    start = len(w["input"]) - 1
    laid = streams(word, first, start, 512)
    h, out = np.zeros((laid.word.shape[1], HIDDEN), np.float32), np.zeros(first.size - 1)
    steps = max(STEPS, WORDS_AT_ONCE // laid.word.shape[1])
    for at in range(0, len(laid.word), steps):
        part = slice(at, at + steps)
        states, h = _run(w, laid.before[part], h, start, None)
        real = laid.word[part] >= 0
        if real.any():
            score, _ = _predict(w, states[real], laid.word[part][real], None)
            out += np.bincount(laid.text[part][real], score, out.size)
    return out


def train(w: Weights, word: np.ndarray, first: np.ndarray, rate: float, squares: Weights, width: int = 128) -> None:
    """One pass over documents by truncated backpropagation; changes the weights and the running ``squares``."""
    start = len(w["input"]) - 1
    laid = streams(word, first, start, width)
    h = np.zeros((laid.word.shape[1], HIDDEN), np.float32)
    for at in range(0, len(laid.word), STEPS):
        part, kept = slice(at, at + STEPS), {}
        before = laid.before[part]
        states, h = _run(w, before, h, start, kept)
        real = laid.word[part] >= 0
        n = int(real.sum())
        if not n:
            break
        grad: Weights = {}
        into = np.zeros_like(states)
        into[real] = _predict(w, states[real], laid.word[part][real], grad)[1]
        old, gates, new = kept["old"], kept["gates"], kept["new"]
        r, z, left = gates[..., :HIDDEN], gates[..., HIDDEN:], 1 - gates
        slope, reached = 1 - new * new, np.concatenate([kept["pre"], old - new], 2)  # what each gate multiplies
        grad["state"] = np.zeros_like(w["state"])
        inputs, later = np.empty((*before.shape, 3 * HIDDEN), np.float32), np.zeros_like(h)
        to_state, starts = np.empty((len(h), 3 * HIDDEN), np.float32), before == start
        begins, to_gates = starts.any(1), to_state[:, : 2 * HIDDEN]
        for t in range(len(before) - 1, -1, -1):
            d = np.add(into[t], later, out=to_gates[:, HIDDEN:])
            later = d * z[t]
            d_new = np.multiply(d, left[t, :, HIDDEN:], out=inputs[t, :, 2 * HIDDEN :])
            d_new *= slope[t]
            to_gates[:, :HIDDEN] = d_new
            to_gates *= reached[t]
            to_gates *= gates[t]
            to_gates *= left[t]
            inputs[t, :, : 2 * HIDDEN] = to_gates
            np.multiply(d_new, r[t], out=to_state[:, 2 * HIDDEN :])
            grad["state"] += old[t].T @ to_state
            later += to_state @ w["state"].T
            if begins[t]:
                later[starts[t]] = 0
        inputs = inputs.reshape(-1, 3 * HIDDEN)
        rows, which = np.unique(before, return_inverse=True)
        order = np.argsort(which.ravel(), kind="stable")
        sums = np.add.reduceat(inputs[order], np.searchsorted(which.ravel()[order], np.arange(rows.size)))
        for name, g, own in [("input", sums, rows), *((k, g, slice(None)) for k, g in grad.items())]:
            g = np.clip(g / np.float32(n), -1, 1)
            squares[name][own] += g * g
            w[name][own] -= np.float32(rate) * g / np.sqrt(squares[name][own] + 1e-10)
