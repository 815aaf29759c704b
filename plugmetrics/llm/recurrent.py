"""A gated recurrent language model in numpy with a class-factored output.

The output first chooses a class of words and then, for classes of frequent
words, the word inside it; rarer words end at their class. The model is trained
by truncated backpropagation through time and scores texts of any length in
windows, carrying its state from one to the next.
"""

from __future__ import annotations

import numpy as np

#: Frequent words, and words of a class.
WORDS, CLASS_WORDS = 4096, 64
WORD_CLASSES, RARE_CLASSES = WORDS // CLASS_WORDS, 16
#: Symbols: frequent words, rare classes, then the end of a text, which also starts one.
END = WORDS + RARE_CLASSES
SYMBOLS, CLASSES = END + 1, WORD_CLASSES + RARE_CLASSES + 1
HIDDEN = 32


def class_of(symbols: np.ndarray) -> np.ndarray:
    return np.where(symbols < WORDS, symbols // CLASS_WORDS, symbols - WORDS + WORD_CLASSES)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


def new_model(counts: np.ndarray, seed: int = 5) -> dict[str, np.ndarray]:
    """Weights that start at the symbols' frequencies."""
    random = np.random.default_rng(seed)
    by_class = np.bincount(class_of(np.arange(SYMBOLS)), weights=counts + 0.5, minlength=CLASSES)
    words = np.log(counts[:WORDS].reshape(WORD_CLASSES, CLASS_WORDS) + 0.5)
    model = {
        "inputs": random.normal(0, 0.1, (SYMBOLS, 3 * HIDDEN)),
        "state": random.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)),
        "class": np.zeros((HIDDEN, CLASSES)),
        "class_bias": np.log(by_class / by_class.sum()),
        "word": np.zeros((WORD_CLASSES, HIDDEN, CLASS_WORDS)),
        "word_bias": words - np.log(np.exp(words).sum(axis=1, keepdims=True)),
    }
    return {name: value.astype(np.float32) for name, value in model.items()}


def _step(model: dict, symbols: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    x, u = model["inputs"][symbols], h @ model["state"]
    gates = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
    z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
    n = np.tanh(x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
    return n + z * (h - n), z, r, n, u[:, 2 * HIDDEN :]


def log_likelihoods(model: dict, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural logarithm of each target symbol's probability after its state."""
    own = class_of(targets)
    found = _log_softmax(states @ model["class"] + model["class_bias"])[np.arange(len(own)), own]
    order = np.argsort(own, kind="stable")
    cuts = np.searchsorted(own[order], np.arange(WORD_CLASSES + 1))
    for k in np.flatnonzero(np.diff(cuts)):
        rows = order[cuts[k] : cuts[k + 1]]
        inside = _log_softmax(states[rows] @ model["word"][k] + model["word_bias"][k])
        found[rows] += inside[np.arange(len(rows)), targets[rows] % CLASS_WORDS]
    return found


def score_texts(model: dict, symbols: np.ndarray, borders: np.ndarray, columns: int = 1024, window: int = 32) -> np.ndarray:
    """Log-likelihood of every whole text; each text's symbols end with ``END``."""
    lengths = np.diff(borders)
    totals = np.zeros(len(lengths))
    longest_first = np.argsort(-lengths, kind="stable")
    for i in range(0, len(lengths), columns):
        rows = longest_first[i : i + columns]
        own, start = lengths[rows], borders[rows]
        h, before = np.zeros((len(rows), HIDDEN), np.float32), np.full(len(rows), END)
        for first in range(0, int(own[0]) if len(own) else 0, window):
            states, targets, places = [], [], []
            for t in range(first, min(first + window, int(own[0]))):
                active = int(np.searchsorted(-own, -t, "left"))  # texts longer than t come first
                h = _step(model, before[:active], h[:active])[0]
                before = symbols[start[:active] + t].astype(np.int64)
                states.append(h)
                targets.append(before)
                places.append(rows[:active])
            found = log_likelihoods(model, np.concatenate(states), np.concatenate(targets))
            totals += np.bincount(np.concatenate(places), weights=found, minlength=len(totals))
    return totals


def train(
    texts: list[np.ndarray], counts: np.ndarray, updates: int = 700, streams: int = 96, window: int = 20, rate: float = 0.01
) -> dict[str, np.ndarray]:
    """Truncated backpropagation over texts laid end to end in parallel streams, with Adam steps."""
    model = new_model(counts)
    if not texts:
        return model
    line = np.concatenate(texts)
    line = np.tile(line, -(-streams * (window + 1) // len(line)))
    length = len(line) // streams
    grid = line[: length * streams].reshape(streams, length)
    steps = Adam(model)
    h, at = np.zeros((streams, HIDDEN), np.float32), 0
    for update in range(1, updates + 1):
        if at + window + 1 > length:
            h, at = np.zeros_like(h), 0
        gradients, h = _gradients(model, grid[:, at : at + window + 1], h)
        at += window
        steps.take(gradients, rate * min(1.0, update / 20) * (1 - 0.9 * update / updates))
    return model


class Adam:
    """Adam steps that change the weights of ``model`` in place."""

    def __init__(self, model: dict[str, np.ndarray]) -> None:
        self.model, self.taken = model, 0
        self.moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in model.items()}

    def take(self, gradients: dict[str, np.ndarray], step: float) -> None:
        self.taken += 1
        for name, gradient in gradients.items():
            first, second = self.moments[name]
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            fit = step * (first / (1 - 0.9**self.taken)) / (np.sqrt(second / (1 - 0.99**self.taken)) + 1e-6)
            self.model[name] -= fit.astype(np.float32)


def learn_once(steps: Adam, line: np.ndarray, streams: int = 512, window: int = 20, rate: float = 0.002) -> int:
    """Train on every symbol of ``line``, texts laid end to end, in one pass over parallel streams; returns their number."""
    symbols = len(line)
    streams = max(1, min(streams, len(line) // (window + 1)))
    # The first stream starts with the end of a text; each other one with the last symbol of the stream before it.
    length = -(-len(line) // streams)
    line = np.append(END, np.resize(line, streams * length))
    grid = np.stack([line[i * length : (i + 1) * length + 1] for i in range(streams)])
    h = np.zeros((streams, HIDDEN), np.float32)
    for at in range(0, length, window):
        gradients, h = _gradients(steps.model, grid[:, at : at + window + 1], h)
        steps.take(gradients, rate * min(1.0, (steps.taken + 1) / 20))
    return symbols


def _gradients(model: dict, grid: np.ndarray, h: np.ndarray) -> tuple[dict, np.ndarray]:
    """Mean gradients of one window, and the state that the next one starts with."""
    steps, streams = grid.shape[1] - 1, len(grid)
    trace = []
    for t in range(steps):
        h = np.where((grid[:, t] == END)[:, None], np.float32(0), h)  # a new text starts afresh
        new, *parts = _step(model, grid[:, t], h)
        trace.append((h, *parts))
        h = new
        trace[-1] += (new,)
    states = np.concatenate([step[-1] for step in trace])
    targets = grid[:, 1:].T.ravel()
    own = class_of(targets)
    gradients = {name: np.zeros_like(value) for name, value in model.items()}
    scale = np.float32(1 / len(targets))
    error = np.exp(_log_softmax(states @ model["class"] + model["class_bias"]))
    error[np.arange(len(own)), own] -= 1
    error *= scale
    gradients["class"], gradients["class_bias"] = states.T @ error, error.sum(axis=0)
    back = error @ model["class"].T
    for k in np.unique(own[own < WORD_CLASSES]):
        rows = np.flatnonzero(own == k)
        error = np.exp(_log_softmax(states[rows] @ model["word"][k] + model["word_bias"][k]))
        error[np.arange(len(rows)), targets[rows] % CLASS_WORDS] -= 1
        error *= scale
        gradients["word"][k], gradients["word_bias"][k] = states[rows].T @ error, error.sum(axis=0)
        back[rows] += error @ model["word"][k].T
    later = np.zeros((streams, HIDDEN), np.float32)
    inputs = np.empty((steps, streams, 3 * HIDDEN), np.float32)
    for t in reversed(range(steps)):
        before, z, r, n, u, _ = trace[t]
        d = later + back[t * streams : (t + 1) * streams]
        dn = d * (1 - z) * (1 - n**2)
        dz, dr = d * (before - n) * z * (1 - z), dn * u * r * (1 - r)
        du = np.concatenate([dz, dr, dn * r], axis=1)
        inputs[t] = np.concatenate([dz, dr, dn], axis=1)
        gradients["state"] += before.T @ du
        later = np.where((grid[:, t] == END)[:, None], np.float32(0), d * z + du @ model["state"].T)
    read = grid[:, :-1].T.ravel()
    order = np.argsort(read, kind="stable")
    symbols, first = np.unique(read[order], return_index=True)
    gradients["inputs"][symbols] = np.add.reduceat(inputs.reshape(-1, 3 * HIDDEN)[order], first)
    size = np.sqrt(sum(float((gradient**2).sum()) for gradient in gradients.values()))
    return {name: gradient / max(1.0, size) for name, gradient in gradients.items()}, h
