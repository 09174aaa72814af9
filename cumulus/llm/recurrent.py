"""A gated recurrent network over word classes, in numpy.

It predicts the class of the next word of many texts at once.  Class 0 is the
end of a text; its state starts from zero after every end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN = 32
#: Words over which an error is carried back.
WINDOW = 20

Params = dict[str, np.ndarray]


def initial(frequencies: np.ndarray, seed: int = 0) -> Params:
    """Parameters that at first predict the classes' overall frequencies."""
    rng, n = np.random.RandomState(seed), len(frequencies)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    share = (frequencies + 1) / (frequencies.sum() + n)
    return {"word": draw(n, 3 * HIDDEN), "state": draw(HIDDEN, 3 * HIDDEN), "out": 0.1 * draw(HIDDEN, n), "bias": np.log(share).astype(np.float32)}


def _step(p: Params, classes: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    x, a = p["word"][classes], h @ p["state"]
    gates = 0.5 + 0.5 * np.tanh(0.5 * (x[:, : 2 * HIDDEN] + a[:, : 2 * HIDDEN]))
    z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(x[:, 2 * HIDDEN :] + r * a[:, 2 * HIDDEN :])
    return new + z * (h - new), z, r, new, a[:, 2 * HIDDEN :]


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _gradients(p: Params, given: np.ndarray, wanted: np.ndarray, h: np.ndarray) -> tuple[Params, np.ndarray]:
    """Gradients of the mean loss over one window (steps by texts), and the state after it."""
    steps, kept, states = [], [], []
    for classes in given:
        h = h * (classes != 0)[:, None]
        steps.append((h, classes))
        h, *inner = _step(p, classes, h)
        kept.append(inner)
        states.append(h)
    every = np.concatenate(states)
    error = np.exp(_log_softmax(every @ p["out"] + p["bias"]))
    error[np.arange(len(error)), wanted.ravel()] -= 1
    error /= len(error)
    g = {"out": every.T @ error, "bias": error.sum(axis=0), "state": np.zeros_like(p["state"])}
    back = (error @ p["out"].T).reshape(len(given), -1, HIDDEN)
    dh = np.zeros_like(h)
    inputs = np.empty((len(every), 3 * HIDDEN), np.float32)
    for t in range(len(given) - 1, -1, -1):
        (before, classes), (z, r, new, a) = steps[t], kept[t]
        dh = dh + back[t]
        dz = dh * (before - new) * z * (1 - z)
        dnew = dh * (1 - z) * (1 - new * new)
        dr = dnew * a * r * (1 - r)
        da = np.concatenate([dz, dr, dnew * r], axis=1)
        inputs[t * len(h) : (t + 1) * len(h)] = np.concatenate([dz, dr, dnew], axis=1)
        g["state"] += before.T @ da
        dh = (dh * z + da @ p["state"].T) * (classes != 0)[:, None]
    chosen = np.zeros((len(every), len(p["word"])), np.float32)
    chosen[np.arange(len(every)), given.ravel()] = 1
    g["word"] = chosen.T @ inputs
    return g, h


def train(p: Params, classes: np.ndarray, rate: float = 0.005) -> Params:
    """One pass of truncated backpropagation over texts laid end to end, each with its end.

    The words are cut into streams that advance together, more of them the
    more words there are; words left over follow as a stream of their own.
    """
    streams = min(256, max(32, len(classes) // 8192))
    length = len(classes) // streams
    whole = length * streams if length > 1 else 0
    p = {k: v.copy() for k, v in p.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    turn = 0
    for text in (classes[:whole].reshape(streams, -1).T, classes[whole:].reshape(-1, 1)):
        h = np.zeros((text.shape[1], HIDDEN), np.float32)
        for at in range(0, len(text) - 1, WINDOW):
            given, wanted = text[at : at + WINDOW][: len(text) - 1 - at], text[at + 1 : at + 1 + WINDOW]
            g, h = _gradients(p, given, wanted, h)
            turn += 1
            for k in p:
                mean[k] += 0.1 * (g[k] - mean[k])
                square[k] += 0.01 * (g[k] ** 2 - square[k])
                p[k] -= rate * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(square[k] / (1 - 0.99**turn)) + 1e-8)
    return p


def log_likelihoods(p: Params, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of each text's classes, its end included.

    All texts advance together, the longest ones on alone; states are carried
    from window to window, so a text of any length is scored as a whole.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order])
    total, h = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), np.float32)
    given = np.zeros(len(texts), np.int64)
    for at in range(0, int(lengths[0]) if len(order) else 0, WINDOW):
        live = int((lengths > at).sum())
        window = np.full((live, WINDOW), -1, np.int64)
        for row, i in enumerate(order[:live]):
            part = texts[i][at : at + WINDOW]
            window[row, : len(part)] = part
        h, given, states, wanted, rows = h[:live], given[:live], [], [], []
        for column in window.T:
            n = int((column >= 0).sum())  # texts are in order of length, so those that go on come first
            if not n:
                break
            h = _step(p, given[:n], h[:n])[0]
            given = column[:n]
            states.append(h)
            wanted.append(given)
            rows.append(np.arange(n))
        for part in _blocks(states, wanted, rows):
            chances = _log_softmax(part[0] @ p["out"] + p["bias"])
            total[:live] += np.bincount(part[2], chances[np.arange(len(chances)), part[1]], minlength=live)
    scores = np.empty(len(texts))
    scores[order] = total
    return scores


def _blocks(*columns: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """The steps' arrays joined, in blocks of about 16,000 rows."""
    at = 0
    while at < len(columns[0]):
        end = at + max(1, 16_384 // len(columns[0][at]))
        yield [np.concatenate(column[at:end]) for column in columns]
        at = end
