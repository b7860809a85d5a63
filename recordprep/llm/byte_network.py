"""A small convolutional network over bytes, in numpy.

Bytes get learned vectors; filters of several widths slide over a window of fixed
length; each filter keeps its strongest answer; a softmax turns the answers into
class probabilities.  Byte 0 pads short windows.
"""

from __future__ import annotations

import numpy as np

#: Bytes of a window, size of a byte's vector, filter widths, and filters of each width.
WINDOW, SIZE, WIDTHS, FILTERS = 128, 8, (2, 3, 4, 5), 12
_WIDEST = max(WIDTHS)

Network = dict[str, np.ndarray]


def _mask() -> np.ndarray:
    """All filters have room for the widest; what lies beyond a filter's own width stays zero."""
    return np.concatenate([np.repeat(np.arange(_WIDEST) < w, SIZE)[:, None].repeat(FILTERS, 1) for w in WIDTHS], axis=1).astype(np.float32)


def _answers(net: Network, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each filter sees at each place, and the bytes' vectors under it."""
    vectors = net["bytes"][windows].reshape(len(windows), -1)
    under = np.lib.stride_tricks.sliding_window_view(vectors, _WIDEST * SIZE, axis=1)[:, ::SIZE]
    return under.reshape(-1, _WIDEST * SIZE) @ net["filters"], under


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def predict(net: Network, windows: np.ndarray, batch: int = 256) -> np.ndarray:
    """Class probabilities of each window (rows of ``WINDOW`` bytes)."""
    out = [np.zeros((0, net["classes"].shape[1]), np.float32)]
    for i in range(0, len(windows), batch):
        seen, _ = _answers(net, windows[i:i + batch])
        best = seen.reshape(len(windows[i:i + batch]), -1, seen.shape[1]).max(1)
        out.append(_softmax(np.maximum(best + net["filter_bias"], 0) @ net["classes"] + net["class_bias"]))
    return np.concatenate(out)


def train(windows: np.ndarray, labels: np.ndarray, n_classes: int, rounds: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 0) -> Network:
    """Fit a network to labelled windows with Adam."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    mask, n = _mask(), FILTERS * len(WIDTHS)
    net = {"bytes": rng.normal(0, 0.5, (256, SIZE)).astype(np.float32), "filters": normal(_WIDEST * SIZE, n) * mask, "filter_bias": np.zeros(n, np.float32), "classes": normal(n, n_classes), "class_bias": np.zeros(n_classes, np.float32)}
    mean, spread, step = {k: np.zeros_like(v) for k, v in net.items()}, {k: np.zeros_like(v) for k, v in net.items()}, 0
    for _ in range(rounds):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), batch):
            x, y = windows[order[i:i + batch]], labels[order[i:i + batch]]
            rows = np.arange(len(x))
            seen, under = _answers(net, x)
            seen = seen.reshape(len(x), -1, n)
            where = seen.argmax(1)
            best = np.take_along_axis(seen, where[:, None], 1)[:, 0] + net["filter_bias"]
            active = np.maximum(best, 0)
            error = _softmax(active @ net["classes"] + net["class_bias"])
            error[rows, y] -= 1
            error /= len(x)
            back = error @ net["classes"].T * (best > 0)
            strongest = under[rows[:, None], where]  # what the winning place of each filter looked at
            slope = {"classes": active.T @ error, "class_bias": error.sum(0), "filter_bias": back.sum(0), "filters": np.einsum("bf,bfk->kf", back, strongest) * mask, "bytes": np.zeros_like(net["bytes"])}
            to_bytes = (back[:, :, None] * net["filters"].T).reshape(len(x), n, _WIDEST, SIZE)
            np.add.at(slope["bytes"], x[rows[:, None, None], where[:, :, None] + np.arange(_WIDEST)], to_bytes)
            step += 1
            for k, g in slope.items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.001 * (g * g - spread[k])
                net[k] = net[k] - np.float32(rate) * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + np.float32(1e-7))
    return net
