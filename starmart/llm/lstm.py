"""A bidirectional LSTM that labels every item of a sequence, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN = 16
_CELLS = 1 << 16  # padded items at a time


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """P(label = 1) for each item, from the whole sequence before and after it."""

    def __init__(self, width: int, seed: int = 1):
        draw, h = np.random.default_rng(seed), HIDDEN
        self.weights = {"out": draw.normal(0, 0.1, (2 * h, 1)), "direct": np.zeros((width, 1)), "bias": np.zeros(1)}
        for way in "fb":
            self.weights |= {f"x{way}": draw.normal(0, width**-0.5, (width, 4 * h)),
                             f"h{way}": draw.normal(0, h**-0.5, (h, 4 * h)),
                             f"b{way}": np.repeat([0.0, 1.0, 0.0, 0.0], h)}  # gates: input, forget, output, value

    def _run(self, x: np.ndarray, mask: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states in the order of ``x`` (pages, items, features), and what training needs."""
        h = HIDDEN
        given = x @ self.weights[f"x{way}"] + self.weights[f"b{way}"]
        state, cell = np.zeros((len(x), h)), np.zeros((len(x), h))
        out, trace = np.zeros((*mask.shape, h)), []
        steps = range(x.shape[1]) if way == "f" else range(x.shape[1] - 1, -1, -1)
        for t in steps:
            gates = given[:, t] + state @ self.weights[f"h{way}"]
            i, f, o = np.split(_sigmoid(gates[:, : 3 * h]), 3, axis=1)
            value, on = np.tanh(gates[:, 3 * h :]), mask[:, t, None]
            new = f * cell + i * value
            tanh = np.tanh(new)
            trace.append((t, i, f, o, value, tanh, cell, state, on))
            cell, state = np.where(on, new, cell), np.where(on, o * tanh, state)
            out[:, t] = state
        return out, trace

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(x, mask, way)[0] for way in "fb"], axis=2)
        return _sigmoid((both @ self.weights["out"] + x @ self.weights["direct"] + self.weights["bias"])[..., 0])

    def _gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        h, w = HIDDEN, self.weights
        runs = {way: self._run(x, mask, way) for way in "fb"}
        both = np.concatenate([runs[way][0] for way in "fb"], axis=2)
        score = _sigmoid((both @ w["out"] + x @ w["direct"] + w["bias"])[..., 0])
        error = np.where(mask, score - labels, 0)[..., None] / mask.sum()
        grads = {"out": np.einsum("pth,pto->ho", both, error), "direct": np.einsum("ptx,pto->xo", x, error),
                 "bias": error.sum(axis=(0, 1))}
        for n, way in enumerate("fb"):
            outer = error @ w["out"][n * h : (n + 1) * h].T
            into = np.zeros((*mask.shape, 4 * h))
            grads[f"h{way}"] = np.zeros_like(w[f"h{way}"])
            d_state, d_cell = np.zeros((len(x), h)), np.zeros((len(x), h))
            for t, i, f, o, value, tanh, cell, state, on in reversed(runs[way][1]):
                d_state = d_state + outer[:, t]
                d_new = np.where(on, d_cell + d_state * o * (1 - tanh**2), 0)
                d_gates = np.concatenate([d_new * value * i * (1 - i), d_new * cell * f * (1 - f),
                                          np.where(on, d_state * tanh, 0) * o * (1 - o), d_new * i * (1 - value**2)], axis=1)
                into[:, t] = d_gates
                grads[f"h{way}"] += state.T @ d_gates
                d_state = np.where(on, 0, d_state) + d_gates @ w[f"h{way}"].T
                d_cell = np.where(on, d_new * f, d_cell)
            grads[f"x{way}"] = np.einsum("ptx,ptg->xg", x, into)
            grads[f"b{way}"] = into.sum(axis=(0, 1))
        return grads

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], rounds: int = 12, rate: float = 0.01,
            batch: int = 32, seed: int = 1) -> None:
        """Adam steps on shuffled batches of sequences."""
        draw, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(rounds):
            order = draw.permutation(len(sequences))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                x, mask = padded([sequences[i] for i in own])
                wanted = np.zeros(mask.shape)
                wanted[mask] = np.concatenate([labels[i] for i in own])
                step += 1
                for k, g in self._gradients(x, mask, wanted).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g**2
                    self.weights[k] = self.weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (
                        np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)

    def label(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The scores of each sequence's items. Sequences of like length are run together."""
        out: list[np.ndarray] = [np.zeros(0)] * len(sequences)
        for own in _alike([len(s) for s in sequences]):
            x, mask = padded([sequences[i] for i in own])
            for i, score in zip(own, self.scores(x, mask)):
                out[i] = score[: len(sequences[i])]
        return out


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    mask = np.arange(max(map(len, sequences)))[None, :] < np.array([len(s) for s in sequences])[:, None]
    x = np.zeros((*mask.shape, sequences[0].shape[1]))
    x[mask] = np.concatenate(sequences)
    return x, mask


def _alike(lengths: list[int]) -> Iterator[list[int]]:
    """Indexes of sequences that are not empty, grouped by length up to a bounded table."""
    own: list[int] = []
    for i in sorted((i for i, n in enumerate(lengths) if n), key=lengths.__getitem__):
        if own and (len(own) + 1) * lengths[i] > _CELLS:
            yield own
            own = []
        own.append(i)
    if own:
        yield own
