"""A character-level bidirectional LSTM with CRF transitions, trained and run in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Printable ASCII has a symbol for each character; other letters, white space and the rest share one each.
SYMBOLS = 98
PAD = 98


def encode(text: str) -> np.ndarray:
    """The symbol of each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    ascii_ = (codes >= 32) & (codes < 127)
    return np.where(ascii_, codes - 32, np.where(codes < 32, 95, np.where(codes >= 192, 96, 97)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lse(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


@dataclass
class CharTagger:
    """Parameters: input rows, recurrent weights and output rows of both directions, and tag transitions."""

    weights: dict[str, np.ndarray]

    @classmethod
    def create(cls, tags: int, hidden: int = 12, seed: int = 0) -> CharTagger:
        random = np.random.default_rng(seed)
        weights = {"bias": np.zeros(tags), "steps": np.zeros((tags, tags))}
        for way in ("forward", "backward"):
            weights[f"{way}_in"] = random.normal(0, 0.3, (SYMBOLS + 1, 4 * hidden))
            weights[f"{way}_in"][:, hidden : 2 * hidden] += 1  # cells remember at first
            weights[f"{way}_back"] = random.normal(0, 0.3, (hidden, 4 * hidden))
            weights[f"{way}_out"] = random.normal(0, 0.3, (hidden, tags))
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    def _run(self, symbols: np.ndarray, way: str) -> tuple[np.ndarray, list[tuple]]:
        inputs, back = self.weights[f"{way}_in"], self.weights[f"{way}_back"]
        size = len(back)
        h = c = np.zeros((len(symbols), size), np.float32)
        states, kept = np.empty((symbols.shape[1], len(symbols), size), np.float32), []
        for t in range(symbols.shape[1]) if way == "forward" else range(symbols.shape[1] - 1, -1, -1):
            gates = inputs[symbols[:, t]] + h @ back
            i, f, o = np.split(_sigmoid(gates[:, : 3 * size]), 3, 1)
            g = np.tanh(gates[:, 3 * size :])
            before, c_before = h, c
            c = f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            kept.append((t, i, f, o, g, before, c_before, squashed))
        return states, kept

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Tag scores, by place, window and tag."""
        w = self.weights
        return sum(self._run(symbols, way)[0] @ w[f"{way}_out"] for way in ("forward", "backward")) + w["bias"]

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window, by Viterbi search."""
        scores, steps = self.emissions(symbols), self.weights["steps"]
        best, choices = scores[0], []
        for row in scores[1:]:
            paths = best[:, :, None] + steps
            choices.append(paths.argmax(1))
            best = paths.max(1) + row
        tags = np.empty(symbols.shape, np.int64)
        tags[:, -1] = best.argmax(1)
        for t in range(len(choices) - 1, -1, -1):
            tags[:, t] = np.take_along_axis(choices[t], tags[:, t + 1, None], 1)[:, 0]
        return tags

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradient."""
        w, n, length = self.weights, *symbols.shape
        runs = {way: self._run(symbols, way) for way in ("forward", "backward")}
        scores = sum(runs[way][0] @ w[f"{way}_out"] for way in runs) + w["bias"]
        steps = w["steps"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = _lse(ahead[t - 1][:, :, None] + steps, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = _lse(steps + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _lse(ahead[-1], 1)
        wanted = np.eye(len(steps), dtype=np.float32)[tags.T]
        error = (np.exp(ahead + behind - total[None, :, None]) - wanted) / n
        pairs = ahead[:-1, :, :, None] + steps + (scores[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None]
        grads = {"steps": (np.exp(pairs).sum((0, 1)) - np.einsum("tbi,tbj->ij", wanted[:-1], wanted[1:])) / n}
        grads["bias"] = error.sum((0, 1))
        true = (scores * wanted).sum() + (steps * np.einsum("tbi,tbj->ij", wanted[:-1], wanted[1:])).sum()
        for way, (states, kept) in runs.items():
            grads[f"{way}_out"] = np.einsum("tbh,tbk->hk", states, error)
            flow = error @ w[f"{way}_out"].T
            inputs, back = np.zeros_like(w[f"{way}_in"]), np.zeros_like(w[f"{way}_back"])
            dh = dc = np.zeros((n, len(back)), np.float32)
            for t, i, f, o, g, before, c_before, squashed in reversed(kept):
                dh = dh + flow[t]
                dc = dc + dh * o * (1 - squashed**2)
                gates = np.concatenate(
                    [dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1
                )
                np.add.at(inputs, symbols[:, t], gates)
                back += before.T @ gates
                dh, dc = gates @ w[f"{way}_back"].T, dc * f
            grads[f"{way}_in"], grads[f"{way}_back"] = inputs, back
        return float((total.sum() - true) / n), grads

    def fit(self, symbols: np.ndarray, tags: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01) -> float:
        """Trains on tagged windows with Adam; returns the mean loss of the last epoch."""
        random = np.random.default_rng(0)
        slow = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in self.weights.items()}
        step, losses = 0, [0.0]
        for _ in range(epochs):
            losses = []
            for part in np.array_split(random.permutation(len(symbols)), max(1, len(symbols) // batch)):
                loss, grads = self.gradients(symbols[part], tags[part])
                losses.append(loss)
                step += 1
                for name, (mean, square) in slow.items():
                    grad = np.clip(grads[name], -5, 5)
                    mean += 0.1 * (grad - mean)
                    square += 0.001 * (grad**2 - square)
                    scaled = (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                    self.weights[name] -= (rate * scaled).astype(np.float32)
        return float(np.mean(losses))
