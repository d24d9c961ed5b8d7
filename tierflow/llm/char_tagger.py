"""A character tagger: a bidirectional LSTM whose tags are tied by a CRF.

All of it is plain numpy on batches of equally long windows.  Characters are
seen as kinds (digit, small letter, ``@``, ...), so weights stay few.  A tag is
0 outside any span, 2k + 1 on the first and 2k + 2 on later characters of a span
of the k-th kind.  Training minimises the CRF's negative log-likelihood with
Adam; decoding is the Viterbi path.
"""

from __future__ import annotations

import numpy as np

PAD = 0
_PUNCTUATION = "@.-_%+() \n:/,"
SYMBOLS = 6 + len(_PUNCTUATION)
_SYMBOL = np.full(128, 5, np.int8)
_SYMBOL[ord("0") : ord("9") + 1] = 1
_SYMBOL[ord("a") : ord("z") + 1] = 2
_SYMBOL[ord("A") : ord("Z") + 1] = 3
for _n, _c in enumerate(_PUNCTUATION):
    _SYMBOL[ord(_c)] = 6 + _n


def symbols(text: str) -> np.ndarray:
    """The kind of every character; 4 for all beyond ASCII."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _SYMBOL[np.minimum(points, 127)], 4)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis)) + most.squeeze(axis)


class CharTagger:
    def __init__(self, tags: int, hidden: int = 24, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, tags
        self.p = {"out": rng.normal(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags), "step": np.zeros((tags, tags))}
        for way in ("ahead", "back"):
            self.p[f"in_{way}"] = rng.normal(0, 0.3, (SYMBOLS, 4 * hidden))
            self.p[f"in_{way}"][:, hidden : 2 * hidden] += 1.0  # remember at first
            self.p[f"own_{way}"] = rng.normal(0, 0.2, (hidden, 4 * hidden))
        # A later character of a span can only follow the same span.
        self.barred = np.zeros((tags, tags))
        for tag in range(2, tags, 2):
            self.barred[:, tag] = -1e4
            self.barred[[tag - 1, tag], tag] = 0.0

    def _run(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States [time, batch, hidden] of one direction, and what its gradient needs."""
        n = self.hidden
        h = c = np.zeros((x.shape[1], n))
        states, kept = np.empty((*x.shape, n)), []
        entering, own = self.p[f"in_{way}"], self.p[f"own_{way}"]
        for t in range(len(x)):
            z = entering[x[t]] + h @ own
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before = (h, c)
            c = gates[:, n : 2 * n] * c + gates[:, :n] * new
            squashed = np.tanh(c)
            h = gates[:, 2 * n :] * squashed
            states[t] = h
            kept.append((*before, gates, new, squashed))
        return states, kept

    def _run_gradient(self, x: np.ndarray, way: str, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        n, own = self.hidden, self.p[f"own_{way}"]
        to_in, to_own = np.zeros_like(self.p[f"in_{way}"]), np.zeros_like(own)
        dh = dc = np.zeros((x.shape[1], n))
        chosen = np.eye(SYMBOLS)[x]
        for t in range(len(x) - 1, -1, -1):
            h, c, gates, new, squashed = kept[t]
            enter, keep, show = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            dh = dh + slope[t]
            dc = dc + dh * show * (1 - squashed**2)
            dz = np.concatenate(
                [dc * new * enter * (1 - enter), dc * c * keep * (1 - keep), dh * squashed * show * (1 - show), dc * enter * (1 - new**2)],
                axis=1,
            )
            to_in += chosen[t].T @ dz
            to_own += h.T @ dz
            dh, dc = dz @ own.T, dc * keep
        return {f"in_{way}": to_in, f"own_{way}": to_own}

    def _scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, kept_ahead = self._run(x, "ahead")
        back, kept_back = self._run(x[::-1], "back")
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states @ self.p["out"] + self.p["bias"], states, kept_ahead, kept_back

    def gradient(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss per window and its slope by parameter."""
        x, y = windows.T, tags.T
        scores, states, kept_ahead, kept_back = self._scores(x)
        step, size = self.p["step"] + self.barred, x.shape[1]
        before = np.empty_like(scores)
        after = np.zeros_like(scores)
        before[0] = scores[0]
        for t in range(1, len(x)):
            before[t] = scores[t] + _log_sum(before[t - 1][:, :, None] + step, 1)
        for t in range(len(x) - 2, -1, -1):
            after[t] = _log_sum(step + (scores[t + 1] + after[t + 1])[:, None, :], 2)
        total = _log_sum(before[-1], 1)
        likely = np.exp(before + after - total[:, None])
        times, every = np.arange(len(x))[:, None], np.arange(size)
        real = scores[times, every, y].sum(0) + step[y[:-1], y[1:]].sum(0)
        likely[times, every, y] -= 1.0
        likely /= size
        to_step = np.zeros_like(step)
        for t in range(1, len(x)):
            pair = before[t - 1][:, :, None] + step + (scores[t] + after[t] - total[:, None])[:, None, :]
            to_step += np.exp(pair).sum(0)
        np.add.at(to_step, (y[:-1], y[1:]), -1.0)
        slope = likely @ self.p["out"].T
        found = {
            "out": np.einsum("tbh,tbk->hk", states, likely),
            "bias": likely.sum((0, 1)),
            "step": to_step / size,
            **self._run_gradient(x, "ahead", kept_ahead, slope[:, :, : self.hidden]),
            **self._run_gradient(x[::-1], "back", kept_back, slope[::-1, :, self.hidden :]),
        }
        return float((total - real).mean()), found

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 200, batch: int = 64, rate: float = 0.02) -> float:
        """Adam on random batches; returns the last batches' mean loss."""
        rng = np.random.default_rng(11)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        losses = []
        for n in range(1, steps + 1):
            pick = rng.integers(0, len(windows), min(batch, len(windows)))
            loss, slopes = self.gradient(windows[pick], tags[pick])
            losses.append(loss)
            pace = rate * min(1.0, 2.0 * (1 - n / (steps + 1)))
            for k, slope in slopes.items():
                slope = np.clip(slope, -1, 1)
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                self.p[k] -= pace * (first[k] / (1 - 0.9**n)) / (np.sqrt(second[k] / (1 - 0.999**n)) + 1e-8)
        return float(np.mean(losses[-20:]))

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The most likely tags of each window."""
        x = windows.T
        scores = self._scores(x)[0]
        step = self.p["step"] + self.barred
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(x)):
            ways = best[:, :, None] + step
            came[t] = ways.argmax(1)
            best = ways.max(1) + scores[t]
        tags = np.empty(x.shape, np.int8)
        tags[-1] = best.argmax(1)
        every = np.arange(x.shape[1])
        for t in range(len(x) - 1, 0, -1):
            tags[t - 1] = came[t][every, tags[t]]
        return tags.T
