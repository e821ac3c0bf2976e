"""Linear-chain conditional random field with two labels and hashed binary features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    weights: dict[str, float]  # evidence of a feature for label 1
    moves: np.ndarray          # score of label a followed by label b

    def decode(self, features: list[list[str]]) -> list[int]:
        """The most probable labels of a sequence, by Viterbi's algorithm."""
        if not features:
            return []
        back, score = [], None
        for own in features:
            one = sum(self.weights.get(f, 0.0) for f in own)
            if score is None:
                score = (0.0, one)
                continue
            step, chosen = [], []
            for label, emitted in ((0, 0.0), (1, one)):
                a, b = score[0] + self.moves[0, label], score[1] + self.moves[1, label]
                step.append(max(a, b) + emitted)
                chosen.append(int(b > a))
            back.append(chosen)
            score = tuple(step)
        labels = [int(score[1] > score[0])]
        for chosen in reversed(back):
            labels.append(chosen[labels[-1]])
        return labels[::-1]


def fit_chain(sequences: list[tuple[list[list[str]], list[int]]], steps: int = 200, rate: float = 0.1, decay: float = 1e-3) -> Chain:
    """Maximum likelihood by forward and backward sums over all sequences side by side."""
    names = {f: k for k, f in enumerate(sorted({f for features, _ in sequences for own in features for f in own}))}
    n, longest = len(sequences), max(len(labels) for _, labels in sequences)
    x = np.zeros((n, longest, len(names)), np.float32)
    y, real = np.zeros((n, longest), int), np.zeros((n, longest))
    for i, (features, labels) in enumerate(sequences):
        y[i, :len(labels)], real[i, :len(labels)] = labels, 1
        for t, own in enumerate(features):
            x[i, t, [names[f] for f in own]] = 1
    pair = real[:, 1:, None, None] * (np.eye(2)[y[:, :-1]][..., None] * np.eye(2)[y[:, 1:]][:, :, None, :])
    w, moves = np.zeros(len(names)), np.zeros((2, 2))
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (w, moves)]
    for step in range(1, steps + 1):
        emit = np.stack([np.zeros((n, longest)), x @ w], -1) * real[..., None]
        ahead, after = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = emit[:, 0]
        for t in range(1, longest):
            moved = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]) + emit[:, t]
            ahead[:, t] = np.where(real[:, t, None] > 0, moved, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            nxt = emit[:, t + 1] + after[:, t + 1]
            moved = np.logaddexp(moves[:, 0] + nxt[:, :1], moves[:, 1] + nxt[:, 1:])
            after[:, t] = np.where(real[:, t + 1, None] > 0, moved, after[:, t + 1])
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        one = np.exp(ahead[..., 1] + after[..., 1] - total[:, None]) * real
        both = np.exp(ahead[:, :-1, :, None] + moves + (emit + after)[:, 1:, None, :] - total[:, None, None, None]) * real[:, 1:, None, None]
        gradients = [np.tensordot((y * real - one), x, ((0, 1), (0, 1))) / n - decay * w, (pair - both).sum((0, 1)) / n - decay * moves]
        for p, g, s in zip((w, moves), gradients, state):
            s[0] = 0.9 * s[0] + 0.1 * g
            s[1] = 0.999 * s[1] + 0.001 * g * g
            p += rate * (s[0] / (1 - 0.9 ** step)) / (np.sqrt(s[1] / (1 - 0.999 ** step)) + 1e-8)
    return Chain({f: float(w[k]) for f, k in names.items() if abs(w[k]) > 1e-4}, moves)
