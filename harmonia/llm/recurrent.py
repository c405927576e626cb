"""A gated recurrent language model in numpy, with a class-factored softmax.

A word's probability is that of its class times that of the word in its class, so
a step costs about the square root of the vocabulary.  Training cuts the gradient
at the window's edge but carries the state over it; so does scoring, which gives
the likelihood of the complete document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Word numbers: any word outside the vocabulary, and the end of a document.
UNKNOWN, END = 0, 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _choose(scores: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Log probability of the wanted row in each column under a softmax; ``scores`` become the probabilities."""
    columns = np.arange(scores.shape[1])
    scores -= scores.max(0)
    out = scores[wanted, columns]
    np.exp(scores, out=scores)
    total = scores.sum(0)
    scores /= total
    return out - np.log(total)


def _add_rows(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the row of ``table`` that ``at`` names; names may repeat."""
    order = np.argsort(at, kind="stable")
    names = at[order]
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    table[names[first]] += np.add.reduceat(rows[order], first, axis=0)


@dataclass
class RecurrentModel:
    """Parameters by name; the words of class k are numbers ``cuts[k]`` to ``cuts[k + 1]``."""

    weights: dict[str, np.ndarray]
    cuts: np.ndarray

    def step(self, words: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """The state after each word, and what the gradient needs; the end of a document clears the state first."""
        size = state.shape[1]
        before = state * (words != END)[:, None]
        given = self.weights["input"][words]
        held = before @ self.weights["state"]
        gates = _sigmoid(given[:, : 2 * size] + held[:, : 2 * size])
        keep, reset = gates[:, :size], gates[:, size:]
        fresh = np.tanh(given[:, 2 * size :] + reset * held[:, 2 * size :])
        return fresh + keep * (before - fresh), (before, keep, reset, fresh, held[:, 2 * size :])

    def log_probability(self, states: np.ndarray, words: np.ndarray, slopes: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """Natural log probability of each next word.

        With ``slopes``, gradients of the summed loss are added there, those of
        the states under ``states``.
        """
        w = self.weights
        kind = np.searchsorted(self.cuts, words, "right") - 1
        order = np.argsort(kind, kind="stable")
        states, words, kind = states[order], words[order], kind[order]
        columns = np.arange(len(words))
        chance = w["class"].T @ states.T + w["class_bias"][:, None]
        found = _choose(chance, kind).astype(np.float64)
        if slopes is not None:
            chance[kind, columns] -= 1
            slopes["class"] += states.T @ chance.T
            slopes["class_bias"] += chance.sum(1)
            of_states = chance.T @ w["class"].T
        ends = np.searchsorted(kind, np.arange(len(self.cuts)))
        for k in np.flatnonzero(np.diff(ends)):
            own = slice(ends[k], ends[k + 1])
            a, b = self.cuts[k], self.cuts[k + 1]
            chance = w["word"][a:b] @ states[own].T + w["word_bias"][a:b, None]
            found[own] += _choose(chance, words[own] - a)
            if slopes is not None:
                chance[words[own] - a, columns[: chance.shape[1]]] -= 1
                slopes["word"][a:b] += chance @ states[own]
                slopes["word_bias"][a:b] += chance.sum(1)
                of_states[own] += chance.T @ w["word"][a:b]
        out = np.empty_like(found)
        out[order] = found
        if slopes is not None:
            slopes["states"] = np.empty_like(of_states)
            slopes["states"][order] = of_states
        return out

    def _back(self, words: np.ndarray, parts: tuple[np.ndarray, ...], slope: np.ndarray, slopes: dict[str, np.ndarray]) -> np.ndarray:
        """Take the gradient of a state back over one step."""
        before, keep, reset, fresh, held = parts
        inner = slope * (1 - keep) * (1 - fresh**2)
        of_keep = slope * (before - fresh) * keep * (1 - keep)
        of_reset = inner * held * reset * (1 - reset)
        _add_rows(slopes["input"], words, np.concatenate([of_keep, of_reset, inner], 1))
        of_state = np.concatenate([of_keep, of_reset, inner * reset], 1)
        slopes["state"] += before.T @ of_state
        return (slope * keep + of_state @ self.weights["state"].T) * (words != END)[:, None]


def new_model(counts: np.ndarray, size: int = 16, seed: int = 1) -> RecurrentModel:
    """A model of words numbered by falling frequency, which starts as their unigram distribution."""
    n = len(counts)
    cuts = np.unique(np.linspace(0, n, int(np.ceil(np.sqrt(n))) + 1).astype(int))
    rng = np.random.default_rng(seed)
    chance = (counts + 0.5) / (counts + 0.5).sum()
    of_class = np.add.reduceat(chance, cuts[:-1])
    weights = {
        "input": rng.normal(0, 0.3, (n, 3 * size)), "state": rng.normal(0, size**-0.5, (size, 3 * size)),
        "class": np.zeros((size, len(of_class))), "class_bias": np.log(of_class),
        "word": np.zeros((n, size)), "word_bias": np.log(chance),
    }
    return RecurrentModel({k: v.astype(np.float32) for k, v in weights.items()}, cuts)


def train(model: RecurrentModel, words: np.ndarray, streams: int = 128, window: int = 24, passes: int = 3, rate: float = 0.01) -> None:
    """Fit the model to a row of documents, each closed by END, by truncated backpropagation through time."""
    streams = max(1, min(streams, len(words) // (2 * window)))
    if len(words) < 2:
        return
    # Empty documents fill up the last stream, so that every word is learned from.
    words = np.concatenate([words, np.full(-(len(words) - 1) % streams, END)])
    length = (len(words) - 1) // streams
    given = words[: streams * length].reshape(streams, length)
    wanted = words[1 : streams * length + 1].reshape(streams, length)
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    steps, total = 0, passes * -(-length // window)
    for _ in range(passes):
        state = np.zeros((streams, model.weights["state"].shape[0]), np.float32)
        for at in range(0, length, window):
            columns = range(at, min(at + window, length))
            states, parts = [], []
            for t in columns:
                state, part = model.step(given[:, t], state)
                states.append(state)
                parts.append(part)
            slopes = {k: np.zeros_like(v) for k, v in model.weights.items()}
            model.log_probability(np.concatenate(states), wanted[:, columns].T.ravel(), slopes)
            outer = slopes.pop("states").reshape(len(columns), streams, -1)
            slope = np.zeros_like(state)
            for k in reversed(range(len(columns))):
                slope = model._back(given[:, columns[k]], parts[k], slope + outer[k], slopes)
            steps += 1
            pace = rate * (1 - 0.9 * steps / total)
            for k, g in slopes.items():
                g = (g / (streams * len(columns))).astype(np.float32)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                model.weights[k] -= pace * (mean[k] / (1 - 0.9**steps)) / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-8)


def document_log_probabilities(model: RecurrentModel, words: np.ndarray, first: np.ndarray, window_words: int = 16_384) -> np.ndarray:
    """Log probability of each complete document; document i is ``words[first[i]:first[i + 1]]`` and ends with END.

    All documents of a block advance together, longest first, so each step is one
    small matrix product.  Outputs are computed window by window; the state is
    carried on.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, rising = first[:-1][order], np.sort(sizes)
    out = np.zeros(len(sizes))
    state = np.zeros((len(sizes), model.weights["state"].shape[0]), np.float32)
    states: list[np.ndarray] = []
    wanted: list[np.ndarray] = []
    waiting = 0
    longest = int(rising[-1]) if len(rising) else 0
    for t in range(longest):
        active = len(sizes) - int(np.searchsorted(rising, t, "right"))
        given = words[begin[:active] + t - 1] if t else np.full(active, END)
        state, _ = model.step(given, state[:active])
        states.append(state)
        wanted.append(words[begin[:active] + t])
        waiting += active
        if waiting >= window_words or t == longest - 1:
            found = model.log_probability(np.concatenate(states), np.concatenate(wanted))
            out += np.bincount(np.concatenate([np.arange(len(s)) for s in states]), found, len(out))
            states, wanted, waiting = [], [], 0
    scores = np.empty(len(sizes))
    scores[order] = out
    return scores
