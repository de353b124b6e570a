"""A linear-chain conditional random field over the shapes of words, in numpy.

Every token brings its features to its own place and to the two places on either side.
Chains of all lengths are handled together, one step of all chains at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

REACH = 2             # places on either side that see a token
TOKEN = re.compile(r"\w+|[^\w\s]|\n")
LINE_END = "\n"
LONGEST = 1024        # tokens of a chain; a longer line goes on in another chain
REMEMBERED = 200_000  # words whose features are kept
RUNS = [(re.compile(r"[^\W\d_]+"), lambda m: "Xx" if m[0].istitle() else "X" if m[0].isupper() else "x"),
        (re.compile(r"\d+"), lambda m: str(min(len(m[0]), 9)))]


def shape(word: str) -> str:
    """The word's form: its letters as X, Xx or x, its digits as their number."""
    for run, form in reversed(RUNS):
        word = run.sub(form, word)
    return word


class Features(dict):
    """The number of each word's set of features; number 0 is the end of a line.

    A word has its shape, its length if it is short, and itself if it is ``known``.
    """

    def __init__(self, known: Iterable[str]):
        self.known, self.sets = frozenset(known), {(LINE_END,): 0}

    def __missing__(self, word: str) -> int:
        lower = word.lower()
        of = (LINE_END,) if word == LINE_END else (
            shape(word) if len(word) < 40 else "long", f"length {min(len(word), 4)}",
            *([f"is {lower}"] if lower in self.known else []))
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = found = self.sets.setdefault(of, len(self.sets))
        return found


def steps(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """For each step, the tokens at that place of all chains that long; long chains come first."""
    order = np.argsort(-lengths, kind="stable")
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    return [starts[order[:many]] + place for place, many in enumerate(active)]


def chains(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chains start, and how long they are: one for each line, or more for a long one."""
    starts = np.unique(np.concatenate([[0], np.flatnonzero(numbers == 0) + 1]))
    starts = starts[starts < len(numbers)]
    lengths = np.diff(np.append(starts, len(numbers)))
    pieces = -(-lengths // LONGEST)
    inside = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + inside * LONGEST
    return starts, np.diff(np.append(starts, len(numbers)))


class ChainModel:
    """Labels for tokens; label 0 means none of the named ones."""

    def __init__(self, texts: list[list[str]], labels: list[list[int]], count: int, rounds: int = 300,
                 penalty: float = 0.02):
        """Fit to tokenized ``texts`` with one of ``count`` labels for each token."""
        seen: dict[str, int] = {}
        for text in texts:
            for word in {w.lower() for w in text}:
                seen[word] = seen.get(word, 0) + 1
        self.features = Features(w for w, times in seen.items() if times > 1)
        numbers = np.array([self.features[w] for text in texts for w in [*text, LINE_END]])
        truth = np.eye(count)[[x for line in labels for x in [*line, 0]]]
        self.names = {name: i for i, name in enumerate(sorted({f for s in self.features.sets for f in s}))}
        held = self.held()
        places = steps(*chains(numbers))
        self.weights = np.zeros((2 * REACH + 1, len(self.names), count))
        self.moves = np.zeros((count, count))
        state = [[np.zeros_like(w), np.zeros_like(w)] for w in (self.weights, self.moves)]
        after = np.concatenate(places[1:])
        counted = truth[after - 1].T @ truth[after]
        for round_ in range(1, rounds + 1):
            expected, moved = self.expected(self.scores(numbers), places)
            gap = np.pad(expected - truth, ((REACH, REACH), (0, 0)))
            slopes = np.zeros_like(self.weights)
            for place in range(2 * REACH + 1):
                by_number = np.zeros((len(held), count))
                np.add.at(by_number, numbers, gap[2 * REACH - place:][:len(numbers)])
                slopes[place] = held.T @ by_number
            for weights, slope, (mean, square) in zip(
                    (self.weights, self.moves), (slopes, moved - counted), state, strict=True):
                slope = slope + penalty * weights
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                weights -= 0.05 * (mean / (1 - 0.9 ** round_)) / (np.sqrt(square / (1 - 0.99 ** round_)) + 1e-8)

    def held(self) -> np.ndarray:
        """Which features each numbered set holds; those never seen in training count for nothing."""
        held = np.zeros((len(self.features.sets), len(self.names)))
        for of, number in self.features.sets.items():
            held[number, [self.names[f] for f in of if f in self.names]] = 1
        return held

    def scores(self, numbers: np.ndarray) -> np.ndarray:
        """How well each label fits each token by the features around it."""
        tables = self.held() @ self.weights
        around = np.pad(numbers, REACH)
        return sum(table[around[place:place + len(numbers)]] for place, table in enumerate(tables))

    def expected(self, scores: np.ndarray, places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label for each token, and expected number of each pair of labels."""
        def total(values, axis):
            top = values.max(axis=axis, keepdims=True)
            return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)

        forward, backward, moved = scores.copy(), np.zeros_like(scores), np.zeros_like(self.moves)
        for now in places[1:]:
            forward[now] += total(forward[now - 1][:, :, None] + self.moves, 1)
        for now in reversed(places[1:]):
            backward[now - 1] = total((scores[now] + backward[now])[:, None] + self.moves, 2)
        sums = total(forward + backward, 1)[:, None]
        for now in places[1:]:
            moved += np.exp(forward[now - 1][:, :, None] + self.moves + (scores[now] + backward[now])[:, None]
                            - sums[now][:, None]).sum(axis=0)
        return np.exp(forward + backward - sums), moved

    def best(self, numbers: np.ndarray, caution: float = 0.0) -> np.ndarray:
        """The most probable labels of all tokens together, by Viterbi.

        Every token with a named label must make its labelling likelier by ``caution``, a logarithm.
        """
        score, labels = self.scores(numbers).astype(np.float32), np.zeros(len(numbers), np.int8)
        score[:, 0] += caution
        moves, came = self.moves.astype(np.float32), np.zeros(score.shape, np.int8)
        places = steps(*chains(numbers))
        for now in places[1:]:
            paths = score[now - 1][:, None] + moves.T
            came[now] = paths.argmax(axis=2)
            score[now] += paths.max(axis=2)
        for step in range(len(places) - 1, -1, -1):
            now = places[step]
            going_on = len(places[step + 1]) if step + 1 < len(places) else 0
            after = now[:going_on] + 1
            labels[now[:going_on]] = came[after, labels[after]]
            labels[now[going_on:]] = score[now[going_on:]].argmax(axis=1)
        return labels
