"""Probability of a word as the sum over all ways to spell it in pieces of a vocabulary.

A word is one first piece followed by inner pieces and an end.  First pieces
and inner ones (with the end) each share a probability of one, so the
probabilities of all words add up to one as well.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import sentencepiece

WORD_MARK = "▁"
# Share of its uses that a piece keeps when nothing was seen of it, so that no word is impossible.
LEAST_USES = 0.01


@dataclass
class Vocabulary:
    """A tree of the pieces' bytes, and the two ids that each of its nodes may have."""

    children: np.ndarray  # next node by node and byte, 0 if there is none
    first: np.ndarray  # id of the node's bytes as a first piece, or the id that stands for none
    inner: np.ndarray  # the same as an inner piece
    longest: int
    weights: np.ndarray  # log probability of each id; the last one is minus infinity

    @property
    def end(self) -> int:
        return len(self.weights) - 2


def _zipf(ranks: np.ndarray) -> np.ndarray:
    share = 1 / (ranks + 1.0)
    return np.log(share / share.sum())


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces of a sentencepiece file, weighted by their scores.

    Its scores are negative ranks, which Zipf's law turns into shares.  Any
    byte is an inner piece too, so every word can be spelled.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ranks: dict[tuple[bool, bytes], float] = {(False, bytes([b])): float(len(model)) for b in range(256)}
    ranks[True, b""] = float(len(model))
    for i in range(len(model)):
        piece = model.id_to_piece(i)
        text = piece.removeprefix(WORD_MARK)
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or WORD_MARK in text or piece == ""):
            key = (text != piece, text.encode())
            ranks[key] = min(ranks.get(key, np.inf), -model.get_score(i))
    keys = list(ranks)
    rank = np.array(list(ranks.values()))
    is_first = np.array([k[0] for k in keys])
    weights = np.full(len(keys) + 2, -np.inf)
    weights[:-2][is_first] = _zipf(rank[is_first])
    weights[np.append(~is_first, [True, False])] = _zipf(np.append(rank[~is_first], 0.0))

    nodes: dict[bytes, int] = {b"": 0}
    for _, text in keys:
        for i in range(1, len(text) + 1):
            nodes.setdefault(text[:i], len(nodes))
    children = np.zeros((len(nodes), 256), np.int32)
    for text, node in nodes.items():
        if text:
            children[nodes[text[:-1]], text[-1]] = node
    first, inner = (np.full(len(nodes), len(keys) + 1, np.int32) for _ in range(2))
    for i, (starts_word, text) in enumerate(keys):
        (first if starts_word else inner)[nodes[text]] = i
    return Vocabulary(children, first, inner, max(len(k[1]) for k in keys), weights)


@dataclass
class Spellings:
    """All pieces that fit anywhere into some words, longest word first."""

    vocabulary: Vocabulary
    data: np.ndarray  # bytes of the words, one after the other
    start: np.ndarray
    size: np.ndarray
    order: np.ndarray = field(init=False)
    at: np.ndarray = field(init=False)  # a word's first place; it has one more than bytes
    inner: np.ndarray = field(init=False)  # id of the piece that ends at a place, by its length
    first: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        v = self.vocabulary
        self.order = np.argsort(-self.size, kind="stable")
        size = self.size[self.order]
        self.at = np.concatenate([[0], np.cumsum(size + 1)])
        none = len(v.weights) - 1
        places = self.at[-1]
        within = np.arange(places) - np.repeat(self.at[:-1], size + 1)
        byte = np.repeat(self.start[self.order], size + 1) + within
        left = np.repeat(size, size + 1) - within  # bytes of the word from here on
        self.inner = np.full((places, v.longest), none, np.int32)
        self.first = np.full(places, none, np.int32)
        self.first[self.at[:-1]] = v.first[0]
        here, node = np.flatnonzero(left > 0), 0
        for length in range(1, v.longest + 1):
            node = v.children[node, self.data[byte[here] + length - 1]]
            here, node = here[node > 0], node[node > 0]
            self.inner[here + length, length - 1] = v.inner[node]
            starts = within[here] == 0
            self.first[here[starts] + length] = v.first[node[starts]]
            more = left[here] > length
            here, node = here[more], node[more]

    def _steps(self) -> list[np.ndarray]:
        """The places of all words by their distance from the word's start."""
        size = self.size[self.order]
        longest = int(size[0]) if len(size) else 0
        reach = np.searchsorted(-size, -np.arange(longest + 1), side="right")
        return [self.at[:n] + i for i, n in enumerate(reach)]

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Log probability of all spellings up to each place."""
        total = weights[self.first]
        lengths = np.arange(1, self.vocabulary.longest + 1)
        for i, place in enumerate(self._steps()[1:], 1):
            k = lengths[:i]
            ways = total[place[:, None] - k] + weights[self.inner[place, : len(k)]]
            total[place] = _log_sum(np.column_stack([total[place], ways]))
        return total

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Log probability of all ways to go on from each place to the word's end."""
        total = np.full(len(self.first), -np.inf)
        total[self.at[1:] - 1] = weights[self.vocabulary.end]
        size = self.size[self.order]
        for i, place in reversed(list(enumerate(self._steps()))):
            k = np.arange(1, self.vocabulary.longest + 1)
            ahead = np.minimum(place[:, None] + k, len(total) - 1)
            inside = k <= (size[: len(place)] - i)[:, None]
            ways = np.where(inside, total[ahead] + weights[self.inner[ahead, k - 1]], -np.inf)
            total[place] = _log_sum(np.column_stack([total[place], ways]))
        return total

    def log_probability(self, weights: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability, in the words' own order."""
        out = np.empty(len(self.size))
        out[self.order] = self.forward(weights)[self.at[1:] - 1] + weights[self.vocabulary.end]
        return out

    def uses(self, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the spellings of these words."""
        before, after = self.forward(weights), self.backward(weights)
        whole = np.repeat(before[self.at[1:] - 1] + weights[self.vocabulary.end], np.diff(self.at))
        found = np.bincount(self.first, np.exp(weights[self.first] + after - whole), len(weights))
        place, k = np.nonzero(self.inner < len(weights) - 1)
        piece = self.inner[place, k]
        found += np.bincount(piece, np.exp(before[place - k - 1] + weights[piece] + after[place] - whole[place]), len(weights))
        found[self.vocabulary.end] = len(self.size)
        return found


def _log_sum(ways: np.ndarray) -> np.ndarray:
    top = ways.max(axis=1)
    top[np.isinf(top)] = 0
    with np.errstate(divide="ignore"):
        return top + np.log(np.exp(ways - top[:, None]).sum(axis=1))


def reweighted(vocabulary: Vocabulary, uses: np.ndarray) -> np.ndarray:
    """Log probabilities that follow how often each piece was used."""
    first = np.zeros(len(uses), bool)
    first[vocabulary.first] = True
    first[-1] = False
    weights = np.full(len(uses), -np.inf)
    for group in (first, ~first):
        group[-1] = False
        share = uses[group] + LEAST_USES
        weights[group] = np.log(share / share.sum())
    return weights
