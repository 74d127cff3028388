"""Token-set scores of whole blocks of titles at once, with numpy.

Titles are compared as in ``shelfmark.functions.similarity``.  With a space
after every word, the longest common subsequence of X and Y consists of the
shared words and that of the remaining words.  Two matrix products give every
pair's shared words, which decide ``sim(I, X)`` and ``sim(I, Y)``, and its common
characters, which bound ``sim(X, Y)``.  Only pairs whose bound can still count
have their subsequence measured.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Sent to Python workers by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Left titles compared at once with a block of right ones, and pairs measured at once.
ROWS, PAIRS = 256, 1 << 15
#: More than the rounding errors of the bounds, in score points.
SLACK = 1e-3


def _word_sets(titles: list[str]) -> list[list[str]]:
    return [sorted(set(title.split(" ")) - {""}) for title in titles]


class Titles:
    """The titles of one side, as arrays; words and characters that the other side lacks are number 0."""

    def __init__(self, sets: list[list[str]], words: dict[str, int], letters: dict[str, int]):
        lengths = [[len(word) + 1 for word in s] for s in sets]
        self.length = np.array([sum(ls) for ls in lengths])
        shape = len(sets), self.length.max()
        filled = np.arange(shape[1]) < self.length[:, None]
        self.letters, self.slots = np.zeros(shape, np.int32), np.zeros(shape, np.int8 if max(map(len, sets)) < 128 else np.int32)
        self.letters[filled] = [letters.get(c, 0) for s in sets for word in s for c in word + " "]
        self.slots[filled] = np.concatenate([np.repeat(np.arange(len(ls)), ls) for ls in lengths])
        self.words = np.zeros((len(sets), max(map(len, sets))), np.int32)
        self.words[np.arange(self.words.shape[1]) < np.array([len(s) for s in sets])[:, None]] = [words.get(word, 0) for s in sets for word in s]
        self.has_word = np.zeros((len(sets), len(words) + 1), np.float32)
        np.put_along_axis(self.has_word, self.words, 1, axis=1)
        self.has_word[:, 0] = 0

    def elements(self) -> np.ndarray:
        """A number for each character that tells its earlier occurrences in the title too; 0 for characters that don't count."""
        order = np.argsort(self.letters, axis=1, kind="stable")
        ordered, place = np.take_along_axis(self.letters, order, 1), np.arange(order.shape[1])
        first = np.ones(ordered.shape, bool)
        first[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
        nth = place - np.maximum.accumulate(np.where(first, place, 0), axis=1)
        return np.where(ordered > 0, (ordered.astype(np.int64) << 32) + nth, 0)


def _common_characters(left: Titles, right: Titles) -> tuple[np.ndarray, np.ndarray]:
    """Matrices whose product counts the characters that two titles share."""
    ls, rs = left.elements(), right.elements()
    both = np.intersect1d(ls, rs)
    both = both[both > 0]

    def matrix(elements: np.ndarray) -> np.ndarray:
        out = np.zeros((len(elements), len(both) + 1), np.float32)
        at = np.searchsorted(both, elements)
        at[np.append(both, -1)[at] != elements] = len(both)
        np.put_along_axis(out, at, 1, axis=1)
        return out[:, :-1]

    return matrix(ls), matrix(rs)


def _subsequences(left: Titles, right: Titles, l: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of the words that only one title of each pair has, with their spaces."""
    n_parts = -(-left.letters.shape[1] // 63)
    rows, at = np.unique(l, return_inverse=True)
    masks = np.zeros((n_parts, len(rows), left.letters.max() + 1), np.uint64)
    bits = np.uint64(1) << (np.arange(left.letters.shape[1]) % 63).astype(np.uint64)
    words = np.zeros((n_parts, len(rows), left.words.shape[1]), np.uint64)
    for place, bit in enumerate(bits):
        inside = place < left.length[rows]
        masks[place // 63, np.flatnonzero(inside), left.letters[rows[inside], place]] |= bit
        words[place // 63, np.flatnonzero(inside), left.slots[rows[inside], place]] |= bit
    masks[:, :, 0] = 0
    own = np.zeros((n_parts, len(l)), np.uint64)
    for slot in range(left.words.shape[1]):
        alone = right.has_word[r, left.words[l, slot]] == 0
        own |= np.where(alone, words[:, at, slot], np.uint64(0))
    shared = left.has_word[l[:, None], right.words[r]] > 0
    full = np.uint64((1 << 63) - 1)
    v = np.full((n_parts, len(l)), full)
    for place in range(right.length[r].max()):
        letter = np.where(shared[np.arange(len(r)), right.slots[r, place]], 0, right.letters[r, place])
        carry = np.uint64(0)
        for part in range(n_parts):
            u = v[part] & masks[part, at, letter] & own[part]
            total = v[part] + u + carry
            carry = total >> np.uint64(63)
            v[part] = (total & full) | (v[part] - u)
    return 63 * n_parts - np.bitwise_count(v).sum(axis=0, dtype=np.int64)


def _scores(left: Titles, right: Titles, l: np.ndarray, r: np.ndarray, shared: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """The exact score of each pair; that of X and Y counts where ``measure`` says so."""
    shorter = np.minimum(left.length[l], right.length[r]) - 1
    score = np.where(shared > 0, 200 * (shared - 1) / np.maximum(shared - 1 + shorter, 1), 0.0)
    pairs = np.flatnonzero(measure)
    pairs = pairs[np.argsort(right.length[r[pairs]], kind="stable")]
    for start in range(0, len(pairs), PAIRS):
        some = pairs[start : start + PAIRS]
        a, b = l[some], r[some]
        common = shared[some] - 1 + _subsequences(left, right, a, b)
        score[some] = np.maximum(score[some], 200 * common / (left.length[a] + right.length[b] - 2))
    return score


def closest(lefts: list[str], rights: list[str], cutoff: float, n: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` best of ``rights`` for each of ``lefts`` (earlier ones first if equal), or all: places in both lists, and scores.

    Only scores of ``cutoff`` or more count.
    """
    left_sets, right_sets = _word_sets(lefts), _word_sets(rights)
    common = lambda kind: {x: i for i, x in enumerate(sorted(kind(left_sets) & kind(right_sets)), 1)}
    words = common(lambda sets: {word for s in sets for word in s})
    letters = common(lambda sets: {c for s in sets for word in s for c in word + " "})
    left, right = Titles(left_sets, words, letters), Titles(right_sets, words, letters)
    left_letters, right_letters = _common_characters(left, right)
    weights = np.array([0] + [len(word) + 1 for word in words], np.float32)
    found = []
    for start in range(0, len(lefts), ROWS):
        part = slice(start, start + ROWS)
        shared = (left.has_word[part] * weights) @ right.has_word.T
        shorter = np.minimum(left.length[part, None], right.length).astype(np.float32) - 1
        known = 200 * (shared - 1) / np.maximum(shared - 1 + shorter, 1)
        both = (left.length[part, None] + right.length).astype(np.float32) - 2
        bound = 200 * (left_letters[part] @ right_letters.T - 1) / both
        least, stripe = np.full(len(known), float(cutoff)), 0 if n is None else len(rights) // (8 * n)
        if stripe:
            # The n-th best of any pairs is a score to reach.  Try the pair of each stripe that shares most words, then that of the highest bound.
            def tops(values: np.ndarray) -> np.ndarray:
                return values[:, : 8 * n * stripe].reshape(len(values), 8 * n, stripe).argmax(axis=2) + np.arange(8 * n) * stripe

            least = np.maximum(least, np.partition(np.take_along_axis(known, tops(known), 1), -n, axis=1)[:, -n])
            tried = tops(bound)
            l, r = np.repeat(np.arange(len(known)), 8 * n), tried.ravel()
            scores = _scores(left, right, l + start, r, shared[l, r].astype(np.int64), bound[l, r] > least[l])
            least = np.maximum(least, np.partition(scores.reshape(tried.shape), -n, axis=1)[:, -n])
        least = least[:, None] - SLACK
        l, r = np.nonzero((known >= least) | (bound >= least))
        better = (bound[l, r] > known[l, r] - SLACK) & (known[l, r] < 100 - SLACK)
        score = _scores(left, right, l + start, r, shared[l, r].astype(np.int64), better)
        good = score >= cutoff
        l, r, score = l[good] + start, r[good], score[good]
        if n is not None:
            order = np.lexsort((r, -score, l))
            l, r, score = l[order], r[order], score[order]
            first = np.arange(len(l)) - np.searchsorted(l, l) < n
            l, r, score = l[first], r[first], score[first]
        found.append((l, r, score))
    return tuple(np.concatenate(column) for column in zip(*found))


def closest_titles(lefts: pa.Table, rights: pa.Table, cutoff: float, best: int | None) -> pa.Table:
    """``closest`` for a block of ``lefts`` (left_title) and one of ``rights`` (right_title, right_order): titles, order and score."""
    rights = rights.sort_by("right_order")
    l, r, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    if len(lefts) and len(rights):
        l, r, score = closest(lefts["left_title"].to_pylist(), rights["right_title"].to_pylist(), cutoff, best)
    return pa.table(
        {"left_title": lefts["left_title"].take(l), "right_title": rights["right_title"].take(r), "right_order": rights["right_order"].take(r), "score": score}
    )
