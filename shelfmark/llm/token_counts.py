"""Token counts under a byte-level BPE vocabulary, by rank-synchronous merging of arrays.

Texts are cut into pre-tokens by the vocabulary's split pattern.  All new
pre-tokens of a group of texts are merged together: their bytes lie in one
ragged array, and each round applies, in every pre-token at once, the pair that
has the lowest rank there.  What is left when no pair has a rank are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

#: The split pattern of byte-level BPE: contractions, then letters, numbers and signs with the space before them, then white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A place between two words where pre-tokens always part.
_CUT = regex.compile(r"(?<=\P{White_Space})(?= \P{White_Space})")
#: Characters of texts that are handled together.
GROUP = 1 << 20
#: Pre-tokens whose counts a task remembers.
REMEMBERED = 300_000
_NONE = np.iinfo(np.int32).max


class Merges:
    """The merges of a vocabulary as sorted arrays, and the strings that are tokens of their own."""

    def __init__(self, pairs: list[tuple[int, int, int]], byte_ids: list[int], special: list[str]):
        left, right, made = np.array(pairs, np.int64).reshape(-1, 3).T
        keys = (left << 32) | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made
        self.byte_ids = np.array(byte_ids, np.int64)
        self.special = special

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(left), _NONE, np.int32)
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NONE)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each of ``words``, none of them empty."""
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        sizes = np.array([len(w) for w in words])
        counts, word = np.ones(len(words), np.int64), np.repeat(np.arange(len(words)), sizes)
        last = np.append(word[1:] != word[:-1], True)
        ranks = np.where(last, _NONE, np.append(self.rank(ids[:-1], ids[1:]), _NONE))
        while len(ids):
            starts = np.flatnonzero(np.append(True, last[:-1]))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(ids)))
            done = lowest == _NONE
            if done.any():
                counts[word[starts[done]]] = sizes[done]
                stay = np.repeat(~done, sizes)
                ids, word, last, ranks = ids[stay], word[stay], last[stay], ranks[stay]
                lowest, sizes = lowest[~done], sizes[~done]
                if not len(ids):
                    break
            hit = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # Of overlapping pairs (three equal symbols in a row), every second one merges, from the left.
            run = np.flatnonzero(np.append(True, np.diff(hit) != 1))
            place = np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))
            hit = hit[place % 2 == 0]
            ids[hit] = self.made[ranks[hit]]
            last[hit] = last[hit + 1]
            keep = np.ones(len(ids), bool)
            keep[hit + 1] = False
            ids, word, last, ranks = ids[keep], word[keep], last[keep], ranks[keep]
            hit -= np.arange(len(hit))
            for at in (hit, hit[hit > 0] - 1):
                after = np.minimum(at + 1, len(ids) - 1)
                ranks[at] = np.where(last[at], _NONE, self.rank(ids[at], ids[after]))
        return counts


def read_merges(path: str) -> Merges:
    """Merges of a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    plain = not spec["normalizer"] and split.get("type") == "ByteLevel" and not split["add_prefix_space"]
    trimmed = any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    if model["type"] != "BPE" or model["ignore_merges"] or not plain or trimmed:
        raise ValueError(f"{path} isn't a plain byte-level BPE vocabulary")
    # Printable bytes stand for themselves in the vocabulary; the others are numbered from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}
    vocab = model["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    return Merges(
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges],
        [vocab[letters[b]] for b in range(256)],
        [t["content"] for t in spec["added_tokens"]],
    )


def _pieces(text: str) -> Iterator[str]:
    """``text`` in parts of about GROUP characters that pre-tokens don't cross."""
    start = 0
    while len(text) - start > GROUP and (cut := _CUT.search(text, start + GROUP)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _counted(batches: Iterator[pa.RecordBatch], merges, limit: int) -> Iterator[pa.RecordBatch]:
    m: Merges = merges.value
    special = regex.compile("|".join(map(regex.escape, sorted(m.special, key=len, reverse=True)))) if m.special else None
    known: dict[str, int] = {}

    def tokens(words: list[list[str]]) -> list[int]:
        """Tokens of each list of pre-tokens."""
        if new := list(set().union(*words).difference(known)):
            known.update(zip(new, m.count([w.encode("utf-8", "replace") for w in new]).tolist()))
        found = [sum(map(known.__getitem__, ws)) for ws in words]
        if len(known) > REMEMBERED:
            known.clear()
        return found

    for batch in batches:
        counts = np.zeros(len(batch), np.int64)
        waiting, rows, held = [], [], 0
        for row, value in enumerate(batch.column(1)):
            text = value.as_py() or ""
            parts = special.split(text) if special else [text]
            counts[row] += len(parts) - 1
            for part in parts:
                for piece in _pieces(part):
                    waiting.append(SPLIT.findall(piece))
                    rows.append(row)
                    held += len(piece)
                    if held >= GROUP:
                        np.add.at(counts, rows, tokens(waiting))
                        waiting, rows, held = [], [], 0
        if waiting:
            np.add.at(counts, rows, tokens(waiting))
        n_bytes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, pa.array(counts), pa.array(counts > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for every row of ``docs`` (doc_id, text).

    ``vocabulary`` is the path of a byte-level BPE vocabulary, read on the
    driver.  Counts are those of the whole text without begin or end tokens;
    special strings inside a text are one token each.  Null and empty texts
    have none.
    """
    merges = docs.sparkSession.sparkContext.broadcast(read_merges(vocabulary))
    return docs.select("doc_id", "text").mapInArrow(
        partial(_counted, merges=merges, limit=limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
