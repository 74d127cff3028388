"""Rearranging texts so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix after whole units: a word with the
white space before it, or white space that ends the text.  Where the cuts fall
is found without splitting the text.  It lies in blocks of fixed size, and a
Fenwick tree holds how many units end and how many characters begin in them.
A descent by powers of two finds the block of a cut; only that block is
searched for the boundary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of a block.
BLOCK = 4096

_IS_GAP = np.zeros(256, bool)
_IS_GAP[[32, *range(9, 14)]] = True


class UnitIndex:
    """Finds where the units of a UTF-8 text end."""

    def __init__(self, text: bytes):
        self.data = np.frombuffer(text, np.uint8)
        self.blocks = -(-len(text) // BLOCK)
        starts = np.arange(self.blocks) * BLOCK
        counts = np.zeros((self.blocks + 1, 2), np.int64)
        if self.blocks:
            counts[1:, 0] = np.add.reduceat(self._ends(0, len(text)), starts, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat(self._begins(0, len(text)), starts, dtype=np.int64)
        sums = np.cumsum(counts, axis=0)
        self.units = int(sums[-1, 0])
        places = np.arange(self.blocks + 1)
        #: Entry i sums the blocks up to i, as many as the lowest bit set in i says.
        self.tree = (sums - sums[places - (places & -places)]).tolist()

    def _ends(self, start: int, stop: int) -> np.ndarray:
        """Whether a unit ends with each byte: with a word's last one, or with the text."""
        gap = _IS_GAP[self.data[start : stop + 1]]
        ends = ~gap[:-1] & gap[1:]
        return ends if stop < len(self.data) else np.append(ends, True)

    def _begins(self, start: int, stop: int) -> np.ndarray:
        """Whether a character begins with each byte."""
        return (self.data[start:stop] & 0xC0) != 0x80

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and characters of the first ``units`` units."""
        if not units:
            return 0, 0
        block, characters, step = 0, 0, 1 << self.blocks.bit_length() - 1
        while step:
            if block + step <= self.blocks and self.tree[block + step][0] < units:
                block += step
                units -= self.tree[block][0]
                characters += self.tree[block][1]
            step >>= 1
        start = block * BLOCK
        end = start + int(np.flatnonzero(self._ends(start, min(start + BLOCK, len(self.data))))[units - 1]) + 1
        return end, characters + int(np.count_nonzero(self._begins(start, end)))


def _draws(seed: int, doc_id: int | None) -> tuple[int, ...]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))


def _rearranged(batches: Iterator[pa.RecordBatch], seed: int, percent: int, suffix_first: int) -> Iterator[pa.RecordBatch]:
    marks = p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    for batch in batches:
        for start in range(0, len(batch), 500):
            rows = []
            part = batch.slice(start, 500)
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.large_binary()).to_pylist()):
                text = text or b""
                index = UnitIndex(text)
                one, two, whether, order = _draws(seed, doc_id)
                if not text or whether % 100 >= percent or any(mark in text for mark in marks):
                    rows.append((doc_id, index.units, "plain", None, None, text))
                    continue
                low, high = sorted((one % (index.units + 1), two % (index.units + 1)))
                (a, before), (b, until) = index.cut(low), index.cut(high)
                if order % 100 < suffix_first:
                    form, out = "spm", b"".join((s, text[b:], p, text[:a], m, text[a:b]))
                else:
                    form, out = "psm", b"".join((p, text[:a], s, text[b:], m, text[a:b]))
                rows.append((doc_id, index.units, form, before, until - before, out))
            ids, n, form, prefix, middle, out = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(out, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )


def rearrange(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``docs`` (doc_id, text) with ``percent`` of the texts rearranged around their middle.

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars
    and output for every row.  The form is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle; ``suffix_first`` percent of the rearranged
    texts) or ``plain``, the text as it is, without cuts.  Each part follows its
    mark.  Form and cuts depend only on ``seed``, doc_id and the text.

    Null counts as empty; empty texts and texts that hold a mark stay plain.  A
    null doc_id draws like an empty one, rows that repeat a doc_id draw alike,
    and an empty table gives no rows.  Other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_rearranged, seed=seed, percent=percent, suffix_first=suffix_first),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string",
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` turned into ``output``."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    part = lambda i: F.get(parts, F.lit(i))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )
