"""Token-set similarity of normalised titles.

``token_set_score(a, b)`` compares two space-separated token strings as sets:

* either set empty gives 0;
* ``I`` is the sorted shared tokens joined by spaces, ``X`` and ``Y`` are ``I``
  followed by each side's remaining tokens (sorted);
* ``sim(p, q) = 200 * LCS(p, q) / (len(p) + len(q))`` with LCS the longest
  common character subsequence;
* the score is ``max(sim(I, X), sim(I, Y), sim(X, Y))``, and 100 whenever one
  set contains the other.

The LCS uses the bit-parallel recurrence of Allison and Dix (1986) as
refined by Hyyrö (2004): one pass over the longer string with machine-word
(here: arbitrary precision integer) operations per character.  The similarity
join in ``shelfmark.operators.matching`` gives the same scores for whole blocks
of titles (``shelfmark.functions.title_blocks``).
"""

from __future__ import annotations


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings."""
    if len(a) < len(b):
        a, b = b, a
    if not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(b):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(b)) - 1
    v = full
    for ch in a:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(b) - bin(v).count("1")


def _sim(p: str, q: str) -> tuple[int, int]:
    """(numerator, denominator) of 200 * LCS / (len p + len q)."""
    return 200 * lcs_length(p, q), len(p) + len(q)


def token_set_parts(a: str, b: str) -> tuple[int, int]:
    """The best of the three similarities as an exact fraction."""
    ta = set(a.split())
    tb = set(b.split())
    if not ta or not tb:
        return 0, 1
    shared = ta & tb
    only_a = ta - tb
    only_b = tb - ta
    if shared and (not only_a or not only_b):
        return 100, 1
    inter = " ".join(sorted(shared))
    rest_a = " ".join(sorted(only_a))
    rest_b = " ".join(sorted(only_b))
    x = f"{inter} {rest_a}" if inter else rest_a
    y = f"{inter} {rest_b}" if inter else rest_b
    best = _sim(x, y)
    if inter:
        for cand in ((200 * len(inter), len(inter) + len(x)), (200 * len(inter), len(inter) + len(y))):
            if cand[0] * best[1] > best[0] * cand[1]:
                best = cand
    return best


def token_set_score(a: str | None, b: str | None) -> float:
    """Token-set score in 0..100 (see module docstring)."""
    if a is None or b is None:
        return 0.0
    num, den = token_set_parts(a, b)
    return num / den


def meets_cutoff(a: str, b: str, cutoff: float) -> bool:
    """Exact test of ``token_set_score(a, b) >= cutoff``."""
    num, den = token_set_parts(a, b)
    return num >= cutoff * den
