"""Similarity scores of two strings in plain Python, to compare the vectorised ones with."""

import difflib
from fractions import Fraction


def lcs_length(a, b):
    """Length of the longest common subsequence; bit i of ``rest`` is 0 where b[: i + 1] gains a character."""
    rest = full = (1 << len(b)) - 1
    at = {}
    for i, ch in enumerate(b):
        at[ch] = at.get(ch, 0) | 1 << i
    for ch in a:
        both = rest & at.get(ch, 0)
        rest = (rest + both | rest - both) & full
    return len(b) - rest.bit_count()


def indel_score(a, b):
    if a is None or b is None:
        return 0
    return round(Fraction(200 * lcs_length(a, b), len(a) + len(b))) if a or b else 100


def ratcliff_score(a, b):
    if not a or not b:
        return 100 if a == b == "" else 0
    return round(100 * difflib.SequenceMatcher(None, a, b).ratio())
