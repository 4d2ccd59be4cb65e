"""Words of many texts at once, as 64-bit digests in numpy arrays.

A batch of texts is one byte buffer with offsets, as Arrow stores it. Words are
found and digested with array operations over the whole buffer, so no Python
object is made for a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def numbers(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers; another salt gives others."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(salt << 32)) * np.uint64(_BASE)) | np.uint64(1)


class Alphabet:
    """Which bytes form words, and whether A-Z count as a-z."""

    def __init__(self, inside: Callable[[int], bool], fold: bool):
        same = [b + 32 if fold and 65 <= b <= 90 else b for b in range(256)]
        self.inside = np.array([inside(b) for b in same])
        self.codes = numbers(256)[same]


#: Words are what stands between white space.
SPACED = Alphabet(lambda b: not (b == 0x20 or 0x09 <= b <= 0x0D), fold=False)
#: Words are runs of digits, letters of either case and characters beyond ASCII.
LETTERS = Alphabet(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128, fold=True)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@dataclass
class Words:
    """The words of consecutive texts: digests, byte ranges, and for each text its range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, size: int, salt: int = 0) -> np.ndarray:
        """A digest of the ``size`` words from each word on, crossing texts too (see ``whole``)."""
        return windows(self.hashes, size, salt)

    def spans(self, start: np.ndarray, stop: np.ndarray, salt: int = 0) -> np.ndarray:
        """A digest of the words from each ``start`` to before its ``stop``."""
        n = len(self.hashes)
        power, inverse = _powers(max(2 * SLICE_BYTES, 1 << n.bit_length()))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((mix(self.hashes + np.uint64(salt)) if salt else self.hashes) * power[:n], out=sums[1:])
        return mix((sums[stop] - sums[start]) * inverse[start])

    def whole(self, size: int) -> np.ndarray:
        """For each digest of ``windows``, whether all its words are in one text."""
        n = max(0, len(self.hashes) - size + 1)
        return np.arange(n) + size <= np.repeat(self.bounds[1:], np.diff(self.bounds))[:n]


def windows(hashes: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(numbers(size, salt + 1)):
        total += hashes[k : k + n] * factor
    return mix(total)


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets of each; a null is empty."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> Words:
    """The words of the texts in a buffer. Needs some 50 bytes of memory for a byte of text."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = alphabet.inside[data]
    first = offsets[:-1][offsets[:-1] < len(data)]
    before = np.concatenate(([False], inside[:-1]))
    before[first] = False
    after = np.concatenate((inside[1:], [False]))
    after[first[first > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    power, inverse = _powers(max(2 * SLICE_BYTES, 1 << len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(alphabet.codes[data] * power[: len(data)], out=sums[1:])
    return Words(mix((sums[ends] - sums[starts]) * inverse[starts]), starts, ends, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about a megabyte of text each; a longer text is a part of its own."""
    _, offsets = buffer(batch.column(text))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(df: DataFrame, text: str, compute: Callable, fields: str, keep: list[str], using: list[str] = ()) -> DataFrame:
    """The columns ``keep``, then the columns ``fields`` that ``compute`` makes from the text of each row.

    ``compute`` gets the texts as an Arrow array of about a megabyte, then the columns
    ``using``, and returns an array for each field. A column of ``keep`` that has the
    name of a field gives way to it.
    """
    made = T._parse_datatype_string(fields)
    keep = [c for c in keep if c not in made.names]
    n, m = len(keep), len(using)
    rows = df.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)], F.col(f"`{text}`").alias("t"),
                     *[F.col(f"`{c}`").alias(f"u{i}") for i, c in enumerate(using)])
    kinds = T.StructType([T.StructField(f"k{i}", rows.schema[i].dataType) for i in range(n)] + made.fields)

    def run(batches):
        for batch in batches:
            for part in slices(batch, n):
                new = compute(*(part.column(n + i) for i in range(m + 1)))
                yield pa.RecordBatch.from_arrays([*part.columns[:n], *new], names=kinds.names)

    return rows.mapInArrow(run, kinds).toDF(*keep, *made.names)
