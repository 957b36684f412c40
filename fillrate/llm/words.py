"""Word hashes of whole Arrow string columns, computed with numpy.

A word is a run of ASCII letters, digits and underscores and of any non-ASCII
characters; everything else separates words.  Texts are read as the UTF-8
bytes Arrow holds, in blocks of half a megabyte, so memory stays bounded by
the block or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# 0: between words, 1: part of a word, 2: punctuation
_WITH_MARKS = np.full(256, 2, np.int8)
_WITH_MARKS[:33] = 0
_WITH_MARKS[128:] = 1
_WITH_MARKS[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz")] = 1
_WORDS_ONLY = _WITH_MARKS % 2
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_column(text: str | Column, lower: bool = True) -> Column:
    """The column to hand to :func:`word_blocks`: null as empty, in lower case
    by default, and closed by a newline so that texts lying side by side stay
    apart."""
    text = F.coalesce((F.col(text) if isinstance(text, str) else text).cast("string"), F.lit(""))
    return F.concat(F.lower(text) if lower else text, F.lit("\n"))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base or of its inverse, modulo 2**64."""
    if len(_powers[kind]) < n:
        out = np.full(n, _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        out[0] = 1
        _powers[kind] = np.multiply.accumulate(out)
    return _powers[kind][:n]


@dataclass
class Words:
    """The words of consecutive texts: word ``i`` of row ``r`` is at ``first[r] + i``."""

    row: int              # position of the first text in the column
    first: np.ndarray     # first word of each text, and the end of the last one
    hashes: np.ndarray    # 64-bit hash of each word
    prefixes: list        # hashes of the words' first bytes, one array per length

    @property
    def rows(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words and the first run of each text
        (with the end of the last).  A text of fewer words, but at least one,
        has one run: all of its words."""
        total, counts = len(self.hashes), self.counts
        runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(runs)])
        if not first[-1]:
            return np.zeros(0, np.uint64), first
        start = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], runs)
        end = np.repeat(self.first[1:], runs)
        out = np.zeros(len(start), np.uint64)
        for j in range(n):
            at = start + j
            word = np.where(at < end, self.hashes[np.minimum(at, total - 1)], np.uint64(j + 1))
            out = (out ^ word) * np.uint64(_BASE)
            out ^= out >> np.uint64(29)
        return mix(out), first


def _hash_bytes(data: np.ndarray, kinds: np.ndarray, prefix_bytes: tuple) -> tuple[np.ndarray, np.ndarray, list]:
    kind = np.zeros(len(data) + 2, np.int8)
    kind[1:-1] = kinds[data]
    change = np.flatnonzero(kind[1:] != kind[:-1])
    begins = kind[change[:-1] + 1] > 0
    starts, ends = change[:-1][begins], change[1:][begins]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", len(data)), out=total[1:])
    back = _power("down", len(data) + 1)[starts]
    part = lambda stop: mix((total[stop] - total[starts]) * back)
    return starts, part(ends), [part(np.minimum(starts + k, ends)) for k in prefix_bytes]


def word_blocks(texts: pa.Array, prefix_bytes: tuple = (), marks: bool = False) -> Iterator[Words]:
    """Split a column built by :func:`text_column` into blocks of hashed words.

    ``prefix_bytes`` also asks for the hashes of each word's first bytes;
    with ``marks`` runs of ASCII punctuation count as words too.
    """
    kinds = _WITH_MARKS if marks else _WORDS_ONLY
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        lo, hi = int(offsets[row]), int(offsets[stop])
        starts, hashes, prefixes = [], [], []
        while lo < hi:
            # a longer text goes on in pieces that end between words
            cut = min(lo + BLOCK_BYTES, hi)
            while cut < hi and kinds[data[cut]] and kinds[data[cut]] == kinds[data[cut - 1]]:
                cut += 1
            s, h, p = _hash_bytes(data[lo:cut], kinds, prefix_bytes)
            starts.append(s + lo)
            hashes.append(h)
            prefixes.append(p)
            lo = cut
        if starts:
            starts, hashes = np.concatenate(starts), np.concatenate(hashes)
            prefixes = [np.concatenate([p[i] for p in prefixes]) for i in range(len(prefix_bytes))]
        else:
            starts, hashes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
            prefixes = [np.zeros(0, np.uint64) for _ in prefix_bytes]
        yield Words(row, np.searchsorted(starts, offsets[row:stop + 1]), hashes, prefixes)
        row = stop
