"""Splitting and hashing the words of whole Arrow columns with numpy, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds a task's working memory to some 50 times as much.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Byte tables for ``split_words``: A-Z made small; and also every ASCII character but letters and digits made a space.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PLAIN = np.array([LOWER[b] if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hashes of its two parts; the order matters."""
    return mix(a * _BASE + (b ^ np.uint64(0x2545F4914F6CDD1D)))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, CHUNK_BYTES)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


class Words(NamedTuple):
    """The words of several texts, one after another."""

    hash: np.ndarray  #: 64-bit hash of each word
    start: np.ndarray  #: first byte of each word in ``data``
    end: np.ndarray  #: one past its last byte
    first: np.ndarray  #: index of each text's first word; one entry more than texts
    data: np.ndarray  #: the texts' bytes


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and each text's start in them (one entry more than texts); null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, letters: np.ndarray | None = None) -> Words:
    """Find and hash all words of the texts; ``letters`` is a table that replaces each byte first."""
    data, offsets = text_bytes(texts)
    if letters is not None:
        data = letters[data]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[cuts] = inside[cuts]  # a text's first word starts anew even if the text before ends in a word
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(hash_spans(data, start, end), start, end, np.searchsorted(start, offsets), data)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each ``start`` to its ``end``; the starts ascend."""
    out, i = np.empty(len(start), np.uint64), 0
    while i < len(start):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(end, low + CHUNK_BYTES, "right")))
        up, down = _powers(int(end[j - 1] - low))
        sums = np.zeros(len(up) + 1, np.uint64)
        np.cumsum(_BYTE[data[low : end[j - 1]]] * up, out=sums[1:])
        begin = start[i:j] - low
        out[i:j] = mix((sums[end[i:j] - low] - sums[begin]) * down[begin])
        i = j
    return out


def runs_of(texts: pa.Array, most: int = 4 * CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """First and last (exclusive) index of runs of texts of about ``most`` bytes each (a longer text stands alone)."""
    _, offsets = text_bytes(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, j
        i = j


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` successive word hashes (empty if there are fewer words)."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    runs, size, out, done = words, 1, None, 0
    while size <= width:
        if width & size:
            part = runs[done : done + len(words) - width + 1]
            out = part if out is None else join_hashes(out, part)
            done += size
        runs, size = join_hashes(runs[:-size], runs[size:]) if len(runs) > size else runs[:0], size * 2
    return out
