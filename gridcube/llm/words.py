"""Words and word shingles of text columns, found and hashed by whole Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are 64 bits wide and depend on nothing but the
bytes, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keys(n: int, seed: int) -> np.ndarray:
    """n fixed odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array, null as empty, and the offsets of its rows."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes not in outside; runs end where rows end."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~outside[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


#: Slices up to so many bytes are hashed eight bytes at a time.
_SHORT = 64


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each slice data[start:end]; slices are in order, not empty and don't overlap."""
    lengths = ends - starts
    out = mix(lengths.astype(np.uint64) + np.uint64(1 << 60))
    if not len(starts):
        return out
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    rest = np.flatnonzero(lengths <= _SHORT) if lengths.max() > _SHORT else np.arange(len(starts))
    done = 0
    while len(rest):
        word = words[starts[rest] + done]
        cut = np.minimum(lengths[rest] - done, 8).astype(np.uint64) * np.uint64(8)
        word = word & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - cut))
        out[rest] = mix(out[rest] * np.uint64(0x9E3779B97F4A7C15) ^ word)
        done += 8
        rest = rest[lengths[rest] > done]
    far = np.flatnonzero(lengths > _SHORT)
    if len(far):
        size = lengths[far]
        parts = -(-size // 8)
        begin = np.cumsum(parts) - parts
        place = np.arange(int(parts.sum())) - np.repeat(begin, parts)
        word = words[np.repeat(starts[far], parts) + 8 * place]
        last = begin + parts - 1
        word[last] &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(8) * (8 * parts - size).astype(np.uint64))
        out[far] = mix(np.add.reduceat(mix(word ^ mix(place)), begin) ^ out[far])
    return out


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the offsets of each row's words."""
    data, offsets = utf8(texts)
    starts, ends = spans(data, offsets)
    return hash_spans(_LOWER[data], starts, ends), np.searchsorted(starts, offsets)


_SHINGLE_KEYS = keys(64, 2)


def shingle_hashes(hashes: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of size words, with repeats, and the offsets of each row's runs.

    A row with fewer words has its whole sequence as its only run; one without words has none.
    """
    n = np.diff(offsets)
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    ends = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(ends[-1]) - np.repeat(ends[:-1] - offsets[:-1], runs)
    width = np.repeat(np.minimum(n, size), runs)
    out = width.astype(np.uint64)
    short = np.flatnonzero(width < size)
    for k in range(size):
        if len(short):
            word = hashes[np.minimum(at + k, len(hashes) - 1)]
            word[short[width[short] <= k]] = 0
        else:
            word = hashes[at + k]
        out += word * _SHINGLE_KEYS[k]
    return mix(out), ends


def slices(batches, column: str, size: int = 1 << 20):
    """Cut record batches so that each holds about size bytes of a text column, one row at least.

    Keeps the memory of the array operations here apart from the length of texts and batches.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        _, offsets = utf8(texts)
        start = 0
        while start < len(texts):
            end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
            end = min(max(end, start + 1), len(texts))
            yield batch.slice(start, end - start)
            start = end
