"""Byte-level BPE encoding and decoding over whole Arrow batches."""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcube.llm.words import hash_spans, slices, utf8

LETTER, NUMBER, SPACE, OTHER, NONE = range(5)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that stay one token with the apostrophe before them.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Longer pieces are merged one by one with a heap, the rest all at once.
LONG_PIECE = 256
#: Pieces whose ids a worker remembers before it starts afresh.
CACHED_PIECES = 400_000
#: Bytes of text that are encoded at once.
SLICE = 1 << 20
#: Above all ids; positions take the bits below it.
_NO_PAIR, _PLACE_BITS = np.int64(1 << 26), 36


@cache
def classes() -> np.ndarray:
    """The class of each Unicode code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    out[WHITE_SPACE] = SPACE
    return out


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which the pieces of UTF-8 texts begin, and each text's first piece.

    Pieces are contractions, runs of letters, of numbers or of other signs, each
    with one space before it, and the rest of white space. A code point acts on
    the open piece as a transition function: it continues it, or resets it
    whatever it was. The later reset wins, an associative rule, so a running
    maximum composes all functions of a batch and shows where runs began.
    """
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(points)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kind = classes()[points]
    first = np.zeros(n + 1, bool)
    first[np.searchsorted(at, offsets)] = True
    before = np.concatenate([[NONE], kind[:-1]])
    before[first[:-1]] = NONE
    after = np.concatenate([kind[1:], [NONE]])
    after[first[1:]] = NONE
    after[-1] = NONE
    solid = (after != SPACE) & (after != NONE)
    blank = points == 32
    joined = np.concatenate([[False], blank[:-1]]) & (before == SPACE)
    reset = np.where(kind == SPACE, (before != SPACE) | solid, (before != kind) & ~joined)
    place = np.arange(n, dtype=np.int32)
    opened = np.maximum.accumulate(np.where(reset, place, np.int32(0)))
    quotes = np.flatnonzero((points == 39) & (after == LETTER) & (opened == place))
    if len(quotes):
        padded = np.concatenate([points, np.zeros(3, np.uint32)])
        cut = np.concatenate([first, np.ones(3, bool)])
        for ending in ENDINGS:
            has = np.ones(len(quotes), bool)
            for k, letter in enumerate(ending, 1):
                has &= (padded[quotes + k] == ord(letter)) & ~cut[quotes + k]
            hit = quotes[has]
            reset[hit + 1] = False
            rest = hit + len(ending) + 1
            rest = rest[~cut[rest]]
            reset[rest[kind[rest] == LETTER]] = True
    starts = at[reset]
    return starts, np.searchsorted(starts, offsets)


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a .tiktoken rank file, or of a byte-level BPE tokenizer.json without special tokens."""
    if path.endswith(".tiktoken"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {x["content"] for x in model["added_tokens"]}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    return {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}


class Codec:
    """Encodes and decodes texts with ranks that are also the token ids.

    Remembers the ids of pieces under 64-bit hashes.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._index(np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64))
        by_id = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        self.lengths = np.array([len(x) for x in by_id], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.text = np.frombuffer(b"".join(by_id), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __getstate__(self):
        return {k: v for k, v in vars(self).items() if k not in ("known", "place", "ids", "ends")}

    def __setstate__(self, state):
        vars(self).update(state)
        self._forget()

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return (key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def _index(self, keys: np.ndarray, merged: np.ndarray) -> None:
        """A table of the pairs that merge; a pair stands in its slot or in one of the next."""
        self.bits = max(4, int(2 * len(keys)).bit_length() + 1)
        self.keys, self.merged = np.full((1 << self.bits) + 64, -1, np.int64), np.full((1 << self.bits) + 64, _NO_PAIR)
        slot, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slot[left]] == -1]
            self.keys[slot[free]] = keys[free]
            self.merged[slot[free]] = merged[free]
            left = left[self.keys[slot[left]] != keys[left]]
            slot[left] += 1

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, or _NO_PAIR."""
        key = left << 32 | right
        slot = self._slot(key)
        there = self.keys[slot]
        out = np.where(there == key, self.merged[slot], _NO_PAIR)
        on = np.flatnonzero((there != key) & (there != -1))
        while len(on):
            slot[on] += 1
            there = self.keys[slot[on]]
            out[on] = np.where(there == key[on], self.merged[slot[on]], _NO_PAIR)
            on = on[(there != key[on]) & (there != -1)]
        return out

    def _merge_long(self, piece: bytes) -> np.ndarray:
        token = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        n = len(token)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self._ranks(np.array(token[:-1], np.int64), np.array(token[1:], np.int64)).tolist()
        heap = [(rank, i, token[i], token[i + 1]) for i, rank in enumerate(first) if rank < _NO_PAIR]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i] if token[i] is not None else n
            if j >= n or token[i] != left or token[j] != right:
                continue
            token[i], token[j], after[i] = rank, None, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    new = int(self._ranks(np.array([token[a]]), np.array([token[b]]))[0])
                    if new < _NO_PAIR:
                        heapq.heappush(heap, (new, a, token[a], token[b]))
        return np.array([x for x in token if x is not None], np.int64)

    def merge(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces, and their number for each. In every piece the lowest, then leftmost pair merges first."""
        sizes = np.array([len(x) for x in found], np.int64)
        token = self.bytes[np.frombuffer(b"".join(found), np.uint8)]
        piece = np.repeat(np.arange(len(found)), sizes)
        done_ids, done_piece = [], []
        if (sizes > LONG_PIECE).any():
            for k in np.flatnonzero(sizes > LONG_PIECE):
                ids = self._merge_long(found[k])
                done_ids.append(ids)
                done_piece.append(np.full(len(ids), k))
            short = sizes[piece] <= LONG_PIECE
            token, piece = token[short], piece[short]
        rank = np.full(len(token), _NO_PAIR)
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        rank[inner] = self._ranks(token[inner], token[inner + 1])
        while len(token):
            begins = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            best = np.minimum.reduceat((rank << _PLACE_BITS) + np.arange(len(rank)), begins)
            at, low = best & ((1 << _PLACE_BITS) - 1), best >> _PLACE_BITS
            over = low >= _NO_PAIR
            at = at[~over]
            token[at] = low[~over]
            keep = np.ones(len(token), bool)
            keep[at + 1] = False
            if over.any():
                ended = np.repeat(over, np.diff(np.concatenate([begins, [len(token)]])))
                done_ids.append(token[ended])
                done_piece.append(piece[ended])
                keep &= ~ended
            place = np.cumsum(keep) - 1
            rank[at] = rank[at + 1]
            token, piece, rank, at = token[keep], piece[keep], rank[keep], place[at]
            if not len(token):
                break
            for i in (at, at[at > 0] - 1):
                i = i[i + 1 < len(token)]
                i = i[piece[i] == piece[i + 1]]
                rank[i] = self._ranks(token[i], token[i + 1])
            last = at[(at + 1 == len(token)) | (piece[np.minimum(at + 1, len(token) - 1)] != piece[at])]
            rank[last] = _NO_PAIR
        if not done_ids:
            return np.zeros(0, np.int64), np.zeros(len(found), np.int64)
        ids, owner = np.concatenate(done_ids), np.concatenate(done_piece)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(found))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of UTF-8 texts (bytes and offsets), and where each text's ids begin."""
        starts, texts = pieces(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        ends = np.concatenate([starts[1:], [len(data)]])
        found, first, same = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_PIECES:
            self._forget()
        at = np.searchsorted(self.known, found)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != found) if len(self.known) else np.arange(len(found))
        if len(new):
            raw = data.tobytes()
            ids, counts = self.merge([raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
            self.place = np.insert(self.place, at[new], np.arange(len(self.known), len(self.known) + len(new)))
            self.known = np.insert(self.known, at[new], found[new])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
            at = np.searchsorted(self.known, found)
        place = self.place[at][same]
        counts = self.ends[place + 1] - self.ends[place]
        total = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(total[-1]) + np.repeat(self.ends[place] - total[:-1], counts)
        return self.ids[at], total[texts]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of token ids, and where each text's bytes begin."""
        counts = self.lengths[ids]
        total = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(total[-1]) + np.repeat(self.starts[ids] - total[:-1], counts)
        return self.text[at], total[offsets]


def token_digests(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts with the ranks in path, decode the ids, and return digests of both.

    Returns one row for each row of docs: doc_id, n_tokens, ids_sha256 (of the
    ids as little-endian unsigned 32-bit integers) and decoded_sha256 (of the
    decoded bytes), in lower-case hexadecimal digits. A null text counts as
    empty; strings of special tokens are ordinary text. Other columns are ignored.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(load_ranks(path)))

    def digests(batches):
        for batch in slices(batches, "text", SLICE):
            ids, ends = codec.value.encode(*utf8(batch.column(1)))
            text, cuts = codec.value.decode(ids, ends)
            ids, text = ids.astype("<u4").tobytes(), text.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.diff(ends)),
                    pa.array([hashlib.sha256(ids[4 * a : 4 * b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)]),
                    pa.array([hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return docs.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
