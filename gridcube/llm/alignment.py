"""Alignment of two tokenizers over the same texts, and how often their tokens end together."""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gridcube.llm.byte_pairs import SLICE, Codec, load_ranks
from gridcube.llm.graph import save, small
from gridcube.llm.words import slices, utf8

#: The sign that stands for a space in pieces.
SPACE_SIGN = "▁"


class PieceCodec:
    """Encodes texts with a sentencepiece model that puts a space before a text."""

    def __init__(self, model: bytes):
        self.__setstate__(model)

    def __getstate__(self) -> bytes:
        return self.model

    def __setstate__(self, model: bytes) -> None:
        self.model = model
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        tokens = [
            bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace(SPACE_SIGN, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.text = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of UTF-8 texts that are empty or begin with a space, and where each text's ids begin.

        A text that its pieces don't spell has no ids.
        """
        raw = data.tobytes()
        found = self.processor.encode([raw[a + 1 : b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)], num_threads=1)
        ends = np.concatenate([[0], np.cumsum([len(ids) for ids in found], dtype=np.int64)])
        ids = np.fromiter(chain.from_iterable(found), np.int64, int(ends[-1]))
        total = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        rows = np.flatnonzero(np.diff(total[ends]) == np.diff(offsets))
        spelt = np.zeros(len(found), bool)
        for row, a, b, start in zip(rows.tolist(), ends[rows].tolist(), ends[rows + 1].tolist(), offsets[rows].tolist(), strict=True):
            text, _ = spell(self, ids[a:b])
            spelt[row] = bool((text == data[start : start + len(text)]).all())
        many = np.diff(ends)
        return ids[np.repeat(spelt, many)], np.concatenate([[0], np.cumsum(many * spelt)])


def spell(table, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that a table (text, starts, lengths) holds for all keys, and where each begins and the last ends."""
    lengths = table.lengths[keys]
    total = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat(table.starts[keys] - total[:-1], lengths)
    at += np.arange(total[-1])
    return table.text[at], total


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest groups that two ways of cutting the same bytes have in common.

    Takes the lengths of all tokens of both sides, in order, and returns the
    group of each. Tokens are sorted by start; a group begins where a start
    reaches the largest end before it, so that no token lies across its edge.
    """
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    side = np.arange(len(ends)) >= len(a_sizes)
    order = np.lexsort((side, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.zeros(len(ends), np.int64)
    group[order[1:]] = np.cumsum(starts[order[1:]] >= reached[:-1])
    return group[: len(a_sizes)], group[len(a_sizes) :]


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.astype(np.int32)))


def _prepare(docs: DataFrame, vocabulary: str, model: str, id_column: str, text_column: str):
    """Ids and texts with a space before them, and the function that aligns their batches."""
    with open(model, "rb") as file:
        both = docs.sparkSession.sparkContext.broadcast((Codec(load_ranks(vocabulary)), PieceCodec(file.read())))

    def align(batches):
        a_codec, b_codec = both.value
        for batch in slices(batches, "text", SLICE):
            data, offsets = utf8(batch.column(1))
            b_ids, b_ends = b_codec.encode(data, offsets)
            a_ids, a_ends = a_codec.encode(data, offsets)
            spelt, many = np.diff(b_ends) > 0, np.diff(a_ends)
            a_ids, a_ends = a_ids[np.repeat(spelt, many)], np.concatenate([[0], np.cumsum(many * spelt)])
            a_group, b_group = coalesce(a_codec.lengths[a_ids], b_codec.lengths[b_ids])
            groups = np.append(a_group, a_group[-1] + 1 if len(a_group) else 0)[a_ends]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), _lists(a_ids, a_ends), _lists(b_ids, b_ends),
                    _lists(np.bincount(a_group), groups), _lists(np.bincount(b_group), groups),
                ],
                ["doc_id", "a_ids", "b_ids", "a_counts", "b_counts"],
            )

    text = F.col(text_column).cast("string")
    text = F.when(text != "", F.concat(F.lit(" "), text))
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text")), align


def align_tokens(docs: DataFrame, vocabulary: str, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of a byte-level vocabulary (A) and of a sentencepiece model (B), in groups that cover the same bytes.

    Both encode a space and the text. Returns one row for each row of docs:
    doc_id, a_ids, b_ids, and for each group the number of its tokens, a_counts
    and b_counts. Groups are as small as the tokens allow.

    Null and empty texts have no tokens, nor have texts that the pieces of B don't
    spell, as where they hold the sign that stands for a space. Strings of special
    tokens are ordinary text. Rows that repeat an id stay apart. Other columns are ignored.
    """
    texts, align = _prepare(docs, vocabulary, model, id_column, text_column)
    return texts.mapInArrow(align, "doc_id long, a_ids array<int>, b_ids array<int>, a_counts array<int>, b_counts array<int>")


class _Numbers:
    """Decimal numbers with a sign behind each, written for whole arrays."""

    def __init__(self, signs: str):
        self.signs, self.size = signs, 0

    def write(self, numbers: np.ndarray, signs: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The text of all numbers, and where each begins and the last ends."""
        most = int(numbers.max(initial=0)) + 1
        if most > self.size:
            written = [f"{i}{sign}".encode() for i in range(most) for sign in self.signs]
            self.size, self.text = most, np.frombuffer(b"".join(written), np.uint8)
            self.lengths = np.array([len(x) for x in written], np.int64)
            self.starts = np.cumsum(self.lengths) - self.lengths
        key = numbers * len(self.signs) + signs
        text, total = spell(self, key)
        return text.tobytes(), total


def _values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list array, and where each row's values begin."""
    return lists.flatten().to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])


def _summaries(batches):
    """Counts, a digest of the groups, and the pairs of ids that end a group together, with their number."""
    numbers = _Numbers(",|;")
    for batch in batches:
        (a_ids, a_ends), (b_ids, b_ends), (a_counts, ends), (b_counts, _) = (_values(batch.column(k)) for k in range(1, 5))
        a_last, b_last = np.cumsum(a_counts), np.cumsum(b_counts)
        # tokens in the order of the listing: for each group those of A, then those of B
        a_place = np.arange(len(a_ids)) + np.repeat(b_last - b_counts, a_counts)
        b_place = np.arange(len(b_ids)) + np.repeat(a_last, b_counts)
        ids, signs = np.zeros((2, len(a_ids) + len(b_ids)), np.int64)
        ids[a_place], ids[b_place] = a_ids, b_ids
        signs[a_place[a_last - 1]], signs[b_place[b_last - 1]] = 1, 2
        text, at = numbers.write(ids, signs)
        at = at[a_ends + b_ends]
        digests = [hashlib.sha256(text[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        row = np.repeat(np.arange(batch.num_rows), np.diff(ends))
        pair, n = np.unique((row << 40) + (a_ids[a_last - 1] << 20) + b_ids[b_last - 1], return_counts=True)
        low = np.int64((1 << 20) - 1)
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pair >> 20 & low, pair & low, n)], ["a", "b", "n"])
        cuts = np.searchsorted(pair >> 40, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(np.diff(x)) for x in (a_ends, b_ends, ends)), pa.array(digests), pa.ListArray.from_arrays(pa.array(cuts), links)],
            ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
        )


def link_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids (columns a, b, n) is linked in all, and whether no pair of its b is linked more often."""
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def summarize_alignment(docs: DataFrame, vocabulary: str, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How well the tokens of each document fit together, measured by all documents; see align_tokens.

    A token of A and one of B are linked where they end together. Returns one
    row for each row of docs: doc_id, n_a, n_b, n_groups, n_links, n_best
    (links whose pair of ids is the most frequent one of its B id, ties
    included), count_sum (of how often each link's pair is linked in all
    documents) and groups_sha256, a digest of the groups written as
    a1,a2|b1;a3|b2,b3, empty without tokens.
    """
    texts, align = _prepare(docs, vocabulary, model, id_column, text_column)
    summaries = texts.mapInArrow(
        lambda batches: _summaries(align(batches)), "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<struct<a: int, b: int, n: int>>"
    )
    summaries = save(summaries, "alignments")
    counts = save(link_counts(summaries.select(F.inline("links"))), "link-counts")
    own = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    links = summaries.withColumn("row", F.monotonically_increasing_id()).select("row", *own, F.inline_outer("links"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    return (
        links.join(small(counts), ["a", "b"], "left").groupBy("row", *own)
        .agg(F.sum(n).alias("n_links"), F.sum(F.when(F.col("best"), n).otherwise(0)).alias("n_best"), F.sum(n * F.coalesce("count", F.lit(0))).alias("count_sum"))
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    )
