"""Packing of tokenised documents into training sequences by bin completion."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcube.llm.bin_completion import TRIES, plan_sequences
from gridcube.llm.byte_pairs import SLICE, Codec, load_ranks
from gridcube.llm.graph import save
from gridcube.llm.words import slices, utf8

SEQUENCE = 2048
#: Documents of one length that are numbered in one task.
NUMBERED = 50_000


def token_pieces(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenise documents, end each with id 0, and cut those longer than a sequence."""
    codec = docs.sparkSession.sparkContext.broadcast(Codec(load_ranks(vocabulary)))

    def cut(batches):
        for batch in slices(batches, "text", SLICE):
            ids, ends = codec.value.encode(*utf8(batch.column(1)))
            sizes = np.diff(ends) + 1
            number = -(-sizes // sequence)
            row = np.repeat(np.arange(len(sizes)), number)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            first = sizes - (number - 1) * sequence
            start = np.where(piece > 0, first[row] + (piece - 1) * sequence, 0)
            length = np.where(piece > 0, sequence, first[row])
            sums = []
            ids = ids.astype("<u4")
            for r, a, n in zip(row.tolist(), start.tolist(), length.tolist(), strict=True):
                begin = int(ends[r]) + a
                last = a + n == sizes[r]
                crc = zlib.crc32(ids[begin : begin + n - last].tobytes())
                sums.append(zlib.crc32(bytes(4), crc) if last else crc)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), *(pa.array(x) for x in (piece.astype(np.int32), start, length)), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", sequence: int = SEQUENCE, tries: int | None = TRIES) -> DataFrame:
    """Pack all documents into few sequences of at most so many tokens.

    A document is its token ids and id 0 behind them; a null or empty text is
    that id alone. Only documents longer than a sequence are cut, into full
    pieces but for the first, which may be shorter.

    Returns a row for each piece: doc_id, piece (from 0), start (ids of the
    document before it), length, ids_crc32 (of its ids as little-endian unsigned
    32-bit integers), sequence_id and offset (its place in the sequence, without
    gaps from 0). Rows that repeat an id are documents of their own. Other
    columns are ignored.

    Documents of one length are alike to the packing, so it is planned from their
    numbers by length; each document then takes the place of its rank among those
    of its length. Ranks are counted in parts, so a common length is no bottleneck.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    pieces = save(token_pieces(docs, vocabulary, sequence), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, begun, used = [], 0, dict.fromkeys(counts, 0)
    for times, filling in plan_sequences(counts, sequence, tries):
        offset = 0
        for length, copies in filling:
            places.append((length, used[length], used[length] + times * copies, copies, begun, offset))
            used[length] += times * copies
            offset += length * copies
        begun += times
    places = docs.sparkSession.createDataFrame(places, "length long, rank_from long, rank_to long, copies long, begun long, shift long")

    total = sum(counts.values())
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1 + total // NUMBERED)))
    before = pieces.groupBy("length", "part").count()
    before = before.select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    numbered = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1)
    ranked = numbered.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    nth = F.col("rank") - F.col("rank_from")
    # at most a few rows for each length up to that of a sequence
    return (
        ranked.join(F.broadcast(places), "length").where("rank >= rank_from and rank < rank_to")
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("begun") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
            (F.col("shift") + F.pmod(nth, F.col("copies")) * F.col("length")).alias("offset"),
        )
    )
