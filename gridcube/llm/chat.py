"""Chat training examples: whole conversations as one text, with a mask over the tokens to learn."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcube.llm.byte_pairs import SLICE, Codec, load_ranks
from gridcube.llm.words import slices, utf8

#: The special token of the vocabulary. It ends each role and each text, so no other token lies across an edge.
MARK = "<|endoftext|>"
#: The role whose texts are learned.
LEARNED = "assistant"


def escape(text: Column) -> Column:
    """text without any control string, which begin with <|: a backslash more stands between such signs."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that escape was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render(conversations: DataFrame) -> DataFrame:
    """One text for each conversation: conv_id, text; see format_chats."""
    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    turns = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    shown = F.transform("turns", lambda t: F.concat(escape(t["role"]), F.lit(MARK), escape(t["text"]), F.lit(MARK)))
    return turns.select("conv_id", F.array_join(shown, "").alias("text"))


def loss_mask(starts: np.ndarray, ends: np.ndarray, token_starts: np.ndarray, token_ends: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the spans; spans and tokens are sorted and don't overlap among themselves."""
    span = np.searchsorted(starts, token_starts, side="right") - 1
    return (span >= 0) & (token_ends <= np.append(ends, 0)[span])


def encode_marked(codec: Codec, mark_id: int, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of rendered texts, where each text's ids begin, and which ids belong to texts of the learned role."""
    size = len(MARK)
    marks = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    edges = np.unique(np.concatenate([offsets, marks, marks + size]))
    ids, cuts = codec.encode(data, edges)
    lengths = codec.lengths[ids]
    # one id stands for each mark in place of those that spell it
    begun = cuts[np.searchsorted(edges, marks)]
    inside = np.zeros(len(ids) + 1, np.int64)
    np.add.at(inside, begun, 1)
    np.add.at(inside, cuts[np.searchsorted(edges, marks + size)], -1)
    ids, lengths = ids.copy(), lengths.copy()
    ids[begun], lengths[begun] = mark_id, size
    keep = np.cumsum(inside[:-1]) == 0
    keep[begun] = True
    ids, ends = ids[keep], np.cumsum(lengths[keep])
    starts = ends - lengths[keep]
    # marks end a role and a text in turn
    role_ends, text_ends = marks[::2], marks[1::2]
    role_starts = np.concatenate([[0], text_ends[:-1] + size]) if len(marks) else marks
    raw, learned = data.tobytes(), LEARNED.encode()
    chosen = np.array([raw[a:b] == learned for a, b in zip(role_starts.tolist(), role_ends.tolist(), strict=True)], bool)
    mask = loss_mask(role_ends[chosen] + size, text_ends[chosen], starts, ends)
    return ids, np.searchsorted(starts, offsets), mask


def format_chats(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Render whole conversations, encode each once, and mark the tokens that a model learns.

    conversations has the columns conv_id, turn, role and text. Returns one row
    for each conversation: conv_id, text, ids and learned, a flag for each id
    that is true within the texts of the assistant.

    In the text the special token of the vocabulary stands behind each role and
    each text. Roles and texts are escaped, so whatever they hold, they neither
    end early nor look like a turn; read_turns and read_learned give them back.

    Turns are sorted; rows of the same turn come in the order of role and text,
    and repeated rows all count. A null role or text is empty, a null turn comes
    first, and rows without a conv_id are one conversation. Other columns are
    ignored. A conversation is one row, so it has to fit into memory.
    """
    ranks = load_ranks(vocabulary)
    mark_id = max(ranks.values()) + 1
    codec = conversations.sparkSession.sparkContext.broadcast(Codec(ranks))

    def encode(batches):
        for batch in slices(batches, "text", SLICE):
            ids, ends, mask = encode_marked(codec.value, mark_id, *utf8(batch.column(1)))
            ends = pa.array(ends.astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (ids.astype(np.int32), mask)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], ["conv_id", "text", "ids", "learned"])

    return render(conversations).mapInArrow(encode, "conv_id long, text string, ids array<int>, learned array<boolean>")


def read_turns(text: Column) -> Column:
    """Role and text of each turn, read from a formatted conversation."""
    parts = F.split(text, r"<\|endoftext\|>")
    return F.transform(F.sequence(F.lit(1), F.size(parts) - 1, F.lit(2)), lambda k: F.struct(
        unescape(F.element_at(parts, k)).alias("role"), unescape(F.element_at(parts, k + 1)).alias("text")))


def read_learned(chats: DataFrame, vocabulary: str) -> DataFrame:
    """Adds learned_texts to formatted conversations: each run of learned ids, decoded."""
    codec = chats.sparkSession.sparkContext.broadcast(Codec(load_ranks(vocabulary)))

    def decode(batches):
        for batch in slices(batches, "text", SLICE):
            lists = batch.column(2)
            mask = batch.column(3).flatten().to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            before = np.concatenate([[False], mask[:-1]])
            # runs never meet: the id of a mark ends every text
            ids = lists.flatten().to_numpy()[mask].astype(np.int64)
            place = np.cumsum(mask) - mask
            starts = np.flatnonzero(mask & ~before)
            text, cuts = codec.value.decode(ids, np.append(place[starts], len(ids)))
            text = text.tobytes()
            found = pa.array([text[a:b].decode() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)], pa.string())
            found = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, ends).astype(np.int32)), found)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "learned_texts"])

    found = chats.select("conv_id", "text", "ids", "learned").mapInArrow(
        decode, "conv_id long, text string, ids array<int>, learned array<boolean>, learned_texts array<string>"
    )
    return found.withColumn("learned_texts", F.transform("learned_texts", unescape))


def chat_digests(chats: DataFrame, vocabulary: str) -> DataFrame:
    """Digests of what formatted conversations hold, read back from their text, ids and flags.

    Returns conv_id, n_turns, turns_sha256 (of role and text of all turns, a line
    feed behind each), loss_chars and loss_sha256 (of all learned text) and formatted_chars.
    """
    read = read_learned(chats, vocabulary).select("conv_id", "text", read_turns(F.col("text")).alias("turns"), F.array_join("learned_texts", "").alias("loss"))
    shown = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(shown, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"),
    )
