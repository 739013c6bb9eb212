"""Removal of lines that repeat across documents, nearly equal ones included."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcube.llm.graph import comparison_blocks, components, free_name, save, small
from gridcube.llm.words import hash_spans, mix, slices, utf8

#: Shorter lines, and blank ones, are left alone: single words and brackets belong to their text.
LEAST_CHARACTERS = 8
#: Lines count as equal if one inserted, deleted or replaced character for each so many tells them apart,
CHARACTERS_PER_EDIT = 40
#: up to so many, by default: the segments to look up grow with the cube of the edits.
MOST_EDITS = 3
#: Edits that the widest machine word has room for.
WIDEST_BAND = 31
#: About so many lines' segments are matched at once.
SEGMENT_LINES = 100_000
#: Most lines and characters on either side of one comparison task.
BLOCK_LINES, BLOCK_CHARACTERS = 512, 2_000_000


#: Characters that are compared at once, over all pairs.
COMPARED_CHARACTERS = 4_000_000


def allowed_edits(length, per_edit: int = CHARACTERS_PER_EDIT, most: int = MOST_EDITS):
    """By how many edits a line may differ from a longer one or one of its own length."""
    return np.minimum(length // per_edit, most)


class LineDistances:
    """Edit distances between many pairs of lines at a time, up to a limit.

    Only a band of the table of distances is looked at: the cells that so many
    edits can reach. Each column of the band is a machine word of differences
    between neighbouring cells, and every pair's word advances in the same step.
    """

    def __init__(self, lines: list[str], most: int):
        self.most = most
        self.word = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if 2 * most < 8 * np.dtype(t).itemsize)
        self.lengths = np.array([len(line) for line in lines], np.int64)
        # in front of each line, signs that equal no character
        gap = np.full(most, 0xFFFFFFFF, np.uint32)
        self.points = np.concatenate([part for line in lines for part in (gap, np.frombuffer(line.encode("utf-32-le"), np.uint32))] + [gap])
        self.starts = np.cumsum(self.lengths + most) - self.lengths

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The distance of each line in a from its partner in b; exact up to the limit, above it anything larger."""
        long, short = np.where(self.lengths[a] >= self.lengths[b], (a, b), (b, a))
        out = self.lengths[long] - self.lengths[short]
        order = np.flatnonzero(out <= self.most)
        order = order[np.argsort(-self.lengths[short[order]], kind="stable")]
        while len(order):
            size = max(1, COMPARED_CHARACTERS // max(1, int(self.lengths[short[order[0]]])))
            some, order = order[:size], order[size:]
            out[some] += self._changes(long[some], short[some])
        return out

    def _changes(self, long: np.ndarray, short: np.ndarray) -> np.ndarray:
        """How often the distance grows along the diagonal that ends at both lines' ends; longest short line first."""
        most, word = self.most, self.word
        columns = self.lengths[short]
        steps = np.arange(int(columns[0]) + 2 * most)[:, None]
        band = self.points[np.minimum(self.starts[long] - most + steps, len(self.points) - 1)]
        text = self.points[np.minimum(self.starts[short] + steps[: int(columns[0])], len(self.points) - 1)]
        same = np.zeros(text.shape, word)
        for row in range(2 * most + 1):
            same |= (band[row : row + len(text)] == text).astype(word) << word(row)
        target = (self.lengths[long] - columns + most).astype(word)
        active = np.searchsorted(-columns, -np.arange(len(text)), side="left")
        # cells one above, and one below, the cell before them in the column
        above = np.full(len(long), (1 << (2 * most + 1)) - (1 << most), word)
        below = np.zeros(len(long), word)
        grown = np.zeros(len(long), np.int64)
        for column, n in enumerate(active.tolist()):
            equal, up, down = same[column, :n], above[:n], below[:n]
            kept = (((equal & up) + up) ^ up) | equal | down
            right_up, right_down = down | ~(kept | up), kept & up
            grown[:n] += 1 - (kept >> target[:n] & word(1)).astype(np.int64)
            kept = kept >> word(1)
            above[:n], below[:n] = right_down | ~(kept | right_up), kept & right_up
        return grown


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    ones = np.ones(size, np.uint64)
    up, down = ones.copy(), ones.copy()
    up[1:], down[1:] = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
    return np.cumprod(up), np.cumprod(down)


def _lines(texts: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of texts; first and last place of each long enough line, its row, number and hash."""
    data, offsets = utf8(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    lead = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    edges = np.searchsorted(lead, offsets)
    breaks = np.flatnonzero(points == 10)
    # a text's first line begins with it, every other one behind a break
    starts = np.sort(np.concatenate([edges[:-1], breaks + 1]), kind="stable")
    rows = np.sort(np.concatenate([np.arange(len(texts)), np.searchsorted(edges, breaks, side="right") - 1]), kind="stable")
    ends = np.minimum(np.append(starts[1:], len(points)), edges[rows + 1])
    ends -= (ends > starts) & (points[np.maximum(ends - 1, 0)] == 10) if len(points) else 0
    number = np.arange(len(rows)) - np.searchsorted(rows, rows)
    printed = np.concatenate([[0], np.cumsum(points > 32)])
    long = (ends - starts >= least) & (printed[ends] > printed[starts])
    starts, ends, rows, number = (x[long] for x in (starts, ends, rows, number))
    return points, starts, ends, rows, number, hash_spans(data, lead[starts], lead[ends])


def _text_hashes(texts: pa.Array) -> np.ndarray:
    """A hash of each whole text, 0 for an empty one."""
    data, offsets = utf8(texts)
    some = np.flatnonzero(np.diff(offsets))
    hashes = np.zeros(len(texts), np.uint64)
    hashes[some] = hash_spans(data, offsets[some], offsets[some + 1])
    return hashes


def _occurrences(least: int):
    """A row for each long enough line: document, hash of its whole text, number of the line, hash, length."""

    def find(batches):
        for batch in slices(batches, "text"):
            _, starts, ends, rows, number, hashes = _lines(batch.column(1), least)
            whole = _text_hashes(batch.column(1))[rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), *(pa.array(x.view(np.int64)) for x in (whole, number, hashes, ends - starts))],
                ["doc", "whole", "number", "id", "weight"],
            )

    return find


def _segments(parts: int, least: int = LEAST_CHARACTERS, per_edit: int = CHARACTERS_PER_EDIT, most: int = MOST_EDITS):
    """Hashes under which lines within the allowed edits meet at least once, with the lines' own.

    A line of length n is cut into one segment more than it is allowed edits, so
    that one survives them. Any line that may be the longer partner of one with
    length n looks up its substrings of the same size, only where the segment can
    have moved to. Hashes are dealt out to parts, and packed, as they are many.
    """

    def cut(batches):
        for batch in slices(batches, "text"):
            points, starts, ends, _, _, hashes = _lines(batch.column(1), max(least, per_edit))
            hashes, first = np.unique(hashes, return_index=True)
            if not len(hashes):
                continue
            starts, length = starts[first], (ends - starts)[first]
            up, down = _powers(1 << max(12, int(len(points)).bit_length()))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((points.astype(np.uint64) + np.uint64(1)) * up[: len(points)])])
            buckets, ids = [], []
            for edits in range(1, most + 1):
                for shorter in range(edits + 1):
                    own = np.flatnonzero((length - shorter >= least) & (allowed_edits(length - shorter, per_edit, most) == edits))
                    start, target = starts[own], length[own] - shorter
                    for segment in range(edits + 1):
                        at = target * segment // (edits + 1)
                        size = target * (segment + 1) // (edits + 1) - at
                        for moved in range(max(-segment, shorter - (edits - segment)), min(segment, shorter + edits - segment) + 1):
                            begin = np.clip(start + at + moved, start, start + length[own] - size)
                            part = (total[begin + size] - total[begin]) * down[begin]
                            buckets.append(mix(mix(part + np.uint64(segment)) ^ target.astype(np.uint64)))
                            ids.append(hashes[own])
            if not buckets:
                continue
            pairs = np.stack([np.concatenate(buckets), np.concatenate(ids)], axis=1)
            part = (pairs[:, 0] % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            used, first = np.unique(part[order], return_index=True)
            packed = [x.tobytes() for x in np.split(pairs[order], first[1:])] if len(used) else []
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(packed, pa.binary())], ["part", "pairs"])

    return cut


def _meetings(group: pa.Table) -> pa.Table:
    """Links from each line to the smallest one that shares a hash with it."""
    pairs = np.frombuffer(b"".join(group["pairs"].to_pylist()), np.uint64).reshape(-1, 2)
    buckets, ids = pairs[:, 0], pairs[:, 1].astype(np.int64)
    order = np.argsort(buckets)
    buckets, ids = buckets[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]])[: len(buckets)])
    hubs = np.repeat(np.minimum.reduceat(ids, first), np.diff(np.append(first, len(ids)))) if len(ids) else ids
    links = np.unique(np.stack([ids, hubs], axis=1)[ids != hubs], axis=0)
    return pa.table({"id": pa.array(links[:, 0]), "hub": pa.array(links[:, 1])})


def _wanted_lines(batches):
    """The lines that each document is asked for, by number; other texts under its id are passed over."""
    for batch in slices(batches, "text"):
        ids, lines = [], []
        hashes = _text_hashes(batch.column(0)).view(np.int64).tolist()
        for text, whole, wanted in zip(batch.column(0).to_pylist(), hashes, batch.column(1).to_pylist(), strict=True):
            own = text.split("\n") if text else []
            for line in wanted:
                if line["whole"] == whole:
                    ids.append(line["id"])
                    lines.append(own[line["number"]])
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.string())], ["id", "line"])


def _profile(line: str) -> np.ndarray:
    """How often pairs of neighbouring characters occur, by hash; an edit changes the counts by 4 in all at most."""
    points = np.frombuffer(line.encode("utf-32-le"), np.uint32)
    return np.bincount((points[1:] * np.uint32(31) + points[:-1]) % np.uint32(128), minlength=128)


def _verified(per_edit: int, most: int):
    """Links of one comparison task: lines joined to others that they equal but for the allowed edits."""

    def verify(group: pa.Table) -> pa.Table:
        rows = sorted(zip(*(group[c].to_pylist() for c in ("cluster", "id", "line")), strict=True), key=lambda r: (r[0], len(r[2]), r[1]))
        distances = LineDistances([line for _, _, line in rows], most)
        limits = allowed_edits(distances.lengths, per_edit, most)
        profiles = np.array([_profile(line) for _, _, line in rows], np.int32)
        pairs, begin = [], 0
        for i, (cluster, _, line) in enumerate(rows):
            while rows[begin][0] != cluster or len(line) - len(rows[begin][2]) > limits[begin]:
                begin += 1
            apart = np.abs(profiles[begin:i] - profiles[i]).sum(axis=1)
            near = np.flatnonzero(apart <= 4 * limits[begin:i])
            near = near[np.argsort(apart[near], kind="stable")]
            pairs.append(np.stack([np.full(len(near), i), begin + near, np.arange(len(near))]))
        one, two, rank = np.concatenate(pairs, axis=1)
        label = np.arange(len(rows))
        links = []
        # each line's likeliest partners first; of the others, only pairs that nothing links yet
        for least, below in ((0, 1), (1, 8), (8, len(rows))):
            some = np.flatnonzero((rank >= least) & (rank < below) & (label[one] != label[two]))
            some = some[distances(one[some], two[some]) <= limits[two[some]]]
            for i, j in zip(one[some].tolist(), two[some].tolist(), strict=True):
                if label[i] != label[j]:
                    label[label == label[i]] = label[j]
                    links.append((rows[i][1], rows[j][1]))
        left, right = zip(*links, strict=True) if links else ((), ())
        return pa.table({"id": pa.array(left, pa.int64()), "to": pa.array(right, pa.int64())})

    return verify


def repeated_lines(docs: DataFrame, least: int = LEAST_CHARACTERS, per_edit: int = CHARACTERS_PER_EDIT, most: int = MOST_EDITS) -> DataFrame:
    """The lines to remove from each document: doc and numbers, for columns doc and text."""
    lines = save(docs.where("doc is not null").mapInArrow(_occurrences(least), "doc long, whole long, number long, id long, weight long"), "lines")
    segments = docs.mapInArrow(_segments(1 + lines.count() // SEGMENT_LINES, least, per_edit, most), "part long, pairs binary")
    clusters = components(segments.groupBy("part").applyInArrow(_meetings, "id long, hub long")).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    at = lines.join(clusters, "id").groupBy("id", "cluster").agg(F.min(F.struct("doc", "number", "weight", "whole")).alias("at"))
    at = save(at.select("id", "cluster", "at.*"), "candidates")
    wanted = save(at.groupBy("doc").agg(F.collect_list(F.struct("id", "number", "whole")).alias("wanted")), "wanted-lines")
    texts = docs.join(small(wanted, F.size("wanted")), "doc").select("text", "wanted").mapInArrow(_wanted_lines, "id long, line string")
    members = at.select("id", "cluster", "weight").join(texts.dropDuplicates(["id"]), "id")
    links = comparison_blocks(members, BLOCK_LINES, BLOCK_CHARACTERS).groupBy("task").applyInArrow(_verified(per_edit, most), "id long, to long")
    groups = components(links).withColumnRenamed("node", "id")
    lines = lines.join(groups, "id", "left").select("doc", "whole", "number", F.coalesce("component", "id").alias("line"))
    # found before the join by line, so that a very common line can be split there
    lines = save(lines.withColumn("first", F.min("number").over(Window.partitionBy("doc", "line"))), "grouped-lines")
    owner = lines.groupBy("line").agg(F.min_by("whole", F.struct("doc", "whole")).alias("owner"), F.count("*").alias("n")).where("n > 1")
    again = lines.join(owner, "line").where("whole != owner or number > first")
    return again.groupBy("doc").agg(F.sort_array(F.collect_set("number")).alias("numbers"))


def remove_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    least: int = LEAST_CHARACTERS, per_edit: int = CHARACTERS_PER_EDIT, most: int = MOST_EDITS,
) -> DataFrame:
    """Keep each line of at least so many characters in one text of all, and there once.

    Lines are equal if they have the same characters. Longer ones also are if one
    character in per_edit differs, most (31 or less) in all, or if other lines
    link them so. The line stays where it comes first: in the document with the
    smallest id and in all exact copies of its text, which are left to the
    removal of duplicate documents. Shorter lines stay everywhere.

    Returns docs with all its columns and rows; only the text changes, and only
    in documents that lose a line. A document may end up empty. Null texts, and
    rows without an id, stay as they are. Rows that repeat an id are taken for
    copies of one document.
    """
    if not 0 <= most <= WIDEST_BAND:
        raise ValueError(f"lines can differ by 0 to {WIDEST_BAND} edits, not {most}")
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text"))
    numbers = save(repeated_lines(texts, least, per_edit, most), "repeated-lines")
    doc, lines = free_name(docs, "_doc"), free_name(docs, "_numbers")
    numbers = small(numbers.select(F.col("doc").alias(doc), F.col("numbers").alias(lines)), F.size(lines))
    kept = F.array_join(F.filter(F.split(text_column, "\n"), lambda line, i: ~F.array_contains(lines, i.cast("long"))), "\n")
    joined = docs.join(numbers, F.col(id_column).cast("long") == F.col(doc), "left")
    return joined.withColumn(text_column, F.when(F.col(lines).isNull(), F.col(text_column)).otherwise(kept)).select(*docs.columns)
