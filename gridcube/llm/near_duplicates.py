"""Near-duplicate documents by fast similarity sketches, banding and exact verification."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcube.llm import words
from gridcube.llm.graph import comparison_blocks, components, free_name, hub_links, local_components, save, small

WORDS = 5
#: Two documents at the threshold share none of the bands once in 4 million times.
MISSED = 1 / 4_000_000
#: A band agrees for about so many of the pairs at the threshold.
BAND_AGREES = 0.26
#: Most documents and shingles on either side of one comparison task.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1_000_000


def sketch(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketches: equal coordinates of two sets estimate their Jaccard similarity.

    hashes holds the elements of all sets, offsets where each set begins. In
    each of the first size rounds an element is thrown into one random bin; in
    round size + i all elements go to bin i, so that every bin fills. A bin keeps
    the least element of the first round that reached it, and a set stops once
    its bins are full: after about size * log(size) throws, however small it is.
    Empty sets get the largest value everywhere.
    """
    n = len(offsets) - 1
    empty = np.iinfo(np.uint64).max
    out = np.full((n, size), empty, np.uint64)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    seeds = words.keys(2 * size, 3)
    for turn in range(2 * size):
        if not len(hashes):
            break
        thrown = words.mix(hashes ^ seeds[turn])
        if turn < size:
            bins = ((thrown >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        else:
            bins = np.uint64(turn - size)
        value = (np.uint64(turn) << np.uint64(32)) | (thrown & np.uint64(0xFFFFFFFF))
        np.minimum.at(flat, owner * size + bins.astype(np.int64), value)
        open_sets = (out == empty).any(axis=1)
        still = open_sets[owner]
        if not still.all():
            hashes, owner = hashes[still], owner[still]
    return out


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word shingles, and the offsets of the sets."""
    shingles, ends = words.shingle_hashes(*words.word_hashes(texts), WORDS)
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[ends[:-1][ends[:-1] < len(shingles)]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[ends]


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands of how many coordinates find pairs at a similarity, equally surely for each."""
    rows = max(1, int(math.log(BAND_AGREES) / math.log(percent / 100))) if percent < 100 else 8
    agree = (percent / 100) ** rows
    return (math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1), rows


def _signatures(batches, bands_wanted: int, rows: int):
    """Per document: number of shingles, two hashes of the whole set, and a hash for each band."""
    seeds = words.keys(rows, 4)
    places = words.keys(bands_wanted, 5)
    for batch in words.slices(batches, "text"):
        hashes, ends = shingle_sets(batch.column(1))
        n = np.diff(ends)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(hashes + np.uint64(7)))])
        other = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(hashes + np.uint64(11)))])
        coordinates = sketch(hashes, ends, bands_wanted * rows).reshape(len(n), bands_wanted, rows)
        bands = words.mix((words.mix(coordinates) * seeds).sum(axis=2, dtype=np.uint64) + places)
        bands = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * bands_wanted, pa.int32()), pa.array(bands.reshape(-1).view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n), *(pa.array((x[ends[1:]] - x[ends[:-1]]).view(np.int64)) for x in (total, other)), bands],
            ["id", "n_shingles", "set_a", "set_b", "bands"],
        )


def similar(a: np.ndarray, b: np.ndarray, intersection: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of a and b elements with this intersection are linked."""
    return 100 * intersection >= percent * (a + b - intersection)


def _set_links(hashes: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets are linked, from exact intersections of all pairs."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(hashes, kind="stable")
    column = np.cumsum(np.concatenate([[0], hashes[order][1:] != hashes[order][:-1]]))
    shared = np.bincount(column)[column] > 1
    owner, column = owner[order][shared], column[shared]
    common = np.zeros((n, n))
    width = 4096
    if len(column):
        column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]]))
        cuts = np.searchsorted(column, np.arange(0, column[-1] + width + 1, width))
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            has = np.zeros((n, min(width, column[-1] + 1 - k * width)), np.float32)
            has[owner[a:b], column[a:b] - k * width] = 1
            common += has @ has.T
    return similar(sizes[:, None], sizes[None, :], common, percent)


def _verified(group: pa.Table, percent: int) -> pa.Table:
    """Links of one comparison task: each document with the smallest one it reaches there."""
    group = group.sort_by([("cluster", "ascending"), ("id", "ascending")]).combine_chunks()
    ids, cluster = group["id"].to_numpy(), group["cluster"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], cluster[1:] != cluster[:-1]]))
    texts = group["text"].combine_chunks()
    left, right = [], []
    for a, b in zip(starts, [*starts[1:], len(ids)], strict=True):
        part = texts.slice(a, b - a)
        label = local_components(_set_links(*shingle_sets(part.chunk(0) if isinstance(part, pa.ChunkedArray) else part), percent))
        hung = np.flatnonzero(label != np.arange(b - a))
        left.append(ids[a:b][hung])
        right.append(ids[a:b][label[hung]])
    return pa.table({"id": np.concatenate(left), "to": np.concatenate(right)})


def near_duplicates(docs: DataFrame, percent: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of so many percent or more.

    Returns one row for each row of docs: doc_id, n_shingles (size of its set),
    component_id (smallest id that it reaches over links, its own included) and
    kept (whether it is that one).

    A shorter text has its whole word sequence as its only shingle. Null texts
    and texts without words link with nothing, nor do rows without an id, which
    stay. Rows that share an id are one document. Other columns are ignored.

    Documents with equal sets are joined first. The others become candidates
    when one of their bands agrees; within the clusters that candidates form,
    every pair is compared on full sets, in blocks, so no link depends on which
    candidates met and a large group is spread over many tasks.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    shape = band_shape(percent)
    signed = docs.mapInArrow(lambda batches: _signatures(batches, *shape), "id long, n_shingles long, set_a long, set_b long, bands array<long>")
    signed = save(signed, "sketches")
    equal = ["n_shingles", "set_a", "set_b"]
    first = save(signed.where("n_shingles > 0 and id is not null").groupBy(*equal).agg(F.min("id").alias("first")), "texts")
    buckets = signed.join(first.select(F.col("first").alias("id")), "id", "left_semi").select("id", F.explode("bands").alias("bucket"))
    clusters = components(hub_links(buckets)).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    members = clusters.join(signed.select("id", F.col("n_shingles").alias("weight")).distinct(), "id")
    blocks = comparison_blocks(members, BLOCK_DOCUMENTS, BLOCK_SHINGLES)
    blocks = save(blocks.select("task", "cluster", "id"), "blocks")
    links = (
        docs.join(small(blocks), "id").select("task", "cluster", "id", "text")
        .groupBy("task").applyInArrow(lambda group: _verified(group, percent), "id long, to long")
    )
    component = components(links).withColumnRenamed("node", "first")
    return (
        signed.select("id", *equal).join(first, equal, "left").join(component, "first", "left")
        .select(
            F.col("id").alias("doc_id"), "n_shingles",
            F.coalesce("component", "first", "id").alias("component_id"),
            F.coalesce(F.coalesce("component", "first", "id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def remove_near_duplicates(docs: DataFrame, percent: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each near-duplicate group, with all its columns; see near_duplicates.

    The one with the smallest id stays. Of rows that share its id only one stays.
    """
    groups = save(near_duplicates(docs, percent, id_column, text_column).groupBy("doc_id").agg(F.first("kept").alias("kept"), F.count("*").alias("n")), "groups")
    own = free_name(docs, "_id")
    same = F.col(id_column).cast("long") == F.col(own)

    def ids(condition: str) -> DataFrame:
        return small(save(groups.where("doc_id is not null").where(condition).select(F.col("doc_id").alias(own)), "ids"))

    alone = docs.join(ids("not kept or n > 1"), same, "left_anti")
    return alone.union(docs.join(ids("kept and n > 1"), same, "left_semi").dropDuplicates([id_column]))
