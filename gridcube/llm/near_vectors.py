"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcube.llm.graph import comparison_blocks, components, local_components, save
from gridcube.llm.words import hash_spans

LEAST_COSINE = 0.9
#: The cells are fitted to at most so many vectors, those with the least hashed ids.
SAMPLE = 16_384
#: Vectors for each cell, and the most cells that the sample can carry.
CELL_VECTORS, MOST_CELLS = 2_048, 1_024
#: Each vector is compared in the cell of its nearest centre and is a guest in the next ones.
PROBES = 8
BLOCK_VECTORS = 2_048


def directions(vectors: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Unit vectors in double precision, as (row numbers, matrix) for each length.

    Rows that are null, zero, or hold a null or non-finite component are left out.
    """
    vectors = vectors.cast(pa.list_(pa.float64()))
    lengths = np.asarray(vectors.value_lengths().fill_null(0))
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    found = []
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        x = flat[starts[rows][:, None] + np.arange(length)]
        with np.errstate(all="ignore"):
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
        good = np.isfinite(x).all(axis=1)
        if good.any():
            found.append((rows[good], x[good]))
    return found


def spherical_kmeans(x: np.ndarray, cells: int, steps: int = 10) -> np.ndarray:
    """Unit centres of so many cells, or fewer if there are fewer vectors."""
    x = np.unique(x, axis=0)
    centres = x[np.random.default_rng(0).permutation(len(x))[:cells]]
    for _ in range(steps):
        likeness = x @ centres.T
        cell = likeness.argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, x)
        length = np.sqrt((sums * sums).sum(axis=1))
        full = length > 1e-9
        centres[full] = sums[full] / length[full, None]
        centres[~full] = x[np.argsort(likeness.max(axis=1))[: (~full).sum()]]
    return centres


def fit_cells(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Cell centres for each vector length, from a bounded sample of columns id, vector."""
    rows = vectors.count()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    found = directions(sample["vector"].combine_chunks()) if len(sample) else []
    return {
        x.shape[1]: spherical_kmeans(x, int(min(MOST_CELLS, np.ceil(rows * len(x) / len(sample) / CELL_VECTORS))))
        for _, x in found
    }


def _prepared(batches):
    """Unit vectors with two hashes of their components; rows without a direction have no vector."""
    for batch in batches:
        n = batch.num_rows
        units, hashes = [None] * n, np.zeros((2, n), np.int64)
        for rows, x in directions(batch.column(1)):
            data = np.ascontiguousarray(x + 0.0).view(np.uint8).reshape(-1)
            starts = np.arange(len(x)) * x.shape[1] * 8
            hashes[0, rows] = hash_spans(data, starts, starts + x.shape[1] * 8).view(np.int64)
            hashes[1, rows] = hash_spans(data ^ 255, starts, starts + x.shape[1] * 8).view(np.int64)
            for row, unit in zip(rows, x, strict=True):
                units[row] = unit
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(units, pa.list_(pa.float64())), pa.array(hashes[0]), pa.array(hashes[1])],
            ["id", "unit", "hash_a", "hash_b"],
        )


def _placed(centres: dict[int, np.ndarray]):
    """Adds to each unit vector the cells in which it is compared, the nearest first."""

    def place(batches):
        for batch in batches:
            cells: list = [None] * batch.num_rows
            for rows, x in directions(batch.column(2)):
                length = x.shape[1]
                if length in centres:
                    likeness = x @ centres[length].T
                    probes = min(PROBES, likeness.shape[1])
                    near = np.argpartition(-likeness, probes - 1, axis=1)[:, :probes]
                    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(likeness, near, axis=1), axis=1), axis=1)
                else:
                    near = np.zeros((len(x), 1), int)
                for row, own in zip(rows, near, strict=True):
                    cells[row] = own + (length << 12)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], [*batch.schema.names, "cells"])

    return place


def _compared(group: pa.Table) -> pa.Table:
    """Links of one comparison task: per vector, how many it gained and the least it reaches."""
    parts: list[list[np.ndarray]] = [[], [], []]
    order = np.argsort(group["cluster"].to_numpy(), kind="stable")
    group = group.take(pa.array(order)).combine_chunks()
    cell_of = group["cluster"].to_numpy()
    for cell in np.unique(cell_of):
        a, b = np.searchsorted(cell_of, [cell, cell + 1])
        part = group.slice(a, b - a).sort_by("id").combine_chunks()
        ids, copies, block = (part[c].to_numpy() for c in ("id", "copies", "block"))
        n = len(ids)
        x = np.asarray(part["unit"].combine_chunks().flatten()).reshape(n, -1)
        counts = np.asarray(part["cells"].combine_chunks().value_lengths())
        cells = np.asarray(part["cells"].combine_chunks().flatten())
        home = cells[np.cumsum(counts) - counts]
        linked = x @ x.T >= LEAST_COSINE
        np.fill_diagonal(linked, False)
        one, two = part["one"][0].as_py(), part["two"][0].as_py()
        if one != two:
            linked &= block[:, None] != block[None, :]
        linked &= (home == cell)[:, None] | (home == cell)[None, :]
        i, j = np.nonzero(linked)
        member = np.zeros((n, int(cells.max() - cells.min()) + 1), bool)
        member[np.repeat(np.arange(n), counts), cells - cells.min()] = True
        # a pair that also meets in the other's home counts in the lower of the two cells
        for p, q in ((i, j), (j, i)):
            again = (home[p] == cell) & (home[q] < cell) & member[p, home[q] - cells.min()]
            linked[i[again], j[again]] = False
        gained = linked @ copies.astype(float)
        label = local_components(linked)
        some = np.flatnonzero(gained > 0)
        for out, values in zip(parts, (ids[some], gained[some].astype(np.int64), ids[label[some]]), strict=True):
            out.append(values)
    return pa.table({k: np.concatenate(v) for k, v in zip(("id", "gained", "to"), parts, strict=True)})


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is 0.9 or more, and keep one of each linked group.

    Returns one row for each row of vectors: vec_id, n_links (other vectors
    linked directly), component_id (smallest id reachable by links, its own
    included) and kept (whether it is that one).

    Vectors that are null, zero, or hold null or non-finite components link with
    nothing, nor do rows without an id, which stay; vectors of different lengths
    never link. Rows that repeat an id are vectors of their own, under one
    component. Other columns, labels too, are ignored.

    Equal directions are counted as one vector with many copies. Each other pair
    is compared if one of the two lies in a cell in which the other is a guest,
    so a link over a cell's border is found as well.
    """
    vectors = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    schema = "id long, unit array<double>, hash_a long, hash_b long"
    units = save(vectors.mapInArrow(_prepared, schema), "directions")
    valid = units.where("unit is not null and id is not null")
    first = save(valid.groupBy("hash_a", "hash_b").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors")
    same = ["hash_a", "hash_b"]
    distinct = (
        units.join(first.withColumnRenamed("first", "id"), ["id", *same])
        .select("id", "copies", "unit").dropDuplicates(["id"])
    )
    centres = fit_cells(vectors)
    placed = distinct.mapInArrow(_placed(centres), "id long, copies long, unit array<double>, cells array<long>")
    members = placed.select("*", F.explode("cells").alias("cluster"), F.lit(1).alias("weight"))
    found = save(
        comparison_blocks(members, BLOCK_VECTORS, BLOCK_VECTORS).groupBy("task").applyInArrow(_compared, "id long, gained long, to long"),
        "links",
    )
    gained = found.groupBy(F.col("id").alias("first")).agg(F.sum("gained").alias("gained"))
    component = components(found.select("id", "to")).withColumnRenamed("node", "first")
    reached = F.coalesce("component", "first", "id")
    return (
        units.select("id", *same, F.col("unit").isNotNull().alias("valid")).join(first, same, "left")
        .join(gained, "first", "left").join(component, "first", "left")
        .select(
            F.col("id").alias("vec_id"),
            F.coalesce(F.col("copies") - 1 + F.coalesce("gained", F.lit(0)), F.lit(0)).alias("n_links"),
            reached.alias("component_id"),
            F.coalesce(reached == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
