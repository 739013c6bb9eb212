"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcube.llm.graph import save

#: Components are compared in whole steps of one part in so many, so scores are exact and equal on every machine.
STEPS = 256
#: Positives of an anchor, and negatives for each of them.
POSITIVES, NEGATIVES = 5, 5
#: A negative scores from so many to so many percent of its positive.
LEAST_PERCENT, MOST_PERCENT = 80, 100
#: Candidates and anchors that meet in one task.
BLOCK_CANDIDATES, BLOCK_ANCHORS = 16_384, 4_096
#: Children of a tree node, and the most rows of a node that is searched as a whole.
CHILDREN, LEAF = 16, 512


class Node(NamedTuple):
    """A part of the candidates within a radius of its centre; leaves have rows, others have children."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray | None
    children: list[Node]


def cover_tree(x: np.ndarray) -> Node:
    """A cover tree over vectors that an extra component brings to the same length.

    Then the largest inner product with a query belongs to the nearest vector. On
    each level centres are picked one by one, always the vector farthest from
    all before; when the last is picked, every vector lies within the covering
    radius of one, and the centres lie at least so far apart. Radii are measured,
    so a level shrinks as the vectors allow, in however many dimensions.
    """
    square = (x * x).sum(axis=1)
    most = square.max(initial=0.0)
    y = np.column_stack([x, np.sqrt(most - square)])
    blur = 1e-6 * np.sqrt(most)  # rounding of distances

    def distance(rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(np.maximum(2 * most - 2 * (y[rows] @ y[centre]), 0))

    def grow(rows: np.ndarray, centre: int, away: np.ndarray) -> Node:
        radius = float(away.max()) + blur
        if len(rows) <= LEAF or radius <= 2 * blur:
            return Node(x[centre], radius, rows, [])
        owner, centres = np.zeros(len(rows), np.int64), [centre]
        while len(centres) < CHILDREN and away.max() > blur:
            centres.append(int(rows[away.argmax()]))
            other = distance(rows, centres[-1])
            closer = other < away
            owner[closer] = len(centres) - 1
            away = np.where(closer, other, away)
        parts = [np.flatnonzero(owner == k) for k in range(len(centres))]
        return Node(x[centre], radius, None, [grow(rows[part], c, away[part]) for part, c in zip(parts, centres, strict=True) if len(part)])

    rows = np.arange(len(x))
    return grow(rows, 0, distance(rows, 0))


def best_in_windows(tree: Node, x: np.ndarray, allowed: np.ndarray, query: np.ndarray, windows: list[tuple[float, float]], wanted: int) -> list[list[tuple[int, int]]]:
    """For each window of scores, the first rows in it as (score, row): higher scores first, then lower rows.

    Nodes are taken in the order of the highest score that their radius allows.
    One whose possible scores lie outside all windows, or below what these hold
    already, is left out; the rows of a leaf are scored exactly.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in windows]
    length = float(np.sqrt(query @ query))

    def useful(low: float, high: float) -> bool:
        return any(high >= a and low <= b and (len(have) < wanted or high >= have[-1][0]) for (a, b), have in zip(windows, found, strict=True))

    def reach(node: Node) -> tuple[float, float]:
        middle, spread = float(query @ node.centre), length * node.radius + 0.5
        return middle - spread, middle + spread

    low, high = reach(tree)
    heap = [(-high, 0, low, tree)]
    pushed = 1
    while heap:
        high, _, low, node = heapq.heappop(heap)
        if not useful(low, -high):
            continue
        for child in node.children:
            low, high = reach(child)
            if useful(low, high):
                heapq.heappush(heap, (-high, pushed, low, child))
                pushed += 1
        if node.rows is None:
            continue
        rows = node.rows[allowed[node.rows]]
        scores = x[rows] @ query
        order = np.lexsort((rows, -scores))
        rows, falling = rows[order], -scores[order]
        for k, (a, b) in enumerate(windows):
            first = int(np.searchsorted(falling, -b))
            last = min(first + wanted, int(np.searchsorted(falling, -a, side="right")))
            if first < last:
                new = zip((-falling[first:last]).astype(np.int64).tolist(), rows[first:last].tolist(), strict=True)
                found[k] = sorted([*found[k], *new], key=lambda s: (-s[0], s[1]))[:wanted]
    return found


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    flat = lists.combine_chunks().flatten().to_numpy().astype(np.float64)
    return flat.reshape(len(lists), -1)


def _meet(search):
    """Runs search(anchor row, ids, labels, score) for all anchors of a task, where score finds rows in the tree of its candidates."""

    def task(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = []
        if len(candidates) and len(anchors):
            candidates = candidates.sort_by("id")
            ids, labels = candidates["id"].to_numpy(), np.asarray(candidates["label"].to_pylist(), object)
            x = _matrix(candidates["x"])
            tree = cover_tree(x)
            for anchor, query in zip(anchors.drop_columns(["x"]).to_pylist(), _matrix(anchors["x"]), strict=True):
                rows += search(anchor, ids, labels, lambda allowed, windows, wanted, query=query: best_in_windows(tree, x, allowed, query, windows, wanted))
        return rows

    return task


def _positives(anchor, ids, labels, score):
    [best] = score((labels == anchor["label"]) & (ids != anchor["id"]), [(-np.inf, np.inf)], POSITIVES)
    return [(anchor["id"], int(ids[row]), value) for value, row in best]


def _negatives(anchor, ids, labels, score):
    windows = [(-(-LEAST_PERCENT * p["score"] // 100), MOST_PERCENT * p["score"] // 100) for p in anchor["positives"]]
    found = score(labels != anchor["label"], windows, NEGATIVES)
    return [(anchor["id"], p["id"], p["score"], int(ids[row]), value) for p, best in zip(anchor["positives"], found, strict=True) for value, row in best]


def _search(vectors: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """Every anchor against all vectors of its length, in blocks of both."""
    n, m = vectors.count(), anchors.count()
    parts, others = 1 + n // BLOCK_CANDIDATES, 1 + m // BLOCK_ANCHORS
    task = ["length", "part", "other"]
    left = vectors.withColumns({"part": F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"), "other": F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})
    right = anchors.withColumns({"other": F.pmod(F.xxhash64("id"), F.lit(others)).cast("int"), "part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))})
    names = [column.split()[0] for column in schema.split(", ")]
    meet = _meet(search)

    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        rows = meet(candidates, queries)
        return pa.table({name: pa.array([row[k] for row in rows], pa.int64()) for k, name in enumerate(names)})

    return left.groupBy(*task).cogroup(right.groupBy(*task)).applyInArrow(run, schema)


def _first(rows: DataFrame, keys: list[str], score: str, tie: str, most: int) -> DataFrame:
    """The best rows of all blocks, with their rank."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), tie))
    return rows.withColumn("rank", rank.cast("int")).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """For anchors and each of their nearest rows of the same label, the best rows of other labels that score nearly as high.

    is_anchor is a condition on vectors. A score is the inner product with the
    anchor, in whole steps; higher ones come first, equal ones by smaller id. The
    first POSITIVES other rows of its label are an anchor's positives. Negatives
    of a positive score LEAST_PERCENT to MOST_PERCENT of what it scores; the first
    NEGATIVES of them are returned: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score.

    Rows without id, label or components take no part, nor do those with a null
    or non-finite component. Rows only meet others of their length. Of rows that
    share an id one counts, the one with the least label and components. Scores are
    exact up to 2^53. Other columns are ignored.

    Every anchor is searched against all rows, in blocks; within a block a cover
    tree skips what can't score within the windows.
    """
    component = F.col(vector_column)
    sound = (F.size(component) > 0) & F.forall(component, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull() & sound).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
        F.transform(component, lambda v: F.floor(v.cast("double") * STEPS)).alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "x", "anchor")).alias("row")).select("id", "row.*", F.size("row.x").alias("length"))
    rows = save(rows, "candidates")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    positives = _first(_search(rows, anchors, _positives, "anchor_id long, id long, score long"), ["anchor_id"], "score", "id", POSITIVES)
    positives = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("id", "score"))).alias("positives"))
    anchors = save(anchors.join(positives, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    found = _search(rows, anchors, _negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    found = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
