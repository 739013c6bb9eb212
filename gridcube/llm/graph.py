"""Connected components, and exact comparison of every pair within clusters of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcube.sources.workdir import fresh_dir


def save(df: DataFrame, purpose: str) -> DataFrame:
    """df written to the shared folder and read back, so later steps neither repeat nor lose it."""
    path = fresh_dir(df.sparkSession, purpose) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Saved tables of up to so many rows are broadcast, larger ones are joined by shuffle.
SMALL_ROWS = 500_000


def small(saved: DataFrame, values: Column | None = None) -> DataFrame:
    """A saved table of narrow rows, marked for broadcast if a count proves it small, else for hashing.

    Rows with arrays count as often as the given column says.
    """
    size = saved.count() if values is None else saved.agg(F.sum(values + 1)).first()[0] or 0
    return F.broadcast(saved) if size <= SMALL_ROWS else saved.hint("shuffle_hash")


def free_name(df: DataFrame, name: str) -> str:
    """name, with as many underscores behind it as it takes to clash with no column."""
    while name.lower() in (c.lower() for c in df.columns):
        name += "_"
    return name


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches.

    links has two id columns, in any order and with repeats. Returns one row
    (node, component) for each id that a link joins to another; the smallest id
    of a component is its own component.

    Alternates large-star and small-star steps: each hangs the neighbours of a
    node on the smallest of them, until all trees have depth one. A node with
    many neighbours is pre-aggregated and its join rows can be split.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    edges = save(edges, "components")
    while _unfinished(edges):
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        large = (
            both.join(least, "node").where(F.col("to") > F.col("node"))
            .select(F.col("to").alias("node"), F.least("least", "node").alias("to"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("to")), F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("e")
        )
        edges = save(small.select("e.*").where("node != to").distinct(), "components")
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).union(roots)


def _unfinished(edges: DataFrame) -> bool:
    """Whether a node hangs on two others, or on one that hangs itself."""
    ends = edges.select("node", F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        edges.select(F.col("to"), F.lit(0), F.lit(1))
    )
    ends = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return not ends.where("hangs > 1 or (hangs = 1 and holds = 1)").isEmpty()


def hub_links(buckets: DataFrame) -> DataFrame:
    """Links (id, hub) from each id to the smallest id of its buckets; buckets has columns bucket, id."""
    hubs = buckets.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    return buckets.join(hubs.select("bucket", "hub"), "bucket").where("id != hub").select("id", "hub").distinct()


def comparison_blocks(members: DataFrame, rows: int, weight: int) -> DataFrame:
    """Deal members of clusters out to tasks of bounded size in which all pairs of a cluster meet.

    members has columns cluster, id and weight, and others that are kept. A
    cluster of more than rows members or more than weight is split into k
    blocks; its members are then repeated k times, once for each partner block.
    Small clusters share tasks. Adds the columns task, cluster, one, two and
    block: in a task, members of block one meet those of block two.
    """
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("weight").alias("w"))
    sizes = save(sizes.withColumn("blocks", F.ceil(F.greatest(F.col("n") / rows, F.col("w") / weight)).cast("int")), "clusters")
    total = sizes.where("blocks <= 1").agg(F.sum("n"), F.sum("w")).first()
    tasks = 1 + int(max((total[0] or 0) / rows, (total[1] or 0) / weight))
    partner = F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks"), F.lit(1)) - 1))
    return (
        members.join(sizes.select("cluster", "blocks"), "cluster")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.greatest("blocks", F.lit(1))).cast("int"))
        .withColumn("partner", partner)
        .withColumn("one", F.least("block", "partner"))
        .withColumn("two", F.greatest("block", "partner"))
        .withColumn("task", F.when(F.col("blocks") <= 1, F.pmod(F.xxhash64("cluster"), F.lit(tasks))).otherwise(F.xxhash64("cluster", "one", "two")))
        .drop("blocks", "partner")
    )


def local_components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the smallest row that it reaches."""
    label = np.arange(len(linked))
    while True:
        nearest = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1, initial=len(linked)))
        nearest = nearest[nearest]
        if (nearest == label).all():
            return label
        label = nearest
