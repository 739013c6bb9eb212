"""Where jobs write intermediate and published tables.

Jobs write under the shared folder the session names in ``spark.checkpoint.dir``
so that every executor sees the files and lost executors can be replaced.  Only
a local-mode session without that setting gets a fresh temporary folder.
"""
from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local sessions only."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="gridcube-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root}/gridcube/{purpose}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def state_dir(spark: SparkSession, purpose: str, base: str) -> str:
    """The folder in which a job keeps what it did for the archive at ``base``.

    It is the same in every run that names the same shared folder, so a job
    goes on where the last run ended.
    """
    archive = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/gridcube/{purpose}/{archive}"


def fingerprint(*tables: DataFrame) -> str:
    """A digest of all rows of the tables, whatever their order: the same as long as they hold the same."""
    found = []
    for rows in tables:
        value = F.xxhash64(*rows.columns)
        # halves of the hashes, so that sums stay exact for billions of rows
        parts = [F.sum(F.shiftrightunsigned(value, 32)), F.sum(value.bitwiseAND(0xFFFFFFFF))]
        found.append([str(v) for v in rows.agg(F.count(F.lit(1)), *parts).first()])
    return hashlib.sha256(repr(found).encode()).hexdigest()[:16]


def save(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back by all that follows."""
    path = f"{fresh_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(spark: SparkSession, df):
    """``df`` computed once and saved in the shared checkpoint folder.

    Cuts the lineage of a small frame that several branches of a job reuse,
    so each branch reads the saved rows instead of recomputing them.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)
