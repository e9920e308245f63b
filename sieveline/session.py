"""Session settings the operators rely on, and where their tables live."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Interpret and display timestamps in UTC; dates derived from times are UTC dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def compile_long_rows(spark: SparkSession) -> None:
    """Let Spark split the code for wide rows, unless the session names a limit.

    The JVM never compiles a method of more than 8000 bytes. The rules and times of a feed
    pass that when fused into one method, and are then interpreted for every row.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, "8000")


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Jobs write their tables, checkpoints and models below this folder, so a
    lost executor never loses work that another stage still needs.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for tables and checkpoints")
        # A single-machine session without a configured folder gets a fresh scratch folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sieveline-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


# Version of the table and checkpoint layout below the storage root. It changes
# whenever a stage's tables or checkpoints change shape, so a stream never
# resumes from a checkpoint written for another layout.
LAYOUT = "layout-4"


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder below the storage root for one job's outputs."""
    return os.path.join(storage_root(spark), "sieveline", LAYOUT, *parts)
