"""Exact top-k search by inner product over a vector-approximation file.

Every vector component is quantised to one byte. A scan of these cells bounds
each score from both sides, which leaves a few candidates per query. Their exact
vectors are then read in order of the best score they could have, until the
k-th score is certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieveline.llm.common import cut_lineage, new_folder

CELLS = 256
QUERY_BLOCK = 4096  # queries that one scan of the cells answers; a block is a few MB
SCAN_ROWS = 512


def scale_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``id`` and ``v``: each component, as a double, times ``scale`` and rounded down.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return rows.where(value.isNotNull() & finite).select(F.col(key).cast("long").alias("id"), whole.alias("v"))


def _write_cells(rows: DataFrame, path: str) -> tuple[int, int, int]:
    """Write ``id`` and one byte per component; returns the lowest value, the cell width and the longest vector."""
    low, high, size = rows.agg(F.min(F.array_min("v")), F.max(F.array_max("v")), F.max(F.size("v"))).first()
    low, high = low or 0, high or 0
    width = max(1, -(-(high - low + 1) // CELLS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((_matrix(batch.column("v"), size) - low) // width).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([c.tobytes() for c in cells], pa.binary())], ["id", "cells"])

    rows.mapInArrow(run, "id long, cells binary").write.parquet(path)
    return low, width, size or 0


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    """List column to a matrix; shorter vectors are filled with zeros."""
    counts = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), size), np.int64)
    out[np.arange(size) < counts[:, None]] = lists.flatten().to_numpy()
    return out


def _candidates(cells: DataFrame, queries: DataFrame, k: int, low: int, width: int, size: int) -> DataFrame:
    """Rows whose best possible score reaches the k-th score that is sure for a query, within each task's rows."""
    block = queries.toArrow()  # at most about ``QUERY_BLOCK`` rows
    ids = block.column("id").to_numpy()
    asked = _matrix(block.column("v").combine_chunks(), size).astype(np.float64) if len(ids) else np.zeros((0, size))
    # Half a cell in every direction, and a little for rounding.
    reach = np.abs(asked).sum(axis=1)[:, None] * ((width - 1) / 2) * (1 + 1e-9) + 1e-6

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sure = np.full((len(ids), k), -np.inf)  # the k best lower bounds so far
        found = []
        for batch in batches:
            for first in range(0, batch.num_rows, SCAN_ROWS):
                part = batch.slice(first, SCAN_ROWS)
                row_ids = part.column("id").to_numpy()
                codes = np.frombuffer(b"".join(part.column("cells").to_pylist()), np.uint8).reshape(len(row_ids), size)
                middle = asked @ (low + codes.astype(np.float64) * width + (width - 1) / 2).T
                middle[ids[:, None] == row_ids] = -np.inf  # no row is its own neighbour
                sure = np.partition(np.c_[sure, middle - reach], -k, axis=1)[:, -k:]
                q, r = np.nonzero((middle + reach >= sure.min(axis=1)[:, None]) & (middle > -np.inf))
                found.append((q, row_ids[r], (middle + reach[:, :1])[q, r]))
        if found:
            q, row, best = (np.concatenate(x) for x in zip(*found))
            good = best >= sure.min(axis=1)[q]
            spread = 2 * reach[q[good], 0]
            columns = [pa.array(ids[q[good]]), pa.array(row[good]), pa.array(best[good]), pa.array(best[good] - spread)]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "id", "best", "least"])

    return cells.mapInArrow(scan, "query_id long, id long, best double, least double")


def nearest(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query; ties go to the smaller id.

    Both tables have ``id`` and ``v`` (see ``scale_vectors``), ids unique. A row is
    not compared with the query of its own id. Fewer rows than ``k`` are all
    returned; a shorter vector counts as filled with zeros. Scores must fit into 64 bits.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``.
    """
    spark = rows.sparkSession
    # Of equal vectors only the first k + 1 ids can be in any result.
    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    path = new_folder(spark, "vectors")
    rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy").write.parquet(f"{path}/exact")
    exact = spark.read.parquet(f"{path}/exact")
    low, width, size = _write_cells(exact, f"{path}/cells")
    cells = spark.read.parquet(f"{path}/cells")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        _candidates(cells, asked, k, low, width, size).write.mode("append").parquet(f"{path}/candidates")

    by_sure = Window.partitionBy("query_id").orderBy(F.desc("least"), "id")
    found = spark.read.parquet(f"{path}/candidates")
    kth_sure = found.withColumn("place", F.row_number().over(by_sure)).where(F.col("place") <= k).groupBy("query_id").agg(F.min("least").alias("sure"))
    found = found.join(kth_sure, "query_id").where("best >= sure")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("best"), "id"))
    found = cut_lineage(found.select("query_id", "id", "best", order.alias("place")))

    def read_exact(part: DataFrame) -> DataFrame:
        asked = queries.select(F.col("id").alias("query_id"), F.col("v").alias("q"))
        product = F.zip_with("q", "v", lambda a, b: F.coalesce(a * b, F.lit(0)))
        return part.join(exact, "id").join(asked, "query_id").select("query_id", "id", F.aggregate(product, F.lit(0).cast("long"), lambda s, x: s + x).alias("score"))

    first = cut_lineage(read_exact(found.where(F.col("place") <= k)))
    certain = first.groupBy("query_id").agg(F.min("score").alias("certain"))
    rest = found.where(F.col("place") > k).join(certain, "query_id").where("best >= certain")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    scored = first.union(read_exact(rest.select("query_id", "id")))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
