"""A tokenized corpus as Parquet list columns, in document order, read back by column.

Each file holds a range of documents in ascending order. Ids are delta-encoded
and compressed, row groups have a fixed size, and page indexes let a reader fetch
some documents' ids, or the counts alone, without touching the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieveline.llm.common import slices
from sieveline.llm.tokens import id_lists, text_encoder

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10

_LAYOUT = {
    "compression": "zstd",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding for integers without a dictionary
    "parquet.enable.dictionary": "false",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    A null or empty text is written as the end id alone. Rows with the same or a
    null ``doc_id`` are all written, nulls first. Other columns are left out.

    Columns: ``doc_id``, ``n_tokens``, ``part`` (number of the file's range),
    ``start_in_part`` (ids before the document in its range) and ``token_ids``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, before = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            for rows in slices(batch):
                ids = [i + end for i in encoder.encode([t or "" for t in rows.column("text").to_pylist()])]
                counts = np.array([len(i) // 4 for i in ids], np.int64)
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(counts), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), id_lists(ids)],
                    ["doc_id", "n_tokens", "part", "start_in_part", "token_ids"],
                )

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(run, "doc_id long, n_tokens long, part int, start_in_part long, token_ids array<int>")
    encoded.write.options(**_LAYOUT).parquet(path)


def document_starts(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` and ``n_tokens`` of every document, without reading any ids."""
    rows = spark.read.parquet(path)
    return _with_starts(rows, rows).select("doc_id", "start", "n_tokens")


def _with_starts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``start``: the ids in all earlier ranges and in the own range before the document."""
    totals = counts.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each written file.
    parts = totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("start_in_part"))


def ids_digest(rows: DataFrame, ids: str = "token_ids") -> DataFrame:
    """Replace the id lists by ``ids_crc32``, the crc32 of the ids as little-endian unsigned 32-bit integers."""
    kept = [f for f in rows.schema.fields if f.name != ids]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["ids_crc32 long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids)
            offsets = lists.offsets.to_numpy()
            values = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            crc = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(crc, pa.int64())], [*(f.name for f in kept), "ids_crc32"])

    return rows.mapInArrow(run, schema)


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the checksum of the ids, all from the written files."""
    rows = spark.read.parquet(path)
    return _with_starts(ids_digest(rows), rows).select("doc_id", "start", "n_tokens", "ids_crc32")
