"""Lineage cuts, bounded samples and size-checked joins shared by the operators."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.llm.words import utf8
from sieveline.session import job_folder, storage_root
from sieveline.sources.tables import read_table

# Rows of one long column that a broadcast may hold (about 60 MB as a hash table).
BROADCAST_ROWS = 1_000_000


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from there."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(storage_root(df.sparkSession))
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder below the storage root for one run's files."""
    return job_folder(spark, "llm", name, uuid.uuid4().hex)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a fold that no text influences."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def hash_share(column: str, seed: int) -> Column:
    """A number in [0, 1) that depends on the id and the seed alone, so reruns and retries agree."""
    return F.pmod(F.xxhash64(F.col(column), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)


def sample_by_label(rows: DataFrame, label: str, key: str, total: int, seed: int = 0) -> DataFrame:
    """About ``total`` rows, shared evenly among the label values; all of a value's rows where there are fewer.

    The expected size never exceeds ``total``, whatever the input's size. Rows
    without a label are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    share = F.lit(0.0)
    for value, n in counts:
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, total / len(counts) / n))).otherwise(share)
    return rows.where(F.col(label).isNotNull() & (hash_share(key, seed) < share))


def with_small_side(df: DataFrame, small: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join ``df`` to a table of ids, shipping the ids to the rows if they are few.

    ``small`` must be cheap to count (a checkpoint). Above ``BROADCAST_ROWS`` rows
    the join is a shuffle join.
    """
    return df.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, on, how)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 2 << 20, rows: int = 4096):
    """Cut a batch into runs of at most ``rows`` rows with about ``most`` bytes of text, at least one row each."""
    _, offsets = utf8(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(offsets.searchsorted(offsets[first] + most, "right")) - 1
        last = max(first + 1, min(last, first + rows))
        yield batch.slice(first, last - first)
        first = last
