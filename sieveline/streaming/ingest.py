"""Incremental ingestion of landed files into append-only tables.

The file source remembers which files it has read in its checkpoint and the
Parquet sink commits each micro-batch through its own log, so a stop and
restart neither loses nor repeats a row, and files landing later are picked up
by the next run. Schemas are declared, never inferred, so a malformed file
cannot change column types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

MAX_FILE_AGE = "36500d"
# Spark's setting for how many micro-batches a finished query still reports; the default keeps 100.
PROGRESS_KEPT = "spark.sql.streaming.numRecentProgressUpdates"
MOST_BATCHES = 100_000


def read_landed(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    fmt: str = "json",
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream over the files landing in ``source`` (each file read once)."""
    # By default the source skips files a week older than the newest one; late files must not be lost.
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", MAX_FILE_AGE)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def file_or_folder(path: str) -> str:
    """A pattern that matches ``path`` alone; as a pattern, the file source takes a single file as well as a folder."""
    folder, name = os.path.split(path)
    return os.path.join(folder, f"[{name[0]}]{name[1:]}")


def with_ingestion_time(stream: DataFrame, column: str = "ingestion_timestamp") -> DataFrame:
    """Add the time the row was appended; every other value stays as landed."""
    return stream.withColumn(column, F.current_timestamp())


def append_to_table(stream: DataFrame, sink: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append a stream to a Parquet table, processing everything available now, then stop."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if int(stream.sparkSession.conf.get(PROGRESS_KEPT)) < MOST_BATCHES:
        stream.sparkSession.conf.set(PROGRESS_KEPT, str(MOST_BATCHES))
    query = writer.start(sink)
    query.awaitTermination()
    return query


def with_source_file(stream: DataFrame, column: str = "source_file") -> DataFrame:
    """Name the landed file each row came from, for feeds whose records do not carry it."""
    return stream.withColumn(column, F.col("_metadata.file_path"))


def ingest_files(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    sink: str,
    checkpoint: str,
    fmt: str = "json",
    path_glob: str | None = None,
    source_file_column: str | None = None,
) -> StreamingQuery:
    """Bronze ingestion: landed files to an append-only table with an ingestion time.

    With ``source_file_column`` the file path is added from the file source's
    metadata (for records that do not name their file themselves).
    """
    stream = read_landed(spark, source, schema, fmt, path_glob)
    if source_file_column:
        stream = with_source_file(stream, source_file_column)
    return append_to_table(with_ingestion_time(stream), sink, checkpoint)
