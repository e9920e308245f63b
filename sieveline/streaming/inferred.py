"""Ingestion of JSON feeds without a declared schema.

The schema is inferred from the files as they land, saved, and reused by later
runs. A field takes its type from the first file with a value for it and keeps it;
a field seen for the first time becomes a new column. A value that doesn't fit its
column is kept as text in ``rescued``, so a feed that changes loses nothing.

Two checkpointed streams read each landed file once: the first notes the types of
its fields, the second appends its rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieveline.streaming import ingest

RESCUED = "rescued"
LINE = T.StructType([T.StructField("value", T.StringType())])
SEEN = "file string, landed_at timestamp, types string"
SAVED = "name string, type string, place bigint"
FIELDS = "map<string,variant>"


def note_types(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Append the field types of newly landed files to ``sink``: each task adds every combination it meets once per file."""
    fields = F.from_json("value", FIELDS)
    types = F.to_json(F.transform_values(fields, lambda _, v: F.schema_of_variant(v)))
    lines = ingest.read_landed(spark, source, LINE, "text")
    noted = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("landed_at"), types.alias("types"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in batches:
            distinct = pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([])
            new = [row for row in distinct.to_pylist() if tuple(row.values()) not in met]
            met.update(tuple(row.values()) for row in new)
            if new:
                yield pa.RecordBatch.from_pylist(new, batch.schema)

    ingest.append_to_table(noted.where("types is not null").mapInArrow(run, SEEN), sink, checkpoint)


def saved_fields(spark: SparkSession, path: str) -> DataFrame:
    """The saved schema, one row per field."""
    try:
        return spark.read.schema(SAVED).parquet(path)
    except AnalysisException:  # nothing saved yet
        return spark.createDataFrame([], SAVED)


def column_type(types: Column) -> Column:
    """The column type for the set of types that a field has in one file: text, unless all values are numbers or all are boolean."""
    whole, boolean = F.forall(types, lambda t: t == "BIGINT"), F.forall(types, lambda t: t == "BOOLEAN")
    number = F.forall(types, lambda t: t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"))
    return F.when(whole, "bigint").when(number, "double").when(boolean, "boolean").otherwise("string")


def extend_schema(spark: SparkSession, seen: str, saved: str) -> T.StructType:
    """Save the fields that ``saved`` lacks, with the type of the first file that has a value for them; returns the whole schema.

    Known fields never change. A run stopped before it saved is made up for by the next. A field
    called ``rescued``, or like a known one but for case, gets no column; its values are rescued.
    """
    known = saved_fields(spark, saved)
    met = spark.read.schema(SEEN).parquet(seen).select("file", "landed_at", F.explode(F.from_json("types", "map<string,string>")).alias("name", "type"))
    per_file = met.where((F.col("type") != "VOID") & (F.lower("name") != RESCUED)).groupBy("name", "landed_at", "file").agg(F.collect_set("type").alias("types"))
    # Column names ignore case; of names that differ in case alone, the first gets the column.
    first = per_file.groupBy(F.lower("name").alias("key")).agg(F.min(F.struct("landed_at", "file", "name", "types")).alias("first"))
    new = first.join(known.select(F.lower("name").alias("key")), "key", "left_anti").select("first.*").withColumn("type", column_type(F.col("types")))
    place = F.row_number().over(Window.orderBy("landed_at", "file", "name")) + known.count()  # one row per field
    rows = new.select("name", "type", place.cast("bigint").alias("place")).collect()
    if rows:
        spark.createDataFrame(rows, SAVED).coalesce(1).write.mode("append").parquet(saved)
    fields = saved_fields(spark, saved).orderBy("place").collect()
    return T.StructType([T.StructField(r["name"], T._parse_datatype_string(r["type"])) for r in fields] + [T.StructField(RESCUED, T.StringType())])


def typed_rows(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Records as columns of ``schema``; ``rescued`` lists what has no place in them as ``name=value``, separated by commas.

    A line that is no JSON object is rescued whole. An explicit null counts as a missing value.
    """
    parsed = lines.select("value", F.transform_values(F.from_json("value", FIELDS), lambda _, v: F.try_variant_get(v, "$", "string")).alias("record"))
    columns, kept = [], []
    for field in schema.fields[:-1]:
        text = F.col("record")[field.name]
        value = text.try_cast(field.dataType)
        # '007' is a number, but not the text that landed.
        fits = value.cast("string") == text if field.dataType in (T.LongType(), T.BooleanType()) else value.isNotNull()
        columns.append(F.when(fits, value).alias(field.name))
        kept.append(F.when(fits, F.lit(field.name)))
    fitting = F.array_compact(F.array(*kept)) if kept else F.array().cast("array<string>")
    left = F.map_filter("record", lambda name, text: text.isNotNull() & ~F.array_contains(fitting, name))
    listed = F.array_join(F.transform(F.map_entries(left), lambda e: F.concat(e["key"], F.lit("="), e["value"])), ",")
    rescued = F.when(F.col("record").isNull(), F.col("value")).when(F.size(left) > 0, listed)
    return parsed.select(*columns, rescued.alias(RESCUED))


def ingest_inferred(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Append the JSON files landed in ``source`` since the last call to the table in ``folder``; returns the whole table.

    Earlier rows have null in columns that came later. A field that lands between the two
    streams is rescued, and gets its column with the next call.
    """
    at = {name: os.path.join(folder, name) for name in ("seen", "seen_checkpoint", "schema", "table", "table_checkpoint")}
    note_types(spark, source, at["seen"], at["seen_checkpoint"])
    schema = extend_schema(spark, at["seen"], at["schema"])
    lines = ingest.read_landed(spark, source, LINE, "text")
    ingest.append_to_table(typed_rows(lines, schema), at["table"], at["table_checkpoint"])
    return spark.read.schema(schema).parquet(at["table"])
