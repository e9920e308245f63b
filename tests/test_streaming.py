import datetime as dt
import os

from pyspark.sql import functions as F

from sieveline import presets as P
from sieveline.plans import common, events
from sieveline.streaming import ingest, joins

T0 = dt.datetime(2024, 1, 1)


def test_ingest_reads_each_file_once_across_restarts(spark, tmp_path):
    land, sink, ckpt = (str(tmp_path / p) for p in ("land", "sink", "ckpt"))
    schema = P.RAW_LABEL_SCHEMA
    first = spark.createDataFrame([("U1", 1, "2024-01-02", "f1", T0), ("U1", 1, "2024-01-02", "f1", T0)], schema)
    first.write.mode("append").json(land)
    ingest.ingest_files(spark, land, schema, sink, ckpt)
    ingest.ingest_files(spark, land, schema, sink, ckpt)
    assert spark.read.parquet(sink).count() == 2
    spark.createDataFrame([("U2", 0, "bad", "f2", T0)], schema).write.mode("append").json(land)
    ingest.ingest_files(spark, land, schema, sink, ckpt)
    out = spark.read.parquet(sink)
    assert out.count() == 3
    assert out.where(F.col("ingestion_timestamp").isNull()).count() == 0
    assert sorted(r.label_available_date for r in out.collect()) == ["2024-01-02", "2024-01-02", "bad"]


def test_stream_join_emits_matches_and_expires_unmatched(spark, tmp_path):
    insp_dir, lbl_dir = str(tmp_path / "insp"), str(tmp_path / "lbl")
    insp_schema = "unit_id string, timestamp timestamp"
    lbl_schema = "unit_id string, is_defective long, label_available_date timestamp"
    spark.createDataFrame([("A", T0), ("B", T0), ("C", T0), ("D", T0)], insp_schema).write.parquet(insp_dir + "/1")
    spark.createDataFrame(
        [("A", 1, T0 + dt.timedelta(days=2)), ("B", 0, T0 + dt.timedelta(days=35)), ("C", 1, T0)], lbl_schema
    ).write.parquet(lbl_dir + "/1")
    insp = spark.readStream.schema(insp_schema).parquet(insp_dir + "/*")
    lbl = spark.readStream.schema(lbl_schema).parquet(lbl_dir + "/*")
    joined = joins.delayed_label_join_stream(
        insp, lbl, "unit_id", "timestamp", "label_available_date", ("unit_id", "timestamp"),
        ("is_defective", "label_available_date"), 35, "35 days", "1 day",
    )
    sink, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    ingest.append_to_table(joined, sink, ckpt)
    ingest.append_to_table(joined, sink, ckpt)
    first = {r.unit_id: r.is_defective for r in spark.read.parquet(sink).collect()}
    assert first == {"A": 1, "B": 0}
    # Sentinel rows far in the future advance both watermarks so C and D expire.
    spark.createDataFrame([("Z", T0 + dt.timedelta(days=200))], insp_schema).write.parquet(insp_dir + "/2")
    spark.createDataFrame([("Y", 0, T0 + dt.timedelta(days=200))], lbl_schema).write.parquet(lbl_dir + "/2")
    ingest.append_to_table(joined, sink, ckpt)
    ingest.append_to_table(joined, sink, ckpt)
    rows = sorted((r.unit_id, r.is_defective) for r in spark.read.parquet(sink).where("unit_id != 'Z'").collect())
    assert rows == [("A", 1), ("B", 0), ("C", None), ("D", None)]


def test_ingest_names_the_landed_file_when_records_do_not(spark, tmp_path):
    land, sink, ckpt = (str(tmp_path / p) for p in ("land", "sink", "ckpt"))
    schema = "unit_id string, is_defective long"
    spark.createDataFrame([("U1", 1), ("U2", 0)], schema).coalesce(1).write.json(land)
    ingest.ingest_files(spark, land, spark.createDataFrame([], schema).schema, sink, ckpt, source_file_column="source_file")
    rows = spark.read.parquet(sink).collect()
    assert len(rows) == 2 and all(r.source_file.endswith(".json") for r in rows)


def landed_label(name: str) -> tuple:
    return (name, 1, "2024-01-02", f"{name}.json", T0)


def test_a_file_with_an_old_modification_time_is_ingested(spark, tmp_path):
    land, sink, ckpt = (str(tmp_path / p) for p in ("land", "sink", "ckpt"))
    spark.createDataFrame([landed_label("U1")], P.RAW_LABEL_SCHEMA).coalesce(1).write.json(land)
    ingest.ingest_files(spark, land, P.RAW_LABEL_SCHEMA, sink, ckpt)
    before = {f.name for f in (tmp_path / "land").glob("*.json")}
    spark.createDataFrame([landed_label("U2")], P.RAW_LABEL_SCHEMA).coalesce(1).write.mode("append").json(land)
    for late in (f for f in (tmp_path / "land").glob("*.json") if f.name not in before):
        os.utime(late, (late.stat().st_mtime - 30 * 86400,) * 2)
    ingest.ingest_files(spark, land, P.RAW_LABEL_SCHEMA, sink, ckpt)
    assert {r.unit_id for r in spark.read.parquet(sink).collect()} == {"U1", "U2"}


def test_the_spine_table_grows_by_new_rows_and_equals_the_join(spark, sf_small, tmp_path):
    inspections, labels = common.clean_inspections(spark, sf_small), common.clean_labels(spark, sf_small)
    root, sizes = str(tmp_path / "spine"), []
    for cutoff in ("2022-01-01", "2024-01-01", "2024-01-01", "2030-01-01"):
        known = [f.where(F.col("arrived_at") < cutoff) for f in (inspections, labels)]
        spine, expected = events.extend_spine(spark, *known, root), events.spine_of(events.join_events(*known))
        assert spine.columns == expected.columns
        assert spine.exceptAll(expected).count() == expected.exceptAll(spine).count() == 0
        sizes.append(len(list((tmp_path / "spine" / "labelled").glob("known=*"))))
    assert sizes == [1, 2, 2, 3]
