"""Streams over arriving coverage files, and the versioned MAG table upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contigflow.operators import mags
from contigflow.plans.upsert import read_current, upsert_mag_table

SCHEMA = (
    "source_file string, line_no bigint, sample_id string, rname string, endpos string, "
    "numreads string, meandepth string, overflow string, produced_at timestamp_ntz, ingested_at timestamp_ntz"
)
T0 = dt.datetime(2026, 5, 1)


def rows_for(name, n, produced, ingested, overflow_at=None):
    return [
        (name, i + 2, "S1", f"c{i}", "100", str(i), "1.5", "x" if i == overflow_at else None, produced, ingested)
        for i in range(n)
    ]


def land(spark, root, files, start=0):
    """Write each file's rows as one landed Parquet file, in arrival order."""
    for k, rows in enumerate(files, start):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/arrival={k:04d}")


def stream(spark, root, per_batch=1):
    schema = spark.createDataFrame([], SCHEMA).withColumn("arrival", F.lit(0)).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_batch).parquet(root).drop("arrival")


def mag_rows(spark, rows):
    full = [(m, size, 0.5, ab, "B", "P", "C", "O", "F", "G", "S", "ref", 99.0) for m, size, ab in rows]
    return spark.createDataFrame(full, mags.MAG_SCHEMA)


def test_upsert_replaces_genomes_as_groups_and_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "store")
    upsert_mag_table(spark, table, mag_rows(spark, [("m1", 10, 0.1), ("m1", 10, 0.1), ("m2", 20, 0.2)]))
    batch = mag_rows(spark, [("m1", 11, 0.3), ("m3", 30, 0.4)])
    first = sorted((r["mag_id"], r["genome_size"]) for r in upsert_mag_table(spark, table, batch).collect())
    again = sorted((r["mag_id"], r["genome_size"]) for r in upsert_mag_table(spark, table, batch).collect())
    assert first == again == [("m1", 11), ("m2", 20), ("m3", 30)]
    assert sorted(r["mag_id"] for r in read_current(spark, table).collect()) == ["m1", "m2", "m3"]


def test_upsert_skips_an_uncommitted_version(spark, tmp_path):
    table = tmp_path / "store"
    upsert_mag_table(spark, str(table), mag_rows(spark, [("m1", 10, 0.1)]))
    (table / "v-000002").mkdir()  # a write stopped before its commit marker
    out = upsert_mag_table(spark, str(table), mag_rows(spark, [("m2", 20, 0.2)]))
    assert sorted(r["mag_id"] for r in out.collect()) == ["m1", "m2"]
    assert (table / "v-000003" / "_SUCCESS").exists()
    assert (table / "v-000002").exists()  # the stopped write is left in place, never deleted
