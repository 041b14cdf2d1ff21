"""A stored MAG table updated in place by genome.

The table is a folder of immutable versions, `v-000001`, `v-000002`, ...; a
version counts once Spark's job commit has written its `_SUCCESS` marker. An
upsert reads the latest committed version, replaces every row of each mag_id
present in the batch, keeps the other rows, and writes the result as the next
version. Readers never see a half-written version, a run stopped mid-write
leaves only an uncommitted folder that the next run skips, and applying the
same batch again gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contigflow.operators.mags import MAG_COLUMNS, MAG_SCHEMA
from contigflow.sources.versions import current_version, next_version


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest committed version, or an empty MAG table if there is none."""
    current = current_version(spark, table_path)
    if current is None:
        return spark.createDataFrame([], MAG_SCHEMA)
    return spark.read.parquet(current)


def upsert_mag_table(spark: SparkSession, table_path: str, batch: DataFrame, key: str = "mag_id") -> DataFrame:
    """Merge a batch into the stored table, replacing each key's rows as a group.

    Returns the new committed version as read back.
    """
    stored = read_current(spark, table_path)
    batch = batch.select(*MAG_COLUMNS)
    kept = stored.join(batch.select(key).distinct(), key, "left_anti")
    merged = batch.unionByName(kept.select(*MAG_COLUMNS))
    target = next_version(spark, table_path)
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
