"""From a manifest file to a MAG table, reading the real files that the manifest names."""

from __future__ import annotations

import os
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contigflow.operators.loaders import InputFileError
from contigflow.operators.manifest import read_manifest_csv, stage_paths
from contigflow.plans.run import RunResult, mag_table_run
from contigflow.sources.delimited import read_delimited
from contigflow.sources.store import FileStore

#: How each kind of tool output is read: options of `read_delimited`, and the columns that later steps need.
LAYOUTS = {
    "contig2bin": ({"header": False, "names": ("contig", "bin")}, ("contig", "bin")),
    "summary": ({"required": ("bin",)}, ("bin",)),
    "coverage": ({}, ("rname", "endpos", "numreads")),
    "gtdb": ({}, ("user_genome", "classification", "closest_genome_reference", "closest_genome_ani")),
}


def find_files(spark: SparkSession, paths: list[str], threads: int = 32) -> list[tuple[str, str, int]]:
    """(path as given, full path, length in bytes) of each path that exists.

    Relative paths start from the working directory. Only the files' metadata
    is asked for.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def look(path: str) -> tuple[str, str, int] | None:
        place = hadoop.Path(path)
        files = place.getFileSystem(conf)
        if not files.exists(place):
            return None
        status = files.getFileStatus(place)
        return path, re.sub("^file:(//)?", "", status.getPath().toString()), status.getLen()

    with ThreadPoolExecutor(threads) as pool:
        return [found for found in pool.map(look, paths) if found]


def store_from_manifest(spark: SparkSession, manifest: DataFrame) -> FileStore:
    """The files that the manifest's entries name, and no others, as a FileStore.

    The listing holds zero-byte files too, so that they are told from missing
    ones. Spark's readers pass over files whose names start with `_` or `.`; such
    a binning file stops the run, since its rows can't be left out.
    """
    wanted = stage_paths(manifest).where(F.col("path").isNotNull()).select("kind", "path").distinct().collect()
    found = {path: (full, length) for path, full, length in find_files(spark, sorted({r["path"] for r in wanted}))}
    contents = {}
    for kind, (options, needed) in LAYOUTS.items():
        named = [(r["path"], *found[r["path"]]) for r in wanted if r["kind"] == kind and r["path"] in found]
        hidden = sorted(path for path, _, _ in named if os.path.basename(path)[0] in "_.")
        if hidden and kind in ("contig2bin", "summary"):
            raise InputFileError(f"Spark does not read {len(hidden)} binning file(s) named with a leading '_' or '.', such as {hidden[0]}")
        readable = [(path, full) for path, full, length in named if length and path not in hidden]
        if readable:
            rows = read_delimited(spark, sorted({full for _, full in readable}), **options)
            names = spark.createDataFrame(readable, "_named string, source_file string")
            rows = rows.join(names, "source_file").withColumn("source_file", F.col("_named")).drop("_named")
        else:
            rows = spark.createDataFrame([], "source_file string, line_no bigint, overflow string")
        contents[kind] = rows.withColumns({c: F.lit(None).cast("string") for c in needed if c not in rows.columns})
    listing = spark.createDataFrame([(path, length) for path, (_, length) in found.items()], "path string, length bigint")
    return FileStore(listing=listing, contents=contents)


def mag_table_from_files(spark: SparkSession, manifest_path: str, output: str, fmt: str = "tsv") -> RunResult:
    """Read a manifest file and the tool outputs it names, and write the MAG table to `output`.

    The manifest is comma-separated with the columns study_id, sample_id, stage
    and folder. What happens to missing, empty and malformed files is told at
    `mag_table_run`.
    """
    manifest = read_manifest_csv(spark, manifest_path)
    return mag_table_run(spark, manifest, store_from_manifest(spark, manifest), output, fmt)
