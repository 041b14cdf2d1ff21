"""Files as tables.

Every tool output file is represented by its rows in a content table, one per
kind of file, each row carrying `source_file` and `line_no` (line 1 is the
header of a headed file). A listing of the files on disk (path, length,
modified_at) says which files exist and how large they are. This is the shape a
data team lands raw text in before any merge, and it lets every later step be an
ordinary join or aggregate: a manifest entry "reads" a file by joining its path
to `source_file`.

`store_from_manifest` in `contigflow.plans.files` builds the same shape from
real tab-separated files; `SourceTables` reads it from a folder of Parquet
tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Kind of tool output file, as named by the stage path rules, and its table.
KIND_TABLES: dict[str, str] = {
    "contig2bin": "contig_bins",
    "summary": "bin_summaries",
    "coverage": "coverage",
    "gtdb": "gtdb_summaries",
}

TABLE_NAMES: tuple[str, ...] = (
    "manifest",
    "coverage",
    "contig_bins",
    "bin_summaries",
    "gtdb_summaries",
    "accession_lines",
    "file_listing",
    "fetch_attempts",
)


@dataclass(frozen=True)
class FileStore:
    """A file listing plus one content table per file kind."""

    listing: DataFrame
    contents: Mapping[str, DataFrame] = field(default_factory=dict)

    def content(self, kind: str) -> DataFrame:
        if kind not in self.contents:
            raise KeyError(f"no content table for file kind {kind!r}")
        return self.contents[kind]


class SourceTables:
    """The raw tables of one dataset folder, read lazily as Parquet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._cache[name]

    @property
    def manifest(self) -> DataFrame:
        return self.table("manifest")

    @property
    def coverage(self) -> DataFrame:
        return self.table("coverage")

    @property
    def contig_bins(self) -> DataFrame:
        return self.table("contig_bins")

    @property
    def bin_summaries(self) -> DataFrame:
        return self.table("bin_summaries")

    @property
    def gtdb_summaries(self) -> DataFrame:
        return self.table("gtdb_summaries")

    @property
    def accession_lines(self) -> DataFrame:
        return self.table("accession_lines")

    @property
    def file_listing(self) -> DataFrame:
        return self.table("file_listing")

    @property
    def fetch_attempts(self) -> DataFrame:
        return self.table("fetch_attempts")

    def store(self) -> FileStore:
        return FileStore(
            listing=self.file_listing,
            contents={kind: self.table(name) for kind, name in KIND_TABLES.items()},
        )
