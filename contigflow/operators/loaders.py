"""Stage loaders: from manifest entries to the rows of the files they name.

A manifest entry reads a file by joining its path to the `source_file` of the
file kind's content table. The path table is manifest-sized, so Spark can
broadcast it once its measured size is below the broadcast threshold, and the
big content tables are never shuffled for this step.

Error policy follows the tool outputs' importance:

* coverage and classification files that are missing, empty or malformed are
  skipped whole and reported by `file_audit`;
* a missing binning file contributes no rows, but an empty or malformed contig
  map or bin summary stops the run before anything is computed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contigflow.functions.sqltext import nt as _nt
from contigflow.functions.tokens import null_if_token
from contigflow.operators.manifest import MANIFEST_SCAN_SQL, STAGE_PATHS_SQL, stage_filter, stage_paths
from contigflow.sources.store import FileStore
from contigflow.sources.workspace import saved

COVERAGE_COLUMNS = (
    "sample_id",
    "rname",
    "startpos",
    "endpos",
    "numreads",
    "covbases",
    "coverage",
    "meandepth",
    "meanbaseq",
    "meanmapq",
)
SUMMARY_COLUMNS = (
    "bin",
    "bin_set",
    "size",
    "contigs",
    "N50",
    "bin_score",
    "SCG_completeness",
    "SCG_redundancy",
)
GTDB_COLUMNS = (
    "user_genome",
    "classification",
    "closest_genome_reference",
    "closest_genome_ani",
    "classification_method",
    "warnings",
)


log = logging.getLogger("contigflow")


class InputFileError(RuntimeError):
    """A file the run cannot do without is empty or malformed."""


def _basename(path: Column) -> Column:
    return F.regexp_extract(path, "[^/]*$", 0)


def _text_columns(df: DataFrame, columns: Sequence[str], others: bool = False) -> list[Column]:
    """Columns as text with tokens as NULL; a column the table lacks is NULL.

    With `others`, the table's other columns follow.
    """
    if others:
        known = {"source_file", "line_no", "overflow", *columns}
        columns = [*columns, *[c for c in df.columns if c not in known]]
    return [
        (null_if_token(c) if c in df.columns else F.lit(None).cast("string")).alias(c)
        for c in columns
    ]


def audit_paths(paths: DataFrame, store: FileStore, with_counts: bool = True) -> DataFrame:
    """Status of every path the stages try to read.

    Input columns: line_no, kind, path (and any others, kept). Adds `status`
    ('ok', 'missing', 'empty' or 'error'), `detail` and, when asked,
    `data_rows` (the file's rows in its content table, 0 unless 'ok').
    `any_name_status` and `any_name_detail` are the same without the rule that
    file names starting with `_` or `.` are errors.
    """
    listing = store.listing.select(
        F.col("path").alias("_listed"), F.col("length").alias("_length")
    )
    malformed_parts = [
        content.where(F.col("overflow").isNotNull())
        .select(F.lit(kind).alias("_bad_kind"), F.col("source_file").alias("_bad_path"))
        for kind, content in store.contents.items()
        if "overflow" in content.columns
    ]
    out = paths.join(listing, paths["path"] == listing["_listed"], "left")
    if malformed_parts:
        malformed = reduce(DataFrame.unionByName, malformed_parts).distinct()
        out = out.join(
            malformed,
            (out["kind"] == malformed["_bad_kind"]) & (out["path"] == malformed["_bad_path"]),
            "left",
        )
    else:
        out = out.withColumn("_bad_path", F.lit(None).cast("string"))
    def verdict(status: str, detail: str | None):
        return F.struct(F.lit(status).alias("status"), F.lit(detail).cast("string").alias("detail"))

    found = (
        F.when(F.col("path").isNull(), verdict("error", "no path: folder or sample missing"))
        .when(F.col("_listed").isNull(), verdict("missing", "file not found"))
        .when(F.col("_length") == 0, verdict("empty", "zero-byte file"))
        .when(F.col("_bad_path").isNotNull(), verdict("error", "line wider than the header"))
        .otherwise(verdict("ok", None))
    )
    base = _basename(F.col("path"))
    hidden = F.coalesce(base.startswith("_") | base.startswith("."), F.lit(False))
    out = out.withColumn("_found", found).withColumns(
        {
            "any_name_status": F.col("_found.status"),
            "any_name_detail": F.col("_found.detail"),
            "status": F.when(hidden, F.lit("error")).otherwise(F.col("_found.status")),
            "detail": F.when(hidden, F.lit("hidden file name")).otherwise(F.col("_found.detail")),
        }
    )
    keep = [c for c in paths.columns] + ["status", "detail", "any_name_status", "any_name_detail"]
    if with_counts:
        counts = reduce(
            DataFrame.unionByName,
            [
                table.groupBy(F.col("source_file").alias("_cpath"))
                .agg(F.count(F.lit(1)).alias("_rows"))
                .withColumn("_ckind", F.lit(kind))
                for kind, table in store.contents.items()
            ],
        )
        out = out.join(
            counts, (out["kind"] == counts["_ckind"]) & (out["path"] == counts["_cpath"]), "left"
        ).withColumn(
            "data_rows",
            F.when(F.col("status") == "ok", F.coalesce(F.col("_rows"), F.lit(0))).otherwise(
                F.lit(0)
            ).cast("bigint"),
        )
        keep.append("data_rows")
    return out.select(*keep)


def file_audit(manifest: DataFrame, store: FileStore) -> DataFrame:
    """One row per (line_no, kind) the stages try to read: path, status, data_rows."""
    audited = audit_paths(stage_paths(manifest), store, with_counts=True)
    return audited.select("line_no", "kind", "path", "status", "data_rows")


def audit_stage_files(manifest: DataFrame, store: FileStore, with_counts: bool = False) -> DataFrame:
    """Every stage path with its audit status, written once for the run.

    The table has a row per manifest path, so it is small; writing it means
    the listing join and the malformed-file scans run once, however many
    loaders read through it.
    """
    return saved(audit_paths(stage_paths(manifest), store, with_counts), "file-audit")


def _entry_files(
    manifest: DataFrame, store: FileStore, stage: str, kind: str, audited: DataFrame | None = None
) -> DataFrame:
    if audited is None:
        audited = audit_paths(stage_paths(stage_filter(manifest, stage)), store, with_counts=False)
    files = audited.where((F.col("stage") == stage) & (F.col("kind") == kind))
    if stage == "BINNING":  # binning files are read whatever their names start with
        files = files.withColumns({"status": F.col("any_name_status"), "detail": F.col("any_name_detail")})
    return files


def _read_entries(files: DataFrame, content: DataFrame) -> DataFrame:
    """Rows of each entry's file: one copy per entry naming the path.

    Adaptive execution broadcasts the path table when its measured size allows.
    """
    entries = files.select(F.col("line_no").alias("entry_line"), F.col("path").alias("_entry_path"))
    return content.join(entries, content["source_file"] == entries["_entry_path"], "inner")


def _first_files(files: DataFrame, shown: int = 20) -> tuple[int, str]:
    """How many different files there are, and the first of them by path with their details."""
    found = files.select("path", "detail").distinct()
    count = found.count()
    first = found.orderBy("path").limit(shown).collect() if count else []
    more = f"; and {count - shown} more, see the file audit" if count > shown else ""
    return count, "; ".join(f"{r['path']} ({r['detail']})" for r in first) + more


def _fail_on_unreadable(files: DataFrame, what: str) -> None:
    """Raise if any of the files is empty or malformed."""
    count, listed = _first_files(files.where(F.col("detail").isin("zero-byte file", "line wider than the header")))
    if count:
        raise InputFileError(f"cannot read {count} {what} file(s): {listed}")


def _check_binning_files(files: DataFrame) -> None:
    """Stop on an empty or malformed file; warn about missing ones."""
    _fail_on_unreadable(files, "binning")
    count, listed = _first_files(files.where(F.col("status") == "missing"))
    if count:
        log.warning("%d binning file(s) not found, read as empty: %s", count, listed)


def contig2bin_scan(
    manifest: DataFrame, store: FileStore, audited: DataFrame | None = None, check: bool = True
) -> DataFrame:
    """Contig-to-bin rows of every BINNING entry: entry_line, line_no, contig, bin.

    A missing map contributes no rows; an empty or malformed one stops the run.
    """
    files = _entry_files(manifest, store, "BINNING", "contig2bin", audited)
    if check:
        _fail_on_unreadable(files, "contig-to-bin map")
    content = store.content("contig2bin")
    rows = _read_entries(files.where(F.col("status") == "ok"), content)
    return rows.select(
        "entry_line", F.col("line_no").cast("bigint"), *_text_columns(content, ["contig", "bin"])
    )


def bin_summary_scan(
    manifest: DataFrame, store: FileStore, audited: DataFrame | None = None, check: bool = True, others: bool = False
) -> DataFrame:
    """Bin summary rows of every BINNING entry, as text with tokens as NULL.

    A missing summary contributes no rows; an empty or malformed one stops the run.
    `others` keeps the summaries' other columns as well.
    """
    files = _entry_files(manifest, store, "BINNING", "summary", audited)
    if check:
        _fail_on_unreadable(files, "bin summary")
    content = store.content("summary")
    rows = _read_entries(files.where(F.col("status") == "ok"), content)
    return rows.select(
        "entry_line", F.col("line_no").cast("bigint"), *_text_columns(content, SUMMARY_COLUMNS, others)
    )


def binning_table(manifest: DataFrame, store: FileStore, audited: DataFrame | None = None) -> DataFrame:
    """Each BINNING entry's contig map full-outer-joined to its bin summary on bin.

    Never joins across entries; NULL bins match each other. Written as a left
    join plus the summary rows no contig row matched, which gives the same rows
    as a full outer join but lets adaptive execution split a bin that holds a
    large share of the contigs.
    """
    files = _entry_files(manifest, store, "BINNING", "contig2bin", audited).unionByName(
        _entry_files(manifest, store, "BINNING", "summary", audited)
    )
    _check_binning_files(files)
    contigs = contig2bin_scan(manifest, store, audited, check=False).select(
        "entry_line", F.col("line_no").alias("contig_line"), "contig", "bin"
    )
    summaries = bin_summary_scan(manifest, store, audited, check=False).select(
        F.col("entry_line").alias("_s_entry"),
        F.col("line_no").alias("summary_line"),
        F.col("bin").alias("_s_bin"),
        "bin_score",
    )
    same_bin = (contigs["entry_line"] == summaries["_s_entry"]) & contigs["bin"].eqNullSafe(
        summaries["_s_bin"]
    )
    matched = contigs.join(summaries, same_bin, "left").select(
        "entry_line", "contig_line", "summary_line", "contig", "bin", "bin_score"
    )
    contig_keys = contigs.select(
        F.col("entry_line").alias("_c_entry"), F.col("bin").alias("_c_bin")
    ).distinct()
    only_summary = summaries.join(
        contig_keys,
        (summaries["_s_entry"] == contig_keys["_c_entry"])
        & summaries["_s_bin"].eqNullSafe(contig_keys["_c_bin"]),
        "left_anti",
    ).select(
        F.col("_s_entry").alias("entry_line"),
        F.lit(None).cast("bigint").alias("contig_line"),
        "summary_line",
        F.lit(None).cast("string").alias("contig"),
        F.col("_s_bin").alias("bin"),
        "bin_score",
    )
    return matched.unionByName(only_summary)


def coverage_scan(
    manifest: DataFrame, store: FileStore, audited: DataFrame | None = None, others: bool = False
) -> DataFrame:
    """Coverage rows of every COVERAGE entry whose file is readable.

    `sample_id` is the file's own column; the manifest's sample is never attached
    under that name, because its presence switches abundance to per-sample mode.
    `others` keeps the files' other columns as well.
    """
    files = _entry_files(manifest, store, "COVERAGE", "coverage", audited).where(
        F.col("status") == "ok"
    )
    content = store.content("coverage")
    rows = _read_entries(files, content)
    return rows.select(
        "entry_line",
        "source_file",
        F.col("line_no").cast("bigint"),
        *_text_columns(content, COVERAGE_COLUMNS, others),
    )


def gtdb_scan(
    manifest: DataFrame, store: FileStore, with_source: bool = False, audited: DataFrame | None = None
) -> DataFrame:
    """Classification rows of every GTDBTK entry whose bac120 summary is readable.

    Entries sharing a folder read the file once each, so its rows repeat.
    `with_source` also keeps each row's source_file.
    """
    files = _entry_files(manifest, store, "GTDBTK", "gtdb", audited).where(F.col("status") == "ok")
    content = store.content("gtdb")
    rows = _read_entries(files, content)
    source = ["source_file"] if with_source else []
    return rows.select(
        "entry_line",
        *source,
        F.col("line_no").cast("bigint"),
        *_text_columns(content, GTDB_COLUMNS),
    )


def marker_set_scan(manifest: DataFrame, listing: DataFrame, contents: Mapping[str, DataFrame]) -> DataFrame:
    """Classification rows of every GTDBTK entry, one summary file per marker set.

    `contents` maps a marker set ('bac120', 'ar53') to its content table. A file
    that is missing or empty is skipped and reported; the entry's other one is
    still read. The rows serve as the MAG table's classification input.
    """
    entries = stage_filter(manifest, "GTDBTK").where(F.col("folder").isNotNull())
    name = F.concat(F.lit("/gtdbtk."), F.col("marker_set"), F.lit(".summary.tsv"))
    files = entries.select(
        "line_no", "folder", F.explode(F.array(*[F.lit(m) for m in contents])).alias("marker_set")
    ).select("line_no", "marker_set", F.concat(F.regexp_replace("folder", "/+$", ""), name).alias("path"))
    listed = listing.select(F.col("path"), F.col("length").alias("_length"))
    detail = F.when(F.col("_length").isNull(), "file not found").when(F.col("_length") == 0, "zero-byte file")
    files = saved(files.join(listed, "path", "left").withColumn("detail", detail), "marker-set-files")
    count, shown = _first_files(files.where(F.col("detail").isNotNull()))
    if count:
        log.warning("%d classification file(s) skipped: %s", count, shown)
    readable = files.where(F.col("detail").isNull())
    parts = []
    for marker_set, content in contents.items():
        rows = _read_entries(readable.where(F.col("marker_set") == marker_set), content.drop("marker_set"))
        parts.append(
            rows.select("entry_line", F.lit(marker_set).alias("marker_set"), F.col("line_no").cast("bigint"), *_text_columns(content, GTDB_COLUMNS))
        )
    return reduce(DataFrame.unionByName, parts)


def stage_scan(manifest: DataFrame, store: FileStore) -> DataFrame:
    """Every line of every readable file of every stage, with its entry and kind.

    Unreadable files contribute nothing and do not stop this scan.
    """
    files = audit_stage_files(manifest, store).where(F.col("status") == "ok")
    parts = []
    for kind, content in store.contents.items():
        entries = files.where(F.col("kind") == kind).select(
            F.col("line_no").alias("entry_line"), "stage", "kind", F.col("path").alias("_p")
        )
        lines = content.select("source_file", F.col("line_no").cast("bigint"))
        parts.append(
            lines.join(entries, lines["source_file"] == entries["_p"], "inner").select(
                "entry_line", "stage", "kind", "source_file", "line_no"
            )
        )
    return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True)
class StageSpec:
    """A caller-defined stage.

    `paths` maps a manifest row to an array of file paths (a Column over the
    manifest's columns). `reader` turns a DataFrame with one `path` column into
    that file's rows, which must carry `source_file`; it runs as Spark work, so
    it may read files, query tables or join the listing.
    """

    name: str
    paths: Callable[[], Column]
    reader: Callable[[SparkSession, DataFrame], DataFrame]


def custom_stage(spark: SparkSession, manifest: DataFrame, spec: StageSpec) -> DataFrame:
    """Rows of a caller-defined stage: each entry's paths, read by the caller's reader.

    A path named by two entries is read once and its rows repeat per entry.
    """
    entries = stage_filter(manifest, spec.name).select(
        F.col("line_no").alias("entry_line"), F.explode(spec.paths()).alias("path")
    )
    rows = spec.reader(spark, entries.select("path").distinct())
    return entries.join(rows, entries["path"] == rows["source_file"], "inner").drop("path")


# ------------------------------------------------------ expected-result SQL
# The loaders stated as SQL common table expressions over the raw tables:
# `au` is the audited path table, then one CTE per loader. Queries append
# their own CTEs after these.

_BASE = "regexp_extract(sp.path, '[^/]*$')"

LOADER_CTES_SQL = f"""
WITH sp AS ({STAGE_PATHS_SQL}),
bad AS (
  SELECT DISTINCT 'coverage' AS kind, source_file AS path FROM coverage WHERE overflow IS NOT NULL
  UNION SELECT DISTINCT 'summary', source_file FROM bin_summaries WHERE overflow IS NOT NULL
),
au AS (
  SELECT sp.*, CASE
      WHEN sp.path IS NULL OR starts_with({_BASE}, '_') OR starts_with({_BASE}, '.') THEN 'error'
      WHEN fl.path IS NULL THEN 'missing'
      WHEN fl.length = 0 THEN 'empty'
      WHEN bad.path IS NOT NULL THEN 'error'
      ELSE 'ok' END AS status
  FROM sp LEFT JOIN file_listing fl ON fl.path = sp.path
  LEFT JOIN bad ON bad.kind = sp.kind AND bad.path = sp.path
),
c2b AS (
  SELECT au.line_no AS entry_line, c.line_no, {_nt('c.contig')} AS contig, {_nt('c.bin')} AS bin
  FROM au JOIN contig_bins c ON c.source_file = au.path
  WHERE au.kind = 'contig2bin' AND au.status = 'ok'
),
summ AS (
  SELECT au.line_no AS entry_line, s.line_no, {_nt('s.bin')} AS bin, {_nt('s.bin_set')} AS bin_set,
         {_nt('s.size')} AS size, {_nt('s.contigs')} AS contigs, {_nt('s.N50')} AS N50,
         {_nt('s.bin_score')} AS bin_score, {_nt('s.SCG_completeness')} AS SCG_completeness,
         {_nt('s.SCG_redundancy')} AS SCG_redundancy
  FROM au JOIN bin_summaries s ON s.source_file = au.path
  WHERE au.kind = 'summary' AND au.status = 'ok'
),
binning AS (
  SELECT coalesce(c.entry_line, s.entry_line) AS entry_line, c.line_no AS contig_line,
         s.line_no AS summary_line, c.contig, coalesce(c.bin, s.bin) AS bin, s.bin_score
  FROM c2b c FULL OUTER JOIN summ s ON c.entry_line = s.entry_line AND c.bin IS NOT DISTINCT FROM s.bin
),
covs AS (
  SELECT au.line_no AS entry_line, v.source_file, v.line_no,
         {_nt('v.sample_id')} AS sample_id, {_nt('v.rname')} AS rname, {_nt('v.startpos')} AS startpos,
         {_nt('v.endpos')} AS endpos, {_nt('v.numreads')} AS numreads, {_nt('v.covbases')} AS covbases,
         {_nt('v.coverage')} AS coverage, {_nt('v.meandepth')} AS meandepth,
         {_nt('v.meanbaseq')} AS meanbaseq, {_nt('v.meanmapq')} AS meanmapq
  FROM au JOIN coverage v ON v.source_file = au.path
  WHERE au.kind = 'coverage' AND au.status = 'ok'
),
gt AS (
  SELECT au.line_no AS entry_line, g.source_file, g.line_no, {_nt('g.user_genome')} AS user_genome,
         {_nt('g.classification')} AS classification,
         {_nt('g.closest_genome_reference')} AS closest_genome_reference,
         {_nt('g.closest_genome_ani')} AS closest_genome_ani,
         {_nt('g.classification_method')} AS classification_method, {_nt('g.warnings')} AS warnings
  FROM au JOIN gtdb_summaries g ON g.source_file = au.path
  WHERE au.kind = 'gtdb' AND au.status = 'ok'
)
"""

FILE_AUDIT_SQL = LOADER_CTES_SQL + """,
counts AS (
  SELECT 'coverage' AS kind, source_file, count(*) AS n FROM coverage GROUP BY source_file
  UNION ALL SELECT 'contig2bin', source_file, count(*) FROM contig_bins GROUP BY source_file
  UNION ALL SELECT 'summary', source_file, count(*) FROM bin_summaries GROUP BY source_file
  UNION ALL SELECT 'gtdb', source_file, count(*) FROM gtdb_summaries GROUP BY source_file
)
SELECT au.line_no, au.kind, au.path, au.status,
       CAST(CASE WHEN au.status = 'ok' THEN coalesce(counts.n, 0) ELSE 0 END AS BIGINT) AS data_rows
FROM au LEFT JOIN counts ON counts.kind = au.kind AND counts.source_file = au.path
"""

STAGE_SCAN_SQL = LOADER_CTES_SQL + """,
lines AS (
  SELECT 'coverage' AS kind, source_file, line_no FROM coverage
  UNION ALL SELECT 'contig2bin', source_file, line_no FROM contig_bins
  UNION ALL SELECT 'summary', source_file, line_no FROM bin_summaries
  UNION ALL SELECT 'gtdb', source_file, line_no FROM gtdb_summaries
)
SELECT au.line_no AS entry_line, au.stage, au.kind, l.source_file, CAST(l.line_no AS BIGINT) AS line_no
FROM au JOIN lines l ON l.kind = au.kind AND l.source_file = au.path
WHERE au.status = 'ok'
"""

CONTIG2BIN_SCAN_SQL = LOADER_CTES_SQL + "SELECT entry_line, line_no, contig, bin FROM c2b"

BIN_SUMMARY_SCAN_SQL = LOADER_CTES_SQL + (
    "SELECT entry_line, line_no, bin, bin_set, size, contigs, N50, bin_score, "
    "SCG_completeness, SCG_redundancy FROM summ"
)

BINNING_TABLE_SQL = LOADER_CTES_SQL + (
    "SELECT entry_line, contig_line, summary_line, contig, bin, bin_score FROM binning"
)

COVERAGE_SCAN_SQL = LOADER_CTES_SQL + (
    "SELECT entry_line, source_file, line_no, sample_id, rname, startpos, endpos, numreads, "
    "covbases, coverage, meandepth, meanbaseq, meanmapq FROM covs"
)

GTDB_SCAN_SQL = LOADER_CTES_SQL + (
    "SELECT entry_line, line_no, user_genome, classification, closest_genome_reference, "
    "closest_genome_ani, classification_method, warnings FROM gt"
)

# The caller-defined stage of the jobs module: both GTDB-Tk summaries of each
# GTDBTK entry, read from the file listing.
CUSTOM_STAGE_SQL = f"""
WITH m AS ({MANIFEST_SCAN_SQL}),
wanted AS (
  SELECT m.line_no AS entry_line, rtrim(m.folder, '/') || '/gtdbtk.' || k.name || '.summary.tsv' AS path
  FROM m CROSS JOIN (VALUES ('bac120'), ('ar53')) k(name)
  WHERE m.stage = 'GTDBTK'
)
SELECT w.entry_line, l.path AS source_file, l.length, l.modified_at
FROM wanted w JOIN file_listing l ON l.path = w.path
"""
