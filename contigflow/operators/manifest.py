"""The sample manifest: which tool output folders belong to which sample and stage.

A manifest row names a study, a sample, a processing stage and a folder. The
three known stages each read fixed file names in the folder. The manifest is a
catalog, a few rows per sample, so it is cheap to scan; everything here is a
projection or a small aggregate over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contigflow.functions.sqltext import nt as _nt
from contigflow.functions.tokens import null_if_token

MANIFEST_COLUMNS = ("line_no", "study_id", "sample_id", "stage", "folder")
STAGES = ("BINNING", "COVERAGE", "GTDBTK")

# File name rules of the three stages: (stage, kind, file name suffix, needs sample).
STAGE_FILES: tuple[tuple[str, str, str, bool], ...] = (
    ("BINNING", "contig2bin", "_DASTool_contig2bin.tsv", True),
    ("BINNING", "summary", "_DASTool_summary.tsv", True),
    ("COVERAGE", "coverage", "_coverage.tsv", True),
    ("GTDBTK", "gtdb", "gtdbtk.bac120.summary.tsv", False),
)


def manifest_scan(manifest: DataFrame) -> DataFrame:
    """Manifest rows as text, with missing-value tokens as NULL; nothing filtered."""
    missing = [c for c in MANIFEST_COLUMNS if c not in manifest.columns]
    if missing:
        raise ValueError(f"manifest lacks required columns: {', '.join(missing)}")
    return manifest.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        *[null_if_token(c).alias(c) for c in MANIFEST_COLUMNS[1:]],
    )


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a comma-separated manifest file with a header, numbering its lines.

    A missing or unreadable manifest raises at once, as nothing can run without it.
    """
    from contigflow.sources.delimited import read_delimited

    rows = read_delimited(spark, [path], sep=",", strip_hash=False, relative_to=None)
    for c in MANIFEST_COLUMNS[1:]:
        if c not in rows.columns:
            raise ValueError(f"manifest {path} lacks column {c!r}")
    return manifest_scan(rows.select(*MANIFEST_COLUMNS))


def stage_filter(manifest: DataFrame, stage: str) -> DataFrame:
    """Entries of one stage: exact, case-sensitive; a NULL stage never matches."""
    return manifest.where(F.col("stage") == F.lit(stage))


def _folder() -> F.Column:
    return F.regexp_replace(F.col("folder"), "/+$", "")


def stage_paths(manifest: DataFrame) -> DataFrame:
    """Each entry's tool output files: (line_no, stage, kind, path).

    Folders lose trailing '/'; relative folders stay relative. The path is NULL
    when the folder is NULL, or the sample is NULL and the file name needs it.
    """
    specs = F.array(
        *[
            F.struct(
                F.lit(stage).alias("stage"),
                F.lit(kind).alias("kind"),
                F.lit(suffix).alias("suffix"),
                F.lit(needs_sample).alias("needs_sample"),
            )
            for stage, kind, suffix, needs_sample in STAGE_FILES
        ]
    )
    matched = F.filter(specs, lambda s: s["stage"] == F.col("stage"))
    rows = manifest.select("line_no", "stage", "sample_id", "folder", F.explode(matched).alias("f"))
    name = F.when(
        F.col("f.needs_sample"), F.concat(F.col("sample_id"), F.col("f.suffix"))
    ).otherwise(F.col("f.suffix"))
    return rows.select(
        "line_no",
        "stage",
        F.col("f.kind").alias("kind"),
        F.concat(_folder(), F.lit("/"), name).alias("path"),
    )


def manifest_check(manifest: DataFrame) -> DataFrame:
    """Problems of manifest lines, one row per (line_no, problem), before any file is read.

    'repeat' marks a line whose stage, folder (trailing '/' removed) and, for
    BINNING or COVERAGE, sample equal those of an earlier line.
    """
    per_sample = F.col("stage").isin("BINNING", "COVERAGE")
    key = F.struct(
        F.col("stage"),
        _folder().alias("folder"),
        F.when(per_sample, F.col("sample_id")).alias("sample_id"),
    )
    first_line = F.min("line_no").over(Window.partitionBy(key))
    m = manifest.withColumn("_first", first_line)
    checks = [
        ("null_stage", F.col("stage").isNull()),
        ("unknown_stage", F.col("stage").isNotNull() & ~F.col("stage").isin(*STAGES)),
        ("null_folder", F.col("folder").isNull()),
        ("null_sample", F.col("sample_id").isNull() & per_sample),
        ("relative_folder", F.col("folder").isNotNull() & ~F.col("folder").startswith("/")),
        (
            "repeat",
            F.col("stage").isNotNull()
            & F.col("folder").isNotNull()
            & (~per_sample | F.col("sample_id").isNotNull())
            & (F.col("line_no") > F.col("_first")),
        ),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return m.select("line_no", F.explode(F.array_compact(flags)).alias("problem"))


# ------------------------------------------------------ expected-result SQL
# What the manifest steps return, stated as SQL over the raw `manifest` table.

MANIFEST_SCAN_SQL = f"""
SELECT CAST(line_no AS BIGINT) AS line_no, {_nt('study_id')} AS study_id, {_nt('sample_id')} AS sample_id,
       {_nt('stage')} AS stage, {_nt('folder')} AS folder
FROM manifest
"""

STAGE_FILTER_SQL = f"SELECT * FROM ({MANIFEST_SCAN_SQL}) WHERE stage = 'COVERAGE'"

STAGE_PATHS_SQL = f"""
SELECT m.line_no, m.stage, k.kind,
       CASE WHEN m.folder IS NULL OR (k.needs_sample AND m.sample_id IS NULL) THEN NULL
            ELSE rtrim(m.folder, '/') || '/' || (CASE WHEN k.needs_sample THEN m.sample_id ELSE '' END) || k.suffix
       END AS path
FROM ({MANIFEST_SCAN_SQL}) m
JOIN (VALUES ('BINNING', 'contig2bin', '_DASTool_contig2bin.tsv', true),
             ('BINNING', 'summary', '_DASTool_summary.tsv', true),
             ('COVERAGE', 'coverage', '_coverage.tsv', true),
             ('GTDBTK', 'gtdb', 'gtdbtk.bac120.summary.tsv', false)) k(stage, kind, suffix, needs_sample)
  ON m.stage = k.stage
"""

MANIFEST_CHECK_SQL = f"""
WITH m AS ({MANIFEST_SCAN_SQL}),
problems AS (
  SELECT line_no, 'null_stage' AS problem FROM m WHERE stage IS NULL
  UNION ALL SELECT line_no, 'unknown_stage' FROM m WHERE stage IS NOT NULL AND stage NOT IN ('BINNING', 'COVERAGE', 'GTDBTK')
  UNION ALL SELECT line_no, 'null_folder' FROM m WHERE folder IS NULL
  UNION ALL SELECT line_no, 'null_sample' FROM m WHERE sample_id IS NULL AND stage IN ('BINNING', 'COVERAGE')
  UNION ALL SELECT line_no, 'relative_folder' FROM m WHERE folder IS NOT NULL AND NOT starts_with(folder, '/')
  UNION ALL SELECT a.line_no, 'repeat' FROM m a WHERE EXISTS (
    SELECT 1 FROM m b WHERE b.line_no < a.line_no AND b.stage = a.stage
      AND rtrim(b.folder, '/') = rtrim(a.folder, '/')
      AND (a.stage NOT IN ('BINNING', 'COVERAGE') OR b.sample_id = a.sample_id))
)
SELECT line_no, problem FROM problems
"""
