"""End-to-end runs: manifest to written MAG table, and accession lists to fetch outcomes."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contigflow.operators import accessions as acc
from contigflow.operators import loaders, mags
from contigflow.sources import sinks
from contigflow.sources.store import FileStore
from contigflow.sources.versions import current_version, next_version

log = logging.getLogger("contigflow")


@dataclass
class RunResult:
    """What a MAG table run produced."""

    table: DataFrame
    output: str
    audit_path: str
    mode: str
    assembled: int
    removed: int


def mag_table_run(
    spark: SparkSession,
    manifest: DataFrame,
    store: FileStore,
    output: str,
    fmt: str = "tsv",
) -> RunResult:
    """Load all three stages over the manifest, audit every file tried, build and
    write the MAG table, and report assembled and removed row counts.

    Abundance is per sample when any coverage row carries a sample_id, pooled
    otherwise. An empty or malformed binning file stops the run before anything
    is written; unreadable coverage and classification files are skipped and
    listed in the audit, written beside the output as `<output>_audit`, with
    the counts in `<output>_report`. Each is a versioned folder, so a rerun
    replaces the earlier result atomically.
    """
    audited = loaders.audit_stage_files(manifest, store, with_counts=True)
    binning = loaders.binning_table(manifest, store, audited)
    coverage = loaders.coverage_scan(manifest, store, audited)
    gtdb = loaders.gtdb_scan(manifest, store, audited=audited)

    audit_path = output.rstrip("/") + "_audit"
    audited.select("line_no", "stage", "kind", "path", "status", "detail", "data_rows").write.mode(
        "errorifexists"
    ).parquet(next_version(spark, audit_path))

    has_sample = not coverage.where(F.col("sample_id").isNotNull()).isEmpty()
    mode = "by_sample" if has_sample else "pooled"
    assembled = mags.prepare_mag_table(gtdb, coverage, binning, mode=mode, complete=False)

    counts = Observation("mag_rows")
    observed = assembled.observe(
        counts,
        F.count(F.lit(1)).alias("assembled"),
        F.count_if(mags._incomplete(assembled)).alias("removed"),
    )
    sinks.write_table(mags.complete_mags(observed), output, fmt)
    got = counts.get
    log.info(
        "MAG table: removed %s of %s assembled rows with missing values",
        got["removed"],
        got["assembled"],
    )
    report = spark.createDataFrame(
        [(mode, int(got["assembled"]), int(got["removed"]))],
        "mode string, assembled bigint, removed bigint",
    )
    report.coalesce(1).write.mode("errorifexists").json(next_version(spark, output.rstrip("/") + "_report"))
    return RunResult(
        table=sinks.read_table(spark, output, fmt),
        output=output,
        audit_path=current_version(spark, audit_path),
        mode=mode,
        assembled=int(got["assembled"]),
        removed=int(got["removed"]),
    )


def accession_fetch_run(
    lines: DataFrame,
    listing: DataFrame,
    attempts: DataFrame,
    limit: int = 0,
    outdir: str = "output",
    report: bool = True,
) -> DataFrame:
    """Clean the lists, apply the limit, find each run's layout and decide its status.

    One row per kept list line: list_file, line_no, accession, layout, status.
    The success and failure counts are logged when `report` is set; the full
    summary with accession lists is `fetch_report` of this table.
    """
    acc.require_lines(lines)
    work = acc.accession_limit(acc.accession_worklist(lines), limit)
    layouts = acc.read_layout(work, listing, outdir)
    outcomes = acc.fetch_outcomes(layouts, attempts).select(
        "list_file", "line_no", "accession", "layout", "status"
    )
    if report:
        log_fetch_summary(outcomes)
    return outcomes


def log_fetch_summary(outcomes: DataFrame) -> dict[str, int]:
    """Log and return the number of successful and failed runs."""
    counts = {r["status"]: r["n"] for r in acc.fetch_report(outcomes).select("status", "n").collect()}
    log.info("fetch summary: %s", json.dumps(counts))
    return counts
