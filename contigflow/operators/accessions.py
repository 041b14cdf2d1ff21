"""Sequencing-run bookkeeping: accession lists, read layouts and fetch outcomes.

Downloading and converting reads is done by external tools, one run at a
time. What a data team needs from it is table work: which runs a list asks
for, which converted read files landed and in what layout, and which runs
succeeded. Lists, file listings and attempt logs are all tables here, so
thousands of lists and millions of runs are handled by joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contigflow.functions.text import strip_all_whitespace

STEPS = ("prefetch", "convert")


class AccessionListError(RuntimeError):
    """An accession list is missing or empty."""


def read_accession_lists(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of plain-text accession lists: list_file, line_no, line.

    A missing or zero-byte list stops the run.
    """
    from contigflow.sources.delimited import read_lines

    lines = read_lines(spark, paths)
    found = {r["source_file"] for r in lines.select("source_file").distinct().collect()}
    absent = [p for p in paths if p not in found and f"file:{p}" not in found]
    if absent:
        raise AccessionListError(f"accession list missing or empty: {', '.join(absent)}")
    return lines.select(F.col("source_file").alias("list_file"), "line_no", F.col("value").alias("line"))


def require_lines(lines: DataFrame) -> None:
    """Stop the run when there are no accession list lines at all."""
    if lines.isEmpty():
        raise AccessionListError("no accession list lines: the lists are missing or empty")


def accession_worklist(lines: DataFrame) -> DataFrame:
    """Cleaned accessions in list order: every white-space character deleted,
    blank and '#' lines dropped, case and duplicates kept."""
    acc = strip_all_whitespace(F.col("line"))
    return (
        lines.select("list_file", F.col("line_no").cast("bigint"), acc.alias("accession"))
        .where((F.col("accession") != "") & ~F.col("accession").startswith("#"))
    )


def accession_limit(worklist: DataFrame, n: int = 0) -> DataFrame:
    """The first n entries of each list by line number; n <= 0 keeps all.

    `row_number() <= n` is planned as a per-partition group limit before the
    shuffle, so a very long list is cut to n rows map-side.
    """
    if n <= 0:
        return worklist
    w = Window.partitionBy("list_file").orderBy("line_no")
    return worklist.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def _fastq_flags(listing: DataFrame) -> DataFrame:
    """Per candidate accession, which non-empty FASTQ files exist for it.

    A file 'X_1.fastq' is mate 1 of 'X' and also the single-end file of 'X_1',
    so each name yields every accession it could belong to; the listing is
    reduced to one row per accession before meeting the worklist.
    """
    files = (
        listing.where(F.col("length") > 0)
        .select(F.regexp_extract("path", "/([^/]*)$", 1).alias("name"))
        .where(F.col("name").endswith(".fastq"))
        .select(F.expr("left(name, length(name) - 6)").alias("stem"))
    )
    mate = F.substring(F.col("stem"), -2, 2)
    base = F.expr("left(stem, length(stem) - 2)")
    roles = F.array(
        F.struct(F.col("stem").alias("acc"), F.lit("single").alias("role")),
        F.when(mate == "_1", F.struct(base.alias("acc"), F.lit("mate1").alias("role"))),
        F.when(mate == "_2", F.struct(base.alias("acc"), F.lit("mate2").alias("role"))),
    )
    exploded = files.select(F.explode(F.array_compact(roles)).alias("r")).select("r.*")
    return exploded.groupBy(F.col("acc").alias("_acc")).agg(
        F.max(F.col("role") == "single").alias("_single"),
        F.max(F.col("role") == "mate1").alias("_mate1"),
        F.max(F.col("role") == "mate2").alias("_mate2"),
    )


def read_layout(worklist: DataFrame, listing: DataFrame, outdir: str = "output") -> DataFrame:
    """Each run's read layout ('paired', 'single' or 'none') and its compressed targets."""
    flags = _fastq_flags(listing)
    joined = worklist.join(flags, worklist["accession"] == flags["_acc"], "left")
    paired = F.coalesce(F.col("_mate1"), F.lit(False)) & F.coalesce(F.col("_mate2"), F.lit(False))
    single = F.coalesce(F.col("_single"), F.lit(False))
    layout = F.when(paired, "paired").when(single, "single").otherwise("none")
    folder = F.concat(F.lit(outdir.rstrip("/") + "/"), F.col("accession"), F.lit("/"), F.col("accession"))
    targets = (
        F.when(
            F.col("layout") == "paired",
            F.array(F.concat(folder, F.lit("_1.fastq.gz")), F.concat(folder, F.lit("_2.fastq.gz"))),
        )
        .when(F.col("layout") == "single", F.array(F.concat(folder, F.lit(".fastq.gz"))))
        .otherwise(F.array().cast("array<string>"))
    )
    return (
        joined.withColumn("layout", layout)
        .withColumn("targets", targets)
        .select("list_file", "line_no", "accession", "layout", "targets")
    )


def attempt_latest(attempts: DataFrame) -> DataFrame:
    """Per (accession, step): attempt count, failures and the latest attempt's outcome.

    Latest is the largest started_at, ties broken by the larger attempt_id, so
    the order attempts were recorded in does not matter.
    """
    latest = F.max_by(
        F.struct("exit_code", "started_at", "finished_at"), F.struct("started_at", "attempt_id")
    )
    return attempts.groupBy("accession", "step").agg(
        F.count(F.lit(1)).alias("attempts"),
        latest.alias("_l"),
        F.count_if(F.col("exit_code").isNotNull() & (F.col("exit_code") != 0)).alias("failures"),
    ).select(
        "accession",
        "step",
        "attempts",
        F.col("_l.exit_code").alias("exit_code"),
        F.col("_l.started_at").alias("started_at"),
        F.col("_l.finished_at").alias("finished_at"),
        "failures",
    )


def fetch_outcomes(layouts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add status: 'SUCCESS' when the latest download and conversion both exited 0
    and the layout is usable, else 'FAILED'. A failure never stops the others."""
    latest = attempt_latest(attempts).where(F.col("step").isin(*STEPS))
    per_acc = latest.groupBy(F.col("accession").alias("_acc")).agg(
        F.max(F.when(F.col("step") == "prefetch", F.col("exit_code") == 0)).alias("_fetched"),
        F.max(F.when(F.col("step") == "convert", F.col("exit_code") == 0)).alias("_converted"),
    )
    joined = layouts.join(per_acc, layouts["accession"] == per_acc["_acc"], "left")
    ok = (
        F.coalesce(F.col("_fetched"), F.lit(False))
        & F.coalesce(F.col("_converted"), F.lit(False))
        & (F.col("layout") != "none")
    )
    return joined.withColumn("status", F.when(ok, "SUCCESS").otherwise("FAILED")).drop(
        "_acc", "_fetched", "_converted"
    )


def fetch_report(outcomes: DataFrame) -> DataFrame:
    """Exactly two rows, SUCCESS and FAILED: count and the accessions in list order.

    The accession list of a status is one string by definition; it is built
    with an ordered string aggregate, and an empty status shows an em dash.
    """
    grouped = outcomes.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("listagg(accession, ' ') WITHIN GROUP (ORDER BY list_file, line_no)").alias("accs"),
    )
    spark = outcomes.sparkSession
    statuses = spark.createDataFrame([("SUCCESS", 0), ("FAILED", 1)], "status string, _o int")
    return (
        statuses.join(grouped, "status", "left")
        .select(
            "status",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            F.when(F.col("n") > 0, F.col("accs")).otherwise(F.lit("—")).alias("accessions"),
            "_o",
        )
        .orderBy("_o")
        .drop("_o")
    )


def attempt_seconds(start: str = "started_at", end: str = "finished_at"):
    """Duration in seconds between two timestamp columns, free of session time zone."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(1e6)


def fetch_retry_summary(attempts: DataFrame) -> DataFrame:
    """Per step and UTC month of started_at: attempts, successes, failures,
    unfinished attempts, accessions retried within the month and mean duration."""
    a = attempts.withColumn("month", F.trunc(F.to_date("started_at"), "month"))
    per_acc = a.groupBy("step", "month", "accession").agg(F.count(F.lit(1)).alias("_n"))
    retried = per_acc.groupBy("step", "month").agg(F.count_if(F.col("_n") > 1).alias("retried_accessions"))
    stats = a.groupBy("step", "month").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("exit_code") == 0).alias("succeeded"),
        F.count_if(F.col("exit_code").isNotNull() & (F.col("exit_code") != 0)).alias("failed"),
        F.count_if(F.col("finished_at").isNull()).alias("unfinished"),
        F.avg(F.when(F.col("finished_at").isNotNull(), attempt_seconds())).alias("mean_seconds"),
    )
    return stats.join(retried, ["step", "month"]).select(
        "step", "month", "attempts", "succeeded", "failed", "unfinished", "retried_accessions", "mean_seconds"
    )


def fetch_duration_quantiles(attempts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per step: approximate median and 95th percentile of finished attempts' durations."""
    finished = attempts.where(F.col("finished_at").isNotNull()).withColumn("_d", attempt_seconds())
    return finished.groupBy("step").agg(
        F.percentile_approx("_d", [0.5, 0.95], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("attempts"),
    ).select(
        "step",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p95"),
        "attempts",
    )


# ------------------------------------------------------ expected-result SQL
# The accession steps stated as SQL over accession_lines, file_listing and
# fetch_attempts.

ACCESSION_WORKLIST_SQL = r"""
SELECT list_file, line_no, accession FROM (
  SELECT list_file, CAST(line_no AS BIGINT) AS line_no,
         regexp_replace(line, '[ \t\r\n\f\v]', '', 'g') AS accession
  FROM accession_lines
) WHERE accession <> '' AND NOT starts_with(accession, '#')
"""

ACCESSION_LIMIT_SQL = ACCESSION_WORKLIST_SQL

READ_LAYOUT_SQL = f"""
WITH w AS ({ACCESSION_WORKLIST_SQL}),
f AS (SELECT DISTINCT regexp_extract(path, '/([^/]*)$', 1) AS name FROM file_listing
      WHERE length > 0 AND contains(path, '/')),
l AS (
  SELECT w.*, CASE WHEN m1.name IS NOT NULL AND m2.name IS NOT NULL THEN 'paired'
                   WHEN s.name IS NOT NULL THEN 'single' ELSE 'none' END AS layout
  FROM w LEFT JOIN f m1 ON m1.name = w.accession || '_1.fastq'
         LEFT JOIN f m2 ON m2.name = w.accession || '_2.fastq'
         LEFT JOIN f s ON s.name = w.accession || '.fastq'
)
SELECT list_file, line_no, accession, layout,
       CASE layout
         WHEN 'paired' THEN ['output/' || accession || '/' || accession || '_1.fastq.gz',
                             'output/' || accession || '/' || accession || '_2.fastq.gz']
         WHEN 'single' THEN ['output/' || accession || '/' || accession || '.fastq.gz']
         ELSE CAST([] AS VARCHAR[]) END AS targets
FROM l
"""

ATTEMPT_LATEST_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY accession, step ORDER BY started_at DESC, attempt_id DESC) AS rn,
         count(*) OVER (PARTITION BY accession, step) AS attempts,
         count(*) FILTER (WHERE exit_code <> 0) OVER (PARTITION BY accession, step) AS failures
  FROM fetch_attempts
)
SELECT accession, step, CAST(attempts AS BIGINT) AS attempts, exit_code, started_at, finished_at,
       CAST(failures AS BIGINT) AS failures
FROM r WHERE rn = 1
"""

ACCESSION_FETCH_RUN_SQL = f"""
WITH l AS ({READ_LAYOUT_SQL}), a AS ({ATTEMPT_LATEST_SQL})
SELECT l.list_file, l.line_no, l.accession, l.layout,
       CASE WHEN p.exit_code = 0 AND c.exit_code = 0 AND l.layout <> 'none' THEN 'SUCCESS' ELSE 'FAILED' END AS status
FROM l LEFT JOIN a p ON p.accession = l.accession AND p.step = 'prefetch'
       LEFT JOIN a c ON c.accession = l.accession AND c.step = 'convert'
"""

FETCH_REPORT_SQL = f"""
WITH r AS ({ACCESSION_FETCH_RUN_SQL}),
g AS (SELECT status, count(*) AS n, string_agg(accession, ' ' ORDER BY list_file, line_no) AS accs
      FROM r GROUP BY status)
SELECT s.status, CAST(coalesce(g.n, 0) AS BIGINT) AS n, coalesce(g.accs, '—') AS accessions
FROM (VALUES ('SUCCESS'), ('FAILED')) s(status) LEFT JOIN g ON g.status = s.status
"""

FETCH_RETRY_SUMMARY_SQL = """
WITH a AS (SELECT *, CAST(date_trunc('month', started_at) AS DATE) AS month FROM fetch_attempts),
per_acc AS (SELECT step, month, accession, count(*) AS n FROM a GROUP BY ALL)
SELECT a.step, a.month, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE exit_code = 0) AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE exit_code <> 0) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE finished_at IS NULL) AS BIGINT) AS unfinished,
       CAST((SELECT count(*) FROM per_acc p WHERE p.step = a.step AND p.month = a.month AND p.n > 1) AS BIGINT)
         AS retried_accessions,
       round(avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6), 6) AS mean_seconds
FROM a GROUP BY a.step, a.month
"""
