"""The MAG table: size, score, abundance and taxonomy of each recovered genome.

Inputs are the three loaders' outputs: coverage rows (rname, endpos, numreads,
optionally sample_id), the binning table (contig, bin, bin_score with its
entry and summary line order) and classification rows.

Plan shape. Coverage is by far the largest input, and every quantity the table
needs from it is decomposable over contigs: a contig's length is the largest
end position of its rows, and a bin's reads are its contigs' read sums, each
counted once per contig-to-bin map row. So coverage is first reduced to one
row per contig (or per sample and contig) with partial aggregation before any
shuffle, and only those reduced rows meet the contig map. A contig name shared by many samples,
or a sample holding a third of all rows, is absorbed by the map-side combine
instead of landing in one join task. Everything after that join is bin-sized.

Contig and bin names are global: the same name from two samples is the same
contig, and the same bin name from two binning files is one genome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contigflow.functions.numeric import to_bigint, to_double
from contigflow.functions.sqltext import big, dbl, ranks
from contigflow.functions.taxonomy import RANK_COLUMNS, lineage_ranks
from contigflow.functions.tokens import null_if_token
from contigflow.operators.loaders import LOADER_CTES_SQL
from contigflow.sources.workspace import saved

MAG_COLUMNS = (
    "mag_id",
    "genome_size",
    "bin_score",
    "relative_abundance",
    *RANK_COLUMNS,
    "closest_reference_genome_id",
    "closest_reference_genome_ani",
)

MAG_SCHEMA = (
    "mag_id STRING, genome_size BIGINT, bin_score DOUBLE, relative_abundance DOUBLE, "
    "Domain STRING, Phylum STRING, Class STRING, `Order` STRING, Family STRING, Genus STRING, "
    "Species STRING, closest_reference_genome_id STRING, closest_reference_genome_ani DOUBLE"
)


def _require(df: DataFrame, columns: list[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def strip_header_hashes(df: DataFrame) -> DataFrame:
    """Remove leading '#' characters from every column name."""
    return df.toDF(*[c.lstrip("#") for c in df.columns])


# ---------------------------------------------------------------- contig map


def contig_bin_map(binning: DataFrame) -> DataFrame:
    """Contig-to-bin pairs with both values present; repeats kept."""
    _require(binning, ["contig", "bin"], "binning table")
    return binning.where(F.col("contig").isNotNull() & F.col("bin").isNotNull()).select(
        "contig", "bin"
    )


def binned_coverage(coverage: DataFrame, cmap: DataFrame) -> DataFrame:
    """Coverage rows with their bin: inner join on rname = contig, repeats multiply."""
    cov = strip_header_hashes(coverage)
    _require(cov, ["rname"], "coverage")
    joined = cov.join(cmap, cov["rname"] == cmap["contig"], "inner")
    return joined.drop("contig")


# ---------------------------------------------------------- contig reductions


def parsed(df: DataFrame, name: str, kind: str = "bigint"):
    """A column parsed by the loader rules if it is text, or cast if already numeric."""
    dtype = dict(df.dtypes)[name]
    if dtype == "string":
        return to_bigint(name) if kind == "bigint" else to_double(name)
    c = F.col(name)
    if kind == "bigint" and (dtype in ("float", "double") or dtype.startswith("decimal")):
        return F.when(c == F.floor(c), c.try_cast("bigint"))
    return c.cast(kind)


def _typed_coverage(coverage: DataFrame) -> DataFrame:
    cov = strip_header_hashes(coverage)
    _require(cov, ["rname", "endpos", "numreads"], "coverage")
    cols = [
        F.col("rname"),
        parsed(cov, "endpos").alias("endpos"),
        parsed(cov, "numreads").alias("numreads"),
    ]
    if "sample_id" in cov.columns:
        cols.insert(0, F.col("sample_id"))
    return cov.select(*cols)


def contig_stats(coverage: DataFrame, by_sample: bool = False) -> DataFrame:
    """Per contig (and sample): its largest parsed end position and its read sum."""
    cov = _typed_coverage(coverage)
    keys = ["sample_id", "rname"] if by_sample else ["rname"]
    if by_sample and "sample_id" not in cov.columns:
        cov = cov.withColumn("sample_id", F.lit(None).cast("string"))
    return cov.groupBy(*keys).agg(
        F.max("endpos").alias("max_end"), F.sum("numreads").alias("reads")
    )


def _pair_counts(cmap: DataFrame) -> DataFrame:
    """Distinct (contig, bin) pairs with the number of map rows that hold each."""
    return cmap.groupBy("contig", "bin").agg(F.count(F.lit(1)).alias("times"))


def _binned_stats(coverage: DataFrame, cmap: DataFrame) -> DataFrame:
    """Per bin and contig: the contig's largest end and its reads, counted once
    per map row that places the contig in the bin.

    The join meets per-contig coverage totals with the distinct map pairs, both
    partitioned by contig name.
    """
    stats, pairs = contig_stats(coverage), _pair_counts(cmap)
    return stats.join(pairs, stats["rname"] == pairs["contig"]).select(
        "bin", "rname", "max_end", (F.col("reads") * F.col("times")).alias("reads")
    )


def contig_length(coverage: DataFrame, cmap: DataFrame) -> DataFrame:
    """Each binned contig's length: the largest parsed end position of its rows."""
    return _binned_stats(coverage, cmap).select(
        "bin", "rname", F.col("max_end").alias("endpos")
    )


def bin_totals(coverage: DataFrame, cmap: DataFrame) -> DataFrame:
    """Per covered bin: genome size and pooled reads (mag_id, genome_size, reads).

    Sums skip NULLs and give 0 when every value is NULL. A repeated map pair
    counts its contig's reads again but not its length.
    """
    rows = _binned_stats(coverage, cmap)
    return rows.groupBy(F.col("bin").alias("mag_id")).agg(
        F.coalesce(F.sum("max_end"), F.lit(0)).cast("bigint").alias("genome_size"),
        F.coalesce(F.sum("reads"), F.lit(0)).cast("bigint").alias("reads"),
    )


def genome_size(coverage: DataFrame, cmap: DataFrame) -> DataFrame:
    """Total length of each bin's covered contigs (mag_id, genome_size)."""
    return bin_totals(coverage, cmap).select("mag_id", "genome_size")


def with_pooled_abundance(totals: DataFrame) -> DataFrame:
    """Add relative_abundance = reads over all binned reads (NULL when that is 0).

    The bin-level rows (one narrow row per bin) are written once, the total is a
    distributed sum over them that returns one number, and the division reads
    the written rows: the coverage pipeline runs once and no single task ever
    holds every bin.
    """
    totals = saved(totals, "bin-totals")
    total = totals.agg(F.sum("reads")).first()[0]
    return totals.withColumn(
        "relative_abundance", F.try_divide(F.col("reads"), F.lit(total).cast("bigint"))
    )


def pooled_abundance(coverage: DataFrame, cmap: DataFrame) -> DataFrame:
    """A bin's reads over all binned reads, samples pooled (mag_id, relative_abundance)."""
    return with_pooled_abundance(bin_totals(coverage, cmap)).select(
        "mag_id", F.col("relative_abundance").cast("double")
    )


def bin_reads(coverage: DataFrame, cmap: DataFrame) -> DataFrame:
    """Reads per (sample_id, bin) over rows with a sample (sample_id, mag_id, reads_in_bin).

    The sums are grouped anew after the join, so adaptive execution may split a
    contig name that many samples share.
    """
    stats, pairs = contig_stats(coverage, by_sample=True), _pair_counts(cmap)
    joined = stats.where(F.col("sample_id").isNotNull()).join(pairs, stats["rname"] == pairs["contig"])
    return joined.groupBy("sample_id", F.col("bin").alias("mag_id")).agg(
        F.coalesce(F.sum(F.col("reads") * F.col("times")), F.lit(0)).cast("bigint").alias("reads_in_bin")
    )


def sample_reads(bin_reads_df: DataFrame) -> DataFrame:
    """Total binned reads of each sample (sample_id, reads_total)."""
    return bin_reads_df.groupBy("sample_id").agg(
        F.sum("reads_in_bin").cast("bigint").alias("reads_total")
    )


def sample_abundance(bin_reads_df: DataFrame) -> DataFrame:
    """Each bin's share of its sample's binned reads (sample_id, mag_id, share).

    The sample total is a window over that sample's bin rows: one narrow row per
    bin, however many coverage rows the sample has.
    """
    total = F.sum("reads_in_bin").over(Window.partitionBy("sample_id"))
    return bin_reads_df.select(
        "sample_id", "mag_id", F.try_divide(F.col("reads_in_bin"), total).cast("double").alias("share")
    )


def summed_abundance(shares: DataFrame) -> DataFrame:
    """Per bin, its shares summed over samples; 0.0 when none is defined."""
    return shares.groupBy("mag_id").agg(
        F.coalesce(F.sum("share"), F.lit(0.0)).cast("double").alias("relative_abundance")
    )


def by_sample_totals(coverage: DataFrame, cmap: DataFrame) -> DataFrame:
    """Per covered bin: genome size and summed per-sample abundance.

    A bin's summed share is linear in its contigs' reads. So each contig gets one
    weight, its share of each sample's binned reads summed over samples, and only
    then meets its bins: no (sample, bin) rows are made. Rows without a sample
    count toward genome size only; a bin seen only in such rows has NULL abundance.
    """
    pairs = saved(_pair_counts(cmap), "contig-bins")
    placed = pairs.groupBy("contig").agg(F.sum("times").alias("times"))
    stats = contig_stats(coverage, by_sample=True)
    stats = stats.join(placed, stats["rname"] == placed["contig"]).select(
        "sample_id", "contig", "max_end", F.coalesce("reads", F.lit(0)).alias("reads"), "times"
    )
    stats = saved(stats, "sample-contigs")
    in_sample = F.col("sample_id").isNotNull()
    totals = stats.where(in_sample).groupBy("sample_id").agg(F.sum(F.col("reads") * F.col("times")).alias("binned"))
    share = F.coalesce(F.try_divide("reads", "binned"), F.lit(0.0))
    contigs = stats.join(totals, "sample_id", "left").groupBy("contig").agg(
        F.max("max_end").alias("length"), F.sum(F.when(in_sample, share)).alias("weight")
    )
    return pairs.join(contigs, "contig").groupBy(F.col("bin").alias("mag_id")).agg(
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("genome_size"),
        F.sum(F.col("weight") * F.col("times")).alias("relative_abundance"),
    )


# ------------------------------------------------------------ score and taxa


def bin_score_first(binning: DataFrame, order: tuple[str, ...] = ("entry_line", "summary_line")) -> DataFrame:
    """One score per bin: the first the binning loader meets, even if missing.

    "First" is the smallest `order` tuple (binning entry, then summary line). A
    NULL or unparseable first score stays NULL; later rows are never consulted.
    Without a bin_score column every bin's score is NULL.
    """
    _require(binning, ["bin"], "binning table")
    if not all(c in binning.columns for c in order):
        # Without explicit line order, fall back to the order rows were read in.
        binning = binning.withColumn("_read_order", F.monotonically_increasing_id())
        order = ("_read_order",)
    if "bin_score" not in binning.columns:
        binning = binning.withColumn("bin_score", F.lit(None).cast("string"))
    firsts = (
        binning.where(F.col("bin").isNotNull())
        .groupBy(F.col("bin").alias("mag_id"))
        .agg(F.min_by(F.col("bin_score"), F.struct(*[F.col(c) for c in order])).alias("bin_score"))
    )
    return firsts.select("mag_id", parsed(firsts, "bin_score", "double").alias("bin_score"))


def gtdb_annotations(gtdb: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per classification row: mag_id, seven ranks, closest reference and its ANI."""
    _require(
        gtdb,
        ["user_genome", "classification", "closest_genome_reference", "closest_genome_ani"],
        "classification table",
    )
    ranks = lineage_ranks("classification")
    return gtdb.select(
        *keep,
        F.col("user_genome").alias("mag_id"),
        *[ranks[r].alias(r) for r in RANK_COLUMNS],
        null_if_token(F.col("closest_genome_reference").cast("string")).alias("closest_reference_genome_id"),
        parsed(gtdb, "closest_genome_ani", "double").alias("closest_reference_genome_ani"),
    )


# ------------------------------------------------------------------ assembly


def mag_assemble(sized: DataFrame, scores: DataFrame, annotations: DataFrame) -> DataFrame:
    """One row per covered bin and classification row, before dropping incomplete rows.

    `sized` has mag_id, genome_size and relative_abundance. All joins are
    left joins on mag_id over bin-sized tables; a bin with n classification
    rows gives n rows.
    """
    ann = annotations.select("mag_id", *MAG_COLUMNS[4:])
    out = (
        sized.select("mag_id", "genome_size", F.col("relative_abundance").cast("double"))
        .join(scores.select("mag_id", "bin_score"), "mag_id", "left")
        .join(ann, "mag_id", "left")
    )
    return out.select(*MAG_COLUMNS)


def complete_mags(assembled: DataFrame) -> DataFrame:
    """Rows with a value in every column; NULL and NaN drop a row, '' does not."""
    return assembled.na.drop(how="any", subset=list(MAG_COLUMNS))


def _incomplete(df: DataFrame):
    conds = [F.col(c).isNull() for c in MAG_COLUMNS]
    conds += [F.isnan(c) for c in ("bin_score", "relative_abundance", "closest_reference_genome_ani")]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def rejection_report(assembled: DataFrame) -> DataFrame:
    """One row: assembled rows and how many the completeness filter removes."""
    return assembled.agg(
        F.count(F.lit(1)).alias("assembled"),
        F.count_if(_incomplete(assembled)).alias("removed"),
    )


def prepare_mag_table(
    gtdb: DataFrame,
    coverage: DataFrame,
    binning: DataFrame,
    mode: str = "pooled",
    complete: bool = True,
) -> DataFrame:
    """Build the MAG table from the three loaders' outputs.

    mode 'pooled' divides each bin's reads by all binned reads; 'by_sample'
    takes each bin's share of its sample's binned reads, summed over samples
    (coverage must then carry sample_id); 'auto' picks 'by_sample' when the
    coverage table has a sample_id column. With `complete=False` the rows are
    returned before incomplete ones are dropped.
    """
    cmap = contig_bin_map(binning)
    cov = strip_header_hashes(coverage)
    if mode == "auto":
        mode = "by_sample" if "sample_id" in cov.columns else "pooled"
    if mode == "pooled":
        sized = with_pooled_abundance(bin_totals(cov, cmap))
    elif mode == "by_sample":
        _require(cov, ["sample_id"], "coverage for per-sample abundance")
        sized = by_sample_totals(cov, cmap)
    else:
        raise ValueError(f"unknown abundance mode {mode!r}")
    assembled = mag_assemble(sized, bin_score_first(binning), gtdb_annotations(gtdb))
    return complete_mags(assembled) if complete else assembled


def sampled_pooled_abundance(coverage: DataFrame, cmap: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Pooled abundance estimated from a uniform Bernoulli sample of coverage rows.

    Sampling happens at the scan, before any aggregation or join, so the work
    shrinks with the fraction. The ratio estimator needs no rescaling.
    """
    sampled = coverage.sample(withReplacement=False, fraction=fraction, seed=seed)
    return pooled_abundance(sampled, cmap)


# ------------------------------------------------------ expected-result SQL
# The MAG steps stated as SQL after the loader CTEs: join coverage to the map
# row by row, then aggregate, exactly as the rules read.


_RANK_LIST = ", ".join(f'"{r}"' for r in RANK_COLUMNS)
_MAG_LIST = ", ".join(f'"{c}"' for c in MAG_COLUMNS)
_COMPLETE = " AND ".join(f'"{c}" IS NOT NULL' for c in MAG_COLUMNS) + (
    " AND NOT isnan(bin_score) AND NOT isnan(relative_abundance) AND NOT isnan(closest_reference_genome_ani)"
)

MAG_CTES_SQL = LOADER_CTES_SQL + f""",
cmap AS (SELECT contig, bin FROM binning WHERE contig IS NOT NULL AND bin IS NOT NULL),
bc AS (SELECT covs.*, cmap.bin FROM covs JOIN cmap ON covs.rname = cmap.contig),
clen AS (SELECT bin, rname, max({big('endpos')}) AS endpos FROM bc GROUP BY bin, rname),
gsize AS (SELECT bin AS mag_id, CAST(coalesce(sum(endpos), 0) AS BIGINT) AS genome_size FROM clen GROUP BY bin),
preads AS (SELECT bin AS mag_id, coalesce(sum({big('numreads')}), 0) AS reads FROM bc GROUP BY bin),
pooled AS (
  SELECT mag_id, CASE WHEN sum(reads) OVER () = 0 THEN NULL
                      ELSE CAST(reads AS DOUBLE) / sum(reads) OVER () END AS relative_abundance
  FROM preads
),
breads AS (
  SELECT sample_id, bin AS mag_id, CAST(coalesce(sum({big('numreads')}), 0) AS BIGINT) AS reads_in_bin
  FROM bc WHERE sample_id IS NOT NULL GROUP BY sample_id, bin
),
sreads AS (SELECT sample_id, CAST(sum(reads_in_bin) AS BIGINT) AS reads_total FROM breads GROUP BY sample_id),
shares AS (
  SELECT b.sample_id, b.mag_id,
         CASE WHEN s.reads_total = 0 THEN NULL ELSE CAST(b.reads_in_bin AS DOUBLE) / s.reads_total END AS share
  FROM breads b JOIN sreads s ON s.sample_id = b.sample_id
),
summed AS (SELECT mag_id, coalesce(sum(share), 0.0) AS relative_abundance FROM shares GROUP BY mag_id),
summed_stable AS (SELECT mag_id, round(relative_abundance, 12) AS relative_abundance FROM summed),
first_entry AS (SELECT bin, min(entry_line) AS e FROM binning WHERE bin IS NOT NULL GROUP BY bin),
score AS (
  SELECT f.bin AS mag_id,
         {dbl("(SELECT s.bin_score FROM summ s WHERE s.entry_line = f.e AND s.bin = f.bin ORDER BY s.line_no LIMIT 1)")} AS bin_score
  FROM first_entry f
),
ann AS (
  SELECT entry_line, line_no, user_genome AS mag_id, {ranks('classification')},
         closest_genome_reference AS closest_reference_genome_id,
         {dbl('closest_genome_ani')} AS closest_reference_genome_ani
  FROM gt
),
assembled_pooled AS (
  SELECT g.mag_id, g.genome_size, sc.bin_score, p.relative_abundance, {", ".join("a." + chr(34) + r + chr(34) for r in RANK_COLUMNS)},
         a.closest_reference_genome_id, a.closest_reference_genome_ani
  FROM gsize g LEFT JOIN pooled p ON p.mag_id = g.mag_id LEFT JOIN score sc ON sc.mag_id = g.mag_id
  LEFT JOIN ann a ON a.mag_id = g.mag_id
),
assembled_by_sample AS (
  SELECT g.mag_id, g.genome_size, sc.bin_score, p.relative_abundance, {", ".join("a." + chr(34) + r + chr(34) for r in RANK_COLUMNS)},
         a.closest_reference_genome_id, a.closest_reference_genome_ani
  FROM gsize g LEFT JOIN summed_stable p ON p.mag_id = g.mag_id LEFT JOIN score sc ON sc.mag_id = g.mag_id
  LEFT JOIN ann a ON a.mag_id = g.mag_id
)
"""

CONTIG_BIN_MAP_SQL = MAG_CTES_SQL + "SELECT contig, bin FROM cmap"
BINNED_COVERAGE_SQL = MAG_CTES_SQL + (
    "SELECT entry_line, source_file, line_no, sample_id, rname, bin, endpos, numreads FROM bc"
)
CONTIG_LENGTH_SQL = MAG_CTES_SQL + "SELECT bin, rname, endpos FROM clen"
GENOME_SIZE_SQL = MAG_CTES_SQL + "SELECT mag_id, genome_size FROM gsize"
BIN_READS_SQL = MAG_CTES_SQL + "SELECT sample_id, mag_id, reads_in_bin FROM breads"
SAMPLE_READS_SQL = MAG_CTES_SQL + "SELECT sample_id, reads_total FROM sreads"
SAMPLE_ABUNDANCE_SQL = MAG_CTES_SQL + "SELECT sample_id, mag_id, share FROM shares"
SUMMED_ABUNDANCE_SQL = MAG_CTES_SQL + "SELECT mag_id, round(relative_abundance, 12) AS relative_abundance FROM summed"
POOLED_ABUNDANCE_SQL = MAG_CTES_SQL + "SELECT mag_id, relative_abundance FROM pooled"
BIN_SCORE_FIRST_SQL = MAG_CTES_SQL + "SELECT mag_id, bin_score FROM score"
GTDB_ANNOTATIONS_SQL = MAG_CTES_SQL + (
    f"SELECT entry_line, line_no, mag_id, {_RANK_LIST}, closest_reference_genome_id, "
    "closest_reference_genome_ani FROM ann"
)
MAG_ASSEMBLE_SQL = MAG_CTES_SQL + f"SELECT {_MAG_LIST} FROM assembled_pooled"
COMPLETE_MAGS_SQL = MAG_CTES_SQL + f"SELECT {_MAG_LIST} FROM assembled_pooled WHERE {_COMPLETE}"
MAG_TABLE_SQL = COMPLETE_MAGS_SQL
MAG_TABLE_BY_SAMPLE_SQL = MAG_CTES_SQL + f"SELECT {_MAG_LIST} FROM assembled_by_sample WHERE {_COMPLETE}"
REJECTION_REPORT_SQL = MAG_CTES_SQL + (
    f"SELECT CAST(count(*) AS BIGINT) AS assembled, "
    f"CAST(count(*) FILTER (WHERE NOT ({_COMPLETE})) AS BIGINT) AS removed FROM assembled_pooled"
)
# The run picks per-sample abundance when any loaded coverage row has a
# sample; its abundance is rounded like the other order-dependent sums.
_RUN_LIST = _MAG_LIST.replace('"relative_abundance"', 'round("relative_abundance", 12) AS relative_abundance')
MAG_TABLE_RUN_SQL = MAG_CTES_SQL + f"""
SELECT {_RUN_LIST} FROM assembled_by_sample
WHERE {_COMPLETE} AND EXISTS (SELECT 1 FROM covs WHERE sample_id IS NOT NULL)
UNION ALL
SELECT {_RUN_LIST} FROM assembled_pooled
WHERE {_COMPLETE} AND NOT EXISTS (SELECT 1 FROM covs WHERE sample_id IS NOT NULL)
"""
