"""Runnable jobs: each takes a Spark session and a dataset folder.

A dataset folder holds the raw tables as Parquet (`manifest`, `file_listing`,
the four content tables, `accession_lines`, `fetch_attempts`). Each job reads
what it needs and returns a DataFrame. Small tables that several steps share, such
as the file audit, are written to the checkpoint folder on the way. These are the
entry points a scheduler or notebook calls; the logic lives in
`contigflow.operators`, `contigflow.plans` and `contigflow.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contigflow.functions.numeric import to_bigint, to_double
from contigflow.functions.taxonomy import lineage_ranks, RANK_COLUMNS
from contigflow.functions.tokens import normalize_nulls
from contigflow.operators import accessions, communities, diagnostics, loaders, mags, reports
from contigflow.operators import manifest as man
from contigflow.plans import run
from contigflow.sources import sinks
from contigflow.sources.store import SourceTables
from contigflow.sources.workspace import fresh_path, saved
from contigflow.streaming import coverage as streaming


# Sums and means of doubles depend on the order Spark adds them in, which
# depends on partitioning; the jobs keep this many significant digits of such
# columns so a result is the same however the work was split, however small.
STABLE_DIGITS = 12


def _stable(df: DataFrame, *columns: str) -> DataFrame:
    def rounded(name: str):
        text = F.format_string(f"%.{STABLE_DIGITS - 1}e", F.col(name))
        return F.when(F.col(name).isNotNull(), text).cast("double")

    return df.withColumns({c: rounded(c) for c in columns})


def _tables(spark: SparkSession, folder: str) -> SourceTables:
    return SourceTables(spark, folder)


def _manifest(t: SourceTables) -> DataFrame:
    return man.manifest_scan(t.manifest)


class MagInputs:
    """The three loaders' outputs over one dataset, built once per job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = _tables(spark, folder)
        self.manifest = _manifest(self.tables)
        self.store = self.tables.store()
        self.audited = loaders.audit_stage_files(self.manifest, self.store)
        self._binning: DataFrame | None = None
        self._coverage: DataFrame | None = None
        self._gtdb: DataFrame | None = None

    @property
    def binning(self) -> DataFrame:
        if self._binning is None:
            self._binning = loaders.binning_table(self.manifest, self.store, self.audited)
        return self._binning

    @property
    def coverage(self) -> DataFrame:
        if self._coverage is None:
            self._coverage = loaders.coverage_scan(self.manifest, self.store, self.audited)
        return self._coverage

    @property
    def gtdb(self) -> DataFrame:
        if self._gtdb is None:
            self._gtdb = loaders.gtdb_scan(self.manifest, self.store, audited=self.audited)
        return self._gtdb

    @property
    def cmap(self) -> DataFrame:
        return mags.contig_bin_map(self.binning)


# ------------------------------------------------------------------ manifest


def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _manifest(_tables(spark, folder))


def stage_filter(spark: SparkSession, folder: str, stage: str = "COVERAGE") -> DataFrame:
    return man.stage_filter(manifest_scan(spark, folder), stage)


def stage_paths(spark: SparkSession, folder: str) -> DataFrame:
    return man.stage_paths(manifest_scan(spark, folder))


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    return man.manifest_check(manifest_scan(spark, folder))


# ------------------------------------------------------------------- loaders


def file_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return loaders.file_audit(_manifest(t), t.store())


def stage_scan(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return loaders.stage_scan(_manifest(t), t.store())


def contig2bin_scan(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return loaders.contig2bin_scan(_manifest(t), t.store())


def bin_summary_scan(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return loaders.bin_summary_scan(_manifest(t), t.store())


def binning_table(spark: SparkSession, folder: str) -> DataFrame:
    return MagInputs(spark, folder).binning


def coverage_scan(spark: SparkSession, folder: str) -> DataFrame:
    return MagInputs(spark, folder).coverage


def gtdb_scan(spark: SparkSession, folder: str) -> DataFrame:
    return MagInputs(spark, folder).gtdb


# ---------------------------------------------------- whole-table functions


def null_token_normalize(spark: SparkSession, folder: str) -> DataFrame:
    cov = _tables(spark, folder).coverage
    return normalize_nulls(cov, loaders.COVERAGE_COLUMNS).select(
        "source_file", "line_no", *loaders.COVERAGE_COLUMNS
    )


def numeric_coerce(spark: SparkSession, folder: str) -> DataFrame:
    cov = _tables(spark, folder).coverage
    return cov.select(
        "source_file",
        "line_no",
        to_bigint("endpos").alias("endpos"),
        to_bigint("numreads").alias("numreads"),
        to_double("coverage").alias("coverage"),
        to_double("meandepth").alias("meandepth"),
    )


def taxonomy_split(spark: SparkSession, folder: str) -> DataFrame:
    gtdb = _tables(spark, folder).gtdb_summaries
    ranks = lineage_ranks("classification")
    return gtdb.select("source_file", "line_no", *[ranks[r].alias(r) for r in RANK_COLUMNS])


# ------------------------------------------------------------------ MAG table


def contig_bin_map(spark: SparkSession, folder: str) -> DataFrame:
    return MagInputs(spark, folder).cmap


def binned_coverage(spark: SparkSession, folder: str) -> DataFrame:
    m = MagInputs(spark, folder)
    return mags.binned_coverage(m.coverage, m.cmap).select(
        "entry_line", "source_file", "line_no", "sample_id", "rname", "bin", "endpos", "numreads"
    )


def contig_length(spark: SparkSession, folder: str) -> DataFrame:
    m = MagInputs(spark, folder)
    return mags.contig_length(m.coverage, m.cmap)


def genome_size(spark: SparkSession, folder: str) -> DataFrame:
    m = MagInputs(spark, folder)
    return mags.genome_size(m.coverage, m.cmap)


def bin_reads(spark: SparkSession, folder: str) -> DataFrame:
    m = MagInputs(spark, folder)
    return mags.bin_reads(m.coverage, m.cmap)


def sample_reads(spark: SparkSession, folder: str) -> DataFrame:
    return mags.sample_reads(bin_reads(spark, folder))


def sample_abundance(spark: SparkSession, folder: str) -> DataFrame:
    return mags.sample_abundance(bin_reads(spark, folder))


def summed_abundance(spark: SparkSession, folder: str) -> DataFrame:
    return _stable(mags.summed_abundance(sample_abundance(spark, folder)), "relative_abundance")


def pooled_abundance(spark: SparkSession, folder: str) -> DataFrame:
    m = MagInputs(spark, folder)
    return mags.pooled_abundance(m.coverage, m.cmap)


def bin_score_first(spark: SparkSession, folder: str) -> DataFrame:
    return mags.bin_score_first(MagInputs(spark, folder).binning)


def gtdb_annotations(spark: SparkSession, folder: str) -> DataFrame:
    return mags.gtdb_annotations(MagInputs(spark, folder).gtdb, keep=("entry_line", "line_no"))


def mag_assemble(spark: SparkSession, folder: str, mode: str = "pooled") -> DataFrame:
    m = MagInputs(spark, folder)
    return mags.prepare_mag_table(m.gtdb, m.coverage, m.binning, mode=mode, complete=False)


def complete_mags(spark: SparkSession, folder: str) -> DataFrame:
    return mags.complete_mags(mag_assemble(spark, folder))


def rejection_report(spark: SparkSession, folder: str) -> DataFrame:
    return mags.rejection_report(mag_assemble(spark, folder))


def mag_table(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship: the pooled-abundance MAG table over the manifest's files."""
    m = MagInputs(spark, folder)
    return mags.prepare_mag_table(m.gtdb, m.coverage, m.binning, mode="pooled")


def mag_table_by_sample(spark: SparkSession, folder: str) -> DataFrame:
    m = MagInputs(spark, folder)
    return _stable(
        mags.prepare_mag_table(m.gtdb, m.coverage, m.binning, mode="by_sample"), "relative_abundance"
    )


# --------------------------------------------------------------- diagnostics


def contig_bin_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.contig_bin_conflicts(MagInputs(spark, folder).cmap)


def contig_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.contig_name_collisions(_tables(spark, folder).coverage)


def bin_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return diagnostics.bin_name_collisions(t.contig_bins, t.bin_summaries)


def repeated_coverage_lines(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.repeated_coverage_lines(_tables(spark, folder).coverage)


def bins_without_coverage(spark: SparkSession, folder: str) -> DataFrame:
    m = MagInputs(spark, folder)
    return diagnostics.bins_without_coverage(m.binning, mags.genome_size(m.coverage, m.cmap))


def gtdb_repeats(spark: SparkSession, folder: str) -> DataFrame:
    m = MagInputs(spark, folder)
    rows = loaders.gtdb_scan(m.manifest, m.store, with_source=True, audited=m.audited)
    return diagnostics.gtdb_repeats(rows)


def coercion_failures(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return diagnostics.coercion_failures(
        {"coverage": t.coverage, "bin_summaries": t.bin_summaries, "gtdb_summaries": t.gtdb_summaries}
    )


def unbinned_read_share(spark: SparkSession, folder: str) -> DataFrame:
    m = MagInputs(spark, folder)
    return diagnostics.unbinned_read_share(m.coverage, m.cmap)


def stage_matrix(spark: SparkSession, folder: str) -> DataFrame:
    m = MagInputs(spark, folder)
    return diagnostics.stage_matrix(m.manifest, m.audited, m.coverage)


def bin_score_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    m = MagInputs(spark, folder)
    summaries = loaders.bin_summary_scan(m.manifest, m.store, m.audited)
    return diagnostics.bin_score_conflicts(summaries, mags.bin_score_first(m.binning))


def bin_link_components(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.bin_link_components(MagInputs(spark, folder).cmap)


def bin_depth_outliers(spark: SparkSession, folder: str, limit: float = 0.5) -> DataFrame:
    """Contigs that may sit in the wrong genome, by their read depth."""
    m = MagInputs(spark, folder)
    return diagnostics.bin_depth_outliers(m.coverage, m.cmap, limit)


# ------------------------------------------------------------------- reports


def rank_composition(spark: SparkSession, folder: str) -> DataFrame:
    return _stable(reports.rank_composition(mag_table(spark, folder)), "abundance")


def _genus_shares(spark: SparkSession, folder: str) -> DataFrame:
    m = MagInputs(spark, folder)
    shares = mags.sample_abundance(mags.bin_reads(m.coverage, m.cmap))
    return reports.sample_genus_abundance(shares, mags.gtdb_annotations(m.gtdb))


def sample_genus_abundance(spark: SparkSession, folder: str) -> DataFrame:
    return _stable(_genus_shares(spark, folder), "abundance")


def genus_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return _stable(
        reports.genus_prevalence(_genus_shares(spark, folder)), "mean_abundance", "max_abundance"
    )


def top_mags_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_mags_per_sample(sample_abundance(spark, folder))


def reference_groups(spark: SparkSession, folder: str) -> DataFrame:
    return _stable(reports.reference_groups(mag_table(spark, folder)), "abundance")


def bin_quality_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Quality tier of every genome in the MAG table from its bin summary."""
    m = MagInputs(spark, folder)
    table = mags.prepare_mag_table(m.gtdb, m.coverage, m.binning, mode="pooled")
    summaries = loaders.bin_summary_scan(m.manifest, m.store, m.audited)
    return reports.bin_quality_tiers(table, summaries)


def lineage_depth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lineage_depth(mags.gtdb_annotations(MagInputs(spark, folder).gtdb))


def mag_table_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled against per-sample abundance: which genomes the choice of mode changes."""
    m = MagInputs(spark, folder)
    pooled, by_sample = (mags.prepare_mag_table(m.gtdb, m.coverage, m.binning, mode) for mode in ("pooled", "by_sample"))
    return reports.mag_table_diff(pooled, _stable(by_sample, "relative_abundance"))


def genome_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """One genome for each organism recovered, whatever the number of recoveries."""
    m = MagInputs(spark, folder)
    table = mags.prepare_mag_table(m.gtdb, m.coverage, m.binning, mode="pooled")
    return reports.genome_catalogue(table, mags.sample_abundance(mags.bin_reads(m.coverage, m.cmap)))


def sample_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Diversity of the genomes recovered in each sample."""
    return _stable(reports.sample_diversity(sample_abundance(spark, folder)), "shannon", "evenness")


def archaeal_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Bacterial and archaeal classification rows of every GTDBTK entry, side by side."""
    t = _tables(spark, folder)
    contents = {"bac120": t.gtdb_summaries, "ar53": t.table("gtdb_ar53_summaries")}
    rows = loaders.marker_set_scan(_manifest(t), t.file_listing, contents)
    return mags.gtdb_annotations(rows, keep=("entry_line", "marker_set", "line_no"))


def consensus_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """One agreed lineage per genome from its bacterial and archaeal classification rows."""
    return communities.consensus_lineage(archaeal_classification(spark, folder), RANK_COLUMNS)


def sample_mag_matrix(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Abundance of every genome in every sample; also written as text to `output` (a fresh folder by default)."""
    matrix, samples = communities.sample_mag_matrix(sample_abundance(spark, folder))
    matrix = saved(matrix, "sample-matrix")
    sinks.write_lines(communities.matrix_lines(matrix, samples), output or fresh_path(spark, "sample_matrix_text"))
    return matrix


def rarefied_richness(spark: SparkSession, folder: str) -> DataFrame:
    """Expected number of genomes of each sample at equal read depths."""
    return communities.rarefied_richness(bin_reads(spark, folder))


def sample_dissimilarity(spark: SparkSession, folder: str) -> DataFrame:
    """How different every two samples are in their genera."""
    return communities.sample_dissimilarity(_genus_shares(spark, folder))


def sample_tree(spark: SparkSession, folder: str) -> DataFrame:
    """All samples in one tree of nearest relatives."""
    return communities.sample_tree(sample_dissimilarity(spark, folder))


def study_group_test(spark: SparkSession, folder: str, permutations: int = 999) -> DataFrame:
    """Whether samples of a study resemble each other more than those of others.

    A sample belongs to the study that its first manifest line with one names.
    """
    genera, studies = _genera_and_studies(spark, folder)
    return communities.study_group_test(communities.sample_dissimilarity(genera), studies, permutations)


def _genera_and_studies(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    genera = saved(_genus_shares(spark, folder), "genus-shares")
    present = genera.where("abundance > 0").select("sample_id").distinct()
    listed = manifest_scan(spark, folder).where("study_id is not null")
    studies = listed.groupBy("sample_id").agg(F.min_by("study_id", "line_no").alias("study_id"))
    return genera, studies.join(present, "sample_id")


def differential_genera(spark: SparkSession, folder: str) -> DataFrame:
    """Which genera differ in abundance between studies."""
    return _stable(communities.differential_genera(*_genera_and_studies(spark, folder)), "h")


def genome_detection(spark: SparkSession, folder: str) -> DataFrame:
    """How completely and how deeply each sample covers each genome."""
    m = MagInputs(spark, folder)
    return _stable(reports.genome_detection(m.coverage, m.cmap), "covered_fraction", "mean_depth", "abundance")


def sample_ordination(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample's place on the two axes along which genus composition varies most."""
    return communities.sample_ordination(_genus_shares(spark, folder))


def genus_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Which genera rise and fall together across samples."""
    return communities.genus_associations(_genus_shares(spark, folder))


def genome_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genome_size_quantiles(genome_size(spark, folder))


def distinct_contigs_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_contigs_approx(_tables(spark, folder).coverage)


def depth_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.depth_quantiles_approx(_tables(spark, folder).coverage)


def coverage_sample_approx(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    m = MagInputs(spark, folder)
    return mags.sampled_pooled_abundance(m.coverage, m.cmap, fraction)


# ---------------------------------------------------------------- accessions


def _lines(t: SourceTables) -> DataFrame:
    return t.accession_lines


def accession_worklist(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(_tables(spark, folder))
    accessions.require_lines(lines)
    return accessions.accession_worklist(lines)


def accession_limit(spark: SparkSession, folder: str, n: int = 0) -> DataFrame:
    return accessions.accession_limit(accession_worklist(spark, folder), n)


def read_layout(spark: SparkSession, folder: str, outdir: str = "output") -> DataFrame:
    t = _tables(spark, folder)
    return accessions.read_layout(accession_worklist(spark, folder), t.file_listing, outdir)


def attempt_latest(spark: SparkSession, folder: str) -> DataFrame:
    return accessions.attempt_latest(_tables(spark, folder).fetch_attempts)


def accession_fetch_run(spark: SparkSession, folder: str, limit: int = 0) -> DataFrame:
    t = _tables(spark, folder)
    return run.accession_fetch_run(t.accession_lines, t.file_listing, t.fetch_attempts, limit)


def fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    return accessions.fetch_report(accession_fetch_run(spark, folder))


def fetch_retry_summary(spark: SparkSession, folder: str) -> DataFrame:
    # Durations are whole microseconds, so their mean is kept to the microsecond.
    summary = accessions.fetch_retry_summary(_tables(spark, folder).fetch_attempts)
    return summary.withColumn("mean_seconds", F.round("mean_seconds", 6))


def fetch_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return accessions.fetch_duration_quantiles(_tables(spark, folder).fetch_attempts)


# ------------------------------------------------------------ sinks and runs


def tsv_sink(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the MAG table as TSV to `output` (a fresh folder by default); read it back."""
    output = output or fresh_path(spark, "mag_table_tsv")
    sinks.write_tsv(mag_table(spark, folder), output)
    return sinks.read_tsv(spark, output)


def typed_sink(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the MAG table as Parquet to `output` (a fresh folder by default); read it back."""
    output = output or fresh_path(spark, "mag_table_parquet")
    sinks.write_parquet(mag_table(spark, folder), output)
    return sinks.read_parquet(spark, output)


def mag_table_run(
    spark: SparkSession, folder: str, output: str | None = None, fmt: str = "tsv"
) -> DataFrame:
    """Manifest to written MAG table, with the file audit and rejection counts beside it."""
    t = _tables(spark, folder)
    output = output or fresh_path(spark, "mag_table_run")
    return run.mag_table_run(spark, _manifest(t), t.store(), output, fmt).table


def arrival_lateness_windows(spark: SparkSession, folder: str) -> DataFrame:
    return streaming.arrival_lateness_windows(_tables(spark, folder).coverage)


def custom_stage(spark: SparkSession, folder: str) -> DataFrame:
    """A caller-defined stage: both GTDB-Tk summaries (bacterial and archaeal) of each
    GTDBTK entry, read from the file listing as (entry_line, source_file, length,
    modified_at). The project's own GTDB loader reads only the bacterial one."""
    t = _tables(spark, folder)
    listing = t.file_listing

    def paths() -> F.Column:
        base = F.regexp_replace(F.col("folder"), "/+$", "")
        return F.array(
            F.concat(base, F.lit("/gtdbtk.bac120.summary.tsv")),
            F.concat(base, F.lit("/gtdbtk.ar53.summary.tsv")),
        )

    def reader(_spark: SparkSession, wanted: DataFrame) -> DataFrame:
        return listing.join(wanted, listing["path"] == wanted["path"], "left_semi").select(
            F.col("path").alias("source_file"), "length", "modified_at"
        )

    spec = loaders.StageSpec(name="GTDBTK", paths=paths, reader=reader)
    return loaders.custom_stage(spark, _manifest(t), spec)
