"""Community reports built on the MAG table and the abundance steps.

These answer the questions a MAG table is made for: what is in the community
at each rank, which genera each sample holds, which genomes dominate, which
organisms were recovered more than once, and how two runs differ. All inputs
are bin-sized, so the aggregates here are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contigflow.functions.numeric import to_bigint, to_double
from contigflow.functions.sqltext import big, dbl
from contigflow.functions.taxonomy import RANK_COLUMNS
from contigflow.operators.mags import MAG_COLUMNS, MAG_CTES_SQL
from contigflow.sources.workspace import saved


def rank_composition(mag_table: DataFrame) -> DataFrame:
    """Rows, genomes and abundance per lineage prefix at every rank, plus an 'all' row.

    A row contributes at rank r when every rank from Domain to r has a value
    ('' counts as a value).
    """
    levels = [
        F.struct(F.lit("all").alias("rank"), F.lit("").alias("lineage"))
    ]
    for i, rank in enumerate(RANK_COLUMNS):
        upto = RANK_COLUMNS[: i + 1]
        complete = F.lit(True)
        for r in upto:
            complete = complete & F.col(r).isNotNull()
        levels.append(
            F.when(
                complete,
                F.struct(F.lit(rank).alias("rank"), F.concat_ws(";", *upto).alias("lineage")),
            )
        )
    exploded = mag_table.select(
        "mag_id", "relative_abundance", F.explode(F.array_compact(F.array(*levels))).alias("l")
    )
    return exploded.groupBy(F.col("l.rank").alias("rank"), F.col("l.lineage").alias("lineage")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("mag_id").alias("genomes"),
        F.sum("relative_abundance").alias("abundance"),
    )


def sample_genus_abundance(shares: DataFrame, annotations: DataFrame) -> DataFrame:
    """Per sample and genus: bins of that genus and their summed share."""
    genera = annotations.where(F.col("Genus").isNotNull()).select("mag_id", "Genus").distinct()
    joined = shares.join(genera, "mag_id")
    return joined.groupBy("sample_id", "Genus").agg(
        F.count(F.lit(1)).alias("genomes"),
        F.sum("share").cast("double").alias("abundance"),
    )


def genus_prevalence(genus_abundance: DataFrame) -> DataFrame:
    """Per genus: samples where it has positive abundance, with mean and max there."""
    present = F.col("abundance") > 0
    return genus_abundance.groupBy("Genus").agg(
        F.count_if(present).alias("samples"),
        F.avg(F.when(present, F.col("abundance"))).alias("mean_abundance"),
        F.max(F.when(present, F.col("abundance"))).alias("max_abundance"),
    )


def top_mags_per_sample(shares: DataFrame, k: int = 5) -> DataFrame:
    """The k largest shares of each sample, ties by mag_id; ranks 1 to k.

    `row_number() <= k` lets Spark cut each group to k rows before the shuffle.
    """
    w = Window.partitionBy("sample_id").orderBy(F.col("share").desc(), F.col("mag_id").asc())
    ranked = shares.where(F.col("share").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "sample_id", F.col("rank").cast("int"), "mag_id", "share"
    )


def reference_groups(mag_table: DataFrame) -> DataFrame:
    """Per closest reference genome: rows, genomes, ANI range and abundance.

    Abundance sums distinct (mag_id, relative_abundance) pairs so repeated
    classification rows do not inflate it.
    """
    key, ani = "closest_reference_genome_id", "closest_reference_genome_ani"
    genomes = mag_table.groupBy(key, "mag_id", "relative_abundance").agg(
        F.count(F.lit(1)).alias("rows"), F.min(ani).alias("low"), F.max(ani).alias("high")
    )
    return genomes.groupBy(key).agg(
        F.sum("rows").alias("rows"),
        F.count_distinct("mag_id").alias("genomes"),
        F.min("low").alias("min_ani"),
        F.max("high").alias("max_ani"),
        F.sum("relative_abundance").alias("abundance"),
    )


def genome_catalogue(mag_table: DataFrame, shares: DataFrame) -> DataFrame:
    """The best recovered genome for each closest reference genome.

    The representative has the highest bin score, then the larger size, then the
    smaller name. `samples` counts those where any genome of the group has reads.
    """
    key = "closest_reference_genome_id"
    members = saved(mag_table.select(key, "mag_id", "genome_size", "bin_score").distinct(), "catalogue-members")
    best = F.min_by(F.struct("mag_id", "genome_size", "bin_score"), F.struct(-F.col("bin_score"), -F.col("genome_size"), F.col("mag_id")))
    groups = members.groupBy(key).agg(best.alias("best"), F.count_distinct("mag_id").alias("genomes"))
    seen = shares.where("share > 0").join(members.select(key, "mag_id").distinct(), "mag_id")
    samples = seen.groupBy(key).agg(F.count_distinct("sample_id").alias("samples"))
    return groups.join(samples, key, "left").select(
        key, "best.*", "genomes", F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples")
    ).select(key, "mag_id", "genome_size", "bin_score", "genomes", "samples")


def sample_diversity(shares: DataFrame) -> DataFrame:
    """Richness, Shannon and Simpson index and evenness of each sample's genomes.

    Only shares above 0 count. A sample without binned reads has richness 0 and
    no indices; evenness needs two genomes.
    """
    present = F.when(F.col("share") > 0, F.col("share"))
    stats = shares.groupBy("sample_id").agg(
        F.count(present).alias("richness"),
        F.sum(present * F.ln(1 / present)).alias("shannon"),
        (1 - F.sum(present * present)).alias("simpson"),
    )
    return stats.withColumn("evenness", F.when(F.col("richness") > 1, F.col("shannon") / F.ln("richness")))


def lineage_depth(annotations: DataFrame) -> DataFrame:
    """Rows, genomes and rows with a reference, by the deepest named rank."""
    depth = F.lit("none")
    for rank in RANK_COLUMNS:
        named = F.col(rank).isNotNull() & (F.col(rank) != "")
        depth = F.when(named, F.lit(rank)).otherwise(depth)
    return (
        annotations.withColumn("depth", depth)
        .groupBy("depth")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("mag_id").alias("genomes"),
            F.count("closest_reference_genome_id").alias("with_reference"),
        )
    )


def mag_table_diff(old: DataFrame, new: DataFrame, digits: int = 9) -> DataFrame:
    """Per mag_id in either run: row counts and 'added', 'removed', 'same' or 'changed'.

    Rows are compared as multisets after rounding doubles; NULL equals NULL.
    Each distinct row is counted on both sides in one aggregate, so no row-level
    join is needed.
    """

    def tagged(df: DataFrame, side: int) -> DataFrame:
        cols = []
        for name, dtype in df.select(*MAG_COLUMNS).dtypes:
            c = F.col(name)
            cols.append((F.round(c, digits) if dtype == "double" else c).alias(name))
        return df.select(*cols, F.lit(side).alias("_side"))

    both = tagged(old, 1).unionByName(tagged(new, -1))
    per_row = both.groupBy(*MAG_COLUMNS).agg(
        F.count_if(F.col("_side") == 1).alias("o"),
        F.count_if(F.col("_side") == -1).alias("n"),
    )
    per_mag = per_row.groupBy("mag_id").agg(
        F.sum("o").cast("bigint").alias("old_rows"),
        F.sum("n").cast("bigint").alias("new_rows"),
        F.max(F.col("o") != F.col("n")).alias("_differs"),
    )
    change = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .when(F.col("_differs"), "changed")
        .otherwise("same")
    )
    return per_mag.select("mag_id", "old_rows", "new_rows", change.alias("change"))


# ------------------------------------------------------------ approximations


def genome_size_quantiles(
    sizes: DataFrame, quantiles: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Approximate genome size quantiles (rank error about 1/accuracy) and the exact count."""
    agg = sizes.agg(
        F.percentile_approx("genome_size", list(quantiles), accuracy).alias("v"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        F.posexplode("v").alias("i", "genome_size"), "n"
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in quantiles]), F.col("i") + 1).alias("q"),
        F.col("genome_size").cast("double"),
        "n",
    )


def distinct_contigs_approx(coverage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per sample: estimated distinct contig names (HyperLogLog++, about 1% error)."""
    from contigflow.functions.tokens import null_if_token

    rows = coverage.select(null_if_token("sample_id").alias("sample_id"), null_if_token("rname").alias("rname")).where(
        F.col("sample_id").isNotNull()
    )
    return rows.groupBy("sample_id").agg(
        F.approx_count_distinct("rname", rsd).cast("double").alias("contigs")
    )


def depth_quantiles_approx(coverage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sample: approximate median and 90th percentile of finite mean depth."""
    from contigflow.functions.numeric import to_double
    from contigflow.functions.tokens import null_if_token

    rows = coverage.select(
        null_if_token("sample_id").alias("sample_id"), to_double("meandepth").alias("d")
    ).where(
        F.col("sample_id").isNotNull()
        & F.col("d").isNotNull()
        & ~F.col("d").isin(float("inf"), float("-inf"))
        & ~F.isnan("d")
    )
    return rows.groupBy("sample_id").agg(
        F.percentile_approx("d", [0.5, 0.9], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("contigs"),
    ).select(
        "sample_id",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        "contigs",
    )



def genome_detection(coverage: DataFrame, cmap: DataFrame) -> DataFrame:
    """How much of each genome a sample covers, how deeply, and its share of the sample's depth.

    Tells presence from stray reads: a genome that is there is covered over most of
    its length. Depth doesn't favour large genomes as read counts do. Each contig counts
    once per sample, with its largest values, so repeated files and map pairs change nothing.
    abundance sums to 1 over a sample's genomes; rows without a sample are left out.
    """
    length, covered, depth = to_bigint("endpos"), to_bigint("covbases"), to_double("meandepth")
    contigs = coverage.where("sample_id is not null").groupBy("sample_id", "rname").agg(
        F.max(length).alias("length"),
        F.max(F.when(covered >= 0, covered)).alias("covered"),
        F.max(F.when((depth >= 0) & (depth < float("inf")), depth)).alias("depth"),
    )
    pairs = cmap.select(F.col("contig").alias("rname"), F.col("bin").alias("mag_id")).distinct()
    deep = F.when(F.col("depth").isNotNull(), F.col("length"))
    genomes = contigs.where("length > 0").join(pairs, "rname").groupBy("sample_id", "mag_id").agg(
        (F.sum(F.least(F.coalesce("covered", F.lit(0)), "length")) / F.sum("length")).alias("covered_fraction"),
        F.try_divide(F.sum(F.col("depth") * F.col("length")), F.sum(deep)).alias("mean_depth"),
    )
    genomes = saved(genomes, "covered-genomes")
    totals = genomes.groupBy("sample_id").agg(F.sum("mean_depth").alias("total"))
    share = F.try_divide("mean_depth", "total").alias("abundance")
    return genomes.join(totals, "sample_id").select("sample_id", "mag_id", "covered_fraction", "mean_depth", share)


# ------------------------------------------------------ expected-result SQL
# The exact reports stated as SQL after the MAG CTEs.

_MAGS = "(SELECT * FROM assembled_pooled WHERE " + " AND ".join(
    f'"{c}" IS NOT NULL' for c in MAG_COLUMNS
) + ")"
_LEVELS = [("all", "''", "true")] + [
    (
        r,
        " || ';' || ".join(f'"{x}"' for x in RANK_COLUMNS[: i + 1]),
        " AND ".join(f'"{x}" IS NOT NULL' for x in RANK_COLUMNS[: i + 1]),
    )
    for i, r in enumerate(RANK_COLUMNS)
]

RANK_COMPOSITION_SQL = MAG_CTES_SQL + f""",
mt AS {_MAGS},
lv AS ({" UNION ALL ".join(f"SELECT '{r}' AS rank, {lin} AS lineage, mag_id, relative_abundance FROM mt WHERE {cond}" for r, lin, cond in _LEVELS)})
SELECT rank, lineage, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT mag_id) AS BIGINT) AS genomes,
       round(sum(relative_abundance), 12) AS abundance
FROM lv GROUP BY rank, lineage
"""

GENOME_DETECTION_SQL = MAG_CTES_SQL + f""",
longest AS (
  SELECT sample_id, rname, max({big('endpos')}) AS length, max({big('covbases')}) FILTER ({big('covbases')} >= 0) AS covered,
         max({dbl('meandepth')}) FILTER ({dbl('meandepth')} >= 0 AND {dbl('meandepth')} < 'inf'::DOUBLE) AS depth
  FROM covs WHERE sample_id IS NOT NULL GROUP BY sample_id, rname HAVING max({big('endpos')}) > 0
),
genomes AS (
  SELECT sample_id, bin AS mag_id, sum(least(coalesce(covered, 0), length)) / sum(length) AS covered_fraction,
         sum(depth * length) / sum(length) FILTER (depth IS NOT NULL) AS mean_depth
  FROM longest JOIN (SELECT DISTINCT contig, bin FROM cmap) ON contig = rname GROUP BY sample_id, bin
)
SELECT *, mean_depth / nullif(sum(mean_depth) OVER (PARTITION BY sample_id), 0) AS abundance FROM genomes
"""

SAMPLE_GENUS_ABUNDANCE_SQL = MAG_CTES_SQL + """,
genera AS (SELECT DISTINCT mag_id, "Genus" FROM ann WHERE "Genus" IS NOT NULL)
SELECT s.sample_id, g."Genus", CAST(count(*) AS BIGINT) AS genomes, sum(s.share) AS abundance_raw
FROM shares s JOIN genera g ON g.mag_id = s.mag_id GROUP BY s.sample_id, g."Genus"
"""
SAMPLE_GENUS_ABUNDANCE_SQL = (
    'SELECT sample_id, "Genus", genomes, round(abundance_raw, 12) AS abundance FROM ('
    + SAMPLE_GENUS_ABUNDANCE_SQL
    + ")"
)

GENUS_PREVALENCE_SQL = f"""
SELECT "Genus", CAST(count(*) FILTER (WHERE abundance > 0) AS BIGINT) AS samples,
       round(avg(abundance) FILTER (WHERE abundance > 0), 12) AS mean_abundance,
       round(max(abundance) FILTER (WHERE abundance > 0), 12) AS max_abundance
FROM ({SAMPLE_GENUS_ABUNDANCE_SQL}) GROUP BY "Genus"
"""

TOP_MAGS_PER_SAMPLE_SQL = MAG_CTES_SQL + """
SELECT sample_id, CAST(rank AS INTEGER) AS rank, mag_id, share FROM (
  SELECT sample_id, mag_id, share, row_number() OVER (PARTITION BY sample_id ORDER BY share DESC, mag_id) AS rank
  FROM shares WHERE share IS NOT NULL
) WHERE rank <= 5
"""

REFERENCE_GROUPS_SQL = MAG_CTES_SQL + f""",
mt AS {_MAGS}
SELECT closest_reference_genome_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT mag_id) AS BIGINT) AS genomes,
       min(closest_reference_genome_ani) AS min_ani, max(closest_reference_genome_ani) AS max_ani,
       round((SELECT sum(relative_abundance) FROM (SELECT DISTINCT mag_id, relative_abundance FROM mt m2
         WHERE m2.closest_reference_genome_id = mt.closest_reference_genome_id)), 12) AS abundance
FROM mt GROUP BY closest_reference_genome_id
"""

LINEAGE_DEPTH_SQL = MAG_CTES_SQL + f"""
SELECT depth, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT mag_id) AS BIGINT) AS genomes,
       CAST(count(closest_reference_genome_id) AS BIGINT) AS with_reference
FROM (SELECT *, CASE {" ".join(f"WHEN coalesce({chr(34)}{r}{chr(34)}, '') <> '' THEN '{r}'" for r in reversed(RANK_COLUMNS))}
                ELSE 'none' END AS depth FROM ann)
GROUP BY depth
"""


# Draft genome quality thresholds of the MIMAG standard (percent single-copy
# gene completeness and redundancy): high > 90 and < 5; medium >= 50 and < 10;
# low < 50 and < 10. Redundancy of 10 or more is reported as contaminated.
HIGH_COMPLETENESS, HIGH_REDUNDANCY = 90.0, 5.0
MEDIUM_COMPLETENESS, MAX_REDUNDANCY = 50.0, 10.0


def bin_quality_tiers(mag_table: DataFrame, summary_rows: DataFrame) -> DataFrame:
    """Quality tier of each genome in the MAG table from its bin summary.

    Completeness and redundancy come from the bin's first summary row
    (smallest entry, then line), parsed as numbers. Tier: 'high', 'medium',
    'low', 'contaminated' (redundancy of 10% or more) or 'unknown' when either
    figure is missing.
    """
    from contigflow.functions.numeric import to_double

    first = (
        summary_rows.where(F.col("bin").isNotNull())
        .groupBy(F.col("bin").alias("mag_id"))
        .agg(
            F.min_by(
                F.struct(
                    to_double("SCG_completeness").alias("completeness"),
                    to_double("SCG_redundancy").alias("redundancy"),
                ),
                F.struct("entry_line", "line_no"),
            ).alias("q")
        )
        .select("mag_id", "q.completeness", "q.redundancy")
    )
    genomes = mag_table.select("mag_id").distinct()
    c, r = F.col("completeness"), F.col("redundancy")
    tier = (
        F.when(c.isNull() | r.isNull() | F.isnan(c) | F.isnan(r), "unknown")
        .when(r >= MAX_REDUNDANCY, "contaminated")
        .when((c > HIGH_COMPLETENESS) & (r < HIGH_REDUNDANCY), "high")
        .when(c >= MEDIUM_COMPLETENESS, "medium")
        .otherwise("low")
    )
    return genomes.join(first, "mag_id", "left").select("mag_id", "completeness", "redundancy", tier.alias("tier"))


BIN_QUALITY_TIERS_SQL = MAG_CTES_SQL + f""",
mt AS {_MAGS},
firsts AS (
  SELECT bin AS mag_id, completeness, redundancy FROM (
    SELECT bin, {dbl('SCG_completeness')} AS completeness, {dbl('SCG_redundancy')} AS redundancy,
           row_number() OVER (PARTITION BY bin ORDER BY entry_line, line_no) AS rn
    FROM summ WHERE bin IS NOT NULL
  ) WHERE rn = 1
)
SELECT g.mag_id, f.completeness, f.redundancy,
       CASE WHEN f.completeness IS NULL OR f.redundancy IS NULL THEN 'unknown'
            WHEN f.redundancy >= {MAX_REDUNDANCY} THEN 'contaminated'
            WHEN f.completeness > {HIGH_COMPLETENESS} AND f.redundancy < {HIGH_REDUNDANCY} THEN 'high'
            WHEN f.completeness >= {MEDIUM_COMPLETENESS} THEN 'medium'
            ELSE 'low' END AS tier
FROM (SELECT DISTINCT mag_id FROM mt) g LEFT JOIN firsts f ON f.mag_id = g.mag_id
"""
