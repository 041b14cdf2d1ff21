"""Queries without expected-result SQL, checked against brute-force Python on small data."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

import pytest

from contigflow import jobs
from contigflow.operators import mags


def rank_ok(values, v, q, tol=0.01):
    """v is a value whose rank fraction lies within tol of q."""
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, v) / n
    hi = bisect.bisect_right(values, v) / n
    return lo - tol <= q <= hi + tol


def test_genome_size_quantiles(spark, small):
    sizes = [r["genome_size"] for r in jobs.genome_size(spark, small).collect()]
    got = jobs.genome_size_quantiles(spark, small).collect()
    assert sorted(r["q"] for r in got) == [0.1, 0.25, 0.5, 0.75, 0.9]
    for r in got:
        assert r["n"] == len(sizes)
        assert rank_ok(sizes, r["genome_size"], r["q"])


def test_depth_quantiles_and_distinct_contigs(spark, small):
    cov = spark.read.parquet(f"{small}/coverage.parquet").collect()
    from contigflow.functions.tokens import MISSING_TOKENS

    depths, names = defaultdict(list), defaultdict(set)
    for r in cov:
        s = r["sample_id"]
        if s is None or s in MISSING_TOKENS:
            continue
        names[s].add(r["rname"])
        try:
            d = float(r["meandepth"])
        except (TypeError, ValueError):
            continue
        if r["meandepth"] in MISSING_TOKENS or math.isinf(d) or math.isnan(d):
            continue
        depths[s].append(d)
    for r in jobs.depth_quantiles_approx(spark, small).collect():
        assert r["contigs"] == len(depths[r["sample_id"]])
        assert rank_ok(depths[r["sample_id"]], r["p50"], 0.5)
        assert rank_ok(depths[r["sample_id"]], r["p90"], 0.9)
    got = {r["sample_id"]: r["contigs"] for r in jobs.distinct_contigs_approx(spark, small).collect()}
    assert set(got) == set(names)
    for s, n in names.items():
        assert abs(got[s] - len(n)) <= 0.05 * len(n)


def test_fetch_duration_quantiles(spark, small):
    rows = spark.read.parquet(f"{small}/fetch_attempts.parquet").collect()
    by_step = defaultdict(list)
    for r in rows:
        if r["finished_at"] is not None:
            by_step[r["step"]].append((r["finished_at"] - r["started_at"]).total_seconds())
    for r in jobs.fetch_duration_quantiles(spark, small).collect():
        assert r["attempts"] == len(by_step[r["step"]])
        assert rank_ok(by_step[r["step"]], r["p50"], 0.5)
        assert rank_ok(by_step[r["step"]], r["p95"], 0.95)


def test_sampled_abundance_with_whole_sample_is_exact(spark, small):
    exact = {r["mag_id"]: r["relative_abundance"] for r in jobs.pooled_abundance(spark, small).collect()}
    m = jobs.MagInputs(spark, small)
    est = {r["mag_id"]: r["relative_abundance"] for r in mags.sampled_pooled_abundance(m.coverage, m.cmap, 1.0, seed=1).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert est[k] == pytest.approx(v)


def test_sampled_abundance_is_unbiased_for_large_bins(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {r["mag_id"]: r["relative_abundance"] for r in jobs.pooled_abundance(spark, folder).collect()}
    big = {m: v for m, v in exact.items() if v is not None and v >= 0.02}
    m = jobs.MagInputs(spark, folder)
    runs = [
        {r["mag_id"]: r["relative_abundance"] for r in mags.sampled_pooled_abundance(m.coverage, m.cmap, 0.5, seed=s).collect()}
        for s in range(8)
    ]
    for mag, v in big.items():
        mean = sum(run.get(mag, 0.0) for run in runs) / len(runs)
        assert abs(mean - v) <= 0.2 * v


def test_bin_link_components_match_union_find(spark, small):
    pairs = [(r["contig"], r["bin"]) for r in jobs.contig_bin_map(spark, small).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_contig = defaultdict(list)
    for c, b in pairs:
        by_contig[c].append(b)
        find(b)
    for bins in by_contig.values():
        for b in bins[1:]:
            ra, rb = find(bins[0]), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for b in parent:
        members[find(b)].append(b)
    expected = {b: (min(ms), len(ms)) for ms in members.values() for b in ms}
    got = {r["mag_id"]: (r["component"], r["component_bins"]) for r in jobs.bin_link_components(spark, small).collect()}
    assert got == expected


def test_mag_table_diff_against_brute_force(spark, small):
    old = jobs.mag_table(spark, small).collect()
    new = jobs.mag_table_by_sample(spark, small).collect()

    def rows_by_mag(rows):
        out = defaultdict(list)
        for r in rows:
            out[r["mag_id"]].append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
        return {k: sorted(v, key=repr) for k, v in out.items()}

    o, n = rows_by_mag(old), rows_by_mag(new)
    expected = {}
    for mag in set(o) | set(n):
        a, b = o.get(mag, []), n.get(mag, [])
        change = "added" if not a else "removed" if not b else "same" if a == b else "changed"
        expected[mag] = (len(a), len(b), change)
    got = {r["mag_id"]: (r["old_rows"], r["new_rows"], r["change"]) for r in jobs.mag_table_diff(spark, small).collect()}
    assert got == expected


def test_custom_stage_reads_both_classification_summaries(spark, small):
    rows = jobs.custom_stage(spark, small).collect()
    assert rows and all(r["source_file"].endswith(".summary.tsv") for r in rows)
    assert {r["source_file"].rsplit("/", 1)[-1] for r in rows} <= {
        "gtdbtk.bac120.summary.tsv",
        "gtdbtk.ar53.summary.tsv",
    }


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_mag_table_does_not_depend_on_partitioning(spark, small, partitions):
    base = sorted(map(tuple, jobs.mag_table(spark, small).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        other = sorted(map(tuple, jobs.mag_table(spark, small).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in other] == [
        tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in base
    ]


def test_rejection_counts_add_up(spark, small):
    report = jobs.rejection_report(spark, small).first()
    assert report["assembled"] - report["removed"] == jobs.mag_table(spark, small).count()
