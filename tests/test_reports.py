"""Reports and diagnostics on small rows with values worked out by hand."""

from __future__ import annotations

import math

import pytest

from contigflow.operators import loaders, reports

SHARES = "sample_id string, mag_id string, share double"


def test_catalogue_takes_the_best_genome_of_each_reference(spark):
    table = spark.createDataFrame(
        [("R1", "a", 10, 0.5), ("R1", "b", 30, 0.9), ("R1", "c", 40, 0.9), ("R1", "c", 40, 0.9), ("R2", "a", 10, 0.5)],
        "closest_reference_genome_id string, mag_id string, genome_size bigint, bin_score double",
    )
    shares = spark.createDataFrame([("S1", "b", 0.2), ("S1", "c", 0.8), ("S2", "b", 1.0), ("S3", "a", 0.0)], SHARES)
    got = {tuple(r) for r in reports.genome_catalogue(table, shares).collect()}
    assert got == {("R1", "c", 40, 0.9, 3, 2), ("R2", "a", 10, 0.5, 1, 0)}


def test_diversity_of_even_single_and_empty_samples(spark):
    rows = [("S1", "a", 0.25), ("S1", "b", 0.25), ("S1", "c", 0.5), ("S1", "d", 0.0), ("S2", "a", 1.0), ("S3", "a", None)]
    rows += [("S4", "a", 0.5), ("S4", "b", 0.5)]
    got = {r[0]: tuple(r)[1:] for r in reports.sample_diversity(spark.createDataFrame(rows, SHARES)).collect()}
    assert got["S1"] == (3, pytest.approx(1.5 * math.log(2)), pytest.approx(0.625), pytest.approx(1.5 * math.log(2) / math.log(3)))
    assert got["S2"] == (1, 0.0, 0.0, None)
    assert got["S3"] == (0, None, None, None)
    assert got["S4"] == (2, pytest.approx(math.log(2)), 0.5, pytest.approx(1.0))


def test_reference_groups_count_repeated_rows_once_in_abundance(spark):
    table = spark.createDataFrame(
        [("R", "a", 0.25, 97.0), ("R", "a", 0.25, 99.0), ("R", "b", 0.25, 98.0)],
        "closest_reference_genome_id string, mag_id string, relative_abundance double, closest_reference_genome_ani double",
    )
    assert [tuple(r) for r in reports.reference_groups(table).collect()] == [("R", 3, 2, 97.0, 99.0, 0.5)]


def test_both_marker_sets_are_read_and_unreadable_files_skipped(spark):
    manifest = spark.createDataFrame(
        [(2, "GTDBTK", "/a/"), (3, "GTDBTK", "/b"), (4, "gtdbtk", "/a"), (5, "GTDBTK", None)], "line_no bigint, stage string, folder string"
    )
    files = [("/a/gtdbtk.bac120.summary.tsv", 9), ("/a/gtdbtk.ar53.summary.tsv", 9), ("/b/gtdbtk.bac120.summary.tsv", 0)]
    listing = spark.createDataFrame(files, "path string, length bigint")
    rows = "source_file string, line_no bigint, user_genome string, classification string"
    contents = {
        "bac120": spark.createDataFrame([(files[0][0], 2, "x", "d__B"), (files[2][0], 2, "y", "d__B")], rows),
        "ar53": spark.createDataFrame([(files[1][0], 2, "x", "NA"), (files[1][0], 3, "z", "d__A")], rows),
    }
    got = loaders.marker_set_scan(manifest, listing, contents).select("entry_line", "marker_set", "line_no", "user_genome", "classification")
    assert {tuple(r) for r in got.collect()} == {(2, "bac120", 2, "x", "d__B"), (2, "ar53", 2, "x", None), (2, "ar53", 3, "z", "d__A")}
