"""Stage loaders over files represented as content tables plus a listing."""

from __future__ import annotations

import datetime as dt

import pytest

from contigflow.operators import loaders, manifest as man
from contigflow.sources.store import FileStore

WHEN = dt.datetime(2026, 1, 1)


def make_manifest(spark, rows):
    df = spark.createDataFrame(rows, "line_no bigint, study_id string, sample_id string, stage string, folder string")
    return man.manifest_scan(df)


def make_store(spark, files, c2b=(), summ=(), cov=(), gt=()):
    listing = spark.createDataFrame([(p, n, WHEN) for p, n in files], "path string, length bigint, modified_at timestamp_ntz")
    return FileStore(
        listing=listing,
        contents={
            "contig2bin": spark.createDataFrame(list(c2b), "source_file string, line_no bigint, contig string, bin string"),
            "summary": spark.createDataFrame(
                list(summ), "source_file string, line_no bigint, bin string, bin_score string, overflow string"
            ),
            "coverage": spark.createDataFrame(
                list(cov),
                "source_file string, line_no bigint, rname string, endpos string, numreads string, overflow string",
            ),
            "gtdb": spark.createDataFrame(
                list(gt),
                "source_file string, line_no bigint, user_genome string, classification string, "
                "closest_genome_reference string, closest_genome_ani string",
            ),
        },
    )


def test_stage_paths_rules(spark):
    m = make_manifest(
        spark,
        [
            (1, "st", "S1", "BINNING", "/d/S1/"),
            (2, "st", "S1", "COVERAGE", "rel/S1"),
            (3, "st", "S1", "GTDBTK", "/d/gtdbtk"),
            (4, "st", "S2", "binning", "/d/S2"),
            (5, "st", None, "COVERAGE", "/d/x"),
            (6, "st", "S3", None, "/d/S3"),
        ],
    )
    got = {(r["line_no"], r["kind"]): r["path"] for r in man.stage_paths(m).collect()}
    assert got == {
        (1, "contig2bin"): "/d/S1/S1_DASTool_contig2bin.tsv",
        (1, "summary"): "/d/S1/S1_DASTool_summary.tsv",
        (2, "coverage"): "rel/S1/S1_coverage.tsv",
        (3, "gtdb"): "/d/gtdbtk/gtdbtk.bac120.summary.tsv",
        (5, "coverage"): None,
    }


def test_manifest_check_flags(spark):
    m = make_manifest(
        spark,
        [
            (1, "st", "S1", "COVERAGE", "/d/S1"),
            (2, "st", "S1", "COVERAGE", "/d/S1/"),
            (3, "st", "S2", "binning", "data/S2"),
            (4, "st", "NA", "BINNING", None),
            (5, "st", "S9", "GTDBTK", "/d/g"),
            (6, "st", "S8", "GTDBTK", "/d/g"),
        ],
    )
    got = sorted((r["line_no"], r["problem"]) for r in man.manifest_check(m).collect())
    assert got == [
        (2, "repeat"),
        (3, "relative_folder"),
        (3, "unknown_stage"),
        (4, "null_folder"),
        (4, "null_sample"),
        (6, "repeat"),
    ]


def test_audit_statuses_and_counts(spark):
    m = make_manifest(
        spark,
        [
            (1, "st", "S1", "COVERAGE", "/d/S1"),
            (2, "st", "S2", "COVERAGE", "/d/S2"),
            (3, "st", "S3", "COVERAGE", "/d/S3"),
            (4, "st", "S4", "COVERAGE", "/d/S4"),
            (5, "st", "_S5", "COVERAGE", "/d/S5"),
        ],
    )
    store = make_store(
        spark,
        [("/d/S1/S1_coverage.tsv", 10), ("/d/S3/S3_coverage.tsv", 0), ("/d/S4/S4_coverage.tsv", 10),
         ("/d/S5/_S5_coverage.tsv", 10)],
        cov=[
            ("/d/S1/S1_coverage.tsv", 2, "c1", "1", "1", None),
            ("/d/S1/S1_coverage.tsv", 3, "c2", "1", "1", None),
            ("/d/S4/S4_coverage.tsv", 2, "c1", "1", "1", "extra"),
        ],
    )
    got = {r["line_no"]: (r["status"], r["data_rows"]) for r in loaders.file_audit(m, store).collect()}
    assert got == {1: ("ok", 2), 2: ("missing", 0), 3: ("empty", 0), 4: ("error", 0), 5: ("error", 0)}
    rows = loaders.coverage_scan(m, store)
    assert sorted(r["rname"] for r in rows.collect()) == ["c1", "c2"]


def test_path_named_twice_is_read_twice(spark):
    m = make_manifest(spark, [(1, "st", "S1", "GTDBTK", "/d/g"), (2, "st", "S2", "GTDBTK", "/d/g/")])
    store = make_store(
        spark,
        [("/d/g/gtdbtk.bac120.summary.tsv", 5)],
        gt=[("/d/g/gtdbtk.bac120.summary.tsv", 2, "bin1", "d__B", "ref", "99")],
    )
    got = sorted(r["entry_line"] for r in loaders.gtdb_scan(m, store).collect())
    assert got == [1, 2]


def test_binning_table_full_join_within_entry(spark):
    m = make_manifest(spark, [(1, "st", "S1", "BINNING", "/d/S1"), (2, "st", "S2", "BINNING", "/d/S2")])
    c2b = "/d/S1/S1_DASTool_contig2bin.tsv"
    s1 = "/d/S1/S1_DASTool_summary.tsv"
    s2 = "/d/S2/S2_DASTool_summary.tsv"
    store = make_store(
        spark,
        [(c2b, 9), (s1, 9), (s2, 9)],
        c2b=[(c2b, 1, "cA", "bin1"), (c2b, 2, "cB", "bin1"), (c2b, 3, "cC", None), (c2b, 4, "cD", "bin9")],
        summ=[(s1, 2, "bin1", "100", None), (s1, 3, "bin2", "70", None), (s1, 4, "NA", "5", None),
              (s2, 2, "bin1", "1", None)],
    )
    rows = {(r["entry_line"], r["contig_line"], r["summary_line"]): (r["contig"], r["bin"], r["bin_score"])
            for r in loaders.binning_table(m, store).collect()}
    assert rows == {
        (1, 1, 2): ("cA", "bin1", "100"),
        (1, 2, 2): ("cB", "bin1", "100"),
        (1, 3, 4): ("cC", None, "5"),
        (1, 4, None): ("cD", "bin9", None),
        (1, None, 3): (None, "bin2", "70"),
        (2, None, 2): (None, "bin1", "1"),
    }


def test_missing_summary_keeps_contigs(spark):
    m = make_manifest(spark, [(1, "st", "S1", "BINNING", "/d/S1")])
    c2b = "/d/S1/S1_DASTool_contig2bin.tsv"
    store = make_store(spark, [(c2b, 9)], c2b=[(c2b, 1, "cA", "bin1")])
    rows = loaders.binning_table(m, store).collect()
    assert [(r["contig"], r["bin"], r["bin_score"]) for r in rows] == [("cA", "bin1", None)]


def test_no_binning_entry_gives_empty_table(spark):
    m = make_manifest(spark, [(1, "st", "S1", "COVERAGE", "/d/S1")])
    out = loaders.binning_table(m, make_store(spark, []))
    assert out.count() == 0 and {"contig", "bin"} <= set(out.columns)


@pytest.mark.parametrize("length,overflow", [(0, None), (20, "extra")])
def test_unreadable_summary_stops_the_run(spark, length, overflow):
    m = make_manifest(spark, [(1, "st", "S1", "BINNING", "/d/S1")])
    s1 = "/d/S1/S1_DASTool_summary.tsv"
    summ = [(s1, 2, "bin1", "1", overflow)] if length else []
    store = make_store(spark, [(s1, length)], summ=summ)
    with pytest.raises(loaders.InputFileError, match="S1_DASTool_summary"):
        loaders.binning_table(m, store)


def test_stage_scan_counts_lines_of_readable_files(spark):
    m = make_manifest(spark, [(1, "st", "S1", "COVERAGE", "/d/S1"), (2, "st", "S2", "COVERAGE", "/d/S2")])
    p = "/d/S1/S1_coverage.tsv"
    store = make_store(spark, [(p, 5)], cov=[(p, 2, "c", "1", "1", None), (p, 3, "d", "1", "1", None)])
    rows = loaders.stage_scan(m, store).collect()
    assert sorted((r["entry_line"], r["kind"], r["line_no"]) for r in rows) == [(1, "coverage", 2), (1, "coverage", 3)]


def test_missing_binning_file_is_warned(spark, caplog):
    m = make_manifest(spark, [(1, "st", "S1", "BINNING", "/d/S1")])
    c2b = "/d/S1/S1_DASTool_contig2bin.tsv"
    store = make_store(spark, [(c2b, 9)], c2b=[(c2b, 1, "cA", "bin1")])
    with caplog.at_level("WARNING", logger="contigflow"):
        loaders.binning_table(m, store)
    assert "S1_DASTool_summary.tsv" in caplog.text


def test_one_empty_summary_among_many_missing_files_stops_the_run(spark):
    entries = [(i, "st", f"S{i:03}", "BINNING", f"/d/S{i:03}") for i in range(1, 602)]
    store = make_store(spark, [("/d/S601/S601_DASTool_summary.tsv", 0)])
    with pytest.raises(loaders.InputFileError, match="S601_DASTool_summary.tsv"):
        loaders.binning_table(make_manifest(spark, entries), store)


def test_binning_files_with_hidden_names_are_read_and_checked(spark):
    m = make_manifest(spark, [(1, "st", "_S", "BINNING", "/d")])
    maps, summary = "/d/_S_DASTool_contig2bin.tsv", "/d/_S_DASTool_summary.tsv"
    store = make_store(spark, [(maps, 9)], c2b=[(maps, 1, "c1", "b1")])
    assert [r["contig"] for r in loaders.binning_table(m, store).collect()] == ["c1"]
    with pytest.raises(loaders.InputFileError):
        loaders.binning_table(m, make_store(spark, [(maps, 9), (summary, 0)]))
    assert {r["status"] for r in loaders.file_audit(m, store).collect()} == {"error"}
