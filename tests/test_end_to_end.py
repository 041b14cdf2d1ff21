"""From a manifest file and real tool output files to a written MAG table."""

from __future__ import annotations

import os

import pytest

from contigflow.operators import loaders
from contigflow.operators.manifest import read_manifest_csv
from contigflow.plans.files import mag_table_from_files, store_from_manifest

LINEAGE = "d__Bacteria;p__Proteo;c__Gamma;o__Entero;f__Enterobact;g__{g};s__{s}"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


@pytest.fixture
def project(tmp_path):
    root = str(tmp_path / "data")
    write(f"{root}/S1/S1_DASTool_contig2bin.tsv", "c1\tbin1\nc2\tbin1\nc3\tbin2\n")
    write(f"{root}/S1/S1_DASTool_summary.tsv", "bin\tbin_set\tbin_score\nbin1\tmetabat\t0.5\nbin2\tmaxbin\t0.8\n")
    write(f"{root}/S1/S1_coverage.tsv", "#rname\tstartpos\tendpos\tnumreads\nc1\t1\t100\t10\nc2\t1\t200\t20\n")
    # Same columns in another order, plus one the other file lacks.
    write(f"{root}/S2/S2_coverage.tsv", "#rname\tnumreads\tendpos\tmeandepth\nc3\t30\t300\t4.5\n")
    write(f"{root}/S3/S3_coverage.tsv", "#rname\tendpos\tnumreads\nc1\t5\t5\textra\n")
    write(
        f"{root}/gtdbtk/gtdbtk.bac120.summary.tsv",
        "user_genome\tclassification\tclosest_genome_reference\tclosest_genome_ani\n"
        f"bin1\t{LINEAGE.format(g='Genus', s='')}\tref1\t95.5\n"
        f"bin2\t{LINEAGE.format(g='Escherichia', s='E_coli')}\tref2\t99.9\n",
    )
    manifest = str(tmp_path / "manifest.csv")
    write(
        manifest,
        "study_id,sample_id,stage,folder\n"
        f"st,S1,BINNING,{root}/S1\n"
        f"st,S1,COVERAGE,{root}/S1/\n"
        f"st,S2,COVERAGE,{root}/S2\n"
        f"st,S3,COVERAGE,{root}/S3\n"
        f"st,S4,COVERAGE,{root}/S4\n"
        f"st,S1,GTDBTK,{root}/gtdbtk\n",
    )
    return root, manifest


def test_file_to_file_run(spark, project, tmp_path):
    _, manifest = project
    out = str(tmp_path / "out" / "mags")
    result = mag_table_from_files(spark, manifest, out)
    rows = {r["mag_id"]: r.asDict() for r in result.table.collect()}
    assert result.mode == "pooled" and (result.assembled, result.removed) == (2, 0)
    assert rows["bin1"]["genome_size"] == 300 and rows["bin2"]["genome_size"] == 300
    assert rows["bin1"]["relative_abundance"] == pytest.approx(0.5)
    assert rows["bin1"]["Species"] == "" and rows["bin2"]["Genus"] == "Escherichia"
    audit = {r["line_no"]: r["status"] for r in spark.read.parquet(result.audit_path).where("kind = 'coverage'").collect()}
    assert audit == {3: "ok", 4: "ok", 5: "error", 6: "missing"}
    first = sorted(map(tuple, result.table.collect()))
    again = mag_table_from_files(spark, manifest, out, fmt="parquet")
    assert sorted(map(tuple, again.table.collect())) == first


def test_missing_manifest_stops(spark, tmp_path):
    with pytest.raises(Exception):
        read_manifest_csv(spark, str(tmp_path / "nope.csv")).collect()


def loaded(spark, manifest):
    entries = read_manifest_csv(spark, manifest)
    return entries, store_from_manifest(spark, entries)


def test_only_named_files_are_read(spark, project):
    root, manifest = project
    write(f"{root}/S1/other_coverage.tsv", "#rname\tendpos\tnumreads\nc9\t5\t5\n")
    entries, store = loaded(spark, manifest)
    coverage = store.content("coverage")
    assert {"rname", "endpos", "numreads", "meandepth", "startpos", "overflow"} <= set(coverage.columns)
    assert coverage.where("overflow is not null").count() == 1 and coverage.where("rname = 'c9'").count() == 0
    assert loaders.coverage_scan(entries, store).count() == 3


def test_quoted_and_relative_folders(spark, project, tmp_path):
    root, _ = project
    write(f"{root}/a, b/S1_coverage.tsv", '#rname\tendpos\tnumreads\n"c\t1"\t7\t8\n')
    relative = os.path.relpath(f"{root}/S2")
    write(str(tmp_path / "m.csv"), f'study_id,sample_id,stage,folder\nst,S1,COVERAGE,"{root}/a, b"\nst,S2,COVERAGE,{relative}\n')
    entries, store = loaded(spark, str(tmp_path / "m.csv"))
    rows = {(r.entry_line, r.rname, r.endpos, r.numreads) for r in loaders.coverage_scan(entries, store).collect()}
    assert rows == {(2, "c\t1", "7", "8"), (3, "c3", "300", "30")}


@pytest.mark.parametrize("name", ["S1_DASTool_contig2bin.tsv", "S1_DASTool_summary.tsv"])
@pytest.mark.parametrize("text", ["", "bin\tbin_score\nbin1\t0.5\tsurplus\n"])
def test_unreadable_binning_file_stops_the_run(spark, project, tmp_path, name, text):
    root, manifest = project
    write(f"{root}/S1/{name}", text)
    with pytest.raises(loaders.InputFileError, match=name):
        mag_table_from_files(spark, manifest, str(tmp_path / "out"))


@pytest.mark.parametrize("text", ["", "user_genome\tclassification\nbin1\td__B\tsurplus\n"])
def test_unreadable_classification_is_skipped(spark, project, text):
    root, manifest = project
    write(f"{root}/gtdbtk/gtdbtk.bac120.summary.tsv", text)
    entries, store = loaded(spark, manifest)
    assert loaders.gtdb_scan(entries, store).count() == 0
    status = {r.status for r in loaders.file_audit(entries, store).where("kind = 'gtdb'").collect()}
    assert status == {"error" if text else "empty"}


def test_other_summary_columns_and_summary_without_bin(spark, project):
    root, manifest = project
    write(f"{root}/S1/S1_DASTool_summary.tsv", "bin\tscore\nbin1\t100\n")
    entries, store = loaded(spark, manifest)
    rows = loaders.bin_summary_scan(entries, store, others=True).collect()
    assert [(r.bin, r.score, r.bin_score) for r in rows] == [("bin1", "100", None)]
    write(f"{root}/S1/S1_DASTool_summary.tsv", "name\tscore\nbin1\t100\n")
    entries, store = loaded(spark, manifest)
    assert loaders.bin_summary_scan(entries, store).count() == 0
    assert loaders.binning_table(entries, store).count() == 3
