"""Accession lists, read layouts and fetch outcomes."""

from __future__ import annotations

import datetime as dt

import pytest

from contigflow.operators import accessions as acc
from contigflow.plans.run import accession_fetch_run


def lines(spark, texts, list_file="/lists/a.txt"):
    return spark.createDataFrame(
        [(list_file, i + 1, t) for i, t in enumerate(texts)], "list_file string, line_no bigint, line string"
    )


def listing(spark, files):
    when = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(p, n, when) for p, n in files], "path string, length bigint, modified_at timestamp_ntz")


def test_worklist_cleaning(spark):
    w = acc.accession_worklist(lines(spark, ["# note", "", " SRR 1 \r", "SRR2", "SRR1", "\tsrr3\x0b", "  #x"]))
    assert [r["accession"] for r in w.orderBy("line_no").collect()] == ["SRR1", "SRR2", "SRR1", "srr3"]


def test_limit_counts_attempts_per_list(spark):
    df = lines(spark, ["SRR1", "SRR2", "SRR1"]).unionByName(lines(spark, ["X1", "X2"], "/lists/b.txt"))
    got = acc.accession_limit(acc.accession_worklist(df), 2).collect()
    assert sorted((r["list_file"], r["accession"]) for r in got) == [
        ("/lists/a.txt", "SRR1"), ("/lists/a.txt", "SRR2"), ("/lists/b.txt", "X1"), ("/lists/b.txt", "X2")
    ]
    assert acc.accession_limit(acc.accession_worklist(df), 0).count() == 5


def test_read_layouts(spark):
    w = acc.accession_worklist(lines(spark, ["A", "B", "C", "D", "E"]))
    files = listing(
        spark,
        [
            ("/f/A/A_1.fastq", 5), ("/f/A/A_2.fastq", 5),
            ("/f/B/B_1.fastq", 5), ("/f/B/B_2.fastq", 5), ("/f/B/B.fastq", 5),
            ("/f/C/C_1.fastq", 5), ("/f/C/C.fastq", 5),
            ("/f/D/D_1.fastq", 5),
            ("/f/E/E_1.fastq", 5), ("/f/E/E_2.fastq", 0),
        ],
    )
    got = {r["accession"]: (r["layout"], r["targets"]) for r in acc.read_layout(w, files, "out").collect()}
    assert got["A"] == ("paired", ["out/A/A_1.fastq.gz", "out/A/A_2.fastq.gz"])
    assert got["B"][0] == "paired"
    assert got["C"] == ("single", ["out/C/C.fastq.gz"])
    assert got["D"] == ("none", [])
    assert got["E"] == ("none", [])


def attempts(spark, rows):
    return spark.createDataFrame(
        rows,
        "attempt_id bigint, accession string, step string, exit_code int, started_at timestamp_ntz, finished_at timestamp_ntz",
    )


T = dt.datetime(2026, 3, 1)


def test_latest_attempt_ignores_recording_order(spark):
    a = attempts(
        spark,
        [
            (2, "A", "prefetch", 0, T + dt.timedelta(hours=2), T + dt.timedelta(hours=3)),
            (1, "A", "prefetch", 1, T, T + dt.timedelta(hours=1)),
            (3, "A", "prefetch", None, T + dt.timedelta(hours=2), None),
        ],
    )
    r = acc.attempt_latest(a).first()
    assert (r["attempts"], r["exit_code"], r["finished_at"], r["failures"]) == (3, None, None, 1)


def test_fetch_run_and_report(spark):
    ls = lines(spark, ["A", "B", "A"])
    files = listing(spark, [("/f/A/A.fastq", 5), ("/f/B/B.fastq", 5)])
    a = attempts(
        spark,
        [
            (1, "A", "prefetch", 0, T, T), (2, "A", "convert", 0, T, T),
            (3, "B", "prefetch", 0, T, T), (4, "B", "convert", 3, T, T),
        ],
    )
    run = accession_fetch_run(ls, files, a)
    assert [r["status"] for r in run.orderBy("line_no").collect()] == ["SUCCESS", "FAILED", "SUCCESS"]
    report = {r["status"]: (r["n"], r["accessions"]) for r in acc.fetch_report(run).collect()}
    assert report == {"SUCCESS": (2, "A A"), "FAILED": (1, "B")}


def test_report_shows_dash_when_nothing_failed(spark):
    run = spark.createDataFrame([("/l", 1, "A", "single", "SUCCESS")], "list_file string, line_no bigint, accession string, layout string, status string")
    report = {r["status"]: (r["n"], r["accessions"]) for r in acc.fetch_report(run).collect()}
    assert report["FAILED"] == (0, "—")


def test_empty_lists_stop_the_run(spark):
    with pytest.raises(acc.AccessionListError):
        accession_fetch_run(lines(spark, []), listing(spark, []), attempts(spark, []))
