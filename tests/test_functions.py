"""Token, number and lineage rules as column expressions."""

from __future__ import annotations

import math

import pytest

from contigflow.functions import RANK_COLUMNS, lineage_ranks, null_if_token, to_bigint, to_double


def _ranks(spark, lineage):
    df = spark.createDataFrame([(lineage,)], "c string")
    ranks = lineage_ranks("c")
    return df.select(*[ranks[r].alias(r) for r in RANK_COLUMNS]).first().asDict()


def test_each_prefix_names_its_rank(spark):
    names = ["Archaea", "Thermoproteota", "Nitrososphaeria", "Nitrososphaerales", "UBA_57", "TA-21", "TA-21 sp0254_1"]
    assert list(_ranks(spark, ";".join(f"{p}__{n}" for p, n in zip("dpcofgs", names))).values()) == names


def test_ranks_may_be_absent_and_in_any_order(spark):
    got = _ranks(spark, "f__Haloferacaceae;c__Halobacteria")
    assert {rank for rank, name in got.items() if name is not None} == {"Class", "Family"}
    assert got["Family"] == "Haloferacaceae"


@pytest.mark.parametrize("lineage", [None, "", "NA", "N/A"])
def test_missing_lineage_gives_seven_nulls(spark, lineage):
    assert all(v is None for v in _ranks(spark, lineage).values())


def test_token_without_separator_is_skipped(spark):
    got = _ranks(spark, "Unclassified;o_Halo;o__Halobacteriales")
    assert [name for name in got.values() if name is not None] == ["Halobacteriales"]


def test_last_prefix_wins_and_only_first_separator_splits(spark):
    got = _ranks(spark, "d__Bacteria;d__Archaea;g__old;g__G__5;s__")
    assert got["Domain"] == "Archaea"
    assert got["Genus"] == "G__5"
    assert got["Species"] == ""


def test_prefix_match_is_exact(spark):
    got = _ranks(spark, " g__Spaced;G__Upper;gg__Double")
    assert got["Genus"] is None


NUMBERS = [
    ("12", 12, 12.0),
    ("-3", -3, -3.0),
    ("1e3", 1000, 1000.0),
    ("12.0", 12, 12.0),
    ("12.5", None, 12.5),
    (".5", None, 0.5),
    ("7,500", None, None),
    ("0x1F", None, None),
    ("bad", None, None),
    ("1d", None, None),
    ("-", None, None),
    ("NA", None, None),
    ("nan", None, None),
    ("", None, None),
    (None, None, None),
    ("99999999999999999999", None, 1e20),
    ("1e-30", None, 1e-30),
]


@pytest.mark.parametrize("text,whole,real", NUMBERS)
def test_numeric_coercion(spark, text, whole, real):
    row = spark.createDataFrame([(text,)], "c string").select(
        to_bigint("c").alias("b"), to_double("c").alias("d")
    ).first()
    assert row["b"] == whole
    if real is None:
        assert row["d"] is None
    else:
        assert row["d"] == pytest.approx(real)


@pytest.mark.parametrize("text,sign", [("inf", 1), ("-Inf", -1), ("+INFINITY", 1)])
def test_infinity_parses_as_double_only(spark, text, sign):
    row = spark.createDataFrame([(text,)], "c string").select(
        to_bigint("c").alias("b"), to_double("c").alias("d")
    ).first()
    assert row["b"] is None
    assert math.isinf(row["d"]) and math.copysign(1, row["d"]) == sign


def test_missing_tokens_are_exact(spark):
    rows = spark.createDataFrame([("NA",), (" NA",), ("Na",), ("NONE",), ("None",), ("-1.#QNAN",)], "c string")
    got = [r[0] for r in rows.select(null_if_token("c")).collect()]
    assert got == [None, " NA", "Na", "NONE", None, None]


def test_taxonomy_plan_has_no_python(spark):
    df = spark.createDataFrame([("d__X;g__Y",)], "c string")
    ranks = lineage_ranks("c")
    plan = df.select(*ranks.values())._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
