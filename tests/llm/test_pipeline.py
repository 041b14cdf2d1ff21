"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import os

import corpus_pipeline
from contigflow.llm import near_duplicates


def test_pipeline_keeps_whole_documents(spark, small):
    documents = spark.read.parquet(os.path.join(small, "documents.parquet"))
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small)
        assert kept.columns == documents.columns, name
    mixed = {tuple(r) for r in kept.collect()}
    assert mixed <= {tuple(r) for r in documents.collect()}
    pieces = corpus_pipeline.run(spark, small)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {row[0] for row in mixed}


def test_one_of_each_keeps_columns_with_any_name(spark):
    text = " ".join(f"word{k}" for k in range(40))
    rows = [(1, text, 1, 2), (2, text + " more", 3, 4), (3, "another text", 5, 6), (None, text, 7, 8)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, listed int, word int")
    assert sorted(map(tuple, near_duplicates.one_of_each(documents).collect()), key=str) == sorted([rows[0], rows[2], rows[3]], key=str)
