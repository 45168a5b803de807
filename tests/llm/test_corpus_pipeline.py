"""The corpus pipeline over the small tables."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_narrow_the_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = corpus_pipeline.run(spark, sf0001)
    assert 0 < rows.count() < docs.count()
    assert rows.where(~F.col("exact")).count() == 0
    assert rows.join(docs, "doc_id", "left_anti").count() == 0


def test_lines_of_rows_that_share_an_id(spark):
    rows = [
        (1, "A line that many of them have.\nOnly in the first.", None),
        (2, "Only in the second.\nA line that many of them have.", "x"),
        (2, "Only in the third.\nAlso only there.", None),
        (2, "Only in the third.\nAlso only there.", None),
        (3, None, None),
        (None, "A line that many of them have.", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lines string")
    found = corpus_pipeline.line_dedup(spark, docs, "")
    expected = [(2, "Only in the second.", "x") if r[2] else r for r in rows]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
