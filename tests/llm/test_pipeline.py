"""The corpus pipeline over a small data folder, stage by stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.sources.tables import read_table


def test_stages_take_effect(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = read_table(spark, folder, "documents")
        longest = docs.where("lang = 'en' and text is not null").orderBy(F.desc(F.length("text")), "doc_id").limit(1)
        near = longest.withColumn("doc_id", F.lit(10**9)).withColumn("text", F.concat("text", F.lit(" more")))
        docs = docs.unionByName(near)
        columns, sizes = docs.columns, []
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder).persist()
            assert docs.columns == columns
            sizes.append(docs.count())
        assert 0 < sizes[2] < sizes[1] <= sizes[0]
        packed = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
        assert {r.doc_id for r in packed} == {r.doc_id for r in docs.select("doc_id").collect()}
        assert sum(r.start == 0 for r in packed) == sizes[3]


def test_empty_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).collect() == []


def test_columns_named_like_results_come_through(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").withColumns(
        {"score": F.lit("mine"), "keep_id": F.lit("mine"), "size": F.lit(7.5), "target": F.struct(F.lit(1)), "kept": F.lit(False),
         "predicted": F.lit(1), "repeats": F.lit("x"), "first": F.lit(0), "bits": F.lit(0), "odd.name": F.lit("é")})
    given = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, small_dir)
        assert found.columns == docs.columns and found.schema.simpleString() == docs.schema.simpleString()
        rows = found.collect()
        assert rows and {tuple(r) for r in rows} <= given, name
