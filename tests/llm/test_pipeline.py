"""The whole pipeline over small invented tables."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import SCHEMA, documents, sentence


def test_stages_filter_deduplicate_and_pack(spark, tmp_path):
    rng = random.Random(9)
    rows = documents(n=300)
    clean = [(i, sentence(rng, "aa", 60)) for i in range(5000, 5020)]
    copy = (6000, clean[0][1])
    rows += [(i, text, "aa", "s", len(text)) for i, text in [*clean, copy]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    # Made-up labels: signs mark poor texts, which this corpus has none of.
    labels = [(i, 1, 0) for i, *_ in rows[:200]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path)).cache()
        assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert {i for i, _ in clean} <= ids <= {i for i, *_ in rows}
        docs = kept
    assert 6000 not in ids
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(texts[i] == text for i, text in clean)
    packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    pieces = packed.collect()
    assert {r.doc_id for r in pieces} == ids
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in pieces)
    assert max(Counter({r.sequence_id: r.offset + r.length for r in pieces}).values()) <= 4096


def test_a_stopped_run_goes_on_behind_its_last_complete_stage(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame(documents(n=20), SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    calls = []

    def stage(name, fails=False):
        def run(spark, docs, sf_dir):
            calls.append(name)
            assert not fails or calls.count(name) > 1
            return docs.where(F.col("doc_id") % 2 == 1)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b", fails=True), stage("c")])
    with pytest.raises(AssertionError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    # A half-written stage has no mark of its end.
    docs.write.parquet(f"{tmp_path}/stages/stage-2-1")
    os.remove(f"{tmp_path}/stages/stage-2-1/_SUCCESS")
    done = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    assert calls == ["a", "b", "b", "c"]
    assert done.count() == docs.where("doc_id % 2 = 1").count()


def test_extra_columns_pass_through_unchanged(spark, tmp_path):
    docs = spark.createDataFrame(documents(n=40), SCHEMA)
    names = ["n_words", "kept_text", "_order", "_key", "_key2", "row", "bucket", "lang_pred", "lang_accepted", "quality_good", "a.b"]
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in names})
    spark.createDataFrame([(i, 1, 0) for i in range(1, 60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names)
    assert corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).count() >= docs.count()


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    rng = random.Random(4)
    a, b, c, d, passage = (sentence(rng, "aa", 60) for _ in range(5))
    # Made-up deliveries: a row that came twice, two texts under one id, and texts without an id.
    rows = [(1, a), (1, a), (None, a), (2, b), (2, f"{c} {passage}"), (None, d), (None, d), (None, f"{passage} {d[::-1]}")]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t)) for i, t in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 9, r.text) for r in kept.collect())) == sorted({(i or 9, t) for i, t in rows} - {(9, a)})
    cut = [r.text for r in corpus_pipeline.cut_repeated_passages(spark, kept, str(tmp_path)).collect()]
    assert len(cut) == 5 and sum(passage in t for t in cut) == 1
    assert all(sum(t in k for k in cut) == 1 for t in (a, b, c, d, d[::-1]))


def test_without_labels_the_filters_keep_all(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, text, None, "s", size) for i, text, _, _, size in documents(n=20)], SCHEMA)
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.keep_good_quality):
        assert sorted(stage(spark, docs, str(tmp_path)).collect(), key=lambda r: r.doc_id) == docs.collect()
