"""Language identification and quality scores, measured on texts held out of training."""

from __future__ import annotations

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from starforge.llm.common import fold
from starforge.llm.language import identify_languages, train_language_model
from starforge.llm.quality import score_quality, train_quality_model
from tests.conftest import data_root
from tests.llm.corpus import SCHEMA, documents, sentence


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(n=400), SCHEMA).repartition(3).cache()


def test_languages_of_held_out_texts(docs):
    model = train_language_model(docs, usable=fold(F.col("doc_id"), 5) != 0)
    assert model.languages == ["aa", "bb"]
    rows = identify_languages(docs, model).withColumn("held_out", fold(F.col("doc_id"), 5) == 0).collect()
    texts = {i: text for i, text, *_ in documents(n=400)}
    held = [r for r in rows if r.held_out and r.lang and any(c.isalpha() for c in texts[r.doc_id] or "")]
    assert sum(r.lang_pred == r.lang for r in held) > 0.97 * len(held) > 50
    for r in rows:
        assert 0 <= r.lang_score <= 1
        if not any(c.isalpha() for c in texts[r.doc_id] or ""):
            assert (r.lang_pred, r.lang_score, r.lang_accepted) == ("und", 0.0, False)
        else:
            assert r.lang_pred in ("aa", "bb")
    assert sum(r.lang_accepted for r in held) > 0.97 * len(held)


@pytest.mark.parametrize("unlearned", ["de", "en", "es", "fr"])
def test_texts_in_an_unlearned_language_are_rejected(spark, unlearned):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
    learned = (F.col("lang") != unlearned) & (fold(F.col("doc_id"), 5) != 0)
    rows = identify_languages(docs, train_language_model(docs, usable=learned)).where("lang is not null and n_chars > 0").collect()
    other = [r.lang_accepted for r in rows if r.lang == unlearned]
    known = [r.lang_accepted for r in rows if r.lang != unlearned and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert sum(other) <= 0.1 * len(other) and len(other) > 50
    assert sum(known) >= 0.97 * len(known) and len(known) > 50


def test_without_labels_nothing_is_learned(docs, spark):
    assert train_language_model(docs, usable=F.lit(False)) is None
    assert {r.lang_pred for r in identify_languages(docs.limit(5), None).collect()} == {"und"}
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    assert train_quality_model(docs, nothing) is None
    assert {r.quality_score for r in score_quality(docs.limit(5), None).collect()} == {0.5}


def test_columns_named_like_results_are_replaced(docs):
    clash = docs.limit(3).withColumn("lang_pred", F.lit("old")).withColumn("quality_good", F.lit("old"))
    assert "old" not in {r.lang_pred for r in identify_languages(clash, None).collect()}
    kept = score_quality(clash, None, keep_text=True)
    assert kept.columns.count("quality_good") == 1 and "text" in kept.columns


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    # Made-up junk: every few words carry a run of signs.
    rows = []
    for k in range(800):
        text = sentence(rng, "aa", 80)
        rows.append((k, text if k % 4 else text.replace(" ", "$$$ ", 30), int(k % 4 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality_model(table.select("doc_id", "text"), table.where(fold(F.col("doc_id"), 4) != 2))
    held = score_quality(table, model).where(fold(F.col("doc_id"), 4) == 2).collect()
    assert sum(r.quality_good == bool(r.quality) for r in held) > 0.95 * len(held) > 100
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100_000)], "doc_id long, text string")
    assert all(0 <= r.quality_score <= 1 for r in score_quality(odd, model).collect())
