"""From raw documents to training sequences: filter, deduplicate and pack a corpus.

Each stage takes the documents that the one before it kept. ``run`` applies all stages to the
``documents`` table of a data folder and stores each one's result; given a folder of its own, a run
that was stopped goes on behind its last complete stage. The last result holds the token ids of every
piece, ready for training.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import corpus_table, stored
from starforge.llm.language import identify_languages, train_language_model
from starforge.llm.passages import remove_repeated_passages
from starforge.llm.quality import score_quality, train_quality_model
from starforge.llm.queries import packed_sequences
from starforge.llm.simhash import first_of_near_duplicates
from starforge.session import shared_dir


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns within ``row``, where no operator's columns can clash with them."""
    return docs.select("doc_id", "text", F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "text"]).alias("row"))


def _unpacked(found: DataFrame, columns: list[str]) -> DataFrame:
    return found.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; without any labelled text, keep all."""
    model = train_language_model(docs)
    if model is None:
        return docs
    marked = identify_languages(_packed(docs), model, keep_text=True)
    return _unpacked(marked.where("lang_accepted"), docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones finds of poor quality.

    Without any labelled document, keep all.
    """
    model = train_quality_model(docs, corpus_table(spark, sf_dir, "labels"))
    if model is None:
        return docs
    return _unpacked(score_quality(_packed(docs), model, keep_text=True).where("quality_good"), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    return _unpacked(first_of_near_duplicates(_packed(docs), shingle=4, distance=4), docs.columns)


def _in_order(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_order``, a number for each document that no other has: normally its id.

    Documents without an id, and all but one of those that share an id, come behind all others,
    in the order of a hash.
    """
    mark, last = F.xxhash64("doc_id", "text"), (1 << 63) - 1
    largest = max(0, docs.agg(F.max("doc_id")).first()[0] or 0)
    behind = F.lit(last) - F.pmod(mark, F.lit(max(1, last - largest)))
    shared = stored(docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id"))
    if shared.isEmpty():
        return docs.withColumn("_order", F.coalesce("doc_id", behind))
    first = docs.join(shared, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(mark).alias("_first"))
    return (docs.join(first, "doc_id", "left")
            .withColumn("_order", F.when(mark != F.col("_first"), behind).otherwise(F.coalesce("doc_id", behind))))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 or more words that an earlier document has; other text stays as it is."""
    found = remove_repeated_passages(_in_order(_packed(docs)), "_order", window=13, carry=["row"], keep_layout=True)
    cut = _unpacked(found.select("row", F.col("kept_text").alias("text")), docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences, with the ids of each piece."""
    return packed_sequences(docs, keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def _stage_path(spark: SparkSession, stem: str) -> tuple[str, bool]:
    """Where a stage is stored, and whether it was written to its end, when Spark leaves a mark.

    What a stopped run left half written stays as it is; the stage is then written beside it.
    """
    for attempt in count(1):
        path = f"{stem}-{attempt}"
        if _exists(spark, f"{path}/_SUCCESS"):
            return path, True
        if not _exists(spark, path):
            return path, False


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages, each stored as Parquet in ``folder`` and read again.

    Stages that are complete there already are taken as they are. Without a folder a new one is made
    in the session's shared folder.
    """
    folder = folder or f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4()}"
    docs = corpus_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path, complete = _stage_path(spark, f"{folder.rstrip('/')}/stage-{number}")
        if not complete:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
