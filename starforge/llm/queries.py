"""The corpus operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.byte_bpe import encode_documents, read_ranks
from starforge.llm.common import corpus_table, fold
from starforge.llm.conversations import repair_conversations
from starforge.llm.html_text import extract_text
from starforge.llm.language import identify_languages, train_language_model
from starforge.llm.licenses import scan_licenses
from starforge.llm.negatives import hard_negatives
from starforge.llm.neighbours import nearest_neighbours
from starforge.llm.packing import pack_pieces, token_pieces
from starforge.llm.passages import remove_repeated_passages
from starforge.llm.quality import score_quality, train_quality_model
from starforge.llm.simhash import near_duplicates
from starforge.llm.strings import remove_repeated_strings
from starforge.llm.topk import top_scores

#: Number of folds, and the one that is held out of training.
LANGUAGE_HELD_OUT = (5, 0)
QUALITY_HELD_OUT = (4, 2)
CAPACITY = 4096
END_OF_TEXT = 2


def held_out(rule: tuple[int, int], id_col: str = "doc_id") -> Column:
    folds, held = rule
    return F.coalesce(fold(F.col(id_col), folds) == held, F.lit(False))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(corpus_table(spark, root, "pages"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with a model trained on four of five folds."""
    docs = corpus_table(spark, root, "documents")
    model = train_language_model(docs, usable=~held_out(LANGUAGE_HELD_OUT))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(LANGUAGE_HELD_OUT).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"))


def whole_components(vector: str, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for a vector with null or non-finite ones."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def embedding_top_scores(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth embedding.

    Components are scaled by 64 and rounded down; vectors with null or non-finite components
    are left out.
    """
    rows = corpus_table(spark, root, "embeddings")
    return top_scores(rows.select("vec_id", whole_components("embedding", 64).alias("vector")), F.col("vec_id") % 20 == 0, 20)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages of 13 or more words that an earlier one has, as a digest."""
    found = remove_repeated_passages(corpus_table(spark, root, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Every document without strings of 200 bytes that also begin elsewhere, as a digest."""
    found = remove_repeated_strings(corpus_table(spark, root, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with a model trained on three of four folds of the labels."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    labels = corpus_table(spark, root, "labels").where(~held_out(QUALITY_HELD_OUT))
    return score_quality(docs, train_quality_model(docs, labels)).select(
        "doc_id", held_out(QUALITY_HELD_OUT).alias("held_out"), F.col("quality_score").alias("score"),
        F.col("quality_good").cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as digests."""
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    return encode_documents(corpus_table(spark, root, "documents"), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(corpus_table(spark, root, "documents"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(corpus_table(spark, root, "documents"), shingle=4, distance=4)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest embeddings found for every fiftieth one."""
    return nearest_neighbours(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def packed_sequences(docs: DataFrame, tokenizers: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Where the tokens of each document go in training sequences of 4096 tokens, with a checksum.

    With ``keep_ids`` the ids themselves come too, as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_file("word_bpe_49k.json", tokenizers), encoding="utf-8") as file:
        pieces = token_pieces(docs, file.read(), END_OF_TEXT, CAPACITY)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    # Where only the checksum is asked for, the ids need not travel.
    return pack_pieces(pieces if keep_ids else pieces.drop("ids"), CAPACITY).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * keep_ids)


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_sequences(corpus_table(spark, root, "documents"))


def _digests(lines: DataFrame, by: str, order: str) -> DataFrame:
    """SHA-256 of each group's ``line`` values in order, joined by line ends.

    Such a digest can only be worked out from front to back; lines pass by sorted and are not kept.
    """
    kind = lines.schema[by].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for own, rows in groupby(zip(*[batch.column(c).to_pylist() for c in (by, "line")]), lambda row: row[0]):
                text = "\n".join(line for _, line in rows).encode()
                if digest and own == key:
                    digest.update(b"\n" + text)
                    continue
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = own, hashlib.sha256(text)
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], batch.schema.field(by).type),
                                              pa.array([d for _, d in done], pa.string())], names=[by, "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([key], batch.schema.field(by).type), pa.array([digest.hexdigest()])],
                                             names=[by, "sha256"])

    return (lines.repartition(by).sortWithinPartitions(by, order).select(by, "line")
            .mapInArrow(run, f"{by} {kind}, sha256 string"))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, with a digest of the repaired turns."""
    found = repair_conversations(turns)
    lines = found.turns.select(F.col("conv_id").alias("conv"), "place", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = _digests(lines, "conv", "place")
    return (found.conversations.join(digests, F.col("conv_id").eqNullSafe(F.col("conv")), "left")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))


def embedding_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth embedding, from 50 to 95 percent of each of 5 positives' scores.

    Components are scaled by 256 and rounded down; vectors with null or non-finite components are
    left out.
    """
    whole = rows.select("vec_id", "label", whole_components("embedding", 256).alias("vector"))
    return hard_negatives(whole, F.col("vec_id") % 50 == 0)
