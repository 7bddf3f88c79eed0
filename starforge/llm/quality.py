"""Text quality scores from hashed word n-grams.

A logistic regression over hashed single words and word pairs, trained with the
follow-the-regularised-leader update: each coordinate has its own learning rate, and an L1
penalty leaves most weights at exactly zero. A text's score is the sparse dot product of its
n-gram frequencies with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import share_of_rows
from starforge.llm.wordhash import Words, as_bytes, mix, slices

BITS = 18
SAMPLE = 6000
GOOD = 0.7


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of all texts (each word is followed by the pair it begins),
    and for each text and one past the last where its own begin. ASCII letters count in lower case."""
    words = Words([t.lower() for t in texts])
    one = words.hashes()
    two = mix(one + np.roll(one, -1) * np.uint64(0x9E3779B97F4A7C15))
    if len(one):
        last = words.first[1:][words.counts() > 0] - 1
        two[last] = mix(one[last])  # a text's last word begins no pair; it stands for the text's end
    both = np.stack([one, two], axis=1).ravel()
    return (both >> np.uint64(64 - BITS)).astype(np.int64), words.first * 2


def _scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies scaled so that texts of any length have like weight."""
    return counts / np.sqrt((counts * counts).sum())


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", sample: int = SAMPLE, steps: int = 24_000, alpha: float = 0.3,
                        beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, seed: int = 7) -> QualityModel | None:
    """Fit the model on about ``sample`` whole texts among those with a 0 or 1 in ``labels``.

    Only n-gram counts of this bounded sample reach the driver; a small sample is gone over
    more often, up to about ``steps`` updates. Without labelled texts there is no model (None).
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.max(label_col).alias("label"))
    size = known.count()
    if not size:
        return None
    picked = known.where(share_of_rows(F.col(id_col), min(1.0, sample / size)))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in as_bytes(batch.column(2)):
                kinds, n = np.unique(ngrams([text])[0], return_counts=True)
                found.append(kinds.astype("<u4").tobytes() + n.astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             names=["id", "label", "ngrams"])

    # The picked labels are bounded by ``sample``, so they may be broadcast.
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
             .join(F.broadcast(picked.withColumnRenamed(id_col, "id")), "id")
             .select(F.col("id").cast("string").alias("id"), F.col("label").cast("int").alias("label"), "text"))
    got = texts.mapInArrow(count_ngrams, "id string, label int, ngrams binary").collect()
    rows = sorted((r.id, r.label, bytes(r.ngrams)) for r in got if r.ngrams)
    if not rows:
        return None
    rng = np.random.default_rng(seed)
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    share = min(max(np.mean([label for _, label, _ in rows]), 0.01), 0.99)
    bias, seen = float(np.log(share / (1 - share))), 1.0
    data = []
    for _, label, packed in rows:
        half = len(packed) // 2
        data.append((np.frombuffer(packed[:half], "<u4").astype(np.int64),
                     _scaled(np.frombuffer(packed[half:], "<f4").astype(np.float64)), label))

    def weights_at(at: np.ndarray | slice) -> np.ndarray:
        w = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= l1, 0.0, w)

    for _ in range(min(30, -(-steps // len(data)))):
        for k in rng.permutation(len(data)):
            at, x, label = data[k]
            w = weights_at(at)
            error = 1 / (1 + np.exp(-(w @ x + bias))) - label
            g = error * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
            seen += error * error
            bias -= 0.1 * error / np.sqrt(seen)
    return QualityModel(weights_at(slice(None)).astype(np.float32), bias)


def score(model: QualityModel | None, texts: list[bytes]) -> np.ndarray:
    """The chance, from 0 to 1, that each text is of good quality; 0.5 for all without a model."""
    if model is None:
        return np.full(len(texts), 0.5)
    out = np.full(len(texts), model.bias)
    buckets, first = ngrams(texts)
    used = model.weights[buckets]
    for k in np.flatnonzero(np.diff(first)):
        own = slice(first[k], first[k + 1])
        counts = np.bincount(buckets[own]) if first[k + 1] - first[k] > 1 << BITS else None
        if counts is None:
            _, n = np.unique(buckets[own], return_counts=True)
        else:
            n = counts[counts > 0]
        out[k] += used[own].sum(dtype=np.float64) / np.sqrt((n.astype(np.float64) ** 2).sum())
    return 1 / (1 + np.exp(-out))


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text",
                  good: float = GOOD, keep_text: bool = False) -> DataFrame:
    """All columns of ``docs``, the text only with ``keep_text``, plus ``quality_score`` and ``quality_good``.

    Whole texts are scored; a null text counts as empty and gets the score of a text without
    words. Input columns with the names of these results are replaced.
    """
    results = ["quality_score", "quality_good"]
    keep = [c for c in docs.columns if c not in results and (keep_text or c != text_col)]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                chance = score(shared.value, as_bytes(part.column(text_col)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep] + [pa.array(chance, pa.float64()), pa.array(chance >= good)],
                    names=keep + results)

    schema = docs.select(*keep, F.lit(0.0).alias("quality_score"), F.lit(True).alias("quality_good")).schema
    return docs.select(*dict.fromkeys([*keep, text_col])).mapInArrow(run, schema)
