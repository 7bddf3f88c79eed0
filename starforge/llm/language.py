"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed letter groups (three and four bytes,
word edges included), followed by a linear softmax over the languages. The model is trained
by stochastic gradient descent on a bounded sample; scoring needs one table look-up per
letter group. Probabilities are calibrated on rows kept out of training.

A softmax only tells which learned language is the likeliest. Whether a text is in that language at
all is told by how usual its letter groups are there: texts in other languages have many that the
language's own texts hardly ever have. The rows kept out of training set the limits of both measures
below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import share_of_rows
from starforge.llm.wordhash import as_bytes, slices

UNKNOWN = "und"
BITS = 15
SAMPLE_PER_LANGUAGE = 600
#: Of the rightly labelled calibration texts, the share whose confidence may lie below the limit.
REJECTED_SHARE = 0.002
#: Likewise, the share whose letter groups may be less usual than the limit.
UNUSUAL_SHARE = 0.005
#: Letter groups that one text counts for at most, and what each possible group counts beforehand.
GROUPS_PER_TEXT, PRIOR = 300, 0.3

#: Lower-cases A-Z; ASCII characters that are no letters become white space.
_LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


@dataclass
class LanguageModel:
    """``table[bucket]`` has the embedding of a letter group already multiplied by the softmax
    weights, so a text's logits are the average of its rows plus ``bias``. ``usual[bucket]`` has the
    logarithm of the group's share in each language."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float
    usual: np.ndarray
    unusual_below: float


def letter_groups(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For groups of three and of four bytes: the hashed groups of all texts in order, and for
    each text and one past the last, where its own groups begin."""
    joined = b" " + b"  ".join(t.translate(_LETTERS) for t in texts) + b"   "
    data = np.frombuffer(joined, dtype=np.uint8)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    begins = np.concatenate([[0], np.cumsum(sizes + 2)])
    n = len(data) - 3
    letter = data != 32
    wide = data.astype(np.uint32)
    three = wide[:n] | wide[1:n + 1] << 8 | wide[2:n + 2] << 16
    four = three | wide[3:n + 3] << 24
    found = []
    for keys, inside, factor in ((three, letter[1:n + 1], 0x9E3779B1),
                                 (four, letter[1:n + 1] & letter[2:n + 2], 0x85EBCA77)):
        where = np.flatnonzero(inside)
        found.append(((keys[where] * np.uint32(factor)) >> np.uint32(32 - BITS), np.searchsorted(where, begins)))
    return found


def _sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str, usable: Column, per_language: int):
    """Sparse subword counts of about ``per_language`` whole texts of each language."""
    rows = docs.where(usable & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not sizes:
        return []
    share = F.coalesce(*[F.when(F.col(lang_col) == lang, F.lit(min(1.0, per_language / n)))
                         for lang, n in sizes.items()])

    def count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, langs, found = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
            for text in as_bytes(batch.column(2)):
                kinds, n = np.unique(np.concatenate([b for b, _ in letter_groups([text])]), return_counts=True)
                found.append(kinds.astype("<u4").tobytes() + n.astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(langs, pa.string()),
                                              pa.array(found, pa.binary())], names=["id", "lang", "groups"])

    picked = (rows.where(share_of_rows(F.col(id_col), share))
              .select(F.col(id_col).cast("string").alias("id"), F.col(lang_col).alias("lang"),
                      F.col(text_col).alias("text")))
    got = picked.mapInArrow(count_groups, "id string, lang string, groups binary").collect()
    return sorted((r.id or "", r.lang, bytes(r.groups)) for r in got if r.groups)


def _unpack(groups: bytes) -> tuple[np.ndarray, np.ndarray]:
    half = len(groups) // 2
    counts = np.frombuffer(groups[half:], dtype="<f4")
    return np.frombuffer(groups[:half], dtype="<u4").astype(np.int64), counts / counts.sum()


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         usable: Column | None = None, per_language: int = SAMPLE_PER_LANGUAGE,
                         size: int = 16, epochs: int = 8, rate: float = 2.0, seed: int = 7) -> LanguageModel | None:
    """Fit the model on about ``per_language`` whole texts of each language among ``usable`` rows.

    The driver receives only subword counts of that bounded sample. A fifth of it is held
    back to calibrate the probabilities and the rejection limit. Without any labelled text
    there is no model (None).
    """
    sample = _sample(docs, id_col, text_col, lang_col, F.lit(True) if usable is None else usable, per_language)
    if not sample:
        return None
    languages = sorted({lang for _, lang, _ in sample})
    rng = np.random.default_rng(seed)
    rows = [(*_unpack(groups), languages.index(lang)) for _, lang, groups in sample]
    rng.shuffle(rows)
    held = rows[: len(rows) // 5]
    train = rows[len(rows) // 5:]
    embed = rng.normal(0, 0.1, (1 << BITS, size)).astype(np.float32)
    weights, bias = rng.normal(0, 0.5, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    steps, done = epochs * len(train), 0
    for _ in range(epochs):
        for k in rng.permutation(len(train)):
            at, share, lang = train[k]
            step = rate * (1 - done / steps)
            hidden = share @ embed[at]
            error = _softmax(hidden @ weights + bias)
            error[lang] -= 1
            back = weights @ error
            weights -= 0.1 * step * np.outer(hidden, error)
            bias -= 0.01 * step * error
            embed[at] -= step * share[:, None] * back * min(len(at), 64)
            done += 1
    table = (embed @ weights).astype(np.float32)
    seen = np.full((1 << BITS, len(languages)), PRIOR)
    for at, share, lang in train:
        seen[at, lang] += share * min(len(at), GROUPS_PER_TEXT)
    usual = np.log(seen / seen.sum(axis=0)).astype(np.float32)
    temperature, reject, unusual = 1.0, 0.0, -np.inf
    if held:
        logits = np.stack([share @ table[at] + bias for at, share, _ in held])
        truth = np.array([lang for *_, lang in held])
        chance = lambda t: _softmax(logits / t)[np.arange(len(truth)), truth]
        temperature = min((0.25 * 1.25 ** k for k in range(24)),
                          key=lambda t: -np.log(np.maximum(chance(t), 1e-9)).mean())
        top = _softmax(logits / temperature)
        right = top.max(axis=1)[top.argmax(axis=1) == truth]
        # A limit over one half would turn away texts that have one clearly likeliest language.
        reject = min(0.5, float(np.quantile(right, REJECTED_SHARE))) if len(right) else 0.0
        unusual = float(np.quantile([share @ usual[at, lang] for at, share, lang in held], UNUSUAL_SHARE))
    return LanguageModel(languages, table, bias, temperature, reject, usual, unusual)


def predict(model: LanguageModel | None, texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Likeliest language of each text, its calibrated probability, and whether the text is accepted as such.

    A text without any letter is ``und`` with score 0, as is every text without a model.
    """
    lettered = np.fromiter((any(c.isalpha() for c in t.decode("utf-8", "replace")) for t in texts), bool, len(texts))
    if model is None or not len(texts):
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
    logits, groups = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    usual = np.zeros_like(logits)
    for buckets, first in letter_groups(texts):
        full = np.diff(first) > 0
        groups += np.diff(first)
        for k in range(len(model.languages) if full.any() else 0):
            for total, table in ((logits, model.table), (usual, model.usual)):
                total[full, k] += np.add.reduceat(table[:, k][buckets], first[:-1][full], dtype=np.float64)
    logits /= np.maximum(groups, 1)[:, None]
    chance = _softmax((logits + model.bias) / model.temperature)
    best = chance.argmax(axis=1)
    names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)]
    each = np.arange(len(texts))
    accepted = (lettered & (chance[each, best] >= model.reject_below)
                & (usual[each, best] >= model.unusual_below * np.maximum(groups, 1)))
    return names, np.where(lettered, chance[each, best], 0.0), accepted


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
                       keep_text: bool = False) -> DataFrame:
    """All columns of ``docs``, the text only with ``keep_text``, plus ``lang_pred``, ``lang_score`` and ``lang_accepted``.

    Whole texts are scored. A null text or one without letters gives ``und`` and 0; such texts
    and those below one of the model's limits have ``lang_accepted`` false. Input columns
    with the names of these results are replaced.
    """
    results = ["lang_pred", "lang_score", "lang_accepted"]
    keep = [c for c in docs.columns if c not in results and (keep_text or c != text_col)]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, text_col, 1 << 20):
                names, chance, sure = predict(model, as_bytes(part.column(text_col)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep] + [pa.array(names, pa.string()), pa.array(chance, pa.float64()),
                                                      pa.array(sure, pa.bool_())], names=keep + results)

    schema = docs.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score"),
                         F.lit(True).alias("lang_accepted")).schema
    return docs.select(*dict.fromkeys([*keep, text_col])).mapInArrow(score, schema)
