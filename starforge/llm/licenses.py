"""Licence notices in texts, found through a positional index of rare words.

Each licence template has a key phrase. The corpus decides which words of a key phrase are rarest
(highest inverse document frequency); those are indexed with their positions in the phrase. In a
text, every place of a phrase's rarest word gives a possible start; the other indexed words must
stand at the same distance from it, and then the whole key phrase must match. Everything runs as
DataFrame expressions on whole texts, without a shuffle of the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: digits, letters and every character beyond ASCII (after lower-casing).
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``notice`` is the wording that ``key``, its mandatory phrase, stands in."""

    label: str
    key: str
    notice: str
    base: bool = False


#: Short forms that name a licence by themselves.
BASE = (
    Template("mit", "under the mit license", "under the mit license", True),
    Template("apache-2", "apache license version 2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", "cc by nc", True),
)
#: Opening sentences of common licence notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge",
             "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("gpl", "gnu general public license",
             "under the terms of the gnu general public license as published by the free software foundation"),
    Template("lgpl", "gnu lesser general public license",
             "under the terms of the gnu lesser general public license as published by the free software foundation"),
    Template("mpl-2", "mozilla public license",
             "subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-sa", "cc by sa", "licensed under cc by sa"),
)
RARE_WORDS = 3


def _words(text: Column) -> Column:
    # Lower-casing may turn one non-ASCII sign into an ASCII letter (the Kelvin sign into k); no key phrase has a k.
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def document_frequencies(docs: DataFrame, words: list[str], text_col: str = "text") -> dict[str, int]:
    """In how many texts each of a few ``words`` stands, counted over the whole corpus."""
    wanted = F.array(*map(F.lit, words))
    found = docs.select(F.explode(F.array_intersect(_words(F.col(text_col)), wanted)).alias("word"))
    return {r.word: r["count"] for r in found.groupBy("word").count().collect()}


def _starts(words: Column, rare: Column, template: Template, frequency: dict[str, int]) -> Column:
    """First word numbers of all places where the template's key phrase stands."""
    phrase = template.key.split()
    index = sorted({w: k for k, w in reversed(list(enumerate(phrase)))}.items(),
                   key=lambda item: (frequency.get(item[0], 0), item[0]))[:RARE_WORDS]
    (anchor, at), *others = index
    none = F.array().cast("array<int>")
    if not all(frequency.get(w) for w in phrase):
        return none  # some word of the phrase stands in no text at all

    def stands(start: Column) -> Column:
        word = lambda k: F.get(words, start + k)
        same = start >= 0
        for other, k in others:
            same = same & (word(k) == other)
        return same & (F.slice(words, start + 1, len(phrase)) == F.array(*map(F.lit, phrase)))

    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i) == anchor)
    return F.when(F.array_contains(rare, anchor), F.filter(F.transform(places, lambda i: i - at), stands)).otherwise(none)


def _coverages(words: Column, starts: Column, template: Template) -> Column:
    """For each place of the key phrase, the share of the notice's words that stand around it as they should."""
    notice, key = template.notice.split(), template.key.split()
    at = next(k for k in range(len(notice)) if notice[k:k + len(key)] == key)

    def share(start: Column) -> Column:
        stands = [F.when(start + (k - at) >= 0, F.get(words, start + (k - at)) == word).otherwise(False)
                  for k, word in enumerate(notice)]
        hits = [F.coalesce(s, F.lit(False)).cast("int") for s in stands]
        return sum(hits[1:], hits[0]) / F.lit(float(len(notice)))

    return F.transform(starts, share)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: tuple[Template, ...] = BASE + NOTICES) -> DataFrame:
    """Licences named in each whole text.

    Returns ``id_col``, ``n_words``, ``n_base`` (all places of base phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, counted from 0, else null), ``base_labels``,
    ``labels`` (both distinct, sorted, comma-joined) and ``score``: the largest share of a found
    template's notice that stands there, 0 without any. A null text is empty.
    """
    vocabulary = sorted({w for t in templates for w in t.key.split()})
    frequency = document_frequencies(docs, vocabulary, text_col)
    rare = F.array(*map(F.lit, vocabulary))
    words = docs.select(F.col(id_col), _words(F.col(text_col)).alias("_words"))
    known = words.select(id_col, "_words", F.array_intersect("_words", rare).alias("_rare"))
    starts = known.select(id_col, "_words", *[_starts(F.col("_words"), F.col("_rare"), t, frequency).alias(f"_at{k}")
                                              for k, t in enumerate(templates)])
    base = F.concat(*[F.col(f"_at{k}") for k, t in enumerate(templates) if t.base])

    def labels(only_base: bool) -> Column:
        found = [F.when(F.size(f"_at{k}") > 0, F.lit(t.label)) for k, t in enumerate(templates) if t.base or not only_base]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*found)))), ",")

    scores = [F.coalesce(F.array_max(_coverages(F.col("_words"), F.col(f"_at{k}"), t)), F.lit(0.0))
              for k, t in enumerate(templates)]
    return starts.select(
        id_col, F.size("_words").cast("long").alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"), F.array_max(base).cast("long").alias("last_word"),
        labels(True).alias("base_labels"), labels(False).alias("labels"), F.greatest(*scores, F.lit(0.0)).alias("score"))
