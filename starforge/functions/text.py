"""Text expressions: key normalisation and ordered keyword and threshold rules."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c) -> Column:
    """Upper-cased, trimmed text: the matching form of codes such as SKUs and provinces."""
    return F.upper(F.trim(_col(c)))


def fold(c) -> Column:
    """Lower-cased, trimmed text, for case-insensitive name matching."""
    return F.lower(F.trim(_col(c)))


def capitalize_first(c) -> Column:
    """First character upper-cased and the rest lower-cased (``activo `` -> ``Activo``)."""
    c = F.trim(_col(c))
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def classify(c, groups: Sequence[tuple[str, Sequence[str]]], default: str | None,
             ignore_case: bool = False) -> Column:
    """Label text by ordered keyword groups: the first group with a substring match wins.

    ``groups`` is ``[(label, [keyword, ...]), ...]``; matching is case-sensitive unless
    ``ignore_case``.
    """
    text = F.lower(_col(c)) if ignore_case else _col(c)
    expr = None
    for label, words in groups:
        cond = None
        for w in words:
            w = w.lower() if ignore_case else w
            hit = text.contains(w)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def contains_any(c, words: Sequence[str], ignore_case: bool = False) -> Column:
    text = F.lower(_col(c)) if ignore_case else _col(c)
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w.lower() if ignore_case else w)
    return cond


def matches_any(c, keywords: Sequence[str]) -> Column:
    """Case-insensitive, unanchored match of any keyword (regex special characters are
    taken literally)."""
    pattern = "(?i)(" + "|".join(re.escape(k) for k in keywords) + ")"
    return _col(c).rlike(pattern)


def band(c, bands: Sequence[tuple[float, str]], default: str, null_label: str | None = None) -> Column:
    """Label a number by ordered upper bounds: the first ``value < bound`` wins."""
    x = _col(c)
    expr = F.when(x.isNull(), F.lit(null_label)) if null_label is not None else None
    for bound, label in bands:
        cond = x < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def recode(c, mapping: Mapping[str, str], null_default: str | None = None) -> Column:
    """Map values through ``mapping``; unmapped values pass through, nulls take the default."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    x = _col(c)
    mapped = F.try_element_at(F.create_map(*pairs), x) if pairs else F.lit(None)
    return F.coalesce(mapped, x, F.lit(null_default))
