"""Customers that were probably registered twice, and products that are bought together."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import norm
from starforge.operators.dedup import current_lines
from starforge.plans.common import CURRENT_CUSTOMERS_CTE, CURRENT_LINES_CTE, customers_current
from starforge.plans.dimensions import materialize
from starforge.sources.tables import Tables

#: Characters of the longer name for each edit that two names may differ by.
CHARS_PER_EDIT = 5
#: Different names of one area in a slice; a task compares the names of two slices.
SLICE = 16_384
#: Pairs of names compared in one step.
COMPARED = 1 << 18

# Lower-case Latin letters with an accent, and the letters below them.
_ACCENTED = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in range(0xDF, 0x250)
             if len(unicodedata.normalize("NFD", chr(c))) > 1 and chr(c).islower()}


def clean_name(name: str) -> Column:
    """Lower-case letters without accents and digits, with one blank between words."""
    plain = F.translate(F.regexp_replace(F.lower(name), "\\p{M}", ""), "".join(_ACCENTED), "".join(_ACCENTED.values()))
    return F.trim(F.regexp_replace(plain, "[^\\p{L}\\p{N}]+", " "))


def _marks(owner: np.ndarray, codes: np.ndarray, rows: int, words: int) -> np.ndarray:
    """``words`` x 64 bits per row; each of its codes flips one of them, a repeated code another one each time."""
    order = np.lexsort((codes, owner))
    owner, codes = owner[order], codes[order]
    at = np.arange(len(codes))
    new = np.ones(len(codes), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (codes[1:] != codes[:-1])
    nth = (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)
    mixed = (codes.astype(np.uint64) + nth * np.uint64(0x632BE59BD9B4E019)) * np.uint64(0x9E3779B97F4A7C15)
    bit, word = np.uint64(1) << (mixed >> np.uint64(58)), (mixed >> np.uint64(40)) % np.uint64(words)
    first = np.searchsorted(owner, np.arange(rows))
    return np.stack([np.bitwise_xor.reduceat(np.where(word == w, bit, np.uint64(0)), first) for w in range(words)])


def _marked(names: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Length, marks of the letters and marks of the pairs of neighbouring letters of each name; none is empty."""
    size = np.array([len(n) for n in names])
    text = np.frombuffer("".join(f"{n}\n" for n in names).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(names)), size + 1)
    before = np.concatenate([[10], text[:-1]])
    letters = np.ones(len(text), bool)
    letters[np.cumsum(size + 1) - 1] = False
    return size, _marks(owner[letters], text[letters], len(names), 1)[0], _marks(owner, before << 21 | text, len(names), 4)


def _similar(names: list[str], left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a row of ``left`` and one of ``right`` whose marks allow few enough edits; all close pairs are among them.
    Where both are the same rows, each pair comes once.

    An edit takes away one letter at most and adds one, and takes away two neighbour pairs at most and adds two.
    """
    size, letters, pairs = _marked(names)
    same = np.array_equal(left, right)
    groups = [{n: rows[size[rows] == n] for n in np.unique(size[rows])} for rows in (left, right)]
    for n, own in groups[0].items():
        for m, others in groups[1].items():
            apart, edits = abs(int(n) - int(m)), int(max(n, m)) // CHARS_PER_EDIT
            if apart > edits or same and m < n:
                continue
            step = max(1, COMPARED // len(others))
            for lo in range(0, len(own), step):
                some = own[lo:lo + step]
                a, b = np.nonzero(np.bitwise_count(letters[some][:, None] ^ letters[others]) <= 2 * edits - apart)
                a, b = some[a], others[b]
                near = np.bitwise_count(pairs[:, a] ^ pairs[:, b]).sum(axis=0, dtype=np.int64) <= 4 * edits - apart
                if same and n == m:
                    near &= a < b
                if near.any():
                    yield a[near], b[near]


def close_names(names: DataFrame) -> DataFrame:
    """Pairs of rows (``id``, ``area``, ``name``) of one area whose names differ by few edits.

    Equal names are compared once. The different names of an area are dealt over slices, and each task
    takes the names of two slices. It first compares bit marks of the letters in each name and of the letters side by
    side, which takes about a nanosecond a pair. Names that are close always pass; the few pairs that pass are then
    compared in full.
    """
    names = materialize(names.where((F.col("name") != "") & F.col("area").isNotNull()).select("id", "area", "name"))
    counted = materialize(names.groupBy("area", "name").count())
    slices = counted.groupBy("area").agg(F.ceil(F.count("*") / SLICE).alias("slices"))
    dealt = (counted.join(slices, "area")
             .select("area", "name", F.pmod(F.xxhash64("name"), F.col("slices")).alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("other"))
             .select("area", "name", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        texts, area = table.column("name").combine_chunks(), table.column("area")[0].as_py()
        own, low, high = (table.column(c).to_numpy() for c in ("own", "low", "high"))
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        for a, b in _similar(texts.to_pylist(), left, right):
            yield pa.RecordBatch.from_arrays([pa.array([area] * len(a), pa.string()), texts.take(pa.array(a)),
                                              texts.take(pa.array(b))], names=["area", "x", "y"])

    longer = F.greatest(F.char_length("x"), F.char_length("y"))
    close = (dealt.groupBy("area", "low", "high").applyInArrow(compare, "area string, x string, y string")
             .unionByName(counted.where("count > 1").select("area", F.col("name").alias("x"), F.col("name").alias("y")))
             .select("area", "x", "y", longer.alias("longer"), F.levenshtein("x", "y").alias("edits"))
             .where(F.col("edits") * CHARS_PER_EDIT <= F.col("longer")))
    found = (close.join(names.select("area", F.col("name").alias("x"), F.col("id").alias("a")), ["area", "x"])
             .join(names.select("area", F.col("name").alias("y"), F.col("id").alias("b")), ["area", "y"]))
    return (found.where((F.col("a") < F.col("b")) | (F.col("x") != F.col("y")) & (F.col("a") > F.col("b")))
            .select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "longer", "edits"))


def customer_duplicate_pairs(customers: DataFrame) -> DataFrame:
    """Current customers of one province whose names differ by one edit in five characters at most."""
    names = customers_current(customers).select(F.col("customer_id").alias("id"), norm("province_id").alias("area"),
                                                clean_name("customer_name").alias("name"))
    return close_names(names).select(F.col("id_a").alias("customer_a"), F.col("id_b").alias("customer_b"), "edits",
                                     (1 - F.col("edits") / F.col("longer")).alias("similarity"))


def run_customer_duplicate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Find customers that were probably registered twice."""
    return customer_duplicate_pairs(Tables(spark, root).customers)


DUPLICATE_PAIRS_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE},
n AS (SELECT customer_id AS id, upper(trim(province_id)) AS area,
             trim(regexp_replace(strip_accents(lower(customer_name)), '[^\\p{{L}}\\p{{N}}]+', ' ', 'g')) AS name FROM cc),
p AS (SELECT a.id AS customer_a, b.id AS customer_b, CAST(levenshtein(a.name, b.name) AS INTEGER) AS edits,
             greatest(length(a.name), length(b.name)) AS longer
      FROM n a JOIN n b ON a.area = b.area AND a.id < b.id AND a.name <> '' AND b.name <> '')
SELECT customer_a, customer_b, edits, 1 - edits / longer AS similarity FROM p WHERE edits * 5 <= longer"""


# ---------------------------------------------------------------- baskets

#: Stands for any basket beside the SKUs, which have no blanks around them.
_ANY = " "


def product_affinity(lines: DataFrame) -> DataFrame:
    """Support, confidence and lift of every pair of SKUs that share an invoice.

    Equal baskets are counted before pairs are formed, so a common basket costs one row, and
    pairs are added up within each task before they travel. Pairs number at most the square of the
    catalogue. Returns and lines without an invoice or a SKU don't count.
    """
    sold = current_lines(lines).where("quantity > 0 and invoice_no is not null and sku is not null")
    baskets = (sold.groupBy("invoice_no").agg(F.array_sort(F.collect_set(norm("sku"))).alias("skus"))
               .groupBy("skus").agg(F.count("*").alias("n")))
    # Beside the pairs of SKUs: each SKU with "any", and "any" with itself for the number of baskets.
    members = F.concat(F.array(F.lit(_ANY)), "skus")
    pairs = F.flatten(F.transform(members, lambda x, i: F.transform(
        F.slice(members, i + 1, F.size(members)), lambda y: F.struct(x.alias("a"), y.alias("b")))))
    counts = materialize(baskets.select(F.explode(pairs).alias("pair"), "n").groupBy("pair.a", "pair.b").agg(F.sum("n").alias("n")))
    single = counts.where((F.col("a") == _ANY) & (F.col("b") != _ANY))
    total = counts.where((F.col("a") == _ANY) & (F.col("b") == _ANY)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return (counts.where((F.col("a") != _ANY) & (F.col("a") != F.col("b")))
            .join(single.select(F.col("b").alias("a"), F.col("n").alias("n_a")), "a")
            .join(single.select("b", F.col("n").alias("n_b")), "b").withColumn("baskets", F.lit(total))
            .select(F.col("a").alias("sku_a"), F.col("b").alias("sku_b"), F.col("n").alias("together"),
                    (F.col("n") / F.col("baskets")).alias("support"), (F.col("n") / F.col("n_a")).alias("confidence_ab"),
                    (F.col("n") / F.col("n_b")).alias("confidence_ba"),
                    (F.col("n") / F.col("n_a") / (F.col("n_b") / F.col("baskets"))).alias("lift")))


def run_product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Find products that are bought together, for combined promotions."""
    return product_affinity(Tables(spark, root).invoice_lines)


PRODUCT_AFFINITY_SQL = f"""
WITH {CURRENT_LINES_CTE},
b AS (SELECT DISTINCT invoice_no, upper(trim(sku)) AS sku FROM cur
      WHERE quantity > 0 AND invoice_no IS NOT NULL AND sku IS NOT NULL),
s AS (SELECT sku, count(*) AS n FROM b GROUP BY sku),
t AS (SELECT count(DISTINCT invoice_no) AS n FROM b),
p AS (SELECT a.sku AS sku_a, c.sku AS sku_b, count(*) AS together
      FROM b a JOIN b c ON a.invoice_no = c.invoice_no AND a.sku < c.sku GROUP BY ALL)
SELECT sku_a, sku_b, together, together / t.n AS support, together / x.n AS confidence_ab,
       together / y.n AS confidence_ba, (together / x.n) / (y.n / t.n) AS lift
FROM p JOIN s x ON x.sku = sku_a JOIN s y ON y.sku = sku_b CROSS JOIN t"""
