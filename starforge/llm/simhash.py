"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set if it is set in more than half of the hashes of a text's shingles. Texts
whose fingerprints differ in few bits are linked, and links join into components.

Links are found with covering codes. The 64 bits are cut into blocks so that two linked
fingerprints differ in at most one bit of some block. Each block's values have anchors: a code such
that every value lies within a small radius of exactly one anchor (perfect Hamming codes of seven
bits, beside bits that are taken as they are). A fingerprint is at home at its own anchor and visits
every anchor within the radius plus one bit, so any linked pair meets where one of them is at
home, and only there are fingerprints compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starforge.llm.common import shuffle_tasks, stored
from starforge.llm.components import connected_components
from starforge.llm.wordhash import as_bytes, slices

SEED = 42
#: Fingerprints of one anchor that are compared within one task; more are dealt over a grid of tasks.
CROWD = 8192
PAIRS_AT_ONCE = 1 << 22


def _syndrome(v: np.ndarray) -> np.ndarray:
    """Position (1 to 7) of the bit that separates a 7-bit value from its Hamming code word; 0 for none."""
    out = np.zeros_like(v)
    for bit in range(7):
        out ^= np.where(v >> bit & 1, bit + 1, 0)
    return out


_VALUES = np.arange(128)
_CODE = _VALUES[_syndrome(_VALUES) == 0]
#: The code word within one bit of each value, and all those within two.
NEAREST = np.where(_syndrome(_VALUES) > 0, _VALUES ^ (1 << np.maximum(_syndrome(_VALUES) - 1, 0)), _VALUES)
WITHIN_TWO = [[int(c) for c in _CODE if int(c ^ v).bit_count() <= 2 and c != NEAREST[v]] for v in _VALUES]
_OTHERS = np.array([(o + [-1] * 3)[:3] for o in WITHIN_TWO])


def fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """SimHash fingerprint of each text: XXH64 of its runs of ``shingle`` words, majority per bit."""
    out = np.zeros(len(texts), dtype=np.uint64)
    for k, text in enumerate(texts):
        line = b" ".join(text.lower().split())
        if not line:
            continue
        gaps = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
        starts = [0, *(gaps + 1).tolist()]
        ends = [*gaps.tolist(), len(line)]
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:])]
                          or [xxh64_intdigest(line, SEED)], dtype="<u8")
        ones = np.zeros(64, dtype=np.int64)
        for lo in range(0, len(hashes), 1 << 16):
            part = hashes[lo:lo + (1 << 16)].view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        out[k] = np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]
    return out


def anchors(prints: np.ndarray, distance: int, codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor number, index into ``prints`` and whether it is at home there, for each place a
    fingerprint goes to. Up to ``codes`` Hamming codes are used in each block; each makes
    anchors eight times fewer and visits fewer too."""
    blocks = distance // 2 + 1
    width = 64 // blocks
    codes = min(codes, width // 7)
    free = width - 7 * codes
    everyone = np.arange(len(prints))
    found = []
    for b in range(blocks):
        value = (prints >> np.uint64(b * width) & np.uint64((1 << width) - 1)).astype(np.int64)
        pieces = [value >> free + 7 * c & 127 for c in range(codes)]
        home = value & (1 << free) - 1
        for c, piece in enumerate(pieces):
            home |= NEAREST[piece] << free + 7 * c
        home |= b << 58
        found.append((home, everyone, True))
        found += [(home ^ 1 << bit, everyone, False) for bit in range(free)]
        for c, piece in enumerate(pieces):
            for other in _OTHERS[piece].T:
                near = np.flatnonzero(other >= 0)
                moved = home[near] ^ (NEAREST[piece[near]] ^ other[near]) << free + 7 * c
                found.append((moved, near, False))
    return (np.concatenate([a for a, *_ in found]), np.concatenate([i for _, i, _ in found]),
            np.concatenate([np.full(len(a), h) for a, _, h in found]))


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as join the same values: each value with the smallest it is connected to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    tied = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[tied], nodes[root[tied]]


def links_in_crowd(anchor: np.ndarray, prints: np.ndarray, home: np.ndarray, distance: int):
    """Links between fingerprints that share an anchor where one of them is at home, thinned to a forest."""
    order = np.argsort(anchor, kind="stable")
    anchor, prints, home = anchor[order], prints[order], home[order]
    hosts = np.flatnonzero(home)
    lo, hi = np.searchsorted(anchor, anchor[hosts]), np.searchsorted(anchor, anchor[hosts], side="right")
    total = np.cumsum(hi - lo)
    links = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    begin = 0
    while begin < len(hosts):
        done = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, side="right")))
        size = (hi - lo)[begin:end]
        guest = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size) + np.repeat(lo[begin:end], size)
        a, b = np.repeat(prints[hosts[begin:end]], size), prints[guest]
        near = np.flatnonzero((np.bitwise_count(a ^ b) <= distance) & (a != b))
        if len(near):
            for side, some in zip(links, _forest(a[near], b[near])):
                side.append(some)
        begin = end
    return _forest(np.concatenate(links[0]), np.concatenate(links[1]))


def codes_for(size: int) -> int:
    """How many Hamming codes thin out the anchors of a block for so many fingerprints; one at least."""
    return 3 if size < 50_000 else 2 if size < 2_000_000 else 1


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``prints`` within ``distance`` bits."""
    spark = prints.sparkSession
    size = prints.count()
    # Fewer anchors mean fewer copies, more anchors fewer comparisons; either way all pairs meet.
    codes = codes_for(size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            anchor, at, home = anchors(own, distance, codes)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(own[at].view(np.int64)), pa.array(home)],
                                             names=["anchor", "print", "home"])

    placed = prints.mapInArrow(place, "anchor long, print long, home boolean")
    crowds = (placed.groupBy("anchor").count().where(F.col("count") > CROWD)
              .select("anchor", F.ceil(F.col("count") / CROWD).alias("cuts")))
    own = F.pmod(F.xxhash64("print"), F.col("cuts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1))
    spread = (placed.join(crowds, "anchor", "left").withColumn("cuts", F.coalesce("cuts", F.lit(1).cast("long")))
              .select("anchor", "print", "home", own.alias("own"), "cuts", other.alias("other"))
              .select("anchor", "print", "home", F.when(F.col("home"), F.col("own")).otherwise(F.col("other")).alias("i"),
                      F.when(F.col("home"), F.col("other")).otherwise(F.col("own")).alias("j"), "cuts"))
    # At a crowded anchor, hosts of part i meet the guests of part j in task (i, j); hosts are guests too.
    both = spread.unionByName(spread.where("home and cuts > 1").select(
        "anchor", "print", F.lit(False).alias("home"), F.col("j").alias("i"), F.col("i").alias("j"), "cuts"))
    tasks = max(4 * shuffle_tasks(spark), -(-size // 20_000))

    def compare(table: pa.Table) -> pa.Table:
        one, other = links_in_crowd(table.column("place").to_numpy(), table.column("print").to_numpy().view(np.uint64),
                                    table.column("home").to_numpy(), distance)
        return pa.table([pa.array(one.view(np.int64)), pa.array(other.view(np.int64))], names=["a", "b"])

    return (both.select(F.when(F.col("cuts") == 1, F.col("anchor")).otherwise(F.xxhash64("anchor", "i", "j")).alias("place"),
                        "print", "home")
            .withColumn("task", F.pmod(F.xxhash64("place"), F.lit(tasks)))
            .groupBy("task").applyInArrow(compare, "a long, b long"))


def _grouped(docs: DataFrame, row: Column, text_col: str, shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """``row`` and ``print``, the fingerprint, of each document; and for each fingerprint its
    ``component`` and ``first``, the smallest ``row`` that has it."""
    if not 0 <= distance <= 20:
        raise ValueError("distance must lie between 0 and 20 bits")

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                own = fingerprints(as_bytes(part.column(1)), shingle)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(own.view(np.int64))], names=["row", "print"])

    texts = docs.select(row.alias("row"), F.col(text_col).alias("text"))
    hashed = stored(texts.mapInArrow(hash_texts, f"row {texts.schema['row'].dataType.simpleString()}, print long"))
    classes = stored(hashed.groupBy("print").agg(F.min("row").alias("first")))
    groups = connected_components(_links(classes.select("print"), distance))
    return hashed, classes.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row.

    Fingerprints link when at most ``distance`` bits differ (up to 20); ``component_id`` is the
    smallest id reachable over links. Words are runs of non-white-space characters with A-Z in
    lower case; a text of fewer than ``shingle`` words has one shingle, and a null or empty text
    the fingerprint zero, which links like any other. Rows of equal id or text share a component.
    """
    hashed, named = _grouped(docs, F.col(id_col).cast("long"), text_col, shingle, distance)
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = named.join(least, "component").select("print", "component_id")
    return hashed.join(found, "print").select(
        F.col("row").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                             distance: int = 4) -> DataFrame:
    """Exactly one whole row of each component of ``near_duplicates``: the one with the smallest id.

    A null id counts as larger than all others. Among rows of the same id a hash of the whole row
    decides, and of rows that are equal throughout one stays.
    """
    # Null values leave a hash as it is, so their places are hashed too.
    values = [*docs.columns, *[F.col(c).isNull() for c in docs.columns]]
    keyed = docs.withColumns({"_key": F.xxhash64(*values), "_key2": F.xxhash64(F.lit(1), *values)})
    row = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), "_key", "_key2")
    _, named = _grouped(keyed, row, text_col, shingle, distance)
    first = named.groupBy("component").agg(F.min("first").alias("first")).select("first._key", "first._key2")
    # Equal rows are thinned out before the shuffle, so many copies of one don't meet in a task.
    return keyed.dropDuplicates(["_key", "_key2"]).join(first, ["_key", "_key2"], "left_semi").select(docs.columns)
