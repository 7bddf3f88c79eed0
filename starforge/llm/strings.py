"""Removal of byte strings that stand more than once in a corpus.

The suffixes of all texts are radix-sorted, most significant digit first, and only as deep as the
length from which a repeat counts. Suffixes that are alone in their group leave the sort; those that
are still together at full depth begin with the same string, so the last groups are exactly the
repeated windows. Which of two different suffixes comes first is of no matter, so digits are hashes.

Plain leading bytes would make every suffix travel through every pass. Instead the first digits are
taken from a place that the window's own content chooses: its anchor, the position with the least
hash among the window's first ones. Equal windows have their anchors at the same offset, and about
sixty neighbouring windows share one, so that a run of suffixes moves as one record:

1. The first digit is the core, the bytes after the anchor that all windows of a run have.
2. The second one is everything that the run's windows cover. If it is repeated, so are they all.
3. Runs with equal cores in different surroundings are cut into parts of 16 windows, which have longer
   cores. Of runs that are equal all over, one stands for all.
4. Where parts still differ around equal cores, each suffix gets a digit of its own: the whole window.

Every bucket of texts sends each of its digits once, so a passage that millions of texts share is
counted by bucket, not by text.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import shuffle_tasks
from starforge.llm.wordhash import as_bytes, coefficients, mix

BUCKET_BYTES = 4_000_000
#: Bytes that choose an anchor.
GRAM = 16
SHORTEST = GRAM + 8
#: What is known of a run of windows.
UNIQUE, REPEATED, OPEN, SPEAKER = range(4)
#: Windows in each part of a run whose surroundings differ.
PART = 16
_U64 = np.uint64
_SENT = "key long, extra long, most long, n int, bucket long, data binary"


class _Runs:
    """Windows of ``size`` bytes in runs that share an anchor.

    A run's ``count`` windows begin at ``low`` and after, and none more than ``width`` - 1 bytes before
    the anchor. ``word`` has the hash of the eight bytes at each position.
    """

    def __init__(self, word: np.ndarray, size: int, width: int, at: np.ndarray, anchor: np.ndarray):
        self.word, self.size, self.width = word, size, width
        new = np.ones(len(at), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
        first = np.flatnonzero(new)
        self.anchor, self.low = anchor[first], at[first]
        self.count = np.diff(np.append(first, len(at)))

    def only(self, chosen: np.ndarray) -> _Runs:
        """Some of the runs."""
        part = copy(self)
        part.anchor, part.low, part.count = self.anchor[chosen], self.low[chosen], self.count[chosen]
        return part

    def split(self, width: int) -> _Runs:
        """The same windows in runs of up to ``width``, each with an anchor of its own."""
        ends = np.cumsum(self.count)
        at = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self.low - (ends - self.count), self.count)
        anchor = np.repeat(self.anchor, self.count)
        return _Runs(self.word, self.size, width, at, anchor - (anchor - at) // width * width)

    def cores(self) -> np.ndarray:
        """A hash of the bytes after each anchor that all windows of a run have."""
        length = self.size - self.width + 1
        places = [*range(0, length - 7, 8), length - 8]
        total = np.zeros(len(self.anchor), dtype=_U64)
        for place, c in zip(places, coefficients(len(places), 2)):
            total += self.word[self.anchor + place] * c
        return mix(total)

    def surroundings(self) -> np.ndarray:
        """A hash of all bytes that each run covers, and of where its anchor is."""
        length = self.count + self.size - 1
        places = range(0, self.size + self.width - 8, 8)
        shape, offset, last, *rest = coefficients(3 + len(places), 3)
        total = length.astype(_U64) * shape + (self.anchor - self.low).astype(_U64) * offset
        total += self.word[self.low + length - 8] * last
        for place, c in zip(places, rest):
            inside = np.flatnonzero(length >= place + 8) if place + 8 > self.size else slice(None)
            total[inside] += self.word[self.low[inside] + place] * c
        return mix(total)


class _Bucket:
    """The texts of a bucket end to end, and the runs of all their windows."""

    def __init__(self, texts: list[bytes], size: int):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.start, self.end = np.cumsum(sizes) - sizes, np.cumsum(sizes)
        self.data = b"".join(texts)
        padded = self.data + bytes(GRAM + 8)
        count = len(self.data) // 8 + 1
        word = np.empty(8 * count, dtype=_U64)
        for i in range(8):
            word[i::8] = np.frombuffer(padded, "<u8", count, i)
        word = mix(word)
        windows = np.maximum(sizes - size + 1, 0)
        ends = np.cumsum(windows)
        at = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self.start - (ends - windows), windows)
        reach = 1 << (size - GRAM).bit_length() - 1
        self.runs = _Runs(word, size, reach, at, self._anchors(word, reach)[at] if len(at) else at)

    @staticmethod
    def _anchors(word: np.ndarray, reach: int) -> np.ndarray:
        """For each position, the one with the least hash (the first of equals) of the ``reach`` from it on."""
        one, other = coefficients(2, 1)
        least = word[:-8] * one
        least += word[8:] * other
        # The position is the lower half of each number.
        least &= _U64(0xFFFFFFFF << 32)
        least |= np.arange(len(least), dtype=_U64)
        step = 1
        while step < reach:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        return (least & _U64(0xFFFFFFFF)).astype(np.int64)


def _distinct(*columns: np.ndarray, by: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the rows, where each distinct value of the first ``by`` columns begins, and how often it occurs."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([c[order][1:] != c[order][:-1] for c in columns[:by]], axis=0)
    first = np.flatnonzero(new)
    return order, first, np.diff(np.append(first, len(order)))


def _sent(bucket: int, key: np.ndarray, n: np.ndarray, extra: np.ndarray | None = None, most: np.ndarray | None = None,
          states: np.ndarray | None = None) -> pa.Table:
    """Digits of a bucket, and a row with the states of its runs."""
    more = 0 if states is None else 1
    column = lambda values: np.append(np.zeros(len(key), np.int64) if values is None else values.view(np.int64),
                                      np.zeros(more, np.int64))
    keys = column(key)
    keys[len(key):] = bucket
    return pa.table([pa.array(keys), pa.array(column(extra)), pa.array(column(most)),
                     pa.array(np.append(np.minimum(n, 2), np.zeros(more)).astype(np.int32)),
                     pa.array(np.full(len(keys), bucket)),
                     pa.array([None] * len(key) + [states.tobytes()] * more if more else [None] * len(key), pa.binary())],
                    names=["key", "extra", "most", "n", "bucket", "data"])


def _replies(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The repeated digits that a bucket gets back, in order, and the states of its runs."""
    table = table.sort_by("key")
    sent = table.column("data").is_valid()
    states = table.filter(sent).column("data").to_pylist()
    return table.filter(pc.invert(sent)), np.frombuffer(b"".join(states), np.uint8).copy()


def _find(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each value among the sorted ``keys``; -1 for those that aren't there."""
    values = values.view(np.int64)
    if not len(keys):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at, -1)


def _send_cores(bucket: int, runs: _Runs, states: np.ndarray | None = None) -> pa.Table:
    """Each distinct core with the least and the greatest hash of its surroundings."""
    core, around = runs.cores(), runs.surroundings().view(np.int64)
    order, first, n = _distinct(core, around)
    return _sent(bucket, core[order][first], n, around[order][first], around[order][first + n - 1], states)


def _judge(runs: _Runs, found: pa.Table) -> np.ndarray:
    """The state of each run, from the cores that are repeated."""
    at = _find(runs.cores(), found.column("key").to_numpy())
    same = np.append(found.column("extra").to_numpy() == found.column("most").to_numpy(), False)
    return np.where(at < 0, UNIQUE, np.where(same[at], REPEATED, OPEN)).astype(np.uint8)


def remove_repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                            carry: Sequence[str] = (), bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Texts without the bytes of any string of ``length`` bytes that also begins elsewhere.

    Texts are taken as UTF-8; a string may be repeated in another text or in the same one, also
    overlapping itself, and every occurrence is removed. Returns ``id_col``, the ``carry`` columns,
    ``kept`` (binary, as a cut may fall within a character), ``n_bytes``, ``n_removed`` and
    ``n_spans``, the number of unbroken stretches removed, one row per input row. Null texts are
    empty; repeated rows and ids count as texts of their own. ``length`` must be 24 at least.
    """
    if length < SHORTEST:
        raise ValueError(f"strings of under {SHORTEST} bytes can't be told apart")
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    buckets = max(shuffle_tasks(docs.sparkSession), -(-total // bucket_bytes))
    schema = docs.select(F.lit(b"").alias("kept"), *[F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans")],
                         F.col(id_col), *carry).schema
    # Rows are dealt by their place in the input, so that any number of equal ones spreads.
    number = F.monotonically_increasing_id()
    dealt = docs.select(F.col(text_col).alias("text"), F.struct(F.col(id_col), *carry).alias("row"), number.alias("number"))
    dealt = dealt.select(F.pmod(F.xxhash64("number"), F.lit(buckets)).alias("bucket"), "*")

    def read(texts: pa.Table) -> _Bucket:
        # Every pass must see the texts of a bucket in the same order.
        return _Bucket(as_bytes(texts.sort_by("number").column("text")), length)

    def send_cores(key: tuple, texts: pa.Table) -> pa.Table:
        return _send_cores(key[0].as_py(), read(texts).runs)

    def send_surroundings(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        runs, (found, _) = read(texts).runs, _replies(replies)
        states = _judge(runs, found)
        around = runs.only(states == OPEN).surroundings()
        order, first, n = _distinct(around)
        return _sent(key[0].as_py(), around[order][first], n, states=states)

    def send_parts(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        runs, (found, states) = read(texts).runs, _replies(replies)
        is_open = np.flatnonzero(states == OPEN)
        around = runs.only(is_open).surroundings()
        at = _find(around, found.column("key").to_numpy())
        states[is_open[at >= 0]] = REPEATED
        # The first bucket that has a repeated run sends it on once, for others to be compared with.
        here = np.flatnonzero(np.append(found.column("first").to_numpy() == key[0].as_py(), False)[at])
        states[is_open[here[np.unique(around[here], return_index=True)[1]]]] = SPEAKER
        return _send_cores(key[0].as_py(), runs.only(states >= OPEN).split(PART), states)

    def send_windows(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        runs, (found, states) = read(texts).runs, _replies(replies)
        parts = runs.only(states >= OPEN).split(PART)
        part_states = _judge(parts, found)
        windows = parts.only(part_states == OPEN).split(1)
        hashes, extra = windows.cores(), windows.surroundings()
        order, first, n = _distinct(hashes, extra, by=2)
        return _sent(key[0].as_py(), hashes[order][first], n, extra[order][first], states=np.append(states, part_states))

    def remove(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        texts = texts.sort_by("number")
        own, (found, states) = read(texts), _replies(replies)
        runs = own.runs
        states, part_states = np.split(states, [len(runs.low)])
        parts = runs.only(states >= OPEN).split(PART)
        windows = parts.only(part_states == OPEN).split(1)
        at = _find(windows.cores(), found.column("key").to_numpy())
        extra = np.append(found.column("extra").to_numpy(), 0)[at]
        again = (at >= 0) & (extra == windows.surroundings().view(np.int64))
        change = np.zeros(len(own.data) + 1, dtype=np.int64)
        for known in (runs.only((states == REPEATED) | (states == SPEAKER)), parts.only(part_states == REPEATED),
                      windows.only(again)):
            np.add.at(change, known.low, 1)
            np.add.at(change, known.low + known.count + length - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        starts = own.start[own.start < len(gone)]
        begins[starts] = gone[starts]
        sums = [np.append(0, np.cumsum(x)) for x in (gone, begins)]
        removed, spans = (s[own.end] - s[own.start] for s in sums)
        kept = np.frombuffer(own.data, np.uint8)[~gone].tobytes()
        cuts = np.arange(len(gone) + 1) - sums[0]
        row = texts.column("row").combine_chunks()
        row = row.chunk(0) if isinstance(row, pa.ChunkedArray) else row
        return pa.table([pa.array([kept[a:b] for a, b in zip(cuts[own.start].tolist(), cuts[own.end].tolist())], pa.binary()),
                         pa.array(own.end - own.start), pa.array(removed), pa.array(spans), *row.flatten()],
                        names=schema.names)

    def repeated(sent: DataFrame, *keys: str) -> DataFrame:
        """Digits that occur more than once, for every bucket that sent them."""
        group = Window.partitionBy(*keys)
        return (sent.select("key", "bucket", "data", F.sum("n").over(group).alias("total"),
                            F.min("extra").over(group).alias("extra"), F.max("most").over(group).alias("most"),
                            F.min("bucket").over(group).alias("first"))
                .where("total > 1 or data is not null").drop("total"))

    texts = dealt.groupBy("bucket")
    found = repeated(texts.applyInArrow(send_cores, _SENT), "key")
    for send, keys in ((send_surroundings, ["key"]), (send_parts, ["key"]), (send_windows, ["key", "extra"])):
        found = repeated(texts.cogroup(found.groupBy("bucket")).applyInArrow(send, _SENT), *keys)
    return (texts.cogroup(found.groupBy("bucket")).applyInArrow(remove, schema)
            .select(id_col, *carry, "kept", "n_bytes", "n_removed", "n_spans"))
