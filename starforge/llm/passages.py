"""Removal of passages that already stand in an earlier document.

A window is a run of consecutive words. A window is repeated if the same words also start in a
document with a smaller id; every word that a repeated window covers is removed.

Nearly all windows of a corpus are unique, so exact grouping of all of them would shuffle far
more than the corpus itself. A count-min sketch sorts most of them out first:

1. Each bucket of documents hashes its windows to two cells each and sends its own sparse
   sketch: the sorted cell numbers, each at most twice.
2. The sketches are merged, one range of cells per task, and each bucket learns which of its
   cells were counted at least twice. Counts are never too low, so no repeated window is lost.
3. Only windows with both cells counted twice are grouped exactly, by a 96-bit hash, to find the
   smallest document id of each.

Every step handles one bucket or one range of cells at a time, both of bounded size, and a window
that millions of documents share counts once per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import shuffle_tasks
from starforge.llm.wordhash import Words, as_bytes, coefficients, mix, sequence_hashes

BUCKET_CHARS = 6_000_000
RANGE_CELLS = 1 << 24
ROWS = 2
NO_ID = np.iinfo(np.int64).max
_PIECES = "part long, bucket long, data binary"


class _Bucket:
    """The windows of one bucket of documents: two hashes, and the document id, of each."""

    def __init__(self, docs: pa.Table, size: int):
        ids = docs.column("id").fill_null(NO_ID).to_numpy()
        self.words = Words(as_bytes(docs.column("text")))
        owner = self.words.owner()
        one = self.words.hashes(1)
        n = max(0, len(one) - size + 1)
        inside = np.flatnonzero(owner[:n] == owner[size - 1:size - 1 + n])
        self.at = inside
        self.key = sequence_hashes(one, size, 1)[inside]
        self.extra = sequence_hashes(mix(one), size, 2)[inside].astype(np.uint32)
        self.doc = ids[owner[inside]]

    def cells(self, width: int) -> np.ndarray:
        """One cell per window in each row of the sketch; row r has the cells from r * width on."""
        return np.stack([mix(self.key * c) % np.uint64(width) + np.uint64(r * width)
                         for r, c in enumerate(coefficients(ROWS, 3))])


def _pack(cells: np.ndarray) -> bytes:
    """Sorted numbers as byte planes of their differences, which compress well."""
    return np.diff(cells, prepend=cells.dtype.type(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.int64)


def _sketch(cells: np.ndarray) -> np.ndarray:
    """All cells in order, each at most twice."""
    cells = np.sort(cells, axis=None)
    third = np.zeros(len(cells), dtype=bool)
    third[2:] = cells[2:] == cells[:-2]
    return cells[~third]


def _pieces(parts: list[int], bucket: int, data: list[bytes]) -> pa.Table:
    return pa.table([pa.array(parts, pa.int64()), pa.array([bucket] * len(parts), pa.int64()),
                     pa.array(data, pa.binary())], names=["part", "bucket", "data"])


def _possibly_in(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of all ``values`` that are in ``wanted``, and of a few others: a quick first look."""
    last = np.uint64((1 << 24) - 1)
    marked = np.zeros(1 << 24, dtype=bool)
    marked[wanted & last] = True
    return np.flatnonzero(marked[values & last])


def _first_of_each(key: np.ndarray, extra: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Positions of the distinct (key, extra) pairs, each with its smallest document."""
    order = np.lexsort((doc, extra, key))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (key[order][1:] != key[order][:-1]) | (extra[order][1:] != extra[order][:-1])
    return order[new]


def _cut(words: Words, removed: np.ndarray, keep_layout: bool) -> list[bytes]:
    """Each text without its removed words; the others joined by one space, or as they stood."""
    buffer, texts = words.buffer.tobytes(), []
    for k, (lo, hi) in enumerate(zip(words.first, words.first[1:])):
        whole = buffer[words.text_start[k]:words.text_start[k + 1] - 1]
        gone = removed[lo:hi]
        if keep_layout and not gone.any():
            texts.append(whole)
        elif keep_layout:
            starts = np.append(words.start[lo:hi], words.text_start[k + 1] - 1)
            kept = np.flatnonzero(~gone)
            texts.append(b"".join(buffer[starts[i]:starts[i + 1]] for i in kept))
        elif gone.any():
            texts.append(b" ".join(buffer[words.start[lo + i]:words.end[lo + i]] for i in np.flatnonzero(~gone)))
        else:
            texts.append(b" ".join(whole.split()))
    return texts


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
                             carry: Sequence[str] = (), keep_layout: bool = False,
                             bucket_chars: int = BUCKET_CHARS) -> DataFrame:
    """Texts without the passages of ``window`` or more words that a smaller id already has.

    Returns ``id_col``, the ``carry`` columns, ``kept_text``, ``n_words`` and ``n_removed``, one row
    per input row. Words are runs of non-white-space characters. Kept words are joined by one
    space; with ``keep_layout`` they keep the white space behind them, and a text that loses
    nothing stays as it is. A null text has no words. Rows of the same id never take words from
    each other, and a null id counts as larger than all others.
    """
    size = docs.agg(F.coalesce(F.sum(F.length(text_col)), F.lit(0))).first()[0]
    buckets = max(shuffle_tasks(docs.sparkSession), -(-size // bucket_chars))
    width = max(1 << 16, int(size))
    ranges = -(-ROWS * width // RANGE_CELLS)
    span = -(-ROWS * width // ranges)
    schema = docs.select(F.lit("").alias("kept_text"), F.lit(0).cast("long").alias("n_words"),
                         F.lit(0).cast("long").alias("n_removed"), F.col(id_col), *carry).schema
    dealt = docs.select(F.pmod(F.xxhash64(F.col(id_col), F.length(text_col)), F.lit(buckets)).alias("bucket"),
                        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.struct(F.col(id_col), *carry).alias("row"))

    def ordered(docs: pa.Table) -> pa.Table:
        # Tasks that run again must see the bucket's documents in the same order.
        return docs.select(["id", "text"]).sort_by([("id", "ascending"), ("text", "ascending")])

    def sketch(key: tuple, docs: pa.Table) -> pa.Table:
        cells = _sketch(_Bucket(ordered(docs), window).cells(width))
        edges = np.searchsorted(cells, np.arange(ranges + 1, dtype=np.uint64) * np.uint64(span))
        parts = np.flatnonzero(np.diff(edges)).tolist()
        return _pieces(parts, key[0].as_py(), [_pack(cells[edges[p]:edges[p + 1]] - np.uint64(p * span)) for p in parts])

    def merge(key: tuple, pieces: pa.Table) -> pa.Table:
        counts = np.zeros(span, dtype=np.uint8)
        sent = [_unpack(d.as_py()) for d in pieces.column("data")]
        for cells in sent:
            again = cells[1:][cells[1:] == cells[:-1]]
            counts[cells] = np.minimum(counts[cells] + 1, 2)
            counts[again] = 2
        return pa.table([pa.array([key[0].as_py()] * len(sent), pa.int64()), pieces.column("bucket"),
                         pa.array([np.packbits(counts[c] > 1).tobytes() for c in sent], pa.binary())],
                        names=["part", "bucket", "data"])

    def candidates(key: tuple, docs: pa.Table, replies: pa.Table) -> pa.Table:
        if not replies.num_rows or not docs.num_rows:
            return _pieces([], 0, [])
        own = _Bucket(ordered(docs), window)
        cells = own.cells(width)
        sent = _sketch(cells)
        edges = np.searchsorted(sent, np.arange(ranges + 1, dtype=np.uint64) * np.uint64(span))
        often = np.zeros(len(sent), dtype=bool)
        for part, data in zip(replies.column("part").to_pylist(), replies.column("data").to_pylist()):
            lo, hi = edges[part], edges[part + 1]
            often[lo:hi] = np.unpackbits(np.frombuffer(data, dtype=np.uint8), count=hi - lo)
        maybe = np.arange(len(own.key))
        for row in cells:
            maybe = maybe[_possibly_in(row[maybe], sent[often])]
        first = maybe[_first_of_each(own.key[maybe], own.extra[maybe], own.doc[maybe])]
        part = (own.key[first] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        edges = np.searchsorted(part, np.arange(buckets + 1, dtype=np.uint64))
        parts = np.flatnonzero(np.diff(edges)).tolist()
        columns = (own.key[first], own.extra[first], own.doc[first])
        return _pieces(parts, key[0].as_py(),
                       [b"".join(c[edges[p]:edges[p + 1]].tobytes() for c in columns) for p in parts])

    def smaller_elsewhere(key: tuple, pieces: pa.Table) -> pa.Table:
        sent = [d.as_py() for d in pieces.column("data")]
        n = [len(d) // 20 for d in sent]
        keys = np.concatenate([np.frombuffer(d, np.uint64, m) for d, m in zip(sent, n)])
        extra = np.concatenate([np.frombuffer(d, np.uint32, m, 8 * m) for d, m in zip(sent, n)])
        doc = np.concatenate([np.frombuffer(d, np.int64, m, 12 * m) for d, m in zip(sent, n)])
        order = np.lexsort((doc, extra, keys))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (keys[order][1:] != keys[order][:-1]) | (extra[order][1:] != extra[order][:-1])
        least = doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
        later = np.zeros(len(order), dtype=bool)
        later[order] = doc[order] > least
        edges = np.cumsum([0, *n])
        return pa.table([pa.array([key[0].as_py()] * len(sent), pa.int64()), pieces.column("bucket"),
                         pa.array([keys[a:b][later[a:b]].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())],
                        names=["part", "bucket", "data"])

    def remove(key: tuple, docs: pa.Table, replies: pa.Table) -> pa.Table:
        own = _Bucket(docs, window)
        repeated = np.zeros(len(own.key), dtype=bool)
        # Windows that an earlier document of this bucket has ...
        in_order = np.sort(own.key)
        some = _possibly_in(own.key, in_order[1:][in_order[1:] == in_order[:-1]])
        if len(some):
            some = some[np.lexsort((own.doc[some], own.key[some]))]
            new = np.diff(own.key[some], prepend=~own.key[some[0]]) != 0
            least = own.doc[some][np.flatnonzero(new)[np.cumsum(new) - 1]]
            repeated[some[own.doc[some] > least]] = True
        # ... and those that other buckets have.
        elsewhere = np.frombuffer(b"".join(replies.column("data").to_pylist()), np.uint64)
        some = _possibly_in(own.key, elsewhere)
        repeated[some[np.isin(own.key[some], elsewhere)]] = True
        cover = np.zeros(len(own.words) + 1, dtype=np.int64)
        np.add.at(cover, own.at[repeated], 1)
        np.add.at(cover, own.at[repeated] + window, -1)
        removed = np.cumsum(cover)[:-1] > 0
        total = np.concatenate([[0], np.cumsum(removed)])
        row = docs.column("row").combine_chunks()
        row = row.chunk(0) if isinstance(row, pa.ChunkedArray) else row
        return pa.table([pa.array(_cut(own.words, removed, keep_layout), pa.binary()).cast(pa.string()),
                         pa.array(own.words.counts(), pa.int64()), pa.array(np.diff(total[own.words.first]), pa.int64()),
                         *row.flatten()], names=schema.names)

    groups = dealt.groupBy("bucket")
    counted = dealt.groupBy("bucket").applyInArrow(sketch, _PIECES).groupBy("part").applyInArrow(merge, _PIECES)
    exact = (groups.cogroup(counted.groupBy("bucket")).applyInArrow(candidates, _PIECES)
             .groupBy("part").applyInArrow(smaller_elsewhere, _PIECES))
    return (dealt.groupBy("bucket").cogroup(exact.groupBy("bucket")).applyInArrow(remove, schema)
            .select(id_col, *carry, "kept_text", "n_words", "n_removed"))
