"""Packing token sequences into windows of a fixed capacity.

Documents are tokenised and cut at the capacity; full pieces fill a window by themselves. The other
pieces are dealt to groups, and each group is divided into windows by multiway differencing
(Karmarkar and Karp): partial divisions are merged, those with the largest imbalance first, the
fullest window of one with the emptiest of the other. The windows come out nearly equal; if one
exceeds the capacity, the group is divided again into one window more.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from starforge.llm.common import stored
from starforge.llm.segments import KnownSegments, gather, word_starts
from starforge.llm.wordhash import SPACES, as_bytes, slices

WINDOWS_PER_GROUP = 512
WORDS_PER_LINE = 50
_PLAIN = bytes(32 if SPACES[b] else ord(chr(b).lower()) if b < 128 else b for b in range(256))


class WordTokenizer:
    """Tokenises texts word by word, each distinct word once.

    For BPE tokenizers that lower-case their input, drop white space and end each run of letters
    with a token marked as a word's end.
    """

    #: Parts words that are encoded together; it is one token of its own.
    MARK = "\x01"

    def __init__(self, definition: str):
        # Spark already runs one task per core; threads of the library's own would only add memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        (self.mark,) = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids
        # Words of lower-case ASCII letters need no normalising and no splitting but at white space.
        self.plain = Tokenizer.from_str(definition)
        self.plain.normalizer, self.plain.pre_tokenizer = None, WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.words = KnownSegments(self._learn)

    @staticmethod
    def _lines(tokenizer: Tokenizer, words: list[str], between: str) -> np.ndarray:
        lines = [between.join([*words[k:k + WORDS_PER_LINE], ""]) for k in range(0, len(words), WORDS_PER_LINE)]
        found = tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        return np.concatenate([np.zeros(0, dtype=np.uint32), *[np.array(e.ids, dtype=np.uint32) for e in found]])

    def _learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        easy = np.fromiter((w.strip().isalpha() for w in words), bool, len(words))
        plain = self._lines(self.plain, [words[k].decode() for k in np.flatnonzero(easy)], " ")
        others = [words[k].decode() for k in np.flatnonzero(~easy)]
        if any(self.MARK in t for t in others):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
            rest, sizes = np.array([i for ids in found for i in ids], dtype=np.uint32), [len(ids) for ids in found]
        else:
            rest = self._lines(self.tokenizer, others, f" {self.MARK} ")
            sizes = np.diff(np.flatnonzero(rest == self.mark), prepend=-1) - 1
            rest = rest[rest != self.mark]
        length = np.zeros(len(words), dtype=np.int64)
        length[easy] = np.diff(np.flatnonzero(self.ends_word[plain]), prepend=-1)
        length[~easy] = sizes
        first = np.zeros(len(words), dtype=np.int64)
        first[easy] = np.cumsum(length[easy]) - length[easy]
        first[~easy] = np.cumsum(length[~easy]) - length[~easy] + len(plain)
        return gather(np.concatenate([plain, rest]), first, length), length

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text, without special tokens."""
        return self.words.encode([t.translate(_PLAIN) for t in texts], word_starts)


#: The tokenizer that this worker process made last, so that later tasks keep its known words.
_tokenizers: dict[int, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text", rest: int | None = None) -> DataFrame:
    """Tokenise whole texts and cut them into pieces of ``capacity`` ids.

    What is left of a text is cut into pieces of ``rest`` ids (a quarter of the capacity), as
    smaller pieces fill windows better.

    ``tokenizer`` is the JSON definition of a lower-casing word tokenizer. Each text's ids are
    followed by ``end_id``; a null text has only that. Returns ``id_col``, ``start`` (the text's
    ids before the piece), ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    mark = hash(tokenizer)
    rest = rest or max(1, capacity // 4)

    def edges(size: int) -> list[int]:
        full = size - size % capacity
        return [*range(0, full, capacity), *range(full, size, rest), size]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if mark not in _tokenizers:
            _tokenizers.clear()
            _tokenizers[mark] = WordTokenizer(shared.value)
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                found = [np.append(ids, np.uint32(end_id)).astype("<u4")
                         for ids in _tokenizers[mark].encode(as_bytes(part.column(1)))]
                cuts = [(k, lo, ids[lo:hi], len(ids)) for k, ids in enumerate(found)
                        for lo, hi in pairwise(edges(len(ids)))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array([k for k, *_ in cuts])), pa.array([lo for _, lo, *_ in cuts], pa.int64()),
                     pa.array([len(ids) for *_, ids, _ in cuts], pa.int64()), pa.array([n for *_, n in cuts], pa.int64()),
                     pa.array([ids.tobytes() for *_, ids, _ in cuts], pa.binary())],
                    names=["id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, start long, length long, doc_tokens long, ids binary")
            .withColumnRenamed("id", id_col))


def divide(sizes: np.ndarray, parts: int) -> list[list[int]]:
    """Positions of ``sizes`` in ``parts`` groups of nearly equal sums, by multiway differencing."""
    after = np.full(len(sizes), -1)
    order = np.argsort(-sizes, kind="stable")
    # Where windows hold several pieces each, a first division has one piece in every window.
    width = parts if len(sizes) and 3 * int(sizes.max()) * parts <= int(sizes.sum()) else 1
    heap = []
    for k in range(0, len(order), width):
        own = order[k:k + width]
        sums, head = np.zeros(parts, dtype=np.int64), np.full(parts, -1)
        sums[:len(own)], head[:len(own)] = sizes[own], own
        heap.append((int(sums[-1] - sums[0]), k, sums, head, head.copy()))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, k, sums, head, tail = heapq.heappop(heap)
        _, _, more, more_head, more_tail = heapq.heappop(heap)
        sums = sums + more[::-1]
        more_head, more_tail = more_head[::-1], more_tail[::-1]
        joined = (tail >= 0) & (more_head >= 0)
        after[tail[joined]] = more_head[joined]
        head, tail = np.where(head >= 0, head, more_head), np.where(more_tail >= 0, more_tail, tail)
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        heapq.heappush(heap, (-int(sums[0]), k, sums, head[order], tail[order]))
    groups = []
    for at in heap[0][3].tolist() if heap else []:
        own = []
        while at >= 0:
            own.append(at)
            at = int(after[at])
        groups.append(own)
    return groups


def fill_windows(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """``divide`` into as few windows as keep every sum within ``capacity``."""
    parts = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        groups = divide(sizes, parts)
        if all(sizes[g].sum() <= capacity for g in groups):
            return [g for g in groups if g]
        parts += 1


def pack_pieces(pieces: DataFrame, capacity: int, id_col: str = "doc_id",
                windows_per_group: int = WINDOWS_PER_GROUP) -> DataFrame:
    """``pieces`` (``id_col``, ``start``, ``length`` and any others) with ``sequence_id`` and ``offset``.

    The pieces of a sequence lie one behind the other from offset 0 and never exceed
    ``capacity``. Pieces are dealt to groups by id and start, so groups grow in number, not in
    size. Sequence ids are unique but not consecutive.
    """
    pieces = stored(pieces)
    total = pieces.where(F.col("length") < capacity).agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    groups = max(1, round(total / capacity / windows_per_group))

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), (id_col, "ascending"), ("start", "ascending")])
        size = rows.column("length").to_numpy()
        full = int((size >= capacity).sum())
        windows = [[k] for k in range(full)] + [[full + k for k in w] for w in fill_windows(size[full:], capacity)]
        sequence, offset = np.zeros(len(size), dtype=np.int64), np.zeros(len(size), dtype=np.int64)
        for n, window in enumerate(windows):
            sequence[window] = (key[0].as_py() << 32) + n
            offset[window] = np.cumsum(size[window]) - size[window]
        return (rows.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))

    rest = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_group")]
    dealt = pieces.select(*rest, F.pmod(F.xxhash64(id_col, "start"), F.lit(groups)).alias("_group"))
    schema = pieces.select(*rest, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return dealt.groupBy("_group").applyInArrow(pack, schema)
