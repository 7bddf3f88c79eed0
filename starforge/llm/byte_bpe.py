"""Byte-level BPE encoding and decoding as recursive queries.

Texts are split by the vocabulary's pattern, and each distinct stretch of text is encoded once. A recursive
DuckDB query holds the pieces as rows of tokens by position. Each step joins neighbouring tokens
with the merge table and contracts, in every piece, the leftmost pair of the lowest rank, until no
pair is left that the table knows. Decoding joins ids with the vocabulary and concatenates their
bytes in order. Each task has its own in-memory query engine; nothing leaves the task.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.segments import KnownSegments, gather, space_starts
from starforge.llm.wordhash import as_bytes, slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: ``cell`` is the piece's number times 2^32 plus the token's position. A piece that has no known
#: pair left is done and takes no part in later steps; a step limit bounds the rows of one query.
CONTRACT_SQL = """
WITH RECURSIVE state(cell, token, step, done) AS (
  SELECT cell, token, 0, false FROM tokens
  UNION ALL
  (WITH best AS (
     SELECT a.cell >> 32 AS piece, min((merged::BIGINT << 32) | (a.cell & 4294967295)) AS pair
     FROM state a JOIN state b ON b.cell = a.cell + 1 JOIN merges ON both_tokens = (a.token::BIGINT << 32) | b.token
     WHERE NOT a.done AND NOT b.done GROUP BY 1)
   SELECT cell - (pair IS NOT NULL AND (cell & 4294967295) > (pair & 4294967295))::BIGINT,
          CASE WHEN (cell & 4294967295) = (pair & 4294967295) THEN (pair >> 32)::INTEGER ELSE token END,
          step + 1, pair IS NULL
   FROM state LEFT JOIN best ON piece = cell >> 32
   WHERE NOT done AND step < {steps} AND (pair IS NULL OR (cell & 4294967295) <> (pair & 4294967295) + 1))
)
SELECT cell, token, done FROM state WHERE done OR step = {steps} ORDER BY cell
"""

DECODE_SQL = """
SELECT text, string_agg(bytes, '' ORDER BY place) AS bytes
FROM ids JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""

STEPS = 40
PIECES_AT_ONCE = 60_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCodec:
    """Encodes and decodes texts by a rank table. A token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.split = regex.compile(pattern).findall
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        halves = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                  if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(halves, dtype=np.int64).reshape(-1, 3).T
        self.engine = duckdb.connect(config={"threads": 1, "memory_limit": "500MB", "temp_directory": ""})
        self._table("merges", both_tokens=left << 32 | right, merged=merged.astype(np.int32))
        # Bytes are held as the characters of the same numbers, so that they can be joined as text.
        self._table("vocabulary", token=np.fromiter(ranks.values(), np.int32),
                    bytes=[t.decode("latin-1") for t in ranks])
        self.segments = KnownSegments(self._learn)

    def _table(self, name: str, **columns) -> None:
        self.engine.register("given", pa.table(columns))
        self.engine.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.engine.unregister("given")

    def _contract(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in order, and how many each has."""
        data = [p.encode() for p in pieces]
        size = np.fromiter(map(len, data), np.int64, len(data))
        place = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
        cell = np.repeat(np.arange(len(data), dtype=np.int64), size) << 32 | place
        token = self.single[np.frombuffer(b"".join(data), dtype=np.uint8)]
        found = []
        while len(cell):
            self.engine.register("tokens", pa.table({"cell": cell, "token": token}))
            state = self.engine.sql(CONTRACT_SQL.format(steps=STEPS)).to_arrow_table()
            cell, token, done = (state.column(c).to_numpy() for c in ("cell", "token", "done"))
            found.append((cell[done], token[done]))
            cell, token = cell[~done], token[~done]
        cells, ids = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(cells, kind="stable")
        return ids[order], np.bincount(cells >> 32, minlength=len(data))

    def _learn(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        split = [self.split(s.decode()) for s in segments]
        number: dict[str, int] = {}
        at = np.array([number.setdefault(p, len(number)) for pieces in split for p in pieces])
        distinct = list(number)
        parts = [self._contract(distinct[lo:lo + PIECES_AT_ONCE]) for lo in range(0, len(distinct), PIECES_AT_ONCE)]
        ids, length = (np.concatenate(x) for x in zip(*parts))
        first = np.cumsum(length) - length
        pieces = np.fromiter(map(len, split), np.int64, len(split))
        return gather(ids, first[at], length[at]), np.add.reduceat(length[at], np.cumsum(pieces) - pieces)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        return [ids.astype("<u4").tobytes() for ids in self.segments.encode(texts, space_starts)]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), dtype="<u4").astype(np.int32)
        self.engine.register("ids", pa.table({"text": np.repeat(np.arange(len(ids)), size), "token": flat,
                                              "place": np.arange(len(flat))}))
        found = self.engine.sql(DECODE_SQL).to_arrow_table()
        out = [b""] * len(ids)
        for k, text in zip(found.column("text").to_pylist(), found.column("bytes").to_pylist()):
            out[k] = text.encode("latin-1")
        return out


#: The codec that this worker process made last, so that later tasks keep its known pieces.
_codecs: dict[int, BytePairCodec] = {}


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` and ``decoded`` of every whole text.

    ``ids`` are little-endian unsigned 32-bit numbers, ``decoded`` the bytes read back from them.
    No special tokens are used: their strings are ordinary text. A null text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pattern))
    mark = hash((pattern, len(ranks), frozenset(list(ranks.items())[-1000:])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if mark not in _codecs:
            _codecs.clear()
            _codecs[mark] = BytePairCodec(*shared.value)
        codec = _codecs[mark]
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                ids = codec.encode(as_bytes(part.column(1)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()),
                                                  pa.array(codec.decode(ids), pa.binary())],
                                                 names=["id", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, ids binary, decoded binary").withColumnRenamed("id", id_col))
