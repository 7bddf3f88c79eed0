"""Token ids of texts, segment by segment, with each distinct segment encoded once.

A segment is a stretch of text that a tokenizer never joins with its neighbours, such as a word with
the white space around it. Known segments are kept in sorted arrays by their 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from starforge.llm.wordhash import SPACES, span_hashes

#: ASCII signs that end a run of letters and are no part of a contraction.
SIGNS = np.zeros(256, dtype=bool)
SIGNS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = True


# White space outside ASCII, in UTF-8.
WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_LEADS = np.zeros(256, dtype=bool)
_LEADS[[s[0] for s in WIDE_SPACES]] = True


def gather(flat: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that begin at ``first``, one behind the other."""
    ends = np.cumsum(length)
    return flat[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(first - (ends - length), length)]


def sign_after_letter(raw: np.ndarray) -> np.ndarray:
    """True where an ASCII sign follows a lower-case ASCII letter."""
    found = np.zeros(len(raw), dtype=bool)
    found[1:] = SIGNS[raw[1:]] & (raw[:-1] - np.uint8(97) < 26)
    return found


def word_starts(raw: np.ndarray) -> np.ndarray:
    """True where a word begins, for tokenizers that drop white space."""
    space, found = SPACES[raw], sign_after_letter(raw)
    found[1:] |= space[:-1] & ~space[1:]
    return found


def behind_wide_spaces(raw: np.ndarray) -> np.ndarray:
    """Positions right behind white space that is not ASCII."""
    at = np.flatnonzero(_LEADS[raw])
    ends = []
    for size in (2, 3):
        own = at[at + size < len(raw)]
        code = sum(raw[own + i].astype(np.int64) << 8 * (size - 1 - i) for i in range(size))
        ends.append(own[np.isin(code, [int.from_bytes(s) for s in WIDE_SPACES if len(s) == size])] + size)
    return np.concatenate(ends)


def space_starts(raw: np.ndarray) -> np.ndarray:
    """True at each single space between words, for tokenizers that join it to the word behind it."""
    space, found = SPACES[raw], sign_after_letter(raw)
    single = (raw[1:-1] == 32) & ~space[:-2] & ~space[2:]
    # Behind other white space it belongs to that.
    single[behind_wide_spaces(raw[:-1]) - 1] = False
    found[1:-1] |= single
    return found


class KnownSegments:
    """``learn`` encodes new segments: it returns all their ids in order, and how many each has."""

    def __init__(self, learn: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 2_000_000):
        self.learn, self.limit = learn, limit
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.length, self.flat = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.uint32)

    def _add(self, keys: np.ndarray, segments: list[bytes]) -> None:
        ids, length = self.learn(segments)
        first = np.cumsum(length) - length + len(self.flat)
        keys, first = np.concatenate([self.keys, keys]), np.concatenate([self.first, first])
        length = np.concatenate([self.length, length.astype(np.int32)])
        order = np.argsort(keys, kind="stable")
        self.keys, self.first, self.length = keys[order], first[order], length[order]
        self.flat = np.concatenate([self.flat, ids.astype(np.uint32)])

    def encode(self, texts: list[bytes], starts: Callable[[np.ndarray], np.ndarray]) -> list[np.ndarray]:
        """The ids of each text; ``starts`` marks where segments begin, beside each text's start."""
        data = b"".join(texts)
        raw = np.frombuffer(data, dtype=np.uint8)
        edges = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
        if not len(raw):
            return [np.zeros(0, dtype=np.uint32)] * len(texts)
        begin = np.zeros(len(raw), dtype=bool)
        for lo, hi in zip(edges, edges[1:]):
            if hi > lo:
                begin[lo:hi] = starts(raw[lo:hi])
                begin[lo] = True
        at = np.flatnonzero(begin)
        offsets = np.append(at, len(raw))
        coded = pa.Array.from_buffers(pa.large_binary(), len(at),
                                      [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        distinct = coded.dictionary
        ends = np.frombuffer(distinct.buffers()[1], dtype=np.int64)[:len(distinct) + 1]
        keys = span_hashes(np.frombuffer(distinct.buffers()[2], dtype=np.uint8)[:ends[-1]], np.diff(ends))
        if len(self.keys) > self.limit:
            self._forget()
        new = np.flatnonzero(~self._has(keys))
        if len(new):
            self._add(keys[new], distinct.take(pa.array(new)).to_pylist())
        known = np.searchsorted(self.keys, keys)[coded.indices.to_numpy()]
        length = self.length[known]
        ids = gather(self.flat, self.first[known], length)
        total = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
        return np.split(ids, total[np.searchsorted(at, edges[1:-1])])

    def _has(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), dtype=bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys
