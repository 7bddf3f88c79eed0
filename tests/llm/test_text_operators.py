"""Corpus operators on whole texts, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm import byte_bpe, licenses, packing, simhash
from starforge.llm.passages import remove_repeated_passages
from tests.llm.corpus import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


def without_repeats(rows, size):
    words = {i: WORD.findall(text or "") for i, text, *_ in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k:k + size]), i)
    out = {}
    for i, own in words.items():
        gone = [False] * len(own)
        for k in range(len(own) - size + 1):
            if first[tuple(own[k:k + size])] < i:
                gone[k:k + size] = [True] * size
        out[i] = len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g)
    return out


@pytest.mark.parametrize("size", [1, 5, 13])
def test_repeated_passages_are_cut_like_the_plain_version(docs, size):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
           for r in remove_repeated_passages(docs, window=size, bucket_chars=5000).collect()}
    assert got == without_repeats(documents(), size)
    assert sum(removed for _, removed, _ in got.values()) > 0


def test_untouched_texts_keep_their_layout_and_columns(docs):
    rows = {r.doc_id: r for r in remove_repeated_passages(docs, carry=["source"], keep_layout=True).collect()}
    for i, text, *_ in documents():
        assert rows[i].source == "s"
        if not rows[i].n_removed:
            assert rows[i].kept_text == (text or "")
        else:
            assert WORD.findall(rows[i].kept_text) == without_repeats(documents(), 13)[i][2].split(" ") or \
                not rows[i].kept_text


def test_rows_with_the_same_or_no_id_are_kept(spark):
    text = " ".join(f"w{k}" for k in range(20))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (None, "a b")], "doc_id long, text string")
    got = sorted((r.doc_id or 99, r.n_removed) for r in remove_repeated_passages(rows).collect())
    assert got == [(1, 0), (1, 0), (99, 0), (99, 20)]


def fingerprint(text, size=4):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + size]) for k in range(len(words) - size + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """Smallest id reachable, by repeated comparison of all pairs."""
    own = {i: i for i in prints}
    while True:
        new = {i: min(own[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= distance) for i in prints}
        if new == own:
            return own
        own = new


@pytest.mark.parametrize("distance", [0, 4, 16])
def test_near_duplicates_match_all_pairs(docs, distance):
    prints = {i: fingerprint(text) for i, text, *_ in documents()}
    want = {i: (f"{prints[i]:016x}", c) for i, c in components(prints, distance).items()}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, distance=distance).collect()}
    assert got == want


@pytest.mark.parametrize("codes", [0, 1, 2, 3])
def test_linked_fingerprints_meet_at_an_anchor(codes):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in base], np.uint64)
    prints = np.unique(np.concatenate([base, base ^ flips]))
    anchor, at, home = simhash.anchors(prints, 4, codes)
    one, other = simhash.links_in_crowd(anchor, prints[at], home, 4)
    own = {int(p): int(p) for p in prints}
    want = components(own, 4)
    linked = {}
    for a, b in zip(one.tolist(), other.tolist()):
        linked.setdefault(b, {b}).add(a)
    assert {frozenset(s) for s in linked.values()} == \
        {frozenset(p for p in want if want[p] == c) for c in set(want.values()) if list(want.values()).count(c) > 1}


def test_every_size_uses_a_covering_code():
    assert [simhash.codes_for(10 ** n) for n in (3, 5, 7, 9, 12)] == [3, 2, 1, 1, 1]


def test_a_crowded_anchor_is_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 20)
    rng = np.random.default_rng(5)
    prints = sorted({int(0x0123456789ABCDEF) ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (150, 2))})
    links = simhash._links(spark.createDataFrame([(p,) for p in prints], "print long"), 4)
    from starforge.llm.components import connected_components
    groups = {r.node: r.component for r in connected_components(links).collect()}
    assert {groups.get(p, p) for p in prints} == {min(prints)}


def test_bpe_ids_equal_the_library_and_decode_to_the_text(docs):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.encode_documents(docs, ranks).collect()}
    for i, text, *_ in documents():
        assert np.frombuffer(bytes(got[i].ids), "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()


def test_bpe_ids_of_mixed_white_space_equal_the_library():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    parts = ["a", "the", "é", "3", "!", "'s", "<|endoftext|>", " ", " ", " ", "\n", "\t", "\xa0", "\u2003", "\u3000", "\x85", "日本"]
    texts = ["a \xa0 \xa0 b", *["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(4000)]]
    got = byte_bpe.BytePairCodec(ranks).encode([t.encode() for t in texts])
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), repr(text)


def test_packed_pieces_hold_each_id_once(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    pieces = packing.token_pieces(docs, definition, 2, 512).withColumn("crc", F.crc32("ids")).drop("ids")
    rows = packing.pack_pieces(pieces, 512).collect()
    for i, text, *_ in documents():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1].tolist()]
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.crc for r in own)
    windows = {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for window in windows.values():
        ends = 0
        for offset, length in sorted(window):
            assert offset == ends
            ends += length
        assert ends <= 512
    assert sum(r.length for r in rows) > 0.95 * 512 * (len(windows) - 1)


def test_differencing_gives_nearly_equal_parts():
    sizes = np.random.default_rng(2).integers(1, 1000, 400)
    parts = packing.divide(sizes, 20)
    assert sorted(k for p in parts for k in p) == list(range(400))
    sums = [int(sizes[p].sum()) for p in parts]
    assert max(sums) - min(sums) < 20


PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def test_licence_phrases_are_found_at_every_place(spark):
    texts = [t for _, t, *_ in documents()] + [
        "Under the MIT License. under the mit-license", "x under the mit license2", "CC BY-NC 4.0, Apache License, Version 2.0",
        "mit " * 300 + "under the mit license", "é cc by nc cc by nc", "the GNU General Public License",
        "Permission is hereby granted, free of charge, to any person", "under the mİt license"]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: r for r in got}
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        at = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(at))
        assert (row.first_word, row.last_word) == (min(at)[0] if at else None, max(at)[0] if at else None)
        assert row.base_labels == ",".join(sorted({label for _, label in at}))
        assert {label for _, label in at} <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert found[len(texts) - 3].labels == "gpl" and found[len(texts) - 2].labels == "mit"


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for result in (remove_repeated_passages(none), simhash.near_duplicates(none), licenses.scan_licenses(none),
                   byte_bpe.encode_documents(none, ranks)):
        assert result.count() == 0


def test_digest_of_kept_text(docs):
    row = remove_repeated_passages(docs).select("kept_text", F.sha2("kept_text", 256).alias("sha")).first()
    assert row.sha == hashlib.sha256(row.kept_text.encode()).hexdigest()
