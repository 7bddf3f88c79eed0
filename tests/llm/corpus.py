"""Small invented documents with odd rows, for the corpus operators."""

from __future__ import annotations

import random

SYLLABLES = {"aa": ["ka", "lo", "mi", "ten", "rus"], "bb": ["schö", "vrin", "gz", "öt", "ung"]}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """(doc_id, text, lang, source, n_chars) with null, empty, long, repeated and near-equal texts."""
    rng = random.Random(seed)
    passage = sentence(rng, "aa", 40)
    texts = []
    for k in range(n):
        lang = "aa" if k % 2 else "bb"
        text = sentence(rng, lang, rng.randint(1, 120)).capitalize() + "."
        if k % 5 == 0:
            text += "\n" + passage + "\t" + sentence(rng, lang, 5)
        texts.append((text, lang))
    texts[7] = texts[3]
    texts[11] = (texts[3][0] + " end", "aa")
    texts[13] = (sentence(rng, "aa", 9000), "aa")
    texts += [(None, "aa"), ("", "bb"), (" \t\n ", None), ("12 34 !!", "aa"), ("one", None),
              ("x" * 3000, None), ("Ünï cödé   sep\x1carated \x01 İK's 3.5, end. ...", None)]
    return [(k * 3 + 1, text, lang, "s", len(text or "")) for k, (text, lang) in enumerate(texts)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
