"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's turn.
This grammar is left-recursive, so an LR parser's stack never gets deeper than two symbols:

    talk    -> (nothing) | paired
    paired  -> asked assistant
    asked   -> user | system user | paired user

Repair is generalised LR parsing: at each turn, every stack follows all edits of the turn (keep it,
give it another role, delete it) and turns inserted before it. The stacks share their lower parts,
and of those with equal tops only the one with the least (cost, audit) goes on. The audit is the
string of edit initials; it fixes the cost, so two audits of equal cost differ within both, and the
lesser one stays so whatever follows.

Turns are put in order by range, not by conversation, and parsed in chunks of bounded length from each
possible stack. A conversation's audit is the least one through its chunks, so that even a
conversation of a third of all turns is parsed by many tasks.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import shuffle_tasks, stored

CHUNK_BITS = 12
RETITLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Codes of turns by the initial of their role (system, user, assistant, any other) and by their fault.
SOUND, TRUNCATED, USELESS = "suao", "SUAO", "1234"
ROLES = {"u": "user", "a": "assistant"}

# The parser's states, named by the symbols on the stack; a stack is a state and what lies below it.
START, SYSTEM, ASKED, PAIRED = range(4)
GOTO = {"asked": ASKED, "paired": PAIRED}
#: After these stacks and this role, the symbols on the stack and the role form one new symbol.
RULES = {((START,), "u"): "asked", ((START, SYSTEM), "u"): "asked", ((START, PAIRED), "u"): "asked",
         ((START, ASKED), "a"): "paired"}
STACKS = ((START,), (START, SYSTEM), (START, ASKED), (START, PAIRED))
COMPLETE = (START, PAIRED)
_PATHS = "array<struct<cost long, audit string>>"
_REPAIR = "struct<cost long, audit string, parts array<struct<top int, start int, length int, place long>>>"
_LEFT = "array<struct<number int, role string>>"


def _shift(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of ``role``, with finished symbols reduced; None if it can't follow."""
    if (stack, role) in RULES:
        return START, GOTO[RULES[stack, role]]
    return (START, SYSTEM) if stack == (START,) and role == "s" else None


_NEXT = {(stack[-1], role): _shift(stack, role)[-1] for stack in STACKS for role in "sua" if _shift(stack, role)}


def _merge(tops: dict, top: int | None, path: tuple[int, str]) -> bool:
    """Let ``path`` be the way to the stack top if it is less than the one known."""
    if top is None or top in tops and tops[top] <= path:
        return False
    tops[top] = path
    return True


def _insert(tops: dict) -> None:
    """Add the stacks that inserted turns lead to."""
    open_tops = list(tops)
    while open_tops:
        top = open_tops.pop()
        cost, audit = tops[top]
        open_tops += [to for role in "ua" if _merge(tops, to := _NEXT.get((top, role)), (cost + INSERT, audit + "I"))]


@lru_cache(maxsize=100_000)
def _parse(codes: str) -> tuple:
    """The least (cost, audit) from each stack top to each other, through turns of these codes."""
    found = []
    for start in range(len(STACKS)):
        tops = {start: (0, "")}
        for code in codes:
            _insert(tops)
            after: dict = {}
            for top, (cost, audit) in tops.items():
                _merge(after, top, (cost + DELETE, audit + "D"))
                if code in USELESS:
                    continue
                cost += CUT_OFF * (code in TRUNCATED)
                _merge(after, _NEXT.get((top, code.lower())), (cost, audit + "K"))
                for role in "ua":
                    _merge(after, _NEXT.get((top, role)), (cost + RETITLE, audit + "R"))
            tops = after
        _insert(tops)
        found += [tops.get(top) for top in range(len(STACKS))]
    return tuple(found)


def _join(chunks: list) -> tuple[int, str, list[int]]:
    """The least (cost, audit) through all chunks of a conversation, and the stack top before each chunk."""
    tops: dict = {START: (0, "", ())}
    for paths in chunks:
        after: dict = {}
        for top, (cost, audit, route) in tops.items():
            for to, path in enumerate(paths[top * len(STACKS):(top + 1) * len(STACKS)]):
                if path:
                    _merge(after, to, (cost + path["cost"], audit + path["audit"], (*route, top)))
        tops = after
    return min(tops[top] for top in COMPLETE if top in tops)


@lru_cache(maxsize=100_000)
def _edited(codes: str, audit: str, top: int) -> tuple:
    """Turns left by the edits of a chunk: number in the chunk (None: inserted) and new role (None: as it was)."""
    at, found = -1, []
    for edit in audit:
        at += edit != "I"
        if edit == "D":
            continue
        role = codes[at].lower() if edit == "K" else "a" if top == ASKED else "u"
        top = _NEXT[top, role]
        found.append((None if edit == "I" else at, None if edit == "K" else ROLES[role]))
    return tuple(found)


def _by_value(column: pa.Array, value, kind: pa.DataType) -> pa.Array:
    """``value`` of each entry of ``column``, worked out once for equal ones."""
    coded = column.dictionary_encode()
    return pa.array([value(x) for x in coded.dictionary.to_pylist()], kind).take(coded.indices)


def _chunk_paths(codes: pa.Array) -> pa.Array:
    step = lambda path: path and {"cost": path[0], "audit": path[1]}
    return _by_value(codes, lambda c: [step(path) for path in _parse(c)],
                     pa.list_(pa.struct([("cost", pa.int64()), ("audit", pa.string())])))


def _least_path(chunks: pa.Array) -> pa.Array:
    """The repair of each conversation, and where each chunk's part of the audit begins and its turns are placed."""
    found = []
    for paths in chunks.to_pylist():
        cost, audit, route = _join(paths)
        parts, start, place = [], 0, 0
        for own, top, to in zip(paths, route, (*route[1:], None)):
            length = len(own[top * len(STACKS) + to]["audit"]) if to is not None else len(audit) - start
            parts.append({"top": top, "start": start, "length": length, "place": place})
            place += length - audit.count("D", start, start + length)
            start += length
        found.append({"cost": cost, "audit": audit, "parts": parts})
    part = pa.struct([("top", pa.int32()), ("start", pa.int32()), ("length", pa.int32()), ("place", pa.int64())])
    return pa.array(found, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("parts", pa.list_(part))]))


def _turns_left(codes: pa.Array, audit: pa.Array, top: pa.Array) -> pa.Array:
    found = [[{"number": n, "role": role} for n, role in _edited(*row)]
             for row in zip(codes.to_pylist(), audit.to_pylist(), top.to_pylist())]
    return pa.array(found, pa.list_(pa.struct([("number", pa.int32()), ("role", pa.string())])))


class Repairs(NamedTuple):
    """``conversations`` has one row for each conversation, ``turns`` its turns after the repair."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> Repairs:
    """Find the cheapest edits that make each conversation sound, and apply them.

    Turns are taken in the order of ``turn_col``, nulls first, and those of equal number by role and
    then by a hash of the text. A turn's first fault counts: ``blank`` (nothing but white space),
    ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (does not end in a full
    stop, exclamation or question mark). Keeping a turn (K) costs nothing, another role (R) 1, deletion
    (D) 2 and an inserted empty turn (I) 5; blank and duplicate turns must go, and a truncated turn that
    stays costs 5. Of equally cheap repairs the one with the least ``audit``, the string of these
    letters, is taken.

    ``conversations`` has ``conv_col``, ``turns``, ``gaps`` (numbers missing between the first and the
    last turn), the count of each fault, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost`` and ``audit``. ``turns`` has ``conv_col``, ``place`` from 0, ``role`` and ``text``.
    Null texts count as blank, null and empty roles as unknown, and rows with a null conversation
    form one. Empty tables give empty results.
    """
    text, role = F.coalesce(text_col, F.lit("")), F.coalesce(role_col, F.lit(""))
    # Two hashes with different beginnings stand for conversation, role and text; 128 bits tell all apart.
    marks = [F.xxhash64(F.lit(n), conv_col, role, text).alias(f"mark{n}") for n in (1, 2)]
    last = F.regexp_extract(text, "([^\\x20\\x09-\\x0D])[\\x20\\x09-\\x0D]*\\z", 1)
    slim = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), *marks,
                        (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("truncated"),
                        # Equal rows are dealt by their place in the input: a turn may be repeated any number of times.
                        F.monotonically_increasing_id().alias("copy"))
    order = ["conv", "turn", "role", "mark1", "mark2", "copy"]
    rows = stored(slim.repartitionByRange(shuffle_tasks(turns.sparkSession), *order).sortWithinPartitions(*order)
                  .drop("copy").withColumn("at", F.monotonically_increasing_id()))
    firsts = rows.groupBy("mark1", "mark2").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))

    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    repeated = ~F.col("blank") & F.col("first").isNull()
    useless = F.col("blank") | repeated
    code = (F.when(useless, F.translate(initial, SOUND, USELESS)).when(F.col("truncated"), F.upper(initial))
            .otherwise(initial))
    in_order = F.sort_array(F.collect_list(F.struct("at", code.alias("code"))))
    chunks = (rows.join(firsts, "at", "left").groupBy("conv", F.shiftright("at", CHUNK_BITS).alias("chunk"))
              .agg(F.min("at").alias("at"), F.array_join(F.transform(in_order, lambda x: x["code"]), "").alias("codes"),
                   F.count_if("blank").alias("blank"), F.count_if(repeated).alias("duplicate"),
                   F.count_if(~useless & F.col("truncated")).alias("truncated"),
                   F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("numbers"))
              .withColumn("paths", F.arrow_udf(_chunk_paths, _PATHS)("codes")))
    whole = chunks.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("at", "codes", "low", "high", "numbers", "paths"))).alias("chunks"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")], F.min("low").alias("low"), F.max("high").alias("high"))
    found = stored(whole.withColumn("repair", F.arrow_udf(_least_path, _REPAIR)("chunks.paths"))
                   .withColumn("chunks", F.transform("chunks", lambda c: c.dropFields("paths"))))

    # A number that runs on from one chunk to the next was counted in both.
    shared = F.size(F.filter(F.arrays_zip(F.slice("chunks.high", 1, F.size("chunks") - 1).alias("high"),
                                          F.slice("chunks.low", 2, F.size("chunks")).alias("low")),
                             lambda x: x["high"] == x["low"]))
    numbers = F.aggregate("chunks.numbers", F.lit(0), lambda s, x: s + x) - shared
    initials = F.translate(F.array_join("chunks.codes", ""), TRUNCATED + USELESS, SOUND + SOUND)
    legal = sum((F.length(initials) - F.length(F.replace(initials, F.lit(pair)))) / 2 for pair in ("su", "ua", "au"))
    conversations = found.select(
        F.col("conv").alias(conv_col), F.length(initials).cast("long").alias("turns"),
        F.coalesce(F.col("high") - F.col("low") + 1 - numbers, F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated", (F.length(initials) - 1 - legal).cast("long").alias("illegal"),
        "repair.cost", "repair.audit")

    part = F.col("repair.parts")[F.col("n")]
    edits = F.substring("repair.audit", part["start"] + 1, part["length"])
    left = (found.select("conv", "repair", F.posexplode("chunks").alias("n", "chunk"))
            .select("conv", "chunk.at", part["place"].alias("place"),
                    F.arrow_udf(_turns_left, _LEFT)("chunk.codes", edits, part["top"]).alias("left"))
            .select("conv", "at", "place", F.posexplode("left").alias("n", "turn"))
            # An inserted turn gets a number of its own that no row has.
            .select("conv", (F.col("place") + F.col("n")).alias("place"), F.col("turn.role").alias("new_role"),
                    F.coalesce(F.col("at") + F.col("turn.number"), -1 - F.col("at") - F.col("n")).alias("at")))
    texts = (turns.select(*marks, text.alias("text")).groupBy("mark1", "mark2").agg(F.first("text").alias("text")))
    repaired = (left.join(rows.select("at", "role", "mark1", "mark2"), "at", "left")
                .withColumns({"mark1": F.coalesce("mark1", "at"), "mark2": F.coalesce("mark2", "at")})
                .join(texts, ["mark1", "mark2"], "left")
                .select(F.col("conv").alias(conv_col), "place", F.coalesce("new_role", "role").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")))
    return Repairs(conversations, repaired)
