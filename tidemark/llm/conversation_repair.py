"""Repair of conversations with missing, repeated or cut-off turns.

A sound conversation is empty, or has turns of user and assistant in pairs,
perhaps after one system turn.  Damaged ones are mended by the cheapest edits.
A conversation is first reduced to one byte per turn.  Costs are then worked
out from its end, but kept only at every n-th turn, n being the square root of
its length.  A walk from its start works out each block again from the kept
costs and picks, among the cheapest edits, the first in the alphabet.

Texts stay in Spark: they are streamed past their edits, turn by turn.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import operator
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpointed

RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; a turn left cut off costs, too
_SPACES = " \t\n\x0b\f\r"

# Faults and initials of roles; a turn's code is its initial * 4 + its fault.
_FAULTS = ("sound", "blank", "duplicate", "truncated")
_INITIALS = "sua"

# What came last: nothing, system, user or assistant; who may come next.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_NEVER = 1 << 60

Costs = tuple[int, int, int, int]


def _keeps(last: int, initial: int) -> int | None:
    """What came last after keeping a turn, if it may stand there."""
    role = initial + 1
    return role if role == _NEXT[last] or (last, role) == (_NOTHING, _SYSTEM) else None


def _edits(code: int, last: int) -> list[tuple[str, int, int]]:
    """``(letter, cost, what came last then)`` of all that may be done to a turn."""
    initial, fault = code >> 2, _FAULTS[code & 3]
    options = [("D", DELETE, last)]
    if fault in ("sound", "truncated"):
        left = CUT_OFF if fault == "truncated" else 0
        if (kept := _keeps(last, initial)) is not None:
            options.append(("K", left, kept))
        options.append(("R", left + RENAME, _NEXT[last]))
    return options


_OPTIONS = [[_edits(code, last) for last in range(4)] for code in range(16)]


def _with_inserts(costs: Iterable[int]) -> Costs:
    costs = tuple(costs)
    for _ in range(2):  # a third insert would only repeat what the first one did
        costs = tuple(min(cost, INSERT + costs[_NEXT[last]]) for last, cost in enumerate(costs))
    return costs


_END = _with_inserts((0, _NEVER, _NEVER, 0))


def _before(code: int, after: Costs) -> Costs:
    """Least cost from a turn on, for each thing that may have come last."""
    return _with_inserts(min(cost + after[then] for _, cost, then in options) for options in _OPTIONS[code])


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Least cost and edits of a conversation: ``D`` deletes a turn, ``I``
    inserts one, ``K`` keeps one and ``R`` renames its role.  Of several
    cheapest lists it is the first in the alphabet."""
    step = math.isqrt(len(codes)) or 1
    kept, costs = {}, _END
    for at in range(len(codes), -1, -1):
        if at < len(codes):
            costs = _before(codes[at], costs)
        if at % step == 0 or at == len(codes):
            kept[at] = costs
    letters, last = [], _NOTHING
    for start in range(0, len(codes), step):
        end = min(start + step, len(codes))
        block = [kept[end]]
        for code in reversed(codes[start:end]):
            block.append(_before(code, block[-1]))
        for code in codes[start:end]:
            here, after = block.pop(), block[-1]
            while True:
                tight = [(letter, then) for letter, cost, then in _OPTIONS[code][last] if cost + after[then] == here[last]]
                if INSERT + here[_NEXT[last]] == here[last]:
                    tight.append(("I", _NEXT[last]))
                letter, last = min(tight)
                letters.append(letter)
                if letter != "I":
                    break
    while _END[last]:
        letters.append("I")
        last = _NEXT[last]
    return kept[0][_NOTHING], "".join(letters)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns = itertools.chain.from_iterable(
        zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "code"))) for batch in batches)
    plans = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.string() if i == 7 else pa.int64()) for i, c in enumerate(zip(*plans))],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])
    for conv_id, own in itertools.groupby(turns, operator.itemgetter(0)):
        codes, gaps, before = bytearray(), 0, None
        for _, turn, code in own:
            codes.append(code)
            if before is not None and turn != before:
                gaps += turn - before - 1
            before = turn
        faults = [sum(codes.count(initial * 4 + fault) for initial in range(4)) for fault in (1, 2, 3)]
        illegal = sum((a >> 2, b >> 2) not in ((0, 1), (1, 2), (2, 1)) for a, b in itertools.pairwise(codes))
        plans.append((conv_id, gaps, *faults, illegal, *cheapest_edits(bytes(codes))))
        if len(plans) == 1000:
            yield batch()
            plans = []
    if plans:
        yield batch()


def order_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, which grows along each conversation: by turn,
    NULL first, then by role and text.  NULL roles and texts become empty."""
    empty = F.lit("")
    return checkpointed(
        turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), empty)
                     .alias("role"), F.coalesce(F.col("text").cast("string"), empty).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("place", F.monotonically_increasing_id()))


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``
    for each conversation of ``order_turns``: missing turn numbers, turns by
    their first fault, neighbours whose roles don't follow one another, and
    the cheapest edits with their cost."""
    text = F.rtrim("text", F.lit(_SPACES))
    turns = ordered.select(
        "conv_id", "turn", "place", "role", F.sha2("text", 256).alias("digest"),
        F.when(text == "", 1).when(F.right(text, F.lit(1)).isin(".", "!", "?"), 0).otherwise(3).alias("fault"))
    originals = turns.groupBy(F.col("conv_id").alias("_conv_id"), F.col("role").alias("_role"), F.col("digest").alias("_digest")).agg(
        F.min("place").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("conv_id", "role", "digest")]
    initial = F.instr(F.lit(_INITIALS), F.left("role", F.lit(1)))
    code = F.when((F.col("role") != "") & (initial > 0), initial - 1).otherwise(3) * 4 + F.when(
        (F.col("fault") != 1) & (F.col("place") > F.col("original")), 2).otherwise(F.col("fault"))
    return (
        turns.join(originals, same, "left").select("conv_id", "turn", "place", code.alias("code"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "place")
        .mapInArrow(_plan, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                           "audit string"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple[str, str]]]]:
    """Per conversation its id and the ``(role, text)`` turns that its edits
    leave.  The edits come before the turns; only a batch is held at a time."""
    rows = itertools.chain.from_iterable(
        zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "audit"))) for batch in batches)

    def repaired(own: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        last = _NOTHING
        for letter in next(own)[3]:
            role, text = next(own)[1:3] if letter != "I" else ("", "")
            if letter == "K":
                last = _INITIALS.index(role[0]) + 1
            elif letter != "D":
                last = _NEXT[last]
                role = _NAMES[last]
            if letter != "D":
                yield role, text
    for conv_id, own in itertools.groupby(rows, operator.itemgetter(0)):
        yield conv_id, repaired(own)


def _edits_before_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    return ordered.select("conv_id", "place", "role", "text", F.lit(None).cast("string").alias("audit")).unionByName(
        plans.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    ).repartition("conv_id").sortWithinPartitions("conv_id", "place")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)``: the turns of all conversations after
    the cheapest edits, numbered from 0.

    Turns are blank without a character other than white space, duplicates if
    role and text occurred before, and cut off unless ``.``, ``!`` or ``?``
    ends them.  Blank ones and duplicates go.  Roles count by their first
    letter.  NULL roles and texts are empty; turns without ``conv_id`` are one
    conversation; one of which nothing can stay has no rows.  Other columns
    are ignored.  A task streams through one conversation at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, i, *turn) for conv_id, own in _apply(batches) for i, turn in enumerate(own))
        for some in itertools.batched(rows, 1000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*some), (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                ["conv_id", "turn", "role", "text"])
    ordered = order_turns(turns)
    return _edits_before_turns(ordered, plan_repairs(ordered)).mapInArrow(
        run, "conv_id long, turn long, role string, text string")


def repair_reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it is repaired: the
    columns of ``plan_repairs`` and ``repaired_sha256``, the digest of the
    repaired ``role:text`` turns joined by line feeds.

    ``conversations`` holds the ``conv_id`` of all that are to be reported;
    one without turns has zeros, no edits and the digest of an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in itertools.batched(_apply_digests(batches), 1000):
            ids, digests = zip(*some)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["id", "repaired_sha256"])
    ordered = order_turns(turns)
    plans = checkpointed(plan_repairs(ordered))
    digests = _edits_before_turns(ordered, plans).mapInArrow(run, "id long, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").cast("long").alias("asked")).distinct()
    found = ids.join(plans, F.col("asked").eqNullSafe(F.col("conv_id")), "left").join(
        digests, F.col("asked").eqNullSafe(F.col("id")), "left")
    return found.select(
        F.col("asked").alias("conv_id"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in plans.columns[1:-1]],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def _apply_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str]]:
    for conv_id, own in _apply(batches):
        digest, between = hashlib.sha256(), b""
        for role, text in own:
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        yield conv_id, digest.hexdigest()
