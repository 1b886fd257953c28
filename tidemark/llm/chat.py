"""Chat transcripts from event logs, formatted for training.

A log holds whole messages, streamed deltas, edits and regenerations.  Each
conversation's events are folded in sequence into its final messages, and
these are rendered between turn marks.  Marks inside texts are escaped, so the
output reads back exactly, and spans say which characters carry loss.
"""

from __future__ import annotations

import hashlib
import itertools
import operator
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Openings of the control strings that chat templates use.  An escaped one has
# a backslash after its first character, one more than it had before.
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
_OUTPUT_CHARS = 1 << 23


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def fold_events(events: Iterable[dict]) -> list[tuple[str, str]]:
    """Final ``(role, text)`` messages of one conversation's ordered events.

    ``message`` adds a message.  The other kinds change the latest message of
    their ``turn``: ``delta`` adds to its text, ``edit`` replaces the text, and
    ``regenerate`` also drops all messages after it.  Without such a message
    they add one.  Any other kind, or none, counts as ``message``."""
    messages: list[tuple[object, str, list[str]]] = []
    place: dict[object, int] = {}
    for event in events:
        kind, turn, text = event["kind"], event["turn"], event["text"] or ""
        at = place.get(turn) if kind in ("delta", "edit", "regenerate") else None
        if at is None:
            place[turn] = len(messages)
            messages.append((turn, event["role"] or "", [text]))
        elif kind == "delta":
            messages[at][2].append(text)
        else:
            messages[at][2][:] = [text]
            if kind == "regenerate" and at + 1 < len(messages):
                del messages[at + 1:]
                place = {m[0]: i for i, m in enumerate(messages)}
    return [(role, "".join(parts)) for _, role, parts in messages]


def render(messages: list[tuple[str, str]], trained_role: str) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation and the spans of its texts that carry loss."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head, body = f"<|turn|>{escape(role)}<|text|>", escape(text)
        if role == trained_role:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, "<|end|>"]
        at += len(head) + len(body) + len("<|end|>")
    return "".join(parts), spans


def read_messages(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` messages that ``render`` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss)``, one row per conversation of
    ``events(conv_id, seq, turn, kind, role, text)``.

    ``loss`` lists the ``start`` and ``end`` (exclusive, in code points) of
    the texts of ``trained_role``.  Events go by ``seq``, NULL first; ties go
    by turn, kind, role and text, and repeated events count each time.  A NULL
    role or text is empty.  Events without ``conv_id`` are one conversation.
    Other columns are ignored.  A task holds one conversation at a time.
    """
    columns = ["conv_id", "seq", "turn", "kind", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), spans))], ["conv_id", "formatted", "loss"])
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        events = itertools.chain.from_iterable(b.to_pylist() for b in batches)
        for conv_id, own in itertools.groupby(events, operator.itemgetter("conv_id")):
            rows.append((conv_id, *render(fold_events(own), trained_role)))
            size += len(rows[-1][1])
            if size > _OUTPUT_CHARS:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()
    return (
        events.select(F.col("conv_id").cast("long"), *columns[1:])
        .repartition("conv_id").sortWithinPartitions(*columns)
        .mapInArrow(run, "conv_id long, formatted string, loss array<struct<start: bigint, end: bigint>>"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_conversations`` holds, read back from it:
    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars)``.  Digests cover role and text of each turn, a line feed
    after each, and all text that carries loss, as it was before escaping."""
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(texts: pd.Series, losses: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, losses):
            messages = read_messages(text)
            trained = "".join(unescape(text[s["start"]: s["end"]]) for s in spans)
            turns = "".join(f"{role}\n{body}\n" for role, body in messages)
            rows.append((len(messages), hashlib.sha256(turns.encode()).hexdigest(), len(trained),
                         hashlib.sha256(trained.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
    return formatted.select("conv_id", digest("formatted", "loss").alias("d")).select("conv_id", "d.*")
