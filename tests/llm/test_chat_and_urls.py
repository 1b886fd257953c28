"""Chat formatting and dated URL lists on small inputs made up for the test."""

from __future__ import annotations

import datetime as dt

from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm.chat import conversation_digests, escape, format_conversations, read_messages, render, unescape
from tidemark.llm.url_filter import filter_urls

EVENTS = "conv_id long, seq long, turn long, kind string, role string, text string, formatted int"


@given(st.text(r"<[\|/sINST]>", max_size=30))
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text and not {"<|", "</s>", "[INST]"} & {escape(text)[i: i + n] for i in range(30) for n in (2, 4, 6)}
    messages = [("user", text), (text, "x"), ("assistant", text)]
    formatted, (span,) = render(messages, "assistant")
    assert read_messages(formatted) == messages and unescape(formatted[span["start"]: span["end"]]) == text


def test_events_fold_into_final_messages(spark):
    rows = [
        (1, 3, 1, "delta", None, "lo"), (1, 1, 0, "message", "user", "hi"), (1, 2, 1, "message", "assistant", "hel"),
        (1, 4, 2, "message", "user", "more"), (1, 5, 1, "regenerate", None, "good "), (1, 6, 1, "delta", None, "day"),
        (1, 7, 0, "edit", None, "hello"), (1, 8, 2, "delta", "user", "</s> a\nb"),
        (2, 1, None, None, None, None), (None, 1, 0, "message", "user", "x"), (None, 1, 0, "message", "user", "x")]
    events = spark.createDataFrame([(*r, 0) for r in rows], EVENTS)
    formatted = format_conversations(events)
    got = {r.conv_id: read_messages(r.formatted) for r in formatted.collect()}
    assert got == {1: [("user", "hello"), ("assistant", "good day"), ("user", "</s> a\nb")],
                   2: [("", "")], None: [("user", "x"), ("user", "x")]}
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars, digests[2].loss_chars) == (3, 8, 0)
    assert format_conversations(events.limit(0)).count() == 0


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda n: dt.date(2024, 1, n)
    changes = spark.createDataFrame([
        ("Bad.example", day(5), True), ("bad.example", day(10), False), ("bad.example", day(20), None),
        ("site.example/ads", day(1), True), ("example", None, True), (None, day(1), True),
        ("both.example", day(3), True), ("both.example", day(3), False)], "entry string, changed_on date, listed boolean")
    cases = [
        ("http://bad.example/x", 4, None), ("http://bad.example/x", 5, "bad.example"), ("http://u:p@a.BAD.example.:80", 9, "bad.example"),
        ("http://bad.example/x", 10, None), ("http://bad.example/x", 25, "bad.example"), ("http://notbad.example", 6, None),
        ("https://site.example/ads/?q=1#t", 2, "site.example/ads"), ("https://site.example/", 2, None),
        ("https://both.example", 3, "both.example"), ("", 6, None), (None, 6, None), ("no url", 6, None),
        ("http://bad.example/x", None, None), ("http://" + "a." * 5000 + "bad.example", 6, "bad.example"), ("http://bad.example/x", 5, "bad.example")]
    captures = spark.createDataFrame(
        [(i, u, day(d) if d else None, 1) for i, (u, d, _) in enumerate(cases)], "id int, url string, fetched_at date, entry int")
    got = {r.id: r for r in filter_urls(captures, changes).collect()}
    assert [got[i].matched_entry for i in range(len(cases))] == [want for *_, want in cases]
    assert all(r.blocked == (r.matched_entry is not None) and r.entry == 1 for r in got.values())
    assert filter_urls(captures, changes.limit(0)).where("blocked").count() == 0
    assert filter_urls(captures.limit(0), changes).count() == 0
