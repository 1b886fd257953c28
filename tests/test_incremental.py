"""Loads, streams and generators: replays and restarts change nothing,
corrections replace older versions, generated rows obey their laws."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir, rows_of
from tidemark.plans import generate, loads, spend
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import feeds, jobs

LATER = dt.datetime(2018, 4, 2)


def test_loads_rerun_leave_same_rows(spark):
    folder = data_dir("sf0.001")
    first = rows_of(loads.load_transactions_stamped(spark, folder))
    again = rows_of(loads.load_transactions_stamped(spark, folder))
    assert first == again


def test_nest_streams_match_batch(spark):
    folder = data_dir("sf0.001")
    from tidemark.plans import nesting
    from brute_nest import loads as jl

    def norm(rows, key):
        return {tuple(r[k] for k in key): tuple(jl(v) if isinstance(v, str) and v[:1] in "{[" else v
                                               for v in r) for r in rows}

    assert norm(jobs.nest_uploads_stream(spark, folder).collect(), ["upload_id"]) == \
        norm(nesting.nest_uploads(spark, folder).collect(), ["upload_id"])
    assert norm(jobs.nest_record_lines_stream(spark, folder).collect(), ["file_id", "top_key"]) == \
        norm(nesting.nest_record_lines(spark, folder).collect(), ["file_id", "top_key"])


def test_running_totals_end_at_stored_stamps(spark):
    folder = data_dir("sf0.001")
    last = {}
    for r in spend.spend_running_totals_by_load_day(spark, folder).collect():
        last[r["user_id"]] = r
    final = {u: r["total_spent_gbp"] for u, r in last.items() if r["facts"] > 0}
    stored = {r["user_id"]: r["total_spent_gbp"] for r in spend.spend_stored_stamps(spark, folder).collect()}
    assert final == stored


def test_line_stream_over_several_micro_batches(spark, monkeypatch):
    import os
    import tempfile

    from brute_nest import loads as jl
    from tidemark.plans import nesting

    t0 = dt.datetime(2018, 4, 1)
    rec = '{{"currency": "{c}", "country": "FR", "city": "{t}", "amount": {a}}}'
    early = [(i, 1, i, "a.jsonl", rec.format(c="EUR", t="Paris", a=i), t0 + dt.timedelta(seconds=i))
             for i in range(1, 4)]
    late_1 = [(10 + i, 2, i, "b.jsonl", rec.format(c="GBP", t="Lyon", a=i), t0 + dt.timedelta(hours=2, seconds=i))
              for i in range(1, 3)]
    late_2 = [(20 + i, 2, i + 2, "b.jsonl", rec.format(c="GBP", t="Nice", a=i), t0 + dt.timedelta(hours=2, minutes=1))
              for i in range(1, 3)]
    folder = tempfile.mkdtemp(prefix="tidemark-lines-")
    target = os.path.join(folder, "record_lines.parquet")
    # Two part files, each larger than a micro-batch may be, so the stream reads them as two.
    monkeypatch.setattr(feeds, "BATCH_BYTES", 1)
    spark.createDataFrame(early + late_1, SCHEMAS["record_lines"]).coalesce(1).write.parquet(target)
    spark.createDataFrame(late_2, SCHEMAS["record_lines"]).coalesce(1).write.mode("append").parquet(target)
    streamed = jobs.nest_record_lines_stream(spark, folder).collect()
    batch = nesting.nest_record_lines(spark, folder).collect()

    def norm(rows):
        return {(r["file_id"], r["top_key"]): (r["status"], None if r["subtree"] is None else jl(r["subtree"]))
                for r in rows}

    assert norm(streamed) == norm(batch)
    assert norm(batch)[(2, "GBP")][1] == {"FR": {"Lyon": [{"amount": 1}, {"amount": 2}],
                                                 "Nice": [{"amount": 1}, {"amount": 2}]}}

    # A line that lands later belongs to its file all the same.
    late_3 = [(30, 1, 4, "a.jsonl", rec.format(c="EUR", t="Nice", a=9), t0 + dt.timedelta(days=1))]
    spark.createDataFrame(late_3, SCHEMAS["record_lines"]).coalesce(1).write.mode("append").parquet(target)
    again = jobs.nest_record_lines_stream(spark, folder).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, nesting.nest_record_lines(spark, folder).collect()))
    assert any("Nice" in r.subtree for r in again if r.file_id == 1)
