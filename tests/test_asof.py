"""The as-of join against a brute-force statement of its rule, on random
small inputs with ties, NULLs and hot keys, with and without time segments."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.asof import asof_join, asof_join_visible, latest_per_key
from tidemark.operators.ids import prefix_offsets

BASE = dt.datetime(2018, 4, 1)


def make_rows(seed: int, n_quotes: int = 60, n_facts: int = 150, unit: str = "minutes"):
    rnd = random.Random(seed)
    keys = ["A", "A", "A", "B", "C", None]  # A is hot; NULL keys match nothing
    quotes = []
    for i in range(1, n_quotes + 1):
        t = None if rnd.random() < 0.05 else BASE + dt.timedelta(**{unit: rnd.randint(0, 40 * (60 if unit == "seconds" else 1))})
        seen = BASE + dt.timedelta(minutes=rnd.randint(0, 80))
        quotes.append((i, rnd.choice(keys), t, seen))
    facts = []
    for j in range(1, n_facts + 1):
        t = None if rnd.random() < 0.05 else BASE + dt.timedelta(**{unit: rnd.randint(-5, 45 * (60 if unit == "seconds" else 1))})
        seen = BASE + dt.timedelta(minutes=rnd.randint(0, 80))
        facts.append((j, rnd.choice(keys), t, seen))
    return quotes, facts


def brute(quotes, facts, visible=False):
    out = {}
    for j, k, t, seen in facts:
        best = None
        for i, qk, qt, qseen in quotes:
            if k is None or t is None or qk is None or qt is None or qk != k or qt > t:
                continue
            if visible and qseen > seen:
                continue
            if best is None or (qt, i) > best[0]:
                best = ((qt, i), i)
        out[j] = None if best is None else best[1]
    return out


SCHEMA_Q = "id BIGINT, k STRING, ts TIMESTAMP_NTZ, seen TIMESTAMP_NTZ"
SCHEMA_F = "fid BIGINT, k STRING, ts TIMESTAMP_NTZ, seen TIMESTAMP_NTZ"


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("n_segments", [None, 7])
def test_asof_matches_brute_force(spark, seed, n_segments):
    quotes, facts = make_rows(seed)
    q = spark.createDataFrame(quotes, SCHEMA_Q)
    f = spark.createDataFrame(facts, SCHEMA_F)
    got = asof_join(f, q, ["k"], ["k"], {"qid": "id"}, n_segments=n_segments)
    assert got.count() == len(facts)
    assert {r["fid"]: r["qid"] for r in got.collect()} == brute(quotes, facts)


@pytest.mark.parametrize("seed", [4, 5])
def test_inner_asof_drops_unmatched(spark, seed):
    quotes, facts = make_rows(seed)
    q = spark.createDataFrame(quotes, SCHEMA_Q)
    f = spark.createDataFrame(facts, SCHEMA_F)
    got = {r["fid"]: r["qid"] for r in asof_join(f, q, ["k"], ["k"], {"qid": "id"}, how="inner").collect()}
    assert got == {k: v for k, v in brute(quotes, facts).items() if v is not None}


@pytest.mark.parametrize("seed,fanout,n_segments", [(6, 128, None), (7, 2, None), (8, 3, 5)])
def test_visible_asof_matches_brute_force(spark, seed, fanout, n_segments):
    quotes, facts = make_rows(seed)
    q = spark.createDataFrame(quotes, SCHEMA_Q)
    f = spark.createDataFrame(facts, SCHEMA_F)
    got = asof_join_visible(f, q, ["k"], ["k"], out="qid", fact_seen="seen", quote_seen="seen",
                            fanout=fanout, n_segments=n_segments)
    assert got.count() == len(facts)
    assert {r["fid"]: r["qid"] for r in got.collect()} == brute(quotes, facts, visible=True)


@pytest.mark.parametrize("look_back,n_segments", [(0, None), (3, None), (3, 6)])
def test_look_back_hands_over_to_the_tree(spark, look_back, n_segments):
    quotes, facts = make_rows(10)
    got = asof_join_visible(spark.createDataFrame(facts, SCHEMA_F), spark.createDataFrame(quotes, SCHEMA_Q), ["k"], ["k"],
                            out="qid", fact_seen="seen", quote_seen="seen", fanout=4, look_back=look_back,
                            n_segments=n_segments)
    assert {r["fid"]: r["qid"] for r in got.collect()} == brute(quotes, facts, visible=True)


@pytest.mark.parametrize("replays", [1, 4, 9])
def test_replayed_quote_counts_from_its_first_delivery(spark, replays):
    day = dt.timedelta(days=1)
    quotes = [(5, "A", BASE, BASE)] + [(5, "A", BASE, BASE + day * (i + 2)) for i in range(replays)]
    f = spark.createDataFrame([(1, "A", BASE + day, BASE + day), (2, "A", BASE, BASE - day)], SCHEMA_F)
    got = asof_join_visible(f, spark.createDataFrame(quotes, SCHEMA_Q), ["k"], ["k"], out="qid", fact_seen="seen",
                            quote_seen="seen")
    assert {r["fid"]: r["qid"] for r in got.collect()} == {1: 5, 2: None}


def test_many_late_quotes_before_a_fact(spark):
    minute = dt.timedelta(minutes=1)
    late = [(i, "A", BASE + i * minute, BASE + 9000 * minute) for i in range(2, 3000)]
    quotes = [(1, "A", BASE, BASE)] + late + [(3000, "A", BASE + 3000 * minute, BASE + 3000 * minute)]
    f = spark.createDataFrame([(1, "A", BASE + 2999 * minute, BASE + 2999 * minute),
                               (2, "A", BASE + 5000 * minute, BASE + 5000 * minute),
                               (3, "A", BASE + 2500 * minute, BASE + 9000 * minute)], SCHEMA_F)
    got = asof_join_visible(f, spark.createDataFrame(quotes, SCHEMA_Q), ["k"], ["k"], out="qid", fact_seen="seen",
                            quote_seen="seen", fanout=8)
    assert {r["fid"]: r["qid"] for r in got.collect()} == {1: 1, 2: 3000, 3: 2500}


def test_latest_per_key_ranks_null_lowest(spark):
    rows = [(1, "A", None, None), (2, "A", BASE, None), (3, "B", None, None)]
    df = spark.createDataFrame(rows, SCHEMA_Q)
    got = {r["k"]: r["id"] for r in latest_per_key(df, ["k"], [F.col("ts").isNotNull(), "ts", "id"], ["id"]).collect()}
    assert got == {"A": 2, "B": 3}


def test_prefix_offsets_are_dense(spark):
    rows = [(i ** 5 * 7 + (i % 3), (i * 13) % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "k BIGINT, n BIGINT")
    got = {r["k"]: r["offset"] for r in prefix_offsets(df, ["k"], "n").collect()}
    running = 0
    for k, n in sorted(rows):
        assert got[k] == running
        running += n


def test_segment_index_forms_agree(spark):
    from tidemark.operators import segments

    rows = [(BASE + dt.timedelta(seconds=7 * i),) for i in range(400)] + [(None,)]
    df = spark.createDataFrame(rows, "ts TIMESTAMP_NTZ")
    bounds = sorted({int((BASE + dt.timedelta(seconds=10 * i)).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)
                     for i in range(1, 200)})
    tree = segments.with_segment(df, "ts", bounds[:60]).collect()
    searched = segments.with_segment(df, "ts", bounds).collect()
    for (t, seg_small), (_, seg_big) in zip(sorted(tree, key=str), sorted(searched, key=str)):
        if t is None:
            assert seg_small == 0
            continue
        m = int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)
        assert seg_small == sum(b <= m for b in bounds[:60])
        assert seg_big == sum(b <= m for b in bounds)


@pytest.mark.parametrize("n_segments", [150])
def test_asof_with_many_segments(spark, n_segments):
    from tidemark.operators import segments

    quotes, facts = make_rows(11, n_quotes=300, n_facts=400, unit="seconds")
    q = spark.createDataFrame(quotes, SCHEMA_Q)
    f = spark.createDataFrame(facts, SCHEMA_F)
    bounds = segments.segment_boundaries([q.select("ts"), f.select("ts")], "ts", n_segments=n_segments)
    assert len(bounds) > segments.TREE_BOUNDARIES
    got = asof_join(f, q, ["k"], ["k"], {"qid": "id"}, n_segments=n_segments)
    assert {r["fid"]: r["qid"] for r in got.collect()} == brute(quotes, facts)


def test_asof_ignores_session_time_zone_gaps(spark):
    # Wall-clock rows around the 2018-03-11 spring-forward hour of New York.
    day = dt.datetime(2018, 3, 11)
    times = [day + dt.timedelta(minutes=m) for m in range(100, 240, 7)]
    quotes = [(i, "A", t, day) for i, t in enumerate(times[::2], start=1)]
    facts = [(j, "A", t + dt.timedelta(seconds=30), day) for j, t in enumerate(times, start=1)]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        q = spark.createDataFrame(quotes, SCHEMA_Q)
        f = spark.createDataFrame(facts, SCHEMA_F)
        for n in (None, 6):
            got = asof_join(f, q, ["k"], ["k"], {"qid": "id"}, n_segments=n)
            assert {r["fid"]: r["qid"] for r in got.collect()} == brute(quotes, facts)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("join", ["plain", "visible"])
def test_given_segments_spare_a_pass_over_the_facts(spark, join):
    from tidemark.operators import segments

    quotes, facts = make_rows(12)
    read = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            read.add(1)
            yield row

    f = spark.createDataFrame(spark.sparkContext.parallelize(facts, 2).mapPartitions(counted), SCHEMA_F)
    q = spark.createDataFrame(quotes, SCHEMA_Q)
    bounds = segments.segment_boundaries([q.select("ts")], "ts", n_segments=4)
    if join == "plain":
        got = asof_join(f, q, ["k"], ["k"], {"qid": "id"}, bounds=bounds)
    else:
        got = asof_join_visible(f, q, ["k"], ["k"], out="qid", fact_seen="seen", quote_seen="seen", bounds=bounds)
    assert {r["fid"]: r["qid"] for r in got.collect()} == brute(quotes, facts, visible=join == "visible")
    # Once for the distinct points, once to give them their quotes.
    assert read.value <= 2 * len(facts)
