"""As-of joins: for each fact, the newest quote of its key at or before its time.

Spark has no as-of join.  A range join (``fact.ts >= quote.ts``) followed by a
top-1 forms every pair of a fact and an earlier quote, which is quadratic per
key.  Here the join is a sorted scan instead:

1. Facts are reduced to their distinct ``(key, ts)`` points, so a burst of
   facts at one instant becomes one row (map-side partial aggregation).
2. Points and quotes are unioned and ordered by ``(ts, quote id, kind)``; a
   running ``last(quote, ignorenulls)`` gives every point its quote.
3. The window is partitioned by ``(key, time segment)`` with segments cut at
   timestamp quantiles (:mod:`tidemark.operators.segments`), so a hot key is
   split across many tasks; quotes cross segment borders through a table with
   one row per segment.
4. Points join back to the facts on ``(key, ts)``, an equi-join that adaptive
   query execution can split when one point is very hot.

Quote choice: greatest ``ts``, then greatest id.  A NULL key or timestamp on
either side matches nothing.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpointed
from tidemark.operators.segments import (
    ROWS_PER_SEGMENT, SEG, segment_boundaries, segmented_fill, with_segment)

# Order value of an unbounded point: after every quote with the same ts.
AFTER_ALL = (1 << 63) - 1
# Children per node of the tree that finds earlier quotes by load time.
FANOUT = 128
# Quotes before the newest one that are tried before the tree is.
LOOK_BACK = 32


def _keys(n: int) -> list[str]:
    return [f"_k{i}" for i in range(n)]


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _scan(points: DataFrame, quotes: DataFrame, nk: int, boundaries: list[int]) -> DataFrame:
    """Give each point (keys, _qt, _qo, ...) the last quote value ``_val`` whose
    (keys) match and whose (_t, _o) is before (_qt, _qo).  Returns the points
    with ``_match``."""
    keys = _keys(nk)
    q = quotes.select(*keys, F.col("_t").alias("_qt"), F.col("_o").alias("_qo"),
                      F.lit(1).alias("_kind"), "_val")
    p = points.withColumn("_kind", F.lit(0))
    u = p.unionByName(q, allowMissingColumns=True)
    u = with_segment(u, "_qt", boundaries)
    filled = segmented_fill(u, keys, ["_qt", "_qo", "_kind"], "_val", "_match",
                            last_segment=len(boundaries))
    return filled.where(F.col("_kind") == 0).drop("_kind", "_val", SEG)


def asof_join(facts: DataFrame, quotes: DataFrame, fact_keys: Sequence[str],
              quote_keys: Sequence[str], select: Mapping[str, str],
              fact_ts: str = "ts", quote_ts: str = "ts", quote_id: str = "id",
              how: str = "left", rows_per_segment: int = ROWS_PER_SEGMENT,
              n_segments: int | None = None, size_hint: int | None = None,
              bounds: list[int] | None = None) -> DataFrame:
    """Attach to each fact the newest quote at or before it.

    ``select`` maps output column names to quote columns, e.g.
    ``{"er_id": "id", "rate": "rate"}``.  ``how`` is ``"left"`` (facts without
    a quote keep NULLs) or ``"inner"``.  One output row per input fact.
    ``size_hint`` bounds the rows of both inputs and sizes the time
    segments without counting them.  ``bounds`` gives the segments themselves
    (:func:`tidemark.sources.tables.feed_segments`), so that the inputs are not
    computed once more to find them.
    """
    nk = len(fact_keys)
    keys = _keys(nk)
    facts = facts.drop(*[c for c in select if c in facts.columns])
    payload = F.struct(F.lit(True).alias("_hit"),
                       *[F.col(src).alias(name) for name, src in select.items()])
    q = (quotes.where(_not_null(list(quote_keys) + [quote_ts, quote_id]))
         .select(*[F.col(c).alias(k) for c, k in zip(quote_keys, keys)],
                 F.col(quote_ts).alias("_t"), F.col(quote_id).alias("_o"),
                 payload.alias("_val")))
    # Only the greatest id among quotes tied on (key, ts) can ever be chosen.
    q = q.groupBy(*keys, "_t").agg(F.max_by("_val", "_o").alias("_val"),
                                   F.max("_o").alias("_o"))
    pts = (facts.where(_not_null(list(fact_keys) + [fact_ts]))
           .select(*[F.col(c).alias(k) for c, k in zip(fact_keys, keys)],
                   F.col(fact_ts).alias("_qt"))
           .distinct()
           .withColumn("_qo", F.lit(AFTER_ALL)))
    if bounds is None:
        bounds = segment_boundaries([q.select("_t"), pts.select(F.col("_qt").alias("_t"))], "_t",
                                    rows_per_segment, n_segments, size_hint)
    matched = _scan(pts, q, nk, bounds)
    if how != "left":
        matched = matched.where(F.col("_match._hit"))
    matched = matched.select(*keys, "_qt", *[F.col(f"_match.{name}").alias(name) for name in select])
    cond = [facts[c] == matched[k] for c, k in zip(fact_keys, keys)] + [facts[fact_ts] == matched["_qt"]]
    joined = facts.join(matched, cond, "left" if how == "left" else "inner")
    return joined.drop(*keys, "_qt")


def asof_join_visible(facts: DataFrame, quotes: DataFrame, fact_keys: Sequence[str],
                      quote_keys: Sequence[str], out: str = "er_id",
                      fact_ts: str = "ts", quote_ts: str = "ts", quote_id: str = "id",
                      fact_seen: str = "loaded_at", quote_seen: str = "loaded_at",
                      fanout: int = FANOUT, look_back: int = LOOK_BACK, rows_per_segment: int = ROWS_PER_SEGMENT,
                      n_segments: int | None = None, size_hint: int | None = None,
                      bounds: list[int] | None = None) -> DataFrame:
    """As-of join that only sees quotes already loaded when the fact was.

    A fact stamped on arrival could only use quotes whose ``quote_seen`` is at
    or before its ``fact_seen``.  Among those with the same key and
    ``ts <= fact ts`` it takes the greatest ts, then the greatest id, and
    writes that quote's id to ``out`` (NULL when none).  A quote delivered
    several times counts as seen when it first came.

    The sorted scan finds the plain as-of winner.  Where quotes are dense, many
    facts come before it, so it brings along those of the ``look_back`` quotes
    before it that were seen earlier than all after them: a fact only ever takes
    one of these, and they are few.  Facts that came before all of them look
    further back in a tree over the quotes of their key: every node knows when
    the first quote below each of its ``fanout`` children was seen, so however
    many quotes were late, a fact takes two joins per level and no quote is
    looked at one by one.
    """
    nk = len(fact_keys)
    keys = _keys(nk)
    q = (quotes.where(_not_null(list(quote_keys) + [quote_ts, quote_id, quote_seen]))
         .groupBy(*[F.col(c).alias(k) for c, k in zip(quote_keys, keys)],
                  F.col(quote_ts).alias("_t"), F.col(quote_id).alias("_o"))
         .agg(F.min(quote_seen).alias("_seen")))
    pts = (facts.where(_not_null(list(fact_keys) + [fact_ts, fact_seen]))
           .select(*[F.col(c).alias(k) for c, k in zip(fact_keys, keys)],
                   F.col(fact_ts).alias("_pt"), F.col(fact_seen).alias("_pseen"))
           .distinct())
    if bounds is None:
        bounds = segment_boundaries([q.select("_t"), pts.select(F.col("_pt").alias("_t"))], "_t",
                                    rows_per_segment, n_segments, size_hint)
    q = checkpointed(_numbered(q, keys, bounds, look_back))
    newest = _scan(pts.withColumn("_qt", F.col("_pt")).withColumn("_qo", F.lit(AFTER_ALL)),
                   q.withColumn("_val", F.struct((F.col("_pos") - F.col("_tried")).alias("_pos"), "_near")), nk, bounds)
    visible = F.filter("_match._near", lambda c: c["seen"] <= F.col("_pseen"))
    newest = checkpointed(newest.where(F.col("_match").isNotNull()).select(
        *keys, "_pt", "_pseen", "_match._pos", F.try_element_at(visible, F.lit(1))["id"].alias("id")))
    stamps = newest.where("id is not null").select(*keys, "_pt", "_pseen", F.col("id").alias(out))
    late = newest.where("id is null and _pos > 0").select(*keys, "_pt", "_pseen", "_pos")
    if not late.isEmpty():
        stamps = stamps.unionByName(_newest_seen_before(late, q, keys, fanout).withColumnRenamed("id", out))
    cond = ([facts[c] == stamps[k] for c, k in zip(fact_keys, keys)]
            + [facts[fact_ts] == stamps["_pt"], facts[fact_seen] == stamps["_pseen"]])
    return facts.join(stamps, cond, "left").drop(*keys, "_pt", "_pseen")


def _numbered(quotes: DataFrame, keys: Sequence[str], bounds: list[int], look_back: int) -> DataFrame:
    """Quotes with ``_pos``, their place 0, 1, 2, ... among those of their key
    by ``(_t, _o)``.  Segments are numbered on their own and then shifted by
    the number of quotes before them.

    ``_near`` holds the quote itself and those of the ``_tried`` quotes before
    it that were seen earlier than every later one up to it, newest first."""
    quotes = with_segment(quotes, "_t", bounds)
    order = Window.partitionBy(*keys, SEG).orderBy("_t", "_o")
    seen = F.struct(F.col("_seen").alias("seen"), F.col("_o").alias("id"))
    near = F.collect_list(seen).over(order.rowsBetween(-look_back, 0))
    earlier = F.aggregate(
        F.reverse("_near"), F.slice("_near", 1, 0),
        lambda kept, c: F.when(F.coalesce(c["seen"] < F.try_element_at(kept, F.lit(-1))["seen"], F.lit(True)),
                               F.concat(kept, F.array(c))).otherwise(kept))
    quotes = (quotes.withColumns({"_pos": (F.row_number().over(order) - 1).cast("bigint"), "_near": near})
              .withColumns({"_tried": F.size("_near") - 1, "_near": earlier}))
    if not bounds:
        return quotes.drop(SEG)
    before = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    shifts = (quotes.groupBy(*keys, SEG).agg(F.count(F.lit(1)).alias("_n"))
              .select(*keys, SEG, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")))
    return (quotes.join(shifts, [*keys, SEG])
            .withColumn("_pos", F.col("_pos") + F.col("_shift")).drop(SEG, "_shift"))


def _newest_seen_before(facts: DataFrame, quotes: DataFrame, keys: Sequence[str], fanout: int) -> DataFrame:
    """``id`` of the last quote before place ``_pos`` of its key that was seen
    by ``_pseen``; facts without one are left out.

    Node ``n`` of level ``l`` covers ``fanout ** (l + 1)`` places.  Going up,
    the places before ``_pos`` are the earlier siblings on its path to the
    root; the lowest level with a visible one holds the answer.  From there
    the way down always takes the last visible child."""
    highest = quotes.agg(F.max("_pos")).first()[0]
    levels = []
    below = quotes.select(*keys, "_pos", "_seen", F.col("_o").alias("id"))
    while not levels or highest > 0:
        highest //= fanout
        nodes = (below.groupBy(*keys, F.expr(f"_pos div {fanout}").alias("_node"))
                 .agg(F.array_sort(F.collect_list(F.struct(
                     (F.col("_pos") % fanout).alias("child"), F.col("_seen").alias("seen"), "id"))).alias("_children"))
                 .withColumn("_level", F.lit(len(levels))))
        levels.append(nodes)
        below = nodes.select(*keys, F.col("_node").alias("_pos"),
                             F.array_min(F.transform("_children", lambda c: c["seen"])).alias("_seen"),
                             F.lit(None).cast("bigint").alias("id"))
    tree = checkpointed(functools.reduce(DataFrame.unionByName, levels))

    def last_visible(rows: DataFrame, limit: Column) -> DataFrame:
        found = F.filter("_children", lambda c: (c["child"] < limit) & (c["seen"] <= F.col("_pseen")))
        return (rows.withColumn("_found", F.try_element_at(found, F.lit(-1))).where("_found is not null")
                .withColumn("_pos", F.col("_node") * fanout + F.col("_found.child")).withColumn("id", F.col("_found.id")))

    point = [*keys, "_pt", "_pseen"]
    size = F.element_at(F.array(*[F.lit(fanout ** i).cast("bigint") for i in range(len(levels) + 1)]), F.col("_level") + 1)
    up = facts.withColumn("_level", F.explode(F.array(*[F.lit(i) for i in range(len(levels))])))
    up = (up.withColumn("_child", F.floor(F.col("_pos") / size) % fanout)
          .withColumn("_node", F.floor(F.floor(F.col("_pos") / size) / fanout)).drop("_pos"))
    start = checkpointed(last_visible(up.join(tree, [*keys, "_node", "_level"]), F.col("_child"))
                         .groupBy(*point).agg(F.min(F.struct("_level", "_pos", "id")).alias("_best"))
                         .select(*point, "_best.*"))
    answers = start.where("_level = 0").select(*point, "id")
    for top in range(1, len(levels)):
        here = start.where(F.col("_level") == top).select(*point, F.col("_pos").alias("_node"))
        for level in range(top - 1, -1, -1):
            here = last_visible(here.join(tree.where(F.col("_level") == level), [*keys, "_node"]), F.lit(fanout)).select(
                *point, F.col("_pos").alias("_node"), "id")
        answers = answers.unionByName(here.select(*point, "id"))
    return answers


def latest_per_key(df: DataFrame, by: Sequence[str], rank: Sequence[Column | str],
                   keep: Sequence[str]) -> DataFrame:
    """One row per ``by``: the row with the greatest ``rank`` tuple.

    A single ``max(struct(rank..., keep...))`` aggregate, so a key holding a
    large share of rows is reduced map-side before any shuffle.  NULLs in a
    rank column rank lowest.
    """
    rank_cols = [F.col(r) if isinstance(r, str) else r for r in rank]
    packed = F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(rank_cols)],
                      *[F.col(k).alias(k) for k in keep])
    return (df.groupBy(*by).agg(F.max(packed).alias("_top"))
            .select(*by, *[F.col(f"_top.{k}").alias(k) for k in keep]))
