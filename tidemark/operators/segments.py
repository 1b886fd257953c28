"""Time segments: split an ordered scan into pieces of bounded size.

Window functions partitioned by a low-cardinality key (a currency) put every
row of that key into one task.  A key that holds a third of all rows then
holds a third of the work in a single task.  The operators here cut the time
axis into segments at approximate quantiles of the timestamps, so each
``(key, segment)`` window partition holds at most about ``rows_per_segment``
rows whatever the key skew or time density, and then carry values across
segment borders through a small per-segment table.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default upper bound on rows in one (key, segment) window partition.
ROWS_PER_SEGMENT = 1_000_000
# Cap on segment count; quantile boundaries are a list of this many longs.
MAX_SEGMENTS = 20_000

SEG = "_seg"


def feed_rows(df: DataFrame) -> int:
    """Row count of a feed as read from storage; for Parquet files Spark
    answers it from the file footers without reading the data."""
    return df.count()


def ts_micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ column,
    computed without a time zone, so the order of the values is kept even
    when the session zone has daylight-saving gaps."""
    c = F.col(c) if isinstance(c, str) else c
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), c)  # decimal seconds with the fraction
    return (days * F.lit(86_400_000_000) + F.hour(c).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(c).cast("bigint") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("bigint"))


def _instant(micros: int) -> Column:
    """The TIMESTAMP_NTZ that :func:`ts_micros` turns into ``micros``, as a constant."""
    seconds = F.lit(decimal.Decimal(micros).scaleb(-6)).cast("decimal(18,6)")
    return (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).cast("timestamp_ntz")


def segment_boundaries(frames: Sequence[DataFrame], ts_col: str,
                       rows_per_segment: int = ROWS_PER_SEGMENT,
                       n_segments: int | None = None,
                       size_hint: int | None = None) -> list[int]:
    """Quantile boundaries (epoch microseconds) that split the union of the
    ``ts_col`` values of ``frames`` into segments of bounded size.

    The segment count is ``n_segments`` if given, else ``size_hint`` (an
    upper bound on the rows, such as the feeds' row counts) divided by
    ``rows_per_segment``, else a row count of the frames.  Returns an empty
    list when one segment suffices; otherwise one ``percentile_approx``
    aggregate returns ``n_segments - 1`` values.  No table data reaches the
    driver.
    """
    stamps = None
    for f in frames:
        part = f.select(F.col(ts_col).alias("_m")).where(F.col("_m").isNotNull())
        stamps = part if stamps is None else stamps.unionByName(part)
    if n_segments is None:
        total = size_hint if size_hint is not None else stamps.count()
        n_segments = max(1, math.ceil(total / max(1, rows_per_segment)))
    n_segments = min(int(n_segments), MAX_SEGMENTS)
    if n_segments <= 1:
        return []
    probs = [i / n_segments for i in range(1, n_segments)]
    accuracy = max(10_000, 20 * n_segments)
    row = (stamps.agg(F.percentile_approx("_m", probs, accuracy).alias("b"))
           .select(F.transform("b", ts_micros).alias("b")).first())
    if row is None or row["b"] is None:
        return []
    return sorted(set(int(b) for b in row["b"]))


# Up to this many boundaries the segment is a small comparison tree inside
# generated code; beyond it a binary search over the sorted boundaries.
TREE_BOUNDARIES = 64


def with_segment(df: DataFrame, ts_col: str, boundaries: list[int]) -> DataFrame:
    """Add ``_seg``: the number of boundaries at or before the row's timestamp
    (0 for a NULL timestamp)."""
    if not boundaries:
        return df.withColumn(SEG, F.lit(0))
    if len(boundaries) > TREE_BOUNDARIES:
        from pyspark.ml.feature import Bucketizer

        splits = [float("-inf")] + [float(b) for b in boundaries] + [float("inf")]
        staged = df.withColumn("_seg_m", F.coalesce(ts_micros(ts_col), F.lit(boundaries[0] - 1)).cast("double"))
        out = Bucketizer(splits=splits, inputCol="_seg_m", outputCol="_seg_d").transform(staged)
        return out.withColumn(SEG, F.col("_seg_d").cast("int")).drop("_seg_m", "_seg_d")

    def build(lo: int, hi: int) -> Column:
        # Segment index for values between boundaries[lo - 1] and boundaries[hi].
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(F.col(ts_col) >= _instant(boundaries[mid - 1]), build(mid, hi)).otherwise(build(lo, mid - 1))

    return df.withColumn(SEG, F.when(F.col(ts_col).isNull(), F.lit(0)).otherwise(build(0, len(boundaries))))


def segmented_fill(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str,
                   out: str, backward: bool = False, strict: bool = False,
                   last_segment: int = 0) -> DataFrame:
    """Carry the last (or, ``backward``, the next) non-null ``value`` along
    ``order`` within each ``by`` group.

    ``df`` must carry ``_seg``, from 0 to ``last_segment``.  Within a
    ``(by, _seg)`` partition a running window does the work; a value from an
    earlier (later) segment arrives through a table with one row per
    ``(by, _seg)``, made from the rows that have a value and no others.  ``strict`` excludes the
    current row.  Every window partition is bounded by the segment size.

    Backward fills run over the reversed order: Spark keeps a running value for
    frames that start at the first row, but goes through the whole rest of the
    partition again at every row for frames that end at the last one.
    """
    by = list(by)
    keys = by + [SEG]
    way = F.desc if backward else F.asc
    w = Window.partitionBy(*keys).orderBy(*[way(c) for c in order])
    frame = w.rowsBetween(Window.unboundedPreceding, -1 if strict else 0)
    filled = df.withColumn("_inseg", F.last(value, ignorenulls=True).over(frame))
    if not last_segment:
        return filled.withColumnRenamed("_inseg", out)

    rank = F.struct(*[F.col(c) for c in order])
    pick = F.min_by if backward else F.max_by
    closing = (df.where(F.col(value).isNotNull())
               .groupBy(*keys).agg(pick(F.col(value), rank).alias("_close")))
    # A closing value holds from the segment after its own to the next that has one.
    step = -1 if backward else 1
    end = F.coalesce(F.lead(SEG).over(Window.partitionBy(*by).orderBy(way(SEG))), F.lit(0 if backward else last_segment))
    carried = (closing.select(*by, F.col("_close").alias("_carry"), (F.col(SEG) + step).alias("_from"), end.alias("_to"))
               .where("_from >= _to" if backward else "_from <= _to")
               .select(*by, "_carry", F.explode(F.sequence("_from", "_to", F.lit(step))).alias(SEG)))
    return (filled.join(carried, keys, "left")
            .withColumn(out, F.coalesce("_inseg", "_carry"))
            .drop("_inseg", "_carry"))
