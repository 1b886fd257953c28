"""Dense, gap-free ids over a large ordered table without a global window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here Spark deals the rows into ranges of the ordering columns by a sample of
them, so the ranges are even whatever the values.  Each range is numbered on
its own; one total per range, as many as there are partitions, gives the rest.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpointed


def prefix_offsets(df: DataFrame, order: Sequence[str | Column], count: str, out: str = "offset") -> DataFrame:
    """Add ``out``: the sum of ``count`` over all rows that come earlier by
    ``order``, which no two rows may share."""
    ranges = checkpointed(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    totals = sorted(ranges.groupBy("_range").agg(F.sum(count)).collect())  # a row per partition
    before = itertools.accumulate((total for _, total in totals), initial=0)
    starts = df.sparkSession.createDataFrame(
        [(number, start) for (number, _), start in zip(totals, before)], "_range int, _start long")
    within = F.sum(count).over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return (ranges.withColumn("_within", F.coalesce(within, F.lit(0)))
            .join(F.broadcast(starts), "_range")
            .withColumn(out, (F.col("_start") + F.col("_within")).cast("bigint"))
            .drop("_range", "_within", "_start"))


def numbered(df: DataFrame, order: Sequence[Column], out: str = "id") -> DataFrame:
    """``df`` with ids 1, 2, 3, ... by ``order``, which must use all columns.
    Equal rows take neighbouring ids; they are counted first and spread out
    again last, so many of them are no burden to one range."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    first = prefix_offsets(counted, order, "_rows", "_before")
    ids = F.explode(F.sequence(F.col("_before") + 1, F.col("_before") + F.col("_rows")))
    return first.select(ids.alias(out), *df.columns)
