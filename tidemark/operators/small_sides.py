"""Join sides whose size is measured before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 10 MB of narrow rows.
BROADCAST_ROWS = 100_000


def broadcast_if_small(side: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``side``, to be broadcast if it has at most ``most_rows`` rows.

    No more than one row above that is fetched to find out.  A small side is
    computed only for this; the other side of the join is then not shuffled.  A
    larger one is returned as it was, and Spark joins it by shuffling.
    """
    rows = side.limit(most_rows + 1).toArrow()
    if rows.num_rows > most_rows:
        return side
    return F.broadcast(side.sparkSession.createDataFrame(rows, side.schema))
