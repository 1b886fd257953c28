"""Reading the feeds as streams and running a stream to the end of what is
available.

Each stream job is ``readStream`` of a feed's Parquet files, a
``foreachBatch`` handler that applies the micro-batch to snapshot tables,
and a checkpoint in the shared work folder.  Handlers commit every table
with the micro-batch id, and skip a table whose last commit already carries
that id, so a micro-batch replayed after a failure changes nothing and a
restarted query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.snapshots import SnapshotTable
from tidemark.sources.tables import SCHEMAS


# Files read by one micro-batch.  Handlers look up what they stored before and
# read the other feed whole, so a batch per file would repeat that work for each.
BATCH_BYTES = 4 << 30


def feed_stream(spark: SparkSession, source_dir: str, name: str,
                batch_bytes: int | None = None) -> DataFrame:
    """The feed ``name`` under ``source_dir`` as a streaming DataFrame with
    its declared schema; new files of the feed are picked up as they land, as
    many at a time as fit in ``batch_bytes`` (at least one).

    The feed is either a folder ``<name>.parquet`` of part files or single
    ``<name>*.parquet`` files directly in ``source_dir``.
    """
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("maxBytesPerTrigger", batch_bytes or BATCH_BYTES))
    folder = f"{source_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(source_dir)


def stream_checkpoint(table: SnapshotTable, job: str) -> str:
    """Checkpoint folder of a stream, kept inside the folder of the state
    table it maintains: the two only ever exist together, so a stream never
    resumes past input whose effects its table does not hold."""
    return f"{table.path.rstrip('/')}/_stream-{job}"


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str) -> None:
    """Process everything available now, one micro-batch at a time, then stop.
    A later run resumes from ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
