"""Tables kept as numbered Parquet snapshots, for upserts without a table
format.

Every change writes a complete new snapshot folder
``snap-<seq>-<batch>-<writer>``, or, for rows that are only added, an
``add-<seq>-<batch>-<writer>`` folder holding just the new rows; Spark's
``_SUCCESS`` marker commits either.  Readers take the newest committed
snapshot plus the committed additions after it, so a job that stops half
way leaves the previous state readable and a rerun starts from it; an
append costs the new rows only.  Nothing is
ever deleted or overwritten.  The batch number lets a stream skip a
micro-batch it has already applied; the writer name lets a job read back
what it wrote itself, after other jobs changed the table.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import job_dir

# Layout version of the table folders; a change of folder layout or of the
# meaning of stored rows moves tables to a new root instead of misreading
# what an older version wrote.
LAYOUT = "v2"

_SNAP = re.compile(r"^(snap|add)-(\d{10})-(-?\d+)-([a-z_]+)$")


def source_tag(source_dir: str) -> str:
    """Short stable name for a source folder, to keep tables of different
    sources apart inside one work folder."""
    # A remote path has nothing to do with the folder the program runs in.
    path = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    return hashlib.sha1(path.encode()).hexdigest()[:12]


class SnapshotTable:
    """A keyed table stored as committed Parquet snapshots under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, name: str, schema: str) -> "SnapshotTable":
        return cls(spark, job_dir(spark, "tables", LAYOUT, source_tag(source_dir), name), schema)

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), p, jvm

    def _snapshots(self) -> list[tuple[int, int, str, bool, str, str]]:
        """(seq, batch, folder, committed, writer, kind) of every folder."""
        fs, root, jvm = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            m = _SNAP.match(name)
            if m:
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
                out.append((int(m.group(2)), int(m.group(3)), name, done, m.group(4), m.group(1)))
        return sorted(out)

    def _committed(self, writer: str | None = None):
        done = [s for s in self._snapshots() if s[3] and (writer is None or s[4] == writer)]
        return done[-1] if done else None

    def _chain(self, writer: str | None = None) -> list[str]:
        """Folders making up the current state: the newest full snapshot (by
        ``writer`` if given) and, unless a writer is named, every committed
        addition after it."""
        done = [s for s in self._snapshots() if s[3]]
        full = [s for s in done if s[5] == "snap" and (writer is None or s[4] == writer)]
        base = full[-1] if full else None
        if writer is not None:
            return [base[2]] if base else []
        start = base[0] if base else -1
        return ([base[2]] if base else []) + [s[2] for s in done if s[5] == "add" and s[0] > start]

    def exists(self) -> bool:
        return bool(self._chain())

    def last_batch(self, writer: str | None = None) -> int | None:
        snap = self._committed(writer)
        return None if snap is None else snap[1]

    def current(self, writer: str | None = None) -> DataFrame:
        """The current rows, or the newest full snapshot ``writer`` made."""
        folders = self._chain(writer)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[os.path.join(self.path, f) for f in folders])

    def _write(self, df: DataFrame, kind: str, batch: int, writer: str) -> None:
        snaps = self._snapshots()
        seq = (snaps[-1][0] + 1) if snaps else 0
        target = os.path.join(self.path, f"{kind}-{seq:010d}-{batch}-{writer}")
        cols = self.spark.createDataFrame([], self.schema).columns
        df.select(*cols).write.mode("errorifexists").parquet(target)

    def commit(self, df: DataFrame, batch: int = -1, writer: str = "job") -> None:
        """Write ``df`` as the table's complete new state."""
        self._write(df, "snap", batch, writer)

    def append(self, df: DataFrame, batch: int = -1, writer: str = "job") -> None:
        """Add the rows of ``df`` to the table without rewriting it."""
        self._write(df, "add", batch, writer)


def upsert(current: DataFrame, updates: DataFrame, key: str, version: str) -> tuple[DataFrame, DataFrame]:
    """Merge ``updates`` into ``current`` by ``key``: an update replaces the
    stored row only when its ``version`` is greater; new keys are inserted.

    Returns ``(merged, applied)`` where ``applied`` holds the updates that
    changed the table.  Replaying the same updates applies nothing.
    """
    stored = current.select(F.col(key).alias("_key"), F.col(version).alias("_stored_version"))
    applied = (updates.join(stored, updates[key] == stored["_key"], "left")
               .where(F.col("_stored_version").isNull() | (F.col(version) > F.col("_stored_version")))
               .drop("_key", "_stored_version"))
    kept = current.join(applied.select(F.col(key).alias("_key")), current[key] == F.col("_key"), "left_anti")
    return kept.unionByName(applied.select(*current.columns)), applied
