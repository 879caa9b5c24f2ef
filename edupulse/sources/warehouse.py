"""Warehouse storage: partitioned Parquet tables, versioned tables and keyed logs.

All paths live under one root folder on a filesystem every executor can
reach (the cluster's checkpoint folder by default, see :func:`work_root`).

* Layer tables are partitioned by ``dt`` and ``dn`` (snapshots by ``dn``, the
  member history by ranges of members); a run replaces the days it runs, whole,
  so re-running a day is idempotent. Each write goes to a folder of its own,
  ``run=<id>``, in one pass. Then a new list of contents, ``_contents/<n>``,
  names the folders that make up the table from now on. So a failed write
  changes nothing, and readers see all of a write or nothing of it. One run at
  a time may write a table.
* Keyed logs hold streaming results: each micro-batch appends the absolute
  values of the keys it changed under ``span=<n>/batch=<id>``, replacing that
  batch on a replay; readers take the latest row per key, from the last
  summary on. Nothing reads the older spans of a table with keys then.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder); else the warehouse folder."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (named or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


# Micro-batches of a keyed log that lie together; a reader never opens more than these and one summary.
SPAN = 1000
# Folder name of the partition for null.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Contents of a table refreshed on every batch that stay for readers which have just begun.
KEPT = 2
# Tasks that may write one partition of a table whose rows are dealt out further.
SHARES = 32


class Warehouse:
    """Tables of one warehouse under ``root``: ``<root>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Files and folders that this object wrote for each refreshed table, oldest first.
        self._refreshed: dict[str, list[tuple[str, str]]] = {}
        self._versions: dict[str, list[str]] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # Partitioned layer tables -------------------------------------------
    def _contents(self, table: str) -> tuple[int, list[str], T.StructType | None]:
        """Number of the latest list of contents, the folders it names and the table's layout."""
        lists = f"{self.path(table)}/_contents"
        last = max((int(n) for n in list_children(self.spark, lists) if n.isdigit()), default=0)
        if not last:
            return 0, [], None
        fs, p = _fs(self.spark, f"{lists}/{last}")
        stream = fs.open(p)
        try:
            found = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return last, found["folders"], T.StructType.fromJson(found["schema"])

    def _write(self, df: DataFrame, table: str, partition_by: tuple[str, ...], kept, dealt_by: tuple[str, ...] = (), arranged: bool = False) -> tuple[str, str]:
        """Write ``df`` in one pass; the table is then made up of it and the folders that ``kept`` chooses.

        Rows of one partition that come from one task are written by one task, too, unless
        the columns ``dealt_by`` deal them out to ``SHARES``. Rows already ``arranged`` by
        partition are written by the tasks that make them.
        """
        run = f"run={uuid.uuid4().hex}"
        rows = df.hint("rebalance", *partition_by) if partition_by and not arranged else df
        if dealt_by:
            share = F.pmod(F.xxhash64(*dealt_by), F.lit(SHARES))
            rows = df.withColumn("_share", share).hint("rebalance", *partition_by, "_share").drop("_share")
        rows.write.option("compression", "snappy").partitionBy(*partition_by).parquet(f"{self.path(table)}/{run}")
        new = [f"{run}/{c}" for c in list_children(self.spark, f"{self.path(table)}/{run}") if "=" in c] if partition_by else [run]
        last, folders, _ = self._contents(table)
        text = json.dumps({"folders": [f for f in folders if kept(f)] + new, "schema": df.schema.jsonValue()})
        fs, draft = _fs(self.spark, f"{self.path(table)}/_contents/draft-{uuid.uuid4().hex}")
        stream = fs.create(draft)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        contents = f"{self.path(table)}/_contents/{last + 1}"
        if not fs.rename(draft, _fs(self.spark, contents)[1]):
            raise OSError(f"another run has written {table}")
        return f"{self.path(table)}/{run}", contents

    def replace_parts(self, df: DataFrame, table: str, partition_by: tuple[str, ...], values: list | None = None, dealt_by: tuple[str, ...] = (), arranged: bool = False) -> None:
        """Replace the partitions that hold one of ``values`` in the first partition column, or the whole table without them.

        ``df`` holds rows of these partitions only. What they held before is gone, also
        where no row is new; the files of the others stay as they are.
        """
        gone = None if values is None else {f"{partition_by[0]}={NO_VALUE if v is None else v}" for v in values}
        self._write(df, table, tuple(partition_by), lambda folder: gone is not None and folder.split("/")[1] not in gone, dealt_by, arranged)

    def replace_days(self, df: DataFrame, table: str, days: list[str] | None, partition_by=("dt", "dn"), dealt_by: tuple[str, ...] = (), arranged: bool = False) -> None:
        """Replace whole days of a table, and the rows that name no day, which belong to every run; everything without days.

        ``dt`` must come first in ``partition_by`` where days are given. Where days are much larger
        than what they are made from, ``dealt_by`` names columns that deal a day's rows out to more tasks.
        Rows that come ``arranged`` by day are not shuffled again.
        """
        if days is None:
            self.replace_parts(df, table, partition_by, dealt_by=dealt_by, arranged=arranged)
        else:
            self.replace_parts(df.where(F.col("dt").isin(days) | F.col("dt").isNull()), table, partition_by, [*days, None], dealt_by, arranged)

    def append(self, df: DataFrame, table: str, partition_by=("dt", "dn")) -> None:
        """Add rows to the partitions they name (incremental loads)."""
        self._write(df, table, tuple(partition_by), lambda folder: True)

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table with the layout it was written with, or ``schema``, which a table not yet written needs."""
        _, folders, written = self._contents(table)
        schema = schema or written
        if schema is None:
            raise ValueError(f"{self.path(table)} has not been written")
        if not folders:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path(table)}/{f}" for f in folders]
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*paths).select(*schema.names)

    def replaced_folders(self, table: str) -> list[str]:
        """Folders of earlier writes that the table no longer reads. They are kept; whoever runs the warehouse may delete them."""
        runs = {f.split("/")[0] for f in self._contents(table)[1]}
        return [f"{self.path(table)}/{r}" for r in list_children(self.spark, self.path(table)) if r.startswith("run=") and r not in runs]

    def overwrite_whole(self, df: DataFrame, table: str) -> None:
        """Replace a small table whole (results refreshed on every batch).

        Of the contents that this object wrote before, the latest ``KEPT`` stay for readers and older ones are deleted.
        """
        written = self._refreshed.setdefault(table, [])
        written.append(self._write(df, table, (), lambda folder: False))
        while len(written) > KEPT:
            for path in written.pop(0):
                fs, p = _fs(self.spark, path)
                fs.delete(p, True)

    def replace_text(self, lines: DataFrame, table: str, days: list[str] | None) -> None:
        """Replace days of a text copy, in plain folders ``dt=<day>/dn=<site>`` for loaders outside of Spark."""
        parts = [(lines, self.path(table), ("dt", "dn"))]
        if days is not None:
            folders = [(F.col("dt") == day, f"dt={day}") for day in days] + [(F.col("dt").isNull(), f"dt={NO_VALUE}")]
            parts = [(lines.where(own).drop("dt"), f"{self.path(table)}/{folder}", ("dn",)) for own, folder in folders]
        for rows, path, columns in parts:
            rows.hint("rebalance", *columns).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*columns).text(path)

    # Whole tables by micro-batch --------------------------------------------
    def write_version(self, df: DataFrame, table: str, batch_id: int) -> None:
        """A table's whole content as of a micro-batch (``batch=<id>``), replaced if the batch is replayed.

        Of the versions that this object wrote before, the latest ``KEPT`` stay and older ones are deleted.
        """
        path = f"{self.path(table)}/batch={int(batch_id)}"
        df.write.mode("overwrite").option("compression", "snappy").parquet(path)
        written = self._versions.setdefault(table, [])
        written[:] = [p for p in written if p != path] + [path]
        while len(written) > KEPT:
            fs, p = _fs(self.spark, written.pop(0))
            fs.delete(p, True)

    def read_batch(self, table: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """The content written by the latest batch at or before ``batch_id`` (empty before the first).

        A running stream finds its last batch by name; only where that is
        missing are all batches listed.
        """
        last = f"{self.path(table)}/batch={int(batch_id)}"
        if path_exists(self.spark, f"{last}/_SUCCESS"):
            return self.spark.read.schema(schema).parquet(last)
        done = [
            int(name.split("=", 1)[1])
            for name in list_children(self.spark, self.path(table))
            if name.startswith("batch=") and path_exists(self.spark, f"{self.path(table)}/{name}/_SUCCESS")
        ]
        done = [b for b in done if b <= batch_id]
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(table)}/batch={max(done)}")

    # Keyed logs of streaming results ---------------------------------------
    def write_batch(self, df: DataFrame, table: str, batch_id: int, keys: list[str] | None = None) -> None:
        """Absolute values of the keys a micro-batch changed; a replayed batch replaces itself.

        Batches lie in spans of ``SPAN``. With ``keys``, the first batch of a span
        writes the latest row per key of all spans before it, where readers begin.
        """
        span = int(batch_id) // SPAN
        start = f"{self.path(table)}-latest/span={span}"
        if keys and span and not path_exists(self.spark, f"{start}/_SUCCESS"):
            self._latest(table, keys, df.schema, span).write.mode("overwrite").option("compression", "snappy").parquet(start)
        df.write.mode("overwrite").option("compression", "snappy").parquet(f"{self.path(table)}/span={span}/batch={int(batch_id)}")

    def read_log(self, table: str, schema: T.StructType, first: int = 0, before: int | None = None) -> DataFrame:
        """Every row of a keyed log, with its ``batch``, from span ``first`` up to ``before``."""
        full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        spans = [int(name[5:]) for name in list_children(self.spark, self.path(table)) if name.startswith("span=")]
        paths = [f"{self.path(table)}/span={n}" for n in sorted(spans) if first <= n and (before is None or n < before)]
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self.path(table)).parquet(*paths).select(*full.names)

    def _latest(self, table: str, keys: list[str], schema: T.StructType, before: int | None = None) -> DataFrame:
        """The latest row per key of the spans up to ``before``, with its ``batch``."""
        starts = [
            int(name[5:]) for name in list_children(self.spark, f"{self.path(table)}-latest")
            if path_exists(self.spark, f"{self.path(table)}-latest/{name}/_SUCCESS")
        ]
        start = max((n for n in starts if before is None or n < before), default=0)
        log = self.read_log(table, schema, start, before)
        if start:
            log = log.unionByName(self.spark.read.schema(log.schema).parquet(f"{self.path(table)}-latest/span={start}"))
        rest = [c for c in log.columns if c not in keys]
        latest = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("_v"))
        return latest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in log.columns])

    def read_latest(self, table: str, keys: list[str], schema: T.StructType) -> DataFrame:
        """The latest row per key of a keyed log (an upserted table's current content)."""
        return self._latest(table, keys, schema).drop("batch")
