"""Stored layers on plain Parquet.

Four kinds cover every table the jobs keep:

* :class:`VersionedTable` -- replaced as a whole (staging, mart,
  signal table).  Each write goes to a fresh ``v=NNNNNNNN`` folder; Spark's
  committer writes ``_SUCCESS`` last, and readers take the newest committed
  version, so a reader never sees a half-written table and a job never
  overwrites the files it reads.
* :class:`AppendTable` -- append-only (warehouse history, outbox).  Each load
  is a new committed ``seg=NNNNNNNN`` folder; a table may start from existing
  Parquet locations (its seeds) that are read but never written.
* :class:`PartitionedTable` -- large keyed tables (snapshot store, price rollup, keyword
  windows), of which each load rewrites the hours or days it touches.
* :class:`Workspace` -- a folder for one run's tables inside the shared
  checkpoint directory the cluster names.

File listing goes through the Hadoop ``FileSystem`` of the session, so the
same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.schemas import TABLE_SCHEMAS

_SUCCESS = "_SUCCESS"

#: Period of the rows that name none.
NO_PERIOD = "none"


class _Fs:
    """Minimal Hadoop FileSystem access: list, exists."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def child_dirs(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one of the stored Parquet tables with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(join_path(data_dir, f"{name}.parquet"))


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class _Numbered:
    """Folders named ``<prefix>=NNNNNNNN`` under a root, committed by ``_SUCCESS``."""

    prefix = "v"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark)
        self.last_metrics: dict = {}

    def _attempts(self) -> dict[int, list[str]]:
        """Folder names by number.  A write that stopped half-way leaves a folder
        without ``_SUCCESS``, which is never read; the next attempt gets a suffix."""
        pat = re.compile(rf"^{self.prefix}=(\d+)(\.\d+)?$")
        found: dict[int, list[str]] = {}
        for name in self._fs.child_dirs(self.root):
            if m := pat.match(name):
                found.setdefault(int(m.group(1)), []).append(name)
        return dict(sorted(found.items()))

    def _committed(self) -> dict[int, str]:
        """Paths of the committed folders by number, in order."""
        paths = ((n, join_path(self.root, name)) for n, names in self._attempts().items() for name in names)
        return {n: path for n, path in paths if self._fs.exists(join_path(path, _SUCCESS))}

    def _new_folder(self, n: int) -> str:
        """Where to write folder ``n``; a committed one is never written again."""
        if n in self._committed():
            raise FileExistsError(f"{self.root}: {self.prefix}={n} is already committed")
        tried = len(self._attempts().get(n, []))
        return join_path(self.root, f"{self.prefix}={n:08d}" + (f".{tried}" if tried else ""))

    def _next(self) -> int:
        return max(self._attempts(), default=0) + 1

    def _existing(self, path: str | None) -> str | None:
        """The path of an earlier table to start from, if there is one."""
        return path if path and self._fs.exists(path) else None

    def _write(self, df: DataFrame, n: int, *metrics) -> int:
        """Write ``df`` as folder ``n``; returns the number of rows written.

        Extra ``metrics`` (aggregate Columns) are computed during the same
        write and kept in ``last_metrics``.
        """
        obs = Observation()
        df.observe(obs, F.count(F.lit(1)).alias("rows"), *metrics).write.mode("errorifexists").parquet(
            self._new_folder(n))
        self.last_metrics = dict(obs.get)
        return int(self.last_metrics["rows"])


class VersionedTable(_Numbered):
    """A table replaced as a whole, atomically, by writing a new version."""

    prefix = "v"

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 seed: str | None = None):
        super().__init__(spark, root)
        self.schema = schema
        self.seed = self._existing(seed)
        self.last_write_rows: int | None = None

    def current_path(self) -> str | None:
        committed = self._committed()
        if committed:
            return committed[max(committed)]
        return self.seed

    def exists(self) -> bool:
        return self.current_path() is not None

    def ensure(self) -> "VersionedTable":
        """Create the table empty if it has no version and no seed."""
        if not self.exists():
            self.replace(empty_frame(self.spark, self.schema))
        return self

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def replace(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and make it current; returns its row count."""
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        self.last_write_rows = self._write(df, self._next())
        return self.last_write_rows


class AppendTable(_Numbered):
    """An append-only table made of committed segments, optionally after seed locations."""

    prefix = "seg"

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 seeds: Sequence[str] = ()):
        super().__init__(spark, root)
        self.schema = schema
        self.seeds = [seed for seed in seeds if self._existing(seed)]
        self.last_segment: int | None = None

    def paths(self) -> list[str]:
        return [*self.seeds, *self._committed().values()]

    def read(self) -> DataFrame:
        paths = self.paths()
        if not paths:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def has_segment(self, n: int) -> bool:
        return n in self._committed()

    def latest_max(self, column: str):
        """The largest ``column`` value, for a column that only grows from load
        to load: found in the newest non-empty segment (or the seeds), so an
        append never scans the whole table."""
        for n in reversed(self._committed()):
            top = self.read_segment(n).agg(F.max(column)).first()[0]
            if top is not None:
                return top
        if self.seeds:
            return self.spark.read.schema(self.schema).parquet(*self.seeds).agg(F.max(column)).first()[0]
        return None

    def read_segment(self, n: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._committed()[n])

    def append(self, df: DataFrame, segment: int | None = None, *metrics) -> int:
        """Append ``df`` as a new segment (or as segment ``segment``); returns rows written.

        The number of the segment written is kept in ``last_segment``.
        """
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        n = self._next() if segment is None else segment
        rows = self._write(df, n, *metrics)
        self.last_segment = n
        return rows


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        try:
            conf = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf = None
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return str(conf)


class Workspace:
    """Tables of one run, in a fresh folder under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or join_path(checkpoint_root(spark), "pricelens", f"run-{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        return join_path(self.root, name)

    def versioned(self, name: str, schema: T.StructType, seed: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), schema, seed)

    def partitioned(self, name: str, schema: T.StructType, partition_of, seed: str | None = None) -> "PartitionedTable":
        return PartitionedTable(self.spark, self.path(name), schema, partition_of, seed)

    def appendable(self, name: str, schema: T.StructType, seeds: Sequence[str] = ()) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema, seeds)


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


class PartitionedTable:
    """A Parquet table in partitions, of which a load reads and rewrites only those it touches.

    ``partition_of`` returns the Column that names a row's partition.  Spark writes
    the new content of partitions beside the table and puts it in their place once all of
    it is written; other partitions keep their files.  A new table can start from
    an earlier one at ``seed``, which is dealt into partitions once.
    """

    COLUMN = "period"

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_of, seed: str | None = None):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.partition_of = lambda: F.coalesce(partition_of(), F.lit(NO_PERIOD))
        self._fs = _Fs(spark)
        if seed and not self.exists() and self._fs.exists(seed):
            self.replace(spark.read.schema(schema).parquet(seed))

    def exists(self) -> bool:
        """Whether the first write, which is a static one and leaves this mark, is complete."""
        return self._fs.exists(join_path(self.root, _SUCCESS))

    def read(self, partitions: Sequence[str] | None = None, since: str | None = None, before: str | None = None) -> DataFrame:
        """The table, or those of its partitions, also by a range of names; the others' files aren't opened."""
        if not self.exists():
            return empty_frame(self.spark, self.schema)
        table = self.spark.read.schema(T.StructType([*self.schema, T.StructField(self.COLUMN, T.StringType())])).parquet(self.root)
        if partitions is not None:
            table = table.filter(F.col(self.COLUMN).isin(*partitions))
        if since is not None:
            table = table.filter(F.col(self.COLUMN) >= since)
        if before is not None:
            table = table.filter(F.col(self.COLUMN) < before)
        return table.drop(self.COLUMN)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """The partitions that ``df`` has rows for (bounded by the time span a batch covers)."""
        return sorted(r[0] for r in df.select(self.partition_of()).distinct().collect())

    def replace(self, df: DataFrame) -> int:
        """Write ``df`` as the full new content of the partitions it has rows for; returns its number of rows."""
        obs = Observation()
        (df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn(self.COLUMN, self.partition_of())
         .observe(obs, F.count(F.lit(1)).alias("rows"))
         .hint("rebalance", self.COLUMN)  # small partitions share a task, a large one is split
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if self.exists() else "static")
         .partitionBy(self.COLUMN).parquet(self.root))
        return int(obs.get["rows"])
