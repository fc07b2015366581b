"""Table storage: full-refresh publishing, appends and the shared work folder.

A ``TableStore`` keeps each table as immutable Parquet versions under
``<root>/<table>/v-<id>`` and small pointer files naming the live version.
Publishing writes the new version completely, then adds a pointer by a
file-system rename, so a reader never sees a half-written table and a rerun
after a failure simply writes a fresh version. A table has one writer at a
time. All file-system calls go
through Hadoop's ``FileSystem`` so the same code works on HDFS, object stores
and a local disk.

The store's root lives in the shared folder the cluster names in
``spark.checkpoint.dir``; a machine-local temporary folder is used only for a
local-mode session that sets no such folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Version folders and pointer files published by this process; only these may be deleted.
_CREATED_THIS_RUN: set[str] = set()


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    In local mode with no folder set, a fresh temporary folder is created and
    registered as the session's checkpoint folder; on a cluster an unset
    folder is an error, because executors cannot share a machine-local path.
    """
    conf = spark.sparkContext.getConf()
    value = spark.conf.get(CHECKPOINT_CONF, None) or conf.get(CHECKPOINT_CONF, None)
    if value:
        return value.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    value = tempfile.mkdtemp(prefix="innsight-")
    spark.conf.set(CHECKPOINT_CONF, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _Fs:
    """Thin access to Hadoop's FileSystem for small metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        self._jvm = jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path_cls(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._path_cls(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def read_text(self, p: str) -> str | None:
        if not self.exists(p):
            return None
        stream = self.fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_text_new(self, p: str, text: str) -> None:
        """Create ``p`` holding ``text``; fails if ``p`` already exists."""
        tmp = f"{p}.{uuid.uuid4().hex[:8]}.tmp"
        out = self.fs.create(self.path(tmp), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self.fs.rename(self.path(tmp), self.path(p)):
            self.fs.delete(self.path(tmp), False)
            raise OSError(f"{p} already exists")

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def delete_own(self, p: str) -> None:
        """Delete a folder this process created (a superseded version); nothing else is ever deleted."""
        if p not in _CREATED_THIS_RUN:
            return
        self.fs.delete(self.path(p), True)
        _CREATED_THIS_RUN.discard(p)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that its path names."""
    return _Fs(spark, path).exists(path)


class TableStore:
    """Versioned Parquet tables with atomic publishing, under one root folder.

    Each publish adds a pointer file whose name sorts after every earlier one;
    the live version is the one the last pointer names. Creating a new file by
    rename never replaces an existing one, so the switch is atomic. The version
    before the live one is kept for readers that started on it; older versions
    published by the same process are removed, and versions left by earlier
    runs are never deleted (a retention job of the deployment may clear them).
    """

    POINTERS = "_pointers"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _pointers(self, name: str) -> list[str]:
        return sorted(p for p in self._fs.list_names(f"{self._table_dir(name)}/{self.POINTERS}") if p.startswith("p-"))

    def _current_pointer(self, name: str) -> list[str]:
        pointers = self._pointers(name)
        if not pointers:
            return []
        text = self._fs.read_text(f"{self._table_dir(name)}/{self.POINTERS}/{pointers[-1]}")
        return text.split() if text else []

    def current_version(self, name: str) -> str | None:
        parts = self._current_pointer(name)
        return parts[0] if parts else None

    def current_tag(self, name: str) -> str | None:
        """The tag given to the publish that produced the live version, if any."""
        parts = self._current_pointer(name)
        return parts[1] if len(parts) > 1 else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has not been published under {self.root}")
        return self.spark.read.parquet(f"{self._table_dir(name)}/{version}")

    def publish(
        self, df: DataFrame, name: str, partition_by: list[str] | None = None, tag: str | None = None
    ) -> str:
        """Replace table ``name`` in full with ``df``; readers switch atomically.

        ``tag`` (no spaces) is stored with the pointer, e.g. the micro-batch
        that produced the version, so a replay can see it was committed.
        """
        version = f"v-{uuid.uuid4().hex}"
        target = f"{self._table_dir(name)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        _CREATED_THIS_RUN.add(target)
        pointers = self._pointers(name)
        seq = int(pointers[-1].split("-")[1]) + 1 if pointers else 0
        pointer = version if tag is None else f"{version} {tag}"
        pointer_path = f"{self._table_dir(name)}/{self.POINTERS}/p-{seq:012d}"
        self._fs.write_text_new(pointer_path, pointer)
        _CREATED_THIS_RUN.add(pointer_path)
        self._prune(name)
        return version

    def create(self, df: DataFrame, name: str) -> bool:
        """Store ``df`` as table ``name`` unless there is one already; whether it was stored."""
        if self.exists(name):
            return False
        self.publish(df, name)
        return True

    def _prune(self, name: str) -> None:
        """Remove versions this process published that are now two or more versions old."""
        pointers = self._pointers(name)
        keep = set()
        for p in pointers[-2:]:
            text = self._fs.read_text(f"{self._table_dir(name)}/{self.POINTERS}/{p}")
            if text:
                keep.add(text.split()[0])
        for entry in self._fs.list_names(self._table_dir(name)):
            if entry.startswith("v-") and entry not in keep:
                self._fs.delete_own(f"{self._table_dir(name)}/{entry}")
        for p in pointers[:-2]:
            self._fs.delete_own(f"{self._table_dir(name)}/{self.POINTERS}/{p}")

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows to table ``name`` as a new file set in its live version."""
        version = self.current_version(name)
        if version is None:
            self.publish(df, name)
            return
        df.write.mode("append").parquet(f"{self._table_dir(name)}/{version}")

    # Small marker files, used to record applied batches and committed epochs.
    def mark(self, name: str, marker: str) -> None:
        path = f"{self._table_dir(name)}/_markers/{marker}"
        if not self._fs.exists(path):
            self._fs.write_text_new(path, marker)

    def has_mark(self, name: str, marker: str) -> bool:
        return self._fs.exists(f"{self._table_dir(name)}/_markers/{marker}")

    def marks(self, name: str) -> list[str]:
        return [m for m in self._fs.list_names(f"{self._table_dir(name)}/_markers") if not m.endswith(".tmp")]
