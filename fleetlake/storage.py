"""Table storage on a shared file system: versioned tables and batch appends.

Plain Parquet has no transactions, so two layouts give readers a consistent
view without one:

* **versioned** tables (curated vehicles, published reports) are rewritten
  whole.  Version ``n`` lives in ``<table>/v-<n>``; it is written under a
  staging name and renamed into place, so readers only ever see complete
  versions and always read the newest one.
* **day-partitioned** tables (the daily rollup) replace only the days a
  batch touches.  Each day's rows live in ``<table>/day=<d>/<write>``, and a
  small versioned manifest ``<table>/_manifest`` maps every day to its
  current folder; readers follow the newest manifest.
* **append** tables (landing tables, curated readings and work orders) grow
  by batches.  Batch ``<name>`` lives in ``<table>/batch-<name>``, written
  the same way.  Writing a batch that already exists does nothing, which
  makes replays of a load or a micro-batch harmless.
* **logs** (the load history, claims) are numbered like versions but read
  together, and looked up by every micro-batch.  Each eighth entry also gets a
  merged copy of the eight before it, each eighth copy a copy of copies, so a
  log of any length is read from a few folders.

Writers may overlap.  A folder is only ever moved to a name that is free, so of
two writers that want the same version number one is refused; it then builds
its rows again from the version that got there first, and no update is lost.

The rename is atomic on HDFS and, within one process, on local file systems; on
object stores it is a copy: run one writer of a table at a time there, and expect
readers to see a batch appear file by file.  Paths are
any Hadoop-compatible URI; the file system is reached through Spark's Hadoop
configuration, so credentials and connectors come from the cluster.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.session import share_listings

_VERSION_PREFIX = "v-"
_BATCH_PREFIX = "batch-"
_STAGING = "_staging"
_KEY_PREFIX = "_by-"
_MERGED_PREFIX = "m-"
_MERGE_EVERY = 8

# Local file systems look for the new name and rename in two steps.
_moving = threading.Lock()


class TableStore:
    """A folder of tables under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        share_listings(spark)

    # -- file system ------------------------------------------------------------
    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _complete(self, path: str) -> bool:
        return self.exists(f"{path}/_SUCCESS")

    def _complete_children(self, path: str, prefix: str) -> list[str]:
        """Names of child folders with a success marker, in one glob call."""
        fs, p = self._fs(f"{path}/{prefix}*/_SUCCESS")
        found = fs.globStatus(p)
        if found is None:
            return []
        return sorted(st.getPath().getParent().getName() for st in found)

    def _move(self, source: str, target: str) -> bool:
        """Move a folder to a name that must be free; False if another writer has taken it."""
        fs, src = self._fs(source)
        dst = self._Path(target)
        fs.mkdirs(dst.getParent())
        gateway = self.spark.sparkContext._gateway
        hadoop = gateway.jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(fs.getUri(), self._conf)
        never_over_another = gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        with _moving:
            try:
                context.rename(src, dst, never_over_another)
            except Py4JJavaError as error:
                if "FileAlreadyExists" in error.java_exception.getClass().getName() or fs.exists(dst):
                    return False
                raise
        return True

    def _write_then_move(self, df: DataFrame, final: str, table: str,
                         key: str | None = None, before: Callable[[DataFrame], object] | None = None) -> bool:
        """Write a complete folder and give it its name; False if the name was taken meanwhile."""
        staging = f"{self.root}/{table}/{_STAGING}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(staging)
        if before is not None:
            before(self.spark.read.schema(df.schema).parquet(staging))
        if key is not None:
            self.mark(staging, f"{_KEY_PREFIX}{key}")
        if self._move(staging, final):
            return True
        fs, p = self._fs(staging)
        fs.delete(p, True)
        return False

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def mark(self, path: str, name: str = "_DONE") -> None:
        """Leave an empty marker file in a folder."""
        fs, p = self._fs(f"{path}/{name}")
        fs.create(p, True).close()

    def marked(self, path: str, name: str = "_DONE") -> bool:
        return self.exists(f"{path}/{name}")

    # -- versioned tables ---------------------------------------------------------
    def versions(self, table: str) -> list[int]:
        return sorted(int(name[len(_VERSION_PREFIX):])
                      for name in self._complete_children(self.path(table), _VERSION_PREFIX))

    def latest_version(self, table: str) -> int | None:
        v = self.versions(table)
        return v[-1] if v else None

    def version_path(self, table: str, version: int) -> str:
        return f"{self.path(table)}/{_VERSION_PREFIX}{version:012d}"

    def keyed_version(self, table: str, key: str) -> int | None:
        """The version that was written under `key`, if there is one."""
        fs, p = self._fs(f"{self.path(table)}/{_VERSION_PREFIX}*/{_KEY_PREFIX}{key}")
        found = fs.globStatus(p) or []
        return max((int(st.getPath().getParent().getName()[len(_VERSION_PREFIX):])
                    for st in found), default=None)

    def keys(self, table: str) -> list[str]:
        """The keys under which versions of a table were written."""
        fs, p = self._fs(f"{self.path(table)}/{_VERSION_PREFIX}*/{_KEY_PREFIX}*")
        return [st.getPath().getName()[len(_KEY_PREFIX):] for st in fs.globStatus(p) or []]

    def write_version(self, table: str, rows: DataFrame | Callable[[int | None], DataFrame],
                      version: int | None = None, key: str | None = None) -> int:
        """Write a complete new version, numbered after the newest one.

        `rows` is its content, or a function that makes it from the number of
        the newest version (None if there is none).  The function is called again
        if another writer adds a version meanwhile, so updates by overlapping
        writers all survive.  `key` names the writer and its batch: a repeated
        write under the same key changes nothing.  An explicit `version` is for
        tables with a single writer; one that exists is kept.
        """
        while True:
            if key is not None and (done := self.keyed_version(table, key)) is not None:
                return done
            latest = self.latest_version(table)
            number = version
            if number is None:
                number = 0 if latest is None else latest + 1
            final = self.version_path(table, number)
            if self._complete(final):
                if version is not None:
                    return number
                continue
            if self._write_then_move(rows(latest) if callable(rows) else rows, final, table, key):
                return number

    def read_version(self, table: str, schema: T.StructType,
                     version: int | None = None) -> DataFrame:
        """The given (default: newest) version, or an empty table if none exists."""
        if version is None:
            version = self.latest_version(table)
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.version_path(table, version))

    # -- logs -------------------------------------------------------------------------
    def log_length(self, table: str) -> int:
        """The number of entries, which are numbered from 0 without gaps."""
        length, beyond = 0, 1
        while self._complete(self.version_path(table, beyond - 1)):
            length, beyond = beyond, 2 * beyond
        while beyond - length > 1:
            middle = (length + beyond) // 2
            if self._complete(self.version_path(table, middle - 1)):
                length = middle
            else:
                beyond = middle
        return length

    def _entry_of(self, table: str, key: str) -> int | None:
        """The entry that was written under `key`, if there is one."""
        keys = f"{self.path(table)}/_keys"
        if not self.exists(keys):  # a new log, or one whose entries were written as plain versions
            for earlier in self.keys(table):
                self.mark(f"{keys}/{earlier}", str(self.keyed_version(table, earlier)))
        fs, p = self._fs(f"{keys}/{key}/*")
        tried = [int(st.getPath().getName()) for st in fs.globStatus(p) or []]
        return next((n for n in tried if self.marked(self.version_path(table, n), f"{_KEY_PREFIX}{key}")), None)

    def add_entry(self, table: str, rows: Callable[[int], DataFrame], schema: T.StructType, key: str) -> int:
        """Add an entry to a log; `rows` makes it from the number of entries before it.

        As in :meth:`write_version`, it is made again if another writer adds one
        meanwhile, and a repeated write under the same `key` changes nothing.
        """
        while (done := self._entry_of(table, key)) is None:
            number = self.log_length(table)
            # Says where to look for the entry if the writer stops right after the move.
            self.mark(f"{self.path(table)}/_keys/{key}", str(number))
            if self._write_then_move(rows(number), self.version_path(table, number), table, key):
                self._merge_entries(table, number + 1, schema)
                return number
        return done

    def _merged_path(self, table: str, end: int, span: int) -> str:
        return f"{self.path(table)}/{_MERGED_PREFIX}{end:012d}-{span}"

    def _merge_entries(self, table: str, end: int, schema: T.StructType) -> None:
        span = _MERGE_EVERY
        while end % span == 0:
            rows = self._read_folders(self._entry_folders(table, end, span, merged=False), schema)
            self._write_then_move(rows.hint("rebalance"), self._merged_path(table, end, span), table)
            span *= _MERGE_EVERY

    def _entry_folders(self, table: str, end: int, span: int, merged: bool = True) -> list[str]:
        """Folders with the `span` entries before number `end`: a merged copy, or its parts where it is missing."""
        if span == 1:
            return [self.version_path(table, end - 1)]
        if merged and self._complete(path := self._merged_path(table, end, span)):
            return [path]
        part = span // _MERGE_EVERY
        return [folder for last in range(end - span + part, end + 1, part)
                for folder in self._entry_folders(table, last, part)]

    def read_log(self, table: str, schema: T.StructType, length: int | None = None) -> DataFrame:
        """The first `length` entries of a log (default: all)."""
        end = self.log_length(table) if length is None else length
        folders = []
        while end:
            span = 1
            while end % (span * _MERGE_EVERY) == 0:
                span *= _MERGE_EVERY
            folders += self._entry_folders(table, end, span)
            end -= span
        return self._read_folders(folders, schema)

    # -- append tables --------------------------------------------------------------
    def batch_path(self, table: str, batch: str) -> str:
        return f"{self.path(table)}/{_BATCH_PREFIX}{batch}"

    def has_batch(self, table: str, batch: str) -> bool:
        return self._complete(self.batch_path(table, batch))

    def append(self, table: str, df: DataFrame, batch: str) -> bool:
        """Append `df` as batch `batch`; returns False when it already exists."""
        return self.append_after(table, df, batch, None)

    def append_after(self, table: str, df: DataFrame, batch: str,
                     before: Callable[[DataFrame], object] | None) -> bool:
        """As :meth:`append`; `before` is called with the written rows before readers can see them."""
        final = self.batch_path(table, batch)
        if self._complete(final):
            return False
        if self.exists(final):
            raise OSError(f"incomplete batch {final}")
        return self._write_then_move(df, final, table, before=before)

    def remove_batch(self, table: str, batch: str) -> None:
        """Delete one batch folder.  Callers remove only batches they wrote
        themselves in the same run (scratch tables, never data of others)."""
        fs, p = self._fs(self.batch_path(table, batch))
        fs.delete(p, True)

    def batches(self, table: str) -> list[str]:
        return [n[len(_BATCH_PREFIX):]
                for n in self._complete_children(self.path(table), _BATCH_PREFIX)]

    def read_appended(self, table: str, schema: T.StructType) -> DataFrame:
        """All complete batches of an append table (empty if there are none)."""
        paths = [self.batch_path(table, b) for b in self.batches(table)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- day-partitioned tables -------------------------------------------------------
    _MANIFEST = T.StructType([T.StructField("day", T.StringType()),
                              T.StructField("path", T.StringType())])

    def _manifest_table(self, table: str) -> str:
        return f"{table}/_manifest"

    def day_versions(self, table: str) -> list[int]:
        return self.versions(self._manifest_table(table))

    def _days(self, table: str, version: int | None) -> dict[str, str]:
        """The folder of each day in a version of the manifest."""
        if version is None:
            return {}
        manifest = self.read_version(self._manifest_table(table), self._MANIFEST, version)
        return {r["day"]: r["path"] for r in manifest.collect()}

    def day_paths(self, table: str, days: list[str] | None = None) -> list[str]:
        """Current folders of the table's days (all days, or the given ones)."""
        current = self._days(table, self.latest_version(self._manifest_table(table)))
        return [path for day, path in current.items() if days is None or day in days]

    def _read_folders(self, paths: list[str], schema: T.StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_days(self, table: str, schema: T.StructType,
                  days: list[str] | None = None) -> DataFrame:
        return self._read_folders(self.day_paths(table, days), schema)

    def _write_days(self, table: str, df: DataFrame, day_col: str) -> dict[str, str]:
        """Write each day's rows into a new folder; returns the folders by day."""
        write = uuid.uuid4().hex
        staging = f"{self.root}/{table}/{_STAGING}/{write}"
        day = F.coalesce(F.col(day_col).cast("string"), F.lit("null"))
        # Rows of a day meet in few tasks, so a day gets few files.
        df.withColumn("_day", day).hint("rebalance", "_day").write.partitionBy("_day").parquet(staging)
        fs, staging_path = self._fs(staging)
        written = {}
        for st in fs.listStatus(staging_path):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("_day="):
                value = name[len("_day="):]
                value = "null" if value == "__HIVE_DEFAULT_PARTITION__" else value
                final = f"{self.path(table)}/day={value}/{write}"
                if not self._move(st.getPath().toString(), final):
                    raise OSError(f"could not move {st.getPath()} to {final}")
                written[value] = final
        return written

    def replace_days(self, table: str, days: list[str], merge: Callable[[DataFrame], DataFrame],
                     schema: T.StructType, day_col: str, key: str) -> int:
        """Give some days new rows, which `merge` makes from their present ones.

        Days are named by the text of `day_col` (``null`` for NULL).  All other
        days keep their folders.  Where another writer changes one of these days
        meanwhile, they are merged again; changes of other days are taken over.
        A repeated write under the same `key` changes nothing.
        """
        manifest_table = self._manifest_table(table)
        used, written = None, {}
        while True:
            if (done := self.keyed_version(manifest_table, key)) is not None:
                return done
            latest = self.latest_version(manifest_table)
            current = self._days(table, latest)
            present = [current[day] for day in days if day in current]
            if present != used:
                used = present
                written = self._write_days(table, merge(self._read_folders(present, schema)), day_col)
            manifest = self.spark.createDataFrame(sorted((current | written).items()), self._MANIFEST)
            number = 0 if latest is None else latest + 1
            if self._write_then_move(manifest.coalesce(1), self.version_path(manifest_table, number),
                                     manifest_table, key):
                return number
