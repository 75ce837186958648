"""Keyed Parquet tables: create if absent, read, append, and replace the rows of some keys.

Parquet has no primary key, MERGE or transactions. So every write attempt puts
its files in a folder of its own (``load_batch=<id>``) in each table, and
becomes visible only once its id is appended to the warehouse's commit log
(``_commits``), after all of its tables are written. Files are never changed.
To remove or update rows, an attempt writes what is to stay of the files that
hold them, and its commit names those files as retired. So:

* a load stopped midway leaves files no reader sees, and its rerun (a new
  attempt) writes everything again without duplicating anything;
* a reader works on the files that were live when it was planned, a snapshot
  that a recomputation after a lost executor, or a later commit, leaves alone;
* files without an affected row are neither read in full nor written again.

One writer per warehouse at a time.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType

BATCH = "load_batch"

COMMITS = StructType(
    [
        StructField(BATCH, StringType()),
        StructField("run_key", StringType()),
        StructField("committed_at", TimestampType()),
        StructField("retired", ArrayType(StringType())),
    ]
)


def new_batch_id() -> str:
    """Sortable, unique id for one write attempt: UTC time then a random suffix."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BATCH, StringType(), True)])


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def create_table_if_absent(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table at ``path`` unless one exists; existing rows stay."""
    if path_exists(spark, path):
        return
    spark.createDataFrame([], with_batch(schema)).write.mode("ignore").parquet(path)


def commits_path(warehouse: str) -> str:
    return f"{warehouse}/_commits"


def committed(spark: SparkSession, warehouse: str) -> DataFrame:
    """The commit log: one row per committed attempt (a handful per run, never per record)."""
    path = commits_path(warehouse)
    if not path_exists(spark, path):
        return spark.createDataFrame([], COMMITS)
    return spark.read.schema(COMMITS).parquet(path)


def commit(spark: SparkSession, warehouse: str, batch: str, run_key: str | None = None, retired: list[str] | None = None) -> None:
    """Make attempt ``batch`` visible, and the files it replaces invisible: append it to the commit log."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame([(batch, run_key or batch, now, retired or [])], COMMITS)
    row.write.mode("append").parquet(commits_path(warehouse))


def _name(table: str, path: str) -> str:
    """A file's name in the commit log: its table, attempt and place below that."""
    return f"{table}/{path.rsplit(f'/{BATCH}=', 1)[1]}"


def live_paths(spark: SparkSession, warehouse: str, table: str) -> list[str]:
    """Where the committed rows of a table lie: folders of attempts, or files where others of the attempt are retired."""
    if not path_exists(spark, f"{warehouse}/{table}"):
        return []
    fs, root = _fs_path(spark, f"{warehouse}/{table}")
    folders = {f.getPath().getName(): f.getPath() for f in fs.listStatus(root) if f.isDirectory()}
    log = committed(spark, warehouse).select(BATCH, "retired").collect()  # a row per run
    retired, paths = {name for r in log for name in r.retired or ()}, []
    for folder in sorted({f"{BATCH}={r[BATCH]}" for r in log} & folders.keys()):
        path = folders[folder]
        if not any(name.startswith(_name(table, f"{path}/")) for name in retired):
            paths.append(str(path))
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            file = str(files.next().getPath())
            if file.endswith(".parquet") and _name(table, file) not in retired:
                paths.append(file)
    return paths


def _read_paths(spark: SparkSession, warehouse: str, table: str, schema: StructType, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], with_batch(schema))
    return spark.read.schema(with_batch(schema)).option("basePath", f"{warehouse}/{table}").parquet(*paths)


def read_table(spark: SparkSession, warehouse: str, table: str, schema: StructType) -> DataFrame:
    """The committed rows of ``warehouse/table``, with their ``load_batch``.

    Filters reach the scan, and skip whole folders for columns that the table is partitioned by.
    """
    return _read_paths(spark, warehouse, table, schema, live_paths(spark, warehouse, table))


def read_attempt(spark: SparkSession, warehouse: str, table: str, schema: StructType, batch: str) -> DataFrame:
    """What one attempt wrote to a table, committed or not."""
    path = f"{warehouse}/{table}/{BATCH}={batch}"
    return _read_paths(spark, warehouse, table, schema, [path] if path_exists(spark, path) else [])


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made for its own use in this run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def append_rows(rows: DataFrame, path: str, schema: StructType, batch: str, by: tuple = ()) -> None:
    """Append ``rows`` as attempt ``batch`` of the table at ``path``, in folders per value of the columns ``by``.

    Columns that the rows lack are stored as null.
    """
    cols = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    typed = rows.select(*cols, F.lit(batch).alias(BATCH))
    if by:
        typed = typed.hint("rebalance", *by)  # whole files per folder, and no task with all of a large one
    typed.write.mode("append").partitionBy(BATCH, *by).parquet(path)


def replace_rows(
    spark: SparkSession, warehouse: str, table: str, schema: StructType, key: str, keys: DataFrame, rows: DataFrame | None, batch: str, by: tuple = ()
) -> list[str]:
    """Put ``rows`` (none: nothing) in place of all stored rows whose ``key`` is in ``keys``.

    Only files that hold such a row are written again. Returns their names,
    for the commit of ``batch`` to retire.
    """
    keys, paths, files = keys.select(key).distinct(), live_paths(spark, warehouse, table), []
    if paths:
        stored = _read_paths(spark, warehouse, table, schema, paths).select(key, F.col("_metadata.file_path").alias("file"))
        files = [r.file for r in stored.join(keys, key, "left_semi").select("file").distinct().collect()]
    if files:
        kept = _read_paths(spark, warehouse, table, schema, files).join(keys, key, "left_anti").drop(BATCH)
        append_rows(kept, f"{warehouse}/{table}", schema, batch, by)
    if rows is not None:
        append_rows(rows, f"{warehouse}/{table}", schema, batch, by)
    return [_name(table, f) for f in files]
