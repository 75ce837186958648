"""Reading the tables of a folder, and row helpers shared by the operators."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder`` (a Parquet file or folder of files)."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Stands for a null ``doc_id`` where arrays of ids are compared.
NO_ID = -(2**63)


def with_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``NO_ID`` in place of null ids."""
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))


def pick_texts(docs: DataFrame, ids: DataFrame, keep: bool = True, small: int = 1_000_000) -> DataFrame:
    """The rows of ``docs`` with one of ``ids`` (all its columns), or without ``keep`` the others.

    Up to ``small`` ids travel by broadcast, so that texts stay where they are;
    more go through a shuffled join.
    """
    return docs.join(F.broadcast(ids) if ids.count() <= small else ids, ids.columns, "left_semi" if keep else "left_anti")


#: Functions that empty what modules keep from block to block, which later tasks of a worker may not need.
KEPT: list[Callable[[], None]] = []


def return_memory() -> None:
    """Give the system back what earlier tasks have kept or freed; called as a task begins.

    Spark reuses Python workers, and the C library keeps freed memory for the
    process, so a worker would stay as large as its largest task.
    """
    for forget in KEPT:
        forget()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def map_rows(df: DataFrame, fn: Callable[..., tuple], schema: str | StructType, prepare: Callable[[list], None] | None = None, rows: int = 1000) -> DataFrame:
    """One output row per input row: ``fn(*columns)`` returns the row's values.

    A task holds ``rows`` rows at a time. ``prepare`` first sees the last
    column of those rows, for work that is cheaper done together.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema if isinstance(schema, StructType) else StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for b in (b.slice(at, rows) for b in batches for at in range(0, b.num_rows, rows)):
            given = [c.to_pylist() for c in b.columns]
            if prepare:
                prepare(given[-1])
            columns = zip(*(fn(*r) for r in zip(*given)))
            yield pa.record_batch([pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def text_bytes(docs: DataFrame) -> int:
    """About how large the input is, for choosing how finely to split work.

    Spark knows the size of files; where it does not know, the texts are measured.
    """
    size = int(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size if size < 2**60 else int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
