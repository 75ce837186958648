"""First-wins selection: per key, the record that arrived first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def arrival_rank(records: DataFrame, key: str, order: list[str], name: str = "arrival_rank") -> DataFrame:
    """Add the 1-based place of each record among the records of its key, by ``order``."""
    w = Window.partitionBy(key).orderBy(*order)
    return records.withColumn(name, F.row_number().over(w))


def first_wins(records: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the earliest by ``order`` (a keyed insert that ignores repeats).

    Unlike ``dropDuplicates``, which keeps an arbitrary row, the winner is
    fixed by the arrival columns.  Spark limits each key to one row on the
    map side before the shuffle, so a key repeated across many harvests
    costs one row per task.
    """
    return arrival_rank(records, key, order, "_first").where(F.col("_first") == 1).drop("_first")


def last_wins(records: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the latest by ``order``."""
    return first_wins(records, key, [F.col(c).desc() for c in order])
