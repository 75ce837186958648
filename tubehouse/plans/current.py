"""A warehouse kept current in scheduled runs: new records, newest details and counters, gone channels removed.

Where a plain load stores the first record of a key and leaves it, each run
here brings the four tables to what the pages landed so far say last. A run
compares that with what is stored, and writes only files that hold a changed
or removed row, and the new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tubehouse.operators.dedupe import last_wins
from tubehouse.operators.validate import BY_TABLE, CHANNEL
from tubehouse.operators.warehouse import append_rows, commit, committed, create_table_if_absent, delete_own_folder, new_batch_id, read_table
from tubehouse.plans.channels import channel_records, gone_channels
from tubehouse.plans.warehouse_load import (
    ARRIVAL, append_rejects, create_tables, read_stored, replace_stored, validated, validated_entity,
)
from tubehouse.schemas import WAREHOUSE
from tubehouse.session import fresh_dir
from tubehouse.sources.pages import PageTables

RUNS = StructType(
    [StructField("run", IntegerType()), StructField("table_name", StringType())]
    + [StructField(c, LongType()) for c in ("added", "changed", "removed", "rows")]
)
LINEAGE = ("harvested_at", "harvest_id")


def differences(stored: DataFrame, now: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of ``now`` that are ``added`` or ``changed``, and keys that are ``removed``, as ``what``; null equals null."""
    old = stored.select(key, F.struct(*columns).alias("old"))
    new = now.select(key, F.struct(*columns).alias("new"), *LINEAGE)
    what = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = old.join(new, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return found.select(key, what.alias("what"), *[F.col(f"new.{c}").alias(c) for c in columns if c != key], *LINEAGE)


def bring_up_to_date(spark: SparkSession, pages: PageTables, revisits: DataFrame, warehouse: str, run: int, run_key: str) -> None:
    """Make the four tables hold the latest valid record of every key among the pages, without gone channels.

    All four change with one commit. A run that was committed is not repeated;
    one that was stopped before leaves nothing and starts again.
    """
    if not committed(spark, warehouse).where(F.col("run_key") == run_key).isEmpty():
        return
    create_tables(spark, warehouse)
    create_table_if_absent(spark, f"{warehouse}/runs", RUNS)
    batch, staging, retired, report = new_batch_id(), fresh_dir(spark, "staged"), [], []
    gone = gone_channels(pages.channel, revisits)
    for table in ("channel", "playlists", "videos", "comments"):
        entity, columns = BY_TABLE[table], WAREHOUSE[table].fieldNames()
        records = validated(channel_records(pages.channel, revisits), CHANNEL) if entity is CHANNEL else validated_entity(pages, entity.name)
        records.write.parquet(f"{staging}/{table}")
        records = spark.read.schema(records.schema).parquet(f"{staging}/{table}")
        append_rejects(spark, records.where("reject_reason IS NOT NULL"), entity, warehouse, batch)
        latest = last_wins(records.where("reject_reason IS NULL"), entity.key, ARRIVAL[entity.name])
        if table == "videos":
            gone_videos = latest.join(gone, "channel_id", "left_semi").select("video_id")
        leaving = gone_videos if table == "comments" else gone
        now, stored = latest.join(leaving, leaving.columns, "left_anti"), read_stored(spark, warehouse, table)
        found = differences(stored, now, entity.key, columns)
        found.write.parquet(f"{staging}/{table}-differences")
        found = spark.read.schema(found.schema).parquet(f"{staging}/{table}-differences")
        n = {r.what: r["count"] for r in found.groupBy("what").count().collect()}
        added, changed, removed = (n.get(what, 0) for what in ("added", "changed", "removed"))
        report.append((run, table, added, changed, removed, stored.count() + added - removed))
        if n:
            retired += replace_stored(
                spark, warehouse, table, entity.key, found.where("what <> 'added'"), found.where("what <> 'removed'").drop("what"), batch)
    append_rows(spark.createDataFrame(report, RUNS), f"{warehouse}/runs", RUNS, batch)
    commit(spark, warehouse, batch, run_key, retired)
    delete_own_folder(spark, staging)


def keep_current(spark: SparkSession, pages: PageTables, revisits: DataFrame, warehouse: str, boundaries: tuple) -> DataFrame:
    """One run per boundary (``None``: everything) over the pages landed up to it; what each run did to each table."""
    for run, boundary in enumerate(boundaries, 1):
        until = F.lit(True) if boundary is None else F.col("landed_at") <= F.to_timestamp(F.lit(boundary))
        bring_up_to_date(spark, pages.map(lambda df: df.where(until)), revisits.where(until), warehouse, run, f"current-{run:04d}-{boundary or 'all'}")
    return read_table(spark, warehouse, "runs", RUNS).select(RUNS.fieldNames())
