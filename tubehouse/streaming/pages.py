"""Streaming jobs: landed-thread monitoring and a continuously loaded warehouse.

Both read page tables as file streams with explicit schemas, keep their
progress in a checkpoint folder, and write each micro-batch idempotently,
so a stop and restart from the checkpoint neither loses nor repeats work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tubehouse.operators.dedupe import last_wins
from tubehouse.operators.warehouse import is_folder
from tubehouse.plans.loads import load_new_pages, stored_row_counts
from tubehouse.schemas import PAGE_KINDS, PAGE_SCHEMAS
from tubehouse.sources.pages import PageTables, read_pages

COUNTS = StructType(
    [
        StructField("video_id", StringType()),
        StructField("hour", TimestampType()),
        StructField("threads", LongType()),
        StructField("epoch", LongType()),
    ]
)


def page_stream(spark: SparkSession, folder: str, kind: str, max_files: int | None = None) -> DataFrame:
    """A file stream over ``<folder>/<kind>.parquet`` (a file, or a folder of part files)."""
    reader, path = spark.readStream.schema(PAGE_SCHEMAS[kind]), f"{folder.rstrip('/')}/{kind}.parquet"
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{kind}.parquet").parquet(folder)


def hour_of(ts) -> F.Column:
    """The UTC hour a timestamp falls in, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def comment_counts_stream(pages: DataFrame) -> DataFrame:
    """Threads per (video, landing hour); a redelivered page counts once however late its copy.

    Page ids are deduplicated in the stream's state without a watermark, so
    copies far apart still match; late pages count in their own landing
    hour and are never dropped.
    """
    once = pages.select("page_id", "request_id", "landed_at", F.size("items").alias("n")).dropDuplicates(["page_id"])
    return once.groupBy(F.col("request_id").alias("video_id"), hour_of("landed_at").alias("hour")).agg(
        F.sum("n").cast("bigint").alias("threads")
    )


def run_comment_counts(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Run the thread-count stream until the landed files are consumed.

    Each micro-batch appends its updated counts tagged with the batch id; a
    replayed batch writes the same values again, which the reader resolves
    by taking the latest batch per key.
    """

    def sink(df: DataFrame, epoch: int) -> None:
        df.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("append").parquet(table)

    counts = comment_counts_stream(page_stream(spark, source, "comment_pages", max_files))
    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_comment_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current thread counts: per (video, hour) with a thread, the value of the latest batch that updated it."""
    rows = spark.read.schema(COUNTS).parquet(table)
    latest = last_wins(rows.withColumn("key", F.struct("video_id", "hour")), "key", ["epoch"])
    return latest.where(F.col("threads") > 0).select("video_id", "hour", "threads")


def run_warehouse_stream(
    spark: SparkSession, source: str, warehouse: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Keep the four warehouse tables current from the five page streams.

    Each micro-batch lists the pages that arrived; the batch function loads
    their records from a fresh listing of the folder (keys are never updated
    once stored). Pages already processed are left out, so a replayed batch or
    a new checkpoint adds nothing twice and misses nothing.
    """
    arrivals = reduce(
        DataFrame.unionByName,
        [
            page_stream(spark, source, kind, max_files).select(F.lit(kind).alias("table_name"), "page_id", "harvest_id")
            for kind in PAGE_KINDS
        ],
    )

    def load(df: DataFrame, epoch: int) -> None:
        load_new_pages(spark, read_pages(spark, source), warehouse, df, f"stream-batch-{epoch:08d}")

    q = arrivals.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def warehouse_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    return stored_row_counts(spark, warehouse)


__all__ = [
    "PageTables",
    "comment_counts_stream",
    "read_comment_counts",
    "run_comment_counts",
    "run_warehouse_stream",
    "warehouse_rows",
]
