"""Writing jobs over landed pages: full, keyed and incremental loads, and counter refresh.

All of them append to Parquet tables under a warehouse folder and make an
attempt visible only through the commit log, so any of them can be stopped
and run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tubehouse.operators.dedupe import first_wins, last_wins
from tubehouse.operators.validate import ENTITIES
from tubehouse.operators.warehouse import BATCH, append_rows, commit, committed, create_table_if_absent, new_batch_id, read_table
from tubehouse.plans.warehouse_load import (
    ARRIVAL,
    COMMENT_CAP,
    append_stored,
    create_tables,
    load_pages,
    load_records,
    page_records,
    read_stored,
    replace_stored,
    stored_table,
    validated,
    validated_records,
)
from tubehouse.schemas import REJECTS, WAREHOUSE
from tubehouse.sources.page_store import store_pages, stored_pages
from tubehouse.sources.pages import PageTables


def quarantine(spark: SparkSession, pages: PageTables, warehouse: str) -> DataFrame:
    """Load the pages into ``warehouse`` and return the rejects table it wrote."""
    load_pages(spark, pages, warehouse)
    return read_table(spark, warehouse, "rejects", REJECTS).select(
        "entity", "harvest_id", "record_key", "reject_reason", "raw_json"
    )


# ------------------------------------------------------------ insert if absent

def first_valid_videos(pages: PageTables) -> DataFrame:
    """The earliest valid record of each video id among the pages, typed."""
    valid = validated_records(pages)["video"].where(F.col("reject_reason").isNull())
    return first_wins(valid, "video_id", ARRIVAL["video"])


def insert_if_absent(spark: SparkSession, pages: PageTables, warehouse: str, cutoff: str) -> DataFrame:
    """Seed ``warehouse/videos`` from harvests before ``cutoff``, then append the later harvests' new keys.

    The later harvests' first-wins records are appended only for video ids
    not stored yet; stored rows are never updated.  The append is run twice
    and the second run appends nothing.  Returns the appended rows
    (``video_id, harvest_id``) of the first append.
    """
    ts = F.to_timestamp(F.lit(cutoff))
    before = pages.map(lambda df: df.where(F.col("harvested_at") < ts))
    after = pages.map(lambda df: df.where(F.col("harvested_at") >= ts))
    seed_batch = new_batch_id()
    create_tables(spark, warehouse, ["videos"])
    held = read_stored(spark, warehouse, "videos").select("video_id")
    append_stored(first_valid_videos(before).join(held, "video_id", "left_anti"), warehouse, "videos", seed_batch)
    commit(spark, warehouse, seed_batch, "seed")
    appended = None
    for attempt in range(2):
        batch = new_batch_id()
        held = read_stored(spark, warehouse, "videos").select("video_id")
        fresh = first_valid_videos(after).join(held, "video_id", "left_anti")
        append_stored(fresh, warehouse, "videos", batch)
        append_rows(fresh, f"{warehouse}/appended", APPENDED, batch)
        commit(spark, warehouse, batch, f"append-{attempt}")
        if appended is None:
            appended = batch
    log = read_table(spark, warehouse, "appended", APPENDED)
    return log.where(F.col(BATCH) == appended).select("video_id", "harvest_id")


APPENDED = StructType([StructField("video_id", StringType()), StructField("harvest_id", LongType())])


def appends_per_attempt(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows appended by each committed attempt of :func:`insert_if_absent`."""
    log = read_table(spark, warehouse, "appended", APPENDED)
    commits = committed(spark, warehouse).select(BATCH, "run_key")
    return commits.join(log.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows")), BATCH, "left").select(
        "run_key", F.coalesce("rows", F.lit(0)).alias("rows")
    )


# -------------------------------------------------------- latest counters

COUNTERS = ("view_count", "like_count", "comment_count")
HARVEST = ("harvested_at", "harvest_id")


def latest_videos(pages: PageTables) -> DataFrame:
    """Per video id, the record of its latest valid harvest among the pages."""
    valid = validated_records(pages)["video"].where(F.col("reject_reason").isNull())
    return last_wins(valid, "video_id", [*HARVEST, "list_pos"]).select(*WAREHOUSE["videos"].fieldNames(), *HARVEST)


def merge_counters(spark: SparkSession, pages: PageTables, warehouse: str) -> None:
    """Give the stored videos the counters of their latest valid harvest among the pages.

    A stored video takes over counters only from a later ``(harvested_at,
    harvest_id)`` than its own are from, and nothing else; unseen videos are
    inserted. So applying the same pages again, or in another order or split,
    leaves the same counters. Only files with a changed video are written
    again; if none changes, nothing is.
    """
    create_tables(spark, warehouse, ["videos"])
    batch, latest = new_batch_id(), latest_videos(pages)
    new = latest.select("video_id", F.struct(*COUNTERS, *HARVEST).alias("new"))
    stored = read_stored(spark, warehouse, "videos").join(new, "video_id")
    later = F.col("harvested_at").isNull() | (F.struct(*HARVEST) < F.struct(*[f"new.{c}" for c in HARVEST]))
    changed = stored.where(later).withColumns({c: F.col(f"new.{c}") for c in (*COUNTERS, *HARVEST)}).drop("new")
    unseen = latest.join(read_stored(spark, warehouse, "videos").select("video_id"), "video_id", "left_anti")
    retired = replace_stored(spark, warehouse, "videos", "video_id", changed, changed.drop("published_year").unionByName(unseen), batch)
    commit(spark, warehouse, batch, "counters", retired)


def current_counters(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored videos' counters, and when they were harvested."""
    return read_stored(spark, warehouse, "videos").select("video_id", *COUNTERS, F.col("harvested_at").alias("last_harvested_at"))


def refresh_latest_counters(spark: SparkSession, pages: PageTables, warehouse: str) -> DataFrame:
    """Merge the pages into the stored videos and return the videos' counters."""
    merge_counters(spark, pages, warehouse)
    return current_counters(spark, warehouse)


# ------------------------------------------------------- incremental loads

PROCESSED = StructType([StructField("table_name", StringType()), StructField("page_id", LongType())])

RECORD_PAGES = {
    "channel": [("channel_pages", "page_id")],
    "playlist": [("playlist_pages", "page_id")],
    "comment": [("comment_pages", "page_id")],
    "video": [("video_pages", "page_id"), ("upload_pages", "upload_page_id")],
}


def _new_records(records: DataFrame, entity: str, new_pages: DataFrame) -> DataFrame:
    """Records with at least one source page among ``new_pages``."""
    parts = []
    for table, col in RECORD_PAGES[entity]:
        ids = new_pages.where(F.col("table_name") == table).select(F.col("page_id").alias(col))
        parts.append(records.join(ids, col, "left_semi"))
    out = reduce(DataFrame.unionByName, parts)
    return out.distinct() if len(parts) > 1 else out


def load_new_pages(
    spark: SparkSession, pages: PageTables, warehouse: str, arrived: DataFrame, run_key: str
) -> None:
    """Load the pages in ``arrived`` (``table_name, page_id, harvest_id``) that no committed run processed.

    The comment cap and arrival order are computed over every processed or
    newly arrived page of the touched harvests; only records with a new
    source page are loaded, so each rejected record is written once and a
    stored key is never written again.  So a stopped run, or a replayed stream
    batch, can simply be repeated, and pages that land later are never missed.
    """
    batch = new_batch_id()
    create_table_if_absent(spark, f"{warehouse}/_processed", PROCESSED)
    if "harvest_date" in arrived.columns:  # pages kept by date: a harvest lies under one
        dates = [r[0] for r in arrived.select("harvest_date").distinct().collect()]
        pages = pages.map(lambda df: df.where(F.col("harvest_date").isin(dates)))
    seen = read_table(spark, warehouse, "_processed", PROCESSED).select("table_name", "page_id")
    new_pages = arrived.select("table_name", "page_id", "harvest_id").distinct().join(
        seen, ["table_name", "page_id"], "left_anti"
    )
    known = seen.unionByName(new_pages.select("table_name", "page_id"))
    touched = new_pages.select("harvest_id").distinct()
    context = PageTables(
        *(
            df.join(known.where(F.col("table_name") == name).select("page_id"), "page_id", "left_semi").join(
                touched, "harvest_id", "left_semi"
            )
            for name, df in pages.items()
        )
    )
    records = {
        ENTITIES[e].table: (validated(_new_records(recs, e, new_pages), ENTITIES[e]), ARRIVAL[e])
        for e, recs in page_records(context, COMMENT_CAP).items()
    }
    append_rows(new_pages, f"{warehouse}/_processed", PROCESSED, batch)
    load_records(spark, records, warehouse, batch, run_key)


def arrivals(pages: PageTables) -> DataFrame:
    """``table_name, page_id, harvest_id, landed_at`` of every landed page, and ``harvest_date`` of those kept by date."""
    columns = ["page_id", "harvest_id", "landed_at", *({"harvest_date"} & set(pages.channel.columns))]
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("table_name"), *columns) for name, df in pages.items()])


def load_increment(
    spark: SparkSession, pages: PageTables, warehouse: str, boundary: str | None, run_key: str
) -> None:
    """One incremental run over the pages landed up to ``boundary`` (``None``: all of them)."""
    arrived = arrivals(pages)
    if boundary is not None:
        arrived = arrived.where(F.col("landed_at") <= F.to_timestamp(F.lit(boundary)))
    load_new_pages(spark, pages, warehouse, arrived, run_key)


DEFAULT_BOUNDARIES = ("2026-10-15T00:00:00Z", None)


def incremental_load(
    spark: SparkSession, pages: PageTables, warehouse: str, boundaries=DEFAULT_BOUNDARIES
) -> DataFrame:
    """Run one incremental load per boundary (``None`` = everything landed); return stored row counts."""
    for i, b in enumerate(boundaries):
        load_increment(spark, pages, warehouse, b, f"run-{i:04d}-{b or 'all'}")
    return stored_row_counts(spark, warehouse)


def load_by_date(spark: SparkSession, pages: PageTables, store: str, warehouse: str) -> DataFrame:
    """Store the pages by harvest date and load what is new; stored row counts.

    The load reads what this run stored, and other pages only of the same harvest dates.
    """
    batch = store_pages(spark, dict(pages.items()), store)
    load_new_pages(spark, stored_pages(spark, store), warehouse, arrivals(stored_pages(spark, store, batch=batch)), batch)
    return stored_row_counts(spark, warehouse)


def stored_row_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    parts = [
        stored_table(spark, warehouse, t).select(F.lit(t).alias("table_name")).groupBy("table_name").count()
        for t in WAREHOUSE
    ]
    counts = reduce(DataFrame.unionByName, parts)
    names = spark.createDataFrame([(t,) for t in WAREHOUSE], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("rows")
    )
