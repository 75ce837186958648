"""Channels over time, from their first harvest and later looks at the channel alone.

Both page tables hold the same responses; a page counts once within its table.
A channel's records are ordered by harvest, never by landing, so a page that
lands late changes results just as if it had been on time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tubehouse.operators import extract as X
from tubehouse.operators.validate import CHANNEL
from tubehouse.operators.warehouse import BATCH, commit, create_table_if_absent, new_batch_id, read_table, replace_rows
from tubehouse.plans.warehouse_load import ARRIVAL, read_stored, replace_stored, validated

ORDER = ARRIVAL["channel"]
DETAILS = ("channel_name", "channel_description", "playlist_id")


def utc_day(ts: str) -> F.Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def channel_records(*visits: DataFrame) -> DataFrame:
    """The channel records of all page tables, unconverted."""
    return reduce(DataFrame.unionByName, [X.extract_channels(pages) for pages in visits])


def valid_records(*visits: DataFrame) -> DataFrame:
    """The typed channel records that the warehouse would accept."""
    return validated(channel_records(*visits), CHANNEL).where(F.col("reject_reason").isNull())


# ------------------------------------------------------------------- history

HISTORY = StructType(
    [StructField("channel_id", StringType()), StructField("version", LongType())]
    + [StructField(c, StringType()) for c in DETAILS]
    + [StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType())]
)


def channel_versions(records: DataFrame) -> DataFrame:
    """One row per run of a channel's records with equal details, and when it was valid."""
    by_harvest = Window.partitionBy("channel_id").orderBy(*ORDER)
    details = F.struct(*DETAILS)
    starts = records.withColumn("before", F.lag(details).over(by_harvest)).where(
        F.col("before").isNull() | ~details.eqNullSafe(F.col("before"))
    )
    return starts.select(
        "channel_id",
        F.row_number().over(by_harvest).cast("long").alias("version"),
        *DETAILS,
        F.col("harvested_at").alias("valid_from"),
        F.lead("harvested_at").over(by_harvest).alias("valid_to"),
    )


def update_history(spark: SparkSession, records: DataFrame, warehouse: str) -> DataFrame:
    """Bring ``warehouse/channel_history`` up to date with all records so far; returns the table.

    Only channels whose versions changed are written again, with the files that hold them.
    """
    create_table_if_absent(spark, f"{warehouse}/channel_history", HISTORY)
    stored, now = read_table(spark, warehouse, "channel_history", HISTORY).drop(BATCH), channel_versions(records)
    changed = now.exceptAll(stored).select("channel_id").union(stored.exceptAll(now).select("channel_id")).distinct()
    batch, rows = new_batch_id(), now.join(changed, "channel_id", "left_semi")
    retired = replace_rows(spark, warehouse, "channel_history", HISTORY, "channel_id", changed, rows, batch)
    commit(spark, warehouse, batch, "channel-history", retired)
    return read_table(spark, warehouse, "channel_history", HISTORY).drop(BATCH)


# ------------------------------------------------------------- gone channels


def gone_channels(*visits: DataFrame) -> DataFrame:
    """Ids of channels whose latest response holds no channel; of several latest ones, none may."""
    responses = reduce(DataFrame.unionByName, [
        pages.select(F.col("request_id").alias("channel_id"), F.struct("harvested_at", "harvest_id").alias("visit"), (F.size("items") > 0).alias("there"))
        for pages in visits])
    per_visit = responses.groupBy("channel_id", "visit").agg(F.max("there").alias("there"))
    latest = per_visit.groupBy("channel_id").agg(F.max_by("there", "visit").alias("there"))
    return latest.where(~F.col("there")).select("channel_id")


def purge_channels(spark: SparkSession, warehouse: str, gone: DataFrame) -> DataFrame:
    """Remove channels with their playlists, videos and these videos' comments from the warehouse.

    Returns, per channel in ``gone``, how many rows of each table were removed.
    Only files that hold such rows are written again, and all four tables
    change with one commit.
    """
    tables = {name: read_stored(spark, warehouse, name) for name in ("channel", "playlists", "videos", "comments")}
    videos = tables["videos"].join(gone, "channel_id", "left_semi").select("video_id", "channel_id")
    held = {
        "channels": tables["channel"].select("channel_id"),
        "playlists": tables["playlists"].select("channel_id"),
        "videos": videos.select("channel_id"),
        "comments": tables["comments"].select("video_id").join(videos, "video_id").select("channel_id"),
    }
    removed = gone  # planned over the files that are live now, so the counts stay as they are
    for name, rows in held.items():
        removed = removed.join(rows.groupBy("channel_id").agg(F.count(F.lit(1)).alias(name)), "channel_id", "left")
    batch = new_batch_id()
    retired = [
        file
        for table, key, keys in (("channel", "channel_id", gone), ("playlists", "channel_id", gone), ("videos", "channel_id", gone), ("comments", "video_id", videos))
        for file in replace_stored(spark, warehouse, table, key, keys, None, batch)
    ]
    if retired:
        commit(spark, warehouse, batch, "purge", retired)
    return removed.na.fill(0)


# ------------------------------------------------------------------ counters


def channel_growth(records: DataFrame) -> DataFrame:
    """Growth of the counters between the first and last valid record of channels harvested more than once."""
    values, order = F.struct("channel_views", "total_videos", "harvested_at"), F.struct(*ORDER)
    ends = records.groupBy("channel_id").agg(
        F.count_distinct("harvest_id").alias("harvests"), F.min_by(values, order).alias("a"), F.max_by(values, order).alias("b")
    )
    return ends.where(F.col("harvests") > 1).select(
        "channel_id", "harvests",
        F.col("a.channel_views").alias("first_views"), F.col("b.channel_views").alias("last_views"),
        F.try_subtract("b.channel_views", "a.channel_views").alias("views_gained"),
        F.col("a.total_videos").alias("first_videos"), F.col("b.total_videos").alias("last_videos"),
        F.try_subtract("b.total_videos", "a.total_videos").alias("videos_gained"),
        F.floor((F.unix_micros("b.harvested_at") - F.unix_micros("a.harvested_at")) / 86_400_000_000).alias("days"),
    )


def daily_counters(records: DataFrame) -> DataFrame:
    """Each channel's counters on every day from its first to its last valid record, gaps carried on."""
    last = records.groupBy("channel_id", utc_day("harvested_at").alias("from")).agg(
        F.max_by(F.struct("channel_views", "total_videos"), F.struct(*ORDER)).alias("c")
    )
    following = F.lead("from").over(Window.partitionBy("channel_id").orderBy("from"))
    until = F.coalesce(F.date_sub(following, 1), F.col("from"))
    days = last.withColumn("until", until).withColumn("day", F.explode(F.sequence("from", "until")))
    return days.select("channel_id", "day", "c.channel_views", "c.total_videos", (F.col("day") == F.col("from")).alias("measured"))
