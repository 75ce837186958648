"""Reports over the landed pages themselves: rejects, duplicates, lateness, gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubehouse.functions.duration import duration_seconds
from tubehouse.operators import extract as X
from tubehouse.operators.dedupe import first_wins, last_wins
from tubehouse.operators.validate import VIDEO
from tubehouse.plans.warehouse_load import ARRIVAL, validated_records
from tubehouse.sources.pages import PageTables, distinct_pages


def bad_durations(pages: PageTables) -> DataFrame:
    """Video items whose duration does not convert, with the raw text."""
    v = X.extract_videos(pages.video)
    return v.where(duration_seconds("duration").isNull()).select(
        "harvest_id", "video_id", "duration"
    )


def rejected_records(pages: PageTables) -> DataFrame:
    """Every rejected record occurrence of the page load, with its raw record as JSON."""
    parts = [
        df.where(F.col("reject_reason").isNotNull()).select(
            F.lit(name).alias("entity"), "harvest_id", "record_key", "reject_reason", "raw_json"
        )
        for name, df in validated_records(pages).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def reject_counts(pages: PageTables) -> DataFrame:
    """Rejected records per entity and reason."""
    return rejected_records(pages).groupBy("entity", "reject_reason").agg(F.count(F.lit(1)).alias("records"))


def _valid_videos(pages: PageTables) -> DataFrame:
    return validated_records(pages)["video"].where(F.col("reject_reason").isNull())


def first_valid_videos(pages: PageTables) -> DataFrame:
    """Per video id, the earliest valid record's harvest and views, and its number of valid records."""
    valid = _valid_videos(pages)
    counts = valid.groupBy("video_id").agg(F.count(F.lit(1)).alias("records"))
    first = first_wins(valid, "video_id", ARRIVAL["video"]).select("video_id", "harvest_id", "view_count")
    return first.join(counts, "video_id")


VERSION_COLUMNS = (
    "video_name", "video_description", "tags", "published_at", "view_count", "like_count",
    "favorite_count", "comment_count", "duration", "thumbnail", "caption_status", "channel_id",
)


def conflicting_duplicates(pages: PageTables) -> DataFrame:
    """Video ids whose valid records disagree: number of records and of distinct versions."""
    valid = _valid_videos(pages)
    versioned = valid.select("video_id", F.struct(*VERSION_COLUMNS).alias("_v"))
    per_version = versioned.groupBy("video_id", "_v").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("video_id")
        .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )


def counter_growth(pages: PageTables) -> DataFrame:
    """View growth of each video between its first and last valid harvest."""
    valid = _valid_videos(pages).select("video_id", "harvest_id", "harvested_at", "view_count", "list_pos")
    order = ["harvested_at", "harvest_id", "list_pos"]
    first = first_wins(valid, "video_id", order).select(
        "video_id", F.col("view_count").alias("first_views"), F.col("harvested_at").alias("_t0")
    )
    last = last_wins(valid, "video_id", order).select(
        "video_id", F.col("view_count").alias("last_views"), F.col("harvested_at").alias("_t1")
    )
    harvests = valid.groupBy("video_id").agg(F.countDistinct("harvest_id").alias("_h")).where(F.col("_h") >= 2)
    return (
        first.join(last, "video_id")
        .join(harvests, "video_id", "left_semi")
        .select(
            "video_id",
            "first_views",
            "last_views",
            (F.col("last_views") - F.col("first_views")).alias("views_gained"),
            F.expr("(unix_micros(_t1) - unix_micros(_t0)) div 86400000000").alias("days"),
        )
    )


def _per_table(pages: PageTables, fn, names=None) -> DataFrame:
    parts = [fn(df).select(F.lit(name).alias("table_name"), "*") for name, df in pages.items()
             if names is None or name in names]
    return reduce(DataFrame.unionByName, parts)


def late_pages(pages: PageTables, threshold_seconds: int = 3600) -> DataFrame:
    """Distinct pages that landed more than ``threshold_seconds`` after their harvest ran."""
    def late(df: DataFrame) -> DataFrame:
        micros = F.unix_micros("landed_at") - F.unix_micros("harvested_at")
        return (
            df.select("page_id", "harvest_id", micros.alias("_us"))
            .where(F.col("_us") > F.lit(threshold_seconds * 1_000_000))
            .dropDuplicates(["page_id"])
            .select("page_id", "harvest_id", F.floor(F.col("_us") / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))
        )
    return _per_table(pages, late)


def redelivered_pages(pages: PageTables) -> DataFrame:
    """Page ids that occur in more than one row of their table, with the number of copies."""
    def copies(df: DataFrame) -> DataFrame:
        return df.groupBy("page_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return _per_table(pages, copies)


def page_chain_gaps(pages: PageTables) -> DataFrame:
    """Paginated chains with a missing page number or a dangling next-page token."""
    def gaps(df: DataFrame) -> DataFrame:
        per_page = df.select("harvest_id", "request_id", "page_no", F.col("nextPageToken").isNotNull().alias("_more"))
        chains = per_page.groupBy("harvest_id", "request_id").agg(
            F.max("page_no").alias("max_page_no"),
            F.countDistinct("page_no").alias("pages_present"),
            F.min("page_no").alias("_min"),
            F.max(F.struct("page_no", "_more")).alias("_top"),
        )
        broken = (
            (F.col("pages_present") != F.col("max_page_no"))
            | (F.col("_min") != 1)
            | F.col("_top._more")
        )
        return chains.where(broken).select("harvest_id", "request_id", "max_page_no", "pages_present")
    return _per_table(pages, gaps, names=("upload_pages", "comment_pages", "playlist_pages"))


def harvest_completeness(pages: PageTables) -> DataFrame:
    """Per harvest with upload pages: ids listed, found as video items, missing, and without comment pages."""
    listed = X.extract_upload_ids(pages.upload).select("harvest_id", "video_id").where(F.col("video_id").isNotNull()).distinct()
    items = X.extract_videos(pages.video).select("harvest_id", "video_id", "comment_count")
    found = listed.join(items, ["harvest_id", "video_id"])
    commented = pages.comment.select("harvest_id", F.col("request_id").alias("video_id")).distinct()
    needs = found.where(F.col("comment_count").isNotNull() & (F.col("comment_count") != "0"))
    no_pages = needs.join(commented, ["harvest_id", "video_id"], "left_anti").groupBy("harvest_id").agg(
        F.count(F.lit(1)).alias("no_comment_pages")
    )
    harvests = pages.upload.select("harvest_id").distinct()
    n_listed = listed.groupBy("harvest_id").agg(F.count(F.lit(1)).alias("listed"))
    n_found = found.groupBy("harvest_id").agg(F.count(F.lit(1)).alias("found"))
    out = harvests.join(n_listed, "harvest_id", "left").join(n_found, "harvest_id", "left").join(no_pages, "harvest_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out.select(
        "harvest_id",
        z("listed").alias("listed"),
        z("found").alias("found"),
        (z("listed") - z("found")).alias("missing"),
        z("no_comment_pages").alias("no_comment_pages"),
    )
