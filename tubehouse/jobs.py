"""Runnable jobs: each takes a session and the folder holding the landed tables.

A folder holds ``<name>.parquet`` for each input table (the five page
tables, ``legacy_bundles`` and ``harvest_requests``).  Every job reads only
those tables, returns an uncollected DataFrame, and grows with its input.
Jobs that write (loads, bundles, streams) put their output in a fresh
folder under the session's ``spark.checkpoint.dir`` unless given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubehouse.functions.duration import duration_seconds
from tubehouse.functions.tags import tags_as_text as _tags_text
from tubehouse.operators import extract as X
from tubehouse.plans import page_reports as PR
from tubehouse.plans import bundles as B
from tubehouse.plans import channels as CH
from tubehouse.plans import commenters as CM
from tubehouse.plans import current as CU
from tubehouse.plans import insights as IN
from tubehouse.plans import legacy as L
from tubehouse.plans import loads as LD
from tubehouse.plans import migration as M
from tubehouse.plans import questions as Q
from tubehouse.plans import requests as RQ
from tubehouse.plans import reports as R
from tubehouse.plans.warehouse_load import Stored, load_pages, stored_table, stored_tables
from tubehouse.session import fresh_dir
from tubehouse.streaming import pages as ST
from tubehouse.sources.legacy import read_legacy_bundles
from tubehouse.sources import page_store as PS
from tubehouse.sources.pages import read_page_table, read_pages
from tubehouse.sources.requests import read_harvest_requests


def pages(spark: SparkSession, folder: str):
    return read_pages(spark, folder)


def stored(spark: SparkSession, folder: str) -> Stored:
    """The warehouse tables a load of every page in ``folder`` would store."""
    return stored_tables(read_pages(spark, folder))


# ------------------------------------------------------------ the questions

def video_channel_ids(spark: SparkSession, folder: str) -> DataFrame:
    return Q.video_channel_ids(stored(spark, folder))


def channels_by_video_count(spark: SparkSession, folder: str) -> DataFrame:
    return Q.channels_by_video_count(stored(spark, folder))


def top_by_channel_views(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return Q.top_by_channel_views(stored(spark, folder), k)


def comments_with_context(spark: SparkSession, folder: str) -> DataFrame:
    return Q.comments_with_context(stored(spark, folder))


def videos_by_likes(spark: SparkSession, folder: str) -> DataFrame:
    return Q.videos_by_likes(stored(spark, folder))


def video_likes(spark: SparkSession, folder: str) -> DataFrame:
    return Q.video_likes(stored(spark, folder))


def channel_views(spark: SparkSession, folder: str) -> DataFrame:
    return Q.channel_views(stored(spark, folder))


def videos_in_year(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    return Q.videos_in_year(stored(spark, folder), year)


def avg_duration(spark: SparkSession, folder: str) -> DataFrame:
    return Q.avg_duration(stored(spark, folder))


def most_commented_channel(spark: SparkSession, folder: str) -> DataFrame:
    return Q.most_commented_channel(stored(spark, folder))


def video_channel_names(spark: SparkSession, folder: str) -> DataFrame:
    return Q.video_channel_names(stored(spark, folder))


def most_viewed_videos(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return Q.most_viewed_videos(stored(spark, folder), k)


def comments_per_video(spark: SparkSession, folder: str) -> DataFrame:
    return Q.comments_per_video(stored(spark, folder))


def likes_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    return Q.likes_per_channel(stored(spark, folder))


def channels_active_in_year(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    return Q.channels_active_in_year(stored(spark, folder), year)


# ------------------------------------------------------- page extraction



def extract_channels(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_channels(pages(spark, folder).channel).select(
        "harvest_id", "harvested_at", "channel_id", "channel_name", "channel_description",
        "channel_views", "total_videos", "playlist_id",
    )


def extract_upload_ids(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_upload_ids(pages(spark, folder).upload).select("harvest_id", "playlist_id", "video_id", "list_pos")


def extract_videos(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_videos(pages(spark, folder).video).select("harvest_id", *[n for n, _ in X.VIDEO_FIELDS])


def extract_comments(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    return X.extract_comments(pages(spark, folder).comment, n).select(
        "harvest_id", "rank", "comment_id", "comment_text", "comment_author", "comment_published_at", "video_id"
    )


def extract_playlists(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_playlists(pages(spark, folder).playlist).select(
        "harvest_id", "playlist_id", "title", "channel_id", "channel_name", "published_at", "video_count"
    )


def lookup_by_upload_ids(spark: SparkSession, folder: str) -> DataFrame:
    p = pages(spark, folder)
    return X.lookup_by_upload_ids(X.extract_upload_ids(p.upload), X.extract_videos(p.video)).select(
        "harvest_id", "list_pos", "video_id", "channel_id"
    )


def cap_comments_per_video(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    return X.cap_threads(pages(spark, folder).comment, n).select(
        "harvest_id",
        F.col("request_id").alias("video_id"),
        F.col("rank").cast("int").alias("rank"),
        "comment_id",
    )


def video_duration_seconds(spark: SparkSession, folder: str) -> DataFrame:
    v = X.extract_videos(pages(spark, folder).video)
    return v.select("harvest_id", "video_id", "duration", duration_seconds("duration").alias("seconds"))


def tags_as_text(spark: SparkSession, folder: str) -> DataFrame:
    v = X.extract_videos(pages(spark, folder).video)
    return v.select("harvest_id", "video_id", _tags_text("tags").alias("tags_text"))


def reject_bad_durations(spark: SparkSession, folder: str) -> DataFrame:
    return PR.bad_durations(pages(spark, folder))


def validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return PR.reject_counts(pages(spark, folder))


def dedupe_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    return PR.first_valid_videos(pages(spark, folder))


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return PR.conflicting_duplicates(pages(spark, folder))


def counter_growth(spark: SparkSession, folder: str) -> DataFrame:
    return PR.counter_growth(pages(spark, folder))


def late_pages(spark: SparkSession, folder: str, threshold_seconds: int = 3600) -> DataFrame:
    return PR.late_pages(pages(spark, folder), threshold_seconds)


def redelivered_pages(spark: SparkSession, folder: str) -> DataFrame:
    return PR.redelivered_pages(pages(spark, folder))


def page_chain_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return PR.page_chain_gaps(pages(spark, folder))


def harvest_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return PR.harvest_completeness(pages(spark, folder))


# ------------------------------------------------ reports on stored tables

def channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.channel_summary(stored(spark, folder))


def monthly_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_uploads(stored(spark, folder))


def top_videos_per_channel(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return R.top_videos_per_channel(stored(spark, folder), k)


def video_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return R.video_engagement(stored(spark, folder))


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.tag_counts(stored(spark, folder))


def top_tags_per_channel(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return R.top_tags_per_channel(stored(spark, folder), k)


def comments_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return R.comments_per_day(stored(spark, folder))


def top_commenters_per_channel(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return R.top_commenters_per_channel(stored(spark, folder), k)


def caption_share_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    return R.caption_share_per_channel(stored(spark, folder))


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return R.duration_histogram(stored(spark, folder))


def playlist_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.playlist_summary(stored(spark, folder))


def upload_hour_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return R.upload_hour_weekday(stored(spark, folder))


def search_comments(spark: SparkSession, folder: str, term: str = "free") -> DataFrame:
    return R.search_comments(stored(spark, folder), term)


def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.orphan_report(stored(spark, folder))


def comments_before_video(spark: SparkSession, folder: str) -> DataFrame:
    return R.comments_before_video(stored(spark, folder))


def counter_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return R.counter_reconciliation(stored(spark, folder))


def channel_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return R.channel_name_collisions(stored(spark, folder))


# ------------------------------------------------------- legacy bundles

def bundles(spark: SparkSession, folder: str) -> DataFrame:
    return read_legacy_bundles(spark, f"{folder.rstrip('/')}/legacy_bundles.parquet")


def _names(spark: SparkSession, names) -> DataFrame | None:
    return None if names is None else spark.createDataFrame([(n,) for n in names], "channel_name string")


def normalize_bundles(spark: SparkSession, folder: str) -> DataFrame:
    return L.normalize_bundles(bundles(spark, folder))


def browse_channels(spark: SparkSession, folder: str) -> DataFrame:
    return L.browse(bundles(spark, folder), "channel")


def browse_playlists(spark: SparkSession, folder: str) -> DataFrame:
    return L.browse(bundles(spark, folder), "playlist")


def browse_videos(spark: SparkSession, folder: str) -> DataFrame:
    return L.browse(bundles(spark, folder), "video")


def browse_comments(spark: SparkSession, folder: str) -> DataFrame:
    return L.browse(bundles(spark, folder), "comment")


def list_channel_names(spark: SparkSession, folder: str) -> DataFrame:
    return L.channel_names(bundles(spark, folder))


def select_bundles_by_name(spark: SparkSession, folder: str, names=None) -> DataFrame:
    return L.select_bundles_by_name(bundles(spark, folder), _names(spark, names))


def load_legacy_bundles(spark: SparkSession, folder: str) -> DataFrame:
    return L.load_status(bundles(spark, folder))


def migrate_channels_by_name(spark: SparkSession, folder: str, names=None, warehouse: str | None = None) -> DataFrame:
    target = warehouse or fresh_dir(spark, "warehouse")
    return L.migrate(spark, bundles(spark, folder), target, _names(spark, names))


def load_videos(spark: SparkSession, folder: str, names=None, warehouse: str | None = None) -> DataFrame:
    """Load bundle videos into ``warehouse/videos`` and return the stored rows."""
    target = warehouse or fresh_dir(spark, "warehouse")
    L.migrate(spark, bundles(spark, folder), target, _names(spark, names), entities=("video",))
    return stored_table(spark, target, "videos").select(
        "video_id", "channel_id", "video_name", "published_at", "view_count", "like_count", "duration"
    )


# ------------------------------------------------------ harvest requests

def _known(spark: SparkSession, folder: str) -> DataFrame:
    f = folder.rstrip("/")
    return RQ.known_channel_ids(read_page_table(spark, f"{f}/channel_pages.parquet", "channel_pages"), bundles(spark, f))


def harvest_new_channels(spark: SparkSession, folder: str) -> DataFrame:
    req = read_harvest_requests(spark, f"{folder.rstrip('/')}/harvest_requests.parquet")
    return RQ.new_channels(req, _known(spark, folder))


def request_status(spark: SparkSession, folder: str) -> DataFrame:
    req = read_harvest_requests(spark, f"{folder.rstrip('/')}/harvest_requests.parquet")
    return RQ.request_status(req, _known(spark, folder))


# ------------------------------------------------------------ writing jobs

def load_warehouse_from_pages(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load every page into the four tables (fresh warehouse unless given); counts per table."""
    return load_pages(spark, pages(spark, folder), warehouse or fresh_dir(spark, "warehouse"))


def quarantine_rejects(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return LD.quarantine(spark, pages(spark, folder), warehouse or fresh_dir(spark, "warehouse"))


def insert_if_absent(
    spark: SparkSession, folder: str, cutoff: str = "2026-10-15T00:00:00Z", warehouse: str | None = None
) -> DataFrame:
    return LD.insert_if_absent(spark, pages(spark, folder), warehouse or fresh_dir(spark, "warehouse"), cutoff)


def refresh_latest_counters(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Bring the counters of ``warehouse/videos`` up to date with all pages; the videos' counters."""
    return LD.refresh_latest_counters(spark, pages(spark, folder), warehouse or fresh_dir(spark, "warehouse"))


def incremental_load_new_harvests(
    spark: SparkSession, folder: str, boundaries=LD.DEFAULT_BOUNDARIES, warehouse: str | None = None
) -> DataFrame:
    return LD.incremental_load(spark, pages(spark, folder), warehouse or fresh_dir(spark, "warehouse"), boundaries)


def build_channel_bundles(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    return B.build_bundles(spark, pages(spark, folder), store or fresh_dir(spark, "bundles"))


def bundle_round_trip(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store all bundles, read them back and compare them with the pages' records."""
    return M.bundle_round_trip(spark, pages(spark, folder), store or fresh_dir(spark, "bundles"))


def harvest_migrate_answer(spark: SparkSession, folder: str, store: str | None = None, warehouse: str | None = None) -> DataFrame:
    """From pages to stored bundles, from these to the warehouse, and from there to all ten answers."""
    target = fresh_dir(spark, "answers")
    return M.harvest_migrate_answer(spark, pages(spark, folder), store or fresh_dir(spark, "bundles"), warehouse or fresh_dir(spark, "warehouse"), target)


def load_legacy_and_pages(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load exported documents and landed pages into one warehouse; counts per table and source."""
    return M.load_both(spark, bundles(spark, folder), pages(spark, folder), warehouse or fresh_dir(spark, "warehouse"))


def store_pages_by_date(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Keep the landed pages of all six tables by harvest date; what each date holds."""
    store, tables = store or fresh_dir(spark, "pages"), {**dict(pages(spark, folder).items()), "channel_revisits": channel_visits(spark, folder)[1]}
    PS.store_pages(spark, tables, store)
    return PS.describe_store(spark, tables, store)


def load_new_pages_by_date(spark: SparkSession, folder: str, store: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Keep pages by harvest date and load new ones, reading only their dates; stored row counts."""
    return LD.load_by_date(spark, pages(spark, folder), store or fresh_dir(spark, "pages"), warehouse or fresh_dir(spark, "warehouse"))


def keep_warehouse_current(spark: SparkSession, folder: str, boundaries=LD.DEFAULT_BOUNDARIES, warehouse: str | None = None) -> DataFrame:
    """Scheduled runs that keep the warehouse at the newest valid records; what each run changed."""
    return CU.keep_current(spark, pages(spark, folder), channel_visits(spark, folder)[1], warehouse or fresh_dir(spark, "warehouse"), boundaries)


def serve_harvest_requests(spark: SparkSession, folder: str, store: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Store and migrate the bundles of requested channels that are not held yet; each ticket's outcome."""
    req = read_harvest_requests(spark, f"{folder.rstrip('/')}/harvest_requests.parquet")
    return RQ.serve_requests(spark, req, bundles(spark, folder), pages(spark, folder), store or fresh_dir(spark, "bundles"), warehouse or fresh_dir(spark, "warehouse"))


# ------------------------------------------------------- channels over time

def channel_visits(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Responses about channels: those of full harvests, and later looks at the channel alone."""
    return tuple(read_page_table(spark, f"{folder.rstrip('/')}/{kind}.parquet", kind) for kind in ("channel_pages", "channel_revisits"))


def channel_history(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Dated versions of each channel's name, description and uploads playlist."""
    return CH.update_history(spark, CH.channel_records(*channel_visits(spark, folder)), warehouse or fresh_dir(spark, "warehouse"))


def purge_gone_channels(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load all pages, then remove what belongs to channels that are no longer there."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    load_pages(spark, pages(spark, folder), warehouse)
    return CH.purge_channels(spark, warehouse, CH.gone_channels(*channel_visits(spark, folder)))


def channel_growth(spark: SparkSession, folder: str) -> DataFrame:
    return CH.channel_growth(CH.valid_records(*channel_visits(spark, folder)))


def channel_daily_counters(spark: SparkSession, folder: str) -> DataFrame:
    return CH.daily_counters(CH.valid_records(*channel_visits(spark, folder)))


def commenter_activity(spark: SparkSession, folder: str) -> DataFrame:
    return CM.commenter_activity(pages(spark, folder).comment)


def audience_retention(spark: SparkSession, folder: str) -> DataFrame:
    return CM.audience_retention(pages(spark, folder).comment)


# ------------------------------------------------- audiences, text, models

def approx_distinct_commenters(spark: SparkSession, folder: str) -> DataFrame:
    return IN.approx_distinct_commenters(pages(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return IN.approx_duration_quantiles(stored(spark, folder))


def approx_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    return IN.approx_top_tags(pages(spark, folder))


def audience_overlap(spark: SparkSession, folder: str, m: int = 5) -> DataFrame:
    return IN.audience_overlap(spark, pages(spark, folder), m)


def audience_communities(spark: SparkSession, folder: str, m: int = 5) -> DataFrame:
    return IN.audience_communities(spark, pages(spark, folder), m)


def near_duplicate_comments(spark: SparkSession, folder: str) -> DataFrame:
    return IN.near_duplicate_comments(pages(spark, folder))


def comment_spam_model(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    return IN.comment_spam_model(spark, pages(spark, folder), model_dir or fresh_dir(spark, "spam-model"))


def view_growth_model(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    return IN.view_growth_model(spark, pages(spark, folder), model_dir or fresh_dir(spark, "growth-model"))


# -------------------------------------------------------------- streaming

def stream_comment_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the thread-count stream over the folder, restart it from its checkpoint, return the final counts."""
    root = out or fresh_dir(spark, "comment-counts")
    for _ in range(2):
        ST.run_comment_counts(spark, folder, f"{root}/table", f"{root}/checkpoint")
    return ST.read_comment_counts(spark, f"{root}/table")


def stream_load_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the warehouse stream over the folder, restart it from its checkpoint, return stored row counts."""
    root = out or fresh_dir(spark, "stream-warehouse")
    for _ in range(2):
        ST.run_warehouse_stream(spark, folder, f"{root}/warehouse", f"{root}/checkpoint")
    return ST.warehouse_rows(spark, f"{root}/warehouse")
