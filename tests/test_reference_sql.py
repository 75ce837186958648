"""Every job with a SQL statement of its result returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import duck, duck_rows, folder, rows_of, same_bag
from tubehouse import jobs
from tubehouse.plans import reference_sql as S

PAIRS = [
    (jobs.video_channel_ids, S.VIDEO_CHANNEL_IDS),
    (jobs.channels_by_video_count, S.CHANNELS_BY_VIDEO_COUNT),
    (jobs.top_by_channel_views, S.TOP_BY_CHANNEL_VIEWS),
    (jobs.comments_with_context, S.COMMENTS_WITH_CONTEXT),
    (jobs.videos_by_likes, S.VIDEOS_BY_LIKES),
    (jobs.video_likes, S.VIDEO_LIKES),
    (jobs.channel_views, S.CHANNEL_VIEWS),
    (jobs.videos_in_year, S.VIDEOS_IN_YEAR),
    (jobs.avg_duration, S.AVG_DURATION),
    (jobs.most_commented_channel, S.MOST_COMMENTED_CHANNEL),
    (jobs.video_channel_names, S.VIDEO_CHANNEL_NAMES),
    (jobs.most_viewed_videos, S.MOST_VIEWED_VIDEOS),
    (jobs.comments_per_video, S.COMMENTS_PER_VIDEO),
    (jobs.likes_per_channel, S.LIKES_PER_CHANNEL),
    (jobs.channels_active_in_year, S.CHANNELS_ACTIVE_IN_YEAR),
    (jobs.extract_channels, S.EXTRACT_CHANNELS),
    (jobs.extract_upload_ids, S.EXTRACT_UPLOAD_IDS),
    (jobs.extract_videos, S.EXTRACT_VIDEOS),
    (jobs.extract_comments, S.EXTRACT_COMMENTS),
    (jobs.extract_playlists, S.EXTRACT_PLAYLISTS),
    (jobs.lookup_by_upload_ids, S.LOOKUP_BY_UPLOAD_IDS),
    (jobs.cap_comments_per_video, S.CAP_COMMENTS_PER_VIDEO),
    (jobs.video_duration_seconds, S.VIDEO_DURATION_SECONDS),
    (jobs.reject_bad_durations, S.REJECT_BAD_DURATIONS),
    (jobs.validate_rows, S.VALIDATE_ROWS),
    (jobs.dedupe_first_wins, S.DEDUPE_FIRST_WINS),
    (jobs.late_pages, S.LATE_PAGES),
    (jobs.redelivered_pages, S.REDELIVERED_PAGES),
    (jobs.page_chain_gaps, S.PAGE_CHAIN_GAPS),
    (jobs.channel_summary, S.CHANNEL_SUMMARY),
    (jobs.monthly_uploads, S.MONTHLY_UPLOADS),
    (jobs.top_videos_per_channel, S.TOP_VIDEOS_PER_CHANNEL),
    (jobs.video_engagement, S.VIDEO_ENGAGEMENT),
    (jobs.comments_per_day, S.COMMENTS_PER_DAY),
    (jobs.top_commenters_per_channel, S.TOP_COMMENTERS_PER_CHANNEL),
    (jobs.caption_share_per_channel, S.CAPTION_SHARE_PER_CHANNEL),
    (jobs.duration_histogram, S.DURATION_HISTOGRAM),
    (jobs.playlist_summary, S.PLAYLIST_SUMMARY),
    (jobs.upload_hour_weekday, S.UPLOAD_HOUR_WEEKDAY),
    (jobs.search_comments, S.SEARCH_COMMENTS),
    (jobs.orphan_report, S.ORPHAN_REPORT),
    (jobs.comments_before_video, S.COMMENTS_BEFORE_VIDEO),
    (jobs.counter_reconciliation, S.COUNTER_RECONCILIATION),
    (jobs.audience_overlap, S.AUDIENCE_OVERLAP),
    (jobs.stream_comment_counts, S.STREAM_COMMENT_COUNTS),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql_on_odd_rows(spark, job, sql):
    path = folder("odd")
    assert same_bag(rows_of(job(spark, path)), duck_rows(duck(path), sql))


@pytest.mark.parametrize("table", ["channel", "videos", "comments", "playlists"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_tables_match_sql(spark, table, scale):
    path = folder(scale)
    df = jobs.stored(spark, path).table(table)
    sql = S.STORED + f"SELECT {', '.join(df.columns)} FROM {table}"
    assert same_bag(rows_of(df), duck_rows(duck(path), sql))
