"""The same queries restated in plain SQL (DuckDB dialect) over the landed tables.

Each constant is a complete query over views named after the input tables
(``channel_pages`` … ``legacy_bundles``).  They are written independently
of the Spark plans and serve as their reference in tests: a Spark job and
its SQL must return the same rows.  Queries that read the warehouse start
from ``STORED``, the WITH list that states what the load stores.
"""

from __future__ import annotations

from pathlib import Path

STORED = (Path(__file__).with_name("stored_tables.sql")).read_text()

# ------------------------------------------------------------ the questions

VIDEO_CHANNEL_IDS = STORED + "SELECT video_name AS video_title, channel_id FROM videos"

CHANNELS_BY_VIDEO_COUNT = STORED + (
    "SELECT channel_name, total_videos FROM channel ORDER BY total_videos DESC NULLS FIRST, channel_id"
)

TOP_BY_CHANNEL_VIEWS = STORED + """
SELECT c.channel_views, c.channel_name, v.video_name AS video_title
FROM videos v JOIN channel c ON v.channel_id = c.channel_id
WHERE c.channel_views IS NOT NULL
ORDER BY c.channel_views DESC, v.video_id LIMIT 10"""

COMMENTS_WITH_CONTEXT = STORED + """
SELECT c.channel_name, v.video_name AS video_title, k.comment_text
FROM comments k JOIN videos v ON k.video_id = v.video_id JOIN channel c ON v.channel_id = c.channel_id
WHERE k.comment_text IS NOT NULL"""

VIDEOS_BY_LIKES = STORED + """
SELECT v.video_name AS video_title, c.channel_name, v.like_count
FROM videos v JOIN channel c ON v.channel_id = c.channel_id
WHERE v.like_count IS NOT NULL ORDER BY v.like_count DESC, v.video_id"""

VIDEO_LIKES = STORED + "SELECT like_count, video_name AS video_title FROM videos"

CHANNEL_VIEWS = STORED + "SELECT channel_name, channel_views AS total_views FROM channel"

VIDEOS_IN_YEAR = STORED + """
SELECT v.video_name AS video_title, v.published_at, c.channel_name
FROM videos v JOIN channel c ON v.channel_id = c.channel_id
WHERE year(v.published_at) = 2022"""

# Mean rounded half up to six places: floor((2 * total * 10^6 + n) / (2n)) millionths.
AVG_DURATION = STORED + """
, per_name AS (
  SELECT c.channel_name, SUM(v.duration)::HUGEINT AS total, COUNT(v.duration)::HUGEINT AS n
  FROM videos v JOIN channel c ON v.channel_id = c.channel_id GROUP BY c.channel_name
), rounded AS (
  SELECT channel_name, (2 * total * 1000000 + n) // (2 * n) AS micros FROM per_name
)
SELECT channel_name, micros / 1000000.0 AS avg_duration,
       printf('%d.%06d', micros // 1000000, micros % 1000000) AS avg_duration_text
FROM rounded"""

MOST_COMMENTED_CHANNEL = STORED + """
SELECT c.channel_name, COUNT(k.comment_id) AS num_comments
FROM comments k JOIN videos v ON k.video_id = v.video_id JOIN channel c ON v.channel_id = c.channel_id
GROUP BY c.channel_name ORDER BY num_comments DESC, c.channel_name LIMIT 1"""

VIDEO_CHANNEL_NAMES = STORED + """
SELECT v.video_name AS video_title, c.channel_name FROM videos v JOIN channel c ON v.channel_id = c.channel_id"""

MOST_VIEWED_VIDEOS = STORED + """
SELECT v.video_name AS video_title, c.channel_name, v.view_count
FROM videos v JOIN channel c ON v.channel_id = c.channel_id
WHERE v.view_count IS NOT NULL ORDER BY v.view_count DESC, v.video_id LIMIT 10"""

COMMENTS_PER_VIDEO = STORED + """
SELECT v.video_id, c.channel_name, (SELECT COUNT(*) FROM comments k WHERE k.video_id = v.video_id) AS num_comments
FROM videos v JOIN channel c ON v.channel_id = c.channel_id"""

LIKES_PER_CHANNEL = STORED + """
SELECT c.channel_id, c.channel_name, SUM(v.like_count)::BIGINT AS total_likes
FROM videos v JOIN channel c ON v.channel_id = c.channel_id GROUP BY c.channel_id, c.channel_name"""

CHANNELS_ACTIVE_IN_YEAR = STORED + """
SELECT c.channel_id, c.channel_name FROM channel c
WHERE EXISTS (SELECT 1 FROM videos v WHERE v.channel_id = c.channel_id AND year(v.published_at) = 2022)"""

# ----------------------------------------------------------------- reports

CHANNEL_SUMMARY = STORED + """
SELECT c.channel_id, c.channel_name,
  (SELECT COUNT(*) FROM videos v WHERE v.channel_id = c.channel_id) AS videos,
  COALESCE((SELECT SUM(view_count) FROM videos v WHERE v.channel_id = c.channel_id), 0)::BIGINT AS views,
  COALESCE((SELECT SUM(like_count) FROM videos v WHERE v.channel_id = c.channel_id), 0)::BIGINT AS likes,
  (SELECT COUNT(*) FROM comments k JOIN videos v ON k.video_id = v.video_id WHERE v.channel_id = c.channel_id) AS comments,
  (SELECT AVG(duration) FROM videos v WHERE v.channel_id = c.channel_id) AS avg_duration,
  (SELECT MIN(published_at) FROM videos v WHERE v.channel_id = c.channel_id) AS first_published,
  (SELECT MAX(published_at) FROM videos v WHERE v.channel_id = c.channel_id) AS last_published
FROM channel c"""

MONTHLY_UPLOADS = STORED + """
SELECT channel_id, CAST(date_trunc('month', published_at) AS DATE) AS month, COUNT(*) AS videos
FROM videos GROUP BY ALL"""

TOP_VIDEOS_PER_CHANNEL = STORED + """
SELECT channel_id, rank::INTEGER AS rank, video_id, view_count FROM (
  SELECT channel_id, video_id, view_count,
         row_number() OVER (PARTITION BY channel_id ORDER BY view_count DESC, video_id) AS rank
  FROM videos WHERE view_count IS NOT NULL) WHERE rank <= 3"""

VIDEO_ENGAGEMENT = STORED + """
SELECT video_id, like_count::DOUBLE / view_count AS like_rate, comment_count::DOUBLE / view_count AS comment_rate
FROM videos WHERE view_count > 0"""

COMMENTS_PER_DAY = STORED + """
SELECT v.channel_id, CAST(k.comment_published_at AS DATE) AS day, COUNT(*) AS comments
FROM comments k JOIN videos v ON k.video_id = v.video_id GROUP BY ALL"""

TOP_COMMENTERS_PER_CHANNEL = STORED + """
SELECT channel_id, rank::INTEGER AS rank, comment_author, comments FROM (
  SELECT channel_id, comment_author, comments,
         row_number() OVER (PARTITION BY channel_id ORDER BY comments DESC, comment_author) AS rank
  FROM (SELECT v.channel_id, k.comment_author, COUNT(*) AS comments
        FROM comments k JOIN videos v ON k.video_id = v.video_id
        WHERE k.comment_author <> '' GROUP BY ALL)) WHERE rank <= 5"""

CAPTION_SHARE_PER_CHANNEL = STORED + """
SELECT channel_id, COUNT(*) AS videos, COUNT(*) FILTER (WHERE caption_status = 'true') AS captioned,
       COUNT(*) FILTER (WHERE caption_status = 'true')::DOUBLE / COUNT(*) AS share
FROM videos GROUP BY channel_id"""

DURATION_HISTOGRAM = STORED + """
SELECT channel_id,
  CASE WHEN duration = 0 THEN 'live' WHEN duration < 60 THEN 'short' WHEN duration < 1200 THEN 'medium'
       WHEN duration < 3600 THEN 'long' ELSE 'very_long' END AS bucket,
  COUNT(*) AS videos
FROM videos GROUP BY ALL"""

PLAYLIST_SUMMARY = STORED + """
SELECT channel_id, COUNT(*) AS playlists, COALESCE(SUM(video_count), 0)::BIGINT AS listed_items
FROM playlists GROUP BY channel_id"""

UPLOAD_HOUR_WEEKDAY = STORED + """
SELECT isodow(published_at)::INTEGER AS weekday, hour(published_at)::INTEGER AS hour, COUNT(*) AS videos
FROM videos GROUP BY ALL"""

SEARCH_COMMENTS = STORED + """
SELECT comment_id, video_id FROM comments WHERE contains(lower(comment_text), lower('free'))"""

ORPHAN_REPORT = STORED + """
SELECT 'video' AS entity, video_id AS record_key, channel_id AS parent_key FROM videos v
WHERE NOT EXISTS (SELECT 1 FROM channel c WHERE c.channel_id = v.channel_id)
UNION ALL
SELECT 'comment', comment_id, video_id FROM comments k
WHERE NOT EXISTS (SELECT 1 FROM videos v WHERE v.video_id = k.video_id)"""

COMMENTS_BEFORE_VIDEO = STORED + """
SELECT k.comment_id, k.video_id, date_diff('second', k.comment_published_at, v.published_at) AS seconds_early
FROM comments k JOIN videos v ON k.video_id = v.video_id
WHERE k.comment_published_at < v.published_at"""

COUNTER_RECONCILIATION = STORED + """
SELECT c.channel_id, c.total_videos,
       (SELECT COUNT(*) FROM videos v WHERE v.channel_id = c.channel_id) AS stored_videos,
       c.total_videos - (SELECT COUNT(*) FROM videos v WHERE v.channel_id = c.channel_id) AS difference
FROM channel c"""

# ------------------------------------------------------- page extraction

_DISTINCT = "(SELECT * FROM {t} QUALIFY row_number() OVER (PARTITION BY page_id) = 1)"

EXTRACT_CHANNELS = f"""
SELECT harvest_id, harvested_at, request_id AS channel_id, item.snippet.title AS channel_name,
       item.snippet.description AS channel_description, item.statistics.viewCount AS channel_views,
       item.statistics.videoCount AS total_videos, item.contentDetails.relatedPlaylists.uploads AS playlist_id
FROM (SELECT harvest_id, harvested_at, request_id, unnest(items) AS item FROM {_DISTINCT.format(t='channel_pages')})"""

EXTRACT_PLAYLISTS = f"""
SELECT harvest_id, item.id AS playlist_id, item.snippet.title AS title, item.snippet.channelId AS channel_id,
       item.snippet.channelTitle AS channel_name, item.snippet.publishedAt AS published_at,
       item.contentDetails.itemCount AS video_count
FROM (SELECT harvest_id, unnest(items) AS item FROM {_DISTINCT.format(t='playlist_pages')})"""

EXTRACT_UPLOAD_IDS = f"""
SELECT harvest_id, request_id AS playlist_id, item.snippet.resourceId.videoId AS video_id,
       (row_number() OVER (PARTITION BY harvest_id ORDER BY page_no, page_id, sub) - 1)::BIGINT AS list_pos
FROM (SELECT harvest_id, request_id, page_no, page_id, unnest(items) AS item, generate_subscripts(items, 1) AS sub
      FROM {_DISTINCT.format(t='upload_pages')})"""

EXTRACT_VIDEOS = STORED + """
SELECT harvest_id, video_id, channel_id, video_name, video_description, tags, published_at, view_count,
       like_count, favorite_count, comment_count, duration, thumbnail, caption_status
FROM video_first"""

EXTRACT_COMMENTS = f"""
SELECT harvest_id, rank::INTEGER AS rank, item.snippet.topLevelComment.id AS comment_id,
       item.snippet.topLevelComment.snippet.textDisplay AS comment_text,
       item.snippet.topLevelComment.snippet.authorDisplayName AS comment_author,
       item.snippet.topLevelComment.snippet.publishedAt AS comment_published_at,
       item.snippet.topLevelComment.snippet.videoId AS video_id
FROM (SELECT *, row_number() OVER (PARTITION BY harvest_id, request_id ORDER BY page_no, page_id, sub) AS rank
      FROM (SELECT harvest_id, request_id, page_no, page_id, unnest(items) AS item, generate_subscripts(items, 1) AS sub
            FROM {_DISTINCT.format(t='comment_pages')}))
WHERE rank <= 50"""

CAP_COMMENTS_PER_VIDEO = f"""
SELECT harvest_id, request_id AS video_id, rank::INTEGER AS rank, item.snippet.topLevelComment.id AS comment_id
FROM (SELECT *, row_number() OVER (PARTITION BY harvest_id, request_id ORDER BY page_no, page_id, sub) AS rank
      FROM (SELECT harvest_id, request_id, page_no, page_id, unnest(items) AS item, generate_subscripts(items, 1) AS sub
            FROM {_DISTINCT.format(t='comment_pages')}))
WHERE rank <= 50"""

LOOKUP_BY_UPLOAD_IDS = STORED + """
SELECT harvest_id, list_pos, video_id, channel_id FROM video_raw"""

VIDEO_DURATION_SECONDS = STORED + "SELECT harvest_id, video_id, duration, seconds FROM video_items_typed"

REJECT_BAD_DURATIONS = STORED + """
SELECT harvest_id, video_id, duration FROM video_items_typed WHERE seconds IS NULL"""

LATE_PAGES = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, page_id, harvest_id,
        floor(epoch_us(landed_at - harvested_at) / 1000000)::BIGINT AS delay_seconds
        FROM {_DISTINCT.format(t=t)} WHERE epoch_us(landed_at - harvested_at) > 3600000000"""
    for t in ("channel_pages", "upload_pages", "video_pages", "comment_pages", "playlist_pages")
)

REDELIVERED_PAGES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, page_id, COUNT(*) AS copies FROM {t} GROUP BY page_id HAVING COUNT(*) > 1"
    for t in ("channel_pages", "upload_pages", "video_pages", "comment_pages", "playlist_pages")
)

PAGE_CHAIN_GAPS = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, harvest_id, request_id, max(page_no) AS max_page_no,
        COUNT(DISTINCT page_no) AS pages_present
        FROM {t} GROUP BY harvest_id, request_id
        HAVING COUNT(DISTINCT page_no) <> max(page_no) OR min(page_no) <> 1
            OR bool_or(page_no = (SELECT max(p2.page_no) FROM {t} p2
                                  WHERE p2.harvest_id = {t}.harvest_id AND p2.request_id = {t}.request_id)
                       AND nextPageToken IS NOT NULL)"""
    for t in ("upload_pages", "comment_pages", "playlist_pages")
)

VALIDATE_ROWS = STORED + """
SELECT 'channel' AS entity, reject_reason, COUNT(*) AS records FROM channel_typed WHERE reject_reason IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'video', reject_reason, COUNT(*) FROM video_checked WHERE reject_reason IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'comment', reject_reason, COUNT(*) FROM comment_checked WHERE reject_reason IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'playlist', reject_reason, COUNT(*) FROM playlist_checked WHERE reject_reason IS NOT NULL GROUP BY ALL"""

DEDUPE_FIRST_WINS = STORED + """
SELECT video_id, first(harvest_id ORDER BY harvested_at, harvest_id, list_pos) AS harvest_id,
       first(CAST(view_count AS BIGINT) ORDER BY harvested_at, harvest_id, list_pos) AS view_count,
       COUNT(*) AS records
FROM video_checked WHERE reject_reason IS NULL GROUP BY video_id"""

# ---------------------------------------------------------------- audiences

AUDIENCE_OVERLAP = """
WITH edges AS (
  SELECT DISTINCT t.snippet.channelId AS channel_id, t.snippet.topLevelComment.snippet.authorChannelId.value AS commenter
  FROM comment_pages, unnest(items) AS u(t)
  WHERE t.snippet.channelId IS NOT NULL AND t.snippet.topLevelComment.snippet.authorChannelId.value IS NOT NULL
), sizes AS (SELECT channel_id, COUNT(*) AS size FROM edges GROUP BY channel_id),
shared AS (
  SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, COUNT(*) AS shared
  FROM edges a JOIN edges b ON a.commenter = b.commenter AND a.channel_id < b.channel_id
  GROUP BY ALL
)
SELECT s.channel_a, s.channel_b, s.shared, s.shared / (sa.size + sb.size - s.shared) AS jaccard
FROM shared s JOIN sizes sa ON sa.channel_id = s.channel_a JOIN sizes sb ON sb.channel_id = s.channel_b
WHERE s.shared >= 5"""

# ---------------------------------------------------------------- streams

STREAM_COMMENT_COUNTS = """
SELECT request_id AS video_id, time_bucket(INTERVAL 1 HOUR, landed_at) AS hour, SUM(len(items))::BIGINT AS threads
FROM (SELECT * FROM comment_pages QUALIFY row_number() OVER (PARTITION BY page_id) = 1)
GROUP BY ALL HAVING SUM(len(items)) > 0"""
