-- What a load of every landed page into empty warehouse tables stores, as
-- plain SQL over the five page tables (DuckDB dialect).  It restates the
-- extraction, validation and first-wins rules independently of the Spark
-- plan so that tests can compare the two.  Each query that reads the
-- warehouse appends its own SELECT to this WITH list.
WITH
channel_items AS (
  SELECT p.harvest_id, p.harvested_at, p.page_id, p.page_no, p.request_id,
         unnest(p.items) AS item, generate_subscripts(p.items, 1) - 1 AS pos
  FROM (SELECT * FROM channel_pages QUALIFY row_number() OVER (PARTITION BY page_id) = 1) p
),
channel_raw AS (
  SELECT harvest_id, harvested_at, page_id, page_no, pos,
         request_id AS channel_id,
         item.snippet.title AS channel_name,
         item.snippet.description AS channel_description,
         item.statistics.viewCount AS channel_views,
         item.statistics.videoCount AS total_videos,
         item.contentDetails.relatedPlaylists.uploads AS playlist_id
  FROM channel_items
),
upload_pages_once AS (
  SELECT * FROM upload_pages QUALIFY row_number() OVER (PARTITION BY page_id) = 1
),
upload_items AS (
  SELECT harvest_id, harvested_at, page_id, page_no, request_id,
         unnest(items) AS item, generate_subscripts(items, 1) AS sub
  FROM upload_pages_once
),
listing AS (
  SELECT harvest_id, harvested_at, request_id AS playlist_id,
         item.snippet.resourceId.videoId AS video_id,
         (row_number() OVER (PARTITION BY harvest_id ORDER BY page_no, page_id, sub) - 1)::BIGINT AS list_pos
  FROM upload_items
),
video_items AS (
  SELECT harvest_id, page_id, page_no, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos
  FROM video_pages
),
video_first AS (
  SELECT harvest_id, item.id AS video_id,
         item.snippet.channelId AS channel_id,
         item.snippet.title AS video_name,
         item.snippet.description AS video_description,
         item.snippet.tags AS tags,
         item.snippet.publishedAt AS published_at,
         item.statistics.viewCount AS view_count,
         item.statistics.likeCount AS like_count,
         item.statistics.favoriteCount AS favorite_count,
         item.statistics.commentCount AS comment_count,
         item.contentDetails.duration AS duration,
         item.snippet.thumbnails."default".url AS thumbnail,
         item.contentDetails.caption AS caption_status
  FROM video_items
  QUALIFY row_number() OVER (PARTITION BY harvest_id, item.id ORDER BY page_no, page_id, pos) = 1
),
video_items_typed AS (
  SELECT * REPLACE (CASE WHEN seconds < 86400000000000 THEN seconds END AS seconds) FROM (SELECT *,
    CASE WHEN duration = 'P0D' THEN 0::BIGINT
         WHEN regexp_matches(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?') THEN
           TRY_CAST(
             COALESCE(TRY_CAST(NULLIF(regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 1), '') AS DECIMAL(38,0)) * 604800, CASE WHEN regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 1) = '' THEN 0 END)
           + COALESCE(TRY_CAST(NULLIF(regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 2), '') AS DECIMAL(38,0)) * 86400, CASE WHEN regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 2) = '' THEN 0 END)
           + COALESCE(TRY_CAST(NULLIF(regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 3), '') AS DECIMAL(38,0)) * 3600, CASE WHEN regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 3) = '' THEN 0 END)
           + COALESCE(TRY_CAST(NULLIF(regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 4), '') AS DECIMAL(38,0)) * 60, CASE WHEN regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 4) = '' THEN 0 END)
           + COALESCE(TRY_CAST(NULLIF(regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 5), '') AS DECIMAL(38,0)), CASE WHEN regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', 5) = '' THEN 0 END)
           AS BIGINT)
    END AS seconds
  FROM video_first)
),
video_raw AS (
  SELECT l.harvested_at, l.list_pos, v.*
  FROM listing l JOIN video_items_typed v ON l.harvest_id = v.harvest_id AND l.video_id = v.video_id
),
comment_items AS (
  SELECT harvest_id, harvested_at, page_id, page_no, request_id,
         unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos
  FROM (SELECT * FROM comment_pages QUALIFY row_number() OVER (PARTITION BY page_id) = 1)
),
comment_raw AS (
  SELECT harvest_id, harvested_at, page_id, page_no, pos, request_id,
         item.snippet.topLevelComment.id AS comment_id,
         item.snippet.topLevelComment.snippet.textDisplay AS comment_text,
         item.snippet.topLevelComment.snippet.authorDisplayName AS comment_author,
         item.snippet.topLevelComment.snippet.publishedAt AS comment_published_at,
         item.snippet.topLevelComment.snippet.videoId AS video_id
  FROM comment_items
  QUALIFY row_number() OVER (PARTITION BY harvest_id, request_id ORDER BY page_no, page_id, pos) <= 50
),
playlist_items AS (
  SELECT harvest_id, harvested_at, page_id, page_no, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos
  FROM (SELECT * FROM playlist_pages QUALIFY row_number() OVER (PARTITION BY page_id) = 1)
),
playlist_raw AS (
  SELECT harvest_id, harvested_at, page_id, page_no, pos,
         item.id AS playlist_id,
         item.snippet.title AS title,
         item.snippet.channelId AS channel_id,
         item.snippet.channelTitle AS channel_name,
         item.snippet.publishedAt AS published_at,
         CAST(item.contentDetails.itemCount AS VARCHAR) AS video_count
  FROM playlist_items
),
-- typed values; *_bad flags mark text that does not convert
channel_typed AS (
  SELECT *,
    CASE WHEN channel_id IS NULL THEN 'null_key'
         WHEN channel_name IS NULL OR channel_description IS NULL OR channel_views IS NULL
              OR total_videos IS NULL OR playlist_id IS NULL THEN 'missing_required'
         WHEN NOT regexp_matches(channel_views, '^[+-]?[0-9]+$') OR TRY_CAST(channel_views AS BIGINT) IS NULL
              OR NOT regexp_matches(total_videos, '^[+-]?[0-9]+$') OR TRY_CAST(total_videos AS BIGINT) IS NULL
              THEN 'bad_integer'
         WHEN length(channel_id) > 255 OR length(channel_name) > 255 OR length(playlist_id) > 255 THEN 'too_long'
    END AS reject_reason
  FROM channel_raw
),
video_typed AS (SELECT * FROM video_raw),
video_checked AS (
  SELECT *,
    CASE WHEN video_id IS NULL THEN 'null_key'
         WHEN channel_id IS NULL OR video_name IS NULL OR video_description IS NULL OR published_at IS NULL
              OR view_count IS NULL OR duration IS NULL OR thumbnail IS NULL OR caption_status IS NULL
              THEN 'missing_required'
         WHEN (view_count IS NOT NULL AND (NOT regexp_matches(view_count, '^[+-]?[0-9]+$') OR TRY_CAST(view_count AS BIGINT) IS NULL))
           OR (like_count IS NOT NULL AND (NOT regexp_matches(like_count, '^[+-]?[0-9]+$') OR TRY_CAST(like_count AS BIGINT) IS NULL))
           OR (favorite_count IS NOT NULL AND (NOT regexp_matches(favorite_count, '^[+-]?[0-9]+$') OR TRY_CAST(favorite_count AS BIGINT) IS NULL))
           OR (comment_count IS NOT NULL AND (NOT regexp_matches(comment_count, '^[+-]?[0-9]+$') OR TRY_CAST(comment_count AS BIGINT) IS NULL))
              THEN 'bad_integer'
         WHEN NOT regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$')
              OR TRY_CAST(substr(published_at, 1, 10) || ' ' || substr(published_at, 12, 8) AS TIMESTAMP) IS NULL
              THEN 'bad_timestamp'
         WHEN length(video_id) > 255 OR length(channel_id) > 255 OR length(video_name) > 255
              OR length(thumbnail) > 255 OR length(caption_status) > 255 THEN 'too_long'
         WHEN seconds IS NULL THEN 'bad_duration'
    END AS reject_reason
  FROM video_typed
),
comment_checked AS (
  SELECT *,
    CASE WHEN comment_id IS NULL THEN 'null_key'
         WHEN comment_author IS NULL OR comment_published_at IS NULL OR video_id IS NULL
              THEN 'missing_required'
         WHEN NOT regexp_matches(comment_published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$')
              OR TRY_CAST(substr(comment_published_at, 1, 10) || ' ' || substr(comment_published_at, 12, 8) AS TIMESTAMP) IS NULL
              THEN 'bad_timestamp'
         WHEN length(comment_id) > 255 OR length(comment_author) > 255 OR length(video_id) > 255 THEN 'too_long'
    END AS reject_reason
  FROM comment_raw
),
playlist_checked AS (
  SELECT *,
    CASE WHEN playlist_id IS NULL THEN 'null_key'
         WHEN title IS NULL OR channel_id IS NULL OR channel_name IS NULL OR published_at IS NULL OR video_count IS NULL
              THEN 'missing_required'
         WHEN NOT regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$')
              OR TRY_CAST(substr(published_at, 1, 10) || ' ' || substr(published_at, 12, 8) AS TIMESTAMP) IS NULL
              THEN 'bad_timestamp'
         WHEN length(playlist_id) > 255 OR length(title) > 255 OR length(channel_id) > 255 OR length(channel_name) > 255
              THEN 'too_long'
    END AS reject_reason
  FROM playlist_raw
),
channel AS (
  SELECT channel_id, channel_name, CAST(channel_views AS BIGINT) AS channel_views, channel_description,
         CAST(total_videos AS BIGINT) AS total_videos, playlist_id, harvest_id, harvested_at
  FROM channel_typed WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY harvested_at, harvest_id, page_no, pos, page_id) = 1
),
videos AS (
  SELECT video_id, channel_id, video_name, video_description, tags,
         CAST(substr(published_at, 1, 10) || ' ' || substr(published_at, 12, 8) || regexp_extract(published_at, '^.{19}(\.[0-9]{1,6})', 1) AS TIMESTAMP) AS published_at,
         CAST(view_count AS BIGINT) AS view_count, CAST(like_count AS BIGINT) AS like_count,
         CAST(favorite_count AS BIGINT) AS favorite_count, CAST(comment_count AS BIGINT) AS comment_count,
         seconds AS duration, thumbnail, caption_status, harvest_id, harvested_at
  FROM video_checked WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY harvested_at, harvest_id, list_pos) = 1
),
comments AS (
  SELECT comment_id, comment_text, comment_author,
         CAST(substr(comment_published_at, 1, 10) || ' ' || substr(comment_published_at, 12, 8) || regexp_extract(comment_published_at, '^.{19}(\.[0-9]{1,6})', 1) AS TIMESTAMP) AS comment_published_at,
         video_id, harvest_id, harvested_at
  FROM comment_checked WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY harvested_at, harvest_id, page_no, pos, request_id, page_id) = 1
),
playlists AS (
  SELECT playlist_id, title, channel_id, channel_name,
         CAST(substr(published_at, 1, 10) || ' ' || substr(published_at, 12, 8) || regexp_extract(published_at, '^.{19}(\.[0-9]{1,6})', 1) AS TIMESTAMP) AS published_at,
         CAST(video_count AS BIGINT) AS video_count, harvest_id, harvested_at
  FROM playlist_checked WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY harvested_at, harvest_id, page_no, pos, page_id) = 1
)
