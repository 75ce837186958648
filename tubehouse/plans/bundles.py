"""Nested per-harvest channel bundles, built from landed pages.

A bundle groups one harvest's channel, playlist, video and comment records
(unconverted; validation happens at load).  A large channel's bundle can be
far bigger than any one row or task should hold, so it is stored as a
header row plus bounded *parts*: each part is an ordered list of at most
``PART_SIZE`` records of one section (comments: one part per video, which
the 50-thread cap bounds).  A bundle is read back by its ``harvest_id``;
parts concatenated in ``(section, part)`` order give each section in arrival
order.  No step collects a whole harvest into one group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from tubehouse.operators import extract as X
from tubehouse.operators.warehouse import (
    BATCH,
    append_rows,
    commit,
    create_table_if_absent,
    new_batch_id,
    read_attempt,
    read_table,
)
from tubehouse.plans.warehouse_load import page_records
from tubehouse.schemas import LEGACY_CHANNEL, LEGACY_COMMENT, LEGACY_PLAYLIST, LEGACY_VIDEO
from tubehouse.sources.pages import PageTables

PART_SIZE = 1000

#: The fields of each section's records, as the pages gave them.
SECTIONS = {"channel": LEGACY_CHANNEL, "playlist": LEGACY_PLAYLIST, "video": LEGACY_VIDEO, "comment": LEGACY_COMMENT}
NOT_TEXT = {"video_count": LongType(), "tags": ArrayType(StringType())}
RECORDS = {
    section: StructType([StructField(f.name, NOT_TEXT.get(f.name, StringType())) for f in fields]) for section, fields in SECTIONS.items()
}
PARTS = {
    section: StructType([
        StructField("harvest_id", LongType()), StructField("harvested_at", TimestampType()), StructField("part", StringType()),
        StructField("records", ArrayType(record)),
    ])
    for section, record in RECORDS.items()
}

HEADERS = StructType(
    [
        StructField("harvest_id", LongType()),
        StructField("harvested_at", TimestampType()),
        StructField("n_channels", LongType()),
        StructField("n_playlists", LongType()),
        StructField("n_videos", LongType()),
        StructField("n_comments", LongType()),
    ]
)


def section_records(pages: PageTables) -> dict[str, DataFrame]:
    """Per section: ``harvest_id, harvested_at, part, order, record`` with records as extracted."""
    recs = page_records(pages)
    # Per section, which part a record belongs to, and its place there.
    layout = {
        "channel": (F.lit("0"), ("page_no", "pos", "page_id")),
        "playlist": (F.format_string("%010d", "page_no"), ("page_no", "pos", "page_id")),
        "video": (F.format_string("%012d", F.floor(F.col("list_pos") / PART_SIZE)), ("list_pos",)),
        "comment": (F.col("request_id"), ("rank", "page_no", "pos")),
    }
    return {
        section: recs[section].select(
            "harvest_id", "harvested_at", part.alias("part"), F.struct(*order).alias("order"), F.struct(*RECORDS[section].fieldNames()).alias("record")
        )
        for section, (part, order) in layout.items()
    }


def bundle_parts(pages: PageTables) -> dict[str, DataFrame]:
    """Per section: one row per (harvest, part) with the part's records in arrival order."""
    out = {}
    for section, df in section_records(pages).items():
        grouped = df.groupBy("harvest_id", "harvested_at", "part").agg(
            F.sort_array(F.collect_list(F.struct("order", "record"))).alias("_r")
        )
        out[section] = grouped.select(
            "harvest_id", "harvested_at", "part", F.transform("_r", lambda x: x["record"]).alias("records")
        )
    return out


def harvests(pages: PageTables) -> DataFrame:
    """One row per harvest with at least one page: when it ran."""
    envelopes = [df.select("harvest_id", "harvested_at") for _, df in pages.items()]
    return reduce(DataFrame.unionByName, envelopes).groupBy("harvest_id").agg(F.min("harvested_at").alias("harvested_at"))


def build_bundles(spark: SparkSession, pages: PageTables, store: str) -> DataFrame:
    """Append the bundles of harvests not yet in the bundle store; return the stored headers of these harvests.

    Harvests already stored are skipped, so writing the same pages again adds
    nothing.  Parts go to ``store/<section>``, then headers, with the sizes
    that the written parts have, to ``store/headers``.
    """
    batch = new_batch_id()
    create_table_if_absent(spark, f"{store}/headers", HEADERS)
    known = read_table(spark, store, "headers", HEADERS).select("harvest_id")
    ids = harvests(pages)
    headers = ids.join(known, "harvest_id", "left_anti")
    new = headers.select("harvest_id")
    for section, parts in bundle_parts(pages).items():
        append_rows(parts.join(new, "harvest_id", "left_semi"), f"{store}/{section}", PARTS[section], batch)
        written = read_attempt(spark, store, section, PARTS[section], batch)
        sizes = written.groupBy("harvest_id").agg(F.sum(F.size("records")).alias(f"n_{section}s"))
        headers = headers.join(sizes, "harvest_id", "left")
    append_rows(headers.na.fill(0), f"{store}/headers", HEADERS, batch)
    commit(spark, store, batch)
    return read_table(spark, store, "headers", HEADERS).join(ids.select("harvest_id"), "harvest_id", "left_semi").drop(BATCH)


def read_bundle_section(spark: SparkSession, store: str, section: str) -> DataFrame:
    """Stored records of one section: ``harvest_id, harvested_at, part, pos_in_part, record``, committed parts only."""
    parts = read_table(spark, store, section, PARTS[section])
    return parts.select("harvest_id", "harvested_at", "part", F.posexplode("records").alias("pos_in_part", "record"))
