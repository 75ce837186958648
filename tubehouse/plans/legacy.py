"""Jobs over channel bundles exported from the older document store.

Browsing lists section records exactly as stored; loading types and
validates them with the same rules as the page load, in the documents'
arrival order ``(stored_at, doc_id, position)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubehouse.operators.validate import BY_TABLE, ENTITIES, validate
from tubehouse.plans.warehouse_load import TABLE_ORDER, load_records, table_counts
from tubehouse.schemas import (
    LEGACY_CHANNEL,
    LEGACY_COMMENT,
    LEGACY_PLAYLIST,
    LEGACY_VIDEO,
)
from tubehouse.sources.legacy import section_elements, section_records

SECTION_SCHEMAS = {
    "channel": LEGACY_CHANNEL,
    "playlist": LEGACY_PLAYLIST,
    "video": LEGACY_VIDEO,
    "comment": LEGACY_COMMENT,
}

ARRIVAL = ["stored_at", "doc_id", "position"]


def records(elements: DataFrame, entity: str) -> DataFrame:
    """Section records of one entity with ``doc_id, stored_at, position, raw_json`` and text fields.

    Video tags are parsed from their stored JSON list (null stays null, an
    empty list stays empty).
    """
    df = section_records(elements, entity, SECTION_SCHEMAS[entity]).withColumn(
        "position", F.col("position").cast("int")
    )
    if entity == "video":
        df = df.withColumn("tags", F.from_json("tags", "array<string>"))
    return df


def normalize_bundles(bundles: DataFrame) -> DataFrame:
    """One row per document: key spelling and the element count of each section."""
    el = section_elements(bundles)
    return el.select(
        "doc_id",
        "spelling",
        *[F.size(s).cast("bigint").alias(f"n_{s}s") for s in ("channel", "playlist", "video", "comment")],
    )


def browse(bundles: DataFrame, entity: str) -> DataFrame:
    """Section records of all documents as stored, one row per element, duplicates kept."""
    df = records(section_elements(bundles), entity)
    fields = {
        "channel": list(LEGACY_CHANNEL.fieldNames()),
        "playlist": list(LEGACY_PLAYLIST.fieldNames()),
        "video": ["video_id", "channel_id", "video_name", "published_at", "view_count", "like_count",
                  "comment_count", "duration", "tags"],
        "comment": list(LEGACY_COMMENT.fieldNames()),
    }[entity]
    cols = [F.col(f) for f in fields]
    if entity == "playlist":
        cols = [F.col(f).try_cast("bigint").alias(f) if f == "video_count" else F.col(f) for f in fields]
    return df.select("doc_id", "position", *cols)


def channel_names(bundles: DataFrame) -> DataFrame:
    """One name per stored channel element, not made distinct."""
    return records(section_elements(bundles), "channel").select("channel_name")


def shared_names(bundles: DataFrame) -> DataFrame:
    """Channel names that appear in two or more documents."""
    ch = records(section_elements(bundles), "channel").where(F.col("channel_name").isNotNull())
    return (
        ch.groupBy("channel_name")
        .agg(F.countDistinct("doc_id").alias("_docs"))
        .where(F.col("_docs") >= 2)
        .select("channel_name")
    )


def select_bundles_by_name(bundles: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """(document, name) pairs where a channel element carries exactly that name."""
    names = shared_names(bundles) if names is None else names
    ch = records(section_elements(bundles), "channel").select("doc_id", "channel_name").distinct()
    return ch.join(names.distinct(), "channel_name").select("doc_id", "channel_name")


def selected_elements(bundles: DataFrame, names: DataFrame | None) -> DataFrame:
    """Normalised documents whose channel section names one of ``names`` (all documents with a named channel when None)."""
    el = section_elements(bundles)
    ch = records(el, "channel").select("doc_id", "channel_name").where(F.col("channel_name").isNotNull())
    if names is not None:
        ch = ch.join(names.distinct(), "channel_name", "left_semi")
    return el.join(ch.select("doc_id"), "doc_id", "left_semi")


def validated(elements: DataFrame, entity: str) -> DataFrame:
    """Typed records with ``reject_reason`` (null when valid), carrying the arrival columns."""
    return validate(records(elements, entity), ENTITIES[entity], carry=("doc_id", "stored_at", "position"))


def load_status(bundles: DataFrame) -> DataFrame:
    """One row per element of every section: key, and 'valid' or the reject reason."""
    el = section_elements(bundles)
    parts = [
        validated(el, e).select(
            "doc_id",
            F.lit(e).alias("entity"),
            "position",
            "record_key",
            F.coalesce("reject_reason", F.lit("valid")).alias("status"),
        )
        for e in ("channel", "playlist", "video", "comment")
    ]
    return reduce(DataFrame.unionByName, parts)


def migrate(
    spark: SparkSession,
    bundles: DataFrame,
    warehouse: str,
    names: DataFrame | None = None,
    entities: tuple = ("channel", "playlist", "comment", "video"),
    batch: str | None = None,
) -> DataFrame:
    """Load the four tables from the documents selected by ``names``; counts per table.

    Tables are created if absent and loaded in the order channel, playlists,
    comments, videos.  Keys already stored count as duplicates; rejects are
    written with the document id and reason.  A rerun inserts nothing.
    """
    el = selected_elements(bundles, names)
    tables = [t for t in TABLE_ORDER if BY_TABLE[t].name in entities]
    records = {t: (validated(el, BY_TABLE[t].name), ARRIVAL) for t in tables}
    return table_counts(spark, load_records(spark, records, warehouse, batch), tables)
