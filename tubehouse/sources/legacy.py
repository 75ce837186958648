"""Channel bundles exported from the older document store.

A bundle document has four sections (channel, playlists, videos, comments).
Older writers used capitalised section keys, newer ones lower case; a section
may be a list, a lone object, JSON null or absent.  Documents are parsed once
into the eight possible section texts, and each section is normalised into an
array of element JSON texts, so every later step sees one shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubehouse.schemas import LEGACY_BUNDLES

# Section name as read (lower case) and as older writers spelled it.
SECTION_KEYS = {
    "channel": ("channel_information", "Channel_information"),
    "playlist": ("playlist_information", "Playlist_Information"),
    "video": ("video_details", "Video_Details"),
    "comment": ("comment_details", "Comment_Details"),
}

_SPELLINGS = [k for pair in SECTION_KEYS.values() for k in pair]
_SECTION_TEXTS = "struct<" + ",".join(f"{k}:string" for k in _SPELLINGS) + ">"
# Field names are resolved case-insensitively in expressions, so the parsed
# struct is cast to positional names before the two spellings are read.
_POSITIONAL = "struct<" + ",".join(f"k{i}:string" for i in range(len(_SPELLINGS))) + ">"


def read_legacy_bundles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEGACY_BUNDLES).parquet(path)


def _as_elements(section_text: Column) -> Column:
    """Section JSON text to an array of element texts; a lone object is one element."""
    head = F.substring(F.ltrim(section_text), 1, 1)
    return (
        F.when(head == "[", F.from_json(section_text, "array<string>"))
        .when(head == "{", F.array(section_text))
    )


def section_elements(bundles: DataFrame) -> DataFrame:
    """Per document: ``doc_id, stored_at, spelling`` and four arrays of element texts.

    The arrays are named ``channel``, ``playlist``, ``video`` and ``comment``;
    a null, empty or absent section gives an empty array.  ``spelling`` is
    ``capitalised`` when any top-level key starts with an upper-case letter.
    """
    parsed = bundles.select(
        "doc_id",
        "stored_at",
        F.from_json("doc", _SECTION_TEXTS).cast(_POSITIONAL).alias("s"),
        F.json_object_keys("doc").alias("keys"),
    )
    empty = F.array().cast("array<string>")
    at = {k: F.col(f"s.k{i}") for i, k in enumerate(_SPELLINGS)}
    cols = [
        F.coalesce(_as_elements(F.coalesce(at[low], at[cap])), empty).alias(name)
        for name, (low, cap) in SECTION_KEYS.items()
    ]
    spelling = F.when(
        F.exists(F.coalesce("keys", empty), lambda k: F.substring(k, 1, 1).rlike(r"^\p{Lu}$")), "capitalised"
    ).otherwise("lower")
    return parsed.select("doc_id", "stored_at", spelling.alias("spelling"), *cols)


def section_records(elements: DataFrame, section: str, schema) -> DataFrame:
    """One row per element of ``section``: ``doc_id, stored_at, position, raw_json`` and its fields as text."""
    return (
        elements.select("doc_id", "stored_at", F.posexplode(section).alias("position", "raw_json"))
        .select("doc_id", "stored_at", "position", "raw_json", F.from_json("raw_json", schema).alias("r"))
        .select("doc_id", "stored_at", "position", "raw_json", "r.*")
    )
