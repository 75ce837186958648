"""From landed pages to the four warehouse tables.

The plan per table is: scan → extract → type and validate → first valid
record per key wins → anti-join with what is stored → append.  Rejected
records go to their own table with the reason and the raw record.

``stored_tables`` gives, lazily, what a load into empty targets stores; the
analytic queries build on it without writing anything.  ``load_pages`` is
the writing job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tubehouse.operators import extract as X
from tubehouse.operators.dedupe import first_wins
from tubehouse.operators.validate import BY_TABLE, ENTITIES, Entity, validate
from tubehouse.operators.warehouse import (
    BATCH,
    append_rows,
    commit,
    create_table_if_absent,
    delete_own_folder,
    new_batch_id,
    read_attempt,
    read_table,
    replace_rows,
)
from tubehouse.schemas import FOLDERS, REJECTS, STORED, WAREHOUSE
from tubehouse.session import fresh_dir
from tubehouse.sources.pages import PageTables

COMMENT_CAP = 50

# Arrival order per entity; the trailing columns only make ties impossible.
ARRIVAL = {
    "channel": ["harvested_at", "harvest_id", "page_no", "pos", "page_id"],
    "playlist": ["harvested_at", "harvest_id", "page_no", "pos", "page_id"],
    "video": ["harvested_at", "harvest_id", "list_pos"],
    "comment": ["harvested_at", "harvest_id", "page_no", "pos", "request_id", "page_id"],
}

# Load order of the tables within one run.
TABLE_ORDER = ("channel", "playlists", "comments", "videos")


def entity_records(pages: PageTables, entity: str, comment_cap: int = COMMENT_CAP) -> DataFrame:
    """Raw records of one entity, with ``harvest_id``, ``harvested_at`` and arrival columns.

    Videos are the items the same harvest's upload listing names, once per
    listing entry; comments are the first ``comment_cap`` threads per harvest
    and video.
    """
    if entity == "channel":
        return X.extract_channels(pages.channel)
    if entity == "playlist":
        return X.extract_playlists(pages.playlist)
    if entity == "video":
        return X.lookup_by_upload_ids(X.extract_upload_ids(pages.upload), X.extract_videos(pages.video))
    if entity == "comment":
        return X.extract_comments(pages.comment, comment_cap)
    raise ValueError(entity)


def page_records(pages: PageTables, comment_cap: int = COMMENT_CAP) -> dict[str, DataFrame]:
    """Raw records of every entity (see :func:`entity_records`)."""
    return {e: entity_records(pages, e, comment_cap) for e in ENTITIES}


def validated(records: DataFrame, entity: Entity) -> DataFrame:
    carry = tuple(dict.fromkeys(["harvest_id", *ARRIVAL[entity.name]]))
    return validate(records, entity, carry=carry)


def validated_entity(pages: PageTables, entity: str, comment_cap: int = COMMENT_CAP) -> DataFrame:
    """Typed records of one entity with ``reject_reason`` (null when valid)."""
    return validated(entity_records(pages, entity, comment_cap), ENTITIES[entity])


class _LazyRecords(dict):
    """Entity name to validated records, each plan built on first access."""

    def __init__(self, pages: PageTables, comment_cap: int):
        super().__init__()
        self._pages, self._cap = pages, comment_cap

    def __missing__(self, entity: str) -> DataFrame:
        df = validated_entity(self._pages, entity, self._cap)
        self[entity] = df
        return df

    def items(self):
        return [(e, self[e]) for e in ENTITIES]


def validated_records(pages: PageTables, comment_cap: int = COMMENT_CAP) -> dict[str, DataFrame]:
    """Per entity: typed records with ``reject_reason`` (null when valid), built when first used."""
    return _LazyRecords(pages, comment_cap)


def valid_records(pages: PageTables, entity: str, comment_cap: int = COMMENT_CAP) -> DataFrame:
    """The valid typed records of one entity, every occurrence kept."""
    return validated_entity(pages, entity, comment_cap).where(F.col("reject_reason").isNull())


class Stored:
    """What a load of all pages into empty targets stores, one lazy frame per table.

    Each table's plan is built on first access, so a query that reads two
    tables never analyses the other two.
    """

    def __init__(self, pages: PageTables, comment_cap: int = COMMENT_CAP, lineage: bool = False):
        self._pages, self._cap, self._lineage = pages, comment_cap, lineage
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            e = BY_TABLE[name]
            valid = valid_records(self._pages, e.name, self._cap)
            winners = first_wins(valid, e.key, ARRIVAL[e.name])
            cols = list(e.columns) + (["harvest_id", "harvested_at"] if self._lineage else [])
            self._tables[name] = winners.select(*cols)
        return self._tables[name]

    @property
    def channel(self) -> DataFrame:
        return self.table("channel")

    @property
    def videos(self) -> DataFrame:
        return self.table("videos")

    @property
    def comments(self) -> DataFrame:
        return self.table("comments")

    @property
    def playlists(self) -> DataFrame:
        return self.table("playlists")


def stored_tables(pages: PageTables, comment_cap: int = COMMENT_CAP, lineage: bool = False) -> Stored:
    """Per table, the earliest valid record of each key (with ``lineage``: its harvest too)."""
    return Stored(pages, comment_cap, lineage)


COUNTS = StructType(
    [
        StructField("table_name", StringType()),
        StructField("records", LongType()),
        StructField("inserted", LongType()),
        StructField("duplicates", LongType()),
        StructField("rejected", LongType()),
    ]
)


def read_stored(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """The committed rows of a warehouse table as stored, with the harvest that their values are from."""
    return read_table(spark, warehouse, table, STORED[table]).drop(BATCH)


def append_stored(rows: DataFrame, warehouse: str, table: str, batch: str) -> None:
    """Append rows to a warehouse table as part of attempt ``batch``."""
    append_rows(_foldered(rows, table), f"{warehouse}/{table}", STORED[table], batch, FOLDERS.get(table, ()))


def replace_stored(spark: SparkSession, warehouse: str, table: str, key: str, keys: DataFrame, rows: DataFrame | None, batch: str) -> list[str]:
    """Put ``rows`` in place of a warehouse table's rows with one of ``keys``; returns the files to retire."""
    rows = None if rows is None else _foldered(rows, table)
    return replace_rows(spark, warehouse, table, STORED[table], key, keys, rows, batch, FOLDERS.get(table, ()))


def _foldered(rows: DataFrame, table: str) -> DataFrame:
    return rows.withColumn("published_year", F.year("published_at")) if table in FOLDERS else rows


def create_tables(spark: SparkSession, warehouse: str, tables=WAREHOUSE) -> None:
    """Create the warehouse's tables and its table of rejected records where they are absent."""
    for table in tables:
        create_table_if_absent(spark, f"{warehouse}/{table}", STORED[table])
    create_table_if_absent(spark, f"{warehouse}/rejects", REJECTS)


def append_rejects(spark: SparkSession, rejected: DataFrame, entity: Entity, warehouse: str, batch: str) -> None:
    """Append rejected records to ``warehouse/rejects``, but none that are there already."""
    source = F.col("source") if "source" in rejected.columns else F.lit("pages")
    rejects = rejected.select(
        source.alias("source"), F.lit(entity.name).alias("entity"),
        *[(F.col(c) if c in rejected.columns else F.lit(None)).cast(REJECTS[c].dataType).alias(c) for c in ("harvest_id", "doc_id")],
        "record_key", "reject_reason", "raw_json")
    known = read_table(spark, warehouse, "rejects", REJECTS).select(REJECTS.fieldNames()).alias("k")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in REJECTS.fieldNames()]
    append_rows(rejects.alias("r").join(known, same, "left_anti"), f"{warehouse}/rejects", REJECTS, batch)


def load_records(
    spark: SparkSession, records: dict[str, tuple[DataFrame, list[str]]], warehouse: str, batch: str | None = None, run_key: str | None = None
) -> list[tuple]:
    """Load validated records into the warehouse's tables: the first valid one of every key not stored yet.

    ``records`` maps table name to records and the columns of their arrival
    order. Rejected ones go to ``warehouse/rejects`` with source, reason and raw
    record. Returns ``(table, source, records, inserted, duplicates,
    rejected)``; a source without records has no row.

    The records are written once, below the session's shared folder, and read
    from there by column: the counts need one column, and only first records
    are shuffled whole. Everything becomes visible with the commit at the end.
    """
    batch, staging, counts = batch or new_batch_id(), fresh_dir(spark, "staged"), []
    create_tables(spark, warehouse, records)
    for table in (t for t in TABLE_ORDER if t in records):
        found, order = records[table]
        entity, has = BY_TABLE[table], found.columns
        if "source" not in has:
            found = found.withColumn("source", F.lit("pages" if "harvest_id" in has else "legacy"))
        found.write.parquet(f"{staging}/{table}")
        found = spark.read.schema(found.schema).parquet(f"{staging}/{table}")
        valid, rejected = found.where("reject_reason IS NULL"), found.where("reject_reason IS NOT NULL")
        seen = {(r.source, r.ok): r["count"] for r in found.groupBy("source", F.col("reject_reason").isNull().alias("ok")).count().collect()}
        if not all(ok for _, ok in seen):
            append_rejects(spark, rejected, entity, warehouse, batch)
        stored = read_stored(spark, warehouse, table).select(entity.key)
        first = first_wins(valid, entity.key, order).join(stored, entity.key, "left_anti")
        append_stored(first, warehouse, table, batch)
        written = read_attempt(spark, warehouse, table, STORED[table], batch)
        source = F.when(F.col("harvest_id").isNull(), "legacy").otherwise("pages").alias("source")
        inserted = {r.source: r["count"] for r in written.groupBy(source).count().collect()}
        for source in sorted({source for source, _ in seen}):
            ok, bad, new = seen.get((source, True), 0), seen.get((source, False), 0), inserted.get(source, 0)
            counts.append((table, source, ok + bad, new, ok - new, bad))
    commit(spark, warehouse, batch, run_key)
    delete_own_folder(spark, staging)
    return counts


def table_counts(spark: SparkSession, counts: list[tuple], tables=TABLE_ORDER) -> DataFrame:
    """One row of counts per table, zeros where nothing was loaded."""
    held = {table: numbers for table, _, *numbers in counts}
    return spark.createDataFrame([(t, *held.get(t, (0, 0, 0, 0))) for t in tables], COUNTS)


def load_pages(
    spark: SparkSession,
    pages: PageTables,
    warehouse: str,
    comment_cap: int = COMMENT_CAP,
    batch: str | None = None,
    run_key: str | None = None,
) -> DataFrame:
    """Load landed pages into ``warehouse/{channel,videos,comments,playlists}``.

    Creates the tables if absent, appends the earliest valid record of every
    key not yet stored, writes rejects with reason and raw record to
    ``warehouse/rejects``, and returns one count row per table
    (records = inserted + duplicates + rejected).  A rerun inserts nothing.
    """
    records = {ENTITIES[e].table: (df, ARRIVAL[e]) for e, df in validated_records(pages, comment_cap).items()}
    return table_counts(spark, load_records(spark, records, warehouse, batch, run_key))


def stored_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Read the committed rows of a stored warehouse table, in its own columns."""
    return read_stored(spark, warehouse, table).select(WAREHOUSE[table].fieldNames())


class Warehouse(Stored):
    """The four tables of a loaded warehouse, for the same questions as :class:`Stored`.

    They are planned over the files that are live when first used; filters and
    columns reach the scan.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path, self._tables = spark, path, {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_stored(self._spark, self._path, name)
        return self._tables[name]
