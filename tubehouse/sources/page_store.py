"""Landed pages kept by harvest date, each once, so that a load reads only the dates it needs.

All pages of a harvest carry the same harvest time. So whatever belongs
together lies under one date, however late some of it landed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tubehouse.operators.warehouse import BATCH, append_rows, commit, create_table_if_absent, new_batch_id, read_table
from tubehouse.schemas import PAGE_SCHEMAS
from tubehouse.sources.pages import PageTables, distinct_pages


def _schema(kind: str) -> StructType:
    return StructType([*PAGE_SCHEMAS[kind], StructField("harvest_date", DateType())])


def dated(pages: DataFrame) -> DataFrame:
    """``pages`` with ``harvest_date``, the UTC date of their harvest."""
    return pages.withColumn("harvest_date", F.date_from_unix_date(F.floor(F.unix_seconds("harvested_at") / 86400).cast("int")))


def read_dates(spark: SparkSession, store: str, kind: str, dates: list[dt.date] | None = None, batch: str | None = None) -> DataFrame:
    """Stored pages of one table: of some harvest dates, or what one run stored; other folders are not read."""
    pages = read_table(spark, store, kind, _schema(kind))
    if dates is not None:
        pages = pages.where(F.col("harvest_date").isin(dates))
    return (pages if batch is None else pages.where(F.col(BATCH) == batch)).drop(BATCH)


def stored_pages(spark: SparkSession, store: str, dates: list[dt.date] | None = None, batch: str | None = None) -> PageTables:
    """The five tables of harvested pages, as :func:`read_dates` reads each."""
    return PageTables(*(read_dates(spark, store, kind, dates, batch) for kind in ("channel_pages", "upload_pages", "video_pages", "comment_pages", "playlist_pages")))


def store_pages(spark: SparkSession, tables: dict[str, DataFrame], store: str) -> str:
    """Append the pages of each table that are not stored yet; returns the run's id."""
    batch = new_batch_id()
    for kind, landed in tables.items():
        create_table_if_absent(spark, f"{store}/{kind}", _schema(kind))
        landed = dated(landed)
        dates = [r[0] for r in landed.select("harvest_date").distinct().collect()]  # a row per day
        known = read_dates(spark, store, kind, dates).select("harvest_date", "page_id")
        fresh = distinct_pages(landed).join(known, ["harvest_date", "page_id"], "left_anti")
        append_rows(fresh, f"{store}/{kind}", _schema(kind), batch, ("harvest_date",))
    commit(spark, store, batch)
    return batch


def describe_store(spark: SparkSession, tables: dict[str, DataFrame], store: str) -> DataFrame:
    """Per table and harvest date: stored pages, further copies of them among the landed ones, and items."""
    parts = []
    for kind, landed in tables.items():
        held = read_dates(spark, store, kind).groupBy("harvest_date").agg(F.count(F.lit(1)).alias("pages"), F.sum(F.size("items")).alias("items"))
        rows = dated(landed).groupBy("harvest_date").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(held.join(rows, "harvest_date").select(
            F.lit(kind).alias("table_name"), "harvest_date", "pages", (F.col("rows") - F.col("pages")).alias("copies"), "items"))
    return reduce(DataFrame.unionByName, parts)
