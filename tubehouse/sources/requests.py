"""Requests to harvest channels, as analysts typed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubehouse.schemas import HARVEST_REQUESTS


def read_harvest_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HARVEST_REQUESTS).parquet(path)
