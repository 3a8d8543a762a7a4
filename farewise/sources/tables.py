"""Readers for the landed and stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` under one folder.
Readers return lazy DataFrames so that Catalyst prunes columns and pushes
filters into the Parquet scan; nothing is read until a query runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from farewise.session import use_utc

#: Tables this engine reads, by name.
TABLES = (
    "destination_catalog",
    "search_responses",
    "quote_responses",
    "offer_records",
    "stored_offers",
    "run_log",
    "crawl_output",
    "stored_rollup",
    "saved_searches",
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one table in ``folder`` (times are read as UTC)."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def destination_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "destination_catalog")


def search_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_responses")


def quote_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_responses")


def offer_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offer_records")


def stored_offers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_offers")


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_log")


def crawl_output(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_output")


def stored_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_rollup")
