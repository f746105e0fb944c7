"""Declared schemas and readers for the input tables.

Every reader takes the path it reads; nothing here names a data folder.
Transactions keep their arrival position (file path and row number inside
the file) because re-deliveries and restatements are resolved by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TXN_SCHEMA = T.StructType([
    T.StructField("masked_transaction_id", T.StringType()),
    T.StructField("masked_consumer_id", T.StringType()),
    T.StructField("posted_date", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("category", T.IntegerType()),
])

CONSUMER_SCHEMA = T.StructType([
    T.StructField("masked_consumer_id", T.StringType()),
    T.StructField("evaluation_date", T.DateType()),
    T.StructField("FPF_TARGET", T.DoubleType()),
    T.StructField("total_balance", T.DoubleType()),
])

CATEGORY_SCHEMA = T.StructType([
    T.StructField("code", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

# Quotes arrive as text: US dates and prices with thousands separators.
QUOTE_SCHEMA = T.StructType([
    T.StructField(name, T.StringType()) for name in ("Date", "Open", "High", "Low", "Close")
])

EVENT_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("kind", T.StringType()),
])

SCORE_SCHEMA = T.StructType([
    T.StructField("masked_consumer_id", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampNTZType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("pred", T.IntegerType()),
])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path.endswith(".csv"):
        return spark.read.schema(schema).option("header", True).csv(path)
    return spark.read.schema(schema).parquet(path)


def read_txn(spark: SparkSession, path: str) -> DataFrame:
    """Raw transactions from one parquet file or a folder of them.

    Adds `src_file` and `src_row`: together they give the arrival order
    (files in path order, rows in file order), so the result does not depend
    on how many files the table was split into, or on how Spark splits them.
    """
    df = spark.read.schema(TXN_SCHEMA).parquet(path)
    return df.select(
        *TXN_SCHEMA.fieldNames(),
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.row_index").alias("src_row"),
    )


def read_consumers(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, CONSUMER_SCHEMA)


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, CATEGORY_SCHEMA)


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Daily index quotes as delivered (parquet or CSV with a header)."""
    return _read(spark, path, QUOTE_SCHEMA)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, EVENT_SCHEMA)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, SCORE_SCHEMA)


class Tables:
    """The ledger tables of one folder, `<folder>/<name>.parquet` each."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def txn(self) -> DataFrame:
        return read_txn(self.spark, self.path("ledger_txn"))

    def consumers(self) -> DataFrame:
        return read_consumers(self.spark, self.path("ledger_consumers"))

    def categories(self) -> DataFrame:
        return read_categories(self.spark, self.path("txn_categories"))

    def quotes(self) -> DataFrame:
        return read_quotes(self.spark, self.path("market_quotes"))

    def events(self) -> DataFrame:
        return read_events(self.spark, self.path("spending_events"))

    def scores(self) -> DataFrame:
        return read_scores(self.spark, self.path("risk_scores"))
