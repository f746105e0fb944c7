"""Stored consumer features, brought up to date batch by batch.

A batch changes the consumers of its new or restated transactions and those that such
transactions belonged to before. Only their rows are read from the clean ledger and
aggregated again, since a restated amount can lower a maximum, which no sum of
differences shows. All other consumers keep their stored row.

The feature table is switched before the ledger. A run that stops between
the two leaves the old owners of the batch's transactions in the ledger, so the next run
finds the same consumers and writes the same features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.consumer import SEASONS, SIGN_SPLIT, consumer_aggregates
from ledgerlens.operators.ledger import CLEAN_COLUMNS, latest_per_id, validate, with_consumer
from ledgerlens.operators.upsert import (
    current_version, id_bucket, read_buckets, read_clean, replace_buckets, upsert_batch,
)
from ledgerlens.session import new_output_dir

STORED_FEATURES = ["consumer_id", *SIGN_SPLIT, "days_span", "total_debit", "total_credit", *SEASONS]


def stored_features(clean: DataFrame, consumers: DataFrame) -> DataFrame:
    """The stored columns, one row per consumer with clean rows."""
    return consumer_aggregates(with_consumer(clean, consumers)).select(*STORED_FEATURES)


def write_features(clean: DataFrame, consumers: DataFrame, path: str, buckets: int = 64) -> None:
    """Build the features of all consumers and make them the content of the table at `path`."""
    version = current_version(clean.sparkSession, path, buckets)
    replace_buckets(stored_features(clean, consumers), path, version, list(version.folders), "consumer_id")


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The feature table as its newest version has it."""
    empty = stored_features(spark.createDataFrame([], "masked_transaction_id string, consumer_id string, "
                                                  "posted_date timestamp_ntz, amount double, category int"),
                            spark.createDataFrame([], "masked_consumer_id string, evaluation_date date, "
                                                  "total_balance double, FPF_TARGET double"))
    return read_buckets(spark, path, current_version(spark, path), empty.schema)


def batch_changes(batch: DataFrame, consumers: DataFrame, categories: DataFrame, clean_path: str
                  ) -> tuple[DataFrame, DataFrame]:
    """The consumers whose clean rows differ once raw `batch` rows are merged, and all of their rows after it.

    The last row of a transaction id counts, and removes the transaction if it is invalid. Copies of known rows change nothing.
    """
    spark = batch.sparkSession
    staged = new_output_dir(spark, "batch_changes")
    validate(latest_per_id(batch), consumers, categories).write.parquet(f"{staged}/winners")
    winners = spark.read.parquet(f"{staged}/winners")
    ledger = read_clean(spark, clean_path).select(*CLEAN_COLUMNS)
    carried = winners.select(F.col("masked_transaction_id").alias("carried"))
    is_carried = F.col("masked_transaction_id").eqNullSafe(F.col("carried"))
    valid = winners.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    former = ledger.join(carried, is_carried, "left_semi")
    differing = valid.subtract(former).union(former.subtract(valid))
    differing.select("consumer_id").distinct().write.parquet(f"{staged}/changed")
    changed = spark.read.parquet(f"{staged}/changed")
    kept = ledger.join(changed, "consumer_id", "left_semi").join(carried, is_carried, "left_anti")
    return changed, kept.unionByName(valid.join(changed, "consumer_id", "left_semi"))


def replace_consumers(path: str, changed: DataFrame, fresh: DataFrame) -> None:
    """Put `fresh` rows in the place of the changed consumers' rows in the table at `path`."""
    spark = changed.sparkSession
    version = current_version(spark, path)
    buckets = [r[0] for r in changed.select(id_bucket(version.buckets, "consumer_id")).distinct().collect()]
    if buckets:
        kept = read_buckets(spark, path, version, fresh.schema, buckets).join(changed, "consumer_id", "left_anti")
        replace_buckets(kept.unionByName(fresh), path, version, buckets, "consumer_id")


def refresh_features(batch: DataFrame, consumers: DataFrame, categories: DataFrame, clean_path: str,
                     quarantine_path: str, features_path: str) -> None:
    """Merge raw batch rows (read with `read_txn`) into the clean ledger and the features of the consumers they change.

    A consumer left without clean rows leaves the feature table. A batch applied again changes nothing.
    """
    changed, rows = batch_changes(batch, consumers, categories, clean_path)
    replace_consumers(features_path, changed, stored_features(rows, consumers))
    upsert_batch(batch.sparkSession, batch, consumers, categories, clean_path, quarantine_path, rule="latest_wins")
