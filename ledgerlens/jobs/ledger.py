"""Ledger jobs: the clean transaction table and the training ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.jobs.common import BUILD_LEDGER_CTE, CLEAN_LEDGER_CTE, clean_of, tables
from ledgerlens.operators import ledger as L
from ledgerlens.session import new_output_dir


def ledger_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transaction table plus a quarantine of rejected rows, both written.

    One pass: the resolved rows are written once, partitioned by outcome, so
    `<out>/outcome=clean` is the clean table and `<out>/outcome=quarantine`
    holds the rejected rows with their reason and arrival position.
    """
    t = tables(spark, folder)
    out = new_output_dir(spark, "ledger_clean")
    (L.ledger_outcomes(t.txn(), t.consumers(), t.categories())
     .write.mode("overwrite").partitionBy("outcome").parquet(out))
    return (spark.read.parquet(out).where(F.col("outcome") == "clean")
            .select(*L.CLEAN_COLUMNS))


def quarantine_of(spark: SparkSession, out: str) -> DataFrame:
    """The rejected rows of a table written by `ledger_clean` at `out`."""
    return (spark.read.parquet(out).where(F.col("outcome") == "quarantine")
            .select(*L.QUARANTINE_COLUMNS))


def ledger_build(spark: SparkSession, folder: str) -> DataFrame:
    """Training ledger (clean rows of labelled consumers with a product), written."""
    t = tables(spark, folder)
    built = L.build_ledger(clean_of(t), t.consumers(), t.categories())
    out = new_output_dir(spark, "ledger_build")
    built.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


CLEAN_LEDGER_SQL = f"WITH {CLEAN_LEDGER_CTE} SELECT * FROM clean"
BUILD_LEDGER_SQL = f"WITH {BUILD_LEDGER_CTE} SELECT * FROM built"
