"""Clean, validate and join the transaction ledger.

Raw transactions carry re-deliveries (a later copy of a row, possibly with
other fields null) and restatements (the same transaction id with a new
amount). The last row of an id in arrival order is the one that counts. That
row is kept when it names a known consumer and has a posting time, an amount
and a known category code; otherwise it goes to a quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import normalized_id, product_of
from ledgerlens.operators.joins import small_side

CLEAN_COLUMNS = ["masked_transaction_id", "consumer_id", "posted_date", "amount", "category"]
BUILD_COLUMNS = CLEAN_COLUMNS + [
    "description", "evaluation_date", "target", "total_balance", "product", "posted_year",
]
_PAYLOAD = ["masked_consumer_id", "posted_date", "amount", "category"]


def latest_per_id(txn: DataFrame, order_cols=("src_file", "src_row")) -> DataFrame:
    """One row per transaction id: the last in arrival order.

    Spark keeps only the first row of each id in every task before the shuffle, so an id delivered many times
    sends one row per task, never all its copies to one task. (As an aggregation, each row would carry its
    arrival order twice, and the text in it would rule out a hash aggregation.)
    """
    last_first = Window.partitionBy("masked_transaction_id").orderBy(*[F.desc(c) for c in order_cols])
    return (txn.select("masked_transaction_id", *_PAYLOAD, *order_cols, F.row_number().over(last_first).alias("_place"))
            .where(F.col("_place") == 1).drop("_place"))


def consumer_keys(consumers: DataFrame) -> DataFrame:
    """Consumer id per normalised id (upper case, trimmed); one row per key."""
    return (consumers.where(F.col("masked_consumer_id").isNotNull())
            .groupBy(normalized_id("masked_consumer_id").alias("consumer_key"))
            .agg(F.min("masked_consumer_id").alias("consumer_id")))


def validate(rows: DataFrame, consumers: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach consumer_id (the consumers-table form) and a reject reason.

    `reason` is null for rows that pass. Both lookups are broadcast only
    after a bounded size check.
    """
    keys = small_side(consumer_keys(consumers))
    codes = small_side(categories.select(F.col("code").alias("category"),
                                         F.lit(True).alias("known_code")).distinct())
    joined = (rows.withColumn("consumer_key", normalized_id("masked_consumer_id"))
              .join(keys, "consumer_key", "left")
              .join(codes, "category", "left"))
    reason = (F.when(F.col("masked_consumer_id").isNull(), "consumer id null")
              .when(F.col("consumer_id").isNull(), "unknown consumer")
              .when(F.col("posted_date").isNull(), "posted_date null")
              .when(F.col("amount").isNull(), "amount null")
              .when(F.col("category").isNull(), "category null")
              .when(F.col("known_code").isNull(), "unknown category"))
    return joined.withColumn("reason", reason).drop("consumer_key", "known_code")


def resolve(txn: DataFrame, consumers: DataFrame, categories: DataFrame) -> DataFrame:
    """Winning row per id with its consumer id and reject reason."""
    return validate(latest_per_id(txn), consumers, categories)


def clean_ledger(txn: DataFrame, consumers: DataFrame, categories: DataFrame
                 ) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected) transactions from raw rows read with `read_txn`."""
    resolved = resolve(txn, consumers, categories)
    clean = resolved.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    rejected = resolved.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return clean, rejected


QUARANTINE_COLUMNS = ["masked_transaction_id", "masked_consumer_id", "posted_date", "amount",
                      "category", "reason", "src_file", "src_row"]
OUTCOME_COLUMNS = ["masked_transaction_id", "consumer_id", "masked_consumer_id", "posted_date",
                   "amount", "category", "reason", "src_file", "src_row", "outcome"]


def ledger_outcomes(txn: DataFrame, consumers: DataFrame, categories: DataFrame) -> DataFrame:
    """Clean and rejected rows in one frame, told apart by `outcome`.

    Written partitioned by `outcome` this gives the clean table and the
    quarantine from a single pass over the raw rows. Columns that only the
    quarantine needs are null on clean rows (parquet stores such runs almost
    for free), and `consumer_id` is null on rejected rows.
    """
    resolved = resolve(txn, consumers, categories)
    ok = F.col("reason").isNull()
    return resolved.select(
        "masked_transaction_id",
        F.when(ok, F.col("consumer_id")).alias("consumer_id"),
        F.when(~ok, F.col("masked_consumer_id")).alias("masked_consumer_id"),
        "posted_date", "amount", "category", "reason",
        F.when(~ok, F.col("src_file")).alias("src_file"),
        F.when(~ok, F.col("src_row")).alias("src_row"),
        F.when(ok, "clean").otherwise("quarantine").alias("outcome"))


def build_ledger(clean: DataFrame, consumers: DataFrame, categories: DataFrame) -> DataFrame:
    """Training ledger: clean rows of labelled consumers with a known product.

    Adds the category description, the consumer's evaluation date, label and
    balance, the product of the client prefix and the posting year; rows
    with any of these null are left out.
    """
    cons = small_side(consumers.select(
        F.col("masked_consumer_id").alias("consumer_id"), "evaluation_date",
        F.col("FPF_TARGET").cast("int").alias("target"), "total_balance")
        .where(F.col("target").isNotNull() & F.col("evaluation_date").isNotNull()
               & F.col("total_balance").isNotNull()
               & product_of("consumer_id").isNotNull()))
    cats = small_side(categories.select(F.col("code").alias("category"), "description"))
    return (clean.join(cons, "consumer_id", "inner")
            .join(cats, "category", "inner")
            .withColumn("product", product_of("consumer_id"))
            .withColumn("posted_year", F.year("posted_date"))
            .select(*BUILD_COLUMNS))


def with_consumer(clean: DataFrame, consumers: DataFrame) -> DataFrame:
    """Clean rows with the consumer's evaluation date and balance attached."""
    cons = small_side(consumers.select(F.col("masked_consumer_id").alias("consumer_id"),
                                       "evaluation_date", "total_balance", "FPF_TARGET"))
    return clean.join(cons, "consumer_id", "left")
