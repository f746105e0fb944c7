"""Monthly cash flow per consumer, and the training ledger as an export for sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.jobs.common import CLEAN_LEDGER_CTE, build_of, clean_of, tables
from ledgerlens.operators.stats import downcast_doubles
from ledgerlens.session import new_output_dir
from ledgerlens.sources.export import write_small_files


def monthly_cashflow(clean: DataFrame) -> DataFrame:
    """Credits, debits and their running totals for every month from a consumer's first row to the last.

    Rows are first summed per consumer and month, so a consumer's window holds as many rows as the history has
    months, however many transactions there are. Months without rows follow the month before them with 0.
    """
    amount = F.col("amount")
    sums = clean.groupBy("consumer_id", F.trunc("posted_date", "month").alias("month")).agg(
        F.count("*").alias("transactions"),
        F.sum(F.when(amount > 0, amount).otherwise(0.0)).alias("credits"),
        F.sum(F.when(amount < 0, amount).otherwise(0.0)).alias("debits"))
    in_order = Window.partitionBy("consumer_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.col("month"))
    own = {c: F.when(F.col("month") == F.col("summed"), F.col(c)).otherwise(F.lit(0)).alias(c)
           for c in ("transactions", "credits", "debits")}
    months = sums.withColumn("until", until).withColumnRenamed("month", "summed").select(
        "*", F.explode(F.expr("sequence(summed, until, interval 1 month)")).alias("month")).select(
        "consumer_id", "month", *own.values())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {f"cumulative_{c}": F.sum(c).over(so_far) for c in ("credits", "debits")}
    return (months.withColumn("net_flow", F.col("credits") + F.col("debits")).withColumns(totals)
            .withColumn("customer_value", F.col("cumulative_credits") - F.col("cumulative_debits")))


def consumer_monthly_cashflow(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly statement of every consumer, written."""
    out = new_output_dir(spark, "consumer_monthly_cashflow")
    monthly_cashflow(clean_of(tables(spark, folder))).write.parquet(out)
    return spark.read.parquet(out)


def ledger_compact_export(spark: SparkSession, folder: str) -> DataFrame:
    """The training ledger in single precision, in files small enough to share, read back as one table."""
    out = new_output_dir(spark, "ledger_compact_export")
    write_small_files(downcast_doubles(build_of(tables(spark, folder))), out, "transaction")
    return spark.read.parquet(out)


MONTHLY_CASHFLOW_SQL = f"""
WITH {CLEAN_LEDGER_CTE},
sums AS (
  SELECT consumer_id, CAST(date_trunc('month', posted_date) AS DATE) AS month, count(*) AS transactions,
    coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS credits,
    coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS debits
  FROM clean GROUP BY 1, 2),
months AS (
  SELECT consumer_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sums GROUP BY consumer_id),
filled AS (
  SELECT consumer_id, month, coalesce(transactions, 0) AS transactions, coalesce(credits, 0) AS credits,
    coalesce(debits, 0) AS debits
  FROM months LEFT JOIN sums USING (consumer_id, month))
SELECT *, credits + debits AS net_flow, sum(credits) OVER w AS cumulative_credits,
  sum(debits) OVER w AS cumulative_debits, sum(credits - debits) OVER w AS customer_value
FROM filled WINDOW w AS (PARTITION BY consumer_id ORDER BY month)
"""
