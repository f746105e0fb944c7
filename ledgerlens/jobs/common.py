"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import ledger as L
from ledgerlens.session import new_output_dir, prepare, shared_dir
from ledgerlens.sources import Tables


def tables(spark: SparkSession, folder: str) -> Tables:
    shared_dir(spark)
    prepare(spark)
    return Tables(spark, folder)


def clean_of(t: Tables) -> DataFrame:
    """The clean ledger of the folder's raw transactions (a lazy plan)."""
    clean, _ = L.clean_ledger(t.txn(), t.consumers(), t.categories())
    return clean


def staged_clean(t: Tables) -> DataFrame:
    """The clean ledger without transaction ids, written once below the shared folder and read back.

    For jobs that read the clean ledger several times (quantiles, then
    aggregates, then gaps): the dedupe shuffle and validation joins run once,
    later passes scan parquet with column pruning and filter pushdown, and
    the lineage is cut, so a lost executor costs a re-read, not a
    re-derivation from raw rows.

    A consumer's rows are written side by side. An aggregate per consumer then
    leaves each task nearly reduced, where rows in the order of their ids would
    send a wide row for almost every transaction. Spark spreads a consumer
    with very many rows over several files.
    """
    out = new_output_dir(t.spark, "clean_ledger_stage")
    clean_of(t).drop("masked_transaction_id").hint("rebalance", "consumer_id").write.mode("overwrite").parquet(out)
    return t.spark.read.parquet(out)


def build_of(t: Tables) -> DataFrame:
    """The training ledger of the folder's tables (a lazy plan)."""
    return L.build_ledger(clean_of(t), t.consumers(), t.categories())


# The clean ledger in SQL: the last row per transaction id in file order,
# consumer matched ignoring case and surrounding spaces, required fields
# present and the category a known code. Used as a prefix by other queries.
CLEAN_LEDGER_CTE = """
raw_rows AS (SELECT *, row_number() OVER () AS arrival FROM ledger_txn),
winners AS (
  SELECT * FROM raw_rows
  QUALIFY row_number() OVER (PARTITION BY masked_transaction_id ORDER BY arrival DESC) = 1),
consumer_keys AS (
  SELECT upper(trim(masked_consumer_id)) AS consumer_key, min(masked_consumer_id) AS consumer_id
  FROM ledger_consumers WHERE masked_consumer_id IS NOT NULL GROUP BY 1),
clean AS (
  SELECT w.masked_transaction_id, k.consumer_id, w.posted_date, w.amount, w.category
  FROM winners w JOIN consumer_keys k ON upper(trim(w.masked_consumer_id)) = k.consumer_key
  WHERE w.posted_date IS NOT NULL AND w.amount IS NOT NULL
    AND w.category IN (SELECT code FROM txn_categories))
"""

# The training ledger in SQL, after CLEAN_LEDGER_CTE.
BUILD_LEDGER_CTE = CLEAN_LEDGER_CTE + """,
built AS (
  SELECT c.masked_transaction_id, c.consumer_id, c.posted_date, c.amount, c.category,
         t.description, k.evaluation_date, CAST(k.FPF_TARGET AS INTEGER) AS target,
         k.total_balance,
         CASE substr(c.consumer_id, 1, 3) WHEN 'C01' THEN 'Personal Loans'
              WHEN 'C04' THEN 'Personal Loans' WHEN 'C02' THEN 'Payday Loans'
              WHEN 'C03' THEN 'Credit Cards' END AS product,
         CAST(year(c.posted_date) AS INTEGER) AS posted_year
  FROM clean c JOIN ledger_consumers k ON c.consumer_id = k.masked_consumer_id
  JOIN txn_categories t ON c.category = t.code
  WHERE k.FPF_TARGET IS NOT NULL AND k.evaluation_date IS NOT NULL
    AND k.total_balance IS NOT NULL AND substr(c.consumer_id, 1, 3) IN ('C01','C02','C03','C04'))
"""
