"""Exploratory jobs over the raw, clean and training ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import product_of
from ledgerlens.jobs.common import BUILD_LEDGER_CTE, CLEAN_LEDGER_CTE, build_of, clean_of, tables
from ledgerlens.operators import eda as X
from ledgerlens.operators import stats as S
from ledgerlens.operators.joins import small_side
from ledgerlens.operators.ledger import BUILD_COLUMNS, CLEAN_COLUMNS
from ledgerlens.session import new_output_dir
from ledgerlens.sources.tables import (
    CATEGORY_SCHEMA, CONSUMER_SCHEMA, TXN_SCHEMA,
)


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the inputs and of the clean and training ledgers."""
    t = tables(spark, folder)
    parts = [
        X.shape(t.txn(), "ledger_txn", len(TXN_SCHEMA)),
        X.shape(t.consumers(), "ledger_consumers", len(CONSUMER_SCHEMA)),
        X.shape(t.categories(), "txn_categories", len(CATEGORY_SCHEMA)),
        X.shape(clean_of(t), "ledger_clean", len(CLEAN_COLUMNS)),
        X.shape(build_of(t), "ledger_build", len(BUILD_COLUMNS)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct consumers, transactions and categories, raw and clean."""
    t = tables(spark, folder)
    raw, clean = t.txn(), clean_of(t)
    parts = [X.distinct_count(raw, "ledger_txn", c)
             for c in ("masked_consumer_id", "masked_transaction_id", "category")]
    parts += [X.distinct_count(clean, "ledger_clean", c)
              for c in ("consumer_id", "masked_transaction_id", "category")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NULL_COLUMNS = ["masked_transaction_id", "masked_consumer_id", "posted_date", "amount", "category",
                "description", "evaluation_date", "FPF_TARGET", "total_balance", "product"]


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null count per column of the raw ledger joined to categories and consumers."""
    t = tables(spark, folder)
    cats = small_side(t.categories().withColumnRenamed("code", "category"))
    joined = (t.txn().join(cats, "category", "left")
              .join(small_side(t.consumers()), "masked_consumer_id", "left")
              .withColumn("product", product_of("masked_consumer_id")))
    return X.null_counts(joined, NULL_COLUMNS)


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per category with its description, most frequent first."""
    t = tables(spark, folder)
    counts = X.frequencies(clean_of(t), "category")
    cats = small_side(t.categories().withColumnRenamed("code", "category"))
    from pyspark.sql import Window
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("category")))
    return (counts.join(cats, "category", "left")
            .select("category", "description", "rows", rank.cast("int").alias("rank")))


def top_consumers_by_rows(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The consumers with the most clean transactions."""
    return X.top_k(clean_of(tables(spark, folder)), "consumer_id", k)


def daily_txn_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per posting day, empty days as 0."""
    return X.daily_counts(clean_of(tables(spark, folder)))


def monthly_txn_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per month (labelled by month end), empty months as 0."""
    return X.monthly_counts(clean_of(tables(spark, folder)))


def daily_debit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and count of debits per posting day."""
    clean = clean_of(tables(spark, folder))
    return (clean.where(F.col("amount") < 0)
            .groupBy(F.to_date("posted_date").alias("day"))
            .agg(F.sum("amount").alias("total_debit"), F.count(F.lit(1)).alias("n_debits")))


def credit_category_means(spark: SparkSession, folder: str) -> DataFrame:
    """Means of the numeric training-ledger columns over credits, per description."""
    built = build_of(tables(spark, folder))
    return (built.where(F.col("amount") > 0).groupBy("description")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("amount").alias("mean_amount"),
                 F.avg("total_balance").alias("mean_total_balance"),
                 F.avg("target").alias("mean_target")))


def amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Credit amounts of defaulted consumers in 100 bins over [10, 400]."""
    built = build_of(tables(spark, folder))
    rows = built.where((F.col("target") == 1) & (F.col("amount") > 0))
    return X.fixed_histogram(rows, "amount", 10.0, 400.0, 100)


def category_label_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Training-ledger rows per (description, target)."""
    built = build_of(tables(spark, folder))
    return built.groupBy("description", "target").agg(F.count(F.lit(1)).alias("rows"))


CORRELATION_COLUMNS = ["amount", "category", "total_balance", "target", "posted_year"]


def amount_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of the numeric training-ledger columns, long form."""
    return S.correlations(build_of(tables(spark, folder)), CORRELATION_COLUMNS)


# Options with which a CSV file returns what was written: posting times to the microsecond, white space around
# texts, line breaks inside them, and empty texts apart from nulls.
EXACT_CSV = {"header": True, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd",
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "multiLine": True, "escape": '"',
             "nullValue": r"\N"}


def head_sample_export(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """First n training-ledger rows by transaction id, written as one CSV file."""
    built = build_of(tables(spark, folder))
    head = built.orderBy("masked_transaction_id").limit(n)
    out = new_output_dir(spark, "head_sample_export")
    head.coalesce(1).write.options(**EXACT_CSV).csv(out)
    return spark.read.schema(built.schema).options(**EXACT_CSV).csv(out)


def row_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Reproducible sample of training-ledger rows chosen by transaction id."""
    built = build_of(tables(spark, folder))
    return X.hash_sample(built, "masked_transaction_id", fraction, seed).select(
        "masked_transaction_id", "consumer_id")


def train_test_split(spark: SparkSession, folder: str, test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """80/20 split of labelled consumers with a product, by consumer-id hash."""
    cons = tables(spark, folder).consumers()
    labelled = cons.where(F.col("FPF_TARGET").isNotNull()
                          & product_of("masked_consumer_id").isNotNull())
    return X.hash_split(labelled, "masked_consumer_id", test_share, seed).select(
        "masked_consumer_id", F.col("FPF_TARGET").cast("int").alias("label"), "split")


def label_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Two-character client prefix and consumer id as integers in sorted order."""
    built = build_of(tables(spark, folder)).withColumn(
        "prefix", F.substring("consumer_id", 1, 2))
    products = X.dense_codes(built, "prefix", "product_code")
    consumers = X.dense_codes(built, "consumer_id", "consumer_code")
    return (built.join(small_side(products), "prefix", "left")
            .join(small_side(consumers), "consumer_id", "left")
            .select("masked_transaction_id", "consumer_id", "product_code", "consumer_code"))


def txn_grain_features(spark: SparkSession, folder: str) -> DataFrame:
    """Date parts of posting and evaluation dates and one-hot category codes."""
    built = build_of(tables(spark, folder))
    return built.select(
        "masked_transaction_id",
        F.year("posted_date").alias("posted_date_year"),
        F.month("posted_date").alias("posted_date_month"),
        F.dayofmonth("posted_date").alias("posted_date_day"),
        F.year("evaluation_date").alias("evaluation_date_year"),
        F.month("evaluation_date").alias("evaluation_date_month"),
        F.dayofmonth("evaluation_date").alias("evaluation_date_day"),
        *X.category_one_hot())


def consumer_aggregates_joined(spark: SparkSession, folder: str) -> DataFrame:
    """Per-consumer counts and means of credits and debits on every ledger row."""
    built = build_of(tables(spark, folder))
    amt = F.col("amount")
    per = built.groupBy("consumer_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.avg(F.when(amt > 0, amt)).alias("mean_credit"),
        F.count_if(amt > 0).alias("n_credits"),
        F.avg(F.when(amt < 0, amt)).alias("mean_debit"),
        F.count_if(amt < 0).alias("n_debits"))
    return X.joined_back(built.select("masked_transaction_id", "consumer_id"), per, "consumer_id").select(
        "masked_transaction_id", "consumer_id", "n_transactions", "mean_credit", "n_credits",
        "mean_debit", "n_debits")


def mean_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Null balances replaced by the mean of known balances, with a filled flag."""
    cons = tables(spark, folder).consumers()
    return S.mean_impute(cons, "total_balance").select("masked_consumer_id", "total_balance",
                                                       "was_null")


def balance_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Balances in four equal-width bins between min and max."""
    cons = tables(spark, folder).consumers()
    return S.equal_width_bins(cons, "total_balance", 4).select(
        "masked_consumer_id", "total_balance", "bin")


def amount_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate amount quantiles of the clean ledger beside the exact ones."""
    clean = clean_of(tables(spark, folder))
    return S.approx_vs_exact(clean, "amount", [0.01, 0.05, 0.25, 0.75, 0.95, 0.99], accuracy)


# ---------------------------------------------------------------- reference SQL

TABLE_SHAPES_SQL = f"""
WITH {BUILD_LEDGER_CTE}
SELECT 'ledger_txn' AS frame, count(*) AS n_rows, 5 AS n_columns FROM ledger_txn
UNION ALL SELECT 'ledger_consumers', count(*), 4 FROM ledger_consumers
UNION ALL SELECT 'txn_categories', count(*), 2 FROM txn_categories
UNION ALL SELECT 'ledger_clean', count(*), 5 FROM clean
UNION ALL SELECT 'ledger_build', count(*), 11 FROM built
"""

DISTINCT_COUNTS_SQL = f"""
WITH {CLEAN_LEDGER_CTE}
SELECT 'ledger_txn' AS frame, 'masked_consumer_id' AS column_name, count(DISTINCT masked_consumer_id) AS distinct FROM ledger_txn
UNION ALL SELECT 'ledger_txn', 'masked_transaction_id', count(DISTINCT masked_transaction_id) FROM ledger_txn
UNION ALL SELECT 'ledger_txn', 'category', count(DISTINCT category) FROM ledger_txn
UNION ALL SELECT 'ledger_clean', 'consumer_id', count(DISTINCT consumer_id) FROM clean
UNION ALL SELECT 'ledger_clean', 'masked_transaction_id', count(DISTINCT masked_transaction_id) FROM clean
UNION ALL SELECT 'ledger_clean', 'category', count(DISTINCT category) FROM clean
"""

NULL_COUNTS_SQL = """
WITH j AS (
  SELECT t.*, c.description, k.evaluation_date, k.FPF_TARGET, k.total_balance,
    CASE substr(t.masked_consumer_id, 1, 3) WHEN 'C01' THEN 'Personal Loans'
      WHEN 'C04' THEN 'Personal Loans' WHEN 'C02' THEN 'Payday Loans'
      WHEN 'C03' THEN 'Credit Cards' END AS product
  FROM ledger_txn t LEFT JOIN txn_categories c ON t.category = c.code
  LEFT JOIN ledger_consumers k ON t.masked_consumer_id = k.masked_consumer_id)
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM j"
    for c in NULL_COLUMNS)

CATEGORY_FREQUENCIES_SQL = f"""
WITH {CLEAN_LEDGER_CTE},
c AS (SELECT category, count(*) AS rows FROM clean GROUP BY category)
SELECT c.category, t.description, c.rows,
  CAST(row_number() OVER (ORDER BY c.rows DESC, c.category) AS INTEGER) AS rank
FROM c LEFT JOIN txn_categories t ON c.category = t.code
"""

TOP_CONSUMERS_SQL = f"""
WITH {CLEAN_LEDGER_CTE},
c AS (SELECT consumer_id, count(*) AS rows FROM clean GROUP BY consumer_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, consumer_id) AS INTEGER) AS rank, consumer_id, rows
FROM c ORDER BY rows DESC, consumer_id LIMIT 15
"""

DAILY_TXN_COUNTS_SQL = f"""
WITH {CLEAN_LEDGER_CTE},
c AS (SELECT CAST(posted_date AS DATE) AS day, count(*) AS rows FROM clean GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT d.day, coalesce(c.rows, 0) AS rows FROM d LEFT JOIN c USING (day)
"""

MONTHLY_TXN_COUNTS_SQL = f"""
WITH {CLEAN_LEDGER_CTE},
c AS (SELECT last_day(CAST(posted_date AS DATE)) AS month_end, count(*) AS rows FROM clean GROUP BY 1),
m AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(month_end)),
          date_trunc('month', max(month_end)), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM c)
SELECT m.month_end, coalesce(c.rows, 0) AS rows FROM m LEFT JOIN c USING (month_end)
"""

DAILY_DEBIT_TOTALS_SQL = f"""
WITH {CLEAN_LEDGER_CTE}
SELECT CAST(posted_date AS DATE) AS day, sum(amount) AS total_debit, count(*) AS n_debits
FROM clean WHERE amount < 0 GROUP BY 1
"""

CREDIT_CATEGORY_MEANS_SQL = f"""
WITH {BUILD_LEDGER_CTE}
SELECT description, count(*) AS n, avg(amount) AS mean_amount, avg(total_balance) AS mean_total_balance,
  avg(target) AS mean_target
FROM built WHERE amount > 0 GROUP BY description
"""

AMOUNT_HISTOGRAM_SQL = f"""
WITH {BUILD_LEDGER_CTE},
r AS (SELECT least(CAST(floor((CAST(amount AS DECIMAL(30,10)) - 10) / CAST(3.9 AS DECIMAL(30,10))) AS INTEGER) + 1, 100) AS bin
      FROM built WHERE target = 1 AND amount > 0 AND amount >= 10 AND amount <= 400),
c AS (SELECT bin, count(*) AS count FROM r GROUP BY bin),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 101) t(i))
SELECT g.bin, 10 + 3.9 * (g.bin - 1) AS lower, 10 + 3.9 * g.bin AS upper, coalesce(c.count, 0) AS count
FROM g LEFT JOIN c USING (bin)
"""

CATEGORY_LABEL_CROSSTAB_SQL = f"""
WITH {BUILD_LEDGER_CTE}
SELECT description, target, count(*) AS rows FROM built GROUP BY 1, 2
"""

AMOUNT_CORRELATIONS_SQL = f"""
WITH {BUILD_LEDGER_CTE},
v AS (SELECT CAST(amount AS DOUBLE) AS amount, CAST(category AS DOUBLE) AS category,
             CAST(total_balance AS DOUBLE) AS total_balance, CAST(target AS DOUBLE) AS target,
             CAST(posted_year AS DOUBLE) AS posted_year FROM built)
""" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS corr FROM v"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)

HEAD_SAMPLE_EXPORT_SQL = f"""
WITH {BUILD_LEDGER_CTE}
SELECT * FROM built ORDER BY masked_transaction_id LIMIT 1000
"""

MEAN_IMPUTATION_SQL = """
SELECT masked_consumer_id, coalesce(total_balance, (SELECT avg(total_balance) FROM ledger_consumers)) AS total_balance,
  total_balance IS NULL AS was_null
FROM ledger_consumers
"""

BALANCE_BINS_SQL = """
WITH r AS (SELECT min(total_balance) AS lo, max(total_balance) AS hi FROM ledger_consumers)
SELECT masked_consumer_id, total_balance,
  CAST(CASE WHEN hi = lo THEN 1
       ELSE least(greatest(1 + (total_balance > lo + 1 * (hi - lo) / 4)::INT + (total_balance > lo + 2 * (hi - lo) / 4)::INT
            + (total_balance > lo + 3 * (hi - lo) / 4)::INT, 1), 4) END AS INTEGER) AS bin
FROM ledger_consumers, r WHERE total_balance IS NOT NULL
"""

TXN_GRAIN_FEATURES_SQL = f"""
WITH {BUILD_LEDGER_CTE}
SELECT masked_transaction_id,
  CAST(year(posted_date) AS INTEGER) AS posted_date_year, CAST(month(posted_date) AS INTEGER) AS posted_date_month,
  CAST(day(posted_date) AS INTEGER) AS posted_date_day,
  CAST(year(evaluation_date) AS INTEGER) AS evaluation_date_year,
  CAST(month(evaluation_date) AS INTEGER) AS evaluation_date_month,
  CAST(day(evaluation_date) AS INTEGER) AS evaluation_date_day,
  {", ".join(f"CAST(category = {c} AS INTEGER) AS code_{c}" for c in range(37))}
FROM built
"""

CONSUMER_AGGREGATES_JOINED_SQL = f"""
WITH {BUILD_LEDGER_CTE},
p AS (SELECT consumer_id, count(*) AS n_transactions,
        avg(amount) FILTER (WHERE amount > 0) AS mean_credit, count(*) FILTER (WHERE amount > 0) AS n_credits,
        avg(amount) FILTER (WHERE amount < 0) AS mean_debit, count(*) FILTER (WHERE amount < 0) AS n_debits
      FROM built GROUP BY consumer_id)
SELECT b.masked_transaction_id, b.consumer_id, n_transactions, mean_credit, n_credits, mean_debit, n_debits
FROM built b JOIN p USING (consumer_id)
"""

LABEL_ENCODING_SQL = f"""
WITH {BUILD_LEDGER_CTE}
SELECT masked_transaction_id, consumer_id,
  CAST(dense_rank() OVER (ORDER BY substr(consumer_id, 1, 2)) - 1 AS INTEGER) AS product_code,
  CAST(dense_rank() OVER (ORDER BY consumer_id) - 1 AS INTEGER) AS consumer_code
FROM built
"""
