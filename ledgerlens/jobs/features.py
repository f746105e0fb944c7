"""Consumer feature jobs: one row per consumer with transactions in the clean ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import LOAN_CODES, PAYCHECK, YEARS
from ledgerlens.operators import ledger as L
from ledgerlens.operators.consumer import (
    BEHAVIOUR, CATEGORY_PIVOT, DAILY_RATE, SEASONS, SIGN_SPLIT, TRAILING,
    consumer_aggregates, day_gaps,
)
from ledgerlens.operators.joins import small_side
from ledgerlens.operators.stats import cv
from ledgerlens.plans import features as FT
from ledgerlens.jobs.common import CLEAN_LEDGER_CTE, clean_of, staged_clean, tables
from ledgerlens.sources import Tables


def _aggregates(t: Tables, days: int = 90) -> DataFrame:
    led = L.with_consumer(clean_of(t), t.consumers())
    return consumer_aggregates(led, days)


# ---------------------------------------------------------------- consumer features

def sign_split_features(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and max/min/mean/count of debits and credits per consumer."""
    return _aggregates(tables(spark, folder)).select("consumer_id", *SIGN_SPLIT)


def daily_rate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Debit, credit and row totals per day of span (first posting to evaluation)."""
    return _aggregates(tables(spark, folder)).select("consumer_id", *DAILY_RATE)


def category_pivot_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer and category: total, sample std and total per day of span."""
    return _aggregates(tables(spark, folder)).select("consumer_id", *CATEGORY_PIVOT)


def trailing_window_features(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Fourteen measures over the trailing window before the evaluation date."""
    t = tables(spark, folder)
    led = L.with_consumer(staged_clean(t), t.consumers())
    agg = consumer_aggregates(led, days)
    gaps = day_gaps(led, days)
    return agg.join(gaps, "consumer_id", "left").select("consumer_id", *TRAILING)


def behaviour_flag_features(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Overspending, overdraft, salary, diversity and gap indicators."""
    t = tables(spark, folder)
    led = L.with_consumer(staged_clean(t), t.consumers())
    agg = consumer_aggregates(led, days)
    gaps = day_gaps(led, days)
    return agg.join(gaps, "consumer_id", "left").select("consumer_id", *BEHAVIOUR)


def season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Signed amount totals by season of posting, over full history."""
    return _aggregates(tables(spark, folder)).select("consumer_id", *SEASONS)


def _scalar_layer(spark: SparkSession, folder: str, name: str, with_stats: bool) -> DataFrame:
    t = tables(spark, folder)
    several_passes = with_stats or name == "quantile_flag_features"
    clean = staged_clean(t) if several_passes else clean_of(t)
    led = L.with_consumer(clean, t.consumers())
    if name == "quantile_flag_features":
        base = FT.base_features(clean, t.consumers())
    else:
        base = consumer_aggregates(led)
    if with_stats:
        base = FT.with_population_stats(base)
    layer = FT.SCALAR_LAYERS[name]()
    return base.select("consumer_id", *[v.alias(k) for k, v in layer.items()])


def behaviour_scalar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Debit range ratio, cost flags, per-day rate, logs, proportions, efficiency."""
    return _scalar_layer(spark, folder, "behaviour_scalar_features", False)


def income_ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    """Credit and debit totals, net flow and income-based ratios."""
    return _scalar_layer(spark, folder, "income_ratio_features", False)


def spending_ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    """Essential versus non-essential spending, shares and high-spending flags."""
    return _scalar_layer(spark, folder, "spending_ratio_features", True)


def utilisation_features(spark: SparkSession, folder: str) -> DataFrame:
    """Credit utilisation, expense and loan servicing against paycheck."""
    return _scalar_layer(spark, folder, "utilisation_features", False)


def evaluation_calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Month, high-season flag and one-hot weekday of the evaluation date."""
    return _scalar_layer(spark, folder, "evaluation_calendar_features", False)


def quantile_flag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Flags against population quantiles and shares beyond global amount quartiles."""
    return _scalar_layer(spark, folder, "quantile_flag_features", True)


def transform_features(spark: SparkSession, folder: str) -> DataFrame:
    """Powers, logs and product of average credit and debit, and change vs previous id."""
    base = _aggregates(tables(spark, folder))
    out = base.select("consumer_id", "average_credit_amount",
                      *[v.alias(k) for k, v in FT.transforms().items()])
    return FT.with_credit_rate_change(out).drop("average_credit_amount")


def population_cv_features(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of variation across consumers, attached to every consumer."""
    base = _aggregates(tables(spark, folder))
    stats = base.agg(
        cv("average_credit_amount").alias("credit_amount_cv"),
        cv("average_debit_amount").alias("debit_amount_cv"),
        cv("count_of_credits").alias("credit_transactions_cv"),
        cv("count_of_debits").alias("debit_transactions_cv"),
    )
    return base.select("consumer_id").crossJoin(F.broadcast(stats))


def income_spending_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Category codes seen on credits (income) and on debits (spending)."""
    clean = clean_of(tables(spark, folder))
    return (clean.where(F.col("amount") != 0)
            .groupBy(F.when(F.col("amount") > 0, "income").otherwise("spending").alias("kind"),
                     "category")
            .agg(F.count(F.lit(1)).alias("rows")))


def yearly_category_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and mean of amounts per year for paycheck, income, spending and loan codes."""
    clean = clean_of(tables(spark, folder))
    return yearly_blocks(clean)


def yearly_blocks(clean: DataFrame, years: list[int] = YEARS) -> DataFrame:
    """Wide yearly sums and means per consumer for the four category groups.

    Group membership of INCOME and SPENDING is by code (codes seen with a
    positive or a negative amount); the code sets are at most the size of
    the category lookup and are broadcast after a size check.
    """
    signs = (clean.where(F.col("amount") != 0)
             .groupBy("category")
             .agg(F.max(F.col("amount") > 0).alias("is_income"),
                  F.max(F.col("amount") < 0).alias("is_spending")))
    rows = clean.join(small_side(signs), "category", "left").withColumn(
        "year", F.year("posted_date"))
    groups = {
        "PAYCHECK": F.col("category") == PAYCHECK,
        "INCOME": F.coalesce(F.col("is_income"), F.lit(False)),
        "SPENDING": F.coalesce(F.col("is_spending"), F.lit(False)),
        "LOAN": F.col("category").isin(LOAN_CODES),
    }
    aggs = []
    for g, member in groups.items():
        for y in years:
            aggs.append(F.sum(F.when(member & (F.col("year") == y), F.col("amount")))
                        .alias(f"{g}_total_transactions_{y}"))
        for y in years:
            aggs.append(F.avg(F.when(member & (F.col("year") == y), F.col("amount")))
                        .alias(f"{g}_average_transaction_amount_{y}"))
    return rows.groupBy("consumer_id").agg(*aggs)


# ---------------------------------------------------------------- reference SQL

_CONSUMER_EVAL = """
with_eval AS (
  SELECT c.*, k.evaluation_date, k.total_balance
  FROM clean c LEFT JOIN ledger_consumers k ON c.consumer_id = k.masked_consumer_id)
"""

SIGN_SPLIT_SQL = f"""
WITH {CLEAN_LEDGER_CTE}
SELECT consumer_id,
  count(*) AS transactions_count,
  coalesce(max(amount) FILTER (WHERE amount < 0), 0) AS max_debit_amount,
  coalesce(min(amount) FILTER (WHERE amount < 0), 0) AS min_debit_amount,
  coalesce(avg(amount) FILTER (WHERE amount < 0), 0) AS average_debit_amount,
  coalesce(max(amount) FILTER (WHERE amount > 0), 0) AS max_credit_amount,
  coalesce(min(amount) FILTER (WHERE amount > 0), 0) AS min_credit_amount,
  coalesce(avg(amount) FILTER (WHERE amount > 0), 0) AS average_credit_amount,
  count(*) FILTER (WHERE amount > 0) AS count_of_credits,
  count(*) FILTER (WHERE amount < 0) AS count_of_debits
FROM clean GROUP BY consumer_id
"""

DAILY_RATE_SQL = f"""
WITH {CLEAN_LEDGER_CTE}, {_CONSUMER_EVAL},
agg AS (
  SELECT consumer_id,
    CAST(CASE WHEN max(evaluation_date) IS NULL THEN 1
         ELSE greatest(datesub('day', min(posted_date), CAST(max(evaluation_date) AS TIMESTAMP)), 1)
         END AS INTEGER) AS days_span,
    coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS total_debit,
    coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS total_credit,
    count(*) AS transaction_count
  FROM with_eval GROUP BY consumer_id)
SELECT *, total_debit / days_span AS average_debit_spending,
  total_credit / days_span AS average_credit_spending,
  transaction_count / days_span AS average_transaction_frequency
FROM agg
"""

SEASON_TOTALS_SQL = f"""
WITH {CLEAN_LEDGER_CTE},
s AS (SELECT consumer_id, amount, CAST(floor((month(posted_date) % 12) / 3) + 1 AS INTEGER) AS season
      FROM clean)
SELECT consumer_id,
  coalesce(sum(amount) FILTER (WHERE season = 1), 0) AS season1,
  coalesce(sum(amount) FILTER (WHERE season = 2), 0) AS season2,
  coalesce(sum(amount) FILTER (WHERE season = 3), 0) AS season3,
  coalesce(sum(amount) FILTER (WHERE season = 4), 0) AS season4
FROM s GROUP BY consumer_id
"""

INCOME_SPENDING_CODES_SQL = f"""
WITH {CLEAN_LEDGER_CTE}
SELECT CASE WHEN amount > 0 THEN 'income' ELSE 'spending' END AS kind, category, count(*) AS rows
FROM clean WHERE amount <> 0 GROUP BY 1, 2
"""

_ROWS_WITH_GAPS = """
g AS (
  SELECT *,
    datesub('day', lag(posted_date) OVER (PARTITION BY consumer_id
            ORDER BY posted_date, masked_transaction_id), posted_date) AS gap,
    coalesce(evaluation_date IS NOT NULL
      AND CAST(posted_date AS DATE) >= evaluation_date - INTERVAL 90 DAY
      AND CAST(posted_date AS DATE) <= evaluation_date, false) AS in_w,
    hour(posted_date) AS hr,
    isodow(posted_date) >= 6 AS weekend
  FROM with_eval)
"""

TRAILING_WINDOW_SQL = f"""
WITH {CLEAN_LEDGER_CTE}, {_CONSUMER_EVAL}, {_ROWS_WITH_GAPS},
hours AS (SELECT consumer_id, hr, count(*) AS n FROM g WHERE in_w AND amount < 0 GROUP BY 1, 2),
peak AS (SELECT consumer_id, hr FROM hours
         QUALIFY row_number() OVER (PARTITION BY consumer_id ORDER BY n DESC, hr) = 1),
agg AS (
  SELECT consumer_id,
    CAST(coalesce(avg(gap) FILTER (WHERE in_w), 0) AS DOUBLE) AS avg_days_between_transactions,
    CAST(coalesce(max(gap) FILTER (WHERE in_w), 0) AS DOUBLE) AS max_days_between_transactions,
    CAST(coalesce(min(gap) FILTER (WHERE in_w), 0) AS DOUBLE) AS min_days_between_transactions,
    count(*) FILTER (WHERE in_w AND abs(amount) > 1000) AS high_value_transactions,
    count(*) FILTER (WHERE in_w AND abs(amount) < 10) AS low_value_transactions,
    coalesce(avg(total_balance) FILTER (WHERE in_w), 0) AS avg_balance_before_transactions,
    sum(amount) FILTER (WHERE in_w AND amount < 0 AND weekend) AS we,
    sum(amount) FILTER (WHERE in_w AND amount < 0 AND NOT weekend) AS wd,
    coalesce(stddev_samp(amount) FILTER (WHERE in_w AND amount < 0), 0) AS spending_variability,
    count(*) FILTER (WHERE in_w AND amount > 500) AS frequency_of_large_deposits,
    count(*) FILTER (WHERE in_w AND amount < -500) AS frequency_of_large_withdrawals,
    count(*) FILTER (WHERE in_w AND amount > 0 AND amount < 100) AS frequency_of_small_deposits,
    count(*) FILTER (WHERE in_w AND amount > -100 AND amount < 0) AS frequency_of_small_withdrawals
  FROM g GROUP BY consumer_id)
SELECT a.consumer_id, avg_days_between_transactions, max_days_between_transactions,
  min_days_between_transactions, high_value_transactions, low_value_transactions,
  avg_balance_before_transactions, CAST(coalesce(p.hr, 0) AS INTEGER) AS peak_spending_hours,
  coalesce(we / nullif(wd, 0), 0) AS weekend_spending_ratio,
  coalesce(wd / nullif(we, 0), 0) AS weekday_spending_ratio,
  spending_variability, frequency_of_large_deposits, frequency_of_large_withdrawals,
  frequency_of_small_deposits, frequency_of_small_withdrawals
FROM agg a LEFT JOIN peak p USING (consumer_id)
"""

BEHAVIOUR_FLAG_SQL = f"""
WITH {CLEAN_LEDGER_CTE}, {_CONSUMER_EVAL}, {_ROWS_WITH_GAPS}
SELECT consumer_id,
  coalesce(sum(amount) FILTER (WHERE in_w AND amount < 0), 0) < -1000 AS high_spending_rate,
  count(*) FILTER (WHERE in_w AND category = 25) AS frequent_overdrafts,
  count(*) FILTER (WHERE in_w AND abs(amount) > 500) AS large_transactions,
  count(*) FILTER (WHERE category = 3) >= 2 AS regular_salary,
  count(DISTINCT category) FILTER (WHERE in_w) AS transaction_diversity,
  count(*) FILTER (WHERE in_w AND category = 9) > 0 AS unemployment_benefits_within_90_days,
  count(*) FILTER (WHERE gap = 1) AS spending_spree,
  CAST(coalesce(avg(gap), 0) AS DOUBLE) AS transaction_gap
FROM g GROUP BY consumer_id
"""


def _yearly_sql() -> str:
    groups = {
        "PAYCHECK": "category = 3",
        "INCOME": "inc",
        "SPENDING": "spe",
        "LOAN": "category IN (12, 32, 35, 36)",
    }
    cols = []
    for g, cond in groups.items():
        for y in YEARS:
            cols.append(f"sum(amount) FILTER (WHERE {cond} AND y = {y}) AS {g}_total_transactions_{y}")
        for y in YEARS:
            cols.append(f"avg(amount) FILTER (WHERE {cond} AND y = {y}) AS {g}_average_transaction_amount_{y}")
    return f"""
WITH {CLEAN_LEDGER_CTE},
codes AS (SELECT category, bool_or(amount > 0) AS inc0, bool_or(amount < 0) AS spe0
          FROM clean WHERE amount <> 0 GROUP BY category),
r AS (SELECT c.*, year(posted_date) AS y, coalesce(inc0, false) AS inc, coalesce(spe0, false) AS spe
      FROM clean c LEFT JOIN codes USING (category))
SELECT consumer_id, {", ".join(cols)}
FROM r GROUP BY consumer_id
"""


YEARLY_CATEGORY_BLOCKS_SQL = _yearly_sql()

_SIGN_SPLIT_CTE = f"""
s AS ({SIGN_SPLIT_SQL})
"""

QUANTILE_FLAG_SQL = f"""
WITH {CLEAN_LEDGER_CTE}, {_SIGN_SPLIT_CTE},
q AS (SELECT
    quantile_cont(CAST(count_of_credits AS DOUBLE), 0.95) AS q95c,
    quantile_cont(CAST(count_of_debits AS DOUBLE), 0.05) AS q05d,
    quantile_cont(average_credit_amount, 0.99) AS q99ac,
    quantile_cont(average_debit_amount, 0.01) AS q01ad,
    quantile_cont(CAST(count_of_debits AS DOUBLE), 0.75) AS q75d,
    quantile_cont(CAST(count_of_credits AS DOUBLE), 0.75) AS q75c
  FROM s),
aq AS (SELECT quantile_cont(amount, 0.75) AS q75, quantile_cont(amount, 0.25) AS q25 FROM clean),
shares AS (
  SELECT consumer_id,
    avg(CASE WHEN amount > aq.q75 THEN 1.0 ELSE 0.0 END) AS hv,
    avg(CASE WHEN amount < aq.q25 THEN 1.0 ELSE 0.0 END) AS lv
  FROM clean, aq GROUP BY consumer_id)
SELECT s.consumer_id,
  CAST(count_of_credits > q95c AS INTEGER) AS high_credit_frequency,
  CAST(count_of_debits < q05d AS INTEGER) AS low_debit_frequency,
  CAST(average_credit_amount > q99ac AS INTEGER) AS extreme_high_credit,
  CAST(average_debit_amount < q01ad AS INTEGER) AS extreme_low_debit,
  CAST(count_of_debits > q75d AS INTEGER) AS frequent_debits_flag,
  CAST(count_of_credits > q75c AS INTEGER) AS frequent_credits_flag,
  CAST(hv AS DOUBLE) AS high_value_transactions_ratio,
  CAST(lv AS DOUBLE) AS low_value_transactions_ratio
FROM s, q, shares WHERE shares.consumer_id = s.consumer_id
"""

POPULATION_CV_SQL = f"""
WITH {CLEAN_LEDGER_CTE}, {_SIGN_SPLIT_CTE},
c AS (SELECT
    coalesce(stddev_samp(average_credit_amount) / nullif(avg(average_credit_amount), 0), 0) AS credit_amount_cv,
    coalesce(stddev_samp(average_debit_amount) / nullif(avg(average_debit_amount), 0), 0) AS debit_amount_cv,
    coalesce(stddev_samp(count_of_credits) / nullif(avg(count_of_credits), 0), 0) AS credit_transactions_cv,
    coalesce(stddev_samp(count_of_debits) / nullif(avg(count_of_debits), 0), 0) AS debit_transactions_cv
  FROM s)
SELECT s.consumer_id, c.* FROM s, c
"""

# Consumer row with sign-split values, daily rates and a0..a36, the per-day
# average of each category's total.
_PIVOT_CTE = f"""
{CLEAN_LEDGER_CTE}, {_CONSUMER_EVAL},
p AS (
  SELECT consumer_id,
    count(*) AS transactions_count,
    coalesce(max(amount) FILTER (WHERE amount < 0), 0) AS max_debit_amount,
    coalesce(min(amount) FILTER (WHERE amount < 0), 0) AS min_debit_amount,
    coalesce(avg(amount) FILTER (WHERE amount < 0), 0) AS average_debit_amount,
    coalesce(max(amount) FILTER (WHERE amount > 0), 0) AS max_credit_amount,
    coalesce(min(amount) FILTER (WHERE amount > 0), 0) AS min_credit_amount,
    coalesce(avg(amount) FILTER (WHERE amount > 0), 0) AS average_credit_amount,
    count(*) FILTER (WHERE amount > 0) AS count_of_credits,
    count(*) FILTER (WHERE amount < 0) AS count_of_debits,
    coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS sum_credit,
    max(evaluation_date) AS evaluation_date,
    CASE WHEN max(evaluation_date) IS NULL THEN 1
         ELSE greatest(datesub('day', min(posted_date), CAST(max(evaluation_date) AS TIMESTAMP)), 1)
         END AS days_span,
    {", ".join(f"coalesce(sum(amount) FILTER (WHERE category = {c}), 0) AS t{c}" for c in range(37))}
  FROM with_eval GROUP BY consumer_id),
f AS (
  SELECT *, sum_credit / days_span AS average_credit_spending,
    {", ".join(f"t{c} / days_span AS a{c}" for c in range(37))}
  FROM p)
"""


def _q(num: str, den: str) -> str:
    return f"coalesce(({num}) / nullif({den}, 0), 0)"


BEHAVIOUR_SCALAR_SQL = f"""
WITH {_PIVOT_CTE}
SELECT consumer_id,
  max_debit_amount / (abs(min_debit_amount) + 0.00001) AS max_min_debit_ratio,
  CAST(max_debit_amount < -5000 AS INTEGER) AS high_cost_debit_flag,
  CAST(min_credit_amount < 100 AS INTEGER) AS low_cost_credit_flag,
  {_q("transactions_count", "days_span")} AS transactions_per_day,
  CAST(a29 <> 0 AS INTEGER) AS has_education_transactions,
  ln(max_credit_amount + 1) AS log_max_credit,
  ln(abs(max_debit_amount) + 1) AS log_max_debit,
  CAST(a27 < -100 AS INTEGER) AS extreme_healthcare_spending,
  CAST(a29 < -100 AS INTEGER) AS extreme_education_spending,
  {_q("count_of_credits", "transactions_count")} AS proportion_credits,
  {_q("count_of_debits", "transactions_count")} AS proportion_debits,
  abs(average_debit_amount - average_credit_amount) / sqrt(2) AS std_transaction_amount,
  average_credit_amount / (abs(average_debit_amount) + 0.00001) AS spending_efficiency
FROM f
"""

INCOME_RATIO_SQL = f"""
WITH {_PIVOT_CTE},
t AS (SELECT *, average_credit_amount * count_of_credits AS tc,
             average_debit_amount * count_of_debits AS td FROM f)
SELECT consumer_id, tc AS total_credit, td AS total_debit, tc - td AS net_flow,
  {_q("tc", "td")} AS credit_debit_ratio,
  {_q("average_credit_amount", "average_debit_amount")} AS credit_debit_ratio_2,
  {_q("a13", "tc")} AS insurance_spending_ratio,
  {_q("a2", "tc")} AS savings_index,
  {_q("a0", "tc")} AS self_transfer_ratio,
  {_q("a1", "tc")} AS external_transfer_ratio,
  {_q("a32 + a34 + a36", "a3")} AS loan_to_income_ratio,
  {_q("a10", "a2")} AS advance_to_deposit_ratio,
  {_q("a23", "count_of_credits + count_of_debits")} AS fees_to_total_transactions,
  {_q("a7", "a3")} AS investment_to_income_ratio
FROM t
"""

SPENDING_RATIO_SQL = f"""
WITH {_PIVOT_CTE},
q AS (SELECT quantile_cont(a18, 0.75) AS q18, quantile_cont(a20, 0.75) AS q20 FROM f)
SELECT consumer_id,
  {_q("a14 + a18 + a27", "a20 + a21 + a24")} AS Essential_vs_NonEssential,
  a14 + a27 + a31 AS essential_spending,
  a20 + a21 + a24 AS non_essential_spending,
  {_q("a14 + a27 + a31", "a20 + a21 + a24")} AS essential_to_non_essential_ratio,
  {_q("a20", "average_credit_spending")} AS entertainment_to_total_spending,
  {_q("a18", "average_credit_spending")} AS grocery_to_total_spending,
  {_q("a4", "average_credit_spending")} AS miscellaneous_to_total_spending,
  {_q("a6", "average_credit_spending")} AS refund_to_spending_ratio,
  {_q("a27", "a13")} AS health_to_insurance_ratio,
  CAST(a18 > q18 AS INTEGER) AS high_spending_flag_groceries,
  CAST(a20 > q20 AS INTEGER) AS high_spending_flag_entertainment
FROM f, q
"""

UTILISATION_SQL = f"""
WITH {_PIVOT_CTE},
t AS (SELECT *, average_credit_amount * count_of_credits + average_debit_amount * count_of_debits AS tt
      FROM f)
SELECT consumer_id,
  {_q("a26 + a36", "max_credit_amount")} AS credit_utilization,
  {_q("a31 + a34 + a32", "a3")} AS expense_to_income_ratio,
  {_q("a2", "a3")} AS savings_ratio,
  average_credit_amount - average_debit_amount AS net_cash_flow,
  abs(average_credit_amount - average_debit_amount) / sqrt(2) AS cash_flow_stability,
  a32 + a34 + a36 + a26 AS total_loan_servicing,
  {_q("a32 + a34 + a36 + a26", "a3")} AS loan_servicing_ratio,
  {_q("a18 + a31 + a27", "tt")} AS essential_transaction_ratio,
  {_q("a20 + a21", "a14 + a27")} AS high_risk_transaction_ratio,
  {_q("a1", "average_credit_amount + average_debit_amount")} AS external_transfer_proportion,
  {_q("a8", "a3")} AS financial_aid_dependency
FROM t
"""

TRANSFORM_SQL = f"""
WITH {_PIVOT_CTE}
SELECT consumer_id,
  pow(average_credit_amount, 2) AS credit_squared,
  pow(average_debit_amount, 3) AS debit_cubed,
  CASE WHEN average_credit_amount > -1 THEN ln(1 + average_credit_amount) ELSE 0 END AS log_credit,
  CASE WHEN average_debit_amount > -1 THEN ln(1 + average_debit_amount) ELSE 0 END AS log_debit,
  average_credit_amount * average_debit_amount AS credit_debit_interaction,
  coalesce(average_credit_amount / nullif(lag(average_credit_amount) OVER (ORDER BY consumer_id), 0) - 1, 0)
    AS credit_rate_change
FROM f
"""

EVALUATION_CALENDAR_SQL = f"""
WITH {_PIVOT_CTE}
SELECT consumer_id, CAST(month(evaluation_date) AS INTEGER) AS month,
  CAST(coalesce(month(evaluation_date) IN (11, 12), false) AS INTEGER) AS is_high_spending_season,
  {", ".join(f"CAST(coalesce(isodow(evaluation_date) - 1 = {d}, false) AS INTEGER) AS dow_{d}" for d in range(7))}
FROM f
"""


def consumer_running_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction in consumer order: running sums, rolling mean, lag, change."""
    from ledgerlens.operators.series import keyed_running_series
    clean = clean_of(tables(spark, folder))
    out = keyed_running_series(clean, "consumer_id", ["posted_date", "masked_transaction_id"],
                               "amount")
    return out.select("masked_transaction_id", "consumer_id", "posted_date", "amount",
                      "cumulative_credits", "cumulative_debits", "rolling_avg_amount",
                      "lag1_amount", "pct_change_amount")


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-split features standardised by population mean and deviation."""
    from ledgerlens.operators.stats import standardize
    base = _aggregates(tables(spark, folder)).select("consumer_id", *SIGN_SPLIT)
    return standardize(base, SIGN_SPLIT, ["consumer_id"])


CONSUMER_RUNNING_SERIES_SQL = f"""
WITH {CLEAN_LEDGER_CTE},
w AS (SELECT *, lag(amount) OVER o AS lag1_amount,
        sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_credits,
        sum(CASE WHEN amount < 0 THEN amount ELSE 0 END) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_debits,
        avg(amount) OVER (o ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_avg_amount
      FROM clean WINDOW o AS (PARTITION BY consumer_id ORDER BY posted_date, masked_transaction_id))
SELECT masked_transaction_id, consumer_id, posted_date, amount, cumulative_credits, cumulative_debits,
  rolling_avg_amount, lag1_amount, coalesce(amount / nullif(lag1_amount, 0) - 1, 0) AS pct_change_amount
FROM w
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH {CLEAN_LEDGER_CTE}, {_SIGN_SPLIT_CTE},
m AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in SIGN_SPLIT)} FROM s)
SELECT consumer_id, {", ".join(f"CASE WHEN s_{c} = 0 THEN {c} - m_{c} ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in SIGN_SPLIT)}
FROM s, m
"""
