"""Market and calendar jobs, and the consumer-market join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import finite_or_zero
from ledgerlens.jobs.common import CLEAN_LEDGER_CTE, clean_of, tables
from ledgerlens.operators import market as M
from ledgerlens.operators.consumer import avg_col, consumer_aggregates
from ledgerlens.operators.joins import small_side
from ledgerlens.operators.ledger import with_consumer
from ledgerlens.plans.features import behaviour_scalars

MARKET_FEATURES = ["spx_daily_return", "spx_ema_volatility", "spending",
                   "relative_market_performance", "financial_stress_index",
                   "market_impact_on_healthcare", "market_impact_on_education",
                   "volatility_transaction_interaction"]


def market_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily prices parsed from the delivered quote text."""
    return M.clean_quotes(tables(spark, folder).quotes())


def market_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Daily indicators over the quote series in date order."""
    return M.indicators(M.clean_quotes(tables(spark, folder).quotes())).select(*M.INDICATOR_COLUMNS)


def spending_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every day of the event years with a holiday-or-sale flag."""
    return M.spending_calendar(tables(spark, folder).events())


def market_join(base: DataFrame, quotes: DataFrame, events: DataFrame) -> DataFrame:
    """Consumer rows with market indicators and the calendar flag on the evaluation date.

    `base` holds consumer aggregates with evaluation_date. A day without a
    quote gives 0 in every market column.
    """
    ind = small_side(M.indicators(M.clean_quotes(quotes)).select(
        F.col("date").alias("evaluation_date"), "spx_daily_return", "spx_ema_volatility"))
    cal = small_side(M.spending_calendar(events).select(
        F.col("date").alias("evaluation_date"), F.col("spending").cast("int").alias("spending")))
    joined = base.join(ind, "evaluation_date", "left").join(cal, "evaluation_date", "left")
    joined = joined.withColumns({
        "spx_daily_return": finite_or_zero("spx_daily_return"),
        "spx_ema_volatility": finite_or_zero("spx_ema_volatility"),
        "spending": F.coalesce("spending", F.lit(0)),
    })
    ret, vol = F.col("spx_daily_return"), F.col("spx_ema_volatility")
    return joined.withColumns({
        "relative_market_performance": finite_or_zero(ret - behaviour_scalars()["spending_efficiency"]),
        "financial_stress_index": finite_or_zero(vol * F.col("average_debit_amount")),
        "market_impact_on_healthcare": finite_or_zero(ret * F.col(avg_col(27))),
        "market_impact_on_education": finite_or_zero(ret * F.col(avg_col(29))),
        "volatility_transaction_interaction": finite_or_zero(vol * F.col("transactions_count")),
    })


def consumer_market_features(spark: SparkSession, folder: str) -> DataFrame:
    """Market values on each consumer's evaluation date and interaction terms."""
    t = tables(spark, folder)
    base = consumer_aggregates(with_consumer(clean_of(t), t.consumers()))
    return market_join(base, t.quotes(), t.events()).select("consumer_id", *MARKET_FEATURES)


# ---------------------------------------------------------------- reference SQL

MARKET_CLEAN_SQL = """
SELECT CAST(try_strptime("Date", '%m/%d/%Y') AS DATE) AS date,
  TRY_CAST(replace("Open", ',', '') AS DOUBLE) AS open, TRY_CAST(replace("High", ',', '') AS DOUBLE) AS high,
  TRY_CAST(replace("Low", ',', '') AS DOUBLE) AS low, TRY_CAST(replace("Close", ',', '') AS DOUBLE) AS close
FROM market_quotes
"""

_INDICATORS = f"""
p AS ({MARKET_CLEAN_SQL}),
o AS (SELECT *, high - low AS rng, row_number() OVER (ORDER BY date) AS rn FROM p WHERE date IS NOT NULL),
ema AS (
  WITH RECURSIVE e(rn, v) AS (
    SELECT rn, rng FROM o WHERE rn = 1
    UNION ALL
    SELECT o.rn, e.v * (1 - 2.0 / 11) + o.rng * (2.0 / 11) FROM e JOIN o ON o.rn = e.rn + 1)
  SELECT * FROM e),
ind AS (
  SELECT o.date, o.close, o.rng AS spx_daily_range,
    CAST(coalesce(o.close > o.open, false) AS INTEGER) AS spx_market_up,
    (o.close - o.open) / nullif(o.open, 0) AS spx_daily_return,
    avg(o.close) OVER (ORDER BY o.date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS spx_30d_avg_close,
    lag(o.close, 1) OVER (ORDER BY o.date) AS spx_lag1_close,
    lag(o.close, 5) OVER (ORDER BY o.date) AS spx_lag5_close,
    lead(o.close, 5) OVER (ORDER BY o.date) AS spx_lead_5day,
    ema.v AS spx_ema_volatility,
    CASE WHEN count(o.close) OVER (ORDER BY o.date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) >= 10
         THEN avg(o.close) OVER (ORDER BY o.date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) END
      AS spx_rolling_mean_close,
    coalesce(o.close / nullif(lag(o.close, 5) OVER (ORDER BY o.date), 0) - 1, 0) AS spx_return_5day,
    coalesce(o.close / nullif(lag(o.close, 30) OVER (ORDER BY o.date), 0) - 1, 0) AS spx_return_30day,
    (o.close - o.open) / CASE WHEN o.rng = 0 THEN 0.01 ELSE o.rng END AS normalized_market_movement
  FROM o JOIN ema USING (rn))
"""

MARKET_INDICATORS_SQL = f"""
WITH {_INDICATORS}
SELECT date, close, spx_daily_range, spx_market_up, spx_daily_return, spx_30d_avg_close, spx_lag1_close,
  spx_lag5_close, spx_lead_5day, spx_ema_volatility, spx_rolling_mean_close,
  close / nullif(spx_rolling_mean_close, 0) AS simple_cape_ratio, spx_return_5day, spx_return_30day,
  normalized_market_movement
FROM ind
"""

_CALENDAR = """
per_day AS (SELECT event_date AS date, bool_or(kind IN ('holiday', 'sale')) AS spending,
                   count(DISTINCT event_name) AS n_events FROM spending_events GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(make_date(min(year(event_date)), 1, 1),
                 make_date(max(year(event_date)), 12, 31), INTERVAL 1 DAY)) AS DATE) AS date FROM spending_events),
cal AS (SELECT d.date, coalesce(p.spending, false) AS spending, coalesce(p.n_events, 0) AS n_events
        FROM days d LEFT JOIN per_day p USING (date))
"""

SPENDING_CALENDAR_SQL = f"WITH {_CALENDAR} SELECT * FROM cal"

CONSUMER_MARKET_SQL = f"""
WITH {CLEAN_LEDGER_CTE},
with_eval AS (SELECT c.*, k.evaluation_date FROM clean c LEFT JOIN ledger_consumers k
              ON c.consumer_id = k.masked_consumer_id),
f AS (SELECT consumer_id, max(evaluation_date) AS evaluation_date, count(*) AS transactions_count,
        coalesce(avg(amount) FILTER (WHERE amount < 0), 0) AS ad,
        coalesce(avg(amount) FILTER (WHERE amount > 0), 0) AS ac,
        CASE WHEN max(evaluation_date) IS NULL THEN 1
         ELSE greatest(datesub('day', min(posted_date), CAST(max(evaluation_date) AS TIMESTAMP)), 1) END AS span,
        coalesce(sum(amount) FILTER (WHERE category = 27), 0) AS t27,
        coalesce(sum(amount) FILTER (WHERE category = 29), 0) AS t29
      FROM with_eval GROUP BY consumer_id),
{_INDICATORS}, {_CALENDAR},
j AS (SELECT f.*, coalesce(i.spx_daily_return, 0) AS r, coalesce(i.spx_ema_volatility, 0) AS v,
        CAST(coalesce(cal.spending, false) AS INTEGER) AS spending
      FROM f LEFT JOIN ind i ON i.date = f.evaluation_date LEFT JOIN cal ON cal.date = f.evaluation_date)
SELECT consumer_id, r AS spx_daily_return, v AS spx_ema_volatility, spending,
  r - ac / (abs(ad) + 0.00001) AS relative_market_performance,
  v * ad AS financial_stress_index,
  r * (t27 / span) AS market_impact_on_healthcare,
  r * (t29 / span) AS market_impact_on_education,
  v * transactions_count AS volatility_transaction_interaction
FROM j
"""
