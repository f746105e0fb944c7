"""Daily market quotes and the spending calendar.

The quote series grows with calendar time only (about 252 trading days a
year), so its ordered indicators are computed over the whole series in date
order; the consumer side joins them by broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import flag, parse_number
from ledgerlens.operators.series import exponential_mean

EMA_ALPHA = 2.0 / 11.0  # span 10


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Typed daily prices from the delivered text (US dates, thousands commas)."""
    return quotes.select(
        F.to_date(F.try_to_timestamp(F.col("Date"), F.lit("MM/dd/yyyy"))).alias("date"),
        parse_number("Open").alias("open"),
        parse_number("High").alias("high"),
        parse_number("Low").alias("low"),
        parse_number("Close").alias("close"),
    )


def indicators(prices: DataFrame) -> DataFrame:
    """Range, direction, returns, moving and exponential means, lags and leads.

    'k rows back' counts trading rows in date order.
    """
    by_date = Window.orderBy("date")
    close = F.col("close")
    rng = F.col("high") - F.col("low")
    last30 = by_date.rowsBetween(-29, 0)
    last252 = by_date.rowsBetween(-251, 0)
    base = prices.where(F.col("date").isNotNull()).withColumn("spx_daily_range", rng).withColumn(
        "place", F.count("spx_daily_range").over(by_date))
    base = exponential_mean(base, [], ["date"], "spx_daily_range", EMA_ALPHA, "spx_ema_volatility", "place")
    return base.select(
        "date", "close", "spx_daily_range",
        flag(close > F.col("open")).alias("spx_market_up"),
        F.try_divide(close - F.col("open"), F.col("open")).alias("spx_daily_return"),
        F.avg(close).over(last30).alias("spx_30d_avg_close"),
        F.lag(close, 1).over(by_date).alias("spx_lag1_close"),
        F.lag(close, 5).over(by_date).alias("spx_lag5_close"),
        F.lead(close, 5).over(by_date).alias("spx_lead_5day"),
        "spx_ema_volatility",
        F.when(F.count(close).over(last252) >= 10, F.avg(close).over(last252))
        .alias("spx_rolling_mean_close"),
        F.coalesce(F.try_divide(close, F.lag(close, 5).over(by_date)) - 1, F.lit(0.0))
        .alias("spx_return_5day"),
        F.coalesce(F.try_divide(close, F.lag(close, 30).over(by_date)) - 1, F.lit(0.0))
        .alias("spx_return_30day"),
        F.try_divide(close - F.col("open"),
                     F.when(rng == 0, F.lit(0.01)).otherwise(rng)).alias("normalized_market_movement"),
    ).withColumn("simple_cape_ratio", F.try_divide(close, F.col("spx_rolling_mean_close")))


INDICATOR_COLUMNS = [
    "date", "close", "spx_daily_range", "spx_market_up", "spx_daily_return", "spx_30d_avg_close",
    "spx_lag1_close", "spx_lag5_close", "spx_lead_5day", "spx_ema_volatility",
    "spx_rolling_mean_close", "simple_cape_ratio", "spx_return_5day", "spx_return_30day",
    "normalized_market_movement",
]


def spending_calendar(events: DataFrame) -> DataFrame:
    """Every day of the event years with a spending flag and the event count.

    The day list comes from `sequence` over the years present, so it is
    bounded by the calendar (366 rows a year), whatever the event volume.
    """
    per_day = (events.groupBy(F.col("event_date").alias("date"))
               .agg(F.max(F.col("kind").isin("holiday", "sale")).alias("spending"),
                    F.count_distinct("event_name").alias("n_events")))
    years = events.agg(F.min(F.year("event_date")).alias("y0"), F.max(F.year("event_date")).alias("y1"))
    days = years.select(F.explode(F.sequence(F.make_date("y0", F.lit(1), F.lit(1)),
                                             F.make_date("y1", F.lit(12), F.lit(31)),
                                             F.expr("interval 1 day"))).alias("date"))
    return (days.join(per_day, "date", "left")
            .select("date", F.coalesce("spending", F.lit(False)).alias("spending"),
                    F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events")))
