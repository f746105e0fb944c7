"""Per-consumer aggregates of the clean ledger.

All per-consumer measures over full history and over the trailing window are
computed in one grouped aggregation of conditional aggregates (partial
aggregation inside each task, one shuffle on consumer_id), so a consumer
holding a large share of all rows is reduced map-side before the shuffle.

Day gaps between consecutive transactions are derived from a (consumer, day)
pre-aggregate: two rows posted on the same calendar day are less than a day
apart, so every gap but the first of a day is 0, and the first gap of a day
only needs the last posting of the consumer's previous active day. The window
over a consumer's active days is bounded by the number of calendar days in
the history, however many rows the consumer has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import CATEGORY_CODES, OVERDRAFT, PAYCHECK, UNEMPLOYMENT, key
from ledgerlens.functions.expressions import safe_div, season, truth, weekday0

SIGN_SPLIT = [
    "transactions_count", "max_debit_amount", "min_debit_amount", "average_debit_amount",
    "max_credit_amount", "min_credit_amount", "average_credit_amount", "count_of_credits",
    "count_of_debits",
]
DAILY_RATE = [
    "days_span", "total_debit", "total_credit", "transaction_count", "average_debit_spending",
    "average_credit_spending", "average_transaction_frequency",
]
TRAILING = [
    "avg_days_between_transactions", "max_days_between_transactions",
    "min_days_between_transactions", "high_value_transactions", "low_value_transactions",
    "avg_balance_before_transactions", "peak_spending_hours", "weekend_spending_ratio",
    "weekday_spending_ratio", "spending_variability", "frequency_of_large_deposits",
    "frequency_of_large_withdrawals", "frequency_of_small_deposits",
    "frequency_of_small_withdrawals",
]
BEHAVIOUR = [
    "high_spending_rate", "frequent_overdrafts", "large_transactions", "regular_salary",
    "transaction_diversity", "unemployment_benefits_within_90_days", "spending_spree",
    "transaction_gap",
]
SEASONS = ["season1", "season2", "season3", "season4"]


def total_col(code: int) -> str:
    return f"total_{key(code)}"


def std_col(code: int) -> str:
    return f"std_{key(code)}"


def avg_col(code: int) -> str:
    return f"average_{key(code)}"


CATEGORY_PIVOT = ([total_col(c) for c in CATEGORY_CODES] + [std_col(c) for c in CATEGORY_CODES]
                  + [avg_col(c) for c in CATEGORY_CODES])


HOURS = range(24)


def _in_window(days: int):
    d = F.to_date("posted_date")
    ev = F.col("evaluation_date")
    return ev.isNotNull() & (d >= F.date_sub(ev, days)) & (d <= ev)


def trailing_measures(w: Column) -> list[Column]:
    """Aggregates of the rows for which `w` holds. Rows need their hour and whether they fall on a weekend."""
    amt, cat = F.col("amount"), F.col("category")
    debit = amt < 0
    return [
        F.count_if(w & (F.abs(amt) > 1000)).alias("high_value_transactions"),
        F.count_if(w & (F.abs(amt) < 10)).alias("low_value_transactions"),
        F.sum(F.when(w & debit & F.col("weekend"), amt)).alias("w_weekend_debits"),
        F.sum(F.when(w & debit & ~F.col("weekend"), amt)).alias("w_weekday_debits"),
        F.stddev_samp(F.when(w & debit, amt)).alias("spending_variability"),
        F.count_if(w & (amt > 500)).alias("frequency_of_large_deposits"),
        F.count_if(w & (amt < -500)).alias("frequency_of_large_withdrawals"),
        F.count_if(w & (amt > 0) & (amt < 100)).alias("frequency_of_small_deposits"),
        F.count_if(w & (amt > -100) & (amt < 0)).alias("frequency_of_small_withdrawals"),
        F.sum(F.when(w & debit, amt)).alias("w_debits"),
        F.count_if(w & (cat == OVERDRAFT)).alias("frequent_overdrafts"),
        F.count_if(w & (F.abs(amt) > 500)).alias("large_transactions"),
        F.count_if(w & (cat == UNEMPLOYMENT)).alias("unemployment_rows"),
        # Debits per hour of day, for the most frequent spending hour.
        *[F.count_if(w & debit & (F.col("hour") == h)).alias(f"_hour{h}") for h in HOURS],
    ]


def trailing_results() -> dict[str, Column]:
    """Columns that follow from `trailing_measures`, 0 or false where there were no rows."""
    # Most frequent hour, the smallest one on ties.
    best = F.greatest(*[F.struct(F.col(f"_hour{h}").alias("n"), F.lit(-h).alias("neg_hour")) for h in HOURS])
    return {
        "spending_variability": F.coalesce("spending_variability", F.lit(0.0)),
        "peak_spending_hours": F.coalesce(F.when(best["n"] > 0, -best["neg_hour"]), F.lit(0)).cast("int"),
        "transaction_diversity": F.coalesce("transaction_diversity", F.lit(0)).cast("long"),
        "weekend_spending_ratio": safe_div("w_weekend_debits", "w_weekday_debits"),
        "weekday_spending_ratio": safe_div("w_weekday_debits", "w_weekend_debits"),
        "high_spending_rate": truth(F.col("w_debits") < -1000),
        "unemployment_benefits_within_90_days": truth(F.col("unemployment_rows") > 0),
    }


def whole_days(first: str, date: str) -> Column:
    """Whole days from a posting time to the start of a date, at least 1."""
    return F.greatest(F.timestamp_diff("DAY", F.col(first), F.col(date).cast("timestamp_ntz")).cast("int"), F.lit(1))


def consumer_aggregates(ledger: DataFrame, days: int = 90,
                        amount_q75: float | None = None,
                        amount_q25: float | None = None) -> DataFrame:
    """One row per consumer with every measure that aggregates transactions.

    `ledger` holds clean rows with `evaluation_date` and `total_balance`
    attached (see `ledger.with_consumer`). `days` is the trailing window
    length. When the two amount quantiles are given, the shares of the
    consumer's rows above q0.75 and below q0.25 are added.
    """
    amt = F.col("amount")
    debit = amt < 0
    credit = amt > 0
    cat = F.col("category")
    w = F.col("in_w")
    rows = ledger.select(
        "consumer_id", "posted_date", "amount", "category", "evaluation_date", "total_balance",
        _in_window(days).alias("in_w"),
        F.hour("posted_date").alias("hour"),
        (weekday0(F.to_date("posted_date")) >= 5).alias("weekend"),
        season("posted_date").alias("season"),
    )
    aggs = [
        F.count(F.lit(1)).alias("transactions_count"),
        F.max(F.when(debit, amt)).alias("max_debit_amount"),
        F.min(F.when(debit, amt)).alias("min_debit_amount"),
        F.avg(F.when(debit, amt)).alias("average_debit_amount"),
        F.max(F.when(credit, amt)).alias("max_credit_amount"),
        F.min(F.when(credit, amt)).alias("min_credit_amount"),
        F.avg(F.when(credit, amt)).alias("average_credit_amount"),
        F.count_if(credit).alias("count_of_credits"),
        F.count_if(debit).alias("count_of_debits"),
        F.sum(F.when(debit, amt)).alias("total_debit"),
        F.sum(F.when(credit, amt)).alias("total_credit"),
        F.min("posted_date").alias("first_posted"),
        F.max("evaluation_date").alias("evaluation_date"),
        F.avg(F.when(w, F.col("total_balance"))).alias("avg_balance_before_transactions"),
        F.count_if(cat == PAYCHECK).alias("paycheck_rows"),
        *trailing_measures(w),
    ]
    aggs += [F.sum(F.when(F.col("season") == s, amt)).alias(f"season{s}") for s in (1, 2, 3, 4)]
    aggs += [F.sum(F.when(cat == c, amt)).alias(total_col(c)) for c in CATEGORY_CODES]
    aggs += [F.stddev_samp(F.when(cat == c, amt)).alias(std_col(c)) for c in CATEGORY_CODES]
    if amount_q75 is not None:
        aggs.append(F.avg((amt > F.lit(amount_q75)).cast("double")).alias("high_value_transactions_ratio"))
    if amount_q25 is not None:
        aggs.append(F.avg((amt < F.lit(amount_q25)).cast("double")).alias("low_value_transactions_ratio"))

    # Every aggregate above is declarative, so the grouping runs as a
    # code-generated hash aggregation with a map-side partial step. The one
    # distinct count is a separate aggregation of the window rows, planned
    # with a single shuffle, and joins back on the grouping key.
    agg = rows.groupBy("consumer_id").agg(*aggs)
    diversity = (rows.where(w).groupBy("consumer_id")
                 .agg(F.count_distinct("category").alias("transaction_diversity")))
    agg = agg.join(diversity, "consumer_id", "left")
    days_span = F.when(F.col("evaluation_date").isNull(), F.lit(1)).otherwise(
        whole_days("first_posted", "evaluation_date"))
    zero_fill = ["max_debit_amount", "min_debit_amount", "average_debit_amount",
                 "max_credit_amount", "min_credit_amount", "average_credit_amount",
                 "total_debit", "total_credit", "avg_balance_before_transactions"] + SEASONS + [std_col(c) for c in CATEGORY_CODES]
    out = agg.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in zero_fill})
    out = out.withColumns({
        "days_span": days_span,
        "transaction_count": F.col("transactions_count"),
        "regular_salary": F.col("paycheck_rows") >= 2,
        **trailing_results(),
    })
    out = out.withColumns({
        "average_debit_spending": safe_div("total_debit", "days_span"),
        "average_credit_spending": safe_div("total_credit", "days_span"),
        "average_transaction_frequency": safe_div("transaction_count", "days_span"),
        **{avg_col(c): safe_div(F.coalesce(F.col(total_col(c)), F.lit(0.0)), "days_span")
           for c in CATEGORY_CODES},
    })
    return out.drop("w_weekend_debits", "w_weekday_debits", "w_debits", "paycheck_rows",
                    "unemployment_rows", "first_posted", *[f"_hour{h}" for h in HOURS])


def active_days(ledger: DataFrame, *carried: Column) -> DataFrame:
    """One row per consumer and day with transactions, with the gaps that end on that day.

    The gap of a row is the whole number of days elapsed since the consumer's previous row in (posted_date,
    transaction id) order. Every row of a day after its first has gap 0. Adds first_gap, gaps (their number), longest and
    shortest, and the `carried` aggregates.
    """
    per_day = (ledger.groupBy("consumer_id", F.to_date("posted_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.min("posted_date").alias("first_ts"),
                    F.max("posted_date").alias("last_ts"), *carried))
    before = F.lag("last_ts").over(Window.partitionBy("consumer_id").orderBy("day"))
    zeros = F.when(F.col("n") > 1, F.lit(0.0))
    return per_day.withColumn("first_gap", F.timestamp_diff("DAY", before, F.col("first_ts")).cast("double")).withColumns({
        "gaps": F.col("n") - 1 + F.col("first_gap").isNotNull().cast("long"),
        "longest": F.greatest("first_gap", zeros),
        "shortest": F.least("first_gap", zeros),
    })


def gap_measures(w: Column, known: Column) -> list[Column]:
    """Aggregates of `active_days`: of the days in the window `w`, and of all `known` ones."""
    return [
        F.sum(F.when(w, F.coalesce("first_gap", F.lit(0.0)))).alias("w_gap_sum"),
        F.sum(F.when(w, F.col("gaps"))).alias("w_gaps"),
        F.max(F.when(w, F.col("longest"))).alias("max_days_between_transactions"),
        F.min(F.when(w, F.col("shortest"))).alias("min_days_between_transactions"),
        F.count_if(known & (F.col("first_gap") == 1)).alias("spending_spree"),
        F.sum(F.when(known, F.coalesce("first_gap", F.lit(0.0)))).alias("gap_sum"),
        F.sum(F.when(known, F.col("gaps"))).alias("gap_count"),
    ]


def gap_results() -> dict[str, Column]:
    """Columns that follow from `gap_measures`, 0 where undefined."""
    return {
        "avg_days_between_transactions": safe_div("w_gap_sum", "w_gaps"),
        "max_days_between_transactions": F.coalesce("max_days_between_transactions", F.lit(0.0)),
        "min_days_between_transactions": F.coalesce("min_days_between_transactions", F.lit(0.0)),
        "spending_spree": F.col("spending_spree"),
        "transaction_gap": safe_div("gap_sum", "gap_count"),
    }


def day_gaps(ledger: DataFrame, days: int = 90) -> DataFrame:
    """Gap measures per consumer from a (consumer, day) pre-aggregate.

    Returns avg/max/min_days_between_transactions (over rows in the trailing window),
    spending_spree (gaps of exactly one day) and transaction_gap (mean gap
    over full history), 0 where undefined.
    """
    per_day = active_days(ledger, F.max("evaluation_date").alias("evaluation_date"))
    in_w = (F.col("evaluation_date").isNotNull()
            & (F.col("day") >= F.date_sub("evaluation_date", days))
            & (F.col("day") <= F.col("evaluation_date")))
    return per_day.groupBy("consumer_id").agg(*gap_measures(in_w, F.lit(True))).select(
        "consumer_id", *[value.alias(name) for name, value in gap_results().items()])
