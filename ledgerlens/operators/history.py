"""What a consumer's ledger looked like at earlier moments: features, balances and regular payments.

Transactions are reduced per consumer and day or month inside each task, before anything is shuffled. So the
windows below hold as many rows as a history has days or months, however many transactions a consumer has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import PAYCHECK
from ledgerlens.functions.expressions import safe_div, weekday0
from ledgerlens.operators.consumer import (
    BEHAVIOUR, DAILY_RATE, SIGN_SPLIT, TRAILING, active_days, gap_measures, gap_results, trailing_measures,
    trailing_results, whole_days,
)
from ledgerlens.operators.ledger import with_consumer

# A past balance before transactions is unknown, so that column is left out.
HISTORY_FEATURES = [c for c in [*SIGN_SPLIT, *DAILY_RATE, *TRAILING, *BEHAVIOUR] if c != "avg_balance_before_transactions"]


def month_ends(day: Column, days: int) -> Column:
    """The end of the day's month, then later month ends at most `days` days after the day."""
    ends = F.transform(F.sequence(F.lit(0), F.lit(days // 28 + 1)),
                       lambda k: F.last_day(F.add_months(F.trunc(day, "month"), k)))
    return F.filter(ends, lambda end, i: (i == 0) | (F.date_diff(end, day) <= days))


def measures_by_month(clean: DataFrame, days: int) -> DataFrame:
    """Per consumer and month end: aggregates of the month's own rows and of the `days` days before its end.

    A row counts for its own month and for the few later month ends whose window it lies in.
    """
    day = F.to_date("posted_date")
    amount = F.col("amount")
    rows = clean.select(
        "consumer_id", "posted_date", "amount", "category", F.hour("posted_date").alias("hour"),
        (weekday0(day) >= 5).alias("weekend"), F.posexplode(month_ends(day, days)).alias("later", "as_of"))
    in_window = F.date_diff("as_of", day) <= days
    own = F.col("later") == 0
    debit, credit = F.when(own & (amount < 0), amount), F.when(own & (amount > 0), amount)
    keys = ["consumer_id", "as_of"]
    measures = rows.groupBy(*keys).agg(
        F.count_if(own).alias("rows"), F.min(F.when(own, F.col("posted_date"))).alias("first_posted"),
        F.count_if(own & (F.col("category") == PAYCHECK)).alias("paycheck_rows"),
        *[f(value).alias(f"{name}_{kind}") for kind, value in (("debit", debit), ("credit", credit))
          for name, f in (("max", F.max), ("min", F.min), ("sum", F.sum), ("count", F.count))],
        *trailing_measures(in_window))
    kinds = rows.where(in_window).groupBy(*keys).agg(F.count_distinct("category").alias("transaction_diversity"))
    gaps = active_days(clean).select("*", F.posexplode(month_ends(F.col("day"), days)).alias("later", "as_of")).groupBy(
        *keys).agg(*gap_measures(F.date_diff("as_of", "day") <= days, own))
    return measures.join(kinds, keys, "left").join(gaps, keys, "left")


def with_every_month(measures: DataFrame) -> DataFrame:
    """One row for each month from a consumer's first with own rows to its last; added months hold nulls."""
    consumer = Window.partitionBy("consumer_id")
    known = measures.withColumn("last", F.max(F.when(F.col("rows") > 0, F.col("as_of"))).over(consumer)).where(
        F.col("as_of") <= F.col("last")).drop("last")
    following = F.lead("as_of").over(consumer.orderBy("as_of"))
    until = F.coalesce(F.add_months(F.trunc(following, "month"), -1), F.col("as_of"))
    months = known.withColumn("until", until).select("*", F.explode(F.expr(
        "sequence(trunc(as_of, 'month'), trunc(until, 'month'), interval 1 month)")).alias("month"))
    measured = F.last_day("month") == F.col("as_of")
    return months.select("consumer_id", F.last_day("month").alias("as_of"), *[
        F.when(measured, F.col(c)).alias(c) for c in measures.columns if c not in ("consumer_id", "as_of")])


def features_by_month(clean: DataFrame, days: int = 90) -> DataFrame:
    """Each consumer's features as they stood at every month end, from its first month with rows to its last.

    Values are those of a consumer evaluated on that day whose later transactions don't exist yet, so a later
    transaction never changes an earlier row.
    """
    so_far = Window.partitionBy("consumer_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = with_every_month(measures_by_month(clean, days))
    running = {"rows": F.sum, "first_posted": F.min, "paycheck_rows": F.sum,
               "spending_spree": F.sum, "gap_sum": F.sum, "gap_count": F.sum}
    running |= {f"{name}_{kind}": f for kind in ("debit", "credit")
                for name, f in (("max", F.max), ("min", F.min), ("sum", F.sum), ("count", F.sum))}
    known = months.withColumns({c: f(c).over(so_far) for c, f in running.items()})
    known = known.withColumns({
        "transactions_count": F.col("rows"), "transaction_count": F.col("rows"),
        "days_span": whole_days("first_posted", "as_of"), "regular_salary": F.col("paycheck_rows") >= 2,
        **{f"{name}_{kind}_amount": F.coalesce(f"{name}_{kind}", F.lit(0.0)) for kind in ("debit", "credit")
           for name in ("max", "min")},
        **{f"average_{kind}_amount": safe_div(f"sum_{kind}", f"count_{kind}") for kind in ("debit", "credit")},
        **{f"count_of_{kind}s": F.col(f"count_{kind}") for kind in ("debit", "credit")},
        **{f"total_{kind}": F.coalesce(f"sum_{kind}", F.lit(0.0)) for kind in ("debit", "credit")},
        **trailing_results(), **gap_results(),
    })
    known = known.withColumns({
        "average_debit_spending": safe_div("total_debit", "days_span"),
        "average_credit_spending": safe_div("total_credit", "days_span"),
        "average_transaction_frequency": safe_div("transaction_count", "days_span"),
    })
    counts = {f.name for f in known.schema if f.dataType.typeName() == "long"}
    return known.select("consumer_id", "as_of", *[
        F.coalesce(c, F.lit(0)).alias(c) if c in counts else F.col(c) for c in HISTORY_FEATURES])


def balance_by_month(clean: DataFrame, consumers: DataFrame) -> DataFrame:
    """Daily closing balances, reckoned back from the balance on the evaluation date, summed up by month.

    A balance holds until the next day with transactions, so each such stretch is cut at month ends and
    weighted by its days; no row per day is made. Consumers without an evaluation date or balance are left out.
    """
    sums = clean.groupBy("consumer_id", F.to_date("posted_date").alias("day")).agg(F.sum("amount").alias("amount"))
    days = with_consumer(sums, consumers).where(
        F.col("total_balance").isNotNull() & (F.col("day") <= F.col("evaluation_date")))
    newest_first = Window.partitionBy("consumer_id").orderBy(F.desc("day"))
    posted_later = F.sum("amount").over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    stretches = days.select(
        "consumer_id", "day", F.coalesce(F.date_sub(F.lag("day").over(newest_first), 1), "evaluation_date").alias("until"),
        F.round(F.col("total_balance") - F.coalesce(posted_later, F.lit(0.0)), 2).alias("balance"))
    pieces = stretches.select("*", F.explode(F.expr(
        "sequence(trunc(day, 'month'), trunc(until, 'month'), interval 1 month)")).alias("month")).withColumn(
        "days", F.date_diff(F.least("until", F.last_day("month")), F.greatest("day", "month")) + 1)
    return pieces.groupBy("consumer_id", "month").agg(
        F.sum("days").cast("int").alias("days"), F.max_by("balance", "until").alias("closing_balance"),
        F.min("balance").alias("lowest_balance"),
        (F.sum(F.col("balance") * F.col("days")) / F.sum("days")).alias("mean_balance"),
        F.coalesce(F.sum(F.when(F.col("balance") < 0, F.col("days"))), F.lit(0)).cast("int").alias("days_overdrawn"))


def recurring_payments(clean: DataFrame, least: int = 3, slack: int = 3, regular_share: float = 0.75) -> DataFrame:
    """The rhythm of each consumer's credits and debits of one category, with the next expected day.

    Rows of a day are one payment. A series is regular when at least `regular_share` of the gaps between payments
    are within `slack` days of the usual one. Series of fewer than `least` payments are left out.
    """
    series = ["consumer_id", "category", "direction"]
    payments = clean.where(F.col("amount") != 0).groupBy(
        "consumer_id", "category", F.when(F.col("amount") > 0, "credit").otherwise("debit").alias("direction"),
        F.to_date("posted_date").alias("day")).agg(F.sum("amount").alias("amount"))
    gap = F.date_diff("day", F.lag("day").over(Window.partitionBy(*series).orderBy("day")))
    found = payments.withColumn("gap", gap).groupBy(*series).agg(
        F.count("*").alias("payments"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)").cast("int").alias("interval_days"),
        F.percentile("amount", F.lit(0.5)).alias("typical_amount"), F.collect_list("gap").alias("gaps"),
    ).where(F.col("payments") >= least)
    near = F.filter("gaps", lambda g: F.abs(g - F.col("interval_days")) <= slack)
    return found.withColumn("regular_share", F.size(near) / F.size("gaps")).select(
        *series, "payments", "first_day", "last_day", "interval_days", "typical_amount", "regular_share",
        (F.col("regular_share") >= regular_share).alias("regular"),
        F.date_add("last_day", F.col("interval_days")).alias("next_expected"))
