"""The wide consumer feature row, built in layers.

Layer 1 is the grouped aggregation of `operators.consumer` (one shuffle on
consumer_id) plus the day-gap measures. Layer 2 adds population statistics
(quantiles and coefficients of variation over consumers), computed as one
aggregate row and joined by broadcast. Layer 3 is a set of scalar columns
over the row, written as expressions so that whole-stage code generation
evaluates them in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import (
    finite_or_zero, flag, log1p_or_zero, row_std2, safe_div, weekday0,
)
from ledgerlens.operators.consumer import (
    BEHAVIOUR, CATEGORY_PIVOT, DAILY_RATE, SEASONS, SIGN_SPLIT, TRAILING, avg_col,
    consumer_aggregates, day_gaps, std_col,
)
from ledgerlens.functions.codes import CATEGORY_CODES
from ledgerlens.operators.ledger import with_consumer
from ledgerlens.operators.series import lag_in_global_order
from ledgerlens.operators.stats import approx_quantile_exprs, cv, exact_quantiles, quantiles

EPS = 0.00001


def category_avg(code: int) -> Column:
    """average_<category> of code `code` (category total per day of span)."""
    return F.col(avg_col(code))


def _sum(*cols: Column) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def base_features(clean: DataFrame, consumers: DataFrame, days: int = 90,
                  amount_quantiles: str = "exact") -> DataFrame:
    """Layer 1: every aggregate of a consumer's transactions, one row each.

    `amount_quantiles` chooses how the global amount quartiles behind the
    value-share ratios are found: "exact" or "approx" (bounded memory).
    """
    q = quantiles(clean, "amount", [0.25, 0.75], method=amount_quantiles)
    led = with_consumer(clean, consumers)
    agg = consumer_aggregates(led, days, amount_q75=q[0.75], amount_q25=q[0.25])
    gaps = day_gaps(led, days)
    return agg.join(gaps, "consumer_id", "left")


POPULATION_STATS = {
    "q95_credits": ("count_of_credits", 0.95),
    "q05_debits": ("count_of_debits", 0.05),
    "q99_avg_credit": ("average_credit_amount", 0.99),
    "q01_avg_debit": ("average_debit_amount", 0.01),
    "q75_debits": ("count_of_debits", 0.75),
    "q75_credits": ("count_of_credits", 0.75),
    "q75_groceries": (avg_col(18), 0.75),
    "q75_entertainment": (avg_col(20), 0.75),
}


def population_stats(base: DataFrame, method: str = "exact") -> DataFrame:
    """One row: the consumer-level quantiles and coefficients of variation.

    The quantiles are found first (all in one distributed pass, reading only
    the columns they need, so the consumer aggregate is pruned to those) and
    enter the row as constants.
    """
    if method == "exact":
        got = exact_quantiles(base, list(POPULATION_STATS.values()))
    else:
        row = base.agg(*[approx_quantile_exprs(c, [q])[0] for c, q in POPULATION_STATS.values()]
                       ).first()
        got = {spec: row[i] for i, spec in enumerate(POPULATION_STATS.values())}
    constants = [F.lit(got[spec]).cast("double").alias(name)
                 for name, spec in POPULATION_STATS.items()]
    return base.agg(
        cv("average_credit_amount").alias("credit_amount_cv"),
        cv("average_debit_amount").alias("debit_amount_cv"),
        cv("count_of_credits").alias("credit_transactions_cv"),
        cv("count_of_debits").alias("debit_transactions_cv"),
    ).select(*constants, "*")


def with_population_stats(base: DataFrame, method: str = "exact") -> DataFrame:
    return base.crossJoin(F.broadcast(population_stats(base, method)))


QUANTILE_FLAGS = [
    "high_credit_frequency", "low_debit_frequency", "extreme_high_credit", "extreme_low_debit",
    "frequent_debits_flag", "frequent_credits_flag", "high_value_transactions_ratio",
    "low_value_transactions_ratio",
]
POPULATION_CV = ["credit_amount_cv", "debit_amount_cv", "credit_transactions_cv",
                 "debit_transactions_cv"]


def quantile_flags() -> dict[str, Column]:
    return {
        "high_credit_frequency": flag(F.col("count_of_credits") > F.col("q95_credits")),
        "low_debit_frequency": flag(F.col("count_of_debits") < F.col("q05_debits")),
        "extreme_high_credit": flag(F.col("average_credit_amount") > F.col("q99_avg_credit")),
        "extreme_low_debit": flag(F.col("average_debit_amount") < F.col("q01_avg_debit")),
        "frequent_debits_flag": flag(F.col("count_of_debits") > F.col("q75_debits")),
        "frequent_credits_flag": flag(F.col("count_of_credits") > F.col("q75_credits")),
        "high_value_transactions_ratio": F.coalesce("high_value_transactions_ratio", F.lit(0.0)),
        "low_value_transactions_ratio": F.coalesce("low_value_transactions_ratio", F.lit(0.0)),
    }


def behaviour_scalars() -> dict[str, Column]:
    ad, ac = F.col("average_debit_amount"), F.col("average_credit_amount")
    return {
        "max_min_debit_ratio": safe_div("max_debit_amount",
                                        F.abs(F.col("min_debit_amount")) + EPS),
        "high_cost_debit_flag": flag(F.col("max_debit_amount") < -5000),
        "low_cost_credit_flag": flag(F.col("min_credit_amount") < 100),
        "transactions_per_day": safe_div("transactions_count", "days_span"),
        "has_education_transactions": flag(category_avg(29) != 0),
        "log_max_credit": log1p_or_zero("max_credit_amount"),
        "log_max_debit": log1p_or_zero(F.abs(F.col("max_debit_amount"))),
        "extreme_healthcare_spending": flag(category_avg(27) < -100),
        "extreme_education_spending": flag(category_avg(29) < -100),
        "proportion_credits": safe_div("count_of_credits", "transactions_count"),
        "proportion_debits": safe_div("count_of_debits", "transactions_count"),
        "std_transaction_amount": row_std2(ad, ac),
        "spending_efficiency": safe_div(ac, F.abs(ad) + EPS),
    }


def income_ratios() -> dict[str, Column]:
    ac, ad = F.col("average_credit_amount"), F.col("average_debit_amount")
    tc = ac * F.col("count_of_credits")
    td = ad * F.col("count_of_debits")
    return {
        "total_credit": tc,
        "total_debit": td,
        "net_flow": tc - td,
        "credit_debit_ratio": safe_div(tc, td),
        "credit_debit_ratio_2": safe_div(ac, ad),
        "insurance_spending_ratio": safe_div(category_avg(13), tc),
        "savings_index": safe_div(category_avg(2), tc),
        "self_transfer_ratio": safe_div(category_avg(0), tc),
        "external_transfer_ratio": safe_div(category_avg(1), tc),
        "loan_to_income_ratio": safe_div(_sum(category_avg(32), category_avg(34), category_avg(36)), category_avg(3)),
        "advance_to_deposit_ratio": safe_div(category_avg(10), category_avg(2)),
        "fees_to_total_transactions": safe_div(category_avg(23), F.col("count_of_credits")
                                               + F.col("count_of_debits")),
        "investment_to_income_ratio": safe_div(category_avg(7), category_avg(3)),
    }


def spending_ratios() -> dict[str, Column]:
    essential = _sum(category_avg(14), category_avg(27), category_avg(31))
    non_essential = _sum(category_avg(20), category_avg(21), category_avg(24))
    acs = F.col("average_credit_spending")
    return {
        "Essential_vs_NonEssential": safe_div(_sum(category_avg(14), category_avg(18), category_avg(27)), non_essential),
        "essential_spending": essential,
        "non_essential_spending": non_essential,
        "essential_to_non_essential_ratio": safe_div(essential, non_essential),
        "entertainment_to_total_spending": safe_div(category_avg(20), acs),
        "grocery_to_total_spending": safe_div(category_avg(18), acs),
        "miscellaneous_to_total_spending": safe_div(category_avg(4), acs),
        "refund_to_spending_ratio": safe_div(category_avg(6), acs),
        "health_to_insurance_ratio": safe_div(category_avg(27), category_avg(13)),
        "high_spending_flag_groceries": flag(category_avg(18) > F.col("q75_groceries")),
        "high_spending_flag_entertainment": flag(category_avg(20) > F.col("q75_entertainment")),
    }


def utilisation() -> dict[str, Column]:
    ac, ad = F.col("average_credit_amount"), F.col("average_debit_amount")
    totals = ac * F.col("count_of_credits") + ad * F.col("count_of_debits")
    servicing = _sum(category_avg(32), category_avg(34), category_avg(36), category_avg(26))
    return {
        "credit_utilization": safe_div(_sum(category_avg(26), category_avg(36)), "max_credit_amount"),
        "expense_to_income_ratio": safe_div(_sum(category_avg(31), category_avg(34), category_avg(32)), category_avg(3)),
        "savings_ratio": safe_div(category_avg(2), category_avg(3)),
        "net_cash_flow": ac - ad,
        "cash_flow_stability": row_std2(ac, ad),
        "total_loan_servicing": servicing,
        "loan_servicing_ratio": safe_div(servicing, category_avg(3)),
        "essential_transaction_ratio": safe_div(_sum(category_avg(18), category_avg(31), category_avg(27)), totals),
        "high_risk_transaction_ratio": safe_div(_sum(category_avg(20), category_avg(21)), _sum(category_avg(14), category_avg(27))),
        "external_transfer_proportion": safe_div(category_avg(1), ac + ad),
        "financial_aid_dependency": safe_div(category_avg(8), category_avg(3)),
    }


def transforms() -> dict[str, Column]:
    ac, ad = F.col("average_credit_amount"), F.col("average_debit_amount")
    return {
        "credit_squared": F.pow(ac, 2),
        "debit_cubed": F.pow(ad, 3),
        "log_credit": log1p_or_zero(ac),
        "log_debit": log1p_or_zero(ad),
        "credit_debit_interaction": ac * ad,
    }


def evaluation_calendar() -> dict[str, Column]:
    ev = F.col("evaluation_date")
    m = F.month(ev)
    out = {"month": m, "is_high_spending_season": flag(m.isin(11, 12))}
    for d in range(7):
        out[f"dow_{d}"] = flag(weekday0(ev) == d)
    return out


def with_credit_rate_change(df: DataFrame) -> DataFrame:
    """Change of average credit amount against the previous consumer by id."""
    lagged = lag_in_global_order(df, "consumer_id", "average_credit_amount", "_prev_credit")
    return lagged.withColumn(
        "credit_rate_change",
        F.coalesce(F.try_divide(F.col("average_credit_amount"), F.col("_prev_credit")) - 1,
                   F.lit(0.0))).drop("_prev_credit")


SCALAR_LAYERS = {
    "behaviour_scalar_features": behaviour_scalars,
    "income_ratio_features": income_ratios,
    "spending_ratio_features": spending_ratios,
    "utilisation_features": utilisation,
    "transform_features": transforms,
    "evaluation_calendar_features": evaluation_calendar,
    "quantile_flag_features": quantile_flags,
}

TRAILING_ALL = TRAILING
CATEGORY_FEATURES = [std_col(c) for c in CATEGORY_CODES] + [avg_col(c) for c in CATEGORY_CODES]


PER_KEY_SERIES = ["debit_volatility", "credit_volatility", "frequency_stability",
                  "cumulative_credits", "cumulative_debits", "rolling_avg_credits",
                  "rolling_avg_debits", "lag1_credit", "lag1_debit", "pct_change_credit",
                  "pct_change_debit"]


def per_key_series(frame: DataFrame, key: str = "consumer_id",
                   order: str = "evaluation_date") -> DataFrame:
    """Spread, running, rolling, lag and change measures over the rows of a key.

    Sample deviation of the average debit and credit amounts and of the
    transactions per day; running sums and 12-row rolling means of the
    average credit and debit amounts; their previous value and percent
    change, in `order`. Undefined values (one row, no previous row, previous
    value 0) are 0. On the consumer feature frame each key has one row, so
    the deviations, lags and changes are 0 and the sums and means equal the
    value; the frame is already partitioned by the key, so this adds a sort
    but no shuffle.
    """
    whole = Window.partitionBy(key)
    ordered = Window.partitionBy(key).orderBy(order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last12 = ordered.rowsBetween(-11, Window.currentRow)
    ac, ad = F.col("average_credit_amount"), F.col("average_debit_amount")

    def spread(c):
        return F.coalesce(F.stddev_samp(c).over(whole), F.lit(0.0))

    def change(c):
        return finite_or_zero(F.try_divide(c, F.lag(c).over(ordered)) - 1)

    return frame.withColumns({
        "debit_volatility": spread(ad),
        "credit_volatility": spread(ac),
        "frequency_stability": spread(F.col("transactions_per_day")),
        "cumulative_credits": F.sum(ac).over(upto),
        "cumulative_debits": F.sum(ad).over(upto),
        "rolling_avg_credits": F.avg(ac).over(last12),
        "rolling_avg_debits": F.avg(ad).over(last12),
        "lag1_credit": F.coalesce(F.lag(ac).over(ordered), F.lit(0.0)),
        "lag1_debit": F.coalesce(F.lag(ad).over(ordered), F.lit(0.0)),
        "pct_change_credit": change(ac),
        "pct_change_debit": change(ad),
    })


def feature_row(clean: DataFrame, consumers: DataFrame, days: int = 90,
                quantile_method: str = "exact") -> DataFrame:
    """Every consumer feature in one wide row per consumer.

    Totals per category are replaced by their per-day averages, as the
    models use them; the credit and debit totals are the mean-times-count
    forms of `income_ratios`.
    """
    base = base_features(clean, consumers, days, quantile_method)
    wide = with_population_stats(base, quantile_method)
    layers: dict[str, Column] = {}
    for build in SCALAR_LAYERS.values():
        layers.update(build())
    wide = wide.withColumns(layers)
    wide = with_credit_rate_change(per_key_series(wide))
    keep = (["consumer_id", "evaluation_date"] + [c for c in SIGN_SPLIT]
            + ["days_span", "average_debit_spending", "average_credit_spending",
               "average_transaction_frequency"]
            + CATEGORY_FEATURES + TRAILING + BEHAVIOUR + SEASONS + POPULATION_CV
            + [c for c in layers if c not in ("total_credit", "total_debit")]
            + ["total_credit", "total_debit", "credit_rate_change"] + PER_KEY_SERIES)
    seen, cols = set(), []
    for c in keep:
        if c not in seen:
            seen.add(c)
            cols.append(c)
    return wide.select(*cols)


def features_given(base: DataFrame, statistics: dict[str, Column]) -> tuple[DataFrame, list[str]]:
    """The features that need only a consumer's own rows and the given population statistics, and their names.

    `base` holds the aggregates of `base_features`. The change against the previous consumer is no such feature.
    """
    layers = {name: value for layer in SCALAR_LAYERS.values() for name, value in layer().items()}
    names = dict.fromkeys([*SIGN_SPLIT, *DAILY_RATE, *TRAILING, *BEHAVIOUR, *SEASONS, *POPULATION_CV, *CATEGORY_FEATURES, *layers])
    return base.withColumns(statistics).withColumns(layers), list(names)


__all__ = ["base_features", "feature_row", "features_given", "population_stats", "with_population_stats",
           "SCALAR_LAYERS", "QUANTILE_FLAGS", "POPULATION_CV", "DAILY_RATE", "CATEGORY_PIVOT"]
