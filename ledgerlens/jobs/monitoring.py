"""How the model's inputs and its accuracy move over evaluation months."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import CATEGORY_CODES
from ledgerlens.functions.expressions import product_of
from ledgerlens.jobs.common import staged_clean, tables
from ledgerlens.jobs.market import MARKET_FEATURES, market_join
from ledgerlens.operators.consumer import (
    BEHAVIOUR, DAILY_RATE, SEASONS, SIGN_SPLIT, TRAILING, avg_col, consumer_aggregates, day_gaps, std_col,
)
from ledgerlens.operators.ledger import with_consumer
from ledgerlens.operators.screening import screened
from ledgerlens.plans import features as FT
from ledgerlens.plans import models as MD
from ledgerlens.session import new_output_dir
from ledgerlens.sources import Tables


def with_month(frame: DataFrame) -> DataFrame:
    """Adds the first day of the month of evaluation."""
    return frame.withColumn("evaluation_month", F.trunc("evaluation_date", "month"))


def monthly_moments(frame: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Mean and population deviation of each feature per month, one row per month and feature.

    One wide aggregation gives a row per month, which is turned to long form after it, so no
    row of the frame is copied per feature.
    """
    moments = frame.groupBy("evaluation_month").agg(F.count("*").alias("consumers"), *[
        f(c.cast("double")).alias(f"{kind}_{name}") for name, c in features.items()
        for kind, f in (("mean", F.avg), ("std", F.stddev_pop))])
    return moments.select(F.col("evaluation_month").alias("month"), "consumers", F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(f"mean_{name}").alias("mean"), F.col(f"std_{name}").alias("std"))
        for name in features]))).select("month", "feature", "consumers", "mean", "std")


def watched_features(t: Tables) -> tuple[DataFrame, dict[str, Column]]:
    """A row per consumer, and the features that are watched and screened."""
    wide = market_join(FT.feature_row(staged_clean(t), t.consumers()), t.quotes(), t.events())
    names = [*SIGN_SPLIT, *DAILY_RATE, *TRAILING, *BEHAVIOUR, *SEASONS, *FT.POPULATION_CV, "credit_rate_change",
             *(c for layer in FT.SCALAR_LAYERS.values() for c in layer()), *MARKET_FEATURES]
    features = {c: F.col("transactions_count" if c == "transaction_count" else c) for c in names}
    for code in CATEGORY_CODES:
        features |= {f"average_{code}": F.col(avg_col(code)), f"std_{code}": F.col(std_col(code))}
    return wide, features


def feature_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and deviation of every consumer feature per month of evaluation, written."""
    wide, features = watched_features(tables(spark, folder))
    out = new_output_dir(spark, "feature_drift_by_month")
    dated = with_month(wide.where(F.col("evaluation_date").isNotNull()))
    monthly_moments(dated, features).write.parquet(out)
    return spark.read.parquet(out)


def feature_screening(spark: SparkSession, folder: str) -> DataFrame:
    """How well each feature alone separates defaulters, and which feature it repeats, written."""
    t = tables(spark, folder)
    wide, features = watched_features(t)
    labels = t.consumers().where(F.col("FPF_TARGET").isNotNull() & product_of("masked_consumer_id").isNotNull()).select(
        F.col("masked_consumer_id").alias("consumer_id"), F.col("FPF_TARGET").cast("int").alias("label"))
    out = new_output_dir(spark, "feature_screening")
    rows = wide.join(labels, "consumer_id").select("label", *[c.alias(name) for name, c in features.items()])
    MD.clean_features(rows, list(features)).write.parquet(f"{out}/rows")
    screened(spark.read.parquet(f"{out}/rows"), list(features)).write.parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")


# ---------------------------------------------------------------- backtest through time

SHARES = {"high_value_transactions_ratio": 0.75, "low_value_transactions_ratio": 0.25}


def statistics_before(frame: DataFrame, months: list, stats: dict[str, Column]) -> dict:
    """{month: {name: value}} of aggregates over the rows of earlier months only, in one pass."""
    kept = {f"{i}_{name}": value for i, month in enumerate(months)
            for name, value in ((n, f(F.col("evaluation_month") < F.lit(month))) for n, f in stats.items())}
    row = frame.agg(*[value.alias(name) for name, value in kept.items()]).first()
    return {month: {name: row[f"{i}_{name}"] for name in stats} for i, month in enumerate(months)}


def backtest_features(rows: DataFrame, months: list) -> tuple[DataFrame, dict]:
    """Features of each consumer from its own rows, and what each month may know of the population.

    `rows` holds clean transactions up to the evaluation date, with its month. The shares of large and small
    transactions depend on amount quartiles, so each month has columns of its own for them.
    """
    def quantile(column, q):
        return lambda known: F.percentile_approx(F.when(known, F.col(column).cast("double")), q, 10_000)

    def variation(column):
        return lambda known: cv_where(column, known)

    amounts = statistics_before(rows, months, {name: quantile("amount", q) for name, q in SHARES.items()})
    shares = rows.groupBy("consumer_id").agg(F.first("evaluation_month").alias("evaluation_month"), F.first("label").alias("label"), *[
        F.avg(((F.col("amount") > value) if name.startswith("high") else (F.col("amount") < value)).cast("double"))
        .alias(f"{i}_{name}") for i, month in enumerate(months) for name, value in
        ((n, F.lit(amounts[month][n]).cast("double")) for n in SHARES)])
    base = consumer_aggregates(rows).join(day_gaps(rows), "consumer_id", "left").join(shares, "consumer_id")
    out = new_output_dir(base.sparkSession, "backtest_features")
    base.write.parquet(out)
    base = MD.in_few_partitions(base.sparkSession.read.parquet(out))
    stats = {name: quantile(column, q) for name, (column, q) in FT.POPULATION_STATS.items()}
    stats |= {name: variation(column) for name, column in zip(FT.POPULATION_CV, (
        "average_credit_amount", "average_debit_amount", "count_of_credits", "count_of_debits"), strict=True)}
    return base, statistics_before(base, months, stats)


def cv_where(column: str, known: Column) -> Column:
    value = F.when(known, F.col(column).cast("double"))
    return F.coalesce(F.try_divide(F.stddev_samp(value), F.avg(value)), F.lit(0.0))


def as_known_in(base: DataFrame, number: int, statistics: dict) -> tuple[DataFrame, list[str]]:
    """The consumers' features with the population statistics of one month, and their names."""
    known, names = FT.features_given(base, {name: F.lit(value).cast("double") for name, value in statistics.items()}
                                     | {name: F.col(f"{number}_{name}") for name in SHARES})
    return MD.clean_features(known, names), names


def backtest(rows: DataFrame, settings: dict | None = None) -> DataFrame:
    """Train on the consumers of all earlier months and measure on each month's own.

    `rows` holds transactions with consumer_id, posted_date, amount, category, evaluation_date, total_balance and label. No
    statistic, scaling or fit for a month sees a consumer of that month or a later one.
    """
    spark = rows.sparkSession
    dated = with_month(rows)
    months = sorted(r[0] for r in dated.select("evaluation_month").distinct().collect())[1:]
    schema = "month date, train_rows long, test_rows long, defaults long, auc double, accuracy double"
    if not months:
        return spark.createDataFrame([], schema)
    base, statistics = backtest_features(dated, months)

    def measure(number: int) -> tuple:
        month = months[number]
        data, names = as_known_in(base, number, statistics[month])
        train, test = (data.where(c).select("consumer_id", "label", *names) for c in (
            F.col("evaluation_month") < F.lit(month), F.col("evaluation_month") == F.lit(month)))
        n, ones = train.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
        tested, defaults = test.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
        if ones in (0, n):
            return month, n, tested, defaults, None, None
        _, scored = MD.fit_and_score(MD.gbt_pipeline(names, **(settings or MD.DEFAULT_GBT)), train.cache(), test)
        scored = scored.select("label", "probability").cache()
        return month, n, tested, defaults, MD.test_auc(scored), MD.accuracy(scored)

    with ThreadPool(4) as pool:
        return spark.createDataFrame(pool.map(inheritable_thread_target(spark)(measure), range(len(months))), schema)


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """AUC and accuracy of the default model for each evaluation month, trained on earlier months, written."""
    t = tables(spark, folder)
    rows = with_consumer(staged_clean(t), t.consumers()).where(
        F.col("FPF_TARGET").isNotNull() & product_of("consumer_id").isNotNull()
        & (F.to_date("posted_date") <= F.col("evaluation_date"))).withColumn("label", F.col("FPF_TARGET").cast("int"))
    out = new_output_dir(spark, "walk_forward_backtest")
    backtest(rows).write.parquet(out)
    return spark.read.parquet(out)
