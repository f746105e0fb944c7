"""Ordered series: global-order lag, per-key running measures, smoothing.

A window with an ORDER BY but no PARTITION BY runs in a single task in
Spark. `lag_in_global_order` avoids that: rows are range-partitioned on the
order key, the lag is taken within each range, and the first row of a range
takes the last value of the previous non-empty range, carried by a table
with one row per range (a bound set by the partition count).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lag_in_global_order(df: DataFrame, order_col: str, value_col: str, out_col: str,
                        partitions: int | None = None) -> DataFrame:
    """`out_col` = value of `value_col` on the previous row in `order_col` order.

    `order_col` must be unique. Null on the first row overall.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialise the ranges once so both uses below see the same partition of
    # every row (a reliable checkpoint in the shared folder).
    from ledgerlens.session import shared_dir
    shared_dir(spark)
    ranged = (df.repartitionByRange(n, order_col)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    in_range = Window.partitionBy("_range").orderBy(order_col)
    last = ranged.groupBy("_range").agg(F.max_by(value_col, order_col).alias("_last"))
    carry = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_carry"))
    with_prev = (ranged.withColumn("_prev", F.lag(value_col).over(in_range))
                 .withColumn("_first", F.row_number().over(in_range) == 1))
    return (with_prev.join(F.broadcast(carry), "_range", "left")
            .withColumn(out_col, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev")))
            .drop("_range", "_prev", "_first", "_carry"))


def exponential_mean(df: DataFrame, keys: list[str], order_cols: list[str], value: str, alpha: float,
                     out_col: str, place: str, first: int = 1) -> DataFrame:
    """Exponentially weighted mean of `value` within `keys`, y_t = (1-alpha) y_{t-1} + alpha x_t, y_0 = x_0.

    `place` counts the values up to and including each row; the first value of
    a key stands at `first`. Nulls are skipped: the mean stays as it was, and is
    null before the first value. `order_cols` must be unique within a key and
    keys must not be null.

    The work is linear and one key spans many tasks: values are summed in
    blocks so long that whatever lies before the previous block weighs less
    than e^-80. Each block needs only its own sums and the previous total.
    """
    keep = 1 - alpha
    length = math.ceil(-80 / math.log(keep))
    step = F.pmod(F.col(place), F.lit(length))
    weight = F.when(F.col(place) == first, 1.0).otherwise(alpha)
    rows = df.withColumns({"_block": F.floor(F.col(place) / length),
                           "_term": F.col(value) * weight * F.pow(F.lit(keep), -step)})
    before = rows.groupBy(*keys, "_block").agg((F.sum("_term") * keep ** length).alias("_before"))
    inside = (Window.partitionBy(*keys, "_block").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.coalesce(F.sum("_term").over(inside), F.lit(0.0)) + F.coalesce("_before", F.lit(0.0))
    return (rows.join(before.withColumn("_block", F.col("_block") + 1), [*keys, "_block"], "left")
            .withColumn(out_col, F.when(F.col(place) >= first, total * F.pow(F.lit(keep), step)))
            .drop("_block", "_term", "_before"))


def running_sums(df: DataFrame, keys: list[str], order_cols: list[str],
                 values: list[str], partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of `values` within `keys`, in `order_cols` order.

    Skew-safe: rows are range-partitioned on (keys, order), so one key may
    span many ranges. Each range sums its rows per key; the sums of earlier
    ranges of the same key are carried in. Only the first key of a range can
    continue from an earlier range, so the carried table has at most one row
    per range and is broadcast. Adds `cum_<value>` columns.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from ledgerlens.session import shared_dir
    shared_dir(spark)
    ranged = (df.repartitionByRange(n, *keys, *order_cols)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    summary = ranged.groupBy("_range", *keys).agg(*[F.sum(v).alias(f"_s_{v}") for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = (summary.select("_range", *keys,
                            *[F.sum(f"_s_{v}").over(earlier).alias(f"_c_{v}") for v in values])
             .where(F.col(f"_c_{values[0]}").isNotNull()))
    inside = (Window.partitionBy("_range", *keys).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = ranged.join(F.broadcast(carry), ["_range", *keys], "left")
    out = out.withColumns({
        f"cum_{v}": F.coalesce(F.col(f"_c_{v}"), F.lit(0)) + F.sum(v).over(inside)
        for v in values
    })
    return out.drop("_range", *[f"_c_{v}" for v in values])


def keyed_running_series(df: DataFrame, key: str, order_cols: list[str], value: str,
                         rolling_rows: int = 12, partitions: int | None = None) -> DataFrame:
    """Running measures of `value` within `key` in `order_cols` order.

    Adds cumulative_credits (sum of positive values so far), cumulative_debits
    (negative values so far), rolling_avg_amount (mean of this row and up to
    rolling_rows - 1 before it), lag1_amount and pct_change_amount (0 when the
    previous value is missing or 0).

    Skew-safe like `running_sums`: rows are range-partitioned on (key, order),
    so a key with a large share of all rows spans many ranges. For a key that
    continues from earlier ranges, each range receives the earlier sums and
    the last rolling_rows - 1 values, one carried row per range at most.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    back = rolling_rows - 1
    from ledgerlens.session import shared_dir
    shared_dir(spark)
    v = F.col(value)
    credit = F.when(v > 0, v).otherwise(F.lit(0.0))
    debit = F.when(v < 0, v).otherwise(F.lit(0.0))
    ranged = (df.repartitionByRange(n, key, *order_cols)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    in_order = Window.partitionBy("_range", key).orderBy(*order_cols)
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recent = in_order.rowsBetween(-back, Window.currentRow)
    reverse = Window.partitionBy("_range", key).orderBy(*[F.desc(c) for c in order_cols])
    rows = ranged.select(
        "*",
        F.row_number().over(in_order).alias("_rn"),
        F.row_number().over(reverse).alias("_rn_desc"),
        F.sum(credit).over(upto).alias("_in_credit"),
        F.sum(debit).over(upto).alias("_in_debit"),
        F.sum(v).over(recent).alias("_in_roll_sum"),
        F.count(v).over(recent).alias("_in_roll_n"),
        F.lag(v).over(in_order).alias("_in_lag"),
    )
    tail = F.when(F.col("_rn_desc") <= back, F.struct(*order_cols, v.alias("_v")))
    summary = rows.groupBy("_range", key).agg(
        F.max("_in_credit").alias("_s_credit"),
        F.min("_in_debit").alias("_s_debit"),
        F.transform(F.array_sort(F.collect_list(tail)), lambda s: s["_v"]).alias("_tail"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried_tail = F.flatten(F.collect_list("_tail").over(earlier))
    carry = (summary.select(
        "_range", key,
        F.sum("_s_credit").over(earlier).alias("_c_credit"),
        F.sum("_s_debit").over(earlier).alias("_c_debit"),
        carried_tail.alias("_c_tail"))
        .where(F.col("_c_credit").isNotNull())
        .withColumn("_c_tail", F.when(F.size("_c_tail") > back,
                                      F.slice("_c_tail", -back, back)).otherwise(F.col("_c_tail"))))
    out = rows.join(F.broadcast(carry), ["_range", key], "left")
    tail_vals = F.coalesce(F.col("_c_tail"), F.array().cast("array<double>"))
    k = F.when(F.col("_rn") <= back, F.least(F.lit(rolling_rows) - F.col("_rn"), F.size(tail_vals))
               ).otherwise(F.lit(0))
    extra = F.when(k > 0, F.aggregate(F.slice(tail_vals, -k, k), F.lit(0.0), lambda acc, x: acc + x)
                   ).otherwise(F.lit(0.0))
    lag1 = F.when(F.col("_rn") == 1, F.try_element_at(tail_vals, F.lit(-1))).otherwise(F.col("_in_lag"))
    out = out.withColumns({
        "cumulative_credits": F.coalesce(F.col("_c_credit"), F.lit(0.0)) + F.col("_in_credit"),
        "cumulative_debits": F.coalesce(F.col("_c_debit"), F.lit(0.0)) + F.col("_in_debit"),
        "rolling_avg_amount": (F.col("_in_roll_sum") + extra) / (F.col("_in_roll_n") + k),
        "lag1_amount": lag1,
    })
    out = out.withColumn("pct_change_amount",
                         F.coalesce(F.try_divide(v, F.col("lag1_amount")) - 1, F.lit(0.0)))
    return out.drop("_range", "_rn", "_rn_desc", "_in_credit", "_in_debit", "_in_roll_sum",
                    "_in_roll_n", "_in_lag", "_c_credit", "_c_debit", "_c_tail")
