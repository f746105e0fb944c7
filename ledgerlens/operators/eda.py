"""Exploratory summaries of the ledger, all computed as Spark aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import CATEGORY_CODES
from ledgerlens.functions.expressions import unit_hash
from ledgerlens.operators.joins import small_side
from ledgerlens.operators.series import running_sums


def shape(df: DataFrame, name: str, n_columns: int | None = None) -> DataFrame:
    """(frame, n_rows, n_columns) of one frame, counting repeated rows."""
    cols = n_columns if n_columns is not None else len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("frame"), "n_rows", F.lit(cols).cast("int").alias("n_columns"))


def distinct_count(df: DataFrame, frame: str, column: str) -> DataFrame:
    """Exact number of distinct non-null values of one column.

    One aggregation per column (a grouped pass on that column alone) rather
    than several distinct aggregates in one pass, which would copy every row
    once per column.
    """
    return (df.select(column).where(F.col(column).isNotNull()).distinct()
            .agg(F.count(F.lit(1)).alias("distinct"))
            .select(F.lit(frame).alias("frame"), F.lit(column).alias("column_name"), "distinct"))


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null count of each column and the row count, in long form, one pass."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"), F.col("_rows").alias("rows"))
        for c in columns])))


def frequencies(df: DataFrame, key: str, count_name: str = "rows") -> DataFrame:
    """Rows per non-null value of `key`."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def top_k(df: DataFrame, key: str, k: int, count_name: str = "rows") -> DataFrame:
    """The k most frequent keys, ties by key ascending, with rank 1..k.

    `orderBy(...).limit(k)` plans as a distributed take-ordered (each task
    keeps its own top k), so no more than k rows per task reach the driver.
    """
    counts = frequencies(df, key, count_name)
    top = counts.orderBy(F.desc(count_name), F.asc(key)).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc(count_name), F.asc(key)))
                      .cast("int").alias("rank"), key, count_name)


def daily_counts(df: DataFrame, ts: str = "posted_date") -> DataFrame:
    """Rows per calendar day from the first to the last day, empty days as 0.

    The day list is generated with `sequence` over the date range, so its
    size is bounded by the calendar span, not by the data.
    """
    counts = df.groupBy(F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    span = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day"))
    return (days.join(counts, "day", "left")
            .select("day", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def monthly_counts(df: DataFrame, ts: str = "posted_date") -> DataFrame:
    """Rows per calendar month labelled by month end, empty months as 0."""
    counts = df.groupBy(F.last_day(ts).alias("month_end")).agg(F.count(F.lit(1)).alias("rows"))
    span = counts.agg(F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
    firsts = span.select(F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                                              F.expr("interval 1 month"))).alias("m"))
    months = firsts.select(F.last_day("m").alias("month_end"))
    return (months.join(counts, "month_end", "left")
            .select("month_end", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def fixed_histogram(df: DataFrame, column: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Counts in `bins` equal-width bins over [lo, hi], the last bin closed.

    Bin edges are computed in decimal arithmetic so that values on an edge
    fall in the bin that starts there. Every bin is present; empty ones are 0.
    """
    dec = "decimal(30,10)"
    width = (hi - lo) / bins
    x = F.col(column).cast(dec)
    b = F.floor((x - F.lit(lo).cast(dec)) / F.lit(width).cast(dec)).cast("int") + 1
    inside = df.where((F.col(column) >= lo) & (F.col(column) <= hi))
    counts = inside.groupBy(F.least(b, F.lit(bins)).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + F.lit(width) * (F.col("bin") - 1)).alias("lower"),
        (F.lit(lo) + F.lit(width) * F.col("bin")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Rows whose (seed, key) hash in [0, 1) is below `fraction`.

    The choice is a pure function of the key, so reruns, partitionings and
    cluster sizes give the same rows.
    """
    return df.where(unit_hash(seed, key) < fraction)


def hash_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42,
               out: str = "split") -> DataFrame:
    """Adds `out` = 'test' when the (seed, key) hash is below `test_share`, else 'train'."""
    return df.withColumn(out, F.when(unit_hash(seed, key) < test_share, "test").otherwise("train"))


def hash_fold(df: DataFrame, key: str, k: int, seed: int = 7, out: str = "fold") -> DataFrame:
    """Adds `out` = fold number 1..k from the (seed, key) hash."""
    return df.withColumn(out, (F.floor(unit_hash(seed, key) * k) + 1).cast("int"))


def dense_codes(df: DataFrame, column: str, out: str) -> DataFrame:
    """Code 0..n-1 of each distinct value of `column` in ascending order.

    The distinct values are numbered with a distributed running count, so
    no single task has to hold them all.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct().withColumn("_one", F.lit(1))
    numbered = running_sums(values, [], [column], ["_one"])
    return numbered.select(column, (F.col("cum__one") - 1).cast("int").alias(out))


def one_hot(column: str, values: list[int], prefix: str) -> list:
    """Columns prefix_v = 1 where column == v, else 0, for a fixed value list."""
    return [(F.col(column) == v).cast("int").alias(f"{prefix}_{v}") for v in values]


def category_one_hot(column: str = "category") -> list:
    return one_hot(column, CATEGORY_CODES, "code")


def joined_back(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Attach per-key aggregates to every row (broadcast when small enough).

    A large per-key table is joined by shuffle, where adaptive execution
    splits a hot key of the row side.
    """
    return rows.join(small_side(per_key), key, "left")
