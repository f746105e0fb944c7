"""Population statistics: quantiles, coefficients of variation, scaling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import safe_div
from ledgerlens.session import shared_dir


def exact_quantiles(df: DataFrame, wanted: list[tuple[str, float]],
                    partitions: int | None = None) -> dict[tuple[str, float], float | None]:
    """Exact quantiles, linear interpolation between order statistics, at scale.

    `wanted` lists (column, q) pairs; nulls are ignored. The quantile at q of
    n sorted values is v[lo] + (v[hi] - v[lo]) * (pos - lo) with pos = q (n-1),
    lo = floor(pos), hi = ceil(pos).

    No task sees all values: rows are reduced to (column, value, count) by a
    shuffle aggregation, those are range-partitioned, and one summary row per
    range and column (lowest value, highest value, row count) reaches the
    driver, a number bounded by the partition count. The driver finds which
    range holds each needed rank; a second pass runs a cumulative count only
    inside those ranges (joined by broadcast of a handful of bounds) and
    returns just the needed order statistics. All columns share both passes,
    and both read the counted values from a checkpoint in the shared folder,
    so the input plan runs once.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = sorted({c for c, _ in wanted})
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in columns]))
    # The (column, value, count) table is computed once and cut from its
    # lineage, so the passes below do not recompute the input plan.
    shared_dir(spark)
    vals = (df.select(pairs.alias("x")).select("x.*").where(F.col("v").isNotNull())
            .groupBy("name", "v").agg(F.count(F.lit(1)).alias("n"))
            .checkpoint())
    summary = (vals.repartitionByRange(parts, "name", "v")
               .groupBy(F.spark_partition_id().alias("r"), "name")
               .agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("n").alias("n"))
               .collect())
    ranges: dict[str, list[tuple[float, float, int, int]]] = {c: [] for c in columns}
    for row in sorted(summary, key=lambda r: (r["name"], r["lo"])):
        done = sum(x[2] for x in ranges[row["name"]])
        ranges[row["name"]].append((row["lo"], row["hi"], row["n"], done))
    needed: dict[tuple[str, int], tuple[float, float, int]] = {}
    positions: dict[tuple[str, float], tuple[int, int, float]] = {}
    for column, q in wanted:
        spans = ranges[column]
        total = sum(x[2] for x in spans)
        if total == 0:
            continue
        pos = q * (total - 1)
        lo_rank, hi_rank = math.floor(pos), math.ceil(pos)
        positions[(column, q)] = (lo_rank, hi_rank, pos - lo_rank)
        for rank in (lo_rank, hi_rank):
            for lo, hi, n, before in spans:
                if before <= rank < before + n:
                    needed[(column, rank)] = (lo, hi, rank - before)
                    break
    picked: dict[tuple[str, int], float] = {}
    if needed:
        targets = spark.createDataFrame(
            [(c, lo, hi, int(rank), int(local)) for (c, rank), (lo, hi, local) in needed.items()],
            "name string, lo double, hi double, rank long, local long")
        bounds = targets.select("name", "lo", "hi").distinct()
        inside = vals.join(F.broadcast(bounds), ["name"]).where(
            (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        upto = Window.partitionBy("name", "lo").orderBy("v").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        counted = inside.withColumn("cum", F.sum("n").over(upto))
        hits = (counted.join(F.broadcast(targets.drop("hi")), ["name", "lo"])
                .where((F.col("cum") - F.col("n") <= F.col("local"))
                       & (F.col("local") < F.col("cum")))
                .select("name", "rank", "v").collect())
        picked = {(r["name"], r["rank"]): r["v"] for r in hits}
    out: dict[tuple[str, float], float | None] = {}
    for column, q in wanted:
        if (column, q) not in positions:
            out[(column, q)] = None
            continue
        lo_rank, hi_rank, frac = positions[(column, q)]
        lo_v, hi_v = picked[(column, lo_rank)], picked[(column, hi_rank)]
        out[(column, q)] = lo_v if frac == 0 else lo_v + (hi_v - lo_v) * frac
    return out


def approx_quantile_exprs(column: str, qs: list[float], accuracy: int = 100_000) -> list:
    """`percentile_approx` aggregates: rank error at most n / accuracy, memory
    bounded by accuracy."""
    c = F.col(column).cast("double")
    return [F.percentile_approx(c, F.lit(q), F.lit(accuracy)).alias(f"q_{column}_{q}")
            for q in qs]


def quantiles(df: DataFrame, column: str, qs: list[float], method: str = "exact",
              accuracy: int = 100_000) -> dict[float, float | None]:
    """Quantiles of a column as numbers: "exact" (distributed, see
    `exact_quantiles`) or "approx" (`percentile_approx`)."""
    if method == "exact":
        got = exact_quantiles(df, [(column, q) for q in qs])
        return {q: got[(column, q)] for q in qs}
    row = df.agg(*approx_quantile_exprs(column, qs, accuracy)).first()
    return {q: row[i] for i, q in enumerate(qs)}


def approx_vs_exact(df: DataFrame, column: str, qs: list[float], accuracy: int = 10_000
                    ) -> DataFrame:
    """One row per q with the approximate and the exact quantile side by side."""
    exact = quantiles(df, column, qs, "exact")
    approx = df.agg(F.array(*[
        F.struct(F.lit(q).alias("q"),
                 F.percentile_approx(F.col(column), F.lit(q), F.lit(accuracy)).alias("value"))
        for q in qs]).alias("a")).select(F.inline("a"))
    known = df.sparkSession.createDataFrame([(q, exact[q]) for q in qs], "q double, exact double")
    return approx.join(F.broadcast(known), "q")


def cv(column: str) -> F.Column:
    """Coefficient of variation (sample std / mean) as an aggregate; 0 if undefined."""
    return F.coalesce(F.try_divide(F.stddev_samp(column), F.avg(column)), F.lit(0.0))


def standardize(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """z = (x - mean) / sd with population mean and sd; sd 0 gives x - mean.

    The means and deviations are one aggregate row, joined by broadcast.
    """
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(stats))
    out = []
    for c in columns:
        centred = F.col(c).cast("double") - F.col(f"m_{c}")
        sd = F.col(f"s_{c}")
        out.append(F.when((sd == 0) | sd.isNull(), centred).otherwise(centred / sd).alias(c))
    return joined.select(*keep, *out)


def mean_impute(df: DataFrame, column: str, flag_col: str = "was_null") -> DataFrame:
    """Replace nulls of `column` by the mean of its non-null values."""
    mean = df.agg(F.avg(column).alias("_mean"))
    return (df.crossJoin(F.broadcast(mean))
            .withColumn(flag_col, F.col(column).isNull())
            .withColumn(column, F.coalesce(F.col(column), F.col("_mean")))
            .drop("_mean"))


def equal_width_bins(df: DataFrame, column: str, bins: int = 4, out: str = "bin") -> DataFrame:
    """Bins of equal width between min and max; right-closed, first bin closed.

    A value on an inner edge goes to the lower bin. All rows are bin 1 when
    min = max. Null values are left out.
    """
    c = F.col(column)
    rng = df.where(c.isNotNull()).agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    edges = [F.col("_lo") + k * (F.col("_hi") - F.col("_lo")) / bins for k in range(1, bins)]
    b = F.lit(1)
    for edge in edges:
        b = b + (c > edge).cast("int")
    return (df.where(c.isNotNull()).crossJoin(F.broadcast(rng))
            .withColumn(out, b).drop("_lo", "_hi"))


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, in long form (a, b, corr).

    One aggregation pass computes all pairs; null where a side has no
    variance. Each pair uses rows where both values are present.
    """
    exprs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            exprs.append(F.corr(F.when(both, F.col(a).cast("double")),
                                F.when(both, F.col(b).cast("double"))).alias(f"{a}__{b}"))
    row = df.agg(*exprs)
    pairs = []
    for i, a in enumerate(columns):
        for b in columns:
            j = columns.index(b)
            name = f"{a}__{b}" if j >= i else f"{b}__{a}"
            value = F.col(name)
            pairs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                  F.when(F.isnan(value), None).otherwise(value).alias("corr")))
    return row.select(F.inline(F.array(*pairs)))


def ratio(num: str, den: str) -> F.Column:
    return safe_div(num, den)


def downcast_doubles(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every double column cast to float (single precision), except `keep`.

    Halves the in-memory and shuffle size of wide numeric feature tables at
    the cost of precision (about 7 significant digits), so it is opt-in.
    Columns are chosen from the schema, not by name.
    """
    skip = set(keep or [])
    return df.select(*[
        F.col(f.name).cast("float").alias(f.name)
        if f.dataType.typeName() == "double" and f.name not in skip else F.col(f.name)
        for f in df.schema.fields])
