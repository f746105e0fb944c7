"""Evaluation of default scores against labels, computed exactly on Spark.

Scores are first reduced to one row per distinct score (label-1 and label-0
counts), so every measure below works on a table no larger than the number
of distinct scores, and cumulative counts use distributed running sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import small_side
from ledgerlens.operators.series import running_sums


def latest_scores(scores: DataFrame) -> DataFrame:
    """Current score per (consumer, model version): the latest write wins.

    Ties in scored_at go to the higher score, null scores lowest. n_writes
    counts the rows of the pair.
    """
    order = F.struct("scored_at", F.col("score").isNotNull(), "score")
    return (scores.groupBy("masked_consumer_id", "model_version")
            .agg(F.max_by(F.struct("scored_at", "score", "pred"), order).alias("w"),
                 F.count(F.lit(1)).alias("n_writes"))
            .select("masked_consumer_id", "model_version", "w.scored_at", "w.score", "w.pred",
                    "n_writes"))


def scored_pairs(scores: DataFrame, consumers: DataFrame, version: str | None = None,
                 need_pred: bool = True) -> DataFrame:
    """(consumer, model_version, label, score, pred) of latest scores with a label.

    Pairs with a null score or label are left out, and with a null pred too
    when `need_pred`.
    """
    latest = latest_scores(scores)
    if version is not None:
        latest = latest.where(F.col("model_version") == version)
    labels = consumers.select("masked_consumer_id",
                              F.col("FPF_TARGET").cast("int").alias("label"))
    pairs = latest.join(labels, "masked_consumer_id", "inner").where(
        F.col("score").isNotNull() & F.col("label").isNotNull())
    if need_pred:
        pairs = pairs.where(F.col("pred").isNotNull())
    return pairs.select("masked_consumer_id", "model_version", "label", "score", "pred")


def score_counts(pairs: DataFrame, group: list[str], score: str = "score",
                 label: str = "label") -> DataFrame:
    """Label-1 and label-0 counts per distinct score (and group)."""
    return (pairs.groupBy(*group, F.col(score).cast("double").alias("s"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) == 0).alias("neg")))


def auc(pairs: DataFrame, group: list[str] | None = None, score: str = "score",
        label: str = "label") -> DataFrame:
    """Exact ROC-AUC per group, ties counted as one half.

    AUC = sum over distinct scores s of pos(s) * (neg below s + neg(s) / 2)
    divided by P * N; null when a class is empty. Columns: group columns,
    auc, positives, negatives.
    """
    group = group or []
    counts = score_counts(pairs, group, score, label)
    cum = running_sums(counts, group, ["s"], ["neg"])
    terms = cum.withColumn("t", F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2.0))
    agg = terms.groupBy(*group).agg(F.sum("t").alias("t"), F.sum("pos").alias("positives"),
                                    F.sum("neg").alias("negatives"))
    value = F.try_divide(F.col("t"), F.col("positives") * F.col("negatives"))
    return agg.select(*group, F.when((F.col("positives") > 0) & (F.col("negatives") > 0), value)
                      .alias("auc"), F.col("positives").cast("long"),
                      F.col("negatives").cast("long"))


def roc_curve(pairs: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """ROC points: one per distinct score, plus the (infinity, 0, 0) start.

    tpr(s) and fpr(s) are the shares of label-1 and label-0 pairs with
    score >= s; null when the class is empty.
    """
    counts = score_counts(pairs, [], score, label).withColumn("neg_s", -F.col("s"))
    cum = running_sums(counts, [], ["neg_s"], ["pos", "neg"])
    totals = small_side(counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")), 1)
    points = cum.crossJoin(totals).select(
        F.col("s").alias("threshold"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P")).alias("tpr"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("N")).alias("fpr"))
    spark = pairs.sparkSession
    start = spark.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, tpr double, fpr double")
    return start.unionByName(points)


def confusion(pairs: DataFrame, label: str = "label", pred: str = "pred") -> DataFrame:
    """Counts per (label, pred) in {0,1} x {0,1}; all four cells present."""
    spark = pairs.sparkSession
    cells = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, pred int")
    counts = (pairs.groupBy(F.col(label).cast("int").alias("label"),
                            F.col(pred).cast("int").alias("pred"))
              .agg(F.count(F.lit(1)).alias("count")))
    return (cells.join(F.broadcast(counts), ["label", "pred"], "left")
            .select("label", "pred", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def classification_report(pairs: DataFrame, label: str = "label", pred: str = "pred") -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means, accuracy."""
    c = confusion(pairs, label, pred)
    cell = {(a, b): F.sum(F.when((F.col("label") == a) & (F.col("pred") == b), F.col("count")))
            for a in (0, 1) for b in (0, 1)}
    one = c.agg(*[F.coalesce(v, F.lit(0)).alias(f"c{a}{b}") for (a, b), v in cell.items()])

    def q(n, d):
        return F.coalesce(F.try_divide(n.cast("double"), d.cast("double")), F.lit(0.0))

    cols = {}
    for k in (0, 1):
        tp = F.col(f"c{k}{k}")
        predicted = F.col(f"c0{k}") + F.col(f"c1{k}")
        support = F.col(f"c{k}0") + F.col(f"c{k}1")
        p, r = q(tp, predicted), q(tp, support)
        cols[f"p{k}"], cols[f"r{k}"], cols[f"s{k}"] = p, r, support
    one = one.withColumns(cols)
    one = one.withColumns({f"f{k}": q(2 * F.col(f"p{k}") * F.col(f"r{k}"),
                                      F.col(f"p{k}") + F.col(f"r{k}")) for k in (0, 1)})
    n = F.col("s0") + F.col("s1")
    acc = q(F.col("c00") + F.col("c11"), n)

    def w(m):
        return q(F.col(f"{m}0") * F.col("s0") + F.col(f"{m}1") * F.col("s1"), n)

    def row(cls, p, r, f, support):
        return F.struct(F.lit(cls).alias("class"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, n),
        row("weighted avg", w("p"), w("r"), w("f"), n),
    )
    return one.select(F.inline(rows))


def threshold_sweep(pairs: DataFrame, steps: int = 100, score: str = "score",
                    label: str = "label") -> DataFrame:
    """Accuracy of (score >= i / (steps - 1)) against the label for i = 0..steps-1.

    Each pair is placed by the highest threshold index it reaches, so the
    work is one aggregation to at most steps + 1 groups; the best row has
    the highest accuracy, the smallest i on ties.
    """
    last = steps - 1
    s = F.col(score).cast("double")
    guess = F.floor(s * last).cast("int")
    # Highest i with i / last <= score, made exact against rounding.
    top = (F.when(F.least(guess + 1, F.lit(last + 1)) / float(last) <= s, guess + 1)
           .when(guess / float(last) > s, guess - 1).otherwise(guess))
    top = F.least(F.greatest(top, F.lit(-1)), F.lit(last))
    hist = (pairs.groupBy(top.alias("k"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) == 0).alias("neg")))
    spark = pairs.sparkSession
    ks = spark.range(-1, steps).select(F.col("id").cast("int").alias("k"))
    full = ks.join(small_side(hist, steps + 1), "k", "left").fillna(0, ["pos", "neg"])
    # Label-1 pairs are right at every i <= k, label-0 pairs at every i > k;
    # both sums run over at most steps + 1 rows.
    from_k = Window.orderBy("k").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before_k = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("k").rowsBetween(Window.unboundedPreceding,
                                                 Window.unboundedFollowing)
    acc = (full.select(
        "k",
        F.sum("pos").over(from_k).alias("right1"),
        F.coalesce(F.sum("neg").over(before_k), F.lit(0)).alias("right0"),
        F.sum(F.col("pos") + F.col("neg")).over(everything).alias("n"))
        .where(F.col("k") >= 0)
        .select(F.col("k").alias("i"), (F.col("k") / float(last)).alias("threshold"),
                F.try_divide((F.col("right1") + F.col("right0")).cast("double"),
                             F.col("n")).alias("accuracy")))
    best = Window.orderBy(F.desc_nulls_last("accuracy"), "i")
    return acc.withColumn("best", F.row_number().over(best) == 1)


def calibration(scores: DataFrame, key: str, groups: int = 10) -> DataFrame:
    """Predicted against observed default rates in groups of nearly equal size, by ascending probability.

    Ties in probability go by `key`. Sizes differ by at most one, larger groups first. Rows are numbered over
    sorted ranges, so no task sees them all.
    """
    numbered = running_sums(scores.withColumn("one", F.lit(1)), [], ["probability", key], ["one"])
    total = scores.count()
    size, larger = divmod(total, groups)
    place = F.col("cum_one") - 1
    in_larger = F.floor(place / (size + 1))
    decile = F.when(place < larger * (size + 1), in_larger).otherwise(
        larger + F.floor((place - larger * (size + 1)) / max(size, 1)))
    return (numbered.groupBy((decile + 1).cast("int").alias("decile")).agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("defaults"),
        F.avg("probability").alias("mean_probability"), F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"))
        .withColumn("observed_rate", F.col("defaults") / F.col("n")))
