"""Model jobs: feature tables, training, tuning, scoring and their measures.

Every job first writes the labelled consumer feature table below the shared
folder and trains from that table, so model fits iterate over a short
lineage that survives the loss of executors.
"""

from __future__ import annotations

from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import product_of
from ledgerlens.jobs.common import build_of, staged_clean, tables
from ledgerlens.jobs.features import yearly_blocks
from ledgerlens.jobs.market import MARKET_FEATURES, market_join
from ledgerlens.operators import eda as X
from ledgerlens.operators.evaluate import auc, calibration
from ledgerlens.operators.explain import explained, leaves_of
from ledgerlens.operators.stats import standardize
from ledgerlens.plans import features as FT
from ledgerlens.plans import models as MD
from ledgerlens.plans.selected import SELECTED_FEATURES
from ledgerlens.session import new_output_dir
from ledgerlens.sources import Tables

NOT_FEATURES = {"consumer_id", "evaluation_date", "label", "is_test", "has_product", "fold",
                "is_val"}


def _written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    out = new_output_dir(spark, job)
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def feature_table(t: Tables, market: bool = False) -> DataFrame:
    """Wide feature row per consumer with its label and product flag (lazy).

    With `market`, adds the market and calendar columns at the evaluation
    date and the yearly category blocks.
    """
    clean = staged_clean(t)
    wide = FT.feature_row(clean, t.consumers())
    if market:
        wide = market_join(wide, t.quotes(), t.events())
        wide = wide.join(yearly_blocks(clean), "consumer_id", "left")
    labels = t.consumers().select(F.col("masked_consumer_id").alias("consumer_id"),
                                  F.col("FPF_TARGET").cast("int").alias("label"))
    return (wide.join(labels, "consumer_id", "left")
            .withColumn("has_product", product_of("consumer_id").isNotNull()))


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in NOT_FEATURES]


def training_table(spark: SparkSession, t: Tables, market: bool = False
                   ) -> tuple[DataFrame, list[str]]:
    """Labelled consumers with a product: cleaned features and a hash split, written."""
    table = feature_table(t, market)
    cols = feature_columns(table)
    labelled = table.where(F.col("label").isNotNull() & F.col("has_product"))
    ready = MD.with_split(MD.clean_features(labelled, cols))
    return MD.in_few_partitions(_written(spark, ready, "training_table")).cache(), cols


def _base_cols(cols: list[str], market_cols: list[str]) -> list[str]:
    return [c for c in cols if c not in market_cols]


# ---------------------------------------------------------------- tables

def consumer_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every consumer feature, market and calendar columns and yearly blocks, written."""
    t = tables(spark, folder)
    return _written(spark, feature_table(t, market=True), "consumer_feature_table")


def model_input_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 156 selected features, nulls and infinities as 0, standardised."""
    t = tables(spark, folder)
    table = feature_table(t)
    cleaned = MD.clean_features(table.select("consumer_id", "label", *SELECTED_FEATURES),
                                SELECTED_FEATURES)
    return standardize(cleaned, SELECTED_FEATURES, ["consumer_id", "label"])


# ---------------------------------------------------------------- models

def logistic_default_model(spark: SparkSession, folder: str) -> DataFrame:
    """L2 logistic regression on standardised features: test probabilities and classes."""
    data, cols = training_table(spark, tables(spark, folder))
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    _, scored = MD.fit_and_score(MD.compressed_logistic_pipeline(cols, train.count()), train, test)
    return scored.select("consumer_id", "label", "probability",
                         (F.col("probability") >= 0.5).cast("int").alias("pred"))


def cross_validated_grid(spark: SparkSession, train: DataFrame, cols: list[str], k: int) -> list[tuple]:
    """(trees, learning rate, depth, mean AUC) of every grid point, in grid order.

    Each fold is fitted once per learning rate and depth with the most trees; the scores of smaller ensembles
    come from the same fit. The folded rows are written first, so partitions follow their size.
    """
    assemble = VectorAssembler(inputCols=cols, outputCol="features")
    folded = MD.in_few_partitions(_written(spark, assemble.transform(MD.with_balanced_folds(train, "consumer_id", k)).select(
        "consumer_id", "label", "fold", "features"), "grid_folds")).cache()

    def fold_aucs(point: tuple) -> list[tuple]:
        rate, depth, fold = point
        model = MD.gbt(max(MD.GRID_TREES), rate, depth).fit(folded.where(F.col("fold") != fold))
        scored = MD.staged_scores(model, folded.where(F.col("fold") == fold), MD.GRID_TREES)
        long = scored.select("label", F.inline(F.array(*[
            F.struct(F.lit(n).alias("trees"), F.col(f"score_{n}").alias("score")) for n in MD.GRID_TREES])))
        return [(r["trees"], rate, depth, r["auc"]) for r in auc(long, ["trees"]).collect()]

    points = [(r, d, f) for r in MD.GRID_LEARNING_RATES for d in MD.GRID_DEPTHS for f in range(k)]
    with ThreadPool(4) as pool:
        found = [row for rows in pool.map(inheritable_thread_target(spark)(fold_aucs), points) for row in rows]
    out = []
    for point in product(MD.GRID_TREES, MD.GRID_LEARNING_RATES, MD.GRID_DEPTHS):
        aucs = [a for *settings, a in found if tuple(settings) == point and a is not None]
        out.append((*point, sum(aucs) / len(aucs) if aucs else None))
    return out


def best_point(rows: list[tuple]) -> int:
    """The first grid point with the highest mean AUC; points without one come last."""
    return max(range(len(rows)), key=lambda i: (rows[i][3] if rows[i][3] is not None else -1, -i))


def grid_search_cv(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Cross-validated AUC of every point of the 27-point boosted-tree grid."""
    data, cols = training_table(spark, tables(spark, folder))
    rows = cross_validated_grid(spark, data.where(~F.col("is_test")), cols, k)
    best = best_point(rows)
    out = [(r[0], r[1], r[2], r[3], i == best) for i, r in enumerate(rows)]
    return spark.createDataFrame(
        out, "trees int, learning_rate double, depth int, mean_auc double, best boolean")


def consumer_model_training(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Logistic regression and a grid-searched boosted model, with held-out measures."""
    data, cols = training_table(spark, tables(spark, folder))
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    n_test = test.count()
    out = new_output_dir(spark, "consumer_model_training")
    pipeline = MD.compressed_logistic_pipeline(cols, train.count())
    lr_model, lr_scored = MD.fit_and_score(pipeline, train, test)
    lr_model.write().overwrite().save(f"{out}/logistic")
    rows = cross_validated_grid(spark, train, cols, k)
    best = rows[best_point(rows)]
    gbt_model, gbt_scored = MD.fit_and_score(MD.gbt_pipeline(cols, best[0], best[1], best[2]),
                                             train, test)
    gbt_model.write().overwrite().save(f"{out}/boosted")
    metrics = [
        ("logistic_regression", MD.test_auc(lr_scored), MD.accuracy(lr_scored), None, n_test),
        ("boosted_trees", MD.test_auc(gbt_scored), MD.accuracy(gbt_scored), best[3], n_test),
    ]
    table = spark.createDataFrame(
        metrics, "model string, auc double, accuracy double, cv_auc double, test_rows bigint")
    table.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def kfold_cv_scores(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per-fold and mean accuracy and AUC of the logistic model over k folds."""
    data, cols = training_table(spark, tables(spark, folder))
    folded = MD.with_balanced_folds(data.where(~F.col("is_test")), "consumer_id", k)
    train = MD.in_few_partitions(_written(spark, folded, "logistic_folds")).cache()
    rows = []
    for f in range(k):
        fit_rows = train.where(F.col("fold") != f)
        held = train.where(F.col("fold") == f)
        _, scored = MD.fit_and_score(MD.compressed_logistic_pipeline(cols, fit_rows.count()), fit_rows, held)
        rows.append((f + 1, held.count(), MD.accuracy(scored), MD.test_auc(scored)))
    n = sum(r[1] for r in rows)
    mean_acc = sum(r[2] for r in rows) / k
    aucs = [r[3] for r in rows if r[3] is not None]
    mean_auc = sum(aucs) / len(aucs) if aucs else None
    return spark.createDataFrame([(0, n, mean_acc, mean_auc)] + rows,
                                 "fold int, n bigint, accuracy double, auc double")


def boosted_model_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Trees chosen by validation loss with a patience of 50 rounds; val and test AUC."""
    data, cols = training_table(spark, tables(spark, folder))
    train_all = data.where(~F.col("is_test"))
    test = data.where(F.col("is_test"))
    split = MD.with_split(train_all, seed=MD.VALIDATION_SEED)
    train = split.where(~F.col("is_test"))
    valid = split.where(F.col("is_test"))
    trees = MD.early_stopped_trees(train, valid, cols)
    model = MD.fit(MD.gbt_pipeline(cols, trees, 0.1, 3), train)
    val_scored = MD.probability_of_one(model.transform(valid))
    test_scored = MD.probability_of_one(model.transform(test))
    return spark.createDataFrame([(trees, MD.test_auc(val_scored), MD.test_auc(test_scored))],
                                 "trees int, val_auc double, test_auc double")


def _importance_rows(spark, model, cols):
    pairs = MD.importances(model, cols)
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))
    return [(name, imp, i + 1, i < 10) for i, (name, imp) in enumerate(ranked)]


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree feature importances, ranked, with the top ten marked."""
    data, cols = training_table(spark, tables(spark, folder))
    train = data.where(~F.col("is_test"))
    g = MD.DEFAULT_GBT
    model = MD.fit(MD.gbt_pipeline(cols, g["trees"], g["learning_rate"], g["depth"]), train)
    return spark.createDataFrame(_importance_rows(spark, model, cols),
                                 "feature string, importance double, rank int, top10 boolean")


def selected_feature_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Refit on features of positive importance; held-out AUC and accuracy."""
    data, cols = training_table(spark, tables(spark, folder))
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    g = MD.DEFAULT_GBT
    model = MD.fit(MD.gbt_pipeline(cols, g["trees"], g["learning_rate"], g["depth"]), train)
    kept = [c for c, v in MD.importances(model, cols) if v > 0]
    _, scored = MD.fit_and_score(MD.gbt_pipeline(kept, g["trees"], g["learning_rate"], g["depth"]),
                                 train, test)
    return spark.createDataFrame([(len(kept), MD.test_auc(scored), MD.accuracy(scored))],
                                 "n_features int, auc double, accuracy double")


def saved_scorer(spark: SparkSession, folder: str, out: str) -> tuple[PipelineModel, DataFrame, list[str]]:
    """The default model trained on 80% of labelled consumers, saved and reloaded, the other 20%, and the features."""
    data, cols = training_table(spark, tables(spark, folder))
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    MD.fit(MD.scaled_gbt_pipeline(cols, train.count(), **MD.DEFAULT_GBT), train).write().overwrite().save(f"{out}/model")
    return PipelineModel.load(f"{out}/model"), test, cols


def consumer_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 80% of labelled consumers, save, reload and score the other 20%."""
    out = new_output_dir(spark, "consumer_scoring")
    model, test, _ = saved_scorer(spark, folder, out)
    scored = MD.probability_of_one(model.transform(test)).select(
        "consumer_id", "label", "probability")
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    result = spark.read.parquet(f"{out}/scores")
    spark.createDataFrame([(MD.test_auc(result),)], "auc double").write.mode("overwrite") \
        .parquet(f"{out}/auc")
    return result


def score_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """What each feature adds to the log-odds of default of every held-out consumer, written."""
    out = new_output_dir(spark, "score_explanations")
    model, test, cols = saved_scorer(spark, folder, out)
    leaves = leaves_of(spark, model.stages[-1], f"{out}/trees")
    explained(MD.probability_of_one(model.transform(test)), leaves, cols).write.parquet(f"{out}/explanations")
    return spark.read.parquet(f"{out}/explanations")


def holdout_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score unlabelled consumers with a model trained on every labelled one."""
    t = tables(spark, folder)
    table = feature_table(t)
    cols = feature_columns(table)
    cleaned = MD.clean_features(table.where(F.col("has_product")), cols)
    ready = MD.in_few_partitions(_written(spark, cleaned, "holdout_features"))
    labelled = ready.where(F.col("label").isNotNull())
    holdout = ready.where(F.col("label").isNull())
    out = new_output_dir(spark, "holdout_scoring")
    g = MD.DEFAULT_GBT
    MD.fit(MD.scaled_gbt_pipeline(cols, labelled.count(), **g), labelled) \
        .write().overwrite().save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")
    scores = MD.probability_of_one(model.transform(holdout)).select("consumer_id", "probability")
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against observed default rates of the held-out consumers, by decile of probability, written."""
    out = new_output_dir(spark, "score_calibration")
    calibration(consumer_scoring(spark, folder), "consumer_id").write.parquet(out)
    return spark.read.parquet(out)


def stacked_default_model(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """A logistic and a boosted model combined by a second one: saved, reloaded and applied to the test consumers."""
    data, cols = training_table(spark, tables(spark, folder))
    out = new_output_dir(spark, "stacked_default_model")
    folded = _written(spark, MD.with_balanced_folds(data.where(~F.col("is_test")), "consumer_id", folds), "stack_folds")
    MD.fit_stack(MD.in_few_partitions(folded).cache(), cols, MD.DEFAULT_GBT).write().save(f"{out}/model")
    scored = PipelineModel.load(f"{out}/model").transform(data.where(F.col("is_test")))
    scored.select("consumer_id", "label", *[
        vector_to_array(c).getItem(1).alias(c) for c in [*MD.STACK_INPUTS, "probability"]]).write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def market_enhanced_model(spark: SparkSession, folder: str) -> DataFrame:
    """Test AUC of the boosted model without and with market, calendar and yearly columns."""
    t = tables(spark, folder)
    data, cols = training_table(spark, t, market=True)
    yearly = [c for c in cols if c.startswith(("PAYCHECK_", "INCOME_", "SPENDING_", "LOAN_"))]
    extra = [c for c in cols if c in MARKET_FEATURES] + yearly
    base = [c for c in cols if c not in set(extra)]
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    g = MD.DEFAULT_GBT
    rows = []
    for name, use in (("base", base), ("market", base + extra)):
        _, scored = MD.fit_and_score(MD.gbt_pipeline(use, g["trees"], g["learning_rate"], g["depth"]),
                                     train, test)
        rows.append((name, len(use), MD.test_auc(scored)))
    return spark.createDataFrame(rows, "variant string, n_features int, auc double")


# ---------------------------------------------------------------- transaction grain

def baseline_rows(spark: SparkSession, t: Tables) -> tuple[DataFrame, list[str]]:
    """Transaction-grain rows: date parts, one-hot codes, product index and
    consumer aggregates, on a 10% hash sample of the training ledger, split 80/20."""
    built = build_of(t)
    amt = F.col("amount")
    per = built.groupBy("consumer_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_transactions"),
        F.coalesce(F.avg(F.when(amt > 0, amt)), F.lit(0.0)).alias("mean_credit"),
        F.count_if(amt > 0).cast("double").alias("n_credits"),
        F.coalesce(F.avg(F.when(amt < 0, amt)), F.lit(0.0)).alias("mean_debit"),
        F.count_if(amt < 0).cast("double").alias("n_debits"))
    products = X.dense_codes(built, "product", "product_code")
    sampled = X.hash_sample(built, "masked_transaction_id", 0.1, MD.SPLIT_SEED)
    rows = (X.joined_back(sampled, per, "consumer_id")
            .join(F.broadcast(products), "product", "left"))
    date_parts = {
        "posted_date_year": F.year("posted_date"), "posted_date_month": F.month("posted_date"),
        "posted_date_day": F.dayofmonth("posted_date"),
        "evaluation_date_year": F.year("evaluation_date"),
        "evaluation_date_month": F.month("evaluation_date"),
        "evaluation_date_day": F.dayofmonth("evaluation_date"),
    }
    rows = rows.withColumns({k: v.cast("double") for k, v in date_parts.items()})
    rows = rows.select("*", *[c.cast("double") for c in X.category_one_hot()])
    cols = (list(date_parts) + [f"code_{c}" for c in range(37)]
            + ["product_code", "n_transactions", "mean_credit", "n_credits", "mean_debit",
               "n_debits"])
    rows = MD.clean_features(rows.withColumn("label", F.col("target")), cols)
    rows = MD.with_split(rows, key="masked_transaction_id", seed=MD.FOLD_SEED)
    return _written(spark, rows.select("masked_transaction_id", "label", "is_test", *cols),
                    "baseline_rows"), cols


def txn_baseline_model(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression predicting the consumer's label for each transaction."""
    rows, cols = baseline_rows(spark, tables(spark, folder))
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    _, scored = MD.fit_and_score(MD.logistic_pipeline(cols, train.count()), train, test)
    return scored.select("masked_transaction_id", "label",
                         (F.col("probability") >= 0.5).cast("int").alias("pred"), "probability")


def boosted_regressor_scorer(spark: SparkSession, folder: str) -> DataFrame:
    """A boosted regressor's prediction of the label used as a default score."""
    rows, cols = baseline_rows(spark, tables(spark, folder))
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    assemble = VectorAssembler(inputCols=cols, outputCol="features")
    model = MD.regressor().fit(assemble.transform(train).withColumn("label", F.col("label").cast("double")))
    scored = model.transform(assemble.transform(test))
    return scored.select("masked_transaction_id", "label", F.col("prediction").alias("score"))
