"""Default-risk models on consumer features, with Spark ML.

Train/test membership, folds and samples are pure functions of ids (hashes),
so reruns and cluster sizes give the same rows. Features are scaled with the
training set's population mean and standard deviation: `StandardScaler`
(sample deviation) followed by a constant `ElementwiseProduct` of
sqrt(n / (n - 1)), so the fitted pipeline saves and loads as standard stages.
Model quality is measured with the exact ROC-AUC of `operators.evaluate`.
"""

from __future__ import annotations

import math
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import finite_or_zero, unit_hash
from ledgerlens.operators.evaluate import auc
from ledgerlens.operators.series import running_sums
from ledgerlens.session import shared_dir

SPLIT_SEED = 42
FOLD_SEED = 7
VALIDATION_SEED = 11

# Boosted-tree grid: 3 tree counts x 3 learning rates x 3 depths.
GRID_TREES = [10, 20, 40]
GRID_LEARNING_RATES = [0.05, 0.1, 0.3]
GRID_DEPTHS = [2, 3, 5]
DEFAULT_GBT = {"trees": 40, "learning_rate": 0.1, "depth": 3}


def clean_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """Feature columns as doubles with null, NaN and infinities as 0."""
    return df.withColumns({c: finite_or_zero(F.col(c).cast("double")) for c in columns})


def in_few_partitions(rows: DataFrame, least: int = 20_000) -> DataFrame:
    """Partitions of at least `least` rows each.

    A fit runs a job for every tree level or step, and on small data most of its time would go into
    starting tasks.
    """
    return rows.coalesce(max(1, rows.count() // least))


def with_split(df: DataFrame, key: str = "consumer_id", test_share: float = 0.2,
               seed: int = SPLIT_SEED) -> DataFrame:
    return df.withColumn("is_test", unit_hash(seed, key) < test_share)


def with_balanced_folds(df: DataFrame, key: str, k: int, seed: int = FOLD_SEED,
                        out: str = "fold") -> DataFrame:
    """Folds 0..k-1 by position in hash order, so fold sizes differ by at most one."""
    hashed = df.withColumn("_h", unit_hash(seed, key)).withColumn("_one", F.lit(1))
    numbered = running_sums(hashed, [], ["_h", key], ["_one"])
    return numbered.withColumn(out, ((F.col("cum__one") - 1) % k).cast("int")).drop(
        "_h", "_one", "cum__one")


def scaler_stages(columns: list[str], n_train: int, out: str = "features") -> list:
    """Assemble, centre and scale by the population standard deviation."""
    factor = math.sqrt(n_train / (n_train - 1)) if n_train > 1 else 1.0
    return [
        VectorAssembler(inputCols=columns, outputCol=f"{out}_raw", handleInvalid="keep"),
        StandardScaler(inputCol=f"{out}_raw", outputCol=f"{out}_scaled", withMean=True, withStd=True),
        ElementwiseProduct(scalingVec=Vectors.dense([factor] * len(columns)),
                           inputCol=f"{out}_scaled", outputCol=out),
    ]


def signed_logs(columns: list[str]) -> SQLTransformer:
    """Adds sign(x) ln(1 + |x|) of each column as `log_<column>`.

    Amounts spread over several powers of ten, and a linear model would follow the few largest.
    """
    logs = ", ".join(f"signum(`{c}`) * ln(1 + abs(`{c}`)) AS `log_{c}`" for c in columns)
    return SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__")


def logistic(n_train: int, label: str = "label") -> LogisticRegression:
    """L2 logistic regression with strength 1.

    With regularisation C = 1 on the summed log-loss, Spark's mean-loss form
    takes regParam = 1 / n_train.
    """
    return LogisticRegression(featuresCol="features", labelCol=label, maxIter=1000, regParam=1.0 / max(n_train, 1),
                              elasticNetParam=0.0, standardization=False)


def logistic_pipeline(columns: list[str], n_train: int, label: str = "label") -> Pipeline:
    """The logistic model on standardised features."""
    return Pipeline(stages=scaler_stages(columns, n_train) + [logistic(n_train, label)])


def compressed_logistic_pipeline(columns: list[str], n_train: int, label: str = "label") -> Pipeline:
    """The logistic model on standardised signed logarithms of the features."""
    scaled = scaler_stages([f"log_{c}" for c in columns], n_train)
    return Pipeline(stages=[signed_logs(columns), *scaled, logistic(n_train, label)])


def gbt(trees: int, learning_rate: float, depth: int, label: str = "label") -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol=label, maxIter=trees,
                         stepSize=learning_rate, maxDepth=depth, seed=SPLIT_SEED)


def gbt_pipeline(columns: list[str], trees: int, learning_rate: float, depth: int,
                 label: str = "label") -> Pipeline:
    assemble = VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assemble, gbt(trees, learning_rate, depth, label)])


def scaled_gbt_pipeline(columns: list[str], n_train: int, trees: int, learning_rate: float, depth: int) -> Pipeline:
    """Boosted trees on standardised features, as the scoring jobs save them."""
    return Pipeline(stages=scaler_stages(columns, n_train) + [gbt(trees, learning_rate, depth)])


def staged_scores(model: GBTClassificationModel, rows: DataFrame, tree_counts: list[int]) -> DataFrame:
    """Adds `score_<n>` for each tree count: the score of the ensemble's first n trees.

    A boosted model of n trees is the start of one with more, so one fit gives the scores of every smaller
    one. Scores order rows as the probabilities do.
    """
    for i, tree in enumerate(model.trees[:max(tree_counts)]):
        rows = tree.setPredictionCol(f"_tree_{i}").transform(rows)
    weighted = [F.col(f"_tree_{i}") * w for i, w in enumerate(model.treeWeights)]
    return rows.withColumns({f"score_{n}": sum(weighted[1:n], weighted[0]) for n in tree_counts}).drop(
        *[f"_tree_{i}" for i in range(max(tree_counts))])


def probability_of_one(pred: DataFrame) -> DataFrame:
    return pred.withColumn("probability", vector_to_array("probability").getItem(1))


def test_auc(scored: DataFrame, score: str = "probability", label: str = "label") -> float | None:
    row = auc(scored.select(F.col(score).alias("score"), F.col(label).alias("label"))).first()
    return None if row is None else row["auc"]


def accuracy(scored: DataFrame, label: str = "label") -> float | None:
    row = scored.agg(F.avg(((F.col("probability") >= 0.5).cast("int") == F.col(label))
                           .cast("double")).alias("a")).first()
    return row["a"]


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows, cut from the plan that made them.

    A fit runs hundreds of jobs, and each of their tasks is sent the whole plan behind its rows, cached or
    not. With hundreds of feature columns that takes longer than the work itself.
    """
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit a pipeline whose last stage is the model, which reads its label and features from a checkpoint."""
    *preparing, model = pipeline.getStages()
    prepared = Pipeline(stages=preparing).fit(train)
    rows = checkpointed(prepared.transform(train).select(model.getLabelCol(), model.getFeaturesCol()))
    return PipelineModel(stages=[*prepared.stages, model.fit(rows)])


def fit_and_score(pipeline: Pipeline, train: DataFrame, test: DataFrame
                  ) -> tuple[PipelineModel, DataFrame]:
    model = fit(pipeline, train)
    return model, probability_of_one(model.transform(test))


def importances(model: PipelineModel, columns: list[str]) -> list[tuple[str, float]]:
    """(feature, importance) of a fitted boosted-tree pipeline; sums to 1."""
    tree = model.stages[-1]
    vec = tree.featureImportances.toArray()
    total = float(vec.sum())
    return [(c, float(v) / total if total > 0 else 0.0) for c, v in zip(columns, vec)]


def early_stopped_trees(train: DataFrame, valid: DataFrame, columns: list[str],
                        learning_rate: float = 0.1, depth: int = 3, patience: int = 50,
                        max_trees: int = 1000, first: int = 100) -> int:
    """Number of trees at the best validation loss, stopping after `patience`
    rounds without improvement.

    Trees are grown in rounds of doubling size; after each fit the validation
    loss of every prefix of trees is read with `evaluateEachIteration`, and
    the search ends once the patience window is seen or max_trees is reached.
    """
    assemble = VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="keep")
    train_v, valid_v = (checkpointed(assemble.transform(rows).select("label", "features")) for rows in (train, valid))
    m = min(first, max_trees)
    while True:
        model = gbt(m, learning_rate, depth).fit(train_v)
        losses = model.evaluateEachIteration(valid_v)
        best, best_i, stopped = float("inf"), 0, False
        for i, loss in enumerate(losses):
            if loss < best:
                best, best_i = loss, i
            elif i - best_i >= patience:
                stopped = True
                break
        if stopped or m >= max_trees:
            return best_i + 1
        m = min(m * 2, max_trees)


STACK_INPUTS = ["logistic_probability", "boosted_probability"]


def stack_members(columns: list[str], n_train: int, settings: dict) -> list[Pipeline]:
    """The logistic and the boosted member, each with result columns of its own."""
    inputs = {
        "logistic": [signed_logs(columns), *scaler_stages([f"log_{c}" for c in columns], n_train, "logistic_features")],
        "boosted": [VectorAssembler(inputCols=columns, outputCol="boosted_features", handleInvalid="keep")],
    }
    models = {"logistic": logistic(n_train), "boosted": gbt(**settings)}
    return [Pipeline(stages=[*inputs[name], model.setFeaturesCol(f"{name}_features").setProbabilityCol(f"{name}_probability")
                             .setRawPredictionCol(f"{name}_margin").setPredictionCol(f"{name}_class")])
            for name, model in models.items()]


def fit_members(rows: DataFrame, columns: list[str], settings: dict) -> list[PipelineModel]:
    return [fit(member, rows) for member in stack_members(columns, rows.count(), settings)]


def outside_probabilities(folded: DataFrame, columns: list[str], settings: dict) -> DataFrame:
    """Each row with the probabilities that members fitted on the other folds give it."""
    def score(fold: int) -> DataFrame:
        scored = folded.where(F.col("fold") == fold)
        for member in fit_members(folded.where(F.col("fold") != fold), columns, settings):
            scored = member.transform(scored)
        return scored.select(*folded.columns, *STACK_INPUTS)

    folds = sorted(r[0] for r in folded.select("fold").distinct().collect())
    with ThreadPool(4) as pool:
        return reduce(DataFrame.union, pool.map(inheritable_thread_target(folded.sparkSession)(score), folds))


def fit_stack(folded: DataFrame, columns: list[str], settings: dict) -> PipelineModel:
    """Fit both members and a logistic model over their probabilities, as one pipeline.

    `folded` holds training rows with label and fold. The second level learns from `outside_probabilities`; then
    the members are fitted again on all rows.
    """
    assemble = VectorAssembler(inputCols=STACK_INPUTS, outputCol="member_probabilities")
    second = LogisticRegression(featuresCol="member_probabilities", labelCol="label", regParam=0.001)
    top = fit(Pipeline(stages=[assemble, second]), outside_probabilities(folded, columns, settings))
    return PipelineModel(stages=[*fit_members(folded, columns, settings), top])


def regressor(label: str = "label", trees: int = 40, depth: int = 4) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol=label, maxIter=trees, maxDepth=depth,
                        stepSize=0.1, seed=SPLIT_SEED)
