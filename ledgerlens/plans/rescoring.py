"""Default scores kept current: a saved model with its population statistics, applied to the consumers a batch changes.

The score table is switched before the ledger. A run that stops between the two finds the same changes
again and gives the same scores.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import product_of
from ledgerlens.operators.consumer import consumer_aggregates, day_gaps
from ledgerlens.operators.ledger import with_consumer
from ledgerlens.operators.refresh import batch_changes, replace_consumers
from ledgerlens.operators.stats import quantiles
from ledgerlens.operators.upsert import current_version, read_buckets, replace_buckets, upsert_batch
from ledgerlens.plans import features as FT
from ledgerlens.plans import models as MD
from ledgerlens.session import new_output_dir

SCORE_SCHEMA = "consumer_id string, rescored boolean, previous_probability double, probability double"


def own_aggregates(clean: DataFrame, consumers: DataFrame, amounts: dict) -> DataFrame:
    """The aggregates of consumers with a product; `amounts` holds the quartiles that large and small amounts are measured by.

    They are written, since one plan for them and all features made of them is too large for code generation.
    """
    spark = clean.sparkSession
    rows = with_consumer(clean.where(product_of("consumer_id").isNotNull()), consumers)
    staged = new_output_dir(spark, "scorer_aggregates")
    consumer_aggregates(rows, amount_q75=amounts["amount_q75"], amount_q25=amounts["amount_q25"]).join(
        day_gaps(rows), "consumer_id", "left").write.parquet(staged)
    return spark.read.parquet(staged)


def model_input(base: DataFrame, statistics: dict) -> tuple[DataFrame, list[str]]:
    known, names = FT.features_given(base, {name: F.lit(value).cast("double") for name, value in statistics.items()})
    return MD.clean_features(known, names), names


def train_scorer(clean: DataFrame, consumers: DataFrame, path: str, settings: dict | None = None) -> None:
    """Fit the default model on 80% of the labelled consumers and save it with the statistics that its features need."""
    spark = clean.sparkSession
    q = quantiles(clean, "amount", [0.25, 0.75])
    statistics = {"amount_q25": q[0.25], "amount_q75": q[0.75]}
    base = own_aggregates(clean, consumers, statistics)
    statistics |= FT.population_stats(base).first().asDict()
    spark.createDataFrame([tuple(statistics.values())], ", ".join(f"{c} double" for c in statistics)).write.parquet(
        f"{path}/statistics")
    labels = consumers.where(F.col("FPF_TARGET").isNotNull()).select(
        F.col("masked_consumer_id").alias("consumer_id"), F.col("FPF_TARGET").cast("int").alias("label"))
    data, names = model_input(base.join(labels, "consumer_id"), statistics)
    train = MD.in_few_partitions(MD.with_split(data).where(~F.col("is_test")).select("label", *names)).cache()
    MD.fit(MD.scaled_gbt_pipeline(names, train.count(), **(settings or MD.DEFAULT_GBT)), train).write().save(f"{path}/model")
    train.unpersist()


def probabilities(clean: DataFrame, consumers: DataFrame, path: str) -> DataFrame:
    """The default probability of every consumer with a product and rows, by the model saved at `path`."""
    statistics = clean.sparkSession.read.parquet(f"{path}/statistics").first().asDict()
    data, _ = model_input(own_aggregates(clean, consumers, statistics), statistics)
    return MD.probability_of_one(PipelineModel.load(f"{path}/model").transform(data)).select("consumer_id", "probability")


def write_scores(clean: DataFrame, consumers: DataFrame, model_path: str, scores_path: str, buckets: int = 64) -> None:
    """Score all consumers and make that the content of the score table."""
    version = current_version(clean.sparkSession, scores_path, buckets)
    scores = probabilities(clean, consumers, model_path).select(
        "consumer_id", F.lit(False).alias("rescored"), F.col("probability").alias("previous_probability"), "probability")
    replace_buckets(scores, scores_path, version, list(version.folders), "consumer_id")


def read_scores(spark: SparkSession, scores_path: str) -> DataFrame:
    """Current scores. `rescored` tells whether a batch changed the consumer since all were scored, and
    previous_probability is the score before it, null for a consumer that was new."""
    schema = spark.createDataFrame([], SCORE_SCHEMA).schema
    return read_buckets(spark, scores_path, current_version(spark, scores_path), schema)


def rescore_changed(batch: DataFrame, consumers: DataFrame, categories: DataFrame, clean_path: str,
                    quarantine_path: str, model_path: str, scores_path: str) -> None:
    """Merge raw batch rows (read with `read_txn`) into the clean ledger and score the consumers they change again.

    A consumer left without clean rows leaves the score table. A batch applied again changes nothing.
    """
    spark = batch.sparkSession
    changed, rows = batch_changes(batch, consumers, categories, clean_path)
    before = read_scores(spark, scores_path).withColumnRenamed("probability", "stored")
    # The same score again comes from a run that stopped before the ledger was switched.
    repeated = F.col("rescored") & (F.col("stored") == F.col("probability"))
    fresh = probabilities(rows, consumers, model_path).join(before, "consumer_id", "left").select(
        "consumer_id", F.lit(True).alias("rescored"),
        F.when(repeated, F.col("previous_probability")).otherwise(F.col("stored")).alias("previous_probability"), "probability")
    replace_consumers(scores_path, changed, fresh)
    upsert_batch(spark, batch, consumers, categories, clean_path, quarantine_path, rule="latest_wins")
