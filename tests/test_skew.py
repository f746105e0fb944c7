"""Consumers that hold a large share of all rows."""

from pyspark.sql import functions as F

from ledgerlens.jobs import common, features
from ledgerlens.operators import ledger
from ledgerlens.session import prepare

SMALL_PARTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


def test_hot_consumer_is_split_where_consumers_are_too_many_to_broadcast(spark, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(ledger, "small_side", lambda df: df)
    name = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("c"), F.col("id") % 1000))
    rows = spark.range(0, 200_000, 1, 8).select(name.alias("consumer_id"), F.rand(1).alias("amount"))
    names = F.when(F.col("id") == 0, "hot").otherwise(F.concat(F.lit("c"), F.col("id")))
    consumers = spark.range(0, 1000).select(
        names.alias("masked_consumer_id"), F.lit(None).cast("date").alias("evaluation_date"), F.lit(1.0).alias("total_balance"),
        F.lit(0).alias("FPF_TARGET"))
    before = {key: spark.conf.get(key) for key in SMALL_PARTS}
    try:
        for key, value in SMALL_PARTS.items():
            spark.conf.set(key, value)
        counts = ledger.with_consumer(rows, consumers).groupBy("consumer_id").agg(F.count("total_balance").alias("n"))
        found = {r.consumer_id: r.n for r in counts.collect()}
        plan = counts._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found["hot"] == 100_000 and len(found) == 501
    assert "skew=true" in plan


def test_copies_of_a_transaction_are_dropped_before_the_shuffle(spark):
    rows = spark.range(0, 20_000, 1, 4).select(
        F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("t"), F.col("id"))).alias("masked_transaction_id"),
        F.lit("C01").alias("masked_consumer_id"), F.lit(None).cast("timestamp_ntz").alias("posted_date"),
        F.col("id").cast("double").alias("amount"), F.lit(3).alias("category"),
        F.lit("f").alias("src_file"), F.col("id").alias("src_row"))
    latest = ledger.latest_per_id(rows)
    found = {r.masked_transaction_id: r.amount for r in latest.collect()}
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    assert len(found) == 10_001 and found["hot"] == 19_998.0
    assert "Partial" in plan and "WindowGroupLimit" in plan and "Aggregate" not in plan


def test_staged_rows_of_a_consumer_lie_in_one_file(spark, monkeypatch):
    rows = spark.range(0, 4000, 1, 4).select(
        F.concat(F.lit("t"), "id").alias("masked_transaction_id"), F.concat(F.lit("c"), F.col("id") % 40).alias("consumer_id"),
        F.lit(None).cast("timestamp_ntz").alias("posted_date"), F.col("id").cast("double").alias("amount"), F.lit(3).alias("category"))
    monkeypatch.setattr(common, "clean_of", lambda t: rows)
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    try:
        spark.conf.set(merged, "false")
        staged = common.staged_clean(common.Tables(spark, "unused"))
    finally:
        spark.conf.set(merged, before)
    files = staged.select("consumer_id", F.col("_metadata.file_path").alias("file")).groupBy("consumer_id").agg(
        F.count("*").alias("n"), F.count_distinct("file").alias("files")).collect()
    assert len(staged.inputFiles()) > 1 and [(r.n, r.files) for r in files] == [(100, 1)] * 40


def test_running_series_writes_no_copy_of_the_ledger(spark, sf0001, monkeypatch):
    written = []
    monkeypatch.setattr(common, "new_output_dir", lambda _, job: written.append(job))
    assert features.consumer_running_series(spark, sf0001).count() > 0 and not written
