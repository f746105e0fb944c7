"""Features, balances and payments of earlier moments, on small rows and against the evaluation-date operators."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs.common import staged_clean
from ledgerlens.operators import history as H
from ledgerlens.operators.consumer import consumer_aggregates, day_gaps
from ledgerlens.sources import Tables
from tests.compare import assert_same

LEDGER = "masked_transaction_id string, consumer_id string, posted_date timestamp_ntz, amount double, category int"


def ledger(spark, rows):
    return spark.createDataFrame([(f"t{i}", *row) for i, row in enumerate(rows)], LEDGER)


def evaluated_at_each_month_end(clean):
    """Every consumer once per month, with the rows known then and that day as its evaluation date."""
    months = clean.groupBy("consumer_id").agg(F.explode(F.sequence(
        F.trunc(F.min("posted_date"), "month"), F.trunc(F.max("posted_date"), "month"),
        F.expr("interval 1 month"))).alias("month")).withColumn("evaluation_date", F.last_day("month"))
    known = clean.join(months, "consumer_id").where(F.to_date("posted_date") <= F.col("evaluation_date")).withColumn(
        "consumer_id", F.concat_ws("|", "consumer_id", "evaluation_date")).withColumn("total_balance", F.lit(0.0)).cache()
    return consumer_aggregates(known).join(day_gaps(known), "consumer_id").select(
        F.split("consumer_id", "[|]")[0].alias("consumer_id"), F.col("evaluation_date").alias("as_of"), *H.HISTORY_FEATURES)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_equals_an_evaluation_at_each_month_end(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    clean = staged_clean(Tables(spark, folder))
    assert_same(H.features_by_month(clean), evaluated_at_each_month_end(clean).toPandas(), ["consumer_id", "as_of"])


def test_months_without_rows_keep_their_place_and_later_rows_change_nothing(spark):
    rows = [("A", dt.datetime(2022, 1, 31, 23, 59), -20.0, 14), ("A", dt.datetime(2022, 9, 1), 50.0, 3)]
    before = H.features_by_month(ledger(spark, rows)).toPandas()
    assert list(before.sort_values("as_of")["as_of"].astype(str))[:2] == ["2022-01-31", "2022-02-28"]
    assert len(before) == 9 and not before.isna().any().any()
    after = H.features_by_month(ledger(spark, [*rows, ("A", dt.datetime(2022, 12, 5), -900.0, 25)]))
    assert after.count() == 12
    assert_same(after.where("as_of <= '2022-09-30'"), before, ["as_of"])
    assert H.features_by_month(ledger(spark, [])).count() == 0


def consumers(spark, rows):
    return spark.createDataFrame(rows, "masked_consumer_id string, evaluation_date date, FPF_TARGET double, total_balance double")


def test_balances_run_back_from_the_evaluation_date(spark):
    rows = [("A", dt.datetime(2023, 1, 30, 9), 100.0, 3), ("A", dt.datetime(2023, 3, 2, 9), -80.0, 14),
            ("A", dt.datetime(2023, 3, 2, 10), -30.0, 14), ("A", dt.datetime(2023, 3, 9), 7.0, 3),
            ("B", dt.datetime(2023, 1, 1), 1.0, 3), ("C", dt.datetime(2023, 1, 1), 1.0, 3)]
    people = consumers(spark, [("A", dt.date(2023, 3, 4), None, -5.0), ("B", None, 1.0, 5.0), ("C", dt.date(2023, 3, 4), 1.0, None)])
    got = H.balance_by_month(ledger(spark, rows), people).orderBy("month").toPandas()
    assert got.drop(columns=["consumer_id", "month"]).values.tolist() == pytest.approx(pd.DataFrame([
        [2, 105.0, 105.0, 105.0, 0], [28, 105.0, 105.0, 105.0, 0], [4, -5.0, -5.0, (105 - 15) / 4, 3]]).values)


def test_regular_payments(spark):
    monthly = [dt.datetime(2023, m, d) for m, d in ((1, 1), (2, 1), (3, 3), (4, 1), (6, 20))]
    rows = [("A", day, 1000.0, 3) for day in monthly] + [("A", monthly[0], 200.0, 3), ("A", monthly[0], -5.0, 3)]
    rows += [("A", monthly[i], 0.0, 4) for i in range(4)]
    row = H.recurring_payments(ledger(spark, rows)).collect()
    assert len(row) == 1
    # gaps 31, 30, 29 and 80: the lower middle one is 30
    assert (row[0]["payments"], row[0]["interval_days"], row[0]["regular_share"]) == (5, 30, 0.75)
    assert row[0]["regular"] and row[0]["typical_amount"] == 1000.0 and row[0]["next_expected"] == dt.date(2023, 7, 20)
