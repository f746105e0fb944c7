"""Model building blocks on small random rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from ledgerlens.jobs.monitoring import backtest, monthly_moments
from ledgerlens.operators.evaluate import calibration
from ledgerlens.plans import models as MD

SMALL = {"trees": 3, "learning_rate": 0.1, "depth": 2}


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, 3)) * [1, 100, 10_000]
    label = (x[:, 0] + rng.normal(size=120) > 0).astype(int)
    return spark.createDataFrame(
        [(f"c{i:03}", int(y), i % 3, *map(float, v)) for i, (y, v) in enumerate(zip(label, x, strict=True))],
        "consumer_id string, label int, fold int, a double, b double, c double").coalesce(1).cache()


def test_staged_scores_equal_separate_fits(rows):
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows)
    whole = MD.staged_scores(MD.gbt(5, 0.1, 2).fit(data), data, [1, 3, 5]).toPandas()
    for n in (1, 3, 5):
        alone = MD.gbt(n, 0.1, 2).fit(data).transform(data).toPandas()
        assert np.allclose(whole[f"score_{n}"], [v[1] for v in alone["rawPrediction"]])


def test_a_model_is_fitted_on_rows_cut_from_their_plan(rows):
    plans = []

    class Watched(LogisticRegression):
        def _fit(self, dataset):
            plans.append(dataset._jdf.queryExecution().optimizedPlan().toString())
            return super()._fit(dataset)

    stages = MD.scaler_stages(["a", "b", "c"], 120)
    model, scored = MD.fit_and_score(Pipeline(stages=[*stages, Watched(regParam=0.01)]), rows, rows)
    whole = Pipeline(stages=[*stages, LogisticRegression(regParam=0.01)]).fit(rows)
    assert np.allclose(model.stages[-1].coefficients, whole.stages[-1].coefficients) and scored.count() == 120
    assert len(plans) == 1 and plans[0].startswith("LogicalRDD") and len(plans[0].splitlines()) == 1


def test_stack_learns_from_rows_its_members_have_not_seen(rows, tmp_path):
    other = rows.withColumn("label", F.when(F.col("fold") == 0, 1 - F.col("label")).otherwise(F.col("label")))
    first, second = (MD.outside_probabilities(data, ["a", "b", "c"], SMALL).toPandas().set_index("consumer_id")
                     for data in (rows, other))
    same = [np.allclose([*first.loc[i, "boosted_probability"], *first.loc[i, "logistic_probability"]],
                        [*second.loc[i, "boosted_probability"], *second.loc[i, "logistic_probability"]]) for i in first.index]
    assert all(s for s, fold in zip(same, first["fold"], strict=True) if fold == 0) and not all(same)
    model = MD.fit_stack(rows, ["a", "b", "c"], SMALL)
    model.write().save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    scores = [[r.probability[1] for r in m.transform(rows).orderBy("consumer_id").collect()] for m in (model, again)]
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores[0])


@pytest.mark.parametrize("n", [0, 4, 23])
def test_calibration_groups_differ_by_one_at_most(spark, n):
    scores = [(f"c{i:02}", i % 2, (i * 7 % 5) / 10) for i in range(n)]
    found = calibration(spark.createDataFrame(scores, "consumer_id string, label int, probability double"), "consumer_id")
    groups = np.array_split(np.array(sorted(scores, key=lambda s: (s[2], s[0])), dtype=object).reshape(-1, 3), 10)
    want = [(i, len(g), g[:, 1].sum(), g[:, 2].min(), g[:, 2].max()) for i, g in enumerate(groups, 1) if len(g)]
    assert want == [(r.decile, r.n, r.defaults, r.min_probability, r.max_probability)
                    for r in found.orderBy("decile").collect()]


def test_monthly_moments_match_pandas(spark):
    table = pd.DataFrame({"evaluation_month": [dt.date(2023, m, 1) for m in (1, 1, 1, 2, 3, 3)],
                          "x": [1.5, 2.0, 9.0, 4.0, 7.0, 7.0], "y": [True, False, True, True, False, False]})
    found = monthly_moments(spark.createDataFrame(table), {"x": F.col("x"), "y": F.col("y")}).toPandas()
    for name in ("x", "y"):
        want = table.assign(v=table[name].astype(float)).groupby("evaluation_month")["v"].agg(
            ["size", "mean", lambda v: v.std(ddof=0)])
        own = found[found["feature"] == name].sort_values("month")
        assert np.allclose(own[["consumers", "mean", "std"]].astype(float), want.astype(float))


def test_later_months_cannot_change_the_backtest_of_earlier_ones(spark):
    # Ledger rows made up for the test: 60 consumers in four months.
    rng = np.random.default_rng(8)
    ledger = [(f"C01{i:03}", dt.datetime(2023, 1, 1 + int(d)), float(rng.normal(20 * (i % 2), 90)), int(rng.integers(0, 36)),
               dt.date(2023, 3 + i % 4, 9), 5.0, i // 4 % 2) for i in range(60) for d in rng.integers(0, 28, 6)]
    rows = spark.createDataFrame(ledger, "consumer_id string, posted_date timestamp_ntz, amount double, category int, "
                                         "evaluation_date date, total_balance double, label int").coalesce(1)
    late = F.month("evaluation_date") == 6
    changed = rows.withColumn("amount", F.when(late, F.col("amount") * 1000 + 7).otherwise(F.col("amount"))).withColumn(
        "label", F.when(late, 1 - F.col("label")).otherwise(F.col("label")))
    first, second = (sorted(map(tuple, backtest(data, SMALL).collect())) for data in (rows, changed))
    assert [r[0].month for r in first] == [4, 5, 6] and [r[1] for r in first] == [15, 30, 45]
    assert first[:2] == second[:2] and all(r[4] is not None for r in first)
