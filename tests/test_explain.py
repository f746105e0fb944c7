"""Contributions of features against the definition: the mean over all orders in which features become known."""

import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.explain import expected_log_odds, explained, leaves_of, shapley_values
from ledgerlens.plans import models as MD

NAMES = ["a", "b", "c", "unused"]


def expected(leaves, row, known):
    return sum(value * math.prod(float(low < row[f] <= high) if f in known else share
                                 for f, (low, high, share) in path.items()) for value, path in leaves)


def by_definition(leaves, row):
    out = np.zeros(len(row))
    orders = list(permutations(range(len(row))))
    for order in orders:
        for i, feature in enumerate(order):
            out[feature] += expected(leaves, row, order[:i + 1]) - expected(leaves, row, order[:i])
    return out / len(orders)


def test_contributions_add_up_to_the_log_odds(spark, tmp_path):
    rows = spark.range(500).select(
        F.col("id").cast("string").alias("consumer_id"), *[F.floor(20 * F.rand(i)).alias(c) for i, c in enumerate("abc")],
        F.lit(3.0).alias("unused")).withColumn("label", (F.col("a") + F.col("b") * F.col("c") > 100).cast("int")).cache()
    model = MD.scaled_gbt_pipeline(NAMES, 500, 8, 0.2, 3).fit(rows)
    leaves = leaves_of(spark, model.stages[-1], str(tmp_path / "trees"))
    scored = MD.probability_of_one(model.transform(rows))
    got = explained(scored, leaves, NAMES).toPandas()
    assert len(got) == 4 * 500 and (got[got["feature"] == "unused"]["contribution"] == 0).all()
    for _, one in got.groupby("consumer_id"):
        p = one["probability"].iloc[0]
        assert one["base"].iloc[0] + one["contribution"].sum() == pytest.approx(math.log(p / (1 - p)), abs=1e-6)
        ranked = one.sort_values("rank")
        assert list(ranked["rank"]) == [1, 2, 3, 4]
        order = list(zip(-ranked["contribution"], ranked["feature"], strict=True))
        assert order == sorted(order)
    vectors = np.array([r["features"].toArray() for r in scored.limit(10).collect()])
    assert np.allclose(shapley_values(leaves, vectors), [by_definition(leaves, v) for v in vectors])
    # With nothing known, the trees' own mean over the training rows is left.
    assert expected_log_odds(leaves) == pytest.approx(expected(leaves, vectors[0], ()))
    assert explained(scored.limit(0), leaves, NAMES).count() == 0
