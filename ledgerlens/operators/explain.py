"""Shapley values of boosted-tree scores: how much each feature moved a row's log-odds.

A leaf adds its value to the rows that meet every condition on its path. While a feature is unknown, its conditions are
met by the share of training rows that took the same branches. The leaf is thus a product of one factor per feature, whose
Shapley value is a short sum over the other features of the path. Work per leaf doubles with each level of
depth, and the trees of a boosted model are shallow.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, inf, prod

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A leaf: its value and, for each feature on its path, the interval (low, high] and the share of training rows.
Leaf = tuple[float, dict[int, tuple[float, float, float]]]


def leaves_of(spark: SparkSession, model: GBTClassificationModel, folder: str) -> list[Leaf]:
    """All leaves of the ensemble, valued in log-odds. The model is saved in `folder`, since only its saved form lists
    the training rows of each node."""
    model.write().save(folder)
    trees: dict[int, dict] = {}
    for row in spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").collect():
        trees.setdefault(row["treeID"], {})[row["id"]] = row
    found: list[Leaf] = []

    def descend(nodes: dict, node, path: dict, scale: float) -> None:
        if node["leftChild"] < 0:
            found.append((scale * node["prediction"], path))
            return
        feature, (threshold,) = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"]
        low, high, share = path.get(feature, (-inf, inf, 1.0))
        for child, interval in ((nodes[node["leftChild"]], (low, min(high, threshold))),
                                (nodes[node["rightChild"]], (max(low, threshold), high))):
            taken = share * child["rawCount"] / node["rawCount"]
            descend(nodes, child, path | {feature: (*interval, taken)}, scale)

    for number, nodes in trees.items():
        # The probability of a boosted classifier is 1 / (1 + exp(-2 * margin)).
        descend(nodes, nodes[0], {}, 2 * model.treeWeights[number])
    return found


def expected_log_odds(leaves: list[Leaf]) -> float:
    """The log-odds with no feature known."""
    return sum(value * prod(share for *_, share in path.values()) for value, path in leaves)


def shapley_values(leaves: list[Leaf], rows: np.ndarray) -> np.ndarray:
    """One value per row and feature. With the expected log-odds they add up to the row's log-odds."""
    out = np.zeros(rows.shape)
    for value, path in leaves:
        met = {f: ((rows[:, f] > low) & (rows[:, f] <= high)).astype(float) for f, (low, high, _) in path.items()}
        for feature, (*_, share) in path.items():
            others = [f for f in path if f != feature]
            mean = np.zeros(len(rows))
            for size in range(len(others) + 1):
                weight = 1 / (len(path) * comb(len(others), size))
                for known in combinations(others, size):
                    unknown = prod(path[f][2] for f in others if f not in known)
                    mean += weight * unknown * prod((met[f] for f in known), start=np.ones(len(rows)))
            out[:, feature] += value * (met[feature] - share) * mean
    return out


def explained(scored: DataFrame, leaves: list[Leaf], names: list[str]) -> DataFrame:
    """One row per consumer and feature with its contribution and rank.

    `scored` holds consumer_id, probability and the model's input vector `features`, in the order of `names`.
    """
    def contributions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = shapley_values(leaves, np.stack(batch["features"])) if len(batch) else []
            yield batch[["consumer_id", "probability"]].assign(contributions=list(values))

    inputs = scored.select("consumer_id", "probability", vector_to_array("features").alias("features"))
    values = inputs.mapInPandas(contributions, "consumer_id string, probability double, contributions array<double>")
    named = F.zip_with(F.array(*[F.lit(n) for n in names]), "contributions", lambda name, value: F.struct(
        (F.lit(0.0) - value).alias("against"), name.alias("feature"), value.alias("contribution")))
    return values.select("consumer_id", "probability", F.posexplode(F.array_sort(named)).alias("place", "found")).select(
        "consumer_id", "found.feature", "found.contribution", (F.col("place") + 1).alias("rank"), "probability",
        F.lit(expected_log_odds(leaves)).alias("base"))
