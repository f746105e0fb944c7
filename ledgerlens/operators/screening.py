"""Screening of features before training: how well each separates the labels, and which repeat another."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.evaluate import auc


def varying_columns(rows: DataFrame, names: list[str]) -> list[str]:
    bounds = rows.agg(F.struct(*[F.min(c).alias(c) for c in names]), F.struct(*[F.max(c).alias(c) for c in names])).first()
    return [c for c in names if bounds[0][c] != bounds[1][c]]


def closest_columns(rows: DataFrame, names: list[str]) -> dict[str, tuple[float, str]]:
    """For each column, the greatest absolute correlation with another one, and that column.

    Only the matrix of correlations comes to the driver. Columns are scaled first, since their sizes differ by many powers of ten.
    """
    if len(names) < 2:
        return {}
    scaled = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="raw"),
                              StandardScaler(inputCol="raw", outputCol="scaled", withMean=True)]).fit(rows).transform(rows)
    matrix = np.abs(np.nan_to_num(Correlation.corr(scaled, "scaled").first()[0].toArray()))
    np.fill_diagonal(matrix, -1.0)
    return {name: (min(float(row.max()), 1.0), names[int(row.argmax())]) for name, row in zip(names, matrix, strict=True)}


def screened(rows: DataFrame, names: list[str]) -> DataFrame:
    """One row per feature with its AUC, whether it is constant, and the feature that it resembles most.

    `rows` holds `label` and the features as doubles without nulls. Without rows, or with one label only, no AUC is given.
    """
    varying = varying_columns(rows, names)
    closest = closest_columns(rows, varying)
    known = rows.sparkSession.createDataFrame(
        [(c, c not in varying, *closest.get(c, (None, None))) for c in names],
        "feature string, constant boolean, max_correlation double, closest_feature string")
    values = rows.select("label", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("score")) for c in names])))
    return known.join(auc(values, ["feature"]), "feature", "left").select(
        "feature", "auc", "constant", "max_correlation", "closest_feature")
