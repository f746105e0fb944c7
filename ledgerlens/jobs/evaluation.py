"""Evaluation jobs over the score log of earlier risk models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.jobs.common import tables
from ledgerlens.operators import evaluate as E
from ledgerlens.session import new_output_dir

DEFAULT_VERSION = "rs-2023a"


def latest_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Current score per consumer and model version, written as a table."""
    t = tables(spark, folder)
    out = new_output_dir(spark, "latest_risk_scores")
    E.latest_scores(t.scores()).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def score_auc(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Exact ROC-AUC of one model version's latest scores against labels."""
    t = tables(spark, folder)
    pairs = E.scored_pairs(t.scores(), t.consumers(), version, need_pred=False)
    # A version without pairs has a row too.
    found = spark.range(1).select(F.lit(version).alias("model_version")).join(
        E.auc(pairs, ["model_version"]), "model_version", "left")
    return found.select("model_version", "auc", *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("positives", "negatives")])


def auc_by_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """AUC, accuracy and pair count of every model version."""
    t = tables(spark, folder)
    pairs = E.scored_pairs(t.scores(), t.consumers(), None, need_pred=False)
    aucs = E.auc(pairs, ["model_version"])
    acc = (pairs.where(F.col("pred").isNotNull()).groupBy("model_version")
           .agg(F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy")))
    versions = t.scores().select("model_version").where("model_version is not null").distinct()
    return (versions.join(aucs, "model_version", "left").join(acc, "model_version", "left")
            .select("model_version", "auc", "accuracy",
                    F.coalesce(F.col("positives") + F.col("negatives"), F.lit(0)).cast("long").alias("n_pairs")))


def _pairs(spark, folder, version):
    t = tables(spark, folder)
    return E.scored_pairs(t.scores(), t.consumers(), version, need_pred=True)


def roc_curve(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """ROC points of one model version, one per distinct score."""
    return E.roc_curve(_pairs(spark, folder, version))


def confusion_matrix(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Counts per (label, pred), all four cells."""
    return E.confusion(_pairs(spark, folder, version))


def classification_report(spark: SparkSession, folder: str,
                          version: str = DEFAULT_VERSION) -> DataFrame:
    """Per-class precision, recall, F1, support; macro and weighted means; accuracy."""
    return E.classification_report(_pairs(spark, folder, version))


def threshold_sweep(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Accuracy at 100 thresholds from 0 to 1 and the best one."""
    return E.threshold_sweep(_pairs(spark, folder, version))


# ---------------------------------------------------------------- reference SQL

_LATEST = """
latest AS (
  SELECT masked_consumer_id, model_version, scored_at, score, pred,
         count(*) OVER (PARTITION BY masked_consumer_id, model_version) AS n_writes
  FROM risk_scores
  QUALIFY row_number() OVER (PARTITION BY masked_consumer_id, model_version
                             ORDER BY scored_at DESC, score DESC NULLS LAST) = 1)
"""

LATEST_RISK_SCORES_SQL = f"WITH {_LATEST} SELECT * FROM latest"

_PAIRS = _LATEST + """,
pairs AS (
  SELECT l.masked_consumer_id, l.model_version, CAST(c.FPF_TARGET AS INTEGER) AS label, l.score, l.pred
  FROM latest l JOIN ledger_consumers c USING (masked_consumer_id)
  WHERE l.score IS NOT NULL AND c.FPF_TARGET IS NOT NULL)
"""

# Mann-Whitney form: every (positive, negative) pair, ties one half.
_AUC_BY_VERSION = """
auc_v AS (
  SELECT model_version,
    (SELECT count(*) FROM pairs p WHERE p.model_version = v.model_version AND label = 1) AS positives,
    (SELECT count(*) FROM pairs p WHERE p.model_version = v.model_version AND label = 0) AS negatives,
    (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END)
       FROM pairs a JOIN pairs b ON a.model_version = b.model_version
       WHERE a.model_version = v.model_version AND a.label = 1 AND b.label = 0) AS wins
  FROM (SELECT DISTINCT model_version FROM pairs) v)
"""

SCORE_AUC_SQL = f"""
WITH {_PAIRS}, {_AUC_BY_VERSION}
SELECT model_version,
  CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS auc,
  positives, negatives
FROM auc_v WHERE model_version = '{DEFAULT_VERSION}'
"""

AUC_BY_MODEL_VERSION_SQL = f"""
WITH {_PAIRS}, {_AUC_BY_VERSION},
acc AS (SELECT model_version, avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS accuracy
        FROM pairs WHERE pred IS NOT NULL GROUP BY 1)
SELECT model_version,
  CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS auc,
  CAST(accuracy AS DOUBLE) AS accuracy, positives + negatives AS n_pairs
FROM auc_v LEFT JOIN acc USING (model_version)
"""

_VERSION_PAIRS = _PAIRS + f""",
vp AS (SELECT * FROM pairs WHERE model_version = '{DEFAULT_VERSION}' AND pred IS NOT NULL)
"""

ROC_CURVE_SQL = f"""
WITH {_VERSION_PAIRS},
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM vp),
th AS (SELECT DISTINCT score AS s FROM vp)
SELECT CAST('infinity' AS DOUBLE) AS threshold, 0.0::DOUBLE AS tpr, 0.0::DOUBLE AS fpr
UNION ALL
SELECT s, (SELECT count(*) FROM vp WHERE label = 1 AND score >= s) / nullif(P, 0),
          (SELECT count(*) FROM vp WHERE label = 0 AND score >= s) / nullif(N, 0)
FROM th, tot
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_VERSION_PAIRS},
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(label, pred))
SELECT c.label, c.pred, (SELECT count(*) FROM vp WHERE vp.label = c.label AND vp.pred = c.pred) AS count
FROM cells c
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_VERSION_PAIRS},
k AS (SELECT
  count(*) FILTER (WHERE label = 0 AND pred = 0)::DOUBLE AS c00,
  count(*) FILTER (WHERE label = 0 AND pred = 1)::DOUBLE AS c01,
  count(*) FILTER (WHERE label = 1 AND pred = 0)::DOUBLE AS c10,
  count(*) FILTER (WHERE label = 1 AND pred = 1)::DOUBLE AS c11 FROM vp),
m AS (SELECT *,
  coalesce(c00 / nullif(c00 + c10, 0), 0) AS p0, coalesce(c00 / nullif(c00 + c01, 0), 0) AS r0,
  coalesce(c11 / nullif(c11 + c01, 0), 0) AS p1, coalesce(c11 / nullif(c11 + c10, 0), 0) AS r1,
  c00 + c01 AS s0, c10 + c11 AS s1 FROM k),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
                coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
                s0 + s1 AS n, coalesce((c00 + c11) / nullif(s0 + s1, 0), 0) AS acc FROM m)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
  coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0),
  CAST(n AS BIGINT) FROM f
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {_VERSION_PAIRS},
g AS (SELECT CAST(i AS INTEGER) AS i, i / 99.0 AS threshold FROM range(100) t(i)),
a AS (SELECT i, threshold,
        (SELECT avg(CASE WHEN (CASE WHEN score >= threshold THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END)
           FROM vp)::DOUBLE AS accuracy FROM g)
SELECT i, threshold, accuracy, row_number() OVER (ORDER BY accuracy DESC, i) = 1 AS best FROM a
"""
