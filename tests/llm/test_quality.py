"""The quality classifier on held-out documents, and on odd rows made up for the tests."""

import random

import numpy as np

from ledgerlens.llm import quality
from ledgerlens.llm.queries import quality_scores
from ledgerlens.llm.quality import fit_quality_model, keep_good, score_quality

SCHEMA = "doc_id long, text string, score string, order string"


def test_held_out_documents_are_told_apart(spark, sf001):
    scores = quality_scores(spark, sf001).toPandas()
    assert scores.columns[:4].tolist() == ["doc_id", "held_out", "score", "predicted"]
    assert scores["doc_id"].is_unique and len(scores) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert scores["score"].between(0, 1).all() and (scores["predicted"] == (scores["score"] >= 0.5)).all()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").toPandas()
    held = scores[scores["held_out"]].merge(labels, on="doc_id").dropna(subset=["quality"])
    good, bad = (held.loc[held["quality"] == q, "score"].to_numpy() for q in (1, 0))
    assert len(good) and len(bad) and np.mean(good[:, None] > bad[None]) > 0.95


def test_odd_rows_are_scored_and_kept_whole(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["buy", "now", "$$$"] if i % 2 else ["calm", "river", "stone"]) for _ in range(30))
             for i in range(80)]
    rows = [(i, t, "s", "o") for i, t in enumerate(texts)] + [
        (None, None, None, None), (90, "", None, "o"), (91, "calm " * 30_000, None, None), (5, texts[4], "s", "o"), (5, texts[4], "s", "o")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    scored = [r for r in score_quality(docs, model).collect()]
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= set(range(0, 80, 2))
    assert not {r.doc_id for r in kept.collect()} & set(range(7, 80, 2))
    for few in (docs.limit(0), docs.where("doc_id % 2 = 0 and doc_id < 80")):
        alike = fit_quality_model(few, labels)
        assert len({r.score for r in score_quality(docs, alike).collect()}) == 1
    assert score_quality(docs.limit(0), model).count() == 0


def test_the_sample_stays_with_the_tasks(spark, monkeypatch):
    def unexpected(*_):
        raise AssertionError("the sampled texts reached the driver")

    # Tasks run in processes of their own, so this holds for the driver only.
    monkeypatch.setattr(quality, "context_vectors", unexpected)
    docs = spark.createDataFrame([(i, ["buy now now buy", "calm river stone"][i % 2], "s", "o") for i in range(40)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    assert len(fit_quality_model(docs, labels).words) > 5
