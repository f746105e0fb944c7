"""Stages of the corpus pipeline on tables with columns of their own."""

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, source string, col string, times int, kept string, copies int, key string"


@pytest.fixture(scope="module")
def docs(spark):
    # Texts made up for the test; the last two rows are equal.
    texts = [" ".join(f"w{i}x{j}" for j in range(80)) for i in range(20)] + [None, "", "same words", "same words"]
    rows = [(min(i, 22), t, "ab"[i % 2] if i < 22 else None, f"c{min(i, 22)}", 7, "k", 5, "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.mark.parametrize("stage", [P.one_of_each_group, P.without_repeated_passages, P.mixed_by_source])
def test_stage_keeps_columns_of_any_name(spark, docs, stage):
    found, given = stage(spark, docs, ""), {tuple(r) for r in docs.collect()}
    rows = [tuple(r) for r in found.collect()]
    assert found.columns == docs.columns and rows and set(rows) <= given
    if stage is not P.mixed_by_source:
        assert set(rows) == given
