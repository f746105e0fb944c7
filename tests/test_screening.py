"""Feature screening on small made-up rows, against pandas."""

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators.screening import screened

NAMES = ["a", "copy", "noise", "still"]


def test_screened_features(spark):
    rng = np.random.default_rng(5)
    frame = pd.DataFrame({"label": rng.integers(0, 2, 60), "a": rng.integers(0, 6, 60).astype(float)})
    frame["copy"] = -1e9 * frame["a"] + 5e12
    frame["noise"], frame["still"] = rng.normal(size=60), 4.0
    got = {r["feature"]: r for r in screened(spark.createDataFrame(frame), NAMES).collect()}
    ones, zeros = (frame[frame["label"] == v] for v in (1, 0))
    for c in NAMES:
        pairs = np.sign(ones[c].values[:, None] - zeros[c].values[None, :])
        assert got[c]["auc"] == pytest.approx((pairs.mean() + 1) / 2)
    assert got["still"]["constant"] and got["still"]["max_correlation"] is None and got["still"]["closest_feature"] is None
    assert got["a"]["closest_feature"] == "copy" and got["a"]["max_correlation"] == pytest.approx(1.0)
    assert got["noise"]["max_correlation"] == pytest.approx(abs(frame["noise"].corr(frame["a"])))


def test_screening_without_both_labels(spark):
    one = spark.createDataFrame([(1, 1.0, 2.0), (1, 2.0, 2.0)], "label int, a double, b double")
    got = {r["feature"]: r for r in screened(one, ["a", "b"]).collect()}
    assert got["a"]["auc"] is None and not got["a"]["constant"] and got["a"]["max_correlation"] is None
    assert all(r["constant"] and r["auc"] is None for r in screened(one.limit(0), ["a", "b"]).collect())
