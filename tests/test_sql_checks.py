"""Each job against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from ledgerlens.jobs import eda
from tests.compare import duck


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
def test_amount_quantiles_rank_error_and_exact(spark, folder):
    from ledgerlens.jobs.common import CLEAN_LEDGER_CTE
    amounts = duck(folder, f"WITH {CLEAN_LEDGER_CTE} SELECT amount FROM clean ORDER BY amount")["amount"]
    n = len(amounts)
    got = {r["q"]: r for r in eda.amount_quantiles_approx(spark, folder).collect()}
    assert sorted(got) == [0.01, 0.05, 0.25, 0.75, 0.95, 0.99]
    values = list(amounts)
    for q, row in got.items():
        assert row["exact"] == pytest.approx(amounts.quantile(q), abs=1e-9)
        # an actual amount whose rank lies within 0.1% of rows of q * n
        ranks = [i for i, v in enumerate(values) if v == row["value"]]
        assert ranks, row
        first, last = ranks[0] + 1, ranks[-1] + 1
        gap = 0 if first <= q * n <= last else min(abs(first - q * n), abs(last - q * n))
        assert gap <= 0.001 * n + 1, (q, row, first, last, n)
