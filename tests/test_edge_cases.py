"""Small frames built here, with odd rows, against hand-computed or brute-force values."""

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import evaluate as E
from ledgerlens.operators.consumer import consumer_aggregates, day_gaps
from ledgerlens.operators.eda import fixed_histogram
from ledgerlens.operators.ledger import clean_ledger, latest_per_id, ledger_outcomes
from ledgerlens.operators.market import clean_quotes, indicators
from ledgerlens.operators.series import exponential_mean, keyed_running_series, lag_in_global_order, running_sums
from ledgerlens.operators.stats import downcast_doubles, exact_quantiles, quantiles

TS = dt.datetime


def ledger_rows(spark, rows, eval_date=dt.date(2023, 6, 30), balance=100.0):
    df = spark.createDataFrame(
        rows, "masked_transaction_id string, consumer_id string, posted_date timestamp_ntz, "
              "amount double, category int")
    return df.withColumn("evaluation_date", F.lit(eval_date)).withColumn(
        "total_balance", F.lit(balance))


def test_sign_split_credit_only_debit_only_zero(spark):
    rows = [("t1", "A", TS(2023, 6, 1, 10), 50.0, 3), ("t2", "A", TS(2023, 6, 2, 10), 150.0, 3),
            ("t3", "B", TS(2023, 6, 1, 10), -20.0, 14), ("t4", "C", TS(2023, 6, 1, 10), 0.0, 4)]
    out = {r["consumer_id"]: r for r in consumer_aggregates(ledger_rows(spark, rows)).collect()}
    assert out["A"]["count_of_credits"] == 2 and out["A"]["max_debit_amount"] == 0.0
    assert out["A"]["average_credit_amount"] == 100.0 and out["A"]["min_credit_amount"] == 50.0
    assert out["B"]["min_debit_amount"] == -20.0 and out["B"]["max_credit_amount"] == 0.0
    assert out["C"]["transactions_count"] == 1
    assert out["C"]["count_of_credits"] == 0 and out["C"]["count_of_debits"] == 0
    # single row per category: sample std is undefined and reported as 0
    assert out["B"]["std_FOOD_AND_BEVERAGES"] == 0.0


def test_peak_hour_tie_takes_smallest(spark):
    rows = [(f"t{i}", "A", TS(2023, 6, 1 + i, h), -5.0, 14)
            for i, h in enumerate([3, 3, 1, 1])]
    out = consumer_aggregates(ledger_rows(spark, rows)).first()
    assert out["peak_spending_hours"] == 1


def test_window_edges_are_inside(spark):
    ev = dt.date(2023, 6, 30)
    rows = [("t1", "A", TS(2023, 6, 30, 23, 59), -1.0, 25),  # on the evaluation date
            ("t2", "A", TS(2023, 4, 1, 0, 0), -1.0, 25),      # exactly 90 days before
            ("t3", "A", TS(2023, 3, 31, 23, 0), -1.0, 25),    # one day outside
            ("t4", "A", TS(2023, 7, 1, 0, 0), -1.0, 25)]      # after the evaluation date
    out = consumer_aggregates(ledger_rows(spark, rows, ev), days=90).first()
    assert out["frequent_overdrafts"] == 2


def test_gaps_over_midnight_and_same_day(spark):
    rows = [("t1", "A", TS(2023, 6, 1, 23, 0), -1.0, 14),
            ("t2", "A", TS(2023, 6, 2, 1, 0), -1.0, 14),   # 2 hours later: gap 0
            ("t3", "A", TS(2023, 6, 3, 2, 0), -1.0, 14),   # 25 hours later: gap 1
            ("t4", "A", TS(2023, 6, 3, 5, 0), -1.0, 14),   # same day: gap 0
            ("t5", "A", TS(2023, 6, 10, 5, 0), -1.0, 14)]  # 7 days later
    g = day_gaps(ledger_rows(spark, rows)).first()
    assert g["max_days_between_transactions"] == 7.0
    assert g["min_days_between_transactions"] == 0.0
    assert g["spending_spree"] == 1
    assert g["transaction_gap"] == pytest.approx(8 / 4)


def test_latest_row_in_file_order_wins(spark):
    rows = [("t1", "C01x", TS(2023, 1, 1), 10.0, 3, "f1", 0),
            ("t1", "C01x", TS(2023, 1, 1), 12.0, 3, "f2", 0),   # restated in a later file
            ("t2", "C01x", TS(2023, 1, 1), 5.0, 3, "f1", 5),
            ("t2", None, TS(2023, 1, 1), 5.0, 3, "f1", 1)]      # earlier copy with a null
    df = spark.createDataFrame(rows, "masked_transaction_id string, masked_consumer_id string, "
                               "posted_date timestamp_ntz, amount double, category int, "
                               "src_file string, src_row long")
    out = {r["masked_transaction_id"]: r for r in latest_per_id(df).collect()}
    assert out["t1"]["amount"] == 12.0 and out["t2"]["masked_consumer_id"] == "C01x"


def test_clean_matches_ids_loosely_and_rejects_with_reason(spark):
    raw = spark.createDataFrame(
        [("t1", " c01abc ", TS(2023, 1, 1), 1.0, 3, "f", 0),
         ("t2", "C09zzz", TS(2023, 1, 1), 1.0, 3, "f", 1),
         ("t3", "C01ABC", TS(2023, 1, 1), 1.0, 99, "f", 2),
         ("t4", "C01ABC", None, 1.0, 3, "f", 3)],
        "masked_transaction_id string, masked_consumer_id string, posted_date timestamp_ntz, "
        "amount double, category int, src_file string, src_row long")
    cons = spark.createDataFrame([("C01ABC", dt.date(2023, 6, 1), 1.0, 5.0)],
                                 "masked_consumer_id string, evaluation_date date, "
                                 "FPF_TARGET double, total_balance double")
    cats = spark.createDataFrame([(3, "salary paycheck")], "code int, description string")
    clean, rejected = clean_ledger(raw, cons, cats)
    assert [(r["masked_transaction_id"], r["consumer_id"]) for r in clean.collect()] == [("t1", "C01ABC")]
    reasons = {r["masked_transaction_id"]: r["reason"] for r in rejected.collect()}
    assert reasons == {"t2": "unknown consumer", "t3": "unknown category", "t4": "posted_date null"}
    # the single-pass form splits the same rows by outcome
    outcomes = {r["masked_transaction_id"]: (r["outcome"], r["consumer_id"], r["src_row"])
                for r in ledger_outcomes(raw, cons, cats).collect()}
    assert outcomes == {"t1": ("clean", "C01ABC", None), "t2": ("quarantine", None, 1),
                        "t3": ("quarantine", None, 2), "t4": ("quarantine", None, 3)}


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,)], "x double")
    q = quantiles(df, "x", [0.95, 0.25])
    assert q[0.95] == pytest.approx(8.25) and q[0.25] == pytest.approx(1.75)


def test_distributed_exact_quantiles_match_pandas(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0                      # one value holds a third of the rows
        x = 5.0 if hot else round(rnd.uniform(-500, 500), 2)
        y = None if i % 11 == 0 else float(rnd.randint(0, 40))
        rows.append((x, y, 1.0))
    df = spark.createDataFrame(rows, "x double, y double, one double")
    wanted = [(c, q) for c in ("x", "y", "one") for q in (0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.99, 1.0)]
    got = exact_quantiles(df, wanted, partitions=17)
    pdf = pd.DataFrame(rows, columns=["x", "y", "one"])
    for c, q in wanted:
        assert got[(c, q)] == pytest.approx(pdf[c].quantile(q), abs=1e-9), (c, q)
    empty = spark.createDataFrame([(None,)], "z double")
    assert exact_quantiles(empty, [("z", 0.5)]) == {("z", 0.5): None}


def test_ewma_and_market_parsing(spark):
    quotes = spark.createDataFrame(
        [("03/29/2023", "1.00", "2.00", "1.00", "1.50"),
         ("03/30/2023", "1.00", "3.00", "1.00", "1.50"),
         ("03/31/2023", "4,056.18", "4,060.18", "4,056.18", "4,058.00"),
         ("04/03/2023", "10.00", "7.00", "7.00", "11.00"),
         ("bad", "x", "1", "1", "1")],
        "Date string, Open string, High string, Low string, Close string")
    prices = clean_quotes(quotes)
    rows = {r["date"]: r for r in prices.collect()}
    assert rows[dt.date(2023, 3, 31)]["open"] == 4056.18
    assert rows[None]["open"] is None
    ind = {r["date"]: r for r in indicators(prices).collect()}
    ema = [ind[dt.date(2023, 3, d)]["spx_ema_volatility"] for d in (29, 30, 31)]
    assert ema == pytest.approx([1.0, 1.1818181818, 1.6942148760])
    # High = Low: the range is replaced by 0.01
    assert ind[dt.date(2023, 4, 3)]["normalized_market_movement"] == pytest.approx(1.0 / 0.01)


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "label int, score double")


def test_auc_edges(spark):
    tied = _pairs(spark, [(1, 0.5), (0, 0.5), (1, 0.5), (0, 0.5)])
    assert E.auc(tied).first()["auc"] == pytest.approx(0.5)
    perfect = _pairs(spark, [(1, 0.9), (1, 0.8), (0, 0.1), (0, 0.2)])
    assert E.auc(perfect).first()["auc"] == pytest.approx(1.0)
    one_class = _pairs(spark, [(1, 0.9), (1, 0.8)])
    assert E.auc(one_class).first()["auc"] is None


def brute_auc(rows):
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_brute_force_and_flips(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(300)]
    got = E.auc(_pairs(spark, rows)).first()["auc"]
    assert got == pytest.approx(brute_auc(rows))
    flipped = E.auc(_pairs(spark, [(l, -s) for l, s in rows])).first()["auc"]
    assert flipped == pytest.approx(1 - got)


def test_threshold_sweep_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 1), rnd.choice([0.0, 1.0, 1 / 99, 50 / 99, round(rnd.random(), 3)]))
            for _ in range(200)]
    got = {r["i"]: r["accuracy"] for r in E.threshold_sweep(_pairs(spark, rows)).collect()}
    for i in range(100):
        t = i / 99
        want = sum(1 for l, s in rows if (1 if s >= t else 0) == l) / len(rows)
        assert got[i] == pytest.approx(want), i


def test_histogram_edges(spark):
    df = spark.createDataFrame([(10.0,), (400.0,), (13.9,), (9.99,), (400.01,)], "amount double")
    h = {r["bin"]: r["count"] for r in fixed_histogram(df, "amount", 10.0, 400.0, 100).collect()}
    assert h[1] == 1 and h[2] == 1 and h[100] == 1 and sum(h.values()) == 3 and len(h) == 100


def test_running_measures_across_many_ranges(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        key = "HOT" if i % 3 else f"K{i % 7}"  # one key holds two thirds of the rows
        rows.append((f"t{i:04d}", key, TS(2023, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 5000)),
                     float(rnd.randint(-50, 50))))
    df = spark.createDataFrame(rows, "masked_transaction_id string, consumer_id string, "
                               "posted_date timestamp_ntz, amount double")
    got = keyed_running_series(df, "consumer_id", ["posted_date", "masked_transaction_id"],
                               "amount", partitions=37).toPandas().set_index("masked_transaction_id")
    pdf = pd.DataFrame(rows, columns=["masked_transaction_id", "consumer_id", "posted_date", "amount"])
    pdf = pdf.sort_values(["consumer_id", "posted_date", "masked_transaction_id"])
    g = pdf.groupby("consumer_id")["amount"]
    pdf["cc"] = pdf["amount"].clip(lower=0).groupby(pdf["consumer_id"]).cumsum()
    pdf["cd"] = pdf["amount"].clip(upper=0).groupby(pdf["consumer_id"]).cumsum()
    pdf["roll"] = g.transform(lambda s: s.rolling(12, min_periods=1).mean())
    pdf["lag"] = g.shift(1)
    for r in pdf.itertuples():
        o = got.loc[r.masked_transaction_id]
        assert o["cumulative_credits"] == pytest.approx(r.cc)
        assert o["cumulative_debits"] == pytest.approx(r.cd)
        assert o["rolling_avg_amount"] == pytest.approx(r.roll)
        if math.isnan(r.lag):
            assert o["lag1_amount"] is None or math.isnan(o["lag1_amount"])
        else:
            assert o["lag1_amount"] == pytest.approx(r.lag)


def test_global_lag_and_running_sums_across_ranges(spark):
    rows = [(f"c{i:03d}", float(i % 13)) for i in range(250)]
    df = spark.createDataFrame(rows, "consumer_id string, v double")
    lagged = {r["consumer_id"]: r["prev"] for r in
              lag_in_global_order(df, "consumer_id", "v", "prev", partitions=19).collect()}
    assert lagged["c000"] is None
    assert all(lagged[f"c{i:03d}"] == float((i - 1) % 13) for i in range(1, 250))
    sums = {r["consumer_id"]: r["cum_v"] for r in
            running_sums(df, [], ["consumer_id"], ["v"], partitions=23).collect()}
    total = 0.0
    for i in range(250):
        total += i % 13
        assert sums[f"c{i:03d}"] == total


def test_downcast_doubles_only_touches_double_columns(spark):
    df = spark.createDataFrame([("a", 1, 0.1, 2.5, None)],
                               "k string, n int, x double, y double, z double")
    out = downcast_doubles(df, keep=["y"])
    assert [f.dataType.typeName() for f in out.schema.fields] == [
        "string", "integer", "float", "double", "float"]
    row = out.first()
    assert row["x"] == pytest.approx(0.1, rel=1e-6) and row["z"] is None and row["k"] == "a"


def test_per_key_series_on_multi_row_keys_matches_pandas(spark):
    from ledgerlens.plans.features import PER_KEY_SERIES, per_key_series
    rnd = random.Random(3)
    rows = []
    for k, n in (("A", 15), ("B", 1), ("C", 3)):
        for i in range(n):
            credit = 0.0 if (k == "C" and i == 0) else round(rnd.uniform(1, 200), 2)
            rows.append((k, dt.date(2023, 1, 1) + dt.timedelta(days=i), credit,
                         -round(rnd.uniform(1, 200), 2), rnd.uniform(0, 3)))
    df = spark.createDataFrame(rows, "consumer_id string, evaluation_date date, "
                               "average_credit_amount double, average_debit_amount double, "
                               "transactions_per_day double")
    got = per_key_series(df).toPandas().sort_values(["consumer_id", "evaluation_date"])
    pdf = pd.DataFrame(rows, columns=df.columns).sort_values(["consumer_id", "evaluation_date"])
    g = pdf.groupby("consumer_id")
    ac, ad = "average_credit_amount", "average_debit_amount"
    want = {
        "debit_volatility": g[ad].transform("std"),
        "credit_volatility": g[ac].transform("std"),
        "frequency_stability": g["transactions_per_day"].transform("std"),
        "cumulative_credits": g[ac].cumsum(), "cumulative_debits": g[ad].cumsum(),
        "rolling_avg_credits": g[ac].transform(lambda x: x.rolling(12, min_periods=1).mean()),
        "rolling_avg_debits": g[ad].transform(lambda x: x.rolling(12, min_periods=1).mean()),
        "lag1_credit": g[ac].shift(1), "lag1_debit": g[ad].shift(1),
        "pct_change_credit": g[ac].pct_change(), "pct_change_debit": g[ad].pct_change(),
    }
    assert set(want) == set(PER_KEY_SERIES)
    for c, expected in want.items():
        expected = expected.replace([float("inf"), -float("inf")], 0).fillna(0)
        assert list(got[c]) == pytest.approx(list(expected), rel=1e-9, abs=1e-9), c


@pytest.mark.parametrize("alpha,n", [(0.001, 100_000), (0.18, 1200), (0.9, 500)])
def test_exponential_mean_matches_pandas_and_skips_nulls(spark, alpha, n):
    values = [None, 5.0, None] + [float(i % 7) if i % 11 else None for i in range(n)]
    rows = pd.DataFrame({"key": "a", "day": range(len(values)), "x": values})
    rows["place"] = rows.x.notna().cumsum()
    df = spark.createDataFrame([(r.key, r.day, None if pd.isna(r.x) else r.x, r.place) for r in rows.itertuples()],
                               "key string, day int, x double, place long")
    found = exponential_mean(df, ["key"], ["day"], "x", alpha, "y", "place").toPandas().sort_values("day")
    expected = rows.x.ewm(alpha=alpha, adjust=False, ignore_na=True).mean()
    pd.testing.assert_series_equal(found.y.reset_index(drop=True), expected, check_names=False, rtol=1e-9)


def test_value_on_an_inner_edge_goes_to_the_lower_bin(spark):
    from ledgerlens.operators.stats import equal_width_bins

    rows = spark.createDataFrame([(-3816.89,), (45550.03,), (33208.30,)], "v double")
    assert {r.v: r.b for r in equal_width_bins(rows, "v", 4, "b").collect()} == {
        -3816.89: 1, 45550.03: 4, 33208.30: 3}


def test_ids_match_whatever_white_space_surrounds_them(spark):
    from ledgerlens.functions.expressions import normalized_id

    rows = spark.createDataFrame([("\tc01a \n",)], "id string")
    assert rows.select(normalized_id("id")).first()[0] == "C01A"
