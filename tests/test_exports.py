"""Exports in files of bounded size, on rows made up for the tests."""

import os
import random

from ledgerlens.jobs.eda import EXACT_CSV
from ledgerlens.sources.export import write_small_files


def test_files_stay_small_and_a_second_export_replaces_the_first(spark, tmp_path):
    rng = random.Random(1)
    rows = [(f"{rng.getrandbits(200):x}" if i % 9 else None, float(i), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "name string, amount float, n long").repartition(3)
    folder = str(tmp_path / "export")
    for some in (df, df.where("n < 1000"), df.where("n < 0")):
        write_small_files(some, folder, "ledger", max_bytes=40_000, mode="overwrite")
        files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert all(f.startswith("ledger_") and os.path.getsize(f"{folder}/{f}") <= 40_000 for f in files)
        back = spark.read.parquet(folder)
        assert back.dtypes == df.dtypes and sorted(back.collect(), key=lambda r: r.n) == sorted(some.collect(), key=lambda r: r.n)


def test_csv_returns_the_texts_that_were_written(spark, tmp_path):
    texts = [" T1 ", "two\nlines", "", None, 'a "quoted", text', "back\\slash", "\t"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, name string")
    df.coalesce(1).write.options(**EXACT_CSV).csv(str(tmp_path / "csv"))
    back = spark.read.schema(df.schema).options(**EXACT_CSV).csv(str(tmp_path / "csv"))
    assert [r.name for r in back.orderBy("n").collect()] == texts
