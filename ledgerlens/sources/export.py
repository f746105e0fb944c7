"""Parquet exports whose files stay below a size."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILE_BYTES = 25_000_000


def plain_bytes(df: DataFrame) -> Column:
    """Bytes that a row takes at most before compression: 8 for a number or time, and 4 more than a text is long."""
    kinds = dict(df.dtypes)
    return reduce(add, [F.coalesce(F.octet_length(c), F.lit(0)) + 4 if kinds[c] in ("string", "binary") else F.lit(8)
                        for c in df.columns])


def write_small_files(df: DataFrame, folder: str, name: str, max_bytes: int = MAX_FILE_BYTES,
                      mode: str = "errorifexists") -> None:
    """Write flat rows as `<name>_*.parquet` files of at most `max_bytes` each, whatever the table's size.

    The longest row sets how many rows a file may hold, so no file needs to be measured and written again. `mode` is
    that of Spark's writers: "overwrite" puts the export in the place of all that the folder holds.
    """
    longest = df.agg(F.max(plain_bytes(df))).first()[0] or 1
    # A tenth is left for page headers, dictionaries and the footer.
    rows = max(1, int(max_bytes * 0.9) // longest)
    (df.write.mode(mode).option("maxRecordsPerFile", rows).option("mapreduce.output.basename", f"{name}_")
     .parquet(folder))
