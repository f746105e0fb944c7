"""Helpers shared by the training-data operators."""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = str.maketrans(UPPER, LOWER)
ASCII_SPACE = str.maketrans("\t\n\x0b\x0c\r", "     ")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """doc_id and text only, a null text as the empty text."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written once to the shared checkpoint folder; later reads start there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def words_of(text: str) -> list[str]:
    """ASCII-lower-cased words of a text."""
    return text.translate(ASCII_LOWER).translate(ASCII_SPACE).split(" ")


def slices(texts: pa.Array, size: int = 1_000_000):
    """(first, last) positions of consecutive texts of about `size` bytes together."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield first, last
        first = last


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges flat[start : start + length], one after another."""
    before = np.cumsum(lengths) - lengths
    return flat[np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)]


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers stay alive after a task, and what they keep is missing in
    the executor when the next stage runs.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def maybe_in(rows: DataFrame, keys: DataFrame, name: str, slots: int = 1 << 20) -> DataFrame:
    """Rows whose column `name` may hold one of the keys; an exact join is to follow.

    Keys are hashed into a fixed number of slots, so what is broadcast has a
    bound. When most slots are taken, most rows pass.
    """
    slot = F.pmod(F.xxhash64(name), F.lit(slots))
    taken = keys.select(slot.alias("slot")).distinct()
    return rows.join(F.broadcast(taken), slot == F.col("slot"), "left_semi")
