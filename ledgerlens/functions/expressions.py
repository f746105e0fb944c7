"""Small column builders used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Division never raises under ANSI mode: quotients with a zero
or null divisor are null, and the feature layers turn them into 0.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.codes import PRODUCTS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, 0 when the divisor is 0 or either side is null."""
    return F.coalesce(F.try_divide(col(num), col(den)), F.lit(0.0))


def finite_or_zero(c: str | Column) -> Column:
    """The value, with null, NaN and +-infinity replaced by 0."""
    c = col(c)
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit(0.0)).otherwise(c)


def flag(cond: Column) -> Column:
    """1 where the condition holds, 0 where it fails or is null."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def truth(cond: Column) -> Column:
    """The condition as a boolean that is never null."""
    return F.coalesce(cond, F.lit(False))


def season(ts: str | Column) -> Column:
    """Dec-Feb 1, Mar-May 2, Jun-Aug 3, Sep-Nov 4."""
    return (F.floor((F.month(col(ts)) % 12) / 3) + 1).cast("int")


def weekday0(d: str | Column) -> Column:
    """Day of week, Monday = 0 .. Sunday = 6."""
    return F.weekday(col(d))


def log1p_or_zero(c: str | Column) -> Column:
    """ln(1 + x); 0 where x <= -1 or null."""
    c = col(c)
    return F.when(c > -1, F.log1p(c)).otherwise(F.lit(0.0))


def row_std2(a: str | Column, b: str | Column) -> Column:
    """Sample standard deviation of two values: |a - b| / sqrt(2)."""
    return F.abs(col(a) - col(b)) / F.sqrt(F.lit(2.0))


def parse_number(c: str | Column) -> Column:
    """Text such as '4,056.18' as a double; text that does not parse is null."""
    return F.regexp_replace(col(c), ",", "").try_cast("double")


def client_prefix(consumer_id: str | Column) -> Column:
    return F.substring(col(consumer_id), 1, 3)


def product_of(consumer_id: str | Column) -> Column:
    """Loan product of the consumer's client prefix; null for unknown prefixes."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(PRODUCTS.items())])
    return F.try_element_at(mapping, client_prefix(consumer_id))


def normalized_id(c: str | Column) -> Column:
    """Consumer id compared ignoring case and surrounding white space."""
    return F.upper(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def unit_hash(seed: int, key: str | Column) -> Column:
    """A pure function of (seed, key) mapped to [0, 1).

    64-bit xxhash of the seed and the key, reduced to 53 bits so the double is
    exact; equal inputs give equal values on every run and cluster size.
    """
    h = F.xxhash64(F.lit(seed), col(key))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
