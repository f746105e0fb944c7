"""Ledger analytics on Spark.

Reads bank-transaction ledgers, cleans them, builds one wide feature row per
consumer, and trains, scores and evaluates default-risk models, all as
DataFrame and Spark ML work that runs distributed.
"""

__version__ = "0.1.0"
