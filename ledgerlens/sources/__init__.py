"""Readers for the ledger tables, each with a declared schema."""

from ledgerlens.sources.tables import (
    CATEGORY_SCHEMA, CONSUMER_SCHEMA, EVENT_SCHEMA, QUOTE_SCHEMA, SCORE_SCHEMA, TXN_SCHEMA,
    Tables, read_categories, read_consumers, read_events, read_quotes, read_scores, read_txn,
)

__all__ = [
    "CATEGORY_SCHEMA", "CONSUMER_SCHEMA", "EVENT_SCHEMA", "QUOTE_SCHEMA", "SCORE_SCHEMA",
    "TXN_SCHEMA", "Tables", "read_categories", "read_consumers", "read_events", "read_quotes",
    "read_scores", "read_txn",
]
