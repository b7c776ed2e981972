"""Structured Streaming ingest of price deliveries and journal entries."""

from finlens.streaming.ingest import (
    current_payee_totals,
    current_prices,
    start_journal_dedup,
    start_payee_totals,
    start_price_ingest,
    stream_feed,
)

__all__ = [
    "current_payee_totals", "current_prices", "start_journal_dedup", "start_payee_totals", "start_price_ingest",
    "stream_feed",
]
