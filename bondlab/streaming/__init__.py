"""Structured Streaming jobs."""

from bondlab.streaming.quote_upsert import merge_quotes, run_quote_upsert, start_quote_upsert

__all__ = ["merge_quotes", "run_quote_upsert", "start_quote_upsert"]
