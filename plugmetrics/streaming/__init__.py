"""Structured Streaming jobs and the keyed upserts behind them."""
