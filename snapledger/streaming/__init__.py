"""Structured Streaming jobs that keep a ledger up to date as deliveries and changes arrive."""
