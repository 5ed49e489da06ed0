"""Structured Streaming jobs that keep the cleaned ledger and customer state current."""
