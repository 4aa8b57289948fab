"""Structured Streaming jobs: incremental staging, the hourly aggregate with
watermarks, the weather upsert stream and the stateful lot ledger."""
