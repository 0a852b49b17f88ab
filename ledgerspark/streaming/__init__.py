"""Structured Streaming jobs: continuous ingestion of exports into the ledger and staging tables."""
